"""Named corpus queries. Each takes a SparkSession and a directory of Parquet tables.

Each query applies one operator to a full table and reports digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmart.llm import (
    credentials,
    exact_dedup,
    main_text,
    near_dedup,
    packing,
    quality,
    repeats,
    toxicity,
)
from schoolmart.llm.corpus import (
    read_labels,
    read_table,
    repartition_small_table,
    text_or_empty,
)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by kind and list all reported spans as ``kind:start:end``."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)
        )
        return F.array_join(spans, ",")

    strong_kinds = credentials.STRONG_KINDS
    return credentials.scan_credentials(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        F.sha2(format_spans(filter_findings(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 1,024 tokens."""
    chunks = packing.tokenize_and_chunk(_read_documents(spark, data_dir))
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes removed per document by dropping 50-byte substrings seen in earlier ones."""
    num_bytes = F.octet_length(text_or_empty()).cast("bigint")
    return repeats.remove_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding a third of the labels out of training."""
    documents = _read_documents(spark, data_dir)
    is_held_out = _is_in_fold(1, of=3)
    model = toxicity.train(
        documents, read_labels(spark, data_dir, "toxic").filter(~is_held_out)
    )
    return _select_predictions(model.score(documents), is_held_out, toxicity.THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding a fifth of the labels out of training."""
    documents = _read_documents(spark, data_dir)
    is_held_out = _is_in_fold(0, of=5)
    model = quality.train(
        documents, read_labels(spark, data_dir, "quality").filter(~is_held_out)
    )
    return _select_predictions(
        quality.score(documents, model), is_held_out, quality.THRESHOLD
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model trained on pages with HTML landmark tags."""
    pages = read_table(spark, data_dir, "pages")
    weights = main_text.train(main_text.label_by_landmarks(pages))
    return main_text.extract(repartition_small_table(pages, "page_id"), weights).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using a similarity threshold of 0.8."""
    return near_dedup.find_near_duplicates(_read_documents(spark, data_dir))


def _is_in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _select_predictions(
    scored: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_table(
        read_table(spark, data_dir, "documents"), "doc_id"
    ).select("doc_id", "text")
