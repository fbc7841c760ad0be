"""Parse deliveries of many small CSV files, each with its own header, read as one row per file."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmart.functions.parsing import csv_fields, split_csv_records, csv_width
from schoolmart.operators.frames import union_with_label
from schoolmart.operators.numbering import number_sorted
from schoolmart.sources import files
from schoolmart.sources.csv_binding import bind_fields, cast_integer_columns
from schoolmart.sources.extracts import ENROLLMENT, REGISTRY, STAFF, Extract

DATASETS: Mapping[str, Extract] = {
    "staff": STAFF,
    "enrollment": ENROLLMENT,
    "registry": REGISTRY,
}

RECORDS_PER_CHUNK = 2_000


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<dataset>/*`` as ``file_id``, ``dataset``, ``file_name`` and ``csv_text``.

    Spark skips zero-byte files.
    """
    dataset_names = [
        name for name in files.list_names(spark, folder) if name in DATASETS
    ]
    if not dataset_names:
        raise FileNotFoundError(
            f"{folder} has none of the folders {', '.join(DATASETS)}"
        )
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    dataset_dfs = {
        name: spark.read.text(files.join(folder, name), wholetext=True).select(
            file_name.alias("file_name"), F.col("value").alias("csv_text")
        )
        for name in dataset_names
    }
    numbered_df = number_sorted(
        union_with_label("dataset", dataset_dfs), ["dataset", "file_name"], "file_id"
    )
    return numbered_df.select("file_id", "dataset", "file_name", "csv_text")


def _chunks(delivery_df: DataFrame) -> DataFrame:
    """Split each file into its ``header`` and one or more chunks of ``records``.

    Chunks are rebalanced across partitions so that a very large file is parsed in parallel.
    """
    split_df = delivery_df.select(
        "file_id", "dataset", split_csv_records("csv_text").alias("records")
    )
    chunk_offsets = F.sequence(
        F.lit(0), F.greatest(F.size("records") - 2, F.lit(0)), F.lit(RECORDS_PER_CHUNK)
    )
    chunks = F.transform(
        chunk_offsets,
        lambda offset: F.struct(
            offset.cast("bigint").alias("skipped"),
            F.slice("records", offset + 2, RECORDS_PER_CHUNK).alias("records"),
        ),
    )
    header = F.coalesce(csv_fields(F.get("records", 0)), F.array())
    return (
        split_df.select(
            "file_id", "dataset", header.alias("header"), chunks.alias("chunks")
        )
        .select("file_id", "dataset", "header", F.inline_outer("chunks"))
        .hint("rebalance", "file_id", "skipped")
    )


def parse_delivery(delivery_df: DataFrame, extract: Extract) -> DataFrame:
    """Parse each data record into a typed row, mapping fields by its file's header.

    Returns ``file_id``, ``record_no``, the extract's columns, ``reject_reason`` and the unparsed
    ``record``.
    """
    field_indexes = {
        f"_at_{name}": F.array_position("header", name.upper()).cast("int") - 1
        for name in extract.columns
    }
    records_df = (
        _chunks(delivery_df)
        .withColumns({"_width": F.size("header"), **field_indexes})
        .select(
            "file_id",
            "skipped",
            "_width",
            *field_indexes,
            F.posexplode("records").alias("i", "record"),
        )
        .withColumn("_fields", csv_fields("record"))
    )

    def get_field(name: str) -> Column:
        return F.nullif(F.get("_fields", f"_at_{name}"), F.lit(""))

    bound_cols = bind_fields(
        extract,
        get_field,
        in_header=lambda name: F.col(f"_at_{name}") >= 0,
        overlong=F.size("_fields") > F.col("_width"),
    )
    record_no = (F.col("skipped") + F.col("i") + 1).alias("record_no")
    return cast_integer_columns(
        records_df.select("file_id", record_no, *bound_cols, "record"), extract
    )


def split_delivery(delivery_df: DataFrame) -> DataFrame:
    """Split the files of known datasets into data records without applying a schema.

    Returns ``dataset``, ``file_id``, ``header``, ``record_no``, ``record`` and ``fields``. A file
    with no data records yields one row with a null ``record``, so its header is still included.
    """
    chunks_df = _chunks(delivery_df.filter(F.col("dataset").isin(*DATASETS)))
    records_df = chunks_df.select(
        "*", F.posexplode_outer("records").alias("i", "record")
    )
    record_no = (F.col("skipped") + F.col("i") + 1).alias("record_no")
    fields = csv_fields("record").alias("fields")
    return records_df.select(
        "dataset", "file_id", "header", record_no, "record", fields
    )


def explode_delivery_fields(delivery_df: DataFrame) -> DataFrame:
    """Return ``dataset``, ``column_name`` and ``text`` (null if empty or unmapped) per field."""
    valid_fields = F.when(F.size("fields") <= F.size("header"), F.col("fields"))
    records_df = split_delivery(delivery_df).withColumn(
        "fields", F.coalesce(valid_fields, F.array())
    )
    return records_df.select(
        "dataset", F.inline(F.arrays_zip("header", "fields"))
    ).select(
        "dataset",
        F.col("header").alias("column_name"),
        F.nullif("fields", F.lit("")).alias("text"),
    )


def audit_headers(delivery_df: DataFrame) -> DataFrame:
    """Report missing or unknown columns and field count mismatches per file of a known dataset."""
    header_width = F.size("header")
    counts_df = (
        _chunks(delivery_df.filter(F.col("dataset").isin(*DATASETS)))
        .withColumn("widths", F.transform("records", csv_width))
        .groupBy("file_id", "dataset", "header")
        .agg(
            F.sum(F.size("widths")).alias("record_count"),
            F.sum(F.size(F.filter("widths", lambda w: w < header_width))).alias(
                "short_records"
            ),
            F.sum(F.size(F.filter("widths", lambda w: w > header_width))).alias(
                "long_records"
            ),
        )
    )
    expected_header = F.coalesce(
        *[
            F.when(
                F.col("dataset") == dataset,
                F.lit([name.upper() for name in extract.columns]),
            )
            for dataset, extract in DATASETS.items()
        ]
    )
    return counts_df.select(
        "file_id",
        "dataset",
        F.sort_array(F.array_except(expected_header, "header")).alias("absent_columns"),
        F.sort_array(F.array_except("header", expected_header)).alias(
            "unknown_columns"
        ),
        "record_count",
        "short_records",
        "long_records",
    )
