"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the tables
``documents``, ``labels`` and ``benchmark``. All stages but the last filter rows and preserve the
input schema. Null texts are treated as empty, and empty input produces empty output; see each
operator's module for other edge cases.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmart import scratch
from schoolmart.llm import (
    decontamination,
    exact_dedup,
    near_dedup,
    packing,
    stages,
    toxicity,
)
from schoolmart.llm.corpus import (
    read_labels,
    read_table,
    repartition_small_table,
    write_and_reload,
)
from schoolmart.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop any document scoring >= 0.7."""
    return toxicity.train(docs, read_labels(spark, sf_dir, "toxic")).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingle similarity >= 0.8)."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or paraphrased."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk, with its token ``ids``, a position in a 1,024-token sequence.

    Use ``packing.build_sequences`` to concatenate the chunks into one row per sequence.
    """
    return packing.pack_chunks(
        packing.tokenize_and_chunk(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each stage reads the previous stage's Parquet output."""
    *filter_stages, (_, last_stage) = STAGES
    output_path = scratch.new_temp_path(spark, "packed")
    docs = repartition_small_table(read_table(spark, sf_dir, "documents"), "doc_id")
    with scratch.scope(spark):
        for name, stage in filter_stages:
            path = scratch.new_temp_path(spark, name)
            with scratch.scope(spark):
                docs = write_and_reload(stage(spark, docs, sf_dir), path)
        return write_and_reload(last_stage(spark, docs, sf_dir), output_path)


def main(argv: Sequence[str] | None = None) -> None:
    """Run all stages and persist their outputs. Rerun the command to resume an interrupted run."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default left to spark-submit"
    )
    parser.add_argument("corpus", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="folder for the table of each stage")
    args = parser.parse_args(argv)
    side_inputs = ("labels", "benchmark")
    with build_session("schoolmart-pipeline", args.master) as spark:
        for result in stages.run_stages(
            spark, STAGES, args.corpus, args.output, side_inputs
        ):
            status = "reused" if result.reused else "written"
            print(result.name, result.rows, status, result.path, sep="\t", flush=True)


if __name__ == "__main__":
    main()
