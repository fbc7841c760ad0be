"""Run a corpus operator on a Parquet table and write the result to a new table.

Commands that drop documents preserve the input schema, so they can be chained. If the output path
already exists, the command fails before doing any work.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmart import scratch
from schoolmart.llm import (
    chat,
    credentials,
    decontamination,
    exact_dedup,
    main_text,
    near_dedup,
    packing,
    quality,
    repeats,
    toxicity,
)
from schoolmart.session import build_session
from schoolmart.sources import files


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace each page's html column with its extracted article text."""
    weights = main_text.train(main_text.label_by_landmarks(pages))
    return main_text.extract(pages, weights).drop("html")


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a quality probability from a classifier trained on the quality column of labels."""
    training_labels = labels.select("doc_id", F.col("quality").alias("label"))
    return quality.score(documents, quality.train(documents, training_labels))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop toxic documents using a classifier trained on the toxic column of labels."""
    training_labels = labels.select("doc_id", F.col("toxic").alias("label"))
    return toxicity.train(documents, training_labels).drop_toxic(documents)


def list_secrets(documents: DataFrame) -> DataFrame:
    """List the kind and location of every detected secret, without its value."""
    return credentials.scan_credentials(documents).select(
        "doc_id", F.inline("findings")
    )


def drop_copies(documents: DataFrame) -> DataFrame:
    """Deduplicate documents whose texts are identical apart from whitespace."""
    return exact_dedup.drop_copies(documents)


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return near_dedup.drop_near_duplicates(documents)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Remove long substrings seen in earlier documents; add the kept bytes and removed spans."""
    return repeats.remove_duplicate_substrings(documents)


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_leaks(documents, benchmark)


def format_chats(conversations: DataFrame) -> DataFrame:
    """Format conversations as training windows with loss masks. Requires TOKENIZER_DIR."""
    return chat.format_windows(conversations)


def pack(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences of token ids. Requires TOKENIZER_DIR."""
    return packing.build_sequences(
        packing.pack_chunks(packing.tokenize_and_chunk(documents))
    )


COMMANDS = (
    extract_text,
    score_quality,
    drop_toxic,
    list_secrets,
    drop_copies,
    drop_near_copies,
    remove_repeats,
    drop_leaks,
    format_chats,
    pack,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per entry in ``COMMANDS`` and a path per input table."""
    parser = argparse.ArgumentParser(
        prog="python -m schoolmart.llm", description=__doc__
    )
    parser.add_argument(
        "--master", help="Spark master; by default left to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        for table_name in inspect.signature(command).parameters:
            subparser.add_argument(
                "inputs", metavar=table_name, action="append", help="Parquet table"
            )
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(command=command)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected command and clean up its scratch tables afterwards."""
    files.require(spark, args.inputs)
    if files.exists(spark, args.output):
        raise FileExistsError(f"The output exists already: {args.output}")
    with scratch.scope(spark):
        tables = [spark.read.parquet(path) for path in args.inputs]
        args.command(*tables).write.parquet(args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Entry point for ``python -m schoolmart.llm``."""
    args = build_parser().parse_args(argv)
    with build_session("schoolmart-corpus", args.master) as spark:
        run(spark, args)
