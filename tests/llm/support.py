"""Helpers for building and checking small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qi ro su ta ve wi xo ßu".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate a string of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a 3-partition (doc_id, text) DataFrame, with each extra column set to its name."""
    df = table(spark, "doc_id bigint, text string", rows).repartition(3)
    return df.withColumns({name: F.lit(name) for name in extra_columns})


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a sample Parquet table as dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the corpus tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in ("documents", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def area_under_curve(scores_and_labels: Iterable[tuple[float, int]]) -> float:
    """Compute ROC AUC: the probability that a positive row scores higher than a negative one."""
    scores_and_labels = list(scores_and_labels)
    positives, negatives = (
        [score for score, label in scores_and_labels if label == target]
        for target in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / len(positives) / len(negatives)
