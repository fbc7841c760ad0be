"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

import functools
import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending a column with each row's source name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna``, allows predicate pushdown."""
    for name in columns:
        df = df.filter(F.col(name).isNotNull())
    return df


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty typed DataFrame, which the optimizer prunes from joins and unions."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS row) LIMIT 0"
    )


def literal_frame(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame that, unlike ``createDataFrame``, needs no Python worker to read."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))
