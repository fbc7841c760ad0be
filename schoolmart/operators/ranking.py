"""Ranking and top-k for small result sets. For rankings that grow with the data, see ``numbering``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_categories(
    summary: DataFrame, *order_by: Column | str, name: str = "rank_no"
) -> DataFrame:
    """Prepend a rank column to a small summary, e.g. one row per level, age band or province."""
    return summary.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(name), "*"
    )


def top_k(
    df: DataFrame, k: int, *order_by: Column | str, name: str = "rank_no"
) -> DataFrame:
    """Return the top ``k`` rows with their rank. Each task keeps only its local top ``k``."""
    return rank_categories(df.orderBy(*order_by).limit(k), *order_by, name=name)


def top_k_per_group(
    df: DataFrame, k: int, by: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the top ``k`` rows of each group with a ``rank_no`` column.

    Spark also applies the limit before the shuffle, so a large group shuffles ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)
