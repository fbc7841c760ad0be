"""Deduplicate rows by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolmart.operators.joins import null_safe_join


def deduplicate_by_key(df: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
    """Return the first row for each non-null key, in the given sort order.

    Spark plans this as a window group limit on both sides of the shuffle. Each input task emits
    one row per key, so a heavily duplicated key does not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    non_null_df = df.filter(F.col(key).isNotNull())
    return (
        non_null_df.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def flag_duplicates(
    df: DataFrame, key: str, position_col: str, flag_col: str
) -> DataFrame:
    """Keep all rows and add ``flag_col``, which is false only for each non-null key's first row.

    ``position_col`` orders the rows of a key, nulls last, and must be unique within the key. Only
    keys and positions are aggregated, and the join uses both columns, so a hot key cannot skew it.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    first_positions = non_null_df.groupBy(key).agg(
        F.min(position_col).alias(position_col)
    )
    flagged = first_positions.withColumn(flag_col, F.lit(False))
    joined = null_safe_join(df, flagged, [key, position_col], "left")
    return joined.withColumn(flag_col, F.coalesce(flag_col, F.lit(True)))


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of the key column."""
    return df.select(key).filter(F.col(key).isNotNull()).distinct()
