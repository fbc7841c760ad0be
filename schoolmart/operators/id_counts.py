"""Count distinct integer ids exactly, using bitmaps to avoid shuffling one row per id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_BITS = 6


def count_ids(
    df: DataFrame, column: str, by: Sequence[str] = (), **sums: Column
) -> DataFrame:
    """Compute ``row_count``, ``distinct_ids``, ``min_id``, ``max_id`` and ``sums`` per group.

    The named ``sums`` must be additive aggregates. Each range of 64 consecutive ids is shuffled as
    one 64-bit bitmap. A null id counts as a row but not as an id.
    """
    bit_index = F.col(column).bitwiseAND(2**_WORD_BITS - 1).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    bitmaps = df.groupBy(*by, F.shiftright(column, _WORD_BITS)).agg(
        F.count("*").alias("row_count"),
        F.bit_or(bit_mask).alias("_bits"),
        F.min(column).alias("min_id"),
        F.max(column).alias("max_id"),
        *[value.alias(name) for name, value in sums.items()],
    )
    return bitmaps.groupBy(*by).agg(
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        F.zeroifnull(F.sum(F.bit_count("_bits"))).alias("distinct_ids"),
        F.min("min_id").alias("min_id"),
        F.max("max_id").alias("max_id"),
        *[F.sum(name).alias(name) for name in sums],
    )
