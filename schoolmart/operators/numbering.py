"""Gapless row numbers and running sums without moving a table to a single partition.

Rows are split into segments of bounded size. A prefix sum over one summary row per segment gives
each segment's offset, which is then added to each row's position within its segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from schoolmart.operators.joins import null_safe_join
from schoolmart.operators.sizing import with_accurate_stats, estimate_sort_partitions
from schoolmart.scratch import materialize

_BLOCK_BITS = 14
_SECTION_BITS = 25
_MAX_POSITION = 2**63 - 1


def _sum_preceding(column: str, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))


def number_by_position(
    df: DataFrame,
    position_col: str,
    output_col: str,
    after: int = 0,
    row_count: int | None = None,
) -> DataFrame:
    """Number rows from ``after + 1``, ordered by a unique integer column that may have gaps.

    The high bits of the position identify a block, and the high bits of the block a section, so no
    window partition exceeds 2^14 rows or 2^25 summary rows for any input. The rows are shuffled
    once and nothing is materialized, so prefer this for fact tables. Null positions sort last.

    Output partitions are small enough to sort in memory. The partition count is derived from
    ``row_count``; if it is omitted, the rows are counted first.
    """
    num_partitions = estimate_sort_partitions(
        df.sparkSession, df.count() if row_count is None else row_count
    )
    block_id = F.shiftright(F.coalesce(position_col, F.lit(_MAX_POSITION)), _BLOCK_BITS)
    blocked_df = df.withColumn("_block", block_id)
    block_counts = blocked_df.groupBy("_block").count()
    block_counts = block_counts.withColumn(
        "_section", F.shiftright("_block", _SECTION_BITS)
    )
    section_offsets = (
        block_counts.groupBy("_section")
        .agg(F.sum("count").alias("count"))
        .select(
            "_section",
            _sum_preceding("count", Window.orderBy("_section")).alias("_earlier"),
        )
    )
    section_window = Window.partitionBy("_section").orderBy("_block")
    offsets = (
        block_counts.withColumn("_within", _sum_preceding("count", section_window))
        .join(section_offsets, "_section")
        .select(
            "_block", (F.col("_earlier") + F.col("_within") + after).alias("_offset")
        )
    )
    row_number = F.row_number().over(Window.partitionBy("_block").orderBy(position_col))
    # Without the hint, Spark may estimate the compressed rows as the smaller side and broadcast them.
    return (
        blocked_df.repartition(num_partitions, "_block")
        .withColumn("_place", row_number)
        .join(offsets.hint("shuffle_hash"), "_block")
        .select(*df.columns, (F.col("_offset") + F.col("_place")).alias(output_col))
    )


def number_segments(
    df: DataFrame,
    segment: Column,
    output_col: str,
    by: Sequence[str] = (),
    accumulate: Sequence[str] = (),
) -> DataFrame:
    """Number rows from 1 within each ``by`` group, ordered by ``segment`` then physical row order.

    The rows of each group and segment must be contiguous in one partition. They are materialized
    with their row ids first, so the numbers are stable across task retries. Each column in
    ``accumulate`` gets a running sum ``cumulative_<column>`` and a group total ``overall_<column>``.
    """
    materialized = materialize(
        df.withColumns({"_segment": segment, "_slot": F.monotonically_increasing_id()})
    )
    keys = [*by, "_segment"]
    group_window = Window.partitionBy(*by)
    ordered_window = group_window.orderBy("_segment")
    segments = materialized.groupBy(*keys).agg(
        F.count("*").alias("_rows"),
        F.min("_slot").alias("_first_slot"),
        *[F.sum(column).alias(column) for column in accumulate],
    )
    offsets = segments.select(
        *keys,
        (_sum_preceding("_rows", ordered_window) - F.col("_first_slot") + 1).alias(
            "_offset"
        ),
        *[
            _sum_preceding(column, ordered_window).alias(f"_carried_{column}")
            for column in accumulate
        ],
        *[
            F.sum(column).over(group_window).alias(f"overall_{column}")
            for column in accumulate
        ],
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return null_safe_join(materialized, with_accurate_stats(offsets), keys).select(
        *df.columns,
        (F.col("_offset") + F.col("_slot")).alias(output_col),
        *[
            (F.col(f"_carried_{column}") + F.sum(column).over(running_window)).alias(
                f"cumulative_{column}"
            )
            for column in accumulate
        ],
        *[f"overall_{column}" for column in accumulate],
    )


def number_sorted(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
    accumulate: Sequence[str] = (),
) -> DataFrame:
    """Number rows from 1 in the given order. Range partitioning splits large groups across tasks."""
    return number_segments(
        df.orderBy(*by, *order_by), F.spark_partition_id(), output_col, by, accumulate
    )


def number_unordered(
    df: DataFrame, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Number rows from 1 in no particular order. Duplicate rows get distinct numbers."""
    clustered_df = df.sortWithinPartitions(*by) if by else df
    return number_segments(clustered_df, F.spark_partition_id(), output_col, by)
