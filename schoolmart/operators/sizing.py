"""Size-based heuristics for broadcasting and partitioning."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from schoolmart.scratch import materialize, get_shared_root
from schoolmart.session import session_settings

ROWS_PER_TASK = 1_000_000

_FEWEST_ROWS = 20_000
_NARROW_COLUMNS = 8
_DECODED_PER_STORED_BYTE = 4
_SMALLEST_TASK = 512 * 2**10
_LARGEST_TASK = 64 * 2**20
# Spark does not create file splits below this size (spark.sql.files.openCostInBytes).
_SMALLEST_SPLIT = 4 * 2**20
_RESIZING = threading.RLock()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and triggers no job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(rows: DataFrame) -> bool:
    """Whether the frame, once decoded, is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return (
        estimate_size_bytes(rows) * _DECODED_PER_STORED_BYTE
        <= sql_conf.autoBroadcastJoinThreshold()
    )


def with_accurate_stats(summary: DataFrame) -> DataFrame:
    """Give the optimizer accurate statistics for a DataFrame whose size it likely overestimates.

    An aggregate of a large table is estimated as large, so Spark shuffles the other side of a join
    before it learns the actual size. Once materialized, the aggregate is broadcast if it is small
    enough. Use this inside a ``scratch.scope``, or alongside a table that is always materialized.
    """
    get_shared_root(summary.sparkSession)
    return summary if can_broadcast(summary) else materialize(summary)


def estimate_partition_count(stored_df: DataFrame) -> int:
    """Choose a stored table's partition count: use all cores unless tiny, and cap partition size."""
    size_bytes = estimate_size_bytes(stored_df)
    cores = stored_df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(cores, math.ceil(size_bytes / _SMALLEST_TASK)),
        math.ceil(size_bytes / _LARGEST_TASK),
    )


def estimate_sort_partitions(spark: SparkSession, row_count: int) -> int:
    """Choose a partition count to sort narrow rows in memory, using all cores unless rows are few.

    Spark sizes tasks by compressed bytes, which would give each task many millions of fact rows.
    """
    cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / _FEWEST_ROWS)
    )
    return max(1, cores, math.ceil(row_count / ROWS_PER_TASK))


@contextmanager
def sized_for(rows: DataFrame, row_count: int) -> Iterator[None]:
    """Temporarily raise scan and shuffle parallelism to one partition per million rows.

    A wide row counts as several narrow rows. No shuffle is added, but a scan cannot split a Parquet
    row group. The settings are session-wide, so they are only ever raised, and a lock serializes
    concurrent callers.
    """
    spark = rows.sparkSession
    width_factor = max(1, len(rows.columns) / _NARROW_COLUMNS)
    num_partitions = math.ceil(row_count * width_factor / ROWS_PER_TASK)
    if num_partitions <= 1:
        yield
        return
    with _RESIZING:
        cores = spark.sparkContext.defaultParallelism
        overrides = {
            name: str(max(num_partitions, int(spark.conf.get(name) or cores)))
            for name in (
                "spark.sql.files.minPartitionNum",
                "spark.sql.shuffle.partitions",
            )
        }
        with session_settings(spark, overrides):
            yield


def ensure_parallelism(stored_df: DataFrame, by: Column) -> DataFrame:
    """Repartition a small table before expensive work if its scan would have too few tasks.

    A table that already uses every core is returned unchanged, so any shuffle is small.
    """
    num_partitions = estimate_partition_count(stored_df)
    num_splits = max(1, estimate_size_bytes(stored_df) // _SMALLEST_SPLIT)
    needs_repartition = (
        num_splits < num_partitions and len(stored_df.inputFiles()) < num_partitions
    )
    return stored_df.repartition(num_partitions, by) if needs_repartition else stored_df
