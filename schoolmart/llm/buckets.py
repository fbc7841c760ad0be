"""Bucketed map-reduce over large numbers of small numeric entries, e.g. one per few corpus bytes.

Shuffling one row per entry would take several times the space and time, so each task buffers its
entries and emits one row of arrays per bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from schoolmart.llm.arrays import find_run_offsets, iter_slices
from schoolmart.llm.corpus import shuffle_partitions
from schoolmart.llm.tasks import Columns, prepare_arrow_schema, map_groups

Entries = Mapping[str, np.ndarray]

_ENTRIES_PER_BUCKET = 400_000
_MAX_BUFFERED_ENTRIES = 500_000


def choose_num_buckets(spark: SparkSession, num_entries: int) -> int:
    """Return a bucket count that keeps buckets small and gives each shuffle partition several."""
    return max(4 * shuffle_partitions(spark), num_entries // _ENTRIES_PER_BUCKET)


def map_reduce_buckets(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], Entries],
    column_types: Mapping[str, str],
    reduce_fn: Callable[[int, Entries], Columns],
    schema: str,
) -> DataFrame:
    """Map each slice of texts to entries with ``map_fn``; reduce each bucket with ``reduce_fn``.

    Each entry has a ``bucket`` and the columns in ``column_types``. The caller must distribute
    entries evenly across buckets.
    """
    bucket_schema = ", ".join(
        [
            "bucket bigint",
            *[f"{name} array<{dtype}>" for name, dtype in column_types.items()],
        ]
    )
    arrow_schema = prepare_arrow_schema(df.sparkSession, bucket_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                buffer.append(map_fn(batch[row_slice]))
                if (
                    sum(len(entries["bucket"]) for entries in buffer)
                    >= _MAX_BUFFERED_ENTRIES
                ):
                    yield _group_by_bucket(buffer, arrow_schema)
                    buffer = []
        if buffer:
            yield _group_by_bucket(buffer, arrow_schema)

    def reduce_bucket(group: pa.Table) -> Columns:
        entries = {
            name: group[name].combine_chunks().flatten().to_numpy()
            for name in column_types
        }
        return reduce_fn(group["bucket"][0].as_py(), entries)

    return map_groups(
        df.mapInArrow(map_partition, bucket_schema), ["bucket"], reduce_bucket, schema
    )


def _group_by_bucket(buffer: list[Entries], schema: pa.Schema) -> pa.RecordBatch:
    bucket_ids, *columns = (
        np.concatenate([entries[name] for entries in buffer]) for name in schema.names
    )
    order = np.argsort(bucket_ids, kind="stable")
    offsets = find_run_offsets(bucket_ids[order])
    list_arrays = [
        pa.ListArray.from_arrays(offsets, column[order]) for column in columns
    ]
    return pa.record_batch(
        [bucket_ids[order[offsets[:-1]]], *list_arrays], schema=schema
    )
