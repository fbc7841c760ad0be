"""Stream files from an inbox folder and backfill streams from stored extracts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from schoolmart import scratch
from schoolmart.operators.joins import lookup_join
from schoolmart.operators.sizing import with_accurate_stats, estimate_partition_count
from schoolmart.session import session_settings
from schoolmart.sources import files
from schoolmart.sources.extracts import Extract

# Duplicates can arrive arbitrarily late, so no watermark can evict ids from the state store.
# RocksDB keeps the ids on disk and checkpoints only each micro-batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Inbox:
    """Source folder and trigger settings for a file stream.

    Without an ``interval`` such as ``"5 minutes"``, the stream processes available files and stops.
    ``state_partitions`` is fixed on the first start and defaults to the shuffle partition count.
    """

    path: str
    interval: str | None = None
    files_per_batch: int = 1_000
    state_partitions: int | None = None


class StreamJob:
    """Base class for resumable streaming jobs that keep tables and checkpoint in one ``folder``.

    Subclasses set ``extract``, optionally set ``deduplicate_by`` to drop redelivered records,
    and implement an idempotent ``process``.
    """

    extract: Extract
    deduplicate_by: str | None = None

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. After a failure, Spark retries with the same rows and id."""
        raise NotImplementedError

    def start(self, inbox: Inbox) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint."""
        reader = self.spark.readStream.schema(self.extract.schema).options(
            recursiveFileLookup=True, maxFilesPerTrigger=inbox.files_per_batch
        )
        stream_df = reader.parquet(inbox.path)
        if self.deduplicate_by:
            prefiltered_df = drop_recent_duplicates(stream_df, self.deduplicate_by)
            stream_df = prefiltered_df.dropDuplicates([self.deduplicate_by])
        trigger = (
            {"processingTime": inbox.interval}
            if inbox.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(self._process_in_scope).trigger(
            **trigger
        )
        settings = dict(_STATE_SETTINGS)
        if inbox.state_partitions:
            settings[_SHUFFLE_PARTITIONS] = str(inbox.state_partitions)
        with session_settings(self.spark, settings):
            return writer.start(
                checkpointLocation=files.join(self.folder, "checkpoint")
            )

    def _process_in_scope(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(self.spark):
            self.process(batch_df, batch_id)


def drop_recent_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Within each task, drop rows whose key already appeared in the same or previous Arrow batch.

    Streaming deduplication has no map-side step before its shuffle, so without this a frequently
    redelivered record would cause skew by sending all of its copies to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prev_keys = None
        for batch in batches:
            keys = pc.unique(batch[key])
            new_keys = (
                keys
                if prev_keys is None
                else keys.filter(pc.invert(pc.is_in(keys, prev_keys)))
            )
            yield batch.take(pc.index_in(new_keys, batch[key]))
            prev_keys = keys

    return df.mapInArrow(deduplicate_batches, df.schema)


def estimate_state_partitions(df: DataFrame) -> int:
    """Estimate the state partition count, allowing for growth since it cannot change later."""
    return max(4, estimate_partition_count(df))


def replay(job: StreamJob, folder: str, deliveries: int = 3) -> None:
    """Backfill a stream from its full stored extract, in storage order.

    The extract is split into consecutive deliveries. The stream stops after each one and resumes
    from its checkpoint for the next, as in a scheduled run. An interrupted backfill resumes where
    it stopped.
    """
    spark = job.spark
    extract_df = job.extract.read(spark, folder)
    max_partitions = max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(_SHUFFLE_PARTITIONS))
    )
    num_partitions = min(estimate_state_partitions(extract_df), max_partitions)
    inbox = Inbox(files.join(job.folder, "inbox"), state_partitions=num_partitions)
    staging_path = files.join(job.folder, "waiting")
    if not files.is_complete(spark, staging_path):
        with scratch.scope(spark):
            writer = _assign_deliveries(extract_df, deliveries).write.partitionBy(
                "delivery"
            )
            writer.options(**files.DEFAULT_COMMIT_OPTIONS).parquet(
                staging_path, mode="overwrite"
            )
    if files.exists(spark, inbox.path):
        job.start(inbox).awaitTermination()
    for delivery_id in files.list_partition_values(spark, staging_path, "delivery"):
        delivery_path = files.join(staging_path, f"delivery={delivery_id}")
        files.move(
            spark, delivery_path, files.join(inbox.path, f"backfill-{delivery_id}")
        )
        job.start(inbox).awaitTermination()


def _assign_deliveries(df: DataFrame, deliveries: int) -> DataFrame:
    """Add a ``delivery`` number that splits a Parquet table into equal, contiguous row ranges."""
    indexed_df = df.select("*", "_metadata.file_path", "_metadata.row_index")
    preceding_files = Window.orderBy("file_path").rowsBetween(
        Window.unboundedPreceding, -1
    )
    file_counts_df = indexed_df.groupBy("file_path").count()
    offsets_df = file_counts_df.select(
        "file_path",
        F.coalesce(F.sum("count").over(preceding_files), F.lit(0)).alias("rows_before"),
        F.sum("count").over(Window.partitionBy()).alias("all_rows"),
    )
    global_index = F.col("rows_before") + F.col("row_index")
    delivery = F.call_function(
        "div", global_index * deliveries, F.col("all_rows")
    ).alias("delivery")
    return lookup_join(indexed_df, with_accurate_stats(offsets_df), "file_path").select(
        *df.columns, delivery
    )
