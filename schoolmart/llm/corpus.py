"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmart.operators.sizing import estimate_size_bytes, estimate_partition_count
from schoolmart.scratch import materialize
from schoolmart.session import session_settings
from schoolmart.sources import files

LAST_ID = 2**63 - 1
MAX_BROADCAST_KEYS = 1_000_000

_COMPACT_FILE_BYTES = 32 * 2**20
_SPARE_LOTS = 100
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def read_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Read ``doc_id`` and ``column``, aliased as ``label``, from the ``labels`` table."""
    return read_table(spark, folder, "labels").select(
        "doc_id", F.col(column).alias("label")
    )


def repartition_small_table(table: DataFrame, key: str) -> DataFrame:
    """Repartition a small single-file table, which would otherwise be processed by one task."""
    if (
        len(table.inputFiles()) == 1
        and estimate_size_bytes(table) <= _COMPACT_FILE_BYTES
    ):
        return table.repartition(estimate_partition_count(table), key)
    return table


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null sort key that orders null ids last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID))


def write_and_reload(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage, clean up their shuffle files, and read them back."""
    with session_settings(rows.sparkSession, _RELEASE_SHUFFLES):
        return materialize(rows, path)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize_join_keys(keys_df: DataFrame) -> DataFrame:
    """Materialize a few fixed-width key columns and add a hint for joining them with documents.

    Up to ``MAX_BROADCAST_KEYS`` rows are broadcast, which avoids shuffling the document text.
    Larger inputs use a shuffle hash join, which avoids sorting it.
    """
    keys_df = write_and_reload(keys_df)
    return keys_df.hint(
        "broadcast" if keys_df.count() <= MAX_BROADCAST_KEYS else "shuffle_hash"
    )


def sample_by_hash(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Return a deterministic sample of at most ``size`` rows with the smallest ``key`` hashes.

    Hashes are uniform, so prefiltering on a threshold leaves about ``2 * size`` candidates for the
    final task, regardless of the partition count. Rows with a null key are never sampled.
    """
    non_null_df = rows.filter(F.isnotnull(key))
    key_hash = F.xxhash64(key)
    fraction = (2 * size + _SPARE_LOTS) / max(non_null_df.count(), 1)
    return (
        non_null_df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, key)
        .limit(size)
    )


def get_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` (0 or 1) for the labelled documents.

    ``labels`` has ``doc_id`` and ``label`` columns. Null labels are ignored, and the maximum is
    used if a document has several. If ``max_rows`` is set, at most that many ids are sampled,
    deterministically by hash.
    """
    doc_labels = (
        labels.filter(F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("label").cast("int") > 0).cast("int").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    if max_rows is not None:
        doc_labels = sample_by_hash(doc_labels, "doc_id", max_rows)
    return documents.select("doc_id", text_or_empty().alias("text")).join(
        materialize_join_keys(doc_labels), "doc_id"
    )


def collect_sample(
    rows: DataFrame, size: Column, max_rows: int, max_bytes: int
) -> list:
    """Collect distinct rows to the driver in hash order, up to ``max_rows`` and ``max_bytes``."""
    sample_key = F.xxhash64(*rows.columns)
    row_sizes = (
        rows.groupBy(sample_key.alias("key"))
        .agg(F.max(size))
        .orderBy("key")
        .limit(max_rows)
    )
    selected_keys = []
    for key, row_bytes in row_sizes.collect():
        if row_bytes <= max_bytes:
            selected_keys.append((key,))
            max_bytes -= row_bytes
    keys_df = F.broadcast(
        rows.sparkSession.createDataFrame(selected_keys, "sample_key bigint")
    )
    sample_df = (
        rows.withColumn("sample_key", sample_key).join(keys_df, "sample_key").distinct()
    )
    return sorted(sample_df.collect(), key=lambda row: row.sample_key)
