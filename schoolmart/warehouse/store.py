"""Warehouse storage: a directory with one Parquet table per subdirectory, plus rejected rows.

Parquet has no cross-table transactions, so only one job may write to a warehouse at a time.
Every write first recovers any interrupted rewrite of its table, and afterwards refreshes the
temp view and catalog tables under which it is published.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from schoolmart.operators.frames import empty_frame
from schoolmart.parallel import map_concurrently
from schoolmart.session import session_settings
from schoolmart.sources import files
from schoolmart.warehouse.tables import Dimension, Table

ROWS_PER_FILE = 10_000_000
DELIVERY = "delivery"
# Session config key for the location of the warehouse that backs the session's temp views.
SESSION_WAREHOUSE = "spark.schoolmart.session.warehouse"

_RECEIPT_SCHEMA = "line_no bigint, checksum bigint"
_FILES_PER_JOB = 64
# Spark would otherwise run a union of single-partition DataFrames as one task.
_TASK_PER_FILE_SETTINGS = {"spark.sql.unionOutputPartitioning": "false"}

# Maps each partition directory to groups of staged files, one group per output file.
FileGroups = Mapping[str, list[list[str]]]


def get_sort_order(table: Table) -> list[Column]:
    """Return a table's sort order: the year partition, then the sort columns with nulls last."""
    partition_columns = [F.col(table.year_column)] if table.year_column else []
    return [*partition_columns, *[F.asc_nulls_last(name) for name in table.sort_by]]


def refresh_table(spark: SparkSession, table_name: str, table: Table) -> None:
    """Sync a catalog table's partitions and refresh its cached file listing."""
    if table.year_column:
        spark.sql(f"REPAIR TABLE {table_name} SYNC PARTITIONS")
    spark.catalog.refreshTable(table_name)


class Warehouse:
    """Reads and writes the tables at one location.

    Every file is sorted by its table's sort columns. With ``clustered``, writes are also range
    partitioned on those columns, which costs a shuffle but enables file skipping. ``ranges`` sets
    the number of range partitions; otherwise Spark decides. When it is set, :meth:`rewrite`
    compacts adjacent ranges into files of up to ``file_bytes``, so large files need no large sort.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        clustered: bool = False,
        ranges: int | None = None,
        file_bytes: int = 0,
    ) -> None:
        self.spark = spark
        self.location = str(location)
        self.clustered = clustered
        self.ranges = ranges
        self.file_bytes = file_bytes

    def path(self, table: Table) -> str:
        """Return the table's directory."""
        return files.join(self.location, table.name)

    def exists(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return files.exists(self.spark, self.path(table)) or self._half_rewritten(table)

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows, or return an empty DataFrame if it does not exist.

        Filters on the year column use partition pruning.
        """
        if not self.exists(table):
            return empty_frame(self.spark, table.schema)
        return self._scan(table, self._current(table))

    def keys(self, dimension: Dimension) -> DataFrame:
        """Return a dimension's natural keys."""
        return self.read(dimension).select(dimension.key)

    def years(self, table: Table) -> list[int]:
        """List a fact table's year partitions."""
        return files.list_partition_values(
            self.spark, self._current(table), table.year_column
        )

    def recreate(self, table: Table) -> None:
        """Replace the table with an empty file that records its schema."""
        with self._changing(table):
            self._write_empty(table, self.path(table), files.DEFAULT_COMMIT_OPTIONS)

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must not be derived from it."""
        with self._changing(table):
            self._replace_files(table, df)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to the table."""
        with self._changing(table):
            # The first partitioned write must replace the empty schema file of a recreated table.
            is_first_partitioned_write = table.year_column and not self.years(table)
            mode = "overwrite" if is_first_partitioned_write else "append"
            self._writer(table, df).parquet(self.path(table), mode=mode)

    def replace_years(self, table: Table, df: DataFrame) -> None:
        """Overwrite the year partitions present in ``df`` and leave the others untouched."""
        with self._changing(table):
            overwrite_mode = "dynamic" if self.years(table) else "static"
            writer = self._writer(table, df).option(
                "partitionOverwriteMode", overwrite_mode
            )
            writer.parquet(self.path(table), mode="overwrite")

    def rewrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with rows derived from it. Call :meth:`recover` before deriving them.

        The new data is first written in full to a staging directory. Reads use the staged copy
        until it has been copied into place, so a job that fails midway loses no data.
        """
        if self._half_rewritten(table):
            raise RuntimeError(
                f"Recover {table.name} before computing new rows from it."
            )
        staging_path = self._pending(table)
        self._writer(table, df).parquet(staging_path, mode="overwrite")
        if self.ranges:
            self._put_in_place(table, self.file_bytes)
        else:
            self._replace_files(table, self._scan(table, staging_path))
        files.remove(self.spark, staging_path)
        self._announce(table)

    def recover(self, table: Table) -> None:
        """Finish an interrupted :meth:`rewrite`. Call this before deriving rows from a table."""
        if self._half_rewritten(table):
            self._put_in_place(table)
            self._announce(table)
        if files.is_complete(self.spark, self._pending(table)):
            # Clear the success marker so the stale staged copy is never read as the table again.
            self._write_empty(
                table, self._pending(table), files.NO_MARKER_COMMIT_OPTIONS
            )

    def keep_rejects(
        self, source: str, delivery: str, rejected_df: DataFrame
    ) -> DataFrame:
        """Write and return a delivery's rejected rows. Only a rerun of it overwrites them."""
        path = files.join(self._rejects(source), f"{DELIVERY}={delivery}")
        rejected_df.hint("rebalance").write.parquet(path, mode="overwrite")
        return self.spark.read.schema(rejected_df.schema).parquet(path)

    def has_rejects(self, source: str) -> bool:
        """Return whether any load of this source has written a rejects dataset, even if empty."""
        return files.exists(self.spark, self._rejects(source))

    def rejects(self, source: str, schema: str | None = None) -> DataFrame:
        """Read the rejected rows from all loads of a source, with their values and ``delivery``."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self._rejects(source), mergeSchema=True)

    def keep_receipts(self, series: str, receipts_df: DataFrame) -> None:
        """Append the ``line_no`` and ``checksum`` of pending rows to a series' write-ahead log."""
        receipts_df.write.options(**files.PARQUET_COMPRESSION_OPTIONS).parquet(
            self._receipts(series), mode="append"
        )

    def has_receipts(self, series: str) -> bool:
        """Return whether any load of this series has written receipts."""
        return files.exists(self.spark, self._receipts(series))

    def receipts(self, series: str) -> DataFrame:
        """Read all receipts of a series. Each is valid only while a stored row has its checksum."""
        if not self.has_receipts(series):
            return empty_frame(self.spark, _RECEIPT_SCHEMA)
        return self.spark.read.schema(_RECEIPT_SCHEMA).parquet(self._receipts(series))

    def catalog_folder(self) -> str:
        """Return the directory with one subdirectory per database the tables are published in."""
        return files.join(self.location, "catalog")

    @contextmanager
    def _changing(self, table: Table) -> Iterator[None]:
        self.recover(table)
        yield
        self._announce(table)

    def _announce(self, table: Table) -> None:
        if self.spark.conf.get(SESSION_WAREHOUSE, None) == self.location:
            self.read(table).createOrReplaceTempView(table.name)
        for database in files.list_names(self.spark, self.catalog_folder()):
            qualified_name = f"`{database}`.{table.name}"
            if self.spark.catalog.tableExists(qualified_name):
                refresh_table(self.spark, qualified_name, table)

    def _rejects(self, source: str) -> str:
        return files.join(self.location, "rejects", source)

    def _receipts(self, series: str) -> str:
        return files.join(self.location, "receipts", series)

    def _current(self, table: Table) -> str:
        return self._pending(table) if self._half_rewritten(table) else self.path(table)

    def _pending(self, table: Table) -> str:
        return files.join(self.location, "pending", table.name)

    def _half_rewritten(self, table: Table) -> bool:
        is_staged = files.is_complete(self.spark, self._pending(table))
        return is_staged and not files.is_complete(self.spark, self.path(table))

    def _replace_files(self, table: Table, df: DataFrame) -> None:
        self._writer(table, df).parquet(self.path(table), mode="overwrite")

    def _put_in_place(self, table: Table, file_bytes: int = 0) -> None:
        """Replace the table with its staged files, which are already sorted and need no re-sort."""
        staging_path = self._pending(table)
        year_column = table.year_column
        partition_dirs = [""]
        if year_column:
            partition_dirs = [
                f"{year_column}={year}"
                for year in files.list_partition_values(
                    self.spark, staging_path, year_column
                )
            ]
        file_groups = {
            name: _group_adjacent_files(
                files.get_parquet_file_sizes(
                    self.spark, files.join(staging_path, name)
                ),
                file_bytes,
            )
            for name in partition_dirs
        }
        self._copy_files(table, file_groups)
        files.create(
            self.spark, files.join(self.path(table), files.SUCCESS_MARKER), b""
        )

    def _copy_files(self, table: Table, file_groups: FileGroups) -> None:
        """Copy each file group in its own task, without writing the table's success marker."""
        empty_df = empty_frame(self.spark, table.schema)
        if table.year_column:
            writer = _with_file_options(empty_df.write.partitionBy(table.year_column))
            writer.options(**files.NO_MARKER_COMMIT_OPTIONS).parquet(
                self.path(table), mode="overwrite"
            )
            empty_df = empty_df.drop(table.year_column)

        def coalesce_files(paths: list[str]) -> DataFrame:
            dfs = [
                self.spark.read.schema(empty_df.schema).parquet(path) for path in paths
            ]
            return reduce(DataFrame.union, dfs).coalesce(1)

        def copy_partition(partition_dir: str) -> None:
            for offset in range(0, len(file_groups[partition_dir]), _FILES_PER_JOB):
                batch = map(
                    coalesce_files,
                    file_groups[partition_dir][offset : offset + _FILES_PER_JOB],
                )
                writer = _with_file_options(reduce(DataFrame.union, batch).write)
                writer.options(**files.NO_MARKER_COMMIT_OPTIONS).parquet(
                    files.join(self.path(table), partition_dir),
                    mode="append" if offset else "overwrite",
                )

        with session_settings(self.spark, _TASK_PER_FILE_SETTINGS):
            map_concurrently(self.spark, file_groups, copy_partition)

    def _write_empty(
        self, table: Table, path: str, commit_options: Mapping[str, str]
    ) -> None:
        writer = empty_frame(self.spark, table.schema).write.options(**commit_options)
        writer.parquet(path, mode="overwrite")

    def _scan(self, table: Table, path: str) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(path).select(*table.types)

    def _writer(self, table: Table, df: DataFrame) -> DataFrameWriter:
        output_df = df.select(*table.types)
        sort_order = get_sort_order(table)
        if self.ranges or (sort_order and self.clustered):
            # Include the ID so that a skewed school or province can be split across several files.
            partition_count_args = [self.ranges] if self.ranges else []
            output_df = output_df.repartitionByRange(
                *partition_count_args, *sort_order, table.id_column
            )
        writer = (
            output_df.sortWithinPartitions(*sort_order) if sort_order else output_df
        ).write
        if table.year_column:
            writer = writer.partitionBy(table.year_column)
        return _with_file_options(writer)


def _group_adjacent_files(
    file_sizes: Mapping[str, int], max_bytes: int
) -> list[list[str]]:
    """Pack consecutive files into groups of up to ``max_bytes``. A larger file gets its own group."""
    groups, remaining_bytes = [], 0
    for path, size in file_sizes.items():
        if not groups or size > remaining_bytes:
            groups.append([])
            remaining_bytes = max_bytes
        groups[-1].append(path)
        remaining_bytes -= size
    return groups


def _with_file_options(writer: DataFrameWriter) -> DataFrameWriter:
    # A unique attempt ID prevents this write from committing files left behind by a killed job.
    writer = writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
    return writer.options(
        maxRecordsPerFile=ROWS_PER_FILE,
        **files.DEFAULT_COMMIT_OPTIONS,
        **files.PARQUET_COMPRESSION_OPTIONS,
    )
