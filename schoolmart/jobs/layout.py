"""Compact and sort the warehouse's files for efficient filtering by year, location and school."""

from __future__ import annotations

import math
from contextlib import suppress
from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolmart.operators.frames import empty_frame, union_with_label
from schoolmart.operators.id_counts import count_ids
from schoolmart.operators.sizing import estimate_size_bytes, estimate_sort_partitions
from schoolmart.warehouse.store import FileGroups, Warehouse
from schoolmart.warehouse.tables import FACT_ENROLLMENT, TABLES, Table

SORTED_TABLES = tuple(table for table in TABLES if table.sort_by)
TARGET_FILE_BYTES = 128 * 2**20

_CHUNK_BITS = 14


class CompactionInterrupted(RuntimeError):
    """Raised when fault injection deliberately interrupts a compaction."""


class _FaultInjectingWarehouse(Warehouse):
    """A warehouse that fails after deleting a table's old files and copying only some new ones."""

    def _copy_files(self, table: Table, groups: FileGroups) -> None:
        super()._copy_files(
            table, {folder: groups[folder][:1] for folder in islice(groups, 1)}
        )
        raise CompactionInterrupted(table.name)


def compact(
    warehouse: Warehouse, table: Table, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Rewrite a table in place into sorted files of about ``file_bytes`` with disjoint key ranges.

    If this is interrupted at any point, readers and later loads still see exactly the original rows.
    """
    _compact(Warehouse, warehouse, table, file_bytes)


def simulate_compaction_failure(warehouse: Warehouse, table: Table) -> None:
    """Interrupt a compaction midway through replacing the table's files, to test recovery."""
    with suppress(CompactionInterrupted):
        _compact(_FaultInjectingWarehouse, warehouse, table, TARGET_FILE_BYTES)


def _compact(
    warehouse_cls: type[Warehouse], warehouse: Warehouse, table: Table, file_bytes: int
) -> None:
    warehouse.recover(table)
    df = warehouse.read(table)
    partitions_by_size = math.ceil(estimate_size_bytes(df) / file_bytes)
    num_ranges = max(
        partitions_by_size, estimate_sort_partitions(warehouse.spark, df.count())
    )
    compactor = warehouse_cls(
        warehouse.spark, warehouse.location, ranges=num_ranges, file_bytes=file_bytes
    )
    compactor.rewrite(table, df)


def inspect_sort_order(warehouse: Warehouse) -> DataFrame:
    """Count total rows and rows out of order within their file, per table and partition."""
    flags_by_table = {
        table.name: _flag_out_of_order_rows(warehouse, table) for table in SORTED_TABLES
    }
    return (
        union_with_label("table_name", flags_by_table)
        .groupBy("table_name", "folder_year")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("backwards").alias("out_of_order"),
        )
    )


def inspect_enrollment(warehouse: Warehouse) -> DataFrame:
    """Count the enrollment fact's rows, ids, students, out-of-order rows and files per year."""
    fact = FACT_ENROLLMENT
    year_column = FACT_ENROLLMENT.year_column
    id_counts = count_ids(
        warehouse.read(fact),
        fact.id_column,
        [year_column],
        students=F.sum("numero_alunni"),
    )
    sort_stats = (
        _flag_out_of_order_rows(warehouse, fact)
        .groupBy(F.col("folder_year").alias(year_column))
        .agg(
            F.count_if("backwards").alias("out_of_order"),
            F.count_if(F.isnull("backwards")).alias("file_count"),
        )
    )
    return id_counts.join(sort_stats, year_column)


def _flag_out_of_order_rows(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return each row's ``folder_year`` and whether it sorts before the previous row in its file.

    The flag, ``backwards``, is null for the first row of a file. Files are checked in small chunks,
    each of which also includes the last row of the previous chunk.
    """
    if not warehouse.exists(table):
        return empty_frame(warehouse.spark, "folder_year int, backwards boolean")
    year = F.col(table.year_column) if table.year_column else F.lit(None).cast("int")
    table_df = warehouse.read(table)
    indexed_df = table_df.select(
        *table.sort_by,
        year.alias("folder_year"),
        F.xxhash64("_metadata.file_path").alias("file"),
        "_metadata.row_index",
    )
    chunk_id, next_row_chunk_id = (
        F.shiftright(F.col("row_index") + n, _CHUNK_BITS) for n in (0, 1)
    )
    sort_key = F.struct(
        *[part for name in table.sort_by for part in (F.isnull(name), F.col(name))]
    )
    previous_key = F.lag("key").over(
        Window.partitionBy("stretch", "file").orderBy("row_index")
    )
    return (
        indexed_df.withColumn(
            "stretch", F.explode(F.sequence(chunk_id, next_row_chunk_id))
        )
        .repartition(
            estimate_sort_partitions(warehouse.spark, table_df.count()),
            "stretch",
            "file",
        )
        .withColumn("key", sort_key)
        .withColumn("backwards", F.col("key") < previous_key)
        .filter(F.col("stretch") == chunk_id)
        .select("folder_year", "backwards")
    )
