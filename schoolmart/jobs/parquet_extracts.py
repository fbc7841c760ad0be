"""Jobs that import Parquet extracts from CSV, load them into the warehouse or export them as CSV."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmart import scratch
from schoolmart.analytics.workforce import row_metrics
from schoolmart.jobs import staff_analysis
from schoolmart.jobs.csv_layout import cleaned_path, raw_path
from schoolmart.operators.sizing import ensure_parallelism
from schoolmart.parallel import map_concurrently, run_concurrently
from schoolmart.sources import files
from schoolmart.sources.csv_binding import cast_for_load
from schoolmart.sources.csv_folder import scan_extract, write_csv
from schoolmart.sources.extracts import (
    ENROLLMENT,
    FLAGGED_REGISTRY,
    LINE_NO,
    REGISTRY,
    STAFF,
    Extract,
)
from schoolmart.warehouse.dimensions import repair_registry
from schoolmart.warehouse.loads import LoadResult, get_required_extracts, load_tables
from schoolmart.warehouse.store import Warehouse
from schoolmart.warehouse.tables import DIMENSIONS, EU_FACTS, TABLES, Table


def import_raw(
    spark: SparkSession, csv_folder: str, folder: str, multiline: bool = True
) -> None:
    """Convert the three raw CSV files to Parquet extracts, on which the named queries can run.

    No records are dropped. Unparseable values become null, and the record keeps its raw text and
    gets a ``reject_reason``, so that a later load rejects it.
    """
    paths = {
        extract: raw_path(csv_folder, extract)
        for extract in (STAFF, ENROLLMENT, REGISTRY)
    }
    files.require(spark, paths.values())
    for extract, path in paths.items():
        with scratch.scope(spark):
            extract_spec = FLAGGED_REGISTRY if extract is REGISTRY else extract
            df = cast_for_load(
                scan_extract(spark, path, extract_spec, multiline), extract_spec
            )
            df.write.parquet(extract.path(folder), mode="overwrite")


def available_tables(spark: SparkSession, folder: str) -> list[Table]:
    """Return all tables except the EU facts whose extract is missing from the folder."""
    return [
        table
        for table in TABLES
        if table not in EU_FACTS
        or all(
            files.exists(spark, extract.path(folder))
            for extract in get_required_extracts([table])
        )
    ]


def load(
    warehouse: Warehouse, folder: str, tables: Collection[Table] | None = None
) -> dict[Table, LoadResult]:
    """Load ``tables`` (default: :func:`available_tables`), repairing the registry during the load.

    Nothing is written if an input is missing. Facts are validated against the dimensions that are
    either selected or already stored.
    """
    spark = warehouse.spark
    tables = tables or available_tables(spark, folder)
    files.require(
        spark, [extract.path(folder) for extract in get_required_extracts(tables)]
    )
    dimensions = [dim for dim in DIMENSIONS if dim in tables or warehouse.exists(dim)]
    return load_tables(
        warehouse,
        lambda extract: extract.read_marked(spark, folder),
        tables,
        against=dimensions,
    )


def trial_load(
    spark: SparkSession, folder: str, tables: Collection[Table]
) -> Warehouse:
    """Load the given tables into a new warehouse in a temporary folder."""
    warehouse = Warehouse(spark, scratch.new_temp_path(spark, "warehouse"))
    load(warehouse, folder, tables)
    return warehouse


def _spread(df: DataFrame) -> DataFrame:
    """Repartition even a small extract, since CSV is far slower to write and parse than Parquet."""
    return ensure_parallelism(df, F.shiftright(LINE_NO, 12))


def export_raw(
    spark: SparkSession,
    folder: str,
    csv_folder: str,
    *extracts: Extract,
    gzip: bool = False,
) -> None:
    """Export full extracts as the raw CSV input files of the cleaning jobs."""

    def export_extract(extract: Extract) -> None:
        write_csv(
            _spread(extract.read(spark, folder)),
            raw_path(csv_folder, extract),
            gzip=gzip,
        )

    map_concurrently(spark, extracts, export_extract)


def export_cleaned_staff(spark: SparkSession, folder: str, csv_folder: str) -> None:
    """Write the cleaned staff file, as the staff job does from raw CSV."""
    staff = _spread(STAFF.read(spark, folder))
    staff_analysis.write_cleaned(staff.withColumns(row_metrics()), csv_folder)


def export_cleaned(spark: SparkSession, folder: str, csv_folder: str) -> None:
    """Write the three cleaned input files of the warehouse load, skipping the raw CSV step."""
    enrollment = ENROLLMENT.read(spark, folder)
    repaired_registry = repair_registry(REGISTRY.read(spark, folder), enrollment)
    run_concurrently(
        spark,
        partial(export_cleaned_staff, spark, folder, csv_folder),
        partial(write_csv, _spread(enrollment), cleaned_path(csv_folder, ENROLLMENT)),
        partial(
            write_csv, repaired_registry, cleaned_path(csv_folder, FLAGGED_REGISTRY)
        ),
    )
