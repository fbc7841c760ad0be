"""Load the three cleaned CSV files into three dimension tables and two fact tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmart import scratch
from schoolmart.functions.arithmetic import total
from schoolmart.jobs.csv_layout import CLEANED_FILES, cleaned_path
from schoolmart.jobs.reporting import Report, report
from schoolmart.operators.dedupe import distinct_keys
from schoolmart.operators.frames import union_with_label
from schoolmart.operators.id_counts import count_ids
from schoolmart.operators.joins import exclude_known_keys
from schoolmart.parallel import map_concurrently, run_concurrently
from schoolmart.sources import files
from schoolmart.sources.csv_binding import cast_for_load
from schoolmart.sources.csv_folder import scan_extract
from schoolmart.sources.extracts import ENROLLMENT, FLAGGED_REGISTRY, REGISTRY, Extract
from schoolmart.warehouse import catalog, dimensions, loads, views
from schoolmart.warehouse.store import Warehouse
from schoolmart.warehouse.tables import (
    DIM_PROVINCE,
    DIMENSIONS,
    FACT_ENROLLMENT,
    FACT_STAFF,
    Dimension,
    Fact,
    Table,
)

HEADCOUNT_COLUMNS = {FACT_STAFF: "totale_docenti", FACT_ENROLLMENT: "numero_alunni"}
LOADED_TABLES = (*DIMENSIONS, *HEADCOUNT_COLUMNS)


@dataclass(frozen=True)
class LoadReport:
    """A run's :func:`summarise_load` output, plus three top-five ``rankings`` as a sanity check."""

    summary: DataFrame
    rankings: Report


def run(warehouse: Warehouse, csv_folder: str, multiline: bool = True) -> LoadReport:
    """Load the warehouse, publish its views to the current session and return a load report."""
    load_results = load(warehouse, csv_folder, multiline=multiline)
    teachers = views.teachers_by_province(
        warehouse.read(FACT_STAFF), warehouse.read(DIM_PROVINCE)
    )
    summary, rankings, _ = run_concurrently(
        warehouse.spark,
        lambda: scratch.materialize(summarise_load(warehouse, load_results)),
        lambda: report(
            top_areas=views.top_areas_by_teachers(teachers),
            top_levels=views.top_levels_by_students(warehouse.read(FACT_ENROLLMENT)),
            top_province_years=views.top_province_years(teachers),
        ),
        lambda: catalog.publish_to_session(warehouse),
    )
    return LoadReport(summary, rankings)


def load(
    warehouse: Warehouse,
    csv_folder: str,
    facts: Sequence[Fact] = (FACT_STAFF, FACT_ENROLLMENT),
    multiline: bool = True,
) -> dict[Table, loads.LoadResult]:
    """Load the dimensions and then the given facts. Nothing is written if an input is missing.

    Dimensions only insert new keys and facts overwrite the year partitions being loaded. The load
    is therefore idempotent, and a run interrupted at any point can be completed by rerunning it.
    """
    spark = warehouse.spark
    paths = {extract: cleaned_path(csv_folder, extract) for extract in CLEANED_FILES}
    files.require(spark, paths.values())

    def stage_extract(extract: Extract) -> DataFrame:
        df = cast_for_load(
            scan_extract(spark, paths[extract], extract, multiline), extract
        )
        if extract is ENROLLMENT and FACT_ENROLLMENT not in facts:
            df = dimensions.get_school_years(df)
        return scratch.materialize(df, dense=True)

    # Parse the CSV once and stage it as Parquet, so each pass reads only the columns it needs.
    with scratch.scope(spark):
        staged_dfs = map_concurrently(spark, paths, stage_extract)
        staged_dfs[REGISTRY] = staged_dfs.pop(FLAGGED_REGISTRY)
        return loads.load_tables(
            warehouse, staged_dfs.get, [*DIMENSIONS, *facts], repaired=True
        )


def people(table: Table) -> Column:
    """Return an aggregate of a fact's teacher or student headcount, or null for a dimension."""
    return (
        total(HEADCOUNT_COLUMNS[table])
        if table in HEADCOUNT_COLUMNS
        else F.lit(None).cast("bigint")
    ).alias("people")


def _get_skipped_rows(
    warehouse: Warehouse, table: Table, rejected_df: DataFrame | None
) -> DataFrame:
    if rejected_df is None:
        return warehouse.spark.range(0).select()
    if not isinstance(table, Dimension):
        return rejected_df.select()
    rejected_keys = distinct_keys(rejected_df, table.source_of(table.key)).toDF(
        table.key
    )
    return exclude_known_keys(rejected_keys, warehouse.keys(table), table.key).select()


def summarise_load(
    warehouse: Warehouse, load_results: Mapping[Table, loads.LoadResult]
) -> DataFrame:
    """Return each table's row count and headcount, and this load's reject and insert counts.

    Rejects are counted as rows for a fact, and as distinct keys still missing for a dimension.
    """
    table_stats = {
        table.name: warehouse.read(table).agg(
            F.count("*").alias("rows_loaded"),
            people(table),
            F.lit(result.inserted).cast("bigint").alias("rows_inserted"),
        )
        for table, result in load_results.items()
    }
    skipped_dfs = {
        t.name: _get_skipped_rows(warehouse, t, result.rejected)
        for t, result in load_results.items()
    }
    reject_counts = (
        union_with_label("table_name", skipped_dfs).groupBy("table_name").count()
    )
    return (
        union_with_label("table_name", table_stats)
        .join(reject_counts, "table_name", "left")
        .withColumn("rows_rejected", F.zeroifnull("count"))
        .select("table_name", "rows_loaded", "rows_rejected", "people", "rows_inserted")
    )


def summarise_warehouse(warehouse: Warehouse) -> DataFrame:
    """Count rows, distinct ids and people per dimension and per fact year, to detect duplicates."""

    def summarise_table(table: Table) -> DataFrame:
        group_columns = [table.year_column] if table.year_column else []
        return count_ids(
            warehouse.read(table), table.id_column, group_columns, people=people(table)
        )

    summary = union_with_label(
        "table_name", {table.name: summarise_table(table) for table in LOADED_TABLES}
    )
    return summary.select(
        "table_name", views.YEAR, "row_count", "distinct_ids", "people"
    )
