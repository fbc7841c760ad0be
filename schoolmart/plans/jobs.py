"""Full jobs run on the extracts in a new scratch directory. Each reports on the data it wrote."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from schoolmart import scratch
from schoolmart.jobs import database_export as database_job
from schoolmart.jobs import (
    end_to_end,
    eu_funds_load,
    integrity,
    layout,
    office_delivery,
    parquet_extracts,
    publication,
    registry_repair,
    staff_analysis,
    warehouse_load,
    warehouse_reset,
)
from schoolmart.operators.frames import literal_frame, union_with_label
from schoolmart.operators.profiling import row_counts
from schoolmart.sources import files, jdbc
from schoolmart.sources.extracts import (
    CSV_FILES,
    ENROLLMENT,
    ENROLLMENT_FEED,
    EU_COST_LINES,
    EU_PROJECTS,
    REGISTRY,
    REGISTRY_UPDATES,
    STAFF,
)
from schoolmart.warehouse import catalog, deliveries, views
from schoolmart.warehouse.store import Warehouse
from schoolmart.warehouse.tables import (
    DIM_PROVINCE,
    DIM_SCHOOL,
    DIM_TIME,
    FACT_ENROLLMENT,
    FACT_EU_PROJECTS,
    FACT_STAFF,
    TABLES,
)

JDBC_URL_SETTING = "spark.schoolmart.jdbc.url"


def _create_warehouse(spark: SparkSession, clustered: bool = False) -> Warehouse:
    return Warehouse(spark, scratch.new_temp_path(spark, "warehouse"), clustered)


def export_cleaned_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every staff row with its total and female share as CSV, and read the export back."""
    output_dir = scratch.new_temp_path(spark, "cleaned")
    parquet_extracts.export_cleaned_staff(spark, data_dir, output_dir)
    return staff_analysis.read_cleaned(spark, output_dir)


def staff_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staff job from CSV to CSV; return its summaries by level, age band and province."""
    output_dir = scratch.new_temp_path(spark, "cleaned")
    with scratch.temporary_folder(spark, "raw") as raw_dir:
        parquet_extracts.export_raw(spark, data_dir, raw_dir, STAFF)
        staff_analysis.run(spark, raw_dir, output_dir)
    return staff_analysis.read_summaries(spark, output_dir)


def registry_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrollment job from CSV to CSV and return the registry with its placeholder rows."""
    output_dir = scratch.new_temp_path(spark, "cleaned")
    with scratch.temporary_folder(spark, "raw") as raw_dir:
        parquet_extracts.export_raw(spark, data_dir, raw_dir, ENROLLMENT, REGISTRY)
        registry_repair.run(spark, raw_dir, output_dir)
    return registry_repair.read_repaired(spark, output_dir)


def warehouse_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse from the three cleaned CSV files; return loaded and rejected row counts."""
    warehouse = _create_warehouse(spark)
    with scratch.temporary_folder(spark, "cleaned") as cleaned_dir:
        parquet_extracts.export_cleaned(spark, data_dir, cleaned_dir)
        return warehouse_load.run(warehouse, cleaned_dir).summary.drop("rows_inserted")


def warehouse_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check recovery and idempotency: run a partial load, resume it, rerun it and count rows."""
    warehouse = _create_warehouse(spark)
    with scratch.temporary_folder(spark, "cleaned") as cleaned_dir:
        parquet_extracts.export_cleaned(spark, data_dir, cleaned_dir)
        warehouse_load.load(warehouse, cleaned_dir, facts=[FACT_STAFF])
        warehouse_load.load(warehouse, cleaned_dir)
        warehouse_load.load(warehouse, cleaned_dir)
    return warehouse_load.summarise_warehouse(warehouse)


def warehouse_reset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a loaded warehouse; return table row counts before and table and view counts after."""
    warehouse = parquet_extracts.trial_load(spark, data_dir, TABLES)
    counts_before = scratch.materialize(
        row_counts({table.name: warehouse.read(table) for table in TABLES})
    )
    warehouse_reset.run(warehouse)
    names_by_kind = {"table": [table.name for table in TABLES], "view": views.VIEWS}
    counts_after = {
        kind: row_counts({n: spark.table(n) for n in names})
        for kind, names in names_by_kind.items()
    }
    return (
        union_with_label("kind", counts_after)
        .toDF("kind", "object_name", "rows_after")
        .join(counts_before.toDF("object_name", "rows_before"), "object_name", "left")
        .select("object_name", "kind", "rows_before", "rows_after")
    )


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all eight tables and validate the stored data against every key and constraint."""
    return integrity.audit(parquet_extracts.trial_load(spark, data_dir, TABLES))


def eu_funds_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three EU funding fact tables and reconcile source rows and authorised amounts."""
    warehouse = parquet_extracts.trial_load(spark, data_dir, [DIM_SCHOOL])
    projects_df = EU_PROJECTS.read(spark, data_dir)
    return eu_funds_load.run(
        warehouse, projects_df, EU_COST_LINES.read(spark, data_dir)
    )


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw CSV to warehouse; return raw and loaded headcounts per year."""
    raw_dir = scratch.new_temp_path(spark, "raw")
    cleaned_dir = scratch.new_temp_path(spark, "cleaned")
    parquet_extracts.export_raw(
        spark, data_dir, raw_dir, STAFF, ENROLLMENT, REGISTRY, gzip=True
    )
    return end_to_end.run(_create_warehouse(spark), raw_dir, cleaned_dir, gzip=True)


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write four tables clustered by their common filter columns; check each file's sort order."""
    warehouse = _create_warehouse(spark, clustered=True)
    parquet_extracts.load(warehouse, data_dir, layout.SORTED_TABLES)
    return layout.inspect_sort_order(warehouse)


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four views over a loaded warehouse and query each by name in SQL."""
    tables = [DIM_PROVINCE, DIM_SCHOOL, FACT_STAFF, FACT_ENROLLMENT, FACT_EU_PROJECTS]
    catalog.publish_to_session(parquet_extracts.trial_load(spark, data_dir, tables))
    totals = {
        view: spark.sql(
            f"SELECT count(*) AS row_count, sum({measure}) AS total FROM {view}"
        )
        for view, measure in publication.VIEW_MEASURES.items()
    }
    return union_with_label("view_name", totals)


def database_export(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Export schools and enrollment to a relational database and count the exported rows.

    The JDBC URL is ``url``, falling back to the ``spark.schoolmart.jdbc.url`` setting. If neither
    is set, a database embedded in the local Spark process is used.
    """
    warehouse = parquet_extracts.trial_load(
        spark, data_dir, [DIM_SCHOOL, FACT_ENROLLMENT]
    )
    with _open_database(spark, url) as database:
        return database_job.run(warehouse, database)


def database_star_deploy_job(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Create and populate the star schema in a relational database, and summarise its contents.

    The database is resolved as in :func:`database_export`.
    """
    warehouse = parquet_extracts.trial_load(spark, data_dir, TABLES)
    with _open_database(spark, url) as database:
        return database_job.deploy(warehouse, database)


@contextmanager
def _open_database(spark: SparkSession, url: str | None) -> Iterator[jdbc.Database]:
    if url := url or spark.conf.get(JDBC_URL_SETTING, None):
        yield jdbc.Database(url)
    else:
        with jdbc.embedded_database(spark) as database:
            yield database


def warehouse_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a warehouse to the catalog once; summarise it from a new session after each load."""
    warehouse = parquet_extracts.trial_load(spark, data_dir, TABLES)
    feed_df = ENROLLMENT_FEED.read(spark, data_dir)
    updates_df = REGISTRY_UPDATES.read(spark, data_dir)
    database = f"schoolmart_trial_{uuid.uuid4().hex[:12]}"
    stages = {
        "loaded": lambda: catalog.publish(warehouse, database),
        "appended": lambda: deliveries.load_returns(warehouse, feed_df, append=True),
        "replaced": lambda: deliveries.load_returns(warehouse, feed_df, append=False),
        "upserted": lambda: deliveries.upsert_schools(warehouse, updates_df),
    }
    summary_rows = []
    for stage, action in stages.items():
        action()
        catalog_rows = publication.summarise_catalog(
            spark.newSession(), database
        ).collect()
        summary_rows += [{"stage": stage, **row.asDict()} for row in catalog_rows]
    return literal_frame(
        spark, f"stage string, {publication.CONTENTS_SCHEMA}", summary_rows
    )


def fact_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check recovery: simulate a failed compaction, append a batch, compact and count rows."""
    tables = [DIM_TIME, DIM_SCHOOL, FACT_ENROLLMENT]
    location = parquet_extracts.trial_load(spark, data_dir, tables).location
    layout.simulate_compaction_failure(Warehouse(spark, location), FACT_ENROLLMENT)
    warehouse = Warehouse(spark, location)
    deliveries.load_returns(
        warehouse, ENROLLMENT_FEED.read(spark, data_dir), append=True
    )
    layout.compact(warehouse, FACT_ENROLLMENT)
    return layout.inspect_enrollment(warehouse)


def office_delivery_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extracts, then load the office files twice, and report what each run changed."""
    files.require(spark, [CSV_FILES.path(data_dir)])
    warehouse = _create_warehouse(spark)
    initial_load = parquet_extracts.load(
        warehouse, data_dir, warehouse_load.LOADED_TABLES
    )
    office_delivery.record_run(warehouse, initial_load)
    for _ in range(2):
        office_delivery.run(warehouse, CSV_FILES.read(spark, data_dir))
    return office_delivery.runs(warehouse)
