"""Incrementally load the local offices' CSV files into an existing warehouse and log each run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmart import scratch
from schoolmart.jobs import ingest
from schoolmart.jobs.warehouse_load import HEADCOUNT_COLUMNS, people
from schoolmart.operators.frames import union_all, union_with_label
from schoolmart.operators.numbering import number_sorted
from schoolmart.operators.validation import REJECT_REASON_COLUMN, ValidationResult
from schoolmart.parallel import map_concurrently
from schoolmart.sources import files
from schoolmart.sources.csv_text import DATASETS
from schoolmart.sources.extracts import (
    ACTIVE_FLAG,
    RAW_RECORD,
    INACTIVE,
    LINE_NO,
    REGISTRY,
)
from schoolmart.warehouse import loads
from schoolmart.warehouse.store import Warehouse
from schoolmart.warehouse.tables import DIMENSIONS, Fact, Table

_RUN_LOG_SCHEMA = (
    "run_no int, table_name string, rows_inserted bigint, rows_stored bigint,"
    " rejects_stored bigint, people bigint, inactive_schools bigint"
)


def run(warehouse: Warehouse, delivery: DataFrame) -> DataFrame:
    """Insert a delivery's new keys into the dimensions and append its records to the two facts.

    Records that cannot be parsed or loaded are stored as rejects with their file, record number and
    reason. Deliveries are identified by a content fingerprint, so reruns and retries are idempotent.
    Returns this run's rows of :func:`runs`.
    """
    spark = warehouse.spark
    fingerprint = loads.compute_delivery_fingerprint(delivery)

    def parse_dataset(dataset: str) -> DataFrame:
        records = scratch.materialize(ingest.validate_records(delivery, dataset))
        numbered_df = number_sorted(records, ["file_id", "record_no"], LINE_NO)
        return numbered_df.withColumnRenamed("record", RAW_RECORD)

    def append_fact(fact: Fact) -> loads.LoadResult:
        source = loads.FACT_SOURCES[fact]
        series = f"{source.name}-{fingerprint}"
        return loads.load_fact(
            warehouse,
            fact,
            parsed_dfs[source],
            source.name,
            append=True,
            series=series,
            delivery=fingerprint,
        )

    with scratch.scope(spark):
        parsed_dfs = dict(
            zip(
                DATASETS.values(),
                map_concurrently(spark, DATASETS, parse_dataset).values(),
            )
        )
        valid_dfs = {
            extract: ValidationResult.of(df).accepted()
            for extract, df in parsed_dfs.items()
        }
        load_results = loads.load_tables(warehouse, valid_dfs.get, DIMENSIONS)
        loads.keep_rejects(
            warehouse,
            REGISTRY.name,
            ValidationResult.of(parsed_dfs[REGISTRY]),
            fingerprint,
        )
        load_results |= map_concurrently(spark, HEADCOUNT_COLUMNS, append_fact)
    run_no = record_run(warehouse, load_results)
    return runs(warehouse).filter(F.col("run_no") == run_no)


def record_run(
    warehouse: Warehouse, load_results: Mapping[Table, loads.LoadResult]
) -> int:
    """Append insert counts and post-load table statistics to the run log. Returns the run number."""
    last_run_no = max(
        files.list_partition_values(warehouse.spark, _folder(warehouse), "run_no"),
        default=0,
    )
    table_stats = {
        t.name: _compute_table_stats(warehouse, t, result.inserted)
        for t, result in load_results.items()
    }
    path = files.join(_folder(warehouse), f"run_no={last_run_no + 1}")
    union_with_label("table_name", table_stats).hint("rebalance").write.parquet(path)
    return last_run_no + 1


def runs(warehouse: Warehouse) -> DataFrame:
    """Read the run log, which has one row per run and table.

    Each row has the rows inserted and stored, cumulative rejects, headcount and inactive schools.
    """
    run_log = warehouse.spark.read.schema(_RUN_LOG_SCHEMA).parquet(_folder(warehouse))
    return run_log.select("run_no", *run_log.drop("run_no").columns)


def _folder(warehouse: Warehouse) -> str:
    return files.join(warehouse.location, "runs")


def _compute_table_stats(
    warehouse: Warehouse, table: Table, inserted_count: int
) -> DataFrame:
    df = warehouse.read(table)
    reject_count = inactive_count = F.lit(None).cast("bigint")
    if table in HEADCOUNT_COLUMNS:
        source_name = loads.FACT_SOURCES[table].name
        df = union_all(
            [df, warehouse.rejects(source_name, f"{REJECT_REASON_COLUMN} string")]
        )
        reject_count = F.count(REJECT_REASON_COLUMN)
    if ACTIVE_FLAG in table.types:
        inactive_count = F.count_if(F.col(ACTIVE_FLAG) == INACTIVE)
    return df.agg(
        F.lit(inserted_count).cast("bigint").alias("rows_inserted"),
        F.count(table.id_column).alias("rows_stored"),
        reject_count.alias("rejects_stored"),
        people(table),
        inactive_count.alias("inactive_schools"),
    )
