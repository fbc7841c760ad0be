"""Individual loads into a fresh warehouse. Each returns the rows read back from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmart import scratch
from schoolmart.jobs import parquet_extracts, preflight
from schoolmart.operators.frames import union_with_label
from schoolmart.sources.extracts import ENROLLMENT_FEED, LINE_NO, REGISTRY_UPDATES
from schoolmart.warehouse import deliveries
from schoolmart.warehouse.tables import (
    COST_FACTS,
    DIM_PROVINCE,
    DIM_SCHOOL,
    DIM_TIME,
    FACT_ENROLLMENT,
    FACT_EU_PROJECTS,
    FACT_STAFF,
    Table,
)


def _load_and_read_table(
    spark: SparkSession, data_dir: str, table: Table, *dependencies: Table
) -> DataFrame:
    return parquet_extracts.trial_load(spark, data_dir, [*dependencies, table]).read(
        table
    )


def _move_line_no_first(fact_df: DataFrame) -> DataFrame:
    return fact_df.select(LINE_NO, *fact_df.drop(LINE_NO).columns)


def build_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the school-year dimension from the years in the staff and enrollment extracts."""
    return _load_and_read_table(spark, data_dir, DIM_TIME)


def build_dim_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of staff provinces with their first listed region and its macro-area."""
    return _load_and_read_table(spark, data_dir, DIM_PROVINCE)


def build_dim_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the school dimension from each code's first registry row, or a placeholder if none."""
    return _load_and_read_table(spark, data_dir, DIM_SCHOOL)


def load_fact_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid staff rows, adding surrogate keys, totals and the rounded female percentage."""
    return _move_line_no_first(_load_and_read_table(spark, data_dir, FACT_STAFF))


def load_fact_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid enrollment rows for known schools, assigning surrogate keys in file order."""
    return _move_line_no_first(
        _load_and_read_table(spark, data_dir, FACT_ENROLLMENT, DIM_SCHOOL)
    )


def load_fact_eu_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid EU project rows, adding surrogate keys and the disbursed and certified rates."""
    return _move_line_no_first(
        _load_and_read_table(spark, data_dir, FACT_EU_PROJECTS, DIM_SCHOOL)
    )


def load_fact_eu_cost_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid EU cost lines into two fact tables by fund, each with its own surrogate keys."""
    warehouse = parquet_extracts.trial_load(
        spark, data_dir, [DIM_SCHOOL, *COST_FACTS.values()]
    )
    fact_dfs = {
        fact.name: warehouse.read(fact).withColumnRenamed(fact.id_column, "id_importo")
        for fact in COST_FACTS.values()
    }
    return union_with_label("table_name", fact_dfs)


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line number and reject reason of each rejected source row, for correction."""
    return preflight.find_rejects(
        spark, data_dir, scratch.new_temp_path(spark, "rejects")
    ).rows


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the seven foreign keys on the raw fact rows before loading."""
    return preflight.check_foreign_keys(
        spark, data_dir, scratch.new_temp_path(spark, "violations")
    )


def dim_school_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the school dimension after inserting only the new codes from the registry updates."""
    warehouse = parquet_extracts.trial_load(spark, data_dir, [DIM_SCHOOL])
    load_result = deliveries.add_new_schools(
        warehouse, REGISTRY_UPDATES.read(spark, data_dir)
    )
    is_inserted = F.col(DIM_SCHOOL.id_column) > load_result.after
    return warehouse.read(DIM_SCHOOL).withColumn("inserted", is_inserted)


def dim_school_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest registry updates and return the school dimension with per-row outcomes."""
    warehouse = parquet_extracts.trial_load(spark, data_dir, [DIM_SCHOOL])
    changes_df = deliveries.upsert_schools(
        warehouse, REGISTRY_UPDATES.read(spark, data_dir)
    )
    schools_df = warehouse.read(DIM_SCHOOL)
    outcome = F.coalesce("outcome", F.lit("unchanged")).alias("outcome")
    return schools_df.join(changes_df, DIM_SCHOOL.key, "left").select(
        *schools_df.columns, outcome
    )


def _load_enrollment_returns(
    spark: SparkSession, data_dir: str, append: bool
) -> DataFrame:
    warehouse = parquet_extracts.trial_load(
        spark, data_dir, [DIM_TIME, DIM_SCHOOL, FACT_ENROLLMENT]
    )
    feed_df = ENROLLMENT_FEED.read(spark, data_dir)
    load_result = deliveries.load_returns(warehouse, feed_df, append=append)
    is_from_delivery = F.col(FACT_ENROLLMENT.id_column) > load_result.after
    return warehouse.read(FACT_ENROLLMENT).withColumn("from_delivery", is_from_delivery)


def fact_enrollment_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the enrollment feed, continuing the fact's ID sequence, and return the new rows."""
    fact_df = _load_enrollment_returns(spark, data_dir, append=True)
    appended_df = fact_df.filter("from_delivery").drop("from_delivery")
    return _move_line_no_first(appended_df).withColumnRenamed(LINE_NO, "record_id")


def fact_enrollment_replace_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the years in the enrollment feed, then aggregate the fact by year and school."""
    return (
        _load_enrollment_returns(spark, data_dir, append=False)
        .groupBy("anno_scolastico", "codice_scuola")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("numero_alunni").alias("students"),
            F.bool_or("from_delivery").alias("from_delivery"),
        )
    )
