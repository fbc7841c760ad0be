"""Data profiling queries for the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schoolmart.operators import profiling
from schoolmart.operators.frames import union_with_label
from schoolmart.sources.extracts import (
    ENROLLMENT,
    EU_COST_LINES,
    LINE_NO,
    REGISTRY,
    SCHOOL_CODE,
    STAFF,
)


def preview_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten enrollment rows in file order."""
    return profiling.preview(ENROLLMENT.read(spark, data_dir), LINE_NO, 10)


def preview_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five staff rows in file order."""
    return profiling.preview(STAFF.read(spark, data_dir), LINE_NO, 5)


def preview_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five registry rows in file order."""
    return profiling.preview(REGISTRY.read(spark, data_dir), LINE_NO, 5)


def extract_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the staff, enrollment and registry extracts."""
    return profiling.row_counts(
        {e.name: e.read(spark, data_dir) for e in (STAFF, ENROLLMENT, REGISTRY)}
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and the row, non-null and exact distinct counts of each extract column."""
    tables = {
        e.name: e.read(spark, data_dir).drop(LINE_NO)
        for e in (STAFF, ENROLLMENT, REGISTRY)
    }
    return profiling.profile_columns(tables)


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev, min, max and exact quartiles of staff and enrollment numerics."""
    tables = {
        e.name: e.read(spark, data_dir).drop(LINE_NO) for e in (STAFF, ENROLLMENT)
    }
    return profiling.profile_numeric(tables)


def _get_code_and_staff_frequencies(
    spark: SparkSession, data_dir: str, *staff_columns: str
) -> DataFrame:
    code_counts_df = profiling.value_frequencies(
        ENROLLMENT.read(spark, data_dir), SCHOOL_CODE
    )
    return code_counts_df.unionByName(
        profiling.value_frequencies(STAFF.read(spark, data_dir), *staff_columns)
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct school codes, levels, post types and provinces, including spelling variants."""
    return _get_code_and_staff_frequencies(
        spark, data_dir, "ordinescuola", "tipoposto", "provincia"
    ).drop("row_count")


def distinct_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct enrollment school codes, registry school codes and staff provinces."""
    key_columns = {ENROLLMENT: SCHOOL_CODE, REGISTRY: SCHOOL_CODE, STAFF: "provincia"}
    counts = {
        e.name: profiling.distinct_count(e.read(spark, data_dir), key)
        for e, key in key_columns.items()
    }
    return union_with_label("table_name", counts)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all school codes and provinces by row count to reveal skew and rare values."""
    return profiling.rank_values(
        _get_code_and_staff_frequencies(spark, data_dir, "provincia")
    )


def approx_distinct_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct reporting schools by year and level, with subtotals and a total."""
    enrollment_df = ENROLLMENT.read(spark, data_dir)
    cube_df = profiling.approx_distinct_cube(
        enrollment_df, SCHOOL_CODE, ["annoscolastico", "ordinescuola"]
    )
    return cube_df.withColumnRenamed("approx_distinct", "approx_schools")


def approx_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the authorised amounts per fund and cost item."""
    cost_lines_df = EU_COST_LINES.read(spark, data_dir)
    quartiles_df = profiling.approx_quartiles(
        cost_lines_df, "importo_autorizzato", ["tipo_fondo", "codice_voce_costo"]
    )
    return quartiles_df.withColumnsRenamed(
        {"min_value": "min_amount", "max_value": "max_amount"}
    )
