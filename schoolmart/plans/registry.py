"""School registry queries: enrollment key coverage, conflicting records and change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmart import scratch
from schoolmart.analytics import registry, successors, transfers
from schoolmart.functions.geography import macro_area
from schoolmart.operators import reconcile
from schoolmart.sources.extracts import (
    CLASS_CENSUS,
    ENROLLMENT,
    ENROLLMENT_FEED,
    LINE_NO,
    REGISTRY,
    REGISTRY_UPDATES,
    SCHOOL_CODE,
    STAFF,
)
from schoolmart.warehouse.dimensions import get_province_regions, repair_registry


def _read_enrollment_and_registry(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return ENROLLMENT.read(spark, data_dir), REGISTRY.read(spark, data_dir)


def region_to_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each registry row's region to its macro-area."""
    registry_df = REGISTRY.read(spark, data_dir)
    return registry_df.select(LINE_NO, "regione", macro_area("regione").alias("area"))


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare enrollment and registry school codes before and after repairing the registry."""
    enrollment_df, registry_df = _read_enrollment_and_registry(spark, data_dir)
    return registry.code_coverage(
        enrollment_df,
        before=registry_df,
        after=repair_registry(registry_df, enrollment_df),
    )


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return schools missing from the registry, with their student total and last reported year."""
    return registry.find_unregistered_schools(
        *_read_enrollment_and_registry(spark, data_dir)
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrollment rows whose school is not in the registry."""
    return reconcile.orphan_rows(
        *_read_enrollment_and_registry(spark, data_dir), SCHOOL_CODE
    )


def matched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrollment rows whose school is in the registry."""
    return reconcile.matched_rows(
        *_read_enrollment_and_registry(spark, data_dir), SCHOOL_CODE
    )


def orphan_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students lost if unregistered schools were dropped, and classify the severity."""
    return registry.students_at_risk(*_read_enrollment_and_registry(spark, data_dir))


def province_region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all registry regions for each staff province, including unmatched provinces."""
    province_regions_df = get_province_regions(
        STAFF.read(spark, data_dir), REGISTRY.read(spark, data_dir)
    )
    return province_regions_df.select(
        "provincia", "regione", F.isnotnull("first_line_no").alias("in_registry")
    )


def registry_duplicate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate school codes with the retained row and the number of distinct versions."""
    return registry.find_duplicate_codes(REGISTRY.read(spark, data_dir))


def registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column-level changes made by registry updates, with old and new values."""
    return registry.diff_registry_updates(
        REGISTRY.read(spark, data_dir), REGISTRY_UPDATES.read(spark, data_dir)
    )


def closed_school_successor_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each closed school to its likely successor in the registry to infer its province."""
    feed_df = ENROLLMENT_FEED.read(spark, data_dir)
    return successors.suggest_successors(
        *_read_enrollment_and_registry(spark, data_dir), feed_df
    )


def closed_school_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each school that closed between two censuses to the one with matching class growth."""
    census_df = CLASS_CENSUS.read(spark, data_dir)
    return scratch.computed(spark, lambda: transfers.trace_transfers(census_df))
