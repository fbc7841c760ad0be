"""Data quality checks and change history for the school registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmart.functions.arithmetic import total
from schoolmart.functions.geography import NOT_AVAILABLE
from schoolmart.operators import reconcile
from schoolmart.operators.dedupe import distinct_keys, deduplicate_by_key
from schoolmart.operators.frames import union_all, union_with_label, drop_nulls
from schoolmart.operators.history import get_field_changes
from schoolmart.sources.extracts import LINE_NO, REGISTRY, SCHOOL_CODE


def deduplicate_registry(registry: DataFrame, *columns: str) -> DataFrame:
    """Return the school code and the given columns from each school's first registry row."""
    return deduplicate_by_key(registry, SCHOOL_CODE, LINE_NO).select(
        SCHOOL_CODE, *columns
    )


def with_province(school_totals: DataFrame, schools: DataFrame) -> DataFrame:
    """Add ``provincia`` from :func:`deduplicate_registry` to data aggregated to a few rows per school.

    Unregistered schools get ``NON DISPONIBILE``; registered schools keep their province, even if null.
    """
    province = F.when(F.col("_registered"), F.col("provincia")).otherwise(NOT_AVAILABLE)
    joined = school_totals.join(
        schools.withColumn("_registered", F.lit(True)), SCHOOL_CODE, "left"
    )
    return joined.withColumn("provincia", province).drop("_registered")


def code_coverage(enrollment: DataFrame, **registries: DataFrame) -> DataFrame:
    """Check each registry's coverage of enrolled school codes, using its keyword as the ``stage``."""
    coverage_by_stage = {
        stage: reconcile.key_coverage(enrollment, registry, SCHOOL_CODE)
        for stage, registry in registries.items()
    }
    return union_with_label("stage", coverage_by_stage).toDF(
        "stage",
        "enrollment_codes",
        "registry_codes",
        "common_codes",
        "missing_codes",
        "passed",
    )


def find_unregistered_schools(enrollment: DataFrame, registry: DataFrame) -> DataFrame:
    """Find enrolled schools missing from the registry, with row count, students and last year."""
    return reconcile.missing_keys(
        enrollment,
        registry,
        SCHOOL_CODE,
        F.count("*").alias("row_count"),
        total("alunni").alias("students"),
        F.max("annoscolastico").alias("last_year"),
    )


def students_at_risk(enrollment: DataFrame, registry: DataFrame) -> DataFrame:
    """Summarise the students that would be lost by dropping unregistered schools.

    Returns a single row, which also indicates whether placeholder schools are advised.
    """
    impact = reconcile.orphan_impact(enrollment, registry, SCHOOL_CODE, "alunni")
    renames = {name: f"{name}_students" for name in ("total", "matched", "orphaned")}
    placeholders_advised = F.col("severity") != "low"
    return impact.withColumnsRenamed(renames).withColumn(
        "placeholders_advised", placeholders_advised
    )


def find_duplicate_codes(registry: DataFrame) -> DataFrame:
    """Find duplicate school codes, with row count, version count and the retained (first) row."""
    versions = (
        drop_nulls(registry, SCHOOL_CODE)
        .groupBy(*REGISTRY.columns)
        .agg(F.count("*").alias("copies"), F.min(LINE_NO).alias("kept_line_no"))
    )
    row_struct = F.struct("kept_line_no", "denominazionescuola", "provincia", "regione")
    return (
        versions.groupBy(SCHOOL_CODE)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min(row_struct).alias("kept"),
        )
        .filter(F.col("copies") > 1)
        .select(SCHOOL_CODE, "copies", "versions", "kept.*")
    )


def diff_registry_updates(registry: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the field-level changes between each update and the school's previous version."""
    fields = [name for name in REGISTRY.columns if name != SCHOOL_CODE]
    initial_versions = deduplicate_registry(registry, *fields).join(
        distinct_keys(updates, SCHOOL_CODE), SCHOOL_CODE, "left_semi"
    )
    versions = union_all([updates.distinct(), initial_versions])
    order_by = [F.asc_nulls_first("issued_at"), "update_id"]
    return get_field_changes(versions, SCHOOL_CODE, order_by, fields).drop("issued_at")
