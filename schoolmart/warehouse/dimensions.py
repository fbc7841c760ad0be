"""Build and validate candidate rows for the school, time and province dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmart.functions.geography import NOT_AVAILABLE, UNKNOWN_REGION, macro_area
from schoolmart.functions.school_year import start_year
from schoolmart.operators.dedupe import distinct_keys, flag_duplicates
from schoolmart.operators.frames import union_all
from schoolmart.operators.reconcile import missing_keys
from schoolmart.operators.validation import ValidationResult
from schoolmart.sources.extracts import (
    ACTIVE,
    ACTIVE_FLAG,
    INACTIVE,
    LINE_NO,
    SCHOOL_CODE,
)
from schoolmart.warehouse.tables import DIM_PROVINCE, DIM_SCHOOL, DIM_TIME, Table

# Default values for a school that has enrollment records but no registry row.
PLACEHOLDER_DEFAULTS = {
    "denominazionescuola": "Scuola non in anagrafica 2025/26",
    "provincia": NOT_AVAILABLE,
    "regione": NOT_AVAILABLE,
    "areageografica": NOT_AVAILABLE,
    "descrizionetipologiagradoistruzionescuola": NOT_AVAILABLE,
    ACTIVE_FLAG: INACTIVE,
}


def check_constraints(df: DataFrame, table: Table) -> ValidationResult:
    """Validate source rows against a table's required columns and length limits."""
    return ValidationResult.of(df).require(table.required).limit_lengths(table.limits)


def mark_active(registry: DataFrame) -> DataFrame:
    """Flag every row as an active, registered school."""
    return registry.withColumn(ACTIVE_FLAG, F.lit(ACTIVE))


def ensure_active_flag(registry: DataFrame) -> DataFrame:
    """Default the active flag to active where it is missing or null."""
    if ACTIVE_FLAG not in registry.columns:
        return mark_active(registry)
    return registry.withColumn(ACTIVE_FLAG, F.coalesce(ACTIVE_FLAG, F.lit(ACTIVE)))


def build_placeholder_schools(registry: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Build an inactive placeholder for each school in the enrollment data but not the registry.

    Schools close or merge between the enrollment year and the registry year. Without a placeholder
    their students would be dropped from every join.
    """
    defaults = {name: F.lit(value) for name, value in PLACEHOLDER_DEFAULTS.items()}
    return missing_keys(enrollment, registry, SCHOOL_CODE).withColumns(defaults)


def repair_registry(registry: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Union all registry rows, flagged as active, with :func:`build_placeholder_schools`."""
    return union_all(
        [mark_active(registry), build_placeholder_schools(registry, enrollment)]
    )


def school_candidates(
    registry: DataFrame, enrollment: DataFrame | None = None, position: str = LINE_NO
) -> ValidationResult:
    """Validate registry rows, adding placeholders for missing schools if ``enrollment`` is given.

    Only the first row per school code can be loaded. Duplicates are rejected even if that row fails
    validation.
    """
    schools_df = flag_duplicates(
        ensure_active_flag(registry), SCHOOL_CODE, position, "repeated"
    )
    if enrollment is not None:
        placeholders_df = build_placeholder_schools(registry, enrollment).withColumn(
            "repeated", F.lit(False)
        )
        schools_df = union_all([schools_df, placeholders_df])
    return (
        ValidationResult.of(schools_df, "repeated")
        .require(DIM_SCHOOL.required)
        .reject("duplicate_key", F.col("repeated"))
        .limit_lengths(DIM_SCHOOL.limits)
    )


def get_school_years(*extracts: DataFrame) -> DataFrame:
    """Return the distinct school years across the extracts."""
    years_df = union_all(extract.select("annoscolastico") for extract in extracts)
    return distinct_keys(years_df, "annoscolastico")


def build_time_candidates(*extracts: DataFrame) -> ValidationResult:
    """Build and validate one row per school year, with its start and end calendar years."""
    first_year = start_year("annoscolastico")
    years_df = get_school_years(*extracts).withColumns(
        {"anno_inizio": first_year, "anno_fine": first_year + 1}
    )
    return check_constraints(years_df, DIM_TIME)


def get_province_regions(staff: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the registry's regions for each staff province, each with its ``first_line_no``.

    A province missing from the registry gets one row with a null region and line number.
    """
    regions_df = registry.groupBy("provincia", "regione").agg(
        F.min(LINE_NO).alias("first_line_no")
    )
    return distinct_keys(staff, "provincia").join(regions_df, "provincia", "left")


def build_province_candidates(
    staff: DataFrame, registry: DataFrame
) -> ValidationResult:
    """Build and validate one row per staff province, with its first region within the length limit.

    Placeholders have no line number and so never supply a region.
    """
    within_limit = (
        F.coalesce(F.length("regione"), F.lit(0)) <= DIM_PROVINCE.limits["regione"]
    )
    first_region = F.min_by("regione", F.when(within_limit, F.col("first_line_no")))
    provinces_df = (
        get_province_regions(staff, registry)
        .groupBy("provincia")
        .agg(F.coalesce(first_region, F.lit(UNKNOWN_REGION)).alias("regione"))
        .withColumn("area_geografica", macro_area("regione"))
        .withColumn("codice_istat_provincia", F.lit(None).cast("string"))
    )
    return check_constraints(provinces_df, DIM_PROVINCE)
