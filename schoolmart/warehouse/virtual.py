"""The star schema computed on the fly from a directory of Parquet extracts, without loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmart.operators.dedupe import distinct_keys
from schoolmart.operators.frames import drop_nulls
from schoolmart.operators.joins import lookup_join
from schoolmart.operators.validation import REJECT_REASON_COLUMN
from schoolmart.sources.extracts import (
    ACTIVE_FLAG,
    ENROLLMENT,
    EU_PROJECTS,
    LINE_NO,
    REGISTRY,
    SCHOOL_CODE,
    STAFF,
    Extract,
)
from schoolmart.warehouse import dimensions
from schoolmart.warehouse.dimensions import check_constraints
from schoolmart.warehouse.facts import conform
from schoolmart.warehouse.tables import (
    DIM_PROVINCE,
    DIM_SCHOOL,
    DIM_TIME,
    FACT_ENROLLMENT,
    FACT_EU_PROJECTS,
    FACT_STAFF,
)


class VirtualStar:
    """Builds lazy DataFrames of the rows that a load would write, without surrogate keys.

    Applies the same rules as the warehouse loads, so an ad hoc analysis can skip all writes and
    read only the extracts and columns it needs.
    """

    def __init__(self, spark: SparkSession, extracts_dir: str) -> None:
        self._spark = spark
        self._folder = extracts_dir

    def years(self) -> DataFrame:
        """Build the time dimension."""
        candidates = dimensions.build_time_candidates(
            self._read(STAFF), self._read(ENROLLMENT)
        )
        return conform(candidates.accepted(), DIM_TIME)

    def provinces(self) -> DataFrame:
        """Build the province dimension."""
        candidates = dimensions.build_province_candidates(
            self._read(STAFF), self._read(REGISTRY)
        )
        return conform(candidates.accepted(), DIM_PROVINCE)

    def schools(self) -> DataFrame:
        """Build the school dimension, including placeholders, in one scan of each extract."""
        codes_df = distinct_keys(self._read(ENROLLMENT), SCHOOL_CODE)
        valid_codes_df = codes_df.filter(
            F.length(SCHOOL_CODE) <= DIM_SCHOOL.limits[SCHOOL_CODE]
        )
        return self._with_schools(valid_codes_df, "full")

    def staff(self) -> DataFrame:
        """Build the staff fact. Its dimensions derive from its keys, so no foreign key check runs."""
        return conform(
            check_constraints(self._read(STAFF), FACT_STAFF).accepted(), FACT_STAFF
        )

    def complete_enrollment(self) -> DataFrame:
        """Build the enrollment fact, including rows that fail only the school foreign key check."""
        checked = check_constraints(self._read(ENROLLMENT), FACT_ENROLLMENT)
        return conform(checked.accepted(), FACT_ENROLLMENT)

    def projects(self, schools_df: DataFrame) -> DataFrame:
        """Build the EU project fact, validating its foreign key against ``schools_df``."""
        checked = check_constraints(self._read(EU_PROJECTS), FACT_EU_PROJECTS)
        (join_key,) = FACT_EU_PROJECTS.foreign_keys
        school_keys_df = schools_df.select(
            F.col(DIM_SCHOOL.key).alias(join_key), F.lit(True).alias("_known")
        )
        joined_df = lookup_join(checked.accepted(), school_keys_df, join_key)
        return conform(
            joined_df.filter(F.isnull(join_key) | F.isnotnull("_known")),
            FACT_EU_PROJECTS,
        )

    def school_totals(self, *grain: str, positive: bool = False) -> DataFrame:
        """Compute the equivalent of ``views.school_totals`` in one scan of each extract.

        The school key is validated after aggregation instead of per row, and totals with no
        registry match are assigned to a placeholder school. With ``positive``, only rows with a
        positive student count are included.
        """
        enrollment_df = self.complete_enrollment()
        totals_df = (
            (enrollment_df.filter("numero_alunni > 0") if positive else enrollment_df)
            .groupBy(F.col(DIM_SCHOOL.key).alias(SCHOOL_CODE), *grain)
            .agg(F.sum("numero_alunni").alias("numero_alunni"))
        )
        return self._with_schools(totals_df, "left")

    def _with_schools(self, enrollment_df: DataFrame, how: str) -> DataFrame:
        """Join each row to the first registry record for its school code.

        Rows whose record is invalid are dropped, and unmatched rows get placeholder values.
        """
        flagged_df = dimensions.ensure_active_flag(self._read(REGISTRY))
        registry_df = drop_nulls(
            check_constraints(flagged_df, DIM_SCHOOL).labelled(), SCHOOL_CODE
        )
        attribute_columns = registry_df.drop(SCHOOL_CODE, LINE_NO).columns
        first_value_exprs = [
            F.expr(f"min_by({name}, {LINE_NO}) AS {name}") for name in attribute_columns
        ]
        deduplicated_df = registry_df.groupBy(SCHOOL_CODE).agg(*first_value_exprs)
        placeholder_exprs = {
            name: F.when(F.isnull(ACTIVE_FLAG), value).otherwise(F.col(name))
            for name, value in dimensions.PLACEHOLDER_DEFAULTS.items()
        }
        return (
            enrollment_df.join(deduplicated_df, SCHOOL_CODE, how)
            .filter(F.isnull(REJECT_REASON_COLUMN))
            .withColumns(placeholder_exprs)
            .selectExpr(*DIM_SCHOOL.renamed, *enrollment_df.drop(SCHOOL_CODE).columns)
        )

    def _read(self, extract: Extract) -> DataFrame:
        return extract.read_marked(self._spark, self._folder)
