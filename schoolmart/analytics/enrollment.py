"""Student counts and trends over time, computed from raw enrollment rows.

Every analysis aggregates first to limit skew: however many rows a school reports, downstream
windows and joins process only its few year-level or class-level totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolmart.analytics.registry import deduplicate_registry, with_province
from schoolmart.functions.arithmetic import percent, positive_or_null, total
from schoolmart.functions.regression import LinearFit
from schoolmart.functions.school_year import start_year
from schoolmart.operators.dedupe import distinct_keys
from schoolmart.operators.frames import drop_nulls
from schoolmart.operators.joins import lookup_join
from schoolmart.operators.ranking import rank_categories, top_k
from schoolmart.scratch import materialize
from schoolmart.sources.extracts import LINE_NO, SCHOOL_CODE

GRAIN = ("annoscolastico", SCHOOL_CODE, "ordinescuola", "annocorso", "fasciaeta")


def sum_students_by(enrollment: DataFrame, *keys: str) -> DataFrame:
    """Sum ``students`` by the given keys, skipping null keys. With no keys, return the grand total."""
    return (
        drop_nulls(enrollment, *keys)
        .groupBy(*keys)
        .agg(total("alunni").alias("students"))
    )


def students_by_level(enrollment: DataFrame) -> DataFrame:
    """Rank school levels by student count, descending."""
    levels = sum_students_by(enrollment, "ordinescuola")
    return rank_categories(levels, F.desc("students"), "ordinescuola")


def students_by_age(enrollment: DataFrame) -> DataFrame:
    """Sum students by age band, numbering the bands in lexicographic order."""
    return rank_categories(
        sum_students_by(enrollment, "fasciaeta"), "fasciaeta", name="sort_no"
    )


def top_schools(enrollment: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` schools with the most students across all years."""
    return top_k(
        sum_students_by(enrollment, SCHOOL_CODE), k, F.desc("students"), SCHOOL_CODE
    )


def count_age_bands_in_grade(enrollment: DataFrame, grade: int = 1) -> DataFrame:
    """Rank a grade's age bands by row count. Rare bands suggest data entry errors."""
    grade_rows = drop_nulls(enrollment, "fasciaeta").filter(F.col("annocorso") == grade)
    band_counts = grade_rows.groupBy("fasciaeta").agg(F.count("*").alias("row_count"))
    return rank_categories(band_counts, F.desc("row_count"), "fasciaeta")


def find_grain_duplicates(enrollment: DataFrame) -> DataFrame:
    """Find duplicate ``GRAIN`` keys. A single distinct student count suggests a repeated row."""
    groups = enrollment.groupBy(*GRAIN).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("alunni").alias("different_counts"),
        total("alunni").alias("students"),
        F.min(LINE_NO).alias("first_line_no"),
    )
    return groups.filter(F.col("row_count") > 1)


def yearly_students(enrollment: DataFrame, *keys: str) -> DataFrame:
    """Sum ``students`` by school, ``start_year`` and any additional keys."""
    valid_rows = drop_nulls(enrollment, "annoscolastico", SCHOOL_CODE, *keys)
    year = start_year("annoscolastico").alias("start_year")
    return valid_rows.groupBy(SCHOOL_CODE, year, *keys).agg(
        total("alunni").alias("students")
    )


def year_over_year_growth(enrollment: DataFrame) -> DataFrame:
    """Compute each school's year-over-year growth, which is null if the previous year is missing."""
    prev_year_window = (
        Window.partitionBy(SCHOOL_CODE).orderBy("start_year").rangeBetween(-1, -1)
    )
    return (
        yearly_students(enrollment)
        .withColumn("previous_students", F.sum("students").over(prev_year_window))
        .withColumn("student_change", F.col("students") - F.col("previous_students"))
        .withColumn(
            "change_pct",
            percent("student_change", positive_or_null("previous_students")),
        )
    )


def cohort_progression(enrollment: DataFrame, registry: DataFrame) -> DataFrame:
    """Compare classes with the same school's next grade a year later, aggregated by province."""
    cohort = F.col("start_year").cast("bigint") - F.col("annocorso")
    cohort_window = Window.partitionBy(SCHOOL_CODE, "ordinescuola", cohort)
    next_year_window = cohort_window.orderBy("start_year").rangeBetween(1, 1)
    transitions = (
        yearly_students(enrollment, "ordinescuola", "annocorso")
        .withColumn("next_students", F.sum("students").over(next_year_window))
        .filter(F.col("next_students").isNotNull())
    )
    return (
        with_province(transitions, deduplicate_registry(registry, "provincia"))
        .groupBy("provincia", "ordinescuola", "start_year", "annocorso")
        .agg(
            F.count("*").alias("classes"),
            F.sum("students").alias("students"),
            F.sum("next_students").alias("next_students"),
        )
        .withColumn(
            "progression_pct", percent("next_students", positive_or_null("students"))
        )
    )


def forecast_enrollment(enrollment: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit a least-squares line to each school's yearly totals and extrapolate one year ahead."""
    trend = LinearFit("start_year", "students")
    next_year = F.max("start_year") + 1
    return (
        yearly_students(drop_nulls(enrollment, "alunni"))
        .groupBy(SCHOOL_CODE)
        .agg(
            F.count("*").cast("int").alias("years_seen"),
            _flush_to_zero(trend.slope()).alias("slope"),
            next_year.alias("forecast_year"),
            _flush_to_zero(F.greatest(trend.at(next_year), F.lit(0.0))).alias(
                "forecast_students"
            ),
        )
        .filter(F.col("years_seen") >= min_years)
    )


def _flush_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) < 1e-9, 0.0).otherwise(value)


def restatement_changes(enrollment: DataFrame, feed: DataFrame) -> DataFrame:
    """Diff per-school student totals between the extract and the feed, for the years both cover.

    Previews the effect of overwriting those years. Each differing school is marked ``added``,
    ``dropped`` or ``changed``.
    """
    year_col = "annoscolastico"
    feed_records = feed.select("record_id", year_col, SCHOOL_CODE, "alunni").distinct()
    years = distinct_keys(feed, year_col).join(
        distinct_keys(enrollment, year_col), year_col
    )
    shared_years = materialize(years)

    def sum_by_school(df: DataFrame, output_col: str) -> DataFrame:
        in_shared_years = lookup_join(df, shared_years, year_col, "left_semi")
        return sum_students_by(
            in_shared_years, year_col, SCHOOL_CODE
        ).withColumnRenamed("students", output_col)

    old = F.col("students")
    new = F.col("restated_students")
    outcome = (
        F.when(old.isNull(), "added").when(new.isNull(), "dropped").otherwise("changed")
    )
    return (
        sum_by_school(enrollment, "students")
        .join(
            sum_by_school(feed_records, "restated_students"),
            [year_col, SCHOOL_CODE],
            "full",
        )
        .filter(~old.eqNullSafe(new))
        .withColumns(
            {
                "student_change": F.zeroifnull(new) - F.zeroifnull(old),
                "outcome": outcome,
            }
        )
    )
