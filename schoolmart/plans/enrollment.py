"""Queries for student counts and trends in the raw enrollment extract."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmart.analytics import closure_risk, enrollment
from schoolmart.jobs.reporting import log
from schoolmart.sources.extracts import ENROLLMENT, ENROLLMENT_FEED, REGISTRY


def enrollment_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total student count, used as the control total for downstream steps."""
    return enrollment.sum_students_by(ENROLLMENT.read(spark, data_dir))


def enrollment_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student count per school level, in descending order."""
    return enrollment.students_by_level(ENROLLMENT.read(spark, data_dir))


def enrollment_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student count per age band, sorted lexicographically by band."""
    return enrollment.students_by_age(ENROLLMENT.read(spark, data_dir))


def top_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten schools with the most students."""
    return enrollment.top_schools(ENROLLMENT.read(spark, data_dir))


def grade_age_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-grade rows per age band as a sanity check on the reported ages."""
    return enrollment.count_age_bands_in_grade(
        ENROLLMENT.read(spark, data_dir), grade=1
    )


def enrollment_grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys at the (year, school, level, grade, age band) grain."""
    return enrollment.find_grain_duplicates(ENROLLMENT.read(spark, data_dir))


def school_enrollment_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year enrollment change for each school."""
    return enrollment.year_over_year_growth(ENROLLMENT.read(spark, data_dir))


def enrollment_restatement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schools that the enrollment feed adds, drops or changes in previously reported years."""
    feed_df = ENROLLMENT_FEED.read(spark, data_dir)
    return enrollment.restatement_changes(ENROLLMENT.read(spark, data_dir), feed_df)


def cohort_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track cohorts into the next grade and school year to measure attrition."""
    return enrollment.cohort_progression(
        ENROLLMENT.read(spark, data_dir), REGISTRY.read(spark, data_dir)
    )


def enrollment_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per school and forecast next year, to identify declining enrollment."""
    return enrollment.forecast_enrollment(ENROLLMENT.read(spark, data_dir))


def school_closure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each school's risk of being dropped from the registry.

    The model's holdout metrics are logged and attached to the ``risk`` column as metadata.
    """
    scores_df = closure_risk.score_schools(
        ENROLLMENT.read(spark, data_dir), REGISTRY.read(spark, data_dir)
    )
    metrics = closure_risk.evaluate_held_out_auc(scores_df)
    log.info("Closure risk on held-out schools: %s", metrics)
    return scores_df.withMetadata("risk", asdict(metrics))


def school_closure_risk_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the closure model's holdout AUC with a baseline that uses only school size."""
    scores_df = school_closure_risk(spark, data_dir)
    metrics = scores_df.schema["risk"].metadata
    summary_df = scores_df.agg(
        F.count("*").alias("schools"),
        F.count_if("vanished").alias("vanished_schools"),
        F.avg("risk").alias("mean_risk"),
        *[F.lit(auc).alias(name) for name, auc in sorted(metrics.items())],
    )
    return summary_df.filter("schools > 0")
