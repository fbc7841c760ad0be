"""Infer student transfers from closed schools by comparing two census counts of the same classes.

When a school closes, most of its students move to one school of the same level and district. That
school's counts by grade and sex increase by the closed school's counts. Other schools may also
grow, but their gains do not match this distribution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmart.functions.geography import strip_whitespace
from schoolmart.operators.dedupe import deduplicate_by_key
from schoolmart.operators.frames import drop_nulls
from schoolmart.operators.joins import lookup_join
from schoolmart.scratch import materialize
from schoolmart.sources.extracts import SCHOOL_CODE

# Minimum fit for a high-confidence match, and minimum absorbed share for a medium-confidence one.
HIGH_FIT_THRESHOLD = 0.9
MEDIUM_SHARE_THRESHOLD = 0.5

_DISTRICT = "codice_distretto"
_CLASS_KEYS = ["ordinescuola", "annocorso", "sesso"]


def trace_transfers(census: DataFrame) -> DataFrame:
    """Return one row per school that had students at the first count and none at the second.

    ``absorbed_share`` is the fraction of its students matched by gains in the successor's
    corresponding classes. ``fit`` is the fraction of the sum of squared class sizes explained by
    those gains; it is low if the successor also absorbed other students. The successor is null
    if no candidate reaches ``MEDIUM_SHARE_THRESHOLD``.
    """
    classes = materialize(_aggregate_class_counts(census))
    schools = materialize(
        classes.groupBy(SCHOOL_CODE).agg(
            F.mode(_DISTRICT, True).alias(_DISTRICT),
            F.sum("before").alias("students"),
            F.sum(_square_as_decimal(F.col("before"))).alias("squares"),
            (F.sum("after") == 0).alias("closed"),
        )
    )
    classes = lookup_join(classes.drop(_DISTRICT), schools, SCHOOL_CODE)
    closed_classes = classes.filter("closed AND before > 0").withColumn(
        "moved", F.col("before")
    )
    growing_classes = classes.filter("after > before").withColumn(
        "moved", F.expr("after - before")
    )

    scored = _score_candidates(closed_classes, growing_classes)
    candidates = scored.filter(F.col("absorbed_share") >= MEDIUM_SHARE_THRESHOLD)
    order_by = [F.desc("fit"), F.desc("absorbed_share"), "successor_code"]
    confidence = F.when(F.col("fit") >= HIGH_FIT_THRESHOLD, "high").otherwise("medium")
    best_matches = deduplicate_by_key(candidates, SCHOOL_CODE, *order_by).withColumn(
        "confidence", confidence
    )
    closed_schools = schools.filter("closed AND students > 0").drop("closed", "squares")
    return closed_schools.join(best_matches, SCHOOL_CODE, "left")


def _aggregate_class_counts(census: DataFrame) -> DataFrame:
    """Return before and after counts per class, normalising text keys and collapsing duplicates."""
    text_cols = [SCHOOL_CODE, "ordinescuola", "sesso"]
    normalised = census.withColumns(
        {name: strip_whitespace(F.upper(name)) for name in text_cols}
    )
    count_cols = {"before": "alunni_prima", "after": "alunni_dopo"}
    return (
        drop_nulls(normalised, SCHOOL_CODE, *_CLASS_KEYS, "alunni_prima")
        .groupBy(SCHOOL_CODE, F.concat_ws("/", *_CLASS_KEYS).alias("class"))
        .agg(
            F.min(_DISTRICT).alias(_DISTRICT),
            *[
                F.greatest(F.max(source_col), F.lit(0)).cast("bigint").alias(name)
                for name, source_col in count_cols.items()
            ],
        )
    )


def _square_as_decimal(count: Column) -> Column:
    """Square a count and cast it to decimal, so that sums are exact and equal fits tie exactly."""
    return (count * count).cast("decimal(20,0)")


def _score_candidates(
    closed_classes: DataFrame, growing_classes: DataFrame
) -> DataFrame:
    """Score each closed school against every school in its district that grew in a matching class.

    Classes with no gain contribute to neither score, so an inner join on district and class suffices.
    """
    gains = growing_classes.select(_DISTRICT, "class", SCHOOL_CODE, "moved")
    gains = gains.toDF(_DISTRICT, "class", "successor_code", "gain")
    moved = F.col("moved")
    gain = F.col("gain")
    total_squares = F.col("squares")
    explained_squares = F.sum(
        _square_as_decimal(moved) - _square_as_decimal(moved - gain)
    )
    residual_ratio = (total_squares - explained_squares).cast(
        "double"
    ) / total_squares.cast("double")
    return (
        closed_classes.join(gains, [_DISTRICT, "class"])
        .groupBy(SCHOOL_CODE, "successor_code", "students", "squares")
        .agg(
            (F.sum(F.least(moved, gain)) / F.col("students")).alias("absorbed_share"),
            F.greatest(1 - residual_ratio, F.lit(0.0)).alias("fit"),
        )
        .drop("students", "squares")
    )
