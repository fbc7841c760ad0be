"""Referential integrity checks between a fact table and its dimension.

Keys are compared exactly and null keys never match. Either side may contain duplicate keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmart.functions.arithmetic import percent, total
from schoolmart.operators.dedupe import distinct_keys
from schoolmart.operators.joins import lookup_join, exclude_known_keys

# Loss percentages above these thresholds are classified as high and medium severity respectively.
HIGH_LOSS_PCT = 5
MEDIUM_LOSS_PCT = 1


def matched_rows(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the fact rows whose key is in the dimension."""
    return lookup_join(fact, distinct_keys(dimension, key), key, "left_semi")


def orphan_rows(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the fact rows whose key is null or not in the dimension."""
    return lookup_join(fact, distinct_keys(dimension, key), key, "left_anti")


def missing_keys(
    fact: DataFrame, dimension: DataFrame, key: str, *measures: Column
) -> DataFrame:
    """Return one row per fact key missing from the dimension, with optional aggregates."""
    non_null_df = fact.filter(F.col(key).isNotNull())
    agg_df = (
        non_null_df.groupBy(key).agg(*measures)
        if measures
        else distinct_keys(fact, key)
    )
    return exclude_known_keys(agg_df, distinct_keys(dimension, key), key)


def key_coverage(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return one row with the distinct counts of fact, dimension, common and missing keys."""
    fact_keys = distinct_keys(fact, key).withColumn("in_fact", F.lit(True))
    dimension_keys = distinct_keys(dimension, key).withColumn(
        "in_dimension", F.lit(True)
    )
    counts = fact_keys.join(dimension_keys, key, "full").agg(
        F.count("in_fact").alias("fact_keys"),
        F.count("in_dimension").alias("dimension_keys"),
        F.count_if(F.col("in_fact") & F.col("in_dimension")).alias("common_keys"),
        F.count_if(F.col("in_dimension").isNull()).alias("missing_keys"),
    )
    return counts.withColumn("passed", F.col("missing_keys") == 0)


def flag_orphans(agg_df: DataFrame, known_keys: DataFrame, key: str) -> DataFrame:
    """Flag per-key aggregates as ``orphan`` if their key is not in the distinct ``known_keys``."""
    return agg_df.join(
        known_keys.withColumn("orphan", F.lit(False)), key, "left"
    ).fillna({"orphan": True})


def classify_loss_severity(pct_lost: Column) -> Column:
    """Classify a loss percentage as ``high``, ``medium`` or ``low``; null counts as low."""
    return (
        F.when(pct_lost > HIGH_LOSS_PCT, "high")
        .when(pct_lost > MEDIUM_LOSS_PCT, "medium")
        .otherwise("low")
    )


def orphan_impact(
    fact: DataFrame, dimension: DataFrame, key: str, measure: str
) -> DataFrame:
    """Return one row showing how much of a measure would be lost by dropping orphan rows."""
    agg_df = fact.groupBy(key).agg(F.sum(measure).alias(measure))
    totals = flag_orphans(agg_df, distinct_keys(dimension, key), key).agg(
        total(measure).alias("total"),
        total(F.when(~F.col("orphan"), F.col(measure))).alias("matched"),
        total(F.when(F.col("orphan"), F.col(measure))).alias("orphaned"),
    )
    pct_orphaned = percent("orphaned", "total")
    return totals.withColumns(
        {
            "pct_matched": percent("matched", "total"),
            "pct_orphaned": pct_orphaned,
            "severity": classify_loss_severity(pct_orphaned),
        }
    )
