"""Teacher gender and age queries over the raw staff extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schoolmart.analytics import workforce
from schoolmart.sources.extracts import STAFF


def national_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national teacher counts by gender and the female share."""
    return workforce.gender_totals(STAFF.read(spark, data_dir))


def gender_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank school levels by share of female teachers, including the national share."""
    return workforce.gender_by_level(STAFF.read(spark, data_dir))


def gender_by_post_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of female teachers in ordinary and special-needs posts."""
    return workforce.gender_by_post_type(STAFF.read(spark, data_dir))


def gender_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teacher counts by gender and the female share for each province."""
    return workforce.gender_by(STAFF.read(spark, data_dir), "provincia")


def sex_ratio_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of female teachers per 100 male teachers in each age band."""
    return workforce.sex_ratio_by_age(STAFF.read(spark, data_dir))


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all reported age bands by headcount, with female share and share of all teachers."""
    return workforce.age_distribution(STAFF.read(spark, data_dir))


def age_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age pyramid and age shares for the four standard bands, youngest first."""
    return workforce.age_pyramid(STAFF.read(spark, data_dir))


def high_female_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 provinces by female share among those above 85%."""
    return workforce.high_female_provinces(STAFF.read(spark, data_dir))


def low_female_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all provinces with a female share below 78%."""
    return workforce.low_female_provinces(STAFF.read(spark, data_dir))


def smallest_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 provinces with the fewest teachers."""
    return workforce.smallest_provinces(STAFF.read(spark, data_dir))


def largest_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 provinces by teacher count, with provincial and national female shares."""
    return workforce.largest_provinces(STAFF.read(spark, data_dir))


def workforce_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provinces per year by share of teachers over 54, with the young-to-old ratio."""
    return workforce.workforce_ageing(STAFF.read(spark, data_dir))


def province_workforce_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group provinces into four clusters by teacher age and gender profile."""
    return workforce.cluster_provinces(STAFF.read(spark, data_dir))
