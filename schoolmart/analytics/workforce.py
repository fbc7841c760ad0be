"""Gender and age analyses of the teaching workforce, computed from raw staff rows.

Percentages are ratios of sums. A null count is ignored without excluding the row's other count.
Each analysis aggregates once, so later steps process only one row per level, age band or province.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolmart.functions.arithmetic import as_column, percent, positive_or_null, total
from schoolmart.operators.frames import drop_nulls
from schoolmart.operators.kmeans import kmeans
from schoolmart.operators.ranking import rank_categories, top_k

MEN = "docentititolarimaschi"
WOMEN = "docentititolarifemmine"

# The four standard age bands of teachers, youngest first.
AGE_BANDS = ("FINO A 34", "TRA 35 E 44", "TRA 45 E 54", "OLTRE 54")


def row_metrics(
    men: Column | str = MEN, women: Column | str = WOMEN
) -> dict[str, Column]:
    """Return the row-level total and unrounded female share. Both are null if either count is null."""
    teacher_count = as_column(men).cast("bigint") + as_column(women)
    return {
        "totale_docenti": teacher_count,
        "pct_female": percent(women, teacher_count),
    }


def gender_totals(staff: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``men``, ``women``, ``total`` and ``pct_female`` by ``keys``, or nationally if none."""
    return (
        staff.groupBy(*keys)
        .agg(total(MEN).alias("men"), total(WOMEN).alias("women"))
        .withColumn("total", F.col("men") + F.col("women"))
        .withColumn("pct_female", percent("women", "total"))
    )


def gender_by(staff: DataFrame, key: str) -> DataFrame:
    """Return :func:`gender_totals` for each non-null value of the ``key`` column."""
    return gender_totals(staff.filter(F.col(key).isNotNull()), key)


def _grand_total(measure: str) -> Column:
    return F.sum(measure).over(Window.partitionBy())


def _gender_with_national_share(staff: DataFrame, key: str) -> DataFrame:
    """Return :func:`gender_by` plus ``national_pct``, which also counts rows with a null key."""
    national_pct = percent(_grand_total("women"), _grand_total("total"))
    groups = gender_totals(staff, key).withColumn("national_pct", national_pct)
    return groups.filter(F.col(key).isNotNull())


def gender_by_level(staff: DataFrame) -> DataFrame:
    """Rank school levels by descending female share, and include the national share."""
    levels = _gender_with_national_share(staff, "ordinescuola")
    return rank_categories(levels, F.desc("pct_female"), "ordinescuola")


def gender_by_post_type(staff: DataFrame) -> DataFrame:
    """Rank post types (ordinary and special-needs) by descending female share."""
    return rank_categories(
        gender_by(staff, "tipoposto"), F.desc("pct_female"), "tipoposto"
    )


def sex_ratio_by_age(staff: DataFrame) -> DataFrame:
    """Rank age bands by ascending number of women per 100 men."""
    bands = gender_by(staff, "fasciaeta").drop("pct_female")
    bands = bands.withColumn("women_per_100_men", percent("women", "men"))
    return rank_categories(bands, F.asc_nulls_last("women_per_100_men"), "fasciaeta")


def age_distribution(staff: DataFrame) -> DataFrame:
    """Rank age bands by descending headcount, with their female share and share of all teachers."""
    bands = gender_by(staff, "fasciaeta")
    bands = bands.withColumn("pct_of_total", percent("total", _grand_total("total")))
    return rank_categories(bands, F.desc("total"), "fasciaeta")


def age_pyramid(staff: DataFrame, bands: tuple[str, ...] = AGE_BANDS) -> DataFrame:
    """Return population pyramid data with one row per band, numbered in the order of ``bands``.

    ``men_k`` and ``women_k`` are in thousands, with ``men_k`` negated for plotting. Other bands
    are excluded, and a band with no input rows has null measures.
    """
    band_order = staff.sparkSession.tvf.posexplode(F.lit(list(bands))).select(
        (F.col("pos") + 1).alias("sort_no"), F.col("col").alias("fasciaeta")
    )
    band_totals = gender_by(staff.filter(F.col("fasciaeta").isin(*bands)), "fasciaeta")
    return band_order.join(band_totals, "fasciaeta", "left").select(
        *band_order.columns,
        "men",
        "women",
        "total",
        percent("total", _grand_total("total")).alias("pct_of_listed"),
        (-F.col("men") / 1000).alias("men_k"),
        (F.col("women") / 1000).alias("women_k"),
    )


def high_female_provinces(
    staff: DataFrame, threshold_pct: float = 85, k: int = 10
) -> DataFrame:
    """Return the top ``k`` provinces by female share among those strictly above ``threshold_pct``."""
    provinces = gender_by(staff, "provincia").filter(
        F.col("pct_female") > threshold_pct
    )
    return top_k(provinces, k, F.desc("pct_female"), "provincia")


def low_female_provinces(staff: DataFrame, threshold_pct: float = 78) -> DataFrame:
    """Rank all provinces with a female share strictly below ``threshold_pct``, highest first."""
    provinces = gender_by(staff, "provincia").filter(
        F.col("pct_female") < threshold_pct
    )
    return rank_categories(provinces, F.desc("pct_female"), "provincia")


def smallest_provinces(staff: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` provinces with the fewest teachers."""
    return top_k(gender_by(staff, "provincia"), k, "total", "provincia")


def largest_provinces(staff: DataFrame, k: int = 15) -> DataFrame:
    """Return the ``k`` provinces with the most teachers, and include the national female share."""
    largest = top_k(
        _gender_with_national_share(staff, "provincia"), k, F.desc("total"), "provincia"
    )
    total_thousands = (F.col("total") / 1000).alias("total_k")
    return largest.select(
        *largest.drop("national_pct").columns, total_thousands, "national_pct"
    )


def _aggregate_age_structure(staff: DataFrame, *keys: str) -> DataFrame:
    teacher_count = F.coalesce(MEN, F.lit(0)).cast("bigint") + F.coalesce(
        WOMEN, F.lit(0)
    )
    age_band = F.col("fasciaeta")
    return (
        drop_nulls(staff, *keys)
        .groupBy(*keys)
        .agg(
            total(teacher_count).alias("teachers"),
            total(WOMEN).alias("women"),
            total(F.when(age_band == AGE_BANDS[-1], teacher_count)).alias("over_54"),
            total(F.when(age_band == AGE_BANDS[0], teacher_count)).alias("up_to_34"),
        )
    )


def workforce_ageing(staff: DataFrame) -> DataFrame:
    """Rank provinces within each year by share of teachers over 54, and add a young-to-old ratio."""
    # Use decimal division: a double lacks the precision to order close shares in very large provinces.
    over_54 = F.col("over_54").cast("decimal(16,0)")
    exact_share = over_54 / positive_or_null("teachers").cast("decimal(21,0)")
    year_window = Window.partitionBy("annoscolastico").orderBy(
        exact_share.desc(), "provincia"
    )
    return (
        _aggregate_age_structure(staff, "annoscolastico", "provincia")
        .drop("women")
        .withColumn("pct_over_54", percent("over_54", positive_or_null("teachers")))
        .withColumn(
            "young_per_100_old", percent("up_to_34", positive_or_null("over_54"))
        )
        .withColumn("rank_no", F.row_number().over(year_window))
    )


def cluster_provinces(staff: DataFrame, k: int = 4) -> DataFrame:
    """Cluster the provinces that have teachers by gender and age profile, using k-means."""
    features = {
        "pct_female": "women",
        "pct_up_to_34": "up_to_34",
        "pct_over_54": "over_54",
    }
    profiles = (
        _aggregate_age_structure(staff, "provincia")
        .filter(F.col("teachers") > 0)
        .select(
            "provincia",
            *[
                percent(column, "teachers").alias(name)
                for name, column in features.items()
            ],
        )
    )
    return kmeans(profiles, list(features), k, "cluster_no")
