"""Precomputed tables for dashboards, built on the warehouse's facts and views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from schoolmart.functions.arithmetic import (
    sum_money,
    percent,
    positive_or_null,
    safe_divide,
    total,
)
from schoolmart.functions.geography import UNKNOWN_AREA, macro_area
from schoolmart.functions.school_year import start_year
from schoolmart.operators.frames import union_all, drop_nulls
from schoolmart.operators.joins import lookup_join, null_safe_join
from schoolmart.operators.ranking import top_k_per_group
from schoolmart.scratch import materialize
from schoolmart.sources.extracts import ACTIVE_FLAG
from schoolmart.warehouse.views import YEAR

GEO_LEVELS = ("nation", "area", "region", "province")

_AGE_BAND_PATTERN = r"\A(meno di |oltre |)([0-9]{1,2}) anni\z"


def teachers_drill_down(teachers_view: DataFrame) -> DataFrame:
    """Roll up yearly teacher counts at nation, macro-area, region and province level."""
    geo_cols = ["area_geografica", "regione", "provincia"]
    grouping_sets = [[YEAR, *geo_cols[:depth]] for depth in range(len(GEO_LEVELS))]
    depth = len(geo_cols) - F.bit_count(F.grouping_id())
    totals = teachers_view.groupingSets(grouping_sets, YEAR, *geo_cols).agg(
        F.lit(list(GEO_LEVELS))[depth].alias("geo_level"),
        F.sum("totale_maschi").alias("men"),
        F.sum("totale_femmine").alias("women"),
        F.sum("totale_docenti").alias("total"),
    )
    share = percent("women", positive_or_null("total")).alias("pct_female")
    return totals.select(YEAR, "geo_level", *geo_cols, "men", "women", "total", share)


def enrollment_cube(school_totals: DataFrame) -> DataFrame:
    """Build a cube of student totals and exact school counts over year, area, level and active flag.

    Expects school totals by year and level. ``rolled_up`` is a bitmask of the rolled-up dimensions
    (8, 4, 2 and 1, respectively). Each school has one area and one flag, so after cubing on year
    and level within each school, a plain count equals the distinct school count.
    """
    area, level = "area_geografica", "ordine_scuola"
    school_cols = ["codice_scuola", area, ACTIVE_FLAG]
    per_school = _partial_cube(school_totals, school_cols, YEAR, level).agg(
        (F.grouping(YEAR) * 8 + F.grouping(level) * 2).alias("slice"),
        F.sum("numero_alunni").alias("students"),
    )
    cells = per_school.groupBy("slice", YEAR, level, area, ACTIVE_FLAG).agg(
        F.sum("students").alias("students"), F.count("*").alias("schools")
    )
    cube = _partial_cube(cells, ["slice", YEAR, level], area, ACTIVE_FLAG).agg(
        (F.grouping(area) * 4 + F.grouping(ACTIVE_FLAG)).alias("scope"),
        F.sum("students").alias("students"),
        F.sum("schools").alias("schools"),
    )
    rolled_up = (F.col("slice") + F.col("scope")).cast("int").alias("rolled_up")
    return cube.select(rolled_up, YEAR, area, level, ACTIVE_FLAG, "students", "schools")


def _partial_cube(
    df: DataFrame, fixed_cols: list[str], dim_a: str, dim_b: str
) -> GroupedData:
    grouping_sets = [
        [*fixed_cols, *dims] for dims in ([dim_a, dim_b], [dim_a], [dim_b], [])
    ]
    return df.groupingSets(grouping_sets, *fixed_cols, dim_a, dim_b)


def top_schools_per_province(students_view: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` largest schools per province and year, with their share of its students."""
    group_cols = ["provincia", YEAR]
    school_cols = ["codice_scuola", "denominazione_scuola", "totale_alunni"]
    schools = materialize(students_view.select(*group_cols, *school_cols))
    top_schools = top_k_per_group(
        schools, k, group_cols, F.desc("totale_alunni"), "codice_scuola"
    )
    totals = schools.groupBy(*group_cols).agg(
        F.sum("totale_alunni").alias("all_students")
    )
    share = percent("totale_alunni", positive_or_null("all_students")).alias(
        "pct_of_province"
    )
    return null_safe_join(top_schools, totals, group_cols).select(
        *group_cols, "rank_no", *school_cols, share
    )


def area_scorecard(
    students_view: DataFrame,
    teachers_view: DataFrame,
    projects: DataFrame,
    schools: DataFrame,
) -> DataFrame:
    """Aggregate students, teachers and EU funding by macro-area and year, with derived ratios."""
    areas = schools.select("codice_scuola", macro_area("regione").alias("area"))
    year = start_year(YEAR).alias("start_year")
    students = students_view.select(
        macro_area("regione").alias("area"), year, "totale_alunni"
    )
    teachers = teachers_view.select(
        F.col("area_geografica").alias("area"), year, "totale_docenti"
    )
    funding = (
        projects.groupBy(
            F.col("codice_istituto_attualizzato").alias("codice_scuola"),
            F.col("anno_avviso").alias("start_year"),
        )
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("importo_autorizzato", "importo_erogato")
            ]
        )
        .join(areas, "codice_scuola", "left")
        .fillna({"area": UNKNOWN_AREA})
    )
    totals = (
        union_all([students, teachers, funding])
        .groupBy("area", "start_year")
        .agg(
            total("totale_alunni").alias("students"),
            total("totale_docenti").alias("teachers"),
            sum_money("importo_autorizzato").alias("authorised"),
            sum_money("importo_erogato").alias("disbursed"),
        )
    )
    return totals.withColumns(
        {
            "students_per_teacher": safe_divide(
                "students", positive_or_null("teachers")
            ),
            "authorised_per_student": safe_divide(
                "authorised", positive_or_null("students")
            ),
            "absorption_pct": percent("disbursed", positive_or_null("authorised")),
        }
    )


def parse_age_band(band_col: str) -> Column:
    """Parse ``N anni`` as N, ``meno di N anni`` as N - 1 and ``oltre N anni`` as N + 1."""
    qualifier, years = (
        F.regexp_extract(band_col, _AGE_BAND_PATTERN, group) for group in (1, 2)
    )
    offset = (
        F.when(qualifier == "meno di ", -1).when(qualifier == "oltre ", 1).otherwise(0)
    )
    return years.try_cast("int") + offset


def grade_delay(school_totals: DataFrame) -> DataFrame:
    """Count students below and above their grade's modal age, by province, year and level.

    Expects school totals by year, level, grade and age band. A grade's modal age is the age with
    the most students nationwide; ties go to the younger age.
    """
    group_cols = ["provincia", YEAR, "ordine_scuola"]
    grade = F.struct("ordine_scuola", "anno_corso").alias("grade")
    by_age_band = drop_nulls(school_totals, "anno_corso").groupBy(
        *group_cols, grade, "fascia_eta"
    )
    age_counts = by_age_band.agg(F.sum("numero_alunni").alias("students"))
    age_counts = drop_nulls(
        materialize(age_counts).withColumn("age", parse_age_band("fascia_eta")), "age"
    )
    modal_ages = (
        age_counts.groupBy("grade", "age")
        .agg(F.sum("students").alias("students"))
        .groupBy("grade")
        .agg(F.max_by("age", F.struct("students", -F.col("age"))).alias("usual_age"))
    )
    age = F.col("age")
    modal_age = F.col("usual_age")
    students = F.col("students")
    totals = (
        lookup_join(age_counts, modal_ages, "grade", "inner")
        .groupBy(*group_cols)
        .agg(
            F.sum(students).alias("students"),
            total(F.when(age < modal_age, students)).alias("early_students"),
            total(F.when(age > modal_age, students)).alias("late_students"),
        )
    )
    return totals.withColumn("late_pct", percent("late_students", "students"))
