"""The four analytical views of the warehouse and the rankings used to sanity-check a load.

Facts are aggregated before they are joined to a dimension. A school or province with a large share
of the rows is therefore reduced by map-side aggregation and cannot skew a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmart.functions.arithmetic import RATE_TYPE, rounded_ratio
from schoolmart.operators.ranking import top_k
from schoolmart.warehouse.store import Warehouse
from schoolmart.warehouse.tables import (
    DIM_PROVINCE,
    DIM_SCHOOL,
    FACT_ENROLLMENT,
    FACT_EU_PROJECTS,
    FACT_STAFF,
    TABLES,
)

# View names exposed to SQL clients.
TEACHERS_VIEW = "view_docenti_per_provincia"
STUDENTS_VIEW = "view_alunni_per_scuola"
FUNDS_VIEW = "view_fondi_eu_per_area"
RATIO_VIEW = "view_ratio_studenti_docenti"
VIEWS = (TEACHERS_VIEW, STUDENTS_VIEW, FUNDS_VIEW, RATIO_VIEW)

YEAR = "anno_scolastico"
LOCATION_COLUMNS = ("provincia", "regione", "area_geografica")


def school_totals(
    enrollment_df: DataFrame, schools_df: DataFrame, *grain: str
) -> DataFrame:
    """Sum ``numero_alunni`` by school and ``grain``, then inner join the school attributes.

    Forces a sort-merge join: Spark would underestimate the size of a few columns of the compressed
    dimension and broadcast millions of schools.
    """
    totals_df = enrollment_df.groupBy(DIM_SCHOOL.key, *grain).agg(
        F.sum("numero_alunni").alias("numero_alunni")
    )
    return totals_df.join(schools_df.hint("merge"), DIM_SCHOOL.key)


def teachers_by_province(staff_df: DataFrame, provinces_df: DataFrame) -> DataFrame:
    """Aggregate teachers by province and year. The female share is an unweighted mean over rows."""
    female_share_bps = F.rint(F.col("perc_femmine") * 100).cast("bigint")
    measures = {
        "totale_docenti": F.sum("totale_docenti"),
        "totale_femmine": F.sum("docenti_femmine"),
        "totale_maschi": F.sum("docenti_maschi"),
        "media_perc_femmine": rounded_ratio(
            F.sum(female_share_bps), F.count(female_share_bps) * 100
        ),
    }
    totals_df = staff_df.groupBy("provincia", YEAR).agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )
    return totals_df.join(provinces_df, "provincia", "left").select(
        *LOCATION_COLUMNS, YEAR, *measures
    )


def students_by_school(yearly_totals_df: DataFrame) -> DataFrame:
    """Select student counts and school name, location and type from yearly :func:`school_totals`."""
    return yearly_totals_df.select(
        "codice_scuola",
        "denominazione_scuola",
        *LOCATION_COLUMNS,
        "tipologia_grado",
        YEAR,
        F.col("numero_alunni").alias("totale_alunni"),
    )


def eu_funds_by_area(projects_df: DataFrame) -> DataFrame:
    """Aggregate project and school counts, amounts and unweighted mean rates by fund, area and year."""
    amount_sums = [
        F.sum(f"importo_{stage}").alias(f"totale_{stage}")
        for stage in ("autorizzato", "erogato", "certificato")
    ]
    mean_rates = [
        rounded_ratio(F.sum(rate), F.count(rate)).cast(RATE_TYPE).alias(f"media_{rate}")
        for rate in FACT_EU_PROJECTS.computed
    ]
    return projects_df.groupBy(
        "tipo_fondo", "descrizione_area_territoriale", "anno_avviso"
    ).agg(
        F.count_distinct("codice_progetto").alias("numero_progetti"),
        F.count_distinct("codice_istituto_attualizzato").alias("numero_scuole"),
        *amount_sums,
        *mean_rates,
    )


def student_teacher_ratio(
    students_view_df: DataFrame, staff_df: DataFrame
) -> DataFrame:
    """Students per teacher by the schools' place and year.

    Teachers are known by province only. A province that the registry spells with several regions
    has several rows, each with all its teachers, so ``totale_docenti`` must not be summed.
    """
    students_df = students_view_df.groupBy(*LOCATION_COLUMNS, YEAR).agg(
        F.sum("totale_alunni").alias("totale_studenti")
    )
    teachers_df = staff_df.groupBy("provincia", YEAR).agg(
        F.sum("totale_docenti").alias("totale_docenti")
    )
    ratio = rounded_ratio("totale_studenti", "totale_docenti")
    return students_df.join(teachers_df, ["provincia", YEAR], "left").select(
        *students_df.columns, "totale_docenti", ratio.alias("ratio_studenti_docenti")
    )


def top_areas_by_teachers(teachers_view_df: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` macro-areas by teacher count across all years."""
    areas_df = teachers_view_df.groupBy("area_geografica").agg(
        F.sum("totale_docenti").alias("totale_docenti")
    )
    return top_k(areas_df, k, F.desc("totale_docenti"), "area_geografica")


def top_levels_by_students(enrollment_df: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` school levels by student count across all years."""
    levels_df = enrollment_df.groupBy("ordine_scuola").agg(
        F.sum("numero_alunni").alias("totale_studenti")
    )
    return top_k(levels_df, k, F.desc("totale_studenti"), "ordine_scuola")


def top_province_years(teachers_view_df: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` province-year pairs by teacher count. A province may repeat."""
    province_years_df = teachers_view_df.select(
        "provincia", YEAR, "totale_docenti", "media_perc_femmine"
    )
    return top_k(province_years_df, k, F.desc("totale_docenti"), "provincia", YEAR)


def get_relations(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the dimensions, facts and views, in that order, keyed by name."""
    table_dfs = {table: warehouse.read(table) for table in TABLES}
    students_df = students_by_school(
        school_totals(table_dfs[FACT_ENROLLMENT], table_dfs[DIM_SCHOOL], YEAR)
    )
    return {
        **{table.name: df for table, df in table_dfs.items()},
        TEACHERS_VIEW: teachers_by_province(
            table_dfs[FACT_STAFF], table_dfs[DIM_PROVINCE]
        ),
        STUDENTS_VIEW: students_df,
        FUNDS_VIEW: eu_funds_by_area(table_dfs[FACT_EU_PROJECTS]),
        RATIO_VIEW: student_teacher_ratio(students_df, table_dfs[FACT_STAFF]),
    }
