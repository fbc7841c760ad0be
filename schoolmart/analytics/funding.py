"""EU funding allocation and absorption, computed from raw project and cost rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmart.analytics.enrollment import sum_students_by
from schoolmart.analytics.registry import deduplicate_registry
from schoolmart.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    sum_money,
    percent,
    positive_or_null,
    safe_divide,
    total,
)
from schoolmart.operators.frames import union_all, drop_nulls
from schoolmart.operators.numbering import number_sorted
from schoolmart.sources.extracts import SCHOOL_CODE

APPLICATION_CODE = "codice_candidatura"
AUTHORISED_AMOUNT = "importo_autorizzato"
INSTITUTE_CODE = "codice_istituto_attualizzato"


def funding_funnel(projects: DataFrame) -> DataFrame:
    """Sum authorised, disbursed, certified and reported amounts by funding call and status."""
    stage_cols = {
        "disbursed": "importo_erogato",
        "certified": "importo_certificato",
        "reported": "importo_rendicontato_ue",
    }
    call_totals = projects.groupBy(
        "tipo_fondo", "anno_avviso", "codice_avviso", "stato_candidatura"
    ).agg(
        F.count_distinct(APPLICATION_CODE).alias("applications"),
        sum_money(AUTHORISED_AMOUNT).alias("authorised"),
        *[
            sum_money(amount_col).alias(stage)
            for stage, amount_col in stage_cols.items()
        ],
    )
    return call_totals.withColumns(
        {
            f"{stage}_pct": percent(stage, positive_or_null("authorised"))
            for stage in stage_cols
        }
    )


def cost_item_absorption(cost_lines: DataFrame) -> DataFrame:
    """Compute the certified share of each cost item's budget, using revised amounts where present."""
    group_cols = ["tipo_fondo", "descrizione_area_territoriale", "codice_voce_costo"]
    item_totals = cost_lines.groupBy(*group_cols).agg(
        F.count_distinct(APPLICATION_CODE).alias("applications"),
        sum_money(AUTHORISED_AMOUNT).alias("authorised"),
        sum_money(F.coalesce("importo_rimodulato", AUTHORISED_AMOUNT)).alias("budget"),
        sum_money("importo_certificato").alias("certified"),
    )
    return item_totals.withColumn(
        "certified_pct", percent("certified", positive_or_null("budget"))
    )


def cost_reconciliation(projects: DataFrame, cost_lines: DataFrame) -> DataFrame:
    """Reconcile each application's cost lines against its project total, to the cent.

    The two tables are unioned and summed in a single aggregation to avoid a join.
    """
    amount = F.zeroifnull(AUTHORISED_AMOUNT)
    project_rows = projects.select(APPLICATION_CODE, amount.alias("project"))
    cost_rows = cost_lines.select(APPLICATION_CODE, amount.alias("cost"))
    applications = (
        drop_nulls(union_all([project_rows, cost_rows]), APPLICATION_CODE)
        .groupBy(APPLICATION_CODE)
        .agg(
            F.count("project").alias("project_rows"),
            F.count("cost").alias("cost_rows"),
            F.sum("project").alias("project_amount"),
            F.sum("cost").alias("cost_amount"),
        )
    )
    difference = (F.col("project_amount") - F.col("cost_amount")).cast(MONEY_TOTAL_TYPE)
    outcome = (
        F.when(F.col("project_rows") == 0, "no_project")
        .when(F.col("cost_rows") == 0, "no_cost_lines")
        .when(difference == 0, "balanced")
        .otherwise("mismatch")
    )
    return applications.withColumns({"difference": difference, "outcome": outcome})


def fund_concentration(projects: DataFrame) -> DataFrame:
    """Rank institutes by authorised amount within each fund, with cumulative sum and share.

    There are only a few funds, so a window partitioned by fund would run on only a few tasks. A
    distributed sort spreads the work across all tasks instead.
    """
    institutes = (
        drop_nulls(projects, "tipo_fondo", INSTITUTE_CODE)
        .filter(F.col(AUTHORISED_AMOUNT) > 0)
        .groupBy("tipo_fondo", F.col(INSTITUTE_CODE).alias("institute_code"))
        .agg(sum_money(AUTHORISED_AMOUNT).alias("authorised"))
    )
    order_by = [F.desc("authorised"), "institute_code"]
    ranked = number_sorted(
        institutes, order_by, "rank_no", ["tipo_fondo"], accumulate=["authorised"]
    )
    # Whole cents are exactly representable as doubles, so the final cumulative share is exactly 100.
    cents = [
        F.col(name) * 100 for name in ("cumulative_authorised", "overall_authorised")
    ]
    return ranked.select(
        *institutes.columns,
        "rank_no",
        F.col("cumulative_authorised").cast(MONEY_TOTAL_TYPE),
        percent(*cents).alias("cumulative_pct"),
    )


def funds_per_student(
    enrollment: DataFrame, registry: DataFrame, projects: DataFrame
) -> DataFrame:
    """Divide each institute's funding across all years by its student count in the latest year.

    A school with no known parent institute is treated as its own institute.
    """
    latest_year = enrollment.agg(F.max("annoscolastico")).scalar()
    schools = sum_students_by(
        enrollment.filter(F.col("annoscolastico") == latest_year), SCHOOL_CODE
    )
    institute_lookup = deduplicate_registry(registry, "codiceistitutoriferimento")
    student_rows = schools.join(institute_lookup, SCHOOL_CODE, "left").select(
        F.coalesce("codiceistitutoriferimento", SCHOOL_CODE).alias("institute_code"),
        "students",
    )
    funding_rows = drop_nulls(projects, INSTITUTE_CODE).select(
        F.col(INSTITUTE_CODE).alias("institute_code"), AUTHORISED_AMOUNT
    )
    return (
        union_all([student_rows, funding_rows])
        .groupBy("institute_code")
        .agg(
            F.count("students").alias("schools"),
            total("students").alias("students"),
            F.count_if(F.col("students").isNull()).alias("project_rows"),
            sum_money(AUTHORISED_AMOUNT).alias("authorised"),
        )
        .withColumn(
            "authorised_per_student",
            safe_divide("authorised", positive_or_null("students")),
        )
    )
