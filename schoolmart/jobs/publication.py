"""Verify a published warehouse by querying its catalog objects in SQL, as a client would."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schoolmart.functions.geography import NOT_AVAILABLE
from schoolmart.operators.frames import union_with_label
from schoolmart.warehouse import views
from schoolmart.warehouse.tables import FACT_ENROLLMENT, TABLES

CONTENTS_SCHEMA = (
    "object_name string, row_count bigint, total bigint, unplaced_students bigint"
)

# The column summed to produce each view's control total.
VIEW_MEASURES = {
    views.TEACHERS_VIEW: "totale_docenti",
    views.STUDENTS_VIEW: "totale_alunni",
    views.FUNDS_VIEW: "numero_progetti",
    views.RATIO_VIEW: "totale_studenti",
}


def summarise_catalog(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count, control total and students without a province per table and view."""
    measures = {FACT_ENROLLMENT.name: "numero_alunni", **VIEW_MEASURES}

    def summarise_object(name: str) -> DataFrame:
        total_expr = no_province_expr = "CAST(NULL AS BIGINT)"
        if name in measures:
            total_expr = f"sum({measures[name]})"
        if name in (views.STUDENTS_VIEW, views.RATIO_VIEW):
            no_province_expr = f"coalesce({total_expr} FILTER (WHERE provincia = '{NOT_AVAILABLE}'), 0)"
        return spark.sql(
            f"SELECT count(*) AS row_count, {total_expr} AS total, {no_province_expr} AS unplaced_students"
            f" FROM `{database}`.{name}"
        )

    object_names = [*(table.name for table in TABLES), *views.VIEWS]
    return union_with_label(
        "object_name", {name: summarise_object(name) for name in object_names}
    )
