"""End-to-end pipeline from the three raw CSV extracts to a queryable warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmart import scratch
from schoolmart.analytics.workforce import MEN, WOMEN
from schoolmart.functions.arithmetic import positive_or_null, safe_divide, total
from schoolmart.jobs import (
    registry_repair,
    staff_analysis,
    warehouse_load,
    warehouse_reset,
)
from schoolmart.jobs.csv_layout import raw_path
from schoolmart.jobs.reporting import log
from schoolmart.operators.frames import union_all, drop_nulls
from schoolmart.sources.csv_binding import cast_integer_columns
from schoolmart.sources.csv_folder import scan_extract
from schoolmart.sources.extracts import (
    ACTIVE_FLAG,
    ENROLLMENT,
    INACTIVE,
    STAFF,
    Extract,
)
from schoolmart.warehouse import views
from schoolmart.warehouse.store import Warehouse
from schoolmart.warehouse.tables import (
    DIM_PROVINCE,
    DIM_SCHOOL,
    FACT_ENROLLMENT,
    FACT_STAFF,
)


class StageError(RuntimeError):
    """Raised when a pipeline stage fails. Downstream stages are not run."""

    def __init__(self, stage: str) -> None:
        super().__init__(f"Stage '{stage}' failed; the later stages were not run.")
        self.stage = stage


def run(
    warehouse: Warehouse,
    raw_folder: str,
    output_folder: str,
    multiline: bool = True,
    gzip: bool = False,
) -> DataFrame:
    """Clean the extracts, reset the warehouse, load it and publish its views.

    The warehouse is not modified until both cleaning jobs have succeeded. Set ``gzip`` to compress
    the cleaned files. Returns the result of :func:`reconcile`.
    """
    spark = warehouse.spark
    cleaning_args = (spark, raw_folder, output_folder, multiline, gzip)
    stages = {
        "staff analysis": lambda: staff_analysis.run(*cleaning_args),
        "registry repair": lambda: registry_repair.run(*cleaning_args),
        "warehouse reset": lambda: warehouse_reset.run(warehouse),
        "warehouse load": lambda: warehouse_load.run(warehouse, output_folder),
    }
    for stage, run_stage in stages.items():
        log.info("Starting %s", stage)
        try:
            run_stage()
        except Exception as error:
            log.error("Stage '%s' failed: %s", stage, error)
            raise StageError(stage) from error

    def read_raw(extract: Extract) -> DataFrame:
        path = raw_path(raw_folder, extract)
        records = scan_extract(spark, path, extract, multiline, numbered=False)
        return cast_integer_columns(records, extract)

    return scratch.computed(
        spark, lambda: reconcile(warehouse, read_raw(STAFF), read_raw(ENROLLMENT))
    )


def reconcile(
    warehouse: Warehouse, staff: DataFrame, enrollment: DataFrame
) -> DataFrame:
    """Compare student and teacher totals between the raw extracts and the warehouse, per school year."""
    year = F.col("annoscolastico").alias(views.YEAR)
    schools = views.school_totals(
        warehouse.read(FACT_ENROLLMENT), warehouse.read(DIM_SCHOOL), views.YEAR
    )
    provinces = views.teachers_by_province(
        warehouse.read(FACT_STAFF), warehouse.read(DIM_PROVINCE)
    )
    combined_counts = union_all(
        [
            enrollment.select(year, "alunni"),
            staff.select(year, MEN, WOMEN),
            schools.select(views.YEAR, "numero_alunni", ACTIVE_FLAG),
            provinces.select(views.YEAR, "totale_docenti"),
        ]
    )
    placeholder_students = F.when(
        F.col(ACTIVE_FLAG) == INACTIVE, F.col("numero_alunni")
    )
    yearly_totals = (
        drop_nulls(combined_counts, views.YEAR)
        .groupBy(views.YEAR)
        .agg(
            total("alunni").alias("raw_students"),
            total("numero_alunni").alias("loaded_students"),
            total(placeholder_students).alias("placeholder_students"),
            (total(MEN) + total(WOMEN)).alias("raw_teachers"),
            total("totale_docenti").alias("loaded_teachers"),
        )
    )
    students_per_teacher = safe_divide(
        "loaded_students", positive_or_null("loaded_teachers")
    )
    return yearly_totals.withColumn("students_per_teacher", students_per_teacher)
