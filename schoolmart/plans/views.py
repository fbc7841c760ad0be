"""Warehouse views and dashboard tables, computed directly from the extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schoolmart.analytics import dashboards, successors
from schoolmart.plans.registry import closed_school_successor_match
from schoolmart.scratch import materialize
from schoolmart.warehouse import views
from schoolmart.warehouse.virtual import VirtualStar


def teachers_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teacher totals by gender and the mean female share per province and school year."""
    star = VirtualStar(spark, data_dir)
    return views.teachers_by_province(star.staff(), star.provinces())


def students_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return student totals per school and school year, with the school name, location and type."""
    return views.students_by_school(
        VirtualStar(spark, data_dir).school_totals(views.YEAR)
    )


def eu_funds_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate EU projects, schools, amounts and mean absorption by fund, funding zone and year."""
    star = VirtualStar(spark, data_dir)
    return views.eu_funds_by_area(star.projects(star.schools()))


def student_teacher_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students per teacher for each province and school year."""
    staff_df = VirtualStar(spark, data_dir).staff()
    return views.student_teacher_ratio(students_by_school(spark, data_dir), staff_df)


def ratio_with_recovered_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students per teacher by province once vanished schools' students follow their successors."""
    successors_df = closed_school_successor_match(spark, data_dir)
    staff_df = VirtualStar(spark, data_dir).staff()
    return successors.ratio_with_successors(
        students_by_school(spark, data_dir), staff_df, successors_df
    )


def top_areas_by_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five macro-areas by teacher count."""
    return views.top_areas_by_teachers(teachers_by_province(spark, data_dir))


def top_levels_by_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five school levels by student count, using only valid enrollment rows."""
    return views.top_levels_by_students(
        VirtualStar(spark, data_dir).school_totals("ordine_scuola")
    )


def top_province_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five province-years by teacher count, with their mean female share."""
    return views.top_province_years(teachers_by_province(spark, data_dir))


def teachers_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly teacher counts at the province, region, macro-area and national levels."""
    return dashboards.teachers_drill_down(teachers_by_province(spark, data_dir))


def enrollment_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of student and school counts over year, area, level and active flag."""
    totals_df = VirtualStar(spark, data_dir).school_totals(views.YEAR, "ordine_scuola")
    return dashboards.enrollment_cube(totals_df)


def top_schools_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province's ten largest schools per year, with their share of its students."""
    return dashboards.top_schools_per_province(students_by_school(spark, data_dir))


def area_disparity_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare students, teachers and EU funds by year across North, Centre, South and Islands."""
    star = VirtualStar(spark, data_dir)
    schools_df = materialize(star.schools().select("codice_scuola", "regione"))
    totals_df = views.school_totals(star.complete_enrollment(), schools_df, views.YEAR)
    students_df = totals_df.withColumnRenamed("numero_alunni", "totale_alunni")
    teachers_df = views.teachers_by_province(star.staff(), star.provinces())
    return dashboards.area_scorecard(
        students_df, teachers_df, star.projects(schools_df), schools_df
    )


def grade_delay_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students below and above their grade's modal age, by province, year and level."""
    grain = [views.YEAR, "ordine_scuola", "anno_corso", "fascia_eta"]
    return dashboards.grade_delay(
        VirtualStar(spark, data_dir).school_totals(*grain, positive=True)
    )
