"""Enrollment job: backfill missing schools in the registry so that joins drop no students."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmart import scratch
from schoolmart.analytics.registry import code_coverage, students_at_risk
from schoolmart.functions.parsing import to_integer
from schoolmart.jobs.csv_layout import cleaned_path, raw_path
from schoolmart.jobs.reporting import Report, report
from schoolmart.operators.frames import drop_nulls
from schoolmart.operators.ranking import top_k
from schoolmart.operators.reconcile import orphan_rows
from schoolmart.parallel import run_concurrently
from schoolmart.sources import files
from schoolmart.sources.csv_folder import (
    prepare_for_export,
    read_csv,
    scan_extract,
    write_csv,
)
from schoolmart.sources.extracts import (
    ENROLLMENT,
    FLAGGED_REGISTRY,
    REGISTRY,
    SCHOOL_CODE,
    Extract,
)
from schoolmart.warehouse.dimensions import repair_registry


class RepairError(RuntimeError):
    """Raised when enrolled schools are still missing from the exported registry."""


def run(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    multiline: bool = True,
    gzip: bool = False,
) -> Report:
    """Repair ``school_registry.csv`` against ``enrollment.csv`` and replace the exports of both.

    The exports keep every input column and the text of overlong records. Reports the coverage of
    school codes before and after, the students that were at risk, and the ten largest of the
    missing schools. With ``gzip`` both exports are compressed.
    """
    paths = {
        extract: raw_path(input_folder, extract) for extract in (ENROLLMENT, REGISTRY)
    }
    files.require(spark, paths.values())

    def parse_extract(extract: Extract) -> DataFrame:
        records = scan_extract(
            spark, paths[extract], extract, multiline, other_columns=True
        )
        return prepare_for_export(scratch.materialize(records, dense=True))

    def export_enrollment() -> DataFrame:
        enrollment = parse_extract(ENROLLMENT)
        total_students = F.sum(to_integer("alunni")).alias("alunni")
        students_per_school, _ = run_concurrently(
            spark,
            partial(
                scratch.materialize, enrollment.groupBy(SCHOOL_CODE).agg(total_students)
            ),
            partial(
                write_csv,
                enrollment,
                cleaned_path(output_folder, ENROLLMENT),
                gzip=gzip,
            ),
        )
        return students_per_school

    with scratch.scope(spark):
        schools, registry = run_concurrently(
            spark, export_enrollment, partial(parse_extract, REGISTRY)
        )
        repaired_registry = repair_registry(registry, schools)
        write_csv(
            repaired_registry, cleaned_path(output_folder, FLAGGED_REGISTRY), gzip=gzip
        )
        exported_registry = read_repaired(spark, output_folder)
        missing_schools = orphan_rows(
            drop_nulls(schools, SCHOOL_CODE), registry, SCHOOL_CODE
        )
        repair_report = report(
            code_coverage=code_coverage(
                schools, before=registry, after=exported_registry
            ),
            students_at_risk=students_at_risk(schools, registry),
            largest_missing_schools=top_k(
                missing_schools, 10, F.desc("alunni"), SCHOOL_CODE
            ),
        )
    coverage_after = next(
        row for row in repair_report["code_coverage"] if row.stage == "after"
    )
    if not coverage_after.passed:
        raise RepairError(
            f"{coverage_after.missing_codes} enrolled schools are missing after the repair"
        )
    return repair_report


def read_repaired(spark: SparkSession, folder: str) -> DataFrame:
    """Read the repaired registry from its export."""
    return read_csv(
        spark, cleaned_path(folder, FLAGGED_REGISTRY), FLAGGED_REGISTRY.schema
    )
