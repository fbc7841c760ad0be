"""Ingestion queries for CSV files from local offices, whose schemas vary by file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schoolmart import scratch
from schoolmart.jobs import ingest, office_cleaning
from schoolmart.operators.frames import union_all
from schoolmart.operators.profiling import profile_text
from schoolmart.sources.csv_text import audit_headers, explode_delivery_fields
from schoolmart.sources.extracts import CSV_FILES


def _ingest(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    result = ingest.run(
        CSV_FILES.read(spark, data_dir), dataset, scratch.new_temp_path(spark, "ingest")
    )
    return union_all([result.accepted, result.rejected.drop("record")])


def ingest_enrollment_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the enrollment files as typed rows; return all rows with any reject reason."""
    return _ingest(spark, data_dir, "enrollment")


def ingest_staff_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the staff files as typed rows; return all rows with any reject reason."""
    return _ingest(spark, data_dir, "staff")


def ingest_registry_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the registry files into the 19-column warehouse schema, filling in defaults."""
    return _ingest(spark, data_dir, "registry")


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing and unknown columns, and records with the wrong field count."""
    return audit_headers(CSV_FILES.read(spark, data_dir))


def profile_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and numeric statistics for each dataset and source column."""
    fields_df = explode_delivery_fields(CSV_FILES.read(spark, data_dir))
    profile_df = profile_text(fields_df.withColumnRenamed("dataset", "table_name"))
    return profile_df.withColumnRenamed("table_name", "dataset")


def office_files_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the files into one CSV export per dataset plus a quarantine, and read them all back."""
    output_dir = scratch.new_temp_path(spark, "cleaned")
    office_cleaning.run(CSV_FILES.read(spark, data_dir), output_dir)
    return office_cleaning.read_exports(spark, output_dir)
