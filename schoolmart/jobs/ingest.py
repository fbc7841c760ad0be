"""Parse CSV files from local offices into typed tables, quarantining invalid records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmart import scratch
from schoolmart.operators.numbering import number_sorted
from schoolmart.operators.profiling import row_counts
from schoolmart.operators.validation import REJECT_REASON_COLUMN, ValidationResult
from schoolmart.sources import files
from schoolmart.sources.csv_text import audit_headers, parse_delivery
from schoolmart.sources.extracts import ENROLLMENT, FLAGGED_REGISTRY, LINE_NO, STAFF
from schoolmart.warehouse.tables import DIM_SCHOOL, FACT_ENROLLMENT, FACT_STAFF

_TARGETS = {
    "staff": (STAFF, FACT_STAFF),
    "enrollment": (ENROLLMENT, FACT_ENROLLMENT),
    "registry": (FLAGGED_REGISTRY, DIM_SCHOOL),
}


@dataclass(frozen=True)
class IngestResult:
    """The persisted records of one dataset. Rejected rows include the raw ``record`` and a reason."""

    accepted: DataFrame
    rejected: DataFrame


def validate_records(delivery: DataFrame, dataset: str) -> DataFrame:
    """Parse and validate one dataset. Invalid rows include a reject reason and the raw ``record``."""
    extract, table = _TARGETS[dataset]
    parsed = parse_delivery(delivery.filter(F.col("dataset") == dataset), extract)
    validated = ValidationResult.of(parsed).require(table.required).labelled()
    return validated.withColumn(
        "record", F.when(F.isnotnull(REJECT_REASON_COLUMN), F.col("record"))
    )


def run(delivery: DataFrame, dataset: str, output_folder: str) -> IngestResult:
    """Parse the files of one dataset into ``<output_folder>/<dataset>``, overwriting previous output.

    A single pass writes the ``outcome=accepted`` and ``outcome=rejected`` partitions. Registry
    columns are renamed to their warehouse names. Length checks are deferred to the warehouse load.
    """
    extract, table = _TARGETS[dataset]
    select_exprs = table.renamed if table is DIM_SCHOOL else extract.columns
    records = validate_records(delivery, dataset).select(
        "file_id",
        "record_no",
        *map(F.expr, select_exprs),
        REJECT_REASON_COLUMN,
        "record",
        F.when(F.isnotnull(REJECT_REASON_COLUMN), "rejected")
        .otherwise("accepted")
        .alias("outcome"),
    )
    path = files.join(output_folder, dataset)
    writer = records.write.partitionBy("outcome").options(
        **files.DEFAULT_COMMIT_OPTIONS
    )
    writer.parquet(path, mode="overwrite")
    stored = delivery.sparkSession.read.schema(records.schema).parquet(path)
    return IngestResult(
        accepted=stored.filter(F.col("outcome") == "accepted").drop(
            "outcome", "record", REJECT_REASON_COLUMN
        ),
        rejected=stored.filter(F.col("outcome") == "rejected").drop("outcome"),
    )


def write_extract(result: IngestResult, dataset: str, extract_folder: str) -> None:
    """Write the accepted records as a loadable Parquet extract, numbered in file and record order."""
    extract, table = _TARGETS[dataset]
    source_names = {field.name: field.source_name for field in table.fields}
    records = result.accepted.withColumnsRenamed(source_names)
    with scratch.scope(records.sparkSession):
        numbered = number_sorted(records, ["file_id", "record_no"], LINE_NO)
        numbered.write.parquet(extract.path(extract_folder), mode="overwrite")


def run_all(delivery: DataFrame, output_folder: str) -> DataFrame:
    """Audit the headers, ingest each dataset, and write the extracts for a Parquet load.

    Returns the number of accepted and rejected records per dataset.
    """
    header_audit = delivery.select("file_id", "file_name").join(
        audit_headers(delivery), "file_id"
    )
    header_audit.write.parquet(files.join(output_folder, "audit"), mode="overwrite")
    tables = {}
    for dataset in _TARGETS:
        result = run(delivery, dataset, output_folder)
        write_extract(result, dataset, output_folder)
        tables[f"{dataset} accepted"] = result.accepted
        tables[f"{dataset} rejected"] = result.rejected
    return row_counts(tables)
