"""Merge the local offices' CSV files into one export per dataset, preserving all columns and records.

Each export has the union of the columns in its dataset's files, with the values as delivered. These
are preceded by the file id, the record number and, for staff, the total and female share. Records
with more fields than their header are quarantined with their raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmart import scratch
from schoolmart.analytics.workforce import MEN, WOMEN, row_metrics
from schoolmart.functions.parsing import to_integer
from schoolmart.operators.frames import union_all
from schoolmart.operators.validation import REJECT_REASON_COLUMN
from schoolmart.parallel import map_concurrently
from schoolmart.session import session_settings
from schoolmart.sources import files
from schoolmart.sources.csv_folder import DIALECT, write_csv
from schoolmart.sources.csv_text import DATASETS, split_delivery

MAX_COLUMNS = 2_000
QUARANTINE_FILE = "quarantine.parquet"

_LINEAGE_COLUMNS = {"file_id": "bigint", "record_no": "bigint"}
_METRIC_COLUMNS = {"totale_docenti": "bigint", "pct_female": "double"}


class TooManyColumnsError(RuntimeError):
    """Raised when the headers exceed ``MAX_COLUMNS`` columns, e.g. because files lack a header."""


def export_path(folder: str, dataset: str) -> str:
    """Return the path of a dataset's export."""
    return files.join(folder, f"{dataset}.csv")


def run(delivery: DataFrame, output_folder: str) -> None:
    """Write the three exports and the quarantine file, overwriting any previous output."""
    spark = delivery.sparkSession
    has_extra_fields = F.size("fields") > F.size("header")
    with scratch.scope(spark):
        split_df = split_delivery(delivery).withColumn(
            "record", F.when(has_extra_fields, F.col("record"))
        )
        records = scratch.materialize(split_df)
        headers = records.select("dataset", "header").distinct()
        columns_df = headers.select("dataset", F.explode("header"))
        dataset_columns = sorted(columns_df.distinct().take(MAX_COLUMNS + 1))
        if len(dataset_columns) > MAX_COLUMNS:
            raise TooManyColumnsError(
                f"The delivered headers name more than {MAX_COLUMNS} columns."
            )

        def export_dataset(dataset: str) -> None:
            valid_df = records.filter(
                (F.col("dataset") == dataset)
                & F.isnotnull("fields")
                & ~has_extra_fields
            )
            column_names = [
                name
                for column_dataset, name in dataset_columns
                if column_dataset == dataset
            ]
            _write_export(
                valid_df, column_names, dataset, export_path(output_folder, dataset)
            )

        # Treat names that differ only in case as distinct columns.
        with session_settings(spark, {"spark.sql.caseSensitive": "true"}):
            map_concurrently(spark, DATASETS, export_dataset)
        quarantined_df = records.filter(F.isnotnull("record")).select(
            *_LINEAGE_COLUMNS,
            "dataset",
            F.col("record").alias("raw_text"),
            F.lit("extra_fields").alias(REJECT_REASON_COLUMN),
        )
        quarantined_df.write.parquet(
            files.join(output_folder, QUARANTINE_FILE), mode="overwrite"
        )


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported records, as non-null column names and values, and the quarantined ones."""
    exports = map_concurrently(
        spark, DATASETS, lambda dataset: _read_export(spark, folder, dataset)
    )
    records = union_all(
        [*exports.values(), spark.read.parquet(files.join(folder, QUARANTINE_FILE))]
    )
    content_columns = ["column_names", "field_values", "raw_text"]
    return records.select(
        *_LINEAGE_COLUMNS, "dataset", *content_columns, *_METRIC_COLUMNS
    )


def _derived_column_types(dataset: str) -> dict[str, str]:
    return (
        _LINEAGE_COLUMNS | _METRIC_COLUMNS if dataset == "staff" else _LINEAGE_COLUMNS
    )


def _get_field(name: str) -> Column:
    return F.get("fields", F.array_position("header", name).cast("int") - 1)


def _parse_count(name: str) -> Column:
    in_header = F.array_contains("header", name.upper())
    return F.when(in_header, to_integer(_get_field(name.upper()))).otherwise(0)


def _write_export(
    df: DataFrame, column_names: list[str], dataset: str, path: str
) -> None:
    derived_headers = {}
    for column in _derived_column_types(dataset):
        derived_headers[column] = column.upper()
        while derived_headers[column] in column_names:
            derived_headers[column] += "_"
    source_headers = {f"_field_{i}": name for i, name in enumerate(column_names)}
    field_exprs = {column: _get_field(name) for column, name in source_headers.items()}
    df = df.withColumns(
        {**row_metrics(_parse_count(MEN), _parse_count(WOMEN)), **field_exprs}
    )
    write_csv(
        df.select(*derived_headers, *source_headers),
        path,
        derived_headers | source_headers,
    )


def _read_export(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    # Read the header as a data row, because the CSV reader would rename empty and duplicate names.
    options = {**DIALECT, "header": False, "multiLine": True, "lineSep": "\n"}
    path = export_path(folder, dataset)
    derived_types = _derived_column_types(dataset)
    raw_df = spark.read.options(**options).csv(path)
    column_names = [name or "" for name in raw_df.first()[len(derived_types) :]]
    df = spark.read.options(**{**options, "header": True}).csv(
        path, schema=raw_df.schema
    )
    fields = F.arrays_zip(
        F.lit(column_names).cast("array<string>").alias("name"),
        F.array(*df.columns[len(derived_types) :]).cast("array<string>").alias("value"),
    )
    non_null_fields = F.filter(fields, lambda field: field["value"].isNotNull())
    return df.select(
        *[
            df[i].cast(dtype).alias(name)
            for i, (name, dtype) in enumerate(derived_types.items())
        ],
        F.lit(dataset).alias("dataset"),
        non_null_fields["name"].alias("column_names"),
        non_null_fields["value"].alias("field_values"),
    )
