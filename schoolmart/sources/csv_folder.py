"""Read and write UTF-8 CSV of any size: a single file or a directory with a common header.

Large files are always read in parallel. Spark's CSV reader splits them if no field contains a line
break; otherwise :mod:`.csv_lines` finds the record boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from schoolmart.functions.parsing import csv_fields, csv_width, to_integer
from schoolmart.operators.numbering import number_segments
from schoolmart.operators.validation import REJECT_REASON_COLUMN
from schoolmart.scratch import materialize
from schoolmart.sources import csv_lines
from schoolmart.sources.csv_binding import bind_fields
from schoolmart.sources.extracts import RAW_RECORD, LINE_NO, Extract

# Limit the size of exported files because other tools cannot split multiline CSV.
RECORDS_PER_FILE = 1_000_000

DIALECT = {"header": True, "escape": '"', "encoding": "UTF-8"}
_GZIP = {"compression": "gzip", "zlib.compress.level": "THREE"}
_CORRUPT_RECORD_COLUMN = "_misshapen_record"
_INFERRED_TYPES = ("int", "bigint", "double", "string")
# Column metadata key for the original header name of a column not in the extract schema.
_ORIGINAL_HEADER_KEY = "csv_header"


@dataclass(frozen=True)
class RawRecords:
    """Untyped CSV records: one string column per name in ``header``, plus ``overlong``.

    ``overlong`` holds the raw text of records with more fields than the header, otherwise null.
    """

    header: list[str]
    rows: DataFrame

    def __getitem__(self, name: str) -> Column:
        if name not in self.header:
            return F.lit(None).cast("string")
        return F.col(f"_field_{self.header.index(name)}")


def _get_header_name(column: str, headers: Mapping[str, str] | None) -> str:
    return (headers or {}).get(column, column.upper())


def write_csv(
    rows: DataFrame,
    path: str,
    headers: Mapping[str, str] | None = None,
    *,
    gzip: bool = False,
) -> None:
    """Write ``rows`` as CSV with string values unchanged, overwriting any previous export.

    Column names are upper-cased unless overridden in ``headers``. Passthrough columns from a
    scanned file keep their original names and are dropped if a computed column has the same name.
    With ``gzip``, part files are ``.csv.gz``, which this module's readers handle transparently.
    """
    output_names = {
        f.name: _get_header_name(f.name, headers)
        for f in rows.schema
        if _ORIGINAL_HEADER_KEY not in f.metadata
    }
    used_names = {name.upper() for name in output_names.values()}
    passthrough_names = {
        f.name: f.metadata[_ORIGINAL_HEADER_KEY]
        for f in rows.schema
        if _ORIGINAL_HEADER_KEY in f.metadata
    }
    output_names |= {
        column: name
        for column, name in passthrough_names.items()
        if name.upper() not in used_names
    }
    rows.select(*output_names).toDF(*output_names.values()).write.options(
        **DIALECT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue="",
        lineSep="\n",
        maxRecordsPerFile=RECORDS_PER_FILE,
        **(_GZIP if gzip else {}),
    ).csv(path, mode="overwrite")


def prepare_for_export(df: DataFrame) -> DataFrame:
    """Drop the reject columns from scanned records before writing a cleaned file.

    If any record has extra fields, ``as_delivered`` is kept so that its raw text reaches the load.
    """
    no_raw_records = df.filter(F.isnotnull(RAW_RECORD)).count() == 0
    return (
        df.drop(REJECT_REASON_COLUMN, RAW_RECORD)
        if no_raw_records
        else df.drop(REJECT_REASON_COLUMN)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read :func:`write_csv` output by header name and cast it to the DDL ``schema``."""
    raw_df = spark.read.options(**DIALECT, multiLine=True, enforceSchema=False).csv(
        path
    )

    def cast_field(field: StructField) -> Column:
        value = F.col(f"`{_get_header_name(field.name, headers)}`")
        converted = (
            to_integer(value)
            if field.dataType == IntegerType()
            else value.cast(field.dataType)
        )
        return converted.alias(field.name)

    return raw_df.select(*map(cast_field, StructType.fromDDL(schema)))


def read_csv_inferred(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read a CSV with a header and infer its schema. Profiling only: ``00100`` becomes 100."""
    raw_records = scan_fields(spark, path, multiline)
    valid_df = materialize(raw_records.rows.filter(F.isnull("overlong")))

    def infer_type_rank(column: Column) -> Column:
        can_cast = [
            column.try_cast(data_type).isNotNull() for data_type in _INFERRED_TYPES
        ]
        return F.max(
            F.when(column.isNotNull(), F.array_position(F.array(*can_cast), True))
        )

    type_ranks = valid_df.agg(
        *[infer_type_rank(raw_records[name]) for name in raw_records.header]
    ).first()
    return valid_df.select(
        *[
            raw_records[name]
            .cast(_INFERRED_TYPES[(rank or 0) - 1])
            .alias(re.sub(r"[.`]", "_", name))
            for name, rank in zip(raw_records.header, type_ranks)
        ]
    )


def scan_extract(
    spark: SparkSession,
    path: str,
    extract: Extract,
    multiline: bool = True,
    *,
    numbered: bool = True,
    other_columns: bool = False,
) -> DataFrame:
    """Read an extract's columns as strings, plus ``reject_reason`` and ``as_delivered``.

    Columns are matched by header name, so they may be reordered or missing. Extra columns are
    dropped unless ``other_columns`` is set. If ``numbered``, the first column is the file's
    ``LINE_NO`` column if present, otherwise the record's position across all files.
    """
    raw_records = scan_fields(spark, path, multiline)
    df = raw_records.rows
    overlong_record = F.coalesce("overlong", raw_records[RAW_RECORD.upper()])
    columns = bind_fields(
        extract,
        lambda name: raw_records[name.upper()],
        in_header=lambda name: F.lit(name.upper() in raw_records.header),
        overlong=overlong_record.isNotNull(),
    )
    columns.append(overlong_record.alias(RAW_RECORD))
    if other_columns:
        known_headers = {
            name.upper() for name in (LINE_NO, RAW_RECORD, *extract.columns)
        }
        columns += [
            raw_records[name].alias(
                f"_other_{index}", metadata={_ORIGINAL_HEADER_KEY: name}
            )
            for index, name in enumerate(raw_records.header)
            if name not in known_headers
        ]
    if not numbered:
        return df.select(*columns)
    if LINE_NO.upper() in raw_records.header:
        return df.select(
            raw_records[LINE_NO.upper()].try_cast("bigint").alias(LINE_NO), *columns
        )
    if "record_no" not in df.columns:
        split_key = F.struct("_metadata.file_path", "_metadata.file_block_start")
        df = number_segments(df, split_key, "record_no")
    return df.select(F.col("record_no").alias(LINE_NO), *columns)


def scan_fields(spark: SparkSession, path: str, multiline: bool = True) -> RawRecords:
    """Read every field as a string, with null for empty or missing fields.

    Pass ``multiline=False`` only if no field contains a line break; it skips the scan that checks.
    """
    untyped_df = spark.read.options(**DIALECT, multiLine=multiline).csv(path)
    header = untyped_df.columns
    if multiline and not csv_lines.is_line_delimited(spark, path):
        records_df = csv_lines.read_records(spark, path).withColumn(
            "fields", csv_fields("record")
        )
        values = [
            F.nullif(F.get("fields", index), F.lit("")) for index in range(len(header))
        ]
        overlong_record = F.when(F.size("fields") > len(header), F.col("record"))
        metadata_cols = [overlong_record.alias("overlong"), "record_no"]
    else:
        schema = StructType(
            [
                StructField(name, StringType())
                for name in [*header, _CORRUPT_RECORD_COLUMN]
            ]
        )
        # With multiple files, a header mismatch must fail the read rather than misalign columns.
        records_df = spark.read.options(
            **DIALECT,
            columnPruning=False,
            enforceSchema=len(untyped_df.inputFiles()) == 1,
        ).csv(path, schema=schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN)
        values = [F.col("`{}`".format(name.replace("`", "``"))) for name in header]
        metadata_cols = [
            F.when(
                csv_width(_CORRUPT_RECORD_COLUMN) > len(header),
                F.col(_CORRUPT_RECORD_COLUMN),
            ).alias("overlong")
        ]
    field_cols = [value.alias(f"_field_{index}") for index, value in enumerate(values)]
    return RawRecords(header, records_df.select(*field_cols, *metadata_cols))
