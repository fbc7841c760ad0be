"""Map CSV fields to extract columns by header name, apply defaults and cast types."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmart.functions.geography import macro_area
from schoolmart.functions.parsing import to_integer
from schoolmart.operators.validation import (
    REJECT_REASON_COLUMN,
    ValidationResult,
    any_of,
)
from schoolmart.sources.extracts import ACTIVE, ACTIVE_FLAG, RAW_RECORD, Extract


def bind_fields(
    extract: Extract,
    get_field: Callable[[str], Column],
    in_header: Callable[[str], Column],
    overlong: Column,
) -> list[Column]:
    """Return the extract's columns as string expressions, followed by ``reject_reason``.

    ``get_field`` returns a column's value (null if empty or missing) and ``in_header`` whether the
    file has that column. ``overlong`` flags records with more fields than the header. These cannot
    be mapped to columns, so their values are null.
    """
    field_exprs = {name: get_field(name) for name in extract.columns}
    for name in extract.counts:
        field_exprs[name] = F.when(in_header(name), field_exprs[name]).otherwise("0")
    if "areageografica" in field_exprs:
        should_derive_area = in_header("regione") & ~in_header("areageografica")
        derived_area = F.when(should_derive_area, macro_area(field_exprs["regione"]))
        field_exprs["areageografica"] = derived_area.otherwise(
            field_exprs["areageografica"]
        )
    if ACTIVE_FLAG in field_exprs:
        field_exprs[ACTIVE_FLAG] = F.coalesce(field_exprs[ACTIVE_FLAG], F.lit(ACTIVE))
    columns = [
        F.when(~overlong, expr).alias(name) for name, expr in field_exprs.items()
    ]
    return [*columns, F.when(overlong, "extra_fields").alias(REJECT_REASON_COLUMN)]


def cast_integer_columns(df: DataFrame, extract: Extract) -> DataFrame:
    """Cast integer columns. Unparseable values become null and flag the row as ``bad_number``."""
    int_cols = [
        name for name, data_type in extract.columns.items() if data_type == "int"
    ]
    parsed_df = df.withColumns({f"_{name}": to_integer(name) for name in int_cols})
    cast_failed = any_of(
        F.col(name).isNotNull() & F.col(f"_{name}").isNull() for name in int_cols
    )
    return (
        ValidationResult.of(parsed_df)
        .reject("bad_number", cast_failed)
        .labelled()
        .withColumns({name: F.col(f"_{name}") for name in int_cols})
        .drop(*[f"_{name}" for name in int_cols])
    )


def cast_for_load(df: DataFrame, extract: Extract) -> DataFrame:
    """Apply :func:`cast_integer_columns`, keeping rejected records' text in ``as_delivered``."""
    with_fields_df = df.withColumn("_fields", F.struct(*extract.columns))
    raw_record = F.coalesce(
        RAW_RECORD, F.when(F.isnotnull(REJECT_REASON_COLUMN), F.to_csv("_fields"))
    )
    return (
        cast_integer_columns(with_fields_df, extract)
        .withColumn(RAW_RECORD, raw_record)
        .drop("_fields")
    )
