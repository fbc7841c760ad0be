"""Audit the warehouse tables against uniqueness, not-null, length and foreign key constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmart import scratch
from schoolmart.operators.frames import union_all, union_with_label
from schoolmart.operators.id_counts import count_ids
from schoolmart.operators.validation import ValidationResult
from schoolmart.warehouse.store import Warehouse
from schoolmart.warehouse.tables import TABLES, Dimension, Fact, Table

_AUDIT_METRICS = (
    "row_count",
    "repeated_ids",
    "repeated_keys",
    "missing_values",
    "too_long",
    "unknown_keys",
)


def audit(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count and its number of violations per constraint type.

    The load jobs never introduce violations. A non-zero count means that files were added, lost or
    modified outside those jobs, or that two jobs wrote concurrently.
    """

    def build_report() -> DataFrame:
        audits = {table.name: _audit_table(warehouse, table) for table in TABLES}
        return union_with_label("table_name", audits)

    return scratch.computed(warehouse.spark, build_report)


def _count_duplicates(column: str) -> Column:
    return F.count("*") - F.count_distinct(column)


def _audit_table(warehouse: Warehouse, table: Table) -> DataFrame:
    validation = ValidationResult.of(warehouse.read(table))
    not_null_check = validation.require(
        field.name for field in table.fields if field.required
    )
    length_check = validation.limit_lengths(
        {field.name: field.limit for field in table.fields if field.limit}
    )
    foreign_key_check = validation
    if isinstance(table, Fact):
        for column, dimension in table.foreign_keys.items():
            dimension_keys = warehouse.keys(dimension).distinct()
            foreign_key_check = foreign_key_check.foreign_key(
                column, dimension_keys, dimension.unknown_reason
            )
    counts = count_ids(
        foreign_key_check.rows,
        table.id_column,
        missing_values=F.count_if(~not_null_check.passed),
        too_long=F.count_if(~length_check.passed),
        unknown_keys=F.count_if(~foreign_key_check.passed),
    ).withColumns(
        {
            "repeated_ids": F.col("row_count") - F.col("distinct_ids"),
            "repeated_keys": F.lit(0),
        }
    )
    if isinstance(table, Dimension):
        counts = union_all(
            [
                counts,
                validation.rows.agg(
                    _count_duplicates(table.key).alias("repeated_keys")
                ),
            ]
        )
    return counts.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in _AUDIT_METRICS]
    )
