"""Detect changes between successive versions of the same entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmart.operators.numbering import number_sorted


def get_field_changes(
    versions: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    fields: Sequence[str],
) -> DataFrame:
    """Return one row for each of the ``fields`` that changed since the previous version.

    The fields are replaced by ``column_name``, ``old_value`` and ``new_value``, and compared with
    null-safe equality. Each version is joined to its predecessor on a global row number, because
    ``lag`` would put all versions of a key into one task.
    """
    numbered = number_sorted(versions, [key, *order_by], "_row")
    previous = numbered.select(
        key, (F.col("_row") + 1).alias("_row"), F.struct(*fields).alias("_old")
    )
    comparisons = [
        F.struct(
            F.lit(field).alias("column_name"),
            F.col("_old")[field].alias("old_value"),
            F.col(field).alias("new_value"),
        )
        for field in fields
    ]
    other_cols = [name for name in versions.columns if name not in fields]
    return (
        numbered.join(previous, [key, "_row"])
        .select(*other_cols, F.inline(F.array(*comparisons)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )
