"""Data profiling: row counts, missing values, distributions and most frequent values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from schoolmart.functions.arithmetic import positive_or_null, total
from schoolmart.functions.parsing import to_number
from schoolmart.operators.frames import literal_frame, union_with_label, drop_nulls
from schoolmart.operators.numbering import number_sorted
from schoolmart.operators.ranking import top_k
from schoolmart.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_COLUMN_KEYS = ["table_name", "column_name"]


def preview(df: DataFrame, position_col: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` rows by ``position_col``, regardless of file layout."""
    return top_k(df, n, position_col, name="row_no")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each named table."""
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_label("table_name", counts)


def value_frequencies(df: DataFrame, *columns: str) -> DataFrame:
    """Count the rows for each ``column_value``, including null, in columns of compatible types."""
    if len(columns) == 1:
        values = df.select(F.lit(0), *columns)
    else:
        values = df.select(F.posexplode(F.array(*columns)))
    # Grouping by column index is much cheaper than grouping by column name.
    counts = (
        values.toDF("index", "column_value").groupBy("index", "column_value").count()
    )
    column_name = F.lit(list(columns))[F.col("index")].alias("column_name")
    return counts.select(column_name, "column_value", F.col("count").alias("row_count"))


def distinct_count(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the exact number of distinct non-null values in a column."""
    return df.agg(
        F.lit(column).alias("column_name"),
        F.count_distinct(column).alias("distinct_count"),
    )


def rank_values(frequencies: DataFrame) -> DataFrame:
    """Rank each column's non-null values from :func:`value_frequencies`, most frequent first."""
    order_by = [F.desc("row_count"), "column_value"]
    return number_sorted(
        drop_nulls(frequencies, "column_value"), order_by, "rank_no", ["column_name"]
    )


def _list_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List every column and its type from the schemas, so empty tables are reported too."""
    columns = [
        {"table_name": table, "column_name": column, "data_type": data_type}
        for table, df in tables.items()
        for column, data_type in df.dtypes
    ]
    spark = next(iter(tables.values())).sparkSession
    return literal_frame(
        spark, "table_name string, column_name string, data_type string", columns
    )


def _compute_table_frequencies(tables: Mapping[str, DataFrame]) -> DataFrame:
    frequencies = {
        name: value_frequencies(df, *df.columns) for name, df in tables.items()
    }
    return union_with_label("table_name", frequencies)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report each column's type and its row, non-null and exact distinct counts in one scan."""
    string_tables = {
        name: df.selectExpr(*[f"CAST(`{column}` AS STRING)" for column in df.columns])
        for name, df in tables.items()
    }
    stats = (
        _compute_table_frequencies(string_tables)
        .groupBy(*_COLUMN_KEYS)
        .agg(
            F.sum("row_count").alias("row_count"),
            total(F.when(F.isnotnull("column_value"), F.col("row_count"))).alias(
                "non_null"
            ),
            F.count("column_value").alias("distinct_count"),
        )
    )
    return _list_columns(tables).join(stats, _COLUMN_KEYS, "left").fillna(0)


def profile_numeric(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of each numeric column."""
    numeric_tables = {
        name: df.select(
            *[f.name for f in df.schema if isinstance(f.dataType, NumericType)]
        )
        for name, df in tables.items()
    }
    stats = _summarise_frequencies(_compute_table_frequencies(numeric_tables))
    return (
        _list_columns(numeric_tables)
        .drop("data_type")
        .join(stats, _COLUMN_KEYS, "left")
        .fillna({"n": 0})
    )


def profile_text(fields: DataFrame) -> DataFrame:
    """Infer the types of untyped columns and summarise their numeric values.

    ``fields`` has ``table_name``, ``column_name`` and ``text``, which is null for an empty field.
    The inferred type is ``empty``, ``text``, ``decimal`` or ``integer``.
    """
    counts = materialize(
        fields.groupBy(*_COLUMN_KEYS, "text").agg(F.count("*").alias("row_count"))
    )
    counts = counts.withColumn("column_value", to_number("text"))
    non_null_count, numeric_count = (
        total(F.when(F.isnotnull(name), F.col("row_count")))
        for name in ("text", "column_value")
    )
    inferred_type = (
        F.when(non_null_count == 0, "empty")
        .when(numeric_count < non_null_count, "text")
        .when(F.bool_or(F.col("text").contains(".")), "decimal")
        .otherwise("integer")
    )
    columns = counts.groupBy(*_COLUMN_KEYS).agg(
        inferred_type.alias("inferred_type"), non_null_count.alias("filled")
    )
    return columns.join(
        _summarise_frequencies(counts.drop("text")), _COLUMN_KEYS, "left"
    ).fillna({"n": 0})


def _summarise_frequencies(frequencies: DataFrame) -> DataFrame:
    """Compute summary statistics for each column from the ``row_count`` of each numeric value.

    Spark's ``percentile`` collects all distinct values of a column in one task. This instead
    computes a distributed cumulative count and takes each quartile where that count exceeds the
    quartile's position.
    """
    value = F.col("column_value").cast("double")
    row_count = F.col("row_count")
    histogram = drop_nulls(frequencies, "column_value").withColumn(
        "sum", value * row_count
    )
    ordered = number_sorted(
        histogram, ["column_value"], "_rank", _COLUMN_KEYS, ["row_count", "sum"]
    )
    mean = F.col("overall_sum") / F.col("overall_row_count")
    return ordered.groupBy(*_COLUMN_KEYS).agg(
        F.sum(row_count).alias("n"),
        F.max(mean).alias("mean_value"),
        F.sqrt(
            F.sum(F.pow(value - mean, 2) * row_count)
            / positive_or_null(F.sum(row_count) - 1)
        ).alias("std_value"),
        F.min("column_value").alias("min_value"),
        *[_quantile(value, q).alias(name) for name, q in QUARTILES.items()],
        F.max("column_value").alias("max_value"),
    )


def _quantile(value: Column, q: float) -> Column:
    """Build an aggregate for the linearly interpolated quantile ``q`` of a cumulative histogram."""
    position = (F.col("overall_row_count") - 1) * q
    lower = F.min(F.when(F.col("cumulative_row_count") > F.floor(position), value))
    upper = F.min(F.when(F.col("cumulative_row_count") > F.ceil(position), value))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def approx_quartiles(
    df: DataFrame, column: str, by: Sequence[str], accuracy: int = 1_000
) -> DataFrame:
    """Compute exact count, min and max per group, and quartiles with rank error ``1 / accuracy``."""
    summary = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            F.min(column).alias("min_value"),
            F.percentile_approx(column, list(QUARTILES.values()), accuracy).alias(
                "quartiles"
            ),
            F.max(column).alias("max_value"),
        )
    )
    quartiles = [
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return summary.select(*by, "n", "min_value", *quartiles, "max_value")


def approx_distinct_cube(
    df: DataFrame, column: str, by: Sequence[str], precision: int = 14
) -> DataFrame:
    """Estimate the distinct count of ``column`` for every subset of ``by``, ignoring nulls.

    HyperLogLog sketches are built once at the finest grain and merged for the coarser groups. At
    the default precision a sketch takes at most 16 kB and has a standard error of 0.8 percent.
    """
    # Hash the values first because the sketch would skip empty strings.
    sketches = (
        drop_nulls(df, column, *by)
        .groupBy(*by)
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64(column), precision).alias("sketch"),
        )
    )
    return sketches.cube(*by).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
    )
