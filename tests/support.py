"""Helpers for building small extracts and for comparing Spark's results with DuckDB's."""

from __future__ import annotations

import importlib
import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from schoolmart.plans import Query
from schoolmart.sources import extracts
from schoolmart.sources.extracts import LINE_NO, Extract

EXTRACTS = (
    extracts.STAFF,
    extracts.ENROLLMENT,
    extracts.REGISTRY,
    extracts.EU_PROJECTS,
    extracts.EU_COST_LINES,
    extracts.ENROLLMENT_FEED,
    extracts.REGISTRY_UPDATES,
    extracts.CSV_FILES,
    extracts.CLASS_CENSUS,
)


def make_arrow_table(extract: Extract, records: Iterable[Mapping]) -> pa.Table:
    """Build an extract's Arrow table. Omitted columns are null; line numbers follow input order."""
    rows = [{LINE_NO: line_no, **record} for line_no, record in enumerate(records, 1)]
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(extract.schema))
    )


def make_df(spark: SparkSession, extract: Extract, *records: Mapping) -> DataFrame:
    """Return the result of :func:`make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(extract, records), extract.schema)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples without using Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, r)) for r in rows], arrow_schema
        ),
        schema,
    )


def write_extracts(folder: Path, records: Mapping[Extract, Iterable[Mapping]]) -> str:
    """Write all extracts to a folder as Parquet. Those missing from ``records`` are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for extract in EXTRACTS:
        pq.write_table(
            make_arrow_table(extract, records.get(extract, [])),
            folder / f"{extract.name}.parquet",
        )
    return str(folder)


def _sort_key(row: tuple) -> list:
    exact_values = [
        value for value in row if not isinstance(value, float) and value is not None
    ]
    return [
        repr(exact_values),
        repr([value is None for value in row]),
        [v for v in row if isinstance(v, float)],
    ]


def _to_tuples(arrow_table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples in ascending order, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a named query, or None if it has none."""
    try:
        module = importlib.import_module(f"{query.__module__}_sql")
    except ModuleNotFoundError:
        return None
    return getattr(module, query.__name__.upper(), None)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run SQL in DuckDB with the folder's extracts registered as views."""
    with duckdb.connect() as connection:
        for extract in EXTRACTS:
            path = Path(folder, f"{extract.name}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {extract.name} AS FROM read_parquet('{pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_result(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and small floating-point errors."""
    actual_table = actual.toArrow()
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual_table.num_rows == expected.num_rows
    for got, wanted in zip(
        sorted(_to_tuples(actual_table), key=_sort_key),
        sorted(_to_tuples(expected), key=_sort_key),
    ):
        assert got == wanted or all(map(_close, got, wanted)), f"{got} is not {wanted}"


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_working_files(spark: SparkSession) -> set[Path]:
    """Return the Parquet files of all intermediate tables in the shared checkpoint directory."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet"))
