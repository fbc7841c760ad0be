"""Run NumPy code in Spark tasks on size-bounded slices of Arrow batches."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import schoolmart
from schoolmart.llm.arrays import SLICE_BYTES, iter_slices
from schoolmart.scratch import get_shared_root
from schoolmart.sources import files

Columns = Mapping[str, Any]

_SESSIONS_WITH_LIBRARY = weakref.WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors so they can import it even if it is not installed."""
    if spark.sparkContext in _SESSIONS_WITH_LIBRARY:
        return
    package = Path(schoolmart.__file__).parent
    # A package that is not a directory was loaded from an archive spark-submit already distributed.
    if package.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in package.rglob("*.py"):
                archive.write(module, module.relative_to(package.parent))
        path = files.join(get_shared_root(spark), f"schoolmart-{uuid.uuid4().hex}.zip")
        files.create(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _SESSIONS_WITH_LIBRARY.add(spark.sparkContext)


def prepare_arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    """Distribute the library to the executors and convert a DDL schema to an Arrow schema."""
    distribute_library(spark)
    return to_arrow_schema(DataType.fromDDL(schema))


def map_text_column(
    spark: SparkSession,
    text: Column,
    func: Callable[..., Any],
    result_type: str,
    *extra_cols: Column,
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF, treating null text as empty.

    ``func`` receives an Arrow array of texts, plus one array for each of ``extra_cols``, and
    returns one value per text.
    """
    distribute_library(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate(*columns: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(*(column[row_slice] for column in columns)), arrow_type)
            for row_slice in iter_slices(columns[0])
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Mark as nondeterministic, or the optimizer inlines the UDF into filters on its result and
    # evaluates it twice.
    udf = F.arrow_udf(evaluate, spark_type).asNondeterministic()
    return udf(F.coalesce(text, F.lit("")), *extra_cols)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Flat-map ``func`` over slices of ``df``, sized by the bytes in its ``text`` column."""
    arrow_schema = prepare_arrow_schema(df.sparkSession, schema)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], slice_bytes):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), arrow_schema)

    evaluate.__name__ = getattr(func, "func", func).__name__
    return df.mapInArrow(evaluate, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Flat-map ``func`` over each group of ``df``. The caller must bound the group size."""
    arrow_schema = prepare_arrow_schema(df.sparkSession, schema)

    def evaluate(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    evaluate.__name__ = getattr(func, "func", func).__name__
    return df.groupBy(*keys).applyInArrow(evaluate, schema)
