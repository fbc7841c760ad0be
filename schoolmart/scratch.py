"""Scratch directories on storage shared by all executors.

Intermediate tables are written under ``spark.checkpoint.dir`` so that they survive executor loss.
Only a local-mode session may fall back to a local temporary directory.

Each job or micro-batch runs inside :func:`scope`, which deletes its scratch directories on exit.
Directories created outside a scope back lazy DataFrames returned to the caller and are kept until
:func:`clear` is called.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from schoolmart.sources import files

_RUN_FOLDER = f"schoolmart-{uuid.uuid4().hex}"
_SCOPE_FOLDER: ContextVar[str | None] = ContextVar("scope_folder", default=None)


@functools.cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="schoolmart-", ignore_cleanup_errors=True)


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared scratch root. Raise on a cluster with no checkpoint directory set."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return Path(_get_local_root().name).as_uri()


def _get_run_folder(spark: SparkSession) -> str:
    return files.join(get_shared_root(spark), _RUN_FOLDER)


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is cleaned up with the enclosing scope."""
    parent = _SCOPE_FOLDER.get() or _get_run_folder(spark)
    return files.join(parent, f"{label}-{uuid.uuid4().hex[:12]}")


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch directory path and delete the directory on exit."""
    folder = new_temp_path(spark, label)
    try:
        yield folder
    finally:
        files.remove(spark, folder)


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch directories created inside the block on exit, even after an error.

    The shared root is resolved eagerly, so a missing setting fails fast regardless of input size.
    """
    with temporary_folder(spark, "scope") as folder:
        token = _SCOPE_FOLDER.set(folder)
        try:
            yield
        finally:
            _SCOPE_FOLDER.reset(token)


def materialize(
    rows: DataFrame, path: str | None = None, *, dense: bool = False
) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back.

    This truncates the lineage, freezes non-deterministic values and gives the optimizer accurate
    size statistics. Set ``dense`` to use stronger compression.
    """
    spark = rows.sparkSession
    path = path or new_temp_path(spark, "table")
    rows.write.options(**(files.PARQUET_COMPRESSION_OPTIONS if dense else {})).parquet(
        path
    )
    return spark.read.schema(rows.schema).parquet(path)


def computed(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    path = new_temp_path(spark, "result")
    with scope(spark):
        return materialize(build(), path)


def clear(spark: SparkSession) -> None:
    """Delete this process's scratch directories. DataFrames backed by them become unreadable."""
    files.remove(spark, _get_run_folder(spark))
