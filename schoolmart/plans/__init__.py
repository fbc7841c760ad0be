"""Named queries. Each takes a SparkSession and a Parquet extract directory and returns a DataFrame.

Queries that write data use a new scratch directory (see ``schoolmart.scratch``); the underlying
jobs accept persistent locations. Each module has a ``<module>_sql`` counterpart with equivalent
DuckDB SQL, and the tests compare the results of the two.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "profiling",
    "workforce",
    "enrollment",
    "registry",
    "funding",
    "views",
    "ingest",
    "loads",
    "jobs",
    "streams",
)


def get_named_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in topic order."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
