"""A keyed merge-on-read Parquet table, updated by streaming micro-batches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmart.operators.frames import empty_frame
from schoolmart.sources import files

_REVISION_MARKER = "_revision"


def sum_columns(*columns: str) -> Column:
    """Build the ``merge_expr`` for a table of running totals by summing each column."""
    return F.struct(*[F.sum(name).alias(name) for name in columns])


class MergeOnReadTable:
    """A table stored as a full snapshot plus up to ``deferred`` deltas, merged on read.

    ``merge_expr`` aggregates the rows of one key into a struct of all non-key columns. A fixed set
    of folders is overwritten in rotation, so storage does not grow with stream restarts. A folder
    is committed once its revision marker is written, and a merge reads only lower revisions.
    Retrying a failed merge is therefore idempotent, and readers never see a partial write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge_expr: Column,
        deferred: int = 0,
    ) -> None:
        if files.list_partition_values(spark, path, "revision"):
            raise ValueError(
                f"{path} has the bucketed layout of version 0.1; start a new folder."
            )
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._combined = merge_expr
        self._deferred = deferred

    def is_empty(self) -> bool:
        """Return whether the table has no committed revisions."""
        return not self._live_folders()

    def read(self) -> DataFrame:
        """Return the current rows, merging any deltas with the snapshot."""
        live_folders = self._live_folders()
        df = self._scan(live_folders)
        return self._combine(df) if len(live_folders) > 1 else df

    def merge(self, revision: int, changes_df: DataFrame) -> None:
        """Merge ``changes_df``, which must have one row per key, into the table."""
        live_folders = self._live_folders(before=revision)
        if 0 < len(live_folders) <= self._deferred:
            folder_name = f"changes-{len(live_folders)}"
            df = changes_df
        else:
            folder_name = "full-b" if "full-a" in live_folders else "full-a"
            df = (
                self._combine(changes_df.unionByName(self._scan(live_folders)))
                if live_folders
                else changes_df
            )
        output_path = files.join(self._path, folder_name)
        df.write.parquet(output_path, mode="overwrite")
        files.create(
            self._spark, files.join(output_path, f"{_REVISION_MARKER}-{revision}"), b""
        )

    def _live_folders(self, before: float = math.inf) -> list[str]:
        """List the latest snapshot folder and its deltas, among revisions below ``before``."""
        commits = sorted(
            (int(marker.rpartition("-")[2]), name)
            for name in files.list_names(self._spark, self._path)
            for marker in files.list_names(self._spark, files.join(self._path, name))
            if marker.startswith(_REVISION_MARKER)
        )
        live_folders: list[str] = []
        for revision, name in commits:
            if revision < before:
                live_folders = (
                    [name] if name.startswith("full") else [*live_folders, name]
                )
        return live_folders

    def _combine(self, df: DataFrame) -> DataFrame:
        merged_df = df.groupBy(*self._keys).agg(self._combined.alias("values"))
        return merged_df.select(*self._keys, "values.*").select(*df.columns)

    def _scan(self, folder_names: Sequence[str]) -> DataFrame:
        if not folder_names:
            return empty_frame(self._spark, self._schema)
        paths = [files.join(self._path, name) for name in folder_names]
        return self._spark.read.schema(self._schema).parquet(*paths)
