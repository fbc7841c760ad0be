"""Streaming upserts into the school registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmart.operators.dedupe import deduplicate_by_key
from schoolmart.sources import files
from schoolmart.sources.extracts import LINE_NO, REGISTRY_UPDATES, SCHOOL_CODE
from schoolmart.streaming.inbox import StreamJob
from schoolmart.streaming.revised_table import MergeOnReadTable
from schoolmart.warehouse.deliveries import get_latest_per_school


def _latest_record() -> Column:
    """Aggregate to the latest record. Initial rows have a null ``issued_at`` and sort earliest."""
    value_columns = [name for name in REGISTRY_UPDATES.columns if name != SCHOOL_CODE]
    return F.max(F.struct("issued_at", "update_id", *value_columns))


class RegistryUpsert(StreamJob):
    """Upsert registry updates into a table with one row per school.

    Each row stores its update's timestamp and id, and the latest update takes precedence. Stale and
    duplicate updates therefore have no effect, and no state is needed besides the table. Each
    micro-batch writes only its latest record per school; the table is compacted after ``deferred``
    such deltas.
    """

    extract = REGISTRY_UPDATES

    def __init__(self, spark: SparkSession, folder: str, deferred: int = 16) -> None:
        super().__init__(spark, folder)
        path = files.join(folder, "registry")
        self._table = MergeOnReadTable(
            spark, path, self.extract.schema, [SCHOOL_CODE], _latest_record(), deferred
        )

    def initialise(self, registry: DataFrame) -> None:
        """Seed the table with each school's first registry row, unless already initialised."""
        if not self._table.is_empty():
            return
        null_envelope = {
            name: F.lit(None).cast(dtype)
            for name, dtype in self.extract.envelope.items()
        }
        schools_df = (
            deduplicate_by_key(registry, SCHOOL_CODE, LINE_NO)
            .drop(LINE_NO)
            .withColumns(null_envelope)
        )
        self._table.merge(0, schools_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.merge(batch_id + 1, get_latest_per_school(batch_df))

    def current(self) -> DataFrame:
        """Return the current registry. ``update_id`` is null for rows that were never updated."""
        return self._table.read().select(*self.extract.columns, "update_id")
