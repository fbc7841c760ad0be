"""Enrollment streaming jobs. Late and redelivered records are counted exactly once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from schoolmart.analytics.registry import deduplicate_registry, with_province
from schoolmart.functions.arithmetic import percent, total
from schoolmart.operators.dedupe import distinct_keys
from schoolmart.operators.frames import empty_frame, drop_nulls
from schoolmart.operators.reconcile import flag_orphans, classify_loss_severity
from schoolmart.operators.validation import REJECT_REASON_COLUMN
from schoolmart.parallel import run_concurrently
from schoolmart.sources import files
from schoolmart.sources.extracts import ENROLLMENT_FEED, LINE_NO, SCHOOL_CODE
from schoolmart.streaming.inbox import Inbox, StreamJob
from schoolmart.streaming.revised_table import MergeOnReadTable, sum_columns
from schoolmart.warehouse.facts import check_fact
from schoolmart.warehouse.loads import read_dimension_keys
from schoolmart.warehouse.store import Warehouse
from schoolmart.warehouse.tables import DIM_SCHOOL, FACT_ENROLLMENT

_LOADED_FIELDS = [field for field in FACT_ENROLLMENT.fields if field.name != LINE_NO]


class _EnrollmentFeedJob(StreamJob):
    extract = ENROLLMENT_FEED
    deduplicate_by = "record_id"


class EnrollmentLoad(_EnrollmentFeedJob):
    """Append valid records to a table and quarantine the rest, using the batch load's rules.

    Each micro-batch writes its own partition in both tables, so a retry overwrites it.
    """

    def __init__(self, warehouse: Warehouse, folder: str) -> None:
        super().__init__(warehouse.spark, folder)
        self._warehouse = warehouse
        types = {
            **self.extract.envelope,
            **{f.name: f.data_type for f in _LOADED_FIELDS},
        }
        self._schema = ", ".join(
            f"{name} {data_type}" for name, data_type in types.items()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def write_batch(table: str, df: DataFrame) -> None:
            df.write.parquet(
                files.join(self.folder, table, f"batch={batch_id}"), mode="overwrite"
            )

        # count() materializes the cache, so the deduplication state is updated only once.
        batch_df.persist().count()
        try:
            school_keys = read_dimension_keys(self._warehouse, DIM_SCHOOL)
            result = check_fact(batch_df, FACT_ENROLLMENT, school_keys)
            renames = {field.source_name: field.name for field in _LOADED_FIELDS}
            run_concurrently(
                self.spark,
                partial(
                    write_batch,
                    "accepted",
                    result.accepted().withColumnsRenamed(renames),
                ),
                partial(
                    write_batch,
                    "quarantine",
                    result.rejected().withColumnsRenamed(renames),
                ),
            )
        finally:
            batch_df.unpersist()

    def accepted(self) -> DataFrame:
        """Return the records loaded so far, with their warehouse column names."""
        return self._read("accepted", self._schema)

    def quarantine(self) -> DataFrame:
        """Return the records quarantined so far, with their reject reason."""
        return self._read(
            "quarantine", f"{self._schema}, {REJECT_REASON_COLUMN} string"
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        path = files.join(self.folder, table)
        if not files.exists(self.spark, path):
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(path).drop("batch")


class _RegistryLookupJob(_EnrollmentFeedJob):
    """Base class for jobs that look up schools in a registry snapshot, refreshed on each start."""

    def __init__(self, schools_df: DataFrame, folder: str) -> None:
        super().__init__(schools_df.sparkSession, folder)
        self._registry = self._schools = schools_df

    def start(self, inbox: Inbox) -> StreamingQuery:
        path = files.join(self.folder, "schools")
        self._registry.write.parquet(path, mode="overwrite")
        self._schools = self.spark.read.schema(self._registry.schema).parquet(path)
        return super().start(inbox)


class ProvinceTotals(_RegistryLookupJob):
    """Maintain running totals of records and students per year, province and school level."""

    def __init__(self, registry: DataFrame, folder: str) -> None:
        super().__init__(deduplicate_registry(registry, "provincia"), folder)
        self._keys = ["annoscolastico", "provincia", "ordinescuola"]
        self._table = MergeOnReadTable(
            self.spark,
            files.join(folder, "totals"),
            "annoscolastico int, provincia string, ordinescuola string, "
            "records bigint, students bigint",
            self._keys,
            sum_columns("records", "students"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        school_totals_df = (
            drop_nulls(batch_df, "annoscolastico", SCHOOL_CODE)
            .groupBy("annoscolastico", SCHOOL_CODE, "ordinescuola")
            .agg(F.count("*").alias("records"), total("alunni").alias("students"))
        )
        grouped = with_province(school_totals_df, self._schools).groupBy(*self._keys)
        sum_exprs = [F.sum(name).alias(name) for name in ("records", "students")]
        self._table.merge(batch_id, grouped.agg(*sum_exprs))

    def totals(self) -> DataFrame:
        """Return the totals as of the latest micro-batch."""
        return self._table.read()


class DailyOrphanImpact(_RegistryLookupJob):
    """Track the percentage of students in unregistered schools per ``sent_at`` date.

    A late-arriving record updates the stored row for the date it was sent.
    """

    def __init__(self, registry: DataFrame, folder: str) -> None:
        super().__init__(distinct_keys(registry, SCHOOL_CODE), folder)
        self._table = MergeOnReadTable(
            self.spark,
            files.join(folder, "days"),
            "sent_day date, records bigint, total_students bigint, orphaned_students bigint",
            ["sent_day"],
            sum_columns("records", "total_students", "orphaned_students"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        school_totals_df = batch_df.groupBy(
            F.to_date("sent_at").alias("sent_day"), SCHOOL_CODE
        ).agg(F.count("*").alias("records"), total("alunni").alias("students"))
        daily_totals_df = (
            flag_orphans(school_totals_df, self._schools, SCHOOL_CODE)
            .groupBy("sent_day")
            .agg(
                F.sum("records").alias("records"),
                F.sum("students").alias("total_students"),
                total(F.when(F.col("orphan"), F.col("students"))).alias(
                    "orphaned_students"
                ),
            )
        )
        self._table.merge(batch_id, daily_totals_df)

    def days(self) -> DataFrame:
        """Return the current daily totals with their orphaned percentage and severity."""
        pct_orphaned = percent("orphaned_students", "total_students")
        return self._table.read().withColumns(
            {
                "pct_orphaned": pct_orphaned,
                "severity": classify_loss_severity(pct_orphaned),
            }
        )
