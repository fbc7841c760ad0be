from __future__ import annotations

import datetime as dt
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from schoolmart.sources.extracts import ENROLLMENT, REGISTRY
from schoolmart.streaming.enrollment import (
    DailyOrphanImpact,
    EnrollmentLoad,
    ProvinceTotals,
)
from schoolmart.streaming.inbox import Inbox, StreamJob, replay, drop_recent_duplicates
from schoolmart.streaming.registry import RegistryUpsert
from schoolmart.streaming.revised_table import MergeOnReadTable, sum_columns
from schoolmart.warehouse.loads import load_schools
from tests.support import (
    make_arrow_table,
    make_df,
    collect_sorted_rows,
    table,
    list_working_files,
)


def record(record_id, day_offset, school_code, students):
    values = {
        "annoscolastico": 202425,
        "codicescuola": school_code,
        "ordinescuola": "P",
        "alunni": students,
    }
    return {
        "record_id": record_id,
        "sent_at": dt.datetime(2024, 1, 1, 23, 59) + dt.timedelta(day_offset),
        **values,
    }


def update(update_id, day, school_code, school_name):
    issued_at = dt.datetime(2025, 9, day)
    return {
        "update_id": update_id,
        "issued_at": issued_at,
        "codicescuola": school_code,
        "denominazionescuola": school_name,
    }


FIRST_BATCH = [record(1, 0, "A", 90), record(1, 0, "A", 90), record(2, 300, "A", 5)]
SECOND_BATCH = [
    record(1, 0, "A", 90),
    record(3, 0, "GONE", 10),
    record(4, 300, "A", None),
]


@pytest.fixture
def inbox(tmp_path) -> Inbox:
    (tmp_path / "inbox").mkdir()
    return Inbox(str(tmp_path / "inbox"), state_partitions=2)


@pytest.fixture
def registry(spark):
    rows = [("A", "first", "ROMA"), ("A", "copy", "BARI"), ("B", "other", None)]
    return make_df(
        spark,
        REGISTRY,
        *[
            dict(zip(["codicescuola", "denominazionescuola", "provincia"], r))
            for r in rows
        ],
    )


def deliver(job: StreamJob, inbox: Inbox, records) -> None:
    file_name = f"{len(list(Path(inbox.path).iterdir()))}.parquet"
    pq.write_table(make_arrow_table(job.extract, records), Path(inbox.path, file_name))
    job.start(inbox).awaitTermination()


def deliver_with_crash(make_job, inbox: Inbox, records) -> StreamJob:
    """Fail between the batch write and the checkpoint commit, then restart with a new job."""
    failing_job = make_job()
    original_process = failing_job.process

    def process_then_fail(batch, batch_id):
        original_process(batch, batch_id)
        raise ConnectionError("cluster lost")

    failing_job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="cluster lost"):
        deliver(failing_job, inbox, records)
    restarted_job = make_job()
    restarted_job.start(inbox).awaitTermination()
    return restarted_job


def test_enrollment_load_is_exactly_once_despite_redelivery_and_crash(
    spark, warehouse, registry, inbox, tmp_path
):
    load_schools(warehouse, registry, make_df(spark, ENROLLMENT))

    def make_job():
        return EnrollmentLoad(warehouse, str(tmp_path / "job"))

    deliver(make_job(), inbox, FIRST_BATCH)
    job = deliver_with_crash(make_job, inbox, [*SECOND_BATCH, record(5, 0, "A", 90)])
    assert collect_sorted_rows(job.accepted(), "record_id", "numero_alunni") == [
        (1, 90),
        (2, 5),
        (5, 90),
    ]
    assert collect_sorted_rows(job.quarantine(), "record_id", "reject_reason") == [
        (3, "unknown_school"),
        (4, "missing_value"),
    ]


def test_province_totals_update_per_batch_and_recover_from_crash(
    registry, inbox, tmp_path
):
    def make_job():
        return ProvinceTotals(registry, str(tmp_path / "job"))

    deliver(make_job(), inbox, FIRST_BATCH)
    assert collect_sorted_rows(make_job().totals()) == [(202425, "ROMA", "P", 2, 95)]
    job = deliver_with_crash(make_job, inbox, SECOND_BATCH)
    assert collect_sorted_rows(job.totals()) == [
        (202425, "NON DISPONIBILE", "P", 1, 10),
        (202425, "ROMA", "P", 3, 95),
    ]


def test_late_record_updates_aggregate_for_its_event_date(registry, inbox, tmp_path):
    job = DailyOrphanImpact(registry, str(tmp_path / "job"))
    deliver(job, inbox, FIRST_BATCH)
    assert collect_sorted_rows(job.days())[0] == (
        dt.date(2024, 1, 1),
        1,
        90,
        0,
        0.0,
        "low",
    )
    deliver(job, inbox, SECOND_BATCH)
    deliver(job, inbox, FIRST_BATCH)
    assert collect_sorted_rows(job.days())[0] == (
        dt.date(2024, 1, 1),
        2,
        100,
        10,
        10.0,
        "high",
    )


def test_registry_upsert_ignores_stale_updates(spark, registry, inbox, tmp_path):
    def make_job():
        job = RegistryUpsert(spark, str(tmp_path / "job"), deferred=1)
        job.initialise(registry)
        return job

    deliver(make_job(), inbox, [update(1, 9, "A", "renamed"), update(2, 9, "A", None)])
    late_updates = [
        update(3, 2, "A", "stale"),
        update(1, 9, "A", "renamed"),
        update(4, 1, "C", "new"),
        update(5, 1, None, "x"),
    ]
    job = deliver_with_crash(make_job, inbox, late_updates)
    assert collect_sorted_rows(
        job.current(), "codicescuola", "denominazionescuola", "update_id"
    ) == [
        ("A", None, 2),
        ("B", "other", None),
        ("C", "new", 4),
    ]


def test_small_merges_write_only_deltas_and_storage_stays_bounded_across_restarts(
    spark, tmp_path
):
    schema = "key int, n bigint"

    def open_table():
        return MergeOnReadTable(
            spark, str(tmp_path), schema, ["key"], sum_columns("n"), deferred=3
        )

    open_table().merge(0, table(spark, schema, [(key, 1) for key in range(40)]))
    row_counts = []
    for revision in (1, 2, 3, 3, 4, 4, *range(5, 13)):
        open_table().merge(revision, table(spark, schema, [(7, 1)]))
        assert collect_sorted_rows(open_table().read()) == [
            (k, 1 + revision * (k == 7)) for k in range(40)
        ]
        row_counts.append(
            sum(pq.read_metadata(p).num_rows for p in tmp_path.rglob("*.parquet"))
        )
    assert row_counts == [41, 42, 43, 43, *[83] * 10]


def test_drop_recent_duplicates_deduplicates_within_each_partition(spark):
    records_df = spark.range(0, 90_000, 1, 2).selectExpr(
        "if(id % 3 = 0, -1, id) AS record_id"
    )
    deduped_df = drop_recent_duplicates(records_df, "record_id")
    assert collect_sorted_rows(
        deduped_df.selectExpr("count_if(record_id = -1)", "count(*)")
    ) == [(2, 60_002)]


def test_scratch_tables_are_cleaned_up_for_any_batch_size(
    spark, any_size, warehouse, registry, inbox, tmp_path
):
    load_schools(warehouse, registry, None)
    job = EnrollmentLoad(warehouse, str(tmp_path / "job"))
    files_before = list_working_files(spark)
    for n in range(10):
        batch = make_arrow_table(
            job.extract, [record(n, 0, "A", 1), record(10 + n, 0, "GONE", 1)]
        )
        pq.write_table(batch, Path(inbox.path, f"{n}.parquet"))
    job.start(replace(inbox, files_per_batch=1)).awaitTermination()
    assert collect_sorted_rows(job.accepted(), "record_id") == [(n,) for n in range(10)]
    assert job.quarantine().count() == 10 and list_working_files(spark) == files_before


def test_interrupted_replay_delivers_rows_exactly_once_in_source_order(
    spark, small_data, tmp_path
):
    job = RegistryUpsert(spark, str(tmp_path))
    batches, failing_batch_ids = [], {1}

    def capture_batch(batch, batch_id):
        if batch_id in failing_batch_ids:
            failing_batch_ids.clear()
            raise ConnectionError("cluster lost")
        batches.append([row.update_id for row in batch.collect()])

    job.process = capture_batch
    with pytest.raises(StreamingQueryException, match="cluster lost"):
        replay(job, small_data, deliveries=3)
    replay(job, small_data, deliveries=3)
    source_ids = pq.read_table(Path(small_data, "registry_updates.parquet"))[
        "update_id"
    ].to_pylist()
    assert len(batches) == 3 and sum(batches, []) == source_ids
