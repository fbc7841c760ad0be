"""Check that per-task memory in warehouse jobs does not grow with table size (synthetic data)."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from schoolmart import scratch
from schoolmart.jobs import integrity
from schoolmart.operators import sizing
from schoolmart.operators.numbering import number_by_position
from schoolmart.operators.validation import ValidationResult
from schoolmart.parallel import map_concurrently
from schoolmart.session import session_settings
from schoolmart.sources.extracts import ENROLLMENT_FEED, EU_COST_LINES, REGISTRY
from schoolmart.warehouse import catalog, deliveries, loads, views
from schoolmart.warehouse.tables import COST_FACTS, DIM_SCHOOL, FACT_ENROLLMENT
from tests.support import make_df, get_physical_plan, collect_sorted_rows, table


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Target 500 rows per task and pack scan partitions as if files far outnumbered cores."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield


@pytest.fixture
def one_school(spark, warehouse):
    loads.load_schools(warehouse, make_df(spark, REGISTRY, {"codicescuola": "A"}), None)
    return warehouse


def returns(spark, num_rows):
    values = {
        "annoscolastico": 202425,
        "codicescuola": "A",
        "ordinescuola": "P",
        "alunni": 1,
    }
    return make_df(
        spark,
        ENROLLMENT_FEED,
        *[{"record_id": n * 5000, **values} for n in range(num_rows)],
    )


def rows_per_file(directory):
    return [
        pq.read_metadata(path).num_rows for path in Path(directory).rglob("*.parquet")
    ]


def test_row_numbering_does_not_broadcast_input_with_small_size_estimate(spark):
    df = scratch.materialize(spark.range(200_000), dense=True)
    numbered_df = number_by_position(df, "id", "number")
    materialized_df = scratch.materialize(numbered_df)
    assert "BroadcastHashJoin [_block" not in get_physical_plan(numbered_df)
    assert len(materialized_df.inputFiles()) > 1
    assert materialized_df.filter("number = id + 1").count() == 200_000


def test_foreign_key_check_does_not_broadcast_large_compressible_key_set(
    spark, written_plans
):
    codes_df = spark.range(600_000).select(F.format_string("S%012d", "id").alias("key"))
    parent_keys_df = scratch.materialize(codes_df, dense=True)
    assert sizing.can_broadcast(parent_keys_df)
    cases = [(None, None), ("S000000000007", None), ("gone", "unknown")]
    df = table(spark, "key string", [case[:1] for case in cases])
    labelled_df = (
        ValidationResult.of(df).foreign_key("key", parent_keys_df, "unknown").labelled()
    )
    assert collect_sorted_rows(labelled_df) == cases
    assert not set(parent_keys_df.inputFiles()) & set(labelled_df.inputFiles())
    assert not any("Broadcast" in plan for plan in written_plans)


def test_large_dimension_is_sorted_across_multiple_tasks(spark, warehouse, small_tasks):
    registry_df = make_df(
        spark, REGISTRY, *[{"codicescuola": f"S{n}"} for n in range(2000)]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        loads.load_schools(warehouse, registry_df, None)
    row_counts = rows_per_file(warehouse.path(DIM_SCHOOL))
    assert sum(row_counts) == 2000 and max(row_counts) <= 750


def test_concurrent_loads_get_own_shuffle_partition_count_and_restore_config(spark):
    def get_shuffle_partitions(rows_in_millions):
        with sizing.sized_for(spark.range(1), rows_in_millions * 1_000_000):
            spark.range(1).count()
            return int(spark.conf.get("spark.sql.shuffle.partitions"))

    conf_before = spark.conf.getAll
    assert map_concurrently(spark, [2, 30, 500], get_shuffle_partitions) == {
        2: 8,
        30: 30,
        500: 500,
    }
    assert spark.conf.getAll == conf_before


@pytest.mark.parametrize("append", [False, True])
def test_large_batch_is_deduplicated_and_sorted_across_multiple_tasks(
    spark, one_school, small_tasks, append
):
    records_df = returns(spark, 6000)
    feed_df = scratch.materialize(
        records_df.union(records_df.limit(60)).repartition(13)
    )
    index_in_partition = F.monotonically_increasing_id() % 2**33
    guarded_df = feed_df.withColumn(
        "guard", F.assert_true(index_in_partition < 1000).cast("string")
    )
    deliveries.load_returns(one_school, guarded_df, append=append)
    row_counts = rows_per_file(one_school.path(FACT_ENROLLMENT))
    assert max(row_counts) <= 1000
    actual = collect_sorted_rows(
        one_school.read(FACT_ENROLLMENT), "id_alunni", "line_no"
    )
    assert actual == [(n + 1, n * 5000) for n in range(6000)]


@pytest.mark.parametrize("name", [views.STUDENTS_VIEW, views.RATIO_VIEW])
def test_views_do_not_broadcast_school_dimension(spark, one_school, name):
    deliveries.load_returns(one_school, returns(spark, 3), append=True)
    catalog.publish_to_session(one_school)
    published_df = spark.table(name)
    computed_df = views.get_relations(one_school)[name]
    for view_df in (published_df, computed_df):
        assert "SortMergeJoin [codice_scuola" in get_physical_plan(view_df)
    assert collect_sorted_rows(published_df) == collect_sorted_rows(computed_df) != []


def test_audit_finds_duplicate_ids_without_grouping_by_id(
    spark, one_school, written_plans
):
    ids = [*range(1, 200), 64, 64, None, -1]
    rows = [(row_id, 202425, "A", "P", 1, None, 5, 1) for row_id in ids]
    one_school.append(FACT_ENROLLMENT, table(spark, FACT_ENROLLMENT.schema, rows))
    counts_by_table = {
        name: counts
        for name, *counts in collect_sorted_rows(integrity.audit(one_school))
    }
    assert counts_by_table["fact_alunni"] == [203, 3, 0, 0, 0, 203]
    assert counts_by_table["dim_scuole"] == [1, 0, 0, 0, 0, 0]
    assert counts_by_table["dim_tempo"] == counts_by_table["fact_personale"] == [0] * 6
    assert not re.search(r"keys=\[id_alunni#", written_plans[-1])


def test_cost_lines_are_numbered_by_fund_without_sorting(
    spark, one_school, written_plans
):
    cost_lines = [
        {"tipo_fondo": fund, "codice_istituto": "A"}
        for fund in ["FSE", "FESR", "X"] * 4
    ]
    loads.load_cost_lines(one_school, make_df(spark, EU_COST_LINES, *cost_lines))
    for fund, fact in COST_FACTS.items():
        actual = collect_sorted_rows(
            one_school.read(fact), fact.id_column, "tipo_fondo"
        )
        assert actual == [(n, fund) for n in range(1, 5)]
    numbering_plans = [
        plan for plan in written_plans if "tipo_fondo" in plan and "AS _slot" in plan
    ]
    assert numbering_plans and not any("Sort [" in plan for plan in numbering_plans)


def test_redelivered_records_are_detected_without_broadcasting_fact_table(
    spark, one_school, written_plans
):
    results = [
        deliveries.load_returns(one_school, returns(spark, n), append=True)
        for n in (3, 5)
    ]
    assert [result.inserted for result in results] == [3, 2]
    join_strategies = re.findall(
        r"(\w+Join) \[line_no#\w+, checksum#", "".join(written_plans)
    )
    assert join_strategies == ["SortMergeJoin"]


def test_large_extract_is_scanned_in_multiple_partitions_for_numbering(
    spark, one_school, small_tasks, monkeypatch
):
    min_partition_counts = []
    original_replace_years = one_school.replace_years

    def spy_replace_years(fact, df):
        min_partition_counts.append(
            int(spark.conf.get("spark.sql.files.minPartitionNum"))
        )
        original_replace_years(fact, df)

    monkeypatch.setattr(one_school, "replace_years", spy_replace_years)
    df = returns(spark, 6000).withColumnRenamed("record_id", "line_no")
    loads.load_fact(one_school, FACT_ENROLLMENT, df, "enrollment", against=[DIM_SCHOOL])
    assert (
        min_partition_counts == [12]
        and one_school.read(FACT_ENROLLMENT).count() == 6000
    )
