"""Test the properties the jobs need to run on a cluster and scale to large tables."""

from __future__ import annotations

import itertools
import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from schoolmart import scratch
from schoolmart.jobs import parquet_extracts, registry_repair, warehouse_load
from schoolmart.parallel import run_concurrently
from schoolmart.plans import get_named_queries
from schoolmart.session import session_settings
from schoolmart.sources.extracts import ENROLLMENT, REGISTRY
from schoolmart.warehouse.dimensions import school_candidates
from tests.scan_counts import count_scans
from tests.support import (
    assert_same_result,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
    list_working_files,
)

QUERIES = get_named_queries()


@pytest.mark.parametrize(
    "name",
    [
        "orphan_rows",
        "load_fact_enrollment",
        "eu_fund_concentration",
        "registry_changes",
        "institute_successors",
    ],
)
def test_results_match_reference_sql_with_broadcast_disabled(
    spark, as_if_large, awkward_data, name
):
    assert_same_result(
        QUERIES[name](spark, awkward_data),
        run_sql(get_reference_sql(QUERIES[name]), awkward_data),
    )


def test_ratio_query_scans_each_extract_once_and_aggregates_before_join(
    spark, as_if_large, small_data
):
    plan = get_physical_plan(QUERIES["student_teacher_ratio"](spark, small_data))
    assert plan.count("FileScan") == 3 and "Broadcast" not in plan
    assert re.search(
        r"HashAggregate\(keys=\[codice_scuola#\d+, anno_scolastico#\d+\], functions=\[partial_sum",
        plan,
    )


@pytest.mark.parametrize("name", ["matched_rows", "missing_keys", "eu_funds_by_area"])
def test_raw_rows_are_not_shuffled_by_school_when_lookup_exceeds_size_estimate(
    spark, small_data, name
):
    with session_settings(
        spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    ):
        result_df = QUERIES[name](spark, small_data)
        result_df.collect()
    plan_nodes = (
        get_physical_plan(result_df).split("== Initial Plan ==")[0].splitlines()
    )
    for node, child in itertools.pairwise(plan_nodes):
        if re.search(r"\bExchange hashpartitioning\(codice\w+#\d+, \d+\)", node):
            assert "Aggregate" in child


def test_wide_table_validation_produces_single_column_optimizer_constraints(
    spark, small_data
):
    candidates = school_candidates(REGISTRY.read(spark, small_data))
    constraints = (
        candidates.accepted()._jdf.queryExecution().optimizedPlan().constraints()
    )
    conditions = constraints.mkString("\n").splitlines()
    assert len(conditions) >= len(REGISTRY.columns)
    assert all(
        len(set(re.findall(r"\w+#\d+", condition))) == 1 for condition in conditions
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_physical_plan(QUERIES["grade_age_check"](spark, small_data))
    assert "EqualTo(annocorso,1)" in plan
    assert "ReadSchema: struct<annocorso:int,fasciaeta:string>" in plan


def test_temporary_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with scratch.temporary_folder(spark, "test") as temp_dir:
        assert all(
            checkpoint_dir in path
            for path in scratch.materialize(spark.range(3), temp_dir).inputFiles()
        )
    assert not Path(temp_dir).exists() and Path(checkpoint_dir).exists()


def test_scope_cleans_up_scratch_tables_from_all_threads_on_failure(spark):
    files_before = list_working_files(spark)
    with pytest.raises(ZeroDivisionError), scratch.scope(spark):
        run_concurrently(
            spark, lambda: scratch.materialize(spark.range(3)), lambda: 1 / 0
        )
    assert list_working_files(spark) == files_before


def test_load_cleans_up_scratch_tables_at_any_size(
    spark, any_size, warehouse, awkward_data
):
    files_before = list_working_files(spark)
    load_results = parquet_extracts.load(warehouse, awkward_data)
    QUERIES["eu_funds_by_area"](spark, awkward_data).collect()
    assert list_working_files(spark) == files_before
    assert all(
        result.inserted == warehouse.read(table).count()
        for table, result in load_results.items()
    )


def test_large_extract_scan_counts_are_bounded(small_data, tmp_path):
    max_scans_by_query = {
        "build_dim_school": 1,
        "area_disparity_scorecard": 2,
        "load_fact_enrollment": 3,
    }
    scan_counts = count_scans(max_scans_by_query, small_data, tmp_path)
    for name, max_enrollment_scans in max_scans_by_query.items():
        assert 1 <= scan_counts[name, ENROLLMENT.name] <= max_enrollment_scans
        assert 1 <= scan_counts[name, REGISTRY.name] <= 3


def test_load_without_enrollment_fact_materializes_only_enrollment_years(
    spark, warehouse, awkward_data, tmp_path, monkeypatch
):
    parquet_extracts.export_cleaned(spark, awkward_data, str(tmp_path))
    materialized_columns = []
    original_materialize = scratch.materialize

    def materialize_spy(df, *args, **kwargs):
        materialized_columns.append(df.columns)
        return original_materialize(df, *args, **kwargs)

    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    warehouse_load.load(warehouse, str(tmp_path), facts=[])
    assert ["annoscolastico"] in materialized_columns and not any(
        "alunni" in columns for columns in materialized_columns
    )


def test_gzip_and_uncompressed_files_produce_same_cleaned_rows(
    spark, awkward_data, tmp_path
):
    rows_by_suffix = {}
    for suffix, gzip in {".csv": False, ".gz": True}.items():
        raw_dir, cleaned_dir = (
            tmp_path / f"{name}-{gzip}" for name in ("raw", "cleaned")
        )
        parquet_extracts.export_raw(
            spark, awkward_data, str(raw_dir), ENROLLMENT, REGISTRY, gzip=gzip
        )
        registry_repair.run(spark, str(raw_dir), str(cleaned_dir), gzip=gzip)
        assert {path.suffix for path in tmp_path.glob(f"*-{gzip}/*/part-*")} == {suffix}
        rows_by_suffix[suffix] = collect_sorted_rows(
            registry_repair.read_repaired(spark, str(cleaned_dir))
        )
    assert rows_by_suffix[".gz"] == rows_by_suffix[".csv"] != []


def test_new_temp_path_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_temp_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
