"""Compare named queries with their DuckDB reference SQL on sample, edge-case and empty extracts."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from schoolmart.plans import get_named_queries
from tests.support import (
    assert_same_result,
    get_physical_plan,
    run_sql,
    get_reference_sql,
)

QUERIES = get_named_queries()

# These queries cannot be expressed in SQL; each has dedicated tests elsewhere.
WITHOUT_SQL = {
    "approx_amount_quartiles",
    "approx_distinct_schools",
    "closed_school_successor_match",
    "closed_school_transfers",
    "csv_header_audit",
    "database_star_deploy_job",
    "ingest_enrollment_csv",
    "ingest_registry_csv",
    "ingest_staff_csv",
    "load_fact_eu_cost_lines",
    "office_delivery_load_job",
    "office_files_cleaning_job",
    "profile_raw_csv",
    "province_workforce_clusters",
    "ratio_with_recovered_students",
    "school_closure_risk",
    "school_closure_risk_quality",
}
# These queries return metadata about warehouse objects, which exist even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "database_star_deploy_job": 102,
    "office_delivery_load_job": 15,
}


def _assert_no_slow_operator(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    for slow_operator in ("Python", "CartesianProduct", "NestedLoopJoin"):
        assert slow_operator not in plan


@pytest.fixture(scope="module", autouse=True)
def guarded_writes() -> Iterator[None]:
    """Check every Parquet write for slow operators so that intermediate plans are covered too."""
    original_write = DataFrameWriter.parquet

    def write_with_plan_check(writer: DataFrameWriter, *args, **kwargs) -> None:
        _assert_no_slow_operator(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_with_plan_check)
        yield


def _check_query(spark: SparkSession, name: str, folder: str, dataset: str) -> None:
    result_df = QUERIES[name](spark, folder)
    _assert_no_slow_operator(result_df)
    if name in WITHOUT_SQL:
        rows = result_df.collect()
        assert dataset != "empty_data" or len(rows) == EMPTY_INPUT_ROW_COUNTS.get(
            name, 0
        )
    else:
        assert_same_result(result_df, run_sql(get_reference_sql(QUERIES[name]), folder))


@pytest.fixture(scope="module")
def checks(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently in separate sessions; a single case leaves cores idle."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["dataset"])
        for item in request.session.items
        if item.originalname == "test_query_gives_the_result_of_its_sql"
    ]
    dataset_dirs = {dataset: request.getfixturevalue(dataset) for _, dataset in cases}
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, dataset): pool.submit(
            _check_query, spark.newSession(), name, dataset_dirs[dataset], dataset
        )
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["medium_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_gives_the_result_of_its_sql(checks, name, dataset):
    checks[name, dataset].result()


def test_every_query_has_reference_sql_unless_exempt():
    assert {
        name for name, query in QUERIES.items() if get_reference_sql(query) is None
    } == WITHOUT_SQL


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
