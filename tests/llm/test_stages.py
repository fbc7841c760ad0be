"""Tests for resumable pipeline stages, using synthetic documents."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from schoolmart.llm import stages
from tests.support import collect_sorted_rows


def keep_even(spark, docs, folder):
    return docs.filter("doc_id % 2 = 0")


def keep_small(spark, docs, folder):
    return docs.filter("doc_id < 5")


def fail_while_writing(spark, docs, folder):
    return docs.filter(F.assert_true(F.col("doc_id") < 5, "disk full").isNull())


def write_documents(folder: Path, count: int) -> None:
    ids = pa.array(range(count), pa.int64())
    docs_table = pa.table({"doc_id": ids, "text": ids.cast(pa.string())})
    pq.write_table(docs_table, folder / "documents.parquet")


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(second_stage=keep_small, other_inputs=()):
        named_stages = [("even", keep_even), ("small", second_stage)]
        return list(
            stages.run_stages(
                spark, named_stages, str(tmp_path), str(tmp_path / "out"), other_inputs
            )
        )

    write_documents(tmp_path, 10)
    return run_pipeline


def test_failed_run_resumes_after_last_completed_stage(spark, run):
    with pytest.raises(Exception, match="disk full"):
        run(fail_while_writing)
    resumed_results = run()
    assert [(result.rows, result.reused) for result in resumed_results] == [
        (5, True),
        (3, False),
    ]
    assert collect_sorted_rows(spark.read.parquet(resumed_results[-1].path)) == [
        (0, "0"),
        (2, "2"),
        (4, "4"),
    ]
    assert [result.path for result in run() if result.reused] == [
        result.path for result in resumed_results
    ]


def test_rerunning_a_stage_reruns_downstream_stages(run):
    Path(run()[0].path, "_SUCCESS").unlink()
    assert [(result.rows, result.reused) for result in run()] == [
        (5, False),
        (3, False),
    ]


@pytest.mark.parametrize(("count", "kept"), [(4, 2), (0, 0)])
def test_changed_inputs_rerun_all_stages_and_preserve_previous_outputs(
    spark, run, tmp_path, count, kept
):
    previous_results = run()
    write_documents(tmp_path, count)
    assert [(result.rows, result.reused) for result in run()] == [(kept, False)] * 2
    assert [spark.read.parquet(result.path).count() for result in previous_results] == [
        5,
        3,
    ]


def test_missing_input_fails_before_any_stage_runs(run, tmp_path):
    with pytest.raises(AnalysisException, match="benchmark"):
        run(other_inputs=["benchmark"])
    assert not (tmp_path / "out").exists()
