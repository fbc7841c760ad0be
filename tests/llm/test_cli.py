"""Tests for the corpus CLI. The texts and the credential are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from schoolmart.llm import cli
from tests.llm.support import documents
from tests.support import collect_sorted_rows


@pytest.fixture
def source(spark, tmp_path):
    rows = [(1, "one two"), (2, "one  two"), (3, "token=madeupmadeup"), (4, None)]
    pq.write_table(
        documents(spark, rows, "lang").toArrow(), tmp_path / "documents.parquet"
    )
    return tmp_path / "documents.parquet"


def run(spark, *args):
    cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))
    return spark.read.parquet(str(args[-1]))


def test_list_secrets_omits_secret_values(spark, source, tmp_path):
    secrets_df = run(spark, "list-secrets", source, tmp_path / "secrets")
    assert collect_sorted_rows(secrets_df) == [(3, "assign", "secret", 0, 18, None)]


def test_input_table_arguments_follow_usage_order(spark, source, tmp_path):
    items_df = documents(spark, []).withColumnRenamed("doc_id", "item_id")
    pq.write_table(items_df.toArrow(), tmp_path / "items.parquet")
    result_df = run(
        spark, "drop-leaks", source, tmp_path / "items.parquet", tmp_path / "kept"
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        spark.read.parquet(str(source))
    )


def test_rejects_missing_input_or_existing_output(spark, source, tmp_path):
    with pytest.raises(FileNotFoundError):
        run(spark, "drop-toxic", source, tmp_path / "labels", tmp_path / "civil")
    with pytest.raises(FileExistsError):
        run(spark, "drop-copies", source, source)
    assert pq.read_table(source).num_rows == 4
