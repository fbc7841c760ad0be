from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from schoolmart.llm.corpus import sample_by_hash
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("rows", "size"), [(0, 5), (4, 5), (100_000, 1), (100_000, 300)]
)
def test_sample_by_hash_returns_non_null_keys_with_lowest_hashes(spark, rows, size):
    keys_df = spark.range(rows).select(F.nullif("id", F.lit(2)).alias("key"))
    expected_df = keys_df.dropna().orderBy(F.xxhash64("key")).limit(size)
    assert collect_sorted_rows(
        sample_by_hash(keys_df, "key", size)
    ) == collect_sorted_rows(expected_df)
