from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from schoolmart.llm import corpus, exact_dedup, queries, queries_sql
from schoolmart.llm.binary_fuse import BinaryFuseFilter
from tests.llm.support import documents, generate_text, run_corpus_sql
from tests.support import assert_same_result, collect_sorted_rows

LONG_TEXT = generate_text("long", 200_000)
ROWS = [
    *[(n, "hot  text" if n % 7 == 3 else "hot text") for n in range(20, 80)],
    (1, "a b"),
    (90, "a\t\n\x0b\x0c\r b"),
    (2, "a\xa0b"),
    (3, "A b"),
    (4, None),
    (91, " "),
    (5, ""),
    (6, LONG_TEXT + "x"),
    (92, LONG_TEXT + "y"),
    (93, LONG_TEXT + "x"),
    (7, "twice"),
    (7, "twice"),
    (7, "a b"),
    (None, "A b"),
    (None, "no id"),
]


def brute_force_exact_dedup(rows):
    normalized_texts = [re.sub("[\x20\x09-\x0d]", "", text or "") for _, text in rows]
    results = []
    for (doc_id, _), normalized in zip(rows, normalized_texts):
        duplicates = [
            row for row, other in zip(rows, normalized_texts) if other == normalized
        ]
        keep_id, _ = min(
            duplicates, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
        )
        digest = hashlib.sha256(normalized.encode()).hexdigest()
        results.append((doc_id, keep_id, len(duplicates), doc_id == keep_id, digest))
    return sorted(
        results, key=lambda row: [(value is not None, value) for value in row]
    )


@pytest.mark.parametrize("size", [0, 1, 2, 10, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys, absent_keys = np.split(
        np.random.default_rng(size).integers(-(2**63), 2**63, 10**6), [size]
    )
    fuse_filter = BinaryFuseFilter.build(np.tile(keys, 2))
    assert fuse_filter.might_contain(keys).all()
    assert fuse_filter.might_contain(absent_keys).mean() < 3 / 2**16
    assert size < 100_000 or fuse_filter.table.nbytes * 8 < 20 * size


@pytest.mark.parametrize("batches", [1, 3])
def test_duplicate_groups_match_brute_force_for_any_batch_count(
    spark, monkeypatch, batches
):
    monkeypatch.setattr(exact_dedup, "KEYS_PER_FILTER", 1)
    monkeypatch.setattr(exact_dedup, "shuffle_partitions", lambda spark: 1)
    docs_df = documents(spark, ROWS, "digest", "id", "kept")
    assert collect_sorted_rows(
        exact_dedup.find_exact_duplicates(docs_df, batches)
    ) == brute_force_exact_dedup(ROWS)


def test_hash_collisions_are_resolved_by_byte_comparison(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_digest", lambda body: F.xxhash64(body) % 2)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", 0)
    assert collect_sorted_rows(
        exact_dedup.find_exact_duplicates(documents(spark, ROWS))
    ) == brute_force_exact_dedup(ROWS)


def test_incremental_ingest_deduplicates_against_snapshot_without_modifying_it(
    spark, tmp_path
):
    existing_df = documents(spark, [(1, "known"), (2, "old")])
    exact_dedup.ingest(existing_df, [], str(tmp_path / "old"))
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "old").rglob("*")
    }
    old_snapshot = exact_dedup.Snapshot(existing_df, str(tmp_path / "old"))
    batch_df = documents(spark, [(3, "k nown"), (4, "new"), (5, "new")])
    new_snapshot = exact_dedup.ingest(batch_df, [old_snapshot], str(tmp_path / "new"))
    members = collect_sorted_rows(
        new_snapshot.members(), "doc_id", "class_id", "founder"
    )
    assert members == [(3, 1, False), (4, 4, True), (5, 4, False)]
    assert (
        new_snapshot.screen(new_snapshot.members().select("digest").distinct()).count()
        == 1
    )
    assert {
        path: path.stat().st_mtime_ns for path in (tmp_path / "old").rglob("*")
    } == mtimes_before


def test_dedup_keeps_one_row_per_group_with_all_columns(spark):
    deduped_df = exact_dedup.drop_copies(documents(spark, ROWS, "row", "id"))
    assert deduped_df.columns == ["doc_id", "text", "row", "id"]
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (n,) for n in (None, 2, 3, 6, 7, 24, 90, 91, 92)
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(exact_dedup.drop_copies(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, medium_data):
    expected = run_corpus_sql(queries_sql.EXACT_COPIES, medium_data)
    assert_same_result(queries.exact_copies(spark, medium_data), expected)
