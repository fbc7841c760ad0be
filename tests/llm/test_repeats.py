from __future__ import annotations

import hashlib
import os
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from schoolmart.llm import queries, repeats
from schoolmart.llm.arrays import to_utf8_buffer
from schoolmart.llm.run_length_index import RunLengthIndex, find_earlier_matches
from tests.llm.support import documents, generate_text, read_rows, replace_random_words
from tests.support import collect_sorted_rows

TEXTS = st.lists(st.text("ab\0é", max_size=40), min_size=1, max_size=6)


def brute_force_remove_repeats(rows, length=50):
    """Return each row's ID, removed ranges and retained bytes by tracking all earlier windows."""
    results = [(None, [], (text or "").encode()) for key, text in rows if key is None]
    seen_windows = set()
    keyed_rows = sorted(
        (key, (text or "").encode()) for key, text in rows if key is not None
    )
    for doc_id, doc_rows in groupby(keyed_rows, lambda row: row[0]):
        doc_windows = set()
        for _, data in doc_rows:
            mask = bytearray(len(data))
            for start in range(len(data) - length + 1):
                doc_windows.add(window := data[start : start + length])
                if window in seen_windows:
                    mask[start : start + length] = b"\1" * length
            retained_bytes = bytes(
                byte for byte, is_removed in zip(data, mask) if not is_removed
            )
            results.append(
                (
                    doc_id,
                    [match.span() for match in re.finditer(b"\1+", mask)],
                    retained_bytes,
                )
            )
        seen_windows |= doc_windows
    return sorted(results, key=lambda row: (row[0] is not None, *row))


@settings(deadline=None)
@given(TEXTS)
def test_matching_statistics_equal_common_prefix_length_with_previous_suffix(texts):
    data, bounds = to_utf8_buffer(pa.array(texts))
    rows, lengths = RunLengthIndex.build(data, bounds).matching_statistics(
        data, bounds, 20
    )
    suffixes = [
        text.encode()[offset:] for text in texts for offset in range(len(text.encode()))
    ]
    suffix_by_row = dict(zip(rows.tolist(), suffixes))
    assert [suffix_by_row[row] for row in sorted(suffix_by_row)] == sorted(suffixes)
    common_prefixes = [
        os.path.commonprefix([suffix_by_row[row], suffix_by_row.get(row - 1, b"")])
        for row in rows
    ]
    assert lengths.tolist() == [min(len(prefix), 20) for prefix in common_prefixes]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 12))
def test_finds_matches_only_against_lower_ranked_texts(texts, length):
    encoded = [text.encode() for text in texts]
    ranks = np.arange(len(texts))[::-1] // 2
    data, bounds = to_utf8_buffer(pa.array(texts))
    expected = [
        bounds[index] + offset
        for index, text in enumerate(encoded)
        for offset in range(len(text) - length + 1)
        if any(
            text[offset : offset + length] in t
            for t, r in zip(encoded, ranks)
            if r < ranks[index]
        )
    ]
    assert find_earlier_matches(data, bounds, ranks, length).tolist() == expected


def test_duplicate_texts_add_minimal_index_overhead():
    single_index, repeated_index = (
        RunLengthIndex.build(*to_utf8_buffer(pa.array([generate_text(0, 200)] * n)))
        for n in (1, 100)
    )
    assert len(repeated_index.end_samples) <= len(single_index.end_samples) + 2


PASSAGE = generate_text("passage", 70)
ROWS = [
    *[
        (10 * n, f"{generate_text(n, 30)} {PASSAGE} {generate_text(-n, 30)}")
        for n in range(1, 30)
    ],
    *[
        (10 * n + 1, replace_random_words(generate_text("base", 400), n, 9))
        for n in range(12)
    ],
    *[(10 * n + 2, generate_text("copy", 50)) for n in range(20)],
    (-7, "x" * 50),
    (3, "x" * 49),
    (4, "x" * 6000),
    (5, "ab" * 30 + "é"),
    (6, "ab" * 30 + "è"),
    (7, generate_text("split", 40)[:40]),
    (8, generate_text("split", 40)[40:80]),
    (9, generate_text("split", 40)),
    (13, generate_text("own", 30) * 3),
    (14, None),
    (15, ""),
    (16, generate_text("twice", 30)),
    (16, generate_text("twice", 30)),
    (16, PASSAGE),
    (None, PASSAGE),
    (2**62, generate_text("twice", 30)),
]


@pytest.mark.parametrize(("length", "shard_bytes"), [(50, 2**20), (50, 150), (9, 999)])
def test_deduplication_matches_brute_force_across_shard_sizes(
    spark, length, shard_bytes
):
    docs_df = documents(spark, ROWS, "kept", "row", "marks", "text_key", "cut")
    result_df = repeats.remove_duplicate_substrings(docs_df, length, shard_bytes)
    assert result_df.columns == [*docs_df.drop("kept").columns, "removed", "kept"]
    assert collect_sorted_rows(
        result_df, "doc_id", "removed", "kept"
    ) == brute_force_remove_repeats(ROWS, length)


def test_redistributing_skewed_anchors_preserves_result(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(repeats, "_SAMPLED", 1)
    result_df = repeats.remove_duplicate_substrings(documents(spark, ROWS))
    assert collect_sorted_rows(
        result_df, "doc_id", "removed", "kept"
    ) == brute_force_remove_repeats(ROWS)


def test_removes_duplicate_substring_at_end_of_long_text(spark):
    filler = generate_text("filler", 250_000)
    result_df = repeats.remove_duplicate_substrings(
        documents(spark, [(1, PASSAGE), (2, f"{filler}|{PASSAGE}")])
    )
    assert collect_sorted_rows(result_df, "doc_id", "kept")[1] == (
        2,
        f"{filler}|".encode(),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(repeats.remove_duplicate_substrings(documents(spark, [])))
        == []
    )


def test_query_matches_brute_force_on_sample_data(spark, small_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_data, "documents")]
    expected = []
    for doc_id, spans, retained_bytes in brute_force_remove_repeats(rows):
        removed_count = sum(end - start for start, end in spans)
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected.append(
            (
                doc_id,
                len(retained_bytes) + removed_count,
                removed_count,
                len(spans),
                digest,
            )
        )
    assert collect_sorted_rows(queries.repeated_bytes(spark, small_data)) == expected
