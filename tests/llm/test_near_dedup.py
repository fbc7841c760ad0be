from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from schoolmart.llm import corpus, near_dedup, probminhash, queries
from tests.llm.support import documents, generate_text, read_rows, replace_random_words
from tests.support import collect_sorted_rows


def weights_of(text, width=5):
    words = (text or "").lower().split()
    starts = range(max(len(words) - width + 1, 1))
    shingle_counts = Counter(" ".join(words[start : start + width]) for start in starts)
    return {shingle: 1 + math.log(count) for shingle, count in shingle_counts.items()}


def probability_jaccard(left, right):
    """Compute the probability Jaccard similarity directly from its definition."""
    union = left.keys() | right.keys()
    x, y = (
        np.array([weights.get(key, 0) for key in union]) for weights in (left, right)
    )
    weight_pair_counts = Counter(
        (left[key], right[key]) for key in left.keys() & right.keys()
    )
    return sum(
        count / np.maximum(x / a, y / b).sum()
        for (a, b), count in weight_pair_counts.items()
    )


def brute_force_near_dedup(rows, threshold=0.8, width=5):
    weights = {doc_id: weights_of(text, width) for doc_id, text in rows}
    shingles = {doc_id: set(doc_weights) for doc_id, doc_weights in weights.items()}
    clusters = {doc_id: doc_id for doc_id in weights}
    for left_id, right_id in itertools.combinations(weights, 2):
        if clusters[left_id] == clusters[right_id] or shingles[left_id].isdisjoint(
            shingles[right_id]
        ):
            continue
        if probability_jaccard(weights[left_id], weights[right_id]) >= threshold - 1e-9:
            low, high = sorted((clusters[left_id], clusters[right_id]))
            clusters = {
                key: low if value == high else value for key, value in clusters.items()
            }
    return sorted(clusters.items())


@pytest.mark.parametrize(
    "texts",
    [
        (generate_text(0, 200), replace_random_words(generate_text(0, 200), 1, 6)),
        (
            f"{generate_text(0, 20)} " * 30 + generate_text(1, 40),
            f"{generate_text(0, 20)} {generate_text(1, 40)}",
        ),
        ("a b c d e f", "a b c d e"),
    ],
)
def test_signature_match_rate_approximates_probability_jaccard(texts):
    left, right = probminhash.compute_signatures(
        probminhash.build_weighted_shingles(pa.array(texts), 5), 4000
    )
    assert np.mean(left == right) == pytest.approx(
        probability_jaccard(*map(weights_of, texts)), abs=0.03
    )


def test_signature_is_independent_of_other_texts_in_batch():
    def get_signatures(*texts):
        return probminhash.compute_signatures(
            probminhash.build_weighted_shingles(pa.array(texts), 5), 125
        )

    assert (
        get_signatures(generate_text(0, 90))[0]
        == get_signatures("x", generate_text(0, 90), generate_text(1, 900))[1]
    ).all()


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=14).map(" ".join), min_size=1, max_size=9))
def test_spanning_edges_yield_same_connected_components_as_brute_force(texts):
    clusters = np.arange(len(texts))
    shingles = probminhash.build_weighted_shingles(pa.array(texts), 2)
    for edge in list(probminhash.find_spanning_edges(shingles, clusters, 0.6)):
        low, high = sorted(clusters[list(edge)])
        assert low != high
        clusters[clusters == high] = low
    assert list(enumerate(clusters)) == brute_force_near_dedup(enumerate(texts), 0.6, 2)


WORDS = generate_text("chain", 400).split()
ROWS = [
    *[
        (100 + n, replace_random_words(generate_text("dense", 200), n, 1))
        for n in range(30)
    ],
    *[
        (200 + n, replace_random_words(generate_text("loose", 200), n, 1 + n % 5))
        for n in range(40)
    ],
    *[(300 - n, " ".join(WORDS[15 * n : 15 * n + 200])) for n in range(10)],
    *[(400 + n, generate_text("copy", 60)) for n in range(20)],
    *[
        (500 + n, f"{generate_text('shared', 60)} {generate_text(n, 40)}")
        for n in range(20)
    ],
    (1, " ".join(WORDS[:12])),
    (2, " ".join(WORDS[:14])),
    (3, "Short, text"),
    (4, "short,\ntext"),
    (5, "short"),
    (6, None),
    (7, ""),
    (8, "!!!"),
    (9, "???"),
]


@pytest.mark.parametrize("block_bytes", [2**21, 9000])
def test_clusters_match_brute_force_for_any_block_size(spark, block_bytes):
    docs_df = documents(spark, ROWS, "class_id", "node", "bands")
    result_df = near_dedup.find_near_duplicates(
        docs_df, near_dedup.SimilarityConfig(block_bytes=block_bytes)
    )
    expected = brute_force_near_dedup(ROWS)
    sizes = Counter(cluster_id for _, cluster_id in expected)
    assert dict(expected)[2] == 1 and sizes[291] == 10 and 1 < sizes[200] < 40
    assert collect_sorted_rows(result_df) == [
        (doc_id, cluster_id, sizes[cluster_id], doc_id == cluster_id)
        for doc_id, cluster_id in expected
    ]


def test_shared_passage_alone_does_not_trigger_cross_block_verification(
    spark, monkeypatch
):
    original_verify = near_dedup._verify
    tile_counts = []

    def verify_spy(texts, tiles, settings):
        tile_counts.append(tiles.count())
        return original_verify(texts, tiles, settings)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    docs_df = documents(
        spark,
        [
            (n, f"{generate_text('shared', 70)} {generate_text(n, 30)}")
            for n in range(300)
        ],
    )
    result_df = near_dedup.find_near_duplicates(
        docs_df, near_dedup.SimilarityConfig(block_bytes=9000)
    )
    assert result_df.filter("kept").count() == 300
    assert 300 < tile_counts[0] < 900 and tile_counts[1] == 0


def test_dedup_keeps_one_full_row_per_cluster_with_broadcast_disabled(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", 0)
    long_text = generate_text("long", 100_000)
    rows = [
        (None, "no id"),
        (1, long_text),
        (2, replace_random_words(long_text, 0, 500)),
        (3, "twice"),
        (3, "twice"),
    ]
    rows.append((4, f"{long_text[:200_000]} {generate_text('other end', 70_000)}"))
    deduped_df = near_dedup.drop_near_duplicates(documents(spark, rows, "row", "kept"))
    assert collect_sorted_rows(deduped_df, "doc_id", "row", "kept") == [
        (n, "row", "kept") for n in (None, 1, 3, 4)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(near_dedup.find_near_duplicates(documents(spark, []))) == []
    )


def test_query_matches_brute_force_on_sample_data(spark, medium_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_data, "documents")]
    result_df = queries.near_copies(spark, medium_data)
    assert collect_sorted_rows(
        result_df, "doc_id", "class_id"
    ) == brute_force_near_dedup(rows)
