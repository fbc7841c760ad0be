"""Low-quality documents in these tests are synthetic, deliberately corrupted text."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from schoolmart.llm import byte_cnn, quality, queries
from tests.llm.support import area_under_curve, documents, generate_text, read_rows
from tests.support import collect_sorted_rows, table


def make_document_text(doc_id):
    return generate_text(doc_id, 40) + generate_text(-doc_id, 30).replace(
        " ", "### " if doc_id % 3 == 0 else " "
    )


@pytest.fixture(scope="module")
def network(spark):
    docs_df = documents(
        spark, [*[(n, make_document_text(n)) for n in range(90)], (90, None)], "label"
    )
    labels = [*[(n, int(n % 3 > 0)) for n in range(91)], (1, None), (None, 0)]
    return quality.train(
        docs_df, table(spark, "doc_id bigint, label int", labels), steps=60
    )


@pytest.mark.parametrize("length", [0, 3, 131, 132, 133, 260, 261, 1000])
def test_chunks_cover_every_kernel_window(length):
    text = "".join(f"{n:03}," for n in range(250))[:length]
    chunks, bounds = byte_cnn.split_into_chunks(pa.array(["before", text, "after"]))
    text_chunks = [
        bytes(chunk).rstrip(b"\xff").decode() for chunk in chunks[bounds[1] : bounds[2]]
    ]
    assert text_chunks and all(chunk in text for chunk in text_chunks)
    windows = (text[offset : offset + byte_cnn.KERNEL_SIZE] for offset in range(length))
    assert all(any(window in chunk for chunk in text_chunks) for window in windows)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shapes = [weights.shape for weights in byte_cnn.ByteCNN.untrained(rng, 0.5)]
    network = byte_cnn.ByteCNN(*(rng.standard_normal(shape) * 0.2 for shape in shapes))
    texts = pa.array([make_document_text(1), make_document_text(3), "ab", ""])
    labels = np.array([1, 0, 1, 0])

    def compute_loss(model):
        predicted = model.predict(texts)
        return -np.mean(np.log(np.where(labels == 1, predicted, 1 - predicted)))

    for name, gradient in network.gradients(texts, labels)._asdict().items():
        step = rng.standard_normal(gradient.shape) * 1e-7
        weights = getattr(network, name)
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: weights + delta}))
            for delta in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_classifies_unseen_texts(spark, network):
    scored_df = quality.score(
        documents(spark, [(n, make_document_text(n)) for n in range(300, 330)]), network
    )
    assert [n for n, _, score in collect_sorted_rows(scored_df) if score < 0.3] == list(
        range(300, 330, 3)
    )


def test_scores_long_texts_without_truncation_and_handles_edge_cases(spark, network):
    long_text = generate_text("long", 200_000)
    rows = [
        (None, None),
        (1, ""),
        (2, long_text),
        (2, long_text),
        (3, long_text + make_document_text(3)),
    ]
    scored_df = quality.score(documents(spark, rows, "score"), network)
    scores = [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    assert 0 <= scores[0] == pytest.approx(scores[1]) and scores[2] == pytest.approx(
        scores[3]
    )
    assert scores[4] < scores[3]
    assert collect_sorted_rows(quality.score(documents(spark, []), network)) == []


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_predicts_base_rate_when_a_class_is_missing(spark, known, score):
    docs_df = documents(spark, [(1, make_document_text(1)), (2, make_document_text(3))])
    network = quality.train(docs_df, table(spark, "doc_id bigint, label int", known))
    assert network.predict(pa.array(["", make_document_text(3)])) == pytest.approx(
        [score] * 2
    )


def test_meets_auc_and_accuracy_thresholds_on_held_out_sample(spark, medium_data):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(medium_data, "labels")
    }
    rows = queries.quality_scores(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        all(row.predicted == (row.score >= 0.3) for row in rows) and len(rows) == 1000
    )
    test_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        area_under_curve((row.score, true_labels[row.doc_id]) for row in test_rows)
        > 0.97
    )
    assert sum(
        row.predicted == true_labels[row.doc_id] for row in test_rows
    ) > 0.95 * len(test_rows)
