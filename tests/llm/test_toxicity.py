"""The insults in these tests are synthetic nonsense words."""

from __future__ import annotations

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from schoolmart.llm import kneser_ney, queries, toxicity
from schoolmart.session import session_settings
from tests.llm.support import (
    area_under_curve,
    documents,
    generate_text,
    read_rows,
    replace_random_words,
)
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    table,
    list_working_files,
)

INSULTS = [f"grumbol{suffix}" for suffix in "abcdefghijklmnop"]


def make_document_text(doc_id):
    insults = (
        f" {INSULTS[doc_id % 16]} {generate_text(doc_id, 1)} snarf "
        if doc_id % 5 == 0
        else " "
    )
    return generate_text(doc_id, 40) + insults + generate_text(-doc_id, 40)


def labels(spark, rows):
    return table(spark, "doc_id bigint, label int", rows)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [*[(n, make_document_text(n)) for n in range(400)], (400, None)],
        "label",
        "key",
    )
    label_rows = [(n, int(n % 5 == 0)) for n in range(400)]
    return toxicity.train(
        docs_df,
        labels(spark, [*label_rows, label_rows[0], (1, None), (None, 1), (400, 0)]),
    )


def test_classifies_unseen_texts(spark, model):
    scored_df = model.score(
        documents(spark, [(n, make_document_text(n)) for n in range(1000, 1100)])
    )
    assert [
        n for n, _, score in collect_sorted_rows(scored_df) if score >= 0.7
    ] == list(range(1000, 1100, 5))


def test_near_duplicates_of_toxic_text_do_not_bias_its_benign_words(spark):
    near_duplicates = [
        (1000 + n, replace_random_words(make_document_text(0), n, 2))
        for n in range(300)
    ]
    docs_df = documents(
        spark, [*[(n, make_document_text(n)) for n in range(400)], *near_duplicates]
    )
    label_rows = [(n, int(n % 5 == 0 or n >= 1000)) for n in range(1300)]
    test_df = documents(
        spark, [(1, generate_text(0, 40)), (2, make_document_text(5000))]
    )
    non_toxic_df = toxicity.train(docs_df, labels(spark, label_rows)).drop_toxic(
        test_df
    )
    assert collect_sorted_rows(non_toxic_df, "doc_id") == [(1,)]


def test_ngram_counts_cover_all_labelled_texts_regardless_of_max_curve_rows(
    spark, model
):
    docs_df = documents(spark, [(n, make_document_text(n)) for n in range(400)])
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(400)])
    sampled_model = toxicity.train(docs_df, labels_df, max_curve_rows=50)
    assert sampled_model.curve != model.curve
    assert set(sampled_model.models.value.pairs.keys) == set(
        model.models.value.pairs.keys
    )


def test_conditional_probabilities_sum_to_one_in_both_models(model):
    models = model.models.value
    keys, _ = kneser_ney.compute_ngram_keys(pa.array(["ba snarf neverseen ce"]))
    stem_mass = models.stems.values.sum(axis=0) + models.stem_backoff
    word_mass = models.words.values.sum(axis=0) + models.word_backoff * stem_mass
    for context in keys % 2**kneser_ney.CONTEXT_BITS:
        bigram_keys = models.pairs.keys[
            models.pairs.keys % 2**kneser_ney.CONTEXT_BITS == context
        ]
        total_mass = (
            models.pairs[bigram_keys].sum(axis=0)
            + models.pair_backoff[[context]][0] * word_mass
        )
        assert total_mass == pytest.approx([1, 1], abs=1e-3)
    assert (models.probabilities(keys) > 0).all()


def test_rare_words_are_neutral_but_unseen_insult_variants_are_toxic(model):
    ratios, _ = model.models.value.log_ratios(
        pa.array(["neverseen", generate_text(7, 1), "grumbolest"])
    )
    assert np.abs(ratios[:2]).max() < 0.5 and ratios[2] > 1


def test_scores_long_texts_without_truncation_and_handles_edge_cases(spark, model):
    long_text = generate_text("long", 100_000) + " snarf" * 3000
    rows = [
        (None, None),
        (1, ""),
        (2, long_text),
        (3, make_document_text(3)),
        (3, make_document_text(3)),
    ]
    scored_rows = collect_sorted_rows(
        model.score(documents(spark, rows, "score", "label")), "doc_id", "score"
    )
    scores = [score for _, score in scored_rows]
    assert (
        scores[0] == scores[1] < 0.1
        and scores[2] > 0.7
        and scores[3] == scores[4] < 0.1
    )
    non_toxic_df = model.drop_toxic(documents(spark, rows, "score"))
    assert collect_sorted_rows(non_toxic_df, "doc_id", "score") == [
        (n, "score") for n in (None, 1, 3, 3)
    ]
    assert collect_sorted_rows(model.score(documents(spark, []))) == []


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_predicts_base_rate_when_a_class_is_missing(spark, known, score):
    docs_df = documents(spark, [(1, make_document_text(1)), (2, make_document_text(5))])
    scored_df = toxicity.train(docs_df, labels(spark, known)).score(docs_df)
    assert [
        actual for (actual,) in collect_sorted_rows(scored_df, "score")
    ] == pytest.approx([score] * 2, abs=0.01)


def test_meets_auc_and_accuracy_thresholds_on_held_out_sample(spark, medium_data):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(medium_data, "labels")
    }
    rows = queries.toxicity_scores(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        all(row.predicted == (row.score >= 0.7) for row in rows) and len(rows) == 1000
    )
    test_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        area_under_curve((row.score, true_labels[row.doc_id]) for row in test_rows)
        > 0.9
    )
    assert sum(
        row.predicted == true_labels[row.doc_id] for row in test_rows
    ) > 0.95 * len(test_rows)


def test_deduplicates_per_label_and_keeps_texts_that_only_share_a_passage(spark):
    rows = [
        (n, f"{generate_text('footer', 30)} {generate_text(n, 60)}", 0)
        for n in range(200)
    ]
    duplicates = [
        (200, rows[7][1], 0),
        (201, replace_random_words(rows[9][1], 0, 2), 0),
        (202, rows[7][1], 1),
    ]
    labelled_df = table(
        spark, "doc_id bigint, text string, label int", rows + duplicates
    )
    deduplicated_ids = [
        n for (n,) in collect_sorted_rows(toxicity._get_deduplicated_ids(labelled_df))
    ]
    assert len(deduplicated_ids) == 201
    assert sorted(deduplicated_ids) == [*range(200), 202]


def test_sharded_model_scores_match_broadcast_model(spark, model):
    docs_df = documents(
        spark, [*[(n, make_document_text(n)) for n in range(400)], (400, None)]
    )
    labels_df = labels(spark, [*[(n, int(n % 5 == 0)) for n in range(400)], (400, 0)])
    sharded_model = toxicity.train(docs_df, labels_df, max_entries=1500)
    test_rows = [(n, make_document_text(n)) for n in range(1000, 1050)]
    test_df = documents(
        spark, [*test_rows, test_rows[1], (None, None), (1, "grumbolest")], "score"
    )
    actual, expected = (
        [
            score
            for _, score in collect_sorted_rows(
                classifier.score(test_df), "doc_id", "score"
            )
        ]
        for classifier in (sharded_model, model)
    )
    assert actual == pytest.approx(expected, abs=1e-6)
    assert sharded_model.models.shards > 1
    assert collect_sorted_rows(
        sharded_model.drop_toxic(test_df)
    ) == collect_sorted_rows(model.drop_toxic(test_df))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange hashpartitioning" not in get_physical_plan(
            sharded_model.drop_toxic(test_df)
        )


def test_intermediate_table_count_stays_bounded_with_many_shards(
    spark, model, monkeypatch
):
    docs_df = documents(
        spark, [*[(n, make_document_text(n)) for n in range(400)], (400, None)]
    )
    labels_df = labels(spark, [*[(n, int(n % 5 == 0)) for n in range(400)], (400, 0)])
    trained_model = toxicity.train(docs_df, labels_df, max_entries=1500)
    sharded_model = replace(
        trained_model, models=replace(trained_model.models, shards=12)
    )
    initial_files = list_working_files(spark)
    table_counts = []
    original_load = kneser_ney.StoredModels.load

    def spy_load(models, shard):
        table_counts.append(
            len({path.parent for path in list_working_files(spark) - initial_files})
        )
        return original_load(models, shard)

    monkeypatch.setattr(kneser_ney.StoredModels, "load", spy_load)
    test_df = documents(
        spark, [(n, make_document_text(n // 2)) for n in range(2000, 2020)]
    )
    actual, expected = (
        dict(collect_sorted_rows(classifier.score(test_df), "doc_id", "score"))
        for classifier in (sharded_model, model)
    )
    assert actual == pytest.approx(expected, abs=1e-6)
    assert len(table_counts) == 12 and max(table_counts) <= 8
