"""Tests for benchmark decontamination. The benchmark items and their answers are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from schoolmart.llm import latent, queries
from schoolmart.llm.words import split_words
from tests.llm.support import documents, generate_text, replace_random_words
from tests.support import collect_sorted_rows, table

BENCHMARK_ITEMS = [generate_text(f"item {n}", 15 + 3 * n) for n in range(30)]
NUMBERS = st.lists(st.integers(0, 4), min_size=1, max_size=80)


def benchmark(spark, rows):
    return table(spark, "item_id bigint, text string, answer string", rows)


def collect_leaks(result_df):
    return dict(
        collect_sorted_rows(result_df.select("doc_id", F.array_sort("leaks.item_id")))
    )


def test_distributed_svd_approximates_top_singular_values(spark):
    texts = [
        replace_random_words(generate_text(n % 6, 40), n % 17, 8) for n in range(200)
    ]
    docs_df = documents(spark, enumerate(texts))
    terms = latent.split_into_passages(split_words(pa.array(texts))).terms
    idf = latent.compute_idf(docs_df)
    vocabulary = np.setdiff1d(terms, [0])
    term_presence = (terms[:, :, None] == vocabulary).any(axis=1)
    assert idf[vocabulary] == pytest.approx(
        np.log(202 / (term_presence.sum(axis=0) + 1))
    )

    passages_df = latent.build_passage_table(docs_df).withColumn("weight", F.lit(1.0))
    embeddings = latent.fit_latent_space(passages_df, vocabulary, idf, rank=6).embed(
        terms
    )
    tfidf = term_presence * idf[vocabulary]
    singular_values = np.linalg.svd(
        tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True), compute_uv=False
    )
    assert np.linalg.norm(embeddings, axis=0) == pytest.approx(
        singular_values[:6], rel=0.01
    )
