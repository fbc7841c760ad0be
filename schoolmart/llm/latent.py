"""Latent semantic analysis of passages using TF-IDF weights and a distributed randomised SVD.

See Deerwester et al. (1990), and Halko, Martinsson and Tropp, "Finding Structure with Randomness"
(2011). A passage is a sliding window of words. Its terms are its distinct words, hashed to a fixed
number of features, so the size of collected and broadcast data does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmart.llm.arrays import ranges, iter_slices
from schoolmart.llm.tasks import Columns, prepare_arrow_schema, map_batches
from schoolmart.llm.words import Words, split_words

PASSAGE_WORDS = 48
PASSAGE_STRIDE = 24
# Feature 0 is reserved for padding and has zero weight.
NUM_FEATURES = 2**18

_OVERSAMPLING = 16
_POWER_ITERATIONS = 1
_SVD_TASKS = 8
_ROWS_PER_BATCH = 512


class Passages(NamedTuple):
    """Each passage's zero-padded terms, source row index and starting word offset in that row."""

    terms: np.ndarray
    row: np.ndarray
    start: np.ndarray


def to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to feature indices."""
    return (hashes % (NUM_FEATURES - 1)).astype(np.int32) + 1


def split_into_passages(words: Words) -> Passages:
    """Split texts into overlapping passages covering every word; the last is aligned to the end."""
    lengths = np.diff(words.bounds)
    last_start = np.maximum(lengths - PASSAGE_WORDS, 0)
    passage_counts = np.where(lengths > 0, 1 - (-last_start // PASSAGE_STRIDE), 0)
    row = np.repeat(np.arange(len(passage_counts)), passage_counts)
    start = np.minimum(ranges(0, passage_counts) * PASSAGE_STRIDE, last_start[row])

    padded = np.concatenate(
        [to_feature_indices(words.hashes), np.zeros(PASSAGE_WORDS, np.int32)]
    )
    terms = sliding_window_view(padded, PASSAGE_WORDS)[words.bounds[row] + start]
    short_passages = np.flatnonzero(lengths[row] < PASSAGE_WORDS)
    terms[short_passages] *= (
        np.arange(PASSAGE_WORDS) < lengths[row[short_passages], None]
    )
    terms.sort(axis=1)
    terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
    return Passages(terms, row, start)


@dataclass(frozen=True)
class LatentSpace:
    """An LSA projection whose ``basis`` has one row per vocabulary term.

    ``slots`` maps feature indices to basis rows; out-of-vocabulary features map to row 0.
    """

    idf: np.ndarray
    slots: np.ndarray
    basis: np.ndarray

    def embed(self, terms: np.ndarray) -> np.ndarray:
        """Project the L2-normalised TF-IDF vectors of passages onto the basis."""
        slots = np.sort(self.slots[terms], axis=1)
        term_counts = np.count_nonzero(slots, axis=1)
        order = np.argsort(term_counts)
        vectors = np.empty((len(terms), self.basis.shape[1]), np.float32)
        # Batch passages with similar numbers of in-vocabulary terms to minimise padding.
        for start in range(0, len(order), _ROWS_PER_BATCH):
            rows = order[start : start + _ROWS_PER_BATCH]
            total = np.zeros((len(rows), self.basis.shape[1]), np.float32)
            for column in slots[rows, PASSAGE_WORDS - term_counts[rows[-1]] :].T:
                total += self.basis.take(column, axis=0)
            vectors[rows] = total
        return vectors / self.norms(terms)[:, None]

    def norms(self, terms: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector, including out-of-vocabulary terms."""
        return np.linalg.norm(self.idf[terms], axis=1)


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every feature over all texts, treating passages as documents."""
    schema = "feature int, passages bigint"
    arrow_schema = prepare_arrow_schema(texts.sparkSession, schema)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_FEATURES, np.int64)
        num_passages = 0
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                terms = split_into_passages(split_words(batch["text"][row_slice])).terms
                counts += np.bincount(terms.ravel(), minlength=NUM_FEATURES)
                num_passages += len(terms)
        counts[0] = num_passages
        seen_features = np.flatnonzero(counts)
        yield pa.record_batch(
            [seen_features, counts[seen_features]], schema=arrow_schema
        )

    partial_counts = texts.select("text").mapInArrow(count_terms, schema)
    totals = partial_counts.groupBy("feature").sum("passages").toArrow()
    counts = np.zeros(NUM_FEATURES)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    idf = np.log((counts[0] + 2) / (counts + 1)).astype(np.float32)
    idf[0] = 0
    return idf


def build_passage_table(texts: DataFrame) -> DataFrame:
    """Split the texts into passages and return one row of ``terms`` per passage."""

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        return {
            "terms": _to_list_array(
                split_into_passages(split_words(batch["text"])).terms
            )
        }

    return map_batches(texts.select("text"), extract_passages, "terms array<int>")


def fit_latent_space(
    passages: DataFrame,
    vocabulary: np.ndarray,
    idf: np.ndarray,
    rank: int,
    seed: int = 0,
) -> LatentSpace:
    """Compute the top right singular vectors of the passage-term matrix over ``vocabulary``.

    ``passages`` needs ``terms`` and ``weight`` columns. The matrix stays distributed: each pass
    multiplies a thin matrix by it and by its transpose, and only that product is orthogonalised on
    the driver.
    """
    slots = np.zeros(NUM_FEATURES, np.int32)
    slots[vocabulary] = np.arange(1, len(vocabulary) + 1)
    term_weights = idf[vocabulary][:, None]

    def build_space(directions: np.ndarray) -> LatentSpace:
        basis = np.pad(directions * term_weights, ((1, 0), (0, 0))).astype(np.float32)
        return LatentSpace(idf, slots, basis)

    sketch_size = min(rank + _OVERSAMPLING, len(vocabulary))
    sketch = np.random.default_rng(seed).standard_normal((len(vocabulary), sketch_size))
    for _ in range(_POWER_ITERATIONS + 2):
        directions, _ = np.linalg.qr(sketch)
        sketch = (
            _transposed_product(passages, build_space(directions))[1:] * term_weights
        )
    _, eigenvectors = np.linalg.eigh(directions.T @ sketch)
    return build_space(directions @ eigenvectors[:, ::-1][:, :rank])


def _transposed_product(passages: DataFrame, space: LatentSpace) -> np.ndarray:
    """For each term, sum the embeddings of its passages, scaled by weight / TF-IDF norm."""
    schema = "slot int, vector array<double>"
    arrow_schema = prepare_arrow_schema(passages.sparkSession, schema)
    broadcast_space = passages.sparkSession.sparkContext.broadcast(space)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        space = broadcast_space.value
        product = np.zeros(space.basis.shape)
        for batch in batches:
            terms = batch["terms"].flatten().to_numpy().reshape(-1, PASSAGE_WORDS)
            scales = batch["weight"].to_numpy() / space.norms(terms)
            row, column = np.nonzero(space.slots[terms])
            slots = space.slots[terms[row, column]]
            for dim, values in enumerate(space.embed(terms).T * scales):
                product[:, dim] += np.bincount(slots, values[row], len(product))
        nonzero_slots = np.flatnonzero(product.any(axis=1))
        yield pa.record_batch(
            [nonzero_slots, _to_list_array(product[nonzero_slots])], schema=arrow_schema
        )

    # collect_list is bounded: each of a fixed number of tasks emits at most one vector per term.
    zeros = F.array_repeat(F.lit(0.0), space.basis.shape[1])
    vectors = F.collect_list("vector")
    vector_sum = F.aggregate(
        vectors, zeros, lambda acc, vec: F.zip_with(acc, vec, lambda a, b: a + b)
    )
    partial_products = passages.coalesce(_SVD_TASKS).mapInArrow(
        multiply_partition, schema
    )
    sums = partial_products.groupBy("slot").agg(vector_sum).toArrow()
    broadcast_space.unpersist()
    product = np.zeros(space.basis.shape)
    values = sums[1].combine_chunks().flatten().to_numpy()
    product[sums[0].to_numpy()] = values.reshape(-1, product.shape[1])
    return product


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
