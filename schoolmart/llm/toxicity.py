"""Score toxicity by comparing toxic and non-toxic :mod:`Kneser-Ney models <.kneser_ney>`.

A text's *evidence* is its per-word log-likelihood ratio minus the baseline for non-toxic text. A
logistic calibration curve, fitted on the labelled texts, converts it to a probability. Scores
depend only on the text. Models too large for one broadcast need one pass over the texts per shard.

Edge cases: null or empty text has zero evidence and gets a neutral score. Null labels are ignored.
Without examples of both classes, every text gets the smoothed fraction of toxic labels, or 0.5 if
there are no labels. Rows are scored independently. An input column named ``score`` is overwritten;
all others pass through.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmart import scratch
from schoolmart.llm import kneser_ney, probminhash
from schoolmart.llm.arrays import sigmoid, iter_slices
from schoolmart.llm.corpus import (
    sample_by_hash,
    materialize_join_keys,
    get_labelled_texts,
    write_and_reload,
    text_or_empty,
)
from schoolmart.llm.tasks import Columns, map_batches, map_text_column
from schoolmart.operators.joins import lookup_join
from schoolmart.sources import files

THRESHOLD = 0.7
MAX_CALIBRATION_ROWS = 50_000
MAX_ENTRIES = 300_000

# Pseudocount of non-toxic words added to each length, so one word cannot dominate a very short text.
_PRIOR_WORDS = 100
# Evidence (nats per word) scales linearly up to this value and logarithmically beyond it.
_LINEAR_RANGE = 0.02
# Texts that share half of their shingles collide in at least one LSH band with 99% probability.
_SHINGLE_WORDS, _BANDS, _BAND_SIZE = 3, 16, 2
_NEAR_DUPLICATE_THRESHOLD = 0.5
# Each pass writes one row per text, so partial results are aggregated after this many passes.
_MAX_RETAINED_PASSES = 8


@dataclass(frozen=True)
class CalibrationCurve:
    """Maps a text's log-likelihood ratio and word count to a toxicity score."""

    ordinary_ratio: float
    slope: float = 0.0
    intercept: float = 0.0

    def evidence(self, log_ratios: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return the per-word log ratio above the non-toxic baseline, compressing large values."""
        excess = (log_ratios - self.ordinary_ratio * word_counts) / (
            word_counts + _PRIOR_WORDS
        )
        return np.arcsinh(excess / _LINEAR_RANGE)

    def scores(self, log_ratios: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(
            self.slope * self.evidence(log_ratios, word_counts) + self.intercept
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The language models (broadcast if they fit in one shard) and their calibration curve."""

    models: Broadcast | kneser_ney.StoredModels
    curve: CalibrationCurve

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column between 0 and 1, computed over the full ``text``."""
        return self._with_probability(documents, "score")

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the documents that score below ``threshold``, preserving all columns."""
        if isinstance(self.models, Broadcast):
            score_col = _make_unique_column_name(documents, "score")
            return (
                self._with_probability(documents, score_col)
                .filter(F.col(score_col) < threshold)
                .drop(score_col)
            )
        # Anti-join against only the small set of toxic digests to avoid shuffling the documents.
        join_key = _make_unique_column_name(documents, "digest")
        toxic_df = self._by_digest(documents).filter(F.col("score") >= threshold)
        toxic_digests = materialize_join_keys(
            toxic_df.select(F.col("id").alias(join_key))
        )
        return documents.join(toxic_digests, _digest() == F.col(join_key), "left_anti")

    def _with_probability(self, documents: DataFrame, output_col: str) -> DataFrame:
        spark = documents.sparkSession
        models = self.models
        curve = self.curve

        def score_texts(texts: pa.Array) -> np.ndarray:
            return curve.scores(*models.value.log_ratios(texts))

        if isinstance(models, Broadcast):
            return documents.withColumn(
                output_col, map_text_column(spark, F.col("text"), score_texts, "double")
            )
        join_key = _make_unique_column_name(documents, "digest")
        probability_col = _make_unique_column_name(documents, "probability")
        scores = self._by_digest(documents).toDF(join_key, probability_col)
        joined_df = lookup_join(
            documents.withColumn(join_key, _digest()), scores, join_key
        )
        return joined_df.withColumn(output_col, F.col(probability_col)).drop(
            join_key, probability_col
        )

    def _by_digest(self, documents: DataFrame) -> DataFrame:
        """Materialize the ``score`` of each distinct text, keyed by its digest as ``id``."""
        spark, curve = documents.sparkSession, self.curve

        def score_log_ratios(log_ratios: pa.Array, word_counts: pa.Array) -> pa.Array:
            return pa.array(curve.scores(log_ratios.to_numpy(), word_counts.to_numpy()))

        score = F.arrow_udf(score_log_ratios, "double")("log_ratio", "words").alias(
            "score"
        )
        path = scratch.new_temp_path(spark, "scores")
        with scratch.scope(spark):
            return write_and_reload(
                _compute_log_ratios(documents, _digest(), self.models).select(
                    "id", score
                ),
                path,
            )


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_curve_rows: int = MAX_CALIBRATION_ROWS,
    max_entries: int = MAX_ENTRIES,
) -> ToxicityModel:
    """Train on the full text of all documents with a ``label``, after removing near-duplicates.

    ``max_entries`` controls how many entries per n-gram level are broadcast at once and does not
    affect the scores. Only the calibration curve is fitted on a sample, of at most
    ``max_curve_rows`` texts.
    """
    spark = documents.sparkSession
    path = scratch.new_temp_path(spark, "models")
    with scratch.scope(spark):
        labelled_df = write_and_reload(get_labelled_texts(documents, labels))
        deduplicated_ids = materialize_join_keys(_get_deduplicated_ids(labelled_df))
        training_df, calibration_df = (
            labelled_df.join(ids, "doc_id", "left_semi")
            for ids in (
                deduplicated_ids,
                materialize_join_keys(
                    sample_by_hash(deduplicated_ids, "doc_id", max_curve_rows)
                ),
            )
        )
        models = kneser_ney.fit(training_df, max_entries, path)
        if models.shards == 1:
            models = spark.sparkContext.broadcast(models.load(0))
        log_ratios_df = _compute_log_ratios(
            calibration_df,
            F.struct("doc_id", "label", _digest().alias("digest")),
            models,
        )
        calibration_table = log_ratios_df.select(
            "log_ratio", "words", "id.label"
        ).toArrow()
    calibration_table = calibration_table.sort_by(
        [(name, "ascending") for name in calibration_table.column_names]
    )
    return ToxicityModel(
        models,
        _fit_calibration_curve(
            *(column.to_numpy() for column in calibration_table.columns)
        ),
    )


def _digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _make_unique_column_name(df: DataFrame, prefix: str) -> str:
    return prefix + "_" * max(map(len, df.columns))


def _compute_log_ratios(
    texts: DataFrame, id_col: Column, models: Broadcast | kneser_ney.StoredModels
) -> DataFrame:
    """Sum ``log_ratio`` and ``words`` over all shards per ``id``, which must determine the text."""
    texts = texts.select(id_col.alias("id"), "text")
    schema = f"id {texts.schema['id'].dataType.simpleString()}, log_ratio double, words bigint"

    def score_with_shard(shard: Broadcast) -> DataFrame:
        def score_batch(batch: pa.RecordBatch) -> Columns:
            log_ratios, word_counts = shard.value.log_ratios(batch["text"])
            return {"id": batch["id"], "log_ratio": log_ratios, "words": word_counts}

        return map_batches(texts, score_batch, schema)

    if isinstance(models, Broadcast):
        return score_with_shard(models).dropDuplicates(["id"])
    spark = texts.sparkSession
    partial_dfs = []
    previous_path = None
    for first_shard in range(0, models.shards, _MAX_RETAINED_PASSES):
        path = scratch.new_temp_path(spark, "sums")
        with scratch.scope(spark):
            for shard_index in range(models.shards)[
                first_shard : first_shard + _MAX_RETAINED_PASSES
            ]:
                shard = spark.sparkContext.broadcast(models.load(shard_index))
                partial_dfs.append(write_and_reload(score_with_shard(shard)))
                shard.destroy()
            partial_dfs = [write_and_reload(_sum_partial_scores(partial_dfs), path)]
        if previous_path:
            files.remove(spark, previous_path)
        previous_path = path
    return partial_dfs[0]


def _sum_partial_scores(partial_dfs: list[DataFrame]) -> DataFrame:
    """Sum partial scores by ``id``. Duplicate ids within one DataFrame are counted once."""
    indexed_dfs = [
        df.withColumn("part", F.lit(index)) for index, df in enumerate(partial_dfs)
    ]

    def sum_column(name: str, data_type: str) -> Column:
        values = [
            F.max(F.when(F.col("part") == n, F.col(name)))
            for n in range(len(partial_dfs))
        ]
        # Sum in sorted order to keep floating-point rounding deterministic.
        sorted_values = F.sort_array(F.array(*values))
        return F.aggregate(
            sorted_values, F.lit(0).cast(data_type), lambda acc, x: acc + x
        ).alias(name)

    grouped = reduce(DataFrame.union, indexed_dfs).groupBy("id")
    return grouped.agg(sum_column("log_ratio", "double"), sum_column("words", "bigint"))


def _get_deduplicated_ids(labelled_df: DataFrame) -> DataFrame:
    """Return the ids of texts that are not near-duplicates of an earlier text in the same class.

    Without deduplication, harmless bigrams from one heavily duplicated text would appear typical
    of its class. Each text is compared with the lowest-id text in each of its LSH buckets and is
    dropped only if their exact similarity meets the threshold.
    """

    def compute_lsh_bands(texts: pa.Array) -> list[np.ndarray]:
        shingles = probminhash.build_weighted_shingles(texts, _SHINGLE_WORDS)
        return list(probminhash.compute_band_keys(shingles, _BANDS, _BAND_SIZE))

    bands = map_text_column(
        labelled_df.sparkSession, F.col("text"), compute_lsh_bands, "array<bigint>"
    )
    signatures_df = write_and_reload(
        labelled_df.select("doc_id", "label", bands.alias("bands"))
    )
    bands_df = signatures_df.withColumn("band", F.explode("bands"))
    bands_df = bands_df.select(
        "doc_id", F.col("band").bitwiseXOR(F.col("label")).alias("band")
    )
    buckets = bands_df.groupBy("band").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("n")
    )
    collisions_df = lookup_join(
        bands_df, write_and_reload(buckets.filter("n > 1").drop("n")), "band", "inner"
    )
    candidate_pairs = write_and_reload(
        collisions_df.filter("leader < doc_id").select("doc_id", "leader").distinct()
    )
    return signatures_df.select("doc_id").subtract(
        write_and_reload(_verify_near_duplicates(labelled_df, candidate_pairs))
    )


def _verify_near_duplicates(
    labelled_df: DataFrame, candidate_pairs: DataFrame
) -> DataFrame:
    """Return the ``doc_id`` of each candidate that is a near-duplicate of its bucket ``leader``."""

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        is_similar = np.zeros(len(batch), bool)
        for row_slice in iter_slices(batch["earlier"]):
            similarities = _compute_similarities(
                batch["text"][row_slice], batch["earlier"][row_slice]
            )
            is_similar[row_slice] = (
                similarities
                >= _NEAR_DUPLICATE_THRESHOLD - probminhash.ROUNDING_TOLERANCE
            )
        return {"doc_id": batch["doc_id"].filter(is_similar)}

    leaders_df = labelled_df.select(
        F.col("doc_id").alias("leader"), F.col("text").alias("earlier")
    )
    leaders_df = leaders_df.join(
        materialize_join_keys(candidate_pairs.select("leader").distinct()),
        "leader",
        "left_semi",
    )
    candidates_df = labelled_df.select("doc_id", "text").join(
        materialize_join_keys(candidate_pairs), "doc_id"
    )
    text_pairs_df = lookup_join(
        candidates_df, write_and_reload(leaders_df), "leader", "inner"
    )
    return map_batches(
        text_pairs_df, verify_batch, candidate_pairs.select("doc_id").schema.toDDL()
    )


def _compute_similarities(left_texts: pa.Array, right_texts: pa.Array) -> np.ndarray:
    """Compute the exact row-wise probability Jaccard similarity of two text arrays."""
    left, right = (
        probminhash.build_weighted_shingles(side, _SHINGLE_WORDS)
        for side in (left_texts, right_texts)
    )
    similarities = np.zeros(len(left_texts))
    for row in range(len(left_texts)):
        left_slice, right_slice = (
            slice(*side.bounds[row : row + 2]) for side in (left, right)
        )
        _, left_indices, right_indices = np.intersect1d(
            left.hashes[left_slice],
            right.hashes[right_slice],
            assume_unique=True,
            return_indices=True,
        )
        weights = (
            left.weights[left_slice][left_indices],
            right.weights[right_slice][right_indices],
        )
        similarities[row] = probminhash.probability_jaccard(*weights)
    return similarities


def _fit_calibration_curve(
    log_ratios: np.ndarray, word_counts: np.ndarray, labels: np.ndarray
) -> CalibrationCurve:
    """Fit Platt scaling by Newton's method, with smoothed targets and a small L2 penalty."""
    baseline_ratio = log_ratios[labels == 0].sum() / max(
        word_counts[labels == 0].sum(), 1
    )
    evidence = CalibrationCurve(baseline_ratio).evidence(log_ratios, word_counts)
    num_toxic = labels.sum()
    targets = np.where(
        labels == 1,
        (num_toxic + 1) / (num_toxic + 2),
        1 / (len(labels) - num_toxic + 2),
    )
    features = np.column_stack([evidence, np.ones(len(evidence))])
    weights, l2_penalty = np.zeros(2), 0.01
    for _ in range(50):
        predicted = sigmoid(features @ weights)
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (targets - predicted) - l2_penalty * weights
        )
        weights += step / max(1.0, np.abs(step).max())
    return CalibrationCurve(baseline_ratio, *weights)
