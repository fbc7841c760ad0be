"""A pair of interpolated Kneser-Ney language models, one for each of two classes.

A word's probability is estimated from its bigram count, backing off to its continuation count (the
number of distinct words it follows), then to the number of distinct words with its stem, and
finally to a uniform distribution.

Counts are shared between the classes. An n-gram gets class-specific counts only if it is
significantly overrepresented in class 1 ("typical"), or if it backs off to one that is. A rare word
that happens to occur in one class is therefore not evidence, but an unseen form of a typical stem is.

Each n-gram is packed into a 64-bit key: hashes of the stem, suffix and previous word, from the high
bits down. Backing off drops the low bits and preserves the stem. Large models are therefore sharded
by stem, and the per-shard log-likelihood ratios sum to that of the full model.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmart.llm.arrays import offsets_to_segment_ids, find_run_offsets
from schoolmart.llm.corpus import write_and_reload
from schoolmart.llm.tasks import Columns, map_batches
from schoolmart.llm.words import split_words
from schoolmart.operators.joins import lookup_join

DISCOUNT = 0.75
STEM_BYTES = 6
STEM_BITS, ENDING_BITS, CONTEXT_BITS = 26, 16, 22

# Interpolation weight of shared counts in class-specific counts; bounds the evidence from one word.
_SHARED_WEIGHT = 0.05
# Thresholds for a typical n-gram: the frequency ratio of class 1 to class 0, and the G statistics
# of its counts and of its document frequencies.
_MIN_RATIO = 4
_MIN_G_OF_COUNTS = 20
_MIN_G_OF_DOCUMENTS = 6
_COUNT_SLICE_BYTES = 4 * 2**20
# Maps each backoff level to the number of key bits below the stem.
_LEVELS = {"stems": 0, "words": ENDING_BITS, "pairs": ENDING_BITS + CONTEXT_BITS}


@dataclass(frozen=True)
class LookupTable:
    """Maps keys to one value per class. Missing keys map to the last row of ``values``."""

    keys: np.ndarray
    values: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.values.take(self._index.get_indexer(keys), axis=0)


@dataclass(frozen=True)
class ClassModels:
    """One model shard, with the discounted probabilities and backoff weights of each level."""

    stems: LookupTable
    stem_backoff: np.ndarray
    words: LookupTable
    word_backoff: np.ndarray
    pairs: LookupTable
    pair_backoff: LookupTable
    shard: int
    shards: int

    def probabilities(self, keys: np.ndarray) -> np.ndarray:
        """Return the per-class probability of each word given the previous word."""
        word_keys = keys >> CONTEXT_BITS
        stem_probs = (
            self.stems[word_keys >> ENDING_BITS] + self.stem_backoff / 2**STEM_BITS
        )
        word_probs = (
            self.words[word_keys] + self.word_backoff * stem_probs / 2**ENDING_BITS
        )
        return self.pairs[keys] + self.pair_backoff[_extract_context(keys)] * word_probs

    def log_ratios(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-likelihood ratio (class 1 over class 0) and word count.

        Both include only the words whose stems belong to this shard.
        """
        keys, offsets = compute_ngram_keys(texts)
        shard_indices = np.flatnonzero(
            (keys >> CONTEXT_BITS + ENDING_BITS) % self.shards == self.shard
        )
        likelihoods = self.probabilities(keys[shard_indices])
        text_ids = offsets_to_segment_ids(offsets)[shard_indices]
        ratios = np.log(likelihoods[:, 1] / likelihoods[:, 0])
        return np.bincount(text_ids, ratios, len(texts)), np.bincount(
            text_ids, minlength=len(texts)
        )


@dataclass(frozen=True)
class StoredModels:
    """A table of discounted counts for all levels, plus per-level class totals and backoff weights.

    Totals and backoff weights are keyed by context, and the number of contexts is bounded.
    """

    entries: DataFrame
    totals: list[LookupTable]
    backoffs: list[LookupTable]
    shards: int

    def load(self, shard: int) -> ClassModels:
        """Collect one shard to the driver."""
        shard_entries = self.entries.where(F.pmod("stem", F.lit(self.shards)) == shard)
        model_args = []
        for level, totals, backoff in zip(_LEVELS, self.totals, self.backoffs):
            rows = shard_entries.where(F.col("level") == level).select(
                "key", "context", "mass0", "mass1"
            )
            keys, contexts, *masses = (
                column.to_numpy() for column in rows.toArrow().columns
            )
            discounted_probs = np.vstack(
                [np.column_stack(masses) / totals[contexts], np.zeros(2)]
            )
            model_args.append(LookupTable(keys, discounted_probs.astype(np.float32)))
            model_args.append(backoff if level == "pairs" else backoff.values[0])
        return ClassModels(*model_args, shard, self.shards)


def compute_ngram_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bigram key of every word, and the offsets of each text in the key array."""
    words = split_words(texts)
    contexts = np.append(np.uint64(0), words.hashes >> (64 - CONTEXT_BITS))
    contexts[words.bounds] = 0
    stems = words.stems(STEM_BYTES) >> (64 - STEM_BITS)
    keys = (stems << ENDING_BITS | words.hashes & (2**ENDING_BITS - 1)) << CONTEXT_BITS
    return (keys | contexts[:-1]).view(np.int64), words.bounds


def fit(labelled: DataFrame, max_entries: int, path: str) -> StoredModels:
    """Count the n-grams in ``text`` for both classes of ``label``, and estimate the models.

    The full models are written to ``path``, with shards averaging at most ``max_entries`` entries
    per level. An n-gram seen only once gets no entry, and its probability mass goes to backoff.
    """
    class_sizes = dict(labelled.groupBy("label").count().collect())
    doc_counts = class_sizes.get(0, 0), class_sizes.get(1, 0)

    schema = "key bigint, label int, pairs int, words int, stems int"
    partial_counts = map_batches(
        labelled.select("text", "label"), _count_bigrams, schema, _COUNT_SLICE_BYTES
    )
    class_sums = [
        F.sum(F.when(F.col("label") == label, F.col(level)).otherwise(0)).alias(
            f"{level}{label}"
        )
        for level in ("pairs", "words", "stems")
        for label in (0, 1)
    ]
    bigrams = write_and_reload(
        partial_counts.groupBy("key").agg(*class_sums)
    ).withColumns(
        {
            "count0": F.col("pairs0"),
            "count1": F.col("pairs1"),
            "shared": F.expr("pairs0 + pairs1"),
        }
    )
    words = write_and_reload(
        _compute_continuation_counts(
            bigrams, CONTEXT_BITS, "words0", "words1", "stems0", "stems1"
        )
    )
    stems = write_and_reload(
        _compute_continuation_counts(words, ENDING_BITS, "stems0", "stems1")
    )

    stems = _flag_typical_ngrams(stems, "stems", doc_counts)
    words = _propagate_typical_flag(
        _flag_typical_ngrams(words, "words", doc_counts), stems, ENDING_BITS
    )
    bigrams = _propagate_typical_flag(
        _flag_typical_ngrams(bigrams, "pairs", doc_counts), words, CONTEXT_BITS
    )
    levels = list(map(_apply_discount, (stems, words, bigrams), _LEVELS))
    entries = reduce(DataFrame.union, levels).where("repeated")
    entries = write_and_reload(entries.drop("repeated", "total0", "total1"), path)
    totals, backoffs = map(list, zip(*map(_build_context_tables, levels)))
    shards = math.ceil(entries.count() / (len(_LEVELS) * max_entries))
    return StoredModels(entries, totals, backoffs, max(shards, 1))


def _extract_context(keys: np.ndarray) -> np.ndarray:
    return keys & (2**CONTEXT_BITS - 1)


def _count_bigrams(rows: pa.RecordBatch) -> Columns:
    """Count document frequencies by bigram and label.

    Each word or stem is counted once per document, under its first bigram in key order.
    """
    keys, offsets = compute_ngram_keys(rows["text"])
    for doc_keys in np.split(keys, offsets[1:-1]):
        doc_keys.sort()
    doc_indices = offsets_to_segment_ids(offsets)
    is_first = np.zeros((3, len(keys)), np.int32)
    for level, shift_bits in enumerate((0, CONTEXT_BITS, CONTEXT_BITS + ENDING_BITS)):
        is_first[level, find_run_offsets(doc_indices, keys >> shift_bits)[:-1]] = 1
    labels = rows["label"].to_numpy()[doc_indices]
    order = np.argsort(keys ^ labels)
    run_starts = find_run_offsets(keys[order], labels[order])[:-1]
    counts = dict(
        zip(
            ("pairs", "words", "stems"),
            np.add.reduceat(is_first[:, order], run_starts, axis=1),
        )
    )
    return {
        "key": keys[order[run_starts]],
        "label": labels[order[run_starts]],
        **counts,
    }


def _compute_continuation_counts(
    higher_order: DataFrame, shift_bits: int, *sum_columns: str
) -> DataFrame:
    return higher_order.groupBy(F.shiftright("key", shift_bits).alias("key")).agg(
        *[
            F.count_if(F.col(name) > 0).alias(name)
            for name in ("count0", "count1", "shared")
        ],
        *[F.sum(name).alias(name) for name in sum_columns],
    )


def _g_statistic(column_prefix: str, totals: tuple[int, int]) -> Column:
    """Return the signed G statistic of two class counts, negative if class 0 is overrepresented."""
    counts = [F.col(f"{column_prefix}{label}").cast("double") for label in (0, 1)]
    expected = [(counts[0] + counts[1]) * (total / sum(totals)) for total in totals]
    terms = [
        F.coalesce(n * F.log(F.try_divide(n, e)), F.lit(0))
        for n, e in zip(counts, expected)
    ]
    return 2 * (terms[0] + terms[1]) * F.signum(counts[1] - expected[1])


def _flag_typical_ngrams(
    counts: DataFrame, level: str, doc_counts: tuple[int, int]
) -> DataFrame:
    """Flag ``typical`` n-grams and scale class counts (``own0``, ``own1``) to the shared total."""
    sums = counts.agg(F.sum("count0"), F.sum("count1"), F.sum("shared")).first()
    total0, total1, shared_total = (value or 0 for value in sums)
    is_typical = F.lit(False)
    if total0 and total1:
        is_typical = (
            (F.col("shared") > 1)
            & (F.col("count1") / total1 >= _MIN_RATIO * F.col("count0") / total0)
            & (_g_statistic("count", (total0, total1)) >= _MIN_G_OF_COUNTS)
            & (_g_statistic(level, doc_counts) >= _MIN_G_OF_DOCUMENTS)
        )
    scaled_counts = [
        (F.col(f"count{label}") / max(class_total, 1) * shared_total).alias(
            f"own{label}"
        )
        for label, class_total in enumerate((total0, total1))
    ]
    return counts.select("key", "shared", *scaled_counts, is_typical.alias("typical"))


def _propagate_typical_flag(
    higher_order: DataFrame, lower_order: DataFrame, shift_bits: int
) -> DataFrame:
    parents = (
        lower_order.where("typical")
        .select("key", "typical")
        .toDF("parent", "inherited")
    )
    children = higher_order.withColumn("parent", F.shiftright("key", shift_bits))
    is_typical = F.col("typical") | F.isnotnull("inherited") & (F.col("shared") > 1)
    joined = lookup_join(children, write_and_reload(parents), "parent")
    return joined.withColumn("typical", is_typical).select(*higher_order.columns)


def _apply_discount(marked: DataFrame, level: str) -> DataFrame:
    """Compute each n-gram's per-class count before (``total``) and after (``mass``) discounting."""
    shared_count, count_columns = F.col("shared"), []
    for label in (0, 1):
        adjustment = (1 - _SHARED_WEIGHT) * (F.col(f"own{label}") - shared_count)
        total = shared_count + F.when(F.col("typical"), adjustment).otherwise(0.0)
        # The discount is defined on the shared count and applied proportionally to each class.
        mass = F.when(
            shared_count > 1, total * (1 - DISCOUNT / shared_count)
        ).otherwise(0.0)
        count_columns += [total.alias(f"total{label}"), mass.alias(f"mass{label}")]
    return marked.select(
        F.lit(level).alias("level"),
        "key",
        F.shiftright("key", _LEVELS[level]).alias("stem"),
        F.pmod("key", F.lit(2**CONTEXT_BITS if level == "pairs" else 1)).alias(
            "context"
        ),
        (shared_count > 1).alias("repeated"),
        *count_columns,
    )


def _build_context_tables(level: DataFrame) -> tuple[LookupTable, LookupTable]:
    """Return the class totals and backoff weights of each context that has entries."""
    sums = level.groupBy("context").sum("total0", "total1", "mass0", "mass1")
    sums = sums.where(F.col("sum(mass0)") > 0).toArrow()
    contexts, *columns = (column.to_numpy() for column in sums.columns)
    totals = np.column_stack(columns[:2])
    masses = np.column_stack(columns[2:])
    backoff = np.vstack([1 - masses / totals, np.ones(2)]).astype(np.float32)
    return LookupTable(contexts, np.vstack([totals, np.ones(2)])), LookupTable(
        contexts, backoff
    )
