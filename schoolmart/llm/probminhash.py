"""Compute weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity.

See Ertl, "ProbMinHash" (2020), and Moulton and Jiang, "Maximally Consistent Sampling and the
Jaccard Index of Probability Distributions" (2018). When no shingle repeats within a text,
probability Jaccard equals the ordinary Jaccard index of the shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from schoolmart.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    ranges,
    find_run_offsets,
)
from schoolmart.llm.words import split_words

ROUNDING_TOLERANCE = 1e-9
_MAX_ARRIVALS_PER_BATCH = 32


class Shingles(NamedTuple):
    """Distinct shingles for a batch of texts, sorted per text. Each text's weights sum to 1."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


def build_weighted_shingles(texts: pa.Array, shingle_size: int) -> Shingles:
    """Build shingles of ``shingle_size`` words, weighted by ``1 + log(count)`` within each text.

    Words are lowercased and split on whitespace. A shorter or blank text yields one shingle.
    """
    words = split_words(texts, with_punctuation=True)
    word_counts = np.diff(words.bounds)
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], shingle_size), 0)
    rolling_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    shingle_counts = np.maximum(word_counts - shingle_size + 1, 1)
    hashes = rolling_hashes[
        ranges(lengths_to_offsets(word_counts + shingle_size)[:-1], shingle_counts)
    ]
    text_offsets = lengths_to_offsets(shingle_counts)
    for text_hashes in np.split(hashes, text_offsets[1:-1]):
        text_hashes.sort()

    text_ids = offsets_to_segment_ids(text_offsets)
    run_offsets = find_run_offsets(text_ids, hashes)
    text_ids = text_ids[run_offsets[:-1]]
    weights = 1 + np.log(np.diff(run_offsets))
    weights /= np.bincount(text_ids, weights)[text_ids]
    return Shingles(
        hashes[run_offsets[:-1]], weights, np.searchsorted(run_offsets, text_offsets)
    )


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Return the hash of the earliest-arriving shingle for each text and register.

    Each shingle seeds a Poisson process whose rate is its weight, and each arrival is assigned to
    a random register. Two texts agree in a register with probability equal to their probability
    Jaccard. A process stops once it can no longer improve any of its text's registers, which for
    most shingles is after one arrival.
    """
    num_texts = len(shingles.bounds) - 1
    min_times = np.full(num_texts * num_registers, np.inf)
    signatures = np.zeros(num_texts * num_registers, np.uint64)
    seeds = mix64(shingles.hashes)
    rates = shingles.weights
    text_ids = offsets_to_segment_ids(shingles.bounds)
    last_times = np.zeros(len(seeds))
    num_drawn = 0
    while len(seeds):
        batch_size = min(max(num_drawn // 2, 1), _MAX_ARRIVALS_PER_BATCH)
        random_bits = mix64(
            seeds
            + np.arange(num_drawn, num_drawn + batch_size, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
        )
        times = -np.log(((random_bits >> 32) + 0.5) / 2**32) / rates
        for arrival_times in times:
            arrival_times += last_times
            last_times = arrival_times
        slots = text_ids * num_registers + (
            (random_bits & 0xFFFFFFFF) * num_registers >> 32
        ).view(np.int64)
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        min_idx = np.flatnonzero(times == min_times[slots])
        signatures[slots.ravel()[min_idx]] = seeds[min_idx % len(seeds)]

        stop_times = min_times.reshape(num_texts, num_registers).max(axis=1)
        active = np.flatnonzero(last_times < stop_times[text_ids])
        seeds = seeds[active]
        rates = rates[active]
        text_ids = text_ids[active]
        last_times = last_times[active]
        num_drawn += batch_size
    return signatures.reshape(num_texts, num_registers)


def compute_band_keys(shingles: Shingles, num_bands: int, band_size: int) -> np.ndarray:
    """Return one hash per LSH band of each text's signature."""
    bands = compute_signatures(shingles, num_bands * band_size).reshape(
        -1, num_bands, band_size
    )
    keys = np.arange(num_bands, dtype=np.uint64)
    for register in range(band_size):
        keys = mix64(keys + bands[:, :, register])
    return keys.view(np.int64)


def probability_jaccard(weights_a: np.ndarray, weights_b: np.ndarray) -> float:
    """Compute the exact similarity of two texts from their weights on the shingles they share."""
    order = np.argsort(weights_a / weights_b)
    weights_a = weights_a[order]
    weights_b = weights_b[order]
    suffix_mass_a = 1 - np.cumsum(weights_a) + weights_a
    prefix_mass_b = 1 - np.cumsum(weights_b[::-1])[::-1]
    return float(np.sum(1 / (suffix_mass_a / weights_a + prefix_mass_b / weights_b)))


def find_spanning_edges(
    shingles: Shingles, class_ids: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield pairs of similar texts that form a spanning forest of the similarity graph.

    Texts with the same value in ``class_ids`` are treated as already connected. If shared shingles
    make up fractions ``a`` and ``b`` of two texts' weights, their similarity is at most
    ``1 / (1/a + 1/b - 1)``. This bound prunes most pairs before the exact comparison.
    """
    _, shingle_ids, doc_freqs = np.unique(
        shingles.hashes, return_inverse=True, return_counts=True
    )
    shared_idx = np.flatnonzero(doc_freqs[shingle_ids] > 1)
    shingle_ids = shingle_ids[shared_idx]
    weights = shingles.weights[shared_idx]
    offsets = np.searchsorted(shared_idx, shingles.bounds)
    sizes = np.diff(offsets)
    max_inverse_sum = 1 / threshold + 1 + ROUNDING_TOLERANCE
    inverse_overlaps = 1 / np.bincount(
        offsets_to_segment_ids(offsets), weights, len(sizes)
    ).clip(min=ROUNDING_TOLERANCE)
    order = np.argsort(inverse_overlaps, kind="stable")
    stops = np.searchsorted(
        inverse_overlaps[order], max_inverse_sum - inverse_overlaps[order], "right"
    )

    class_ids = class_ids.copy()
    weight_lookup = np.zeros(len(doc_freqs))
    for rank in np.flatnonzero(stops > np.arange(1, len(order) + 1)):
        query = order[rank]
        candidates = order[rank + 1 : stops[rank]]
        candidates = candidates[class_ids[candidates] != class_ids[query]]
        if not len(candidates):
            continue
        query_slice = slice(offsets[query], offsets[query + 1])
        entry_idx, starts = ranges(
            offsets[candidates], sizes[candidates]
        ), lengths_to_offsets(sizes[candidates])
        weight_lookup[shingle_ids[query_slice]] = weights[query_slice]
        query_weights = weight_lookup[shingle_ids[entry_idx]]
        weight_lookup[shingle_ids[query_slice]] = 0
        candidate_weights = weights[entry_idx] * (query_weights > 0)
        overlaps = [
            np.add.reduceat(side, starts[:-1]).clip(min=ROUNDING_TOLERANCE)
            for side in (query_weights, candidate_weights)
        ]
        for i in np.flatnonzero(1 / overlaps[0] + 1 / overlaps[1] <= max_inverse_sum):
            candidate = candidates[i]
            if class_ids[candidate] == class_ids[query]:
                continue
            common_idx = starts[i] + np.flatnonzero(
                query_weights[starts[i] : starts[i + 1]]
            )
            if (
                probability_jaccard(
                    query_weights[common_idx], candidate_weights[common_idx]
                )
                >= threshold - ROUNDING_TOLERANCE
            ):
                class_ids[class_ids == class_ids[candidate]] = class_ids[query]
                yield query, candidate
