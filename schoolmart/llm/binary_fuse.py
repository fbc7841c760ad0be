"""A static approximate membership filter (Graf and Lemire, "Binary Fuse Filters", 2022).

Each key maps to one slot in each of three consecutive segments, and the slots are assigned so that
their XOR equals the key's 16-bit fingerprint. There are no false negatives, and the false positive
rate is 1 in 65,536. A large filter uses 18 bits per key.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np

from schoolmart.llm.arrays import mix64


@dataclass(frozen=True)
class BinaryFuseFilter:
    """An immutable membership filter over 64-bit keys."""

    seed: int
    segment_length: int
    table: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> BinaryFuseFilter:
        """Try seeds until peeling succeeds, then assign the slots in reverse peeling order."""
        keys = np.unique(keys)
        segment_length, slot_count = _compute_dimensions(len(keys))
        for seed in itertools.count():
            fuse_filter = cls(seed, segment_length, np.zeros(slot_count, np.uint16))
            slots, fingerprints = fuse_filter._locate(keys)
            layers = _peel(slots, slot_count)
            if sum(len(peeled) for peeled, _ in layers) == len(keys):
                break
        for peeled, assigned_slots in reversed(layers):
            slot_xor = np.bitwise_xor.reduce(fuse_filter.table[slots[:, peeled]])
            fuse_filter.table[assigned_slots] = fingerprints[peeled] ^ slot_xor
        return fuse_filter

    def might_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is False for keys that are definitely not in the set."""
        slots, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.table[slots]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(mix64(keys) + np.uint64(self.seed))
        first_segment = (hashes >> 16) % (len(self.table) // self.segment_length - 2)
        offset_hashes = mix64(hashes)
        slots = [
            (first_segment + i) * self.segment_length
            + (offset_hashes >> (21 * i)) % self.segment_length
            for i in range(3)
        ]
        return np.array(slots, np.int64), hashes.astype(np.uint16)


def _compute_dimensions(num_keys: int) -> tuple[int, int]:
    """Return the segment length and slot count, using the paper's formulas for 3-wise filters."""
    num_keys = max(num_keys, 2)
    segment_length = 2 ** min(18, int(math.log(num_keys, 3.33) + 2.25))
    min_slots = num_keys * max(1.125, 0.875 + 0.25 * math.log(1e6, num_keys))
    return (
        segment_length,
        max(3, math.ceil(min_slots / segment_length)) * segment_length,
    )


def _peel(slots: np.ndarray, slot_count: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Iteratively remove keys with a singleton slot; return (key indices, slots) for each layer."""
    key_counts = np.bincount(slots.ravel(), minlength=slot_count)
    # When a slot has only one key left, the sum of its key indices is that key's index.
    key_index_sums = np.zeros(slot_count, np.int64)
    np.add.at(key_index_sums, slots.ravel(), np.tile(np.arange(slots.shape[1]), 3))
    layers = []
    singleton_slots = np.flatnonzero(key_counts == 1)
    while len(singleton_slots):
        peeled, first_indices = np.unique(
            key_index_sums[singleton_slots], return_index=True
        )
        layers.append((peeled, singleton_slots[first_indices]))
        affected_slots = slots[:, peeled].ravel()
        np.subtract.at(key_counts, affected_slots, 1)
        np.subtract.at(key_index_sums, affected_slots, np.tile(peeled, 3))
        singleton_slots = affected_slots[key_counts[affected_slots] == 1]
    return layers
