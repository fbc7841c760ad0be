"""An inverted index for finding passages that contain a given fraction of a target's term weight.

The lowest-IDF terms have the longest posting lists, so they are pruned and assumed to match. This
can produce false positives, but never false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from schoolmart.llm.arrays import lengths_to_offsets, ranges

_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class TermIndex:
    """Posting lists: the ``targets`` containing each term and its weight in each (``shares``)."""

    starts: np.ndarray
    sizes: np.ndarray
    targets: np.ndarray
    shares: np.ndarray
    needed: np.ndarray

    @classmethod
    def build(
        cls, terms: np.ndarray, idf: np.ndarray, min_containment: float
    ) -> TermIndex:
        """Index target passages, given as zero-padded rows of distinct terms."""
        terms = np.take_along_axis(
            terms, np.argsort(idf[terms], axis=1, kind="stable"), axis=1
        )
        weights = idf[terms].astype(float)
        weights /= weights.sum(axis=1, keepdims=True)
        is_indexed = (weights.cumsum(axis=1) > min_containment / 3) & (terms > 0)
        thresholds = (
            min_containment - (weights * ~is_indexed).sum(axis=1) - _ROUNDING_TOLERANCE
        )
        order = np.argsort(terms[is_indexed], kind="stable")
        sizes = np.bincount(terms[is_indexed], minlength=len(idf)).astype(np.int32)
        targets = np.nonzero(is_indexed)[0][order]
        return cls(
            lengths_to_offsets(sizes)[:-1],
            sizes,
            targets,
            weights[is_indexed][order],
            thresholds,
        )

    def held_by(self, terms: np.ndarray) -> np.ndarray:
        """Return a passage-by-target mask of the pairs that may meet the containment threshold."""
        positions = np.flatnonzero(self.sizes.take(terms))
        matched_terms = terms.ravel()[positions]
        sizes = self.sizes[matched_terms]
        num_targets = len(self.needed)
        postings = ranges(self.starts[matched_terms], sizes)
        pair_indices = (
            np.repeat(positions // terms.shape[1] * num_targets, sizes)
            + self.targets[postings]
        )
        matched_weights = np.bincount(
            pair_indices, self.shares[postings], len(terms) * num_targets
        )
        return matched_weights.reshape(-1, num_targets) >= self.needed
