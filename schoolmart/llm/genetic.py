"""A single island of an island-model grouping genetic algorithm for bin packing.

Based on Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing" (1996). A packing maps
each item to a bin index, numbered consecutively from 0. Each gene is a whole bin.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_INJECTED_BINS = 12
_ELIMINATED_BINS = 4
_ORDER_NOISE = 0.03


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return the L2 lower bound on the number of bins (Martello and Toth, 1990)."""
    counts = np.bincount(sizes, minlength=capacity + 1)
    items_below = np.concatenate([[0], np.cumsum(counts)])
    volume_below = np.concatenate([[0], np.cumsum(counts * np.arange(capacity + 1))])
    # For each minimum size, items too large to share a bin with that size count as a full bin.
    min_sizes = np.arange(capacity // 2 + 1)
    large_thresholds = capacity - min_sizes + 1
    volume = volume_below[large_thresholds] - volume_below[min_sizes]
    volume_bounds = len(sizes) - items_below[large_thresholds] - (-volume // capacity)
    return int(max(volume_bounds.max(), len(sizes) - items_below[capacity // 2 + 1]))


@dataclass
class Island:
    """Evolves a population of packings for items with the given ``sizes``."""

    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    def evolve(
        self, packings: list[np.ndarray], population: int, births: int
    ) -> list[np.ndarray]:
        """Fill the population, generate ``births`` offspring, and return it sorted fittest first.

        Each child replaces the least fit packing if it is fitter. The search stops early once a
        packing reaches the lower bound and is therefore optimal.
        """
        lower_bound = bin_count_lower_bound(self.sizes, self.capacity)
        by_fitness = {
            self._fitness(packing): packing
            for packing in packings or [self._founder(0.0)]
        }
        num_initial = max(population - len(by_fitness), 0)
        for step in range(num_initial + births):
            ranking = sorted(by_fitness, reverse=True)[:population]
            by_fitness = {fitness: by_fitness[fitness] for fitness in ranking}
            if by_fitness[ranking[0]].max() + 1 == lower_bound:
                break
            if step < num_initial:
                child = self._founder(_ORDER_NOISE)
            else:
                # Select the recipient by binary tournament and the donor uniformly at random.
                rank_a, rank_b, donor_rank = self.random.integers(len(ranking), size=3)
                child = self.cross(
                    by_fitness[ranking[min(rank_a, rank_b)]],
                    by_fitness[ranking[donor_rank]],
                )
            by_fitness[self._fitness(child)] = child
        return [
            by_fitness[fitness]
            for fitness in sorted(by_fitness, reverse=True)[:population]
        ]

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting well-filled bins of ``donor`` into ``recipient``.

        Recipient bins that contain an injected item are removed, and mutation removes a few of the
        emptiest bins as well. The displaced items are reinserted by best-fit decreasing.
        """
        loads = self._loads(donor)
        well_filled = np.flatnonzero(loads >= loads.mean())
        num_injected_bins = self.random.integers(1, _INJECTED_BINS + 1)
        is_injected = np.isin(donor, self.random.choice(well_filled, num_injected_bins))

        slack = self.capacity - self._loads(recipient)
        is_removed = np.zeros(len(slack), bool)
        is_removed[recipient[is_injected]] = True
        is_removed[
            np.argsort(slack * self.random.random(len(slack)))[-_ELIMINATED_BINS:]
        ] = True
        child = np.where(
            is_injected,
            donor + len(slack),
            np.where(is_removed[recipient], -1, recipient),
        )
        return self._best_fit(child, _ORDER_NOISE)

    def _founder(self, noise: float) -> np.ndarray:
        return self._best_fit(np.full(len(self.sizes), -1), noise)

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)

    def _fitness(self, packing: np.ndarray) -> tuple[int, int]:
        """Prefer fewer bins, then uneven loads, since a nearly empty bin is easier to eliminate."""
        loads = self._loads(packing)
        return -len(loads), int(loads @ loads)

    def _best_fit(self, packing: np.ndarray, noise: float) -> np.ndarray:
        """Place each unassigned item (bin -1) in the fullest bin it fits, or else in a new bin."""
        unassigned = np.flatnonzero(packing < 0)
        noisy_sizes = self.sizes[unassigned] * (
            1 + noise * self.random.standard_normal(len(unassigned))
        )
        unassigned = unassigned[np.argsort(-noisy_sizes, kind="stable")]
        slack = self.capacity - self._loads(packing)
        partial_bins = np.flatnonzero((slack > 0) & (slack < self.capacity))
        open_bins = sorted(zip(slack[partial_bins].tolist(), partial_bins.tolist()))
        num_bins = len(slack)
        for item, size in zip(unassigned.tolist(), self.sizes[unassigned].tolist()):
            position = bisect_left(open_bins, (size, 0))
            if position < len(open_bins):
                free_space, bin_id = open_bins.pop(position)
            else:
                free_space = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            packing[item] = bin_id
            if free_space > size:
                insort(open_bins, (free_space - size, bin_id))
        dense_bin_ids = np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1
        return dense_bin_ids[packing]
