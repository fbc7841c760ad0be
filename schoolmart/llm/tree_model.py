"""A conditional random field on a forest, with exact inference by sum-product message passing.

Each node takes one of a small number of states. The pairwise potential between a node and its
parent is the exponential of the dot product of the node's features and the weights for that state
pair. Roots have a virtual parent in state 0. All trees are batched and processed level by level.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from schoolmart.llm import adam
from schoolmart.llm.arrays import find_run_offsets


@dataclass(frozen=True)
class Forest:
    """Per-node arrays of parent index (-1 for a root), depth and feature vector."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, starting with the roots."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, find_run_offsets(self.depths[order])[1:-1])


def compute_pair_marginals(forest: Forest, weights: np.ndarray) -> np.ndarray:
    """Return the joint distribution over (parent state, node state) for each node.

    ``weights`` is indexed by feature, parent state and node state.
    """
    beliefs = np.tensordot(forest.features, weights, axes=1)
    # The extra last row represents the virtual parent of the roots.
    upward_messages = np.zeros((len(beliefs) + 1, weights.shape[1]))
    for nodes in reversed(forest.levels):
        scores = beliefs[nodes] + upward_messages[nodes, None, :]
        max_scores = scores.max(axis=2, keepdims=True)
        scores = np.exp(scores - max_scores)
        totals = scores.sum(axis=2, keepdims=True)
        beliefs[nodes] = scores / totals
        np.add.at(
            upward_messages,
            forest.parents[nodes],
            (max_scores + np.log(totals))[:, :, 0],
        )

    marginals = np.zeros_like(upward_messages)
    marginals[-1, 0] = 1
    for nodes in forest.levels:
        beliefs[nodes] *= marginals[forest.parents[nodes], :, None]
        marginals[nodes] = beliefs[nodes].sum(axis=1)
    return beliefs


def fit(
    forest: Forest,
    states: np.ndarray,
    prior_mean: np.ndarray,
    precision: np.ndarray,
    steps: int = 60,
) -> np.ndarray:
    """Fit MAP weights to ``states`` under a Gaussian prior with the given mean and precision."""
    observed = np.zeros((len(states), *prior_mean.shape[1:]))
    observed[np.arange(len(states)), np.append(states, 0)[forest.parents], states] = 1
    weights = prior_mean.copy()

    def compute_gradients() -> list[np.ndarray]:
        residuals = compute_pair_marginals(forest, weights) - observed
        return [
            np.tensordot(forest.features.T, residuals, axes=1)
            + precision * (weights - prior_mean)
        ]

    adam.minimise([weights], compute_gradients, steps, rate=0.5)
    return weights
