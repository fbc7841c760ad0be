"""Extract the main text of web pages with a :mod:`graphical model <.tree_model>` of their DOM.

Every node is classified as a *wrapper* around the article, article *content*, or *boilerplate*.
Belief propagation over the tree takes context into account, so a short line inside an article is
kept while a long reader comment is dropped. Text blocks whose marginal probability of being content
exceeds 0.5 are concatenated in document order.

The weights are learned from pages labelled with their main text. If no labels are available,
:func:`label_by_landmarks` derives them from pages that mark their article with a landmark element.

Edge cases: null HTML is treated as an empty page and yields empty text. Malformed markup is parsed
on a best-effort basis. Without labelled pages the prior weights are used. Rows are processed
independently. An input column named like an output column is overwritten; all others pass through.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmart import scratch
from schoolmart.llm import dom, tree_model
from schoolmart.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from schoolmart.llm.corpus import (
    collect_sample,
    sample_by_hash,
    materialize_join_keys,
    write_and_reload,
    text_or_empty,
)
from schoolmart.llm.page_features import FEATURES, Page
from schoolmart.llm.tasks import map_text_column

WRAPPER, CONTENT, BOILERPLATE = range(3)
MAX_TRAINING_PAGES = 500
MAX_TRAINING_BYTES = 32 * 2**20

# Prior mean of the weights, keyed by (parent state, node state). Unlisted weights are 0, so the
# expected labelling of a page has zero cost and every deviation from it is penalised.
_PRIOR_WEIGHTS = {
    (WRAPPER, WRAPPER): {
        "bias": -8,
        "holds_core": 8,
        "core": -10,
        "joins_headline": -8,
        "landmark": -8,
    },
    (WRAPPER, CONTENT): {"bias": -8, "holds_core": 8},
    (WRAPPER, BOILERPLATE): {"holds_core": -12},
    (CONTENT, WRAPPER): {"bias": -20},
    (CONTENT, CONTENT): {"furniture": -12, "mostly_links": -6, "holds_core": -1},
    (CONTENT, BOILERPLATE): {
        "bias": -6,
        "furniture": 6,
        "mostly_links": 6,
        "holds_core": -8,
    },
    (BOILERPLATE, WRAPPER): {"bias": -20},
    (BOILERPLATE, CONTENT): {"bias": -20},
}
# Self-transition weights for content and boilerplate accumulate over a whole subtree. Regularise
# them strongly, or the size of a comment thread alone would outweigh all evidence against it.
_PRECISION = 1 + np.diag([0, 1000, 1000])


def prior_weights() -> np.ndarray:
    """Return the prior weights, indexed by feature, parent state and node state."""
    weights = np.zeros((len(FEATURES), 3, 3))
    for (parent_state, node_state), feature_weights in _PRIOR_WEIGHTS.items():
        for feature, weight in feature_weights.items():
            weights[FEATURES.index(feature), parent_state, node_state] = weight
    return weights


def label_by_landmarks(
    pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> DataFrame:
    """Sample ``max_pages`` pages and return ``html`` and ``main_text`` for those with a landmark.

    The label is the text inside ``<article>`` or ``<main>``, excluding boilerplate elements.
    """
    sampled_ids = sample_by_hash(pages.select("page_id"), "page_id", max_pages)
    sample = pages.join(materialize_join_keys(sampled_ids), "page_id", "left_semi")
    label = map_text_column(
        pages.sparkSession, F.col("html"), _extract_landmark_texts, "string"
    )
    return sample.select("html", label.alias("main_text")).dropna()


def train(
    labelled: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> np.ndarray:
    """Fit weights on whole pages labelled with ``main_text``, up to ``max_pages`` and ``max_bytes``.

    Each page is also included with its landmark feature zeroed, so that the model generalises to
    pages without landmarks.
    """
    with scratch.scope(labelled.sparkSession):
        examples = write_and_reload(
            labelled.select(text_or_empty("html").alias("html"), "main_text").dropna()
        )
        size_bytes = F.octet_length("html") + F.octet_length("main_text")
        sample = collect_sample(examples, size_bytes, max_pages, max_bytes)
    if not sample:
        return prior_weights()
    pages = [Page(dom.parse(row.html)) for row in sample]
    states = np.concatenate(
        [_label_node_states(page, row.main_text) for page, row in zip(pages, sample)]
    )
    forest, _ = _build_forest(pages + pages)
    forest.features[len(states) :, FEATURES.index("landmark")] = 0
    return tree_model.fit(forest, np.tile(states, 2), prior_weights(), _PRECISION)


def extract(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add a ``text`` column with the content blocks of the full ``html``, joined by newlines."""

    def extract_batch(batch: pa.Array) -> list[str]:
        return extract_main_texts(batch.to_pylist(), weights)

    text = map_text_column(pages.sparkSession, F.col("html"), extract_batch, "string")
    return pages.withColumn("text", text)


def extract_main_texts(html_docs: Sequence[str], weights: np.ndarray) -> list[str]:
    """Return the main text of each page in a small batch."""
    pages = [Page(dom.parse(html)) for html in html_docs]
    forest, offsets = _build_forest(pages)
    is_content = (
        tree_model.compute_pair_marginals(forest, weights)[:, :, CONTENT].sum(axis=1)
        > 0.5
    )
    return [
        "\n".join(filter(None, compress(page.tree.texts, content_mask)))
        for page, content_mask in zip(pages, np.split(is_content, offsets[1:-1]))
    ]


def _build_forest(pages: Sequence[Page]) -> tuple[tree_model.Forest, np.ndarray]:
    offsets = lengths_to_offsets([len(page.depths) for page in pages])
    parents = np.concatenate([page.tree.parents for page in pages])
    forest = tree_model.Forest(
        np.where(parents < 0, -1, parents + offsets[offsets_to_segment_ids(offsets)]),
        np.concatenate([page.depths for page in pages]),
        np.array(list(chain.from_iterable(page.features() for page in pages)), float),
    )
    return forest, offsets


def _extract_landmark_texts(batch: pa.Array) -> list[str | None]:
    labels = []
    for page in (Page(dom.parse(html)) for html in batch.to_pylist()):
        in_landmark = [False]
        for node, parent in enumerate(page.tree.parents[1:], 1):
            in_landmark.append(
                (node == page.landmark or in_landmark[parent])
                and not page.furniture[node]
            )
        labels.append(
            "\n".join(filter(None, compress(page.tree.texts, in_landmark))) or None
        )
    return labels


def _label_node_states(page: Page, main_text: str) -> np.ndarray:
    """Derive each node's state from the page's ``main_text`` label.

    Content starts at the deepest container that holds all matched lines; its ancestors are wrappers.
    """
    unmatched_lines = Counter(
        " ".join(line.split()) for line in main_text.split("\n") if line.strip()
    )
    texts = page.tree.texts
    is_match = [False] * len(texts)
    # If a line appears more than once, prefer matches outside boilerplate elements.
    for node in sorted(range(len(texts)), key=page.in_furniture.__getitem__):
        is_match[node] = unmatched_lines[texts[node]] > 0
        unmatched_lines[texts[node]] -= 1
    subtree_matches = np.array(page.subtree_sums(is_match), int)
    states = np.where(subtree_matches > 0, CONTENT, BOILERPLATE)
    if subtree_matches[0]:
        common_ancestors = np.flatnonzero(
            subtree_matches == subtree_matches[0]
        ).tolist()
        containers = [
            n
            for n in common_ancestors
            if page.tree.tags[n] not in dom.PROSE_TAGS | {dom.TEXT_NODE}
        ]
        states[containers[:-1]] = WRAPPER
    return states
