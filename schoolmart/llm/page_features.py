"""Extract per-node DOM features for the tree model."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

from schoolmart.llm.dom import PROSE_TAGS, TEXT_NODE, DomTree

FEATURES = (
    "bias",
    "text_block",
    "prose_element",
    "furniture",
    "mostly_links",
    "link_density",
    "log_length",
    "text_share",
    "holds_core",
    "core",
    "joins_headline",
    "landmark",
)

# Tags and class, id or role keywords that usually indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_NAMES = frozenset("""
    ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog
    discussion disqus foot footer gdpr header login masthead menu modal nav navbar navigation
    newsletter notice pager pagination paywall popup promo recommended related replies reply
    respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget widgets
    """.split())
_LANDMARK_TAGS = frozenset("article main".split())
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
# Score bonuses, in characters of prose, for a headline and for an element marked as an article.
_HEADLINE_WORTH, _ARTICLE_WORTH = 400, 200
_PARENT_SHARE = 0.7


class Page:
    """A parsed page with per-node statistics and its main content nodes.

    ``core`` is the ``<article>`` containing the headline or, failing that, the container that
    directly holds the most non-boilerplate prose. ``landmark`` is the nearest ``<article>`` or
    ``<main>`` at or above it, if any. ``furniture`` flags boilerplate nodes.
    """

    def __init__(self, tree: DomTree) -> None:
        self.tree = tree
        self.characters = self.subtree_sums([len(text) for text in tree.texts])
        self.linked = self.subtree_sums(tree.linked)
        self.depths = [0]
        self.furniture = [False]
        self.in_furniture = [False]
        self._in_article = [False]
        self._mark_furniture()
        self.core, self.joins_headline = self._find_core()
        self.core_path = list(self.upwards(self.core))
        self.landmark = next(
            (n for n in self.core_path if tree.tags[n] in _LANDMARK_TAGS), None
        )

    def upwards(self, node: int) -> Iterator[int]:
        """Yield a node and then its ancestors up to the root."""
        while node >= 0:
            yield node
            node = self.tree.parents[node]

    def subtree_sums(self, values: list[int]) -> list[int]:
        """Return the sum of ``values`` over each node's subtree, including the node itself."""
        sums, parents = list(values), self.tree.parents
        for node in range(len(sums) - 1, 0, -1):
            sums[parents[node]] += sums[node]
        return sums

    def features(self) -> list[tuple[float, ...]]:
        """Return one feature vector per node, with values in the order of ``FEATURES``."""
        core_path_nodes = set(self.core_path)
        total_chars = self.characters[0] or 1
        rows = []
        for node, (tag, num_chars) in enumerate(zip(self.tree.tags, self.characters)):
            link_density = self.linked[node] / (num_chars or 1)
            is_unclassified = not self.furniture[node] and node not in core_path_nodes
            is_container = tag in ("ul", "ol") or (
                tag != TEXT_NODE and tag not in PROSE_TAGS and tag != "td"
            )
            rows.append(
                (
                    1,
                    tag == TEXT_NODE,
                    tag in PROSE_TAGS,
                    self.furniture[node],
                    is_container and link_density > 0.6 and is_unclassified,
                    link_density,
                    math.log1p(num_chars) / 10,
                    num_chars / total_chars,
                    node in core_path_nodes,
                    node == self.core,
                    node == self.joins_headline,
                    node == self.landmark,
                )
            )
        return rows

    def _mark_furniture(self) -> None:
        tree = self.tree
        headline_counts = self.subtree_sums([tag == "h1" for tag in tree.tags])
        article_counts = self.subtree_sums([tag == "article" for tag in tree.tags])
        main_counts = self.subtree_sums([tag == "main" for tag in tree.tags])
        for node in range(1, len(tree.tags)):
            parent, tag, names = tree.parents[node], tree.tags[node], tree.names[node]
            markers = (names & _BOILERPLATE_NAMES) | ({tag} & _BOILERPLATE_TAGS)
            if markers and headline_counts[node]:
                # An article's own header, or a wrapper such as "with-sidebar", is not boilerplate.
                is_article_header = markers == {"header"} and self._in_article[parent]
                if (
                    is_article_header
                    or article_counts[node]
                    or 2 * self.characters[node] > self.characters[0]
                ):
                    markers = None
            is_boilerplate = bool(markers) and not main_counts[node]
            self.depths.append(self.depths[parent] + 1)
            self.furniture.append(is_boilerplate)
            self.in_furniture.append(is_boilerplate or self.in_furniture[parent])
            is_article = tag in _LANDMARK_TAGS or not names.isdisjoint(_ARTICLE_NAMES)
            self._in_article.append(is_article or self._in_article[parent])

    def _find_core(self) -> tuple[int, int | None]:
        """Return the core node and its lowest non-root common ancestor with the headline, if any."""
        tree = self.tree
        scores, headline = self._direct_prose()
        headline_path = list(self.upwards(headline))[:-1]
        if headline_path and scores[tree.parents[headline]] > self.characters[headline]:
            scores[tree.parents[headline]] += (
                scores[tree.parents[headline]] + _HEADLINE_WORTH
            )

        def get_boosted_score(node: int) -> float:
            return (
                2 * scores[node] + _ARTICLE_WORTH
                if self._in_article[node]
                else scores[node]
            )

        for node in headline_path:
            if (
                tree.tags[node] == "article"
                and self.characters[node] > self.characters[headline]
            ):
                return node, node
        core = max(scores, key=get_boosted_score, default=0)
        headline_path_nodes = set(headline_path)
        if common_ancestor := next(
            (node for node in self.upwards(core) if node in headline_path_nodes), None
        ):
            return core, common_ancestor
        # No headline connects the article's sections, so propagate scores to let their parent win.
        for container, score in list(scores.items()):
            if tree.parents[container] > 0:
                scores[tree.parents[container]] += _PARENT_SHARE * score
        return max(scores, key=get_boosted_score, default=0), None

    def _direct_prose(self) -> tuple[Counter[int], int]:
        """Return each container's direct prose score and the first headline node, or -1 if none.

        Text inside boilerplate is ignored.
        """
        tree = self.tree
        containers, scores, headline = [0], Counter(), -1
        for node, (parent, text) in enumerate(zip(tree.parents[1:], tree.texts[1:]), 1):
            containers.append(
                containers[parent] if text or tree.tags[node] in PROSE_TAGS else node
            )
            if text and not self.in_furniture[node]:
                weight = 1 if tree.tags[parent] in PROSE_TAGS else 0.5
                scores[containers[node]] += weight * (len(text) - tree.linked[node])
                if headline < 0 and tree.tags[parent] == "h1":
                    headline = parent
        return scores, headline
