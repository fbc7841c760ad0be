"""Parse possibly malformed HTML into a tree of block elements with text blocks as leaves."""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from dataclasses import dataclass, field

TEXT_NODE = "#text"

# Standard HTML element names, grouped by how they affect the text structure.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "article aside center details dialog div fieldset footer form header hr legend main menu nav "
    "search section table tbody td tfoot th thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|noframes|iframe"
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:-->|\Z))
        |(?P<raw>{_RAW_TEXT_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*>|\Z))
        |(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
        |[!?/][^>]*>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class DomTree:
    """Nodes stored in document order, so parents precede their children. Node 0 is the root.

    ``names`` holds the words in a node's class, id, role and itemprop attributes. Only leaves have
    text; ``linked`` is the number of their characters that are inside links.
    """

    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: ["body"])
    names: list[frozenset[str]] = field(default_factory=lambda: [frozenset()])
    texts: list[str] = field(default_factory=lambda: [""])
    linked: list[int] = field(default_factory=lambda: [0])

    def add(
        self,
        parent: int,
        tag: str,
        names: frozenset[str],
        text: str = "",
        link_chars: int = 0,
    ) -> int:
        """Append a node and return its index."""
        self.parents.append(parent)
        self.tags.append(tag)
        self.names.append(names)
        self.texts.append(text)
        self.linked.append(link_chars)
        return len(self.parents) - 1


def parse(page: str) -> DomTree:
    """Parse a page's visible text into a tree, decoding entities and collapsing whitespace.

    Scripts, styles, comments, form controls and hidden elements are skipped. A single ``<br>``
    becomes a space, and two in a row end a block. Missing end tags are inferred and unmatched ones
    are ignored.
    """
    builder = _TreeBuilder()
    position = int(page.startswith("\ufeff"))
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            builder.text(page[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(page[position:])
    builder.end_block()
    return builder.tree


@functools.lru_cache(maxsize=512)
def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the words in an element's class, id, role and itemprop, and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    name_text = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return frozenset(map(str.lower, _NAME_PART.findall(name_text))), is_hidden


class _TreeBuilder:
    def __init__(self) -> None:
        self.tree = DomTree()
        self._open: list[tuple[str, bool]] = []
        self._open_count: Counter[str] = Counter()
        self._blocks = [0]
        self._hidden = 0
        self._parts: list[str] = []
        self._linked = 0
        self._after_break = False

    def text(self, raw_text: str) -> None:
        if not self._hidden:
            text = html.unescape(raw_text)
            self._parts.append(text)
            self._linked += len(text.strip()) if self._open_count["a"] else 0
            self._after_break = self._after_break and text.isspace()

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self.tree.tags[self._blocks[-1]]
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(open_tag)
        elif tag == "a":
            self.end("a")
        if (
            tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or (tag not in _BLOCK_TAGS and attributes.endswith("/"))
        ):
            return
        names, is_hidden = _parse_attributes(attributes)
        is_hidden = is_hidden or tag in _IGNORED_TAGS
        self._open.append((tag, is_hidden))
        self._open_count[tag] += 1
        self._hidden += is_hidden
        if tag in _BLOCK_TAGS:
            self._blocks.append(self.tree.add(self._blocks[-1], tag, names))

    def end(self, tag: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if tag == "p":
            self.end_block()
        # An inline end tag never closes a block element.
        while self._open_count[tag] and (
            is_block or self._open[-1][0] not in _BLOCK_TAGS
        ):
            closed_tag, is_hidden = self._open.pop()
            self._open_count[closed_tag] -= 1
            self._hidden -= is_hidden
            if closed_tag in _BLOCK_TAGS:
                self.end_block()
                self._blocks.pop()
            if closed_tag == tag:
                break

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_chars = min(self._linked, len(text))
                self.tree.add(
                    self._blocks[-1], TEXT_NODE, frozenset(), text, link_chars
                )
            self._parts, self._linked = [], 0
