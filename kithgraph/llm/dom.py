"""Parse HTML pages into trees of block-level elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

from kithgraph.llm.batches import sizes_to_offsets

# Block-level tags, which start a new text block. "#text" is a leaf and "#page" is the root.
TAGS = """#text #page address article aside blockquote body caption center dd details dialog div dl
dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol
p pre section summary table tbody td tfoot th thead tr ul""".split()
TAG_IDS = {tag: tag_id for tag_id, tag in enumerate(TAGS)}

# Void elements, and elements whose content is not readable page text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in class names, ids and roles, grouped by the page section they indicate.
HINT_WORDS = {
    "article": "article body content entry main post prose story text",
    "menu": "breadcrumb crumb menu menubar nav navbar navigation pager pagination skip toolbar",
    "header": "brand header logo masthead topbar",
    "footer": "colophon copyright foot footer imprint legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad advert advertisement advertising banner promo promotion sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment commentlist discussion disqus replies reply respond response thread",
    "extras": "byline share sharing social tags",
}
HINTS = ["none", *HINT_WORDS]
ARTICLE_HINT = HINTS.index("article")

_WORD_TO_HINT = {
    word + suffix: HINTS.index(hint)
    for hint, words in HINT_WORDS.items()
    for word in words.split()
    for suffix in ("", "s")
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class _OpenElement(NamedTuple):
    tag: str
    node: int
    block_place: int
    is_link: bool
    is_unseen: bool


def _parse_attributes(attributes: dict[str, str | None]) -> tuple[int, bool]:
    """Return an element's hint id and whether the element is hidden.

    Other hints override the article hint, as in "post-comments", except in cases like "post-header".
    """
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
    )
    hints = {
        _WORD_TO_HINT.get(word.lower(), 0) for word in _NAME_WORD_PATTERN.findall(names)
    }
    if ARTICLE_HINT in hints and "main" not in names.lower():
        hints.discard(HINTS.index("header"))
    hidden_by_attr = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    hidden_by_style = bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    return max(hints, default=0), hidden_by_attr or hidden_by_style


class _PageParser(HTMLParser):
    """Appends a page's nodes in document order. Unclosed elements are closed with their parent."""

    def __init__(self, nodes: list[tuple], texts: list[str]):
        super().__init__()
        self._nodes, self._texts = nodes, texts
        self._stack = [_OpenElement("#page", len(nodes), 0, False, False)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._pending: list[str] = []
        self._link_chars = 0
        nodes.append((len(nodes), 0, TAG_IDS["#page"], 0, 0))
        texts.append("")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in TAG_IDS
        if (is_block or tag in ("br", "hr")) and not self._stack[-1].is_unseen:
            self._end_text()
        if tag in _VOID_TAGS:
            return
        while is_block and self._stack[-1].tag not in _HIDDEN_TAGS:
            index = self._stack[-1].block_place
            if self._stack[index].tag != "p" and self._stack[
                index
            ].tag not in _IMPLIED_END_TAGS.get(tag, ()):
                break
            self._close_from(index)
        hint, hidden = _parse_attributes(dict(attrs)) if attrs else (0, False)
        _, node, block_index, is_link, is_invisible = self._stack[-1]
        if is_block:
            node = self._add(tag, hint)
            block_index = len(self._stack)
        elif tag != "html":
            is_link = (
                is_link or hint > ARTICLE_HINT or (tag == "a" and "href" in dict(attrs))
            )
        self._places[tag].append(len(self._stack))
        is_invisible = (
            is_invisible
            or tag in _HIDDEN_TAGS
            or (hidden and tag not in ("html", "body"))
        )
        self._stack.append(_OpenElement(tag, node, block_index, is_link, is_invisible))

    def handle_endtag(self, tag: str) -> None:
        if not (indices := self._places.get(tag)):
            return
        if tag in TAG_IDS and not self._stack[indices[-1]].is_unseen:
            self._end_text()
        if (
            tag in TAG_IDS
            or tag in _HIDDEN_TAGS
            or indices[-1] > self._stack[-1].block_place
        ):
            self._close_from(indices[-1])

    def handle_data(self, data: str) -> None:
        if not (current := self._stack[-1]).is_unseen:
            self._pending.append(data)
            self._link_chars += len(data.strip()) if current.is_link else 0

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        # Treat "<![...>" as a comment, as browsers do. The base class fails on unknown keywords.
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_text()

    def _add(self, tag: str, hint: int = 0, text: str = "", link_chars: int = 0) -> int:
        parent = self._stack[-1].node
        self._nodes.append(
            (parent, self._nodes[parent][1] + 1, TAG_IDS[tag], hint, link_chars)
        )
        self._texts.append(text)
        return len(self._nodes) - 1

    def _end_text(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self._add("#text", 0, text, min(self._link_chars, len(text)))
            self._pending, self._link_chars = [], 0

    def _close_from(self, index: int) -> None:
        while len(self._stack) > index:
            self._places[self._stack.pop().tag].pop()


@dataclass(frozen=True)
class DomForest:
    """DOM nodes of a batch of pages, in document order. Page ``i`` is ``offsets[i]:offsets[i+1]``.

    A root is its own parent. Only leaves have text, and its whitespace is already collapsed.
    """

    parents: np.ndarray
    depths: np.ndarray
    tags: np.ndarray
    hints: np.ndarray
    link_chars: np.ndarray
    texts: list[str]
    offsets: np.ndarray

    @classmethod
    def parse(cls, pages: Iterable[str]) -> DomForest:
        """Parse HTML pages, tolerating malformed markup."""
        nodes, texts, sizes = [], [], []
        for html in pages:
            start = len(nodes)
            parser = _PageParser(nodes, texts)
            parser.feed(html)
            parser.close()
            sizes.append(len(nodes) - start)
        return cls(
            *np.array(nodes, np.int64).reshape(-1, 5).T.copy(),
            texts,
            sizes_to_offsets(sizes),
        )

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by increasing depth, excluding the roots."""
        by_depth = np.argsort(self.depths, kind="stable")
        return np.split(by_depth, np.cumsum(np.bincount(self.depths)))[1:-1]

    @property
    def is_text(self) -> np.ndarray:
        """Boolean mask of the text leaves."""
        return self.tags == TAG_IDS["#text"]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum integer or boolean ``values`` over each node and its descendants."""
        sums = values.astype(np.int64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def inherited(self, flags: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is flagged."""
        flags = flags.copy()
        for level in self.levels:
            flags[level] |= flags[self.parents[level]]
        return flags

    def page_maxima(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the maximum of ``values`` over its page."""
        return np.repeat(
            np.maximum.reduceat(values, self.offsets[:-1]), np.diff(self.offsets)
        )
