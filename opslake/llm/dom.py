"""Web pages as flat lists of nodes with the figures that tell main text from the rest."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import numpy as np

#: Elements whose content is never text of the page.
RAW = "script|style|noscript|template|iframe|textarea|title|select|svg|object|canvas|noframes|math"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b(?:[^>\"']++|\"[^\"<]*+\"|'[^'<]*+')*+>(?:(?<=/>)|.*?(?:</\1\s*>|\Z))"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"<]*+\"|'[^'<]*+')*+)>|</?[a-z!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same group closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table".split())

#: Groups of elements, each a feature of its own.
TAGS = ["nav menu", "aside", "footer", "header", "form fieldset button", "article main", "p", "li", "h1 h2 h3 h4 h5 h6", "table tr td th tbody", "blockquote pre figure figcaption", "section", "ul ol dl"]
TAG_BITS = {tag: 1 << k for k, tags in enumerate(TAGS) for tag in tags.split()}
#: Groups of words in ``class``, ``id`` and ``role``.
WORDS = [
    "nav navbar navigation menu breadcrumb breadcrumbs toc pagination pager tabs",
    "header masthead topbar branding logo banner",
    "footer copyright colophon legal bottom",
    "sidebar aside rail widget related recommended recommendations popular trending complementary",
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion dfp outbrain taboola",
    "comment comments reply replies respond discussion disqus reviews",
    "cookie cookies consent gdpr notice notification alert popup modal overlay newsletter subscribe signup paywall",
    "share sharing social follow login search contentinfo form meta byline tags author",
    "article content post entry story main body text page prose",
]
WORD_BITS = {word: 1 << (len(TAGS) + k) for k, words in enumerate(WORDS) for word in words.split()}
GROUP_COUNT = len(TAGS) + len(WORDS)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
NAME_WORDS = re.compile(r"[a-z]+")
MARKS = {"data-main": 1, "data-rest": 0}
#: More siblings than this, and smaller shares of a text than one in so many, look alike.
MOST_SIBLINGS = 100


@dataclass
class Nodes:
    """Nodes of one or more pages in page order, as columns; a node's descendants follow it.

    A text run between two block borders is a node of its own, without children.
    """

    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    own: list[int] = field(default_factory=list)
    above: list[int] = field(default_factory=list)
    mark: list[int] = field(default_factory=list)
    chars: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)
    stops: list[int] = field(default_factory=list)
    text: list[str] = field(default_factory=list)
    pages: list[int] = field(default_factory=lambda: [0])

    def add(self, parent: int, bits: int, mark: int, text: str = "", linked: int = 0) -> int:
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.own.append(bits)
        self.above.append(self.own[parent] | self.above[parent] if parent >= 0 else 0)
        self.mark.append(mark)
        self.chars.append(len(text))
        self.linked.append(linked)
        self.stops.append(text.count(".") + text.count(",") if text else 0)
        self.text.append(text)
        return len(self.parent) - 1

    def add_page(self, html: str) -> None:
        """Read a page. Broken markup is read as far as it goes; what is not markup is text."""
        root = self.add(-1, 0, 0)
        open_tags, open_nodes = ["#"], [root]
        parts: list[str] = []
        links, linked, at = 0, 0, 0

        def end_run() -> None:
            nonlocal linked
            if parts:
                if text := " ".join(unescape("".join(parts)).split()):
                    self.add(open_nodes[-1], 0, self.mark[open_nodes[-1]], text, min(linked, len(text)))
                parts.clear()
            linked = 0

        for token in TOKEN.finditer(html):
            if token.start() > at:
                parts.append(html[at : token.start()])
                if links:
                    linked += token.start() - at
            at = token.end()
            tag = token[3]
            if tag is None:
                continue
            tag = tag.lower()
            if tag in INLINE:
                if tag == "a":
                    links = 0 if token[2] else 1
                elif tag == "br":
                    parts.append(" ")
                continue
            end_run()
            if token[2]:
                if tag in open_tags:
                    while open_tags.pop() != tag:
                        open_nodes.pop()
                    open_nodes.pop()
                links = 0
                continue
            closed = CLOSES.get(tag, ())
            if open_tags[-1] == "p":
                open_tags.pop()
                open_nodes.pop()
            if closed:
                for k in range(len(open_tags) - 1, 0, -1):
                    if open_tags[k] in SCOPES:
                        break
                    if open_tags[k] in closed:
                        del open_tags[k:], open_nodes[k:]
                        break
            bits, mark = TAG_BITS.get(tag, 0), self.mark[open_nodes[-1]]
            if attributes := token[4]:
                for names in NAMES.findall(attributes):
                    for word in NAME_WORDS.findall("".join(names).lower()):
                        bits |= WORD_BITS.get(word, 0)
                if "data-" in attributes:
                    mark = next((v for k, v in MARKS.items() if k in attributes), mark)
            if tag not in VOID:
                open_nodes.append(self.add(open_nodes[-1], bits, mark))
                open_tags.append(tag)
        if at < len(html):
            parts.append(html[at:])
        end_run()
        self.pages.append(len(self.parent))

    def features(self) -> np.ndarray:
        """Figures of each node: its subtree's text, links and density, its place, its siblings, and its names."""
        parent, depth = np.array(self.parent), np.array(self.depth, float)
        count = len(parent)
        page = np.repeat(np.arange(len(self.pages) - 1), np.diff(self.pages))
        root = np.array(self.pages[:-1], np.int64)[page]
        up = np.where(parent < 0, np.arange(count), parent)
        ends = self.subtree_ends()
        sums = {}
        for name in ("chars", "linked", "stops"):
            running = np.concatenate([[0], np.cumsum(getattr(self, name))]).astype(float)
            sums[name] = running[ends] - running[:-1]
            if name == "chars":
                before = running[:-1] - running[root]
        chars, tags = sums["chars"], ends - np.arange(count)
        total = np.maximum(chars[root], 1)
        siblings = np.clip(np.bincount(up, minlength=count)[up], 1, MOST_SIBLINGS)
        share = lambda part, whole: np.maximum(part / np.maximum(whole, 1), 1 / MOST_SIBLINGS)
        bits = np.array(self.own)[:, None] >> np.arange(GROUP_COUNT) & 1
        above = np.array(self.above)[:, None] >> np.arange(GROUP_COUNT) & 1
        around = [np.roll(np.where(np.array(self.text, object) != "", chars, 0), k) for k in (1, -1)]
        columns = [
            np.log1p(chars),
            sums["linked"] / np.maximum(chars, 1),
            sums["stops"] / np.maximum(chars, 1),
            chars / tags,
            share(chars, total),
            before / total,
            depth,
            siblings,
            share(chars, chars[up]),
            chars[up] / np.maximum(np.bincount(up, minlength=count)[up], 1),
            sums["linked"][up] / np.maximum(chars[up], 1),
            *(np.log1p(x) for x in around),
            tags == 1,
        ]
        return np.concatenate([np.stack(columns, 1), bits, above], 1).astype(np.float32)

    def subtree_ends(self) -> np.ndarray:
        """Number of the first node after each node's descendants."""
        ends = list(range(1, len(self.parent) + 1))
        for i in range(len(ends) - 1, -1, -1):
            up = self.parent[i]
            if up >= 0 and ends[i] > ends[up]:
                ends[up] = ends[i]
        return np.array(ends, np.int64)
