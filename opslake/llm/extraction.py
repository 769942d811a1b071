"""Main text of web pages, by gradient-boosted trees over the nodes of each page.

The trees give every node the log-odds of holding main text, given that the
node above it does. Pages are decoded from the top: a node is kept if its odds
are even or better and the node above it is kept, so no part is kept inside a
part that is dropped.

Pages whose main text stands in an ``article`` or ``main`` element teach the
trees. Since real pages differ more than any sample, each of these pages is
also laid out anew several times, with its own text between other menus,
sidebars, notices, forms and comments, and under other names or none. Where no
page marks its main text, the trees learn from such new layouts alone.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from html import escape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.boosting import BoostedTrees
from opslake.llm.corpus import map_batches
from opslake.llm.dom import Nodes

#: Training takes about this many pages, none longer than so many characters.
SAMPLE_PAGES = 500
SAMPLE_CHARACTERS = 30_000
LAYOUTS = 4
#: Paragraphs in the longest new layouts.
LONG_PAGE = 400
MAIN = re.compile(r"<(article|main)\b", re.IGNORECASE)


def labels_of(nodes: Nodes) -> np.ndarray:
    """1 for marked text and for every node above it."""
    found = [int(bool(text) and mark == 1) for text, mark in zip(nodes.text, nodes.mark, strict=True)]
    for i in range(len(found) - 1, 0, -1):
        if found[i] and nodes.parent[i] >= 0:
            found[nodes.parent[i]] = 1
    return np.array(found)


def new_layout(main: list[str], other: list[str], source: random.Random) -> str:
    """A page with the given main paragraphs; ``other`` texts fill the parts around them."""
    words = " ".join(other).split() or ["more"]
    phrase = lambda low, high: escape(" ".join(source.choices(words, k=source.randint(low, high))))
    prose = lambda: escape(source.choice(main + other) if source.random() < 0.6 else " ".join(source.choices(words, k=source.randint(10, 60))))
    named = lambda *names: f' {source.choice(["class", "id", "class"])}="{source.choice(names)}"' if source.random() < 0.75 else ""
    link = lambda low=1, high=3: f'<a href="#">{phrase(low, high)}</a>'
    links = lambda: "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(source.randint(3, 12))) + "</ul>"

    def part(tags: str, names: str, body: str) -> str:
        tag = source.choice(tags.split())
        attributes = named(*names.split()) if tag != "div" else f' class="{source.choice(names.split())}"'
        return f"<{tag} data-rest{attributes}>{body}</{tag}>"

    menu = lambda: part("nav div nav", "menu navbar main-nav breadcrumb", links())
    header = lambda: part("header div", "header site-header masthead", f"<h1>{phrase(1, 4)}</h1><p>{phrase(2, 9)}</p>" + (links() if source.random() < 0.5 else ""))
    footer = lambda: part("footer footer div", "footer site-footer copyright", f"&copy; {phrase(2, 14)}" + (links() if source.random() < 0.4 else f"<p>{phrase(4, 30)}</p>"))
    side = lambda: part("aside div", "sidebar related widget-area popular", f"<h3>{phrase(1, 3)}</h3>" + source.choice([links(), f"<p>{prose()}</p>", f"<p>{link(3, 9)}</p>" * 3]))
    advert = lambda: part("div div aside", "ad ads advert sponsored promo-box ad-slot", source.choice([phrase(3, 20), f"<p>{phrase(3, 25)}</p>", link(3, 9)]))
    notice = lambda: part("div div section", "cookie-notice consent notice newsletter popup-modal alert", f"<p>{phrase(6, 40)}</p>" + source.choice(["", "<button>OK</button>", link()]))
    form = lambda: f'<form data-rest{named("search", "login", "subscribe")}><label>{phrase(1, 4)}</label><input><p>{phrase(2, 14)}</p><button>{phrase(1, 2)}</button></form>'
    remark = lambda: source.choice(["<div{}><p>{}</p><p>{}</p></div>", "<li{}><b>{}</b><p>{}</p></li>"]).format(named("comment", "reply"), phrase(1, 2), prose())
    comments = lambda: part("section div div", "comments comment-list discussion replies", f"<h3>{phrase(1, 3)}</h3>" + "".join(remark() for _ in range(source.randint(1, 7))))
    share = lambda: part("div ul", "share social-links tags byline meta", " ".join(link(1, 1) for _ in range(source.randint(2, 6))))

    blocks = []
    for text in main:
        if source.random() < 0.15:
            heading = source.choice(["h2", "h2", "h3", "h4"])
            blocks.append(f"<{heading}>{escape(' '.join(source.choice(main).split()[: source.randint(1, 8)]))}</{heading}>")
        kind = source.random()
        tag = "p" if kind < 0.8 else source.choice(["h2", "h3", "blockquote", "li", "div", "pre"])
        shown = escape(text)
        if source.random() < 0.15:
            shown = f'{shown} <a href="#">{phrase(1, 3)}</a>'
        blocks.append(f"<ul><li>{shown}</li></ul>" if tag == "li" else f"<{tag}>{shown}</{tag}>")
        if source.random() < 0.06:
            blocks.append(source.choice([advert, notice, side, form])())
    blocks.insert(0, f"<h1>{escape(main[0][:60])}</h1>" if source.random() < 0.7 else "")
    inside = [*([share()] if source.random() < 0.2 else []), *blocks, *([source.choice([share, comments, side])()] if source.random() < 0.3 else [])]
    tag = source.choice(["article", "main", "div", "div", "section", "td"])
    body = f'<{tag} data-main{named("content", "post", "entry-content", "article-body", "story", "main", "wrap", "col")}>{"".join(inside)}</{tag}>'
    if tag == "td":
        body = f"<table><tr>{body}</tr></table>"
    for _ in range(source.randint(0, 3)):
        body = f'<div{named("container", "wrap", "page", "row")}>{"".join(p() for p in (menu, side, advert) if source.random() < 0.12)}{body}</div>'
    before = [p() for p, chance in ((notice, 0.3), (header, 0.6), (menu, 0.8), (form, 0.2), (advert, 0.4), (side, 0.2)) if source.random() < chance]
    after = [p() for p, chance in ((share, 0.2), (advert, 0.3), (comments, 0.45), (side, 0.5), (form, 0.2), (menu, 0.1), (footer, 0.85), (notice, 0.2)) if source.random() < chance]
    return f"<html><body>{''.join(before)}{body}{''.join(after)}</body></html>"


def sample_pages(pages: DataFrame, documents: int) -> list[str]:
    """The distinct pages with the smallest hashes."""
    hashed = pages.select("html", F.xxhash64("html").alias("hash"))
    last = hashed.select("hash").distinct().orderBy("hash").limit(documents).agg(F.max("hash")).first()[0]
    return sorted(r.html for r in hashed.where(F.col("hash") <= last).select("html").distinct().collect()) if last is not None else []


def train(pages: DataFrame, documents: int = SAMPLE_PAGES) -> BoostedTrees | None:
    """Fit the trees on a bounded sample of pages, those that mark their main text if there are any; None without any text."""
    marked = pages.where(F.length("html") <= SAMPLE_CHARACTERS).where(F.col("html").rlike(r"(?i)<(article|main)\b"))
    trees = fit(sample_pages(marked, documents))
    return trees or fit_unmarked(sample_pages(pages.select(F.substring("html", 1, SAMPLE_CHARACTERS).alias("html")).where("html <> ''"), documents))


def fit(sample: list[str]) -> BoostedTrees | None:
    """Fit the trees to pages with marked main text, and to new layouts of their texts."""
    source, nodes = random.Random(1), Nodes()
    layouts = layouts_of(sample)
    marked = False
    for html in sample:
        before = len(nodes.text)
        nodes.add_page(MAIN.sub(r"<\1 data-main", html))
        texts = [(t, m) for t, m in zip(nodes.text[before:], nodes.mark[before:], strict=True) if t]
        main, other = [t for t, m in texts if m], [t for t, m in texts if not m]
        marked = marked or bool(main)
        add_layouts(nodes, main, other, layouts, source)
    return fit_nodes(nodes) if marked else None


def fit_unmarked(sample: list[str]) -> BoostedTrees | None:
    """Fit the trees to new layouts alone, with the longer half of each page's texts as main text."""
    source, nodes = random.Random(1), Nodes()
    for html in sample:
        page = Nodes()
        page.add_page(html)
        texts = sorted((t for t in page.text if t), key=len)
        add_layouts(nodes, texts[len(texts) // 2 :], texts[: len(texts) // 2], layouts_of(sample), source)
    return fit_nodes(nodes) if nodes.text else None


def layouts_of(sample: list[str]) -> int:
    """New layouts for each page: more where there are few pages."""
    return max(LAYOUTS, SAMPLE_PAGES // max(1, len(sample)))


def add_layouts(nodes: Nodes, main: list[str], other: list[str], layouts: int, source: random.Random) -> None:
    """Add new layouts of a page's texts; none without main text."""
    for _ in range(layouts if main else 0):
        size = source.randint(1, len(main)) if source.random() < 0.93 else source.randint(50, LONG_PAGE)
        chosen = sorted(main, key=len)[:2] if source.random() < 0.2 else source.choices(main, k=size)
        nodes.add_page(new_layout(chosen, other, source))


def fit_nodes(nodes: Nodes) -> BoostedTrees:
    """Fit the trees to the marked nodes."""
    labels, up = labels_of(nodes), np.array(nodes.parent)
    open_nodes = (up < 0) | (labels[up] == 1)
    return BoostedTrees().fit(nodes.features()[open_nodes], labels[open_nodes])


def kept_nodes(nodes: Nodes, odds: np.ndarray) -> list[bool]:
    """Which nodes are kept, from the top of each page down."""
    kept: list[bool] = []
    for up, value in zip(nodes.parent, odds.tolist(), strict=True):
        kept.append(value >= 0 and (up < 0 or kept[up]))
    return kept


def main_texts(pages: list[str], trees: BoostedTrees) -> list[str]:
    """The kept text runs of each page in page order, one per line."""
    nodes = Nodes()
    for html in pages:
        nodes.add_page(html)
    if not pages:
        return []
    kept = kept_nodes(nodes, trees.log_odds(nodes.features()))
    return ["\n".join(nodes.text[i] for i in range(a, b) if kept[i] and nodes.text[i]) for a, b in zip(nodes.pages[:-1], nodes.pages[1:], strict=True)]


def extract_main_text(pages: DataFrame, trees: BoostedTrees | None, at_once: int = 1 << 20) -> DataFrame:
    """Add ``text``, the main text of the column ``html``, to each row.

    White space inside a block becomes one space, and each block is a line.
    Null and empty pages, and all pages without trained trees, get an empty
    text. An old column ``text`` is replaced; others and repeated rows stay.
    """
    base = pages.drop("text")
    if trees is None:
        return base.withColumn("text", F.lit(""))
    html_column, columns = base.columns.index("html"), [*base.columns, "text"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[str] = []
            waiting: list[str] = []
            size = 0
            for html in batch.column(html_column).to_pylist():
                waiting.append(html or "")
                size += len(waiting[-1])
                if size > at_once:
                    found += main_texts(waiting, trees)
                    waiting, size = [], 0
            found += main_texts(waiting, trees)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], columns)

    return map_batches(base, extract, base.withColumn("text", F.lit("")).schema)
