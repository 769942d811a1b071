import random
import re

import numpy as np
import pytest

from opslake.llm import extraction
from opslake.llm.boosting import BoostedTrees
from opslake.llm.dom import Nodes

WORDS = "river stone morning paper window garden letter summer market evening quiet narrow harbour winter ladder silver".split()


def sentence(source, low=8, high=30):
    return " ".join(source.choices(WORDS, k=source.randint(low, high))).capitalize() + "."


@pytest.fixture(scope="module")
def pages(spark):
    """Pages made up for the test: an article among a menu, an advert and a footer."""
    source = random.Random(1)
    rows = []
    for i in range(80):
        text = "".join(f"<p>{sentence(source)} {sentence(source)}</p>" for _ in range(source.randint(2, 8)))
        menu = "".join(f'<li><a href="/{k}">{source.choice(WORDS)}</a></li>' for k in range(6))
        rows.append((i, f'<html><body><nav><ul>{menu}</ul></nav><div class="ad">{sentence(source)}</div><article>{text}</article><footer>&copy; {sentence(source, 2, 6)}</footer></body></html>', "old"))
    return spark.createDataFrame(rows, "page_id long, html string, text string")


@pytest.fixture(scope="module")
def trees(pages):
    return extraction.train(pages)


ODD_PAGE = """<!DOCTYPE html><head><title>no</title><script>var a = "<p>no</p>";</script></head><body>
<div class="site-header"><h1>Daily Harbour</h1><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></div>
<div id="cookie-notice"><p>We keep cookies on this site, to serve you better. <a href=x>Agree</a></p></div>
<div class="post-content"><h2>The   quiet
 market</h2><p>First morning at the &eacute;t&eacute; market, with stone &amp; silver, a narrow window and the <b>evening</b> letter.
<p>Second summer in the garden; the harbour was quiet, and winter came with paper &lt; ladder, as the river did before.<!-- no -->
<div class="ad-slot">Buy silver now</div>
<p>Third letter of the evening: a stone, a river, a narrow harbour, and the long summer market by the window.</p></div>
<div class="comments"><h3>2 comments</h3><div class="comment"><b>Ann</b><p>A fine letter, I liked the morning market and the river.</p></div>
<div class="comment"><b>Bo</b><p>The garden was better last summer, in the evening.</p></div></div>
<form><label>Your mail</label><input><button>Send</button></form><div class="footer">&copy; Harbour Paper</div></body>"""
LONG_PAGE = f"<html><body><nav><a href=/>Home</a></nav><article>{'<p>Word and more words, all in a row.</p>' * 20000}</article><footer>Paper</footer></body></html>"
ODD_TEXT = """The quiet market
First morning at the été market, with stone & silver, a narrow window and the evening letter.
Second summer in the garden; the harbour was quiet, and winter came with paper < ladder, as the river did before.
Third letter of the evening: a stone, a river, a narrow harbour, and the long summer market by the window."""


def test_main_text_of_known_and_unknown_layouts(spark, pages, trees):
    assert extraction.main_texts([ODD_PAGE], trees) == [ODD_TEXT]
    source = random.Random(99)
    hit = found = wanted = 0
    for _ in range(200):
        main, other = [sentence(source, 12, 60) for _ in range(source.randint(1, 12))], [sentence(source, 2, 20) for _ in range(5)]
        html = extraction.new_layout(main, other, source)
        nodes = Nodes()
        nodes.add_page(html)
        expected = [t for t, m in zip(nodes.text, nodes.mark, strict=True) if t and m]
        got = extraction.main_texts([html.replace(" data-main", "").replace(" data-rest", "")], trees)[0].split("\n")
        hit += sum(len(t) for t in got if t in expected)
        found += sum(map(len, got))
        wanted += sum(map(len, expected))
    assert hit / found > 0.95 and hit / wanted > 0.95


def test_rows_without_text_and_repeated_rows(spark, pages, trees):
    rows = [(1, None), (2, ""), (3, ODD_PAGE), (3, ODD_PAGE), (4, "<p>" * 3000 + "<a 'x <" * 3000), (5, LONG_PAGE)]
    found = extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, html string"), trees).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == 6 and (texts[1], texts[2], texts[3]) == ("", "", ODD_TEXT)
    assert texts[5].count("\n") == 19999
    assert [r.text for r in extraction.extract_main_text(pages.limit(1), None).collect()] == [""]
    assert extraction.train(pages.limit(0)) is None


def test_pages_that_mark_no_main_text(spark, pages):
    plain = pages.selectExpr("page_id", "replace(replace(html, '<article>', '<div class=\"content\">'), '</article>', '</div>') AS html")
    found = extraction.extract_main_text(plain, extraction.train(plain)).collect()
    wanted = lambda html: re.findall("<p>(.*?)</p>", html)
    assert sum(r.text.split("\n") == wanted(r.html) for r in found) > 0.9 * len(found)


def test_few_pages_with_many_copies(spark, pages):
    copies = pages.limit(2).crossJoin(spark.range(20000))
    assert len(extraction.sample_pages(copies, 500)) == 2
    assert extraction.train(copies) is not None


def test_no_node_is_kept_without_its_parent():
    nodes = Nodes()
    nodes.add_page("<div><p>one</p></div><div><p>two</p><p>three</p></div>")
    for row in np.random.default_rng(0).normal(0.5, 1, (50, len(nodes.parent))):
        kept = extraction.kept_nodes(nodes, row)
        for k, up, odds in zip(kept, nodes.parent, row, strict=True):
            assert k == (odds >= 0 and (up < 0 or kept[up]))


def test_trees_learn_a_rule_of_two_features():
    random_rows = np.random.default_rng(0).random((4000, 5))
    labels = ((random_rows[:, 1] > 0.5) ^ (random_rows[:, 3] > 0.3)).astype(int)
    model = BoostedTrees(trees=20, depth=3).fit(random_rows[:3000], labels[:3000])
    assert ((model.log_odds(random_rows[3000:]) > 0) == labels[3000:]).mean() > 0.95
