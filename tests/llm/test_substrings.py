import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from opslake.llm.substrings import anchored_runs, remove_repeats, repeated_windows


def search(rows, window):
    """Removed and kept words, by counting all windows."""
    words = {i: (t or "").encode().split() for i, t in rows}
    counts = Counter(tuple(w[k : k + window]) for w in words.values() for k in range(len(w) - window + 1))
    out = {}
    for i, w in words.items():
        keep = [True] * len(w)
        for k in range(len(w) - window + 1):
            if counts[tuple(w[k : k + window])] > 1:
                keep[k : k + window] = [False] * window
        out[i] = (len(w), len(w) - sum(keep), hashlib.sha256(b" ".join(x for x, y in zip(w, keep, strict=True) if y)).hexdigest())
    return out


def made_up_corpus():
    """Random words made up for the test, with shared passages, copies and a text that repeats itself."""
    random = np.random.default_rng(4)
    word = lambda n: [f"w{x}" for x in random.integers(0, 40, n)]
    passage, rows = word(30), []
    for i in range(60):
        cut = int(random.integers(0, 25))
        rows.append((i, " ".join([*word(int(random.integers(0, 60))), *passage[cut:], *word(9)])))
    rows += [(100, None), (101, ""), (102, "w1"), (103, rows[0][1]), (104, rows[0][1].replace(" ", "\n ")), (105, "é " * 300)]
    return [*rows, (106, " ".join(word(20) * 2))]


@pytest.mark.parametrize("tree_members", [500, 3])
def test_removal_equals_brute_force(documents, tree_members):
    rows = made_up_corpus()
    found = remove_repeats(documents(rows), window=12, tree_members=tree_members).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == search(rows, 12)
    assert len(found) == len(rows)
    for r in found:
        assert r.kept_text is None or hashlib.sha256(r.kept_text.encode()).hexdigest() == r.kept_sha256


@settings(max_examples=200)
@given(st.lists(st.lists(st.sampled_from("ab"), min_size=3, max_size=9), max_size=6))
def test_tree_repeats_equal_counts(members):
    counts = Counter(tuple(m[k : k + 3]) for m in members for k in range(len(m) - 2))
    coded = ["".join(c * 4 for c in m).encode() for m in members]
    assert repeated_windows(coded, 3) == [[k for k in range(len(m) - 2) if counts[tuple(m[k : k + 3])] > 1] for m in members]


@settings(max_examples=200)
@given(st.lists(st.lists(st.integers(0, 3), max_size=30), max_size=4))
def test_every_window_has_the_anchor_of_its_words(texts):
    hashes = np.array([x * 977 + 5 for t in texts for x in t], np.uint64)
    first = np.cumsum([0, *map(len, texts)])
    anchors = {}
    windows = 0
    for prefix, begin, end in zip(*anchored_runs(hashes, first, 10), strict=True):
        for k in range(begin, end + 1):
            windows += 1
            assert anchors.setdefault(tuple(hashes[k : k + 10].tolist()), prefix) == prefix
    assert windows == sum(max(0, len(t) - 9) for t in texts)


def test_no_documents(documents):
    assert remove_repeats(documents([(1, "x")]).limit(0)).count() == 0
