import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from opslake.llm import near


def run_set(text):
    words = (text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def classes(rows):
    """Smallest id of each document's class, from all pairs."""
    sets = {i: run_set(t) for i, t in rows if i is not None}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: find(i) for i in sets}


def made_up_corpus():
    """Texts of random words made up for the test, with edited and exact copies."""
    source = random.Random(5)
    word = lambda: "".join(source.choices("abcdefgh", k=5))
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "ab cd"), (1004, "ab  cd"), (1005, "ab ce"), (None, "ab cd")]
    for family in range(12):
        words = [word() for _ in range(source.choice([30, 120, 400]))]
        for copy in range(source.choice([2, 5, 25])):
            own = list(words)
            for _ in range(source.choice([0, 0, 1, 2, 3]) * len(words) // 100):
                own[source.randrange(len(own))] = word()
            rows.append((family * 50 + copy, " ".join(own)))
    return rows


def test_classes_equal_all_pairs(documents):
    rows = made_up_corpus()
    found = near.near_classes(documents([*rows, rows[-1]])).collect()
    expected = classes(rows)
    assert {r.doc_id: r.class_id for r in found if r.doc_id is not None} == expected
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is not None:
            assert r.class_size == list(expected.values()).count(r.class_id)
        assert r.kept == (r.doc_id == r.class_id)


def test_a_large_family_stays_together(documents):
    """More edited copies than one part holds."""
    source = random.Random(3)
    base = [f"w{source.randrange(10**6)}" for _ in range(200)]
    rows = [(0, " ".join(base))]
    for i in range(1, 1000):
        own = list(base)
        own[source.randrange(200)] = f"x{i}"
        own[source.randrange(200)] = f"y{i}"
        rows.append((i, " ".join(own)))
    assert {r.class_id for r in near.near_classes(documents(rows)).collect()} == {0}


@pytest.fixture
def one_bucket(monkeypatch):
    """All documents meet in one bucket, and nowhere else."""
    signatures = near.signatures
    monkeypatch.setattr(near, "signatures", lambda docs: signatures(docs).withColumn("bands", F.array(F.lit(7).cast("long"))))


def test_one_link_joins_two_close_families(documents, one_bucket):
    """Each end of the only link has many closer relatives."""
    edited = lambda places, copy: " ".join(f"b{i}" if i in places else f"c{copy}" if i == 3 + 10 * copy else f"w{i}" for i in range(400))
    edits = range(7, 400, 33)
    rows = [(i, edited((), i)) for i in range(30)] + [(i, edited(edits, i)) for i in range(30, 38)]
    assert set(classes(rows).values()) == {0, 30}
    rows += [(50, edited(edits[:2], 50)), (51, edited(edits[:10], 51))]
    assert set(classes(rows).values()) == {0}
    assert {r.class_id for r in near.near_classes(documents(rows)).collect()} == {0}


def test_pairs_in_different_parts_of_a_bucket(documents, one_bucket):
    """Many more texts than a part holds, each with one near copy."""
    rows = [(i, " ".join(f"w{i % 600}.{k}" for k in range(60 + i // 600))) for i in range(1200)]
    assert {r.doc_id: r.class_id for r in near.near_classes(documents(rows)).collect()} == {i: i % 600 for i in range(1200)}


def test_only_texts_of_named_documents_move(documents):
    docs = documents([(1, "a b"), (2, None), (2, "c"), (3, "d"), (None, "e")])
    ids = docs.sparkSession.createDataFrame([(2,), (2,), (1,), (9,), (None,)], "doc_id long")
    found = near.texts_of(ids, docs)
    assert sorted(map(tuple, found.collect())) == [(1, "a b"), (2, ""), (2, "c")]


def test_run_sets_and_estimates():
    texts = [" ".join(f"w{i}" for i in range(a, a + 500)) for a in (0, 25, 1000)] + ["", "one two", "a b c d e a b c d e"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    sets, first = near.run_sets(data, np.cumsum([0, *map(len, texts)]))
    assert np.diff(first).tolist() == [len(run_set(t)) for t in texts]
    signed = near.dart_minhash(sets, first, 2048)
    assert abs((signed[0] == signed[1]).mean() - 471 / 521) < 0.03
    assert (signed[0] == signed[2]).mean() < 0.01


def test_kept_rows_and_empty_table(documents):
    docs = documents([(1, "a b c d e f"), (2, "a b c d  e f"), (3, None), (None, "x")])
    kept = near.drop_near_copies(docs)
    assert kept.schema == docs.schema
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 3, None]
    assert near.near_classes(docs.limit(0)).count() == 0
