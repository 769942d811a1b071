import hashlib
import re

from pyspark.sql import functions as F

from opslake.llm.exact import drop_exact_copies, exact_groups

ROWS = [
    (9, "a  b\tc"),
    (4, "a b c"),
    (4, "a b c"),
    (5, "a b c "),
    (7, None),
    (6, ""),
    (8, "A b c"),
    (None, "a b\r\nc"),
    (None, "alone"),
    (10, "a b c"),
    *[(i, "copied text") for i in range(100, 140)],
]


def expected(rows):
    groups = {}
    for doc_id, text in set(rows):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


def test_groups_equal_brute_force(documents):
    found = exact_groups(documents(ROWS)).select("doc_id", "keep_id", "group_size", "kept", "digest").collect()
    assert sorted(map(tuple, found), key=str) == expected(ROWS)


def test_bytes_decide_when_digests_collide(documents):
    rows = [r for r in ROWS if r[0] is not None]
    found = exact_groups(documents(rows), digest=lambda text: F.substring(F.md5(text.cast("binary")), 1, 0)).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == sorted(r[:4] for r in expected(rows))


def test_kept_rows_have_their_columns(documents):
    docs = documents(ROWS).withColumns({"kept_id": F.lit(1), "digest": F.lit("x"), "kept": F.lit(None)})
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted((r[0] for r in expected(ROWS) if r[3]), key=str)


def test_no_documents(documents):
    assert exact_groups(documents([(1, "x")]).limit(0)).count() == 0
