"""Insert-if-no-conflict equals trying the requests one at a time."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from opslake.plans.gold import current_tables
from opslake.sources.loader import apply_defaults, insert_ignore, linked_groups
from tests.tables import BASE


def sequential(existing, requests):
    ids = {e[0] for e in existing if e[0] is not None}
    des = {e[1] for e in existing if e[1] is not None}
    seen, out = set(), []
    for r in sorted(requests, key=lambda r: (r["batch_no"], r["seq"])):
        if (r["batch_no"], r["seq"]) in seen:
            continue
        seen.add((r["batch_no"], r["seq"]))
        if (r["id"] is not None and r["id"] in ids) or (r["target_id"] is not None and r["target_id"] in des):
            continue
        out.append(r["id"])
        if r["id"] is not None:
            ids.add(r["id"])
        if r["target_id"] is not None:
            des.add(r["target_id"])
    return out


SCHEMA = "id string, target_id string, batch_no bigint, seq int"


def test_chained_collisions(spark):
    existing = [("x0", "T0")]
    reqs = [  # (id, designator, batch, seq): B collides with A; C then takes B's id
        ("a", "T1", 0, 0), ("b", "T1", 0, 1), ("b", "T2", 0, 2), ("c", "T0", 0, 3), ("x0", "T9", 1, 0),
        ("d", None, 1, 1), ("e", None, 1, 2), ("d", "T5", 1, 3), ("f", "t1", 1, 4), ("g", " T2", 1, 5),
        ("b", "T2", 0, 2),
    ]
    rows = [dict(zip(["id", "target_id", "batch_no", "seq"], r)) for r in reqs]
    got, skipped = insert_ignore(spark.createDataFrame(existing, "id string, target_id string"),
                                 spark.createDataFrame(reqs, SCHEMA), ["batch_no", "seq"])
    assert sorted(r.id for r in got.collect()) == sorted(sequential(existing, rows))
    assert got.count() + skipped.count() == len(reqs)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_real_batches(spark, request, folder):
    root = request.getfixturevalue(folder)
    cur = current_tables(spark, root, ["targets"])["targets"].select("id", "target_id")
    existing = [(r.id, r.target_id) for r in cur.collect()]
    reqs = pq.read_table(f"{root}/target_requests.parquet").to_pylist()
    requests = spark.read.parquet(f"{root}/target_requests.parquet")
    got, _ = insert_ignore(cur, requests, ["batch_no", "seq"])
    assert sorted(r.id for r in got.collect()) == sorted(sequential(existing, reqs))


def test_defaults_fill_only_missing_and_are_stable(spark):
    df = spark.createDataFrame([(None, None, 1, 2), ("keep", BASE, 1, 3)],
                               "id string, ingest_timestamp timestamp, batch_no bigint, seq int")
    a = {r.seq: r for r in apply_defaults(df, ["batch_no", "seq"]).collect()}
    b = {r.seq: r for r in apply_defaults(df, ["batch_no", "seq"]).collect()}
    assert a[3].id == "keep" and a[3].ingest_timestamp == BASE
    assert a[2].id == b[2].id and len(a[2].id) == 36 and a[2].ingest_timestamp is not None


def check_against_trying_one_by_one(spark, reqs, **options):
    rows = [dict(zip(["id", "target_id", "batch_no", "seq"], r)) for r in reqs]
    got, skipped = insert_ignore(spark.createDataFrame([], "id string, target_id string"),
                                 spark.createDataFrame(reqs, SCHEMA), ["batch_no", "seq"], **options)
    key = lambda r: r or ""
    assert sorted((r.id for r in got.collect()), key=key) == sorted(sequential([], rows), key=key)
    assert got.count() + skipped.count() == len(reqs)
    return got, skipped


@pytest.mark.parametrize("links", [24, 10_000])
def test_a_long_chain_of_conflicts_is_settled(spark, links):
    """Each request collides with the one before it, so that every other one is inserted."""
    got, _ = check_against_trying_one_by_one(spark, [(f"i{k // 2}", f"T{(k + 1) // 2}", 0, k) for k in range(links)])
    assert got.count() == links // 2


def test_groups_too_large_for_a_task_go_on_in_rounds(spark):
    """Chains of 5 and 12 requests, tried alternately, where a task settles at most 4 rows."""
    chains = [(f"{n}i{k // 2}", f"{n}T{(k + 1) // 2}", k, n) for n in (5, 12) for k in range(n)]
    check_against_trying_one_by_one(spark, [*chains, (None, "5T1", 99, 0), ("12i3", None, 99, 1), (None, None, 99, 2)], group_rows=4)


def test_skipped_rows_name_the_first_key_they_hit(spark):
    reqs = [("a", "T1", 0, 0), ("b", "T1", 0, 1), ("a", "T1", 0, 2), ("b", "T2", 0, 3), ("c", "T2", 0, 4)]
    _, skipped = check_against_trying_one_by_one(spark, reqs)
    assert {r.seq: r.hit_key for r in skipped.collect()} == {1: "target_id", 2: "id", 4: "target_id"}


def test_linked_groups_equal_a_search(spark):
    rng = np.random.default_rng(3)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 300, (200, 2))]
    group = {n: n for link in links for n in link}
    for _ in links:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = linked_groups(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.group for r in found} == group and len(found) == len(group)
