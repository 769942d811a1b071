"""Time-aware joins against brute-force answers on small built rows, odd rows included."""

from datetime import datetime, timedelta

import pytest

from opslake.operators.temporal import asof_join, latest_per_key, nearest_join, prior_count

T0 = datetime(2026, 6, 1)


def t(minutes):
    return None if minutes is None else T0 + timedelta(minutes=minutes)


LEFT = [  # id, key, minute
    ("l1", "a", 0), ("l2", "a", 10), ("l3", "a", 10), ("l4", "a", 125), ("l5", "a", 600),
    ("l6", "b", 5), ("l7", None, 5), ("l8", "a", None), ("l9", "c", 30), ("l10", "a", 59),
]
RIGHT = [  # id, key, minute, value
    ("r1", "a", 10, "x"), ("r2", "a", 10, "y"), ("r3", "a", 60, None), ("r4", "a", 130, "z"),
    ("r5", "b", 6, "w"), ("r6", None, 1, "n"), ("r7", "a", None, "t"), ("r8", "c", -500, "old"),
    ("r9", "a", 59, "v"),
]


def frames(spark):
    left = spark.createDataFrame([(i, k, t(m)) for i, k, m in LEFT], "id string, key string, ts timestamp")
    right = spark.createDataFrame([(i, k, t(m), v) for i, k, m, v in RIGHT],
                                  "rid string, key string, ts timestamp, val string")
    return left, right


def brute_backward(lk, lm, forward=False):
    best = None
    for rid, rk, rm, v in RIGHT:
        if lk is None or lm is None or rk is None or rm is None or rk != lk:
            continue
        if (rm <= lm) if not forward else (rm >= lm):
            key = (rm, rid) if not forward else (-rm, rid)
            if best is None or key > best[0]:
                best = (key, rid, v)
    return (best[1], best[2]) if best else (None, None)


@pytest.mark.parametrize("bucket", [60, 3600, 86400 * 30])
@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_asof_matches_brute_force(spark, bucket, direction):
    left, right = frames(spark)
    out = asof_join(left, right, "key", "ts", "key", "ts", "rid", {"m_id": "rid", "m_val": "val"},
                    direction=direction, bucket_seconds=bucket)
    got = {r["id"]: (r["m_id"], r["m_val"]) for r in out.collect()}
    assert len(got) == len(LEFT) == out.count()
    for i, k, m in LEFT:
        assert got[i] == brute_backward(k, m, forward=direction == "forward"), i


def test_asof_inner_drops_unmatched(spark):
    left, right = frames(spark)
    out = asof_join(left, right, "key", "ts", "key", "ts", "rid", {"m_id": "rid"}, how="inner", bucket_seconds=60)
    expected = {i for i, k, m in LEFT if brute_backward(k, m)[0] is not None}
    assert {r["id"] for r in out.collect()} == expected


def test_asof_null_field_of_winner_stays_null(spark):
    left, right = frames(spark)
    out = asof_join(left, right, "key", "ts", "key", "ts", "rid", {"m_id": "rid", "m_val": "val"},
                    bucket_seconds=60)
    row = [r for r in out.collect() if r["id"] == "l4"][0]
    assert row["m_id"] == "r3" and row["m_val"] is None


@pytest.mark.parametrize("bucket", [60, 86400])
def test_prior_count_matches_brute_force(spark, bucket):
    left, right = frames(spark)
    out = prior_count(left, right, "key", "ts", "key", "ts", bucket_seconds=bucket)
    got = {r["id"]: r["matches"] for r in out.collect()}
    for i, k, m in LEFT:
        n = sum(1 for _, rk, rm, _ in RIGHT
                if k is not None and m is not None and rk == k and rm is not None and rm <= m)
        assert got[i] == n, i


def test_nearest_prefers_earlier_on_equal_gap(spark):
    left = spark.createDataFrame([("d1", "a", t(100)), ("d2", "a", t(131)), ("d3", "z", t(5)), ("d4", "a", None)],
                                 "id string, key string, ts timestamp")
    right = spark.createDataFrame([("w1", "a", t(90)), ("w2", "a", t(110)), ("w3", "a", t(130)), ("w4", "a", t(130))],
                                  "rid string, key string, ts timestamp")
    out = nearest_join(left, right, "key", "ts", "key", "ts", "rid", {"wid": "rid"}, bucket_seconds=600)
    got = {r["id"]: (r["wid"], r["gap_seconds"]) for r in out.collect()}
    assert got["d1"] == ("w1", -600)
    assert got["d2"] == ("w4", -60)
    assert got["d3"] == (None, None)
    assert got["d4"] == (None, None)


def test_latest_per_key_orders_nulls_last_then_id(spark):
    df = spark.createDataFrame([("a", "u", t(5)), ("b", "u", t(5)), ("c", "u", None), ("d", "v", None),
                                ("e", "v", None)], "id string, unit string, event_time timestamp")
    got = {r["unit"]: r["id"] for r in latest_per_key(df, ["unit"]).collect()}
    assert got == {"u": "b", "v": "e"}


def shuffles(df, capsys):
    df.explain()
    return capsys.readouterr().out.count("Exchange hashpartitioning")


def test_nearest_join_shuffles_no_more_than_one_asof_join(spark, capsys):
    left = spark.range(10).selectExpr("id AS lid", "id % 3 AS key", "timestamp_seconds(id) AS ts")
    right = spark.range(10).selectExpr("id AS rid", "id % 3 AS key", "timestamp_seconds(id) AS ts")
    args = (left, right, "key", "ts", "key", "ts", "rid", {"wid": "rid"})
    assert 0 < shuffles(nearest_join(*args), capsys) <= shuffles(asof_join(*args), capsys)
