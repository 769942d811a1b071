"""Change feeds: current state, quarantine, snapshot/diff and upsert round trips."""

import json

from pyspark.sql import functions as F

from opslake.operators.changelog import CurrentTables, apply_changelog
from opslake.sources import upserts
from opslake.sources.changes import applicable_changes, decode_envelope, quarantine_reason
from tests.tables import BASE, table


def msg(table_name, offset, op, before=None, after=None, partition=0):
    env = {"before": before, "after": after, "op": op, "ts_ms": 1}
    key = json.dumps({"id": (after or before or {}).get("id")})
    return (f"opsdb.raw.{table_name}", partition, offset, key, json.dumps(env), BASE)


SCHEMA = "topic string, partition int, offset bigint, key string, value string, ts timestamp"


def test_current_state_deletes_reinserts_and_offset_order(spark):
    u = lambda i, name: {"id": i, "name": name, "ingest_timestamp": "2026-06-01T00:00:00.123456Z"}
    rows = [
        msg("units", 0, "c", after=u("a", "A1")),
        msg("units", 1, "u", before=u("a", "A1"), after=u("a", "A2")),
        msg("units", 1, "u", before=u("a", "A1"), after=u("a", "A2")),  # a repeated copy of one message, made up for the test
        msg("units", 2, "d", before=u("b", "B")),
        msg("units", 3, "c", after=u("b", "B2")),
        msg("units", 4, "c", after=u("c", "C")),
        msg("units", 5, "d", before=u("c", "C")),
        ("opsdb.raw.units", 0, 6, '{"id":"z"}', '{"before":null,"after":{"id":"z"', BASE),  # cut-short value, made up for the test
    ]
    feed = spark.createDataFrame(rows, SCHEMA)
    cur = CurrentTables.from_messages(spark, feed, ["units"])
    got = {r.id: (r.name, r.last_offset) for r in cur.table("units", with_offset=True).collect()}
    assert got == {"a": ("A2", 1), "b": ("B2", 3)}
    ts = cur["units"].where(F.col("id") == "a").first().ingest_timestamp
    assert ts.microsecond == 123456


def test_quarantine_reasons_in_order(spark):
    rows = [
        ("opsdb.raw.units", 0, 0, "{}", "not json", BASE),
        ("opsdb.raw.units", 0, 1, "{}", '{"op":"x","after":{"id":"a"}}', BASE),
        ("opsdb.raw.units", 0, 2, "{}", '{"op":"u","before":{"id":"a"},"after":null}', BASE),
        ("opsdb.raw.units", 0, 3, "{}", '{"op":"d","before":{"name":"q"}}', BASE),
        ("opsdb.raw.units", 0, 4, "{}", '{"op":"c","after":{"id":"ok"}}', BASE),
    ]
    d = decode_envelope(spark.createDataFrame(rows, SCHEMA)).withColumn("reason", quarantine_reason())
    got = {r.offset: r.reason for r in d.collect()}
    assert got == {0: "invalid_json", 1: "bad_op", 2: "missing_image", 3: "missing_id", 4: None}


def test_snapshot_plus_diff_replays_to_new_state(spark):
    old = table(spark, "regions", [{"id": "r1", "region_name": "A", "area_sqkm": 1.5},
                                   {"id": "r2", "region_name": "B", "lat_center": 1.25},
                                   {"id": "r3", "region_name": None, "ingest_timestamp": BASE}])
    new = table(spark, "regions", [{"id": "r1", "region_name": "A", "area_sqkm": 1.5},
                                   {"id": "r2", "region_name": "B2", "lat_center": 1.25},
                                   {"id": "r4", "region_name": "D", "ingest_timestamp": BASE}])
    snap = upserts.snapshot_changes(old, "regions")
    diff = upserts.diff_to_changes(old, new, "regions")
    assert {r.id: r.op for r in diff.collect()} == {"r2": "u", "r3": "d", "r4": "c"}
    events = snap.select("id", "op", "before", "after").unionByName(diff.select("id", "op", "before", "after"))
    events = events.withColumn("seq", F.monotonically_increasing_id())
    msgs = events.select(
        F.lit("opsdb.raw.regions").alias("topic"), F.lit(0).alias("partition"),
        (F.col("seq") + F.when(F.col("op") == "r", 0).otherwise(1_000_000)).alias("offset"),
        F.to_json(F.struct("id")).alias("key"),
        F.to_json(F.struct(F.from_json("before", "map<string,string>").alias("before"),
                           F.from_json("after", "map<string,string>").alias("after"), "op")).alias("value"),
        F.lit(BASE).cast("timestamp").alias("ts"))
    replayed = CurrentTables.from_messages(spark, msgs, ["regions"])["regions"]
    assert sorted(replayed.collect()) == sorted(new.collect())


def test_upserts_round_trip(spark):
    from opslake.plans import marts
    from opslake.streaming.maintain import compact_published

    schema = marts.MART_SCHEMAS["logistics_readiness"]
    x = spark.createDataFrame([("u1", "r1", None, None, 1, BASE), ("u2", "r1", None, None, 0, None)], schema)
    empty = spark.createDataFrame([], schema)
    msgs = upserts.write_upserts(upserts.mart_changes(empty, x, ["unit_id", "region_id"]),
                                 ["unit_id", "region_id"]).withColumn("batch_id", F.lit(1))
    back = compact_published(msgs, schema, ["unit_id", "region_id"])
    assert sorted(back.collect()) == sorted(x.collect())
    gone = upserts.write_upserts(upserts.mart_changes(x, x.where("unit_id = 'u1'"), ["unit_id", "region_id"]),
                                 ["unit_id", "region_id"]).withColumn("batch_id", F.lit(2))
    assert [r.value for r in gone.collect()] == [None]
    assert compact_published(msgs.unionByName(gone), schema, ["unit_id", "region_id"]).count() == 1


def test_apply_changelog_is_order_free(spark):
    rows = [msg("units", o, "u", after={"id": "a", "name": str(o)}) for o in (5, 1, 9, 3)]
    ch = applicable_changes(spark.createDataFrame(rows, SCHEMA))
    (r,) = apply_changelog(ch).collect()
    assert r.offset == 9


def test_odd_messages_made_up_for_the_test_follow_one_rule(spark):
    good = {"id": "a", "name": "A1"}
    values = [
        json.dumps({"after": good, "op": "c", "ts_ms": "5"}),
        json.dumps({"before": good, "op": "u", "ts_ms": 6}),
        "123",
        "[]",
        json.dumps({"after": good, "op": "c", "ts_ms": 7}) + " trailing",
    ]
    rows = [("opsdb.raw.units", 0, i, '{"id":"a"}', v, BASE) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, SCHEMA)
    reasons = decode_envelope(messages).select("offset", "env.ts_ms", quarantine_reason().alias("r")).orderBy("offset").collect()
    assert [(r.ts_ms, r.r) for r in reasons[:4]] == [(5, None), (6, "missing_image"), (None, "bad_op"), (None, "bad_op")]
    assert reasons[4].r == "invalid_json"
    assert [(r.id, r.offset) for r in apply_changelog(applicable_changes(messages)).collect()] == [("a", 0)]


def test_diff_matches_null_keys(spark):
    old = spark.createDataFrame([("t", None, 1), ("u", None, 1)], "target_id string, region_id string, v int")
    new = spark.createDataFrame([("t", None, 1), ("u", None, 2)], "target_id string, region_id string, v int")
    changed = upserts.mart_changes(old, new, ["target_id", "region_id"]).collect()
    assert [tuple(r) for r in changed] == [("u", None, 2, False)]
