"""Silver validation: boundaries, labels, rule lists, and accepted plus rejected equals input."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from opslake import specs
from opslake.operators import quality as q
from opslake.plans import silver
from opslake.plans.gold import current_tables
from tests.tables import BASE, table


def test_range_boundaries_and_headings(spark):
    rows = [{"id": "a", "confidence": 0, "lat": -90, "lon": 180, "heading_deg": -10.5},
            {"id": "b", "confidence": 1, "lat": 90, "lon": -180, "heading_deg": 360},
            {"id": "c", "confidence": 1.05, "heading_deg": 720},
            {"id": "d", "lat": 91.5, "heading_deg": 365.25},
            {"id": "e"}]
    det = table(spark, "detections", rows)
    empty = {p: table(spark, p, []) for p in ("sensors", "targets", "regions")}
    acc, rej = q.split_silver(det, "detections", empty)
    assert {r.id: r.heading_deg for r in acc.collect()} == {"a": Decimal("349.5"), "b": Decimal("0"),
                                                           "e": None}
    assert {r.id: r.reasons for r in rej.collect()} == {"c": ["range:confidence"], "d": ["range:lat"]}


def test_labels_and_references(spark):
    regions = table(spark, "regions", [{"id": "r1"}])
    w = table(spark, "weather_events", [{"id": "a", "type": " FOG ", "region_id": "r1"},
                                        {"id": "b", "type": "hail", "region_id": "r9"},
                                        {"id": "c", "type": None, "region_id": None, "precipitation_mm": 0}])
    acc, rej = q.split_silver(w, "weather_events", {"regions": regions})
    assert {r.id: r.type for r in acc.collect()} == {"a": "fog", "c": None}
    assert {r.id: sorted(r.reasons) for r in rej.collect()} == {"b": ["enum:type", "ref:region_id"]}


def test_units_names_and_commands_actions(spark):
    u = table(spark, "units", [{"id": "a", "name": "  Anvil\t\t1 ", "domain": "LAND", "ingest_timestamp": BASE},
                               {"id": "b", "name": "x" * 256}])
    acc, rej = q.split_silver(u, "units", {})
    assert [(r.name, r.domain, r.update_timestamp) for r in acc.collect()] == [("Anvil 1", "land", BASE)]
    assert [r.reasons for r in rej.collect()] == [["length:name"]]
    c = table(spark, "commands", [{"id": "a", "action": "hold   POSITION "}, {"id": "b", "action": "Attack"}])
    acc, rej = q.split_silver(c, "commands", {p: table(spark, p, []) for p in ("alerts", "units", "users")})
    assert [r.action for r in acc.collect()] == ["Hold position"]
    assert [r.id for r in rej.collect()] == ["b"]


@pytest.mark.parametrize("text,valid,names", [
    ('["no_collateral", " Engage_Foe_Only"]', True, ["no_collateral", "engage_foe_only"]),
    ("[]", True, []), ("[1, 2]", False, None), ("[bad", False, None), ('"x"', False, None),
    ('["a", null]', False, None), ("", False, None),
])
def test_rule_lists(spark, text, valid, names):
    df = spark.createDataFrame([(text,)], "rules string")
    v, n = q.rules_parse("rules")
    r = df.select(v.alias("v"), n.alias("n")).first()
    assert r.v == valid
    if valid:
        assert r.n == names


def test_accepted_plus_rejected_is_input(spark, odd):
    cur = current_tables(spark, odd)
    for t in specs.SOURCE_TABLES:
        acc, rej = silver.silver_split(cur, t)
        ids = [r.id for r in acc.select("id").collect()] + [r.id for r in rej.select("id").collect()]
        assert sorted(ids) == sorted(r.id for r in cur[t].select("id").collect()), t
        assert rej.where(F.size("reasons") == 0).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["targets", "users", "weapons", "sensors", "cyber_ew_events", "engagement_events", "roe_updates"])
def test_silver_accepts_or_rejects_every_row(spark, request, folder, name):
    cur = current_tables(spark, request.getfixturevalue(folder), [name])
    accepted, rejected = silver.silver_split(cur, name)
    rows = accepted.toPandas()
    assert len(rows) + rejected.count() == cur[name].count()
    assert not {"src", "ingest_timestamp", "track_id"} & set(rows.columns)
    for column in specs.spec(name).unique:
        assert rows[column].dropna().is_unique
    for column, labels in {**specs.spec(name).vocab, **specs.spec(name).silver_vocab}.items():
        assert set(rows[column].dropna()) <= set(labels)


def test_names_claimed_twice_are_all_rejected(spark):
    users = table(spark, "users", [{"id": "1", "username": "ann"}, {"id": "2", "username": "ann"}, {"id": "3", "username": "Ann"}, {"id": "4"}, {"id": "5"}])
    accepted, rejected = q.split_silver(users, "users", {})
    assert sorted(r.id for r in accepted.collect()) == ["3", "4", "5"]
    assert [r.reasons for r in rejected.collect()] == [["unique:username"]] * 2


def test_reject_list_stores_rejected_rows_only(spark, tmp_path, monkeypatch):
    # Two regions made up for the test; the second one's infrastructure level is out of range.
    spark.createDataFrame(
        [("opsdb.raw.regions", 0, n, str(n), f'{{"before": null, "after": {{"id": "{n}", "infrastructure_level": "{level}"}}, '
          f'"op": "c", "ts_ms": 1}}', BASE) for n, level in enumerate(("0.5", "7"))],
        "topic string, partition int, offset bigint, key string, value string, ts timestamp",
    ).write.parquet(f"{tmp_path}/change_events.parquet")
    stored, store = [], silver.stored_rows

    def counted(df, name):
        rows = store(df, name)
        stored.extend(r.id for r in rows.select("id").collect())
        return rows

    monkeypatch.setattr(silver, "stored_rows", counted)
    rejects = silver.silver_rejects(spark, str(tmp_path)).collect()
    assert [(r.source_table, r.id, r.reasons) for r in rejects] == [("regions", "1", ["range:infrastructure_level"])]
    assert stored == ["1"]
