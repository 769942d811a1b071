"""JSON outputs of the change-data jobs against brute-force answers from reference SQL."""

import json
import tempfile
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from opslake.plans import cdc, gold_sql
from opslake.plans.feed_sql import current_sql
from tests.support import duck

CUTOFF = "2026-06-16 00:00:00+00"


def _value(v):
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc) if v.tzinfo else v.replace(tzinfo=timezone.utc)
    if isinstance(v, float) and v != v:
        return None
    return v


def _parse(text):
    """A JSON row with times as instants and numbers and numeric text as decimals."""
    out = {}
    for k, v in json.loads(text).items():
        if isinstance(v, str) and len(v) >= 19 and v[4] == "-" and v[10] in "T ":
            v = datetime.fromisoformat(v.replace("Z", "+00:00"))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            v = Decimal(str(v))
        out[k] = v
    return out


def _rows(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return {r[0]: {n: _value(x) for n, x in zip(names, r)} for r in cur.fetchall()}


def _same(json_row, db_row):
    assert set(json_row) == set(db_row)
    for k, v in db_row.items():
        got = json_row[k]
        if isinstance(v, Decimal) or isinstance(got, Decimal):
            assert (got is None and v is None) or Decimal(str(got)) == Decimal(str(v)), k
        else:
            assert got == v, k


def test_diff_unit_changes(spark, odd):
    con = duck(odd)
    con.execute(f"CREATE VIEW early AS SELECT * FROM change_events WHERE ts <= TIMESTAMPTZ '{CUTOFF}'")
    old = _rows(con, current_sql("units", feed="early"))
    new = _rows(con, current_sql("units"))
    expected = {}
    for i in set(old) | set(new):
        if i not in old:
            expected[i] = "c"
        elif i not in new:
            expected[i] = "d"
        elif old[i] != new[i]:
            expected[i] = "u"
    got = {r.id: r for r in cdc.diff_unit_changes(spark, odd).collect()}
    assert {i: r.op for i, r in got.items()} == expected
    for i, r in got.items():
        if r.before is not None:
            _same(_parse(r.before), old[i])
        if r.after is not None:
            _same(_parse(r.after), new[i])


def test_snapshot_regions(spark, odd):
    current = _rows(duck(odd), current_sql("regions"))
    got = cdc.snapshot_regions(spark, odd).collect()
    assert {r.id for r in got} == set(current)
    for r in got:
        assert (r.op, r.before, json.loads(r.key)) == ("r", None, {"id": r.id})
        after = json.loads(r.after)
        for k in ("infrastructure_level", "area_sqkm"):
            assert after[k] is None or len(after[k].split(".")[1]) == 4
        _same(_parse(r.after), current[r.id])


def test_mart_upsert_diff(spark, sf001):
    con = duck(sf001)
    con.execute(f"CREATE VIEW early AS SELECT * FROM change_events WHERE ts <= TIMESTAMPTZ '{CUTOFF}'")
    key = lambda r: (r["unit_id"], r["region_id"])

    def mart(view):
        sql = gold_sql.LOGISTICS_READINESS_SQL.replace("FROM change_events", f"FROM {view}")
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return {key(dict(zip(names, r))): {n: _value(x) for n, x in zip(names, r)} for r in cur.fetchall()}

    old, new = mart("early"), mart("change_events")
    changed = {k for k in set(old) | set(new) if old.get(k) != new.get(k)}
    got = {(r.unit_id, r.region_id): r.value for r in cdc.mart_upsert_diff(spark, sf001).collect()}
    assert set(got) == changed
    for k, v in got.items():
        if k in new:
            _same(_parse(v), new[k])
        else:
            assert v is None
