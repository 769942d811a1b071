"""Row versions, alerts raised once, and the history and oversight queries against their reference SQL."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from opslake.operators.temporal import with_neighbour, with_position
from opslake.plans import oversight
from opslake.plans.feed_sql import with_current
from opslake.sources.changes import read_table
from tests.support import duck


def test_neighbours_and_positions_across_parts(spark):
    df = spark.createDataFrame([("a", i, i % 3 or None) for i in range(20)] + [("b", 5, 1)], "k string, t int, v int")
    part = F.floor(F.col("t") / 4)
    both = with_neighbour(with_neighbour(df, ["k"], ["t"], part, F.col("v"), "before"), ["k"], ["t"], part,
                          F.col("v"), "after", following=True)
    for r in with_position(both, ["k"], ["t"], part, "place").collect():
        alone = r.k == "b"
        assert r.before == (None if alone or r.t == 0 else (r.t - 1) % 3 or None)
        assert r.after == (None if alone or r.t == 19 else (r.t + 1) % 3 or None)
        assert r.place == (1 if alone else r.t + 1)


def test_missing_alerts_are_raised_once(spark, odd):
    out = tempfile.mkdtemp(prefix="opslake-alerts-")
    expected = duck(odd).execute(with_current(["detections", "alerts"], """
        SELECT id, threat_level FROM cur_detections WHERE threat_level IN ('high', 'critical')
        AND id NOT IN (SELECT detection_id FROM cur_alerts WHERE detection_id IS NOT NULL)""")).fetchall()
    first = oversight.raise_missing_alerts(spark, odd, out)
    assert sorted((r.detection_id, r.threat_level) for r in first.collect()) == sorted(expected) and expected
    assert first.where("status <> 'active' OR msg IS NULL OR created_at IS NULL").isEmpty()
    table = spark.read.parquet(f"{out}/alerts")
    assert table.count() == table.select("id").distinct().count()
    assert oversight.raise_missing_alerts(spark, odd, out).isEmpty()
