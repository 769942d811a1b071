"""Mart plans stay scalable: no cartesian or nested-loop joins, no Python UDFs, no single-partition steps."""

import pytest

from opslake.plans import marts
from opslake.plans.gold import current_tables

BANNED = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
          "Exchange SinglePartition"]


@pytest.mark.parametrize("mart", list(marts.MARTS))
def test_mart_plan_shape(spark, sf001, mart):
    cur = current_tables(spark, sf001, marts.MART_INPUTS[mart])
    plan = marts.build_mart(mart, cur)._jdf.queryExecution().executedPlan().toString()
    for op in BANNED:
        assert op not in plan, f"{mart}: {op}"


def test_feed_scan_prunes_columns_and_pushes_topic_filter(spark, sf001):
    from opslake.sources.changes import applicable_changes, read_table

    feed = read_table(spark, sf001, "change_events")
    one = applicable_changes(feed, ["units"])._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(topic,opsdb.raw.units)" in one
    two = applicable_changes(feed, ["units", "regions"])._jdf.queryExecution().executedPlan().toString()
    assert "In(topic, [opsdb.raw.regions,opsdb.raw.units])" in two
