"""Regional questions answered from the marts with parameterized queries.

A region is named, not identified: names repeat, so every region whose
``region_name`` matches (trimmed, ignoring case) counts. Where ``region`` may be
None, that means all regions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.operators import relational as rel
from opslake.operators.changelog import Subset
from opslake.operators.temporal import latest_per_key
from opslake.plans import marts
from opslake.plans.gold import current_tables

DEFAULT_REGION = "Granite Basin"


# Per mart, the input tables of which rows of other regions can't matter, with the column that names the region.
REGIONAL_INPUTS = {
    "threat_assessment": {"detections": "region_id", "weather_events": "region_id"},
    "effective_unit_strength": {"unit_status_updates": "region_id", "weather_events": "region_id"},
    "alerts_with_commands": {"detections": "region_id"},
    "logistics_readiness": {"unit_status_updates": "region_id", "weather_events": "region_id", "regions": "id"},
}


def _regional(spark: SparkSession, root: str, mart: str, region: str | None):
    """Current tables and the mart of the named region, built from that region's rows; all regions if None."""
    cur = current_tables(spark, root)
    if region is None:
        return cur, marts.build_mart(mart, cur)
    ids = rel.region_ids_named(cur["regions"], region)
    return cur, marts.build_mart(mart, Subset(cur, REGIONAL_INPUTS[mart], ids))


def hostile_targets(spark: SparkSession, root: str, region: str | None = DEFAULT_REGION) -> DataFrame:
    """Targets assessed in the named region whose identification is foe."""
    cur, ta = _regional(spark, root, "threat_assessment", region)
    t = cur["targets"].select(F.col("id").alias("target_id"), F.col("target_id").alias("designator"))
    rows = ta.where(F.col("iff_status") == "foe").join(t, "target_id", "left")
    return rows.select("target_id", "region_id", "designator", "adjusted_confidence", "predicted_threat")


def high_threat_targets(spark: SparkSession, root: str, region: str = DEFAULT_REGION,
                        target_type: str | None = "missile") -> DataFrame:
    """Targets assessed in the named region whose own threat level is high or critical, optionally of one type."""
    cur, ta = _regional(spark, root, "threat_assessment", region)
    t = rel.filter_min_level(cur["targets"], "threat_level", "threat_level", "high")
    if target_type is not None:
        t = t.where(F.lower(F.trim("target_type")) == target_type.strip().lower())
    t = t.select(F.col("id").alias("target_id"), "target_type", "threat_level")
    rows = ta.join(t, "target_id")
    return rows.select("target_id", "region_id", "target_type", "threat_level", "predicted_threat")


def available_units(spark: SparkSession, root: str, region: str | None = DEFAULT_REGION) -> DataFrame:
    """Units ready in the named region with positive attacking strength: best strength and weapon count."""
    cur, eus = _regional(spark, root, "effective_unit_strength", region)
    latest = latest_per_key(cur["unit_status_updates"].select("id", "unit_id", "region_id", "status", "event_time"),
                            ["unit_id", "region_id"])
    ready = latest.where(F.col("status") == "ready").select("unit_id", "region_id")
    rows = eus.where(F.col("attacking_strength") > 0).join(
        ready, ["unit_id", "region_id"], "left_semi")
    return rows.groupBy("unit_id", "region_id").agg(F.max("attacking_strength").alias("best_strength"),
                                                    F.count("*").alias("weapons"))


def regional_strength(spark: SparkSession, root: str, region: str = DEFAULT_REGION,
                      domain: str = "land") -> DataFrame:
    """Total and average attacking strength of one domain's units in the named region."""
    cur, eus = _regional(spark, root, "effective_unit_strength", region)
    units = cur["units"].where(F.lower(F.trim("domain")) == domain.strip().lower()).select(
        F.col("id").alias("unit_id"))
    rows = eus.join(units, "unit_id", "left_semi")
    return rows.groupBy("region_id").agg(
        F.sum("attacking_strength").cast("decimal(19,4)").alias("total_strength"),
        F.avg("attacking_strength").cast("decimal(19,4)").alias("avg_strength"),
        F.countDistinct("unit_id").alias("units"))


def open_alerts(spark: SparkSession, root: str, region: str | None = DEFAULT_REGION) -> DataFrame:
    """Active alerts at high or critical level."""
    cur, awc = _regional(spark, root, "alerts_with_commands", region)
    active = cur["alerts"].where(F.col("status") == "active").select(F.col("id").alias("alert_id"), "created_at")
    return awc.join(active, "alert_id").select("region_id", "alert_id", "threat_level", "created_at", "command_id",
                                               "action")


def priority_alerts(spark: SparkSession, root: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Open high and critical alerts of the named region, most urgent first."""
    order = [rel.level_rank("threat_level", "threat_level").desc_nulls_last(), F.col("created_at").desc_nulls_last(),
             F.col("alert_id").asc()]
    return rel.rank_rows(open_alerts(spark, root, region).drop("region_id"), order)


def regional_commanders(spark: SparkSession, root: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Commanders who issued the latest command on a severe alert of the named region."""
    cur, awc = _regional(spark, root, "alerts_with_commands", region)
    commanders = cur["users"].where(F.col("role") == "commander").select(F.col("id").alias("user_id"), "username")
    return awc.select("user_id").distinct().join(commanders, "user_id")


def supplied_units(spark: SparkSession, root: str, region: str | None = DEFAULT_REGION) -> DataFrame:
    """The units with known supply in the region, and their outlook."""
    return _regional(spark, root, "logistics_readiness", region)[1]


def resupply_outlook(spark: SparkSession, root: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Whether resupply can proceed in the named region: feasible units and projected supply."""
    return supplied_units(spark, root, region).groupBy("region_id").agg(
        F.count("*").alias("units"),
        F.count(F.when(F.col("resupply_feasibility") == 1, True)).alias("feasible"),
        F.min("projected_supply").alias("min_projected_supply"),
        F.avg("projected_supply").cast("decimal(19,4)").alias("avg_projected_supply"))


def miss_breakdown(spark: SparkSession, root: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Engagements of the named region grouped by fog, jamming and mountain terrain, with miss counts."""
    cur = current_tables(spark, root, sorted(set(marts.MART_INPUTS["engagement_analysis"]) | {"regions"}))
    ea = marts.engagement_analysis(cur, with_conditions=True)
    rows = ea.join(rel.region_ids_named(cur["regions"], region), "region_id", "left_semi")
    g = rows.groupBy("fog", "jammed", "mountain").agg(
        F.count("*").alias("engagements"), F.count(F.when(F.col("result") == "missed", True)).alias("missed"))
    return g.withColumn("miss_rate", F.col("missed").cast("double") / F.col("engagements").cast("double"))
