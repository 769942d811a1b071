"""Watching over operations: missing alerts, false alarms, rule breaches, and the state of every region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.functions import exact_decimals, flag, to_measure
from opslake.operators.relational import filter_min_level
from opslake.operators.temporal import asof_join
from opslake.plans import serving
from opslake.plans.gold import current_tables
from opslake.plans.silver import silver_roe_updates
from opslake.session import work_path
from opslake.sources import lake
from opslake.sources.loader import apply_defaults


def raise_missing_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raise an active alert for every high or critical detection that has none, whatever that one's status.

    ``out`` holds the alerts table, which starts with the current alerts and to
    which new ones are appended; so a second call raises nothing again. Returns
    the alerts that this call raised. An alert's id follows from its detection.
    """
    cur = current_tables(spark, root, ["detections", "alerts"])
    table = f"{out or work_path(spark, 'alerts')}/alerts"
    if not lake.path_exists(spark, f"{table}/_SUCCESS"):
        cur["alerts"].write.mode("overwrite").parquet(table)
    alerts = spark.read.schema(cur["alerts"].schema).parquet(table)
    severe = filter_min_level(cur["detections"], "threat_level", "threat_level", "high")
    missing = severe.join(alerts.select(F.col("detection_id").alias("id")), "id", "left_anti").select(
        F.lit(None).cast("string").alias("id"), F.col("id").alias("detection_id"), F.lit("active").alias("status"),
        F.concat_ws(" ", F.lit("Detection at threat level"), "threat_level").alias("msg"), "threat_level",
        F.lit(None).cast("timestamp").alias("created_at"), F.lit(None).cast("timestamp").alias("ingest_timestamp"),
        F.lit("alerting").alias("src"))
    raised = work_path(spark, "raised_alerts")
    apply_defaults(missing, ["detection_id"]).write.parquet(raised)
    new = spark.read.parquet(raised)
    new.select(*alerts.columns).write.mode("append").parquet(table)
    return new.select("id", "detection_id", "status", "msg", "threat_level", "created_at")


def sensor_false_alarms(spark: SparkSession, root: str) -> DataFrame:
    """How many alerts each sensor caused, how many were dismissed, and how confident those detections were."""
    cur = current_tables(spark, root, ["alerts", "detections", "sensors"])
    seen = cur["detections"].select(F.col("id").alias("detection_id"), "sensor_id", "confidence").join(
        cur["sensors"].select(F.col("id").alias("sensor_id")), "sensor_id", "left_semi")
    false = F.when(F.col("status") == "dismissed", True)
    doubted = F.when(false, F.col("confidence"))
    counts = cur["alerts"].select("detection_id", "status").join(seen, "detection_id").groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("alerts"), F.count(false).alias("dismissed"),
        F.sum(doubted).alias("total"), F.count(doubted).alias("known"))
    whole = {c: F.col(c).cast("decimal(19,0)") for c in ("alerts", "dismissed", "known")}
    with exact_decimals(spark):
        return counts.select("sensor_id", "alerts", "dismissed",
                             to_measure(whole["dismissed"] / whole["alerts"]).alias("dismissed_share"),
                             to_measure(F.try_divide("total", whole["known"])).alias("dismissed_confidence"))


def engagement_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Engagements that were reported as breaches, hit friends, or broke a rule to engage foes only.

    The rules in force are those of the latest update at or before the
    engagement, which replaces all earlier ones.
    """
    cur = current_tables(spark, root, ["engagement_events", "targets"])
    rules = silver_roe_updates(spark, root).where(F.col("rules").isNotNull()).withColumn("scope", F.lit("all"))
    events = cur["engagement_events"].select(F.col("id").alias("engagement_id"), "attacker_id", "target_id",
                                             "event_time", "roe_compliant", F.lit("all").alias("scope"))
    ruled = asof_join(events, rules, "scope", "event_time", "scope", "event_time", "id", {"rules": "rules"})
    targets = cur["targets"].select(F.col("id").alias("target_id"), "iff_status")
    iff = F.col("iff_status")
    found = ruled.join(targets, "target_id", "left").select(
        "engagement_id", "attacker_id", "target_id", "event_time", "iff_status", "rules",
        flag(~F.col("roe_compliant")).alias("reported_breach"), flag(iff == "friend").alias("friendly_fire"),
        flag(F.array_contains("rules", "engage_foe_only") & (iff != "foe")).alias("foe_only_breach"))
    return found.where(F.col("reported_breach") | F.col("friendly_fire") | F.col("foe_only_breach"))


def regional_situation(spark: SparkSession, root: str) -> DataFrame:
    """One row per region: hostile targets, available units, open severe alerts and resupply state."""
    regions = current_tables(spark, root)["regions"].select(F.col("id").alias("region_id"), "region_name")
    every = {"region": None}
    critical, feasible = F.col("threat_level") == "critical", F.col("resupply_feasibility") == 1
    counts = [
        serving.hostile_targets(spark, root, **every).groupBy("region_id").agg(F.count("*").alias("hostile_targets")),
        serving.available_units(spark, root, **every).groupBy("region_id").agg(F.count("*").alias("available_units")),
        serving.open_alerts(spark, root, **every).groupBy("region_id").agg(
            F.count("*").alias("open_alerts"), F.count(F.when(critical, True)).alias("critical_alerts")),
        serving.supplied_units(spark, root, **every).groupBy("region_id").agg(
            F.count("*").alias("supplied_units"), F.count(F.when(feasible, True)).alias("resupply_feasible")),
    ]
    for part in counts:
        regions = regions.join(part, "region_id", "left")
    return regions.fillna(0)
