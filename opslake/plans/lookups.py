"""Batch lookups over current tables: enrichment, time matches, filters, top-k.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
feed tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.functions import haversine_km
from opslake.operators import relational as rel
from opslake.operators.temporal import asof_join, latest_lookup, latest_per_key, nearest_join, prior_count
from opslake.plans.gold import current_tables, mart_job


def detection_context(spark: SparkSession, root: str) -> DataFrame:
    """Each detection with its sensor, target and region; detections missing any are dropped."""
    cur = current_tables(spark, root, ["detections", "sensors", "targets", "regions"])
    det = cur["detections"].select("id", "sensor_id", "target_id", "region_id", "event_time")
    sensors = cur["sensors"].select(F.col("id").alias("s_id"), "sensor_type")
    targets = cur["targets"].select(F.col("id").alias("t_id"), F.col("target_id").alias("designator"), "target_type")
    regions = cur["regions"].select(F.col("id").alias("r_id"), "region_name", "terrain_type")
    out = rel.inner_enrich(det, [(sensors, "sensor_id", "s_id"), (targets, "target_id", "t_id"),
                                 (regions, "region_id", "r_id")])
    return out.select("id", "sensor_type", "designator", "target_type", "region_name", "terrain_type", "event_time")


def command_context(spark: SparkSession, root: str) -> DataFrame:
    """Each command with its user, unit and alert; unmatched parts are NULL."""
    cur = current_tables(spark, root, ["commands", "users", "units", "alerts"])
    cmd = cur["commands"].select("id", "user_id", "unit_id", "alert_id")
    users = cur["users"].select(F.col("id").alias("u_id"), "username", "role")
    units = cur["units"].select(F.col("id").alias("n_id"), F.col("name").alias("unit_name"))
    alerts = cur["alerts"].select(F.col("id").alias("a_id"), F.col("threat_level").alias("alert_threat_level"),
                                  F.col("status").alias("alert_status"))
    out = rel.left_enrich(cmd, [(users, "user_id", "u_id"), (units, "unit_id", "n_id"), (alerts, "alert_id", "a_id")])
    return out.select("id", "username", "role", "unit_name", "alert_threat_level", "alert_status")


def status_weather_fanout_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per status report, how many weather events of its region are at or before it."""
    cur = current_tables(spark, root, ["unit_status_updates", "weather_events"])
    status = cur["unit_status_updates"].select("id", "region_id", "event_time")
    weather = cur["weather_events"].select("region_id", "event_time")
    out = prior_count(status, weather, "region_id", "event_time", "region_id", "event_time")
    return out.select("id", "region_id", "matches")


def engagement_prior_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per engagement, the attacker's status reports at or before it; engagements with none are dropped."""
    cur = current_tables(spark, root, ["engagement_events", "unit_status_updates"])
    eng = cur["engagement_events"].select("id", "attacker_id", "event_time")
    status = cur["unit_status_updates"].select("unit_id", "event_time")
    out = prior_count(eng, status, "attacker_id", "event_time", "unit_id", "event_time")
    return out.where(F.col("matches") > 0).select("id", "attacker_id", "matches")


def status_weather_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each status report with its region's latest weather event at or before the report time."""
    cur = current_tables(spark, root, ["unit_status_updates", "weather_events"])
    status = cur["unit_status_updates"].select("id", "region_id", "event_time")
    weather = cur["weather_events"].select("id", "region_id", "type", "intensity", "event_time")
    out = asof_join(status, weather, "region_id", "event_time", "region_id", "event_time", "id",
                    {"weather_id": "id", "weather_type": "type", "intensity": "intensity",
                     "weather_time": "event_time"})
    return out.select("id", "region_id", "event_time", "weather_id", "weather_type", "intensity", "weather_time")


def detection_nearest_weather(spark: SparkSession, root: str) -> DataFrame:
    """Each detection with its region's weather event closest in time, before or after."""
    cur = current_tables(spark, root, ["detections", "weather_events"])
    det = cur["detections"].select("id", "region_id", "event_time")
    weather = cur["weather_events"].select("id", "region_id", "event_time")
    out = nearest_join(det, weather, "region_id", "event_time", "region_id", "event_time", "id",
                       {"weather_id": "id"})
    return out.select("id", "weather_id", "gap_seconds")


def detection_unit_position(spark: SparkSession, root: str) -> DataFrame:
    """Distance from each detection to the latest position of the unit owning its sensor."""
    cur = current_tables(spark, root, ["detections", "sensors", "unit_status_updates"])
    det = cur["detections"].select("id", "sensor_id", "lat", "lon")
    sensors = cur["sensors"].select(F.col("id").alias("s_id"), "unit_id")
    d = det.join(sensors, det["sensor_id"] == sensors["s_id"], "left")
    d = latest_lookup(d, cur["unit_status_updates"], "unit_id", "unit_id",
                      {"status_id": "id", "u_lat": "lat", "u_lon": "lon"})
    return d.select("id", "unit_id", "status_id",
                    haversine_km(F.col("u_lat"), F.col("u_lon"), F.col("lat"), F.col("lon")).alias("distance_km"))


def commands_by_authority(spark: SparkSession, root: str) -> DataFrame:
    """Each command flagged by whether a current commander issued it."""
    cur = current_tables(spark, root, ["commands", "users"])
    out = rel.with_authority(cur["commands"].select("id", "user_id"), cur["users"])
    return out.select("id", "user_id", "authorized")


def command_actions_masked(spark: SparkSession, root: str) -> DataFrame:
    """Each command with its user's role and the action shown only for commanders."""
    cur = current_tables(spark, root, ["commands", "users"])
    users = cur["users"].select(F.col("id").alias("u_id"), "role")
    cmd = cur["commands"].select("id", "user_id", "action")
    out = cmd.join(users, cmd["user_id"] == users["u_id"], "left")
    return out.select("id", "user_id", "role", rel.mask_by_role(F.col("action"), F.col("role")).alias("action"))


def latest_unit_status(spark: SparkSession, root: str) -> DataFrame:
    """The latest status report of every unit."""
    cur = current_tables(spark, root, ["unit_status_updates"])
    status = cur["unit_status_updates"].where(F.col("unit_id").isNotNull()).select(
        "id", "unit_id", "region_id", "status", "health_percent", "event_time")
    out = latest_per_key(status, ["unit_id"])
    return out.select("unit_id", F.col("id").alias("status_id"), "region_id", "status", "health_percent",
                      "event_time")


def target_min_distance(spark: SparkSession, root: str) -> DataFrame:
    """Smallest distance from a unit to each target over its regions (1e9 when all are unknown)."""
    ta = mart_job(spark, root, "threat_assessment")
    return ta.groupBy("target_id").agg(F.min("distance_km").alias("min_distance_km"),
                                       F.count("*").alias("regions"))


def targets_for_clearance(spark: SparkSession, root: str, clearance: str = "secret") -> DataFrame:
    """Targets a user with ``clearance`` may see, with the standardized classification."""
    cur = current_tables(spark, root, ["targets"])
    out = rel.filter_by_clearance(cur["targets"], clearance)
    return out.select("id", "target_id", F.lower(F.trim("classification")).alias("classification"))


def detections_in_area(spark: SparkSession, root: str, lat_range: tuple[str, str] = ("10", "40"),
                       lon_range: tuple[str, str] = ("-20", "30"), start: str = "2026-06-10T00:00:00Z",
                       end: str = "2026-06-17T00:00:00Z") -> DataFrame:
    """Detections inside a latitude/longitude box during [start, end)."""
    cur = current_tables(spark, root, ["detections"])
    out = rel.filter_area_time(cur["detections"], lat_range, lon_range, start, end)
    return out.select("id", "region_id", "lat", "lon", "event_time")


def fast_foe_detections(spark: SparkSession, root: str) -> DataFrame:
    """Hostile detections that are fast (over 500 km/h) or at high or critical threat level."""
    cur = current_tables(spark, root, ["detections"])
    d = cur["detections"]
    cond = (F.col("iff_status") == "foe") & ((F.col("speed_kmh") > 500)
                                             | F.col("threat_level").isin(rel.levels_at_or_above("threat_level",
                                                                                                  "high")))
    return d.where(cond).select("id", "speed_kmh", "threat_level", "event_time")


def preview_regions(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` current regions by id, as a load preview."""
    cur = current_tables(spark, root, ["regions"])
    return rel.preview(cur["regions"].select("id", "region_name", "terrain_type", "classification"), ["id"], n)


def top_strength_per_region(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` strongest unit-weapon pairs per region."""
    eus = mart_job(spark, root, "effective_unit_strength").where(F.col("attacking_strength").isNotNull())
    order = [F.col("attacking_strength").desc(), F.col("event_time").desc_nulls_last(), F.col("unit_id").asc(),
             F.col("weapon_id").asc()]
    out = rel.top_k(eus, order, k, by=["region_id"])
    return out.select("region_id", F.col("rank").cast("int").alias("rank"), "unit_id", "weapon_id",
                      "attacking_strength")


def severe_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Current alerts at high or critical level, by declared level order."""
    cur = current_tables(spark, root, ["alerts"])
    out = rel.filter_min_level(cur["alerts"], "threat_level", "threat_level", "high")
    return out.select("id", "detection_id", "status", "threat_level", "created_at")


def recent_severe_alerts(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most recent high or critical alerts overall."""
    cur = current_tables(spark, root, ["alerts"])
    alerts = rel.filter_min_level(cur["alerts"], "threat_level", "threat_level", "high")
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    out = rel.top_k(alerts.select("id", "threat_level", "created_at"), order, k)
    return out.select(F.col("rank").cast("int").alias("rank"), "id", "threat_level", "created_at")


def current_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of current rows of each of the 15 source tables."""
    return current_tables(spark, root).counts()

