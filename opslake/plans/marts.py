"""Gold marts: one row per key from the current source tables.

Each mart takes a mapping from source-table name to its current DataFrame
(``CurrentTables`` or any dict), so the batch jobs and the streaming
maintenance call the same functions. Joins are left to Catalyst and AQE;
nothing is force-broadcast, since dimension tables grow with every load.

Rules shared by the marts:

* "latest" is event time descending with NULLs last, then id descending;
* an as-of match at time t is the row of greatest (event_time, id) among
  rows with event_time <= t;
* ``[p]`` is 1 when p is true and 0 when it is false or NULL;
* a missing weather reading (intensity, wind, precipitation) or health
  counts as 0; other NULLs propagate;
* decimals stay exact and are rounded half up to 4 places once, at the end;
* labels compare as stored (no trimming or case folding).

``compat=True`` gives the legacy streaming semantics where they differ:
severity compared as text (``threat_level >= 'high'`` keeps high, low and
medium and loses critical), GREATEST that is NULL when any input is NULL,
jamming matched by comparing a sensor id with the attacker's unit id (so it
never applies), and the unknown-distance sentinel divided by speed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslake import specs
from opslake.functions import (
    D,
    exact_decimals,
    fill_missing,
    flag,
    haversine_km,
    latest_time,
    lookup_factor,
    product,
    to_measure,
    travel_time_sec,
    truncate_millis,
)
from opslake.functions.scalar import UNKNOWN_DISTANCE
from opslake.operators.relational import filter_min_level
from opslake.operators.temporal import asof_join, latest_lookup, latest_per_key
from opslake.session import checkpoint_root

Tables = Mapping[str, DataFrame]

MART_KEYS: dict[str, list[str]] = {
    "effective_unit_strength": ["unit_id", "region_id", "weapon_id"],
    "threat_assessment": ["target_id", "region_id"],
    "alerts_with_commands": ["alert_id"],
    "logistics_readiness": ["unit_id", "region_id"],
    "engagement_analysis": ["engagement_id"],
}

# Source tables each mart reads.
MART_INPUTS: dict[str, list[str]] = {
    "effective_unit_strength": ["units", "unit_status_updates", "weapons", "regions", "weather_events"],
    "threat_assessment": ["detections", "targets", "sensors", "unit_status_updates", "weather_events",
                          "cyber_ew_events"],
    "alerts_with_commands": ["alerts", "detections", "commands", "users"],
    "logistics_readiness": ["supply_status", "unit_status_updates", "regions", "weather_events"],
    "engagement_analysis": ["engagement_events", "weapons", "unit_status_updates", "regions", "weather_events",
                            "sensors", "cyber_ew_events"],
}

_S, _D, _TS = "string", "decimal(19,4)", "timestamp"

# Published columns of each mart, in order.
MART_SCHEMAS: dict[str, T.StructType] = {
    name: T.StructType([T.StructField(c, specs.spark_type(t)) for c, t in cols])
    for name, cols in {
        "effective_unit_strength": [("unit_id", _S), ("region_id", _S), ("weapon_id", _S), ("terrain_factor", _D),
                                    ("effective_range_km", _D), ("adjusted_hit_probability", _D),
                                    ("attacking_strength", _D), ("event_time", _TS)],
        "threat_assessment": [("target_id", _S), ("region_id", _S), ("iff_status", _S), ("adjusted_confidence", _D),
                              ("predicted_threat", _S), ("distance_km", "double"), ("response_time_sec", "double"),
                              ("event_time", _TS)],
        "alerts_with_commands": [("alert_id", _S), ("detection_id", _S), ("region_id", _S), ("threat_level", _S),
                                 ("command_id", _S), ("action", _S), ("user_id", _S), ("event_time", _TS)],
        "logistics_readiness": [("unit_id", _S), ("region_id", _S), ("supply_level", _D), ("projected_supply", _D),
                                ("resupply_feasibility", "int"), ("event_time", _TS)],
        "engagement_analysis": [("engagement_id", _S), ("attacker_id", _S), ("target_id", _S), ("weapon_id", _S),
                                ("region_id", _S), ("result", _S), ("adjusted_hit_probability", _D),
                                ("impact_factor", _D), ("event_time", _TS)],
    }.items()
}

WEATHER_COLS = {"w_type": "type", "w_intensity": "intensity", "w_wind": "wind_speed_kmh",
                "w_precip": "precipitation_mm", "w_time": "event_time"}


def _cut(df: DataFrame) -> DataFrame:
    """Materialize a step in the shared checkpoint folder so later steps reuse it instead of recomputing it.

    Chained as-of joins read their left input more than once; cutting the
    lineage between them keeps each step computed once and survives lost
    executors, since the checkpoint lives on shared storage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _weather(tables: Tables) -> DataFrame:
    return tables["weather_events"].select("id", "region_id", "type", "intensity", "wind_speed_kmh",
                                           "precipitation_mm", "event_time")


def logistics_readiness(tables: Tables, compat: bool = False) -> DataFrame:
    """Projected supply and resupply feasibility per (unit, region where it reported status).

    Each unit's latest supply report is paired with every distinct region of
    its status reports that exists in ``regions``; that region's weather at
    the supply time lowers the projection.
    """
    supply = latest_per_key(
        tables["supply_status"].where(F.col("unit_id").isNotNull()).select("id", "unit_id", "supply_level",
                                                                           "event_time"),
        ["unit_id"])
    regions = tables["regions"].select(F.col("id").alias("region_id"), "terrain_type")
    status_regions = (tables["unit_status_updates"].select("unit_id", "region_id").where(F.col("unit_id").isNotNull())
                      .distinct().join(regions, "region_id"))
    paired = supply.join(status_regions, "unit_id")
    w = asof_join(paired, _weather(tables), "region_id", "event_time", "region_id", "event_time", "id", WEATHER_COLS)
    wet = flag(F.col("w_type").isin("storm", "rain"))
    terrain = lookup_factor("terrain_type", {"mountain": "0.7"}, "1.0")

    wind, precip = fill_missing("w_wind"), fill_missing("w_precip")
    feasible = F.when(flag((wind > 50) | (precip > 10)), F.lit(0)).otherwise(F.lit(1)).cast("int")
    with exact_decimals(w.sparkSession):
        penalty = F.when(wet, D("0.5") * fill_missing("w_intensity") * terrain).otherwise(D("0.0"))
        return w.select(
            "unit_id",
            "region_id",
            F.col("supply_level").cast("decimal(19,4)").alias("supply_level"),
            to_measure(product("supply_level", F.lit(1) - penalty)).alias("projected_supply"),
            feasible.alias("resupply_feasibility"),
            truncate_millis(latest_time(F.col("event_time"), F.col("w_time"), strict=compat)).alias("event_time"),
        )


def effective_unit_strength(tables: Tables, compat: bool = False) -> DataFrame:
    """Weapon range and hit probability per (unit, region, weapon), adjusted for terrain and weather.

    Uses each unit's latest status per region, the unit's weapons, the
    region's terrain and the region's weather as of the status time.
    """
    status = latest_per_key(
        tables["unit_status_updates"].select("id", "unit_id", "region_id", "health_percent", "event_time"),
        ["unit_id", "region_id"])
    units = tables["units"].select(F.col("id").alias("unit_id"))
    regions = tables["regions"].select(F.col("id").alias("region_id"), "terrain_type")
    weapons = tables["weapons"].select(F.col("id").alias("weapon_id"), "unit_id", "range_km", "hit_probability")
    joined = status.join(units, "unit_id").join(regions, "region_id").join(weapons, "unit_id")
    w = asof_join(joined, _weather(tables), "region_id", "event_time", "region_id", "event_time", "id", WEATHER_COLS)
    tf = lookup_factor("terrain_type", {"mountain": "0.8", "swamp": "0.7"}, "1.0")

    with exact_decimals(w.sparkSession):
        wind = F.lit(1) - D("0.1") * fill_missing("w_wind") * D("0.01")
        fog = F.when(flag(F.col("w_type") == "fog"), D("0.2") * fill_missing("w_intensity")).otherwise(D("0.0"))
        aim = F.lit(1) - D("0.15") * fill_missing("w_precip") - fog
        return w.select(
            "unit_id",
            "region_id",
            "weapon_id",
            to_measure(tf).alias("terrain_factor"),
            to_measure(product("range_km", tf, wind)).alias("effective_range_km"),
            to_measure(product("hit_probability", aim)).alias("adjusted_hit_probability"),
            to_measure(product("hit_probability", fill_missing("health_percent"), D("0.01"), aim)).alias(
                "attacking_strength"),
            truncate_millis("event_time").alias("event_time"),
        )


def threat_assessment(tables: Tables, compat: bool = False) -> DataFrame:
    """Adjusted confidence, threat label, distance and response time per (target, region).

    The latest detection per (target_id, region_id) is joined to its target;
    the detecting sensor's unit gives the position (its latest status in any
    region, regardless of time); weather of the region and jamming of the
    sensor are taken as of the detection time.
    """
    det = latest_per_key(
        tables["detections"].select("id", "sensor_id", "target_id", "region_id", "lat", "lon", "speed_kmh",
                                    "confidence", "event_time"),
        ["target_id", "region_id"])
    targets = tables["targets"].select(F.col("id").alias("target_id"), F.col("iff_status").alias("t_iff"))
    sensors = tables["sensors"].select(F.col("id").alias("sensor_id"), F.col("unit_id").alias("s_unit"))
    d = det.join(targets, "target_id").join(sensors, "sensor_id", "left")
    d = latest_lookup(d, tables["unit_status_updates"], "s_unit", "unit_id", {"u_lat": "lat", "u_lon": "lon"})
    d = _cut(asof_join(d, _weather(tables), "region_id", "event_time", "region_id", "event_time", "id",
                       {"w_type": "type", "w_intensity": "intensity"}))
    jam = tables["cyber_ew_events"].select("id", "target_sensor_id", "effect", "event_time")
    d = asof_join(d, jam, "sensor_id", "event_time", "target_sensor_id", "event_time", "id", {"j_effect": "effect"})
    jam_pen = F.when(flag(F.col("j_effect") == "jammed"), D("0.5")).otherwise(D("0.0"))

    dist = haversine_km(F.col("u_lat"), F.col("u_lon"), F.col("lat"), F.col("lon"))
    with exact_decimals(d.sparkSession):
        weather_pen = F.when(flag(F.col("w_type").isin("fog", "storm")),
                             D("0.3") * fill_missing("w_intensity")).otherwise(D("0.0"))
        clear = F.lit(1) - weather_pen - jam_pen
        confidence = product("confidence", clear)
        # A product too large to hold exceeds the limit if it is positive.
        sure = F.coalesce(confidence > D("0.8"), (F.col("confidence") > 0) == (clear > 0))
        fast_or_foe = (F.col("speed_kmh") > 500) | (F.col("t_iff") == "foe")
        return d.select(
            "target_id",
            "region_id",
            F.col("t_iff").alias("iff_status"),
            to_measure(confidence).alias("adjusted_confidence"),
            F.when(flag(fast_or_foe & sure), F.lit("high")).otherwise(F.lit("medium")).alias("predicted_threat"),
            F.coalesce(dist, F.lit(UNKNOWN_DISTANCE)).alias("distance_km"),
            (_sentinel_travel_time(dist, F.col("speed_kmh")) if compat
             else travel_time_sec(dist, F.col("speed_kmh"))).alias("response_time_sec"),
            truncate_millis("event_time").alias("event_time"),
        )


def _sentinel_travel_time(dist, speed):
    """Legacy response time: the 1e9 sentinel itself divided by speed; 1e9 at zero speed."""
    speed = speed.cast("double")
    value = (F.coalesce(dist, F.lit(UNKNOWN_DISTANCE)) / speed * 3600.0).try_cast("decimal(38,4)").cast("double")
    return F.when(flag(speed > 0), value).otherwise(F.lit(UNKNOWN_DISTANCE))


def alerts_with_commands(tables: Tables, compat: bool = False) -> DataFrame:
    """Alerts at high or critical level with their region and latest command.

    The action shows only when the command's user is a commander.
    """
    if compat:
        severe = tables["alerts"].where(F.col("threat_level") >= F.lit("high"))
    else:
        severe = filter_min_level(tables["alerts"], "threat_level", "threat_level", "high")
    alerts = severe.select(F.col("id").alias("alert_id"), "detection_id", "threat_level", "created_at")
    det = tables["detections"].select(F.col("id").alias("detection_id"), "region_id")
    a = alerts.join(det, "detection_id")
    cmd = latest_per_key(
        tables["commands"].where(F.col("alert_id").isNotNull()).select("id", "alert_id", "user_id", "action",
                                                                        "event_time"),
        ["alert_id"]).select("alert_id", F.col("id").alias("command_id"), F.col("user_id").alias("c_user"),
                             "action", F.col("event_time").alias("c_time"))
    users = tables["users"].select(F.col("id").alias("user_id"), "role")
    a = a.join(cmd, "alert_id", "left").join(users, F.col("c_user") == F.col("user_id"), "left")
    return a.select(
        "alert_id",
        "detection_id",
        "region_id",
        "threat_level",
        "command_id",
        F.when(flag(F.col("role") == "commander"), F.col("action")).alias("action"),
        "user_id",
        truncate_millis(latest_time(F.col("created_at"), F.col("c_time"), strict=compat)).alias("event_time"),
    )


def engagement_analysis(tables: Tables, with_conditions: bool = False, compat: bool = False) -> DataFrame:
    """Context for each engagement: attacker region, adjusted hit probability and impact factor.

    The attacker's status as of the engagement (only statuses whose region
    exists) gives the region; engagements with no such status are dropped.
    Weather of that region and jamming of any sensor of the attacker are
    taken as of the engagement time. ``with_conditions`` adds the fog,
    jammed and mountain flags the formulas used.
    """
    eng = tables["engagement_events"].select(F.col("id").alias("engagement_id"), "attacker_id", "target_id",
                                            "weapon_id", "result", "event_time")
    weapons = tables["weapons"].select(F.col("id").alias("weapon_id"), "hit_probability")
    e = eng.join(weapons, "weapon_id")
    region_ids = tables["regions"].select(F.col("id").alias("region_id"))
    status = tables["unit_status_updates"].select("id", "unit_id", "region_id", "event_time").join(
        region_ids, "region_id", "left_semi")
    e = _cut(asof_join(e, status, "attacker_id", "event_time", "unit_id", "event_time", "id",
                       {"region_id": "region_id"}, how="inner"))
    regions = tables["regions"].select(F.col("id").alias("region_id"), "terrain_type")
    e = e.join(regions, "region_id", "left")
    e = _cut(asof_join(e, _weather(tables), "region_id", "event_time", "region_id", "event_time", "id",
                       {"w_type": "type", "w_intensity": "intensity"}))
    if compat:
        jam = tables["cyber_ew_events"].select("id", F.col("target_sensor_id").alias("jam_unit"), "effect",
                                               "event_time")
    else:
        sensors = tables["sensors"].select(F.col("id").alias("target_sensor_id"), F.col("unit_id").alias("jam_unit"))
        jam = tables["cyber_ew_events"].select("id", "target_sensor_id", "effect", "event_time").join(
            sensors, "target_sensor_id")
    e = asof_join(e, jam, "attacker_id", "event_time", "jam_unit", "event_time", "id", {"j_effect": "effect"})
    fog = flag(F.col("w_type") == "fog")
    jammed = flag(F.col("j_effect") == "jammed")
    jam_pen = F.when(jammed, D("0.3")).otherwise(D("0.0"))

    terrain = lookup_factor("terrain_type", {"mountain": "0.8"}, "1.0")
    impact = (F.lit(1) - F.when(fog, D("0.2")).otherwise(D("0.0")) - jam_pen) * terrain
    conditions = [fog.alias("fog"), jammed.alias("jammed"), flag(F.col("terrain_type") == "mountain").alias("mountain")]
    with exact_decimals(e.sparkSession):
        fog_pen = F.when(fog, D("0.2") * fill_missing("w_intensity")).otherwise(D("0.0"))
        return e.select(
            "engagement_id",
            "attacker_id",
            "target_id",
            "weapon_id",
            "region_id",
            "result",
            to_measure(product("hit_probability", F.lit(1) - fog_pen - jam_pen)).alias("adjusted_hit_probability"),
            to_measure(impact).alias("impact_factor"),
            truncate_millis("event_time").alias("event_time"),
            *(conditions if with_conditions else []),
        )


MARTS = {
    "effective_unit_strength": effective_unit_strength,
    "threat_assessment": threat_assessment,
    "alerts_with_commands": alerts_with_commands,
    "logistics_readiness": logistics_readiness,
    "engagement_analysis": engagement_analysis,
}


def build_mart(name: str, tables: Tables, compat: bool = False) -> DataFrame:
    """The named mart over ``tables``, with exactly its published columns."""
    return MARTS[name](tables, compat=compat)
