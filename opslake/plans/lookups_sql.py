"""Reference SQL (DuckDB) for the lookup jobs, written in the slow, obvious form."""

from __future__ import annotations

from opslake.plans.feed_sql import with_current

DETECTION_CONTEXT_SQL = with_current(["detections", "sensors", "targets", "regions"], """
SELECT d.id, s.sensor_type, t.target_id AS designator, t.target_type, r.region_name, r.terrain_type, d.event_time
FROM cur_detections d
JOIN cur_sensors s ON s.id = d.sensor_id
JOIN cur_targets t ON t.id = d.target_id
JOIN cur_regions r ON r.id = d.region_id""")

COMMAND_CONTEXT_SQL = with_current(["commands", "users", "units", "alerts"], """
SELECT c.id, u.username, u.role, n.name AS unit_name, a.threat_level AS alert_threat_level, a.status AS alert_status
FROM cur_commands c
LEFT JOIN cur_users u ON u.id = c.user_id
LEFT JOIN cur_units n ON n.id = c.unit_id
LEFT JOIN cur_alerts a ON a.id = c.alert_id""")

STATUS_WEATHER_FANOUT_COUNTS_SQL = with_current(["unit_status_updates", "weather_events"], """
SELECT s.id, s.region_id, count(w.id) AS matches
FROM cur_unit_status_updates s
LEFT JOIN cur_weather_events w ON w.region_id = s.region_id AND w.event_time <= s.event_time
GROUP BY s.id, s.region_id""")

ENGAGEMENT_PRIOR_STATUS_COUNTS_SQL = with_current(["engagement_events", "unit_status_updates"], """
SELECT e.id, e.attacker_id, count(*) AS matches
FROM cur_engagement_events e
JOIN cur_unit_status_updates s ON s.unit_id = e.attacker_id AND s.event_time <= e.event_time
GROUP BY e.id, e.attacker_id""")

STATUS_WEATHER_ASOF_SQL = with_current(["unit_status_updates", "weather_events"], """
, ranked AS (
  SELECT s.id, w.id AS weather_id, w.type AS weather_type, w.intensity, w.event_time AS weather_time,
         row_number() OVER (PARTITION BY s.id ORDER BY w.event_time DESC, w.id DESC) AS rn
  FROM cur_unit_status_updates s
  JOIN cur_weather_events w ON w.region_id = s.region_id AND w.event_time <= s.event_time
)
SELECT s.id, s.region_id, s.event_time, r.weather_id, r.weather_type, r.intensity, r.weather_time
FROM cur_unit_status_updates s LEFT JOIN ranked r ON r.id = s.id AND r.rn = 1""")

DETECTION_NEAREST_WEATHER_SQL = with_current(["detections", "weather_events"], """
, ranked AS (
  SELECT d.id, w.id AS weather_id,
         CAST(epoch(w.event_time) - epoch(d.event_time) AS BIGINT) AS gap_seconds,
         row_number() OVER (PARTITION BY d.id
                            ORDER BY abs(epoch(w.event_time) - epoch(d.event_time)),
                                     CASE WHEN w.event_time <= d.event_time THEN 0 ELSE 1 END, w.id DESC) AS rn
  FROM cur_detections d
  JOIN cur_weather_events w ON w.region_id = d.region_id AND w.event_time IS NOT NULL AND d.event_time IS NOT NULL
)
SELECT d.id, r.weather_id, r.gap_seconds
FROM cur_detections d LEFT JOIN ranked r ON r.id = d.id AND r.rn = 1""")

DETECTION_UNIT_POSITION_SQL = with_current(["detections", "sensors", "unit_status_updates"], """
, pos AS (
  SELECT * FROM (
    SELECT id AS status_id, unit_id, lat, lon,
           row_number() OVER (PARTITION BY unit_id ORDER BY event_time DESC NULLS LAST, id DESC) AS rn
    FROM cur_unit_status_updates WHERE unit_id IS NOT NULL) WHERE rn = 1
)
SELECT d.id, s.unit_id, p.status_id,
       CASE WHEN p.lat IS NULL OR p.lon IS NULL OR d.lat IS NULL OR d.lon IS NULL THEN NULL ELSE
       2 * 6371.0 * asin(least(sqrt(
         pow(sin(radians(CAST(d.lat AS DOUBLE)) / 2 - radians(CAST(p.lat AS DOUBLE)) / 2), 2)
         + cos(radians(CAST(p.lat AS DOUBLE))) * cos(radians(CAST(d.lat AS DOUBLE)))
           * pow(sin((radians(CAST(d.lon AS DOUBLE)) - radians(CAST(p.lon AS DOUBLE))) / 2), 2)), 1.0)) END AS distance_km
FROM cur_detections d
LEFT JOIN cur_sensors s ON s.id = d.sensor_id
LEFT JOIN pos p ON p.unit_id = s.unit_id""")

COMMANDS_BY_AUTHORITY_SQL = with_current(["commands", "users"], """
SELECT c.id, c.user_id,
       EXISTS (SELECT 1 FROM cur_users u WHERE u.id = c.user_id AND u.role = 'commander') AS authorized
FROM cur_commands c""")

COMMAND_ACTIONS_MASKED_SQL = with_current(["commands", "users"], """
SELECT c.id, c.user_id, u.role, CASE WHEN u.role = 'commander' THEN c.action END AS action
FROM cur_commands c LEFT JOIN cur_users u ON u.id = c.user_id""")

LATEST_UNIT_STATUS_SQL = with_current(["unit_status_updates"], """
SELECT unit_id, id AS status_id, region_id, status, health_percent, event_time FROM (
  SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY event_time DESC NULLS LAST, id DESC) AS rn
  FROM cur_unit_status_updates WHERE unit_id IS NOT NULL) WHERE rn = 1""")

TARGETS_FOR_CLEARANCE_SQL = with_current(["targets"], """
SELECT id, target_id, lower(trim(classification)) AS classification
FROM cur_targets
WHERE lower(trim(classification)) IN ('unclassified', 'confidential', 'secret')""")

DETECTIONS_IN_AREA_SQL = with_current(["detections"], """
SELECT id, region_id, lat, lon, event_time FROM cur_detections
WHERE lat BETWEEN 10 AND 40 AND lon BETWEEN -20 AND 30
  AND event_time >= TIMESTAMPTZ '2026-06-10 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-06-17 00:00:00+00'""")

FAST_FOE_DETECTIONS_SQL = with_current(["detections"], """
SELECT id, speed_kmh, threat_level, event_time FROM cur_detections
WHERE iff_status = 'foe' AND (speed_kmh > 500 OR threat_level IN ('high', 'critical'))""")

PREVIEW_REGIONS_SQL = with_current(["regions"], """
SELECT id, region_name, terrain_type, classification FROM cur_regions ORDER BY id LIMIT 10""")

SEVERE_ALERTS_SQL = with_current(["alerts"], """
SELECT id, detection_id, status, threat_level, created_at FROM cur_alerts
WHERE threat_level IN ('high', 'critical')""")

RECENT_SEVERE_ALERTS_SQL = with_current(["alerts"], """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS INTEGER) AS rank,
       id, threat_level, created_at
FROM cur_alerts WHERE threat_level IN ('high', 'critical')
ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 20""")

_TABLE_LIST = ", ".join(f"('{t}')" for t in [
    "regions", "targets", "users", "units", "weapons", "sensors", "detections", "weather_events",
    "unit_status_updates", "supply_status", "cyber_ew_events", "engagement_events", "roe_updates", "alerts",
    "commands"])

CURRENT_ROW_COUNTS_SQL = f"""
WITH latest AS (
  SELECT topic, op FROM (
    SELECT topic, json_extract_string(value, '$.op') AS op,
           row_number() OVER (PARTITION BY topic,
             json_extract_string(CASE WHEN json_extract_string(value, '$.op') = 'd' THEN json_extract(value, '$.before')
                                      ELSE json_extract(value, '$.after') END, '$.id')
             ORDER BY "offset" DESC) AS rn
    FROM (SELECT * FROM change_events WHERE json_valid(value) AND topic LIKE 'opsdb.raw.%')
    WHERE json_extract_string(value, '$.op') IN ('c', 'r', 'u', 'd'))
  WHERE rn = 1 AND op <> 'd'
), names(source_table) AS (VALUES {_TABLE_LIST})
SELECT n.source_table, count(l.topic) AS rows
FROM names n LEFT JOIN latest l ON l.topic = 'opsdb.raw.' || n.source_table
GROUP BY n.source_table"""
