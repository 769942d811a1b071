"""Reference SQL (DuckDB) for the silver tables and quality reports, in the slow, obvious form.

Rule values are written out here as SQL literals, independently of the
Spark rules, so a slip in either shows up as a difference.
"""

from __future__ import annotations

from opslake.plans.feed_sql import with_current

_DOMAINS = "('land', 'sea', 'air', 'space', 'cyber')"
_LEVELS = "('low', 'medium', 'high', 'critical')"
_IFF = "('friend', 'foe', 'neutral', 'unknown')"
_CLASSES = "('unclassified', 'confidential', 'secret', 'top_secret')"
_UNIT_STATUS = "('ready', 'engaged', 'damaged', 'destroyed', 'retreat')"


def _in_range(col: str, low: str | None, high: str | None, low_open: bool = False) -> str:
    parts = []
    if low is not None:
        parts.append(f"{col} {'>' if low_open else '>='} {low}")
    if high is not None:
        parts.append(f"{col} <= {high}")
    return f"({col} IS NULL OR ({' AND '.join(parts)}))"


def _label(col: str, labels: str) -> str:
    return f"({col} IS NULL OR lower(trim({col})) IN {labels})"


def _ref(col: str, parent: str) -> str:
    return f"({col} IS NULL OR {col} IN (SELECT id FROM cur_{parent}))"


def _heading(col: str) -> str:
    return f"CAST({col} - 360 * floor({col} / 360) AS DECIMAL(19,4))"


SILVER_DETECTIONS_SQL = with_current(["detections", "sensors", "targets", "regions"], f"""
SELECT id, sensor_id, target_id, lower(trim(target_domain)) AS target_domain, region_id, lat, lon, altitude_depth,
       speed_kmh, {_heading('heading_deg')} AS heading_deg, confidence, lower(trim(iff_status)) AS iff_status,
       lower(trim(threat_level)) AS threat_level, event_time
FROM cur_detections
WHERE {_in_range('confidence', '0', '1')} AND {_in_range('lat', '-90', '90')} AND {_in_range('lon', '-180', '180')}
  AND {_label('target_domain', _DOMAINS)} AND {_label('iff_status', _IFF)} AND {_label('threat_level', _LEVELS)}
  AND {_ref('sensor_id', 'sensors')} AND {_ref('target_id', 'targets')} AND {_ref('region_id', 'regions')}""")

SILVER_REGIONS_SQL = with_current(["regions"], f"""
SELECT id, trim(region_name) AS region_name, lower(trim(terrain_type)) AS terrain_type, infrastructure_level,
       area_sqkm, lat_center, lon_center, lower(trim(classification)) AS classification,
       ingest_timestamp AS update_timestamp
FROM cur_regions
WHERE {_in_range('infrastructure_level', '0', '1')} AND {_in_range('area_sqkm', '0', None, low_open=True)}
  AND {_in_range('lat_center', '-90', '90')} AND {_in_range('lon_center', '-180', '180')}
  AND {_label('terrain_type', "('mountain', 'desert', 'urban', 'forest', 'swamp')")}
  AND {_label('classification', _CLASSES)}""")

SILVER_UNITS_SQL = with_current(["units"], f"""
SELECT id, clean_name AS name, lower(trim(domain)) AS domain, lower(trim(unit_type)) AS unit_type,
       lower(trim(status)) AS status, lower(trim(classification)) AS classification,
       ingest_timestamp AS update_timestamp
FROM (SELECT *, regexp_replace(regexp_replace(name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS clean_name
      FROM cur_units)
WHERE {_label('domain', _DOMAINS)} AND {_label('status', _UNIT_STATUS)} AND {_label('classification', _CLASSES)}
  AND (clean_name IS NULL OR length(clean_name) <= 255)""")

SILVER_WEATHER_EVENTS_SQL = with_current(["weather_events", "regions"], f"""
SELECT id, region_id, lower(trim(type)) AS type, intensity, wind_speed_kmh, precipitation_mm, event_time
FROM cur_weather_events
WHERE {_in_range('intensity', '0', '1')} AND {_in_range('precipitation_mm', '0', None)}
  AND {_label('type', "('rain', 'fog', 'storm', 'solar_flare')")} AND {_ref('region_id', 'regions')}""")

SILVER_UNIT_STATUS_UPDATES_SQL = with_current(["unit_status_updates", "units", "regions"], f"""
SELECT id, unit_id, region_id, lat, lon, health_percent, max_range_km, lower(trim(status)) AS status, event_time
FROM cur_unit_status_updates
WHERE {_in_range('health_percent', '0', '100')} AND {_in_range('lat', '-90', '90')}
  AND {_in_range('lon', '-180', '180')} AND {_in_range('max_range_km', '0', None, low_open=True)}
  AND {_label('status', _UNIT_STATUS)} AND {_ref('unit_id', 'units')} AND {_ref('region_id', 'regions')}""")

SILVER_SUPPLY_STATUS_SQL = with_current(["supply_status", "units", "regions"], f"""
SELECT id, unit_id, region_id, supply_level, event_time
FROM cur_supply_status
WHERE {_in_range('supply_level', '0', '100')} AND {_ref('unit_id', 'units')} AND {_ref('region_id', 'regions')}""")

SILVER_ALERTS_SQL = with_current(["alerts", "detections"], f"""
SELECT id, detection_id, lower(trim(status)) AS status, msg, lower(trim(threat_level)) AS threat_level, created_at,
       ingest_timestamp AS update_timestamp
FROM cur_alerts
WHERE {_label('status', "('active', 'resolved', 'acknowledged', 'dismissed')")}
  AND {_label('threat_level', _LEVELS)} AND {_ref('detection_id', 'detections')}""")

SILVER_COMMANDS_SQL = with_current(["commands", "alerts", "units", "users"], f"""
SELECT id, alert_id, unit_id, user_id,
       CASE key WHEN 'engage target' THEN 'Engage target' WHEN 'hold position' THEN 'Hold position'
                WHEN 'retreat' THEN 'Retreat' WHEN 'recon area' THEN 'Recon area' END AS action,
       event_time, ingest_timestamp AS update_timestamp
FROM (SELECT *, lower(regexp_replace(regexp_replace(action, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS key
      FROM cur_commands)
WHERE (action IS NULL OR key IN ('engage target', 'hold position', 'retreat', 'recon area'))
  AND {_ref('alert_id', 'alerts')} AND {_ref('unit_id', 'units')} AND {_ref('user_id', 'users')}""")

CLEAN_UNIT_NAMES_SQL = with_current(["units"], """
SELECT id, name AS raw_name, clean_name, CAST(length(clean_name) AS INTEGER) AS name_length,
       length(clean_name) > 255 AS too_long
FROM (SELECT *, regexp_replace(regexp_replace(name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS clean_name
      FROM cur_units WHERE name IS NOT NULL)""")

DETECTION_HEADINGS_SQL = with_current(["detections"], f"""
SELECT id, heading_deg, {_heading('heading_deg')} AS heading_norm FROM cur_detections""")

CONFORM_CYBER_EW_EVENTS_SQL = with_current(["cyber_ew_events"], """
SELECT id, source_id, target_sensor_id, effect, impact_domain, level, event_time, ingest_timestamp, src
FROM cur_cyber_ew_events""")

_RANGES = [
    ("regions", "infrastructure_level", "0", "1", False), ("regions", "area_sqkm", "0", None, True),
    ("regions", "lat_center", "-90", "90", False), ("regions", "lon_center", "-180", "180", False),
    ("weapons", "hit_probability", "0", "1", False), ("weapons", "range_km", "0", None, True),
    ("detections", "confidence", "0", "1", False), ("detections", "lat", "-90", "90", False),
    ("detections", "lon", "-180", "180", False), ("weather_events", "intensity", "0", "1", False),
    ("weather_events", "precipitation_mm", "0", None, False),
    ("unit_status_updates", "health_percent", "0", "100", False),
    ("unit_status_updates", "lat", "-90", "90", False), ("unit_status_updates", "lon", "-180", "180", False),
    ("unit_status_updates", "max_range_km", "0", None, True), ("supply_status", "supply_level", "0", "100", False),
]

RANGE_VIOLATIONS_SQL = with_current(sorted({t for t, *_ in _RANGES}), "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source_table, id, '{c}' AS column_name, CAST({c} AS DECIMAL(19,8)) AS value FROM cur_{t} "
    f"WHERE {c} IS NOT NULL AND NOT {_in_range(c, lo, hi, lo_open)}" for t, c, lo, hi, lo_open in _RANGES))

_LABELS = [
    ("units", "domain", _DOMAINS), ("units", "status", _UNIT_STATUS), ("units", "classification", _CLASSES),
    ("targets", "domain", _DOMAINS), ("targets", "threat_level", _LEVELS), ("targets", "iff_status", _IFF),
    ("targets", "classification", _CLASSES), ("weapons", "effective_domain", _DOMAINS),
    ("detections", "target_domain", _DOMAINS), ("detections", "iff_status", _IFF),
    ("detections", "threat_level", _LEVELS), ("weather_events", "type", "('rain', 'fog', 'storm', 'solar_flare')"),
    ("unit_status_updates", "status", _UNIT_STATUS), ("cyber_ew_events", "effect",
                                                      "('jammed', 'spoofed', 'disabled', 'ddos')"),
    ("cyber_ew_events", "impact_domain", _DOMAINS), ("cyber_ew_events", "level", _LEVELS),
    ("engagement_events", "result", "('destroyed', 'damaged', 'escaped', 'missed')"),
    ("alerts", "status", "('active', 'resolved', 'acknowledged', 'dismissed')"), ("alerts", "threat_level", _LEVELS),
    ("users", "role", "('commander', 'analyst', 'operator')"), ("users", "classification", _CLASSES),
    ("regions", "terrain_type", "('mountain', 'desert', 'urban', 'forest', 'swamp')"),
    ("regions", "classification", _CLASSES),
]

LABEL_VIOLATIONS_SQL = with_current(sorted({t for t, *_ in _LABELS}), "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source_table, id, '{c}' AS column_name, {c} AS raw_value, "
    f"CASE WHEN lower(trim({c})) IN {labels} THEN lower(trim({c})) END AS standard_value FROM cur_{t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN {labels}" for t, c, labels in _LABELS))

_FKS = [
    ("weapons", "unit_id", "units"), ("sensors", "unit_id", "units"), ("unit_status_updates", "unit_id", "units"),
    ("supply_status", "unit_id", "units"), ("cyber_ew_events", "source_id", "units"),
    ("engagement_events", "attacker_id", "units"), ("commands", "unit_id", "units"),
    ("detections", "sensor_id", "sensors"), ("cyber_ew_events", "target_sensor_id", "sensors"),
    ("detections", "target_id", "targets"), ("engagement_events", "target_id", "targets"),
    ("detections", "region_id", "regions"), ("weather_events", "region_id", "regions"),
    ("unit_status_updates", "region_id", "regions"), ("supply_status", "region_id", "regions"),
    ("engagement_events", "weapon_id", "weapons"), ("alerts", "detection_id", "detections"),
    ("commands", "alert_id", "alerts"), ("commands", "user_id", "users"),
]

ORPHAN_REFERENCES_SQL = with_current(sorted({t for c, _, p in _FKS for t in (c, p)}), "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, id, '{col}' AS column_name, {col} AS value FROM cur_{c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT id FROM cur_{p})" for c, col, p in _FKS))

KEY_CONFLICTS_SQL = with_current(["targets"], """
, req AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_no, seq) AS rn FROM target_requests)
          WHERE rn = 1),
recs AS (SELECT id, target_id FROM cur_targets UNION ALL SELECT id, target_id FROM req)
SELECT 'id' AS column_name, id AS value, count(*) AS records FROM recs WHERE id IS NOT NULL
GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'target_id', target_id, count(*) FROM recs WHERE target_id IS NOT NULL
GROUP BY target_id HAVING count(*) > 1""")

DEDUPE_ALERT_HISTORY_SQL = """
SELECT id, detection_id, status, threat_level, created_at, ingest_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_timestamp DESC NULLS LAST, off DESC) AS rn FROM (
    SELECT json_extract_string(img, '$.id') AS id, json_extract_string(img, '$.detection_id') AS detection_id,
           json_extract_string(img, '$.status') AS status, json_extract_string(img, '$.threat_level') AS threat_level,
           TRY_CAST(json_extract_string(img, '$.created_at') AS TIMESTAMPTZ) AS created_at,
           TRY_CAST(json_extract_string(img, '$.ingest_timestamp') AS TIMESTAMPTZ) AS ingest_timestamp, off
    FROM (SELECT json_extract(value, '$.after') AS img, "offset" AS off
          FROM (SELECT DISTINCT partition, "offset", value FROM change_events
                WHERE topic = 'opsdb.raw.alerts' AND json_valid(value))
          WHERE json_extract_string(value, '$.op') IN ('c', 'r', 'u')))
  WHERE id IS NOT NULL)
WHERE rn = 1"""

ROE_RULE_LIST_SQL = with_current(["roe_updates"], """
, parsed AS (
  SELECT id, event_time,
         coalesce(json_valid(rules) AND json_type(rules) = 'ARRAY'
                  AND list_bool_and(list_transform(CAST(json_extract(rules, '$[*]') AS JSON[]),
                                                   lambda x: json_type(x) = 'VARCHAR')) IS NOT FALSE, false) AS valid,
         CASE WHEN json_valid(rules) AND json_type(rules) = 'ARRAY'
              THEN CAST(json_extract_string(rules, '$[*]') AS VARCHAR[]) END AS names
  FROM cur_roe_updates
)
SELECT id, CAST(pos AS INTEGER) AS position, lower(trim(name)) AS rule, true AS valid,
       lower(trim(name)) IN ('no_collateral', 'restrict_airspace', 'engage_foe_only', 'minimize_civilian_risk') AS known,
       event_time
FROM (SELECT id, event_time, unnest(names) AS name, generate_subscripts(names, 1) AS pos
      FROM parsed WHERE valid AND len(names) > 0)
UNION ALL
SELECT id, 0, NULL, valid, false, event_time FROM parsed WHERE NOT valid OR len(names) = 0""")

SILVER_TARGETS_SQL = with_current(["targets"], f"""
SELECT id, target_id, lower(trim(target_type)) AS target_type, lower(trim(domain)) AS domain,
       lower(trim(estimated_intent)) AS estimated_intent, lower(trim(threat_level)) AS threat_level,
       lower(trim(iff_status)) AS iff_status, lower(trim(classification)) AS classification,
       ingest_timestamp AS update_timestamp
FROM cur_targets
WHERE {_label('domain', _DOMAINS)} AND {_label('threat_level', _LEVELS)} AND {_label('iff_status', _IFF)}
  AND {_label('target_type', "('missile', 'aircraft', 'tank', 'ship', 'drone')")}
  AND {_label('estimated_intent', "('attack', 'recon', 'retreat', 'unknown')")} AND {_label('classification', _CLASSES)}
  AND (target_id IS NULL OR target_id NOT IN (
    SELECT target_id FROM cur_targets WHERE target_id IS NOT NULL GROUP BY target_id HAVING count(*) > 1))""")

SILVER_USERS_SQL = with_current(["users"], f"""
SELECT id, username, lower(trim(role)) AS role, lower(trim(classification)) AS classification,
       ingest_timestamp AS update_timestamp
FROM cur_users
WHERE {_label('role', "('commander', 'analyst', 'operator')")} AND {_label('classification', _CLASSES)}
  AND (username IS NULL OR username NOT IN (
    SELECT username FROM cur_users WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1))""")

SILVER_WEAPONS_SQL = with_current(["weapons", "units"], f"""
SELECT id, unit_id, name, lower(trim(type)) AS type, lower(trim(effective_domain)) AS effective_domain, range_km,
       hit_probability, speed_kmh, ingest_timestamp AS update_timestamp
FROM cur_weapons
WHERE {_in_range('hit_probability', '0', '1')} AND {_in_range('range_km', '0', None, low_open=True)}
  AND {_label('effective_domain', _DOMAINS)} AND {_ref('unit_id', 'units')}""")

SILVER_SENSORS_SQL = with_current(["sensors", "units"], f"""
SELECT id, unit_id, lower(trim(sensor_type)) AS sensor_type, range_km, lower(trim(status)) AS status,
       ingest_timestamp AS update_timestamp
FROM cur_sensors
WHERE {_label('status', "('active', 'inactive', 'degraded')")} AND {_ref('unit_id', 'units')}""")

SILVER_CYBER_EW_EVENTS_SQL = with_current(["cyber_ew_events", "units", "sensors"], f"""
SELECT id, source_id, target_sensor_id, lower(trim(effect)) AS effect, lower(trim(impact_domain)) AS impact_domain,
       lower(trim(level)) AS level, event_time
FROM cur_cyber_ew_events
WHERE {_label('effect', "('jammed', 'spoofed', 'disabled', 'ddos')")} AND {_label('impact_domain', _DOMAINS)}
  AND {_label('level', _LEVELS)} AND {_ref('source_id', 'units')} AND {_ref('target_sensor_id', 'sensors')}""")

SILVER_ENGAGEMENT_EVENTS_SQL = with_current(["engagement_events", "units", "targets", "weapons"], f"""
SELECT id, attacker_id, target_id, weapon_id, hit, lower(trim(result)) AS result, roe_compliant, event_time
FROM cur_engagement_events
WHERE {_label('result', "('destroyed', 'damaged', 'escaped', 'missed')")} AND {_ref('attacker_id', 'units')}
  AND {_ref('target_id', 'targets')} AND {_ref('weapon_id', 'weapons')}""")
