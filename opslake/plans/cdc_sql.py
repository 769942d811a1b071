"""Reference SQL (DuckDB) for the change-data jobs, written in the slow, obvious form."""

from __future__ import annotations

from opslake.plans.feed_sql import current_sql

_DISTINCT = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, partition, "offset") AS __dup
                FROM change_events) WHERE __dup = 1)"""

CURRENT_UNITS_SQL = current_sql("units", with_offset=True)

CURRENT_COMMANDS_SQL = current_sql("commands")

DECODE_DETECTION_CHANGES_SQL = f"""
SELECT partition, "offset", op, ts_ms,
       json_extract_string(img, '$.id') AS id,
       json_extract_string(img, '$.sensor_id') AS sensor_id,
       json_extract_string(img, '$.target_id') AS target_id,
       json_extract_string(img, '$.region_id') AS region_id,
       TRY_CAST(json_extract_string(img, '$.lat') AS DECIMAL(19,8)) AS lat,
       TRY_CAST(json_extract_string(img, '$.lon') AS DECIMAL(19,8)) AS lon,
       TRY_CAST(json_extract_string(img, '$.speed_kmh') AS DECIMAL(19,4)) AS speed_kmh,
       TRY_CAST(json_extract_string(img, '$.heading_deg') AS DECIMAL(19,4)) AS heading_deg,
       TRY_CAST(json_extract_string(img, '$.confidence') AS DECIMAL(19,4)) AS confidence,
       json_extract_string(img, '$.threat_level') AS threat_level,
       TRY_CAST(json_extract_string(img, '$.event_time') AS TIMESTAMPTZ) AS event_time,
       TRY_CAST(json_extract_string(img, '$.ingest_timestamp') AS TIMESTAMPTZ) AS ingest_timestamp
FROM (
  SELECT partition, "offset", json_extract_string(value, '$.op') AS op,
         CAST(json_extract(value, '$.ts_ms') AS BIGINT) AS ts_ms,
         CASE WHEN json_extract_string(value, '$.op') = 'd' THEN json_extract(value, '$.before')
              ELSE json_extract(value, '$.after') END AS img
  FROM (SELECT * FROM {_DISTINCT} WHERE topic = 'opsdb.raw.detections' AND json_valid(value)))
WHERE op IN ('c', 'r', 'u', 'd')"""

ROUTE_CHANGES_SQL = f"""
SELECT substr(topic, length('opsdb.raw.') + 1) AS table_name, partition, "offset", key, value
FROM {_DISTINCT}
WHERE topic IN ('opsdb.raw.detections', 'opsdb.raw.alerts', 'opsdb.raw.commands')"""

CHANGE_FEED_AUDIT_SQL = f"""
SELECT topic, CASE WHEN json_valid(value) THEN json_extract_string(value, '$.op') ELSE 'invalid' END AS op,
       count(*) AS messages, count(DISTINCT key) AS distinct_keys, min(ts) AS first_ts, max(ts) AS last_ts
FROM {_DISTINCT}
GROUP BY ALL"""

QUARANTINE_BAD_MESSAGES_SQL = f"""
SELECT topic, partition, "offset", key, reason FROM (
  SELECT topic, partition, "offset", key,
    CASE WHEN NOT ok THEN 'invalid_json'
         WHEN json_extract_string(value, '$.op') IS NULL
              OR json_extract_string(value, '$.op') NOT IN ('c', 'r', 'u', 'd') THEN 'bad_op'
         WHEN (CASE WHEN json_extract_string(value, '$.op') = 'd' THEN json_type(value, '$.before')
                    ELSE json_type(value, '$.after') END) IS DISTINCT FROM 'OBJECT' THEN 'missing_image'
         WHEN json_extract_string(CASE WHEN json_extract_string(value, '$.op') = 'd' THEN json_extract(value, '$.before')
                    ELSE json_extract(value, '$.after') END, '$.id') IS NULL THEN 'missing_id'
    END AS reason
  FROM (SELECT topic, partition, "offset", key, CASE WHEN json_valid(value) THEN value ELSE '{{}}' END AS value,
               json_valid(value) AS ok
        FROM {_DISTINCT} WHERE topic LIKE 'opsdb.raw.%'))
WHERE reason IS NOT NULL"""

CURRENT_LOGISTICS_MART_SQL = """
SELECT json_extract_string(value, '$.unit_id') AS unit_id, json_extract_string(value, '$.region_id') AS region_id,
       CAST(json_extract(value, '$.supply_level') AS DECIMAL(19,4)) AS supply_level,
       CAST(json_extract(value, '$.projected_supply') AS DECIMAL(19,4)) AS projected_supply,
       CAST(json_extract(value, '$.resupply_feasibility') AS INTEGER) AS resupply_feasibility,
       TRY_CAST(json_extract_string(value, '$.event_time') AS TIMESTAMPTZ) AS event_time
FROM (
  SELECT value, row_number() OVER (PARTITION BY json_extract_string(key, '$.unit_id'),
                                                json_extract_string(key, '$.region_id')
                                   ORDER BY "offset" DESC) AS rn
  FROM mart_upserts WHERE topic = 'gold.logistics_readiness')
WHERE rn = 1 AND value IS NOT NULL"""

CURRENT_ALERTS_MART_SQL = """
SELECT json_extract_string(value, '$.alert_id') AS alert_id,
       json_extract_string(value, '$.detection_id') AS detection_id,
       json_extract_string(value, '$.region_id') AS region_id,
       json_extract_string(value, '$.threat_level') AS threat_level,
       json_extract_string(value, '$.command_id') AS command_id,
       json_extract_string(value, '$.action') AS action,
       json_extract_string(value, '$.user_id') AS user_id,
       TRY_CAST(json_extract_string(value, '$.event_time') AS TIMESTAMPTZ) AS event_time
FROM (
  SELECT value, row_number() OVER (PARTITION BY json_extract_string(key, '$.alert_id') ORDER BY "offset" DESC) AS rn
  FROM mart_upserts WHERE topic = 'gold.alerts_with_commands')
WHERE rn = 1 AND value IS NOT NULL"""

MART_HISTORY_RETENTION_SQL = """
SELECT mart, partition, "offset", key, event_timestamp FROM (
  SELECT regexp_replace(topic, '^gold\\.', '') AS mart, partition, "offset", key,
         epoch_ms(TRY_CAST(json_extract_string(value, '$.event_time') AS TIMESTAMPTZ)) AS event_timestamp
  FROM (SELECT DISTINCT topic, partition, "offset", key, value FROM mart_upserts
        WHERE value IS NOT NULL AND json_valid(value) AND topic LIKE 'gold.%'))
WHERE event_timestamp >= epoch_ms(TIMESTAMPTZ '2026-07-10 00:00:00+00') - CAST(30 AS BIGINT) * 86400000"""
