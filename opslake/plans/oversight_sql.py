"""Reference SQL (DuckDB) for the history and oversight queries."""

from __future__ import annotations

from opslake.plans import gold_sql
from opslake.plans.feed_sql import with_current

_VALUES = ", ".join(f"('{mart}', 'opsdb.raw.{table}')" for mart, tables in {
    "effective_unit_strength": "units unit_status_updates weapons regions weather_events",
    "threat_assessment": "targets detections sensors units unit_status_updates weather_events cyber_ew_events",
    "alerts_with_commands": "alerts detections commands users",
    "logistics_readiness": "supply_status unit_status_updates regions weather_events",
    "engagement_analysis": "engagement_events weapons unit_status_updates regions weather_events sensors "
                           "cyber_ew_events",
}.items() for table in tables.split())

MART_FRESHNESS_SQL = f"""
WITH source(mart, topic) AS (VALUES {_VALUES}),
changes AS (
  SELECT topic, max(ts) AS ts FROM (SELECT * FROM change_events WHERE json_valid(value))
  WHERE json_extract_string(value, '$.op') IN ('c', 'r', 'u', 'd') GROUP BY topic),
upserts AS (SELECT replace(topic, 'gold.', '') AS mart, max(ts) AS ts FROM mart_upserts GROUP BY ALL)
SELECT s.mart, max(c.ts) AS newest_change, any_value(u.ts) AS newest_upsert,
       epoch_ms(max(c.ts)) - epoch_ms(any_value(u.ts)) AS lag_ms
FROM source s LEFT JOIN changes c USING (topic) LEFT JOIN upserts u ON u.mart = s.mart GROUP BY s.mart"""

UNIT_AVAILABILITY_SQL = with_current(["unit_status_updates"], """
, report AS (
  SELECT unit_id, event_time, arg_max(status, id) AS status FROM cur_unit_status_updates
  WHERE unit_id IS NOT NULL AND status IS NOT NULL AND event_time < TIMESTAMPTZ '2026-07-10 00:00:00+00'
  GROUP BY unit_id, event_time),
held AS (
  SELECT *, coalesce(lead(event_time) OVER (PARTITION BY unit_id ORDER BY event_time),
                     TIMESTAMPTZ '2026-07-10 00:00:00+00') AS until FROM report),
day AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-05-01 00:00:00+00', TIMESTAMPTZ '2026-07-09 00:00:00+00',
                                      INTERVAL 1 DAY)) AS day)
SELECT unit_id, CAST(day AS DATE) AS day, status,
       CAST(sum(epoch_us(least(until, day + INTERVAL 1 DAY)) - epoch_us(greatest(event_time, day))) / 1e6
            AS DECIMAL(19,6)) AS seconds
FROM held JOIN day ON event_time < day + INTERVAL 1 DAY AND until > day
GROUP BY ALL""")

SENSOR_FALSE_ALARMS_SQL = with_current(["alerts", "detections", "sensors"], """
, joined AS (
  SELECT d.sensor_id, a.status, CASE WHEN a.status = 'dismissed' THEN d.confidence END AS doubted
  FROM cur_alerts a JOIN cur_detections d ON d.id = a.detection_id JOIN cur_sensors s ON s.id = d.sensor_id),
counted AS (
  SELECT sensor_id, count(*) AS alerts, count(*) FILTER (status = 'dismissed') AS dismissed,
         CAST(sum(doubted) * 10000 AS HUGEINT) AS units, count(doubted) AS known
  FROM joined GROUP BY sensor_id)
SELECT sensor_id, alerts, dismissed, ((20000 * dismissed + alerts) // (2 * alerts)) / 10000 AS dismissed_share,
       CASE WHEN known > 0 THEN ((2 * units + known) // (2 * known)) / 10000 END AS dismissed_confidence
FROM counted""")

ENGAGEMENT_COMPLIANCE_SQL = with_current(["engagement_events", "targets", "roe_updates"], """
, listed AS (
  SELECT id, event_time, CAST(json_extract_string(rules, '$[*]') AS VARCHAR[]) AS names
  FROM (SELECT * FROM cur_roe_updates WHERE json_valid(rules))
  WHERE json_type(rules) = 'ARRAY' AND len(list_filter(json_extract(rules, '$[*]'), lambda x: json_type(x) <> 'VARCHAR')) = 0),
force AS (
  SELECT e.id, arg_max(l.id, struct_pack(t := l.event_time, i := l.id)) AS update_id
  FROM cur_engagement_events e JOIN listed l ON l.event_time <= e.event_time GROUP BY e.id),
joined AS (
  SELECT e.id AS engagement_id, e.attacker_id, e.target_id, e.event_time, t.iff_status,
         list_transform(l.names, lambda x: lower(trim(x))) AS rules,
         coalesce(NOT e.roe_compliant, false) AS reported_breach,
         coalesce(t.iff_status = 'friend', false) AS friendly_fire,
         coalesce(list_contains(list_transform(l.names, lambda x: lower(trim(x))), 'engage_foe_only')
                  AND t.iff_status <> 'foe', false) AS foe_only_breach
  FROM cur_engagement_events e LEFT JOIN cur_targets t ON t.id = e.target_id
  LEFT JOIN force f ON f.id = e.id LEFT JOIN listed l ON l.id = f.update_id)
SELECT * FROM joined WHERE reported_breach OR friendly_fire OR foe_only_breach""")

REGIONAL_SITUATION_SQL = with_current(["regions", "alerts", "unit_status_updates"], f"""
, latest AS (
  SELECT unit_id, region_id, arg_max(status, struct_pack(k := event_time IS NOT NULL, t := event_time, i := id)) AS status
  FROM cur_unit_status_updates GROUP BY unit_id, region_id),
hostile AS (SELECT region_id, count(*) AS n FROM ({gold_sql.THREAT_ASSESSMENT_SQL}) WHERE iff_status = 'foe' GROUP BY 1),
ready AS (
  SELECT m.region_id, count(DISTINCT m.unit_id) AS n FROM ({gold_sql.EFFECTIVE_UNIT_STRENGTH_SQL}) m
  JOIN latest l ON l.unit_id = m.unit_id AND l.region_id = m.region_id
  WHERE l.status = 'ready' AND m.attacking_strength > 0 GROUP BY 1),
open AS (
  SELECT m.region_id, count(*) AS n, count(*) FILTER (m.threat_level = 'critical') AS worst
  FROM ({gold_sql.ALERTS_WITH_COMMANDS_SQL}) m JOIN cur_alerts a ON a.id = m.alert_id AND a.status = 'active' GROUP BY 1),
supply AS (
  SELECT region_id, count(*) AS n, count(*) FILTER (resupply_feasibility = 1) AS feasible
  FROM ({gold_sql.LOGISTICS_READINESS_SQL}) GROUP BY 1)
SELECT r.id AS region_id, r.region_name, coalesce(h.n, 0) AS hostile_targets, coalesce(y.n, 0) AS available_units,
       coalesce(o.n, 0) AS open_alerts, coalesce(o.worst, 0) AS critical_alerts, coalesce(s.n, 0) AS supplied_units,
       coalesce(s.feasible, 0) AS resupply_feasible
FROM cur_regions r LEFT JOIN hostile h ON h.region_id = r.id LEFT JOIN ready y ON y.region_id = r.id
LEFT JOIN open o ON o.region_id = r.id LEFT JOIN supply s ON s.region_id = r.id""")
