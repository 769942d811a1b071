"""Reference SQL (DuckDB) for the regional serving queries, on top of the mart reference SQL."""

from __future__ import annotations

from opslake.plans import gold_sql
from opslake.plans.feed_sql import with_current

_REGION = "(SELECT id FROM cur_regions WHERE lower(trim(region_name)) = 'granite basin')"

HOSTILE_TARGETS_SQL = with_current(["regions", "targets"], f"""
SELECT m.target_id, m.region_id, t.target_id AS designator, m.adjusted_confidence, m.predicted_threat
FROM ({gold_sql.THREAT_ASSESSMENT_SQL}) m LEFT JOIN cur_targets t ON t.id = m.target_id
WHERE m.region_id IN {_REGION} AND m.iff_status = 'foe'""")

HIGH_THREAT_TARGETS_SQL = with_current(["regions", "targets"], f"""
SELECT m.target_id, m.region_id, t.target_type, t.threat_level, m.predicted_threat
FROM ({gold_sql.THREAT_ASSESSMENT_SQL}) m JOIN cur_targets t ON t.id = m.target_id
WHERE m.region_id IN {_REGION} AND t.threat_level IN ('high', 'critical')
  AND lower(trim(t.target_type)) = 'missile'""")

AVAILABLE_UNITS_SQL = with_current(["regions", "unit_status_updates"], f"""
, latest AS (
  SELECT unit_id, region_id, status FROM (
    SELECT *, row_number() OVER (PARTITION BY unit_id, region_id ORDER BY event_time DESC NULLS LAST, id DESC) AS rn
    FROM cur_unit_status_updates) WHERE rn = 1
)
SELECT m.unit_id, m.region_id, max(m.attacking_strength) AS best_strength, count(*) AS weapons
FROM ({gold_sql.EFFECTIVE_UNIT_STRENGTH_SQL}) m
JOIN latest l ON l.unit_id = m.unit_id AND l.region_id = m.region_id AND l.status = 'ready'
WHERE m.region_id IN {_REGION} AND m.attacking_strength > 0
GROUP BY m.unit_id, m.region_id""")

REGIONAL_STRENGTH_SQL = with_current(["regions", "units"], f"""
SELECT m.region_id, CAST(sum(m.attacking_strength) AS DECIMAL(19,4)) AS total_strength,
       CAST(avg(m.attacking_strength) AS DECIMAL(19,4)) AS avg_strength, count(DISTINCT m.unit_id) AS units
FROM ({gold_sql.EFFECTIVE_UNIT_STRENGTH_SQL}) m JOIN cur_units u ON u.id = m.unit_id
WHERE m.region_id IN {_REGION} AND lower(trim(u.domain)) = 'land'
GROUP BY m.region_id""")

PRIORITY_ALERTS_SQL = with_current(["regions", "alerts"], f"""
SELECT m.alert_id, m.threat_level, a.created_at, m.command_id, m.action,
       CAST(row_number() OVER (ORDER BY CASE m.threat_level WHEN 'critical' THEN 0 ELSE 1 END,
                                        a.created_at DESC NULLS LAST, m.alert_id) AS INTEGER) AS rank
FROM ({gold_sql.ALERTS_WITH_COMMANDS_SQL}) m JOIN cur_alerts a ON a.id = m.alert_id
WHERE m.region_id IN {_REGION} AND a.status = 'active'""")

REGIONAL_COMMANDERS_SQL = with_current(["regions", "users"], f"""
SELECT DISTINCT m.user_id, u.username
FROM ({gold_sql.ALERTS_WITH_COMMANDS_SQL}) m JOIN cur_users u ON u.id = m.user_id
WHERE m.region_id IN {_REGION} AND u.role = 'commander'""")

RESUPPLY_OUTLOOK_SQL = with_current(["regions"], f"""
SELECT region_id, count(*) AS units, count(*) FILTER (WHERE resupply_feasibility = 1) AS feasible,
       min(projected_supply) AS min_projected_supply,
       CAST(avg(projected_supply) AS DECIMAL(19,4)) AS avg_projected_supply
FROM ({gold_sql.LOGISTICS_READINESS_SQL}) m
WHERE region_id IN {_REGION}
GROUP BY region_id""")

TOP_STRENGTH_PER_REGION_SQL = f"""
SELECT region_id, CAST(rank AS INTEGER) AS rank, unit_id, weapon_id, attacking_strength FROM (
  SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY attacking_strength DESC,
                               event_time DESC NULLS LAST, unit_id, weapon_id) AS rank
  FROM ({gold_sql.EFFECTIVE_UNIT_STRENGTH_SQL}) WHERE attacking_strength IS NOT NULL)
WHERE rank <= 3"""

TARGET_MIN_DISTANCE_SQL = f"""
SELECT target_id, min(distance_km) AS min_distance_km, count(*) AS regions
FROM ({gold_sql.THREAT_ASSESSMENT_SQL}) GROUP BY target_id"""

_ENGAGEMENT_CONDITIONS_SQL = gold_sql.ENGAGEMENT_ANALYSIS_SQL.replace(
    "date_trunc('millisecond', event_time) AS event_time\nFROM calc",
    "date_trunc('millisecond', event_time) AS event_time, fog, jammed,\n"
    "       coalesce(terrain_type = 'mountain', false) AS mountain\nFROM calc")

MISS_BREAKDOWN_SQL = with_current(["regions"], f"""
SELECT fog, jammed, mountain, count(*) AS engagements, count(*) FILTER (WHERE result = 'missed') AS missed,
       CAST(count(*) FILTER (WHERE result = 'missed') AS DOUBLE) / count(*) AS miss_rate
FROM ({_ENGAGEMENT_CONDITIONS_SQL}) m
WHERE m.region_id IN {_REGION}
GROUP BY fog, jammed, mountain""")

WAREHOUSE_ENGAGEMENT_ANALYSIS_SQL = with_current(["units"], f"""
SELECT m.engagement_id, m.attacker_id, m.target_id, m.weapon_id, m.region_id, m.result,
       m.adjusted_hit_probability, m.impact_factor, u.classification, m.event_time AS timestamp,
       CAST(year(m.event_time) * 100 + month(m.event_time) AS INTEGER) AS month
FROM ({gold_sql.ENGAGEMENT_ANALYSIS_SQL}) m LEFT JOIN cur_units u ON u.id = m.attacker_id""")

WAREHOUSE_ALERTS_WITH_COMMANDS_SQL = with_current(["alerts", "detections", "targets"], f"""
SELECT m.alert_id, m.detection_id, m.region_id, m.threat_level, m.command_id, m.action, m.user_id,
       d.target_id, a.msg AS message, a.status, t.classification, m.event_time AS timestamp
FROM ({gold_sql.ALERTS_WITH_COMMANDS_SQL}) m
LEFT JOIN cur_alerts a ON a.id = m.alert_id
LEFT JOIN cur_detections d ON d.id = m.detection_id
LEFT JOIN cur_targets t ON t.id = d.target_id""")
