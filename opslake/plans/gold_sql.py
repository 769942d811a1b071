"""Reference SQL (DuckDB) for the gold marts, in the slow, obvious form.

As-of matches are written as inequality joins ranked with ``row_number``, so
they share nothing with the bucketed window operator the marts use.
Decimal inputs are narrowed exactly as in the marts, so products are exact.
"""

from __future__ import annotations

from opslake.plans.feed_sql import with_current

_ASOF_WEATHER = """
  SELECT l.*, w.type AS w_type, w.intensity AS w_intensity, w.wind_speed_kmh AS w_wind,
         w.precipitation_mm AS w_precip, w.event_time AS w_time
  FROM (
    SELECT l.*, w.id AS w_id,
           row_number() OVER (PARTITION BY l.__row ORDER BY w.event_time DESC, w.id DESC) AS wrn
    FROM {left} l LEFT JOIN cur_weather_events w
      ON w.region_id = l.region_id AND w.event_time <= l.{time}
  ) l LEFT JOIN cur_weather_events w ON w.id = l.w_id
  WHERE l.wrn = 1
"""


def _weather_asof(left: str, time: str) -> str:
    return _ASOF_WEATHER.format(left=left, time=time)


LOGISTICS_READINESS_SQL = with_current(
    ["supply_status", "unit_status_updates", "regions", "weather_events"],
    """, supply AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY unit_id
                                 ORDER BY event_time DESC NULLS LAST, id DESC) AS rn
    FROM cur_supply_status WHERE unit_id IS NOT NULL) WHERE rn = 1
), pairs AS (
  SELECT s.unit_id, r.id AS region_id, r.terrain_type, s.supply_level, s.event_time,
         row_number() OVER () AS __row
  FROM supply s
  JOIN (SELECT DISTINCT unit_id, region_id FROM cur_unit_status_updates) u ON u.unit_id = s.unit_id
  JOIN cur_regions r ON r.id = u.region_id
), matched AS (""" + _weather_asof("pairs", "event_time") + """)
SELECT unit_id, region_id, supply_level,
       CAST(supply_level * (1 - CASE WHEN w_type IN ('storm', 'rain')
            THEN 0.5 * CAST(coalesce(w_intensity, 0.0) AS DECIMAL(12,4))
                 * CASE WHEN terrain_type = 'mountain' THEN 0.7 ELSE 1.0 END
            ELSE 0.0 END) AS DECIMAL(19,4)) AS projected_supply,
       CASE WHEN coalesce(w_wind, 0.0) > 50 OR coalesce(w_precip, 0.0) > 10 THEN 0 ELSE 1 END AS resupply_feasibility,
       date_trunc('millisecond', greatest(event_time, w_time)) AS event_time
FROM matched""")


EFFECTIVE_UNIT_STRENGTH_SQL = with_current(
    ["units", "unit_status_updates", "weapons", "regions", "weather_events"],
    """, status AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY unit_id, region_id
                                 ORDER BY event_time DESC NULLS LAST, id DESC) AS rn
    FROM cur_unit_status_updates) WHERE rn = 1
), joined AS (
  SELECT s.unit_id, s.region_id, wp.id AS weapon_id, r.terrain_type, s.health_percent, s.event_time,
         wp.range_km, wp.hit_probability, row_number() OVER () AS __row
  FROM status s
  JOIN cur_units u ON u.id = s.unit_id
  JOIN cur_regions r ON r.id = s.region_id
  JOIN cur_weapons wp ON wp.unit_id = s.unit_id
), matched AS (""" + _weather_asof("joined", "event_time") + """), calc AS (
  SELECT *,
    CASE WHEN terrain_type = 'mountain' THEN 0.8 WHEN terrain_type = 'swamp' THEN 0.7 ELSE 1.0 END AS tf,
    CAST(hit_probability AS DECIMAL(12,4))
      * (1 - 0.15 * CAST(coalesce(w_precip, 0.0) AS DECIMAL(12,4))
           - CASE WHEN w_type = 'fog' THEN 0.2 * CAST(coalesce(w_intensity, 0.0) AS DECIMAL(12,4)) ELSE 0.0 END)
      AS ahp
  FROM matched
)
SELECT unit_id, region_id, weapon_id,
       CAST(tf AS DECIMAL(19,4)) AS terrain_factor,
       CAST(CAST(range_km AS DECIMAL(12,4)) * tf
            * (1 - 0.1 * CAST(coalesce(w_wind, 0.0) AS DECIMAL(12,4)) * 0.01) AS DECIMAL(19,4)) AS effective_range_km,
       CAST(ahp AS DECIMAL(19,4)) AS adjusted_hit_probability,
       CAST(CAST(ahp AS DECIMAL(20,10)) * CAST(coalesce(health_percent, 0.0) AS DECIMAL(12,4)) * 0.01
            AS DECIMAL(19,4)) AS attacking_strength,
       date_trunc('millisecond', event_time) AS event_time
FROM calc""")


THREAT_ASSESSMENT_SQL = with_current(
    ["detections", "targets", "sensors", "unit_status_updates", "weather_events", "cyber_ew_events"],
    """, det AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY target_id, region_id
                                 ORDER BY event_time DESC NULLS LAST, id DESC) AS rn
    FROM cur_detections) WHERE rn = 1
), pos AS (
  SELECT * FROM (
    SELECT unit_id, lat AS u_lat, lon AS u_lon,
           row_number() OVER (PARTITION BY unit_id ORDER BY event_time DESC NULLS LAST, id DESC) AS rn
    FROM cur_unit_status_updates WHERE unit_id IS NOT NULL) WHERE rn = 1
), base AS (
  SELECT d.id AS det_id, d.target_id, d.region_id, d.sensor_id, d.lat, d.lon, d.speed_kmh, d.confidence,
         d.event_time, t.iff_status AS t_iff, p.u_lat, p.u_lon
  FROM det d JOIN cur_targets t ON t.id = d.target_id
  LEFT JOIN cur_sensors s ON s.id = d.sensor_id
  LEFT JOIN pos p ON p.unit_id = s.unit_id
), wx AS (
  SELECT b.det_id, w.type AS w_type, w.intensity AS w_intensity,
         row_number() OVER (PARTITION BY b.det_id ORDER BY w.event_time DESC, w.id DESC) AS rn
  FROM base b JOIN cur_weather_events w ON w.region_id = b.region_id AND w.event_time <= b.event_time
), jam AS (
  SELECT b.det_id, c.effect AS j_effect,
         row_number() OVER (PARTITION BY b.det_id ORDER BY c.event_time DESC, c.id DESC) AS rn
  FROM base b JOIN cur_cyber_ew_events c ON c.target_sensor_id = b.sensor_id AND c.event_time <= b.event_time
), calc AS (
  SELECT b.*, wx.w_type, j.j_effect,
    CAST(b.confidence AS DECIMAL(12,4))
      * (1 - CASE WHEN wx.w_type IN ('fog', 'storm') THEN 0.3 * CAST(coalesce(wx.w_intensity, 0.0) AS DECIMAL(12,4))
                  ELSE 0.0 END
           - CASE WHEN j.j_effect = 'jammed' THEN 0.5 ELSE 0.0 END) AS adj,
    CASE WHEN b.u_lat IS NULL OR b.u_lon IS NULL OR b.lat IS NULL OR b.lon IS NULL THEN NULL ELSE
      2 * 6371.0 * asin(least(sqrt(
        pow(sin(radians(CAST(b.lat AS DOUBLE)) / 2 - radians(CAST(b.u_lat AS DOUBLE)) / 2), 2)
        + cos(radians(CAST(b.u_lat AS DOUBLE))) * cos(radians(CAST(b.lat AS DOUBLE)))
          * pow(sin((radians(CAST(b.lon AS DOUBLE)) - radians(CAST(b.u_lon AS DOUBLE))) / 2), 2)), 1.0)) END AS dist
  FROM base b
  LEFT JOIN wx ON wx.det_id = b.det_id AND wx.rn = 1
  LEFT JOIN jam j ON j.det_id = b.det_id AND j.rn = 1
)
SELECT target_id, region_id, t_iff AS iff_status,
       CAST(adj AS DECIMAL(19,4)) AS adjusted_confidence,
       CASE WHEN (speed_kmh > 500 OR t_iff = 'foe') AND adj > 0.8 THEN 'high' ELSE 'medium' END AS predicted_threat,
       coalesce(dist, 1e9) AS distance_km,
       CASE WHEN CAST(speed_kmh AS DOUBLE) > 0 AND dist IS NOT NULL THEN dist / CAST(speed_kmh AS DOUBLE) * 3600
            ELSE 1e9 END AS response_time_sec,
       date_trunc('millisecond', event_time) AS event_time
FROM calc""")


ALERTS_WITH_COMMANDS_SQL = with_current(
    ["alerts", "detections", "commands", "users"],
    """, cmd AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY event_time DESC NULLS LAST, id DESC) AS rn
    FROM cur_commands WHERE alert_id IS NOT NULL) WHERE rn = 1
)
SELECT a.id AS alert_id, a.detection_id, d.region_id, a.threat_level, c.id AS command_id,
       CASE WHEN u.role = 'commander' THEN c.action END AS action,
       u.id AS user_id,
       date_trunc('millisecond', greatest(a.created_at, c.event_time)) AS event_time
FROM cur_alerts a
JOIN cur_detections d ON d.id = a.detection_id
LEFT JOIN cmd c ON c.alert_id = a.id
LEFT JOIN cur_users u ON u.id = c.user_id
WHERE a.threat_level IN ('high', 'critical')""")


ENGAGEMENT_ANALYSIS_SQL = with_current(
    ["engagement_events", "weapons", "unit_status_updates", "regions", "weather_events", "sensors",
     "cyber_ew_events"],
    """, eng AS (
  SELECT e.id AS engagement_id, e.attacker_id, e.target_id, e.weapon_id, e.result, e.event_time, w.hit_probability
  FROM cur_engagement_events e JOIN cur_weapons w ON w.id = e.weapon_id
), st AS (
  SELECT * FROM (
    SELECT e.*, s.region_id,
           row_number() OVER (PARTITION BY e.engagement_id ORDER BY s.event_time DESC, s.id DESC) AS rn
    FROM eng e JOIN cur_unit_status_updates s
      ON s.unit_id = e.attacker_id AND s.event_time <= e.event_time
    WHERE s.region_id IN (SELECT id FROM cur_regions)) WHERE rn = 1
), wx AS (
  SELECT st.engagement_id, w.type AS w_type, w.intensity AS w_intensity,
         row_number() OVER (PARTITION BY st.engagement_id ORDER BY w.event_time DESC, w.id DESC) AS rn
  FROM st JOIN cur_weather_events w ON w.region_id = st.region_id AND w.event_time <= st.event_time
), jam AS (
  SELECT st.engagement_id, c.effect AS j_effect,
         row_number() OVER (PARTITION BY st.engagement_id ORDER BY c.event_time DESC, c.id DESC) AS rn
  FROM st JOIN cur_sensors s ON s.unit_id = st.attacker_id
  JOIN cur_cyber_ew_events c ON c.target_sensor_id = s.id AND c.event_time <= st.event_time
), calc AS (
  SELECT st.*, r.terrain_type, coalesce(wx.w_type = 'fog', false) AS fog,
         coalesce(j.j_effect = 'jammed', false) AS jammed, wx.w_intensity
  FROM st LEFT JOIN cur_regions r ON r.id = st.region_id
  LEFT JOIN wx ON wx.engagement_id = st.engagement_id AND wx.rn = 1
  LEFT JOIN jam j ON j.engagement_id = st.engagement_id AND j.rn = 1
)
SELECT engagement_id, attacker_id, target_id, weapon_id, region_id, result,
       CAST(CAST(hit_probability AS DECIMAL(12,4))
            * (1 - CASE WHEN fog THEN 0.2 * CAST(coalesce(w_intensity, 0.0) AS DECIMAL(12,4)) ELSE 0.0 END
                 - CASE WHEN jammed THEN 0.3 ELSE 0.0 END) AS DECIMAL(19,4)) AS adjusted_hit_probability,
       CAST((1 - CASE WHEN fog THEN 0.2 ELSE 0.0 END - CASE WHEN jammed THEN 0.3 ELSE 0.0 END)
            * CASE WHEN terrain_type = 'mountain' THEN 0.8 ELSE 1.0 END AS DECIMAL(19,4)) AS impact_factor,
       date_trunc('millisecond', event_time) AS event_time
FROM calc""")
