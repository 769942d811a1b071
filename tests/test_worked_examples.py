"""Hand-computed cases of the mart formulas on tiny built tables."""

import random
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

from opslake.plans import marts
from tests.tables import BASE, tables

EARLY = BASE - timedelta(hours=1)


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def strength_tables(spark, weather=None):
    return tables(
        spark,
        regions=[{"id": "r1", "terrain_type": "mountain"}],
        units=[{"id": "u1"}],
        weapons=[{"id": "w1", "unit_id": "u1", "range_km": 100, "hit_probability": 0.8}],
        unit_status_updates=[{"id": "s1", "unit_id": "u1", "region_id": "r1", "health_percent": 50,
                              "event_time": BASE}],
        weather_events=weather or [],
    )


def test_strength_with_fog(spark):
    t = strength_tables(spark, [{"id": "x1", "region_id": "r1", "type": "fog", "intensity": 0.5,
                                 "wind_speed_kmh": 20, "precipitation_mm": 2, "event_time": EARLY}])
    r = one(marts.effective_unit_strength(t))
    assert (r.terrain_factor, r.effective_range_km, r.adjusted_hit_probability, r.attacking_strength) == (
        Decimal("0.8"), Decimal("78.4"), Decimal("0.48"), Decimal("0.24"))


def test_strength_without_weather(spark):
    r = one(marts.effective_unit_strength(strength_tables(spark)))
    assert (r.effective_range_km, r.adjusted_hit_probability, r.attacking_strength) == (
        Decimal("80"), Decimal("0.8"), Decimal("0.4"))


def test_strength_heavy_rain_goes_negative(spark):
    t = strength_tables(spark, [{"id": "x1", "region_id": "r1", "type": "rain", "intensity": 0.5,
                                 "wind_speed_kmh": 0, "precipitation_mm": 20, "event_time": EARLY}])
    r = one(marts.effective_unit_strength(t))
    assert (r.adjusted_hit_probability, r.attacking_strength) == (Decimal("-1.6"), Decimal("-0.8"))


def threat_tables(spark, conf=0.9, iff="foe", weather=None, jam=None, speed=100, unit_pos=True):
    return tables(
        spark,
        targets=[{"id": "t1", "iff_status": iff}],
        sensors=[{"id": "sn1", "unit_id": "u1"}],
        detections=[{"id": "d1", "sensor_id": "sn1", "target_id": "t1", "region_id": "r1", "lat": 0, "lon": 1,
                     "speed_kmh": speed, "confidence": conf, "event_time": BASE}],
        unit_status_updates=[{"id": "s1", "unit_id": "u1", "region_id": "r1", "lat": 0, "lon": 0,
                              "event_time": BASE}] if unit_pos else [],
        weather_events=weather or [],
        cyber_ew_events=jam or [],
    )


def test_threat_storm_and_jamming(spark):
    t = threat_tables(spark, weather=[{"id": "x1", "region_id": "r1", "type": "storm", "intensity": 0.5,
                                       "event_time": EARLY}],
                      jam=[{"id": "c1", "target_sensor_id": "sn1", "effect": "jammed", "event_time": EARLY}])
    r = one(marts.threat_assessment(t))
    assert (r.adjusted_confidence, r.predicted_threat) == (Decimal("0.315"), "medium")


def test_threat_label_threshold(spark):
    assert one(marts.threat_assessment(threat_tables(spark, conf=0.9))).predicted_threat == "high"
    assert one(marts.threat_assessment(threat_tables(spark, conf=0.8))).predicted_threat == "medium"


def test_threat_distance_and_response(spark):
    r = one(marts.threat_assessment(threat_tables(spark, speed=600)))
    assert round(r.distance_km, 4) == 111.1949
    assert round(r.response_time_sec, 4) == 667.1696


def test_threat_unknown_position(spark):
    r = one(marts.threat_assessment(threat_tables(spark, speed=600, unit_pos=False)))
    assert (r.distance_km, r.response_time_sec) == (1e9, 1e9)


def alert_tables(spark, alerts, commands=(), users=()):
    return tables(spark, alerts=alerts, detections=[{"id": "d1", "region_id": "r1"}], commands=list(commands),
                  users=list(users))


def test_alert_levels_by_enum_order(spark):
    alerts = [{"id": f"a{i}", "detection_id": "d1", "threat_level": lvl, "created_at": BASE}
              for i, lvl in enumerate(["low", "medium", "high", "critical"])]
    got = {r.threat_level for r in marts.alerts_with_commands(alert_tables(spark, alerts)).collect()}
    assert got == {"high", "critical"}


def test_alert_without_command(spark):
    r = one(marts.alerts_with_commands(alert_tables(
        spark, [{"id": "a1", "detection_id": "d1", "threat_level": "high", "created_at": BASE}])))
    assert (r.command_id, r.action, r.user_id, r.event_time) == (None, None, None, BASE)


def test_alert_latest_command_by_analyst_is_masked(spark):
    r = one(marts.alerts_with_commands(alert_tables(
        spark, [{"id": "a1", "detection_id": "d1", "threat_level": "high", "created_at": BASE}],
        commands=[{"id": "c1", "alert_id": "a1", "user_id": "p1", "action": "Retreat", "event_time": EARLY},
                  {"id": "c2", "alert_id": "a1", "user_id": "p2", "action": "Recon area",
                   "event_time": BASE + timedelta(minutes=5)}],
        users=[{"id": "p1", "role": "commander"}, {"id": "p2", "role": "analyst"}])))
    assert (r.command_id, r.action, r.user_id, r.event_time) == ("c2", None, "p2", BASE + timedelta(minutes=5))


def logistics_tables(spark, weather=None):
    return tables(
        spark,
        regions=[{"id": "r1", "terrain_type": "mountain"}],
        supply_status=[{"id": "p1", "unit_id": "u1", "region_id": "r9", "supply_level": 80, "event_time": BASE}],
        unit_status_updates=[{"id": "s1", "unit_id": "u1", "region_id": "r1", "event_time": EARLY}],
        weather_events=weather or [],
    )


def test_logistics_storm(spark):
    for wind, feasible in (("50", 1), ("50.0001", 0)):
        t = logistics_tables(spark, [{"id": "x1", "region_id": "r1", "type": "storm", "intensity": 0.5,
                                      "wind_speed_kmh": Decimal(wind), "precipitation_mm": 10, "event_time": EARLY}])
        r = one(marts.logistics_readiness(t))
        assert (r.projected_supply, r.resupply_feasibility, r.event_time) == (Decimal("66"), feasible, BASE)


def test_logistics_no_weather(spark):
    r = one(marts.logistics_readiness(logistics_tables(spark)))
    assert (r.projected_supply, r.resupply_feasibility, r.event_time) == (Decimal("80"), 1, BASE)


def engagement_tables(spark, status_time):
    return tables(
        spark,
        regions=[{"id": "r1", "terrain_type": "mountain"}],
        weapons=[{"id": "w1", "unit_id": "u1", "hit_probability": 0.8}],
        sensors=[{"id": "sn1", "unit_id": "u1"}],
        engagement_events=[{"id": "e1", "attacker_id": "u1", "weapon_id": "w1", "event_time": BASE}],
        unit_status_updates=[{"id": "s1", "unit_id": "u1", "region_id": "r1", "event_time": status_time}],
        weather_events=[{"id": "x1", "region_id": "r1", "type": "fog", "intensity": 0.5, "event_time": EARLY}],
        cyber_ew_events=[{"id": "c1", "target_sensor_id": "sn1", "effect": "jammed", "event_time": EARLY}],
    )


def test_engagement_fog_jamming_mountain(spark):
    r = one(marts.engagement_analysis(engagement_tables(spark, EARLY)))
    assert (r.adjusted_hit_probability, r.impact_factor) == (Decimal("0.48"), Decimal("0.4"))


def test_engagement_without_earlier_status_is_dropped(spark):
    assert marts.engagement_analysis(engagement_tables(spark, BASE + timedelta(minutes=1))).count() == 0


def test_compat_gives_legacy_semantics(spark):
    r = one(marts.threat_assessment(threat_tables(spark, speed=600, unit_pos=False), compat=True))
    assert r.response_time_sec == 6e9
    alerts = [{"id": f"a{i}", "detection_id": "d1", "threat_level": lvl, "created_at": BASE}
              for i, lvl in enumerate(["low", "medium", "high", "critical"])]
    got = {r.threat_level for r in marts.alerts_with_commands(alert_tables(spark, alerts), compat=True).collect()}
    assert got == {"low", "medium", "high"}
    r = one(marts.alerts_with_commands(alert_tables(
        spark, [{"id": "a1", "detection_id": "d1", "threat_level": "high", "created_at": BASE}]), compat=True))
    assert r.event_time is None
    assert one(marts.logistics_readiness(logistics_tables(spark), compat=True)).event_time is None
    r = one(marts.engagement_analysis(engagement_tables(spark, EARLY), compat=True))
    assert (r.adjusted_hit_probability, r.impact_factor) == (Decimal("0.72"), Decimal("0.64"))


def test_a_huge_reading_counts_and_spares_other_rows(spark):
    t = strength_tables(spark)
    t["weapons"] = tables(spark, weapons=[
        {"id": "w1", "unit_id": "u1", "range_km": 150_000_000, "hit_probability": 0.8},
        {"id": "w2", "unit_id": "u1", "range_km": 100, "hit_probability": 0.8}])["weapons"]
    found = {r.weapon_id: r.effective_range_km for r in marts.effective_unit_strength(t).collect()}
    assert found == {"w1": Decimal("120000000"), "w2": Decimal("80")}


def test_products_of_any_readings_are_exact(spark):
    """Against decimals without a limit of digits, over the whole range of the readings."""
    rng = random.Random(7)

    def reading():
        return Decimal(rng.randrange(10 ** rng.randint(1, 19))).scaleb(-4) * rng.choice([1, 1, -1])

    units = [f"u{i}" for i in range(300)]
    values = {u: (reading(), reading(), reading()) for u in units}
    t = tables(
        spark,
        regions=[{"id": u} for u in units],
        units=[{"id": u} for u in units],
        weapons=[{"id": u, "unit_id": u, "range_km": 1, "hit_probability": values[u][0]} for u in units],
        unit_status_updates=[{"id": u, "unit_id": u, "region_id": u, "health_percent": values[u][1],
                              "event_time": BASE} for u in units],
        weather_events=[{"id": u, "region_id": u, "type": "rain", "precipitation_mm": values[u][2],
                         "event_time": EARLY} for u in units],
    )

    def measure(x):
        with localcontext(prec=100):
            x = x.quantize(Decimal("0.0001"), ROUND_HALF_UP)
        return x if abs(x) < 10 ** 15 else None

    rows = marts.effective_unit_strength(t).collect()
    assert len(rows) == len(units)
    for r in rows:
        hit, health, rain = values[r.unit_id]
        with localcontext(prec=100):
            aimed = hit * (1 - Decimal("0.15") * rain)
            strength = aimed * health * Decimal("0.01")
        assert (r.adjusted_hit_probability, r.attacking_strength) == (measure(aimed), measure(strength))
