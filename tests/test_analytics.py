"""Supply forecasting and track fusion against hand-computed answers."""

from datetime import timedelta

import pytest

from opslake.plans.analytics import fuse_tracks, supply_forecast
from tests.tables import BASE, table


def test_linear_supply_trend(spark):
    rows = [{"id": f"s{i}", "unit_id": "u1", "supply_level": 90 - 2 * i, "event_time": BASE + timedelta(hours=i)}
            for i in range(4)]
    rows += [{"id": "t1", "unit_id": "u2", "supply_level": 40, "event_time": BASE},
             {"id": "t2", "unit_id": None, "supply_level": 10, "event_time": BASE},
             {"id": "t3", "unit_id": "u3", "supply_level": None, "event_time": BASE}]
    got = {r.unit_id: r for r in supply_forecast(table(spark, "supply_status", rows), horizon_hours=10).collect()}
    assert set(got) == {"u1", "u2"}
    u1 = got["u1"]
    assert u1.reports == 4 and u1.slope_per_hour == pytest.approx(-2.0)
    assert u1.forecast_level == pytest.approx(84 - 20)
    assert u1.hours_to_empty == pytest.approx(42.0)
    assert got["u2"].slope_per_hour is None and got["u2"].forecast_level == 40.0


def test_fused_track_of_two_sensors(spark):
    rows = [
        {"id": "d1", "sensor_id": "a", "target_id": "t1", "target_domain": "air", "lat": 10, "lon": 20,
         "confidence": 0.5, "threat_level": "high", "event_time": BASE},
        {"id": "d2", "sensor_id": "b", "target_id": "t1", "target_domain": "sea", "lat": 20, "lon": 40,
         "confidence": 0.5, "threat_level": "critical", "event_time": BASE + timedelta(minutes=20)},
        {"id": "d3", "sensor_id": "a", "target_id": "t1", "target_domain": "air", "lat": 0, "lon": 0,
         "confidence": 0.9, "threat_level": "low", "event_time": BASE + timedelta(hours=2)},
        {"id": "d4", "sensor_id": "a", "target_id": None, "event_time": BASE},
    ]
    tracks = sorted(fuse_tracks(table(spark, "detections", rows), "1 hour").collect(), key=lambda r: r.first_time)
    assert len(tracks) == 2
    t = tracks[0]
    assert (t.detections, t.sensors, t.domains, t.threat_level, t.multi_sensor) == (2, 2, ["air", "sea"],
                                                                                    "critical", True)
    assert (t.lat, t.lon) == (pytest.approx(15.0), pytest.approx(30.0))
    assert t.fused_confidence == pytest.approx(0.75)
    assert tracks[1].multi_sensor is False and tracks[1].fused_confidence == pytest.approx(0.9)
