"""Supply forecasting and multi-sensor track fusion over the current tables.

Both are aggregations Spark combines map-side, keyed so that a unit or a
target holding a large share of all rows still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.operators.relational import level_rank
from opslake.plans.gold import current_tables

FORECAST_HORIZON_HOURS = 24
TRACK_WINDOW = "1 hour"


def supply_forecast(supply: DataFrame, horizon_hours: int = FORECAST_HORIZON_HOURS) -> DataFrame:
    """Per unit, a least-squares trend of supply level over time, extrapolated ``horizon_hours`` past the last report.

    A unit with one report (or all reports at one instant) has no trend; its
    forecast is its last level. ``hours_to_empty`` is when the trend reaches
    zero, for falling trends only.
    """
    rows = supply.where(F.col("unit_id").isNotNull() & F.col("supply_level").isNotNull()
                        & F.col("event_time").isNotNull())
    hours = F.unix_seconds("event_time") / 3600.0
    level = F.col("supply_level").cast("double")
    trend = rows.groupBy("unit_id").agg(
        F.count("*").alias("reports"),
        F.max("event_time").alias("last_time"),
        F.max_by(F.col("supply_level"), F.struct("event_time", "id")).alias("last_level"),
        F.regr_slope(level, hours).alias("slope_per_hour"),
        F.regr_intercept(level, hours).alias("intercept"))
    last_h = F.unix_seconds("last_time") / 3600.0
    fitted_now = F.col("intercept") + F.col("slope_per_hour") * last_h
    forecast = F.when(F.col("slope_per_hour").isNull(), F.col("last_level").cast("double")).otherwise(
        fitted_now + F.col("slope_per_hour") * horizon_hours)
    to_empty = F.when(F.col("slope_per_hour") < 0, F.try_divide(-fitted_now, F.col("slope_per_hour")))
    return trend.select(
        "unit_id", "reports", "last_time", "last_level", "slope_per_hour",
        (F.col("last_time") + F.expr(f"INTERVAL {horizon_hours} HOURS")).alias("forecast_time"),
        forecast.alias("forecast_level"),
        F.when(to_empty < 0, F.lit(0.0)).otherwise(to_empty).alias("hours_to_empty"))


def fuse_tracks(detections: DataFrame, window: str = TRACK_WINDOW) -> DataFrame:
    """Detections of one target in one time window fused into a track.

    Position is the confidence-weighted mean; fused confidence is the chance
    that at least one report is right, 1 - prod(1 - confidence), with
    confidences clipped to [0, 1]; the threat level is the highest by
    declared order.
    """
    d = detections.where(F.col("target_id").isNotNull() & F.col("event_time").isNotNull())
    conf = F.least(F.greatest(F.coalesce(F.col("confidence").cast("double"), F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
    weight = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), conf)
    miss = F.when(conf >= 1.0, F.lit(None)).otherwise(F.log1p(-conf))
    g = d.groupBy("target_id", F.window("event_time", window).alias("w")).agg(
        F.count("*").alias("detections"),
        F.countDistinct("sensor_id").alias("sensors"),
        F.array_sort(F.collect_set("target_domain")).alias("domains"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.try_divide(F.sum(weight * F.col("lat").cast("double")), F.sum(weight)).alias("lat"),
        F.try_divide(F.sum(weight * F.col("lon").cast("double")), F.sum(weight)).alias("lon"),
        F.sum(miss).alias("__log_miss"),
        F.max((conf >= 1.0).cast("int")).alias("__certain"),
        F.max(level_rank("threat_level", "threat_level")).alias("__level"))
    levels = F.array(*[F.lit(x) for x in ["low", "medium", "high", "critical"]])
    return g.select(
        F.sha2(F.concat_ws("|", "target_id", F.col("w.start").cast("string")), 256).substr(1, 32).alias("track_id"),
        "target_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "detections", "sensors", "domains", "first_time", "last_time", "lat", "lon",
        F.when(F.col("__certain") == 1, F.lit(1.0)).otherwise(1.0 - F.exp(F.coalesce("__log_miss", F.lit(0.0))))
        .alias("fused_confidence"),
        F.element_at(levels, F.col("__level")).alias("threat_level"),
        (F.col("sensors") > 1).alias("multi_sensor"))


def logistics_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast each unit's supply level a day past its last report from its supply history."""
    return supply_forecast(current_tables(spark, root, ["supply_status"])["supply_status"])


def track_fusion(spark: SparkSession, root: str) -> DataFrame:
    """Fuse detections of the same target from different sensors and domains into tracks."""
    return fuse_tracks(current_tables(spark, root, ["detections"])["detections"])
