"""Batch change-data jobs: decode, route, snapshot, diff, current state, audits.

Every job takes ``(spark, root)`` with ``root`` the folder of feed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslake import specs
from opslake.operators.changelog import CurrentTables
from opslake.plans import marts
from opslake.plans.gold import current_tables
from opslake.session import use_utc, work_path
from opslake.sources import upserts
from opslake.sources.changes import (
    capture_messages,
    decode_envelope,
    distinct_messages,
    image_column,
    quarantine_reason,
    read_table,
    table_name,
    typed_image,
)

DETECTION_CHANGE_COLUMNS = ["id", "sensor_id", "target_id", "region_id", "lat", "lon", "speed_kmh", "heading_deg",
                            "confidence", "threat_level", "event_time", "ingest_timestamp"]
DIFF_CUTOFF = "2026-06-16T00:00:00Z"


def feed(spark: SparkSession, root: str, name: str = "change_events") -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def decode_changes(messages: DataFrame, table: str, columns: list[str] | None = None,
                   quarantine_path: str | None = None) -> DataFrame:
    """Typed change rows of one table: partition, offset, op, ts_ms and the image fields.

    Values that are not valid JSON are written to ``quarantine_path`` (with
    topic, partition and offset) instead of the output.
    """
    m = decode_envelope(distinct_messages(capture_messages(messages, [table])))
    if quarantine_path:
        (m.where(~F.col("valid_json")).select("topic", "partition", "offset", "key", "value", "ts")
         .write.mode("append").parquet(quarantine_path))
    ok = m.where(F.col("valid_json") & F.col("env.op").isin("c", "r", "u", "d")).select(
        "partition", "offset", F.col("env.op").alias("op"), F.col("env.ts_ms").alias("ts_ms"),
        image_column().alias("image"))
    typed = typed_image(ok, table, keep=["partition", "offset", "op", "ts_ms"])
    cols = columns or specs.spec(table).column_names
    return typed.select("partition", "offset", "op", "ts_ms", *cols)


def decode_detection_changes(spark: SparkSession, root: str) -> DataFrame:
    """Detection change messages decoded into typed rows; invalid JSON goes to a quarantine table."""
    return decode_changes(feed(spark, root), "detections", DETECTION_CHANGE_COLUMNS,
                          quarantine_path=work_path(spark, "quarantine", "detections"))


def route_changes(spark: SparkSession, root: str, include: tuple[str, ...] = ("detections", "alerts", "commands"),
                  out: str | None = None) -> DataFrame:
    """Change messages of the listed tables, written to one folder per topic and read back."""
    out = out or work_path(spark, "routed")
    topics = [upserts.route_topic(t) for t in include]
    m = distinct_messages(feed(spark, root).where(F.col("topic").isin(topics)))
    m.select("topic", "partition", "offset", "key", "value").write.mode("overwrite").partitionBy("topic").parquet(out)
    routed = spark.read.parquet(out)
    return routed.select(table_name(F.col("topic")).alias("table_name"), "partition", "offset", "key", "value")


def snapshot_regions(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot events (op 'r') for every current region."""
    cur = current_tables(spark, root, ["regions"])
    return upserts.snapshot_changes(cur["regions"], "regions")


def _state_at(spark: SparkSession, root: str, cutoff: str | None, tables: list[str]) -> CurrentTables:
    m = feed(spark, root)
    if cutoff:
        m = m.where(F.col("ts") <= F.lit(cutoff).cast("timestamp"))
    return CurrentTables.from_messages(spark, m, tables)


def diff_unit_changes(spark: SparkSession, root: str, cutoff: str = DIFF_CUTOFF) -> DataFrame:
    """Insert, update and delete events turning the units table at ``cutoff`` into its current state."""
    old = _state_at(spark, root, cutoff, ["units"])["units"]
    new = _state_at(spark, root, None, ["units"])["units"]
    return upserts.diff_to_changes(old, new, "units")


def current_units(spark: SparkSession, root: str) -> DataFrame:
    """Current units with the offset of each row's winning change."""
    return current_tables(spark, root, ["units"]).table("units", with_offset=True)


def current_commands(spark: SparkSession, root: str) -> DataFrame:
    """Current commands: deletes remove rows, re-inserts bring them back."""
    return current_tables(spark, root, ["commands"])["commands"]


def mart_upsert_diff(spark: SparkSession, root: str, cutoff: str = DIFF_CUTOFF,
                     mart: str = "logistics_readiness", out: str | None = None) -> DataFrame:
    """Upserts and deletes that bring a mart from its state at ``cutoff`` to its current state.

    The messages (``key`` JSON of the mart key, ``value`` JSON of the row or
    NULL for a removed key) are published to the mart's topic folder
    ``<out>/gold.<mart>`` and read back.
    """
    out = out or work_path(spark, "published")
    inputs = marts.MART_INPUTS[mart]
    old = marts.build_mart(mart, _state_at(spark, root, cutoff, inputs))
    new = marts.build_mart(mart, _state_at(spark, root, None, inputs))
    key = marts.MART_KEYS[mart]
    msgs = upserts.write_upserts(upserts.mart_changes(old, new, key), key)
    topic = f"{out}/gold.{mart}"
    msgs.select(*key, "key", "value").write.mode("overwrite").parquet(topic)
    return spark.read.parquet(topic).select(*key, "value")


LOGISTICS_VALUE = T.StructType([
    T.StructField("unit_id", T.StringType()), T.StructField("region_id", T.StringType()),
    T.StructField("supply_level", T.DecimalType(19, 4)), T.StructField("projected_supply", T.DecimalType(19, 4)),
    T.StructField("resupply_feasibility", T.IntegerType()), T.StructField("event_time", T.TimestampType()),
])
ALERTS_VALUE = T.StructType([
    *[T.StructField(c, T.StringType()) for c in ["alert_id", "detection_id", "region_id", "threat_level",
                                                  "command_id", "action", "user_id"]],
    T.StructField("event_time", T.TimestampType()),
])


def current_logistics_mart(spark: SparkSession, root: str) -> DataFrame:
    """The logistics mart rebuilt from its published upsert topic."""
    return upserts.compact_upserts(feed(spark, root, "mart_upserts"), "gold.logistics_readiness", LOGISTICS_VALUE,
                                   ["unit_id", "region_id"], ["event_time"])


def current_alerts_mart(spark: SparkSession, root: str) -> DataFrame:
    """The alert mart rebuilt from its published upsert topic."""
    return upserts.compact_upserts(feed(spark, root, "mart_upserts"), "gold.alerts_with_commands", ALERTS_VALUE,
                                   ["alert_id"], ["event_time"])


def change_feed_audit(spark: SparkSession, root: str) -> DataFrame:
    """Message counts per topic and operation, with distinct keys and time range."""
    m = decode_envelope(distinct_messages(feed(spark, root)))
    op = F.when(~F.col("valid_json"), F.lit("invalid")).otherwise(F.col("env.op"))
    per_key = m.groupBy("topic", op.alias("op"), "key").agg(
        F.count("*").alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return per_key.groupBy("topic", "op").agg(
        F.sum("n").cast("bigint").alias("messages"), F.count("key").cast("bigint").alias("distinct_keys"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def quarantine_bad_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Capture messages that cannot be applied, with the first reason; also written, value included."""
    out = out or work_path(spark, "quarantine")
    m = decode_envelope(distinct_messages(capture_messages(feed(spark, root))))
    bad = m.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())
    bad.select("topic", "partition", "offset", "key", "value", "ts", "reason").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("topic", "partition", "offset", "key", "reason")
