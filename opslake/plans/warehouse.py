"""Warehouse shapes, layer refresh, imports, registration, retention and loader jobs.

Every job takes ``(spark, root)`` with ``root`` the folder of feed tables.
Outputs go under the shared checkpoint folder and are read back, so what a
job returns is what it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake import specs
from opslake.plans import marts
from opslake.plans.cdc import feed
from opslake.plans.gold import current_tables
from opslake.operators.temporal import latest_per_key
from opslake.plans.silver import silver_split, write_silver
from opslake.session import checkpoint_root, work_path
from opslake.sources import lake, loader
from opslake.sources.changes import distinct_messages
from opslake.streaming.maintain import mart_history_rows

RETENTION_NOW = "2026-07-10T00:00:00Z"
RETENTION_DAYS = 30


def engagement_warehouse_rows(cur) -> DataFrame:
    """engagement_analysis in warehouse shape: attacker classification, ``timestamp``, ``month``."""
    ea = marts.build_mart("engagement_analysis", cur)
    units = cur["units"].select(F.col("id").alias("attacker_id"), "classification")
    return ea.join(units, "attacker_id", "left").select(
        "engagement_id", "attacker_id", "target_id", "weapon_id", "region_id", "result", "adjusted_hit_probability",
        "impact_factor", "classification", F.col("event_time").alias("timestamp"),
        (F.year("event_time") * 100 + F.month("event_time")).cast("int").alias("month"))


def alerts_warehouse_rows(cur) -> DataFrame:
    """alerts_with_commands in warehouse shape: target, message, status, classification, ``timestamp``."""
    awc = marts.build_mart("alerts_with_commands", cur)
    alerts = cur["alerts"].select(F.col("id").alias("alert_id"), F.col("msg").alias("message"), "status")
    det = cur["detections"].select(F.col("id").alias("detection_id"), F.col("target_id").alias("target_id"))
    targets = cur["targets"].select(F.col("id").alias("target_id"), "classification")
    out = awc.join(alerts, "alert_id", "left").join(det, "detection_id", "left").join(targets, "target_id", "left")
    return out.select("alert_id", "detection_id", "region_id", "threat_level", "command_id", "action", "user_id",
                      "target_id", "message", "status", "classification", F.col("event_time").alias("timestamp"))


def strength_warehouse_rows(cur) -> DataFrame:
    """effective_unit_strength in warehouse shape: the winning status, unit classification, ``timestamp``."""
    eus = marts.build_mart("effective_unit_strength", cur)
    status = latest_per_key(cur["unit_status_updates"].select("id", "unit_id", "region_id", "status", "event_time"),
                            ["unit_id", "region_id"]).select("unit_id", "region_id", "status")
    units = cur["units"].select(F.col("id").alias("unit_id"), "classification")
    out = eus.join(status, ["unit_id", "region_id"], "left").join(units, "unit_id", "left")
    return out.select("unit_id", "region_id", "weapon_id", "terrain_factor", "effective_range_km",
                      "adjusted_hit_probability", "attacking_strength", "status", "classification",
                      F.col("event_time").alias("timestamp"))


def threat_warehouse_rows(cur) -> DataFrame:
    """threat_assessment in warehouse shape: the winning detection, target classification, no distance."""
    ta = marts.build_mart("threat_assessment", cur)
    det = latest_per_key(cur["detections"].select("id", "target_id", "region_id", "event_time"),
                         ["target_id", "region_id"]).select("target_id", "region_id", F.col("id").alias("detection_id"))
    targets = cur["targets"].select(F.col("id").alias("target_id"), "classification")
    det = det.withColumnsRenamed({"target_id": "d_target", "region_id": "d_region"})
    won = (ta["target_id"] == det["d_target"]) & ta["region_id"].eqNullSafe(det["d_region"])
    out = ta.join(det, won, "left").join(targets, "target_id", "left")
    return out.select("target_id", "region_id", "detection_id", "iff_status", "adjusted_confidence",
                      "predicted_threat", "response_time_sec", "classification", F.col("event_time").alias("timestamp"))


def logistics_warehouse_rows(cur) -> DataFrame:
    """logistics_readiness in warehouse shape: no supply level, the flag as a decimal, unit classification."""
    lr = marts.build_mart("logistics_readiness", cur)
    units = cur["units"].select(F.col("id").alias("unit_id"), "classification")
    out = lr.join(units, "unit_id", "left")
    return out.select("unit_id", "region_id", "projected_supply",
                      F.col("resupply_feasibility").cast("decimal(19,4)").alias("resupply_feasibility"),
                      "classification", F.col("event_time").alias("timestamp"))


WAREHOUSE_SHAPES = {
    "effective_unit_strength": (strength_warehouse_rows, ["units", "unit_status_updates"],
                                ["region_id", "unit_id", "timestamp"]),
    "threat_assessment": (threat_warehouse_rows, ["targets", "detections"], ["region_id", "target_id", "timestamp"]),
    "alerts_with_commands": (alerts_warehouse_rows, ["alerts", "detections", "targets"],
                             ["region_id", "alert_id", "timestamp"]),
    "logistics_readiness": (logistics_warehouse_rows, ["units"], ["region_id", "unit_id", "timestamp"]),
    "engagement_analysis": (engagement_warehouse_rows, ["units"], ["region_id", "engagement_id", "timestamp"]),
}


def warehouse_job(spark: SparkSession, root: str, mart: str, out: str | None = None) -> DataFrame:
    """A mart in warehouse shape, written in monthly partitions sorted for regional reads, read back."""
    rows_of, extra, sort_cols = WAREHOUSE_SHAPES[mart]
    out = out or work_path(spark, "warehouse", mart)
    cur = current_tables(spark, root, sorted(set(marts.MART_INPUTS[mart]) | set(extra)))
    rows = rows_of(cur)
    lake.write_clustered(rows, out, "timestamp", sort_cols)
    return lake.read_clustered(spark, out).select(*rows.columns)


def warehouse_effective_unit_strength(spark: SparkSession, root: str) -> DataFrame:
    """Unit strength mart in warehouse shape with the status and classification of each unit."""
    return warehouse_job(spark, root, "effective_unit_strength")


def warehouse_threat_assessment(spark: SparkSession, root: str) -> DataFrame:
    """Threat mart in warehouse shape with the winning detection and the target's classification."""
    return warehouse_job(spark, root, "threat_assessment")


def warehouse_logistics_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Logistics mart in warehouse shape with the unit's classification."""
    return warehouse_job(spark, root, "logistics_readiness")


def warehouse_engagement_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Engagement mart in warehouse shape, written in monthly partitions sorted for regional reads."""
    return warehouse_job(spark, root, "engagement_analysis")


def warehouse_alerts_with_commands(spark: SparkSession, root: str) -> DataFrame:
    """Alert mart in warehouse shape, written in monthly partitions sorted by region, alert and time."""
    return warehouse_job(spark, root, "alerts_with_commands")


def register_lake_tables(spark: SparkSession, root: str, database: str = "bronze") -> DataFrame:
    """Create the lake database and one keyed table per source table if absent, fill new ones, and list all.

    A table without rows gets the current rows of its source table; one that
    has rows keeps them as they are.
    """
    listed = lake.register_tables(spark, database, f"{checkpoint_root(spark)}/opslake/lake/{database}.db")
    cur = current_tables(spark, root)
    for table in specs.SOURCE_TABLES:
        lake.fill_if_empty(cur[table], f"`{database}`.`{table}_iceberg`")
    return listed


def layer_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild in dependency order: bronze current tables, silver tables, all marts, warehouse tables.

    Returns one row per written table with its layer and row count.
    """
    out = out or work_path(spark, "refresh")
    cur = current_tables(spark, root)
    written = []
    for t in specs.SOURCE_TABLES:
        lake.write_layer(cur[t], f"{out}/bronze/{t}", "ingest_timestamp", ["domain", "target_domain"])
        written.append(("bronze", t, f"{out}/bronze/{t}"))
        accepted, rejected = silver_split(cur, t)
        write_silver(spark, accepted, rejected, t, f"{out}/silver/{t}")
        written.append(("silver", t, f"{out}/silver/{t}/accepted"))
        written.append(("silver_rejects", t, f"{out}/silver/{t}/rejected"))
    for name in marts.MARTS:
        path = f"{out}/marts/{name}"
        m = marts.build_mart(name, cur)
        lake.write_layer(m, path, "event_time", sort_cols=["region_id"])
        written.append(("gold", name, path))
    for name, (rows_of, _, sort_cols) in WAREHOUSE_SHAPES.items():
        lake.write_clustered(rows_of(cur), f"{out}/warehouse/{name}", "timestamp", sort_cols)
        written.append(("warehouse", name, f"{out}/warehouse/{name}"))
    parts = [spark.read.parquet(p).groupBy().count().select(F.lit(layer).alias("layer"),
                                                            F.lit(name).alias("table_name"),
                                                            F.col("count").alias("rows"))
             for layer, name, p in written]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def warehouse_import(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the marts, lay them out under ``marts/<table>/``, and import each file once into the warehouse.

    The import runs twice; the second run finds every file in the ledger and adds nothing.
    Returns per table the files and rows of each run.
    """
    out = out or work_path(spark, "import")
    cur = current_tables(spark, root, sorted({t for ts in marts.MART_INPUTS.values() for t in ts}))
    for name in marts.MARTS:
        lake.write_clustered(marts.build_mart(name, cur), f"{out}/marts/{name}", "event_time",
                             [*marts.MART_KEYS[name][:1], "event_time"])
    first = lake.import_marts(spark, f"{out}/marts", f"{out}/warehouse", f"{out}/ledger").withColumn("run", F.lit(1))
    second = lake.import_marts(spark, f"{out}/marts", f"{out}/warehouse", f"{out}/ledger").withColumn("run", F.lit(2))
    return first.unionByName(second)


def mart_history_retention(spark: SparkSession, root: str, now: str = RETENTION_NOW,
                           days: int = RETENTION_DAYS, out: str | None = None) -> DataFrame:
    """Mart history rows whose event time lies within ``days`` before ``now``; expired dates are pruned."""
    out = out or work_path(spark, "mart_history")
    rows = mart_history_rows(distinct_messages(feed(spark, root, "mart_upserts")))
    rows.write.mode("overwrite").partitionBy("mart", "event_date").parquet(out)
    hist = spark.read.parquet(out)
    kept = lake.apply_retention(hist, "event_timestamp", days, now, date_col="event_date")
    return kept.select("mart", "partition", "offset", "key", "event_timestamp")


def load_target_batches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Insert loader batches into the targets table, skipping rows whose id or designator is taken.

    ``out`` holds the table (``targets``), which starts with the current
    targets, and the reports of each load: the inserted requests, and the
    skipped ones with the key they hit. Loading the same batches again adds
    nothing. Returns the requests that this call inserted.
    """
    out = out or work_path(spark, "targets_load")
    table = f"{out}/targets"
    if not lake.path_exists(spark, table):
        current_tables(spark, root, ["targets"])["targets"].write.parquet(table)
    targets = spark.read.parquet(table)
    requests = feed(spark, root, "target_requests")
    inserted, skipped = loader.insert_ignore(targets.select("id", "target_id"), requests, ["batch_no", "seq"])
    load = uuid.uuid4().hex
    inserted.write.parquet(f"{out}/inserted/load={load}")
    skipped.write.parquet(f"{out}/skipped/load={load}")
    done = spark.read.schema(inserted.schema).parquet(f"{out}/inserted/load={load}")
    done.select(*targets.columns).write.mode("append").parquet(table)
    return done.select(*requests.columns)


def apply_insert_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Loader rows with omitted id and ingest time filled as the targets table's defaults would."""
    requests = feed(spark, root, "target_requests")
    return loader.apply_defaults(requests, ["batch_no", "seq"])
