"""Silver layer and data-quality reports over the current source tables.

Silver tables are validated copies: labels standardized, text cleaned,
headings wrapped, ``src`` and ingest time dropped (dimensions keep the
winning row's ingest time as ``update_timestamp``). Rows failing a rule go to
a rejects table with every failed rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslake import specs
from opslake.functions import normalize_heading
from opslake.operators import quality as q
from opslake.operators.changelog import CurrentTables
from opslake.plans.cdc import feed
from opslake.plans.gold import current_tables
from opslake.session import work_path
from opslake.sources.changes import capture_messages, decode_envelope, distinct_messages, typed_image

# How each silver table is laid out on disk.
SILVER_PARTITIONS: dict[str, list[tuple[str, str]]] = {
    "detections": [("event_date", "event_time"), ("target_domain", "")],
    "regions": [("update_date", "update_timestamp")],
    "units": [("update_date", "update_timestamp"), ("domain", "")],
    "weather_events": [("event_date", "event_time")],
    "unit_status_updates": [("event_date", "event_time")],
    "supply_status": [("event_date", "event_time")],
    "alerts": [("created_date", "created_at")],
    "commands": [("event_date", "event_time")],
    "targets": [("update_date", "update_timestamp"), ("domain", "")],
    "users": [("update_date", "update_timestamp")],
    "weapons": [("update_date", "update_timestamp"), ("effective_domain", "")],
    "sensors": [("update_date", "update_timestamp")],
    "cyber_ew_events": [("event_date", "event_time"), ("impact_domain", "")],
    "engagement_events": [("event_date", "event_time")],
    "roe_updates": [("event_date", "event_time")],
}


def _parents(table: str) -> list[str]:
    return sorted({p for _, p in specs.spec(table).references})


def silver_split(cur: CurrentTables, table: str) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) for one table from current tables."""
    parents = {p: cur[p] for p in _parents(table)}
    return q.split_silver(cur[table], table, parents, keep=lambda df: stored_rows(df, table))


def stored_rows(df: DataFrame, name: str) -> DataFrame:
    """Write rows once to the shared folder and read them back, so that several outputs can use them."""
    path = work_path(df.sparkSession, "checked", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def silver_schema(cur: CurrentTables, table: str) -> T.StructType:
    accepted, _ = silver_split(cur, table)
    return accepted.schema


def write_silver(spark: SparkSession, accepted: DataFrame, rejected: DataFrame, table: str, out: str) -> DataFrame:
    """Write accepted rows partitioned by the table's layout and rejects beside them; read accepted back.

    Both come from one checked table, see ``silver_split``.
    """
    layout = SILVER_PARTITIONS.get(table, [])
    cols = accepted.columns
    df = accepted
    part_cols = []
    for name, time_col in layout:
        if time_col:
            df = df.withColumn(name, F.to_date(time_col))
        part_cols.append(name if time_col else f"__p_{name}")
        if not time_col:
            df = df.withColumn(f"__p_{name}", F.col(name))
    writer = df.write.mode("overwrite")
    if part_cols:
        writer = writer.partitionBy(*part_cols)
    writer.parquet(f"{out}/accepted")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    schema = T.StructType(list(accepted.schema.fields) + [
        T.StructField(p, T.DateType() if not p.startswith("__p_") else accepted.schema[p[4:]].dataType)
        for p in part_cols])
    return spark.read.schema(schema).parquet(f"{out}/accepted").select(*cols)


def silver_job(spark: SparkSession, root: str, table: str) -> DataFrame:
    cur = current_tables(spark, root, [table] + _parents(table))
    accepted, rejected = silver_split(cur, table)
    return write_silver(spark, accepted, rejected, table, work_path(spark, "silver", table))


def silver_detections(spark: SparkSession, root: str) -> DataFrame:
    """Validated detections (ranges, labels, references; headings wrapped into [0, 360))."""
    return silver_job(spark, root, "detections")


def silver_regions(spark: SparkSession, root: str) -> DataFrame:
    """Validated regions with standardized terrain and classification labels."""
    return silver_job(spark, root, "regions")


def silver_units(spark: SparkSession, root: str) -> DataFrame:
    """Validated units with cleaned callsigns and standardized labels."""
    return silver_job(spark, root, "units")


def silver_weather_events(spark: SparkSession, root: str) -> DataFrame:
    """Validated weather events."""
    return silver_job(spark, root, "weather_events")


def silver_unit_status_updates(spark: SparkSession, root: str) -> DataFrame:
    """Validated unit status reports."""
    return silver_job(spark, root, "unit_status_updates")


def silver_supply_status(spark: SparkSession, root: str) -> DataFrame:
    """Validated supply reports."""
    return silver_job(spark, root, "supply_status")


def silver_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Validated alerts with standardized status and threat level."""
    return silver_job(spark, root, "alerts")


def silver_commands(spark: SparkSession, root: str) -> DataFrame:
    """Validated commands with canonical action labels."""
    return silver_job(spark, root, "commands")


def silver_targets(spark: SparkSession, root: str) -> DataFrame:
    """Validated targets with standardized labels; targets that share a designator are all rejected."""
    return silver_job(spark, root, "targets")


def silver_users(spark: SparkSession, root: str) -> DataFrame:
    """Validated users with standardized role and classification; users that share a name are all rejected."""
    return silver_job(spark, root, "users")


def silver_weapons(spark: SparkSession, root: str) -> DataFrame:
    """Validated weapons: hit probability, range, domain and owning unit."""
    return silver_job(spark, root, "weapons")


def silver_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Validated sensors with standardized type and status, and a known owning unit."""
    return silver_job(spark, root, "sensors")


def silver_cyber_ew_events(spark: SparkSession, root: str) -> DataFrame:
    """Validated electronic-warfare events without the unused track column."""
    return silver_job(spark, root, "cyber_ew_events")


def silver_engagement_events(spark: SparkSession, root: str) -> DataFrame:
    """Validated engagements with known attacker, target and weapon."""
    return silver_job(spark, root, "engagement_events")


def silver_roe_updates(spark: SparkSession, root: str) -> DataFrame:
    """Validated rules-of-engagement updates with their rule names as a list."""
    return silver_job(spark, root, "roe_updates")


def silver_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rows of all 15 tables that fail validation, each with every failed rule."""
    cur = current_tables(spark, root)
    parts = []
    for t in specs.SOURCE_TABLES:
        _, rejected = q.split_silver(cur[t], t, {p: cur[p] for p in _parents(t)})
        parts.append(stored_rows(rejected, t))  # accepted rows are of no use here and never stored
    return reduce(DataFrame.unionByName, parts)


def range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every current measure outside its designed range, by table, row and column."""
    tables = [t for t in specs.SOURCE_TABLES if specs.spec(t).ranges]
    cur = current_tables(spark, root, tables)
    parts = []
    for t in tables:
        checks = F.array(*[F.struct(F.lit(r.column).alias("column_name"),
                                    F.col(r.column).cast("decimal(19,8)").alias("value"),
                                    q.range_broken(r.column, r).alias("broken"))
                           for r in specs.spec(t).ranges])
        parts.append(cur[t].select(F.lit(t).alias("source_table"), "id", F.explode(checks).alias("c"))
                     .where(F.col("c.broken")).select("source_table", "id", "c.column_name", "c.value"))
    return reduce(DataFrame.unionByName, parts)


def label_violations(spark: SparkSession, root: str) -> DataFrame:
    """Enum and vocabulary labels not in canonical form, with the standardized label where one exists."""
    tables = [t for t in specs.SOURCE_TABLES if specs.spec(t).enums or specs.spec(t).vocab]
    cur = current_tables(spark, root, tables)
    parts = []
    for t in tables:
        s = specs.spec(t)
        label_sets = {**{c: specs.ENUMS[e] for c, e in s.enums.items()}, **s.vocab}
        checks = F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
            F.when(q.standardize(c).isin(labels), q.standardize(c)).alias("standard_value"),
            (F.col(c).isNotNull() & ~F.col(c).isin(labels)).alias("bad")) for c, labels in label_sets.items()])
        parts.append(cur[t].select(F.lit(t).alias("source_table"), "id", F.explode(checks).alias("c"))
                     .where(F.col("c.bad"))
                     .select("source_table", "id", "c.column_name", "c.raw_value", "c.standard_value"))
    return reduce(DataFrame.unionByName, parts)


def key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Target ids and designators claimed by more than one record across the table and pending batches."""
    cur = current_tables(spark, root, ["targets"])
    requests = feed(spark, root, "target_requests").dropDuplicates(["batch_no", "seq"])
    records = cur["targets"].select("id", "target_id").unionByName(requests.select("id", "target_id"))
    return q.key_conflicts(records, ["id", "target_id"])


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Foreign-key values of current rows that match no current parent, for all declared references."""
    cur = current_tables(spark, root)
    parts = []
    for child, col, parent in specs.FOREIGN_KEYS:
        ids = cur[parent].select(F.col("id").alias("__pid"))
        rows = cur[child].where(F.col(col).isNotNull()).select("id", F.col(col).alias("value"))
        parts.append(rows.join(ids, rows["value"] == ids["__pid"], "left_anti")
                     .select(F.lit(child).alias("child_table"), "id", F.lit(col).alias("column_name"), "value"))
    return reduce(DataFrame.unionByName, parts)


def roe_rule_list(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed rule of each rules-of-engagement update, with validity and whether it is known."""
    cur = current_tables(spark, root, ["roe_updates"])
    valid, names = q.rules_parse("rules")
    roe = cur["roe_updates"].select("id", "event_time", valid.alias("valid"), names.alias("names"))
    listed = (roe.where(F.col("valid") & (F.size("names") > 0))
              .select("id", "event_time", "valid", F.posexplode("names").alias("pos", "rule"))
              .select("id", (F.col("pos") + 1).cast("int").alias("position"), "rule", "valid",
                      F.coalesce(F.col("rule").isin(specs.ROE_RULES), F.lit(False)).alias("known"), "event_time"))
    empty = (roe.where(~F.col("valid") | (F.size("names") == 0))
             .select("id", F.lit(0).cast("int").alias("position"), F.lit(None).cast("string").alias("rule"),
                     "valid", F.lit(False).alias("known"), "event_time"))
    return listed.unionByName(empty)


def clean_unit_names(spark: SparkSession, root: str) -> DataFrame:
    """Unit callsigns with white space cleaned, their length and whether it is too long."""
    cur = current_tables(spark, root, ["units"])
    u = cur["units"].where(F.col("name").isNotNull()).select("id", F.col("name").alias("raw_name"),
                                                             q.clean_text("name").alias("clean_name"))
    return u.select("id", "raw_name", "clean_name", F.length("clean_name").cast("int").alias("name_length"),
                    (F.length("clean_name") > q.NAME_MAX_LENGTH).alias("too_long"))


def detection_headings(spark: SparkSession, root: str) -> DataFrame:
    """Detection headings wrapped into [0, 360)."""
    cur = current_tables(spark, root, ["detections"])
    return cur["detections"].select("id", "heading_deg", normalize_heading("heading_deg").alias("heading_norm"))


def conform_cyber_ew_events(spark: SparkSession, root: str) -> DataFrame:
    """Electronic-warfare rows in the declared downstream schema (fields it lacks dropped)."""
    return current_tables(spark, root, ["cyber_ew_events"]).table("cyber_ew_events", downstream=True)


def dedupe_alert_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per alert id from the history of alert images: latest ingest time, then greater offset."""
    m = decode_envelope(distinct_messages(capture_messages(feed(spark, root), ["alerts"])))
    images = m.where(F.col("valid_json") & F.col("env.op").isin("c", "r", "u")).select(
        "offset", F.col("env.after").alias("image"))
    typed = typed_image(images, "alerts", keep=["offset"]).where(F.col("id").isNotNull())
    cols = ["id", "detection_id", "status", "threat_level", "created_at", "ingest_timestamp"]
    best = q.dedupe(typed.select(*cols, "offset"), ["id"],
                    [F.col("ingest_timestamp").isNotNull(), F.col("ingest_timestamp"), F.col("offset")])
    return best.select(*cols)
