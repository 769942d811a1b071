"""Structured Streaming jobs that keep bronze tables, marts and histories current.

Spark's stream-stream joins assume append-only inputs, and a watermark would
drop late rows, which this feed must never do (event times arrive up to ten
days late). So current rows live in Spark's own keyed state:

1. changes are decoded from the messages and, where several streams read the
   feed side by side, stored in a log that one stream reads (``ChangeLog``);
2. a streaming aggregation keeps the latest change per source table and id,
   delete markers included, in a state store on disk that never expires;
3. each micro-batch emits the keys it changed. They replace the rows of equal
   key in bucketed tables, of which only the touched buckets are rewritten;
4. the mart rows that these changes can affect are found through their anchors
   (see ``incremental``), recomputed, and compared with the stored mart; rows
   that differ are published as upserts keyed by the mart key, removed keys as
   upserts with a NULL value, and stored in turn.

Spark repeats a micro-batch that did not finish. What a step would read
differently the second time is therefore stored once per batch before any table
changes, and every write is by key or by batch: results are exactly once for
any split into micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslake import specs
from opslake.operators.changelog import STATE_SCHEMA, CurrentTables, Subset, latest_changes
from opslake.plans import marts
from opslake.session import settings
from opslake.sources.changes import capture_messages, changes_from_decoded, decode_envelope, table_name, typed_image
from opslake.sources.lake import BUCKET, BUCKETS, has_files, list_subfolders
from opslake.sources.upserts import mart_changes, write_upserts
from opslake.streaming.buckets import BucketedTable, stored_once
from opslake.streaming.incremental import ANCHOR, MART_ANCHORS, ChangedRows, affected_anchors

#: Keyed state on disk, of which a micro-batch writes only what it changed.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
PARTITIONS = "spark.sql.shuffle.partitions"
#: Lake tables written side by side; most are too small to keep all cores busy.
TABLES_AT_ONCE = 5


def feed_changes(stream: DataFrame, tables: list[str]) -> DataFrame:
    """The changes of these source tables that a stream of messages carries.

    The query's progress reports the observed numbers of messages and of
    those that are no valid JSON, under the name ``feed``.
    """
    decoded = decode_envelope(capture_messages(stream, tables)).observe(
        "feed", F.count(F.lit(1)).alias("messages"), F.count(F.when(~F.col("valid_json"), True)).alias("invalid_json"))
    return changes_from_decoded(decoded).select(*STATE_SCHEMA.fieldNames())


class ChangeLog:
    """Changes stored as they arrive, from several streams at once, to be read as one stream.

    Files are only ever added. A micro-batch that is repeated adds its changes
    again, which makes no difference to readers: the greatest offset of a row wins.
    """

    def __init__(self, root: str, batches_per_stream: int):
        self.root = root
        self.batches_per_stream = batches_per_stream

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("append").parquet(f"{self.root}/{batch_id // self.batches_per_stream}")

    def read(self, spark: SparkSession) -> DataFrame:
        """All changes as a stream, of which a micro-batch takes what has been stored since the one before."""
        return spark.readStream.schema(STATE_SCHEMA).option("maxFileAge", "36500d").parquet(f"{self.root}/*")


class CurrentRows:
    """The latest change of every row of the source tables, kept from the micro-batches of a stream."""

    def __init__(self, root: str, buckets: int):
        self.root = root
        self.table = BucketedTable(f"{root}/rows", ["source_table", "id"], "id", "offset", ["source_table"], buckets)

    def changed(self, batch: DataFrame) -> DataFrame:
        """The batch's changes, stored: this evaluates the stream's state once, and on every call."""
        batch.select(*STATE_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/changes")
        return batch.sparkSession.read.schema(STATE_SCHEMA).parquet(f"{self.root}/changes")

    def before(self, changes: DataFrame, batch_id: int) -> DataFrame | None:
        """The stored rows that ``changes`` will replace."""
        stored = self.table.read(changes.sparkSession)
        if stored is None:
            return None
        old = stored.where(self.table.in_folders_of(changes)).join(
            changes.select("source_table", "id"), ["source_table", "id"], "left_semi")
        return stored_once(old.select(*STATE_SCHEMA.fieldNames()), f"{self.root}/before", batch_id)

    def tables(self, spark: SparkSession) -> CurrentTables:
        return CurrentTables(spark, self.table.path)


class MartMaintenance:
    """Keeps one mart current from a change stream and publishes its changes as keyed upserts."""

    def __init__(self, mart: str, root: str, buckets: int = BUCKETS):
        self.mart = mart
        self.root = root.rstrip("/")
        self.key = marts.MART_KEYS[mart]
        self.inputs = marts.MART_INPUTS[mart]
        self.rows = CurrentRows(self.root, buckets)
        self.table = BucketedTable(f"{self.root}/mart", self.key, MART_ANCHORS[mart][0], "batch_id", buckets=buckets)

    def run(self, stream: DataFrame, checkpoint: str, **options):
        """Process a stream of capture messages; ``options`` go to ``run_stream``."""
        return run_stream(latest_changes(feed_changes(stream, self.inputs)), self, checkpoint, **options)

    def upserts_path(self) -> str:
        return f"{self.root}/upserts"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = self.rows.changed(batch)
        if changes.isEmpty():
            return
        before = self.rows.before(changes, batch_id)
        self.rows.table.put(changes, batch_id)
        cur = self.rows.tables(spark)
        stored = self.table.read(spark)
        if stored is None:
            new = marts.build_mart(self.mart, cur)
            old = new.where(F.lit(False))
        else:
            affected_anchors(self.mart, ChangedRows(changes, before), cur).write.mode("overwrite").parquet(
                f"{self.root}/anchors")
            anchors = spark.read.parquet(f"{self.root}/anchors")
            new = marts.build_mart(self.mart, Subset(cur, MART_ANCHORS[self.mart][1], anchors))
            old = stored.where(~F.col("__deleted")).select(*marts.MART_SCHEMAS[self.mart].fieldNames())
            old = old.join(anchors, old[MART_ANCHORS[self.mart][0]] == anchors[ANCHOR], "left_semi")
        changed = stored_once(mart_changes(old, new, self.key), f"{self.root}/changed", batch_id)
        changed = changed.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        messages = write_upserts(changed.drop("batch_id"), self.key)
        messages.select("key", "value", F.lit(batch_id).cast("bigint").alias("batch_id")).write.mode(
            "overwrite").parquet(f"{self.upserts_path()}/batch={batch_id:012d}")
        self.table.put(changed, batch_id)

    def published(self, spark: SparkSession) -> DataFrame:
        """Every upsert message published so far: key, value (NULL deletes) and batch_id."""
        return spark.read.schema("key string, value string, batch_id bigint").parquet(self.upserts_path())

    def compacted(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The mart as a consumer sees it: last published message per key, NULL values removed."""
        return compact_published(self.published(spark), schema, self.key)


def compact_published(messages: DataFrame, schema: T.StructType, key: list[str]) -> DataFrame:
    """Last message per key (by batch id); a NULL value removes the key; values typed by ``schema``."""
    latest = messages.groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))
    text = T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.TimestampType)
                                       else f.dataType) for f in schema.fields])
    parsed = latest.where(F.col("value").isNotNull()).select(F.from_json("value", text).alias("v"))
    return parsed.select(*[(F.col(f"v.{f.name}").try_cast("timestamp") if isinstance(f.dataType, T.TimestampType)
                            else F.col(f"v.{f.name}")).alias(f.name) for f in schema.fields])


def start_stream(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                 available_now: bool = True, interval: str = "30 seconds"):
    """Start a ``foreachBatch`` query with a checkpoint; with ``available_now`` it ends at the end of input.

    Each micro-batch opens and commits every partition of the keyed state, so
    there is one for each core. ``process`` works on stored tables of any size:
    it gets the session's own number of partitions, which Spark may adapt.
    """
    spark = stream.sparkSession
    own = {PARTITIONS: spark.conf.get(PARTITIONS), "spark.sql.adaptive.enabled": "true"}

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with settings(batch.sparkSession, own):
            process(batch, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    with settings(spark, STATE_SETTINGS | {PARTITIONS: str(spark.sparkContext.defaultParallelism)}):
        return writer.start()


def run_stream(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True, interval: str = "30 seconds", timeout_s: int | None = None):
    """``start_stream``, and with ``available_now`` wait for the end of input."""
    query = start_stream(stream, process, checkpoint, available_now, interval)
    if available_now:
        query.awaitTermination(timeout_s)
    return query


class BronzeMirror:
    """Keeps keyed lake tables of all captured source tables current.

    The tables ``<table>_iceberg`` of ``database`` are partitioned by ``bucket``,
    and a micro-batch rewrites only the buckets whose rows it changed.
    """

    def __init__(self, root: str, database: str, target_file_bytes: int = 16_000_000, buckets: int = BUCKETS):
        self.root = root.rstrip("/")
        self.database = database
        self.target_file_bytes = target_file_bytes
        self.inputs = specs.SOURCE_TABLES
        self.rows = CurrentRows(self.root, buckets)

    def run(self, stream: DataFrame, checkpoint: str, **options):
        """Process a stream of capture messages; ``options`` go to ``run_stream``."""
        query = run_stream(latest_changes(feed_changes(stream, self.inputs)), self, checkpoint, **options)
        self.refresh(stream.sparkSession)
        return query

    def refresh(self, spark: SparkSession) -> None:
        """Let a session that has read the lake tables before see them as they are: micro-batches run in one of their own."""
        for table in specs.SOURCE_TABLES:
            spark.catalog.refreshTable(self.lake_table(table))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = self.rows.changed(batch)
        if changes.isEmpty():
            return
        folders = self.rows.table.put(changes, batch_id)
        touched = self.rows.tables(spark).state.where(folders)
        live = touched.groupBy("source_table", BUCKET).agg(F.count(F.when(F.col("op") != "d", True)).alias("rows"))
        sizes = {(r.source_table, r[BUCKET]): r.rows for r in live.collect()}
        with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(self.target_file_bytes),
                              "spark.sql.sources.partitionOverwriteMode": "dynamic"}):
            def write(table: str) -> None:
                rows = touched.where((F.col("source_table") == table) & (F.col("op") != "d"))
                typed = typed_image(rows, table, keep=[BUCKET])
                columns = [c for c in typed.columns if c != BUCKET]
                typed.select(*columns, BUCKET).hint("rebalance", BUCKET).write.insertInto(self.lake_table(table), True)

            with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
                for written in [pool.submit(inheritable_thread_target(spark)(write), t) for t in {t for t, _ in sizes}]:
                    written.result()
        for (table, bucket), rows in sizes.items():
            if not rows:
                none = spark.createDataFrame([], specs.spec(table).spark_schema())
                spark.sql(f"INSERT OVERWRITE {self.lake_table(table)} PARTITION ({BUCKET} = {bucket}) "
                          "SELECT * FROM {none}", none=none)

    def lake_table(self, table: str) -> str:
        return f"`{self.database}`.`{table}_iceberg`"

    def current(self, spark: SparkSession) -> DataFrame:
        """One row per current (source_table, id): offset of the winning change and its image."""
        stored = self.rows.table.read(spark)
        if stored is None:
            return spark.createDataFrame([], "source_table string, id string, last_offset bigint, row string")
        return stored.where(F.col("op") != "d").select(
            "source_table", "id", F.col("offset").alias("last_offset"), F.col("image").alias("row"))


class BatchAppend:
    """Appends each micro-batch's rows under ``root``, partitioned and replay-safe.

    ``transform`` turns a batch of messages into the rows to keep. Rows are
    written with dynamic partition overwrite including the batch id, so a
    replayed batch replaces its own files and never adds copies.
    """

    def __init__(self, root: str, transform: Callable[[DataFrame], DataFrame], partition_by: list[str]):
        self.root = root.rstrip("/")
        self.transform = transform
        self.partition_by = partition_by

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.transform(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.partition_by, "batch_id").parquet(self.root))


def change_history_rows(batch: DataFrame) -> DataFrame:
    """Every captured row image of a batch (creates, snapshot reads, updates) as a flat history row."""
    d = decode_envelope(capture_messages(batch))
    d = d.where(F.col("valid_json") & F.col("env.op").isin("c", "r", "u")).withColumn(
        "source_table", table_name(F.col("topic")))
    d = d.where(F.col("source_table").isin(specs.SOURCE_TABLES))
    img = F.col("env.after")
    event = F.when(F.col("source_table") == "alerts", F.get_json_object(img, "$.created_at")).otherwise(
        F.get_json_object(img, "$.event_time"))
    return d.select(
        "source_table", "partition", "offset", F.col("env.op").alias("op"),
        F.get_json_object(img, "$.id").alias("id"),
        F.get_json_object(img, "$.ingest_timestamp").try_cast("timestamp").alias("ingest_timestamp"),
        event.try_cast("timestamp").alias("event_time"),
        img.alias("row"),
    ).withColumn("ingest_date", F.to_date("ingest_timestamp"))


def mart_history_rows(batch: DataFrame) -> DataFrame:
    """Every published mart version of a batch (non-NULL, valid JSON) with epoch-millisecond event time."""
    parsed = F.from_json("value", "event_time string, _bad string", {"columnNameOfCorruptRecord": "_bad"})
    d = (batch.where(F.col("topic").startswith("gold.") & F.col("value").isNotNull())
         .withColumn("__v", parsed).where(F.col("__v._bad").isNull()))
    millis = F.unix_millis(F.col("__v.event_time").try_cast("timestamp"))
    return d.select(F.regexp_replace("topic", r"^gold\.", "").alias("mart"), "partition", "offset", "key", "value",
                    millis.alias("event_timestamp")).withColumn(
        "event_date", F.to_date(F.timestamp_millis("event_timestamp")))


def unexpired(now: str, days: int) -> Column:
    """Whether a history row's event time lies at most ``days`` before ``now``; a row without a time never expires."""
    cutoff = F.unix_millis(F.lit(now).cast("timestamp")) - F.lit(days * 86_400_000)
    return F.coalesce(F.col("event_timestamp") >= cutoff, F.lit(True))


def expire_history(spark: SparkSession, path: str, now: str, days: int) -> None:
    """Remove rows older than ``days`` from stored history tables.

    Dates that expired whole are emptied without reading them. Only the date in
    which the limit falls is rewritten; if that is interrupted, a call with the
    same ``now`` finishes it.
    """
    border = datetime.fromisoformat(now).astimezone(timezone.utc) - timedelta(days=days)
    for mart in list_subfolders(spark, path):
        for folder in list_subfolders(spark, f"{path}/{mart}"):
            date, stored = folder.removeprefix("event_date="), f"{path}/{mart}/{folder}"
            if date > border.date().isoformat() or not has_files(spark, stored):
                continue
            rows = spark.read.parquet(stored)
            kept = rows.limit(0)
            if date == border.date().isoformat():
                if rows.where(~unexpired(now, days)).isEmpty():
                    continue
                kept = stored_once(rows.where(unexpired(now, days)), f"{path}-{mart}-border", int(border.timestamp()))
            kept.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("batch_id").parquet(stored)


def raw_rows(batch: DataFrame) -> DataFrame:
    """The capture messages of a batch, as stored."""
    return capture_messages(batch)
