"""Exact deduplication as a stateful stream over content digests.

Documents arrive as a stream of digests. The stream's state is keyed by digest,
lives on disk (RocksDB), never expires, and holds for each digest the smallest
document id, the file in which that document lies, and the number of copies.
Documents that hit the digest of another one are then compared with it byte by
byte, so two texts never count as copies because of their digest alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opslake.llm.corpus import stored
from opslake.session import work_path

#: State on disk. It allocates no space ahead, which many small state partitions would multiply.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    """SHA-256 of a text in UTF-8, as lowercase hex."""
    return F.sha2(text.cast("binary"), 256)


def update_digest_state(feed_path: str, schema: StructType, state_path: str, feed: DataFrame) -> DataFrame:
    """Stream all files of ``feed_path`` that the state has not seen, and return the state.

    The state folder is the stream's checkpoint: a stopped run goes on where it
    ended, and a later call adds only new files. ``feed`` gives the session.
    """
    spark = feed.sparkSession
    stream = spark.readStream.schema(schema).parquet(feed_path)
    found = stream.groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place")).alias("first"), F.count(F.lit(1)).alias("copies")
    )
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        writer = found.writeStream.outputMode("update").format("noop").option("checkpointLocation", state_path)
        writer.trigger(availableNow=True).start().awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return spark.read.format("statestore").load(state_path)


def exact_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Find documents with equal normalised texts; of each group the smallest ``doc_id`` stays.

    Returns one row per document: ``doc_id``, ``digest``, ``keep_id``,
    ``keep_place`` (the file with the kept text), ``group_size`` and ``kept``.
    A null text equals an empty one. Rows that repeat both id and text are one
    document. A null id stays only if no other document has its text. An
    empty table gives no rows; other columns are ignored.
    """
    text = normalised(F.col("text"))
    texts = docs.select("doc_id", text.alias("content")).select("doc_id", "content", digest(F.col("content")).alias("digest"))
    feed_path = work_path(docs.sparkSession, "llm", "digests")
    feed = texts.select("doc_id", "digest", F.input_file_name().alias("place")).dropDuplicates(["doc_id", "digest"])
    feed.write.parquet(feed_path)
    documents = docs.sparkSession.read.schema(feed.schema).parquet(feed_path)
    state = update_digest_state(feed_path, feed.schema, work_path(docs.sparkSession, "llm", "digest-state"), docs)
    first = state.select(
        "key.digest", F.col("value.min.doc_id").alias("keep_id"), F.col("value.min.place").alias("keep_place"), F.col("value.count").alias("group_size")
    )
    found = documents.select("doc_id", "digest").join(first, "digest", "left")
    others = _different_bytes(found, texts)
    if not others.isEmpty():
        found = _regrouped(found, others)
    return found.select("doc_id", "digest", "keep_id", "keep_place", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def _different_bytes(found: DataFrame, texts: DataFrame) -> DataFrame:
    """Documents that hit another one's digest but not its bytes, with their texts."""
    hits = found.where((F.col("group_size") > 1) & ~F.col("doc_id").eqNullSafe(F.col("keep_id"))).select("doc_id", "digest", "keep_id")
    a, b, kept = hits.alias("a"), texts.alias("b"), texts.alias("kept")
    own = a.join(b, F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.digest") == F.col("b.digest")))
    own = own.select("a.doc_id", "a.digest", "a.keep_id", "b.content").alias("own")
    same_key = F.col("own.keep_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("own.digest") == F.col("kept.digest"))
    differing = own.join(kept, same_key).where(F.col("own.content") != F.col("kept.content"))
    return stored(differing.select("own.doc_id", "own.digest", "own.content").distinct(), "digest-collisions")


def _regrouped(found: DataFrame, others: DataFrame) -> DataFrame:
    """Give documents whose digest misled their own groups, by whole text, and take them out of the old ones."""
    groups = others.groupBy("digest", "content").agg(F.min("doc_id").alias("own_keep"), F.count(F.lit(1)).alias("own_size"))
    moved = others.join(groups, ["digest", "content"]).select(F.col("doc_id").alias("moved_id"), F.col("digest").alias("moved_digest"), "own_keep", "own_size")
    fewer = others.groupBy("digest").agg(F.count(F.lit(1)).alias("left"))
    joined = found.join(fewer, "digest", "left").join(
        moved, F.col("doc_id").eqNullSafe(F.col("moved_id")) & (F.col("digest") == F.col("moved_digest")), "left"
    )
    away = F.col("own_size").isNotNull()
    return joined.select(
        "doc_id",
        "digest",
        F.when(away, F.col("own_keep")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(~away, F.col("keep_place")).alias("keep_place"),
        F.when(away, F.col("own_size")).otherwise(F.col("group_size") - F.coalesce("left", F.lit(0))).alias("group_size"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one per text, with their own columns."""
    kept = exact_groups(docs).where("kept").select("doc_id", "digest").alias("kept")
    same = F.col("docs.doc_id").eqNullSafe(F.col("kept.doc_id")) & (sha256(normalised(F.col("docs.text"))) == F.col("kept.digest"))
    return docs.alias("docs").join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])
