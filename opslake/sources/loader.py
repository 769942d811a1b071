"""Loader inserts: defaults for omitted fields and insert-if-no-conflict.

The loader sends batches of rows; each row is tried in (batch_no, seq) order
and inserted unless its primary key or its unique designator is already
taken, by the table or by a row inserted before it. That is a sequential
rule, but almost all of it can be computed with per-key aggregates:

* a pending row whose id or designator is already held by an inserted row
  is skipped;
* a pending row that comes first among the pending rows of both its id and
  its designator, with neither held, is inserted.

A chain of rows that each collide with the one before would take one such
round per link. So what two rounds leave open is divided into conflict groups,
which are rows linked by shared ids and designators. Groups can't influence
each other, and each that fits in a task is settled there in order. Larger ones
go on in rounds, which break them up, and are divided again.
"""

from __future__ import annotations

from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A conflict group of up to this many rows is settled by one task.
GROUP_ROWS = 200_000
#: Every third round divides the open rows into conflict groups.
GROUPING_ROUND = 3


def default_id(*cols: str) -> Column:
    """A stable UUID-shaped id from the given columns, so a recomputed task yields the same id."""
    h = F.md5(F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def apply_defaults(df: DataFrame, id_from: list[str], now: Column | None = None) -> DataFrame:
    """Fill omitted ``id``, ``ingest_timestamp``, ``created_at`` and ``msg`` as the source tables' defaults do.

    ``now`` defaults to the query's current time, which Spark fixes once per query.
    """
    now = now if now is not None else F.current_timestamp()
    out = df
    if "id" in out.columns:
        out = out.withColumn("id", F.coalesce(F.col("id"), default_id(*id_from)))
    for c in ("ingest_timestamp", "created_at"):
        if c in out.columns:
            out = out.withColumn(c, F.coalesce(F.col(c), now))
    if "msg" in out.columns:
        out = out.withColumn("msg", F.coalesce(F.col("msg"), F.lit("")))
    return out


def _without(rows: DataFrame, held: DataFrame, keys: tuple[str, str]) -> DataFrame:
    """The rows that share neither key with a row of ``held``; NULL keys are never shared."""
    for key in keys:
        rows = rows.join(held.where(F.col(key).isNotNull()).select(key).distinct(), key, "left_anti")
    return rows


def linked_groups(links: DataFrame) -> DataFrame:
    """Connected components of links (``a``, ``b``) between numbered nodes: (``node``, ``group``), its least node.

    Each pass links every node's greater neighbours, then its lesser ones, to
    its least neighbour. The distance to a group's least node shrinks by a
    factor, so the number of passes follows the logarithm of the longest chain.
    """
    both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        sides = both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        up = sides.where("b >= a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        both = down.distinct().checkpoint()
        now = both.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return both.groupBy("a").agg(F.min("b").alias("group")).withColumnRenamed("a", "node")
        before = now


def _conflict_groups(pending: DataFrame, keys: tuple[str, str], group_rows: int) -> DataFrame:
    """Add ``__group``; it is NULL for rows of groups with more than ``group_rows`` rows."""
    if pending.count() <= group_rows:
        return pending.withColumn("__group", F.lit(0).cast("long"))
    nodes = [F.when(F.col(key).isNotNull(), F.xxhash64(F.lit(number), key)) for number, key in enumerate(keys)]
    linked = pending.withColumns({"__a": F.coalesce(*nodes), "__b": F.coalesce(*reversed(nodes))})
    groups = linked_groups(linked.select(F.col("__a").alias("a"), F.col("__b").alias("b")))
    named = linked.join(groups.select(F.col("node").alias("__a"), F.col("group").alias("__group")), "__a").drop("__a", "__b")
    small = named.groupBy("__group").count().where(F.col("count") <= group_rows).select("__group", F.lit(True).alias("__small"))
    return named.join(small, "__group", "left").withColumn("__group", F.when(F.col("__small"), F.col("__group"))).drop("__small")


def _settled(grouped: DataFrame, order: list[str], keys: tuple[str, str]) -> DataFrame:
    """The rows that insert when each group's rows are tried in order."""

    def settle(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in order])
        held: tuple[set, set] = (set(), set())
        inserted = []
        for at, row in enumerate(zip(*(table[key].to_pylist() for key in keys))):
            if not any(value in taken for value, taken in zip(row, held)):
                inserted.append(at)
                for value, taken in zip(row, held):
                    if value is not None:
                        taken.add(value)
        return table.select(order).take(pa.array(inserted, pa.int64()))

    rows = grouped.select("__group", *order, *keys)
    found = rows.groupBy("__group").applyInArrow(settle, rows.select(*order).schema)
    return grouped.join(found, order, "left_semi")


def insert_ignore(existing: DataFrame, requests: DataFrame, order: list[str], keys: tuple[str, str] = ("id", "target_id"),
                  group_rows: int = GROUP_ROWS) -> tuple[DataFrame, DataFrame]:
    """Rows of ``requests`` that insert without a key conflict, and the skipped rows with the key they hit.

    ``existing`` holds the table's current rows (at least the key columns).
    NULL keys never collide. Of verbatim repeated requests (same ``order``
    values) one is tried; the others hit what it hit, or the row it inserted.
    A row that hits both keys is reported with the first.
    """
    pk, uk = keys
    tries = requests.groupBy(*order).agg(F.count(F.lit(1)).cast("int").alias("__tries"))
    req = requests.dropDuplicates(order).join(tries, order).withColumn("__ord", F.struct(*order)).checkpoint()
    pending = _without(req, existing, keys)
    inserted = req.limit(0)
    for number in count(1):
        pending = pending.checkpoint()
        if pending.isEmpty():
            break
        if number % GROUPING_ROUND == 0:
            grouped = _conflict_groups(pending, keys, group_rows).checkpoint()
            new_rows = _settled(grouped.where(F.col("__group").isNotNull()), order, keys).drop("__group")
            pending = grouped.where(F.col("__group").isNull()).drop("__group")
        else:
            ranked = pending
            for key in keys:
                first = pending.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("__ord").alias(f"__first_{key}"))
                ranked = ranked.join(first, key, "left")
            heads = [F.col(key).isNull() | (F.col("__ord") == F.col(f"__first_{key}")) for key in keys]
            new_rows = ranked.where(heads[0] & heads[1]).select(pending.columns).checkpoint()
            pending = _without(pending, new_rows, keys).join(new_rows, order, "left_anti")
        inserted = inserted.unionByName(new_rows).checkpoint()
    cols = requests.columns
    held = existing.where(F.col(pk).isNotNull()).select(pk).distinct().withColumn("__since", F.lit(None).cast(req.schema["__ord"].dataType))
    held = held.unionByName(inserted.where(F.col(pk).isNotNull()).select(pk, F.col("__ord").alias("__since"))).withColumn("__held", F.lit(True))
    first_hit = F.col("__held") & (F.col("__since").isNull() | (F.col("__since") < F.col("__ord")))
    skipped = (req.join(inserted, order, "left_anti").join(held, pk, "left")
               .select(*cols, "__tries", F.when(first_hit, F.lit(pk)).otherwise(F.lit(uk)).alias("hit_key")))
    repeats = inserted.where(F.col("__tries") > 1).withColumn("__tries", F.col("__tries") - 1)
    skipped = skipped.unionByName(repeats.select(*cols, "__tries", F.lit(pk).alias("hit_key")))
    return (inserted.select(*cols),
            skipped.withColumn("__tries", F.explode(F.sequence(F.lit(1), "__tries"))).drop("__tries"))
