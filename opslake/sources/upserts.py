"""Change events and keyed upserts: snapshot, diff, publish, compact, route.

Rows become JSON with NULL fields kept and microsecond UTC timestamps, since
``to_json`` would otherwise drop NULL fields and cut times to milliseconds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslake import specs

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def row_json(cols: list[str], decimals_as_text: bool = False, df: DataFrame | None = None) -> Column:
    """JSON text of a row; with ``decimals_as_text`` decimals keep their scale as strings."""
    fields = []
    for c in cols:
        col = F.col(c)
        if decimals_as_text and df is not None and isinstance(df.schema[c].dataType, T.DecimalType):
            col = col.cast("string")
        fields.append(col.alias(c))
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def image_json(df: DataFrame, table: str) -> Column:
    """A source row as a change image: every declared field, decimals as text, NULLs kept."""
    return row_json(specs.spec(table).column_names, decimals_as_text=True, df=df)


def snapshot_changes(current: DataFrame, table: str) -> DataFrame:
    """Initial-snapshot events (``op='r'``) for the existing rows of ``table``."""
    return current.select(
        "id",
        F.to_json(F.struct(F.col("id").alias("id"))).alias("key"),
        F.lit("r").alias("op"),
        F.lit(None).cast("string").alias("before"),
        image_json(current, table).alias("after"),
    )


def diff_rows(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Full outer join of two states on ``key``, kept where the rows differ (NULL equals NULL, in keys too).

    Adds ``__in_old`` and ``__in_new`` flags; fields come back prefixed ``o_`` and ``n_``.
    """
    cols = [c for c in new.columns if c not in key]
    o = old.select(*[F.col(k).alias(f"__o_{k}") for k in key], *[F.col(c).alias(f"o_{c}") for c in cols],
                   F.lit(True).alias("__in_old"))
    n = new.select(*[F.col(k).alias(f"__n_{k}") for k in key], *[F.col(c).alias(f"n_{c}") for c in cols],
                   F.lit(True).alias("__in_new"))
    same_key = reduce(lambda a, b: a & b, [F.col(f"__o_{k}").eqNullSafe(F.col(f"__n_{k}")) for k in key])
    j = o.join(n, same_key, "full").select(*[F.coalesce(f"__o_{k}", f"__n_{k}").alias(k) for k in key],
                                           *o.columns[len(key):], *n.columns[len(key):])
    same = reduce(lambda a, b: a & b, [F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")) for c in cols], F.lit(True))
    both = F.col("__in_old").isNotNull() & F.col("__in_new").isNotNull()
    return j.where(~(both & same))


def diff_to_changes(old: DataFrame, new: DataFrame, table: str) -> DataFrame:
    """Insert, update and delete events turning state ``old`` of ``table`` into ``new``.

    ``before`` and ``after`` are the full images as JSON, NULL when absent.
    """
    cols = specs.spec(table).column_names
    d = diff_rows(old.select(*cols), new.select(*cols), ["id"])
    before = F.when(F.col("__in_old").isNotNull(), image_json_with_prefix(d, table, "o_"))
    after = F.when(F.col("__in_new").isNotNull(), image_json_with_prefix(d, table, "n_"))
    op = (F.when(F.col("__in_old").isNull(), F.lit("c")).when(F.col("__in_new").isNull(), F.lit("d"))
          .otherwise(F.lit("u")))
    return d.select("id", op.alias("op"), before.alias("before"), after.alias("after"))


def image_json_with_prefix(df: DataFrame, table: str, prefix: str) -> Column:
    """Image JSON of ``table`` from columns named ``<prefix><field>`` (and ``id``)."""
    fields = []
    for c in specs.spec(table).column_names:
        src = "id" if c == "id" else f"{prefix}{c}"
        col = F.col(src)
        if isinstance(df.schema[src].dataType, T.DecimalType):
            col = col.cast("string")
        fields.append(col.alias(c))
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def write_upserts(changes: DataFrame, key: list[str], value_cols: list[str] | None = None) -> DataFrame:
    """Keyed upsert messages: ``key`` is JSON of the key columns, ``value`` JSON of the row or NULL.

    ``changes`` carries the key, the row columns and ``__deleted`` (true for a removed key).
    """
    value_cols = value_cols or [c for c in changes.columns if c != "__deleted"]
    value = F.when(~F.coalesce(F.col("__deleted"), F.lit(False)), row_json(value_cols))
    return changes.select(*key, F.to_json(F.struct(*[F.col(k) for k in key])).alias("key"), value.alias("value"))


def mart_changes(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``new`` that changed since ``old`` plus delete markers for removed keys.

    The result has the mart's columns and ``__deleted``; unchanged keys give nothing.
    """
    cols = [c for c in new.columns if c not in key]
    d = diff_rows(old, new, key)
    return d.select(*key, *[F.col(f"n_{c}").alias(c) for c in cols],
                    F.col("__in_new").isNull().alias("__deleted"))


def compact_upserts(messages: DataFrame, topic: str, schema: T.StructType, key: list[str],
                    time_fields: list[str] | None = None) -> DataFrame:
    """Current rows of a mart from its upsert topic: last message per key wins, a NULL value deletes.

    ``schema`` gives the value's fields (times as text, parsed afterwards in any
    accepted layout). ``max_by`` combines map-side, so a hot key costs little.
    """
    time_fields = time_fields or []
    key_schema = T.StructType([T.StructField(k, T.StringType()) for k in key])
    m = messages.where(F.col("topic") == topic).select(
        F.from_json("key", key_schema).alias("__key"), "offset", "value")
    latest = (m.groupBy(*[F.col(f"__key.{k}").alias(k) for k in key])
              .agg(F.max_by(F.col("value"), F.col("offset")).alias("value"),
                   F.max("offset").alias("__off")))
    text_schema = T.StructType([T.StructField(f.name, T.StringType() if f.name in time_fields else f.dataType)
                                for f in schema.fields])
    live = latest.where(F.col("value").isNotNull()).select(F.from_json("value", text_schema).alias("__v"))
    out = []
    for f in schema.fields:
        c = F.col(f"__v.{f.name}")
        out.append((c.try_cast("timestamp") if f.name in time_fields else c).alias(f.name))
    return live.select(*out)


def route_topic(table: str, prefix: str = "opsdb", schema: str = "raw") -> str:
    """Topic name ``<prefix>.<schema>.<table>``."""
    return f"{prefix}.{schema}.{table}"
