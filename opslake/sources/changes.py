"""Change messages: reading, decoding envelopes, quarantining, typing images.

A change message has columns ``topic, partition, offset, key, value, ts``.
``value`` is a JSON envelope ``{"before", "after", "source", "op", "ts_ms"}``
whose images carry decimals and times as text. Envelopes are parsed once with
``from_json`` and the images kept as JSON text, so a later step can type
each image by its own table's spec.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslake import specs
from opslake.session import table_path

MESSAGE_COLUMNS = ["topic", "partition", "offset", "key", "value", "ts"]
VALID_OPS = ["c", "r", "u", "d"]

ENVELOPE = T.StructType(
    [
        T.StructField("before", T.StringType()),
        T.StructField("after", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.StringType()),
    ]
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table ``<root>/<name>.parquet``; timestamps are instants (UTC)."""
    df = spark.read.parquet(table_path(root, name))
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampNTZType):
            df = df.withColumn(f.name, F.col(f.name).cast("timestamp"))
    return df


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): verbatim repeated rows collapse."""
    return messages.dropDuplicates(["topic", "partition", "offset"])


def capture_messages(messages: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """Messages of the source-table capture topics, optionally only some tables.

    The topic filter is a plain predicate, so it reaches the Parquet scan.
    """
    if tables is None:
        return messages.where(F.col("topic").startswith(specs.TOPIC_PREFIX))
    return messages.where(F.col("topic").isin([specs.topic_of(t) for t in tables]))


def table_name(topic: Column) -> Column:
    """``opsdb.raw.<table>`` to ``<table>``."""
    return F.regexp_extract(topic, r"^[^.]+\.[^.]+\.(.+)$", 1)


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Add ``env`` (before/after as JSON text, op, ts_ms) and ``valid_json``.

    ``ts_ms`` is NULL where it is no whole number; that does not make a message invalid.
    """
    # Text after a complete value would pass unnoticed; in a list it does not.
    boxed = F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit("]")))
    only = F.try_variant_get(boxed, "$[0]", "variant").isNotNull() & F.try_variant_get(boxed, "$[1]", "variant").isNull()
    parsed = messages.withColumn("env", F.from_json("value", ENVELOPE))
    return parsed.withColumns({
        "env": F.col("env").withField("ts_ms", F.col("env.ts_ms").try_cast("bigint")),
        "valid_json": only,
    })


def image_column() -> Column:
    """The row image a change carries: ``before`` for deletes, else ``after``."""
    return F.when(F.col("env.op") == "d", F.col("env.before")).otherwise(F.col("env.after"))


def quarantine_reason() -> Column:
    """Why a decoded capture message cannot be applied, or NULL if it can.

    Reasons in the order they are tested: invalid_json, bad_op, missing_image, missing_id.
    """
    op = F.col("env.op")
    image = image_column()
    return (
        F.when(~F.col("valid_json"), F.lit("invalid_json"))
        .when(op.isNull() | ~op.isin(VALID_OPS), F.lit("bad_op"))
        .when(image.isNull(), F.lit("missing_image"))
        .when(F.get_json_object(image, "$.id").isNull(), F.lit("missing_id"))
    )


def applicable_changes(messages: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """Decoded capture changes that can be applied to a table.

    Columns: source_table, id, partition, offset, op, ts_ms, ts, image (JSON text).
    """
    return changes_from_decoded(decode_envelope(capture_messages(messages, tables)))


def changes_from_decoded(decoded: DataFrame) -> DataFrame:
    """``applicable_changes`` for messages already passed through ``decode_envelope``: all that need no quarantine."""
    return (
        decoded.where(quarantine_reason().isNull())
        .select(
            table_name(F.col("topic")).alias("source_table"),
            F.get_json_object(image_column(), "$.id").alias("id"),
            "partition",
            "offset",
            F.col("env.op").alias("op"),
            F.col("env.ts_ms").alias("ts_ms"),
            "ts",
            image_column().alias("image"),
        )
    )


def typed_fields(text_struct: Column, table: str, downstream: bool = False) -> list[Column]:
    """Cast the text fields of an image struct to the table's declared types.

    A field that is absent or fails to cast is NULL; text is kept as stored.
    """
    s = specs.spec(table)
    cols = s.downstream_columns if downstream else s.all_columns
    out = []
    for name, typ in cols:
        field = text_struct.getField(name)
        out.append((field if typ == specs.STRING else field.try_cast(typ)).alias(name))
    return out


def parse_image(image: Column, table: str) -> Column:
    """JSON image text to a struct of the table's fields, all as text."""
    return F.from_json(image, specs.spec(table).text_schema())


def typed_image(df: DataFrame, table: str, image_col: str = "image", keep: list[str] | None = None,
                downstream: bool = False) -> DataFrame:
    """Expand a JSON image column into the table's typed columns, keeping ``keep`` columns before them."""
    keep = keep or []
    parsed = df.select(*keep, parse_image(F.col(image_col), table).alias("__img"))
    return parsed.select(*keep, *typed_fields(F.col("__img"), table, downstream))
