"""Relational operators: enrichment joins, level filters, masking, access, top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslake import specs
from opslake.session import checkpoint_root


def conform_schema(df: DataFrame, schema, renames: dict[str, str] | None = None) -> DataFrame:
    """Select, rename and cast to a declared schema: undeclared columns are dropped, missing ones are NULL."""
    renames = renames or {}
    source = {renames.get(c, c): c for c in df.columns}
    cols = []
    for field in schema.fields:
        if field.name in source:
            cols.append(F.col(source[field.name]).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def inner_enrich(fact: DataFrame, dims: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Chained inner equi-joins: each ``(dim, fact_col, dim_col)`` must match."""
    out = fact
    for dim, fact_col, dim_col in dims:
        out = out.join(dim, out[fact_col] == dim[dim_col], "inner")
    return out


def left_enrich(fact: DataFrame, dims: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Chained left equi-joins that keep facts without a match."""
    out = fact
    for dim, fact_col, dim_col in dims:
        out = out.join(dim, out[fact_col] == dim[dim_col], "left")
    return out


def levels_at_or_above(enum: str, floor: str) -> list[str]:
    """Labels of an ordered enum from ``floor`` upwards, in declared order."""
    order = specs.ENUMS[enum]
    return order[order.index(floor):]


def filter_min_level(df: DataFrame, col: str, enum: str, floor: str) -> DataFrame:
    """Rows whose label is at or above ``floor`` in the enum's declared order (not text order)."""
    return df.where(F.col(col).isin(levels_at_or_above(enum, floor)))


def level_rank(col: Column | str, enum: str) -> Column:
    """1-based rank of a label in its enum's declared order; NULL for unknown labels."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for i, label in enumerate(specs.ENUMS[enum], start=1):
        expr = F.when(c == label, F.lit(i)) if expr is None else expr.when(c == label, F.lit(i))
    return expr


def mask_by_role(value: Column, role: Column, allowed: str = "commander") -> Column:
    """The value when the role is ``allowed``, else NULL."""
    return F.when(F.coalesce(role == allowed, F.lit(False)), value)


def authorized_commands(commands: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split commands into those a commander issued and all others."""
    commanders = users.where(F.col("role") == "commander").select(F.col("id").alias("__uid"))
    cond = commands["user_id"] == commanders["__uid"]
    return commands.join(commanders, cond, "left_semi"), commands.join(commanders, cond, "left_anti")


def with_authority(commands: DataFrame, users: DataFrame) -> DataFrame:
    """Commands with ``authorized``: whether a current commander issued them."""
    commanders = (users.where(F.col("role") == "commander").select(F.col("id").alias("__uid")).distinct()
                  .withColumn("__ok", F.lit(True)))
    return (commands.join(commanders, commands["user_id"] == commanders["__uid"], "left")
            .withColumn("authorized", F.coalesce(F.col("__ok"), F.lit(False))).drop("__uid", "__ok"))


def clearance_rank(col: Column | str) -> Column:
    """Rank of a classification label (trimmed, lower-cased); NULL for unknown labels."""
    c = F.lower(F.trim(F.col(col) if isinstance(col, str) else col))
    expr = None
    for i, label in enumerate(specs.CLASSIFICATIONS, start=1):
        expr = F.when(c == label, F.lit(i)) if expr is None else expr.when(c == label, F.lit(i))
    return expr


def filter_by_clearance(df: DataFrame, clearance: str, col: str = "classification") -> DataFrame:
    """Rows a user with ``clearance`` may see; NULL and unknown labels are hidden."""
    allowed = specs.CLASSIFICATIONS.index(clearance.strip().lower()) + 1
    return df.where(clearance_rank(col) <= allowed)


def filter_area_time(df: DataFrame, lat_range: tuple[str, str], lon_range: tuple[str, str],
                     start: str, end: str, lat: str = "lat", lon: str = "lon", time: str = "event_time") -> DataFrame:
    """Rows inside a closed latitude/longitude box and a half-open time window [start, end).

    Plain comparisons, so Spark pushes them to the Parquet scan.
    """
    from decimal import Decimal

    return df.where(
        F.col(lat).between(F.lit(Decimal(lat_range[0])), F.lit(Decimal(lat_range[1])))
        & F.col(lon).between(F.lit(Decimal(lon_range[0])), F.lit(Decimal(lon_range[1])))
        & (F.col(time) >= F.lit(start).cast("timestamp"))
        & (F.col(time) < F.lit(end).cast("timestamp"))
    )


def preview(df: DataFrame, order: list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows by ``order``: a checkable load preview."""
    return df.orderBy(*order).limit(n)


def top_k(df: DataFrame, order: list[Column], k: int, by: list[str] | None = None, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per group of ``by`` (or overall) by ``order``, ranked from 1.

    Per group this is ``row_number() <= k``, which Spark runs as a
    window-group limit; overall it is a top-k sort with no global window.
    """
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w))


def region_ids_named(regions: DataFrame, name: str) -> DataFrame:
    """Ids of every region whose name matches, trimmed and ignoring case (names repeat)."""
    return regions.where(F.lower(F.trim(F.col("region_name"))) == name.strip().lower()).select(
        F.col("id").alias("region_id"))


def rank_rows(df: DataFrame, order: list[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number all rows from 1 in ``order`` without gathering them into one task.

    Rows are range-partitioned on the order, checkpointed so that every later
    step sees the same ranges, and ranked inside each range;
    each range then adds the row count of the ranges before it, taken from a
    table with one row per partition (so its size is bounded and it is safe
    to broadcast).
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = ranged.withColumn("__pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy("__pid").orderBy(*order)))
    counts = local.groupBy("__pid").agg(F.count("*").alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    return local.join(F.broadcast(offsets), "__pid").select(
        *df.columns, (F.col("__local") + F.col("__off")).cast("int").alias(rank_col))
