"""Time-aware joins: latest row per key, as-of, nearest and prior-match counts.

Spark has no as-of join. An inequality join (``r.t <= l.t``) matches every
earlier row and is quadratic per key, so these operators never build pairs.
They sort each key's rows once, inside time buckets:

* rows are partitioned by (key, bucket), so a key that holds a third of all
  rows still spreads over many tasks;
* each bucket is seeded with the last right row of the earlier buckets (or
  their count), computed from one small row per (key, bucket);
* inside a bucket a running ``last(struct, ignorenulls)`` window carries the
  newest right row to every left row, which is O(n log n) and spills.

Ties: right rows at the same time as a left row match it; among right rows
of equal time the greater id wins. Right rows with a NULL key or time never
match, and a left row with a NULL key or time gets no match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600

_K, _T, _B, _ORD, _RID, _PAY, _LB, _LAST, _SEED, _M = (
    "__k", "__t", "__b", "__ord", "__rid", "__pay", "__lb", "__last", "__seed", "__m")


def latest_order(time_col: str = "event_time", tie_col: str = "id") -> Column:
    """Order key for "latest": time descending with NULLs last, then id descending."""
    return F.struct(F.col(time_col).isNotNull(), F.col(time_col), F.col(tie_col))


def latest_per_key(df: DataFrame, key: list[str], time_col: str = "event_time", tie_col: str = "id") -> DataFrame:
    """One row per key: the latest by time (NULLs last), then by id.

    Written as ``max_by`` rather than ``row_number`` so partial aggregation
    shrinks a hot key before the shuffle.
    """
    cols = df.columns
    return (df.groupBy(*key).agg(F.max_by(F.struct(*cols), latest_order(time_col, tie_col)).alias("__r"))
            .select(*[F.col(f"__r.{c}").alias(c) for c in cols]))


def latest_lookup(left: DataFrame, right: DataFrame, left_key: str, right_key: str, right_cols: dict[str, str],
                  time_col: str = "event_time", tie_col: str = "id") -> DataFrame:
    """Left join each row to its key's newest right row, whatever the left row's time."""
    latest = latest_per_key(right.where(F.col(right_key).isNotNull()), [right_key], time_col, tie_col)
    picked = latest.select(F.col(right_key).alias(_K), *[F.col(c).alias(o) for o, c in right_cols.items()])
    return left.join(picked, left[left_key] == picked[_K], "left").drop(_K)


def _time(col: str, direction: str) -> Column:
    micros = F.unix_micros(F.col(col))
    return micros if direction == "backward" else -micros


def _bucket(bucket_seconds: int) -> Column:
    return F.floor(F.col(_T) / F.lit(bucket_seconds * 1_000_000))


def _prepare_left(left: DataFrame, left_key: str, left_time: str, direction: str, bucket_seconds: int,
                  salt_buckets: int) -> DataFrame:
    """Left rows with key, time and bucket; rows without a key or time get a salted bucket and no key."""
    lt = left.withColumn(_K, F.col(left_key)).withColumn(_T, _time(left_time, direction))
    ok = F.col(_K).isNotNull() & F.col(_T).isNotNull()
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salt_buckets))
    return (lt.withColumn(_LB, ok)
            .withColumn(_K, F.when(ok, F.col(_K)))
            .withColumn(_B, F.when(ok, _bucket(bucket_seconds)).otherwise(salt)))


def asof_join(left: DataFrame, right: DataFrame, left_key: str, left_time: str, right_key: str, right_time: str,
              right_id: str, right_cols: dict[str, str], how: str = "left", direction: str = "backward",
              bucket_seconds: int = DEFAULT_BUCKET_SECONDS, salt_buckets: int = 1024) -> DataFrame:
    """Attach to each left row the right row of equal key with the greatest (time, id) at or before its time.

    ``direction="forward"`` instead takes the earliest right row at or after
    the left time (equal times again prefer the greater id). ``right_cols``
    maps output names to right column names; the winning row is carried as one
    struct, so a NULL field stays NULL instead of inheriting an older value.
    ``how="inner"`` drops left rows without a match.

    The left input is read once: its rows meet the right rows in one
    shuffle on (key, bucket); the newest right row of earlier buckets is
    joined on afterwards from a table with one row per (key, bucket).
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    out_names = list(right_cols)
    lcols = left.columns
    lt = _prepare_left(left, left_key, left_time, direction, bucket_seconds, salt_buckets)
    r = (right.where(F.col(right_key).isNotNull() & F.col(right_time).isNotNull())
         .select(F.col(right_key).alias(_K), _time(right_time, direction).alias(_T), F.col(right_id).alias(_RID),
                 F.struct(*[F.col(c).alias(o) for o, c in right_cols.items()]).alias(_PAY))
         .withColumn(_B, _bucket(bucket_seconds)))

    rows = lt.withColumn(_ORD, F.lit(1)).unionByName(r.withColumn(_ORD, F.lit(0)), allowMissingColumns=True)
    running = (Window.partitionBy(_K, _B).orderBy(_T, _ORD, _RID)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lefts = rows.withColumn(_M, F.last(_PAY, ignorenulls=True).over(running)).where(F.col(_ORD) == 1)

    need = lefts.where(F.col(_LB) & F.col(_M).isNull()).select(_K, _B).distinct().withColumn(_SEED, F.lit(True))
    last_in_bucket = r.groupBy(_K, _B).agg(F.max_by(F.struct(_T, _RID, _PAY), F.struct(_T, _RID)).alias(_LAST))
    before = Window.partitionBy(_K).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    seeds = (need.join(last_in_bucket, [_K, _B], "full")
             .withColumn("__carry", F.last(_LAST, ignorenulls=True).over(before))
             .where(F.col(_SEED) & F.col("__carry").isNotNull())
             .select(_K, _B, F.col(f"__carry.{_PAY}").alias("__seed_pay")))
    matched = (lefts.join(seeds, [_K, _B], "left")
               .withColumn(_M, F.coalesce(F.col(_M), F.col("__seed_pay"))))
    if how == "inner":
        matched = matched.where(F.col(_M).isNotNull())
    return matched.select(*lcols, *[F.col(f"{_M}.{o}").alias(o) for o in out_names])


def nearest_join(left: DataFrame, right: DataFrame, left_key: str, left_time: str, right_key: str, right_time: str,
                 right_id: str, right_cols: dict[str, str], gap_col: str = "gap_seconds",
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS, salt_buckets: int = 1024) -> DataFrame:
    """Attach the right row closest in time, before or after.

    The smaller absolute gap wins; equal gaps prefer the row at or before the
    left time, then the greater id. ``gap_col`` is right time minus left time
    in whole seconds (negative when the match is earlier).

    Both directions are read off one shuffle on (key, bucket), as in ``asof_join``.
    """
    lt = _prepare_left(left, left_key, left_time, "backward", bucket_seconds, salt_buckets)
    r = (right.where(F.col(right_key).isNotNull() & F.col(right_time).isNotNull())
         .select(F.col(right_key).alias(_K), _time(right_time, "backward").alias(_T), F.col(right_id).alias(_RID),
                 F.struct(_time(right_time, "backward").alias("t"),
                          F.struct(*[F.col(c).alias(o) for o, c in right_cols.items()]).alias("row")).alias(_PAY))
         .withColumn(_B, _bucket(bucket_seconds)))

    rows = lt.withColumn(_ORD, F.lit(1)).unionByName(r.withColumn(_ORD, F.lit(0)), allowMissingColumns=True)
    bucket = Window.partitionBy(_K, _B).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lefts = rows.withColumns({
        "__back": F.last(_PAY, ignorenulls=True).over(bucket.orderBy(_T, _ORD, _RID)),
        "__next": F.last(_PAY, ignorenulls=True).over(bucket.orderBy(F.desc(_T), _ORD, _RID)),
    }).where(F.col(_ORD) == 1)

    need = (lefts.where(F.col(_LB) & (F.col("__back").isNull() | F.col("__next").isNull()))
            .select(_K, _B).distinct().withColumn(_SEED, F.lit(True)))
    ends = r.groupBy(_K, _B).agg(F.max_by(_PAY, F.struct(_T, _RID)).alias("__end"),
                                 F.max_by(_PAY, F.struct(-F.col(_T), _RID)).alias("__start"))
    others = Window.partitionBy(_K).rowsBetween(Window.unboundedPreceding, -1)
    seeds = (need.join(ends, [_K, _B], "full")
             .withColumns({"__seed_back": F.last("__end", ignorenulls=True).over(others.orderBy(_B)),
                           "__seed_next": F.last("__start", ignorenulls=True).over(others.orderBy(F.desc(_B)))})
             .where(F.col(_SEED)).select(_K, _B, "__seed_back", "__seed_next"))
    both = lefts.join(seeds, [_K, _B], "left").withColumns({
        "__back": F.coalesce("__back", "__seed_back"), "__next": F.coalesce("__next", "__seed_next")})
    gap_back, gap_next = F.col(_T) - F.col("__back.t"), F.col("__next.t") - F.col(_T)
    use_back = F.col("__back").isNotNull() & (F.col("__next").isNull() | (gap_back <= gap_next))
    found = both.withColumn(_M, F.when(use_back, F.col("__back")).otherwise(F.col("__next")))
    return found.select(*left.columns, *[F.col(f"{_M}.row.{o}").alias(o) for o in right_cols],
                        F.floor((F.col(f"{_M}.t") - F.col(_T)) / F.lit(1_000_000)).cast("bigint").alias(gap_col))


def prior_count(left: DataFrame, right: DataFrame, left_key: str, left_time: str, right_key: str, right_time: str,
                out_col: str = "matches", bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                salt_buckets: int = 1024) -> DataFrame:
    """Count, for each left row, the right rows of equal key at or before its time.

    This is what an unbounded ``r.t <= l.t`` join would fan out to, computed
    without building the pairs. Left rows with a NULL key or time count 0.
    """
    lcols = left.columns
    lt = _prepare_left(left, left_key, left_time, "backward", bucket_seconds, salt_buckets)
    r = (right.where(F.col(right_key).isNotNull() & F.col(right_time).isNotNull())
         .select(F.col(right_key).alias(_K), _time(right_time, "backward").alias(_T))
         .withColumn(_B, _bucket(bucket_seconds))
         .groupBy(_K, _B, _T).agg(F.count("*").alias("__n")))
    rows = (lt.withColumn(_ORD, F.lit(1)).withColumn("__n", F.lit(0).cast("bigint"))
            .unionByName(r.withColumn(_ORD, F.lit(0)), allowMissingColumns=True))
    running = (Window.partitionBy(_K, _B).orderBy(_T, _ORD)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lefts = rows.withColumn("__run", F.sum("__n").over(running)).where(F.col(_ORD) == 1)
    need = lefts.where(F.col(_LB)).select(_K, _B).distinct().withColumn(_SEED, F.lit(True))
    per_bucket = r.groupBy(_K, _B).agg(F.sum("__n").alias("__bn"))
    before = Window.partitionBy(_K).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    seeds = (need.join(per_bucket, [_K, _B], "full")
             .withColumn("__carry", F.coalesce(F.sum("__bn").over(before), F.lit(0)))
             .where(F.col(_SEED)).select(_K, _B, "__carry"))
    counted = lefts.join(seeds, [_K, _B], "left")
    total = F.when(F.col(_LB), F.col("__run") + F.coalesce(F.col("__carry"), F.lit(0))).otherwise(F.lit(0))
    return counted.select(*lcols, total.cast("bigint").alias(out_col))


def with_neighbour(df: DataFrame, key: list[str], order: list[str], part: Column, value: Column, out: str,
                   following: bool = False) -> DataFrame:
    """Add ``value`` of the previous row of equal ``key`` (or of the following one) as ``out``; NULL if there is none.

    ``part`` must not fall as ``order`` rises. It cuts a long key into parts that
    are sorted apart; only the row at the edge of each part meets the next part.
    Keys must not be NULL.
    """
    rows = df.withColumns({_B: part, _PAY: F.struct(value.alias("v")), _ORD: F.struct(*order)})
    inside, across = Window.partitionBy(*key, _B).orderBy(_ORD), Window.partitionBy(*key).orderBy(_B)
    near, edge = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    edges = (rows.groupBy(*key, _B).agg(edge(_PAY, _ORD).alias(_LAST))
             .select(*key, _B, near(_LAST).over(across).alias(_SEED)))
    return (rows.withColumn(_M, near(_PAY).over(inside)).join(edges, [*key, _B])
            .select(*df.columns, F.coalesce(_M, _SEED)["v"].alias(out)))


def with_position(df: DataFrame, key: list[str], order: list[str], part: Column, out: str) -> DataFrame:
    """Number the rows of each ``key`` from 1 in ``order``; ``part`` cuts long keys as in ``with_neighbour``."""
    rows = df.withColumn(_B, part)
    before = Window.partitionBy(*key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*key, _B).agg(F.count(F.lit(1)).alias("__n"))
              .select(*key, _B, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_SEED)))
    place = F.row_number().over(Window.partitionBy(*key, _B).orderBy(*order))
    return rows.withColumn(_M, place).join(starts, [*key, _B]).select(
        *df.columns, (F.col(_M) + F.col(_SEED)).cast("int").alias(out))
