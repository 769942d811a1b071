"""Scalar helpers: factors, flags, exact decimals, times and distances.

Decimal note: by default Spark rounds products of more than 38 digits to 6
places in mid-formula. Formulas of readings are therefore built inside
``exact_decimals``, where a product keeps all its places and is NULL if its
whole digits do not fit; with ``product``, that happens only to results too large
for a measure. Literals are written as decimals (never Python floats, which
become doubles), and the result is cast to DECIMAL(19,4) once at the end, which
rounds half up.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from opslake.session import settings

MEASURE = "decimal(19,4)"
EARTH_RADIUS_KM = 6371.0
UNKNOWN_DISTANCE = 1e9


def D(text: str) -> Column:
    """An exact decimal literal, e.g. ``D("0.15")`` is DECIMAL(2,2)."""
    return F.lit(Decimal(text))


def exact_decimals(spark: SparkSession) -> AbstractContextManager[None]:
    """Columns that a ``select`` resolves inside this ``with`` block keep every decimal place of their products."""
    return settings(spark, {"spark.sql.decimalOperations.allowPrecisionLoss": "false"})


def product(*factors: Column | str) -> Column:
    """The product of decimals, multiplied from the left; NULL if it has too many whole digits.

    Readings come before factors of them, so that a zero reading gives zero whatever the factor.
    """
    return reduce(F.try_multiply, factors)


def to_measure(col: Column) -> Column:
    """Round a formula result half up to DECIMAL(19,4); NULL if it does not fit."""
    return col.try_cast(MEASURE)


def lookup_factor(col: Column | str, mapping: dict[str, str], default: str) -> Column:
    """Simple CASE from a label to a decimal factor; NULL and unknown labels take the default."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for label, factor in mapping.items():
        expr = (F.when(c == label, D(factor)) if expr is None else expr.when(c == label, D(factor)))
    return D(default) if expr is None else expr.otherwise(D(default))


def flag(cond: Column) -> Column:
    """Boolean of a condition where an unknown (NULL) condition counts as false."""
    return F.coalesce(cond, F.lit(False))


def indicator(cond: Column) -> Column:
    """[p]: 1 when p is true, 0 when false or NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def fill_missing(col: Column | str, default: str = "0.0") -> Column:
    """COALESCE an absent reading to a decimal default."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, D(default))


def latest_time(*cols: Column, strict: bool = False) -> Column:
    """GREATEST of timestamps; NULLs are skipped unless ``strict`` propagates them."""
    g = F.greatest(*cols)
    if not strict:
        return g
    any_null = None
    for c in cols:
        any_null = c.isNull() if any_null is None else (any_null | c.isNull())
    return F.when(any_null, F.lit(None).cast("timestamp")).otherwise(g)


def truncate_millis(col: Column | str) -> Column:
    """Cut microsecond timestamps to milliseconds."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("millisecond", c)


def parse_instant(col: Column | str) -> Column:
    """ISO-8601 (``T`` or space, ``Z`` or offset, 0 to 9 fraction digits) to a timestamp, NULL if unparseable."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("timestamp")


def epoch_millis(col: Column | str) -> Column:
    """Epoch milliseconds of a time text in any of the accepted layouts."""
    return F.unix_millis(parse_instant(col))


def month_key(col: Column | str) -> Column:
    """year * 100 + month, as used for monthly partitions."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 100 + F.month(c)).cast("int")


def normalize_heading(col: Column | str) -> Column:
    """Wrap degrees into [0, 360) exactly: -10.5 gives 349.5 and 720 gives 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.pmod(c, D("360")).cast(MEASURE)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371; NULL if any input is NULL."""
    p1, p2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dlat = p2 - p1
    dlon = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    root = F.sqrt(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.when(root > 1.0, F.lit(1.0)).otherwise(root))


def travel_time_sec(distance_km: Column, speed_kmh: Column) -> Column:
    """distance / speed * 3600 when the speed is positive and the distance known, else the 1e9 sentinel."""
    speed = speed_kmh.cast("double")
    ok = (speed > 0) & distance_km.isNotNull()
    return F.when(flag(ok), distance_km / speed * 3600.0).otherwise(F.lit(UNKNOWN_DISTANCE))


def json_field(col: Column | str, path: str, typ: str = "string") -> Column:
    """One field of a JSON text by JSONPath (``$.a.b``), coerced to ``typ``; NULL if absent or not castable.

    For many fields of one document, parse once with ``from_json`` instead.
    """
    c = F.col(col) if isinstance(col, str) else col
    value = F.get_json_object(c, path)
    return value if typ == "string" else value.try_cast(typ)
