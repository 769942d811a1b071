"""Build small current source tables for tests from a few dict rows."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from opslake import specs

BASE = datetime(2026, 6, 1, 12, 0)


def table(spark, name: str, rows: list[dict]):
    s = specs.spec(name)
    cols = s.column_names
    types = dict(s.all_columns)
    out = []
    for r in rows:
        vals = []
        for c in cols:
            v = r.get(c)
            if v is not None and types[c].startswith("decimal") and not isinstance(v, Decimal):
                v = Decimal(str(v))
            vals.append(v)
        out.append(tuple(vals))
    return spark.createDataFrame(out, s.spark_schema())


def tables(spark, **rows) -> dict:
    return {name: table(spark, name, rows.get(name, [])) for name in specs.SOURCE_TABLES}
