"""Helpers for comparing Spark results with reference SQL and brute-force answers."""

from __future__ import annotations

from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

FEED_TABLES = ["change_events", "mart_upserts", "target_requests"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _cell(v):
    if v is None or v is pd.NA or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT:
        return "<null>"
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (float, Decimal, np.floating, int, np.integer)):
        return f"{float(v):.6f}"
    return str(v)


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is None:
                s = s.dt.tz_localize("UTC")
            df[c] = s.dt.tz_convert("UTC").map(lambda x: "<null>" if pd.isna(x) else x.isoformat())
        else:
            df[c] = df[c].map(_cell)
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def assert_same(spark_df, expected: pd.DataFrame):
    got = normalize(spark_df.toPandas())
    exp = normalize(expected)
    assert list(got.columns) == list(exp.columns)
    if not got.equals(exp):
        merged = got.merge(exp, how="outer", indicator=True)
        diff = merged[merged["_merge"] != "both"]
        raise AssertionError(f"{len(got)} vs {len(exp)} rows; differing rows:\n{diff.head(20).to_string()}")
