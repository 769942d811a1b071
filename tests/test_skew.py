"""Hot keys: one key holding a third of all rows still gets exact as-of matches and counts."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from opslake.operators.temporal import asof_join, prior_count

T0 = datetime(2026, 6, 1)


def build(n, seed, prefix):
    rng = np.random.default_rng(seed)
    keys = np.where(rng.random(n) < 1 / 3, "hot", np.char.add("k", rng.integers(0, 40, n).astype(str)))
    minutes = rng.integers(0, 3 * 24 * 60, n)
    return pd.DataFrame({"id": [f"{prefix}{i:05d}" for i in range(n)], "key": keys,
                         "ts": [T0 + timedelta(minutes=int(m)) for m in minutes]})


def test_hot_key_asof_and_counts(spark):
    left, right = build(3000, 1, "l"), build(2000, 2, "r")
    ldf = spark.createDataFrame(left, "id string, key string, ts timestamp")
    rdf = spark.createDataFrame(right.rename(columns={"id": "rid"}), "rid string, key string, ts timestamp")
    got = asof_join(ldf, rdf, "key", "ts", "key", "ts", "rid", {"m": "rid"}, bucket_seconds=3600).toPandas()
    r_sorted = right.sort_values(["ts", "id"]).rename(columns={"id": "m"})
    expected = pd.merge_asof(left.sort_values("ts"), r_sorted, on="ts", by="key", direction="backward",
                             allow_exact_matches=True)
    assert dict(zip(got["id"], got["m"].where(got["m"].notna(), None))) == dict(
        zip(expected["id"], expected["m"].where(expected["m"].notna(), None)))
    counts = prior_count(ldf, rdf, "key", "ts", "key", "ts", bucket_seconds=3600).toPandas()
    by_key = {k: np.sort(g["ts"].values) for k, g in right.groupby("key")}
    want = {row.id: int(np.searchsorted(by_key.get(row.key, np.array([], dtype="datetime64[ns]")),
                                        np.datetime64(row.ts), side="right")) for row in left.itertuples()}
    assert dict(zip(counts["id"], counts["matches"])) == want
    hot_buckets = ldf.where("key = 'hot'").select(F.floor(F.unix_seconds("ts") / 3600)).distinct().count()
    assert hot_buckets > 50
