"""Lake layout and loading: once-per-file import, clustered writes, retention, registration."""

import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from opslake.sources import lake
from opslake.specs import SOURCE_TABLES


def test_import_once_per_file_and_skips_stray_files(spark):
    root = tempfile.mkdtemp(prefix="opslake-import-")
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "n int, s string")
    df.write.parquet(f"{root}/marts/one/month=202606")
    df.limit(1).write.parquet(f"{root}/marts/two/deep/er")
    with open(f"{root}/marts/one/notes.txt", "w") as fh:
        fh.write("not parquet")
    spark.createDataFrame([(9, "z")], "n int, s string").coalesce(1).write.parquet(f"{root}/loose")
    loose = [f for f in os.listdir(f"{root}/loose") if f.endswith(".parquet")][0]
    os.link(f"{root}/loose/{loose}", f"{root}/marts/{loose}")
    first = {r.table_name: (r.files, r.rows) for r in
             lake.import_marts(spark, f"{root}/marts", f"{root}/wh", f"{root}/ledger").collect()}
    assert first["one"][1] == 3 and first["two"][1] == 1
    second = lake.import_marts(spark, f"{root}/marts", f"{root}/wh", f"{root}/ledger").collect()
    assert all(r.rows == 0 and r.files == 0 for r in second)
    assert spark.read.parquet(f"{root}/wh/one").count() == 3
    assert "n" in spark.read.parquet(f"{root}/wh/one").columns


def test_clustered_rerun_replaces(spark):
    root = tempfile.mkdtemp(prefix="opslake-clustered-")
    df = spark.createDataFrame([("r1", "e1", datetime(2026, 6, 3)), ("r2", "e2", datetime(2026, 7, 1))],
                               "region_id string, engagement_id string, timestamp timestamp")
    for _ in range(2):
        lake.write_clustered(df, f"{root}/t", "timestamp", ["region_id", "engagement_id", "timestamp"])
    back = lake.read_clustered(spark, f"{root}/t")
    assert back.count() == 2
    assert sorted(r.month for r in back.collect()) == [202606, 202607]
    assert sorted(x for x in os.listdir(f"{root}/t") if x.startswith("__month")) == ["__month=202606", "__month=202607"]
    moved = df.withColumn("timestamp", F.lit(datetime(2026, 7, 2)))
    lake.write_clustered(moved, f"{root}/t", "timestamp", ["region_id", "engagement_id", "timestamp"])
    assert [r.month for r in lake.read_clustered(spark, f"{root}/t").collect()] == [202607, 202607]


def test_import_skips_empty_folders_and_repeats_a_broken_run_safely(spark):
    root = tempfile.mkdtemp(prefix="opslake-import-")
    os.makedirs(f"{root}/marts/empty")
    spark.range(5).write.parquet(f"{root}/marts/full")
    lake.import_marts(spark, f"{root}/marts", f"{root}/warehouse", f"{root}/ledger")
    again = lake.import_marts(spark, f"{root}/marts", f"{root}/warehouse", f"{root}/second-ledger")
    assert [(r.table_name, r.rows) for r in again.collect()] == [("full", 5)]
    assert spark.read.parquet(f"{root}/warehouse/full").count() == 5


def test_retention_keeps_a_row_exactly_thirty_days_old(spark):
    now = "2026-07-10T00:00:00Z"
    cutoff = int(datetime(2026, 6, 10, tzinfo=timezone.utc).timestamp() * 1000)
    df = spark.createDataFrame([(cutoff,), (cutoff - 1,), (cutoff + 1,)], "ms bigint").withColumn(
        "d", F.to_date(F.timestamp_millis("ms")))
    kept = sorted(r.ms for r in lake.apply_retention(df, "ms", 30, now, date_col="d").collect())
    assert kept == [cutoff, cutoff + 1]


def test_register_tables_is_idempotent(spark):
    loc = tempfile.mkdtemp(prefix="opslake-db-")
    first = sorted(tuple(r) for r in lake.register_tables(spark, "lake_test", f"{loc}/lake_test.db").collect())
    second = sorted(tuple(r) for r in lake.register_tables(spark, "lake_test", f"{loc}/lake_test.db").collect())
    assert first == second and len(first) == len(SOURCE_TABLES)
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES lake_test.units_iceberg").collect()}
    assert props["primary_key"] == "id"


def test_month_filter_prunes_partitions(spark):
    root = tempfile.mkdtemp(prefix="opslake-prune-")
    df = spark.createDataFrame([("r1", "e1", datetime(2026, 6, 3)), ("r2", "e2", datetime(2026, 7, 1))],
                               "region_id string, engagement_id string, timestamp timestamp")
    lake.write_clustered(df, f"{root}/t", "timestamp", ["region_id", "engagement_id", "timestamp"])
    q = spark.read.parquet(f"{root}/t").where(F.col("__month") == 202607).where(F.col("region_id") == "r2")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(__month" in plan and "PushedFilters: [IsNotNull(region_id)" in plan
    assert q.count() == 1


def test_a_layer_sorted_by_region_has_no_folder_for_each(spark):
    path = tempfile.mkdtemp(prefix="opslake-layer-") + "/t"
    rows = spark.range(200).selectExpr("concat('r', id % 50) AS region_id", "timestamp_seconds(id % 2 * 86400) AS event_time")
    lake.write_layer(rows, path, "event_time", sort_cols=["region_id"])
    stored = spark.read.parquet(path)
    assert sorted(stored.select(*rows.columns).collect()) == sorted(rows.collect())
    files = stored.groupBy(F.input_file_name()).agg(F.collect_list("region_id").alias("regions")).collect()
    assert len(files) == 2 and all(f.regions == sorted(f.regions) for f in files)
