"""Ranking, top-k, level order, clearance and masking on small built rows."""

from pyspark.sql import functions as F

from opslake.operators import relational as rel


def test_rank_rows_is_global_and_dense(spark):
    rows = [(i % 7, f"k{i:03d}") for i in range(200)] + [(None, "z")]
    df = spark.createDataFrame(rows, "v int, k string").repartition(5)
    out = rel.rank_rows(df, [F.col("v").desc_nulls_last(), F.col("k").asc()], partitions=4).collect()
    expected = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    got = sorted(out, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, len(rows) + 1))
    assert [(r["v"], r["k"]) for r in got] == expected


def test_top_k_per_group_and_overall(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("a", 2), ("b", 5), ("b", None)], "g string, v int")
    per = rel.top_k(df, [F.col("v").desc_nulls_last()], 2, by=["g"]).collect()
    assert {(r.g, r.v, r["rank"]) for r in per} == {("a", 2, 2), ("a", 3, 1), ("b", 5, 1), ("b", None, 2)}
    top = rel.top_k(df, [F.col("v").desc_nulls_last()], 2).collect()
    assert sorted((r.v, r["rank"]) for r in top) == [(3, 2), (5, 1)]


def test_levels_by_declared_order_not_text(spark):
    df = spark.createDataFrame([(x,) for x in ["low", "medium", "high", "critical", "HIGH", None]], "t string")
    got = {r.t for r in rel.filter_min_level(df, "t", "threat_level", "high").collect()}
    assert got == {"high", "critical"}


def test_clearance_hides_unknown_and_null(spark):
    df = spark.createDataFrame([(x,) for x in [" Secret", "top_secret", "unclassified", "cosmic", None]], "c string")
    got = {r.c for r in rel.filter_by_clearance(df, "secret", "c").collect()}
    assert got == {" Secret", "unclassified"}


def test_mask_by_role(spark):
    df = spark.createDataFrame([("x", "commander"), ("y", "analyst"), ("z", None)], "a string, role string")
    got = {r.a0 for r in df.select(rel.mask_by_role(F.col("a"), F.col("role")).alias("a0")).collect()}
    assert got == {"x", None}


def test_conform_schema_and_json_field(spark):
    from pyspark.sql import types as T

    from opslake.functions import json_field

    df = spark.createDataFrame([("1.5000", "x", "drop me", '{"a": {"b": "2026-06-01T00:00:00Z"}, "n": "7"}')],
                               "v string, name string, extra string, doc string")
    schema = T.StructType([T.StructField("value", T.DecimalType(19, 4)), T.StructField("name", T.StringType()),
                           T.StructField("missing", T.IntegerType())])
    out = rel.conform_schema(df, schema, {"v": "value"})
    assert out.columns == ["value", "name", "missing"]
    r = out.first()
    assert (str(r.value), r.name, r.missing) == ("1.5000", "x", None)
    j = df.select(json_field("doc", "$.a.b", "timestamp").alias("t"), json_field("doc", "$.n", "int").alias("n"),
                  json_field("doc", "$.zz").alias("z")).first()
    assert (j.t.year, j.n, j.z) == (2026, 7, None)


def test_ranks_are_gapless_over_many_rows_with_a_payload(spark):
    rows = spark.range(1_200_000).select("id", F.xxhash64("id").alias("score"), F.repeat(F.lit("x"), 40).alias("payload"))
    ranked = rel.rank_rows(rows, [F.col("score"), F.col("id")], partitions=16)
    found = ranked.agg(F.countDistinct("rank").alias("different"), F.min("rank").alias("least"), F.max("rank").alias("most")).first()
    assert tuple(found) == (1_200_000, 1, 1_200_000)
