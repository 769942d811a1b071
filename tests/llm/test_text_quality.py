import numpy as np
from pyspark.sql import functions as F

from opslake.llm import quality


def made_up_text(good, seed):
    words = np.random.default_rng(seed).choice(["stone", "river", "morning", "paper"], 40)
    return " ".join(words) + "." if good else "!! ".join(w.upper() for w in words)


def test_held_out_accuracy_and_odd_rows(spark):
    rows = [(i, made_up_text(i % 4 > 0, i)) for i in range(800)]
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (902, "x"), (902, "x"), (903, "word " * 50000)], "doc_id long, text string")
    labels = spark.createDataFrame([*[(i, int(i % 4 > 0)) for i in range(0, 800, 2)], (900, None), (5000, 1)], "doc_id long, quality int")
    model = quality.train(docs, labels, F.col("doc_id") % 3 != 1)
    found = quality.score_quality(docs.withColumn("score", F.lit("old")), model).collect()
    assert len(found) == 805
    assert all(0 <= r.score <= 1 for r in found)
    held_out = [r for r in found if r.doc_id < 800 and r.doc_id % 3 == 1]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 > 0) for r in held_out]) > 0.95


def test_pairs_do_not_cross_texts():
    features = quality.text_features(np.frombuffer(b"aa1", np.uint8), np.array([0, 1, 3, 3]))
    assert (features[:, :-1] > 0).sum(1).tolist() == [0, 1, 0]


def test_without_trusted_texts(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality.score_quality(docs, quality.train(docs, labels, F.lit(True))).collect()] == [0.5]
