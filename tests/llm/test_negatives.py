import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from opslake.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def brute_force(rows):
    x = {i: [math.floor(256 * c) for c in v] for i, v, _ in rows}
    label = {i: c for i, _, c in rows}
    score = {(a, b): sum(p * q for p, q in zip(x[a], x[b], strict=True)) for a in x for b in x if a % 5 == 0}
    found = []
    for a in (i for i in x if i % 5 == 0):
        ranked = sorted((i for i in x if i != a), key=lambda i: (-score[a, i], i))
        for p in [i for i in ranked if label[i] == label[a]][:5]:
            fit = [i for i in ranked if label[i] != label[a] and 30 * score[a, p] <= 100 * score[a, i] <= 90 * score[a, p]]
            found += [(a, p, k + 1, i, score[a, p], score[a, i]) for k, i in enumerate(fit[:10])]
    return sorted(found)


def rows_of(count, size, seed=5):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(3, size))
    labels = rng.integers(0, 3, count).tolist()
    return [(i, (centres[rng.integers(0, 3)] + rng.normal(size=size)).tolist(), labels[i]) for i in range(count)]


def mined(spark, rows):
    df = spark.createDataFrame([(*r, "mine") for r in rows], SCHEMA).repartition(4)
    return sorted(tuple(r) for r in negatives.mine_negatives(df, F.col("vec_id") % 5 == 0).collect())


def test_equals_brute_force(spark):
    rows = rows_of(150, 20)
    assert mined(spark, rows) == brute_force(rows)


def test_copies_and_ties(spark):
    rows = [(i, [1.0, 0.5] if i % 2 else [0.5, 0.5], i % 3) for i in range(90)]
    assert mined(spark, rows) == brute_force(rows)


def test_many_blocks_and_cells(spark, monkeypatch):
    monkeypatch.setattr(negatives, "LEAST_CELLS", 3)
    monkeypatch.setattr(negatives, "SIDE", 1)
    rows = rows_of(120, 4, seed=9)
    assert mined(spark, rows) == brute_force(rows)


def test_unusable_rows_take_no_part(spark):
    rows = rows_of(60, 4)
    odd = [(100, None, 1), (105, [], 1), (110, [1.0, None, 1.0, 1.0], 1), (115, [math.nan] * 4, 1), (120, [9.0] * 4, None), (None, [9.0] * 4, 1), (125, [9.0], 1)]
    assert mined(spark, rows + odd + rows[:9]) == brute_force(rows)


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0], 1)], [(0, [1.0, 2.0], 1), (5, [1.0, 2.0], 1)], [(0, None, None)]])
def test_nothing_to_mine(spark, rows):
    assert mined(spark, rows) == []
