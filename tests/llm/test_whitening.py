import math

import numpy as np
import pytest

from opslake.llm.whitening import principal_components, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def vectors(count=60, size=5):
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(count, size)) @ rng.normal(size=(size, size)) + 2
    return [(i, [float(c) for c in row], "mine") for i, row in enumerate(mixed)]


def test_components_equal_an_eigensolver():
    rows = np.random.default_rng(1).normal(size=(200, 6)) * [100, 10, 1, 1e-1, 1e-2, 1e-3]
    covariance = np.cov(rows.T)
    components, eigenvalues = principal_components(covariance)
    assert eigenvalues == pytest.approx(np.linalg.eigvalsh(covariance)[::-1], rel=1e-9)
    assert components.T @ components == pytest.approx(np.eye(6), abs=1e-12)


def test_dependent_dimensions_have_no_component():
    rows = np.random.default_rng(1).normal(size=(50, 3))
    _, eigenvalues = principal_components(np.cov(np.hstack([rows, rows]).T))
    assert len(eigenvalues) == 3


def test_whitening_equals_brute_force(spark):
    rows = vectors()
    odd = [(100, None, ""), (101, [], ""), (102, [1.0, None, 1.0, 1.0, 1.0], ""), (103, [math.nan] * 5, ""), (104, [math.inf] * 5, ""), (105, [1.0], "")]
    copies = [(200 + i, rows[0][1], "copy") for i in range(30)] + [(None, rows[1][1], "")]
    found = whiten(spark.createDataFrame(rows + odd + copies, SCHEMA).repartition(4)).collect()
    x = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v, _ in rows + copies}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, components = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 4 * (len(rows) + len(copies))
    signs = {}
    for r in found:
        k = -r.component
        projected = (x[r.vec_id] - sums / n) @ components[:, k] / np.sqrt(values[k])
        sign = signs.setdefault(k, np.sign(projected * r.whitened))
        assert (r.n, r.deviation) == (n, int(((n * x[r.vec_id] - sums) ** 2).sum()))
        assert r.whitened == pytest.approx(sign * projected, abs=1e-9)
        assert r.explained == pytest.approx(values[k] / values.sum())
        assert r.identity_error < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], [(1, None, "")]])
def test_no_variance_gives_no_rows(spark, rows):
    assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_large_entries_stay_exact(spark):
    rows = [(i, [1e5 + i, -1e5 + i * i], "") for i in range(9)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string")).where("component = 1").collect()
    x = np.array([[256 * (100000 + i), 256 * (i * i - 100000)] for i in range(9)], object)
    assert {r.vec_id: int(r.deviation) for r in found} == {i: int(sum((9 * x[i] - x.sum(axis=0)) ** 2)) for i in range(9)}
