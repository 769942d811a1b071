"""Embedding whitening by a pivoted Cholesky factor and one-sided Jacobi rotations.

The covariance of the distinct vectors is summed in whole numbers, so it is
exact and does not depend on how Spark deals the rows out. Its pivoted Cholesky
factor L has orthogonal columns after Jacobi rotations from the right; their
squared lengths are the eigenvalues, and the columns at unit length are the
components. The covariance itself is never diagonalised, which keeps small
eigenvalues accurate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.corpus import map_batches, stored
from opslake.llm.vectors import matrix, whole_vectors

#: Rows whose products are summed at once: sums of so many squares of steps below 2^20 fit a double exactly.
ROWS = 4096
#: Pivots below this share of the largest one are rounding noise: the vectors do not extend in that direction.
RANK_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` distinct vectors; one column of ``components`` and one eigenvalue per component."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """L and p with L L' = matrix[p][:, p]; L has as many columns as the matrix has ranks."""
    rest, order = matrix.astype(float).copy(), np.arange(len(matrix))
    lower = np.zeros_like(rest)
    floor = RANK_TOLERANCE * max(rest.diagonal().max(initial=0.0), 0.0)
    for k in range(len(rest)):
        pivot = k + int(np.argmax(rest.diagonal()[k:]))
        if rest[pivot, pivot] <= floor:
            return lower[:, :k], order
        swap = [pivot, k]
        order[[k, pivot]] = order[swap]
        lower[[k, pivot]] = lower[swap]
        rest[[k, pivot]] = rest[swap]
        rest[:, [k, pivot]] = rest[:, swap]
        lower[k, k] = np.sqrt(rest[k, k])
        lower[k + 1 :, k] = rest[k + 1 :, k] / lower[k, k]
        rest[k + 1 :, k + 1 :] -= np.outer(lower[k + 1 :, k], lower[k + 1 :, k])
    return lower, order


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; the longest column comes first."""
    columns = factor.T.copy()
    for _ in range(sweeps):
        rotated = False
        for i in range(len(columns) - 1):
            for j in range(i + 1, len(columns)):
                a, b, c = columns[i] @ columns[i], columns[j] @ columns[j], columns[i] @ columns[j]
                if abs(c) <= 1e-15 * np.sqrt(a * b):
                    continue
                rotated = True
                slope = (b - a) / (2 * c)
                tangent = (1.0 if slope >= 0 else -1.0) / (abs(slope) + np.hypot(1, slope))
                cosine = 1 / np.hypot(1, tangent)
                turn = np.array([[cosine, -cosine * tangent], [cosine * tangent, cosine]])
                columns[[i, j]] = turn @ columns[[i, j]]
        if not rotated:
            break
    lengths = np.einsum("ij,ij->i", columns, columns)
    return columns[np.argsort(-lengths, kind="stable")].T


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors as columns and their eigenvalues, largest first, without those that are zero."""
    lower, order = pivoted_cholesky(covariance)
    columns = np.zeros_like(lower)
    columns[order] = orthogonal_columns(lower)
    eigenvalues = np.einsum("ij,ij->j", columns, columns)
    return columns / np.sqrt(eigenvalues), eigenvalues


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, total = 0, np.zeros(0, np.int64)
    for batch in batches:
        if batch.num_rows:
            n, total = n + batch.num_rows, (total if n else 0) + matrix(batch["x"]).sum(axis=0)
    if n:
        yield pa.record_batch({"at": pa.array(range(-1, len(total)), pa.int32()), "value": pa.array([n, *total.tolist()], pa.int64())})


def _products(centre: np.ndarray):
    """Sums of the products of each two dimensions of a partition, taken from ``centre``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper = np.triu_indices(len(centre))
        total = np.zeros(len(upper[0]), object)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = matrix(batch["x"].slice(at, ROWS)) - centre
                small = np.abs(rows).max() < 1 << 20
                rows = rows.astype(float if small else object)
                found = (rows.T @ rows)[upper]
                total += (found.astype(np.int64) if small else found).astype(object)
        parts = [divmod(int(value), 1 << 62) for value in total]
        yield pa.record_batch({
            "at": pa.array(range(len(parts)), pa.int32()),
            "high": pa.array([high for high, _ in parts], pa.int64()),
            "low": pa.array([low for _, low in parts], pa.int64()),
        })

    return add


def learn(distinct: DataFrame) -> Whitening | None:
    """Fit on the distinct vectors ``x``; None if there are none or all dimensions are constant.

    What comes to Spark's driver are sums, one for each two dimensions.
    """
    value = F.sum(F.col("value").cast("decimal(38,0)")).alias("value")
    sums = {r.at: int(r.value) for r in map_batches(distinct, _sums, "at int, value long").groupBy("at").agg(value).collect()}
    if not sums:
        return None
    n, size = sums.pop(-1), len(sums)
    totals = [sums[i] for i in range(size)]
    centre = np.array([round(Fraction(s, n)) for s in totals], np.int64)
    parts = map_batches(distinct, _products(centre), "at int, high long, low long").groupBy("at")
    parts = parts.agg(*(F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low"))).collect()
    products = {r.at: (int(r.high) << 62) + int(r.low) for r in parts}
    off = [s - n * int(c) for s, c in zip(totals, centre, strict=True)]
    covariance = np.zeros((size, size))
    for at, (i, j) in enumerate(zip(*np.triu_indices(size), strict=True)):
        covariance[i, j] = covariance[j, i] = float(Fraction(n * products[at] - off[i] * off[j], n * n))
    components, eigenvalues = principal_components(covariance)
    if not len(eigenvalues):
        return None
    return Whitening(n, np.array(totals, np.int64), components, eigenvalues, float(np.trace(covariance)))


def _project(model: Whitening, count: int):
    weights = model.components[:, :count] / np.sqrt(model.eigenvalues[:count])
    whole = np.array([round(Fraction(int(s), model.n)) for s in model.sums], np.int64)
    rest = np.array([float(Fraction(int(s), model.n) - int(c)) for s, c in zip(model.sums, whole, strict=True)])

    largest = max(1, *(abs(int(s)) for s in model.sums)) * len(model.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                rows = matrix(part["x"])
                kind = np.int64 if largest * int(np.abs(rows).max()) < 1 << 63 else object
                whitened = ((rows - whole) - rest) @ weights
                yield pa.record_batch({
                    **{name: part[name] for name in part.schema.names if name != "x"},
                    "squares": pa.array(np.einsum("ij,ij->i", rows, rows), pa.int64()),
                    "by_sums": pa.array([str(v) for v in (rows.astype(kind) @ model.sums.astype(kind)).tolist()], pa.string()),
                    "whitened": pa.FixedSizeListArray.from_arrays(pa.array(whitened.ravel()), whitened.shape[1]).cast(pa.list_(pa.float64())),
                })

    return project


def whiten(df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """Project every vector on the first ``components`` components, each scaled to variance 1.

    Returns per usable row and component: the key, ``component`` (from 1, by
    falling eigenvalue), ``n`` (distinct vectors), ``deviation`` (squared
    distance from the mean, times n squared; exact, decimal), ``whitened``,
    ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the whitened distinct vectors' covariance is
    from the identity, at most).

    Copies of a vector count once in the fit but each returns its rows. Rows
    whose vector is null, empty, of another length or has a null or non-finite
    entry are left out; a null key stays. A table without variance (no row, one
    vector, only copies) has no components and gives no rows. Other columns are
    ignored.
    """
    rows = stored(whole_vectors(df, vector, F.col(key).alias("key")), "vectors")
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    model = learn(distinct)
    key_type = df.select(key).schema[0].dataType.simpleString()
    names = f"`{key}` {key_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if model is None:
        return df.sparkSession.createDataFrame([], names)
    count = min(components, len(model.eigenvalues))
    schema = "squares long, by_sums string, whitened array<double>"
    checked = map_batches(distinct, _project(model, count), schema).select(*(F.col("whitened")[i].alias(f"w{i}") for i in range(count)))
    pairs = [F.abs(F.covar_pop(f"w{i}", f"w{j}") - int(i == j)) for i in range(count) for j in range(i, count)]
    error = checked.agg(F.array_max(F.array(*pairs)).alias("error")).first().error
    n = F.lit(model.n).cast("decimal(19,0)")
    squares_of_sums = F.lit(str(sum(int(s) ** 2 for s in model.sums))).cast("decimal(38,0)")
    by_sums = F.col("by_sums").cast("decimal(38,0)")
    deviation = (n * n * F.col("squares") - n * by_sums * 2 + squares_of_sums).cast("decimal(38,0)")
    shares = F.array(*(F.lit(float(e / model.trace)) for e in model.eigenvalues[:count]))
    found = map_batches(rows, _project(model, count), f"key {key_type}, {schema}")
    return found.select("key", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("key").alias(key),
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("at")].alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
