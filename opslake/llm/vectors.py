"""Embedding vectors as whole numbers, which sum up and multiply exactly in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps per unit to which entries are rounded down.
SCALE = 256
#: Entries of this size or more, in steps, count as not finite: scores of such vectors would not fit a long.
LIMIT = 1 << 25


def finite(vector: Column) -> Column:
    """True for a vector all of whose entries are finite numbers; false for a null or an empty one."""
    entries = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LIMIT / SCALE, F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & entries, F.lit(False))


def steps(vector: Column) -> Column:
    """Each entry times ``SCALE``, rounded down, as a long."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE))


def whole_vectors(df: DataFrame, vector: str, *columns: Column | str) -> DataFrame:
    """``columns`` and the vector's steps as ``x``, without the rows whose vector is unusable.

    Vectors are comparable only if they are equally long. Where lengths
    differ, the most frequent one stays (of several, the longest).
    """
    usable = df.where(finite(F.col(vector)))
    lengths = usable.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).limit(1).collect()
    if lengths:
        usable = usable.where(F.size(vector) == lengths[0].n)
    return usable.select(*columns, steps(F.col(vector)).alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists of longs as a matrix with one row per list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
