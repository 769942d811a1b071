"""Shared helpers: stored intermediate tables, and text columns as byte buffers."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import opslake
from opslake.session import table_path, work_path

#: Bytes of text that a task turns into numpy arrays at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 12

_sent_to: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that it need not be installed there."""
    context = spark.sparkContext
    if context.applicationId not in _sent_to:
        source = Path(opslake.__file__).parent
        archive = Path(tempfile.mkdtemp(prefix="opslake-")) / "opslake_package.zip"
        with zipfile.ZipFile(archive, "w") as target:
            for file in sorted(source.rglob("*.py")):
                target.write(file, file.relative_to(source.parent))
        context.addPyFile(str(archive))
        _sent_to.add(context.applicationId)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """Run a function of this package over the Arrow batches of each partition."""
    send_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def map_groups(df: DataFrame, key: str, function: Callable[[tuple, pa.Table], pa.Table], schema: StructType | str) -> DataFrame:
    """Run a function of this package over each group of rows with one ``key``; groups must be of bounded size."""
    send_package(df.sparkSession)
    return df.groupBy(key).applyInArrow(function, schema)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps then reread the files instead of repeating the work, also
    after an executor is lost.
    """
    spark = df.sparkSession
    path = work_path(spark, "llm", name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(doc_id: str, folds: int) -> F.Column:
    """Fold number of a row: CRC-32 of its id as text, modulo ``folds``; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """The texts as UTF-8 bytes, a few at a time; null counts as empty."""
    for at in range(0, len(column), 256):
        yield from pc.fill_null(column.slice(at, 256).cast(pa.binary()), b"").to_pylist()


def byte_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of at most ``SLICE_ROWS`` rows and about ``limit`` bytes.

    Yields the first row's number, the joined UTF-8 bytes of the run's texts
    and their offsets in it (one more than there are rows).
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, np.int64)[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, first + SLICE_ROWS)
        yield first, values[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers so that every input bit reaches every output bit."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
        return values ^ (values >> np.uint64(33))
