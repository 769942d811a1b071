"""Current tables from change streams (apply inserts, updates and deletes per key).

The newest change of a key is the one with the greatest offset; the broker's
time and the capture time can tie and never decide. ``max_by`` is an ordinary
aggregate, so Spark combines it map-side before the shuffle: a key changed
millions of times reaches the reducer as one row per map task.

Current state is written once as a Parquet table partitioned by source table.
The first job that needs a source table types its rows and writes them as a
table of their own; so all later filters and column lists reach the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslake import specs
from opslake.session import work_path
from opslake.sources.changes import applicable_changes, typed_image
from opslake.sources.lake import path_exists

WINNER_FIELDS = ["offset", "partition", "op", "ts_ms", "ts", "image"]

# Columns of a stored state: the winning change per (source_table, id).
STATE_SCHEMA = T.StructType([
    T.StructField("source_table", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("offset", T.LongType()), T.StructField("partition", T.IntegerType()),
    T.StructField("op", T.StringType()), T.StructField("ts_ms", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("image", T.StringType()),
])


def latest_changes(changes: DataFrame, key: list[str] | None = None, seq: str = "offset") -> DataFrame:
    """Per key, the change with the greatest ``seq``; delete markers are kept.

    ``changes`` has the columns of ``applicable_changes``.
    """
    key = key or ["source_table", "id"]
    fields = [c for c in WINNER_FIELDS if c in changes.columns]
    win = F.max_by(F.struct(*fields), F.col(seq)).alias("__w")
    return changes.groupBy(*key).agg(win).select(*key, *[F.col(f"__w.{c}").alias(c) for c in fields])


def apply_changelog(changes: DataFrame, key: list[str] | None = None, seq: str = "offset") -> DataFrame:
    """Current rows: the latest change per key, less keys whose latest change is a delete."""
    return latest_changes(changes, key, seq).where(F.col("op") != "d")


class CurrentTables:
    """Current source tables derived from change messages, materialized once.

    ``path`` holds per (source_table, id) the winning change, deletes included,
    partitioned by ``source_table``. ``typed`` is the folder for the typed
    tables; without it rows are typed on every read, as suits a state that
    changes all the time.
    """

    def __init__(self, spark: SparkSession, path: str, typed: str | None = None):
        self.spark = spark
        self.path = path
        self.typed = typed
        self._state: DataFrame | None = None
        self._tables: dict[tuple[str, bool, bool], DataFrame] = {}

    @property
    def state(self) -> DataFrame:
        if self._state is None:
            self._state = self.spark.read.parquet(self.path)
        return self._state

    @classmethod
    def from_messages(cls, spark: SparkSession, messages: DataFrame, tables: list[str] | None = None,
                      path: str | None = None) -> "CurrentTables":
        changes = applicable_changes(messages, tables)
        path = path or work_path(spark, "current")
        latest_changes(changes).write.mode("overwrite").partitionBy("source_table").parquet(path)
        return cls(spark, path, f"{path}-typed")

    def winners(self, table: str) -> DataFrame:
        """Latest change per id of one table, delete markers included."""
        return self.state.where(F.col("source_table") == table)

    def table(self, table: str, with_offset: bool = False, downstream: bool = False) -> DataFrame:
        """The current rows of ``table`` with their declared types."""
        memo = (table, with_offset, downstream)
        if memo in self._tables:
            return self._tables[memo]
        df = self._typed_rows(table, downstream)
        df = df.withColumnRenamed("offset", "last_offset") if with_offset else df.drop("offset")
        self._tables[memo] = df
        return df

    def _typed_rows(self, table: str, downstream: bool) -> DataFrame:
        """Typed current rows and, in the last column, the offset of each one's winning change."""
        live = typed_image(self.winners(table).where(F.col("op") != "d"), table, keep=["offset"], downstream=downstream)
        live = live.select(*[c for c in live.columns if c != "offset"], "offset")
        if self.typed is None or downstream:
            return live
        path = f"{self.typed}/{table}"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            live.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(live.schema).parquet(path)

    def __getitem__(self, table: str) -> DataFrame:
        return self.table(table)

    def counts(self) -> DataFrame:
        """Current rows per source table, 0 for tables with none."""
        live = (self.state.where(F.col("op") != "d")
                .groupBy("source_table").agg(F.count("*").alias("rows")))
        names = self.spark.createDataFrame([(t,) for t in specs.SOURCE_TABLES], "source_table string")
        return (names.join(live, "source_table", "left")
                .select("source_table", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


class Subset:
    """Tables of which some hold only the rows with given ids: ``columns`` maps a table to its column of ids."""

    def __init__(self, tables: Mapping[str, DataFrame], columns: dict[str, str], ids: DataFrame):
        self.tables, self.columns = tables, columns
        self.ids = ids.select(F.col(ids.columns[0]).alias("__d"))

    def __getitem__(self, table: str) -> DataFrame:
        rows = self.tables[table]
        if table not in self.columns:
            return rows
        return rows.join(self.ids, rows[self.columns[table]] == self.ids["__d"], "left_semi")
