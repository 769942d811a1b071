"""Lake and warehouse layout: registration, clustered writes, imports, retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake import specs
from opslake.functions import month_key


#: Lake tables are partitioned by this column, a hash of the id, so that a changed row rewrites one folder.
BUCKET = "bucket"
BUCKETS = 8


def bucket_of(key: str, buckets: int = BUCKETS) -> Column:
    """The bucket in which rows with this key lie."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def register_tables(spark: SparkSession, database: str, location: str, suffix: str = "_iceberg") -> DataFrame:
    """Create ``database`` and one keyed Parquet table per source table if absent, then list them.

    Spark has no primary-key constraint for Parquet tables, so the key is
    recorded as a table property. Rerunning changes nothing, and a new session
    finds the rows that lie at ``location`` again.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for table, s in specs.TABLES.items():
        name = f"`{database}`.`{table}{suffix}`"
        if not spark.catalog.tableExists(name):
            spark.sql(f"CREATE TABLE {name} ({s.ddl()}, {BUCKET} INT) USING parquet PARTITIONED BY ({BUCKET}) "
                      f"LOCATION '{location}/{table}{suffix}' "
                      f"TBLPROPERTIES ('primary_key' = 'id', 'source_table' = '{table}')")
            if path_exists(spark, f"{location}/{table}{suffix}"):
                spark.catalog.recoverPartitions(name)
    names = [f"{t}{suffix}" for t in specs.SOURCE_TABLES]
    listed = spark.sql(f"SHOW TABLES IN `{database}`")
    return (listed.where(F.col("tableName").isin(names))
            .select(F.lit(database).alias("database"), F.col("tableName").alias("table_name")))


def fill_if_empty(rows: DataFrame, table: str) -> None:
    """Write ``rows`` into a keyed lake table that holds none yet; one that has rows stays as it is."""
    spark = rows.sparkSession
    if spark.table(table).isEmpty():
        columns = [c for c in spark.table(table).columns if c != BUCKET]
        rows.select(*columns, bucket_of("id").alias(BUCKET)).hint("rebalance", BUCKET).write.insertInto(table)


def write_clustered(df: DataFrame, path: str, time_col: str, sort_cols: list[str], partitions: int | None = None,
                    partition_col: str = "month", keep_partition_col: bool = True) -> None:
    """Monthly partitions, rows sorted by ``sort_cols`` inside each file for min/max skipping.

    Range partitioning on (month, sort columns) spreads a busy month over
    many tasks instead of one. The whole table is replaced, so a rerun neither
    duplicates rows nor leaves a row in a month it has left.
    """
    out = df.withColumn(partition_col, month_key(time_col)) if partition_col not in df.columns else df
    if keep_partition_col:
        out = out.withColumn(f"__{partition_col}", F.col(partition_col))
        part = f"__{partition_col}"
    else:
        part = partition_col
    keys = [partition_col, *sort_cols]
    ranged = out.repartitionByRange(partitions, *keys) if partitions else out.repartitionByRange(*keys)
    (ranged.sortWithinPartitions(*keys)
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(part).parquet(path))


def read_clustered(spark: SparkSession, path: str, partition_col: str = "month") -> DataFrame:
    """A table written by ``write_clustered`` with its own columns."""
    df = spark.read.parquet(path)
    hidden = f"__{partition_col}"
    return df.drop(hidden) if hidden in df.columns else df


def write_layer(df: DataFrame, path: str, time_col: str, extra: list[str] | None = None,
                sort_cols: list[str] | None = None) -> None:
    """Partition a layer by the date of ``time_col`` plus domain columns where present.

    Columns whose values grow in number with the data, such as regions, belong
    in ``sort_cols``: a folder for each value would hold a row or two. Rows are
    sorted by them inside each file for min/max skipping.

    The rows of a folder meet before they are written, so the number of files
    follows the folders and their sizes, not the number of tasks.
    """
    extra = [c for c in (extra or []) if c in df.columns]
    copies = {c: f"__p_{c}" for c in extra}
    out = df.withColumn("__date", F.to_date(time_col))
    for c, p in copies.items():
        out = out.withColumn(p, F.col(c))
    folders = ["__date", *copies.values()]
    out = out.hint("rebalance", *folders)
    if sort_cols:
        out = out.sortWithinPartitions(*folders, *sort_cols)
    out.write.mode("overwrite").partitionBy(*folders).parquet(path)


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any storage that Spark reads."""
    fs, p = _file_system(spark, path)
    return bool(fs.exists(p))


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (a metadata listing, no data read)."""
    fs, p = _file_system(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def has_files(spark: SparkSession, path: str, suffix: str = ".parquet") -> bool:
    """Whether any file below ``path`` has the suffix."""
    fs, p = _file_system(spark, path)
    files = fs.listFiles(p, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(suffix):
            return True
    return False


def import_marts(spark: SparkSession, marts_root: str, warehouse: str, ledger: str) -> DataFrame:
    """Append rows of every mart Parquet file under ``marts_root/<table>/`` to ``warehouse/<table>``, once per file.

    Files are found recursively; the table is the first folder below the
    root, so files directly under the root are skipped, as are non-Parquet
    files and folders without any. ``ledger`` remembers imported files, so a
    rerun adds nothing. Each file's rows go to a partition of their own
    (``__file``); an import that stopped before it reached the ledger writes
    the same partitions again.
    Returns one row per table: files and rows imported by this call.
    """
    done = spark.createDataFrame([], "file_path string")
    if path_exists(spark, ledger):
        done = spark.read.parquet(ledger).select("file_path")
    summary = []
    for table in list_subfolders(spark, marts_root):
        if not has_files(spark, f"{marts_root}/{table}"):
            continue
        src = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
               .parquet(f"{marts_root}/{table}").withColumn("file_path", F.col("_metadata.file_path")))
        cols = [c for c in src.columns if c != "file_path"]
        staged = src.join(done, "file_path", "left_anti").persist()
        (staged.select(*cols, F.md5("file_path").alias("__file")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("__file").parquet(f"{warehouse}/{table}"))
        staged.select("file_path").distinct().write.mode("append").parquet(ledger)
        counts = staged.agg(F.countDistinct("file_path").alias("files"), F.count("*").alias("rows")).first()
        summary.append((table, int(counts["files"]), int(counts["rows"])))
        staged.unpersist()
    return spark.createDataFrame(summary, "table_name string, files bigint, rows bigint")


def apply_retention(df: DataFrame, time_millis_col: str, days: int, now: str,
                    date_col: str | None = None) -> DataFrame:
    """Rows whose epoch-millisecond time is at most ``days`` before ``now`` (a row exactly that old stays).

    With ``date_col`` (a date partition column) whole expired partitions are
    pruned at the scan as well.
    """
    cutoff = F.unix_millis(F.lit(now).cast("timestamp")) - F.lit(days * 86_400_000)
    out = df.where(F.col(time_millis_col) >= cutoff)
    if date_col:
        out = out.where(F.col(date_col) >= F.to_date(F.lit(now).cast("timestamp") - F.expr(f"INTERVAL {days} DAYS")))
    return out
