"""Batch jobs that build the gold marts from a folder of feed tables.

Each job reads ``<root>/change_events.parquet``, materializes the current
source tables it needs once, and returns the mart DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslake.operators.changelog import CurrentTables
from opslake.plans import marts
from opslake.session import table_path, use_utc
from opslake.sources.changes import read_table
from opslake.sources.lake import path_exists


_STATE: dict[tuple[str, str], tuple[tuple, str]] = {}


def _fingerprint(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and modification times of the files under ``path`` (a metadata listing)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return ()
    files = fs.listFiles(p, True)
    out = []
    while files.hasNext():
        f = files.next()
        out.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(out))


def current_tables(spark: SparkSession, root: str, tables: list[str] | None = None) -> CurrentTables:
    """Current source tables from the change feed in ``root``.

    The state of all 15 tables is built in one pass over the change log and
    reused by later jobs of the same application while the feed's files are
    unchanged, as a bronze layer is built once and read many times.
    ``tables`` names the tables the caller needs; all are built.
    """
    use_utc(spark)
    feed_path = table_path(root, "change_events")
    key = (spark.sparkContext.applicationId, feed_path)
    fingerprint = _fingerprint(spark, feed_path)
    hit = _STATE.get(key)
    if hit is not None and hit[0] == fingerprint and path_exists(spark, hit[1]):
        return CurrentTables(spark, hit[1], f"{hit[1]}-typed")
    cur = CurrentTables.from_messages(spark, read_table(spark, root, "change_events"))
    _STATE[key] = (fingerprint, cur.path)
    return cur


def mart_job(spark: SparkSession, root: str, name: str) -> DataFrame:
    return marts.build_mart(name, current_tables(spark, root, marts.MART_INPUTS[name]))


def logistics_readiness_job(spark: SparkSession, root: str) -> DataFrame:
    """Projected supply and resupply feasibility per unit and status region."""
    return mart_job(spark, root, "logistics_readiness")


def effective_unit_strength_job(spark: SparkSession, root: str) -> DataFrame:
    """Terrain- and weather-adjusted weapon strength per unit, region and weapon."""
    return mart_job(spark, root, "effective_unit_strength")


def threat_assessment_job(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted confidence, threat label, distance and response time per target and region."""
    return mart_job(spark, root, "threat_assessment")


def alerts_with_commands_job(spark: SparkSession, root: str) -> DataFrame:
    """Severe alerts with region and latest command, action masked for non-commanders."""
    return mart_job(spark, root, "alerts_with_commands")


def engagement_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    """Engagement context: attacker region, adjusted hit probability, impact factor."""
    return mart_job(spark, root, "engagement_analysis")
