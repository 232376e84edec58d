"""Reading the input tables and publishing result tables.

Inputs are Parquet tables named after their content (``post_messages``,
``word_vectors`` ...) inside one folder.  Results that other jobs read are
published as versioned snapshots: each run writes a new ``version=N`` folder
and then appends a one-line commit marker.  Readers take the newest committed
version, so they never see a table that is being written, and a job never
overwrites a path that its own plan reads.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one input table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _markers(root: str) -> str:
    return f"{root.rstrip('/')}/_committed"


def committed_versions(spark: SparkSession, root: str) -> DataFrame:
    """One row per committed snapshot version of the table at ``root``."""
    return (spark.read.schema("value string").text(_markers(root))
            .select(F.col("value").cast("long").alias("version"))
            .where(F.col("version").isNotNull()))


def current_version(spark: SparkSession, root: str) -> int | None:
    """The newest committed version, or None if nothing was ever committed."""
    try:
        row = committed_versions(spark, root).agg(F.max("version").alias("v")).first()
    except Exception as exc:  # the marker folder does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return None if row is None else row["v"]


def read_snapshot(spark: SparkSession, root: str, version: int | None = None, part: str = "") -> DataFrame:
    """Read a committed snapshot (the newest one unless ``version`` is given), or one table of it."""
    if version is None:
        version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/version={version}/{part}".rstrip("/"))


def write_snapshots(parts: dict[str, DataFrame], root: str, version: int | None = None) -> int:
    """Write the tables of ``parts`` as one new version under ``root`` and commit them together.

    The data lands in its own folder first; the commit marker is appended only
    after every write succeeded, so a reader sees all tables of the previous
    version or all of the new one, and an interrupted run changes nothing.
    Rewriting the same version (a retried run) replaces that version's folder
    before it is committed again.
    """
    spark = next(iter(parts.values())).sparkSession
    if version is None:
        latest = current_version(spark, root)
        version = max(int(time.time() * 1000), (latest or 0) + 1)
    for part, df in parts.items():
        df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/version={version}/{part}".rstrip("/"))
    (spark.createDataFrame([(str(version),)], "value string")
     .coalesce(1).write.mode("append").text(_markers(root)))
    return version


def write_snapshot(df: DataFrame, root: str, version: int | None = None) -> int:
    """Write ``df`` as a new version of the one table at ``root`` and commit it."""
    return write_snapshots({"": df}, root, version)
