"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import uuid
from functools import reduce
from operator import add

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# A table is broadcast only if its measured rows take at most this many bytes.
BROADCAST_BYTES = 24 << 20

# Settings every job of this package relies on: UTC for all time arithmetic and
# adaptive execution so shuffle partition counts follow the data volume.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "trendweave", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the package's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage with ``DataFrame.checkpoint`` into this
    folder, which must be visible to every executor.  The setting is read from
    the session; the package never invents a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise ValueError(
            "spark.checkpoint.dir is not set: point it at a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and checkpointed into the shared folder, lineage cut.

    A reliable checkpoint writes its files in a second pass over the data;
    persisting first lets that pass read the cached rows instead of computing
    the plan again.  The checkpoint keeps the plan's partitioning, so a table
    hash-partitioned before the checkpoint joins later without a new shuffle.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"


def scratch_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Used for wide intermediate results that several branches read: a single
    computation, and each reader scans only the columns it needs.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def measured_bytes(df: DataFrame) -> int:
    """Bytes of the rows of a written table: lengths of its strings and binaries, 8 for any other column."""
    widths: list[Column] = [
        F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)).cast("long")
        if isinstance(f.dataType, (StringType, BinaryType)) else F.lit(8).cast("long")
        for f in df.schema.fields]
    return df.agg(F.sum(reduce(add, widths))).first()[0] or 0


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint if it measures at most ``limit`` bytes, else as it is.

    Beyond the limit the join shuffles both sides, with adaptive skew splitting.
    ``df`` should be a written table, since measuring reads it once.
    """
    return F.broadcast(df) if measured_bytes(df) <= limit else df
