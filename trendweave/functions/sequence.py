"""Consecutive 1-based numbering of a DataFrame in a global order, without a single-task sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendweave.session import checkpointed


def number_rows(df: DataFrame, order: list[str], name: str = "seq") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (ascending).

    The rows are range-partitioned and sorted on ``order`` and written to the
    checkpoint folder, so partition contents are fixed.  Each row's position
    inside its partition comes from ``monotonically_increasing_id``; a prefix
    sum over the per-partition row counts (one row per partition, broadcast)
    turns it into a global number.
    """
    ranged = checkpointed(df.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("_pid", F.spark_partition_id())
                          .withColumn("_mid", F.monotonically_increasing_id()))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.coalesce("_off", F.lit(0)) + local + 1)
            .drop("_pid", "_mid", "_off"))
