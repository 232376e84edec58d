"""Ingest with retention every hour, as the deployed service runs it, computed in one pass.

Between two retention runs the ingest adds batches; at every whole hour ``h``
retention expires mentions older than ``h - hours`` and deletes keywords left
without mentions, together with their edges.  Rather than replaying the
period hour by hour, this job derives the end state directly:

* A mention key first delivered before hour ``h`` is in the store at ``h``
  while its post time is at least ``h - hours``.  Each key therefore covers a
  run of retention hours; a keyword is alive at ``h`` if any of its keys
  covers ``h``.
* An edge is deleted at every hour at which one of its ends is dead, and
  ingest adds one per later batch carrying the pair.  Its final weight counts
  the batches after the last such hour; it survives if both ends are alive at
  the final hour.
* The final store and vertex counts are the mentions covering the final hour.

Coverage is expanded per key over at most ``hours + 1`` hours and
de-duplicated per keyword, so a keyword's work is bounded by the number of
hours in the period, not by its number of mentions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendweave.operators import retention as R

HOUR = 3600
BATCH_SECONDS = 300


@dataclass
class ContinuousResult:
    mentions: DataFrame
    vertices: DataFrame
    edges: DataFrame


def _hour_index(seconds):
    return F.floor(seconds / F.lit(HOUR)).cast("long")


def continuous_retention(mention_rows: DataFrame, store: DataFrame, batch_pairs: DataFrame,
                         period_start: int, first_hour: int, last_hour: int,
                         hours: int = R.HOURS) -> ContinuousResult:
    """End state after ingesting every batch with retention at each hour in [first_hour, last_hour].

    ``mention_rows`` and ``batch_pairs`` carry ``batch_id``: delivery batches of
    ``BATCH_SECONDS`` counted from ``period_start``.  A batch starting before a
    retention hour is ingested before that retention runs.
    """
    lo, hi = first_hour // HOUR, last_hour // HOUR
    batch_start = F.lit(period_start) + F.col("batch_id") * BATCH_SECONDS
    keys = mention_rows.groupBy("keyword", "timestamp").agg(F.min("batch_id").alias("batch_id"))
    first = F.greatest(_hour_index(batch_start) + 1, F.lit(lo))
    last = F.least(_hour_index(F.col("timestamp") + hours * HOUR), F.lit(hi))
    covered = (keys.where(first <= last)
               .select("keyword", F.explode(F.sequence(first, last)).alias("h"))
               .distinct())
    # The run of covered hours ending at the final hour starts after the last gap.
    order = Window.partitionBy("keyword").orderBy("h")
    runs = covered.withColumn("_grp", F.col("h") - F.row_number().over(order))
    tail = (runs.groupBy("keyword", "_grp").agg(F.min("h").alias("start"), F.max("h").alias("end"))
            .where(F.col("end") == hi).select("keyword", "start"))
    known = keys.select("keyword").distinct()
    last_dead = (known.join(tail, "keyword", "left")
                 .select("keyword", F.when(F.col("start").isNull(), F.lit(hi))
                         .otherwise(F.col("start") - 1).alias("dead_hour")))
    alive = tail.select("keyword")
    dx = last_dead.select(F.col("keyword").alias("keyword_x"), F.col("dead_hour").alias("dx"))
    dy = last_dead.select(F.col("keyword").alias("keyword_y"), F.col("dead_hour").alias("dy"))
    since = F.greatest("dx", "dy") * HOUR
    edges = (batch_pairs.join(dx, "keyword_x").join(dy, "keyword_y")
             .where((F.col("dx") < hi) & (F.col("dy") < hi) & (batch_start >= since))
             .groupBy("keyword_x", "keyword_y").agg(F.count_distinct("batch_id").alias("count")))
    mentions = R.purge_expired_mentions(store, last_hour, hours)
    vertices = (mentions.groupBy("keyword").agg(F.count(F.lit(1)).alias("count"))
                .join(alive, "keyword", "left_semi"))
    return ContinuousResult(mentions, vertices, edges)
