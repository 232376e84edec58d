"""Approximate answers from mergeable sketches.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which keep an
exact list of hashes while a group is small and switch to a fixed-size sketch
as it grows, so a hot community costs the same memory as a quiet one and
partial sketches merge across tasks and micro-batches.  Quantiles use Spark's
``percentile_approx``, whose answer is always a value of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the sketch size: 2^14 buckets give about 0.8% relative standard error.
HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, group: list[str], column: str, alias: str) -> DataFrame:
    """Sketch-based distinct count of ``column`` per group."""
    return (df.groupBy(*group).agg(F.hll_sketch_agg(column, HLL_LG_K).alias("_sketch"))
            .select(*group, F.hll_sketch_estimate("_sketch").alias(alias)))


def distinct_sketches(df: DataFrame, group: list[str], column: str) -> DataFrame:
    """Per-group sketches to store and merge later with ``merge_sketches``."""
    return df.groupBy(*group).agg(F.hll_sketch_agg(column, HLL_LG_K).alias("sketch"))


def merge_sketches(sketches: DataFrame, group: list[str], alias: str) -> DataFrame:
    return (sketches.groupBy(*group).agg(F.hll_union_agg("sketch").alias("_sketch"))
            .select(*group, F.hll_sketch_estimate("_sketch").alias(alias)))


def heavy_keywords(store: DataFrame, share: float = 0.001) -> DataFrame:
    """Keywords holding at least ``share`` of all stored mentions, with their counts.

    Counts are exact: a per-keyword count is a partial aggregate whose shuffle
    carries one row per keyword and task, and the total is a scalar subquery.
    """
    total = store.select(F.count(F.lit(1))).scalar()
    counts = store.groupBy("keyword").agg(F.count(F.lit(1)).alias("mentions"))
    return counts.where(F.col("mentions") >= F.lit(share) * total)


def sentiment_quartiles(posts: DataFrame) -> DataFrame:
    """Per community: post count and approximate quartiles of post sentiment."""
    q = F.percentile_approx("sentiment", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (posts.groupBy("subreddit").agg(F.count(F.lit(1)).alias("posts"), q.alias("_q"))
            .select("subreddit", "posts", F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")))
