"""Keyword pairs and edge weights of the co-occurrence graph.

Pairs are generated once per post from its keyword array with higher-order
functions, never by a self-join.  An edge is directed and stored in both
directions; its default weight is the number of micro-batches that carried the
pair, the way per-batch counters grow, and ``per_post`` weights count distinct
posts instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyword_pairs(enriched: DataFrame) -> DataFrame:
    """Every ordered pair of different keywords of each post: k(k-1) rows per post."""
    kw = F.array_distinct(F.col("keywords"))
    pairs = F.flatten(F.transform(kw, lambda x: F.transform(
        F.filter(kw, lambda y: y != x),
        lambda y: F.struct(x.alias("keyword_x"), y.alias("keyword_y")))))
    return (enriched.where(F.size("keywords") > 1)
            .select("message_id", "batch_id", "link", F.explode(pairs).alias("p"))
            .select("message_id", "batch_id", "link", "p.keyword_x", "p.keyword_y"))


def batch_edges(pairs: DataFrame) -> DataFrame:
    """Distinct pairs per micro-batch."""
    return pairs.select("batch_id", "keyword_x", "keyword_y").distinct()


def _weighted(pairs: DataFrame, carrier: str) -> DataFrame:
    """Each pair weighted by its distinct ``carrier`` values.

    Both directions of a pair occur in the same posts, so one is counted and given to both.
    """
    edges = (pairs.where("keyword_x < keyword_y").groupBy("keyword_x", "keyword_y")
             .agg(F.count_distinct(carrier).alias("count")))
    ends = [F.struct(F.col(x).alias("keyword_x"), F.col(y).alias("keyword_y"))
            for x, y in (("keyword_x", "keyword_y"), ("keyword_y", "keyword_x"))]
    return edges.select(F.explode(F.array(*ends)).alias("e"), "count").select("e.*", "count")


def edge_counts_per_batch(pairs: DataFrame) -> DataFrame:
    """The edges: each pair weighted by the number of micro-batches in which it appeared."""
    return _weighted(pairs, "batch_id")


def edge_counts_per_post(pairs: DataFrame) -> DataFrame:
    """Each pair weighted by the number of distinct posts (links) carrying it."""
    return _weighted(pairs.where(F.col("link").isNotNull()), "link")
