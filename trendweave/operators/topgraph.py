"""The top graph: the co-occurrence subgraph among the most mentioned keywords.

Only ``n`` keywords survive the ranking, so every join against them broadcasts
a side whose size is bounded by the parameter ``n`` rather than by the data.
Sample posts are ranked per keyword with a ``row_number`` filter, which Spark
turns into a per-partition group limit before the shuffle, so a hot keyword
ships at most ``sample`` rows from each map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendweave.functions.posts_json import posts_to_json
from trendweave.schemas import SAMPLE_POST
from trendweave.session import checkpointed

TOP_N = 1000
SAMPLE = 6
EXPANSION_DIVISOR = 5.0
# Largest n for which the top keywords are broadcast to every executor.
MAX_BROADCAST_KEYWORDS = 1_000_000


def bounded(df: DataFrame, n: int) -> DataFrame:
    """Broadcast hint for a side known to hold at most ``n`` rows, if ``n`` is small enough."""
    return F.broadcast(df) if n <= MAX_BROADCAST_KEYWORDS else df


def top_keywords(vertices: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` most mentioned keywords, ties by keyword, with their 1-based rank.

    ``orderBy().limit()`` runs as a per-partition top-n followed by a merge of
    at most n rows per partition; the rank is numbered over those n rows only.
    """
    top = vertices.orderBy(F.desc("count"), F.asc("keyword")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("keyword")))
    return top.select("keyword", "count", rank.cast("int").alias("rank"))


def _post_struct():
    return F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SAMPLE_POST.fields])


def keyword_sample_posts(store: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Each keyword's ``sample`` oldest mentions as an array, oldest first."""
    oldest = Window.partitionBy("keyword").orderBy("timestamp")
    picked = (store.withColumn("_rn", F.row_number().over(oldest))
              .where(F.col("_rn") <= sample))
    return (picked.groupBy("keyword")
            .agg(F.array_sort(F.collect_list(_post_struct())).alias("posts"))
            .select("keyword", F.size("posts").cast("int").alias("n_posts"), "posts"))


def _mean_sentiment(posts: Column) -> Column:
    """Mean sentiment of an array of sample posts; unknown ones do not count."""
    known = F.filter(F.transform(posts, lambda p: p["sentiment"]), lambda x: x.isNotNull())
    return F.try_divide(F.aggregate(known, F.lit(0.0), lambda total, x: total + x), F.size(known))


def sample_sentiment_mean(samples: DataFrame) -> DataFrame:
    """Mean sentiment of each keyword's sample posts, as the top graph shows it."""
    return samples.select("keyword", _mean_sentiment(F.col("posts")).alias("sentiment"))


def sample_sentiment_fifths(samples: DataFrame, divisor: float = EXPANSION_DIVISOR) -> DataFrame:
    """Sum of each keyword's sample sentiment divided by a constant, as expansion shows it."""
    return samples.select("keyword", (F.aggregate(
        F.filter(F.transform("posts", lambda p: p["sentiment"]), lambda x: x.isNotNull()),
        F.lit(0.0), lambda acc, x: acc + x) / F.lit(divisor)).alias("sentiment"))


def induced_top_edges(edges: DataFrame, top: DataFrame, n: int = TOP_N) -> DataFrame:
    """Edges with both ends among ``top`` keywords, with each end's vertex count."""
    tx = bounded(top.select(F.col("keyword").alias("keyword_x"), F.col("count").alias("count_x")), n)
    ty = bounded(top.select(F.col("keyword").alias("keyword_y"), F.col("count").alias("count_y")), n)
    return (edges.join(tx, "keyword_x").join(ty, "keyword_y")
            .select("keyword_x", "keyword_y", "count", "count_x", "count_y"))


def top_graph_parts(vertices: DataFrame, edges: DataFrame, store: DataFrame, n: int = TOP_N,
                    sample: int = SAMPLE) -> tuple[DataFrame, DataFrame]:
    """The links among the top keywords with each end's count, and each keyword's mean sentiment and JSON samples.

    The top keywords (at most ``n`` rows) feed several joins, so they are computed
    once and checkpointed rather than re-derived from the vertex counts in
    every branch.
    """
    top = checkpointed(top_keywords(vertices, n))
    samples = keyword_sample_posts(store.join(bounded(top.select("keyword"), n), "keyword",
                                              "left_semi"), sample)
    profile = checkpointed(samples.select(
        "keyword", _mean_sentiment(F.col("posts")).alias("sentiment"), posts_to_json(F.col("posts")).alias("metadata")))
    return induced_top_edges(edges, top, n), profile


def with_profiles(links: DataFrame, profile: DataFrame, n: int = TOP_N) -> DataFrame:
    """Snapshot rows: ``links`` with the sentiment and samples of both ends."""
    profile = bounded(profile, n)
    px = profile.select(F.col("keyword").alias("keyword_x"), F.col("sentiment").alias("sentiment_x"),
                        F.col("metadata").alias("keyword_x_metadata"))
    py = profile.select(F.col("keyword").alias("keyword_y"), F.col("sentiment").alias("sentiment_y"),
                        F.col("metadata").alias("keyword_y_metadata"))
    return (links.join(px, "keyword_x", "left").join(py, "keyword_y", "left")
            .select("keyword_x", "keyword_y", "count_x", "count_y", "count",
                    "sentiment_x", "sentiment_y", "keyword_x_metadata", "keyword_y_metadata"))


def one_link_each(links: DataFrame) -> DataFrame:
    """Links in which every keyword of ``links`` occurs, at most one for each."""
    link = F.struct("keyword_x", "keyword_y", "count", "count_x", "count_y").alias("link")
    return (links.select(F.explode(F.array("keyword_x", "keyword_y")).alias("keyword"), link)
            .groupBy("keyword").agg(F.min("link").alias("link")).select("link.*").distinct())


def top_graph(vertices: DataFrame, edges: DataFrame, store: DataFrame, n: int = TOP_N,
              sample: int = SAMPLE) -> DataFrame:
    """The snapshot rows: induced edges with counts, mean sentiment and JSON samples per end."""
    return with_profiles(*top_graph_parts(vertices, edges, store, n, sample), n)
