"""Communities that talk about the same keywords, by the cosine of their mention counts.

Profiles meet in an inverted index from keywords to communities.  Each community
lists its keywords from rare to common.  What it can share with another from some
keyword on is at most the norm of the rest of its list, so once that is below the
similarity of the tenth partner found so far, the common keywords that remain need
not be looked up.  Rare keywords give the first partners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendweave.session import scratch_table

NEAREST = 10
RARE = 200
# Room for rounding when a similarity is compared with a bound.
SLACK = 1e-9


def keyword_profiles(store: DataFrame) -> DataFrame:
    """``subreddit, keyword, weight, spread, rest``: unit profiles with the number of communities of each keyword.

    ``rest`` is the norm of the profile from this keyword on, in order of ``spread``.
    """
    counts = store.where("subreddit is not null").groupBy("subreddit", "keyword").agg(F.count(F.lit(1)).alias("n"))
    counts = scratch_table(counts, "community-keywords")
    norms = counts.groupBy("subreddit").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("norm"))
    spread = counts.groupBy("keyword").agg(F.count(F.lit(1)).alias("spread"))
    onwards = Window.partitionBy("subreddit").orderBy(F.desc("spread"), F.desc("keyword"))
    weight = F.col("n") / F.col("norm")
    return (counts.join(norms, "subreddit").join(spread, "keyword").withColumn("weight", weight)
            .select("subreddit", "keyword", "weight", "spread", F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(onwards)).alias("rest")))


def _partners(asked: DataFrame, profiles: DataFrame) -> DataFrame:
    """``subreddit, other`` for communities that share one of the keywords in ``asked``."""
    others = profiles.select("keyword", F.col("subreddit").alias("other"))
    return asked.select("subreddit", "keyword").join(others, "keyword").where("subreddit != other").select("subreddit", "other").distinct()


def _similarities(partners: DataFrame, profiles: DataFrame) -> DataFrame:
    """``partners`` with the cosine of their whole profiles."""
    own = profiles.select("subreddit", "keyword", "weight")
    others = profiles.select(F.col("subreddit").alias("other"), "keyword", F.col("weight").alias("_w"))
    return (partners.join(own, "subreddit").join(others, ["other", "keyword"])
            .groupBy("subreddit", "other").agg(F.sum(F.col("weight") * F.col("_w")).alias("similarity")))


def similar_communities(store: DataFrame, nearest: int = NEAREST, rare: int = RARE) -> DataFrame:
    """``subreddit, other, similarity, rank``: the most similar communities of each, ties by name.

    Keywords that at most ``rare`` communities use give the first partners; the
    result does not depend on that number.
    """
    profiles = scratch_table(keyword_profiles(store), "community-profiles")
    first = scratch_table(_similarities(_partners(profiles.where(F.col("spread") <= rare), profiles), profiles), "community-partners")
    order = Window.partitionBy("subreddit").orderBy(F.desc("similarity"), F.asc("other"))
    reached = (first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == nearest)
               .select("subreddit", (F.col("similarity") - SLACK).alias("reached")))
    asked = (profiles.where(F.col("spread") > rare).join(reached, "subreddit", "left")
             .where(F.col("rest") >= F.coalesce("reached", F.lit(0.0))))
    more = _partners(asked, profiles).join(first, ["subreddit", "other"], "left_anti")
    return (first.unionByName(_similarities(more, profiles)).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= nearest).select("subreddit", "other", "similarity", F.col("rank").cast("int").alias("rank")))
