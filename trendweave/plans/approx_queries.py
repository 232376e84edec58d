"""Approximate reports over the mention store and the latest deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendweave.operators import analytics as A
from trendweave.operators import approx as AP
from trendweave.operators import sentiment as S
from trendweave.plans.inputs import Inputs


def approx_distinct_keywords_per_community(spark: SparkSession, base: str) -> DataFrame:
    """Sketch estimate of the distinct keywords stored per community."""
    return AP.approx_distinct(Inputs(spark, base).store, ["subreddit"], "keyword", "keywords")


def approx_heavy_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Keywords holding at least 0.1% of all stored mentions, with their counts."""
    return AP.heavy_keywords(Inputs(spark, base).store)


def approx_sentiment_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per community: post count and approximate sentiment quartiles of latest deliveries."""
    inp = Inputs(spark, base)
    latest = A.latest_deliveries(inp.valid)
    posts = inp.valid.join(latest.select("message_id"), "message_id", "left_semi")
    rows = latest.join(S.post_sentiment(posts, inp.lexicon), "message_id")
    return AP.sentiment_quartiles(rows)
