"""Enriched posts, mention rows and the mention store.

A mention is one (keyword, post) occurrence.  The store keeps one row per
(keyword, timestamp): when several deliveries share that key, the payload of
the latest delivery (greatest ``batch_id``, then ``message_id``) wins, so a
re-delivery refreshes karma and sentiment.  The store is derived from the
mention rows by one aggregation; nothing is updated in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendweave.operators.keywords import MIN_SCORE, TOP_N, with_keywords
from trendweave.operators.sentiment import with_sentiment
from trendweave.schemas import MENTION_PAYLOAD


def enrich_posts(posts: DataFrame, word_vectors: DataFrame, stop_words: DataFrame,
                 lexicon: DataFrame, top_n: int = TOP_N, min_score: float = MIN_SCORE
                 ) -> DataFrame:
    """Valid posts with their ``keywords`` and comment ``sentiment`` attached.

    Both depend on the post alone, so each post is read once and, unless the
    vocabulary is too large for the workers, never shuffled.
    """
    return with_sentiment(with_keywords(posts, word_vectors, stop_words, top_n, min_score), lexicon)


def keyword_mentions(enriched: DataFrame) -> DataFrame:
    """One row per post and keyword, carrying the post payload; the post text becomes ``body``."""
    return enriched.select(
        "message_id", "batch_id", F.explode("keywords").alias("keyword"), "timestamp",
        F.col("text").alias("body"), "title", "karma", "subreddit", "link", "sentiment")


def upsert_mentions(mention_rows: DataFrame) -> DataFrame:
    """Fold mention rows into the store: one row per (keyword, timestamp), latest delivery wins.

    ``max_by`` is a partial aggregate, so each map task already keeps only its
    latest row per key before the shuffle.
    """
    latest = F.max_by(F.struct(*MENTION_PAYLOAD), F.struct("batch_id", "message_id"))
    return (mention_rows.groupBy("keyword", "timestamp").agg(latest.alias("_p"))
            .select("keyword", "timestamp", *[F.col(f"_p.{c}").alias(c) for c in MENTION_PAYLOAD]))


def new_mention_keys(mention_rows: DataFrame) -> DataFrame:
    """Each mention key with the micro-batch that first delivered it."""
    return (mention_rows.groupBy("keyword", "timestamp").agg(F.min("batch_id").alias("batch_id"))
            .select("batch_id", "keyword", "timestamp"))


def vertex_counts(store: DataFrame) -> DataFrame:
    """The vertices: each keyword's number of stored mentions (distinct timestamps)."""
    return store.groupBy("keyword").agg(F.count(F.lit(1)).alias("count"))
