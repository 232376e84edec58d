"""Queries over the post topic: parsing, quarantine, enrichment and delivery reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.operators import analytics as A
from trendweave.operators import keywords as K
from trendweave.operators import mentions as M
from trendweave.operators import sentiment as S
from trendweave.operators.edges import batch_edges
from trendweave.operators.full_sentiment import full_comment_sentiment
from trendweave.operators.search import search_posts as search
from trendweave.plans.inputs import Inputs
from trendweave.session import scratch_path
from trendweave.sources import messages as MSG


def parse_post_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every message parsed under the fixed wire schema into one flat row."""
    return MSG.parse_post_messages(Inputs(spark, base).messages)


def quarantine_invalid_messages(spark: SparkSession, base: str, quarantine_path: str | None = None,
                                posts_path: str | None = None) -> DataFrame:
    """Write rejected messages and valid posts to their tables; return the rejected ones as written.

    Tables without a path go to new folders under the checkpoint folder.
    """
    quarantine_path = quarantine_path or scratch_path(spark, "quarantine")
    write_quarantine(spark, base, quarantine_path, posts_path or scratch_path(spark, "posts"))
    return spark.read.parquet(quarantine_path)


def write_quarantine(spark: SparkSession, base: str, quarantine_path: str,
                     posts_path: str) -> None:
    """Write rejected messages (with reason) and valid posts to their tables."""
    inp = Inputs(spark, base)
    MSG.quarantined(inp.parsed).write.parquet(quarantine_path)
    inp.valid.write.parquet(posts_path)


def keyword_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Each valid post's distinct non-stop title tokens."""
    inp = Inputs(spark, base)
    return K.keyword_candidates(inp.valid, inp.stop_words)


def embed_titles(spark: SparkSession, base: str) -> DataFrame:
    """Each valid post's title embedding: the mean of its tokens' vectors."""
    inp = Inputs(spark, base)
    return K.embed_titles(inp.valid, inp.word_vectors, inp.stop_words)


def extract_title_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Up to five keywords per valid post: title tokens closest to the title embedding."""
    inp = Inputs(spark, base)
    return K.extract_title_keywords(inp.valid, inp.word_vectors, inp.stop_words, rows=inp.n_messages)


def comment_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Lexicon score in [-1, 1] of every comment of every valid post."""
    inp = Inputs(spark, base)
    return S.comment_sentiment(inp.valid, inp.lexicon)


def post_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Each valid post's mean comment score (0 without comments)."""
    inp = Inputs(spark, base)
    return S.post_sentiment(inp.valid, inp.lexicon)


def full_rule_comment_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Score in [-1, 1] of every comment as typed: capitals, emoticons, idioms, boosters, negation and marks count."""
    inp = Inputs(spark, base)
    return full_comment_sentiment(inp.table("typed_comments"), inp.table("sentiment_terms"))


def search_posts(spark: SparkSession, base: str) -> DataFrame:
    """The ten posts whose title and text fit each search request best, from latest deliveries."""
    inp = Inputs(spark, base)
    latest = A.latest_deliveries(inp.valid).select("message_id")
    return search(inp.valid.join(latest, "message_id", "left_semi"), inp.ui_requests.where("action = 'search'"))


def latest_post_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """The latest delivery of each post (by link) with delivery counts."""
    return A.latest_deliveries(Inputs(spark, base).valid).drop("subreddit")


def post_karma_growth(spark: SparkSession, base: str) -> DataFrame:
    """Karma change between the first and the latest delivery of re-delivered posts."""
    return A.karma_growth(Inputs(spark, base).valid)


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Deliveries that arrived more than a day after their post was created."""
    return A.late_arrivals(Inputs(spark, base).valid)


def mention_key_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Mention keys shared by several posts, with the link the store keeps."""
    return A.key_collisions(Inputs(spark, base).mention_rows)


def community_sentiment_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily post count and mean sentiment per community, from latest deliveries."""
    inp = Inputs(spark, base)
    latest = A.latest_deliveries(inp.valid)
    posts = inp.valid.join(latest.select("message_id"), "message_id", "left_semi")
    return A.community_daily(latest, S.post_sentiment(posts, inp.lexicon))


def keyword_spread(spark: SparkSession, base: str) -> DataFrame:
    """How each keyword spread through the communities: who mentioned it first, who followed, and when."""
    return A.keyword_spread(Inputs(spark, base).titled)


def batch_ingest_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per micro-batch: messages, rejects, valid posts, mention rows, new keys and pairs."""
    inp = Inputs(spark, base)
    msgs = inp.parsed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    mentions = inp.mention_rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("mentions"))
    new_keys = (M.new_mention_keys(inp.mention_rows).groupBy("batch_id")
                .agg(F.count(F.lit(1)).alias("new_keys")))
    pairs = batch_edges(inp.pairs).groupBy("batch_id").agg(F.count(F.lit(1)).alias("pairs"))
    out = msgs.join(mentions, "batch_id", "left").join(new_keys, "batch_id", "left") \
        .join(pairs, "batch_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "batch_id", "messages", "rejected", (F.col("messages") - F.col("rejected")).alias("valid"),
        F.coalesce("mentions", zero).alias("mentions"), F.coalesce("new_keys", zero)
        .alias("new_keys"), F.coalesce("pairs", zero).alias("pairs"))


# Reference SQL (DuckDB dialect) for the delivery reports, over the raw
# ``post_messages`` table: a message is valid when its value is a JSON object
# whose timestamp is an integer.
VALID_POSTS_CTE = """parsed AS (
  SELECT message_id, batch_id, arrived_at,
         CASE WHEN value IS NOT NULL AND value <> '' AND json_valid(value)
                   AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
  FROM post_messages
), valid AS (
  SELECT message_id, batch_id, arrived_at,
         CAST(j->>'$.timestamp' AS BIGINT) AS "timestamp",
         CAST(j->>'$.karma' AS INTEGER) AS karma, j->>'$.link' AS link
  FROM parsed
  WHERE j IS NOT NULL AND json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT')
)"""

LATE_ARRIVALS_SQL = f"""
WITH {VALID_POSTS_CTE}
SELECT message_id, link, "timestamp", arrived_at,
       CAST(floor(epoch(arrived_at)) AS BIGINT) - "timestamp" AS lag_seconds
FROM valid
WHERE CAST(floor(epoch(arrived_at)) AS BIGINT) - "timestamp" > 86400
"""

LATEST_POST_DELIVERIES_SQL = f"""
WITH {VALID_POSTS_CTE}, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY link ORDER BY batch_id DESC, message_id DESC) AS rn,
         min(batch_id) OVER (PARTITION BY link) AS first_batch_id,
         count(*) OVER (PARTITION BY link) AS deliveries
  FROM valid WHERE link IS NOT NULL
)
SELECT link, message_id, batch_id, first_batch_id, deliveries, "timestamp", karma
FROM ranked WHERE rn = 1
"""

POST_KARMA_GROWTH_SQL = f"""
WITH {VALID_POSTS_CTE}, ranked AS (
  SELECT link, karma,
         row_number() OVER (PARTITION BY link ORDER BY batch_id, message_id) AS first_rn,
         row_number() OVER (PARTITION BY link ORDER BY batch_id DESC, message_id DESC) AS last_rn,
         count(*) OVER (PARTITION BY link) AS deliveries
  FROM valid WHERE link IS NOT NULL
)
SELECT f.link, f.deliveries, f.karma AS karma_first, l.karma AS karma_last,
       CAST(l.karma AS BIGINT) - f.karma AS gain
FROM ranked f JOIN ranked l ON l.link = f.link AND l.last_rn = 1
WHERE f.first_rn = 1 AND f.deliveries >= 2
"""

QUARANTINE_INVALID_MESSAGES_SQL = """
WITH parsed AS (
  SELECT message_id, batch_id, value,
         CASE WHEN value IS NOT NULL AND value <> '' AND json_valid(value)
                   AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
  FROM post_messages
), typed AS (
  SELECT *, json_type(j, '$.timestamp') AS ts_type FROM parsed
)
SELECT message_id, batch_id,
       CASE WHEN j IS NULL OR ts_type NOT IN ('UBIGINT', 'BIGINT', 'NULL') THEN 'malformed'
            ELSE 'missing_timestamp' END AS reason,
       value
FROM typed
WHERE j IS NULL OR ts_type IS NULL OR ts_type NOT IN ('UBIGINT', 'BIGINT')
"""
