"""Queries about what happens next and what happened: stories, forecasts and words new to the encoder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.operators import forecast as FC
from trendweave.operators import learned_vectors as LV
from trendweave.operators import stories as ST
from trendweave.operators.keywords import keyword_candidates, title_keywords
from trendweave.plans.graph_queries import PERIOD_END
from trendweave.plans.inputs import Inputs
from trendweave.session import scratch_path, scratch_table


def _posts(inp: Inputs, pick, order: Column, *columns: str) -> DataFrame:
    """One row per link: ``columns`` of the message that ``pick`` (``max_by`` or ``min_by``) takes by ``order``."""
    return scratch_table(inp.valid.where("link is not null").groupBy("link")
                         .agg(pick(F.struct(*columns), order).alias("_p")).select("link", "_p.*"), "posts")


def _latest(inp: Inputs, *columns: str) -> DataFrame:
    return _posts(inp, F.max_by, F.struct("batch_id", "message_id"), *columns)


def _with_keywords(inp: Inputs, posts: DataFrame) -> DataFrame:
    """``posts`` that have keywords, with those of their title."""
    found = title_keywords(posts.select(F.col("link").alias("message_id"), "title"), inp.word_vectors, inp.stop_words)
    return posts.join(found.withColumnRenamed("message_id", "link"), "link")


def post_stories(spark: SparkSession, base: str) -> DataFrame:
    """Posts of all communities grouped into stories, by the latest delivery of each post."""
    inp = Inputs(spark, base)
    return ST.post_stories(_with_keywords(inp, _latest(inp, "title", "timestamp", "karma", "subreddit")))


def forecast_keyword_posts(spark: SparkSession, base: str, until: int = PERIOD_END, days: int = 7) -> DataFrame:
    """Forecast and actual number of new posts per keyword, for each of the last ``days`` before ``until``.

    A post counts on the day of its first delivery.
    """
    inp = Inputs(spark, base)
    first = _posts(inp, F.min_by, F.struct("arrived_at", "message_id"), "title", "arrived_at")
    arrived = F.unix_seconds(F.col("arrived_at").cast("timestamp"))
    daily = (_with_keywords(inp, first).select((arrived - F.pmod(arrived, F.lit(FC.DAY))).alias("day"), F.explode("keywords").alias("keyword"))
             .where("day is not null").groupBy("keyword", "day").agg(F.count(F.lit(1)).alias("posts")))
    return FC.forecast_posts(scratch_table(daily, "daily-posts"), until - days * FC.DAY, until - FC.DAY)


def learn_word_vectors(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Learn a vector for every title word with known neighbours, and write the extended vector table to ``path``.

    Without ``path`` the table goes to a new folder under the checkpoint folder.
    """
    inp = Inputs(spark, base)
    posts = _latest(inp, "title").select(F.col("link").alias("message_id"), "title")
    titles = keyword_candidates(posts, inp.stop_words).select(F.col("message_id").alias("link"), F.explode("candidates").alias("token"))
    learned = scratch_table(LV.learn_vectors(scratch_table(titles, "title-words"), inp.word_vectors), "learned-vectors")
    LV.extended_vectors(inp.word_vectors, learned).write.parquet(path or scratch_path(spark, "word-vectors"))
    return learned
