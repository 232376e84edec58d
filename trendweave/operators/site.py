"""Posts polled from the forum site, before they become topic messages.

Submissions are polled repeatedly and comments are fetched repeatedly; each
job first keeps the latest fetch of every comment, then shapes polls into the
wire format the ingest side reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendweave.schemas import COMMENT

SITE_URL = "https://forum.example.net"
TOP_COMMENTS = 10
DELETED_BODIES = ["[deleted]", "[removed]"]


def latest_comments(site_comments: DataFrame) -> DataFrame:
    """One row per comment: its fetch with the greatest ``fetched_at`` (exact repeats are equal)."""
    cols = [c for c in site_comments.columns if c != "comment_id"]
    latest = F.max_by(F.struct(*cols), F.col("fetched_at"))
    return (site_comments.groupBy("comment_id").agg(latest.alias("_c"))
            .select("comment_id", *[F.col(f"_c.{c}").alias(c) for c in cols]))


def shape_submissions(submissions: DataFrame, site_url: str = SITE_URL) -> DataFrame:
    """Each poll as a post: seconds-truncated time, text, karma, community and full link."""
    return submissions.select(
        "poll_id", "polled_at", "post_id",
        F.col("created_utc").cast("long").alias("timestamp"),
        "title", F.col("score").alias("karma"),
        F.col("subreddit.display_name").alias("subreddit"),
        F.col("selftext").alias("text"),
        F.concat(F.lit(site_url), F.col("permalink")).alias("link"))


def nest_top_comments(submissions: DataFrame, comments: DataFrame,
                      k: int = TOP_COMMENTS) -> DataFrame:
    """Each polled post with its ``k`` best top-level comments as ``(text, karma)``, best first."""
    posts = submissions.select("post_id").distinct()
    best = Window.partitionBy("post_id").orderBy(F.desc("score"), F.asc("comment_id"))
    top = (comments.where(F.col("parent_id").isNull())
           .join(posts, "post_id", "left_semi")
           .withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= k))
    nested = top.groupBy("post_id").agg(F.array_sort(F.collect_list(F.struct(
        "_rank", F.col("body").alias("text"), F.col("score").alias("karma")))).alias("_c"))
    empty = F.array().cast(f"array<{COMMENT.simpleString()}>")
    return (posts.join(nested, "post_id", "left")
            .select("post_id", F.coalesce(F.transform("_c", lambda c: F.struct(
                c["text"].alias("text"), c["karma"].alias("karma"))), empty).alias("comments")))


def post_messages_from_polls(shaped: DataFrame, nested: DataFrame) -> DataFrame:
    """One wire-format JSON value per poll, NULL fields written as null."""
    joined = shaped.join(nested, "post_id", "left")
    value = F.to_json(F.struct("timestamp", "title", "text", "karma", "subreddit",
                               F.coalesce("comments", F.array().cast(
                                   f"array<{COMMENT.simpleString()}>")).alias("comments"),
                               "link"), {"ignoreNullFields": "false"})
    return joined.select("poll_id", "polled_at", value.alias("value"))


def latest_polls(submissions: DataFrame) -> DataFrame:
    """The latest poll of each post with its poll count and score change since the first poll."""
    order = F.struct("polled_at", "poll_id")
    last = F.max_by(F.struct("poll_id", "polled_at", "title", "score",
                             F.col("subreddit.display_name").alias("subreddit")), order)
    agg = submissions.groupBy("post_id").agg(
        last.alias("_l"), F.count(F.lit(1)).alias("polls"),
        F.min_by("score", order).alias("score_first"))
    return agg.select("post_id", "_l.poll_id", "_l.polled_at", "_l.title", "_l.score",
                      "_l.subreddit", "polls", "score_first",
                      (F.col("_l.score") - F.col("score_first")).cast("int").alias("score_change"))


def thread_summary(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Per polled post: top-level comments, replies, deleted ones and the best score."""
    posts = submissions.select("post_id").distinct()
    stats = comments.groupBy("post_id").agg(
        F.count_if(F.col("parent_id").isNull()).alias("top_level"),
        F.count_if(F.col("parent_id").isNotNull()).alias("replies"),
        F.count_if(F.col("body").isin(*DELETED_BODIES)).alias("deleted"),
        F.max("score").alias("best_score"))
    return posts.join(stats, "post_id", "left").select(
        "post_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                     for c in ["top_level", "replies", "deleted"]], "best_score")


def reply_depths(comments: DataFrame) -> DataFrame:
    """Each comment's depth in its reply tree and its top-level ancestor.

    Levels are resolved one at a time: the comments whose parent was resolved
    in the previous level join the tree.  A chain that ends at a missing parent
    (or loops) is never reached and keeps NULL depth and root.
    """
    from trendweave.session import checkpointed

    tree = comments.select("comment_id", "post_id", "parent_id")
    children = tree.where(F.col("parent_id").isNotNull()).select("comment_id", "parent_id")
    children = checkpointed(children.repartition("parent_id"))
    frontier = checkpointed(tree.where(F.col("parent_id").isNull())
                            .select("comment_id", F.lit(1).alias("depth"),
                                    F.col("comment_id").alias("root_id")))
    resolved = frontier
    level = 1
    while not frontier.isEmpty():
        level += 1
        frontier = checkpointed(
            children.join(frontier.select(F.col("comment_id").alias("parent_id"), "root_id"),
                          "parent_id")
            .select("comment_id", F.lit(level).alias("depth"), "root_id"))
        resolved = checkpointed(resolved.unionByName(frontier))
    return (tree.join(resolved, "comment_id", "left")
            .select("comment_id", "post_id", F.col("depth").cast("int").alias("depth"),
                    "root_id"))
