"""Queries over site polls and comment fetches, and publishing them as topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.functions.sequence import number_rows
from trendweave.operators import site as ST
from trendweave.operators import takedown as TD
from trendweave.operators.edges import edge_counts_per_post
from trendweave.plans.inputs import Inputs
from trendweave.session import scratch_path, scratch_table
from trendweave.sources.tables import current_version, read_snapshot, read_table, write_snapshots


def shape_submissions(spark: SparkSession, base: str, site_url: str = ST.SITE_URL) -> DataFrame:
    """Each site poll shaped as a post in the wire schema."""
    return ST.shape_submissions(read_table(spark, base, "submissions"), site_url)


def nest_top_comments(spark: SparkSession, base: str, k: int = ST.TOP_COMMENTS) -> DataFrame:
    """Each polled post with its ten best top-level comments, nested."""
    comments = ST.latest_comments(read_table(spark, base, "site_comments"))
    return ST.nest_top_comments(read_table(spark, base, "submissions"), comments, k)


def latest_submission_polls(spark: SparkSession, base: str) -> DataFrame:
    """The latest poll of each submission with its score change since the first poll."""
    return ST.latest_polls(read_table(spark, base, "submissions"))


def comment_thread_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per polled post: top-level comments, replies, deleted comments and best score."""
    comments = ST.latest_comments(read_table(spark, base, "site_comments"))
    return ST.thread_summary(read_table(spark, base, "submissions"), comments)


def comment_reply_depth(spark: SparkSession, base: str) -> DataFrame:
    """Each comment's depth in its reply tree and its top-level ancestor."""
    return ST.reply_depths(ST.latest_comments(read_table(spark, base, "site_comments")))


def fetch_and_publish_posts(spark: SparkSession, base: str,
                            site_url: str = ST.SITE_URL, topic: str | None = None) -> DataFrame:
    """One JSON message per poll, numbered in poll order and written to the folder ``topic``.

    Without ``topic`` the messages go to a new folder under the checkpoint folder.
    """
    subs = read_table(spark, base, "submissions")
    nested = ST.nest_top_comments(subs, ST.latest_comments(read_table(spark, base,
                                                                      "site_comments")))
    msgs = ST.post_messages_from_polls(ST.shape_submissions(subs, site_url), nested)
    numbered = scratch_table(number_rows(msgs, ["polled_at", "poll_id"]).select("poll_id", "seq", "value"),
                             "post-messages")
    publish_posts(numbered, topic or scratch_path(spark, "post-topic"))
    return numbered


def remove_taken_down_posts(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """Publish the graph of all polled posts, take out those removed since, and return the mentions.

    ``tables`` is where mentions, vertices and edges are published, by default a
    new folder under the checkpoint folder.
    """
    tables = tables or scratch_path(spark, "site-graph")
    published = fetch_and_publish_posts(spark, base)
    messages = published.select(F.col("seq").alias("message_id"), F.lit(0).cast("long").alias("batch_id"),
                                F.lit(None).cast("timestamp").alias("arrived_at"), "value")
    inp = Inputs(spark, base, messages)
    write_snapshots({"mentions": inp.store, "vertices": inp.vertices, "edges": edge_counts_per_post(inp.pairs)}, tables)
    submissions = read_table(spark, base, "submissions")
    polls = submissions.join(TD.taken_down(submissions), "post_id", "left_semi").select("poll_id")
    removed = scratch_table(published.join(polls, "poll_id", "left_semi").select(F.col("seq").alias("message_id")), "taken-down")
    take_down(spark, tables, inp.mention_rows, inp.pairs, removed)
    return read_snapshot(spark, tables, part="mentions")


def take_down(spark: SparkSession, tables: str, mention_rows: DataFrame, pairs: DataFrame, removed: DataFrame) -> None:
    """Publish a new version of the graph under ``tables`` without the ``removed`` messages."""
    version = current_version(spark, tables)
    graph = {part: read_snapshot(spark, tables, version, part) for part in ("mentions", "vertices", "edges")}
    graph = TD.without_messages(graph, mention_rows, pairs, removed)
    write_snapshots(graph, tables)


def publish_posts(messages: DataFrame, path: str) -> None:
    """Write the messages as a folder of JSON lines, in ``seq`` order within each file."""
    messages.sortWithinPartitions("seq").select("value").write.text(path)


# Reference SQL (DuckDB dialect) stating what the site queries return, over the
# raw ``submissions`` and ``site_comments`` tables.
LATEST_COMMENTS_CTE = """latest AS (
  SELECT * FROM site_comments
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1
)"""

SHAPE_SUBMISSIONS_SQL = """
SELECT poll_id, polled_at, post_id, CAST(trunc(created_utc) AS BIGINT) AS "timestamp",
       title, score AS karma, subreddit.display_name AS subreddit, selftext AS text,
       'https://forum.example.net' || permalink AS link
FROM submissions
"""

LATEST_SUBMISSION_POLLS_SQL = """
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY post_id ORDER BY polled_at DESC, poll_id DESC) AS rn_last,
         row_number() OVER (PARTITION BY post_id ORDER BY polled_at, poll_id) AS rn_first,
         count(*) OVER (PARTITION BY post_id) AS polls
  FROM submissions
)
SELECT l.post_id, l.poll_id, l.polled_at, l.title, l.score, l.subreddit.display_name AS subreddit,
       l.polls, f.score AS score_first, l.score - f.score AS score_change
FROM ranked l JOIN ranked f ON f.post_id = l.post_id AND f.rn_first = 1
WHERE l.rn_last = 1
"""

COMMENT_THREAD_SUMMARY_SQL = f"""
WITH {LATEST_COMMENTS_CTE}, posts AS (SELECT DISTINCT post_id FROM submissions)
SELECT p.post_id,
       count(c.comment_id) FILTER (WHERE c.parent_id IS NULL) AS top_level,
       count(c.comment_id) FILTER (WHERE c.parent_id IS NOT NULL) AS replies,
       count(c.comment_id) FILTER (WHERE c.body IN ('[deleted]', '[removed]')) AS deleted,
       max(c.score) AS best_score
FROM posts p LEFT JOIN latest c ON c.post_id = p.post_id
GROUP BY p.post_id
"""

NEST_TOP_COMMENTS_SQL = f"""
WITH {LATEST_COMMENTS_CTE}, posts AS (SELECT DISTINCT post_id FROM submissions),
top AS (
  SELECT post_id, body, score,
         row_number() OVER (PARTITION BY post_id ORDER BY score DESC, comment_id) AS rk
  FROM latest WHERE parent_id IS NULL
)
SELECT p.post_id,
       coalesce(list({{'text': t.body, 'karma': t.score}} ORDER BY t.rk)
                FILTER (WHERE t.rk IS NOT NULL), []) AS comments
FROM posts p LEFT JOIN top t ON t.post_id = p.post_id AND t.rk <= 10
GROUP BY p.post_id
"""

COMMENT_REPLY_DEPTH_SQL = f"""
WITH RECURSIVE {LATEST_COMMENTS_CTE},
tree(comment_id, depth, root_id) AS (
  SELECT comment_id, 1, comment_id FROM latest WHERE parent_id IS NULL
  UNION ALL
  SELECT c.comment_id, t.depth + 1, t.root_id
  FROM latest c JOIN tree t ON c.parent_id = t.comment_id
)
SELECT l.comment_id, l.post_id, t.depth, t.root_id
FROM latest l LEFT JOIN tree t ON t.comment_id = l.comment_id
"""
