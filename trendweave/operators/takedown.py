"""Taking posts out of the graph that the site has removed since they were published.

A post that is taken down counts as never sent.  Only the keys it touched are
worked out again from the remaining messages: where it had overwritten another
post's mention, that post's values come back.  Doing so twice gives the same graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendweave.operators.edges import edge_counts_per_post
from trendweave.operators.mentions import upsert_mentions, vertex_counts

TAKEN_DOWN_TEXTS = ("[removed]", "[deleted]")


def taken_down(submissions: DataFrame) -> DataFrame:
    """``post_id`` of the posts whose latest poll shows them removed or deleted."""
    latest = F.max_by("selftext", F.struct("polled_at", "poll_id")).alias("selftext")
    return submissions.groupBy("post_id").agg(latest).where(F.col("selftext").isin(*TAKEN_DOWN_TEXTS)).select("post_id")


def _replaced(table: DataFrame, touched: DataFrame, again: DataFrame) -> DataFrame:
    """``table`` with the rows of the ``touched`` keys replaced by those worked out ``again``."""
    return table.join(touched, touched.columns, "left_anti").unionByName(again.select(*table.columns))


def without_messages(graph: dict[str, DataFrame], mention_rows: DataFrame, pairs: DataFrame, removed: DataFrame) -> dict[str, DataFrame]:
    """``mentions``, ``vertices`` and ``edges`` of ``graph`` as if the messages in ``removed`` had never been sent.

    ``mention_rows`` and ``pairs`` are those of all messages, and edges count posts.
    """
    keys = mention_rows.join(removed, "message_id", "left_semi").select("keyword", "timestamp").distinct()
    remaining = mention_rows.join(keys, ["keyword", "timestamp"], "left_semi").join(removed, "message_id", "left_anti")
    mentions = _replaced(graph["mentions"], keys, upsert_mentions(remaining))

    keywords = keys.select("keyword").distinct()
    vertices = _replaced(graph["vertices"], keywords, vertex_counts(mentions.join(keywords, "keyword", "left_semi")))

    touched = pairs.join(removed, "message_id", "left_semi").select("keyword_x", "keyword_y").distinct()
    still = pairs.join(touched, ["keyword_x", "keyword_y"], "left_semi").join(removed, "message_id", "left_anti")
    return {"mentions": mentions, "vertices": vertices, "edges": _replaced(graph["edges"], touched, edge_counts_per_post(still))}
