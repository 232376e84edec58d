"""Taken-down posts: against a graph built without them, and a case where an overwritten mention returns."""

import pytest

from tests.conftest import data_dir
from trendweave.operators import takedown as TD
from trendweave.plans import site_queries as Q
from trendweave.plans.inputs import Inputs
from trendweave.sources.tables import read_snapshot, read_table
from trendweave.operators import edges as E
from trendweave.operators import mentions as M


def _graph(mentions, vertices, edges):
    return (sorted(tuple(r) for r in mentions.select("keyword", "timestamp", "link", "karma").collect()),
            {r.keyword: r["count"] for r in vertices.collect()},
            {(r.keyword_x, r.keyword_y): r["count"] for r in edges.collect()})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_the_graph_equals_one_built_without_the_posts(spark, scratch, scale):
    base = data_dir(scale)
    polls = sorted(read_table(spark, base, "submissions").collect(), key=lambda r: (r.polled_at, r.poll_id))
    latest = {r.post_id: r.selftext for r in polls}
    gone = [i for i, r in enumerate(polls, 1) if latest[r.post_id] in ("[removed]", "[deleted]")]
    assert gone

    got = Q.remove_taken_down_posts(spark, base, scratch)
    messages = Q.fetch_and_publish_posts(spark, base).where(~Q.F.col("seq").isin(gone)).selectExpr(
        "seq message_id", "0L batch_id", "cast(null as timestamp) arrived_at", "value")
    inp = Inputs(spark, base, messages)
    want = _graph(inp.store, inp.vertices, E.edge_counts_per_post(inp.pairs))
    assert _graph(got, *(read_snapshot(spark, scratch, part=p) for p in ("vertices", "edges"))) == want


def test_an_overwritten_mention_returns_and_a_second_run_changes_nothing(spark):
    """Made-up posts: the second overwrites the first's mention of 'a' and is the only one with 'b'."""
    columns = "message_id long, batch_id long, link string, timestamp long, keywords array<string>, text string, title string, karma int, subreddit string, sentiment double"
    posts = spark.createDataFrame([(1, 0, "one", 5, ["a", "c"], "", "", 1, "x", 0.0), (2, 0, "two", 5, ["a", "b"], "", "", 2, "x", 0.0)], columns)
    rows, pairs, removed = M.keyword_mentions(posts), E.keyword_pairs(posts), spark.createDataFrame([(2,)], "message_id long")
    store = M.upsert_mentions(rows)
    graph = {"mentions": store, "vertices": M.vertex_counts(store), "edges": E.edge_counts_per_post(pairs)}
    assert _graph(*graph.values())[0][0] == ("a", 5, "two", 2)
    once = TD.without_messages(graph, rows, pairs, removed)
    want = ([("a", 5, "one", 1), ("c", 5, "one", 1)], {"a": 1, "c": 1}, {("a", "c"): 1, ("c", "a"): 1})
    assert _graph(*once.values()) == want
    assert _graph(*TD.without_messages(once, rows, pairs, removed).values()) == want
