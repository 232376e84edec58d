"""A small hand-worked case: eight deliveries with given keywords and comment scores.

The posts are made up for the test.  They cover a re-delivery, a pair repeated
inside one batch, two posts sharing a mention key, an isolated keyword sitting
exactly at the retention cutoff and a post without keywords.
"""

import json
import math
import re

import pytest
from pyspark.sql import functions as F

from trendweave.operators import edges as E
from trendweave.operators import mentions as M
from trendweave.operators import topgraph as TG
from trendweave.operators import views as V

# seq, batch_id, link, timestamp, karma, keywords, comment scores
POSTS = [
    (1, 0, "a", 100, 10, ["cat", "dog"], [0.5, 0.25]),
    (2, 0, "b", 200, 20, ["cat", "dog", "fox"], [-0.5]),
    (3, 1, "a", 100, 15, ["cat", "dog"], [0.5]),
    (4, 1, "c", 200, 5, ["fox", "owl"], []),
    (5, 1, "d", 300, 7, ["elk"], [0.25]),
    (6, 2, "e", 400, 1, [], [0.5]),
    (7, 2, "f", 500, 3, ["cat", "owl"], [0.5]),
    (8, 2, "a", 100, 18, ["cat", "dog"], [0.75]),
]


@pytest.fixture(scope="module")
def graph(spark):
    rows = [(seq, b, link, ts, k, kw, sum(s) / len(s) if s else 0.0, f"title {seq}", "", "pets")
            for seq, b, link, ts, k, kw, s in POSTS]
    enriched = spark.createDataFrame(
        rows, "message_id long, batch_id long, link string, timestamp long, karma int, "
              "keywords array<string>, sentiment double, title string, text string, "
              "subreddit string")
    store = M.upsert_mentions(M.keyword_mentions(enriched))
    vertices = M.vertex_counts(store)
    pairs = E.keyword_pairs(enriched)
    edges = E.edge_counts_per_batch(pairs)
    return {"enriched": enriched, "store": store, "vertices": vertices, "pairs": pairs,
            "edges": edges}


def _dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_store_keeps_latest_delivery(graph):
    store = {(r.keyword, r.timestamp): r for r in graph["store"].collect()}
    assert len(store) == 9
    assert store[("cat", 100)].karma == 18 and store[("cat", 100)].sentiment == 0.75
    assert store[("fox", 200)].link == "c" and store[("fox", 200)].sentiment == 0.0


def test_vertex_and_edge_counts(graph):
    assert _dict(graph["vertices"], "keyword", "count") == {
        "cat": 3, "dog": 2, "owl": 2, "elk": 1, "fox": 1}
    per_batch = {(r.keyword_x, r.keyword_y): r["count"] for r in graph["edges"].collect()}
    per_post = {(r.keyword_x, r.keyword_y): r["count"]
                for r in E.edge_counts_per_post(graph["pairs"]).collect()}
    assert len(per_batch) == 10
    assert per_batch[("cat", "dog")] == 3 and per_post[("cat", "dog")] == 2
    for pair in [("cat", "fox"), ("dog", "fox"), ("fox", "owl"), ("cat", "owl")]:
        assert per_batch[pair] == per_batch[pair[::-1]] == 1


def test_new_keys_count_like_vertices(graph):
    keys = M.new_mention_keys(M.keyword_mentions(graph["enriched"]))
    assert keys.groupBy("keyword").count().collect() and {
        r.keyword: r["count"] for r in keys.groupBy("keyword").count().collect()} == \
        _dict(graph["vertices"], "keyword", "count")
    first = {(r.keyword, r.timestamp): r.batch_id for r in keys.collect()}
    assert first[("cat", 100)] == 0 and first[("owl", 500)] == 2


def test_sample_sentiment(graph):
    samples = TG.keyword_sample_posts(graph["store"])
    mean = _dict(TG.sample_sentiment_mean(samples), "keyword", "sentiment")
    assert mean == pytest.approx({"cat": 0.25, "dog": 0.125, "owl": 0.25, "elk": 0.25, "fox": 0.0})
    fifths = _dict(TG.sample_sentiment_fifths(samples), "keyword", "sentiment")
    assert fifths["cat"] == pytest.approx(0.15)
    posts = {r.keyword: r.posts for r in samples.collect()}
    assert [p.timestamp for p in posts["cat"]] == [100, 200, 500]


def test_top_graph_ties_by_keyword(graph):
    top = TG.top_graph(graph["vertices"], graph["edges"], graph["store"], n=2)
    rows = {(r.keyword_x, r.keyword_y) for r in top.collect()}
    assert rows == {("cat", "dog"), ("dog", "cat")}
    full = TG.top_graph(graph["vertices"], graph["edges"], graph["store"])
    nodes = {r.key for r in V.serve_nodes(full).collect()}
    assert nodes == {"cat", "dog", "fox", "owl"}


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i, 1, f"2026-03-01 00:00:{i:02d}", a, t, None, ms, md)
         for i, (a, t, ms, md) in enumerate(rows)],
        "request_id long, session_id long, requested_at string, action string, term string, "
        "depth int, min_size double, min_degree int"
    ).withColumn("requested_at", F.to_timestamp("requested_at"))


def test_view_queries(spark, graph):
    snap = TG.top_graph(graph["vertices"], graph["edges"], graph["store"])
    nodes, links = V.serve_nodes(snap), V.serve_links(snap)
    req = _requests(spark, [("search", "O", None, None), ("focus", "dog", None, None),
                            ("filter", None, 1.0, 3), ("search", "", None, None),
                            ("focus", "elk", None, None), ("search", "O", None, None)])
    matches = V.search_nodes(req, nodes)
    assert {r.key for r in matches.where(F.col("request_id") == 0).collect()} == {
        "dog", "fox", "owl"}
    assert matches.where(F.col("request_id") == 3).count() == 0
    best = {r.request_id: r for r in V.best_match(matches).collect()}
    assert best[0].key == "dog" and best[0].n_matches == 3 and not best[0].exact
    ego = V.ego_links(req, links, nodes)
    assert ego.where(F.col("request_id") == 1).count() == 6
    assert ego.where(F.col("request_id") == 4).count() == 0
    hidden = {r.key: r.hidden for r in V.filter_nodes(req, nodes, links).collect()}
    assert hidden == {"cat": False, "fox": False, "dog": True, "owl": True}
    auto = {(r.request_id, r.key) for r in V.autocomplete(req, matches, nodes, links).collect()}
    assert auto == {(0, "dog"), (0, "fox"), (0, "owl"), (5, "fox")}
    degree = {r.key: r.degree for r in V.out_degree(nodes, links).collect()}
    assert degree == {"cat": 3, "dog": 2, "fox": 3, "owl": 2}


def test_display_functions(spark):
    from trendweave.functions.display import (node_size, sentiment_band, sentiment_color,
                                              sentiment_percent)
    df = spark.createDataFrame([(0.161622, 5), (0.0, 0), (None, None), (-0.36, 1), (0.34, 2)],
                               "s double, c long")
    rows = df.select(sentiment_color(F.col("s")).alias("color"),
                     sentiment_percent(F.col("s")).alias("p"), node_size(F.col("c")).alias("size")
                     ).withColumn("band", sentiment_band(F.col("p"))).collect()
    assert rows[0].color == "rgb(106, 148, 0)"
    assert rows[1].color == "rgb(127, 127, 0)" and rows[1].p == 50 and rows[1].size == 1.0
    assert rows[2].color == "rgb(127, 127, 0)"
    assert (rows[3].p, rows[3].band) == (32, "negative")
    assert (rows[4].p, rows[4].band) == (67, "neutral")
    assert math.isclose(rows[0].size, 5 ** 0.8)


def test_sentiment_shift(spark):
    from trendweave.operators.analytics import sentiment_shift

    day = 86400
    as_of = 10 * day
    # Made-up stored mentions: "up" improves, "few" has too few mentions the day before.
    rows = ([("up", as_of - day - 100 - i, -0.5) for i in range(3)]
            + [("up", as_of - 100 - i, 0.5) for i in range(3)]
            + [("few", as_of - day - 50, 0.1)] + [("few", as_of - 10 - i, 0.2) for i in range(4)]
            + [("old", as_of - 3 * day, 0.9)])
    store = spark.createDataFrame(rows, "keyword string, timestamp long, sentiment double")
    got = {r.keyword: r for r in sentiment_shift(store, as_of).collect()}
    assert set(got) == {"up"}
    assert got["up"].shift == pytest.approx(1.0)
    assert (got["up"].cur_mentions, got["up"].prev_mentions) == (3, 3)


def test_latest_filter_crosses_chunks(spark):
    from trendweave.operators.views import latest_filter_per_search

    # Made-up request log of one session spanning several hours.
    rows = [(1, "filter", "2026-03-01 00:10:00", 2.0, None),
            (2, "search", "2026-03-01 00:20:00", None, None),
            (3, "search", "2026-03-01 02:00:00", None, None),
            (4, "filter", "2026-03-01 02:30:00", None, 4),
            (5, "search", "2026-03-01 02:30:00", None, None),
            (6, "search", "2026-03-01 05:00:00", None, None),
            (7, "search", "2026-02-28 23:00:00", None, None)]
    req = spark.createDataFrame(
        [(i, 9, t, a, None, None, ms, md) for i, a, t, ms, md in rows],
        "request_id long, session_id long, requested_at string, action string, term string, "
        "depth int, min_size double, min_degree int"
    ).withColumn("requested_at", F.to_timestamp("requested_at"))
    got = {r.request_id: (r.min_size, r.min_degree)
           for r in latest_filter_per_search(req).collect()}
    assert got == {2: (2.0, None), 3: (2.0, None), 5: (None, 4), 6: (None, 4), 7: (None, None)}


def test_search_subgraph(spark, graph):
    snap = TG.top_graph(graph["vertices"], graph["edges"], graph["store"])
    nodes, links = V.serve_nodes(snap), V.serve_links(snap)
    matches = V.search_nodes(_requests(spark, [("search", t, None, None) for t in ("O", "cat", "CA")]), nodes)
    found = {}
    for r in V.search_subgraph(matches, V.best_match(matches), links).collect():
        found.setdefault(r.request_id, []).append((r.source, r.target))
    both = lambda *pairs: sorted([*pairs, *[p[::-1] for p in pairs]])
    assert {k: sorted(v) for k, v in found.items()} == {
        0: both(("dog", "fox"), ("fox", "owl"), ("cat", "dog")),
        2: both(("cat", "dog"), ("cat", "fox"), ("cat", "owl"))}


def test_views_of_requests_are_not_shuffled(spark, graph):
    snap = TG.top_graph(graph["vertices"], graph["edges"], graph["store"])
    nodes, links = V.serve_nodes(snap), V.serve_links(snap)
    requests = _requests(spark, [("focus", "dog", None, None), ("focus", "dog", None, None), ("search", "O", None, None), ("search", "o", None, None)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        matches = V.search_nodes(requests, nodes)
        for found, twins in ((V.ego_links(requests, links, nodes), (0, 1)), (V.search_subgraph(matches, V.best_match(matches), links), (2, 3))):
            assert not re.search(r"hashpartitioning\(request_id#\d+L, (source|target)", found._jdf.queryExecution().executedPlan().toString())
            one, other = (sorted((r.source, r.target) for r in found.collect() if r.request_id == i) for i in twins)
            assert one == other and len(one) == 6
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_top_graph_ends(graph):
    top = TG.top_graph(graph["vertices"], graph["edges"], graph["store"])
    row = {(r.keyword_x, r.keyword_y): r for r in top.collect()}[("cat", "dog")]
    assert (row.count_x, row.count_y, row["count"]) == (3, 2, 3)
    assert (row.sentiment_x, row.sentiment_y) == pytest.approx((0.25, 0.125))
    assert [(p["timestamp"], p["karma"], p["link"]) for p in json.loads(row.keyword_x_metadata)] == [
        (100, 18, "a"), (200, 20, "b"), (500, 3, "f")]


def test_view_documents_keep_null_fields(spark):
    nodes = spark.createDataFrame(
        [("cat", "cat", 1.0, None, "rgb(1, 2, 3)", [(5, None, "t", None, "pets", "a", 0.5)])],
        "key string, label string, size double, sentiment double, color string, posts array<struct<timestamp: long, "
        "body: string, title: string, karma: int, subreddit: string, link: string, sentiment: double>>")
    links = spark.createDataFrame([("cat", "dog", "cat to dog", 2, None)],
                                  "source string, target string, label string, size long, color string")
    docs = {(r.kind, r.id): json.loads(r.json) for r in V.export_view_json(nodes, links).collect()}
    assert docs == {
        ("node", "cat"): {"key": "cat", "attributes": {
            "label": "cat", "size": 1.0, "sentiment": None, "color": "rgb(1, 2, 3)", "posts": [
                {"timestamp": 5, "body": None, "title": "t", "karma": None, "subreddit": "pets", "link": "a", "sentiment": 0.5}]}},
        ("link", "cat to dog"): {"source": "cat", "target": "dog",
                                 "attributes": {"label": "cat to dog", "size": 2, "color": None}}}


def test_refreshed_items(spark):
    held = spark.createDataFrame([(1, "kept", 1.0), (1, "gone", 2.0)], "session_id long, key string, size double")
    fresh = spark.createDataFrame([("kept", None), ("new", 4.0)], "key string, size double")
    rows = lambda df: {(r.session_id, r.key, r.size, r.status) for r in df.collect()}
    own = {(1, "kept", None, "refreshed"), (1, "gone", 2.0, "stale")}
    assert rows(V.refresh_items(held, fresh, ["key"], add=False)) == own
    assert rows(V.refresh_items(held, fresh, ["key"])) == own | {(None, "new", 4.0, "added")}


def test_keyword_spread(spark):
    from trendweave.operators.analytics import keyword_spread

    posts = spark.createDataFrame(
        [(["cat"], "pets", 200, "a"), (["cat"], "pets", 200, "a"), (["cat", "dog"], "Zoo", 200, None),
         (["cat"], "farm", 1772323200999, "b"), (["cat"], None, 1, "c")],
        "keywords array<string>, subreddit string, timestamp long, link string")
    assert {tuple(r) for r in keyword_spread(posts).collect()} == {
        ("cat", "Zoo", 200, 1, 0, 0), ("cat", "pets", 200, 2, 0, 1), ("cat", "farm", 1772323200, 3, 1772323000, 1),
        ("dog", "Zoo", 200, 1, 0, 0)}


def test_trending_history_against_replay(spark):
    from trendweave.operators.analytics import trending_history

    day, start, n = 86400, 20 * 86400, 2
    end = start + 4 * day
    # Made-up deliveries: late, repeated, in the future, in milliseconds and exactly at midnight.
    rows = [("cat", start + 5, start + 9), ("cat", start + 5, start + 3 * day), ("cat", start + 7, start + day),
            ("dog", start + day, start + day + 1), ("dog", start - day, start + 3), ("fox", start + 50_000, start + 50_001),
            ("fox", start * 1000, start + 2 * day + 5), ("owl", start + 3 * day + 9, start + 10), ("elk", start + 5, start + 3 * day)]
    posts = spark.createDataFrame([([k], t, a) for k, t, a in rows], "keywords array<string>, timestamp long, at long") \
        .withColumn("arrived_at", F.timestamp_seconds("at"))
    want, previous = set(), {}
    for as_of in range(start + day, end + 1, day):
        keys = {(k, t) for k, t, a in rows if a < as_of and t >= as_of - day}
        counts = sorted((-sum(k == w for k, _ in keys), w) for w in {k for k, _ in keys})[:n]
        want |= {(as_of, w, -c, i, previous.get(w)) for i, (c, w) in enumerate(counts, 1)}
        previous = {w: i for i, (_, w) in enumerate(counts, 1)}
    assert {tuple(r) for r in trending_history(posts, start, end, n).collect()} == want
