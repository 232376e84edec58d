"""Graph algorithms and traversal against plain-Python versions on the smallest tables."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from trendweave.operators import graph_algorithms as GA
from trendweave.plans.inputs import Inputs


@pytest.fixture(scope="module")
def graph(spark):
    inp = Inputs(spark, data_dir("sf0.001"))
    edges = inp.edges.checkpoint()
    rows = [(r.keyword_x, r.keyword_y, r["count"]) for r in edges.collect()]
    keywords = [r.keyword for r in inp.vertices.collect()]
    adj = defaultdict(set)
    for x, y, _ in rows:
        adj[x].add(y)
        adj[y].add(x)
    nodes = inp.vertices.select(F.col("keyword").alias("node"))
    return {"edges": edges, "rows": rows, "keywords": keywords, "adj": adj, "nodes": nodes}


def test_components(graph):
    parent = {k: k for k in graph["keywords"]}

    def find(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    for x, y, _ in graph["rows"]:
        a, b = find(x), find(y)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for k in graph["keywords"]:
        members[find(k)].append(k)
    want = {k: (min(m), len(m)) for m in members.values() for k in m}
    got = {r.keyword: (r.component, r.size)
           for r in GA.connected_components(graph["nodes"], graph["edges"]).collect()}
    assert got == want


def test_a_long_chain_is_one_component_after_few_rounds(spark, monkeypatch):
    length, rounds = 10_000, []
    keep = GA.checkpointed
    monkeypatch.setattr(GA, "checkpointed", lambda df: rounds.append(1) or keep(df))
    # Neighbours on the chain have unrelated numbers; 7919 and the length have no common factor.
    place = lambda step: (F.col("id") + step) * 7919 % length
    edges = spark.range(length - 1).select(place(0).alias("keyword_x"), place(1).alias("keyword_y"))
    odd = spark.createDataFrame([(-5, -5), (-7, -6), (-6, -7), (None, 3), (-7, -6)], "keyword_x long, keyword_y long")
    nodes = spark.range(length).union(spark.createDataFrame([(-5,), (-6,), (-7,)], "id long")).toDF("node")
    got = {(r.component, r.size): r["count"] for r in
           GA.connected_components(nodes, edges.union(odd)).groupBy("component", "size").count().collect()}
    assert got == {(0, length): length, (-5, 1): 1, (-7, 2): 2}
    assert len(rounds) <= 20


def test_triangles_and_cores(graph):
    adj = graph["adj"]
    got = {r.keyword: r for r in GA.triangles(graph["nodes"], graph["edges"]).collect()}
    for k in graph["keywords"]:
        nb = adj.get(k, set())
        tri = sum(1 for a in nb for b in nb if a < b and b in adj[a])
        assert got[k].degree == len(nb) and got[k].triangles == tri
    # Core numbers by repeatedly peeling the node of smallest remaining degree.
    deg = {k: len(adj.get(k, ())) for k in graph["keywords"]}
    alive, core, k = set(graph["keywords"]), {}, 0
    while alive:
        v = min(alive, key=lambda n: deg[n])
        k = max(k, deg[v])
        core[v] = k
        alive.remove(v)
        for u in adj.get(v, ()):
            if u in alive:
                deg[u] -= 1
    got_core = {r.keyword: r.core for r in GA.core_numbers(graph["nodes"], graph["edges"]).collect()}
    assert got_core == core


def test_label_propagation(graph):
    labels = {k: k for k in graph["keywords"]}
    weights = defaultdict(dict)
    for x, y, c in graph["rows"]:
        weights[y][x] = c
    for _ in range(5):
        new = {}
        for k in graph["keywords"]:
            votes = defaultdict(int)
            for u, c in weights.get(k, {}).items():
                votes[labels[u]] += c
            new[k] = min(votes, key=lambda lab: (-votes[lab], lab)) if votes else labels[k]
        labels = new
    got = {r.keyword: r.label for r in GA.label_propagation(graph["nodes"], graph["edges"]).collect()}
    assert got == labels


def test_pagerank(graph):
    rows = graph["rows"]
    nodes = sorted({x for x, _, _ in rows} | {y for _, y, _ in rows})
    idx = {k: i for i, k in enumerate(nodes)}
    out = defaultdict(float)
    for x, _, c in rows:
        out[x] += c
    m = np.zeros((len(nodes), len(nodes)))
    for x, y, c in rows:
        m[idx[y], idx[x]] += c / out[x]
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * m, np.full(len(nodes), 0.15 / len(nodes)))
    exact /= exact.sum()
    got = {r.keyword: r.rank for r in GA.pagerank(graph["edges"]).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[k] - exact[idx[k]]) / exact[idx[k]] for k in nodes) < 1e-4
    assert sum(got.values()) == pytest.approx(1.0)


def test_number_rows_and_published_posts_round_trip(spark, scratch):
    from trendweave.functions.sequence import number_rows
    from trendweave.plans import site_queries as SQ
    from trendweave.sources import messages as MSG

    df = spark.range(0, 5000, numPartitions=7).select(
        ((F.col("id") * 7919) % 5000).alias("k"), F.col("id"))
    numbered = {r.k: r.seq for r in number_rows(df, ["k"]).collect()}
    assert numbered == {k: k + 1 for k in range(5000)}

    base = data_dir("sf0.01")
    msgs = SQ.fetch_and_publish_posts(spark, base)
    assert sorted(r.seq for r in msgs.collect()) == list(range(1, msgs.count() + 1))
    shaped = SQ.shape_submissions(spark, base)
    nested = SQ.nest_top_comments(spark, base)
    posts = shaped.join(nested, "post_id", "left")
    parsed = MSG.parse_post_messages(msgs.select(
        F.col("poll_id").alias("message_id"), F.lit(0).cast("long").alias("batch_id"),
        F.lit(None).cast("timestamp").alias("arrived_at"), "value"))
    cols = ["timestamp", "title", "karma", "subreddit", "text", "link"]
    back = {r.message_id: (tuple(r[c] for c in cols), [tuple(c) for c in r.comments])
            for r in parsed.collect()}
    for r in posts.collect():
        assert back[r.poll_id] == (tuple(r[c] for c in cols), [tuple(c) for c in r.comments])
    SQ.publish_posts(msgs, f"{scratch}/topic")
    assert spark.read.text(f"{scratch}/topic").count() == msgs.count()
