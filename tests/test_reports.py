"""Keyword reports checked by their laws on the smallest tables and by hand-made rows."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from trendweave.operators import analytics as A
from trendweave.plans.inputs import Inputs

AS_OF = 1774915200


def test_graph_changes(spark):
    old = spark.createDataFrame([("a", "b", 1), ("a", "c", 2), ("b", "c", 3)],
                                "keyword_x string, keyword_y string, count long")
    new = spark.createDataFrame([("a", "b", 1), ("a", "c", 5), ("c", "d", 1)],
                                "keyword_x string, keyword_y string, count long")
    got = {(r.keyword_x, r.keyword_y): (r.change, r.count_old, r.count_new)
           for r in A.graph_changes(old, new).collect()}
    assert got == {("a", "c"): ("reweighted", 2, 5), ("b", "c"): ("removed", 3, None),
                   ("c", "d"): ("added", None, 1)}


def test_burst_hours(spark):
    hour = 3600
    # Made-up stored mentions: "calm" has a steady rate, "spike" jumps in hour 30.
    rows = ([("calm", h * hour + i, 0.0) for h in range(20, 40) for i in range(2)]
            + [("spike", 25 * hour, 0.0)] + [("spike", 30 * hour + i, 0.0) for i in range(4)]
            + [("new", 50 * hour + i, 0.0) for i in range(3)])
    store = spark.createDataFrame(rows, "keyword string, timestamp long, sentiment double")
    got = {(r.keyword, r.window_start): r for r in A.burst_hours(store).collect()}
    assert set(got) == {("spike", 30 * hour), ("new", 50 * hour)}
    assert got[("spike", 30 * hour)].baseline == 1 / 24
    assert got[("new", 50 * hour)].ratio is None


def test_store_reports_against_pandas(spark):
    import pandas as pd

    from trendweave.operators import edges as E

    inp = Inputs(spark, data_dir("sf0.01"))
    store = inp.store.select("keyword", "timestamp", "subreddit").toPandas()

    counts = store.groupby(["subreddit", "keyword"], dropna=False).size().reset_index(name="n")
    counts = counts.sort_values(["subreddit", "n", "keyword"], ascending=[True, False, True])
    counts["rank"] = counts.groupby("subreddit", dropna=False).cumcount() + 1
    want = {(None if pd.isna(r.subreddit) else r.subreddit, r.keyword): (r.n, r.rank)
            for r in counts[counts["rank"] <= 10].itertuples()}
    got = {(r.subreddit, r.keyword): (r.mentions, r.rank)
           for r in A.community_top_keywords(inp.store).collect()}
    assert got == want

    ts = store["timestamp"]
    recent = store[(ts >= AS_OF - 2 * 86400) & (ts < AS_OF)]
    cur = recent[recent.timestamp >= AS_OF - 86400].groupby("keyword").size()
    prev = recent[recent.timestamp < AS_OF - 86400].groupby("keyword").size()
    table = pd.DataFrame({"cur": cur, "prev": prev}).fillna(0)
    table = table[table.cur >= 5]
    table["growth"] = (table.cur + 1) / (table.prev + 1)
    table = table.reset_index().rename(columns={"index": "keyword"})
    table = table.sort_values(["growth", "cur", "keyword"], ascending=[False, False, True]).head(50)
    want_rising = [(r.keyword, int(r.cur), int(r.prev)) for r in table.itertuples()]
    got_rising = [(r.keyword, r.cur, r.prev) for r in
                  sorted(A.rising(inp.store, AS_OF).collect(), key=lambda r: r.rank)]
    assert got_rising == want_rising

    posts = inp.enriched.select("link", "keywords").toPandas()
    posts = posts[posts.link.notna()]
    post_kw = {(r.link, k) for r in posts.itertuples() for k in r.keywords}
    n_posts = len({link for link, _ in post_kw})
    n_kw = pd.Series([k for _, k in post_kw]).value_counts()
    per_post = {(r.keyword_x, r.keyword_y): r["count"]
                for r in E.edge_counts_per_post(inp.pairs).collect()}
    got_lift = {(r.keyword_x, r.keyword_y): r.lift
                for r in A.cooccurrence_lift(inp.enriched, E.edge_counts_per_post(inp.pairs))
                .collect()}
    want_lift = {(x, y): c * n_posts / (n_kw[x] * n_kw[y])
                 for (x, y), c in per_post.items() if c >= 3}
    assert set(got_lift) == set(want_lift)
    assert all(abs(got_lift[k] - want_lift[k]) < 1e-9 * want_lift[k] for k in want_lift)


def test_keyword_series_against_pandas(spark):
    import pandas as pd

    inp = Inputs(spark, data_dir("sf0.01"))
    store = inp.store.select("keyword", "timestamp", "karma", "link").toPandas()
    store["day"] = store.timestamp // 86400 * 86400

    daily = store.groupby(["keyword", "day"]).agg(n=("timestamp", "size"), k=("karma", "mean"))
    got = {(r.keyword, r.day): (r.mentions, r.mean_karma)
           for r in A.daily_series(inp.store).collect()}
    assert set(got) == set(daily.index)
    for key, row in daily.iterrows():
        n, k = got[key]
        assert n == row.n and ((pd.isna(row.k) and k is None) or abs(k - row.k) < 1e-9)

    first = store.groupby("keyword").agg(first=("timestamp", "min"), total=("timestamp", "size"))
    first["day"] = first["first"] // 86400 * 86400
    first = first[(first.day >= 1772323200) & (first.day < AS_OF)]
    got_new = {r.keyword: (r.day, r.first_seen, r.total)
               for r in A.emerging(inp.store, 1772323200, AS_OF).collect()}
    assert got_new == {k: (r.day, r["first"], r.total) for k, r in first.iterrows()}

    ranked = store.assign(_k=store.karma.fillna(-(2 ** 40))).sort_values(
        ["keyword", "_k", "timestamp"], ascending=[True, False, True])
    ranked["rank"] = ranked.groupby("keyword").cumcount() + 1
    want = {(r.keyword, r.rank): r.timestamp for r in ranked[ranked["rank"] <= 3].itertuples()}
    got_top = {(r.keyword, r.rank): r.timestamp for r in A.top_posts(inp.store).collect()}
    assert got_top == want


def test_samples_and_batch_summary(spark):
    from trendweave.operators import edges as E
    from trendweave.operators import mentions as M
    from trendweave.operators import topgraph as TG
    from trendweave.plans import post_queries as PQ
    from trendweave.sources import messages as MSG

    base = data_dir("sf0.01")
    inp = Inputs(spark, base)
    store = inp.store.select("keyword", "timestamp", "sentiment").toPandas()
    oldest = store.sort_values(["keyword", "timestamp"]).groupby("keyword").head(6)
    want = {k: (list(g.timestamp), g.sentiment.mean(), g.sentiment.sum() / 5)
            for k, g in oldest.groupby("keyword")}
    samples = TG.keyword_sample_posts(inp.store)
    mean = {r.keyword: r.sentiment for r in TG.sample_sentiment_mean(samples).collect()}
    fifths = {r.keyword: r.sentiment for r in TG.sample_sentiment_fifths(samples).collect()}
    for r in samples.collect():
        ts, m, f = want[r.keyword]
        assert [p.timestamp for p in r.posts] == ts and r.n_posts == len(ts)
        assert abs(mean[r.keyword] - m) < 1e-9 and abs(fifths[r.keyword] - f) < 1e-9
    assert len(want) == samples.count()

    summary = PQ.batch_ingest_summary(spark, base).collect()
    assert all(r.messages == r.rejected + r.valid for r in summary)
    assert sum(r.messages for r in summary) == inp.messages.count()
    assert sum(r.rejected for r in summary) == MSG.quarantined(inp.parsed).count()
    assert sum(r.mentions for r in summary) == inp.mention_rows.count()
    assert sum(r.new_keys for r in summary) == inp.store.count()
    assert sum(r.pairs for r in summary) == E.batch_edges(inp.pairs).count()
    assert M.new_mention_keys(inp.mention_rows).count() == inp.store.count()


def test_edge_reports_against_pandas(spark):
    inp = Inputs(spark, data_dir("sf0.01"))
    edges = inp.edges.toPandas()
    vertices = dict(inp.vertices.select("keyword", "count").collect())
    edges["m"] = [min(vertices[x], vertices[y]) for x, y in zip(edges.keyword_x, edges.keyword_y)]
    want = {(r.keyword_x, r.keyword_y): r.m for r in edges[edges["count"] > edges.m].itertuples()}
    got = {(r.keyword_x, r.keyword_y): r.min_vertex_count
           for r in A.edge_excess(inp.edges, inp.vertices).collect()}
    assert got == want

    ranked = edges.sort_values(["keyword_x", "count", "keyword_y"], ascending=[True, False, True])
    ranked["rank"] = ranked.groupby("keyword_x").cumcount() + 1
    want_top = {(r.keyword_x, r.rank): r.keyword_y for r in ranked[ranked["rank"] <= 10].itertuples()}
    got_top = {(r.keyword_x, r.rank): r.keyword_y for r in A.top_neighbors(inp.edges).collect()}
    assert got_top == want_top

    store = {(r.keyword, r.timestamp): r.link
             for r in inp.store.select("keyword", "timestamp", "link").collect()}
    rows = inp.mention_rows.select("keyword", "timestamp", "link").collect()
    links = {}
    for r in rows:
        if r.link is not None:
            links.setdefault((r.keyword, r.timestamp), set()).add(r.link)
    got_c = {(r.keyword, r.timestamp): (r.n_links, r.kept_link)
             for r in A.key_collisions(inp.mention_rows).collect()}
    assert got_c == {k: (len(v), store[k]) for k, v in links.items() if len(v) > 1}


def test_all_windows_against_enumeration(spark):
    inp = Inputs(spark, data_dir("sf0.001"))
    mentions = [(r.keyword, r.timestamp) for r in inp.store.select("keyword", "timestamp").collect()]
    want = {}
    for end in range(1772323200 + 3600, AS_OF + 1, 3600):
        for kw, ts in mentions:
            if end - 86400 <= ts < end:
                want[(end, kw)] = want.get((end, kw), 0) + 1
    got = {(r.window_end, r.keyword): r["count"]
           for r in A.windowed_counts(inp.store, 1772323200 + 3600, AS_OF).collect()}
    assert got == want
