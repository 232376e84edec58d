"""Approximate reports within their stated error against exact answers."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from trendweave.operators import analytics as A
from trendweave.operators import approx as AP
from trendweave.operators import sentiment as S
from trendweave.plans.inputs import Inputs


@pytest.fixture(scope="module")
def inp(spark):
    return Inputs(spark, data_dir("sf0.01"))


def test_distinct_keywords_per_community(inp):
    got = {r.subreddit: r.keywords for r in
           AP.approx_distinct(inp.store, ["subreddit"], "keyword", "keywords").collect()}
    exact = {r.subreddit: r.n for r in inp.store.groupBy("subreddit")
             .agg(F.count_distinct("keyword").alias("n")).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_heavy_keywords(inp):
    total = inp.store.count()
    counts = {r.keyword: r["count"] for r in inp.store.groupBy("keyword").count().collect()}
    got = {r.keyword: r.mentions for r in AP.heavy_keywords(inp.store).collect()}
    assert {k for k, c in counts.items() if c >= 0.001 * total} <= set(got)
    assert all(counts[k] >= 0.0009 * total and abs(m - counts[k]) <= 0.0001 * total
               for k, m in got.items())


def test_sentiment_quartiles(inp):
    latest = A.latest_deliveries(inp.valid)
    posts = inp.valid.join(latest.select("message_id"), "message_id", "left_semi")
    rows = latest.join(S.post_sentiment(posts, inp.lexicon), "message_id")
    got = {r.subreddit: r for r in AP.sentiment_quartiles(rows).collect()}
    values = {}
    for r in rows.select("subreddit", "sentiment").collect():
        values.setdefault(r.subreddit, []).append(r.sentiment)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key].posts == n
        slack = max(1, int(0.01 * n))
        for q, v in [(0.25, got[key].q25), (0.5, got[key].q50), (0.75, got[key].q75)]:
            target = q * n
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack + 1
