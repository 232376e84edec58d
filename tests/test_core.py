"""The ingest core (parsing, keywords, sentiment, store, counts) against plain Python."""

import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.brute_force import (candidates, comment_score, embedding, enrich, load_lexicon,
                               parse, store_and_edges)
from tests.conftest import data_dir
from trendweave.operators import edges as E
from trendweave.operators import keywords as K
from trendweave.operators import mentions as M
from trendweave.operators import sentiment as S
from trendweave.plans.inputs import Inputs
from trendweave.sources import messages as MSG

SCALES = ["sf0.001", "odd"]


def _pd(base, name):
    return pd.read_parquet(f"{base}/{name}.parquet")


@pytest.fixture(scope="module", params=SCALES)
def case(request, spark):
    base = data_dir(request.param)
    msgs = _pd(base, "post_messages")
    vectors = {r.token: list(r.vector) for r in _pd(base, "word_vectors").itertuples()}
    stops = set(_pd(base, "stop_words").token)
    lexicon = load_lexicon(_pd(base, "lexicon"))
    posts = enrich(msgs, vectors, stops, lexicon)
    return {"inp": Inputs(spark, base), "msgs": msgs, "vectors": vectors, "stops": stops,
            "lexicon": lexicon, "posts": posts}


def test_parse_and_quarantine(case):
    parsed = case["inp"].parsed.select("message_id", "reason", "timestamp", "title", "karma",
                                       "link").toPandas()
    got = {r.message_id: r for r in parsed.itertuples()}
    assert len(got) == len(case["msgs"])
    for r in case["msgs"].itertuples():
        reason, f = parse(r.value)
        g = got[r.message_id]
        assert (g.reason if isinstance(g.reason, str) else None) == reason, r.value
        if f is not None:
            assert g.title == f["title"] or (g.title is None and f["title"] is None)
            assert g.link == f["link"]


def test_keyword_candidates_and_embedding(case):
    inp = case["inp"]
    cands = {r.message_id: list(r.candidates)
             for r in K.keyword_candidates(inp.valid, inp.stop_words).toPandas().itertuples()}
    emb = {r.message_id: r for r in
           K.embed_titles(inp.valid, inp.word_vectors, inp.stop_words).toPandas().itertuples()}
    for p in case["posts"]:
        assert cands[p["message_id"]] == candidates(p["title"], case["stops"])
        n, e = embedding(p["title"], case["vectors"])
        g = emb[p["message_id"]]
        assert g.n_tokens == n
        if e is None:
            assert g.embedding is None
        else:
            assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(g.embedding, e))


def test_keywords_and_sentiment(case):
    got = {r.message_id: r for r in
           case["inp"].enriched.select("message_id", "keywords", "sentiment").toPandas()
           .itertuples()}
    assert len(got) == len(case["posts"])
    for p in case["posts"]:
        g = got[p["message_id"]]
        assert list(g.keywords) == p["keywords"], p["title"]
        assert math.isclose(g.sentiment, p["sentiment"], abs_tol=1e-9)


def test_vectors_are_never_shuffled_with_the_titles(spark):
    # Made-up posts; the optimiser is told to broadcast nothing by itself.
    posts = spark.createDataFrame([(1, "cat dog the", 7), (2, "dog", 8), (3, "unknown", 9), (4, None, 9)], "message_id long, title string, karma int")
    vectors = spark.createDataFrame([("cat", [1.0, 0.0]), ("dog", [0.9, 0.1]), ("the", [0.0, 1.0])], "token string, vector array<double>")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = K.title_keywords(posts, vectors, spark.createDataFrame([("the",)], "token string"), keep=("karma",))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning(message_id") == 1
        assert {tuple(r) for r in found.selectExpr("message_id", "karma", "concat_ws(' ', keywords)").collect()} == {(1, 7, "dog cat"), (2, 8, "dog")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_titles_of_a_task_are_bounded(spark, monkeypatch):
    """Made-up posts: more of them make more tasks, not larger ones."""
    monkeypatch.setattr(K, "POSTS_PER_TASK", 3)
    posts = spark.range(90).selectExpr("id message_id", "'cat dog' title")
    vectors = spark.createDataFrame([("cat", [1.0, 0.0]), ("dog", [0.9, 0.1])], "token string, vector array<double>")
    found = K.title_keywords(posts, vectors, spark.createDataFrame([("the",)], "token string"))
    assert found.rdd.getNumPartitions() == 30
    assert found.count() == 90 and all(sorted(r.keywords) == ["cat", "dog"] for r in found.collect())


@pytest.fixture(scope="module")
def titled(spark):
    """Made-up posts, word vectors and stop words."""
    posts = spark.createDataFrame(
        [(1, "Cat dog the dog", [("good cat", 1)]), (2, "dog fish", []), (3, "unknown", None), (4, None, [(None, 1)]), (5, "the", [("bad", 2)])],
        "message_id long, title string, comments array<struct<text:string,karma:int>>")
    vectors = spark.createDataFrame([("cat", [1.0, 0.0]), ("dog", [0.9, 0.1]), ("fish", [-0.5, 0.1]), ("the", [0.0, 1.0])],
                                    "token string, vector array<double>")
    return posts, vectors, spark.createDataFrame([("the",)], "token string")


def test_keywords_do_not_depend_on_how_the_vocabulary_is_kept(titled, monkeypatch):
    want = {1: ["dog", "cat"], 2: ["dog"], 3: [], 4: [], 5: []}
    for limit in (K.BROADCAST_BYTES, 0):
        monkeypatch.setattr(K, "BROADCAST_BYTES", limit)
        assert {r.message_id: r.keywords for r in K.with_keywords(*titled).collect()} == want


def test_posts_are_enriched_without_a_shuffle(spark, titled):
    lexicon = spark.createDataFrame([("good", 1.9, False, None), ("bad", -2.5, False, None)],
                                    "token string, valence double, negator boolean, booster double")
    found = M.enrich_posts(*titled, lexicon)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    signs = {r.message_id: (r.sentiment > 0) - (r.sentiment < 0) for r in found.collect()}
    assert signs == {1: 1, 2: 0, 3: 0, 4: 0, 5: -1}


def test_store_vertices_edges(case):
    inp = case["inp"]
    store, vertices, edges = store_and_edges(case["posts"])
    got_store = inp.store.toPandas()
    assert len(got_store) == len(store)
    for r in got_store.itertuples():
        _, p = store[(r.keyword, r.timestamp)]
        assert r.link == p["link"] and math.isclose(r.sentiment, p["sentiment"], abs_tol=1e-9)
    assert {r.keyword: r.count for r in inp.vertices.toPandas().itertuples()} == vertices
    got_edges = {(r.keyword_x, r.keyword_y): r.count
                 for r in inp.edges.toPandas().itertuples()}
    assert got_edges == edges
    assert all(got_edges[(y, x)] == c for (x, y), c in got_edges.items())


def test_sentiment_rules(spark):
    # Made-up comments that exercise each scoring rule.
    lex = pd.DataFrame([
        ("good", 1.9, False, None), ("bad", -2.5, False, None), ("very", None, False, 0.293),
        ("barely", None, False, -0.293), ("not", None, True, None)],
        columns=["token", "valence", "negator", "booster"])
    texts = ["good", "very good", "very bad", "barely good", "not good", "not very good",
             "not a b good", "not a b c good", "good but bad", "bad but good!!",
             "GOOD!!!!!!", "", None, "nothing here", "but good", "good but"]
    posts = spark.createDataFrame(
        [(1, [{"text": t, "karma": 1} for t in texts])],
        "message_id long, comments array<struct<text:string,karma:int>>")
    lexdf = spark.createDataFrame(
        [tuple(None if isinstance(v, float) and math.isnan(v) else v for v in row)
         for row in lex.itertuples(index=False)],
        "token string, valence double, negator boolean, booster double")
    got = {r.position: r.score for r in S.comment_sentiment(posts, lexdf).collect()}
    lexicon = load_lexicon(lex)
    for i, t in enumerate(texts, start=1):
        assert math.isclose(got[i], comment_score(t, lexicon), abs_tol=1e-12), t
    assert got[13] == 0.0 and got[12] == 0.0


def test_pairs_are_symmetric_without_self_loops(spark):
    enriched = spark.createDataFrame(
        [(1, 0, "a", ["x", "y", "z"]), (2, 0, "b", ["x", "y"]), (3, 1, "a", ["x", "y"]),
         (4, 1, None, ["w"]), (5, 2, "c", [])],
        "message_id long, batch_id long, link string, keywords array<string>")
    pairs = E.keyword_pairs(enriched)
    assert pairs.count() == 6 + 2 + 2
    per_batch = {(r.keyword_x, r.keyword_y): r["count"]
                 for r in E.edge_counts_per_batch(pairs).collect()}
    per_post = {(r.keyword_x, r.keyword_y): r["count"]
                for r in E.edge_counts_per_post(pairs).collect()}
    assert per_batch[("x", "y")] == 2 and per_post[("x", "y")] == 2
    assert per_batch[("x", "z")] == 1
    assert all(x != y for x, y in per_batch)


def test_one_direction_of_each_pair_is_counted(spark):
    # Made-up posts.
    posts = spark.createDataFrame([(1, 0, "a", ["x", "y"]), (2, 1, "b", ["y", "x"])],
                                  "message_id long, batch_id long, link string, keywords array<string>")
    for count in (E.edge_counts_per_batch, E.edge_counts_per_post):
        edges = count(E.keyword_pairs(posts))
        plan = edges._jdf.queryExecution().optimizedPlan().toString()
        assert re.search(r"keyword_x\S* < \S*keyword_y", plan)
        assert {tuple(r) for r in edges.collect()} == {("x", "y", 2), ("y", "x", 2)}


def test_text_around_an_object_is_malformed(spark):
    # Made-up message values: all but the first two hold more than one JSON object, or a broken one.
    values = ['{"timestamp": 5}', ' {"timestamp": 5}\n', '{"timestamp": 5} {}', '{"timestamp": 5}, {}', '{"timestamp": 5}] {}',
              '{"timestamp": 5}}', '{"timestamp": 5}, 6]', '{"timestamp": 5}], "v": {}']
    df = spark.createDataFrame(list(enumerate(values)), "message_id long, value string")
    alone = df.select("message_id", MSG.is_json_object(F.col("value")).alias("ok"))
    assert alone._jdf.queryExecution().optimizedPlan().toString().count("parse_json") + \
        alone._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
    assert [r.ok for r in alone.orderBy("message_id").collect()] == [True, True] + [False] * 6


def test_parse_edge_cases(spark):
    # Made-up message values covering each parse outcome.
    values = ['{"timestamp": 5, "title": "caf\\u00e9"}', '{"timestamp": 5, "title": "café"}',
              '{"timestamp": 5, "title": "abc', "", None, "[1, 2]", "null", "{}",
              '{"title": "x", "extra": 1}', '{"timestamp": null}']
    df = spark.createDataFrame([(i, 0, None, v) for i, v in enumerate(values)],
                               "message_id long, batch_id long, arrived_at timestamp, "
                               "value string")
    rows = {r.message_id: r for r in MSG.parse_messages(df).collect()}
    assert rows[0].title == rows[1].title == "café"
    assert [rows[i].reason for i in range(len(values))] == [
        None, None, "malformed", "malformed", "malformed", "malformed", "malformed",
        "missing_timestamp", "missing_timestamp", "missing_timestamp"]
    assert rows[2].timestamp is None and rows[2].title is None
