"""Stories, forecasts and learned vectors against plain-Python versions, on rows made up here."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from trendweave.operators.forecast import DAY, forecast_posts
from trendweave.operators.learned_vectors import extended_vectors, learn_vectors
from trendweave.operators.stories import post_stories

POST = "link string, title string, timestamp long, karma int, subreddit string, keywords array<string>"


def _time(post):
    return post[2] // 1000 if post[2] >= 100_000_000_000 else post[2]


def _brute_stories(posts, shared, gap):
    """Stories by comparing every pair of posts."""
    posts = [p for p in posts if p[2] is not None]
    group = {p[0]: p[0] for p in posts}
    for a, b in itertools.combinations(posts, 2):
        if len(set(a[5]) & set(b[5])) >= shared and abs(_time(a) - _time(b)) <= gap:
            old, new = group[a[0]], group[b[0]]
            group = {k: new if v == old else v for k, v in group.items()}
    stories = defaultdict(list)
    for p in posts:
        stories[group[p[0]]].append(p)
    out = set()
    for found in stories.values():
        if len(found) > 1:
            first = min(found, key=lambda p: (_time(p), p[0]))
            out.add((first[0], first[1], len(found), len({p[4] for p in found} - {None}), _time(first),
                     max(map(_time, found)), sum(p[3] or 0 for p in found)))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_stories_equal_those_of_all_pairs(spark, seed):
    """Includes times in milliseconds, none at all, gaps of exactly the limit, and one set of words that a third of the posts use."""
    draw = random.Random(seed)
    posts = []
    for i in range(240):
        words = list("abcde") if i % 3 == 0 else draw.sample("abcdefgh", draw.choice([0, 3, 4, 5, 5]))
        time = draw.randrange(0, 400) * 100 + 1_700_000_000
        time = None if i % 41 == 0 else time * 1000 + 999 if i % 7 == 0 else time
        posts.append((f"l{i}", f"t{i}", time, draw.choice([None, 1, 5]), draw.choice([None, "x", "X", "y"]), words))
    posts += [("edge1", "a", 1000, 1, "x", list("pqrs")), ("edge2", "b", 1300, 1, "x", list("pqrst")),
              ("edge3", "c", 1601, 1, "x", list("pqrs"))]
    got = post_stories(spark.createDataFrame(posts, POST), 4, 300).collect()
    assert len(got) > 10
    assert {tuple(r) for r in got} == _brute_stories(posts, 4, 300)


def test_no_posts_tell_no_stories(spark):
    assert post_stories(spark.createDataFrame([], POST)).collect() == []


def test_forecast_is_the_weighted_mean_of_earlier_days(spark):
    daily = {("a", 0): 4, ("a", 2): 2, ("a", 4): 9, ("b", 3): 5, ("c", 5): 7}
    rows = [(k, d * DAY, n) for (k, d), n in daily.items()]
    got = forecast_posts(spark.createDataFrame(rows, "keyword string, day long, posts long"), 3 * DAY, 4 * DAY, decay=0.5).collect()
    expected = {}
    for day, keyword in itertools.product((3, 4), "abc"):
        if any(k == keyword and d < day for k, d in daily):
            weights = {d: 0.5 ** (day - 1 - d) for d in range(day)}
            mean = sum(w * daily.get((keyword, d), 0) for d, w in weights.items()) / sum(weights.values())
            expected[day * DAY, keyword] = (pytest.approx(mean), daily.get((keyword, day), 0))
    assert {(r.day, r.keyword): (r.forecast, r.actual) for r in got} == expected


def test_learned_vectors_follow_the_neighbours_and_not_the_own_row(spark):
    draw = random.Random(5)
    known = {f"k{i}": [draw.gauss(0, 1) for _ in range(3)] for i in range(8)}
    titles = {f"l{i}": draw.sample([*known, "new", "newer"], 4) for i in range(30)} | {"alone": ["lonely"], "self": ["k0"]}
    rows = spark.createDataFrame([(link, t) for link, tokens in titles.items() for t in tokens], "link string, token string")

    def learn(vectors):
        table = spark.createDataFrame(list(vectors.items()), "token string, vector array<float>")
        learned = learn_vectors(rows, table)
        return {r.token: r for r in learned.collect()}, extended_vectors(table, learned).collect()

    got, extended = learn(known)
    posts = Counter(t for tokens in titles.values() for t in tokens)
    assert set(got) == {*known, "new", "newer"}
    for token, row in got.items():
        beside = [(known[u], posts[u] ** -0.5) for tokens in titles.values() if token in tokens for u in tokens if u != token and u in known]
        total = [sum(v[i] * w for v, w in beside) for i in range(3)]
        length = sum(math.hypot(*v) * w for v, w in beside) / sum(w for _, w in beside)
        assert row.posts == posts[token]
        assert row.vector == pytest.approx([x * length / math.hypot(*total) for x in total], abs=1e-4)
    assert learn({k: v for k, v in known.items() if k != "k3"})[0]["k3"].vector == got["k3"].vector
    assert sorted(r.token for r in extended) == sorted([*known, "new", "newer"])
