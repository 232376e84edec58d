"""Search for posts against a score of every post for every request."""

import math
import re
from collections import Counter

import pytest

from trendweave.operators.search import search_posts


def _tokens(text):
    return re.findall(r"\w{2,}", (text or "").lower())


def _brute(posts, requests, best):
    words = {link: Counter(_tokens(title) + _tokens(text)) for link, title, text in posts}
    mean = sum(c.total() for c in words.values()) / len(words)
    found = {}
    for request, term in requests:
        scores = {}
        for word in set(_tokens(term)):
            having = [link for link, c in words.items() if word in c]
            rarity = math.log(1 + (len(words) - len(having) + 0.5) / (len(having) + 0.5))
            for link in having:
                times, length = words[link][word], words[link].total()
                scores[link] = scores.get(link, 0) + rarity * 2.2 * times / (times + 1.2 * (0.25 + 0.75 * length / mean))
        ranked = sorted(scores, key=lambda link: (-round(scores[link], 6), link))[:best]
        found |= {(request, rank): (link, pytest.approx(scores[link], abs=2e-6)) for rank, link in enumerate(ranked, 1)}
    return found


def test_best_posts_equal_those_of_all_scores(spark):
    """Made-up posts: a word in every post, ties, empty and missing texts, one long text."""
    posts = [(f"l{i:02}", f"all w{i % 7} w{i % 5}", " ".join(f"w{j % 11} x{i}" for j in range(i % 9))) for i in range(60)]
    posts += [("none", None, None), ("blank", "", " "), ("untitled", None, "all w1"), ("long", "w1", "w2 filler " * 50000), ("Éa", "été", "a b c")]
    requests = [(1, "all"), (2, " ALL\t"), (3, "w1 w2 w1"), (4, "W2, w1!"), (5, None), (6, ""), (7, "a ?"), (8, "unknown"), (9, "unknown x7"), (10, "ÉTÉ"), (11, "filler w3")]
    table = spark.createDataFrame(posts, "link string, title string, text string").selectExpr("*", "'x' as words", "1 as length")
    asked = spark.createDataFrame(requests, "request_id long, term string").selectExpr("*", "'x' as query", "2 as link")
    got = {(r.request_id, r.rank): (r.link, r.score) for r in search_posts(table, asked, best=5).collect()}
    assert got == _brute(posts, requests, 5)
    assert search_posts(table.limit(0), asked).count() == 0
    assert search_posts(table, asked.limit(0)).count() == 0
