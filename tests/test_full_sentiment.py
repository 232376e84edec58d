"""Sentiment of typed comments against plain Python over every comment."""

import math
import re

import pytest
import regex
from tests.conftest import data_dir

from trendweave.operators.full_sentiment import full_comment_sentiment

EDGES = regex.compile(r"^[^\p{L}\p{M}\p{Nd}]+|[^\p{L}\p{M}\p{Nd}]+$")
LOUD = 0.733


def _score(text, terms):
    """One comment's score and number of valued terms, term by term from the left."""
    typed = [t for t in regex.split(r"[\s\p{Z}]+", (text or "").replace("’", "'")) if t]
    words = [EDGES.sub("", t.lower()) for t in typed]
    capital = [len(regex.findall(r"\p{Lu}", t)) > 1 and not regex.search(r"\p{Ll}", t) for t in typed]
    mixed = any(regex.search(r"\p{L}'?\p{Ll}", t) for t in typed)
    hits, end = {}, 0
    for i, token in enumerate(typed):
        for n in range(4, 1, -1):
            if i + n <= len(words) and " ".join(words[i:i + n]) in terms:
                break
        else:
            n = 1
        forms = [" ".join(words[i:i + n])] if n > 1 else [token.lower(), re.sub(r"[.,!?;]+$", "", token.lower()), words[i] if len(words[i]) > 1 else ""]
        form = next((f for f in forms if f in terms), None)
        if form is not None and i + n > end:
            hits[i], end = terms[form], i + n
    but, total, count = words.index("but") if "but" in words else None, 0.0, 0
    for i, (kind, value) in hits.items():
        if kind not in ("valence", "idiom"):
            continue
        if kind == "valence":
            sign = (value > 0) - (value < 0)
            value += sign * LOUD * (mixed and capital[i])
            for back, reach in ((1, 1), (2, 0.95), (3, 0.9)):
                other, amount = hits.get(i - back, (None, None))
                if other == "negator":
                    value *= -0.74
                elif other == "booster":
                    value += ((value > 0) - (value < 0)) * (amount + LOUD * (mixed and capital[i - back])) * reach
        total += value * (1 if but is None or i == but else 0.5 if i < but else 1.5)
        count += 1
    questions = (text or "").count("?")
    marks = 0.292 * min(4, (text or "").count("!")) + (0 if questions < 2 else 0.96 if questions > 3 else 0.18 * questions)
    total += marks * ((total > 0) - (total < 0))
    return total / math.sqrt(total * total + 15), count


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_typed_comments_equal_plain_python(spark, scale):
    comments, terms = (spark.read.parquet(f"{data_dir(scale)}/{name}.parquet") for name in ("typed_comments", "sentiment_terms"))
    known = {}
    for r in sorted(terms.collect(), key=lambda r: (r.kind or "", r.value or 0), reverse=True):
        if r.kind == "negator" or (r.kind is not None and r.value is not None):
            known[r.term] = r.kind, r.value
    comments = comments.dropDuplicates(["comment_key"]).where("comment_key is not null").cache()
    got = {r.comment_key: (r.score, r.n_terms) for r in full_comment_sentiment(comments, terms).collect()}
    expected = {r.comment_key: _score(r.text, known) for r in comments.collect()}
    assert got.keys() == expected.keys()
    wrong = {k for k in got if got[k][1] != expected[k][1] or abs(got[k][0] - expected[k][0]) > 1e-9}
    assert not wrong
    assert any(n for _, n in got.values())


def test_each_rule(spark):
    """Made-up comments and terms, one rule each."""
    terms = [("good", "valence", 2.0), ("bad", "valence", -2.0), (":d", "valence", 1.5), ("very", "booster", 0.3), ("not", "negator", None),
             ("the good", "idiom", -1.0), ("out of the good", "idiom", 3.0)]
    sums = {"good": 2, "(good.": 2, "it is GOOD": 2.733, "IT IS GOOD": 2, "very good": 2.3, "very it good": 2.285, "VERY it is good": 2 + 1.033 * 0.9,
            "not good": -1.48, "not a b c good": 2, ":D": 1.5, "so :D!!": 1.5 + 0.584, "not the good": -1, "out of the good": 3, "out the good": -1,
            "good but bad": 1 - 3, "good??": 2.36, "bad!!!!!!": -2 - 4 * 0.292, "D": 0, "": 0, " \t\n": 0, None: 0, "!!!": 0,
            "good " * 20000: 40000}
    comments = spark.createDataFrame(list(enumerate(sums)), "comment_key long, text string").selectExpr("*", "1 as place", "'x' as kind", "2 as value")
    table = spark.createDataFrame(terms, "term string, kind string, value double")
    got = {r.comment_key: r.score for r in full_comment_sentiment(comments, table).collect()}
    assert got == {i: pytest.approx(x / math.sqrt(x * x + 15)) for i, x in enumerate(sums.values())}
    assert full_comment_sentiment(comments.limit(0), table).count() == 0
    assert {r.score for r in full_comment_sentiment(comments, table.limit(0)).collect()} == {0.0}
