"""Sentiment of comments as their authors typed them: capitals, emoticons, idioms and punctuation count.

A table of terms gives the valence of words and emoticons, the strength of
boosters, the negators, and idioms of up to ``MAX_WORDS`` words.  The rules, in order:

- A token is a run without blanks.  It is looked up as typed, then without marks
  at its end, then without marks on both sides, so ``:D`` is an emoticon and ``(good!`` a word.
- A term inside a longer one doesn't count: an idiom replaces its words.
- In a text that isn't all capitals, a word in capitals gains ``CAPITALS``.
- Of the three words before a word, nearest first, a booster strengthens or weakens it,
  less so with distance, and a negator turns it.  Idioms keep their value.
- What stands before the first "but" counts half, what follows it one and a half times.
- Exclamation marks and repeated question marks strengthen the sum, which is then squashed into -1 to 1.

Tokens meet the terms in a join (broadcast while the terms are small), and only those
found are shuffled, by comment.  Neighbours are found by windows over a comment's terms, so
the work grows with the length of a text and not with its square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendweave.functions.text import count_char
from trendweave.operators.sentiment import (
    BUT_AFTER, BUT_BEFORE, EXCLAMATION_BOOST, MAX_EXCLAMATIONS, NEGATION_SCALAR, SQUASH_ALPHA)

MAX_WORDS = 4
CAPITALS = 0.733
# What is left of a booster's strength one, two and three words away.
BOOSTER_REACH = (1.0, 0.95, 0.9)
QUESTION_BOOST = 0.18
MANY_QUESTIONS = 0.96

BLANKS = r"[\s\p{Z}]+"
END_MARKS = r"[.,!?;]+$"
OUTER_MARKS = r"^[^\p{L}\p{M}\p{Nd}]+|[^\p{L}\p{M}\p{Nd}]+$"
IN_CAPITALS = r"^[^\p{L}]*\p{Lu}[^\p{Ll}]*\p{Lu}[^\p{Ll}]*$"
# A small letter after another letter; emoticons such as ":p" and "xD" have none.
WITH_SMALL_LETTERS = r"\p{L}'?\p{Ll}"


def _question_boost(marks: Column) -> Column:
    return F.when(marks < 2, 0.0).when(marks > 3, MANY_QUESTIONS).otherwise(marks * QUESTION_BOOST)


def _places(comments: DataFrame, key: str) -> DataFrame:
    """Each token's place with the four words from it on, and what the whole text says."""
    text = F.regexp_replace(F.col("text"), "’", "'")
    typed = F.filter(F.split(text, BLANKS), lambda t: t != "")
    split = comments.select(
        F.col(key).alias("_key"), F.coalesce(typed, F.array().cast("array<string>")).alias("typed"),
        (F.least(count_char(F.col("text"), "!"), F.lit(MAX_EXCLAMATIONS)) * EXCLAMATION_BOOST
         + _question_boost(count_char(F.col("text"), "?"))).alias("marks"))
    words = F.transform("typed", lambda t: F.regexp_replace(F.lower(t), OUTER_MARKS, ""))
    split = split.select(
        "*", F.exists("typed", lambda t: t.rlike(WITH_SMALL_LETTERS)).alias("mixed"),
        F.array_position(words, F.lit("but")).alias("but_place"), words.alias("w0"),
        *[F.slice(words, n + 1, F.greatest(F.size("typed"), F.lit(1))).alias(f"w{n}") for n in range(1, MAX_WORDS)])
    return split.select("_key", "marks", "mixed", "but_place", F.posexplode_outer(
        F.arrays_zip("typed", *[f"w{n}" for n in range(MAX_WORDS)])).alias("at", "t")).select(
        "_key", "marks", "mixed", "but_place", (F.coalesce("at", F.lit(0)) + 1).alias("place"), "t.*")


def _found(comments: DataFrame, terms: DataFrame, key: str) -> DataFrame:
    """The terms in each comment, and one row without a term per comment."""
    places = _places(comments, key)
    typed = F.lower("typed")
    # A bare single letter is what is left of an emoticon.
    forms = [(1, 0, typed), (1, 1, F.regexp_replace(typed, END_MARKS, "")), (1, 2, F.when(F.length("w0") > 1, F.col("w0")))]
    forms += [(n, 0, F.when(F.col(f"w{n - 1}").isNotNull(), F.concat_ws(" ", *[f"w{i}" for i in range(n)])))
              for n in range(2, MAX_WORDS + 1)]
    # Reach orders terms by where they end; of several readings of one token the one closest to how it was typed reaches furthest.
    candidates = F.array(*[F.struct(term.alias("term"), F.lit(n).alias("words"), (4 * (F.col("place") + n) - loss).alias("reach"))
                           for n, loss, term in forms],
                         F.struct(F.lit(None).cast("string").alias("term"), F.lit(0).alias("words"), F.lit(0).alias("reach")))
    wanted = F.filter(candidates, lambda c: F.when(c["words"] == 0, F.col("place") == 1).otherwise(c["term"] != ""))
    rows = places.select("_key", "marks", "mixed", "but_place", "place", F.col("typed").rlike(IN_CAPITALS).alias("capitals"),
                         F.explode(wanted).alias("c")).select("*", "c.*").drop("c")
    usable = terms.where("kind = 'negator' or kind in ('valence', 'idiom', 'booster') and value is not null")
    known = usable.groupBy("term").agg(F.min(F.struct("kind", F.col("value").cast("double").alias("value"))).alias("t")).select("term", "t.*")
    return rows.join(known, "term", "left").where("kind is not null or words = 0")


def full_comment_sentiment(comments: DataFrame, terms: DataFrame, key: str = "comment_key") -> DataFrame:
    """``key``, ``score`` from -1 to 1 and ``n_terms``, the words, emoticons and idioms with a valence, per comment.

    ``comments`` needs a unique ``key`` and ``text``; ``terms`` has ``term`` (lower-case), ``kind``
    (``valence``, ``idiom``, ``booster`` or ``negator``) and ``value``.  Terms that lack a value they need are left out;
    of a repeated term the first by kind, then value counts.  A text that is null, blank or without valued terms scores 0.
    Other columns are ignored.
    """
    found = _found(comments, terms, key)
    ordered = Window.partitionBy("_key").orderBy("place")
    near = ordered.rangeBetween(1 - MAX_WORDS, 0)
    earlier = F.coalesce(F.max("reach").over(ordered.rangeBetween(1 - MAX_WORDS, -1)), F.lit(0))
    own = found.withColumn("_hidden", (F.max("reach").over(near) > F.col("reach")) | (earlier >= F.col("reach"))) \
        .where("words = 0 or not _hidden")
    changes = F.when(F.col("kind").isin("booster", "negator"), F.struct("place", "kind", "value", "capitals"))
    before = F.reverse(F.array_sort(F.collect_list(changes).over(ordered.rangeBetween(-len(BOOSTER_REACH), -1))))
    loud = lambda capitals: F.when(F.col("mixed") & capitals, F.lit(CAPITALS)).otherwise(0.0)

    def changed(valence: Column, by: Column) -> Column:
        left = F.element_at(F.array(*map(F.lit, BOOSTER_REACH)), (F.col("place") - by["place"]).cast("int"))
        return F.when(by["kind"] == "negator", valence * NEGATION_SCALAR) \
            .otherwise(valence + F.signum(valence) * (by["value"] + loud(by["capitals"])) * left)

    word = F.aggregate("before", F.col("value") + F.signum("value") * loud(F.col("capitals")), changed)
    weight = F.when((F.col("but_place") == 0) | (F.col("place") == F.col("but_place")), 1.0) \
        .when(F.col("place") < F.col("but_place"), BUT_BEFORE).otherwise(BUT_AFTER)
    valued = own.withColumn("before", before).select(
        "_key", "marks", (F.when(F.col("kind") == "valence", word).when(F.col("kind") == "idiom", F.col("value")) * weight).alias("part"))
    total = valued.groupBy("_key").agg(F.coalesce(F.sum("part"), F.lit(0.0)).alias("sum"), F.max("marks").alias("marks"),
                                       F.count("part").alias("n_terms"))
    total = total.withColumn("sum", F.col("sum") + F.signum("sum") * F.col("marks"))
    return total.select(F.col("_key").alias(key), (F.col("sum") / F.sqrt(F.col("sum") * F.col("sum") + SQUASH_ALPHA)).alias("score"), "n_terms")
