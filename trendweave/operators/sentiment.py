"""Lexicon-based comment sentiment.

Each comment is scored in [-1, 1] from the valences of its words, adjusted by
the word before (an intensifier), the three words before (a negation), the
first "but" (which shifts weight to what follows it) and exclamation marks.
A comment's score depends on no other comment, and the lexicon, a dictionary, does
not grow with the posts.  It therefore goes to every worker, which scores the
comments of a batch of posts at once, and nothing is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendweave.functions.text import count_char, word_tokens

NEGATION_SCALAR = -0.74
EXCLAMATION_BOOST = 0.292
MAX_EXCLAMATIONS = 4
SQUASH_ALPHA = 15.0
BUT_BEFORE = 0.5
BUT_AFTER = 1.5


def _comments_scored(lexicon: DataFrame):
    """A function from each post's comments, as lists of tokens, and their exclamation marks to the comments' scores."""
    words = lexicon.select("token", "valence", "negator", "booster").where("token is not null").toArrow().combine_chunks()
    tokens = words["token"].combine_chunks().cast(pa.string())
    valence, booster = (words[c].cast(pa.float64()).to_numpy() for c in ("valence", "booster"))
    negator = words["negator"].fill_null(False).to_numpy()

    def scored(posts: pa.Array, bangs: pa.Array) -> pa.Array:
        comments, marks = posts.flatten(), bangs.flatten().to_numpy(zero_copy_only=False)
        text, sizes = comments.flatten(), pc.list_value_length(comments).to_numpy(zero_copy_only=False)
        of, starts = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), np.cumsum(sizes) - sizes
        but = np.full(len(sizes), -1)
        buts = np.flatnonzero(pc.equal(text, "but").to_numpy(zero_copy_only=False))[::-1]
        but[of[buts]] = buts - starts[of[buts]]  # the first one is written last

        found = pc.index_in(text, value_set=tokens)
        at = np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False))
        word, comment = found.drop_null().to_numpy(), of[at]
        boost, negated = np.zeros(len(at)), np.zeros(len(at), bool)
        for back in (1, 2, 3):
            # Lexicon words up to three places before, in the same comment.
            near = (comment[back:] == comment[:-back]) & (at[back:] - at[:-back] <= 3)
            negated[back:] |= near & negator[word[:-back]]
            if back == 1:
                adjacent = near & (at[1:] - at[:-1] == 1)
                boost[1:] = np.where(adjacent, np.nan_to_num(booster[word[:-1]]), 0.0)
        value = valence[word] + np.sign(valence[word]) * boost
        value = np.where(negated, value * NEGATION_SCALAR, value)
        side = np.where(but[comment] < 0, 0, np.sign(at - starts[comment] - but[comment]))
        value *= np.choose(side + 1, [BUT_BEFORE, 1.0, BUT_AFTER])
        x = np.bincount(comment, np.nan_to_num(value), len(sizes))
        x = x + np.sign(x) * EXCLAMATION_BOOST * marks
        ends = np.cumsum(pc.list_value_length(posts).fill_null(0).to_numpy(zero_copy_only=False))
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(x / np.sqrt(x * x + SQUASH_ALPHA)))

    # Spark would otherwise run it again for every use of the scores.
    return F.arrow_udf(scored, "array<double>").asNondeterministic()


def _scores(lexicon: DataFrame) -> Column:
    """The score of each of a post's ``comments``, in their order; [] without comments."""
    texts = F.coalesce(F.col("comments.text"), F.array().cast("array<string>"))
    return _comments_scored(lexicon)(F.transform(texts, word_tokens), F.transform(
        texts, lambda text: F.least(count_char(text, "!"), F.lit(MAX_EXCLAMATIONS))))


def comment_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``message_id``, 1-based ``position``, ``score`` for every comment of every post."""
    return (posts.select("message_id", _scores(lexicon).alias("_scores"))
            .select("message_id", F.posexplode("_scores").alias("position", "score"))
            .select("message_id", (F.col("position") + 1).alias("position"), "score"))


def with_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``posts`` with their ``sentiment``: the unweighted mean comment score, 0 without comments."""
    total = F.aggregate("_scores", F.lit(0.0), lambda total, score: total + score)
    return (posts.withColumn("_scores", _scores(lexicon))
            .withColumn("sentiment", F.coalesce(F.try_divide(total, F.size("_scores")), F.lit(0.0))).drop("_scores"))


def post_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``message_id`` and ``sentiment`` of every post."""
    return with_sentiment(posts.select("message_id", "comments"), lexicon).select("message_id", "sentiment")
