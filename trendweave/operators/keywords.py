"""Keyword extraction from post titles.

Titles are split into tokens, each token is looked up in a word-vector table
by a join, and the title's embedding is the mean of its token vectors.  A
post's keywords are its candidate tokens whose vectors lie closest, in cosine,
to the title's embedding.

A vocabulary of up to ``BROADCAST_BYTES`` goes to every worker, which ranks the
tokens of a batch of titles at once: a title's keywords depend on no other row,
so nothing is shuffled for them and a task holds one batch, however many titles
there are.

A larger vocabulary is spread into one double column per component and joined by
token, with AQE skew splitting for a hot token.  The embedding sum, the norms and
the cosines are then plain column arithmetic.  Titles are hash-partitioned by
message once, and only one row per title carries vector columns.  A title takes
some 5 KB while its keywords are ranked, so the number of partitions follows the
number of posts.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendweave.functions.text import keyword_tokens

TOP_N = 5
MIN_SCORE = 0.35
# A vector table of up to this size, in double precision, is sent to every executor.
BROADCAST_BYTES = 64 << 20
# Titles that one task ranks at most, whatever size shuffled partitions are merged to.
POSTS_PER_TASK = 25_000


def vector_dimension(word_vectors: DataFrame) -> int:
    """Number of components of the encoder's vectors (read from the vector table)."""
    dim = word_vectors.select(F.max(F.size("vector"))).first()[0]
    return int(dim or 0)


def _components(dim: int) -> list[str]:
    return [f"_v{i}" for i in range(dim)]


def _dot(a: list[Column], b: list[Column]) -> Column:
    return reduce(lambda acc, c: acc + c, [x * y for x, y in zip(a, b)], F.lit(0.0))


def spread_vectors(word_vectors: DataFrame, dim: int) -> DataFrame:
    """``token``, one double column per component, and the vector's norm."""
    comps = [F.col("vector")[i].cast("double").alias(c) for i, c in enumerate(_components(dim))]
    spread = word_vectors.select("token", *comps)
    cols = [F.col(c) for c in _components(dim)]
    return spread.withColumn("_norm", F.sqrt(_dot(cols, cols)))


def vector_lookup(word_vectors: DataFrame) -> tuple[DataFrame, int, bool]:
    """The spread vector table, the number of components, and whether it is small enough for a broadcast."""
    dim, tokens, text = word_vectors.select(
        F.max(F.size("vector")), F.count("token"), F.sum(F.octet_length("token"))).first()
    dim = int(dim or 0)
    return spread_vectors(word_vectors, dim), dim, (text or 0) + 8 * tokens * (dim + 4) <= BROADCAST_BYTES


def _by_message(posts: DataFrame, rows: int) -> DataFrame:
    """``posts``, of which there are up to ``rows``, hash-partitioned by ``message_id``."""
    tasks = math.ceil(rows / POSTS_PER_TASK)
    if tasks <= posts.sparkSession.sparkContext.defaultParallelism:
        return posts.repartition("message_id")
    return posts.repartition(tasks, "message_id")


def _hinted(lookup: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(lookup) if small else lookup


def title_tokens(posts: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per title token occurrence with its vector columns (NULL if unknown), hash-partitioned by ``message_id``.

    Only (message_id, token) pairs cross the shuffle; the vector lookup happens
    after it, so the vectors are never shuffled while the table is broadcast.
    """
    return (posts.select("message_id", F.explode(keyword_tokens(F.col("title"))).alias("token"))
            .repartition("message_id").join(lookup, "token", "left"))


def title_embeddings(tokens: DataFrame, dim: int, keys: tuple[str, ...] = ("message_id",)) -> DataFrame:
    """Per message with tokens: ``n_tokens`` with a vector and the mean vector's components."""
    comps = _components(dim)
    agg = tokens.groupBy(*keys).agg(
        F.count("_v0").alias("n_tokens"), *[F.sum(c).alias(c) for c in comps])
    n = F.col("n_tokens")
    return agg.select(*keys, n.cast("int").alias("n_tokens"),
                      *[F.when(n > 0, F.col(c) / n).alias(c) for c in comps])


def _embedding_array(dim: int) -> Column:
    return F.when(F.col("n_tokens") > 0, F.array(*[F.col(c) for c in _components(dim)]))


def keyword_candidates(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Each post's distinct title tokens that are not stop words, sorted by code point."""
    stops = stop_words.select("token").distinct()
    tokens = (posts.select("message_id", F.explode(keyword_tokens(F.col("title"))).alias("token"))
              .join(stops, "token", "left_anti"))
    cands = tokens.groupBy("message_id").agg(F.array_sort(F.collect_set("token")).alias("candidates"))
    return (posts.select("message_id").join(cands, "message_id", "left")
            .select("message_id", F.coalesce("candidates", F.array().cast("array<string>"))
                    .alias("candidates")))


def embed_titles(posts: DataFrame, word_vectors: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Each post's title embedding: the mean vector of its tokens that have one."""
    lookup, dim, small = vector_lookup(word_vectors)
    emb = title_embeddings(title_tokens(posts, _hinted(lookup, small)), dim)
    return (posts.select("message_id").join(emb, "message_id", "left")
            .select("message_id", F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"),
                    _embedding_array(dim).alias("embedding")))


def _ranked_in_batches(lookup: DataFrame, dim: int, stop_words: DataFrame, top_n: int, min_score: float):
    """A function from lists of title tokens to lists of keywords, which holds the vocabulary ``lookup``."""
    stops = stop_words.select("token", F.lit(True).alias("_stop")).distinct()
    words = lookup.join(stops, "token", "left").toArrow().sort_by("token").combine_chunks()
    tokens = words["token"].combine_chunks().cast(pa.string())
    vectors = [words[c].to_numpy() for c in _components(dim)]
    norms, eligible = words["_norm"].to_numpy(), words["_stop"].is_null().to_numpy()

    def ranked(titles: pa.Array) -> pa.Array:
        n = len(titles)
        found = pc.index_in(titles.flatten(), value_set=tokens)
        known = found.is_valid().to_numpy(zero_copy_only=False)
        title = np.repeat(np.arange(n), pc.list_value_length(titles).to_numpy(zero_copy_only=False))[known]
        token = found.drop_null().to_numpy().astype(np.int64)
        size = np.maximum(np.bincount(title, minlength=n), 1)
        # Each token of a title once, by title and token.
        once = np.unique(title * len(tokens) + token)
        of, cand = np.divmod(once[eligible[once % max(len(tokens), 1)]], max(len(tokens), 1))
        dot, square = np.zeros(len(cand)), np.zeros(n)
        for v in vectors:
            # A missing component adds nothing to a title, and its token is no keyword.
            mean = np.bincount(title, np.nan_to_num(v)[token], n) / size
            dot += v[cand] * mean[of]
            square += mean * mean
        length = norms[cand] * np.sqrt(square)[of]
        score = np.divide(dot, length, out=np.full(len(cand), np.nan), where=length != 0)
        order = np.lexsort((-score, of))
        of, cand, score = of[order], cand[order], score[order]
        rank = np.arange(len(of)) - np.searchsorted(of, of)
        kept = (rank < top_n) & (score > min_score)
        ends = np.cumsum(np.bincount(of[kept], minlength=n))
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), tokens.take(pa.array(cand[kept])))

    # Spark would otherwise run it again for a filter on the keywords.
    return F.arrow_udf(ranked, "array<string>").asNondeterministic()


def _joined_keywords(posts: DataFrame, lookup: DataFrame, dim: int, stop_words: DataFrame, top_n: int, min_score: float,
                     keep: tuple[str, ...], rows: int) -> DataFrame:
    """What ``title_keywords`` returns, for a vocabulary that is too large for the workers."""
    comps = _components(dim)
    eligible = lookup.join(stop_words.select("token").distinct(), "token", "left_anti")
    post = ("message_id", *keep)
    titles = _by_message(posts.select(*post, keyword_tokens(F.col("title")).alias("_tokens")), rows)
    tokens = titles.withColumn("token", F.explode("_tokens")).join(lookup, "token")
    emb = title_embeddings(tokens, dim, (*post, "_tokens")).select(
        *post, "_tokens", *[F.col(c).alias(f"_e{i}") for i, c in enumerate(comps)])
    e_cols = [F.col(f"_e{i}") for i in range(dim)]
    cands = (emb.withColumn("_enorm", F.sqrt(_dot(e_cols, e_cols)))
             .withColumn("token", F.explode(F.array_distinct("_tokens"))).drop("_tokens"))
    scored = cands.join(eligible, "token").select(
        *post, "token",
        F.try_divide(_dot([F.col(c) for c in comps], e_cols),
                     F.col("_norm") * F.col("_enorm")).alias("score"))
    best = Window.partitionBy("message_id").orderBy(F.desc_nulls_last("score"), F.asc("token"))
    kept = (scored.withColumn("_rank", F.row_number().over(best))
            .where((F.col("_rank") <= top_n) & (F.col("score") > min_score)))
    ranked = kept.groupBy(*post).agg(
        F.array_sort(F.collect_list(F.struct("_rank", "token"))).alias("_k"))
    return ranked.select(*post, F.transform("_k", lambda k: k["token"]).alias("keywords"))


def title_keywords(posts: DataFrame, word_vectors: DataFrame, stop_words: DataFrame,
                   top_n: int = TOP_N, min_score: float = MIN_SCORE, keep: tuple[str, ...] = (), rows: int | None = None) -> DataFrame:
    """``message_id``, the ``keep`` columns of ``posts`` and ``keywords``, for posts that have keywords.

    Candidates are distinct non-stop tokens with a vector, scored by cosine to
    the title embedding, ranked by score then token; the first ``top_n`` are
    kept if they score above ``min_score``.  The result is partitioned by
    ``message_id``, in tasks of bounded size.  Each message must have a ``message_id``
    of its own.  ``rows`` is the number of ``posts`` or more; without it they are counted first.
    """
    lookup, dim, small = vector_lookup(word_vectors)
    rows = posts.count() if rows is None else rows
    if not small:
        return _joined_keywords(posts, lookup, dim, stop_words, top_n, min_score, keep, rows)
    ranked = _ranked_in_batches(lookup, dim, stop_words, top_n, min_score)
    titles = _by_message(posts.select("message_id", *keep, keyword_tokens(F.col("title")).alias("_tokens")), rows)
    return titles.select("message_id", *keep, ranked("_tokens").alias("keywords")).where(F.size("keywords") > 0)


def with_keywords(posts: DataFrame, word_vectors: DataFrame, stop_words: DataFrame,
                  top_n: int = TOP_N, min_score: float = MIN_SCORE, rows: int | None = None) -> DataFrame:
    """All ``posts`` with their ``keywords`` as ``title_keywords`` finds them, [] for a post without any."""
    lookup, dim, small = vector_lookup(word_vectors)
    if small:
        ranked = _ranked_in_batches(lookup, dim, stop_words, top_n, min_score)
        return posts.withColumn("keywords", ranked(keyword_tokens(F.col("title"))))
    found = _joined_keywords(posts, lookup, dim, stop_words, top_n, min_score, (), posts.count() if rows is None else rows)
    return (posts.join(found, "message_id", "left")
            .withColumn("keywords", F.coalesce("keywords", F.array().cast("array<string>"))))


def extract_title_keywords(posts: DataFrame, word_vectors: DataFrame, stop_words: DataFrame,
                           top_n: int = TOP_N, min_score: float = MIN_SCORE, rows: int | None = None) -> DataFrame:
    """``message_id`` and ``keywords``: up to ``top_n`` title tokens closest to the title."""
    return (with_keywords(posts.select("message_id", "title"), word_vectors, stop_words, top_n, min_score, rows)
            .select("message_id", "keywords"))
