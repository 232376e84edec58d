"""Language identification: multinomial logistic regression on character n-grams.

A text's features are the shares of its 1- to 3-grams, hashed into ``BUCKETS``
and weighted by inverse document frequency over all labelled documents.  The
weights are trained with follow-the-regularised-leader and elastic-net
penalties, which keep most of them at zero, and a temperature fitted on texts
kept out of training makes the scores honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendweave.session import broadcast_if_small, scratch_table

BUCKETS = 1 << 14
GRAMS = 3
# The classifier is fitted on at most this many different texts of each language and of all
# languages together, drawn by a hash; counts cover all texts.
TEXTS_PER_LANGUAGE, TRAINING_TEXTS = 1000, 50_000
# It tells apart the most frequent languages, at most this many.
MAX_LANGUAGES = 500
EPOCHS, BATCH = 6, 32
RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 0.002, 0.001
FEATURE_SCALE = 100.0
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Languages and, per n-gram bucket, their weights with frequency weight and temperature folded in."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray


def _gram_buckets(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The bucket of the n-gram at each place of all texts, per n, and each text's first and end place."""
    lengths = np.array([len(t) for t in texts], np.int64)
    codes = np.frombuffer(("  ".join(texts) + "    ").encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(codes < 65, np.uint32(32), codes)
    codes = np.where(codes <= 90, codes | np.uint32(32), codes)
    starts = np.cumsum(lengths + 2) - lengths - 2
    total, found = np.zeros(len(codes) - GRAMS + 1, np.uint32), []
    for n in range(GRAMS):
        total = (total ^ codes[n:n + len(total)]) * np.uint32(0x9E3779B1)
        total ^= total >> np.uint32(15)
        found.append(((total + np.uint32(n)) * np.uint32(0x85EBCA6B) >> np.uint32(18)).astype(np.int32))
    return found, starts, starts + lengths


def _runs(texts: pa.Array, chars: int) -> Iterator[list[str]]:
    run, size = [], 0
    for text in texts:
        text = text.as_py() or ""
        if run and size + len(text) > chars:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of the task's texts each bucket occurs."""
    seen = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for texts in _runs(batch["text"], 1 << 19):
            grams, starts, ends = _gram_buckets(texts)
            for start, end in zip(starts, ends, strict=True):
                here = np.zeros(BUCKETS, bool)
                for buckets in grams:
                    here[buckets[start:end]] = True
                seen += here
    there = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(seen[there])], ["bucket", "texts"])


def _shares(rows: pd.Series) -> list[bytes]:
    found = []
    for text in rows:
        grams, starts, ends = _gram_buckets([text])
        counts = np.bincount(np.concatenate([g[starts[0]:ends[0]] for g in grams]), minlength=BUCKETS)
        there = np.flatnonzero(counts)
        found.append(np.stack([there, counts[there]]).astype(np.int32).tobytes())
    return found


def _sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The n-gram counts of each drawn text, once for all its copies in the task."""
    seen: set[tuple[str, int]] = set()
    for rows in batches:
        new = []
        for i, drawn in enumerate(zip(rows["lang"], rows["key"], strict=True)):
            if drawn not in seen:
                seen.add(drawn)
                new.append(i)
        rows = rows.iloc[new]
        yield pd.DataFrame({"lang": rows["lang"], "key": rows["key"], "counts": _shares(rows["text"])})


def _draw(rows: DataFrame, languages: DataFrame, texts: int) -> DataFrame:
    """``lang, key, counts`` for ``texts`` different texts of each of the ``languages``, or all if there are fewer."""
    order = Window.partitionBy("lang").orderBy("key")
    keyed = rows.withColumn("key", F.xxhash64("text")).join(F.broadcast(languages.select("lang")), "lang")
    drawn = (keyed.select("lang", "key").distinct().withColumn("place", F.row_number().over(order))
             .where(F.col("place") <= texts).drop("place"))
    return (keyed.join(broadcast_if_small(scratch_table(drawn, "training-texts")), ["lang", "key"]).select("lang", "key", "text")
            .mapInPandas(_sampled, "lang string, key long, counts binary").dropDuplicates(["lang", "key"]))


# A text's features: its buckets in order and their values.
Features = tuple[np.ndarray, np.ndarray]


def _dense(texts: list[Features]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that occur in ``texts``, and a row of values over them for each text."""
    at = np.unique(np.concatenate([there for there, _ in texts]))
    rows = np.zeros((len(texts), len(at)), np.float32)
    for row, (there, values) in zip(rows, texts, strict=True):
        row[np.searchsorted(at, there)] = values
    return at, rows


def _follow_the_leader(texts: list[Features], labels: np.ndarray, languages: int) -> np.ndarray:
    """Weights after ``EPOCHS`` passes of per-coordinate steps with elastic-net penalties; the last row is the bias."""
    z, n = (np.zeros((BUCKETS + 1, languages), np.float32) for _ in range(2))
    target, order = np.eye(languages, dtype=np.float32)[labels], np.random.default_rng(5)
    penalty = np.full((BUCKETS + 1, 1), L1, np.float32)
    penalty[-1] = 0

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -shrunk / ((SMOOTHING + np.sqrt(n[at])) / RATE + L2)

    for _ in range(EPOCHS):
        for rows in np.array_split(order.permutation(len(texts)), max(1, len(texts) // BATCH)):
            at, x = _dense([texts[i] for i in rows])
            w = weights(at)
            slope = x.T @ (_softmax(x @ w) - target[rows]) / len(rows)
            step = (np.sqrt(n[at] + slope ** 2) - np.sqrt(n[at])) / RATE
            z[at] += slope - step * w
            n[at] += slope ** 2
    return weights(np.arange(BUCKETS + 1))


def _softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


def train(labelled: DataFrame) -> LanguageModel | None:
    """A model from all rows of ``labelled`` with a non-null ``text`` and ``lang``; None with fewer than two.

    With more than ``MAX_LANGUAGES`` values of ``lang`` it knows the most frequent
    ones, ties in alphabetical order.
    """
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")) \
        .where("text is not null and lang is not null")
    counts = scratch_table(rows.groupBy("lang").count(), "language-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    if total < 2:
        return None
    frequent = scratch_table(counts.orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES), "languages")
    languages = sorted(r.lang for r in frequent.collect())
    seen = np.zeros(BUCKETS)
    for r in rows.select("text").mapInArrow(_frequencies, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("n")).collect():
        seen[r.bucket] = r.n
    rarity = np.log((1 + total) / (1 + seen)).astype(np.float32) + 1

    sample = _draw(rows, frequent, min(TEXTS_PER_LANGUAGE, TRAINING_TEXTS // len(languages))).toPandas().sort_values(["lang", "key"])
    texts = []
    for counts_of in sample["counts"]:
        there, n = np.frombuffer(counts_of, np.int32).reshape(2, -1)
        values = (n / max(1, n.sum()) * rarity[there] * FEATURE_SCALE).astype(np.float32)
        texts.append((np.append(there, BUCKETS), np.append(values, np.float32(1))))
    labels = np.searchsorted(languages, sample["lang"])
    kept_out = np.arange(len(texts)) % 5 == 0
    weights = _follow_the_leader([t for t, out in zip(texts, kept_out) if not out], labels[~kept_out], len(languages))
    truth = labels[kept_out]
    scores = np.array([values @ weights[there] for there, values in (t for t, out in zip(texts, kept_out) if out)])
    loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-9).mean()
    temperature = min(np.geomspace(0.2, 5, 33), key=loss) if len(truth) else 1.0
    return LanguageModel(languages, (weights[:-1] * rarity[:, None] * FEATURE_SCALE / temperature).astype(np.float32),
                         (weights[-1] / temperature).astype(np.float32))


def _predict(model: LanguageModel):
    names = pa.array(model.languages, pa.string())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = [], []
            for texts in _runs(batch["text"], max(1 << 14, (1 << 20) // len(model.languages))):
                grams, starts, ends = _gram_buckets(texts)
                sums = np.zeros((len(texts), len(model.languages)), np.float64)
                for buckets in grams:
                    for i, (start, end) in enumerate(zip(starts, ends, strict=True)):
                        sums[i] += model.weights[buckets[start:end]].sum(axis=0)
                chances = _softmax(sums / np.maximum(1, GRAMS * (ends - starts))[:, None] + model.bias)
                best.append(chances.argmax(axis=1))
                score.append(chances.max(axis=1))
            if best:
                langs = names.take(pa.array(np.concatenate(best)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["has_letter"], langs, pa.array(np.concatenate(score))],
                                                 ["doc_id", "has_letter", "lang_pred", "score"])
    return predict


def has_letter(text: Column) -> Column:
    """Whether ``text`` has a letter of any script; false for null."""
    return F.coalesce(text.cast("string").rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs``, from its whole text.

    A null text or one without any letter is ``und`` with score 0, and so is
    every text without a model.  Repeated rows keep a row each; other columns are
    never read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if model is None:
        return texts.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = texts.withColumn("has_letter", has_letter(F.col("text"))).mapInArrow(
        _predict(model), "doc_id long, has_letter boolean, lang_pred string, score double")
    return found.select("doc_id", F.when(F.col("has_letter"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"))
