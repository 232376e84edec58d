"""Benchmark decontamination by winnowed fingerprints.

An item's windows are its runs of ``WINDOW_WORDS`` consecutive words (an item
with fewer words is one window).  A document's words inside any occurrence of a
window are contaminated.

Items and documents are both reduced to fingerprints: the hashes of all runs of
``GRAM_WORDS`` words, of which each window keeps the smallest.  A window that
occurs in a document keeps the same one there, so joining the fingerprints finds
every document that shares a window.  Those hits are then extended: the
documents found are compared with the items window by window.

Everything is built-in SQL functions, so texts never leave the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendweave.llm.common import keyed_texts
from trendweave.llm.url_filter import LOWER, UPPER
from trendweave.session import broadcast_if_small, scratch_table

WINDOW_WORDS = 13
GRAM_WORDS = 5
# A document is contaminated if at least one in so many of its words is hit.
HIT_SHARE = 20
# Words are ASCII letters and digits and everything beyond ASCII; this is what lies between them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_keys(text: Column) -> Column:
    """The 64-bit hash of each word of ``text``, A-Z lower-cased; empty for null."""
    words = F.array_remove(F.split(F.translate(text, UPPER, LOWER), BETWEEN_WORDS), "")
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def _runs(words: Column, length: int) -> Column:
    """The hash of every run of ``length`` words, in order."""
    at = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.xxhash64(F.slice(words, i, F.lit(length))))


def _winnowed(words: Column, length: int) -> Column:
    """The smallest run hash of each window of ``length`` words, each once."""
    gram = min(GRAM_WORDS, length)
    size = length - gram + 1

    def smallest(grams: Column) -> Column:
        at = F.when(F.size(grams) >= size, F.sequence(F.lit(1), F.size(grams) - size + 1))
        return F.array_distinct(F.transform(at, lambda i: F.array_min(F.slice(grams, i, F.lit(size)))))

    # The one-element array lets every window read the run hashes without computing them again.
    found = F.get(F.transform(F.array(_runs(words, gram)), smallest), F.lit(0))
    return F.coalesce(found, F.array().cast("array<bigint>"))


def _lengths(items: DataFrame) -> list[int]:
    """The window lengths that the items have: ``WINDOW_WORDS`` and those of shorter items."""
    found = items.select(F.least(F.size("words"), F.lit(WINDOW_WORDS)).alias("n")).where("n > 0").distinct().collect()
    return sorted(r.n for r in found)


def _tagged(lengths: list[int], of) -> Column:
    """``length, key`` structs of ``of(length)`` for all lengths together."""
    def tag(length: int) -> Column:
        return F.transform(of(length), lambda key: F.struct(F.lit(length).alias("length"), key.alias("key")))
    return F.concat(*[tag(n) for n in lengths])


def matched_windows(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Word counts of all documents, and the occurrences of item windows in them.

    The first has ``doc_id, text_key, n_words``; the second ``doc_id, text_key,
    position, length, item_id``.
    """
    items = scratch_table(items.select(F.col("item_id").cast("string").alias("item_id"), word_keys(F.col("text")).alias("words")), "items")
    lengths = _lengths(items)
    texts = keyed_texts(docs).withColumn("words", word_keys(F.col("text")))
    if not lengths:
        counts = texts.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words")).distinct()
        return counts, counts.limit(0).select("doc_id", "text_key", F.lit(0).alias("position"), F.lit(0).alias("length"), F.lit("").alias("item_id"))

    def own(length: int, part) -> Column:
        wanted = F.least(F.size("words"), F.lit(WINDOW_WORDS)) == length
        return F.when(wanted, part(F.col("words"), length)).otherwise(F.array().cast("array<bigint>"))

    prints = items.select(F.explode(_tagged(lengths, lambda n: own(n, _winnowed))).alias("print")).distinct()
    prints = broadcast_if_small(scratch_table(prints.select("print.*", F.lit(True).alias("shared")), "item-prints"))
    windows = items.select("item_id", F.explode(_tagged(lengths, lambda n: own(n, _runs))).alias("window"))
    windows = broadcast_if_small(scratch_table(windows.select("item_id", "window.*").distinct(), "item-windows"))

    found = (texts.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"),
                          F.explode_outer(_tagged(lengths, lambda n: _winnowed(F.col("words"), n))).alias("print"))
             .select("doc_id", "text_key", "n_words", "print.*").join(prints, ["length", "key"], "left")
             .groupBy("doc_id", "text_key").agg(F.max("n_words").alias("n_words"), F.max("shared").alias("shared")))
    found = scratch_table(found, "shared-prints")
    suspects = broadcast_if_small(scratch_table(found.where("shared").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")), "suspects"))
    extended = (keyed_texts(docs).join(suspects, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left_semi")
                .withColumn("words", word_keys(F.col("text"))))
    occurrences = [
        extended.select("doc_id", "text_key", F.lit(n).alias("length"), F.posexplode(_runs(F.col("words"), n)).alias("position", "key"))
        .join(windows, ["length", "key"]).select("doc_id", "text_key", "position", "length", "item_id") for n in lengths]
    return found.select("doc_id", "text_key", "n_words"), reduce(DataFrame.unionByName, occurrences).distinct()


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, text_key`` of each document.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored.  ``n_items`` counts the items with an occurring
    window and ``items_sha256`` is the digest of their ids, sorted as strings and
    joined by commas.  A null or wordless text has no words and no hits; without
    items nothing is contaminated.  Exact repeats of a row give one row.
    """
    counts, hits = matched_windows(docs, items)
    hits = scratch_table(hits, "item-hits")
    ends = hits.groupBy("doc_id", "text_key", "position").agg((F.col("position") + F.max("length")).alias("end"))
    before = Window.partitionBy("doc_id", "text_key").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    covered = (ends.withColumn("start", F.greatest("position", F.coalesce(F.max("end").over(before), F.lit(0))))
               .groupBy("doc_id", "text_key").agg(F.sum(F.greatest(F.col("end") - F.col("start"), F.lit(0))).alias("n_hit")))
    found = hits.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    both = (covered.withColumnsRenamed({"doc_id": "id", "text_key": "key"})
            .join(found, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")))
            .select("id", "key", "n_hit", "items"))
    n_hit, items_of = F.coalesce("n_hit", F.lit(0)).cast("long"), F.coalesce("items", F.array().cast("array<string>"))
    return (counts.join(both, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items_of).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items_of, ","), 256).alias("items_sha256"),
                    ((n_hit > 0) & (HIT_SHARE * n_hit >= F.col("n_words"))).alias("contaminated"), "text_key"))
