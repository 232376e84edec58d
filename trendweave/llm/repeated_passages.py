"""Substring deduplication: remove passages that an earlier document already holds.

A window is ``length`` consecutive words.  A word goes if a window that covers
it also starts in a document with a smaller ``doc_id``.  Windows are judged on
the input, so the result depends neither on the order of rows nor on other
removals.

Every window of the corpus is looked up, by its 64-bit hash, in three steps:

1. Each task settles what its own batch can settle (a later document repeats an
   earlier one of the batch) and sends only the earliest holder of each window,
   packed by hash bucket.  A passage that a third of all documents share is
   therefore sent once per batch, not once per document.
2. Each bucket finds the earliest holder of its windows over all batches.
3. The covered word ranges meet per document and are applied to the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendweave.llm import texthash
from trendweave.llm.common import bound_batches, bucket_count, keyed_texts
from trendweave.llm.packing import batch_of, pack, spread_over, unpack
from trendweave.session import broadcast_if_small, scratch_table

WINDOW_WORDS = 13
RUN_BYTES = 4 << 20
BUCKET_BYTES = 6 << 20

# Packed window starts.  ``hashes`` is null once a window is known to have an earlier holder.
_SENT = pa.schema([("bucket", pa.int32()), ("hashes", pa.binary()), ("positions", pa.binary()),
                   ("ids", pa.binary()), ("variants", pa.binary())])
_SENT_DDL = "bucket int, hashes binary, positions binary, ids binary, variants binary"
_COVERED = {"positions": np.uint32, "ids": np.int64, "variants": np.uint32}


def numbered_variants(docs: DataFrame) -> DataFrame:
    """``doc_id, variant, text``: ``variant`` tells apart rows that share a ``doc_id`` but not their text, and is 0 for all others.

    Unlike a hash of the text it takes next to no room beside every window.
    """
    texts = keyed_texts(docs)
    known = texts.where("doc_id is not null").groupBy("doc_id")
    repeated = scratch_table(known.agg(F.min("text_key").alias("a"), F.max("text_key").alias("b")).where("a != b").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return texts.select("doc_id", F.lit(0).alias("variant"), "text")
    variants = (texts.select("doc_id", "text_key").join(broadcast_if_small(repeated), "doc_id", "left_semi").distinct()
                .withColumn("variant", F.row_number().over(Window.partitionBy("doc_id").orderBy("text_key")) - 1))
    return (texts.join(broadcast_if_small(scratch_table(variants, "text-variants")), ["doc_id", "text_key"], "left")
            .select("doc_id", F.coalesce("variant", F.lit(0)).alias("variant"), "text"))


def _later(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each window has a holder with a smaller id."""
    later = np.zeros(len(hashes), bool)
    if len(hashes):
        order = np.lexsort((ids, hashes))
        hashes, ids = hashes[order], ids[order]
        first = np.r_[True, hashes[1:] != hashes[:-1]]
        earliest = ids[np.flatnonzero(first)][np.cumsum(first) - 1]
        later[order] = ids != earliest
    return later


def _windows(length: int, buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = texthash.byte_codes(fold_case=False)
        for batch in batches:
            all_ids, all_variants = (batch[c].to_numpy() for c in ("doc_id", "variant"))
            for start, end, data, offsets in texthash.text_runs(batch["text"], RUN_BYTES):
                words, counts = texthash.word_hashes(data, offsets, codes)
                hashes = texthash.window_hashes(words, length)
                row = np.repeat(np.arange(end - start), counts)
                position = np.arange(len(words)) - (np.cumsum(counts) - counts)[row]
                whole = (position + length <= counts[row])[:len(hashes)]
                hashes, row, position = (x[:len(whole)][whole] for x in (hashes, row, position))
                ids, variants = all_ids[start:end][row], all_variants[start:end][row].astype(np.uint32)
                later = _later(hashes, ids)
                arrays = {"positions": position.astype(np.uint32), "ids": ids, "variants": variants}
                rows = list(pack(spread_over(hashes[~later], buckets),
                                 {"hashes": hashes[~later]} | {k: v[~later] for k, v in arrays.items()}))
                rows += pack(spread_over(ids[later], buckets), {k: v[later] for k, v in arrays.items()})
                yield batch_of(rows, _SENT)
    return send


def _settle(buckets: int):
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        done = rows[rows["hashes"].isna()]
        hashes, positions, ids, variants = unpack(rows[rows["hashes"].notna()], {"hashes": np.uint64} | _COVERED)
        later = _later(hashes, ids)
        found = pack(spread_over(ids[later], buckets),
                     {"positions": positions[later], "ids": ids[later], "variants": variants[later]})
        columns = ["bucket", *_COVERED]
        return pd.concat([done[columns], pd.DataFrame(list(found), columns=columns)], ignore_index=True)
    return settle


def _ranges(length: int):
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        """Per document, the covered word ranges as int32 pairs (start, end)."""
        positions, ids, variants = unpack(rows, _COVERED)
        order = np.lexsort((positions, variants, ids))
        positions, ids, variants = positions[order].astype(np.int64), ids[order], variants[order]
        new_doc = np.r_[True, (ids[1:] != ids[:-1]) | (variants[1:] != variants[:-1])]
        opens = np.flatnonzero(new_doc | np.r_[True, positions[1:] > positions[:-1] + length])
        closes = np.r_[opens[1:], len(positions)] - 1
        pairs = np.stack([positions[opens], positions[closes] + length], axis=1).astype("<i4")
        doc_starts = np.flatnonzero(new_doc[opens])
        return pd.DataFrame({
            "doc_id": ids[opens][doc_starts], "variant": variants[opens][doc_starts].astype(np.int32),
            "ranges": [x.tobytes() for x in np.split(pairs, doc_starts[1:])]})
    return merge


def repeated_ranges(texts: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, variant, ranges`` for each of the ``texts`` (``doc_id, variant, text``) with words to remove.

    ``ranges`` holds int32 pairs: first word, word after the last, in order and disjoint.
    """
    texts = texts.where("doc_id is not null and text is not null")
    bound_batches(texts.sparkSession)
    buckets = bucket_count(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0, BUCKET_BYTES)
    sent = texts.mapInArrow(_windows(length, buckets), _SENT_DDL)
    settled = sent.groupBy("bucket").applyInPandas(
        _settle(buckets), "bucket int, positions binary, ids binary, variants binary")
    return settled.groupBy("bucket").applyInPandas(
        _ranges(length), "doc_id long, variant int, ranges binary")


def _without_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, n_words, n_removed = [], [], []
        for text, ranges in zip(batch["text"], batch["ranges"], strict=True):
            words = (text.as_py() or "").encode().split()
            n_words.append(len(words))
            cuts = np.frombuffer(ranges.as_py() or b"", "<i4").reshape(-1, 2).tolist()
            for start, end in reversed(cuts):
                del words[start:end]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: each document without the passages that earlier ones hold.

    Words are separated by ASCII white space and compared unchanged; ``text`` is
    the kept words joined by one space.  One row per input row.  A null text has
    no words and becomes empty.  A row without ``doc_id`` has no place in the
    order: it loses nothing and makes no other lose anything.  Rows with the same
    ``doc_id`` do not count as earlier than each other.  Other columns of
    ``docs`` are ignored.
    """
    texts = numbered_variants(docs)
    ranges = broadcast_if_small(scratch_table(repeated_ranges(texts, length), "repeated-ranges"))
    return (texts.join(ranges, ["doc_id", "variant"], "left")
            .select("doc_id", "text", "ranges")
            .mapInArrow(_without_ranges, "doc_id long, n_words long, n_removed long, text string"))


def removal_report(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256``: the same removal with a digest in place of the text."""
    return remove_repeated_passages(docs, length).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))
