"""Near-duplicate groups by an inverted join over MinHash signature coordinates.

A document's set is its distinct word shingles; two documents are linked if the
sets' Jaccard similarity reaches the threshold; a group is a connected component
of the links.

1. Documents with equal sets form a class, and one member stands for it, so
   copies never meet each other.
2. Each class is posted under its first coordinates (coordinate number and
   minimum).  Two linked classes agree on some least number of the ``POSTED``
   pairs (see ``least_agreeing``), so a class is skipped unless that many of its pairs occur
   elsewhere, and it is enough to look under the rarest of them (the prefix).
   Pairs that a common line puts into thousands of documents are therefore
   hardly ever used.
3. Classes under one pair are compared on the whole signature, in blocks of
   bounded size.  Each class first proposes its most similar partner or two; those
   links are confirmed on the full sets and merged into groups.
4. Classes that still have a possible partner in another group bring their full
   sets to the block, where all of them are compared.  Only one link between any
   two groups leaves the block, so a large group with many classes just below the
   threshold makes no more rows than it has classes.

The least numbers of agreeing pairs and coordinates follow from the threshold: a
pair just at it falls short of either with a chance of at most ``MISSED``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendweave.llm import texthash
from trendweave.llm.common import bound_batches, bucket_count, keyed_texts
from trendweave.operators.graph_algorithms import connected_components
from trendweave.session import broadcast_if_small, scratch_table

SHINGLE_WORDS = 3
SIMILARITY_PERCENT = 85
COORDINATES = 192
POSTED = 24
MISSED = 2.5e-6
FIRST_PARTNERS = 1
BLOCK_MEMBERS = 1024
ROWS_PER_BUCKET = 2000
BLOCK_SHINGLES = 1 << 20
RUN_BYTES = 2 << 20

_SALTS = texthash.mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64))


def least_agreeing(drawn: int, percent: int) -> int:
    """On how many of ``drawn`` coordinates two sets of ``percent`` similarity agree, but for a chance of ``MISSED``."""
    p, below = percent / 100, 0.0
    for agreeing in range(drawn):
        below += math.comb(drawn, agreeing) * p ** agreeing * (1 - p) ** (drawn - agreeing)
        if below > MISSED:
            return agreeing
    return drawn


def shingle_sets(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row; with fewer words than ``length``, all words as one shingle."""
    words, counts = texthash.word_hashes(data, offsets, codes)
    shingles = texthash.window_hashes(words, length)
    at = 0
    for n in counts.tolist():
        if n >= length:
            yield np.unique(shingles[at:at + n - length + 1])
        else:
            yield texthash.window_hashes(words[at:at + n], n) if n else np.zeros(0, np.uint64)
        at += n


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum over ``shingles`` of each of ``COORDINATES`` 32-bit hash functions."""
    low = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    salts, factors = _SALTS[::2].astype(np.uint32), _SALTS[1::2].astype(np.uint32) | np.uint32(1)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 2048):
        part = short[start:start + 2048, None] ^ salts
        part *= factors
        np.minimum(low, part.min(axis=0), out=low)
    return low


def _features(length: int):
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = texthash.byte_codes(fold_case=True)
        numbers = np.arange(POSTED, dtype=np.int64) << 32
        one, other = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
        for batch in batches:
            for start, end, data, offsets in texthash.text_runs(batch["text"], RUN_BYTES):
                sizes, sets, pairs, signatures = [], [], [], []
                for shingles in shingle_sets(data, offsets, codes, length):
                    low = signature(shingles)
                    sizes.append(len(shingles))
                    sets.append(b"".join(texthash.mix(shingles ^ x).sum(dtype=np.uint64).tobytes() for x in (one, other)))
                    pairs.append(numbers | low[:POSTED])
                    signatures.append(((low * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][start:end], batch["text_key"][start:end], pa.array(sizes, pa.int64()),
                     pa.array(sets, pa.binary()), pa.array(pairs, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                    ["doc_id", "text_key", "n_shingles", "set_key", "pairs", "signature"])
    return features


def document_features(docs: DataFrame, length: int = SHINGLE_WORDS) -> DataFrame:
    """Set size, set fingerprint, posted coordinate pairs and packed signature of each document."""
    return keyed_texts(docs).mapInArrow(
        _features(length), "doc_id long, text_key long, n_shingles long, set_key binary, pairs array<long>, signature binary")


def _posted(classes: DataFrame, percent: int) -> DataFrame:
    """``pair, members, shingles, node`` for the prefix of each class that can have a linked partner."""
    agreeing = least_agreeing(POSTED, percent)
    every = classes.select("node", "n_shingles", F.explode("pairs").alias("pair"))
    shared = every.groupBy("pair").agg(F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("shingles")).where("members > 1")
    return (every.join(shared, "pair").groupBy("node")
            .agg(F.sort_array(F.collect_list(F.struct("members", "pair", "shingles"))).alias("shared"))
            .where(F.size("shared") >= agreeing)
            .select("node", F.explode(F.slice("shared", F.lit(1), F.size("shared") - (agreeing - 1))).alias("s"))
            .select("s.pair", "s.members", "s.shingles", "node"))


def _blocks(classes: DataFrame, percent: int) -> DataFrame:
    """The posted classes with what comparing them needs, dealt into blocks.

    A block holds one or two parts, each of about ``BLOCK_MEMBERS`` classes and ``BLOCK_SHINGLES`` shingles at most.
    """
    parts = F.ceil(F.greatest(F.col("members") / BLOCK_MEMBERS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    part: Column = F.pmod(F.xxhash64("node"), "parts").cast("int")
    return (_posted(classes, percent).withColumn("parts", parts).withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("block", F.xxhash64("pair", F.least("part", "other"), F.greatest("part", "other")))
            .select("block", F.when(F.col("part") == F.col("other"), -1).otherwise(F.col("part")).alias("part"), "node")
            .join(classes.select("node", "n_shingles", "signature"), "node"))


def _similar(rows: pd.DataFrame, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of two rows of one block in different groups that agree on enough coordinates, and on how many.

    ``rows`` must be sorted by block.
    """
    block, part, size, group = (rows[c].to_numpy() for c in ("block", "part", "n_shingles", "group"))
    signatures = np.frombuffer(b"".join(rows["signature"]), np.uint16).reshape(-1, COORDINATES)
    enough = least_agreeing(COORDINATES, percent)
    found = [(np.zeros(0, int),) * 3]
    left = np.arange(len(rows))
    for step in range(1, len(rows)):
        left = left[left + step < len(rows)]
        left = left[block[left] == block[left + step]]
        if not len(left):
            break
        right = left + step
        apart = (part[left] == -1) | (part[left] != part[right])
        apart &= group[left] != group[right]
        apart &= 100 * np.minimum(size[left], size[right]) >= percent * np.maximum(size[left], size[right])
        a, b = left[apart], right[apart]
        for at in range(0, len(a), 65536):
            x, y = a[at:at + 65536], b[at:at + 65536]
            same = np.count_nonzero(signatures[x] == signatures[y], axis=1)
            hit = same >= enough
            found.append((x[hit], y[hit], same[hit]))
    return tuple(np.concatenate(z) for z in zip(*found, strict=True))


def _best_partners(percent: int):
    """Pairs of a bucket's blocks: each class with its ``FIRST_PARTNERS`` most similar partners of smaller and of larger number."""
    def partners(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block", kind="stable")
        x, y, same = _similar(rows, percent)
        node = rows["node"].to_numpy()
        pairs = pd.DataFrame({"a": np.minimum(node[x], node[y]), "b": np.maximum(node[x], node[y]), "same": same}) \
            .drop_duplicates(["a", "b"]).sort_values("same", ascending=False, kind="stable")
        best = (pairs.groupby("a").cumcount() < FIRST_PARTNERS) | (pairs.groupby("b").cumcount() < FIRST_PARTNERS)
        return pairs.loc[best, ["a", "b"]]
    return partners


def _undecided(percent: int):
    """The rows of a bucket's blocks that have a possible partner in another group."""
    def undecided(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block", kind="stable")
        x, y, _ = _similar(rows, percent)
        return rows.iloc[np.union1d(x, y)][["block", "node", "group", "n_shingles"]]
    return undecided


def _group_links(percent: int):
    """Links between groups found by comparing the full sets of each block; groups that a link has joined count as one."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, block in rows.groupby("block"):
            group, size = block["group"].to_numpy(), block["n_shingles"].to_numpy()
            _, shingle = np.unique(np.frombuffer(b"".join(block["shingles"]), np.uint64), return_inverse=True)
            starts = np.cumsum(size) - size
            marked = np.zeros(len(shingle), np.int32)
            names, label, counts = np.unique(group, return_inverse=True, return_counts=True)
            # Of any two groups at most one is the largest, so its classes need not start a comparison.
            for x in np.flatnonzero(label != counts.argmax()):
                own = shingle[starts[x]:starts[x] + size[x]]
                marked[own] = 1
                common = np.add.reduceat(marked[shingle], starts)
                marked[own] = 0
                linked = 100 * common >= percent * (size + size[x] - common)
                for other in np.unique(label[linked & (label != label[x])]):
                    found.append((names[label[x]], names[other]))
                    label[label == other] = label[x]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return links


def _in_buckets(blocks: DataFrame, groups: DataFrame | None, buckets: int):
    """``blocks`` with each class's group (itself, where it has none), grouped into buckets of whole blocks."""
    grouped = blocks.withColumn("group", F.col("node")) if groups is None else \
        blocks.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    return grouped.groupBy(F.pmod("block", F.lit(buckets)).alias("bucket"))


def _sets(length: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = texthash.byte_codes(fold_case=True)
        for batch in batches:
            for start, end, data, offsets in texthash.text_runs(batch["text"], RUN_BYTES):
                found = [x.tobytes() for x in shingle_sets(data, offsets, codes, length)]
                yield pa.RecordBatch.from_arrays([batch["node"][start:end], pa.array(found, pa.binary())], ["node", "shingles"])
    return sets


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch["one"], batch["other"], strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (one, other))
                both = np.sort(np.concatenate([x, y]))
                common = np.count_nonzero(both[1:] == both[:-1])
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return confirm


def _full_sets(nodes: DataFrame, docs: DataFrame, members: DataFrame, length: int) -> DataFrame:
    """``node, shingles`` for the classes in ``nodes``, from the texts of their members."""
    texts = keyed_texts(docs).join(
        broadcast_if_small(scratch_table(members.join(nodes.distinct(), "node"), "near-copy-members")), ["doc_id", "text_key"])
    # A row that occurs twice in ``docs`` has the same set both times.
    return scratch_table(texts.dropDuplicates(["node"]).select("node", "text").mapInArrow(_sets(length), "node long, shingles binary"),
                         "near-copy-sets")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` of classes whose full sets are similar enough."""
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("one")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("other")), "b")
            .mapInArrow(_confirm(percent), "a long, b long"))


def _groups(links: DataFrame) -> DataFrame:
    """``node, group`` for every linked class; a group is named by its smallest node."""
    edges = links.select(F.col("a").alias("keyword_x"), F.col("b").alias("keyword_y"))
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return connected_components(nodes, edges).select(F.col("keyword").alias("node"), F.col("component").alias("group"))


def near_copy_groups(docs: DataFrame, length: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, text_key`` for each row of ``docs``.

    Words are runs without ASCII white space, A-Z lower-cased.  ``component_id``
    is the smallest ``doc_id`` that links reach, and ``kept`` marks that
    document.  A null or blank text has an empty set and is linked with nothing.
    Rows that repeat a ``doc_id`` keep a row each; rows without ``doc_id`` are
    linked with nothing and have no component, but are kept.  Other columns of
    ``docs`` are ignored.  A ``percent`` so low that linked documents may share
    none of the posted coordinates (41 or less) is refused.
    """
    if not least_agreeing(POSTED, percent):
        raise ValueError(f"documents of {percent} percent similarity may share none of {POSTED} coordinates")
    bound_batches(docs.sparkSession)
    features = scratch_table(document_features(docs, length), "near-copy-features")
    usable = features.where("n_shingles > 0 and doc_id is not null")
    same_set = usable.groupBy("set_key", "n_shingles").agg(F.min(F.struct("doc_id", "text_key")).alias("m"))
    classes = scratch_table(
        same_set.select("set_key", F.col("m.doc_id").alias("node"), F.col("m.text_key").alias("text_key"))
        .join(usable, ["set_key", "text_key"]).where("node = doc_id")
        .dropDuplicates(["node", "set_key"]), "near-copy-classes")
    members = classes.select("node", F.col("node").alias("doc_id"), "text_key")
    blocks = scratch_table(_blocks(classes, percent), "near-copy-blocks")
    buckets = bucket_count(blocks.count(), ROWS_PER_BUCKET)

    pairs = scratch_table(_in_buckets(blocks, None, buckets).applyInPandas(_best_partners(percent), "a long, b long").distinct(),
                          "near-copy-pairs")
    sets = _full_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")), docs, members, length)
    groups = scratch_table(_groups(scratch_table(_links(pairs, sets, percent), "near-copy-links")), "near-copy-groups")

    # The second search for components runs over groups, not classes.
    open_rows = scratch_table(_in_buckets(blocks, groups, buckets).applyInPandas(
        _undecided(percent), "block long, node long, group long, n_shingles long"), "near-copy-undecided")
    shingles = open_rows.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    between = (open_rows.join(_full_sets(open_rows.select("node"), docs, members, length), "node")
               .groupBy(F.pmod("block", F.lit(bucket_count(shingles, BLOCK_SHINGLES))).alias("bucket"))
               .applyInPandas(_group_links(percent), "a long, b long").distinct())
    merged = _groups(scratch_table(between, "near-copy-links")).select(F.col("node").alias("first"), F.col("group").alias("last"))

    named = (classes.select("set_key", "node").join(groups, "node", "left").withColumn("first", F.coalesce("group", "node"))
             .join(merged, "first", "left").select("set_key", F.coalesce("last", "first").alias("component_id")))
    return (features.select("doc_id", "text_key", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "text_key", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"), "text_key"))
