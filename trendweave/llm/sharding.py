"""Byte-balanced shards by k-d tree partitioning of document metadata.

A node of the tree covers a box of the metadata space and a number of shards.
It is split along its widest dimension at a weighted median (weights are bytes;
with an odd number of shards the larger part gets the larger share) until each
leaf is one shard.  Medians come from histograms: every pass sums the bytes per
bin of all nodes at once, and only bins, never rows, reach the driver.

Documents with equal texts lie next to each other in every dimension and stay in
one shard, unless a split must cut through a group that is too large for the
balance; such a group is then dealt by document id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendweave.functions.sequence import number_rows
from trendweave.session import broadcast_if_small, scratch_table

ROW_BYTES = 8
BINS = 1024
# A split may miss its share by this part of a shard; to keep equal texts together, by the second.
TOLERANCE, GROUP_TOLERANCE = 0.002, 0.01
DIMENSIONS = ("by_size", "by_source", "by_lang")


@dataclass
class _Node:
    """A node of the tree and the state of the search for its split."""

    shards: int
    first: int
    dimension: int = 0
    low: int = 0
    high: int = 0
    below: int = 0
    wanted: float = 0.0
    key: int | None = None
    cut: tuple[int, int] | None = None


def _metadata(docs: DataFrame) -> DataFrame:
    """Size, text checksum and one sortable key per dimension; the checksum is the key's lower half.

    Copies can differ in source or language; all take the smallest value of their group.
    """
    checksum = F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    code = lambda c: F.shiftright(F.coalesce(F.crc32(F.col(c).cast("string").cast("binary")), F.lit(0)).cast("long"), 1)
    rows = docs.select("doc_id", size.alias("size"), checksum.alias("text_crc32"), F.xxhash64("text").alias("text_key"),
                       F.shiftrightunsigned(F.xxhash64("doc_id"), 1).alias("tie"), code("source").alias("source"), code("lang").alias("lang"))
    mixed = (F.min("source") != F.max("source")) | (F.min("lang") != F.max("lang"))
    copies = rows.groupBy("text_key").agg(F.min("source").alias("one_source"), F.min("lang").alias("one_lang"),
                                          mixed.alias("mixed")).where("mixed").drop("mixed")
    copies = broadcast_if_small(scratch_table(copies, "shard-copies"))
    keys = [F.col("size"), F.coalesce("one_source", "source"), F.coalesce("one_lang", "lang")]
    return rows.join(copies, "text_key", "left").select(
        "doc_id", "size", "text_crc32", "tie",
        *[(F.shiftleft(k, 32) + F.col("text_crc32")).alias(name) for k, name in zip(keys, DIMENSIONS, strict=True)])


def _pick(values: list, node: Column) -> Column:
    return F.get(F.array(*[F.lit(int(v)).cast("long") for v in values]), node)


def _key(nodes: list[_Node], node: Column) -> Column:
    return F.get(F.array(*DIMENSIONS), _pick([n.dimension for n in nodes], node).cast("int"))


def _find_cuts(rows: DataFrame, nodes: list[_Node], shard_bytes: float) -> None:
    """Set the cut of every node: keys up to it go left; within the key itself, ties up to the second number."""
    node = F.col("node")
    while any(n.cut is None for n in nodes):
        tied = _pick([n.key if n.key is not None else -1 for n in nodes], node)
        value = F.when(tied >= 0, F.col("tie")).otherwise(_key(nodes, node))
        low = _pick([n.low for n in nodes], node)
        width = _pick([(n.high - n.low) // BINS + 1 for n in nodes], node)
        open_ = _pick([n.cut is None for n in nodes], node) == 1
        inside = value.between(low, _pick([n.high for n in nodes], node)) & ((tied < 0) | (_key(nodes, node) == tied))
        bins: dict[int, list[tuple[int, int]]] = {}
        for r in (rows.where(open_ & inside).groupBy("node", F.call_function("div", value - low, width).cast("int").alias("bin"))
                  .agg(F.sum("size").alias("bytes")).collect()):
            bins.setdefault(r.node, []).append((r.bin, r.bytes))
        for i, n in enumerate(nodes):
            if n.cut is not None:
                continue
            step, total, chosen = (n.high - n.low) // BINS + 1, n.below, None
            for at, size in sorted(bins.get(i, [])):
                if total + size >= n.wanted:
                    chosen = (at, size)
                    break
                total += size
            if chosen is None:
                n.cut = (n.key, n.high) if n.key is not None else (n.high, -1)
                continue
            start, end = n.low + chosen[0] * step, min(n.high, n.low + (chosen[0] + 1) * step - 1)
            before, after = n.wanted - total, total + chosen[1] - n.wanted
            last = start - 1 if before <= after else end
            allowed = shard_bytes * (GROUP_TOLERANCE if start == end and n.key is None else TOLERANCE)
            if min(before, after) <= allowed or (start == end and n.key is not None):
                n.cut = (n.key, last) if n.key is not None else (last, 2**63 - 1)
            elif start == end:
                n.key, n.low, n.high, n.below = start, 0, 2**63 - 1, total
            else:
                n.low, n.high, n.below = start, end, total


def assign_shards(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for each row of ``docs``.

    Shards are numbered from 0 and hold nearly equal numbers of bytes (UTF-8 text
    plus 8 a row); give their number or the bytes that each may reach.  ``slot``
    numbers the rows of a shard from 0 without gaps.  A null text has no bytes,
    null metadata forms a value of its own, repeated rows keep a row each, and an
    empty table has no rows.  Further columns are ignored.
    """
    rows = scratch_table(_metadata(docs), "shard-metadata")
    total = rows.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, math.ceil(total / (target_bytes or total or 1)))
    nodes, placed = [_Node(shards, 0)], rows.withColumn("node", F.lit(0))
    spans = None
    while total and any(n.shards > 1 for n in nodes):
        ranges = {r.node: r for r in placed.groupBy("node").agg(
            F.sum("size").alias("bytes"), *[f(d).alias(f"{name}_{d}") for d in DIMENSIONS for name, f in (("min", F.min), ("max", F.max))]).collect()}
        width = lambda r, d: r[f"max_{d}"] - r[f"min_{d}"]
        spans = spans or {d: max(1, width(ranges[0], d)) for d in DIMENSIONS}
        for i, n in enumerate(nodes):
            if n.shards == 1 or i not in ranges:
                n.cut = (2**63 - 1, -1)
                continue
            r = ranges[i]
            n.dimension = max(range(len(DIMENSIONS)), key=lambda d: width(r, DIMENSIONS[d]) / spans[DIMENSIONS[d]])
            n.low, n.high = r[f"min_{DIMENSIONS[n.dimension]}"], r[f"max_{DIMENSIONS[n.dimension]}"]
            n.wanted = r.bytes * (n.shards // 2) / n.shards
        _find_cuts(placed, nodes, total / shards)
        key, cut = _key(nodes, F.col("node")), _pick([n.cut[0] for n in nodes], F.col("node"))
        right = (key > cut) | ((key == cut) & (F.col("tie") > _pick([n.cut[1] for n in nodes], F.col("node"))))
        split = [(n.shards // 2 or 1, n.shards - n.shards // 2 if n.shards > 1 else 0, n.first) for n in nodes]
        lefts, children = [], []
        for left, rest, first in split:
            lefts.append(len(children))
            children.append(_Node(left, first))
            if rest:
                children.append(_Node(rest, first + left))
        placed = scratch_table(  # written, since each level's expression would hold the last one's many times
            placed.withColumn("node", (_pick(lefts, F.col("node")) + right.cast("long")).cast("int")), "shard-nodes")
        nodes = children
    placed = placed.select("doc_id", "size", "text_crc32", "tie", _pick([n.first for n in nodes], F.col("node")).cast("int").alias("shard"))
    numbered = scratch_table(number_rows(placed, ["shard", "text_crc32", "tie"]), "shard-slots")
    starts = numbered.groupBy("shard").agg(F.min("seq").alias("first"))
    return (numbered.join(F.broadcast(starts), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("seq") - F.col("first")).alias("slot")))
