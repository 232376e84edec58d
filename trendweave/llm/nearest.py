"""Nearest neighbours by inner product, from randomly rotated one-bit codes.

Each vector is rotated by one random rotation and kept as the signs of its
components (one bit each) plus two numbers: its length and how well the signs
point its way.  They give an estimate of any inner product with a known error
bound.  A search compares the queries with the codes and computes exact inner
products only for vectors whose upper bound reaches the k-th best lower bound.

Vectors and queries are packed into blocks of bounded size by a hash of the id;
every block of queries meets every block of vectors, each meeting in a place of
its own, and returns its best ``k`` per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendweave.llm.common import bound_batches

NEIGHBOURS = 20
VECTORS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 4096
# Meetings are dealt to twice as many tasks as there are meetings, up to this number.
MOST_TASKS = 20_000
# Deviations of the estimate that the error bound allows for.
BOUND_DEVIATIONS = 2.6


def rotation(dimensions: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` (doubles) of the vectors that can take part.

    Null and zero vectors and those with null or non-finite components are left
    out, and so are vectors of another length than most.  Exact repeats of a row
    count once.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
                      & ~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0)).distinct()
    size = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (size.n if size else 0))


def _block(count: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")


def _encode(turn: np.ndarray):
    def encode(rows: pd.DataFrame) -> pd.DataFrame:
        """One row per block: ids, vectors, packed signs, lengths and the cosine of each code with its vector."""
        vectors = np.stack(rows["embedding"])
        lengths = np.linalg.norm(vectors, axis=1)
        turned = vectors @ turn / lengths[:, None]
        cosines = np.abs(turned).sum(axis=1) / math.sqrt(vectors.shape[1])
        return pd.DataFrame({
            "block": [int(rows["block"].iloc[0])], "ids": [rows["vec_id"].to_numpy().tobytes()], "vectors": [vectors.tobytes()],
            "codes": [np.packbits(turned > 0, axis=1).tobytes()], "lengths": [lengths.tobytes()], "cosines": [cosines.tobytes()]})
    return encode


def code_index(vectors: DataFrame, turn: np.ndarray, blocks: int) -> DataFrame:
    """The usable ``vectors`` as packed blocks of one-bit codes."""
    return vectors.withColumn("block", _block(blocks)).groupBy("block").applyInPandas(
        _encode(turn), "block int, ids binary, vectors binary, codes binary, lengths binary, cosines binary")


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"query_block": [int(rows["query_block"].iloc[0])], "query_ids": [rows["vec_id"].to_numpy().tobytes()],
                         "queries": [np.stack(rows["embedding"]).tobytes()]})


def _search(turn: np.ndarray, k: int):
    size = len(turn)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
                vectors, queries = (np.frombuffer(row[c]).reshape(-1, size) for c in ("vectors", "queries"))
                lengths, cosines = (np.frombuffer(row[c]) for c in ("lengths", "cosines"))
                bits = np.unpackbits(np.frombuffer(row["codes"], np.uint8).reshape(len(ids), -1), axis=1, count=size)
                signs = (bits.astype(np.float32) * 2 - 1) / np.float32(math.sqrt(size))
                scale = (lengths / cosines).astype(np.float32)
                slack = (lengths * np.sqrt(np.maximum(0, 1 - cosines ** 2)) / cosines
                         * BOUND_DEVIATIONS / math.sqrt(max(1, size - 1))).astype(np.float32)
                found = []
                for at in range(0, len(queries), 256):
                    some = queries[at:at + 256]
                    estimates = (some @ turn).astype(np.float32) @ signs.T * scale
                    errors = np.linalg.norm(some, axis=1).astype(np.float32)[:, None] * slack
                    own = query_ids[at:at + 256, None] == ids
                    low = np.where(own, -np.inf, estimates - errors)
                    least = np.partition(low, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(some), -np.inf)
                    chosen = (estimates + errors >= least[:, None]) & ~own
                    for i, query in enumerate(some):
                        near = np.flatnonzero(chosen[i])
                        scores = vectors[near] @ query
                        best = np.lexsort((ids[near], -scores))[:k]
                        found.append((np.full(len(best), query_ids[at + i]), ids[near][best], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)],
                                                 ["query_id", "vec_id", "score"])
    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each vector that ``is_query`` picks, its ``k`` nearest others.

    ``vectors`` has ``vec_id`` and ``embedding``; see ``usable`` for those that
    take part.  ``score`` is the exact inner product; ties go to the smaller
    ``vec_id``; with fewer than ``k`` others all are returned.  Rows that share
    an id never find each other.
    """
    bound_batches(vectors.sparkSession)
    rows = usable(vectors)
    numbers = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(is_query).alias("q"), F.max(F.size("embedding")).alias("size")).first()
    turn = rotation(numbers.size or 1)
    blocks, query_blocks = (max(1, math.ceil(n / size)) for n, size in ((numbers.n, VECTORS_PER_BLOCK), (numbers.q, QUERIES_PER_BLOCK)))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    # A stated number of partitions keeps the meetings apart, however few bytes they have.
    spread = lambda side: side.repartition(min(MOST_TASKS, 2 * blocks * query_blocks), "block", "query_block")
    queries = (rows.where(is_query).withColumn("query_block", _block(query_blocks)).groupBy("query_block")
               .applyInPandas(_pack, "query_block int, query_ids binary, queries binary"))
    meetings = spread(code_index(rows, turn, blocks).withColumn("query_block", every(query_blocks))).join(
        spread(queries.withColumn("block", every(blocks))), ["block", "query_block"])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (meetings.mapInArrow(_search(turn, k), "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
