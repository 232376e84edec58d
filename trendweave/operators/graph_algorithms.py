"""Graph algorithms over the keyword co-occurrence graph, as iterative DataFrame jobs.

Each round is a join of per-node state with the edge list followed by an
aggregation by node; partial aggregation means a hub's incoming messages are
combined on every map task before they are shuffled.  The edge list is
hash-partitioned once by its source column and checkpointed, so each round
shuffles only the state.  State is checkpointed every round (each round's plan
builds on the previous one) into the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendweave.session import checkpointed

DAMPING = 0.85
PAGERANK_TOLERANCE = 1e-5
PAGERANK_MAX_ROUNDS = 200
LPA_ROUNDS = 5


def _checkpoint(df: DataFrame) -> DataFrame:
    return checkpointed(df)


def undirected(edges: DataFrame) -> DataFrame:
    """Distinct neighbour pairs (both directions) of a directed edge list, without loops."""
    both = edges.select(F.col("keyword_x").alias("src"), F.col("keyword_y").alias("dst")) \
        .unionByName(edges.select(F.col("keyword_y").alias("src"), F.col("keyword_x").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def pagerank(edges: DataFrame, damping: float = DAMPING, tol: float = PAGERANK_TOLERANCE,
             max_rounds: int = PAGERANK_MAX_ROUNDS, block: int = 10) -> DataFrame:
    """Weighted PageRank by power iteration.

    Rank flows along each out-edge in proportion to its ``count``, and the rank
    of nodes without out-edges is spread evenly.  Because that spread equals the
    uniform teleport, the ranks are proportional to the fixed point of
    ``x = (1 - d) / N + d * M x`` over the out-edges alone; the rounds iterate
    that (each round reads the previous ranks once) and the result is scaled
    to sum to 1.  Every ``block`` rounds the ranks are checkpointed and the
    iteration stops once no rank moved by more than ``tol`` relative over the
    block.
    """
    nodes = _checkpoint(edges.select(F.col("keyword_x").alias("node"))
                        .unionByName(edges.select(F.col("keyword_y").alias("node"))).distinct()
                        .repartition("node"))
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("keyword"), F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("keyword_x").agg(F.sum("count").alias("_w"))
    trans = _checkpoint(edges.join(out_w, "keyword_x")
                        .select(F.col("keyword_x").alias("node"), F.col("keyword_y").alias("dst"),
                                (F.col("count") / F.col("_w")).alias("p"))
                        .repartition("node"))
    teleport = F.lit((1 - damping) / n)
    ranks = _checkpoint(nodes.select("node", F.lit(1.0 / n).alias("rank")))
    done = 0
    while done < max_rounds:
        current = ranks
        for _ in range(min(block, max_rounds - done)):
            flow = (current.join(trans, "node")
                    .groupBy(F.col("dst").alias("node"))
                    .agg(F.sum(F.col("rank") * F.col("p")).alias("_in")))
            current = nodes.join(flow, "node", "left").select(
                "node", (teleport + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"))
            done += 1
        current = _checkpoint(current)
        change = (current.join(ranks.withColumnRenamed("rank", "_old"), "node")
                  .select(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("_old"))).first()[0])
        ranks = current
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"ranks still move by {change:.2g} after {done} rounds")
    total = ranks.select(F.sum("rank")).scalar()
    return ranks.select(F.col("node").alias("keyword"), (F.col("rank") / total).alias("rank"))


def _downward(links: DataFrame, one: str, other: str) -> DataFrame:
    """The distinct links of two columns as ``node`` and a smaller ``label``."""
    return links.where(F.col(one) != F.col(other)).select(
        F.greatest(one, other).alias("node"), F.least(one, other).alias("label")).distinct()


def _link_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    least = links.groupBy("node").agg(F.min("label").alias("least")).withColumnRenamed("node", "label")
    return (links.join(least, "label", "left")
            .select("node", F.coalesce("least", "label").alias("label")).distinct())


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("label").alias("least"))
    return (links.join(least, "node").select(F.explode(F.array("node", "label")).alias("node"), F.col("least").alias("label"))
            .where("node != label").distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Each node's component, named by its smallest member, and the component's size.

    Links are contracted into stars: every round moves the far ends of each
    node's links to its smallest neighbour, which about halves the length of
    any path, until each node hangs on the smallest member of its component.
    A chain of n nodes takes about log2(n) rounds.
    """
    links, before = _checkpoint(_downward(edges, "keyword_x", "keyword_y")), None
    while True:
        # Rows are distinct, so their number and the parity of their hashes tell whether any changed.
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "label")), F.bit_xor(F.xxhash64("label", "node"))).first()
        if state == before:
            break
        before = state
        links = _checkpoint(_link_smaller(_link_larger(links)))
    labels = nodes.join(links, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("keyword"), F.col("label").alias("component"), "size")


def label_propagation(nodes: DataFrame, edges: DataFrame, rounds: int = LPA_ROUNDS) -> DataFrame:
    """Synchronous weighted label propagation for a fixed number of rounds.

    Each node takes the label with the greatest total edge weight among its
    neighbours' previous labels, ties to the smallest label; a node without
    neighbours keeps its label.
    """
    weights = _checkpoint(edges.where(F.col("keyword_x") != F.col("keyword_y"))
                          .select(F.col("keyword_x").alias("src"), F.col("keyword_y").alias("dst"),
                                  F.col("count").alias("w")).repartition("src"))
    labels = _checkpoint(nodes.select("node", F.col("node").alias("label")))
    for _ in range(rounds):
        votes = (labels.join(weights, F.col("node") == F.col("src"))
                 .groupBy(F.col("dst").alias("node"), "label").agg(F.sum("w").alias("_t")))
        best = votes.groupBy("node").agg(
            F.min(F.struct((-F.col("_t")).alias("t"), F.col("label").alias("label")))
            .alias("_b"))
        labels = _checkpoint(labels.join(best, "node", "left")
                             .select("node", F.coalesce("_b.label", "label").alias("label")))
    return labels.select(F.col("node").alias("keyword"), "label")


def triangles(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Degree, triangle count and clustering coefficient of each node.

    Edges are oriented from the lower to the higher (degree, name), which
    bounds every node's out-list by the square root of twice the edge count.
    Each oriented edge (u, v) then finds its triangles as the intersection of
    the out-lists of u and v, so every triangle is found exactly once.
    """
    adj = undirected(edges)
    deg = adj.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    ranked = (adj.join(deg.select(F.col("node").alias("src"), F.col("degree").alias("ds")), "src")
              .join(deg.select(F.col("node").alias("dst"), F.col("degree").alias("dd")), "dst"))
    oriented = _checkpoint(ranked.where(F.struct("ds", "src") < F.struct("dd", "dst"))
                           .select("src", "dst"))
    outs = oriented.groupBy("src").agg(F.collect_list("dst").alias("out"))
    pairs = (oriented.join(outs.select("src", F.col("out").alias("out_u")), "src")
             .join(outs.select(F.col("src").alias("dst"), F.col("out").alias("out_v")), "dst"))
    found = pairs.select("src", "dst", F.explode(F.array_intersect("out_u", "out_v")).alias("w"))
    corners = (found.select(F.col("src").alias("node")).unionAll(found.select(F.col("dst")))
               .unionAll(found.select(F.col("w"))))
    tri = corners.groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    d = F.coalesce("degree", F.lit(0)).cast("long")
    t = F.coalesce("triangles", F.lit(0)).cast("long")
    return (nodes.join(deg, "node", "left").join(tri, "node", "left")
            .select(F.col("node").alias("keyword"), d.alias("degree"), t.alias("triangles"),
                    F.when(d >= 2, F.lit(2.0) * t / (d * (d - 1))).alias("clustering")))


def core_numbers(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Each node's core number, by repeated h-index updates of neighbour estimates.

    Every node starts at its degree and repeatedly takes the h-index of its
    neighbours' current estimates (the largest k with at least k neighbours at
    k or above); the estimates only fall and stop at the core numbers.  The
    h-index is computed from counts per (node, estimate) and a running sum, so
    no node's neighbour list is ever collected.
    """
    from pyspark.sql import Window

    adj = _checkpoint(undirected(edges).repartition("src"))
    deg = adj.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("deg"))
    est = _checkpoint(nodes.join(deg, "node", "left")
                      .select("node", F.coalesce("deg", F.lit(0)).cast("long").alias("core")))
    while True:
        counts = (est.join(adj, F.col("node") == F.col("src"))
                  .groupBy(F.col("dst").alias("node"), F.col("core").alias("e"))
                  .agg(F.count(F.lit(1)).alias("c")))
        above = F.sum("c").over(Window.partitionBy("node").orderBy(F.desc("e")))
        h = (counts.withColumn("_ge", above)
             .groupBy("node").agg(F.max(F.least("e", "_ge")).alias("h")))
        new = _checkpoint(est.join(h, "node", "left")
                          .select("node", F.least("core", F.coalesce("h", F.lit(0))).alias("core"),
                                  (F.coalesce("h", F.lit(0)) < F.col("core")).alias("_changed")))
        est = new.select("node", "core")
        if new.where(F.col("_changed")).isEmpty():
            break
    return est.select(F.col("node").alias("keyword"), F.col("core").cast("int").alias("core"))
