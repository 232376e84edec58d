"""Client views of the graph: nodes and links served from the top-graph snapshot.

A view is a pair of DataFrames: ``nodes`` (key, label, size, sentiment, color,
posts) and ``links`` (source, target, label, size, color).  The top-graph view
has at most ``n`` nodes and n(n-1) links, so it is the bounded side of every
join with the request log: requests are the large, growing input and the view
is broadcast next to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendweave.functions.display import (LINK_COLOR, link_label, node_size, sentiment_color)
from trendweave.functions.posts_json import posts_from_json
from trendweave.functions.sequence import number_rows
from trendweave.operators.topgraph import TOP_N, bounded
from trendweave.session import BROADCAST_BYTES, broadcast_if_small, checkpointed, measured_bytes, scratch_table

NODE_COLUMNS = ["key", "label", "size", "sentiment", "color", "posts"]
LINK_COLUMNS = ["source", "target", "label", "size", "color"]


def serve_nodes(snapshot: DataFrame) -> DataFrame:
    """One node per keyword at either end of a snapshot row."""
    ends = snapshot.select(F.col("keyword_x").alias("key"), F.col("count_x").alias("c"),
                           F.col("sentiment_x").alias("s"), F.col("keyword_x_metadata").alias("m")
                           ).unionByName(
        snapshot.select(F.col("keyword_y").alias("key"), F.col("count_y").alias("c"),
                        F.col("sentiment_y").alias("s"), F.col("keyword_y_metadata").alias("m")))
    one = ends.groupBy("key").agg(F.any_value("c").alias("c"), F.any_value("s").alias("s"),
                                  F.any_value("m").alias("m"))
    return one.select(
        "key", F.col("key").alias("label"), node_size(F.col("c")).alias("size"),
        F.col("s").alias("sentiment"), sentiment_color(F.col("s")).alias("color"),
        posts_from_json(F.col("m")).alias("posts"))


def serve_links(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        F.col("keyword_x").alias("source"), F.col("keyword_y").alias("target"),
        link_label(F.col("keyword_x"), F.col("keyword_y")).alias("label"),
        F.col("count").cast("long").alias("size"), F.lit(LINK_COLOR).alias("color"))


def export_view_json(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """One JSON document per node and per link, in the service's response shape."""
    opts = {"ignoreNullFields": "false"}
    node_docs = nodes.select(
        F.lit("node").alias("kind"), F.col("key").alias("id"),
        F.to_json(F.struct("key", F.struct("label", "size", "sentiment", "color", "posts")
                           .alias("attributes")), opts).alias("json"))
    link_docs = links.select(
        F.lit("link").alias("kind"), F.col("label").alias("id"),
        F.to_json(F.struct("source", "target", F.struct("label", "size", "color")
                           .alias("attributes")), opts).alias("json"))
    return node_docs.unionByName(link_docs)


def out_degree(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Unweighted out-degree of each view node inside the view; 0 without out-links."""
    deg = links.groupBy(F.col("source").alias("key")).agg(F.count(F.lit(1)).alias("degree"))
    return (nodes.select("key").join(deg, "key", "left")
            .select("key", F.coalesce("degree", F.lit(0)).cast("long").alias("degree")))


def _hidden(size, degree, min_size, min_degree):
    return ((min_size.isNotNull() & (size < min_size))
            | (min_degree.isNotNull() & (degree < min_degree)))


def filter_nodes(requests: DataFrame, nodes: DataFrame, links: DataFrame,
                 n: int = TOP_N) -> DataFrame:
    """For each filter request and view node: is the node hidden by the request's thresholds?

    The answer has one row per (request, node) by definition; the view side is
    bounded by ``n`` and broadcast, the request side streams through.
    """
    view = nodes.select("key", "size").join(out_degree(nodes, links), "key")
    req = requests.where(F.col("action") == "filter").select("request_id", "min_size",
                                                            "min_degree")
    return req.crossJoin(bounded(view, n)).select(
        "request_id", "key",
        _hidden(F.col("size"), F.col("degree"), F.col("min_size"), F.col("min_degree"))
        .alias("hidden"))


def search_nodes(requests: DataFrame, nodes: DataFrame, n: int = TOP_N) -> DataFrame:
    """Matches of each search request: nodes whose lower-cased label contains the lower-cased term."""
    req = (requests.where((F.col("action") == "search") & F.col("term").isNotNull()
                          & (F.length("term") > 0))
           .select("request_id", "session_id", "requested_at", "term",
                   F.lower("term").alias("_q")))
    view = bounded(nodes.select("key", "label", "size", F.lower("label").alias("_l")), n)
    return (req.join(view, F.col("_l").contains(F.col("_q")))
            .select("request_id", "session_id", "requested_at", "term", "key", "size"))


def best_match(matches: DataFrame) -> DataFrame:
    """The largest match of each search request (ties to the smaller key)."""
    best = F.min(F.struct((-F.col("size")).alias("neg"), F.col("key").alias("key")))
    agg = matches.groupBy("request_id").agg(
        best.alias("_b"), F.count(F.lit(1)).alias("n_matches"), F.any_value("term").alias("term"))
    return agg.select(
        "request_id", F.col("_b.key").alias("key"), (-F.col("_b.neg")).alias("size"),
        (F.lower("term") == F.lower(F.col("_b.key"))).alias("exact"), "n_matches")


def ego_links(requests: DataFrame, links: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each focus request on a view node: the links among it and its in- and out-neighbours.

    They are found once for each focused node and then given to its requests.
    """
    focus = (requests.where(F.col("action") == "focus")
             .select("request_id", F.col("term").alias("key"))
             .join(nodes.select("key"), "key", "left_semi"))
    asked, centres = _numbered(focus, "key")
    members = scratch_table(_neighbourhood(centres, links), "view-members")
    return _for_requests(_links_among(members, links), asked)


def _numbered(requests: DataFrame, term: str) -> tuple[DataFrame, DataFrame]:
    """(request_id, group) and (group, ``term``): requests of the same term share a group."""
    groups = checkpointed(number_rows(requests.select(term).distinct(), [term], "group"))
    return requests.join(groups, term).select("request_id", "group").distinct(), groups


def _for_requests(found: DataFrame, asked: DataFrame) -> DataFrame:
    """The links of each group for every request of it."""
    return (found.join(broadcast_if_small(scratch_table(asked, "view-requests")), "group")
            .select("request_id", "source", "target"))


def _neighbourhood(centres: DataFrame, links: DataFrame) -> DataFrame:
    """(group, key) members: each centre and every node linked to or from it."""
    out_n = centres.join(links.select(F.col("source").alias("key"), F.col("target").alias("m")),
                         "key").select("group", F.col("m").alias("key"))
    in_n = centres.join(links.select(F.col("target").alias("key"), F.col("source").alias("m")),
                        "key").select("group", F.col("m").alias("key"))
    return centres.select("group", "key").unionByName(out_n).unionByName(in_n).distinct()


def _links_among(members: DataFrame, links: DataFrame) -> DataFrame:
    """(group, source, target): the links between two members of a group.

    Each node brings the list of its groups to a link, and the groups that both
    ends share are those that hold it, so no (group, link) row is shuffled.
    ``members`` must be a written table.
    """
    of_node = members.groupBy("key").agg(F.collect_set("group").alias("groups"))
    if measured_bytes(members) <= BROADCAST_BYTES:
        of_node = F.broadcast(of_node)
    src, dst = (of_node.select(F.col("key").alias(end), F.col("groups").alias(f"_{end}")) for end in ("source", "target"))
    # Links are few and what comes of them may be much, so they are dealt to all cores.
    spread = links.select("source", "target").repartition(8 * links.sparkSession.sparkContext.defaultParallelism)
    return (spread.join(src, "source").join(dst, "target")
            .select(F.explode(F.array_intersect("_source", "_target")).alias("group"), "source", "target"))


def search_subgraph(matches: DataFrame, best: DataFrame, links: DataFrame) -> DataFrame:
    """Each search request's result view as links.

    Members are the matches plus the best match's neighbours, the latter unless
    the best match is the only match and exact.  Kept links join two matches,
    or touch the best match when its neighbours were added.  Requests that differ
    only in the case of their term have the same view, which is built once.
    """
    matches = matches.withColumn("_q", F.lower("term"))
    asked, terms = _numbered(matches, "_q")
    members = scratch_table(matches.select("_q", "key").distinct().join(terms, "_q").select("group", "key"), "view-members")
    grow = (best.where(~((F.col("n_matches") == 1) & F.col("exact"))).join(asked, "request_id")
            .select("group", "key").distinct())
    ends = links.select("source", "target", F.explode(F.array(
        F.struct(F.col("source").alias("key"), F.col("target").alias("other")),
        F.struct(F.col("target").alias("key"), F.col("source").alias("other")))).alias("e")).select("source", "target", "e.*")
    # Links between two matches are there already.
    touching = (grow.join(ends, "key").join(members.withColumnRenamed("key", "other"), ["group", "other"], "left_anti")
                .select("group", "source", "target"))
    return _for_requests(_links_among(members, links).unionByName(touching), asked)


def latest_filter_per_search(requests: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """For each search request, the thresholds of the same session's latest filter not after it.

    Each session's timeline is cut into chunks of ``chunk_seconds``.  Inside a
    chunk a running ``last(..., ignorenulls)`` carries the filter forward;
    across chunks the same is done over one row per chunk (its last filter, or
    a marker for a chunk with searches), so a session with a huge share of the
    requests is spread over many tasks and no request is paired with every
    earlier one.
    """
    rel = (requests.where(F.col("action").isin("search", "filter"))
           .withColumn("_chunk", F.floor(F.unix_seconds("requested_at") / chunk_seconds)))
    is_filter = F.col("action") == "filter"
    thresholds = F.struct("min_size", "min_degree")
    inside = (Window.partitionBy("session_id", "_chunk").orderBy("requested_at", "request_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    searches = (rel.select("request_id", "session_id", "_chunk", "action",
                           F.last(F.when(is_filter, thresholds), ignorenulls=True)
                           .over(inside).alias("_here"))
                .where(F.col("action") == "search"))
    chunk_last = (rel.where(is_filter).groupBy("session_id", "_chunk")
                  .agg(F.max_by(thresholds, F.struct("requested_at", "request_id")).alias("_cf"))
                  .withColumn("_kind", F.lit(1)))
    marks = (searches.select("session_id", "_chunk").distinct()
             .withColumn("_cf", F.lit(None).cast(chunk_last.schema["_cf"].dataType))
             .withColumn("_kind", F.lit(0)))
    before = (Window.partitionBy("session_id").orderBy("_chunk", "_kind")
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = (chunk_last.unionByName(marks)
               .select("session_id", "_chunk", "_kind",
                       F.last("_cf", ignorenulls=True).over(before).alias("_prev"))
               .where(F.col("_kind") == 0).drop("_kind"))
    joined = searches.join(earlier, ["session_id", "_chunk"], "left")
    chosen = F.coalesce("_here", "_prev")
    return joined.select("request_id", chosen["min_size"].alias("min_size"),
                         chosen["min_degree"].alias("min_degree"))


def autocomplete(requests: DataFrame, matches: DataFrame, nodes: DataFrame,
                 links: DataFrame) -> DataFrame:
    """Matches of each search request that its session's latest filter leaves visible."""
    deg = out_degree(nodes, links).join(nodes.select("key", F.col("size").alias("_size")), "key")
    flt = latest_filter_per_search(requests)
    rows = matches.select("request_id", "key").join(flt, "request_id", "left").join(deg, "key")
    hidden = _hidden(F.col("_size"), F.col("degree"), F.col("min_size"), F.col("min_degree"))
    return rows.where(~hidden).select("request_id", "key")


def refresh_items(held: DataFrame, fresh: DataFrame, keys: list[str], add: bool = True) -> DataFrame:
    """Held view items (nodes or links, told apart by ``keys``) after a fresh snapshot is merged in.

    Items of the snapshot take its attributes (``refreshed``), other held ones
    stay as they are (``stale``), and with ``add`` the snapshot's new items
    follow (``added``).
    """
    attributes = [c for c in fresh.columns if c not in keys]
    old = held.withColumnsRenamed({a: f"_{a}" for a in attributes}).withColumn("_held", F.lit(True))
    merged = old.join(fresh.withColumn("_fresh", F.lit(True)), keys, "full_outer" if add else "left")
    status = (F.when(F.col("_held").isNull(), "added").when(F.col("_fresh").isNull(), "stale").otherwise("refreshed"))
    others = [c for c in held.columns if c not in (*keys, *attributes)]
    return merged.select(*others, *keys, *[F.when(F.col("_fresh"), F.col(a)).otherwise(F.col(f"_{a}")).alias(a)
                                           for a in attributes], status.alias("status"))
