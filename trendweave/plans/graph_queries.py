"""Queries over the mention store and the co-occurrence graph, as (spark, folder) jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendweave.operators import analytics as A
from trendweave.operators import edges as E
from trendweave.operators import mentions as M
from trendweave.operators import similarity as SIM
from trendweave.operators import topgraph as TG
from trendweave.plans.inputs import Inputs
from trendweave.session import scratch_path, scratch_table
from trendweave.sources.tables import read_snapshot, write_snapshot, write_snapshots

# The period the service reports on: 2026-03-01 00:00 to 2026-03-31 00:00 UTC.
PERIOD_START = 1772323200
PERIOD_END = 1774915200
LAST_DAY_START = PERIOD_END - 86400


def keyword_mentions(spark: SparkSession, base: str) -> DataFrame:
    """One mention row per valid post and keyword, with the post's payload and sentiment."""
    return Inputs(spark, base).mention_rows


def upsert_mentions(spark: SparkSession, base: str) -> DataFrame:
    """The mention store: one row per (keyword, timestamp), the latest delivery winning."""
    return Inputs(spark, base).store


def new_mention_keys(spark: SparkSession, base: str) -> DataFrame:
    """Each mention key with the micro-batch that first delivered it."""
    return M.new_mention_keys(Inputs(spark, base).mention_rows)


def vertex_counts(spark: SparkSession, base: str) -> DataFrame:
    """The vertices: stored mentions per keyword."""
    return Inputs(spark, base).vertices


def keyword_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every ordered pair of different keywords of each valid post."""
    return E.keyword_pairs(Inputs(spark, base).titled)


def batch_edges(spark: SparkSession, base: str) -> DataFrame:
    """Keyword pairs de-duplicated within each micro-batch."""
    return E.batch_edges(E.keyword_pairs(Inputs(spark, base).titled))


def edge_counts_per_batch(spark: SparkSession, base: str) -> DataFrame:
    """The edges: each pair weighted by the number of micro-batches carrying it."""
    return E.edge_counts_per_batch(E.keyword_pairs(Inputs(spark, base).titled))


def edge_counts_per_post(spark: SparkSession, base: str) -> DataFrame:
    """Each pair weighted by the number of distinct posts (links) carrying it."""
    return E.edge_counts_per_post(E.keyword_pairs(Inputs(spark, base).titled))


def top_keywords(spark: SparkSession, base: str, n: int = TG.TOP_N) -> DataFrame:
    """The ``n`` most mentioned keywords with their rank: the service's notion of trending."""
    return TG.top_keywords(Inputs(spark, base).vertices, n)


def keyword_sample_posts(spark: SparkSession, base: str) -> DataFrame:
    """Each keyword's six oldest stored mentions, oldest first."""
    return Inputs(spark, base).samples


def keyword_sentiment_mean(spark: SparkSession, base: str) -> DataFrame:
    """Mean sentiment of each keyword's sample posts, as the top graph shows it."""
    return TG.sample_sentiment_mean(Inputs(spark, base).samples)


def keyword_sentiment_fifths(spark: SparkSession, base: str) -> DataFrame:
    """Sum of each keyword's sample sentiment over five, as keyword expansion shows it."""
    return TG.sample_sentiment_fifths(Inputs(spark, base).samples)


def induced_top_edges(spark: SparkSession, base: str, n: int = TG.TOP_N) -> DataFrame:
    """Edges among the top keywords with both ends' vertex counts."""
    inp = Inputs(spark, base)
    return TG.induced_top_edges(inp.edges, TG.top_keywords(inp.vertices, n), n)


def publish_graph_tables(spark: SparkSession, base: str, root: str) -> int:
    """Publish mentions, vertices and edges of all messages as one version under ``root``."""
    inp = Inputs(spark, base)
    mentions = scratch_table(inp.store, "mentions")
    return write_snapshots({"mentions": mentions, "vertices": M.vertex_counts(mentions), "edges": inp.edges}, root)


def refresh_top_graph(spark: SparkSession, base: str, n: int = TG.TOP_N, sample: int = TG.SAMPLE,
                      tables: str | None = None, snapshot_root: str | None = None) -> DataFrame:
    """Replace the top-graph snapshot and return it as read back: edges among the top ``n``
    keywords with counts, sentiment and JSON sample posts for both ends.

    ``tables`` holds the published mentions, vertices and edges; without it they
    are published first.  The snapshot goes to ``snapshot_root``, by default a
    new folder under the checkpoint folder.
    """
    if tables is None:
        tables = scratch_path(spark, "graph")
        publish_graph_tables(spark, base, tables)
    snapshot_root = snapshot_root or scratch_path(spark, "top-graph")
    return read_snapshot(spark, snapshot_root, refresh_top_graph_job(spark, tables, snapshot_root, n, sample))


def publish_top_graph(spark: SparkSession, mentions: DataFrame, vertices: DataFrame,
                      edges: DataFrame, root: str, n: int = TG.TOP_N,
                      sample: int = TG.SAMPLE) -> int:
    """Replace the top-graph snapshot at ``root`` as a whole; returns the committed version."""
    return write_snapshot(TG.top_graph(vertices, edges, mentions, n, sample), root)


def edge_weight_excess(spark: SparkSession, base: str) -> DataFrame:
    """Edges heavier than the smaller vertex count of their ends (re-deliveries counted again)."""
    inp = Inputs(spark, base)
    return A.edge_excess(inp.edges, inp.vertices)


def similar_communities(spark: SparkSession, base: str) -> DataFrame:
    """For each community the ten others that mention the most similar keywords."""
    return SIM.similar_communities(Inputs(spark, base).store)


def top_neighbors_per_keyword(spark: SparkSession, base: str) -> DataFrame:
    """Each keyword's ten strongest co-occurring keywords."""
    return A.top_neighbors(E.edge_counts_per_batch(E.keyword_pairs(Inputs(spark, base).titled)))


def keyword_cooccurrence_lift(spark: SparkSession, base: str) -> DataFrame:
    """Lift of keyword pairs sharing at least three posts."""
    inp = Inputs(spark, base)
    return A.cooccurrence_lift(inp.enriched, E.edge_counts_per_post(inp.pairs))


def community_top_keywords(spark: SparkSession, base: str) -> DataFrame:
    """The ten most mentioned keywords of each community."""
    return A.community_top_keywords(Inputs(spark, base).store)


def top_posts_per_keyword(spark: SparkSession, base: str) -> DataFrame:
    """Each keyword's three highest-karma stored posts."""
    return A.top_posts(Inputs(spark, base).store)


def keyword_daily_series(spark: SparkSession, base: str) -> DataFrame:
    """Stored mentions and mean karma per keyword and UTC day of post time."""
    return A.daily_series(Inputs(spark, base).store)


def daily_trending_history(spark: SparkSession, base: str, n: int = TG.TOP_N, start: int = PERIOD_START,
                           end: int = PERIOD_END) -> DataFrame:
    """What was trending at each midnight of the period, and each keyword's rank the midnight before."""
    return A.trending_history(Inputs(spark, base).titled, start, end, n)


def emerging_keywords(spark: SparkSession, base: str, start: int = PERIOD_START,
                      end: int = PERIOD_END) -> DataFrame:
    """Keywords by the day of their first stored mention, within the reporting period."""
    return A.emerging(Inputs(spark, base).store, start, end)


def rising_keywords(spark: SparkSession, base: str, as_of: int = PERIOD_END) -> DataFrame:
    """The fifty keywords whose mentions grew most in the last day against the day before."""
    return A.rising(Inputs(spark, base).store, as_of)


def windowed_vertex_counts(spark: SparkSession, base: str, first_end: int = PERIOD_START + 3600,
                           last_end: int = PERIOD_END) -> DataFrame:
    """Mentions per keyword in trailing 24-hour windows ending on every hour of the period."""
    return A.windowed_counts(Inputs(spark, base).store, first_end, last_end)


def keyword_display_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Display size, colour, sentiment percentage and band of every keyword."""
    inp = Inputs(spark, base)
    return A.display_attributes(inp.vertices, TG.sample_sentiment_mean(inp.samples))


def top_graph_changes(spark: SparkSession, base: str, since: int = LAST_DAY_START) -> DataFrame:
    """Top graph over messages that arrived before ``since`` against the one over all messages."""
    inp = Inputs(spark, base)
    return A.graph_changes(inp.arrived_before(since).top_graph, inp.top_graph)


def keyword_sentiment_shift(spark: SparkSession, base: str, as_of: int = PERIOD_END) -> DataFrame:
    """Keywords whose mentions turned more negative or positive over the last day."""
    return A.sentiment_shift(Inputs(spark, base).store, as_of)


def refresh_top_graph_job(spark: SparkSession, tables: str, snapshot_root: str,
                          n: int = TG.TOP_N, sample: int = TG.SAMPLE) -> int:
    """The periodic refresh: read the published mentions, vertices and edges, replace the snapshot.

    ``tables`` holds versioned ``mentions``, ``vertices`` and ``edges`` tables
    (as ingest or retention publish them); the new snapshot version becomes
    visible to readers only once it is completely written.
    """
    return publish_top_graph(spark, read_snapshot(spark, tables, part="mentions"),
                             read_snapshot(spark, tables, part="vertices"),
                             read_snapshot(spark, tables, part="edges"), snapshot_root, n, sample)


def keyword_burst_hours(spark: SparkSession, base: str) -> DataFrame:
    """Hours in which a keyword's mentions jump to three times its trailing 24-hour average."""
    return A.burst_hours(Inputs(spark, base).store)
