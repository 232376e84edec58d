"""Retention over the mention store, and the job that applies it to the running graph tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendweave.operators import retention as R
from trendweave.operators.edges import batch_edges
from trendweave.plans.graph_queries import PERIOD_END
from trendweave.plans.inputs import Inputs
from trendweave.session import scratch_path
from trendweave.streaming.graph_tables import GraphTables

AS_OF = PERIOD_END


def expired_mentions(spark: SparkSession, base: str, as_of: int = AS_OF,
                     hours: int = R.HOURS) -> DataFrame:
    """Stored mentions older than the retention cutoff."""
    return R.expired_mentions(Inputs(spark, base).store, as_of, hours)


def expiry_counts(spark: SparkSession, base: str, as_of: int = AS_OF,
                  hours: int = R.HOURS) -> DataFrame:
    """Each keyword's number of expired mentions: its vertex decrement."""
    return R.expiry_counts(R.expired_mentions(Inputs(spark, base).store, as_of, hours))


def retention_dead_keywords(spark: SparkSession, base: str, as_of: int = AS_OF,
                            hours: int = R.HOURS) -> DataFrame:
    """Keywords that retention deletes, with their count before retention."""
    inp = Inputs(spark, base)
    return R.dead_keywords(inp.vertices,
                           R.expiry_counts(R.expired_mentions(inp.store, as_of, hours)))


def purge_expired_mentions(spark: SparkSession, base: str, as_of: int = AS_OF,
                           hours: int = R.HOURS) -> DataFrame:
    """The mention store without its expired rows."""
    return R.purge_expired_mentions(Inputs(spark, base).store, as_of, hours)


def prune_dead_edges(spark: SparkSession, base: str, as_of: int = AS_OF,
                     hours: int = R.HOURS) -> DataFrame:
    """Edges that keep both ends after retention, weights unchanged."""
    inp = Inputs(spark, base)
    return R.apply_retention(inp.store, inp.vertices, inp.edges, as_of, hours).edges


def apply_retention(spark: SparkSession, base: str, as_of: int = AS_OF,
                    hours: int = R.HOURS) -> DataFrame:
    """Fill the running graph tables from the topic, apply retention to them and return the vertices."""
    inp = Inputs(spark, base)
    tables = GraphTables(spark, scratch_path(spark, "retention"))
    tables.add(0, inp.mention_rows, batch_edges(inp.pairs))
    tables.retain(as_of, hours)
    return tables.read("vertices")


def continuous_ingest_with_hourly_retention(spark: SparkSession, base: str,
                                            hours: int = R.HOURS) -> DataFrame:
    """Final mentions, vertices and edges of ingest with hourly retention over the period.

    Returned in one long table: ``table`` names the part ('mentions',
    'vertices' or 'edges'); mentions fill ``keyword`` and ``timestamp``,
    vertices ``keyword`` and ``count``, edges ``keyword``, ``keyword_y`` and
    ``count``.
    """
    from pyspark.sql import functions as F

    from trendweave.operators.continuous import continuous_retention
    from trendweave.plans.graph_queries import PERIOD_START

    inp = Inputs(spark, base)
    result = continuous_retention(inp.mention_rows, inp.store, batch_edges(inp.pairs),
                                  PERIOD_START, PERIOD_START + 3600, PERIOD_END, hours)
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("long")
    return (result.mentions.select(F.lit("mentions").alias("table"), "keyword",
                                   null_s.alias("keyword_y"), "timestamp", null_l.alias("count"))
            .unionByName(result.vertices.select(F.lit("vertices").alias("table"), "keyword",
                                                null_s.alias("keyword_y"),
                                                null_l.alias("timestamp"), "count"))
            .unionByName(result.edges.select(F.lit("edges").alias("table"),
                                             F.col("keyword_x").alias("keyword"), "keyword_y",
                                             null_l.alias("timestamp"), "count")))
