"""Graph algorithms over the full co-occurrence graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.operators import graph_algorithms as GA
from trendweave.plans.inputs import Inputs


def _nodes(inp: Inputs) -> DataFrame:
    return inp.keyword_sets.select(F.explode("keywords").alias("node")).distinct()


def keyword_pagerank(spark: SparkSession, base: str) -> DataFrame:
    """Weighted PageRank of every keyword in the edge list (damping 0.85), ranks summing to 1."""
    return GA.pagerank(Inputs(spark, base).title_edges)


def keyword_components(spark: SparkSession, base: str) -> DataFrame:
    """Connected components of the undirected keyword graph, named by their smallest keyword."""
    inp = Inputs(spark, base)
    return GA.connected_components(_nodes(inp), inp.title_edges)


def keyword_label_propagation(spark: SparkSession, base: str) -> DataFrame:
    """Keyword communities after five synchronous rounds of weighted label propagation."""
    inp = Inputs(spark, base)
    return GA.label_propagation(_nodes(inp), inp.title_edges)


def keyword_triangles(spark: SparkSession, base: str) -> DataFrame:
    """Degree, triangle count and clustering coefficient of every keyword."""
    inp = Inputs(spark, base)
    return GA.triangles(_nodes(inp), inp.title_edges)


def keyword_core_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Core number of every keyword in the undirected co-occurrence graph."""
    inp = Inputs(spark, base)
    return GA.core_numbers(_nodes(inp), inp.title_edges)
