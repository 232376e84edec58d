"""Shared building blocks of the query plans.

``Inputs`` reads the tables of one folder and builds, on first use, the
DataFrames that several queries share: parsed messages, enriched posts, the
mention store, vertices, edges and the top-graph view.  A query takes what it
needs; Catalyst prunes the rest.  Within one query every consumer uses the same
DataFrame object, so Spark can reuse identical shuffle stages.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.operators import edges as E
from trendweave.operators import mentions as M
from trendweave.operators.keywords import title_keywords
from trendweave.operators import topgraph as TG
from trendweave.operators import views as V
from trendweave.sources import messages as MSG
from trendweave.session import checkpointed, scratch_table
from trendweave.sources.tables import read_table


class Inputs:
    """Lazily derived DataFrames over the tables in ``base``."""

    def __init__(self, spark: SparkSession, base: str, messages: DataFrame | None = None):
        self.spark = spark
        self.base = base
        self._messages = messages

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def messages(self) -> DataFrame:
        messages = self._messages if self._messages is not None else self.table("post_messages")
        return messages

    @cached_property
    def word_vectors(self) -> DataFrame:
        return self.table("word_vectors")

    @cached_property
    def stop_words(self) -> DataFrame:
        return self.table("stop_words")

    @cached_property
    def lexicon(self) -> DataFrame:
        return self.table("lexicon")

    @cached_property
    def ui_requests(self) -> DataFrame:
        return self.table("ui_requests")

    @cached_property
    def parsed(self) -> DataFrame:
        return MSG.parse_messages(self.messages)

    @cached_property
    def valid(self) -> DataFrame:
        return MSG.valid_posts(self.parsed)

    @cached_property
    def n_messages(self) -> int:
        """Number of messages, of which the valid posts are a part; a table knows it without being read."""
        return self.messages.count()

    @cached_property
    def titled(self) -> DataFrame:
        """Valid posts with keywords only, for queries that never read comments or sentiment."""
        kept = tuple(c for c in self.valid.columns if c not in ("message_id", "comments", "text"))
        return title_keywords(self.valid, self.word_vectors, self.stop_words, keep=kept, rows=self.n_messages)

    def arrived_before(self, since: int) -> Inputs:
        """The same tables when only messages that arrived before ``since`` (epoch seconds) are known.

        Keywords and sentiment of a post do not depend on other posts, so the
        enriched posts of these inputs serve for both.
        """
        earlier = F.col("arrived_at") < F.timestamp_seconds(F.lit(since))
        inputs = Inputs(self.spark, self.base, messages=self.messages.where(earlier))
        inputs.enriched = self.enriched.where(earlier)
        return inputs

    @cached_property
    def enriched(self) -> DataFrame:
        """Valid posts with keywords and sentiment, written once as a table in the checkpoint folder.

        Mentions, pairs and every count derive from this table, so it is
        computed once per query rather than once per branch of the plan, the
        way the ingest job writes it once for all later jobs.
        """
        enriched = M.enrich_posts(self.valid, self.word_vectors, self.stop_words, self.lexicon)
        return scratch_table(enriched.drop("comments"), "enriched")

    @cached_property
    def mention_rows(self) -> DataFrame:
        return M.keyword_mentions(self.enriched)

    @cached_property
    def store(self) -> DataFrame:
        return M.upsert_mentions(self.mention_rows)

    @cached_property
    def vertices(self) -> DataFrame:
        return M.vertex_counts(self.store)

    @cached_property
    def pairs(self) -> DataFrame:
        return E.keyword_pairs(self.enriched)

    @cached_property
    def edges(self) -> DataFrame:
        return E.edge_counts_per_batch(self.pairs)

    @cached_property
    def keyword_sets(self) -> DataFrame:
        """The keywords of every post, written once, for queries over the graph's shape that never read comments."""
        return scratch_table(self.titled.select("message_id", "batch_id", "link", "keywords"), "keyword-sets")

    @cached_property
    def title_edges(self) -> DataFrame:
        """The edges, written once, for queries that walk them repeatedly."""
        return scratch_table(E.edge_counts_per_batch(E.keyword_pairs(self.keyword_sets)), "edges")

    @cached_property
    def samples(self) -> DataFrame:
        return TG.keyword_sample_posts(self.store)

    @cached_property
    def top_graph(self) -> DataFrame:
        return TG.top_graph(self.vertices, self.edges, self.store)

    @cached_property
    def view(self) -> tuple[DataFrame, DataFrame]:
        """Nodes and links of the top graph as the service holds them, materialised once in the checkpoint folder.

        There are at most n(n-1) links for n top keywords, and every view query
        reads them several times.  Sample posts are kept per keyword: on the links
        they would take a thousand times the space.
        """
        links, profile = TG.top_graph_parts(self.vertices, self.edges, self.store)
        links = checkpointed(links)
        nodes = checkpointed(V.serve_nodes(TG.with_profiles(TG.one_link_each(links), profile)))
        return nodes, V.serve_links(links)
