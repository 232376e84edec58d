"""Hourly streaming reports: keyword mentions under a 24-hour watermark, and posts per community.

``start_hourly_mentions`` keeps, per delivery batch, the greatest post time of
its valid messages (timestamps in milliseconds aside).  A batch's watermark is the greatest of those over all
earlier batches minus the allowed lateness; a message below its batch's
watermark is dropped, every other one is kept as (hour, keyword, link) facts
in the batch's partition.  When the watermark passes the end of an hour, that
hour's distinct-post counts are emitted once.  The watermark follows the
delivery batch ids in the data, so the result does not depend on how many
batches a trigger reads.

``start_hourly_unique_posts`` writes one sketch per micro-batch, community and
arrival hour.  The sketches merge on read, so no message is ever too late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendweave.operators import approx as AP
from trendweave.operators import keywords as K
from trendweave.sources import messages as MSG
from trendweave.sources.tables import read_if_written
from trendweave.streaming.ingest import write_partitions

HOUR = 3600
LATENESS = 86400
# Greater timestamps are in milliseconds; they say nothing about how far the posts have come.
MILLISECONDS_FROM = 100_000_000_000


@dataclass(frozen=True)
class HourlyTables:
    root: str

    @property
    def progress(self) -> str:
        return f"{self.root}/progress"

    @property
    def kept(self) -> str:
        return f"{self.root}/kept"

    @property
    def emitted(self) -> str:
        return f"{self.root}/emitted"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def hourly_batch(batch: DataFrame, epoch_id: int, tables: HourlyTables, word_vectors: DataFrame,
                 stop_words: DataFrame, lateness: int = LATENESS) -> None:
    """Keep, record and emit one micro-batch; its partitions are keyed by ``epoch_id``."""
    spark = batch.sparkSession
    epoch = F.lit(epoch_id).cast("long")
    batch = batch.withColumn("batch_id", F.coalesce("batch_id", epoch))
    valid = MSG.valid_posts(MSG.parse_messages(batch)).persist()
    in_seconds = F.when(F.col("timestamp") < MILLISECONDS_FROM, F.col("timestamp"))
    maxima = valid.groupBy("batch_id").agg(F.max(in_seconds).alias("max_ts")).persist()
    try:
        if maxima.isEmpty():
            return
        before = read_if_written(spark, tables.progress)
        prior = None
        if before is not None:
            prior = before.where(F.col("epoch") < epoch_id).select(F.max("max_ts")).first()[0]
        earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
        marks = maxima.select(
            "batch_id", (F.greatest(F.max("max_ts").over(earlier), F.lit(prior)) - lateness)
            .alias("watermark"))
        in_time = (valid.select("message_id", "batch_id", "timestamp", "link", "title").join(F.broadcast(marks), "batch_id")
                   .where(F.col("watermark").isNull() | (F.col("timestamp") >= F.col("watermark"))))
        rows = K.title_keywords(in_time, word_vectors, stop_words, keep=("batch_id", "timestamp", "link"), rows=valid.count())
        kept = rows.select(
            "batch_id", (F.floor(F.col("timestamp") / HOUR) * HOUR).cast("long")
            .alias("window_start"), F.explode("keywords").alias("keyword"), "link")
        write_partitions(kept.withColumn("epoch", epoch), tables.kept, "epoch")
        write_partitions(maxima.withColumn("epoch", epoch), tables.progress, "epoch")
        newest = maxima.select(F.max("max_ts")).first()[0]
        old_mark = None if prior is None else prior - lateness
        known = [v for v in (prior, newest) if v is not None]
        if not known:
            return
        new_mark = max(known) - lateness
        closing = F.col("window_start") + HOUR <= F.lit(new_mark)
        if old_mark is not None:
            closing = closing & (F.col("window_start") + HOUR > F.lit(old_mark))
        kept_so_far = read_if_written(spark, tables.kept)
        if kept_so_far is None:  # no keyword in any message yet
            return
        done = (kept_so_far.where(closing)
                .groupBy("window_start", "keyword").agg(F.count_distinct("link").alias("posts"))
                .withColumn("epoch", epoch))
        write_partitions(done, tables.emitted, "epoch")
    finally:
        maxima.unpersist()
        valid.unpersist()


def start_hourly_mentions(messages: DataFrame, tables: HourlyTables, word_vectors: DataFrame,
                          stop_words: DataFrame, available_now: bool = True):
    writer = (messages.writeStream
              .foreachBatch(lambda df, eid: hourly_batch(df, eid, tables, word_vectors,
                                                         stop_words))
              .option("checkpointLocation", tables.checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hourly_mentions(spark: SparkSession, tables: HourlyTables) -> DataFrame:
    """All hours over the kept messages: the emitted ones and those still open."""
    return (spark.read.parquet(tables.kept)
            .groupBy("window_start", "keyword").agg(F.count_distinct("link").alias("posts")))


def emitted_hours(spark: SparkSession, tables: HourlyTables) -> DataFrame:
    """Hours emitted so far, each once, with the batch that closed it."""
    return spark.read.parquet(tables.emitted)


@dataclass(frozen=True)
class SketchTables:
    root: str

    @property
    def updates(self) -> str:
        return f"{self.root}/updates"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _write_updates(df: DataFrame, epoch_id: int, tables: SketchTables) -> None:
    write_partitions(df.withColumn("epoch", F.lit(epoch_id).cast("long")), tables.updates,
                      "epoch")


def _write_sketches(messages: DataFrame, epoch_id: int, tables: SketchTables) -> None:
    """Sketch the micro-batch's distinct posts per community and arrival hour."""
    parsed = MSG.parse_messages(messages)
    posts = parsed.where(F.col("reason").isNull() & F.col("link").isNotNull()).select(
        "subreddit", F.date_trunc("hour", "arrived_at").alias("hour_start"), "link")
    _write_updates(AP.distinct_sketches(posts, ["subreddit", "hour_start"], "link"), epoch_id, tables)


def start_hourly_unique_posts(messages: DataFrame, tables: SketchTables, available_now: bool = True):
    """Write sketches of every micro-batch; they merge on read, so a late message counts however late it is."""
    writer = (messages.writeStream
              .foreachBatch(lambda df, eid: _write_sketches(df, eid, tables))
              .option("checkpointLocation", tables.checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hourly_unique_posts(spark: SparkSession, tables: SketchTables) -> DataFrame:
    """The merged sketches of every (community, hour), estimated."""
    return AP.merge_sketches(spark.read.parquet(tables.updates), ["subreddit", "hour_start"], "posts")
