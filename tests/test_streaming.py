"""Streaming jobs against their batch counterparts, across restarts and replays."""

import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from trendweave.plans.inputs import Inputs
from trendweave.sources.tables import read_table
from trendweave.streaming import hourly as H


def _stage(base, folder, slices=4):
    """Write the topic table as several files, one per slice of batch ids, oldest first."""
    import pyarrow.parquet as pq

    table = pq.read_table(f"{base}/post_messages.parquet")
    ids = table.column("batch_id").to_pylist()
    lo, hi = min(ids), max(ids) + 1
    step = (hi - lo + slices - 1) // slices
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(slices):
        keep = [lo + i * step <= b < lo + (i + 1) * step for b in ids]
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.filter(keep), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


def _brute_hourly(spark, base):
    """Plain-Python watermark over batches in ascending order."""
    inp = Inputs(spark, base)
    kw = {r.message_id: list(r.keywords) for r in inp.enriched.select("message_id", "keywords")
          .collect()}
    posts = sorted(inp.valid.select("message_id", "batch_id", "timestamp", "link").collect(),
                   key=lambda r: r.batch_id)
    best, counts, by_batch = None, {}, {}
    for r in posts:
        by_batch.setdefault(r.batch_id, []).append(r)
    for b in sorted(by_batch):
        mark = None if best is None else best - 86400
        for r in by_batch[b]:
            if mark is None or r.timestamp >= mark:
                for k in kw.get(r.message_id, []):
                    links = counts.setdefault((r.timestamp // 3600 * 3600, k), set())
                    if r.link is not None:
                        links.add(r.link)
        best = max([t for t in (best, *(r.timestamp for r in by_batch[b] if r.timestamp < 10 ** 11)) if t is not None], default=None)
    return sorted((h, k, len(v)) for (h, k), v in counts.items())


def test_timestamps_in_milliseconds_never_move_the_watermark(spark, base, scratch):
    """Made-up posts: a batch with nothing but milliseconds, then a post two days late, then one in time; no batch ids."""
    day, now = 86400, 1_772_500_000
    tables = H.HourlyTables(f"{scratch}/ms")
    word = spark.read.parquet(f"{base}/word_vectors.parquet").join(read_table(spark, base, "stop_words"), "token", "left_anti").first().token
    for epoch, at in enumerate([now * 1000, now, now - 2 * day, now - day]):
        rows = [(epoch, None, None, f'{{"timestamp": {at}, "title": "{word}", "link": "{epoch}"}}')]
        batch = spark.createDataFrame(rows, "message_id long, batch_id long, arrived_at timestamp, value string")
        H.hourly_batch(batch, epoch, tables, read_table(spark, base, "word_vectors"), read_table(spark, base, "stop_words"))
    kept = sorted(r.window_start for r in H.hourly_mentions(spark, tables).collect())
    assert kept == [t // 3600 * 3600 for t in (now - day, now, now * 1000)]


def test_late_messages_count_in_hourly_unique_posts(spark, scratch):
    from pyspark.sql.types import StringType, StructField, StructType

    folder, tables = f"{scratch}/late", H.SketchTables(f"{scratch}/late-sketch")
    hours = ["2026-03-05 10:10:00", "2026-03-05 20:00:00", "2026-03-05 10:20:00", "2026-03-04 01:00:00"]
    for i, at in enumerate(hours):
        value = f'{{"timestamp": 1, "subreddit": "c", "link": "{i}"}}'
        (spark.createDataFrame([(str(i), "0", at, value)], StructType([StructField(c, StringType()) for c in ("message_id", "batch_id", "arrived_at", "value")]))
         .selectExpr("cast(message_id as long) message_id", "cast(batch_id as long) batch_id", "cast(arrived_at as timestamp) arrived_at", "value")
         .coalesce(1).write.mode("append").parquet(folder))
    stream = spark.readStream.schema(spark.read.parquet(folder).schema).option("maxFilesPerTrigger", 1).parquet(folder)
    H.start_hourly_unique_posts(stream, tables).awaitTermination()
    got = {str(r.hour_start): r.posts for r in H.hourly_unique_posts(spark, tables).collect()}
    assert got == {"2026-03-05 10:00:00": 2, "2026-03-05 20:00:00": 1, "2026-03-04 01:00:00": 1}
