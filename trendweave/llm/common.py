"""Helpers shared by the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Texts go to Python workers in batches of at most about this many bytes (or one longer text).
ARROW_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Set the session's Arrow batches to ``ARROW_BYTES``, so that a worker's memory does not depend on the length of texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BYTES))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``text_key`` of ``docs``, other columns dropped.

    ``text_key`` tells apart rows that share a ``doc_id`` but not their text, so
    repeated ids never mix; exact repeats of a row share both.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.xxhash64(F.col("text").cast("string")).alias("text_key"))


def bucket_count(size: int, bucket_size: int, least: int = 48) -> int:
    """Hash buckets so that each holds about ``bucket_size`` of ``size`` rows or bytes."""
    return max(least, math.ceil(size / bucket_size))
