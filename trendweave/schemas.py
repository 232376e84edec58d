"""Schemas declared once for the whole package."""

from pyspark.sql import types as T

COMMENT = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("karma", T.IntegerType()),
])

# The post as it travels on the topic, one JSON object per message.
WIRE_POST = T.StructType([
    T.StructField("timestamp", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("karma", T.IntegerType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("comments", T.ArrayType(COMMENT)),
    T.StructField("link", T.StringType()),
])

# One sample post of a keyword, as the top graph and the expansion view carry it.
SAMPLE_POST = T.StructType([
    T.StructField("timestamp", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("karma", T.IntegerType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("sentiment", T.DoubleType()),
])

SAMPLE_POSTS = T.ArrayType(SAMPLE_POST)

# Payload columns of a stored mention, keyed by (keyword, timestamp).
MENTION_PAYLOAD = ["body", "title", "karma", "subreddit", "link", "sentiment"]
MENTION_COLUMNS = ["keyword", "timestamp", *MENTION_PAYLOAD]
