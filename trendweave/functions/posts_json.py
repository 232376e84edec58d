"""Sample posts to and from the JSON text stored in the top-graph snapshot."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendweave.schemas import SAMPLE_POSTS

# NULL fields are written as null, never omitted, so every object has all keys.
JSON_OPTIONS = {"ignoreNullFields": "false"}


def posts_to_json(posts: Column) -> Column:
    return F.to_json(posts, JSON_OPTIONS)


def posts_from_json(text: Column) -> Column:
    return F.from_json(text, SAMPLE_POSTS)
