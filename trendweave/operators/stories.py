"""Stories: posts of any community that are about the same thing at about the same time.

Two posts tell the same story if they share ``SHARED`` keywords and are at most
``GAP`` seconds apart, or if a chain of such posts connects them.  No pair of
posts is ever formed.  A post joins one *cell* for each choice of ``SHARED`` of its
keywords and the time slot of ``GAP`` seconds that it falls in.  All posts of a
cell belong together, two neighbouring slots do if the last post of one and the
first of the other are close enough, and the cells of one post connect what they
hold.  A cell is one row however many posts are in it, so the search for connected
cells does not grow with the size of a story.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendweave.operators.analytics import MILLISECONDS_FROM
from trendweave.operators.graph_algorithms import connected_components
from trendweave.session import scratch_table

SHARED = 4
GAP = 6 * 3600


def post_time(timestamp: Column) -> Column:
    """``timestamp`` in seconds; the largest values are in milliseconds."""
    return F.when(timestamp >= MILLISECONDS_FROM, ((timestamp - F.pmod(timestamp, F.lit(1000))) / 1000).cast("long")).otherwise(timestamp)


def _choices(keywords: Column, size: int) -> Column:
    """Every choice of ``size`` of a post's few ``keywords``, each as one string in sorted order."""
    words = F.array_sort(F.array_distinct(keywords))
    masks = F.filter(F.sequence(F.lit(0), F.pow(F.lit(2), F.size(words)).cast("int") - 1), lambda m: F.bit_count(m) == size)
    return F.transform(masks, lambda m: F.array_join(
        F.filter(words, lambda _, i: m.bitwiseAND(F.pow(F.lit(2), i).cast("int")) != 0), " "))


def _close_slots(cells: DataFrame, gap: int) -> DataFrame:
    """Links between cells of the same words in neighbouring slots whose nearest posts are at most ``gap`` apart."""
    spans = cells.groupBy("words", "slot", "cell").agg(F.min("time").alias("first"), F.max("time").alias("last"))
    before = Window.partitionBy("words").orderBy("slot")
    return (spans.select("cell", "first", F.lag("cell").over(before).alias("_cell"), F.lag("last").over(before).alias("_last"))
            .where(F.col("first") - F.col("_last") <= gap).select(F.col("_cell").alias("keyword_x"), F.col("cell").alias("keyword_y")))


def post_stories(posts: DataFrame, shared: int = SHARED, gap: int = GAP) -> DataFrame:
    """One row per story of two or more ``posts`` (``link, title, timestamp, karma, subreddit, keywords``).

    ``story`` and ``headline`` are the link and title of its earliest post, the
    smaller link on ties.  Each link must occur once.  Posts with fewer than
    ``shared`` keywords or without a timestamp tell no story.
    """
    slot = F.col("time") - F.pmod("time", F.lit(gap))
    timed = posts.where("timestamp is not null").withColumn("time", post_time(F.col("timestamp")))
    told = timed.withColumn("slot", slot).withColumn("choices", _choices(F.col("keywords"), shared)).where(F.size("choices") > 0)
    told = scratch_table(told.withColumn("cells", F.transform("choices", lambda c: F.concat_ws(" ", F.col("slot"), c)))
                         .withColumn("cell", F.col("cells")[0]), "told-posts")
    cells = told.select("time", "slot", F.explode(F.arrays_zip("choices", "cells")).alias("_c")).select(
        "time", "slot", F.col("_c.choices").alias("words"), F.col("_c.cells").alias("cell"))
    same_post = told.select(F.col("cell").alias("keyword_x"), F.explode("cells").alias("keyword_y")).where("keyword_x != keyword_y").distinct()
    found = connected_components(cells.select(F.col("cell").alias("node")).distinct(), same_post.unionByName(_close_slots(cells, gap)))
    earliest = F.min_by(F.struct("link", "title"), F.struct("time", "link"))
    return (told.join(found.select(F.col("keyword").alias("cell"), "component"), "cell").groupBy("component")
            .agg(earliest.alias("_e"), F.count(F.lit(1)).alias("posts"), F.count_distinct("subreddit").alias("communities"),
                 F.min("time").alias("first_at"), F.max("time").alias("last_at"),
                 F.sum(F.coalesce(F.col("karma").cast("long"), F.lit(0))).alias("karma"))
            .where("posts >= 2")
            .select(F.col("_e.link").alias("story"), F.col("_e.title").alias("headline"), "posts", "communities", "first_at", "last_at", "karma"))
