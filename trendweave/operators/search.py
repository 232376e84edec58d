"""Full-text search: the posts most relevant to each search request.

Requests with the same words are one query, so a popular term is searched once.  The words of
all queries meet the posts' words in a join; only those found are shuffled, by post, where a post's scores are
summed for each query.  Each task then keeps its best posts of a query before they meet for the final ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendweave.functions.text import keyword_tokens
from trendweave.session import scratch_table

# How quickly repeats of a word stop counting, and how much a post's length counts.
SATURATION = 1.2
LENGTH_SHARE = 0.75
BEST = 10


def search_posts(posts: DataFrame, requests: DataFrame, best: int = BEST) -> DataFrame:
    """``request_id, rank, link, score``: the ``best`` posts with at least one word of each request's ``term``.

    ``posts`` has one row per ``link``, with ``title`` and ``text``.  The score adds up, over the request's words in a post,
    the word's rarity among all posts times its saturating count, lowered in long posts.  Ties go to the smaller link.
    A term that is null or without a word finds nothing.
    """
    words = keyword_tokens(F.concat_ws(" ", "title", "text"))
    posts = scratch_table(posts.select("link", words.alias("words")).select("link", F.size("words").alias("length"), "words"), "post-words")
    total = posts.agg(F.count("*").alias("posts"), F.avg("length").alias("length")).first()
    asked = requests.select("request_id", F.array_sort(F.array_distinct(keyword_tokens(F.col("term")))).alias("words")) \
        .where("size(words) > 0").select("request_id", F.concat_ws(" ", "words").alias("query"))
    query_words = asked.select("query").distinct().select("query", F.explode(F.split("query", " ")).alias("word"))
    # Written first, so that Spark knows their size and leaves the posts' words in place while these are few.
    wanted = scratch_table(query_words.select("word").distinct(), "wanted-words")
    found = (posts.select("link", "length", F.explode("words").alias("word")).join(wanted, "word")
             .repartition("link").groupBy("link", "word").agg(F.count("*").alias("times"), F.first("length").alias("length")))
    found = scratch_table(found, "found-words")
    having = found.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (total.posts - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighted = scratch_table(query_words.join(having, "word").select("query", "word", rarity.alias("rarity")), "weighted-words")
    slowed = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(total.length))
    part = F.col("rarity") * (SATURATION + 1) * F.col("times") / (F.col("times") + slowed)
    scored = (found.repartition("link").join(weighted, "word").groupBy("link", "query")
              .agg(F.round(F.sum(part), 6).alias("score")))
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "link")))
    return asked.join(ranked.where(F.col("rank") <= best), "query").select("request_id", "rank", "link", "score")
