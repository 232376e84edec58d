"""Reports over deliveries, the mention store and the graph.

These are plain aggregations, rankings and joins.  Per-group rankings use a
``row_number`` filter, which Spark executes as a group limit on each map task
before the shuffle, so a hot community or keyword ships only its best rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendweave.functions.display import (node_size, sentiment_band, sentiment_color,
                                          sentiment_percent)

DAY = 86400
HOUR = 3600
# Timestamps from here on are in milliseconds.
MILLISECONDS_FROM = 100_000_000_000


def _day(ts):
    return (F.floor(ts / F.lit(DAY)) * F.lit(DAY)).cast("long")


def latest_deliveries(valid: DataFrame) -> DataFrame:
    """The latest delivery of each post (by link) and how often it was delivered."""
    order = F.struct("batch_id", "message_id")
    agg = (valid.where(F.col("link").isNotNull()).groupBy("link").agg(
        F.max_by(F.struct("message_id", "batch_id", "timestamp", "karma", "subreddit"),
                 order).alias("_l"),
        F.min("batch_id").alias("first_batch_id"), F.count(F.lit(1)).alias("deliveries")))
    return agg.select("link", "_l.message_id", "_l.batch_id", "first_batch_id", "deliveries",
                      "_l.timestamp", "_l.karma", "_l.subreddit")


def karma_growth(valid: DataFrame) -> DataFrame:
    """Karma change between the first and the latest delivery of re-delivered posts."""
    order = F.struct("batch_id", "message_id")
    agg = (valid.where(F.col("link").isNotNull()).groupBy("link").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min_by("karma", order).alias("karma_first"),
        F.max_by("karma", order).alias("karma_last")))
    return (agg.where(F.col("deliveries") >= 2)
            .select("link", "deliveries", "karma_first", "karma_last",
                    (F.col("karma_last").cast("long") - F.col("karma_first")).alias("gain")))


def late_arrivals(valid: DataFrame, max_lag: int = DAY) -> DataFrame:
    """Deliveries that arrived more than ``max_lag`` seconds after their post was created."""
    lag = F.unix_seconds(F.col("arrived_at")) - F.col("timestamp")
    return (valid.select("message_id", "link", "timestamp", "arrived_at",
                         lag.alias("lag_seconds"))
            .where(F.col("lag_seconds") > max_lag))


def key_collisions(mention_rows: DataFrame) -> DataFrame:
    """Mention keys shared by several posts, with the link the store keeps."""
    agg = mention_rows.groupBy("keyword", "timestamp").agg(
        F.count_distinct("link").alias("n_links"),
        F.max_by("link", F.struct("batch_id", "message_id")).alias("kept_link"))
    return agg.where(F.col("n_links") > 1)


def edge_excess(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges heavier than the smaller vertex count of their ends."""
    vx = vertices.select(F.col("keyword").alias("keyword_x"), F.col("count").alias("cx"))
    vy = vertices.select(F.col("keyword").alias("keyword_y"), F.col("count").alias("cy"))
    return (edges.join(vx, "keyword_x").join(vy, "keyword_y")
            .select("keyword_x", "keyword_y", "count",
                    F.least("cx", "cy").alias("min_vertex_count"))
            .where(F.col("count") > F.col("min_vertex_count")))


def top_per_group(df: DataFrame, group: list[str], order: list, k: int,
                  rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(w).cast("int"))
            .where(F.col(rank) <= k))


def top_neighbors(edges: DataFrame, k: int = 10) -> DataFrame:
    return top_per_group(edges, ["keyword_x"], [F.desc("count"), F.asc("keyword_y")], k) \
        .select("keyword_x", "keyword_y", "count", "rank")


def community_top_keywords(store: DataFrame, k: int = 10) -> DataFrame:
    counts = store.groupBy("subreddit", "keyword").agg(F.count(F.lit(1)).alias("mentions"))
    return top_per_group(counts, ["subreddit"], [F.desc("mentions"), F.asc("keyword")], k) \
        .select("subreddit", "keyword", "mentions", "rank")


def top_posts(store: DataFrame, k: int = 3) -> DataFrame:
    return top_per_group(store, ["keyword"], [F.desc_nulls_last("karma"), F.asc("timestamp")],
                         k).select("keyword", "rank", "timestamp", "karma", "title", "link")


def cooccurrence_lift(enriched: DataFrame, per_post_edges: DataFrame,
                      min_pairs: int = 3) -> DataFrame:
    """Lift of keyword pairs over distinct posts: n_xy * N / (n_x * n_y)."""
    post_kw = (enriched.where(F.col("link").isNotNull())
               .select("link", F.explode("keywords").alias("keyword")).distinct())
    n_posts = post_kw.select(F.count_distinct("link")).scalar()
    n_kw = post_kw.groupBy("keyword").agg(F.count(F.lit(1)).alias("n"))
    nx = n_kw.select(F.col("keyword").alias("keyword_x"), F.col("n").alias("n_x"))
    ny = n_kw.select(F.col("keyword").alias("keyword_y"), F.col("n").alias("n_y"))
    return (per_post_edges.where(F.col("count") >= min_pairs)
            .select("keyword_x", "keyword_y", F.col("count").alias("n_xy"))
            .join(nx, "keyword_x").join(ny, "keyword_y")
            .select("keyword_x", "keyword_y", "n_xy", "n_x", "n_y",
                    (F.col("n_xy") * n_posts / (F.col("n_x") * F.col("n_y"))).cast("double")
                    .alias("lift")))


def rising(store: DataFrame, as_of: int, min_current: int = 5, k: int = 50) -> DataFrame:
    """Keywords whose last-day mentions grew most against the day before."""
    ts = F.col("timestamp")
    recent = store.where((ts >= as_of - 2 * DAY) & (ts < as_of))
    counts = recent.groupBy("keyword").agg(
        F.count_if(ts >= as_of - DAY).alias("cur"), F.count_if(ts < as_of - DAY).alias("prev"))
    scored = (counts.where(F.col("cur") >= min_current)
              .withColumn("growth", (F.col("cur") + 1) / (F.col("prev") + 1)))
    order = [F.desc("growth"), F.desc("cur"), F.asc("keyword")]
    top = scored.orderBy(*order).limit(k)
    return top.select("keyword", "cur", "prev", "growth",
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def daily_series(store: DataFrame) -> DataFrame:
    return (store.groupBy("keyword", _day(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("mentions"), F.avg("karma").alias("mean_karma")))


def emerging(store: DataFrame, start: int, end: int) -> DataFrame:
    """Keywords by the day of their first stored mention, for first days in [start, end)."""
    agg = store.groupBy("keyword").agg(F.min("timestamp").alias("first_seen"),
                                       F.count(F.lit(1)).alias("total"))
    return (agg.select("keyword", _day(F.col("first_seen")).alias("day"), "first_seen", "total")
            .where((F.col("day") >= start) & (F.col("day") < end)))


def community_daily(deliveries: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Per community and post day: posts (latest deliveries) and their mean sentiment."""
    rows = deliveries.join(sentiment, "message_id", "left")
    return (rows.groupBy("subreddit", _day(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("posts"), F.avg("sentiment").alias("mean_sentiment")))


def windowed_counts(store: DataFrame, first_end: int, last_end: int,
                    width_hours: int = 24) -> DataFrame:
    """Mentions per keyword in trailing windows of ``width_hours`` ending on every hour.

    Mentions are first counted per keyword and hour; each hourly count then
    feeds the ``width_hours`` windows that cover it, so the fan-out applies to
    pre-aggregated rows, not to mentions.
    """
    hourly = (store.groupBy("keyword", F.floor(F.col("timestamp") / HOUR).alias("h"))
              .agg(F.count(F.lit(1)).alias("n")))
    lo, hi = first_end // HOUR, last_end // HOUR
    first = F.greatest(F.col("h") + 1, F.lit(lo))
    last = F.least(F.col("h") + width_hours, F.lit(hi))
    ends = (hourly.where(first <= last)
            .select("keyword", "n", F.explode(F.sequence(first, last)).alias("e")))
    return (ends.groupBy((F.col("e") * HOUR).cast("long").alias("window_end"), "keyword")
            .agg(F.sum("n").cast("long").alias("count")))


def display_attributes(vertices: DataFrame, sentiment: DataFrame) -> DataFrame:
    rows = vertices.join(sentiment, "keyword", "left")
    pct = sentiment_percent(F.col("sentiment"))
    return rows.select("keyword", node_size(F.col("count")).alias("size"), "sentiment",
                       sentiment_color(F.col("sentiment")).alias("color"),
                       pct.alias("percent"), sentiment_band(pct).alias("band"))


def graph_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Edges added, removed or reweighted between two top-graph snapshots."""
    o = old.select("keyword_x", "keyword_y", F.col("count").alias("count_old"))
    n = new.select("keyword_x", "keyword_y", F.col("count").alias("count_new"))
    both = o.join(n, ["keyword_x", "keyword_y"], "full_outer")
    change = (F.when(F.col("count_old").isNull(), "added")
              .when(F.col("count_new").isNull(), "removed")
              .when(F.col("count_old") != F.col("count_new"), "reweighted"))
    return (both.select("keyword_x", "keyword_y", change.alias("change"),
                        F.col("count_old").cast("long").alias("count_old"),
                        F.col("count_new").cast("long").alias("count_new"))
            .where(F.col("change").isNotNull()))


def sentiment_shift(store: DataFrame, as_of: int, min_mentions: int = 3) -> DataFrame:
    """Change of each keyword's mean mention sentiment between the last day and the day before.

    Only keywords with at least ``min_mentions`` stored mentions in each of the
    two days are scored; ``shift`` is the last day's mean minus the previous
    day's, so a negative value flags a keyword turning sour.
    """
    ts = F.col("timestamp")
    recent = store.where((ts >= as_of - 2 * DAY) & (ts < as_of))
    cur = ts >= as_of - DAY
    stats = recent.groupBy("keyword").agg(
        F.count_if(cur).alias("cur_mentions"), F.count_if(~cur).alias("prev_mentions"),
        F.avg(F.when(cur, F.col("sentiment"))).alias("cur_sentiment"),
        F.avg(F.when(~cur, F.col("sentiment"))).alias("prev_sentiment"))
    return (stats.where((F.col("cur_mentions") >= min_mentions)
                        & (F.col("prev_mentions") >= min_mentions))
            .withColumn("shift", F.col("cur_sentiment") - F.col("prev_sentiment")))


def burst_hours(store: DataFrame, min_mentions: int = 3, factor: float = 3.0,
                baseline_hours: int = 24) -> DataFrame:
    """Hours in which a keyword's stored mentions jump against its recent average.

    Mentions are counted per keyword and hour of post time; an hour is a burst
    when it has at least ``min_mentions`` mentions and at least ``factor``
    times the keyword's mean hourly count over the ``baseline_hours`` before it
    (hours without mentions count as zero).  The window runs over hourly counts,
    so a hot keyword's partition holds at most one row per hour.
    """
    hourly = (store.groupBy("keyword", F.floor(F.col("timestamp") / HOUR).alias("h"))
              .agg(F.count(F.lit(1)).alias("mentions")))
    before = Window.partitionBy("keyword").orderBy("h").rangeBetween(-baseline_hours, -1)
    scored = hourly.withColumn(
        "baseline", F.coalesce(F.sum("mentions").over(before), F.lit(0)) / F.lit(baseline_hours))
    return (scored.where((F.col("mentions") >= min_mentions)
                         & (F.col("mentions") >= F.lit(factor) * F.col("baseline")))
            .select("keyword", (F.col("h") * HOUR).cast("long").alias("window_start"),
                    "mentions", "baseline",
                    F.try_divide(F.col("mentions"), F.col("baseline")).alias("ratio")))


def keyword_spread(posts: DataFrame) -> DataFrame:
    """Per keyword, the communities that mention it in the order of their first mention.

    ``posts`` has ``keywords``, ``subreddit``, ``timestamp`` and ``link``.
    Timestamps in milliseconds are brought to seconds; posts without a
    community are left out.
    """
    stamp = F.col("timestamp")
    seconds = F.when(stamp >= MILLISECONDS_FROM, F.call_function("div", stamp, F.lit(1000))).otherwise(stamp)
    first = (posts.where(F.col("subreddit").isNotNull())
             .select(F.explode("keywords").alias("keyword"), "subreddit", seconds.alias("at"), "link")
             .groupBy("keyword", "subreddit")
             .agg(F.min("at").alias("first_at"), F.count_distinct("link").alias("posts")))
    order = Window.partitionBy("keyword").orderBy("first_at", "subreddit")
    return first.select(
        "keyword", "subreddit", "first_at", F.row_number().over(order).cast("int").alias("position"),
        (F.col("first_at") - F.first("first_at").over(order)).alias("lag_seconds"), "posts")


def trending_history(posts: DataFrame, start: int, end: int, n: int) -> DataFrame:
    """The ``n`` most mentioned keywords at each midnight after ``start`` up to ``end``, as known then.

    A stored mention, one per keyword and timestamp, counts from the first
    midnight after its earliest delivery to the last one within a day of its
    timestamp.  ``posts`` has ``keywords``, ``timestamp`` and ``arrived_at``.
    """
    arrived = F.floor(F.unix_seconds("arrived_at") / DAY) * DAY + DAY
    stays = F.floor(F.least("timestamp", F.lit(end)) / DAY) * DAY + DAY
    known = (posts.select(F.explode("keywords").alias("keyword"), "timestamp", "arrived_at")
             .groupBy("keyword", "timestamp").agg(F.min("arrived_at").alias("arrived_at"))
             .select("keyword", F.greatest(arrived, F.lit(start + DAY)).cast("long").alias("first"),
                     F.least(stays, F.lit(end)).cast("long").alias("last")).where("first <= last"))
    counts = (known.select("keyword", F.explode(F.sequence("first", "last", F.lit(DAY).cast("long"))).alias("as_of"))
              .groupBy("as_of", "keyword").agg(F.count(F.lit(1)).alias("count")))
    order = Window.partitionBy("as_of").orderBy(F.desc("count"), F.asc("keyword"))
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
    before = F.lag(F.struct("as_of", "rank")).over(Window.partitionBy("keyword").orderBy("as_of"))
    return (ranked.withColumn("_before", before)
            .select("as_of", "keyword", "count", "rank",
                    F.when(F.col("_before.as_of") == F.col("as_of") - DAY, F.col("_before.rank")).alias("previous_rank")))
