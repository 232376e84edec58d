"""Forecasts of how many new posts will mention a keyword on the next day.

The forecast is a weighted mean of the keyword's daily counts, in which a day's
weight falls by a fixed share with each day of age.  Days without a post count
as zero.  It is one aggregation: every daily count goes to each of the forecast
days after it, where counts are summed before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY = 86400
DECAY = 0.8


def forecast_posts(daily: DataFrame, first: int, last: int, decay: float = DECAY) -> DataFrame:
    """``day, keyword, forecast, actual`` for the days ``first`` to ``last`` and all keywords with an earlier post.

    ``daily`` holds ``keyword``, ``day`` (midnight in epoch seconds) and ``posts``.
    A forecast reads only days before its own.
    """
    days = F.sequence(F.greatest(F.lit(first), F.col("day")), F.lit(last), F.lit(DAY))
    spread = (daily.where(F.col("day") <= last).select("keyword", "posts", F.col("day").alias("_from"), F.explode(days).alias("day"))
              .withColumn("age", ((F.col("day") - F.col("_from")) / DAY).cast("int")))
    start = F.broadcast(daily.agg(F.min("day").alias("_start")))
    earlier = F.col("age") > 0
    sums = spread.groupBy("day", "keyword").agg(
        F.sum(F.when(earlier, F.col("posts") * F.pow(F.lit(decay), F.col("age") - 1))).alias("_sum"),
        F.coalesce(F.sum(F.when(~earlier, F.col("posts"))), F.lit(0)).alias("actual"))
    weights = (1 - F.pow(F.lit(decay), (F.col("day") - F.col("_start")) / DAY)) / (1 - decay)
    # Rounding hides the order in which fractions were added.
    return (sums.where("_sum is not null").join(start)
            .select("day", "keyword", F.round(F.col("_sum") / weights, 9).alias("forecast"), "actual"))
