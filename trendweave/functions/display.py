"""Display attributes of graph nodes and links: size, colour and sentiment band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIZE_EXPONENT = 0.8
LINK_COLOR = "#FFFFFF"
POSITIVE_ABOVE = 67
NEGATIVE_BELOW = 33


def node_size(count: Column) -> Column:
    """``count ** 0.8``, with a NULL or zero count taken as 1."""
    c = F.coalesce(F.nullif(count, F.lit(0)), F.lit(1)).cast("double")
    return F.pow(c, F.lit(SIZE_EXPONENT))


def sentiment_color(sentiment: Column) -> Column:
    """``rgb(R, G, 0)`` with t = (s + 1) / 2, R = 255(1 - t), G = 255t truncated, not clamped."""
    t = (F.coalesce(sentiment, F.lit(0.0)) + 1) / 2
    red = (F.lit(255.0) * (1 - t)).cast("long")
    green = (F.lit(255.0) * t).cast("long")
    return F.format_string("rgb(%d, %d, 0)", red, green)


def sentiment_percent(sentiment: Column) -> Column:
    """Sentiment as a 0-100 percentage, halves rounded up."""
    return F.floor((F.coalesce(sentiment, F.lit(0.0)) + 1) * 50 + 0.5).cast("int")


def sentiment_band(percent: Column) -> Column:
    return (F.when(percent > POSITIVE_ABOVE, F.lit("positive"))
            .when(percent < NEGATIVE_BELOW, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def link_label(source: Column, target: Column) -> Column:
    return F.concat_ws("-", source, target)
