"""Tokenising text with Spark's JVM regular expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keyword tokens: runs of two or more Unicode letters, decimal digits or underscores.
KEYWORD_TOKEN = r"[\p{L}\p{Nd}_]{2,}"
# Sentiment tokens: runs of one or more Unicode letters, decimal digits or underscores.
WORD_TOKEN = r"[\p{L}\p{Nd}_]+"


def keyword_tokens(text: Column) -> Column:
    """Lower-cased keyword tokens of ``text`` in order, repeats kept; [] for NULL."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(KEYWORD_TOKEN), 0),
                      F.array().cast("array<string>"))


def word_tokens(text: Column) -> Column:
    """Lower-cased word tokens of ``text`` in order, repeats kept; [] for NULL."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(WORD_TOKEN), 0),
                      F.array().cast("array<string>"))


def count_char(text: Column, char: str) -> Column:
    """Occurrences of one character in ``text`` (0 for NULL)."""
    return F.coalesce(F.length(text) - F.length(F.replace(text, F.lit(char), F.lit(""))),
                      F.lit(0))
