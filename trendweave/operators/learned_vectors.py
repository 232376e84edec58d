"""Vectors for title words that the vector table lacks, learned from the words they share titles with.

A word's vector points where the known words beside it point on average, over all
titles, with rare neighbours counting more, and is as long as they are on average.  Each title is summed once and every word of it
takes the sum less its own part, so no pairs of words are formed.  The sums are
whole numbers (vectors in units of 2**-``BITS``): taking a word's own part away
leaves exactly what the others gave, in whatever order Spark adds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendweave.operators.keywords import vector_dimension
from trendweave.session import scratch_table

BITS = 24


def _length(vector: list[Column]) -> Column:
    return F.sqrt(reduce(lambda a, b: a + b, [v * v for v in vector]))


def learn_vectors(titles: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """``token, posts, vector`` for every token that shares a title with another one that has a vector.

    ``titles`` holds the distinct ``token``s of each ``link``; ``posts`` is the number
    of titles with the token.  A token's own row in ``word_vectors`` plays no part.
    """
    dim = vector_dimension(word_vectors)
    parts = [f"_v{i}" for i in range(dim)]
    counts = scratch_table(titles.groupBy("token").agg(F.count(F.lit(1)).alias("posts")), "token-counts")
    given = word_vectors.where(F.size("vector") == dim).groupBy("token").agg(F.min("vector").alias("vector"))
    values = {p: F.col("vector")[i].cast("double") for i, p in enumerate(parts)}
    summed = values | {"_length": _length(list(values.values())), "_weight": F.lit(1.0)}
    scale = (1 << BITS) / F.sqrt(F.col("posts").cast("double"))
    known = given.join(counts, "token").select("token", *[F.round(v * scale).cast("long").alias(p) for p, v in summed.items()])
    words = titles.select("link", "token").repartition("link").join(known, "token", "left")
    sums = words.groupBy("link").agg(F.count("_weight").alias("_n"), *[F.sum(p).alias(f"_s{p}") for p in summed])
    own = F.when(F.col("_weight").isNotNull(), 1).otherwise(0)
    beside = words.join(sums, "link").where(F.col("_n") > own)
    learned = beside.groupBy("token").agg(*[F.sum(F.col(f"_s{p}") - F.coalesce(p, F.lit(0))).alias(p) for p in summed])
    sums_of = [F.col(p).cast("double") for p in parts]
    scale = F.try_divide(F.try_divide("_length", "_weight"), _length(sums_of))
    vector = F.array(*[F.coalesce(v * scale, F.lit(0.0)) for v in sums_of])
    return learned.join(counts, "token").select("token", "posts", vector.alias("vector"))


def extended_vectors(word_vectors: DataFrame, learned: DataFrame) -> DataFrame:
    """``word_vectors`` unchanged, followed by the learned vectors of tokens it lacks."""
    new = learned.join(word_vectors.select("token"), "token", "left_anti")
    return word_vectors.select("token", "vector").unionByName(
        new.select("token", F.col("vector").cast(word_vectors.schema["vector"].dataType).alias("vector")))
