import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def table(spark):
    """Documents from a {doc_id: text} dict or (doc_id, text) pairs, with further columns that operators must ignore."""
    def make(rows):
        rows = list(rows.items() if isinstance(rows, dict) else rows)
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        return docs.select("doc_id", "text", F.lit("en").alias("lang"), F.lit(None).cast("string").alias("source"),
                           F.length("text").cast("long").alias("n_chars"), F.lit(1).alias("node"), F.lit(2).alias("words"),
                           F.lit("x").alias("text_key"), F.lit(3).alias("position"), F.lit(4).alias("group"))
    return make
