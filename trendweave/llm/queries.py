"""The corpus operators applied to the tables of a folder, as ``(spark, folder)`` functions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.llm import (chat_format, conversation_repair, decontamination, language, main_text, near_copies,
                            nearest, repeated_passages, secret_scan, sentencepiece_paths, sharding, token_alignment, url_filter)
from trendweave.session import scratch_table
from trendweave.sources.tables import read_table

SHARDS = 24
URL_RULES = (url_filter.Rule("block", "net/"), url_filter.Rule("allow", "example.net/en/"),
             url_filter.Rule("block", "example.com/de/"), url_filter.Rule("allow", "org/fr/"))


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_level_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Which documents hold passages of the benchmark items, and how much of each document they are."""
    return decontamination.contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark")).drop("text_key")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to the same text."""
    return sentencepiece_paths.encode_documents(read_table(spark, base, "documents"), piece_model())


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document; a quarter of the documents, picked by checksum, takes no part in training."""
    docs = read_table(spark, base, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Every key-like string in the documents, by digest, with the forest's verdict."""
    return secret_scan.scan(read_table(spark, base, "documents")).select(
        "doc_id", F.sha2("candidate", 256).alias("finding_sha256"), F.length("candidate").alias("length"), "score", "secret")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of every conversation as read back from the packed sequences."""
    packed = scratch_table(chat_format.pack_conversations(turns), "packed-conversations")
    return chat_format.read_conversations(packed).select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong in each of the ``conversations`` (``conv_id``), the edits that repair it and a digest of the result.

    A conversation without rows in ``turns`` needs no edits and is empty.
    """
    repair = conversation_repair.repair_conversations(turns)
    turn = F.concat("role", F.lit(":"), "text")
    digest = (repair.turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", turn.alias("turn"))))["turn"].alias("turns"))
              .select(F.col("conv_id").alias("_of"), F.sha2(F.array_join("turns", "\n"), 256).alias("repaired_sha256")))
    report = repair.report.withColumnRenamed("conv_id", "_id")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return (conversations.select("conv_id").distinct().join(report, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
            .join(digest, F.col("conv_id").eqNullSafe(F.col("_of")), "left")
            .select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest.nearest(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The documents in 24 shards of nearly equal bytes."""
    return sharding.assign_shards(read_table(spark, base, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passage_removal(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what stays."""
    return repeated_passages.removal_report(read_table(spark, base, "documents"))


def near_copy_documents(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies of each document, and whether the document stands for it."""
    return near_copies.near_copy_groups(read_table(spark, base, "documents")).drop("text_key")


def judged_pages(spark: SparkSession, base: str) -> DataFrame:
    """A verdict on each page's url; a page counts as bad if its document is labelled of low quality or toxic."""
    labels = read_table(spark, base, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return url_filter.judge_urls(read_table(spark, base, "pages"), labels, URL_RULES)


def tokenizer_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are in the whole corpus."""
    aligned = token_alignment.align_tokens(read_table(spark, base, "documents"), byte_level_tokenizer(), piece_model())
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = scratch_table(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"), "aligned-tokens")
    return token_alignment.rate_links(aligned, token_alignment.link_counts(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return main_text.extract_main_text(read_table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))
