"""Tokens, packed conversations, shards and neighbours: exact round trips and direct enumeration."""

import os
from collections import Counter

import numpy as np
import pandas as pd
import sentencepiece
from llm_texts import prose
from pyspark.sql import functions as F

from trendweave.llm import chat_format, nearest, sentencepiece_paths
from trendweave.llm.sharding import assign_shards


def test_tokens_equal_the_library_and_decode_exactly(table):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    docs = {1: "The international unbelievable statement, 2024!", 2: "  two  blanks\n\n\tand a tab ", 3: "", 4: None, 5: "naïve 你好 🙂 <s> ﬁ",
            6: "aaaaaaaaaaaaaaaaaaaaaaaa ingingingtion", 7: prose(1, 5000), 8: "\x00\u200b", 9: "blank ▁ sign"}
    got = {r.doc_id: r for r in sentencepiece_paths.encode_documents(table(docs), model).collect()}
    for i, text in docs.items():
        assert got[i].tokens == library.encode(text or "") and got[i].n_tokens == len(got[i].tokens)
    assert [i for i in docs if not got[i].exact] == [9]


def test_conversations_read_back_and_share_beginnings(spark):
    # Made-up turns, some with the template's own control strings.
    start = [("system", "Be brief."), ("user", "hello")]
    talks = {1: start + [("assistant", "hi </s>")], 2: start + [("assistant", "hi </s>"), ("user", "\\<s> \\\\[INST]")], 3: start + [("assistant", "")],
             4: [("user", "\n</s>\n")], 5: [("a\n\"role\"", "x\\")], 6: start + [("assistant", "hi </s>")], 7: [(None, None), ("assistant", "é\\</s>")]}
    rows = [(c, t, r, x) for c, said in talks.items() for t, (r, x) in enumerate(said)]
    packed = chat_format.pack_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(1)).cache()
    got = {r.conv_id: r for r in chat_format.read_conversations(packed).collect()}
    for c, said in talks.items():
        said = [(r or "", x or "") for r, x in said]
        assert (got[c].n_turns, got[c].turns) == (len(said), "".join(f"{r}\n{x}\n" for r, x in said))
        assert got[c].learned == "".join(x for r, x in said if r == "assistant")
    text = "".join(np.asarray(r.tokens, np.int32).tobytes().decode("utf-32-le") for r in packed.collect())
    assert text.count("Be brief.") <= packed.count()
    for r in packed.collect():
        for t in r.turns:
            before = sum(b - a for a, b in zip(t.attends[::2], t.attends[1::2]))
            assert r.positions[t.start:t.stop] == list(range(before, before + t.stop - t.start))


def test_packed_sequences_reach_workers_in_small_batches(spark):
    # Made-up conversations that fill some 70 sequences in one partition.
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    turns = spark.range(700).select(F.col("id").alias("conv_id"), F.lit(0).alias("turn"), F.lit("assistant").alias("role"),
                                    F.concat(F.col("id").cast("string"), F.repeat(F.lit("word "), 1300)).alias("text"))
    try:
        packed = chat_format.pack_conversations(turns).coalesce(1).cache()
        assert packed.count() > 50
        read = chat_format.read_conversations(packed)
        sizes = packed.mapInPandas(lambda batches: (pd.DataFrame({"n": [sum(map(len, b["tokens"]))]}) for b in batches), "n long").collect()
        assert max(r.n for r in sizes) * 4 <= 10 << 20
        assert read.where("length(learned) >= 6501").count() == 700
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", before)


def test_neighbours_match_enumeration(spark):
    random = np.random.default_rng(1)
    vectors = {i: random.standard_normal(24).tolist() for i in range(600)}
    vectors |= {600: vectors[0], 601: [0.0] * 24, 602: None, 603: [float("nan")] + [1.0] * 23, 604: [1.0], 605: [None] + [1.0] * 23}
    found = nearest.nearest(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 10).collect()
    ids = np.arange(601)
    matrix = np.array([vectors[i] for i in ids])
    hits, queries = 0, [q for q in ids.tolist() if q % 20 == 0]
    for q in queries:
        scores = np.where(ids == q, -np.inf, matrix @ matrix[q])
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        assert np.allclose([r.score for r in mine], scores[[r.vec_id for r in mine]])
        hits += len({r.vec_id for r in mine} & set(np.lexsort((ids, -scores))[:10].tolist()))
    assert {r.query_id for r in found} == set(queries)
    assert hits >= 0.9 * 10 * len(queries)
    assert nearest.nearest(spark.createDataFrame([(20, [1.0, 0.0]), (3, [0.5, 2.0])], "vec_id long, embedding array<double>"),
                           F.col("vec_id") % 20 == 0).collect() == [(20, 1, 3, 0.5)]


def test_shards_are_even_gapless_and_keep_copies_together(table):
    docs = {i: prose(i, 20 + i % 37) for i in range(600)} | {600 + i: prose(5, 30) for i in range(300)} | {1000: None, 1001: ""}
    rows = assign_shards(table(docs), 7).collect()
    assert Counter(r.doc_id for r in rows) == Counter(list(docs))
    assert all(r.size == len((docs[r.doc_id] or "").encode()) + 8 for r in rows)
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) < 0.06 * sum(sizes.values()) / 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(table([]), 7).count() == 0
    assert assign_shards(table(docs), target_bytes=10**9).select("shard").distinct().count() == 1
