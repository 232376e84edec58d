"""Alignment of two tokenizers' tokens over the bytes of the same text.

A text is cut at single blanks after a character that is no white space.  Neither
tokenizer joins across such a place, so the tokens of the parts are the tokens of
the text, and every distinct part of a run of texts is tokenised and aligned once.

All tokens of a run lie on one line of bytes.  Sorted by start, a new group opens
where a token starts at or after the greatest end so far: up to there, both
tokenizers have ended a token at the same byte.  Tokens that end together are
linked.  The shorter of two linked tokens is a suffix of the longer, so there are
at most as many different links as the two vocabularies have bytes, however large
the corpus is, and their counts can be broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trendweave.llm.common import bound_batches
from trendweave.llm.texthash import from_planes, planes

CUT = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
RUN_CHARS = 3 << 19
TOKENISED_AT_ONCE = 4096
LINK_ROWS = 256
BLANK = "▁"
# What follows a token's id in the written groups: a token of the same side, the other side, another group, the end.
MARKS = (",", "|", ";", "\n")


def byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else the next one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteLevel:
    """A byte-level tokenizer from its JSON; control strings in a text are ordinary text."""

    def __init__(self, model: bytes):
        self.tokenizer = Tokenizer.from_str(model.decode())
        self.tokenizer.encode_special_tokens = True
        codes, vocabulary = byte_characters(), self.tokenizer.get_vocab()
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(codes[c] for c in token) if all(c in codes for c in token) else token.encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)]


class Pieces:
    """A SentencePiece model that puts a blank before every text."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        names = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        if any(BLANK in name.lstrip(BLANK) for name in names):
            raise ValueError("the model has pieces that go on after a blank; its texts cannot be cut into words")
        self.bytes = [bytes([int(name[3:5], 16)]) if self.processor.is_byte(i) else name.replace(BLANK, " ").encode()
                      for i, name in enumerate(names)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


class _Side:
    """One tokenizer with the byte length of each token and its id written with each mark."""

    def __init__(self, tokenizer: ByteLevel | Pieces):
        self.tokenizer = tokenizer
        self.lengths = np.array([len(b) for b in tokenizer.bytes])
        self.written = [f"{i}{mark}" for mark in MARKS for i in range(len(tokenizer.bytes))]

    def tokens(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all parts, their number per part, and which parts the tokens give back byte for byte."""
        ids, counts, exact = [], [], []
        for at in range(0, len(parts), TOKENISED_AT_ONCE):
            some = parts[at:at + TOKENISED_AT_ONCE]
            found = self.tokenizer.encode(some)
            n = np.fromiter(map(len, found), np.int64)
            flat = list(chain.from_iterable(found))
            ids.append(np.array(flat, np.int32))
            counts.append(n)
            exact.append(self._exact(some, found, flat, ids[-1], n))
        return np.concatenate([np.zeros(0, np.int32), *ids]), np.concatenate([np.zeros(0, np.int64), *counts]), np.concatenate([np.zeros(0, bool), *exact])

    def _exact(self, parts: list[str], found: list[list[int]], flat: list[int], ids: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Which parts are given back; all are if the bytes are the same in a row and end at the same places."""
        token_bytes = self.tokenizer.bytes
        if b"".join(map(token_bytes.__getitem__, flat)) == (" " + " ".join(parts)).encode():
            ends = np.r_[0, np.cumsum(self.lengths[ids])][np.cumsum(n)]
            if np.array_equal(ends, np.cumsum([len(p.encode()) + 1 for p in parts])):
                return np.ones(len(parts), bool)
        return np.array([b"".join(map(token_bytes.__getitem__, x)) == f" {part}".encode() for x, part in zip(found, parts, strict=True)], bool)


@lru_cache(1)
def _sides(byte_level: bytes, pieces: bytes) -> tuple[_Side, _Side]:
    return _Side(ByteLevel(byte_level)), _Side(Pieces(pieces))


def coalesce(starts: np.ndarray, ends: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of all tokens by group, side and start, and the group of each in that order.

    A group ends where the next token starts at or after the greatest end so far.
    """
    order = np.lexsort((side, starts))
    furthest = np.maximum.accumulate(ends[order])
    group = np.cumsum(np.r_[True, starts[order][1:] >= furthest[:-1]]) - 1 if len(order) else order
    within = np.argsort(2 * group + side[order], kind="stable")
    return order[within], group[within]


class _Aligned:
    """The distinct parts of a run, each with its groups as text, its links and its numbers of tokens."""

    def __init__(self, parts: list[str], sides: tuple[_Side, _Side]):
        (a, n_a, good_a), (b, n_b, good_b) = (s.tokens(parts) for s in sides)
        self.exact = good_a & good_b
        # Parts that either side changes take no part in the alignment.
        a, b = a[np.repeat(self.exact, n_a)], b[np.repeat(self.exact, n_b)]
        n_a, n_b = n_a * self.exact, n_b * self.exact
        ends = [np.cumsum(s.lengths[x]) for s, x in zip(sides, (a, b), strict=True)]
        starts = [e - s.lengths[x] for e, s, x in zip(ends, sides, (a, b), strict=True)]
        side = np.repeat([0, 1], [len(a), len(b)])
        order, group = coalesce(np.concatenate(starts), np.concatenate(ends), side)
        ids, side, part = np.concatenate([a, b])[order], side[order], np.concatenate(
            [np.repeat(np.arange(len(parts)), n) for n in (n_a, n_b)])[order]
        mark = np.where(group[1:] == group[:-1], side[1:] != side[:-1], 2)
        mark = np.r_[np.where(part[1:] == part[:-1], mark, 3), np.full(min(1, len(part)), 3)].astype(np.int64)
        texts = [s.written for s in sides]
        sizes = [len(s.lengths) for s in sides]
        written = "".join([texts[s][i] for s, i in zip(side.tolist(), (ids + mark * np.take(sizes, side)).tolist(), strict=True)])
        self.groups = np.full(len(parts), "", object)
        self.groups[self.exact] = written.split("\n")[:-1]
        _, x, y = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        self.links = a[x].astype(np.int64) << 32 | b[y]
        self.n_links = np.bincount(np.repeat(np.arange(len(parts)), n_a)[x], minlength=len(parts))
        self.first_link = np.cumsum(self.n_links) - self.n_links
        opens = np.r_[True, group[1:] != group[:-1]] if len(group) else np.zeros(0, bool)
        self.counts = {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(part[opens], minlength=len(parts))}

    def row(self, doc_id: int | None, parts: np.ndarray) -> tuple:
        if not len(parts) or not self.exact[parts].all():
            return doc_id, 0, 0, 0, "", b""
        n = self.n_links[parts]
        places = np.arange(n.sum()) + np.repeat(self.first_link[parts] - np.cumsum(n) + n, n)
        return (doc_id, *(int(c[parts].sum()) for c in self.counts.values()), ";".join(self.groups[parts]), planes(self.links[places]))


def _stretches(text: str) -> Iterator[str]:
    """The text in stretches of bounded length that end at cuts."""
    at = 0
    while at < len(text):
        cut = CUT.search(text, at + RUN_CHARS)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end + 1


_COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "groups", "links")
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                     ("groups", pa.string()), ("links", pa.binary())])


def _align(byte_level: bytes, pieces: bytes):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _sides(byte_level, pieces)
        number: dict[str, int] = {}
        rows, size = [], 0

        def aligned() -> pa.RecordBatch:
            done = _Aligned(list(number), sides)
            found = [done.row(*row) for row in rows]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), _SCHEMA, strict=True)], schema=_SCHEMA)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                text = text.as_py() or ""
                parts = [np.array([number.setdefault(p, len(number)) for p in CUT.split(s)], np.int32) for s in _stretches(text)]
                rows.append((doc_id, np.concatenate([np.zeros(0, np.int32), *parts])))
                size += len(text)
                if size >= RUN_CHARS:
                    yield aligned()
                    number, rows, size = {}, [], 0
        if rows:
            yield aligned()
    return align


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, groups, links`` for each row of ``docs``.

    Side a is the byte-level tokenizer of ``byte_level_file`` over a blank and the
    text, side b the SentencePiece model of ``piece_file``, which puts that blank
    itself.  ``groups`` writes the ids of both sides, as in ``a1,a2|b1;a3|b2,b3``;
    ``links`` holds the pairs of tokens that end at the same byte.  A text that is
    null or empty, or that one side's tokens do not give back byte for byte, has
    no tokens.  Repeated rows each get a row.  Other columns are ignored.  Both
    files are read here, on the driver, and sent to the tasks.
    """
    bound_batches(docs.sparkSession)
    models = []
    for name in (byte_level_file, piece_file):
        with open(name, "rb") as f:
            models.append(f.read())
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(_align(*models), "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        for at in range(0, len(batch), LINK_ROWS):
            found = np.concatenate([from_planes(row.as_py(), np.int64) for row in batch["links"][at:at + LINK_ROWS]])
            links, place = np.unique(np.r_[links, found], return_inverse=True)
            counts = np.bincount(place, np.r_[counts, np.ones(len(found), np.int64)], len(links)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(counts)], ["link", "n"])


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, n, best``: how often each pair of ids is linked, and whether no other id is linked with ``b`` more often."""
    counts = aligned.select("links").mapInArrow(_count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    return counts.select(F.shiftright("link", 32).cast("int").alias("a"), F.col("link").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "n",
                         (F.col("n") == F.max("n").over(Window.partitionBy(F.col("link").bitwiseAND(0xFFFFFFFF)))).alias("best"))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` (links that are the best of their b) and ``count_sum`` in place of ``links``.

    ``counts`` comes to the driver and goes to all tasks; its size is bounded by the vocabularies.
    """
    table = counts.select(F.shiftleft(F.col("a").cast("long"), 32).bitwiseOR(F.col("b").cast("long")).alias("link"), "n", "best").toPandas().sort_values("link")
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(table[c].to_numpy() for c in table))
    others = [c for c in aligned.columns if c != "links"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, n, best = shared.value
        for batch in batches:
            rated = []
            for row in batch["links"]:
                place = np.searchsorted(links, from_planes(row.as_py(), np.int64))
                rated.append((len(place), int(best[place].sum()), int(n[place].sum())))
            columns = [pa.array(c, pa.int64()) for c in zip(*rated, strict=True)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), *columns], [*others, "n_links", "n_best", "count_sum"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links")
    return aligned.mapInArrow(rate, f"{kept}, n_links long, n_best long, count_sum long")
