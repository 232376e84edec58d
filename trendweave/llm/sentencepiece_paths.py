"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

The transducer has three parts, compiled once from a model file: the normaliser
(dummy prefix and visible blanks), one arc per vocabulary piece, and byte pieces
for characters that no piece holds.  A text composed with it is a lattice whose
states are the positions in the text, and the encoding is the path of least
weight in the tropical semiring (weights add along a path, the least wins).

A unigram model weighs an arc by its piece's negative score.  A byte-pair model
has no such weights: there a step from one piece to the next costs nothing if
merging their joint text leaves exactly these two apart, and is impossible
otherwise.  Exactly one path then remains, the one that merging the whole text
gives.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
UNIGRAM = 1
# Kinds of piece in a model file.
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
CACHED_WORDS = 400_000


class Transducer:
    """The compiled model; ``encode`` and ``decode`` are inverse for texts without the blank sign itself."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that keep the text's characters and blanks are supported")
        self.prefix = BLANK if rules.add_dummy_prefix else ""
        self.unigram = proto.trainer_spec.model_type == UNIGRAM
        self.texts = [p.piece for p in proto.pieces]
        self.scores = {p.piece: p.score for p in proto.pieces if p.type in (NORMAL, USER_DEFINED)}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (NORMAL, USER_DEFINED)}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        # Every beginning of a piece, and whether it is a piece itself.
        self.kinds = {p[:n]: False for p in self.ids for n in range(1, len(p))} | dict.fromkeys(self.ids, True)
        # No piece reaches over the start of a word or over a line break, so each stretch between them has its own path.
        whole = any(re.search(f"[^{BLANK}]{BLANK}", p) or "\n" in p for p in self.ids)
        self.stretches = re.compile("(?s).+" if whole else f"\n|{BLANK}*[^{BLANK}\n]+|{BLANK}+")
        self.apart = lru_cache(1 << 19)(self._apart)
        self.known: dict[str, bytes] = {}

    def _apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both texts, best piece first, ends with these two."""
        parts, scores = list(left + right), self.scores
        while len(parts) > 1:
            best = max(((scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores), default=None)
            if best is None:
                break
            at = -best[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts == [left, right]

    def _arcs(self, text: str, i: int) -> list[int]:
        """Where the pieces that start at ``i`` end, shortest first; a character of no piece is an arc of its own."""
        ends, kinds = [], self.kinds
        for j in range(i + 1, len(text) + 1):
            kind = kinds.get(text[i:j])
            if kind is None:
                break
            if kind:
                ends.append(j)
        return ends or [i + 1]

    def _least_weight(self, text: str) -> list[str]:
        """The path of a unigram model: the least sum of negative scores, unknown characters last."""
        weights, back = [0.0] + [float("inf")] * len(text), [0] * (len(text) + 1)
        for i in range(len(text)):
            for j in self._arcs(text, i):
                weight = weights[i] - self.scores.get(text[i:j], -1e6)
                if weight < weights[j]:
                    weights[j], back[j] = weight, i
        path, at = [], len(text)
        while at:
            path.append(text[back[at]:at])
            at = back[at]
        return path[::-1]

    def _only_path(self, text: str) -> list[str]:
        """The path of a byte-pair model: the one without an impossible step, sought depth first, longest arcs first.

        Each position has at most one possible path to it, so one that leads nowhere is never tried again.
        """
        n, at, apart = len(text), 0, self.apart
        path, choices, dead = [], [self._arcs(text, 0)], set()
        while at < n:
            ends = choices[-1]
            while ends:
                end = ends.pop()
                piece = text[at:end]
                if end not in dead and (not path or apart(path[-1], piece)):
                    path.append(piece)
                    at = end
                    choices.append(self._arcs(text, at) if at < n else [])
                    break
            else:
                choices.pop()
                dead.add(at)
                at -= len(path.pop())
        return path

    def _shortest(self, text: str) -> bytes:
        """The ids along the path of least weight through the lattice of ``text``, as packed int32."""
        found = array("i")
        for piece in self._least_weight(text) if self.unigram else self._only_path(text):
            if piece in self.ids:
                found.append(self.ids[piece])
            else:
                found.extend([self.bytes.get(b, self.unknown) for b in piece.encode()] if self.bytes else [self.unknown])
        return found.tobytes()

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        known, parts = self.known, []
        for stretch in self.stretches.findall(self.prefix + text.replace(" ", BLANK)):
            ids = known.get(stretch)
            if ids is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                ids = known[stretch] = self._shortest(stretch)
            parts.append(ids)
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        texts, byte_of, parts, raw = self.texts, self.byte_of, [], bytearray()
        for i in ids.tolist():
            if i in byte_of:
                raw.append(byte_of[i])
                continue
            if raw:
                parts.append(raw.decode(errors="replace"))
                raw = bytearray()
            parts.append(texts[i])
        parts.append(raw.decode(errors="replace"))
        return "".join(parts).replace(BLANK, " ")[len(self.prefix):]


@lru_cache(1)
def compiled(model: bytes) -> Transducer:
    return Transducer(model)


def _encode(model: bytes, keep: tuple[str, ...]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model)
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                texts = [t or "" for t in part["text"].to_pylist()]
                ids = [transducer.encode(t) for t in texts]
                exact = [transducer.decode(x) == t for x, t in zip(ids, texts, strict=True)]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
                yield pa.RecordBatch.from_arrays([part["doc_id"], *(part[c] for c in keep), tokens, pa.array(exact)],
                                                 ["doc_id", *keep, "tokens", "exact"])
    return encode


def encode_documents(docs: DataFrame, model_file: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the string columns ``keep``, ``n_tokens, exact, tokens`` for each row of ``docs``.

    ``tokens`` are the piece ids of the whole text, and ``exact`` says whether
    decoding them gives the text back; only a text that holds the blank sign
    U+2581 itself does not.  A null or empty text has no tokens.  The model file
    is read here, on the driver, and sent to the tasks.  Other columns are
    ignored.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        *[F.col(c).cast("string").alias(c) for c in keep])
    kept = "".join(f"`{c}` string, " for c in keep)
    return (texts.mapInArrow(_encode(model, keep), f"doc_id long, {kept}tokens array<int>, exact boolean")
            .select("doc_id", *keep, F.size("tokens").cast("long").alias("n_tokens"), "exact", "tokens"))
