"""Chat formatting: conversations as packed token sequences that hold shared beginnings once.

Conversations are ordered by their turns, so those with the same first turns lie
next to each other.  Each run of them becomes one sequence, a prefix tree walked
depth first: a turn that several conversations share is emitted once, at the
position that it has in each of them, and every turn carries the intervals of
the sequence that it may attend to, which are its ancestors.

Training on such a sequence gives each conversation the same tokens, positions
and context as if it stood alone.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendweave.llm.common import bound_batches

# A sequence is closed once it holds so many tokens or conversations; shared turns start anew in the next.
SEQUENCE_TOKENS, SEQUENCE_CONVERSATIONS = 1 << 16, 512
OPEN, CLOSE = "<s>", "</s>"
CONTROL = r"</?s>|\[/?INST\]"
LEARNED_ROLE = "assistant"

_TURN = re.compile(rf"(?s){OPEN}([^\n]*)\n(.*?)\n{CLOSE}")
SEQUENCE = ("tokens array<int>, positions array<int>, "
            "turns array<struct<start: int, stop: int, attends: array<int>, learned_start: int, learned_stop: int>>, "
            "conversations array<struct<conv_id: long, last_turn: int>>")


def escape(text: str) -> str:
    """``text`` with a backslash before each control string, and those already there doubled."""
    return re.sub(rf"(\\*)({CONTROL})", lambda m: f"{m[1] * 2}\\{m[2]}", text)


def unescape(text: str) -> str:
    return re.sub(rf"(\\+)({CONTROL})", lambda m: "\\" * (len(m[1]) // 2) + m[2], text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """What stands before the escaped text, that text, and what follows it."""
    return f"{OPEN}{escape(json.dumps(role, ensure_ascii=False)[1:-1])}\n", escape(text), f"\n{CLOSE}"


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted conversation."""
    return [(json.loads(f'"{unescape(role)}"'), unescape(text)) for role, text in _TURN.findall(formatted)]


def code_points(text: str) -> np.ndarray:
    """One token per character, for use without a tokenizer."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.int32)


def _merged(intervals: list[int], start: int, stop: int) -> list[int]:
    """The flat (start, stop) list with one more interval, joined to the last if they touch."""
    return [*intervals[:-1], stop] if intervals and intervals[-1] == start else [*intervals, start, stop]


def _sequences(encode: Callable[[str], np.ndarray]):
    def close(tokens: list, positions: list, turns: list, conversations: list) -> pd.DataFrame:
        joined = [np.concatenate([np.zeros(0, np.int32), *x]) for x in (tokens, positions)]
        return pd.DataFrame({"tokens": [joined[0]], "positions": [joined[1]], "turns": [turns], "conversations": [conversations]})

    def sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, positions, turns, conversations, size = [], [], [], [], 0
        path: list[tuple[tuple[str, str], int, int]] = []  # turn, its number, position after it
        for rows in batches:
            for conv_id, said in zip(rows["conv_id"], rows["turns"], strict=True):
                if size >= SEQUENCE_TOKENS or len(conversations) >= SEQUENCE_CONVERSATIONS:
                    yield close(tokens, positions, turns, conversations)
                    tokens, positions, turns, conversations, size, path = [], [], [], [], 0, []
                said = [(t["role"], t["text"]) for t in said]
                shared = 0
                while shared < min(len(path), len(said)) and path[shared][0] == said[shared]:
                    shared += 1
                del path[shared:]
                for role, text in said[shared:]:
                    parts = [encode(part) for part in format_turn(role, text)]
                    at = path[-1][2] if path else 0
                    before, length = len(parts[0]), sum(map(len, parts))
                    attends = _merged(turns[path[-1][1]]["attends"], turns[path[-1][1]]["start"], turns[path[-1][1]]["stop"]) if path else []
                    learned = len(parts[1]) if role == LEARNED_ROLE else 0
                    turns.append({"start": size, "stop": size + length, "attends": attends,
                                  "learned_start": size + before, "learned_stop": size + before + learned})
                    tokens += parts
                    positions.append(np.arange(at, at + length, dtype=np.int32))
                    size += length
                    path.append(((role, text), len(turns) - 1, at + length))
                conversations.append({"conv_id": None if pd.isna(conv_id) else int(conv_id), "last_turn": path[-1][1]})
        if conversations:
            yield close(tokens, positions, turns, conversations)
    return sequences


def pack_conversations(turns: DataFrame, encode: Callable[[str], np.ndarray] = code_points) -> DataFrame:
    """Packed sequences of all conversations in ``turns`` (``conv_id, turn, role, text``).

    A row has the ``tokens`` and their ``positions``; per turn its place, the
    places it ``attends`` to besides itself (flat start, stop pairs) and the part
    that is learned (the text of the assistant's turns); and for each
    conversation its last turn.  Turns are ordered by number (null first), then
    role and text; repeated rows all count.  Null roles and texts are empty, and
    rows without ``conv_id`` form one conversation.  Other columns are ignored.
    """
    bound_batches(turns.sparkSession)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    whole = (turns.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
             .agg(F.sort_array(F.collect_list(F.struct("turn", role, text))).alias("turns"))
             .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))))
    return (whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
            .select("conv_id", "turns").mapInPandas(_sequences(encode), SEQUENCE))


def _read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = []
        for tokens, turns, conversations in zip(rows["tokens"], rows["turns"], rows["conversations"], strict=True):
            text = lambda start, stop, tokens=tokens: np.asarray(tokens[start:stop], np.int32).tobytes().decode("utf-32-le", "surrogatepass")
            by_stop = sorted((t for t in turns if t["learned_stop"] > t["learned_start"]), key=lambda t: t["start"])
            starts = np.array([t["start"] for t in by_stop])
            for c in conversations:
                last = turns[c["last_turn"]]
                seen = np.array([*last["attends"], last["start"], last["stop"]]).reshape(-1, 2)
                learned = [text(t["learned_start"], t["learned_stop"]) for a, b in seen for t in by_stop[np.searchsorted(starts, a):np.searchsorted(starts, b)]]
                formatted = "".join(text(a, b) for a, b in seen)
                said = parse(formatted)
                found.append((c["conv_id"], len(said), "".join(f"{r}\n{t}\n" for r, t in said), "".join(map(unescape, learned)), len(formatted)))
        yield pd.DataFrame(found, columns=["conv_id", "n_turns", "turns", "learned", "formatted_chars"]).astype({"conv_id": "Int64"})


def read_conversations(sequences: DataFrame) -> DataFrame:
    """``conv_id, n_turns, turns, learned, formatted_chars`` of every conversation, read from packed characters.

    ``turns`` is role and text, a line end after each, and ``learned`` all text under the loss mask.
    A worker takes a few sequences at a time, however many its partition has.
    """
    bound_batches(sequences.sparkSession)
    return sequences.mapInPandas(_read_back, "conv_id long, n_turns long, turns string, learned string, formatted_chars long")
