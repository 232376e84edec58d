"""Repair of damaged conversations: the cheapest edits after which users and assistants take turns.

A repaired conversation is empty or has an optional system turn followed by pairs
of a user's and an assistant's turn.  A row is kept, given the role that is due,
or deleted; a turn without text may be inserted anywhere.  The edits come from a
Viterbi search over four states: what may follow the turns written so far.

All rows are numbered in the order of conversations and turns and cut into blocks
of ``BLOCK_ROWS``, so one very long conversation is worked on by many tasks:

1. Backwards, each piece of a conversation starts from a guess of the costs that
   remain after it.  Only differences between the four costs matter for the edits,
   and they soon forget where they started; pieces whose guess was off by more than
   a constant are searched again with their neighbour's costs until none is left.
2. Forwards, each piece follows the remaining costs from the state in which the
   piece before it ends, again from a guess that is mended where it was wrong.  Among
   equally cheap edits the one with the first letter in the alphabet is taken.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendweave.functions.sequence import number_rows
from trendweave.session import scratch_table

BLOCK_ROWS = 4096
RENAME, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
# States: nothing written, after a system turn, after a user's, after an assistant's.
START, LED, ASKED, ANSWERED = range(4)
DUE = (ASKED, ASKED, ANSWERED, ASKED)
ROLE_OF = {ASKED: "user", ANSWERED: "assistant"}
# Costs that remain once all rows are read: missing turns are inserted.
AT_END = (0, 2 * INSERT, INSERT, 0)
# A row is one letter from A to P: four times its role (system, user, assistant, other) plus its fault
# (none, truncated, duplicate, blank).
Costs = tuple[int, int, int, int]


def _options(mark: str, state: int, after: Costs) -> list[tuple[int, str, int]]:
    """Cost, letter and next state of each way to use up a row, in the order of the letters."""
    role, fault = divmod(ord(mark) - ord("A"), 4)
    found = [(DELETE + after[state], "D", state)]
    if fault < 2:
        extra = fault * UNFINISHED
        to = LED if role == 0 and state == START else DUE[state]
        if to == (LED, ASKED, ANSWERED, None)[role]:
            found.append((extra + after[to], "K", to))
        found.append((RENAME + extra + after[DUE[state]], "R", DUE[state]))
    return found


@cache
def costs_before(mark: str, after: Costs) -> tuple[Costs, int]:
    """The costs that remain before a row, less their minimum, and that minimum."""
    own = [min(_options(mark, state, after))[0] for state in range(4)]
    once = [min(own[s], INSERT + own[DUE[s]]) for s in range(4)]
    best = [min(once[s], INSERT + once[DUE[s]]) for s in range(4)]
    least = min(best)
    return tuple(c - least for c in best), least


@cache
def edits_at(mark: str, state: int, after: Costs) -> tuple[str, str, int]:
    """The first of the cheapest edits up to and with a row, the role each one writes, and the state after them.

    The role is ``u`` or ``a``, ``=`` for the row's own and ``-`` for none.
    """
    before, least = costs_before(mark, after)
    letters, roles = "", ""
    while True:
        cost = before[state] + least
        letter, to = next(((x, s) for c, x, s in _options(mark, state, after) if c == cost), ("Z", state))
        if letter > "I" and INSERT + before[DUE[state]] + least == cost:
            letter, to = "I", DUE[state]
        letters += letter
        roles += {"D": "-", "K": "="}.get(letter) or ROLE_OF[to][0]
        state = to
        if letter != "I":
            return letters, roles, state


def edits_at_end(state: int) -> tuple[str, str]:
    """The turns to insert once all rows are read."""
    roles = {START: "", LED: "ua", ASKED: "a", ANSWERED: ""}[state]
    return "I" * len(roles), roles


def _backwards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        before, total = [], []
        for marks, after in zip(rows["marks"], rows["after"], strict=True):
            costs, spent = tuple(map(int, after)), 0
            for mark in reversed(marks):
                costs, least = costs_before(mark, costs)
                spent += least
            before.append(list(costs))
            total.append(spent)
        yield rows.assign(before=before, least=total)


def _forwards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = []
        for marks, after, state, last in zip(rows["marks"], rows["after"], rows["start"], rows["last"], strict=True):
            costs, edits = [tuple(map(int, after))], []
            for mark in reversed(marks[1:]):
                costs.append(costs_before(mark, costs[-1])[0])
            for mark in marks:
                *edit, state = edits_at(mark, state, costs.pop())
                edits.append(edit)
            if last:
                edits.append(edits_at_end(state))
            found.append(("".join(x for x, _ in edits), "".join(x for _, x in edits), state))
        yield rows.assign(**dict(zip(("audit", "roles", "end"), map(list, zip(*found, strict=True)), strict=True)) if found else {"audit": [], "roles": [], "end": []})


def _neighbour(pieces: DataFrame, step: int, value: Column, name: str) -> DataFrame:
    """``pieces`` with ``value`` of the piece ``step`` blocks away in the same conversation as ``name``; null if there is none."""
    near = pieces.select(F.col("conversation").alias("_of"), (F.col("block") - step).alias("_at"), value.alias(name))
    return pieces.join(near, F.col("conversation").eqNullSafe(F.col("_of")) & (F.col("block") == F.col("_at")), "left").drop("_of", "_at")


def _mended(pieces: DataFrame, search: Callable, takes: str, gives: str, step: int) -> DataFrame:
    """Search again the pieces that have not taken what their neighbour gives, until there are none."""
    columns = pieces.columns
    while True:
        given = _neighbour(pieces, step, F.col(gives), "_given")
        wrong = F.col("_given").isNotNull() & (F.col("_given") != F.col(takes))
        again = given.where(wrong).withColumn(takes, F.col("_given")).select(columns)
        if again.isEmpty():
            return pieces
        pieces = scratch_table(given.where(~wrong).select(columns).unionByName(again.mapInPandas(search, pieces.schema)), "conversation-pieces")


def _marked(rows: DataFrame) -> DataFrame:
    """``conversation, seq, turn, role_class, fault`` for each numbered row; the greatest fault counts."""
    first = rows.groupBy("conversation", "role", F.sha2("text", 256)).agg(F.min("seq").alias("seq")).select("seq", F.lit(True).alias("first"))
    known = F.instr(F.lit("sua"), F.substring("role", 1, 1))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(F.col("ending") == "", 3).when(F.col("first").isNull(), 2)
             .when(~F.col("ending").isin(".", "!", "?"), 1).otherwise(0))
    return (rows.select("conversation", "seq", "turn", F.when((F.col("role") == "") | (known == 0), 3).otherwise(known - 1).alias("role_class"), last.alias("ending"))
            .join(first, "seq", "left").select("conversation", "seq", "turn", "role_class", fault.alias("fault")))


def _pieces(marked: DataFrame) -> DataFrame:
    """One row per conversation and block with the letters of its rows, the role before them and whether they are the last."""
    letter = F.char(ord("A") + 4 * F.col("role_class") + F.col("fault"))
    pieces = (marked.groupBy("conversation", F.floor(F.col("seq") / BLOCK_ROWS).alias("block"))
              .agg(F.min("seq").alias("first"), F.sort_array(F.collect_list(F.struct("seq", letter.alias("letter")))).alias("rows"))
              .select("conversation", "block", "first", F.array_join("rows.letter", "").alias("marks")))
    pieces = scratch_table(pieces, "conversation-pieces")
    pieces = _neighbour(pieces, -1, F.substring("marks", -1, 1), "led_by")
    return _neighbour(pieces, 1, F.lit(True), "follows").withColumn("last", F.col("follows").isNull()).drop("follows")


def _edited_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = []
        for conversation, first, audit, roles in zip(rows["conversation"], rows["first"], rows["audit"], rows["roles"], strict=True):
            source = first
            for part, (letter, role) in enumerate(zip(audit, roles, strict=True)):
                if letter != "D":
                    found.append((conversation, first, part, {"u": "user", "a": "assistant"}.get(role), -1 if letter == "I" else source))
                source += letter != "I"
        yield pd.DataFrame(found, columns=["conversation", "first", "part", "new_role", "seq"])


@dataclass
class Repair:
    """``turns``: ``conv_id, place, role, text`` of the repaired conversations, in the order of ``place``.

    ``report``: one row per conversation with the turn numbers missing in it
    (``gaps``), its rows by first fault (``blank``, ``duplicate``, ``truncated``),
    neighbours that do not follow each other (``illegal``), and the ``cost`` and
    letters (``audit``) of its edits: Delete, Insert, Keep, Rename.
    """

    turns: DataFrame
    report: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Repair the conversations in ``turns`` (``conv_id, turn, role, text``).

    Rows are taken by turn (null first), then role and text.  Null roles and texts
    count as empty; rows without ``conv_id`` form one conversation.  A row without
    text and one that repeats an earlier role and text must be deleted; one whose
    text does not end in ``.``, ``!`` or ``?`` costs extra unless deleted.  Roles
    are told by their first letter; any but s, u and a must be renamed or deleted.
    Other columns are ignored, and an empty table gives empty results.
    """
    rows = number_rows(turns.select(
        F.col("conv_id").cast("string").alias("conversation"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]), ["conversation", "turn", "role", "text"])
    marked = scratch_table(_marked(rows), "conversation-marks")

    known = "conversation string, block long, first long, marks string, led_by string, last boolean, after array<int>"
    costs = f"{known}, before array<int>, least long"
    guess = F.array(*[F.lit(c) for c in AT_END]).alias("after")
    pieces = scratch_table(_pieces(marked).select("*", guess).mapInPandas(_backwards, costs), "conversation-pieces")
    pieces = _mended(pieces, _backwards, "after", "before", 1)
    start = F.when(F.col("led_by").isNull(), START).otherwise(ANSWERED).alias("start")
    pieces = scratch_table(pieces.select("*", start).mapInPandas(_forwards, f"{costs}, start int, audit string, roles string, end int"), "conversation-pieces")
    pieces = _mended(pieces, _forwards, "start", "end", -1)

    seen = F.translate(F.concat(F.coalesce("led_by", F.lit("")), "marks"), "ABCDEFGHIJKLMNOP", "ssssuuuuaaaaxxxx")
    legal = F.regexp_count(seen, F.lit("(?=su|ua|au)"))
    edits = pieces.groupBy("conversation").agg(
        F.sum(F.length(seen) - 1 - legal).alias("illegal"),
        F.sum(F.col("least") + F.when(F.col("led_by").isNull(), F.col("before")[START]).otherwise(0)).alias("cost"),
        F.array_join(F.sort_array(F.collect_list(F.struct("block", "audit")))["audit"], "").alias("audit"))
    faults = marked.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == i).alias(name) for i, name in ((3, "blank"), (2, "duplicate"), (1, "truncated"))])
    report = faults.withColumnRenamed("conversation", "_of").join(edits, F.col("_of").eqNullSafe(F.col("conversation"))).select(
        F.col("conversation").cast("long").alias("conv_id"), "gaps", "blank", "duplicate", "truncated",
        F.col("illegal").cast("long").alias("illegal"), "cost", "audit")

    written = pieces.select("conversation", "first", "audit", "roles").mapInPandas(
        _edited_rows, "conversation string, first long, part int, new_role string, seq long")
    repaired = written.join(rows.select("seq", "role", "text"), "seq", "left").select(
        F.col("conversation").cast("long").alias("conv_id"), F.struct("first", "part").alias("place"),
        F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(repaired, report)
