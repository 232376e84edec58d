import heapq
import random

import pytest

from trendweave.llm import conversation_repair as R
from trendweave.llm.queries import repaired_conversations

BLANKS = " \t\n\x0b\x0c\r"


def cheapest(rows):
    """Cost, letters and turns of the cheapest repair of (role, text, fault) rows, by trying edits in order of cost."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(heap)
        if at == len(rows) and (last == "a" or not out):
            return cost, audit, "\n".join(out)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        due = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 3, audit + "I", at, due[0], (*out, f"{due}:")))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last, out))
            if fault in ("", "truncated"):
                cost += 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + 3, audit + "R", at + 1, due[0], (*out, f"{due}:{text}")))
                if role[:1] == due[0] or (role[:1] == "s" and not out):
                    heapq.heappush(heap, (cost, audit + "K", at + 1, role[0], (*out, f"{role}:{text}")))


def brute(turns):
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in turns))
    marked, seen = [], set()
    for *_, role, text in rows:
        kept = text.strip(BLANKS)
        marked.append((role, text, "blank" if not kept else "duplicate" if (role, text) in seen else "" if kept[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    numbers = {t for known, t, *_ in rows if known}
    faults = [f for _, _, f in marked]
    illegal = sum(x[0][:1] + y[0][:1] not in ("su", "ua", "au") for x, y in zip(marked, marked[1:], strict=False))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, *cheapest(marked))


@pytest.mark.parametrize("block", [2, R.BLOCK_ROWS])
def test_repairs_equal_the_cheapest_ones_found_by_trying(spark, monkeypatch, block):
    """Made-up conversations with every fault; small blocks make most of them span several tasks."""
    monkeypatch.setattr(R, "BLOCK_ROWS", block)
    draw = random.Random(5)
    roles, texts = ["user", "assistant"] * 4 + ["system", "tool", "", None], ["Yes.", "No!", "Why? ", "cut of", "", " \n", None, "a.", "b.", "c."]
    turns = {i: [(draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randrange(1, 12))] for i in range(60)}
    turns |= {None: [(0, "user", "Hi."), (1, "user", "Hi.")], 2 ** 60 + 1: [(i, ("user", "assistant")[i % 2], f"{i}.") for i in range(1, 40)]}
    rows = spark.createDataFrame([(i, *t, 1) for i, ts in turns.items() for t in ts], "conv_id long, turn int, role string, text string, block int")
    repair = R.repair_conversations(rows)
    said = {}
    for r in sorted(repair.turns.collect(), key=lambda r: r.place):
        said.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    got = {r.conv_id: (*r[1:], "\n".join(said.get(r.conv_id, []))) for r in repair.report.collect()}
    assert got == {i: brute(ts) for i, ts in turns.items()}


def test_conversations_without_rows_are_reported_as_empty(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    row = repaired_conversations(turns, spark.range(1).withColumnRenamed("id", "conv_id")).first()
    assert tuple(row) == (0, 0, 0, 0, 0, 0, 0, "", "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855")
