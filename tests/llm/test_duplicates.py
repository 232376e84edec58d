"""Repeated passages and near copies against direct enumeration."""

import re
from itertools import combinations
import pytest
from llm_texts import prose

from trendweave.llm import near_copies
from trendweave.llm.near_copies import near_copy_groups
from trendweave.llm.repeated_passages import remove_repeated_passages

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def expected_kept(rows, length=13):
    words = [(i, SPACE.findall(t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for p in range(len(w) - length + 1):
            key = tuple(w[p:p + length])
            if i is not None:
                first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        dead = {q for p in range(len(w) - length + 1) if i is not None and first[tuple(w[p:p + length])] < i for q in range(p, p + length)}
        out.append((i, len(w), len(dead), " ".join(x for q, x in enumerate(w) if q not in dead)))
    return sorted(out, key=str)


def test_repeated_passages_match_enumeration(table):
    shared, other = prose(1, 40), prose(2, 13)
    rows = [(1, prose(3, 30) + " " + shared), (2, shared + "\n" + prose(4, 20)), (3, f"{other} {prose(5, 9)}\t{other} x {other}"),
            (4, "é " + other), (5, None), (6, ""), (7, " \n "), (8, prose(6, 12)), (9, prose(6, 12)), (10, shared.upper()),
            (11, shared), (11, shared), (None, shared), (12, prose(7, 4000)), (13, "a\u00a0b " + shared.replace(" ", " \r\n"))]
    got = sorted((tuple(r) for r in remove_repeated_passages(table(rows)).collect()), key=str)
    assert got == expected_kept(rows)


def test_no_documents(table):
    assert remove_repeated_passages(table([])).count() == 0
    assert near_copy_groups(table([])).count() == 0


@pytest.mark.parametrize("first_partners", [near_copies.FIRST_PARTNERS, 0])
def test_near_copies_match_enumeration(table, monkeypatch, first_partners):
    """Also without first partners, when every link has to come from comparing full sets inside the blocks."""
    monkeypatch.setattr(near_copies, "FIRST_PARTNERS", first_partners)

    def changed(text, *places):
        words = text.split()
        for p in places:
            words[p] = f"new{p}"
        return " ".join(words)

    base, long = prose(10, 120), prose(11, 900)
    rows = {1: base, 2: changed(base, 60), 3: changed(base, 60, 100), 4: changed(base, 20, 60, 100), 5: changed(base, *range(0, 120, 9)),
            6: base.upper(), 7: long, 8: changed(long, 5, 400), 9: "two words", 10: "Two  WORDS", 11: "", 12: None, 13: "one", 14: " ",
            15: base + " " + prose(12, 60), 16: "One"}
    # A chain in which only neighbours are similar enough, and a crowd of close variants.
    rows |= {20 + i: changed(long, *range(0, 40 * i + 1, 4)) for i in range(6)}
    rows |= {100 + i: changed(base, i, 119 - i) for i in range(40)}
    sets = {}
    for i, text in rows.items():
        w = SPACE.findall((text or "").lower())
        sets[i] = {tuple(w[p:p + 3]) for p in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()}
    group = {i: i for i in rows}
    links = [(a, b) for a, b in combinations(rows, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: tuple(r)[1:4] for r in near_copy_groups(table(rows)).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in rows}


def test_least_agreeing_follows_the_similarity(table):
    assert [near_copies.least_agreeing(near_copies.POSTED, p) for p in (41, 80, 85, 100)] == [0, 9, 11, 24]
    assert [near_copies.least_agreeing(near_copies.COORDINATES, p) for p in (80, 85, 100)] == [127, 139, 192]
    with pytest.raises(ValueError):
        near_copy_groups(table({1: "a b c"}), percent=30)
