"""Ingest with hourly retention in one pass, against a plain-Python hour-by-hour replay."""

from collections import defaultdict

import pytest

from tests.conftest import data_dir
from trendweave.operators.continuous import continuous_retention
from trendweave.operators.edges import batch_edges
from trendweave.plans.inputs import Inputs

PERIOD_START = 1772323200
PERIOD_END = 1774915200


def _replay(posts, first_hour, last_hour):
    store, vertices, edges = set(), defaultdict(int), defaultdict(int)
    by_batch = defaultdict(list)
    for p in posts:
        by_batch[p.batch_id].append(p)
    next_hour = first_hour

    def retain(h):
        cutoff = h - 86400
        expired = {k for k in store if k[1] < cutoff}
        store.difference_update(expired)
        dec = defaultdict(int)
        for kw, _ in expired:
            dec[kw] += 1
        dead = set()
        for kw, d in dec.items():
            vertices[kw] -= d
            if vertices[kw] <= 0:
                dead.add(kw)
                del vertices[kw]
        for pair in [e for e in edges if e[0] in dead or e[1] in dead]:
            del edges[pair]

    for b in sorted(by_batch):
        start = PERIOD_START + 300 * b
        while next_hour <= min(start, last_hour):
            retain(next_hour)
            next_hour += 3600
        pairs = set()
        for p in by_batch[b]:
            for kw in p.keywords:
                if (kw, p.timestamp) not in store:
                    store.add((kw, p.timestamp))
                    vertices[kw] += 1
            pairs.update((x, y) for x in p.keywords for y in p.keywords if x != y)
        for pair in pairs:
            edges[pair] += 1
    while next_hour <= last_hour:
        retain(next_hour)
        next_hour += 3600
    return dict(vertices), dict(edges)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_hourly_replay(spark, scale):
    inp = Inputs(spark, data_dir(scale))
    posts = inp.enriched.select("batch_id", "timestamp", "keywords").collect()
    want_v, want_e = _replay(posts, PERIOD_START + 3600, PERIOD_END)
    got = continuous_retention(inp.mention_rows, inp.store, batch_edges(inp.pairs),
                               PERIOD_START, PERIOD_START + 3600, PERIOD_END)
    assert {r.keyword: r["count"] for r in got.vertices.collect()} == want_v
    assert {(r.keyword_x, r.keyword_y): r["count"] for r in got.edges.collect()} == want_e
