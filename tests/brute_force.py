"""Plain-Python versions of the core steps, written independently of Spark.

They work row by row on pandas frames and serve as the expected results for
the Spark operators on small tables.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

import regex

KEYWORD_TOKEN = regex.compile(r"[\p{L}\p{Nd}_]{2,}")
WORD_TOKEN = regex.compile(r"[\p{L}\p{Nd}_]+")
FIELDS = ["timestamp", "title", "karma", "subreddit", "text", "comments", "link"]


def _int(v, bits):
    if v is None:
        return True, None
    if isinstance(v, bool) or not isinstance(v, int):
        return False, None
    if not -(2 ** (bits - 1)) <= v < 2 ** (bits - 1):
        return False, None
    return True, v


def parse(value):
    """(reason, fields) for one message value."""
    if value is None or value == "":
        return "malformed", None
    try:
        d = json.loads(value)
    except ValueError:
        return "malformed", None
    if not isinstance(d, dict):
        return "malformed", None
    out = {}
    ok, out["timestamp"] = _int(d.get("timestamp"), 64)
    ok2, out["karma"] = _int(d.get("karma"), 32)
    if not (ok and ok2):
        return "malformed", None
    for f in ["title", "subreddit", "text", "link"]:
        out[f] = d.get(f)
    comments = d.get("comments")
    if comments is not None:
        comments = [None if c is None else {"text": c.get("text"), "karma": c.get("karma")}
                    for c in comments]
    out["comments"] = comments
    if out["timestamp"] is None:
        return "missing_timestamp", out
    return None, out


def keyword_tokens(title):
    return KEYWORD_TOKEN.findall(title.lower()) if title else []


def candidates(title, stops):
    return sorted(set(t for t in keyword_tokens(title) if t not in stops))


def embedding(title, vectors):
    vs = [vectors[t] for t in keyword_tokens(title) if t in vectors]
    if not vs:
        return 0, None
    dim = len(vs[0])
    return len(vs), [sum(float(v[i]) for v in vs) / len(vs) for i in range(dim)]


def keywords(title, vectors, stops, top_n=5, min_score=0.35):
    _, emb = embedding(title, vectors)
    if emb is None:
        return []
    en = math.sqrt(sum(x * x for x in emb))
    if en == 0:
        return []
    scored = []
    for t in candidates(title, stops):
        if t not in vectors:
            continue
        v = [float(x) for x in vectors[t]]
        vn = math.sqrt(sum(x * x for x in v))
        if vn == 0:
            continue
        scored.append((-(sum(a * b for a, b in zip(v, emb)) / (vn * en)), t))
    scored.sort()
    return [t for s, t in scored[:top_n] if -s > min_score]


def comment_score(text, lexicon):
    if not text:
        return 0.0
    toks = WORD_TOKEN.findall(text.lower())
    but = toks.index("but") if "but" in toks else -1
    x = 0.0
    for i, t in enumerate(toks):
        entry = lexicon.get(t)
        if entry is None or entry["valence"] is None:
            continue
        v = entry["valence"]
        if i > 0:
            prev = lexicon.get(toks[i - 1])
            if prev is not None and prev["booster"] is not None:
                v += math.copysign(1, entry["valence"]) * prev["booster"] if entry["valence"] else 0
        if any(lexicon.get(toks[j], {}).get("negator") for j in range(max(0, i - 3), i)):
            v *= -0.74
        if but >= 0:
            v *= 0.5 if i < but else (1.5 if i > but else 1.0)
        x += v
    if x != 0:
        x += math.copysign(1, x) * 0.292 * min(text.count("!"), 4)
    return x / math.sqrt(x * x + 15)


def load_lexicon(df):
    out = {}
    for r in df.itertuples():
        out[r.token] = {
            "valence": None if r.valence is None or math.isnan(r.valence) else r.valence,
            "negator": bool(r.negator),
            "booster": None if r.booster is None or math.isnan(r.booster) else r.booster,
        }
    return out


def enrich(messages, vectors, stops, lexicon):
    """Valid posts as dicts with keywords and sentiment."""
    posts = []
    for r in messages.itertuples():
        reason, f = parse(r.value)
        if reason is not None:
            continue
        comments = f["comments"] or []
        scores = [comment_score(c["text"] if c else None, lexicon) for c in comments]
        posts.append({
            "message_id": r.message_id, "batch_id": r.batch_id, **f,
            "keywords": keywords(f["title"], vectors, stops),
            "sentiment": sum(scores) / len(scores) if scores else 0.0,
        })
    return posts


def store_and_edges(posts):
    store = {}
    for p in posts:
        for k in p["keywords"]:
            key = (k, p["timestamp"])
            order = (p["batch_id"], p["message_id"])
            if key not in store or store[key][0] < order:
                store[key] = (order, p)
    vertices = defaultdict(int)
    for (k, _ts) in store:
        vertices[k] += 1
    batches = defaultdict(set)
    for p in posts:
        kws = p["keywords"]
        for x in kws:
            for y in kws:
                if x != y:
                    batches[(x, y)].add(p["batch_id"])
    edges = {k: len(v) for k, v in batches.items()}
    return store, dict(vertices), edges
