import os

import numpy as np
import pytest
from llm_texts import prose
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trendweave.llm import token_alignment as T

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made-up texts, some of them odd on purpose.
TEXTS = {1: prose(1, 400), 2: prose(1, 400), 3: "  two  blanks \n and\tlines \n\n end ", 4: "</s> <|endoftext|> [INST]", 5: "naïve 日本語 \U0001f600‍ don't",
         6: "blank▁sign", 7: "", 8: None, 9: "\x00 \x1c x", 10: " ", 11: prose(2, 30) + " " + "x" * 5000}


def ends(tokens, pieces):
    return np.cumsum([len(pieces[i]) for i in tokens]).tolist()


def brute(text, a, b):
    """Ids of both sides between the bytes where both end a token, from the whole text at once."""
    tokenizer = Tokenizer.from_file(FILES[0])
    tokenizer.encode_special_tokens = True
    x, y = tokenizer.encode(" " + text, add_special_tokens=False).ids, SentencePieceProcessor(model_file=FILES[1]).encode(text)
    if any(b"".join(side[i] for i in ids) != f" {text}".encode() for side, ids in ((a, x), (b, y))):
        return [], []
    groups, links, start = [], [], 0
    for end in sorted(set(ends(x, a)) & set(ends(y, b))):
        both = [[i for i, e in zip(ids, ends(ids, side), strict=True) if start < e <= end] for ids, side in ((x, a), (y, b))]
        groups.append("|".join(",".join(map(str, ids)) for ids in both))
        links.append((both[0][-1], both[1][-1]))
        start = end
    return groups, links


@pytest.mark.parametrize("run", [40, T.RUN_CHARS])
def test_groups_and_link_counts_equal_those_of_whole_texts(spark, table, monkeypatch, run):
    monkeypatch.setattr(T, "RUN_CHARS", run)
    a, b = (kind(open(f, "rb").read()).bytes for kind, f in zip((T.ByteLevel, T.Pieces), FILES, strict=True))
    want = {i: brute(text, a, b) if text else ([], []) for i, text in TEXTS.items()}
    aligned = T.align_tokens(table(TEXTS), *FILES)
    rows = {r.doc_id: r for r in aligned.collect()}
    assert {i: r.groups for i, r in rows.items()} == {i: ";".join(groups) for i, (groups, _) in want.items()}
    assert want[6] == ([], []) and want[4][0]

    every = [link for _, links in want.values() for link in links]
    counts = {link: every.count(link) for link in set(every)}
    best = {y: max(n for (_, other), n in counts.items() if other == y) for _, y in counts}
    rated = {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in T.rate_links(aligned, T.link_counts(aligned)).collect()}
    assert rated == {i: (len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)) for i, (_, links) in want.items()}


def test_an_empty_table_has_no_links(table):
    aligned = T.align_tokens(table({}), *FILES)
    assert T.link_counts(aligned).collect() == [] and T.rate_links(aligned, T.link_counts(aligned)).collect() == []
