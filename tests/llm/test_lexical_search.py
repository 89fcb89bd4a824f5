"""Ranked search against scoring every document for every item; the texts are made up for the test."""

import collections
import math
import re

import numpy as np
import pytest

from quotesmith.llm import lexical_search

DOCS, ITEMS = "doc_id long, text string, rank int, ids string", "item_id long, text string, score int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def scored(docs, items, top):
    bags = [(doc_id, collections.Counter(terms(text))) for doc_id, text, *_ in docs]
    bags = [(doc_id, bag, bag.total()) for doc_id, bag in bags if bag]
    n, total = len(bags), sum(size for *_, size in bags)
    holders = collections.Counter(t for _, bag, _ in bags for t in bag)
    rows = collections.Counter()
    for item_id, text in {(i, t) for i, t, *_ in items}:
        found = []
        for doc_id, bag, size in bags:
            m = 75 + 25 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in terms(text) if t in bag)
            if score > 0:
                found.append((-score, doc_id is None, doc_id or 0))
        rows.update((item_id, rank, None if unnamed else doc_id, -score) for rank, (score, unnamed, doc_id) in enumerate(sorted(found)[:top], 1))
    return rows


@pytest.mark.parametrize(("top", "block_bytes"), [(3, 200), (20, 1 << 20)])
def test_ranking_equals_scoring_all_pairs(spark, monkeypatch, top, block_bytes):
    monkeypatch.setattr(lexical_search, "HELD", 50)
    draw = np.random.default_rng(top)
    common = [f"w{n}" for n in range(30)]

    def text(n):
        return " ".join(draw.choice(common, n))

    docs = [(int(n), text(draw.integers(1, 40)), 1, "x") for n in draw.permutation(150)]
    docs += [(200 + n, "W1, w2; the same (copy)!", 1, None) for n in range(40)]
    docs += [(300, None, 1, None), (301, "", 1, None), (302, " ,;", 1, None), (303, "w3 " * 5000, 1, None), (None, "w1 w2 unnamed", 1, None), (None, "w1 w2 unnamed", 1, None), (5, docs[0][1], 1, None)]
    items = [(n, text(12), 0) for n in range(12)] + [(20, "w1 w1 W2 été", 0), (20, "w1 w1 W2 été", 0), (21, None, 0), (22, "", 0), (23, "nowhere", 0), (None, "w4 w5", 0)]
    got = lexical_search.search_documents(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS), top, block_bytes)
    assert collections.Counter(tuple(r) for r in got.collect()) == scored(docs, items, top)


def test_empty_tables_have_no_ranking(spark):
    one = [(1, "w1", 0, "x")]
    for docs, items in (([], [(1, "w1", 0)]), (one, []), ([], [])):
        assert lexical_search.search_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).count() == 0
