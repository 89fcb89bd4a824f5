"""Removal of repeated passages against a comparison of all windows; the texts are made up for the test."""

import collections

import numpy as np
import pytest

from quotesmith.llm import repeated_passages

SCHEMA = "doc_id long, text string, document int, id string"


def without_repeats(rows, span):
    """For each row: its words, how many go, and the rest."""
    texts = [(doc_id, (text or "").encode().split()) for doc_id, text, *_ in rows]
    place = [(doc_id is None, doc_id or 0) for doc_id, _ in texts]
    first = {}
    for at, (_, words) in sorted(zip(place, texts, strict=True), key=lambda r: r[0]):
        for i in range(len(words) - span + 1):
            first.setdefault(tuple(words[i:i + span]), at)
    found = collections.Counter()
    for at, (doc_id, words) in zip(place, texts, strict=True):
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - span + 1):
            if first[tuple(words[i:i + span])] < at:
                gone[i:i + span] = True
        found[doc_id, len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode()] += 1
    return found


def result(spark, rows, span):
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(4), span)
    return collections.Counter((r.document.doc_id, r.n_words, r.n_removed, r.kept) for r in got.collect())


@pytest.mark.parametrize("span", [6, 50])
def test_removal_equals_comparing_all_windows(spark, span):
    draw = np.random.default_rng(span)

    def prose(n):
        return " ".join(draw.choice(["the", "a", "of", "Ünï", "x", *map(str, range(40))], n))

    passages = [prose(n) for n in (span - 1, span, span + 1, 2 * span, 5 * span)]
    rows = [(int(n), "\n".join([prose(draw.integers(0, 2 * span)), passages[n % 5], prose(draw.integers(0, span)), passages[n * 7 % 5][: n * 9]]), 0, None)
            for n in draw.permutation(60)]
    rows += [(100, None, 1, None), (101, "", 1, None), (102, " \t\n ", 1, None), (103, "the " * 400, 1, "x"), (104, "the " * 300, 1, "x"), (None, passages[4], 1, "x"),
             (None, passages[4] + " more", 1, "x"), (7, passages[3], 1, "x"), (7, passages[3], 1, "x"), (105, prose(9000), 1, "x"), (106, rows[0][1], 2, "copy")]
    assert result(spark, rows, span) == without_repeats(rows, span)


def test_an_empty_table_stays_empty(spark):
    assert result(spark, [], 50) == {}
    assert repeated_passages.last_minima(np.array([3, 1, 1, 2, 0, 5]), 3).tolist() == [2, 2, 4, 4]
