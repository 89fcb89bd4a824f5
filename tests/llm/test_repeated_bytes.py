"""Repeated strings just below and above the length that is removed; the texts are made up for the test."""

import collections

import numpy as np
import pyarrow as pa

from quotesmith.llm import repeated_bytes


def letters_from(seed):
    draw = np.random.default_rng(seed)
    return lambda n: "".join(draw.choice(list("abdeilnorstu "), n))


def test_passages_go_from_four_hundred_bytes_on(spark):
    letters = letters_from(11)
    sizes = [380, 399, 400, 401, 450, 2000]
    passages = [letters(n) for n in sizes]
    # marks around the passages differ, so nothing beyond them is shared
    rows = [(10 * copy + n, f"{letters(300)}<{copy}{passage}{copy}>{letters(300)}") for copy in range(3) for n, passage in enumerate(passages)]
    got = {r.document.doc_id: r.n_removed for r in repeated_bytes.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {10 * copy + n: size if size >= 400 else 0 for copy in range(3) for n, size in enumerate(sizes)}


def test_a_part_names_each_stretch_once_however_often_it_occurs():
    letters = letters_from(12)
    passage = letters(600)
    texts = [letters(300) + chr(40 + n) + passage + chr(40 + n) + letters(300) for n in range(50)]  # only the passage is shared
    found = [[] for _ in texts]
    for text, at, first, last, mark in zip(*[a.view(np.int64).tolist() for a in repeated_bytes.anchors([t.encode() for t in texts])], strict=True):
        found[text].append({"print": mark, "at": at, "before": at - first, "more": last - first})
    places = pa.RecordBatch.from_pydict({"id": list(range(50)), "digest": list(range(50)), "text": texts, "anchors": found, "part": [0] * 50})
    rows = pa.Table.from_batches(repeated_bytes._sorted_part(repeated_bytes._contexts([places]))).to_pylist()
    assert max(collections.Counter((r["high"], r["low"]) for r in rows).values()) == 1
    counts = collections.Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    once = {texts[r["id"]][r["first"]:r["end"]] for r in rows if r["copies"] == 1}
    assert once == {stretch for stretch, n in counts.items() if n == 1}
    assert sum(r["first"] is None for r in rows) == sum(n > 1 for n in counts.values()) == 201


def test_frequent_passages_in_several_parts_equal_brute_force(spark):
    letters = letters_from(13)
    passage, tails = letters(500), [letters(450) for _ in range(30)]
    # every text holds the passage; what follows it is shared by two texts, which may be in different parts
    rows = [(n, f"{letters(100)}<{n}{passage}{tails[n % 30]}") for n in range(60)]
    rows += rows[:3] + [(None, rows[5][1]), (None, f"{passage[:450]}!{letters(400)}"), (60, None)]
    counts = collections.Counter(t[i:i + 400] for _, t in rows for i in range(len(t or "") - 399))

    def removed(text):
        return len({at for i in range(len(text) - 399) if counts[text[i:i + 400]] > 1 for at in range(i, i + 400)})

    got = repeated_bytes.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"), bucket=20).collect()
    assert collections.Counter((r.document.doc_id, r.document.text, r.n_removed) for r in got) == collections.Counter((n, t, removed(t or "")) for n, t in rows)
