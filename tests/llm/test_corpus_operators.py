"""Corpus operators against brute force on small documents made up for the tests, odd rows included."""

import collections
import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quotesmith.llm import (
    decontaminate,
    language_id,
    language_model,
    learning,
    line_dedup,
    line_labels,
    near_duplicates,
    packing,
    quality,
    repeated_bytes,
    secrets,
)
from quotesmith.llm.elias_fano import EliasFano
from quotesmith.llm.suffix_sort import sorted_strings

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: `document` and `lang` clash with names that operators use; the last two rows repeat one document.
SCHEMA = "doc_id long, text string, lang string, document int"


def sentence(seed, words=60):
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("abdeilnorstu"), draw.integers(2, 8))) for _ in range(words))


PASSAGE = sentence(1, 90)
ROWS = [
    (1, f"{sentence(2)}\n{PASSAGE}\n{sentence(3)}", "en", 0), (2, f"{sentence(4)}\n{PASSAGE}\n{sentence(5)}", "en", 0),
    (3, None, None, None), (4, "", "en", 1), (5, "   \n\n ", None, 1), (6, "12 34", "en", 1), (7, "Ünïcode wörds 東京", "de", 1),
    (8, "same line\n" * 400, "de", 1), (None, f"{sentence(6)}\nb\nc\nd", "en", 1), (10, f"x\nb\nc\nd\n{sentence(6)}", "de", 1),
    (11, sentence(7, 3000), "en", 1), (12, sentence(8), "en", 2), (12, sentence(8), "en", 2),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def by_row(df, *columns):
    """Results with the text they belong to, as a multiset."""
    return collections.Counter(tuple(r) for r in df.select("document.doc_id", "document.text", *columns).collect())


def words(text):
    return (text or "").encode().lower().split()


def test_repeated_lines_stand_at_an_earlier_place(docs):
    got = line_dedup.remove_repeated_lines(docs).select("document.doc_id", "text", "n_lines", "n_removed").collect()
    assert len(got) == len(ROWS)
    found = {r.doc_id: r for r in got}
    assert (found[10].n_removed, found[10].text) == (3, f"x\n{sentence(6)}")  # the null id comes first
    assert (found[8].n_lines, found[8].n_removed, found[8].text) == (401, 399, "same line\n")  # and the empty last line
    assert (found[3].text, found[3].n_lines, found[4].text, found[4].n_lines) == (None, 0, "", 1)


def test_short_copies_and_passages_at_the_edges_are_removed(spark):
    texts = ["one", "one", "a\nb", "a\nb", "p\nq\nx", "p\nq\ny", "z\nr\ns", "w\nr\ns", "one\ntwo", "a\n\nk\nl\nm", "a\n\nk\nl\nm"]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert [(r.text, r.n_removed) for r in got.orderBy("document.doc_id").collect()] == [
        ("one", 0), ("", 1), ("a\nb", 0), ("", 2), ("p\nq\nx", 0), ("y", 2), ("z\nr\ns", 0), ("w", 2), ("one\ntwo", 0), ("a\n\nk\nl\nm", 0), ("", 5)]


def test_near_duplicates_equal_brute_force(spark, docs):
    draw = np.random.default_rng(5)
    near = [(100 + i, " ".join(np.where(draw.random(80) < 0.01, "other", np.array(sentence(9, 80).split()))), "en", 0) for i in range(60)]
    got = near_duplicates.near_duplicate_groups(docs.union(spark.createDataFrame(near, SCHEMA)), part_rows=50).collect()
    codes = np.array([int(r.fingerprint, 16) for r in got], np.uint64)
    label = np.arange(len(got))
    for _ in got:
        label = np.array([label[np.bitwise_count(codes ^ c) <= 4].min() for c in codes])
    for n in set(label.tolist()):
        rows = [r for r, own in zip(got, label, strict=True) if own == n]
        assert {r.component_id for r in rows} == {min((r.doc_id for r in rows if r.doc_id is not None), default=None)}
    assert {r.fingerprint for r in got if r.doc_id in (3, 4, 5)} == {"0" * 16}


def test_secrets_equal_plain_search(spark, docs):
    # Credentials made up for the test.
    texts = ["Token = 'abc' secret:abcdef12 é api_key=\"Zz+/_.=-9\"", "AKIA" + "A1" * 8 + " AKIAshort", "x" + "0a" * 12 + "g" + "f" * 23, "password: x token=token:abcdefgh"]
    got = secrets.find_secrets(docs.union(spark.createDataFrame([(50 + n, t, "en", 0) for n, t in enumerate(texts)], SCHEMA))).collect()
    plain = [("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    assert len(got) == len(ROWS) + 4
    for row in got:
        want = sorted((m.start(), n, kind, m.end()) for n, (kind, pattern, group, least) in enumerate(plain)
                      for m in re.finditer(pattern, row.document.text or "") if len(m[group]) >= least)
        assert [tuple(s) for s in row.spans] == want


def test_secrets_of_texts_with_very_many_and_without_ids(spark):
    """The credentials are made up.  The first text's matches fill several blocks exactly, the second's do not."""
    def text(n):
        return "".join(f"é{'x' * (i % 5)} token={i:06d} " for i in range(n))

    texts = [text(3 * secrets.BLOCK), text(20_000), "secret=abcdef", "AKIA" + "B2" * 9, None, ""]
    rows = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    got = {r.document.text: [(s.start, s.kind, s.end) for s in r.spans] for r in secrets.find_secrets(rows).collect()}
    assert got.keys() == set(texts)
    for t in texts[:3]:
        assert got[t] == [(m.start(), "assign", m.end()) for m in re.finditer(r"(token|secret)=\w+", t)]
    assert got[texts[3]] == [(0, "access", 22)] and got[None] == got[""] == []


def test_trigram_queries_follow_from_expressions():
    assert secrets.trigram_query("AKIA[0-9]+") == [frozenset({"aki", "kia"})]
    assert secrets.trigram_query("(abc|xyz)d?") == [frozenset({"abc"}), frozenset({"xyz"})]
    assert secrets.trigram_query("[a-f]+") == secrets.trigram_query("(abc)?") == []


def test_benchmark_passages_equal_brute_force(spark, docs):
    items = [("long", " ".join(PASSAGE.split()[5:40])), ("short", "wörds 東京"), ("none", None), ("blank", "?!"), (None, "same line same")]
    benchmark = spark.createDataFrame(items + items[:1], "item_id string, text string")
    got = decontaminate.mark_benchmark_passages(docs, benchmark).collect()
    assert len(got) == len(ROWS)
    for row in got:
        own, hit, names = decontaminate.words((row.document.text or "").encode()), set(), set()
        for name, text in items:
            theirs = decontaminate.words((text or "").encode())
            span = min(10, len(theirs))
            windows = {tuple(theirs[i:i + span]) for i in range(len(theirs) - span + 1)} if span else set()
            for i in range(len(own) - span + 1):
                if tuple(own[i:i + span]) in windows:
                    hit |= set(range(i, i + span))
                    names |= {name} - {None}
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(names))


def test_packing_is_an_exact_round_trip(docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    pieces = packing.token_pieces(docs, TOKENIZER, length=64)
    got = packing.pack(pieces, size=64, group_pieces=40).collect()
    texts, places = collections.defaultdict(bytes), collections.defaultdict(list)
    for r in sorted((r for r in got if r.doc_id not in (None, 12)), key=lambda r: (r.doc_id, r.piece)):
        texts[r.doc_id] += r.ids
    for doc_id, text, *_ in ROWS:
        if doc_id not in (None, 12):
            assert np.frombuffer(texts[doc_id], "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for filled in places.values():
        ends = np.cumsum([0, *[n for _, n in sorted(filled)]])
        assert [at for at, _ in sorted(filled)] == ends[:-1].tolist() and ends[-1] <= 64


@pytest.mark.parametrize("bucket", [1, 1000])
def test_repeated_bytes_equal_brute_force(docs, bucket):
    got = by_row(repeated_bytes.remove_repeated_bytes(docs, bucket=bucket), F.sha2("kept", 256), "n_removed", "n_spans")
    texts = [(t or "").encode() for _, t, *_ in ROWS]
    counts = collections.Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    want = collections.Counter()
    for (doc_id, text, *_), raw in zip(ROWS, texts, strict=True):
        gone = np.zeros(len(raw) + 1, np.int8)
        for i in range(len(raw) - 399):
            if counts[raw[i:i + 400]] > 1:
                gone[i:i + 400] = 1
        kept = bytes(b for b, g in zip(raw, gone, strict=False) if not g)
        want[doc_id, text, hashlib.sha256(kept).hexdigest(), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum())] += 1
    assert got == want


def test_texts_that_share_an_id_keep_what_occurs_once(spark):
    # Both texts have an anchor at the same place that serves more stretches in one than in the other.
    start, *ends = ("".join(np.random.default_rng(seed).choice(list("abdeilnorstu "), n)) for seed, n in ((59, 200), (1059, 300), (2059, 300)))
    for shared in (None, 1):
        rows = spark.createDataFrame([(shared, start + end) for end in ends], "doc_id long, text string")
        assert [r.n_removed for r in repeated_bytes.remove_repeated_bytes(rows).collect()] == [0, 0]


def test_pieces_without_an_id_are_dealt_to_several_groups(spark):
    pieces = spark.range(400).select(F.lit(None).cast("long").alias("doc_id"), F.lit(0).alias("piece"), F.lit(9).cast("long").alias("length"), F.col("id").alias("ids_crc32"))
    groups = packing.pack(pieces, size=64, group_pieces=40).groupBy(F.shiftright("sequence_id", 32)).count().collect()
    assert len(groups) == 10 and max(r["count"] for r in groups) < 80


def test_strings_are_sorted_with_their_common_prefixes():
    draw = np.random.default_rng(2)
    strings = [bytes(draw.choice(list(b"ab\0"), draw.integers(0, 30)).tolist()) for _ in range(300)]
    groups = draw.integers(0, 3, 300)
    order, shared = sorted_strings(strings, groups)
    assert [(groups[n], strings[n]) for n in order] == sorted(zip(groups, strings, strict=True))
    for i in range(1, 300):
        if groups[order[i]] == groups[order[i - 1]]:
            assert shared[i] == len(os.path.commonprefix([strings[order[i]], strings[order[i - 1]]]))


def test_rising_sequences_round_trip():
    draw = np.random.default_rng(3)
    values = np.sort(draw.integers(0, 1 << 62, 70_000).astype(np.uint64))
    packed = EliasFano(values)
    assert (packed.get(np.arange(len(values))) == values).all()
    place, found = packed.successor(np.concatenate([values[::7], values[::7] + np.uint64(1)]))
    assert found[:10_000].all() and (values[place[:10_000]] == values[::7]).all() and not found[10_000:].any()


@pytest.mark.parametrize("shard_tokens", [200, 1_000_000])
def test_text_scores_equal_plain_counts(docs, shard_tokens):
    train = F.col("doc_id") % 2 == 1
    got = sorted((r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score / r.n_tokens, 2)) for r in language_model.text_scores(docs, train, shard_tokens=shard_tokens).collect())
    texts = [[*words(t), b"\n"] for _, t, *_ in ROWS]
    learnt = [t for t, (doc_id, *_) in zip(texts, ROWS, strict=True) if doc_id and doc_id % 2]
    single = collections.Counter(w for t in learnt for w in t)
    pairs = collections.Counter(p for t in learnt for p in zip([b" ", *t], t, strict=False))
    triples = collections.Counter(p for t in learnt for p in zip([b" ", b" ", *t], [b" ", *t], t, strict=False))
    total, single[b" "] = sum(single.values()), 0
    starts = pairs[b" ", b" "] = len(learnt)  # a text's start comes before its first word, after another start
    chance = {w: (single[w] + 0.1) / (total + 0.1 * len(single)) for t in texts for w in t}  # the start's place stands for all new words

    def probability(u, v, w):
        weight = 5 / ((single[v] or 100) + 50)
        return (triples[u, v, w] + weight * (pairs[v, w] + 50 * chance[w])) / (pairs[u, v] + weight * ((starts if v == b" " else single[v]) + 50))

    new = 0.1 / (total + 0.1 * len(single))
    for u, v in ((b" ", b" "), (b" ", b"same"), (b"same", b"line"), (b"line", b"same"), (b"never", b"seen")):
        chance[b"new word"] = new
        assert abs(sum(probability(u, v, w) for w in [*single, b"new word"] if w != b" ") - 1) < 1e-9
    want = []
    for t in texts:
        score = sum(np.log10(probability(*p)) for p in zip([b" ", b" ", *t], [b" ", *t], t, strict=False))
        want.append((len(t), sum(single[w] > 0 for w in t), round(sum(np.log10(chance[w]) for w in t), 6), round(score / len(t), 2)))
    assert np.allclose(got, sorted(want), atol=0.011)


def test_tokens_of_one_frequent_pair_are_spread(spark):
    rows = spark.range(64, numPartitions=8).select(F.col("id").alias("doc_id"), (F.col("id") % 8 > 0).alias("train"), F.concat(F.repeat(F.lit("the "), 200), "id").alias("text"))
    dealt, _ = language_model.dealt_tokens(rows, 3000)
    sizes = dealt.groupBy("shard").agg((F.sum(F.length("texts")) / 2).alias("n")).collect()
    assert sum(r.n for r in sizes) == 64 * 202 and max(r.n for r in sizes) < 6000
    small, large = (language_model.text_scores(rows, F.col("train"), shard_tokens=n).orderBy("doc_id").collect() for n in (3000, 1_000_000))
    assert np.allclose([tuple(r) for r in small], [tuple(r) for r in large], atol=0.01)


def test_line_counts_and_verdicts(docs):
    got = line_labels.judge_documents(docs, None).collect()
    assert len(got) == len(ROWS)
    for row in got:
        own = (row.document.text or "").encode().split()
        windows = collections.Counter(zip(own, own[1:], own[2:], strict=False))
        repeated = {i + j for i in range(len(own) - 2) if windows[tuple(own[i:i + 3])] > 1 for j in range(3)}
        failed = len(own) < 50 or len(repeated) > 0.5 * len(own)
        assert (row.n_words, row.n_repeat_words, row.base_failed, row.kept) == (len(own), len(repeated), failed, not failed)


def test_line_counts_equal_plain_counts(spark):
    texts = ["# a | b\n# a | b\n\n\n# a | b \né$ <ü> 100%", "&&*\r\n&&*\r\nx", "東京 |\t|\x0b|\n|", " \n \n", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.document.text: (r.word_chars, r.n_symbols, r.n_dup_lines) for r in line_labels.judge_documents(rows, None).collect()}
    for text in texts:
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert got[text] == (len("".join(re.findall(r"[^\x20\x09-\x0D]+", text or ""))), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))


def test_half_a_menu_is_half_content():
    """Only whole texts are labelled in training, and the poor ones hold some prose."""
    def prose(seed):
        return [f"{sentence(seed + n, 12).capitalize()}." for n in range(8)]

    def menu(seed):
        return [" | ".join(sentence(seed + n, 12).title().split()) for n in range(8)]

    texts = [(prose(20 * n), 1) for n in range(40)] + [([*menu(20 * n), *prose(9_000 + n)[:2]], 0) for n in range(20)]
    field = line_labels.fit_line_field([line_labels.measure(["\n".join(t).encode()])[1] for t, _ in texts], np.array([q for _, q in texts]))
    _, features, _, bounds = line_labels.measure(["\n".join(t).encode() for t in (prose(5_000) + menu(6_000), menu(7_000), prose(8_000))])
    assert field.decode(features, bounds).tolist() == [1] * 8 + [0] * 8 + [0] * 8 + [1] * 8


def test_unusable_labels_do_not_thin_out_the_others(spark):
    labels = spark.range(100_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 200, F.col("id") % 2).alias("quality"))
    assert learning.picked_labels(labels, 100).count() == 100


def test_best_labels_equal_trying_all():
    from itertools import product

    draw = np.random.default_rng(4)
    field = line_labels.LineField(3)
    field.weights, field.moves = draw.normal(size=(3, 2)), draw.normal(size=(2, 2))
    features, bounds = draw.normal(size=(12, 3)), np.array([0, 5, 5 + 1, 12])
    got = field.decode(features, bounds)
    for first, end in zip(bounds[:-1], bounds[1:], strict=True):
        scores = features[first:end] @ field.weights
        best = max(product((0, 1), repeat=int(end - first)), key=lambda y: sum(scores[i, a] for i, a in enumerate(y)) + sum(field.moves[a, b] for a, b in zip(y, y[1:], strict=False)))
        assert tuple(got[first:end]) == best


def test_learnt_models_on_documents_not_seen(spark, data_root):
    base = f"{data_root}/sf0.1"
    truth = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    lang = language_id.document_languages(spark, base).where("held_out").join(truth, "doc_id")
    assert lang.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    marks = quality.document_quality(spark, base).where("held_out").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    assert marks.select(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95
    lines = line_labels.content_documents(spark, base).where("not base_failed").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    assert lines.where("quality = 1").select(F.avg(F.col("kept").cast("int"))).first()[0] > 0.98
    assert lines.where("quality = 0").select(F.avg(F.col("kept").cast("int"))).first()[0] < 0.05
    assert lines.where("content_share > 0 and content_share < 1").count() > 50


def test_texts_stay_if_no_language_could_be_learnt(spark, docs):
    kept = corpus_pipeline.with_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 7, 8, 10, 11, 12, 12]


def test_one_document_of_each_near_duplicate_group_stays(spark):
    one, two, three = (sentence(n, 80) for n in (60, 61, 62))
    rows = [(None, one), (None, one.upper()), (None, two), (5, two.upper()), (5, three), (6, three.upper())]
    kept = corpus_pipeline.without_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == sorted([(0, one), (5, two), (5, three)])


def test_unknown_language_and_empty_tables(spark, docs):
    network, names = language_id.train_language_model(docs)
    got = {r.document.doc_id: r.lang_pred for r in language_id.identify_languages(docs, network, names).collect()}
    assert {got[n] for n in (3, 4, 5, 6)} == {"und"} and got[7] in names
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (language_id.identify_languages(none, *language_id.train_language_model(none)), line_dedup.remove_repeated_lines(none),
                   near_duplicates.near_duplicate_groups(none), secrets.find_secrets(none), repeated_bytes.remove_repeated_bytes(none),
                   decontaminate.mark_benchmark_passages(none, spark.createDataFrame([], "item_id int, text string")),
                   packing.packed_places(none, TOKENIZER), language_model.text_scores(none, F.lit(True)),
                   quality.quality_scores(none, labels), line_labels.judge_documents(none, line_labels.train_line_field(none, labels))):
        assert result.count() == 0
