"""Find benchmark passages in training documents by winnowing.

Texts are compared as words.  Of every stretch of ``w`` consecutive word k-grams the one with the smallest hash is
kept as a fingerprint.  Two equal stretches of ``k + w - 1`` words keep the same one, so joining the fingerprints of
documents and benchmark items finds every shared passage of that length.  Each hit fixes how the two texts
line up; comparing them along that line gives the whole shared passage, word by word.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesmith.llm.texts import Vocabulary, documents, joined, slices, unpacked

#: Words an item's passage must have; shorter items must occur whole.
SPAN = 10
GRAM = 5
#: Benchmark fingerprints up to this number are sent to every task; beyond it both sides are shuffled.
MOST_BROADCAST = 1_000_000

#: Letters, digits and bytes beyond ASCII make words; the rest separates them.  Lower-cases A-Z.
_TO_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_ODD = np.uint64(0x9E3779B97F4A7C15)


def words(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORDS).split()


def _hashed(new: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in new], np.uint64)


def fingerprints(hashes: np.ndarray, bounds: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, fingerprints) of the texts between ``bounds``, so that equal stretches of ``span`` words share one."""
    k = min(GRAM, span)
    w = span - k + 1
    n = len(hashes) - span + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = np.zeros(len(hashes) - k + 1, np.uint64)
    for j in range(k):
        grams = grams * _ODD + hashes[j:j + len(grams)]
    grams ^= grams >> np.uint64(31)
    grams = grams * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(span)
    grams ^= grams >> np.uint64(29)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = owner[:n] == owner[span - 1:]  # stretches that lie in one text
    least = grams[:n].copy()
    for j in range(1, w):
        np.minimum(least, grams[j:j + n], out=least)
    chosen = np.zeros(len(grams), bool)
    for j in range(w):
        chosen[j:j + n] |= inside & (grams[j:j + n] == least)
    at = np.flatnonzero(chosen)
    return at, grams[at]


def _fingerprint_rows(spans: list[int] | None):
    """Arrow function: rows (id, at, span, print), with the texts' ``digest`` if they have one; without ``spans`` each text has the span of its own length."""

    def run(batches):
        table = Vocabulary(_hashed)
        for batch, texts in slices(batches):
            lists = [words(t) for t in texts]
            flat, bounds = joined(lists)
            hashes = table.lookup(flat).astype(np.uint64)
            names = [c for c in ("id", "digest") if c in batch.schema.names]
            lengths = np.diff(bounds)
            for span in spans or range(1, SPAN + 1):
                if spans is None:  # items: those whose own passage length is ``span``
                    mine = np.flatnonzero(np.minimum(lengths, SPAN) == span)
                    part = [hashes[bounds[i]:bounds[i + 1]] for i in mine]
                    own, cut = np.concatenate(part) if part else hashes[:0], np.concatenate([[0], np.cumsum(lengths[mine])])
                else:
                    mine, own, cut = np.arange(len(texts)), hashes, bounds
                at, prints = fingerprints(own, cut.astype(np.int64), span)
                if len(at):
                    row = np.searchsorted(cut, at, "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [*[batch.column(c).take(pa.array(mine[row])) for c in names], pa.array((at - cut[row]).astype(np.int32)),
                         pa.array(np.full(len(at), span, np.int32)), pa.array(prints.view(np.int64))],
                        [*names, "at", "span", "print"])

    return run


def _marked(batches):
    """Per document: its words, those inside shared passages, and the items that share them."""
    for batch, texts in slices(batches):
        n_words, n_hit, n_items, digests, items = [], [], [], [], []
        for text, partners in zip(texts, batch.column("partners").to_pylist(), strict=True):
            own = words(text)
            found = set()
            hit = np.zeros(len(own), bool)
            if partners:
                numbers = Vocabulary()
                mine = numbers.numbers(own)
                for partner in partners:
                    theirs = numbers.numbers(words((partner["text"] or "").encode()))
                    span = min(SPAN, len(theirs))
                    for shift in partner["shifts"]:  # word i of the item lies at word i + shift of the document
                        low, high = max(0, shift), min(len(mine), len(theirs) + shift)
                        equal = np.concatenate([[False], mine[low:high] == theirs[low - shift:high - shift], [False]])
                        edges = np.flatnonzero(equal[1:] != equal[:-1]).reshape(-1, 2)
                        for a, b in edges[edges[:, 1] - edges[:, 0] >= span]:
                            hit[low + a:low + b] = True
                            found.add(partner["item_id"])
            names = sorted(str(i) for i in found if i is not None)
            n_words.append(len(own))
            n_hit.append(int(hit.sum()))
            n_items.append(len(names))
            items.append(names)
            digests.append(hashlib.sha256(",".join(names).encode()).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("document"), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(n_items, pa.int64()),
             pa.array(items, pa.list_(pa.string())), pa.array(digests, pa.string())],
            ["document", "n_words", "n_hit", "n_items", "items", "items_sha256"])


def mark_benchmark_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                            item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per input row: ``document`` (the whole input row), ``n_words``, ``n_hit`` (words inside shared
    passages), ``n_items``, ``items`` (their ids as sorted strings) and ``items_sha256`` (digest of that list).

    A passage is any ten consecutive words of an item, or a whole item of fewer words.  Null and empty texts
    have no words.  Repeated benchmark rows count once per id; an item with a null id marks words but is not
    listed.  Documents that share an id are each compared by their own text.
    """
    items = benchmark.select(benchmark[item_id].alias("id"), benchmark[item_text].alias("text")).distinct()
    numbered = items.select(F.xxhash64("id", "text").alias("id"), F.struct("id", "text").alias("item"))
    schema = "id long, at int, span int, print long"
    known = numbered.select("id", F.col("item.text").alias("text")).mapInArrow(_fingerprint_rows(None), schema).checkpoint()
    spans = sorted(r.span for r in known.select("span").distinct().collect())  # ten values at most
    small = known.count() <= MOST_BROADCAST
    known = known.select(F.col("id").alias("item"), F.col("at").alias("item_at"), "span", "print")

    id_type = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(docs[doc_id].alias("id"), docs[text].alias("text"), F.xxhash64(docs[text]).alias("digest"))
    printed = texts.mapInArrow(_fingerprint_rows(spans or [SPAN]), f"id {id_type}, digest long, at int, span int, print long")
    lines_up = (printed.join(F.broadcast(known) if small else known, ["span", "print"])
                .groupBy("id", "digest", "item").agg(F.collect_set(F.col("at") - F.col("item_at")).alias("shifts")))
    named = numbered.select(F.col("id").alias("item"), F.col("item.id").alias("item_id"), F.col("item.text").alias("text"))
    partners = (lines_up.join(F.broadcast(named) if small else named, "item").groupBy("id", "digest")
                .agg(F.collect_list(F.struct("item_id", "text", "shifts")).alias("partners")))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"))
    document = rows.schema["document"].dataType.simpleString()
    own = F.col("document")[doc_id].eqNullSafe(partners["id"]) & (F.xxhash64(F.col("document")[text]) == partners["digest"])
    return (rows.join(partners, own, "left")
            .select("document", "partners")
            .mapInArrow(lambda batches: _marked(unpacked(batches, text)), f"document {document}, n_words long, n_hit long, n_items long, items array<string>, items_sha256 string"))


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    found = mark_benchmark_passages(documents(spark, base).select("doc_id", "text"), spark.read.parquet(f"{base}/benchmark.parquet"))
    return found.select("document.doc_id", "n_words", "n_hit", "n_items", "items_sha256", (F.col("n_hit") > 0).alias("contaminated"))
