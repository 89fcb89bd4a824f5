"""Remove long passages that an earlier document already holds, by seeds that are extended both ways.

Every window of ``SPAN`` words picks a seed: of its short word groups the last one with the smallest hash.  Equal windows pick
the same seed at the same place, so only documents that share a seed can share a window.  A run of windows with
the same seed is one row, and documents are joined on these rows:

1. A seed is first extended as far as its windows reach, in both directions.  Where an earlier document holds the same whole
   stretch, all its windows are repeated.  This settles copies and the inside of shared passages, a row for each seed.
2. At the edges of passages stretches differ.  There the first document of each stretch compares every single extension of the seed
   to ``SPAN`` words.
3. Overlapping matches are merged into maximal runs, which are removed.

Extensions are compared by 96-bit hashes, so thousands of documents with one passage need no pairs among them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesmith.llm.texts import Vocabulary, documents, joined, slices, unpacked

#: Words of a window, and of a seed.
SPAN = 50
SEED = 16
#: Odd numbers whose powers weigh the words of a stretch, one for each half of its hash.
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class Stretches:
    """Hashes of any stretches of a list of words, from sums over the words before each place."""

    def __init__(self, words: np.ndarray):
        self.sums, self.inverses = [], []
        for base in _BASES:
            powers = [np.full(len(words) + 1, b, np.uint64) for b in (base, pow(base, -1, 1 << 64))]
            for p in powers:
                p[0] = 1
                np.multiply.accumulate(p, out=p)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(words ^ np.uint64(base)) * powers[0][:-1], dtype=np.uint64)]))
            self.inverses.append(powers[1])

    def hashes(self, starts: np.ndarray, ends: np.ndarray, half: int = 0) -> np.ndarray:
        return _mixed((self.sums[half][ends] - self.sums[half][starts]) * self.inverses[half][starts] + (ends - starts).astype(np.uint64))


def last_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the last smallest value among each ``width`` neighbours."""
    places, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = places[:-step], places[step:]
        places, reach = np.where(values[right] <= values[left], right, left), reach + step
    return places


def seeds(stretches: Stretches, bounds: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """(text, first window, last window, seed hash) for each run of windows with one seed, in words from the first text's start."""
    k, n = min(SEED, span), int(bounds[-1])
    if n < span:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    groups = stretches.hashes(np.arange(n - k + 1), np.arange(k, n + 1))
    picked = last_minima(groups, span - k + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    windows = np.flatnonzero(text[:n - span + 1] == text[span - 1:])
    if not len(windows):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    new = np.concatenate([[True], (np.diff(picked[windows]) != 0) | (np.diff(text[windows]) != 0)])
    first = windows[new]
    last = windows[np.append(np.flatnonzero(new)[1:], len(windows)) - 1]
    return text[first], first, last, groups[picked[first]]


def _hashed_words():
    return Vocabulary(lambda new: np.array([xxhash.xxh64_intdigest(w) for w in new], np.uint64))


def _checked(found: Stretches, starts: np.ndarray, ends: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """A hash of 64 bits and one of 32."""
    return pa.array(found.hashes(starts, ends).view(np.int64)), pa.array(found.hashes(starts, ends, 1).astype(np.uint32).view(np.int32))


def _seed_rows(span: int):
    """Rows (id, digest, seed, high, low, first, more): a seed, its whole stretch's hash and its ``more`` + 1 windows."""

    def run(batches):
        table = _hashed_words()
        for batch, texts in slices(batches):
            flat, bounds = joined([t.split() for t in texts])
            found = Stretches(table.lookup(flat).astype(np.uint64))
            text, first, last, seed = seeds(found, bounds, span)
            high, low = _checked(found, first, last + span)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c).take(pa.array(text)) for c in ("id", "digest")], pa.array(seed.view(np.int64)), high, low,
                 pa.array((first - bounds[text]).astype(np.int32)), pa.array((last - first).astype(np.int16))],
                ["id", "digest", "seed", "high", "low", "first", "more"])

    return run


def _window_rows(span: int, column: str):
    """Rows (id, digest, first, high, low) for each window of a text's ``open`` runs."""

    def run(batches):
        table = _hashed_words()
        for batch, texts in slices(unpacked(batches, column)):
            flat, bounds = joined([t.split() for t in texts])
            found = Stretches(table.lookup(flat).astype(np.uint64))
            runs = batch.column("open").to_pylist()
            row = np.repeat(np.arange(len(texts)), [len(r) for r in runs])
            first = np.array([r["first"] for own in runs for r in own], np.int64)
            times = np.array([r["more"] for own in runs for r in own], np.int64) + 1
            start = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
            row = np.repeat(row, times)
            at = start + bounds[row]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c).take(pa.array(row)) for c in ("id", "digest")], pa.array(start.astype(np.int32)),
                 *_checked(found, at, at + span)],
                ["id", "digest", "first", "high", "low"])

    return run


def _kept(column: str):
    """Each document without the words in its ``runs``."""

    def run(batches):
        for batch, texts in slices(unpacked(batches, column)):
            kept, n_words, removed = [], [], []
            for text, runs in zip(texts, batch.column("runs").to_pylist(), strict=True):
                words, left, at = text.split(), [], 0
                for run in sorted((r["first"], r["end"]) for r in runs or []):
                    left += words[at:run[0]]
                    at = max(at, run[1])
                left += words[at:]
                kept.append(b" ".join(left))
                n_words.append(len(words))
                removed.append(len(words) - len(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(removed, pa.int64())],
                ["document", "kept", "n_words", "n_removed"])

    return run


def _later(rows: DataFrame, keys: list[str], columns: list) -> DataFrame:
    """``columns`` of the rows whose ``keys`` occur again, and whether a smaller id has the same (``later``)."""
    groups = rows.groupBy(*keys).agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n"))
    return rows.join(groups, keys).select(*columns, (~F.col("id").eqNullSafe(F.col("least"))).alias("later"))


def remove_repeated_passages(docs: DataFrame, span: int = SPAN, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``document`` (the whole input row), ``kept`` (the remaining words, joined by one space),
    ``n_words`` and ``n_removed``.

    A word goes if a window of ``span`` consecutive words covers it that also starts in a document with a smaller id.  Words are
    what stands between ASCII white space.  Null, empty and shorter texts lose nothing.  Rows that share an id take
    nothing from each other; one without an id comes after all others.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"), docs[doc_id].alias("id"), F.hash(docs[text]).alias("digest"))
    found = docs.select(docs[doc_id].alias("id"), docs[text].alias("text"), F.hash(docs[text]).alias("digest")).mapInArrow(_seed_rows(span), f"id {kind}, digest int, seed long, high long, low int, first int, more short")
    # Seeds are found twice rather than stored: they would take half as much room as the texts.
    often = found.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = found.join(often, "seed").checkpoint()
    marked = _later(rows, ["high", "low"], ["id", "digest", "seed", "first", "more"]).checkpoint()

    firsts = marked.where("not later")
    differ = firsts.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    opened = (firsts.join(differ, "seed").groupBy(F.col("id").alias("own_id"), F.col("digest").alias("own_digest"))
              .agg(F.collect_set(F.struct("first", "more")).alias("open")))
    # Both joins deal the whole rows by the same keys, so that Spark shuffles the texts once.
    own = F.col("id").eqNullSafe(F.col("own_id")) & (F.col("digest") == F.col("own_digest"))
    windows = texts.join(opened, own).select("document", "id", "digest", "open").mapInArrow(_window_rows(span, text), f"id {kind}, digest int, first int, high long, low int")
    single = _later(windows, ["high", "low"], ["id", "digest", "first", F.lit(0).cast("short").alias("more")]).where("later")
    runs = (marked.where("later").select("id", "digest", "first", "more").unionByName(single.drop("later"))
            .groupBy(F.col("id").alias("own_id"), F.col("digest").alias("own_digest"))
            .agg(F.collect_set(F.struct("first", (F.col("first") + F.col("more") + span).alias("end"))).alias("runs")))
    return texts.join(runs, own, "left").select("document", "runs").mapInArrow(
        _kept(text), f"document {texts.schema['document'].dataType.simpleString()}, kept string, n_words long, n_removed long")


def documents_without_passages(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document an earlier one already holds, and a digest of what remains."""
    return remove_repeated_passages(documents(spark, base).select("doc_id", "text")).select(
        "document.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
