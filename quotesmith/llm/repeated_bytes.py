"""Remove long strings that a corpus holds more than once, by sorting suffixes.

Sorting every suffix of a corpus would move each byte many times.  Instead, every stretch of ``span`` bytes picks an anchor:
of its short byte strings the last one with the smallest hash.  Equal stretches pick the same anchor, so only
texts around anchors found more than once can hold repeats, and only they are sorted, each anchor's apart:
what follows the anchor, and backwards what stands before it.  Where neighbours in both orders share enough
bytes on both sides, a stretch is repeated.  Places of very frequent anchors are dealt over several parts by document.
Each part is sorted alone and then names each of its distinct stretches once, so that the parts can be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotesmith.llm.suffix_sort import sorted_strings
from quotesmith.llm.texts import documents, slices, unpacked
from quotesmith.session import run_folder

SPAN = 400
#: Bytes of an anchor: a power of two.
ANCHOR = 64
#: Texts around anchors sorted together in one task; those of one anchor with more are sorted in parts.
BUCKET = 40_000
_ODD = 0x9E3779B97F4A7C15


def _over(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (minimum or maximum) of each ``width`` neighbours."""
    step = 1
    while step * 2 <= width:
        values = best(values[:-step], values[step:])
        step *= 2
    return best(values[:len(values) - (width - step)], values[width - step:]) if width > step else values


def anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """(text, at, first, last, print) of each anchor: it serves the stretches that start from ``first`` to ``last``."""
    raw = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    width = SPAN - ANCHOR + 1
    if len(raw) < SPAN:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    prints, step = raw.astype(np.uint64) + np.uint64(1), 1
    while step < ANCHOR:
        prints = prints[:-step] * np.uint64(pow(_ODD, step, 1 << 64)) + prints[step:]
        step *= 2
    prints ^= prints >> np.uint64(32)
    prints *= np.uint64(0xBF58476D1CE4E5B9)
    prints ^= prints >> np.uint64(29)
    least = _over(prints, width, np.minimum)
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):  # stretches must not leave their text
        least[max(start, end - SPAN + 1):end] = 0
    most = _over(np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)]), width, np.maximum)
    at = np.flatnonzero((most == prints) & (prints > 0))
    text = np.searchsorted(bounds, at, "right") - 1
    value, begin = prints[at], bounds[text]
    first = begin.copy()
    if len(at):
        same = text[1:] == text[:-1]
        enters = np.where(value[1:] <= value[:-1], at[1:] - width + 1, at[:-1] + 1)
        first[1:] = np.where(same, np.maximum(enters, begin[1:]), begin[1:])
        first = np.maximum.accumulate(first)  # an anchor serves no stretch that a smaller one still covers
        last = np.append(np.where(same, first[1:] - 1, bounds[text[:-1] + 1] - SPAN), bounds[text[-1] + 1] - SPAN)
        last = np.minimum(last, bounds[text + 1] - SPAN)
    else:
        last = first
    used = first <= last
    return text[used], (at - begin)[used], (first - begin)[used], (last - begin)[used], value[used]


def _anchor_rows(batches):
    """Rows (id, digest, print, at, before, more): ``before`` bytes lie between first stretch and anchor, ``more`` stretches follow it."""
    for batch, texts in slices(batches):
        text, at, first, last, prints = anchors(texts)
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c).take(pa.array(text)) for c in ("id", "digest")], pa.array(prints.view(np.int64)), pa.array(at.astype(np.int32)),
             pa.array((at - first).astype(np.int16)), pa.array((last - first).astype(np.int16))],
            ["id", "digest", "print", "at", "before", "more"])


def _places(batches):
    """For each text and repeated anchor: (id, digest, part, print, first, before, the text of all its stretches)."""
    for batch, texts in slices(batches):
        for n, (text, digest, part, found) in enumerate(zip(texts, *[batch.column(c).to_pylist() for c in ("digest", "part", "anchors")], strict=True)):
            for a in found:
                first = a["at"] - a["before"]
                yield batch.column("id").slice(n, 1), digest, part, a["print"], first, a["before"], text[first:first + a["more"] + SPAN]


def _contexts(batches):
    """Rows of distinct texts around an anchor, each with all places in one part that this task has found it at."""
    def rows():
        keys = list(held)
        sizes = np.cumsum([0, *[len(held[k]) for k in keys]]).astype(np.int32)
        places = [p for k in keys for p in held[k]]

        def listed(values):
            return pa.ListArray.from_arrays(pa.array(sizes), values)

        return pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.int32()), pa.array([k[2] for k in keys], pa.binary()),
             listed(pa.concat_arrays([p[0] for p in places])), listed(pa.array([p[1] for p in places], pa.int64())),
             listed(pa.array([p[2] for p in places], pa.int32())), pa.array([k[3] for k in keys], pa.int32())],
            ["print", "before", "content", "ids", "digests", "firsts", "part"])

    held, size = {}, 0
    for identity, digest, part, mark, first, before, content in _places(batches):
        found = held.setdefault((mark, before, content, part), [])
        size += 200 if found else 400 + len(content)
        found.append((identity, digest, first))
        if size > 64 << 20:
            yield rows()
            held, size = {}, 0
    if held:
        yield rows()


def repeated_stretches(prints: np.ndarray, before: np.ndarray, contents: list[bytes], copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each content and each place in it: does the stretch that starts there occur again, and is it the first of its kind?"""
    n = len(contents)
    classes = []
    for parts in ([c[b:] for c, b in zip(contents, before.tolist(), strict=True)], [c[:b][::-1] for c, b in zip(contents, before.tolist(), strict=True)]):
        classes.append(sorted_strings(parts, prints))
    stretches = np.fromiter(map(len, contents), np.int64, n) - SPAN + 1
    again = np.zeros((n, int(stretches.max(initial=0))), bool)
    again[copies > 1] = True
    new = np.arange(again.shape[1]) < stretches[:, None]
    for left in range(int(before.max(initial=0)) + 1):  # bytes of the stretch before the anchor
        start = before - left
        rows = np.flatnonzero((start >= 0) & (start < stretches))
        key = np.zeros(n, np.int64)
        for (order, shared), need in zip(classes, (SPAN - left, left), strict=True):
            alike = np.zeros(n, np.int64)  # equal for texts that share as many bytes on this side
            alike[order] = np.cumsum(shared < need)
            key = key * (n + 1) + alike
        order = rows[np.argsort(key[rows], kind="stable")]
        same = np.flatnonzero(key[order[1:]] == key[order[:-1]])
        for found in (order[same], order[same + 1]):
            again[found, start[found]] = True
        new[order[same + 1], start[order[same + 1]]] = False
    return again, new


def _sorted(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Removed runs (id, digest, first, end) from contexts of anchors, and what :func:`repeated_stretches` found."""
    ids, digests, firsts = (table.column(c).combine_chunks() for c in ("ids", "digests", "firsts"))
    copies = firsts.value_lengths().to_numpy()
    contents = table.column("content").to_pylist()
    again, new = repeated_stretches(table.column("print").to_numpy(), table.column("before").to_numpy().astype(np.int64), contents, copies)
    edge = np.diff(np.pad(again, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, start = np.nonzero(edge == 1)
    end = np.nonzero(edge == -1)[1]
    lengths = np.fromiter(map(len, contents), np.int64, len(copies))
    end = np.minimum(end - 1 + SPAN, lengths[row])
    begins = np.cumsum(copies) - copies
    times = copies[row]
    place = np.repeat(begins[row] - np.cumsum(times) + times, times) + np.arange(times.sum())  # each run at each place
    at = firsts.flatten().to_numpy()[place]
    return pa.table([ids.flatten().take(pa.array(place)), digests.flatten().take(pa.array(place)),
                     pa.array((at + np.repeat(start, times)).astype(np.int64)), pa.array((at + np.repeat(end, times)).astype(np.int64))],
                    ["id", "digest", "first", "end"]), again, new


def _sorted_bucket(table: pa.Table) -> pa.Table:
    """Removed runs (id, digest, first, end) from the contexts of a bucket's anchors."""
    return _sorted(table.combine_chunks())[0]


def _sorted_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removed runs from one part of the frequent anchors' contexts, then each distinct stretch of the part once.

    Rows (id, digest, first, end, high, low, copies): a stretch goes under its hash, with its place only if it occurs once here.
    A run is settled, so it counts as two copies under a number of its own.
    """
    table = pa.Table.from_batches(batches).combine_chunks()
    runs, again, new = _sorted(table)
    names = [*runs.column_names, "high", "low", "copies"]
    yield from pa.table([*runs.columns, runs.column("digest"), pa.array(np.arange(len(runs))), pa.array(np.full(len(runs), 2))], names).to_batches()
    ids, digests, firsts = (table.column(c).combine_chunks() for c in ("ids", "digests", "firsts"))
    lengths = firsts.value_lengths().to_numpy()
    begins = np.cumsum(lengths) - lengths
    for top in range(0, len(table), 1000):
        contents = table.column("content").slice(top, 1000).to_pylist()
        row, start = np.nonzero(new[top:top + 1000])
        hashes = np.frombuffer(b"".join([xxhash.xxh3_128_digest(contents[r][s:s + SPAN]) for r, s in zip(row.tolist(), start.tolist(), strict=True)]),
                               np.int64).reshape(-1, 2)
        known, place = again[top + row, start], begins[top + row]
        first = firsts.flatten().to_numpy()[place] + start
        yield pa.RecordBatch.from_arrays(
            [ids.flatten().take(pa.array(place)), digests.flatten().take(pa.array(place)), pa.array(first, mask=known), pa.array(first + SPAN),
             pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), pa.array(1 + known.astype(np.int64))], names)


def _removed(batches):
    for batch, texts in slices(batches):
        kept, removed, spans = [], [], []
        for text, runs in zip(texts, batch.column("runs").to_pylist(), strict=True):
            parts, at, n = [], 0, 0
            end = -1
            for run in sorted((r["first"], r["end"]) for r in runs or []):
                if run[0] > end:
                    parts.append(text[at:run[0]])
                    n += 1
                end = at = max(end, run[1])
            parts.append(text[at:])
            kept.append(b"".join(parts))
            spans.append(n)
            removed.append(len(text) - len(kept[-1]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("document"), pa.array(kept, pa.binary()), pa.array([len(t) for t in texts], pa.int64()),
             pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], ["document", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_bytes(docs: DataFrame, bucket: int = BUCKET, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``document`` (the whole input row), ``kept`` (bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte goes that lies in a string of SPAN bytes which also starts anywhere else in the given texts, in the same
    text included; so of a repeated string no copy stays.  Null and empty texts have no bytes.  Rows are texts
    of their own even if they share an id.  ``kept`` may cut a character in two.
    """
    spark = docs.sparkSession
    kind = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(docs[doc_id].alias("id"), docs[text].alias("text"), F.xxhash64(docs[text]).alias("digest"))
    folder = run_folder(spark, "repeated_bytes")
    texts.mapInArrow(_anchor_rows, f"id {kind}, digest long, print long, at int, before short, more short").write.parquet(folder)
    found = spark.read.parquet(folder)
    repeated = found.groupBy("print").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    total, frequent = repeated.agg(*[F.coalesce(F.sum(n), F.lit(0)) for n in (F.col("n"), F.when(F.col("n") > bucket, F.col("n")))]).first()

    def contexts(prints: DataFrame, part: Column) -> DataFrame:
        """The texts around the anchors among ``prints``, each document's in its ``part``."""
        places = (found.join(prints.select("print"), "print").groupBy(F.col("id").alias("anchor_id"), F.col("digest").alias("anchor_digest"))
                  .agg(F.collect_set(F.struct("print", "at", "before", "more")).alias("anchors")))
        own = F.col("id").eqNullSafe(F.col("anchor_id")) & (F.col("digest") == F.col("anchor_digest"))
        return texts.join(places, own).select("id", "digest", "text", "anchors", part.cast("int").alias("part")).mapInArrow(
            _contexts, f"print long, before int, content binary, ids array<{kind}>, digests array<long>, firsts array<int>, part int")

    runs = (contexts(repeated.where(F.col("n") <= bucket), F.lit(0)).drop("part")
            .groupBy(F.pmod(F.xxhash64("print"), F.lit(total // bucket + 1)).alias("bucket"))
            .applyInArrow(_sorted_bucket, f"id {kind}, digest long, first long, end long"))
    if frequent:
        part = F.pmod(F.xxhash64("id", "digest"), F.lit(frequent // bucket + 1))
        parts = (contexts(repeated.where(F.col("n") > bucket), part).groupBy("part")
                 .applyInArrow(_sorted_part, f"id {kind}, digest long, first long, end long, high long, low long, copies long"))
        copies = F.sum("copies").over(Window.partitionBy("high", "low"))
        runs = runs.unionByName(parts.withColumn("copies", copies).where("copies > 1 AND first IS NOT NULL").select("id", "digest", "first", "end"))
    runs = (runs.groupBy(F.col("id").alias("run_id"), "digest").agg(F.collect_set(F.struct("first", "end")).alias("runs")))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"))
    own = F.col("document")[doc_id].eqNullSafe(F.col("run_id")) & (F.xxhash64(F.col("document")[text]) == F.col("digest"))
    return rows.join(runs, own, "left").select("document", "runs").mapInArrow(
        lambda batches: _removed(unpacked(batches, text)), f"document {rows.schema['document'].dataType.simpleString()}, kept binary, n_bytes long, n_removed long, n_spans long")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document is repeated, and a digest of what remains."""
    return remove_repeated_bytes(documents(spark, base).select("doc_id", "text")).select(
        "document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
