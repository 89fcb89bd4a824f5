"""Group near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint holds, for each of 64 bits, whether most hashes of a text's word shingles set it.  Similar texts
get similar fingerprints, and all pairs within ``max_bits`` are linked:

1. Equal fingerprints are one code.  Two codes that differ in at most four bits agree on at least two of six bit blocks,
   so each code is dealt to fifteen slots, one for each pair of blocks, by the bits of that pair.
2. A slot's codes are sorted in Gray order, in which neighbours share most bits, and indexed as a tree: a
   node stands for a run of codes and holds the bits that they all share.  A search compares a code with a
   node's shared bits once for the whole run, adds up the differences on the way down and drops a run
   as soon as they exceed the limit.
3. A slot too large for one block of rows is cut into parts, and parts are compared with each other.  Each search
   returns a spanning set of links, not all pairs, and the links' connected components are the groups.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesmith.llm.components import components
from quotesmith.llm.texts import documents, slices

SHINGLE = 4
MAX_BITS = 4
#: Codes searched together in a task.
PART_ROWS = 65_536
#: Children of a tree node, and (code, node) pairs compared at once.
FAN_OUT = 8
FRONTIER = 1 << 18
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(texts: list[bytes], shingle: int = SHINGLE) -> np.ndarray:
    """The fingerprints: words are cut at ASCII white space, A-Z lower-cased, shingles hashed with XXH64 (seed 42)."""
    digest, hashes, counts = xxhash.xxh64_intdigest, [], np.zeros(len(texts), np.int64)
    for n, text in enumerate(texts):
        parts = text.lower().split()
        if not parts:
            continue
        line = b" ".join(parts)
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
        starts = [0, *(ends[:-1] + 1).tolist()]
        ends = ends[shingle - 1:].tolist() or [len(line)]
        hashes += [digest(line[a:b], 42) for a, b in zip(starts, ends, strict=False)]
        counts[n] = len(ends)
    prints = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        first = np.cumsum(counts[full]) - counts[full]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, first, axis=0, dtype=np.int32)
        prints[full] = np.packbits(ones * 2 > counts[full, None], axis=1).view(">u8").ravel()
    return prints


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the order in which consecutive codes differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node it is linked to by the links a-b."""
    root = np.arange(n)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def near_codes(slots: np.ndarray, codes: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code the place of the first code that links of at most ``max_bits`` inside its slot lead to.

    Codes must be sorted by slot and should follow Gray order in it.
    """
    n = len(codes)
    levels = []  # leaves first; of each node: its first child, the bits its codes share, their values, its last code
    child, any_bit, all_bits, slot, last = np.arange(n + 1), codes, codes, slots, np.arange(n)
    while True:
        levels.append((child, ~(any_bit ^ all_bits), all_bits, last))
        opens = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]]))
        if len(opens) == len(slot):
            break
        place = np.arange(len(slot)) - np.repeat(opens, np.diff(np.append(opens, len(slot))))
        cut = np.flatnonzero(place % FAN_OUT == 0)
        child = np.append(cut, len(slot))
        any_bit, all_bits = np.bitwise_or.reduceat(any_bit, cut), np.bitwise_and.reduceat(all_bits, cut)
        last, slot = last[child[1:] - 1], slot[cut]
    tops = np.cumsum(np.concatenate([[False], slots[1:] != slots[:-1]]))
    stack = [(len(levels) - 1, np.arange(n), tops, np.zeros(n, np.uint8), np.zeros(n, np.uint64))]
    root = np.arange(n)
    near, far, held = [root[:0]], [root[:0]], 0
    while stack:
        level, code, node, differ, seen = stack.pop()
        if len(code) > FRONTIER:  # half at a time, so memory stays bounded
            half = len(code) // 2
            stack += [(level, code[p], node[p], differ[p], seen[p]) for p in (slice(half, None), slice(half))]
            continue
        child, shared, values, last = levels[level]
        differ = differ + np.bitwise_count((codes[code] ^ values[node]) & shared[node] & ~seen)
        open_ = (differ <= max_bits) & (last[node] > code)
        code, node, differ = code[open_], node[open_], differ[open_]
        if level:
            sizes = child[node + 1] - child[node]
            below = np.repeat(child[node] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            stack.append((level - 1, np.repeat(code, sizes), below, np.repeat(differ, sizes), np.repeat(shared[node], sizes)))
            continue
        near.append(code)
        far.append(node)
        held += len(code)
        if held > 16 * FRONTIER:
            root = _forest(n, np.concatenate([np.arange(n), *near]), np.concatenate([root, *far]))
            near, far, held = [], [], 0
    return _forest(n, np.concatenate([np.arange(n), *near]), np.concatenate([root, *far]))


FOUND = "a long, b long, slot long, first long, shared long, value long, codes binary"


def _found(links: tuple = (), parts: tuple = ()) -> pa.RecordBatch:
    """Arrow rows of links (a, b) and of parts (slot, codes)."""
    a, b = links or (np.zeros(0, np.uint64),) * 2
    n, m = len(a), len(parts)
    value = [int(np.bitwise_and.reduce(c).view(np.int64)) for _, c in parts]
    shared = [int((~(np.bitwise_or.reduce(c) ^ np.bitwise_and.reduce(c))).view(np.int64)) for _, c in parts]
    columns = [[*a.view(np.int64).tolist(), *[None] * m], [*b.view(np.int64).tolist(), *[None] * m],
               [None] * n + [int(s) for s, _ in parts], [None] * n + [int(c[0].view(np.int64)) for _, c in parts],
               [None] * n + shared, [None] * n + value]
    return pa.RecordBatch.from_arrays(
        [*[pa.array(c, pa.int64()) for c in columns], pa.array([None] * n + [c.tobytes() for _, c in parts], pa.binary())],
        ["a", "b", "slot", "first", "shared", "value", "codes"])


def _search(max_bits: int, part_rows: int):
    """Links among sorted rows (slot, code), a block at a time; a slot at a block's edge is also passed on as a part."""

    def block(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        slots = np.concatenate([r.column("slot").to_numpy() for r in rows])
        codes = np.concatenate([r.column("code").to_numpy() for r in rows]).view(np.uint64)
        root = near_codes(slots, codes, max_bits)
        linked = np.flatnonzero(root != np.arange(len(root)))
        edges = {s: codes[slots == s] for s in (slots[0], slots[-1])}
        return _found((codes[linked], codes[root[linked]]), tuple(edges.items()))

    def run(batches):
        rows, held = [], 0
        for batch in batches:
            if batch.num_rows:
                rows.append(batch)
                held += batch.num_rows
            if held >= part_rows:
                yield block(rows)
                rows, held = [], 0
        if rows:
            yield block(rows)

    return run


def _across(max_bits: int):
    """Links between two parts of a slot."""

    def run(batches):
        for batch in batches:
            for one, other in zip(batch.column("codes").to_pylist(), batch.column("others").to_pylist(), strict=True):
                codes = np.frombuffer(one + other, np.uint64)
                codes = codes[np.argsort(gray_rank(codes))]
                root = near_codes(np.zeros(len(codes), np.int64), codes, max_bits)
                linked = np.flatnonzero(root != np.arange(len(root)))
                yield pa.RecordBatch.from_arrays([pa.array(codes[linked].view(np.int64)), pa.array(codes[root[linked]].view(np.int64))], ["a", "b"])

    return run


def _slots(code: Column, max_bits: int) -> Column:
    """One slot for each pair of bit blocks: codes with at most ``max_bits`` differences share at least one."""
    cuts = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    masks = [sum(1 << b for b in range(low, high)) for low, high in zip(cuts, cuts[1:], strict=False)]
    signed = [(a | b) - (1 << 64 if (a | b) >> 63 else 0) for a, b in combinations(masks, 2)]
    return F.array(*[F.xxhash64(F.lit(n), code.bitwiseAND(F.lit(mask))) for n, mask in enumerate(signed)])


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS, part_rows: int = PART_ROWS,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (doc_id, fingerprint, component_id, root, digest) per input row.

    ``component_id`` is the smallest id among the documents that links lead to, the document itself included.
    A text of fewer words than a shingle is one shingle.  Null texts and texts without words have the fingerprint
    zero and are linked like any other.  Rows that repeat an id are grouped each by its text; null ids are never a group's id
    unless the group has no other.  ``root`` is a number that only the rows of one group share, and ``digest`` the text's
    ``xxhash64``: with the id it names a text even if ids are null or repeated.
    """
    def printed(batches):
        for batch, texts in slices(batches):
            codes = simhash(texts, shingle)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), pa.array(codes.view(np.int64)), pa.array(gray_rank(codes).view(np.int64))],
                ["doc_id", "digest", "code", "rank"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    prints = (docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"), F.xxhash64(docs[text]).alias("digest"))
              .mapInArrow(printed, f"doc_id {id_type}, digest long, code long, rank long").checkpoint())
    codes = prints.groupBy("code", "rank").agg(F.min("doc_id").alias("least"))
    dealt = codes.select("code", "rank", F.explode(_slots(F.col("code"), max_bits)).alias("slot"))
    found = (dealt.repartitionByRange("slot", "rank").sortWithinPartitions("slot", "rank")
             .select("slot", "code").mapInArrow(_search(max_bits, part_rows), FOUND).checkpoint())
    parts = found.where("slot is not null").drop("a", "b")
    other = parts.select("slot", *[F.col(c).alias(f"other_{c}") for c in ("first", "shared", "value")], F.col("codes").alias("others"))
    differ = F.bit_count((F.col("value").bitwiseXOR(F.col("other_value"))).bitwiseAND(F.col("shared")).bitwiseAND(F.col("other_shared")))
    across = (parts.join(other, "slot").where((F.col("first") < F.col("other_first")) & (differ <= max_bits))
              .select("codes", "others").mapInArrow(_across(max_bits), "a long, b long"))
    groups = components(found.where("a is not null").select("a", "b").unionByName(across))
    rooted = (codes.join(groups, codes["code"] == groups["a"], "left")
              .select("code", "least", F.coalesce("root", "code").alias("root")))
    ids = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return (prints.join(rooted.join(ids, "root").select("code", "root", "component_id"), "code")
            .select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id", "root", "digest"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicate_groups(documents(spark, base)).select("doc_id", "fingerprint", "component_id")
