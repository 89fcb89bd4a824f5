"""Rank documents for a set of search items by their words, scoring documents that look alike to the items once.

Only terms of the items can add to a score, so each document is reduced to the counts of these terms (its bag) and a number for its
length.  Documents equal in both have equal scores for every item: they form a class, found by a hash and verified
on the bag itself.  Each class is scored once; its members follow in the order of their ids.  As only the best ``top`` documents
of an item are asked for, a class needs no more than its ``top`` smallest ids, however many copies it has.

Items are taken in blocks of bounded size, each compared with all documents.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotesmith.llm.decontaminate import words
from quotesmith.llm.texts import Vocabulary, documents, joined, slices

TOP = 20
#: Text of the items that are compared with the documents at once.
BLOCK_BYTES = 4 << 20
#: Classes scored at once in a task, and candidates held before the best are picked.
BATCH, HELD = 512, 100_000
BAG = "terms array<int>, counts array<int>"


def _listed(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.astype(np.int32)))


def _bags(terms: dict[bytes, int]):
    """Rows (doc_id, n, terms, counts): a text's number of terms, and which of ``terms`` it has how often."""

    def run(batches):
        table = Vocabulary(lambda new: np.fromiter((terms.get(w, -1) for w in new), np.int64, len(new)))
        for batch, texts in slices(batches):
            flat, bounds = joined([words(t) for t in texts])
            term, text = table.lookup(flat), np.repeat(np.arange(len(texts)), np.diff(bounds))
            known = term >= 0
            keys, counts = np.unique(text[known] * len(terms) + term[known], return_counts=True)
            ends = np.searchsorted(keys, np.arange(len(texts) + 1) * len(terms))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), _listed(keys % max(len(terms), 1), ends), _listed(counts, ends)],
                ["doc_id", "n", "terms", "counts"])

    return run


def best_classes(candidates: pa.Table, top: int) -> pa.Table:
    """The ``top`` classes of each item: by score, then by their smallest id."""
    candidates = candidates.sort_by([("item", "ascending"), ("score", "descending"), ("first", "ascending")])
    item = candidates.column("item").to_numpy()
    place = np.arange(len(item)) - np.searchsorted(item, item)
    return candidates.filter(pa.array(place < top))


def _scored(weights: np.ndarray, queries: np.ndarray, top: int):
    """Rows (item, score, first, ids) of the best classes that a task has seen; ``queries`` counts terms by item."""
    exact = np.float64 if queries.sum(0).max(initial=0) * weights.max(initial=0) * 10**6 < 1 << 53 else np.int64
    queries = queries.astype(exact)

    def run(batches):
        least, held, size = np.ones(queries.shape[1], np.int64), [], 0
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH):
                batch = whole.slice(start, BATCH)
                terms, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                row = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy())
                values = np.zeros((batch.num_rows, len(weights)), exact)
                values[row, terms] = weights[terms] * (10**9 * counts // (1000 * counts + 12 * batch.column("m").to_numpy()[row]))
                scores = (values @ queries).astype(np.int64)
                cls, item = np.nonzero(scores >= least)
                ids = batch.column("ids")
                held.append(pa.table([pa.array(item), pa.array(scores[cls, item]), *[c.take(pa.array(cls)) for c in (batch.column("first"), ids)]],
                                     ["item", "score", "first", "ids"]))
                size += len(cls)
                if size > HELD:
                    held = [best_classes(pa.concat_tables(held), top)]
                    items, scores = (held[0].column(c).to_numpy() for c in ("item", "score"))
                    size = len(items)
                    full = np.flatnonzero(np.bincount(items, minlength=len(least)) == top)
                    least[full] = scores[np.searchsorted(items, full, "right") - 1]
        if held:
            yield from best_classes(pa.concat_tables(held), top).combine_chunks().to_batches()

    return run


def _ranked_block(docs: DataFrame, items: list, top: int) -> DataFrame:
    """The best documents (item, doc_id, score) for a block of items, given as their words."""
    terms: dict[bytes, int] = {}
    for item in items:
        for word in item:
            terms.setdefault(word, len(terms))
    queries = np.zeros((len(terms), len(items)), np.int64)
    for n, item in enumerate(items):
        np.add.at(queries[:, n], [terms[w] for w in item], 1)
    kind = docs.schema["doc_id"].dataType.simpleString()
    bags = docs.mapInArrow(_bags(terms), f"doc_id {kind}, n long, {BAG}").checkpoint()
    n_docs, n_terms = bags.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = bags.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()  # one row per term of the block
    weights = np.zeros(len(terms), np.int64)
    for row in holders:
        weights[row.term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row.n + 1)))
    length = F.expr(f"75 + (25L * n * {n_docs}L) div {max(n_terms, 1)}L")
    alike = Window.partitionBy("hash", "m", "terms", "counts").orderBy(F.col("doc_id").asc_nulls_last())
    classes = (bags.where("size(terms) > 0").select("doc_id", length.alias("m"), "terms", "counts", F.xxhash64("terms", "counts").alias("hash"))
               .withColumn("place", F.row_number().over(alike)).where(F.col("place") <= top)
               .groupBy("hash", "m", "terms", "counts").agg(F.min("doc_id").alias("first"), F.collect_list("doc_id").alias("ids"), F.count(F.lit(1)).alias("size")))
    # A null id is not in the list; the class's size tells how many there are.
    classes = classes.select("m", "terms", "counts", "first", F.concat("ids", F.array_repeat(F.lit(None).cast(kind), (F.col("size") - F.size("ids")).cast("int"))).alias("ids"))
    best = classes.mapInArrow(_scored(weights, queries, top), f"item long, score long, first {kind}, ids array<{kind}>")
    return best.select("item", "score", F.explode("ids").alias("doc_id"))


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES, doc_id: str = "doc_id", text: str = "text",
                     item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` best documents (item_id, rank, doc_id, score) of each item, equal scores by ascending id.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased.  Of an item's terms, repeats included, each
    adds its weight times a share that grows with its count in the document and falls with the document's length.  Documents
    without any of an item's terms, and null or empty texts, are never listed.  Every row is a document of its own, also
    if it repeats an id; null ids come last among equal scores.  Equal items count once; texts that share an item id are ranked
    each for itself.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    wanted = items.select(items[item_id].alias("item_id"), items[item_text].alias("text")).where("text is not null").distinct()
    blocks = (wanted.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // block_bytes) + 1
    ids = wanted.schema["item_id"].dataType.simpleString()
    found = None
    for n in range(blocks):
        block = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == n).collect()
        names = spark.createDataFrame([(n, r.item_id) for n, r in enumerate(block)], f"item long, item_id {ids}")
        best = _ranked_block(rows, [words(r.text.encode()) for r in block], top)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(names, "item").select("item_id", "rank", "doc_id", "score")
        found = ranked if found is None else found.unionByName(ranked)
    return found


def documents_for_items(spark: SparkSession, base: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best."""
    return search_documents(documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"))
