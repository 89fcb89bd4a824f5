"""Score the quality of texts with random-indexing word vectors and a small network.

Every word has a fixed sparse random vector.  Adding up, over the whole corpus, the random vectors of a word's neighbours
gives its context vector: words used alike get similar vectors.  Words share a fixed number of hash buckets, so
the table of vectors has the same size for any corpus.  A document is the mean of its words' vectors; a two-layer
network turns that into a probability, calibrated with a temperature on labelled documents it has not seen.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesmith.llm.learning import Adam, picked_labels
from quotesmith.llm.texts import Vocabulary, documents, id_remainder, joined, slices, sums_by_text

BUCKETS = 1 << 14
SIZE = 32
#: Labelled documents to learn from, at most.
SAMPLE = 20_000
#: Signs and words are separate: runs of letters and digits, runs of anything else.
_TOKEN = re.compile(rb"[A-Za-z0-9\x80-\xff]+|[^\sA-Za-z0-9\x80-\xff]+")
#: Two places of each bucket's random vector hold +1 or -1.
_DRAW = np.random.default_rng(11)
PLACES = _DRAW.integers(0, SIZE, (2, BUCKETS))
SIGNS = _DRAW.choice([-1.0, 1.0], (2, BUCKETS))


def _bucket(new: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh32_intdigest(w) % BUCKETS for w in new], np.int64)


def _context_sums(batches):
    """What this task's texts add to each bucket's context vector."""
    table, total = Vocabulary(_bucket), np.zeros(BUCKETS * SIZE)
    for _, texts in slices(batches):
        flat, bounds = joined([_TOKEN.findall(t) for t in texts])
        buckets = table.lookup(flat)
        inside = np.ones(max(len(buckets) - 1, 0), bool)
        inside[bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(buckets))] - 1] = False  # neighbours in one text
        left, right = buckets[:-1][inside], buckets[1:][inside]
        for word, other in ((left, right), (right, left)):
            for places, signs in zip(PLACES, SIGNS, strict=True):
                total += np.bincount(word * SIZE + places[other], signs[other], BUCKETS * SIZE)
    total = total.reshape(BUCKETS, SIZE)
    used = np.flatnonzero(total.any(1))
    yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(total[used, j]) for j in range(SIZE)]],
                                     ["bucket", *[f"v{j}" for j in range(SIZE)]])


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit context vectors of all buckets, from all of ``docs``: a table of fixed size."""
    names = [f"v{j}" for j in range(SIZE)]
    rows = (docs.select(docs[text].alias("text")).mapInArrow(_context_sums, "bucket long, " + ", ".join(f"{n} double" for n in names))
            .groupBy("bucket").agg(*[F.sum(n).alias(n) for n in names]).toPandas())
    vectors = np.zeros((BUCKETS, SIZE))
    vectors[rows["bucket"].to_numpy(np.int64)] = rows[names].to_numpy()
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: list[bytes], vectors: np.ndarray, table: Vocabulary) -> np.ndarray:
    """Each text's mean word vector and its length, how alike neighbouring words are, and the logarithm of their number."""
    flat, bounds = joined([_TOKEN.findall(t) for t in texts])
    words = vectors[table.lookup(flat)]
    count = np.diff(bounds)
    mean = sums_by_text(words, bounds) / np.maximum(count, 1)[:, None]
    alike = np.zeros(len(words), np.float32)
    alike[1:] = np.einsum("ij,ij->i", words[1:], words[:-1])
    alike[bounds[:-1][count > 0]] = 0  # a first word has none before it
    return np.column_stack([mean, np.linalg.norm(mean, axis=1), sums_by_text(alike, bounds) / np.maximum(count - 1, 1), np.log1p(count)]).astype(np.float32)


class Network:
    """Two layers and a temperature; ``probability`` is that of label 1."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, hidden: int = 32, steps: int = 3000, batch: int = 128, seed: int = 5):
        draw = np.random.default_rng(seed)
        apart = np.arange(len(labels)) % 5 == 0  # for the temperature
        self.centre, self.spread = features.mean(0), features.std(0) + 1e-6
        self.layers = [draw.normal(0, features.shape[1]**-0.5, (features.shape[1], hidden)), np.zeros(hidden),
                       draw.normal(0, hidden**-0.5, (hidden, 1)), np.full(1, 0.0)]
        self.temperature = 1.0
        optimiser = Adam(self.layers, 0.003)
        x, y = (features[~apart] - self.centre) / self.spread, labels[~apart].astype(float)
        for _ in range(steps):
            pick = draw.integers(0, len(x), batch)
            inner = np.maximum(x[pick] @ self.layers[0] + self.layers[1], 0)
            error = (1 / (1 + np.exp(-(inner @ self.layers[2] + self.layers[3])[:, 0])) - y[pick])[:, None] / batch
            back = (error @ self.layers[2].T) * (inner > 0)
            decay = 1e-4
            optimiser.update([x[pick].T @ back + decay * self.layers[0], back.sum(0), inner.T @ error + decay * self.layers[2], error.sum(0)])
        scores, truth = self.scores(features[apart]), labels[apart]
        grid = np.geomspace(0.25, 8, 61)
        self.temperature = float(grid[np.argmin([np.logaddexp(0, np.where(truth == 1, -1, 1) * scores / t).mean() for t in grid])])

    def scores(self, features: np.ndarray) -> np.ndarray:
        inner = np.maximum((features - self.centre) / self.spread @ self.layers[0] + self.layers[1], 0)
        return (inner @ self.layers[2] + self.layers[3])[:, 0] / self.temperature

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.scores(features)))


def quality_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (doc_id, score) per input row: the probability that ``labels`` (doc_id, quality 0 or 1) would mark it 1.

    At most ``sample`` labelled documents are learnt from, picked by a hash of the id; word vectors come from all
    texts.  Null and empty texts are scored by a zero vector.  Null or conflicting labels are left out; if not both
    labels occur, every score is the share of label 1, or 0.5 without any.
    """
    vectors = word_vectors(docs, text)

    def pool(batches):
        table = Vocabulary(_bucket)
        for batch, texts in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([row.tobytes() for row in pooled(texts, vectors, table)])],
                                             ["doc_id", "features"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    features = (docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
                .mapInArrow(pool, f"doc_id {id_type}, features binary").checkpoint())
    known = (features.join(F.broadcast(picked_labels(labels, sample)), "doc_id").orderBy(F.xxhash64("doc_id"), "features").limit(sample)
             .select("features", "quality").toPandas())
    truth = known["quality"].to_numpy(np.int64)
    network = None
    if 0 < truth.sum() < len(truth):
        network = Network(np.frombuffer(b"".join(known["features"]), np.float32).reshape(len(truth), -1), truth)
    share = float(truth.mean()) if len(truth) else 0.5

    def score(batches):
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column("features").to_pylist()), np.float32).reshape(batch.num_rows, -1)
            found = network.probability(rows) if network and len(rows) else np.full(len(rows), share)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.astype(np.float64))], ["doc_id", "score"])

    return features.mapInArrow(score, f"doc_id {id_type}, score double")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels are never learnt from."""
    return id_remainder(doc_id, 5) == 0


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every document's quality score; those from 0.3 on are predicted to be good."""
    labels = spark.read.parquet(f"{base}/labels.parquet").where(~held_out(F.col("doc_id")))
    return quality_scores(documents(spark, base), labels).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
