"""Predict the language of texts with a convolutional network on bytes.

Texts are cut into windows of a fixed number of bytes.  Filters over two, three and four neighbouring bytes react
to typical letter sequences; each filter's strongest reaction in a window (max pooling) feeds a softmax over
the languages.  A text's prediction is the mean over all of its windows, weighted by their bytes.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesmith.llm.learning import Adam, hash_limit, softmax
from quotesmith.llm.texts import documents, id_remainder, slices, unpacked

WINDOW = 256
#: Training windows, one from each of as many documents.
SAMPLE = 8_000
UNKNOWN = "und"
_LETTER = re.compile(rb"[A-Za-z]")


def windows(text: bytes) -> np.ndarray:
    """All of a text in rows of WINDOW bytes; the last is filled up with zeros."""
    return np.frombuffer(text + bytes(-len(text) % WINDOW), np.uint8).reshape(-1, WINDOW)


def has_letter(text: bytes) -> bool:
    return bool(_LETTER.search(text)) or any(map(str.isalpha, text.decode(errors="replace")))


class ByteNetwork:
    """Byte vectors, filters of several widths (up to four bytes), max pooling and one softmax layer."""

    def __init__(self, classes: int, widths: tuple = (2, 3, 4), filters: int = 12, size: int = 8, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.widths, self.draw = np.repeat(widths, filters), draw
        self.vectors = draw.normal(0, 0.5, (256, size)).astype(np.float32)
        self.vectors[0] = 0  # the filling
        self.weights = draw.normal(0, 0.3, (max(widths), size, len(self.widths))).astype(np.float32)
        self.used = (np.arange(max(widths))[:, None] < self.widths)[:, None, :]  # a narrow filter's last places stay zero
        self.weights *= self.used
        self.output = draw.normal(0, 0.1, (len(self.widths), classes)).astype(np.float32)
        self.bias = np.zeros(classes, np.float32)
        self.pairs = None

    def prepare(self) -> None:
        """For each two neighbouring bytes their share in all filters' reactions: at places 0 and 1, and at 2 and 3."""
        single = np.einsum("bs,wsf->wbf", self.vectors, self.weights)
        self.pairs = [(single[j][:, None] + single[j + 1][None]).reshape(65536, -1) for j in (0, 2)]

    def reactions(self, rows: np.ndarray) -> np.ndarray:
        padded = np.pad(rows, ((0, 0), (0, 3))).astype(np.intp)
        pair = padded[:, :-1] * 256 + padded[:, 1:]
        return self.pairs[0].take(pair[:, :-2], axis=0) + self.pairs[1].take(pair[:, 2:], axis=0)

    def probabilities(self, rows: np.ndarray, block: int = 32) -> np.ndarray:
        hidden = [np.maximum(self.reactions(rows[i:i + block]).max(1), 0) for i in range(0, len(rows), block)]
        return softmax(np.concatenate(hidden) @ self.output + self.bias)

    def train(self, rows: np.ndarray, labels: np.ndarray, steps: int = 1500, batch: int = 32) -> None:
        optimiser = Adam([self.vectors, self.weights, self.output, self.bias], 0.005)
        for _ in range(steps):
            pick = self.draw.integers(0, len(rows), batch)
            x = rows[pick].copy()
            short = self.draw.integers(24, WINDOW * 2, batch)  # half of the windows are cut, as short texts are
            x[np.arange(WINDOW)[None, :] >= short[:, None]] = 0
            x = np.pad(x, ((0, 0), (0, 3)))
            reaction = sum(np.einsum("bs,sf->bf", self.vectors, w).take(x[:, j:j + WINDOW], axis=0) for j, w in enumerate(self.weights))
            place = reaction.argmax(1)
            hidden = np.maximum(np.take_along_axis(reaction, place[:, None], 1)[:, 0], 0)
            error = softmax(hidden @ self.output + self.bias)
            error[np.arange(batch), labels[pick]] -= 1
            error /= batch
            back = (error @ self.output.T) * (hidden > 0)
            vectors, weights = np.zeros_like(self.vectors), np.zeros_like(self.weights)
            for j in range(len(weights)):
                seen = np.take_along_axis(x, place + j, 1)  # the byte at each filter's strongest place
                weights[j] = np.einsum("nf,nfs->sf", back, self.vectors[seen])
                np.add.at(vectors, seen, back[:, :, None] * self.weights[j].T[None])
            vectors[0] = 0
            optimiser.update([vectors, weights * self.used, hidden.T @ error, error.sum(0)])
        self.prepare()


def _one_window(limit: int):
    """A window of each text whose checksum is below ``limit``, with its label."""

    def run(batches):
        for batch, texts in slices(batches):
            lang = batch.column("lang").to_pylist()
            keys = [(name, text, zlib.crc32(text)) for name, text in zip(lang, texts, strict=True)]
            picked = [row for row in keys if row[2] < limit and has_letter(row[1])]
            rows = [windows(text)[key % -(-len(text) // WINDOW)].tobytes() for _, text, key in picked]
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in picked], pa.string()), pa.array(rows, pa.binary()),
                                              pa.array([p[2] for p in picked], pa.int64())], ["lang", "bytes", "key"])

    return run


def train_language_model(labelled: DataFrame, sample: int = SAMPLE, text: str = "text", lang: str = "lang"):
    """(network, languages) learnt from at most ``sample`` documents with a language; (None, []) if there are none.

    Documents are picked by a checksum of their text, and copies of a text count once.
    """
    known = labelled.where(labelled[lang].isNotNull()).select(labelled[text].alias("text"), labelled[lang].alias("lang"))
    window = known.mapInArrow(_one_window(hash_limit(known.count(), sample, 1 << 32)), "lang string, bytes binary, key long")
    rows = window.distinct().orderBy("key", "bytes", "lang").limit(sample).collect()
    names = sorted({r.lang for r in rows})
    if not rows:
        return None, []
    network = ByteNetwork(len(names))
    network.train(np.frombuffer(b"".join(r.bytes for r in rows), np.uint8).reshape(-1, WINDOW),
                  np.array([names.index(r.lang) for r in rows]))
    return network, names


def identify_languages(docs: DataFrame, network: ByteNetwork | None, names: list[str], text: str = "text") -> DataFrame:
    """One row per input row: ``document`` (the whole input row), ``lang_pred`` and ``score``, its mean probability.

    Null texts and texts without any letter are ``und`` with score 0.  If nothing was learnt, the language of all other
    texts is null, also with score 0.
    """
    def predicted(batches):
        for batch, texts in slices(unpacked(batches, text)):
            found, scores = [None if has_letter(t) else UNKNOWN for t in texts], np.zeros(len(texts))
            lettered = [n for n, name in enumerate(found) if name is None]
            if names and lettered:
                rows = [windows(texts[n]) for n in lettered]
                starts = np.cumsum([0, *map(len, rows[:-1])])
                rows = np.concatenate(rows)
                weights = np.count_nonzero(rows, axis=1)[:, None].astype(np.float64)
                mean = np.add.reduceat(network.probabilities(rows) * weights, starts) / np.maximum(np.add.reduceat(weights, starts), 1)
                for n, p in zip(lettered, mean, strict=True):
                    found[n], scores[n] = names[int(p.argmax())], min(float(p.max()), 1.0)
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(found, pa.string()), pa.array(scores)], ["document", "lang_pred", "score"])

    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"))
    return rows.mapInArrow(predicted, f"document {rows.schema['document'].dataType.simpleString()}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, never learnt from."""
    return id_remainder(doc_id, 3) == 1


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document, by a network learnt from two thirds of them."""
    docs = documents(spark, base)
    network, names = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    return (identify_languages(docs.select("doc_id", "text"), network, names)
            .select("document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "lang_pred", "score"))
