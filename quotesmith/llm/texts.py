"""Whole texts inside Arrow tasks: bounded slices, words as numbers, and stable splits by document id."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Text bytes handled at once inside a task; one longer text makes a slice of its own.
SLICE_BYTES = 4 << 20


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: the same split in every run and job."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % modulus


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple]:
    """Cut record batches into (rows, texts as UTF-8 bytes) with about ``limit`` text bytes each; null is empty."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary())
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
        first = 0
        while first < len(texts):
            room = (ends[first - 1] if first else 0) + limit
            end = max(first + 1, int(np.searchsorted(ends, room, "right")))
            yield batch.slice(first, end - first), [t or b"" for t in texts.slice(first, end - first).to_pylist()]
            first = end


def unpacked(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Adds the column ``text`` from the rows in ``document``, so that Spark sends each text once."""
    for batch in batches:
        yield batch.append_column("text", pc.struct_field(batch.column("document"), text))


class Vocabulary(dict):
    """Numbers distinct words in order of appearance; a value computed once per word can be looked up in bulk."""

    def __init__(self, value: Callable[[list[bytes]], np.ndarray] | None = None, limit: int = 1_000_000):
        super().__init__()
        self.value, self.limit, self.values = value, limit, None

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def lookup(self, words: list[bytes]) -> np.ndarray:
        """The value of each word.  The table starts anew beyond ``limit`` words, so memory stays bounded."""
        if len(self) > self.limit:
            self.clear()
            self.values = None
        numbers = self.numbers(words)
        known = 0 if self.values is None else len(self.values)
        if len(self) > known:
            new = self.value(list(islice(self, known, None)))
            self.values = new if self.values is None else np.concatenate([self.values, new])
        return self.values[numbers] if len(words) else np.zeros(0, np.int64)


def joined(texts: list[list]) -> tuple[list, np.ndarray]:
    """All items of the lists in one list, and where each list starts (one more entry: the end)."""
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=bounds[1:])
    return [item for t in texts for item in t], bounds


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` for each text; ``bounds`` as from :func:`joined`, texts may be empty."""
    total = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype if values.dtype.kind == "f" else np.int64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        total[full] = np.add.reduceat(values, bounds[full], axis=0, dtype=total.dtype)
    return total
