"""Pack documents into training sequences of a fixed length with the sum-of-squares rule.

A document's tokens and one separator are cut into pieces only where they exceed a sequence.  Pieces are placed from the
longest to the shortest.  Each goes to the open sequence for which, afterwards, the sum of the squared numbers of open
sequences per remaining gap is smallest, so gaps of many sizes stay available; a new sequence is opened
only if the piece fits nowhere.

Packing needs lengths only.  Pieces are dealt to groups of bounded size by a hash of each piece's columns, and each
group is packed by one task; what a group wastes does not grow with its size.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotesmith.llm.texts import Vocabulary, documents, joined, slices

LENGTH = 2048
SEPARATOR = 0
#: Pieces packed together.
GROUP_PIECES = 100_000

#: Byte-level vocabularies write printable bytes as themselves and number the others from 256 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
CHARACTERS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


class WordTokens:
    """Token ids of words cut at ASCII white space, each distinct word tokenised once.

    This needs a tokenizer that treats such words independently.  Words of Latin letters with an optional full
    stop or comma take a short way to the model, if the tokenizer lower-cases and maps bytes to characters as that way does.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use every core
        self.tokenizer = Tokenizer.from_file(path)
        self.limit = limit
        self.marks = {m: self._whole([m])[0] for m in (".", ",")}
        sample = ["Straße", "été.", "Ab,", "x"]
        self.short_way = [self._short(w) for w in sample] == self._whole(sample)
        self.forget()

    def forget(self) -> None:
        """Drop all words, so that an idle worker holds the tokenizer alone."""
        self.words, self.ids = Vocabulary(), np.zeros(0, np.uint32)
        self.starts = self.sizes = np.zeros(0, np.int64)  # of each word's ids

    def _whole(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]

    def _short(self, word: str) -> list[int] | None:
        """The ids of a word of Latin-1 letters, with or without a mark; None for any other word."""
        tail = self.marks.get(word[-1], [])
        letters = word[:-1] if tail else word
        if not letters.isalpha() or max(letters) > "\xff":
            return None
        spelled = letters.lower()
        if not spelled.isascii():
            spelled = spelled.encode().decode("latin-1").translate(CHARACTERS)
        return [t.id for t in self.tokenizer.model.tokenize(spelled)] + tail

    def _learn(self, new: list[str]) -> None:
        """Append the ids of new words, those that take the long way last."""
        ids, sizes, rest = array("I"), np.zeros(len(new), np.int64), []
        for n, word in enumerate(new):
            found = self._short(word) if self.short_way else None
            if found is None:
                rest.append(n)
            else:
                ids.extend(found)
                sizes[n] = len(found)
        order = np.concatenate([np.delete(np.arange(len(new)), rest), rest]).astype(np.int64)
        for n, found in zip(rest, self._whole([new[n] for n in rest]), strict=True):
            ids.extend(found)
            sizes[n] = len(found)
        starts = np.zeros(len(new), np.int64)
        starts[order] = len(self.ids) + np.cumsum(sizes[order]) - sizes[order]
        self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])
        self.starts, self.sizes = np.concatenate([self.starts, starts]), np.concatenate([self.sizes, sizes])

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where each text starts (one more entry: the end)."""
        flat, bounds = joined([t.split() for t in texts])
        if len(self.words) > self.limit:
            self.forget()
        numbers = self.words.numbers(flat)
        if len(self.words) > len(self.starts):
            self._learn([w.decode() for w in islice(self.words, len(self.starts), None)])
        sizes = self.sizes[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(self.starts[numbers] - ends[:-1], sizes) + np.arange(ends[-1])
        return self.ids[places], ends[bounds]


@lru_cache(maxsize=1)
def _tokens(path: str) -> WordTokens:
    """One tokenizer for all tasks that a Python worker runs."""
    return WordTokens(path)


def place(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) for pieces given in falling order of length."""
    open_ = np.zeros(size + 1)  # sequences by remaining gap; full ones count as none
    with_gap: list[list[int]] = [[] for _ in range(size + 1)]
    sequence, offset, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for n, length in enumerate(lengths.tolist()):
        # moving a sequence from gap g to g - length changes the sum of squares by 2 (open[g - length] - open[g] + 1)
        change = np.where(open_[length:size] > 0, open_[:size - length] - open_[length:size], np.inf)
        if length < size and open_[length] > 0:
            change[0] -= 0.5  # a full sequence leaves the sum
        best = int(change.argmin()) if len(change) else 0
        if len(change) and change[best] < np.inf:
            gap = best + length
            sequence[n] = with_gap[gap].pop()
            open_[gap] -= 1
        else:
            gap, sequence[n], opened = size, opened, opened + 1
        offset[n] = size - gap
        if gap > length:
            open_[gap - length] += 1
            with_gap[gap - length].append(int(sequence[n]))
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, separator: int = SEPARATOR,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's tokens and a separator, cut into pieces of at most ``length``: doc_id, piece, start, length, ids.

    ``ids`` are little-endian unsigned 32-bit numbers.  A null or empty text is the separator alone.
    """
    def cut(batches):
        tokens = _tokens(tokenizer)
        for batch, texts in slices(batches):
            ids, bounds = tokens.encode(texts)
            row, piece, size, parts = [], [], [], []
            for n in range(len(texts)):
                whole = np.append(ids[bounds[n]:bounds[n + 1]], np.uint32(separator)).astype("<u4")
                for k, start in enumerate(range(0, len(whole), length)):
                    part = whole[start:start + length]
                    row.append(n)
                    piece.append(k)
                    size.append(len(part))
                    parts.append(part.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()),
                 pa.array([k * length for k in piece], pa.int64()), pa.array(size, pa.int64()), pa.array(parts, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])
        tokens.forget()

    id_type = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
            .mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids binary"))


def pack(pieces: DataFrame, size: int = LENGTH, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (with doc_id, piece and length) plus ``sequence_id`` and ``offset``, their place.

    A sequence's pieces fill it from offset 0 without gaps.  Ties are broken by id, so a repeated task places alike.
    Repeated rows are placed each for itself.
    """
    groups = -(-pieces.count() // group_pieces) or 1
    schema = [*pieces.schema.fields]

    def packed(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = place(table.column("length").to_numpy(), size)
        first = table.column("group")[0].as_py() << 32
        return (table.drop_columns(["group"]).append_column("sequence_id", pa.array(sequence + first))
                .append_column("offset", pa.array(offset)))

    out = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in schema], "sequence_id long, offset long"])
    return pieces.withColumn("group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups))).groupBy("group").applyInArrow(packed, out)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each document's tokens lie in the packed sequences; ``TOKENIZER_DIR`` holds the vocabulary file."""
    return packed_places(documents(spark, base), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def packed_places(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The packing of ``docs`` without the tokens themselves, which a checksum stands for."""
    pieces = token_pieces(docs, tokenizer)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).checkpoint())
