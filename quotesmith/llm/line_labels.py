"""Keep documents that are mostly content, by labelling their lines as content or boilerplate.

A linear-chain conditional random field scores each line by its look (length, capitals, signs, digits, repeated words)
and each pair of neighbouring labels; the Viterbi algorithm finds the best labels for all lines of a text.
The share of characters in content lines then decides.  Texts that are very short or mostly repeat themselves fail
before that.  The field is learnt from documents whose quality is known; see :func:`fit_line_field`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesmith.llm.learning import Adam, picked_labels
from quotesmith.llm.texts import Vocabulary, documents, joined, slices, sums_by_text

#: Labelled documents to learn from, at most.
SAMPLE = 2_000
#: Whole texts are learnt from in pieces of so many lines.
PIECE_LINES = 64
MIN_WORDS = 50
MOST_REPEATED = 0.5
MIN_CONTENT = 0.5


def _flags(test) -> np.ndarray:
    return np.array([test(b) for b in range(256)], np.uint8)


#: By byte: white space; the first of a character that is none; a sign; a capital; a digit.
SPACE = _flags(lambda b: b in b" \t\n\r\x0b\x0c")
CHARACTER = _flags(lambda b: b not in b" \t\n\r\x0b\x0c" and b & 0xC0 != 0x80)
SIGN = _flags(lambda b: b in b"#*$%&|<>")
CAPITAL = _flags(lambda b: 65 <= b <= 90)
DIGIT = _flags(lambda b: 48 <= b <= 57)


def _repeated_words(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which words lie in three-word windows that their text holds at least twice."""
    marked = np.zeros(len(words), bool)
    if len(words) < 3:
        return marked
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    size = int(words.max()) + 1
    pair = words[:-2] * size + words[1:-1]
    if size >= 1 << 21:  # else three numbers fit into 63 bits
        pair = np.unique(pair, return_inverse=True)[1]
    key = pair * size + words[2:]
    inside = np.flatnonzero(owner[:-2] == owner[2:])
    order = inside[np.argsort(key[inside], kind="stable")]  # equal windows of a text become neighbours
    same = (key[order[1:]] == key[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    windows = np.union1d(order[1:][same], order[:-1][same])
    for j in range(3):
        marked[windows + j] = True
    return marked


def measure(texts: list[bytes]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Counts per text, features per line, the lines' characters, and where each text's lines start."""
    lines, line_bounds = joined([t.split(b"\n") for t in texts])
    words, word_bounds = joined([line.split() for line in lines])
    numbers = Vocabulary().numbers(words)
    text_bounds = word_bounds[line_bounds]
    raw = np.frombuffer(b"\n".join([*lines, b""]), np.uint8)
    starts = np.cumsum([0, *[len(line) + 1 for line in lines]])[:-1]
    characters, signs, capitals, digits = (np.add.reduceat(t[raw], starts, dtype=np.int64) for t in (CHARACTER, SIGN, CAPITAL, DIGIT))
    dividers, space = SIGN[raw], SPACE[raw]  # signs that stand alone between words, as in menus
    dividers[1:] &= space[:-1]
    dividers[:-1] &= space[1:]
    twice = np.zeros(len(lines), np.int64)  # lines with a word that equal an earlier one of their text
    for first, end in zip(line_bounds[:-1].tolist(), line_bounds[1:].tolist(), strict=True):
        seen = set()
        for n in range(first, end):
            if word_bounds[n + 1] > word_bounds[n]:
                if lines[n] in seen:
                    twice[n] = 1
                seen.add(lines[n])
    again = np.zeros(len(numbers), np.int64)
    again[1:] = numbers[1:] == numbers[:-1]
    n_words = np.diff(word_bounds)
    ends = np.array([line.rstrip()[-1:] in (b".", b"!", b"?", b":") for line in lines], float)
    count = np.maximum(characters, 1)
    features = np.column_stack([
        np.ones(len(lines)), np.log1p(characters) / 4, capitals / count, np.sqrt(signs / count), digits / count,
        np.minimum(sums_by_text(again, word_bounds) / np.maximum(n_words, 1), 1), twice, ends, characters / np.maximum(n_words, 1) / 10, n_words == 0,
        np.sqrt(np.add.reduceat(dividers, starts, dtype=np.int64) / np.maximum(n_words, 1))])
    counts = {
        "n_words": np.diff(text_bounds), "word_chars": sums_by_text(characters, line_bounds), "n_symbols": sums_by_text(signs, line_bounds),
        "n_dup_lines": sums_by_text(twice, line_bounds),
        "n_repeat_words": sums_by_text(_repeated_words(numbers, text_bounds).astype(np.int64), text_bounds)}
    return counts, features, characters, line_bounds


class LineField:
    """A linear-chain conditional random field with two labels: 0 boilerplate, 1 content."""

    def __init__(self, n_features: int):
        self.weights, self.moves = np.zeros((n_features, 2)), np.zeros((2, 2))

    def train(self, sequences: list[np.ndarray], labels: list[np.ndarray], steps: int = 200) -> None:
        """Maximise the likelihood of each sequence having its labels, one a line."""
        longest = max(map(len, sequences))
        x = np.zeros((longest, len(sequences), len(self.weights)))
        truth = np.zeros((longest, len(sequences), 2))
        for n, (sequence, own) in enumerate(zip(sequences, labels, strict=True)):
            x[:len(sequence), n], truth[:len(sequence), n] = sequence, np.eye(2)[own]
        real = truth.sum(2, keepdims=True)
        made = np.einsum("tni,tnj->ij", truth[:-1], truth[1:])  # moves from label to label
        total, optimiser = real.sum(), Adam([self.weights, self.moves], 0.05)
        for _ in range(steps):
            scores = x @ self.weights
            ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
            ahead[0] = scores[0]
            for t in range(1, longest):
                step = np.logaddexp(*(ahead[t - 1][:, i, None] + self.moves[i] for i in (0, 1))) + scores[t]
                ahead[t] = np.where(real[t] > 0, step, ahead[t - 1])
            for t in range(longest - 2, -1, -1):
                after = scores[t + 1] + behind[t + 1]
                behind[t] = np.where(real[t + 1] > 0, np.logaddexp(*(after[:, j, None] + self.moves[:, j] for j in (0, 1))), 0)
            whole = np.logaddexp(ahead[-1][:, 0], ahead[-1][:, 1])
            share = np.exp(ahead + behind - whole[None, :, None]) * real
            both = np.exp(ahead[:-1, :, :, None] + self.moves + (scores + behind)[1:, :, None, :] - whole[None, :, None, None])
            moves = (both * real[1:, :, :, None]).sum((0, 1)) - made
            optimiser.update([np.einsum("tnf,tnl->fl", x, share - truth) / total + 1e-4 * self.weights, moves / total])

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The best label of every line; all texts advance together, line by line."""
        scores = features @ self.weights
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = bounds[:-1][order], lengths[order]
        came = np.zeros((len(scores), 2), np.int8)
        best = scores[starts].copy()
        active = np.searchsorted(-lengths, -np.arange(int(lengths.max(initial=0)) + 1), "left")  # texts longer than t
        for t in range(1, len(active) - 1):
            n = active[t]
            paths = best[:n, :, None] + self.moves
            came[starts[:n] + t] = paths.argmax(1)
            best[:n] = paths.max(1) + scores[starts[:n] + t]
        labels, last = np.zeros(len(scores), np.int8), best.argmax(1)
        for t in range(len(active) - 2, -1, -1):
            n = active[t]
            labels[starts[:n] + t] = last[:n]
            last[:n] = came[starts[:n] + t, last[:n]]
        return labels


def _sample(batches):
    """The features of all lines of each text."""
    for batch, texts in slices(batches):
        _, features, _, bounds = measure(texts)
        rows = [features[first:end].astype(np.float32).tobytes() for first, end in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(rows, pa.binary())], ["quality", "lines"])


def fit_line_field(texts: list[np.ndarray], quality: np.ndarray) -> LineField:
    """A field learnt from the lines' features of whole texts, of which only the quality of each text is known.

    Good texts hold menus and notices, poor ones some prose.  So a first field without neighbours learns how the lines of
    good and poor texts look; then each line is labelled by its own look, and the second field learns from
    these labels and their order.
    """
    lines, owners = np.concatenate(texts), np.repeat(quality, [len(t) for t in texts])
    looks = LineField(lines.shape[1])
    looks.train(list(lines[:, None]), list(owners[:, None]))
    labels = (lines @ looks.weights).argmax(1)
    ends = np.cumsum([len(t) for t in texts])
    cuts = np.unique(np.concatenate([np.arange(end - len(t), end, PIECE_LINES) for t, end in zip(texts, ends, strict=True)]))[1:]
    field = LineField(lines.shape[1])
    field.train(np.split(lines, cuts), np.split(labels, cuts))
    return field


def train_line_field(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, doc_id: str = "doc_id", text: str = "text") -> LineField | None:
    """A field learnt from at most ``sample`` labelled documents, picked by a hash of the id; None without both labels."""
    picked = picked_labels(labels, sample)
    known = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text")).join(F.broadcast(picked), "doc_id").select("quality", "text")
    rows = known.mapInArrow(_sample, "quality int, lines binary").orderBy(F.xxhash64("lines"), "quality").limit(sample).collect()
    if len({r.quality for r in rows}) < 2:
        return None
    n_features = measure([b""])[1].shape[1]
    texts = [np.frombuffer(r.lines, np.float32).reshape(-1, n_features).astype(float) for r in rows]
    return fit_line_field(texts, np.array([r.quality for r in rows]))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_documents(docs: DataFrame, field: LineField | None, text: str = "text") -> DataFrame:
    """One row per input row: ``document`` (the whole input row), the counts, ``base_failed``, ``content_share`` and ``kept``.

    ``base_failed`` marks texts of fewer than fifty words, null and empty ones among them, and texts more than half of whose words lie in
    repeated three-word windows.  Others are kept if at least half of their characters are in content lines;
    without a field all lines are content.
    """
    def judged(batches):
        for batch, texts in slices(batches):
            counts, features, characters, bounds = measure(texts)
            content = field.decode(features, bounds) if field else np.ones(len(features))
            share = sums_by_text(characters * content, bounds) / np.maximum(counts["word_chars"], 1)
            failed = (counts["n_words"] < MIN_WORDS) | (counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), *[pa.array(counts[c].astype(np.int64)) for c in COUNTS],
                 pa.array(failed), pa.array(share.astype(np.float64)), pa.array(~failed & (share >= MIN_CONTENT))],
                ["document", *COUNTS, "base_failed", "content_share", "kept"])

    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"), docs[text].alias("text"))
    return rows.mapInArrow(judged, f"document {rows.schema['document'].dataType.simpleString()}, "
                           + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, content_share double, kept boolean")


def content_documents(spark: SparkSession, base: str) -> DataFrame:
    """Which documents are mostly content, with the counts behind the verdict."""
    docs = documents(spark, base).select("doc_id", "text")
    field = train_line_field(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return judge_documents(docs, field).select("document.doc_id", *COUNTS, "base_failed", "kept", "content_share")
