"""Score texts with a language model of up to three words, kept in compact tries.

The probability of a word ``w`` after ``u v`` joins the counts of three words, two words and one::

    (c(u v w) + a(v) * (c(v w) + m * p(w))) / (c(u v) + a(v) * (c(v) + m))

The weight ``a(v)`` is larger for rarer ``v``.  The chances of all words after ``u v`` add up to one whatever it is, so a bounded
table of the most frequent words is enough for it.  The upper part needs counts of sequences that end in ``w``, the lower
one of those that end in ``v``.  So each word's tokens can be scored where the counts of that word are, and a text's score is the
sum of what comes back.

All tokens are dealt to shards by their word; the tokens of very frequent words are spread further by the word before,
those of very frequent pairs by the word before that, and those of very frequent triples by the chunk of texts they are in.
Such words, pairs and triples are counted beforehand.
From its training tokens a shard builds a trie of three levels: words, the words before each, and the words before those.
Monotone pointers lead from level to level; all are Elias-Fano sequences in memory maps, with quantised logarithms of the
smoothed values.  A token is looked up by searching its word, and then each word before it within the range of the last.
The number of shards grows with the corpus; a shard's size does not.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesmith.llm.elias_fano import EliasFano, mapped
from quotesmith.llm.texts import Vocabulary, documents, id_remainder, joined, slices

#: Weight of a word's own probability, in tokens, and that of what is known of pairs.
SMOOTHING = 50.0
PAIR_WEIGHT = 5.0
#: Words that are listed with their counts for the weight of pairs; all others are weighted as if they occurred ``RARE`` times.
LISTED = 1 << 16
RARE = 100.0
#: Tokens of a shard, and tokens (and documents) that a task packs together.
SHARD_TOKENS = 1_000_000
CHUNK_TOKENS = 2_000_000
CHUNK_TEXTS = 1 << 16
#: White space cannot be in a word, so these are no words: a text's end, and what stands before its start.
END, START = b"\n", b" "
#: Steps per unit in which logarithms are kept.
STEPS = 4096
HALF = np.uint64(32)


def _hashed(new: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in new], np.uint64)


def _tokens(texts: list[bytes], table: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and ends, and where each text starts."""
    flat, bounds = joined([[*t.lower().split(), END] for t in texts])
    return table.lookup(flat).astype(np.uint64), bounds


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where rows begin that differ from the one before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _ranks(starts: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows the number of its run."""
    return np.repeat(np.arange(len(starts)), np.diff(np.append(starts, n)))


def _contexts(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The two words before each token, the nearer one in the upper half, as the lower halves of their hashes."""
    start, context = _hashed([START]).astype(np.uint32), []
    for _ in range(2):
        words = np.concatenate([start, words[:-1]]).astype(np.uint32)
        words[bounds[:-1]] = start
        context.append(words.astype(np.uint64))
    return (context[0] << HALF) | context[1]


def _among(frequent: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(indices, places): which values are in the sorted array ``frequent``, and where there."""
    if not len(frequent):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)
    found = np.flatnonzero(frequent[place] == values)
    return found, place[found]


def _sorted_counts(counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(sorted(counts), np.uint64), np.array([counts[k] for k in sorted(counts)], np.int64)


def _frequent(levels: list[tuple], words: np.ndarray, contexts: np.ndarray) -> tuple[list[tuple], np.ndarray]:
    """Sequences that are frequent words, pairs and triples: (indices, places) for each level, and keys for the next level.

    A key is the place of the frequent sequence with one more word before it.
    """
    index, keys, found = np.arange(len(words)), words, []
    for depth, (frequent, _) in enumerate(levels):
        mine, place = _among(frequent, keys)
        index = index[mine]
        found.append((index, place))
        further = contexts[index] >> HALF if depth == 0 else contexts[index] & np.uint64(0xFFFFFFFF)
        keys = (place.astype(np.uint64) << HALF) | further
    return found, keys


def sequence_counts(texts: DataFrame, levels: list[tuple] = ()) -> DataFrame:
    """Rows (word, n): the tokens of each word's hash, counted in each task before the shuffle.

    With frequent sequences of one or two ``levels``, these are counted with one more word before them instead.
    """
    def counted(batches):
        table, held, size = Vocabulary(_hashed), [], 0

        def summed():
            words, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])

        for _, part in slices(batches):
            words, bounds = _tokens(part, table)
            held.append(_frequent(levels, words, _contexts(words, bounds))[1] if levels else words)
            size += len(held[-1])
            if size >= CHUNK_TOKENS:
                yield summed()
                held, size = [], 0
        if held:
            yield summed()

    return texts.mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


PACKED = "chunk long, shard long, words binary, sizes binary, contexts binary, texts binary, train binary, tokens binary"


def _dealt(shards: int, part: int, levels: list[tuple]):
    """Tokens packed by chunk of texts and shard: each word once with its number of tokens, then per token the words before and the text.

    One more row for each chunk keeps the texts' ids and numbers of tokens.  Frequent sequences, given with their
    counts, are spread in parts of about ``part`` tokens.
    """
    spread = [(n // part + 1).astype(np.uint64) for _, n in levels]

    def packed(chunk, ids, train, held):
        words, contexts, text = (np.concatenate(c) for c in zip(*held, strict=True))
        held.clear()  # the parts would stay in memory while the rows are sent
        n_tokens, flags = np.bincount(text, minlength=len(ids)), np.packbits(train).tobytes()
        turn = np.uint64((chunk >> 32) + chunk % (1 << 32))  # task and chunk in it
        shard = words % np.uint64(shards)
        steps = [lambda i: contexts[i] >> HALF, lambda i: contexts[i] & np.uint64(0xFFFFFFFF), lambda i: turn]
        for (hot, place), parts, step in zip(_frequent(levels, words, contexts)[0], spread, steps, strict=False):
            shard[hot] = (shard[hot] + step(hot) % parts[place]) % np.uint64(shards)
        order = np.argsort(words, kind="stable")
        order = order[np.argsort(shard[order].astype(np.uint32), kind="stable")]
        words, contexts, text, shard = words[order], contexts[order], text[order].astype(np.uint16), shard[order]
        starts = _runs(shard)
        rows = [(chunk, chunk % shards, None, None, None, None, None, n_tokens.astype(np.uint32).tobytes())]
        for first, end in zip(starts, [*starts[1:], len(shard)], strict=True):
            run = _runs(words[first:end])
            columns = words[first:end][run], np.diff([*run, end - first]).astype(np.uint32), contexts[first:end], text[first:end]
            rows.append((chunk, int(shard[first]), *[c.tobytes() for c in columns], flags, None))
        kinds = [pa.int64()] * 2 + [pa.binary()] * 6
        lists = pa.ListArray.from_arrays(pa.array([0] + [len(ids)] * len(rows), pa.int32()), ids)
        return pa.RecordBatch.from_arrays([*[pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], lists],
                                          ["chunk", "shard", "words", "sizes", "contexts", "texts", "train", "tokens", "ids"])

    def run(batches):
        table = Vocabulary(_hashed)
        chunk, ids, train, held, size, count = TaskContext.get().partitionId() << 32, [], [], [], 0, 0
        for batch, texts in slices(batches):
            for cut in range(0, len(texts), CHUNK_TEXTS):
                part = texts[cut:cut + CHUNK_TEXTS]
                if held and (size >= CHUNK_TOKENS or count + len(part) > CHUNK_TEXTS):
                    yield packed(chunk, pa.concat_arrays(ids), np.concatenate(train), held)
                    chunk, ids, train, held, size, count = chunk + 1, [], [], [], 0, 0
                words, bounds = _tokens(part, table)
                held.append((words, _contexts(words, bounds), np.repeat(np.arange(count, count + len(part)).astype(np.uint16), np.diff(bounds))))
                ids.append(batch.column("doc_id").slice(cut, len(part)))
                train.append(batch.column("train").slice(cut, len(part)).to_numpy(zero_copy_only=False).astype(bool))
                size, count = size + len(words), count + len(part)
        if held:
            yield packed(chunk, pa.concat_arrays(ids), np.concatenate(train), held)

    return run


class ContextTrie:
    """Words, for each the words seen before it, and for each of these pairs the words before; pairs and triples have values."""

    def __init__(self, words: np.ndarray, contexts: np.ndarray, pair_values: np.ndarray, values: np.ndarray):
        """Distinct triples in order, each with the logarithm kept for its pair and its own."""
        starts, pairs = _runs(words), _runs(words, contexts >> HALF)
        self.words = EliasFano(words[starts])
        self.levels = []
        for above, nodes, before, kept in ((starts, pairs, contexts >> HALF, pair_values),
                                           (pairs, np.arange(len(words)), contexts & np.uint64(0xFFFFFFFF), values)):
            first = np.append(np.searchsorted(nodes, above), len(nodes))
            parent = np.repeat(np.arange(len(above), dtype=np.uint64), np.diff(first))
            self.levels.append((EliasFano(first.astype(np.uint64)), EliasFano((parent << HALF) | before[nodes]), mapped(self.quantised(kept[nodes]))))

    @staticmethod
    def quantised(value: np.ndarray) -> np.ndarray:
        """Logarithms between -16 and 16 in two bytes."""
        return np.clip(np.rint((value / 2 + 8) * STEPS), 0, 65535).astype(np.uint16)

    def found(self, words: np.ndarray, contexts: np.ndarray, unknown: np.ndarray) -> np.ndarray:
        """For distinct triples in order the value of the longest known part; ``unknown`` holds that of each pair if not even the pair is known.

        What triples share is searched once.
        """
        above, pairs = _runs(words), _runs(words, contexts >> HALF)
        if not self.words.n:
            return unknown[_ranks(pairs, len(words))]
        node, known = self.words.successor(words[above])
        values = None
        for (pointers, below, kept), before, asked in zip(self.levels, (contexts >> HALF, contexts & np.uint64(0xFFFFFFFF)),
                                                          (pairs, np.arange(len(words))), strict=True):
            node = np.where(known, node, 0)
            first, end = (pointers.get(node + j).astype(np.int64) for j in (0, 1))
            up = _ranks(np.searchsorted(asked, above), len(asked))
            wanted = (node.astype(np.uint64) << HALF)[up] | before[asked]
            node, known = below.successor(wanted, first[up], np.where(known, end, first)[up])
            values = (unknown if values is None else values[up]).copy()
            values[known] = (kept[node[known]] / STEPS - 8) * 2
            above = asked
        return values


def _pair_weights(listed: tuple, words: np.ndarray, smoothing: float) -> np.ndarray:
    """How much pairs count after each word, given by the lower half of its hash."""
    count = np.full(len(words), RARE)
    found, place = _among(listed[0], words)
    count[found] = listed[1][place]
    return PAIR_WEIGHT / (count + smoothing)


def _score_shard(levels: list[tuple], listed: tuple, tokens: int, distinct: int, smoothing: float):
    """Arrow function: for each chunk the sums of its texts over the shard's words; rows with ids pass unchanged."""
    start, end_word = _hashed([START]).astype(np.uint32), _hashed([END])

    def scored(rows: pa.Table) -> list[np.ndarray]:
        def column(name, kind):
            return [np.frombuffer(v, kind) for v in rows.column(name).to_pylist()]

        words = np.concatenate([np.repeat(w, n) for w, n in zip(column("words", np.uint64), column("sizes", np.uint32), strict=True)])
        contexts = np.concatenate(column("contexts", np.uint64))
        train = [np.unpackbits(t) for t in column("train", np.uint8)]
        first = np.cumsum([0, *map(len, train)])
        text = np.concatenate([t + np.uint32(f) for t, f in zip(column("texts", np.uint16), first[:-1], strict=True)])
        order = np.lexsort((contexts, words))
        words, contexts, text = words[order], contexts[order], text[order]
        del order
        learnt = np.concatenate(train)[text]

        starts = _runs(words)
        sizes = np.diff(np.append(starts, len(words)))
        triples = _runs(words, contexts)
        repeats = np.diff(np.append(triples, len(words)))
        words, contexts = words[triples], contexts[triples]  # from here on one entry per distinct triple
        word_starts, pair_starts = _runs(words), _runs(words, contexts >> HALF)
        rank, pair_rank = _ranks(word_starts, len(words)), _ranks(pair_starts, len(words))
        of_triple = np.add.reduceat(learnt, triples, dtype=np.int64)
        of_word, of_pair = (np.add.reduceat(of_triple, s) for s in (word_starts, pair_starts))
        # Frequent sequences have tokens in other shards too.
        for (hot, place), (_, totals), counts, ranks in zip(
                _frequent(levels, words, contexts)[0], levels, (of_word, of_pair, of_triple), (rank, pair_rank, np.arange(len(words))), strict=False):
            counts[ranks[hot]] = totals[place]
        base = np.log10((of_word + 0.1) / (tokens + 0.1 * (distinct + 1)))

        word, before, rank = words[pair_starts], (contexts[pair_starts] >> HALF).astype(np.uint32), rank[pair_starts]  # of each pair
        weight = _pair_weights(listed, before, smoothing)
        own = smoothing * 10.0 ** base[rank]
        pair = weight * (of_pair + own)
        seen = np.flatnonzero(of_triple)
        of_seen = pair_rank[seen]
        trie = ContextTrie(words[seen], contexts[seen], np.log10(pair)[of_seen], np.log10(of_triple[seen] + pair[of_seen]))
        values = trie.found(words, contexts, np.log10(weight * own))
        # What the next token is divided by.  A text's end stands for the start, which has no token.
        ends = word == end_word
        weight = _pair_weights(listed, np.where(ends, start, word.astype(np.uint32)), smoothing)
        values -= np.log10(np.where(ends, of_word[rank], of_pair) + weight * (of_word[rank] + smoothing))[pair_rank]
        values = np.repeat(values, repeats)
        sums = [np.bincount(text, np.repeat(v, sizes), first[-1]) for v in (of_word > 0, base)]
        sums.append(np.bincount(text, values, first[-1]))
        here = np.bincount(text, minlength=first[-1]) > 0
        result = []
        for low, high in zip(first[:-1], first[1:], strict=True):
            own = np.flatnonzero(here[low:high])
            known, single, full = (s[low:high][own] for s in sums)
            result.append([v.tobytes() for v in (own.astype(np.uint16), known.astype(np.uint32), single, full.astype(np.float32))])
        return result

    def run(shard: pa.Table) -> pa.Table:
        whole = shard.filter(pc.is_valid(shard.column("tokens"))).select(["chunk", "tokens", "ids"])
        rows = shard.filter(pc.is_null(shard.column("tokens")))
        found = scored(rows) if rows.num_rows else []
        columns = [pa.array([f[j] for f in found] + [None] * whole.num_rows, pa.binary()) for j in range(4)]
        kept = pa.concat_tables([rows.select(["chunk", "tokens", "ids"]), whole])
        return pa.table([*kept.columns, *columns], ["chunk", "tokens", "ids", "texts", "known", "base", "full"])

    return run


def _summed(chunk: pa.Table) -> pa.Table:
    """The texts of a chunk with their sums over all shards."""
    whole = chunk.filter(pc.is_valid(chunk.column("tokens"))).combine_chunks()
    tokens, ids = np.frombuffer(whole.column("tokens")[0].as_py(), np.uint32), whole.column("ids").combine_chunks().flatten()
    sums = np.zeros((3, len(tokens)))
    for row in chunk.filter(pc.is_null(chunk.column("tokens"))).select(["texts", "known", "base", "full"]).to_pylist():
        texts = np.frombuffer(row["texts"], np.uint16)
        for total, name, kind in zip(sums, ("known", "base", "full"), (np.uint32, np.float64, np.float32), strict=True):
            total[texts] += np.frombuffer(row[name], kind)
    return pa.table([ids, pa.array(tokens.astype(np.int64)), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"])


def dealt_tokens(rows: DataFrame, shard_tokens: int = SHARD_TOKENS) -> tuple[DataFrame, tuple]:
    """The tokens of ``rows`` (doc_id, train, text) packed for each shard, and the counts that every shard needs:
    frequent words, pairs and triples, listed words, all training tokens and distinct words."""
    texts = rows.where("train").select("text")
    counts = sequence_counts(texts).checkpoint()
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    part = shard_tokens // 4
    shards = tokens // shard_tokens + 1

    def above(found: DataFrame, limit: int) -> dict[int, int]:
        return {r.word % (1 << 64): r.n for r in found.where(F.col("n") > limit).collect()}

    listed = {word % (1 << 32): n for word, n in above(counts, tokens // LISTED).items()}  # at most LISTED words have more
    levels = [_sorted_counts(above(counts, part))]
    while shards > 1 and len(levels) < 3 and len(levels[-1][0]):
        levels.append(_sorted_counts(above(sequence_counts(texts, levels), part)))
    known = levels, (np.array(sorted(listed), np.uint32), _sorted_counts(listed)[1]), tokens, distinct
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_dealt(shards, part, levels), f"{PACKED}, ids array<{kind}>"), known


def text_scores(docs: DataFrame, train: Column, smoothing: float = SMOOTHING, shard_tokens: int = SHARD_TOKENS,
                doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: doc_id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Both scores are log10 probabilities of the whole text, by single words and by up to three words, learnt from the documents
    for which ``train`` holds.  Null and empty texts are one token, the end.  Rows that share an id are
    scored each by itself.  Without any training document nothing is known and all words are equally likely.
    """
    rows = docs.select(docs[doc_id].alias("doc_id"), F.coalesce(train, F.lit(False)).alias("train"), docs[text].alias("text"))
    dealt, known = dealt_tokens(rows, shard_tokens)
    kind = docs.schema[doc_id].dataType.simpleString()
    sums = dealt.groupBy("shard").applyInArrow(
        _score_shard(*known, smoothing),
        f"chunk long, tokens binary, ids array<{kind}>, texts binary, known binary, base binary, full binary")
    return (sums.groupBy("chunk").applyInArrow(_summed, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
            .withColumn("train_tokens", F.lit(known[2]).cast("long")))


def held_out(doc_id: Column) -> Column:
    """A tenth of the documents, which the model does not learn from."""
    return id_remainder(doc_id, 10) == 0


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document's text is, by a model learnt from nine tenths of them."""
    return text_scores(documents(spark, base), ~held_out(F.col("doc_id"))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
