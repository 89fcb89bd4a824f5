"""The prefix trie against a plain one built turn by turn; the chat turns are made up for the test."""

import collections
import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from quotesmith.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows):
    own = collections.defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 9
        turns = own.get(c - c % 5, [])[:h] + own[c][h:]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += children[node] == 0
            saved[node[:d]] += (len(convs) - 1) * (len(node[-1][1].encode()) if node else 0)
    return collections.Counter(
        (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, convs in members.items())


def rows_of(df):
    return collections.Counter(tuple(r) for r in df.collect())


#: Shared openings, odd values, repeated rows, a conversation without an id and one much longer than the others.
ROWS = [
    *[(c, t, "user" if t % 2 else "system", f"turn {t} of {c % 3 if t > 2 else 0}", "x") for c in range(40) for t in range(c % 11 + 1)],
    (41, None, None, None, None), (41, 0, "user", "é 東京", None), (43, 1, "user", "", None), (43, 1, "user", "", None), (None, 0, "user", "lost", None),
    (44, 2, "b", "same number", None), (44, 2, "a", "same number", None), *[(60, t, "user", f"long {t}", None) for t in range(90)],
    *[(61, t, "user", f"long {t}", None) for t in range(95)], *[(62, t, "user", "again " * 50, None) for t in range(20)],
]


@pytest.mark.parametrize("height", [2, 3, 32])
def test_trie_equals_a_plain_one(spark, height):
    conversations = spark.createDataFrame(ROWS, SCHEMA).repartition(5)
    assert rows_of(prefix_trie.prefix_trie(conversations, height)) == plain_trie(ROWS)


def test_whole_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        table = spark.read.parquet(f"{data_root}/{folder}/conversations.parquet")
        rows = [tuple(r) for r in table.select("conv_id", "turn", "role", "text").collect()]
        assert rows_of(prefix_trie.conversation_prefixes(spark, f"{data_root}/{folder}")) == plain_trie(rows)


def test_a_table_without_conversations_has_no_nodes(spark):
    for rows in ([], [(None, 1, "user", "no id", None)]):
        assert prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_ids_of_one_node_are_joined_over_blocks(spark):
    ends = spark.range(5000).select(*[F.lit(n).cast("long").alias(c) for n, c in enumerate(("depth", "a", "b"))], F.col("id").alias("conv_id"))
    assert prefix_trie.ending_digests(ends).first().ends_sha256 == hashlib.sha256(",".join(map(str, range(5000))).encode()).hexdigest()
