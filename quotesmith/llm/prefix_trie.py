"""Prefix trie of conversations: which openings they share, and what a cache of shared prefixes would save.

A node is a distinct sequence of first turns.  It is known by its depth and two running sums (exclusive or) of hashes of its
turns, so a turn's node needs only the turns before it in its own conversation.  What a node gathers from its subtree is added up
band by band: every node sends its own figures to its ancestors inside its band of ``HEIGHT`` depths, then
the bands' top nodes, whose figures now stand for whole pieces of the tree, form a tree of a thirty-second of the height
that is added up in the same way, and their totals go back to the band above.  So no node is copied more than
``HEIGHT`` times, and even a conversation of a million turns takes four rounds.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Depths in a band.
HEIGHT = 32
#: Turns of one conversation, or ids of one node, that are handled together.
BLOCK = 1024
#: Conversations that open alike, and the most turns they may borrow plus one.
FAMILY, BORROWED = 5, 9
NODE = ["depth", "a", "b"]


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Rows (conv_id, place, x, y, n_bytes): each turn's place in its conversation from 1, two digests, and its text's UTF-8 bytes.

    Turns that share a number are ordered by role and text: by their first 64 characters, then by digest.  The
    order is found over ranges of the sorted table, so a conversation of any length is spread over tasks.
    """
    role, text = (F.coalesce(conversations[c], F.lit("")) for c in ("role", "text"))
    turns = conversations.where(conversations["conv_id"].isNotNull()).select(
        conversations["conv_id"].alias("conv_id"), conversations["turn"].alias("turn"), F.left(role, F.lit(64)).alias("role"),
        F.left(text, F.lit(64)).alias("opening"), F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), role, text).alias("y"),
        F.octet_length(text).cast("long").alias("n_bytes"))
    order = ["turn", "role", "opening", "x", "y"]
    ranges = turns.repartitionByRange("conv_id", *order).withColumn("range", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("conv_id", "range").agg(F.count(F.lit(1)).alias("n"))
              .select("conv_id", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("conv_id", "range").orderBy(*order))
    return (ranges.withColumn("place", place).join(starts, ["conv_id", "range"])
            .select("conv_id", (F.col("start") + F.col("place")).alias("place"), "x", "y", "n_bytes"))


def with_family_openings(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give every conversation the opening of its family's first one: (conversations, their turns).

    Conversation c starts with the first h turns of c - c % 5 and goes on with its own turns after its first h, where h is the
    CRC-32 of its id as text, modulo 9.  The first result has one row (conv_id, n_turns) for each conversation, the
    second a row (conv_id, depth, x, y, n_bytes, ends) for each of their turns; ``ends`` marks the last one.
    """
    sizes = turns.groupBy("conv_id").agg(F.max("place").alias("n"))
    first = sizes.select(F.col("conv_id").alias("head_id"), F.col("n").alias("n_head"))
    own = sizes.withColumn("head_id", F.col("conv_id") - F.col("conv_id") % FAMILY).withColumn("h", F.crc32(F.col("conv_id").cast("string")) % BORROWED)
    n_head = F.least("h", F.coalesce("n_head", F.lit(0)))
    members = (own.join(first, "head_id", "left").select("conv_id", "head_id", "h", n_head.alias("n_head"))
               .join(sizes, "conv_id").select("conv_id", "head_id", "h", "n_head", (F.col("n_head") + F.greatest(F.col("n") - F.col("h"), F.lit(0))).alias("n_turns"))
               .checkpoint())
    opening = turns.where(F.col("place") < BORROWED).withColumnRenamed("conv_id", "head_id").join(members, "head_id").where("place <= n_head")
    rest = turns.join(members.drop("head_id"), "conv_id").where("place > h").withColumn("place", F.col("place") - F.col("h") + F.col("n_head"))
    columns = ["conv_id", F.col("place").alias("depth"), "x", "y", "n_bytes", (F.col("place") == F.col("n_turns")).alias("ends")]
    return members.select("conv_id", "n_turns"), opening.select(*columns).unionByName(rest.select(*columns))


def prefixes(turns: DataFrame) -> DataFrame:
    """``turns`` with the node (depth, a, b) that each one leads to, and its parent's sums (up_a, up_b)."""
    block = F.floor(F.col("depth") / BLOCK)
    hashed = turns.select("*", block.alias("block"), F.xxhash64("depth", "x", "y").alias("turn_a"), F.xxhash64(F.lit(1), "depth", "x", "y").alias("turn_b")).drop("x", "y")
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (hashed.groupBy("conv_id", "block").agg(F.bit_xor("turn_a").alias("a"), F.bit_xor("turn_b").alias("b"))
              .select("conv_id", "block", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"start_{c}") for c in "ab"]))
    summed = hashed.select("*", *[F.bit_xor(f"turn_{c}").over(so_far).alias(f"sum_{c}") for c in "ab"]).join(starts, ["conv_id", "block"])
    node = {c: F.col(f"sum_{c}").bitwiseXOR(F.col(f"start_{c}")) for c in "ab"}
    return summed.select("conv_id", "depth", *[node[c].alias(c) for c in "ab"], *[node[c].bitwiseXOR(F.col(f"turn_{c}")).alias(f"up_{c}") for c in "ab"], "n_bytes", "ends")


def subtree_sums(paths: DataFrame, nodes: DataFrame, values: list[str], deepest: int, height: int = HEIGHT, step: int = 1) -> DataFrame:
    """Rows (depth, a, b, conv_id, *values): each node's ``values`` summed over its subtree.

    ``nodes`` have depths that ``step`` divides and name a conversation that passes through them; ``paths`` has the nodes
    (conv_id, depth, a, b) of all conversations at these depths but the root.
    """
    band = step * height
    chains = (paths.groupBy("conv_id", F.floor(F.col("depth") / band).alias("band"))
              .agg(F.collect_list(F.struct(*NODE)).alias("chain")))  # at most ``height`` nodes
    root = F.array(F.struct(F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")))

    def to_ancestors(rows: DataFrame) -> DataFrame:
        """The rows' values once for each ancestor in the band of their parent."""
        placed = rows.where("depth > 0").withColumn("band", F.floor((F.col("depth") - step) / band)).join(chains, ["conv_id", "band"])
        above = F.filter("chain", lambda node: node["depth"] < F.col("depth"))
        above = F.when(F.col("band") == 0, F.concat(root, above)).otherwise(above)
        return placed.select(F.explode(above).alias("node"), *values).select("node.*", F.lit(None).cast("long").alias("conv_id"), *values)

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*NODE).agg(F.max("conv_id").alias("conv_id"), *[F.sum(v).alias(v) for v in values])

    nodes, top = nodes.select(*NODE, "conv_id", *values), F.col("depth") % band == 0
    inside = summed(nodes.unionByName(to_ancestors(nodes.where(~top))))
    if deepest < band:
        return inside
    inside = inside.checkpoint()
    tops = subtree_sums(paths.where(top), inside.where(top), values, deepest, height, band).checkpoint()
    return summed(inside.where(~top).unionByName(to_ancestors(tops).where(~top))).unionByName(tops)


def _digests(batches):
    """SHA-256 of each node's pieces of text, which arrive in order and are never held together."""
    node, running = None, None

    def row():
        return pa.RecordBatch.from_arrays([*[pa.array([v], pa.int64()) for v in node], pa.array([running.hexdigest()])], [*NODE, "ends_sha256"])

    for batch in batches:
        done = []
        for *key, piece in zip(*[batch.column(c).to_pylist() for c in (*NODE, "piece")], strict=True):
            if key == node:
                running.update(b",")
            else:
                if node:
                    done.append((*node, running.hexdigest()))
                node, running = key, hashlib.sha256()
            running.update(piece.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], [*NODE, "ends_sha256"])
    if node:
        yield row()


def ending_digests(ends: DataFrame) -> DataFrame:
    """For each node the SHA-256 of the ids (depth, a, b, conv_id) of ``ends``, ascending and joined by commas."""
    pieces = (ends.groupBy(*NODE, F.floor(F.col("conv_id") / BLOCK).alias("block"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("piece")))
    return (pieces.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "piece")
            .mapInArrow(_digests, "depth long, a long, b long, ends_sha256 string"))


def prefix_trie(conversations: DataFrame, height: int = HEIGHT) -> DataFrame:
    """One row per node of the trie over conversations that open as their family does (:func:`with_family_openings`).

    ``conv_id`` is the smallest conversation that passes through the node, ``depth`` its number of turns,
    ``parent_conv_id`` the parent's ``conv_id`` (null at the root), ``n_convs`` the conversations through it, ``n_children`` and
    ``n_leaves`` its children and the leaves below it (itself, if it is one), ``saved_tokens`` the bytes of text in its
    subtree that a cache need not process again, and ``ends_sha256`` the SHA-256 of the ids of the conversations that end there.

    Conversations without an id are left out; a null role or text is empty; a null turn number comes first; repeated rows are
    turns of their own; other columns are ignored.  An empty table has no nodes.
    """
    convs, turns = with_family_openings(numbered_turns(conversations).checkpoint())
    paths = prefixes(turns).checkpoint()
    zero = [F.lit(0).cast("long").alias(c) for c in NODE]
    root = convs.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    nodes = (paths.groupBy(*NODE).agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"),
                                      *[F.first(c).alias(c) for c in ("up_a", "up_b", "n_bytes")])
             .unionByName(root.select(*zero, "n_convs", "conv_id", F.lit(0).cast("long").alias("n_bytes")), allowMissingColumns=True).checkpoint())
    children = (nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    counted = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    own = counted.select(*NODE, "conv_id", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    sums = subtree_sums(paths.select("conv_id", *NODE), own, ["n_leaves", "saved_tokens"], deepest, height).drop("conv_id")
    ends = ending_digests(paths.where("ends").select(*NODE, "conv_id").unionByName(convs.where("n_turns = 0").select(*zero, "conv_id")))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    return (counted.join(sums, NODE).join(ends, NODE, "left").join(parents, ["depth", "up_a", "up_b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def conversation_prefixes(spark: SparkSession, base: str) -> DataFrame:
    """The prefix trie of all conversations."""
    return prefix_trie(spark.read.parquet(f"{base}/conversations.parquet"))
