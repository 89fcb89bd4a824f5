"""Connected components of a large graph by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(edges: DataFrame) -> tuple:
    """Tells two sets of edges apart."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """Rows (a, root) for links (a, b): ``root`` is the smallest id that ``a`` can reach; roots have no row.

    Each round points the larger neighbours of every node, then the node with its smaller neighbours, at the smallest
    one, until only stars are left: about log(n) rounds.  Minima are taken before each shuffle, so the centre of
    a huge star is no hot spot; the graph is written to the checkpoint folder after each round, never collected.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        centre = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        wide = both.join(centre, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        narrow = wide.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = narrow.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        before, state = state, _state(edges)
        if state == before:
            return edges.select("a", F.col("b").alias("root"))
