"""A keyed table stored as its changes: a micro-batch writes only the rows that replace or add a key.

Readers merge the newest full version with the changes written since and take the greatest row per key.  Every
``compact_every`` batches the merged table becomes the next full version, so a read never has to merge more than the
changes of two such spans.  The changes of the span before the newest version are read too: a writer that began before
the version was made may have finished after it, and merging a change twice alters nothing.

Layout under a target folder: ``versions`` and ``_commits`` as in :mod:`quotesmith.sinks.commits`, and ``changes/<n>`` with
the appended changes that follow version ``n - 1``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesmith.operators.keyed import latest_per_key
from quotesmith.sinks.commits import append_batch, newest_version, read_appended, read_version, write_version


def _span(spark: SparkSession, target: str) -> int:
    """Number of the span that changes are written to now: the count of full versions."""
    newest = newest_version(spark, target)
    return 0 if newest is None else newest + 1


def stored_rows(spark: SparkSession, target: str, columns) -> DataFrame | None:
    """All rows that readers merge, several per key, or None while nothing is stored."""
    span, found = _span(spark, target), None
    parts = [read_version(spark, target, span - 1) if span else None]
    parts += [read_appended(spark, f"{target}/changes/{n}") for n in (span - 1, span) if n >= 0]
    for part in parts:
        if part is not None:
            part = part.select(*columns)
            found = part if found is None else found.unionByName(part)
    return found


def read_changes(spark: SparkSession, target: str, key: str | list[str], order: Column, columns) -> DataFrame | None:
    """The table as of now, one row per key, or None while nothing is stored."""
    rows = stored_rows(spark, target, columns)
    return None if rows is None else latest_per_key(rows, key, order, columns)


def merge_changes(updates: DataFrame, target: str, key: str | list[str], order: Column, columns, batch_id: int, compact_every: int = 24) -> None:
    """Store those of ``updates`` whose ``order`` is greater than that of the key's stored row, or whose key is new.

    Only stored rows of the batch's own keys are compared; a batch of old rows writes none.  A repeated batch changes
    nothing, whether or not a full version was made meanwhile.
    """
    spark, columns, key = updates.sparkSession, list(columns), [key] if isinstance(key, str) else list(key)
    found = new = latest_per_key(updates, key, order, columns).persist()
    stored = stored_rows(spark, target, columns)
    if stored is not None:
        own = latest_per_key(stored.join(new.select(*key), key, "left_semi"), key, order, columns).select(*key, order.alias("_stored"))
        new = new.withColumn("_order", order).join(own, key, "left").where(F.col("_stored").isNull() | (F.col("_order") > F.col("_stored"))).select(*columns)
    append_batch(new, f"{target}/changes/{_span(spark, target)}", batch_id)
    found.unpersist()
    if (batch_id + 1) % compact_every == 0:
        merged = read_changes(spark, target, key, order, columns)
        if merged is not None:
            write_version(merged, target)
