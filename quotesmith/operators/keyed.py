"""Keyed selection: latest or first row per key, distinct quotes, matches and merges.

The per-key picks use ``max_by`` / ``min_by`` over a version struct instead of
``row_number`` over a window.  The aggregate runs a partial pass on every map
task, so at most one row per key and task is shuffled, and a hot key (one
asset may carry a third of all quotes) is reduced before the exchange instead
of landing whole in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotesmith.functions.order import QUOTE_TIE_BREAK, earliest_first, latest_first, version_key
from quotesmith.schemas import QUOTE_FIELDS, VERSION


def _pick(df: DataFrame, keys, order: Column, columns, pick) -> DataFrame:
    keys = [keys] if isinstance(keys, str) else list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    row = F.struct(*[F.col(c) for c in columns])
    return df.groupBy(*keys).agg(pick(row, order).alias("_row")).select(*keys, *[F.col("_row")[c].alias(c) for c in columns])


def latest_per_key(df: DataFrame, keys="id", order: Column = None, columns=None) -> DataFrame:
    """The row with the greatest ``order`` per key, all its fields as stored (nulls included)."""
    order = order if order is not None else version_key(VERSION, tie=earliest_first("processed_at"))
    return _pick(df, keys, order, columns, F.max_by)


def first_per_key(df: DataFrame, keys="id", order: Column = None, columns=None) -> DataFrame:
    """The row with the smallest ``order`` per key: the batch form of letting each key through once."""
    order = order if order is not None else version_key(VERSION, tie=latest_first("processed_at"))
    return _pick(df, keys, order, columns, F.min_by)


def distinct_rows(df: DataFrame, columns=None, order: Column = None, keep=None) -> DataFrame:
    """Each distinct combination of ``columns`` once, taken from its member with the smallest ``order``.

    Grouping treats null as equal to null and NaN as equal to NaN, so a quote
    that returns to an earlier value is recognised as a repeat.
    """
    columns = list(columns or QUOTE_FIELDS)
    order = order if order is not None else version_key(VERSION, tie=latest_first("processed_at"))
    keep = [c for c in (keep or df.columns) if c not in columns]
    return _pick(df, columns, order, keep, F.min_by)


def current_version_order() -> Column:
    """Version order of the stored current table: a null event_time is the oldest, then latest write wins."""
    return version_key(("event_time", "msg_partition", "msg_offset"), tie=latest_first("processed_at"), then=QUOTE_TIE_BREAK)


def match_existing(batch: DataFrame, current: DataFrame, key: str = "id", carry=("current_price", "event_time")) -> DataFrame:
    """Left-join each batch row to the stored row with the same key.

    Adds ``is_new`` (no stored row) and ``old_<c>`` for each carried column.
    ``current`` must already hold one row per key.  The join is left to
    Catalyst and adaptive execution, which broadcast the stored side only when
    its measured size is under the broadcast threshold.
    """
    stored = current.select(F.col(key).alias("_k"), F.lit(True).alias("_hit"), *[F.col(c).alias(f"old_{c}") for c in carry])
    joined = batch.join(stored, batch[key] == stored["_k"], "left")
    return joined.withColumn("is_new", F.col("_hit").isNull()).drop("_k", "_hit")


def merge_latest(current: DataFrame, updates: DataFrame, key: str = "id", order: Column = None, columns=None) -> DataFrame:
    """Upsert: union the stored rows with the updates and keep the greatest version per key.

    Keys present only in ``current`` are kept unchanged, an older version never
    replaces a newer one, and merging the same updates again changes nothing.
    """
    columns = list(columns or current.columns)
    both = current.select(*columns).unionByName(updates.select(*columns))
    order = order if order is not None else current_version_order()
    return latest_per_key(both, key, order, columns)
