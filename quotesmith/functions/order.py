"""Orderings shared by the keyed operators and the rankings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotesmith.schemas import VERSION


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Last tie-break between rows equal in version and landing time: the quote's own fields,
# so the pick is the same on every run and every partitioning.
QUOTE_TIE_BREAK = ("symbol", "name", "current_price", "market_cap", "total_volume")


def version_key(columns=VERSION, tie=None, then=()) -> Column:
    """Struct that orders rows by their version columns, then by an optional tie-break.

    Struct comparison puts a null field below any value, so a row whose
    ``event_time`` is null is older than every timed row.  ``then`` names
    further columns compared last.
    """
    parts = [_col(c) for c in columns]
    if tie is not None:
        parts.append(_col(tie).alias("_tie"))
    parts.extend(_col(c) for c in then)
    return F.struct(*parts)


def latest_version_order() -> Column:
    """Greatest version wins; among equal versions the earliest landing, then the quote fields."""
    return version_key(VERSION, tie=earliest_first("processed_at"), then=QUOTE_TIE_BREAK)


def first_version_order() -> Column:
    """Smallest version wins; among equal versions the earliest landing, then the quote fields."""
    return version_key(VERSION, tie=latest_first("processed_at"), then=QUOTE_TIE_BREAK)


def earliest_first(ts) -> Column:
    """Tie-break value that makes the earliest timestamp win under ``max``."""
    return -F.unix_micros(_col(ts))


def latest_first(ts) -> Column:
    """Tie-break value that makes the latest timestamp win under ``max``."""
    return F.unix_micros(_col(ts))


def number_or_null(c) -> Column:
    """A double with NaN turned into null, so that both sort after every number."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def usable(c) -> Column:
    """True for a measure that is neither null nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def cap_rank_order(cap="market_cap", key="id") -> list:
    """Largest market cap first, NaN and null caps after all numbers, ties by id."""
    return [number_or_null(cap).desc_nulls_last(), _col(key).asc()]


def usable_sum(c) -> Column:
    """Sum of the values that are neither null nor NaN; 0 when there are none."""
    return F.coalesce(F.sum(F.when(usable(c), _col(c))), F.lit(0.0))


def usable_avg(c) -> Column:
    """Mean of the values that are neither null nor NaN; null when there are none."""
    return F.avg(F.when(usable(c), _col(c)))
