"""Dollar text for the dashboard board."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_usd(value) -> Column:
    """Format a dollar amount the way the board shows it.

    Amounts are rounded half up to cents and written with ``$``, commas
    between groups of three digits, and the cents only when they are not zero
    (82184 gives ``$82,184``, 1787.75 gives ``$1,787.75``).  A positive amount
    below half a cent is rounded half up to 8 decimals with trailing zeros
    removed (``$0.00001234``), or ``$0``.  Null and NaN give null.

    The double is first converted to a decimal (from its shortest decimal
    text), so rounding happens on the digits a reader sees.
    """
    v = _col(value)
    dec = v.try_cast("decimal(38,18)")
    whole = F.regexp_replace(F.format_number(F.round(dec, 2), 2), r"\.00$", "")
    tiny = F.format_number(F.round(dec, 8), 8)
    tiny = F.regexp_replace(F.regexp_replace(tiny, r"0+$", ""), r"\.$", "")
    # Amounts too large for the decimal (1e20 and beyond) have no cents; they keep their whole dollars.
    huge = F.format_number(v, 0)
    text = (
        F.when(dec.isNull(), F.concat(F.lit("$"), huge))
        .when((v > 0) & (v < 0.005), F.concat(F.lit("$"), tiny))
        .otherwise(F.concat(F.lit("$"), whole))
    )
    return F.when(v.isNotNull() & ~F.isnan(v) & ~F.abs(v).eqNullSafe(F.lit(float("inf"))), text)
