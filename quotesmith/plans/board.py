"""Dashboard boards: the current top 100, listing pages, the daily board history and its churn."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesmith.functions.money import format_usd
from quotesmith.functions.order import cap_rank_order
from quotesmith.functions.time import utc_date
from quotesmith.operators.ranking import paginate, rank_within, top_n
from quotesmith.plans.history import (
    END_OF_DAY_SNAPSHOT_SQL,
    LATEST_QUOTES_SQL,
    end_of_day_snapshot,
    keyed_history,
    latest_quotes,
)


def market_board(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The 100 largest assets now by market cap, numbered, with dollar text for price and cap."""
    board = top_n(latest_quotes(spark, base), n, cap_rank_order(), "market_rank")
    return board.select(
        "market_rank", "id", "symbol", "name", "current_price", "market_cap", "total_volume",
        format_usd("current_price").alias("price_text"),
        format_usd("market_cap").alias("market_cap_text"),
    )


MARKET_BOARD_SQL = """
WITH l AS (""" + LATEST_QUOTES_SQL + """),
r AS (SELECT row_number() OVER (ORDER BY CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END DESC NULLS LAST, id)
             AS market_rank, * FROM l)
SELECT market_rank, id, symbol, name, current_price, market_cap, total_volume,
       CASE WHEN current_price IS NULL OR isnan(current_price) THEN NULL
            WHEN current_price > 0 AND current_price < 0.005 THEN '$' || rtrim(rtrim(format('{:.8f}', round(current_price::VARCHAR::DECIMAL(38,18), 8)), '0'), '.')
            ELSE '$' || regexp_replace(format('{:,.2f}', round(current_price::VARCHAR::DECIMAL(38,18), 2)), '\\.00$', '') END AS price_text,
       CASE WHEN market_cap IS NULL OR isnan(market_cap) THEN NULL
            WHEN market_cap > 0 AND market_cap < 0.005 THEN '$' || rtrim(rtrim(format('{:.8f}', round(market_cap::VARCHAR::DECIMAL(38,18), 8)), '0'), '.')
            ELSE '$' || regexp_replace(format('{:,.2f}', round(market_cap::VARCHAR::DECIMAL(38,18), 2)), '\\.00$', '') END AS market_cap_text
FROM r WHERE market_rank <= 100
"""

def paginate_listing(spark: SparkSession, base: str, page: int = 2, size: int = 100) -> DataFrame:
    """One page of the listing over the latest quotes, ordered by market cap as the API pages it."""
    rows = paginate(latest_quotes(spark, base), page, size, cap_rank_order(), "market_rank")
    return rows.select("market_rank", "id", "symbol", "current_price", "market_cap")


PAGINATE_LISTING_SQL = """
WITH l AS (""" + LATEST_QUOTES_SQL + """),
r AS (SELECT row_number() OVER (ORDER BY CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END DESC NULLS LAST, id)
             AS market_rank, * FROM l)
SELECT market_rank, id, symbol, current_price, market_cap FROM r WHERE market_rank BETWEEN 101 AND 200
"""


def board_history(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The top-100 board as of the end of every day, for the dashboard's history slider.

    Built on :func:`end_of_day_snapshot`; the ranking window is partitioned by
    day, so each window holds one day's assets (bounded by the asset universe).
    """
    snap = end_of_day_snapshot(spark, base)
    ranked = rank_within(snap, "day", cap_rank_order(), n, "market_rank")
    return ranked.select("day", "market_rank", "id", "symbol", "name", "current_price", "market_cap")


BOARD_HISTORY_SQL = """
WITH s AS (""" + END_OF_DAY_SNAPSHOT_SQL + """),
r AS (SELECT day, row_number() OVER (PARTITION BY day ORDER BY CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END
                                     DESC NULLS LAST, id) AS market_rank, id, symbol, name, current_price, market_cap FROM s)
SELECT * FROM r WHERE market_rank <= 100
"""


def top100_churn_daily(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """Assets that entered or left the top 100 from one day to the next.

    ``entered`` rows carry the rank on the day; ``left`` rows the rank on the
    day before.  The first day of the history has no previous board and no rows.
    """
    board = board_history(spark, base, n).select("day", "id", "market_rank")
    prev = board.select(F.date_add("day", 1).alias("day"), "id", F.col("market_rank").alias("prev_rank"))
    span = keyed_history(spark, base).select(utc_date("event_time").alias("d"))
    first_day, last_day = span.select(F.min("d")).scalar(), span.select(F.max("d")).scalar()
    both = board.join(prev, ["day", "id"], "full").where((F.col("day") > first_day) & (F.col("day") <= last_day))
    change = F.when(F.col("prev_rank").isNull(), F.lit("entered")).when(F.col("market_rank").isNull(), F.lit("left"))
    out = both.withColumn("change", change).where(F.col("change").isNotNull())
    return out.select("day", "id", "change", F.coalesce("market_rank", "prev_rank").alias("market_rank"))


TOP100_CHURN_DAILY_SQL = """
WITH b AS (""" + BOARD_HISTORY_SQL + """),
p AS (SELECT day + 1 AS day, id, market_rank AS prev_rank FROM b),
j AS (SELECT coalesce(b.day, p.day) AS day, coalesce(b.id, p.id) AS id, b.market_rank, p.prev_rank
      FROM b FULL JOIN p ON b.day = p.day AND b.id = p.id)
SELECT day::DATE AS day, id, CASE WHEN prev_rank IS NULL THEN 'entered' ELSE 'left' END AS change,
       coalesce(market_rank, prev_rank) AS market_rank
FROM j
WHERE (prev_rank IS NULL OR market_rank IS NULL)
  AND day > (SELECT min(day) FROM b) AND day <= (SELECT max(day) FROM b)
"""
