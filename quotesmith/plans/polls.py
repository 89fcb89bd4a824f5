"""Per-poll queries over the ranked listing pages: rankings, shares, totals, completeness and gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotesmith.functions.order import cap_rank_order, usable_sum, usable
from quotesmith.functions.time import utc_date, whole_seconds_between
from quotesmith.operators.quantiles import median_of_integers
from quotesmith.operators.ranking import rank_within
from quotesmith.operators.sequence import with_previous
from quotesmith.plans.history import history, latest_order, listing_history


def _poll_latest(rows: DataFrame) -> DataFrame:
    """Per listing poll and asset, the asset's latest row in that poll (copies and re-sends count once)."""
    cols = ("market_cap", "current_price")
    picked = rows.groupBy("poll_id", "id").agg(F.max_by(F.struct(*cols), latest_order()).alias("_row"))
    return picked.select("poll_id", "id", *[F.col("_row")[c].alias(c) for c in cols])


def top_n_per_poll(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The 100 largest assets by market cap in each listing poll, as the ranked pages return them."""
    ranked = rank_within(_poll_latest(listing_history(spark, base)), "poll_id", cap_rank_order(), n, "poll_rank")
    return ranked.select("poll_id", "poll_rank", "id", "market_cap", "current_price")


TOP_N_PER_POLL_SQL = """
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY poll_id, id ORDER BY event_time DESC, msg_partition DESC,
                                                        msg_offset DESC, position DESC, processed_at, symbol DESC NULLS LAST, name DESC NULLS LAST, current_price DESC NULLS LAST, market_cap DESC NULLS LAST, total_volume DESC NULLS LAST) AS rn
                          FROM quote_history WHERE source = 'listing' AND id IS NOT NULL AND poll_id IS NOT NULL) t WHERE rn = 1),
r AS (SELECT poll_id, row_number() OVER (PARTITION BY poll_id ORDER BY CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END
                                         DESC NULLS LAST, id) AS poll_rank, id, market_cap, current_price FROM p)
SELECT * FROM r WHERE poll_rank <= 100
"""


def market_cap_share(spark: SparkSession, base: str) -> DataFrame:
    """Each asset's share of the total market cap of its poll's top 100."""
    top = top_n_per_poll(spark, base)
    total = F.sum(F.when(usable("market_cap"), F.col("market_cap"))).over(Window.partitionBy("poll_id"))
    out = top.withColumn("total_cap", F.coalesce(total, F.lit(0.0)))
    share = F.when(usable("market_cap") & (F.col("total_cap") != 0), F.lit(100.0) * F.col("market_cap") / F.col("total_cap"))
    return out.select("poll_id", "poll_rank", "id", "market_cap", "total_cap", share.alias("share_pct"))


MARKET_CAP_SHARE_SQL = """
WITH t AS (""" + TOP_N_PER_POLL_SQL + """),
s AS (SELECT poll_id, coalesce(sum(market_cap) FILTER (WHERE market_cap IS NOT NULL AND NOT isnan(market_cap)), 0) AS total_cap
      FROM t GROUP BY poll_id)
SELECT t.poll_id, t.poll_rank, t.id, t.market_cap, s.total_cap,
       CASE WHEN t.market_cap IS NULL OR isnan(t.market_cap) OR s.total_cap = 0 THEN NULL
            ELSE 100.0 * t.market_cap / s.total_cap END AS share_pct
FROM t JOIN s USING (poll_id)
"""


def market_totals_per_poll(spark: SparkSession, base: str) -> DataFrame:
    """Per listing poll: total market cap and volume of the assets it returned, and how many."""
    rows = listing_history(spark, base)
    per_asset = rows.groupBy("poll_id", "id").agg(
        F.max_by(F.struct("market_cap", "total_volume"), latest_order()).alias("_q"),
        F.min("event_time").alias("_t"),
    )
    cap = F.col("_q.market_cap")
    return per_asset.groupBy("poll_id").agg(
        F.min("_t").alias("poll_time"),
        F.count(F.lit(1)).cast("long").alias("n_assets"),
        usable_sum(cap).alias("total_cap"),
        usable_sum(F.col("_q.total_volume")).alias("total_volume"),
        F.count(F.when(~usable(cap) | (cap == 0), 1)).cast("long").alias("n_missing_cap"),
    )


MARKET_TOTALS_PER_POLL_SQL = """
WITH d AS (SELECT DISTINCT * FROM quote_history WHERE id IS NOT NULL AND source = 'listing' AND poll_id IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY poll_id, id ORDER BY event_time DESC, msg_partition DESC, msg_offset DESC,
                                   position DESC, processed_at,
                                   symbol DESC NULLS LAST, name DESC NULLS LAST, current_price DESC NULLS LAST, market_cap DESC NULLS LAST, total_volume DESC NULLS LAST) AS rn FROM d)
SELECT poll_id, (SELECT min(event_time) FROM d WHERE d.poll_id = p.poll_id) AS poll_time, count(*) AS n_assets,
       coalesce(sum(market_cap) FILTER (WHERE market_cap IS NOT NULL AND NOT isnan(market_cap)), 0) AS total_cap,
       coalesce(sum(total_volume) FILTER (WHERE total_volume IS NOT NULL AND NOT isnan(total_volume)), 0) AS total_volume,
       count(*) FILTER (WHERE market_cap IS NULL OR isnan(market_cap) OR market_cap = 0) AS n_missing_cap
FROM p WHERE rn = 1 GROUP BY poll_id
"""


def poll_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Per listing poll: pages received, quotes held and the pages missing below the last one."""
    rows = history(spark, base).where((F.col("source") == "listing") & F.col("poll_id").isNotNull())
    slots = rows.groupBy("poll_id", "page", "position").agg(F.min("event_time").alias("_t"))
    per_poll = slots.groupBy("poll_id").agg(
        F.min("_t").alias("poll_time"),
        F.array_sort(F.collect_set("page")).alias("_pages"),
        F.max("page").alias("max_page"),
        F.count(F.lit(1)).cast("long").alias("n_quotes"),
    )
    wanted = F.when(F.col("max_page") >= 1, F.sequence(F.lit(1), F.col("max_page"))).otherwise(F.array().cast("array<int>"))
    return per_poll.select(
        "poll_id", "poll_time", F.size("_pages").cast("long").alias("pages_received"), "max_page", "n_quotes",
        F.array_except(wanted, F.col("_pages")).cast("array<int>").alias("missing_pages"),
    )


POLL_COMPLETENESS_SQL = """
WITH r AS (SELECT * FROM quote_history WHERE source = 'listing' AND poll_id IS NOT NULL),
p AS (SELECT poll_id, min(event_time) AS poll_time, count(DISTINCT page) AS pages_received, max(page) AS max_page,
             count(DISTINCT (page, position)) AS n_quotes, list(DISTINCT page) AS pages FROM r GROUP BY poll_id)
SELECT poll_id, poll_time, pages_received, max_page, n_quotes,
       coalesce((SELECT list(g ORDER BY g) FROM unnest(generate_series(1, max_page)) AS s(g)
                 WHERE NOT list_contains(pages, g)), []::INT[]) AS missing_pages
FROM p
"""


def _poll_times(spark: SparkSession, base: str) -> DataFrame:
    """Each listing poll's time (its earliest row) and collector (its smallest topic partition), all ids included."""
    rows = history(spark, base).where((F.col("source") == "listing") & F.col("poll_id").isNotNull())
    return rows.groupBy("poll_id").agg(F.min("event_time").alias("poll_time"), F.min("msg_partition").alias("msg_partition"))


def poll_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Unusually long pauses between consecutive listing polls of each collector (topic partition).

    A gap is unusual when it exceeds twice the median gap of its collector.
    The previous poll is found per day with a day-to-day hand-over, and the
    exact median comes from the counts of each whole-second gap value, so no
    step puts all polls of a collector into one task.
    """
    polls = _poll_times(spark, base)
    prev = with_previous(polls, "msg_partition", ["poll_time", "poll_id"], utc_date("poll_time"), ["poll_id", "poll_time"])
    gaps = prev.where(F.col("prev_poll_id").isNotNull()).select(
        "msg_partition", "poll_id", "prev_poll_id",
        whole_seconds_between("prev_poll_time", "poll_time").alias("gap_seconds"),
    )
    medians = median_of_integers(gaps, "msg_partition", "gap_seconds", "median_gap")
    joined = gaps.join(medians, "msg_partition")
    return joined.where(F.col("gap_seconds") > 2 * F.col("median_gap")).select("msg_partition", "poll_id", "prev_poll_id", "gap_seconds")


POLL_GAPS_SQL = """
WITH p AS (SELECT poll_id, min(event_time) AS poll_time, min(msg_partition) AS msg_partition FROM quote_history
           WHERE source = 'listing' AND poll_id IS NOT NULL GROUP BY poll_id),
g AS (SELECT msg_partition, poll_id, lag(poll_id) OVER w AS prev_poll_id,
             floor((epoch_us(poll_time) - epoch_us(lag(poll_time) OVER w)) / 1000000)::BIGINT AS gap_seconds
      FROM p WINDOW w AS (PARTITION BY msg_partition ORDER BY poll_time, poll_id)),
m AS (SELECT msg_partition, median(gap_seconds) AS med FROM g WHERE prev_poll_id IS NOT NULL GROUP BY msg_partition)
SELECT g.msg_partition, g.poll_id, g.prev_poll_id, g.gap_seconds FROM g JOIN m USING (msg_partition)
WHERE g.prev_poll_id IS NOT NULL AND g.gap_seconds > 2 * m.med
"""


def rank_movers_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per day and asset: rank in the day's first and last listing poll and the places it moved.

    The first and last poll of each day come from a narrow aggregation of poll times; only their rows are
    shuffled and ranked.  One aggregation per (day, asset) puts the two ranks side by side.
    """
    rows = listing_history(spark, base)
    polls = rows.groupBy("poll_id").agg(F.min("event_time").alias("poll_time"))
    ends = polls.groupBy(utc_date("poll_time").alias("day")).agg(
        F.min_by("poll_id", F.struct("poll_time", "poll_id")).alias("first_poll_id"),
        F.max_by("poll_id", F.struct("poll_time", (-F.col("poll_id")).alias("_p"))).alias("last_poll_id"),
    )
    both = F.array_distinct(F.array("first_poll_id", "last_poll_id"))
    chosen = F.broadcast(ends.select("*", F.explode(both).alias("poll_id")))  # at most two rows per day
    ranks = F.row_number().over(Window.partitionBy("poll_id").orderBy(*cap_rank_order())).cast("long")
    ranked = _poll_latest(rows.join(chosen, "poll_id", "left_semi")).withColumn("rank", ranks)
    paired = ranked.join(chosen, "poll_id").groupBy("day", "id", "first_poll_id", "last_poll_id").agg(
        F.max(F.when(F.col("poll_id") == F.col("first_poll_id"), F.col("rank"))).alias("first_rank"),
        F.max(F.when(F.col("poll_id") == F.col("last_poll_id"), F.col("rank"))).alias("last_rank"),
    )
    out = paired.where(F.col("first_rank").isNotNull() & F.col("last_rank").isNotNull())
    return out.select(
        "day", "id", "first_poll_id", "last_poll_id", "first_rank", "last_rank",
        (F.col("first_rank") - F.col("last_rank")).cast("long").alias("rank_change"),
    )


RANK_MOVERS_DAILY_SQL = """
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY poll_id, id ORDER BY event_time DESC, msg_partition DESC,
                                                        msg_offset DESC, position DESC, processed_at, symbol DESC NULLS LAST, name DESC NULLS LAST, current_price DESC NULLS LAST, market_cap DESC NULLS LAST, total_volume DESC NULLS LAST) AS rn
                          FROM quote_history WHERE source = 'listing' AND id IS NOT NULL AND poll_id IS NOT NULL) t WHERE rn = 1),
r AS (SELECT poll_id, id, row_number() OVER (PARTITION BY poll_id ORDER BY CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END
                                             DESC NULLS LAST, id) AS rk FROM p),
pt AS (SELECT poll_id, min(event_time) AS poll_time, (min(event_time) AT TIME ZONE 'UTC')::DATE AS day FROM quote_history
       WHERE source = 'listing' AND id IS NOT NULL AND poll_id IS NOT NULL GROUP BY poll_id),
e AS (SELECT day, arg_min(poll_id, (poll_time, poll_id)) AS first_poll_id,
             arg_max(poll_id, (poll_time, -poll_id)) AS last_poll_id FROM pt GROUP BY day)
SELECT e.day, f.id, e.first_poll_id, e.last_poll_id, f.rk AS first_rank, l.rk AS last_rank, f.rk - l.rk AS rank_change
FROM e JOIN r f ON f.poll_id = e.first_poll_id JOIN r l ON l.poll_id = e.last_poll_id AND l.id = f.id
"""
