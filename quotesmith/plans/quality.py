"""Data-quality and freshness queries over the landed history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesmith.functions.order import usable
from quotesmith.functions.time import to_timestamp_utc, utc_date, whole_seconds_between
from quotesmith.operators.sequence import with_previous
from quotesmith.plans.history import DEFAULT_AS_OF, first_order, history, keyed_history


def null_measure_report(spark: SparkSession, base: str) -> DataFrame:
    """Per day, counts of unusable measures in the landed quotes."""
    rows = keyed_history(spark, base).dropDuplicates().withColumn("day", utc_date("event_time"))

    def bad(c):
        return ~usable(c)

    return rows.groupBy("day").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count(F.when(bad("current_price"), 1)).cast("long").alias("null_price"),
        F.count(F.when(F.col("current_price") == 0, 1)).cast("long").alias("zero_price"),
        F.count(F.when(bad("market_cap") | (F.col("market_cap") == 0), 1)).cast("long").alias("bad_cap"),
        F.count(F.when(bad("total_volume"), 1)).cast("long").alias("null_volume"),
    )


NULL_MEASURE_REPORT_SQL = """
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE current_price IS NULL OR isnan(current_price)) AS null_price,
       count(*) FILTER (WHERE current_price = 0) AS zero_price,
       count(*) FILTER (WHERE market_cap IS NULL OR isnan(market_cap) OR market_cap = 0) AS bad_cap,
       count(*) FILTER (WHERE total_volume IS NULL OR isnan(total_volume)) AS null_volume
FROM (SELECT DISTINCT * FROM quote_history WHERE id IS NOT NULL) d GROUP BY 1
"""


def late_landings(spark: SparkSession, base: str, limit_seconds: int = 3600) -> DataFrame:
    """Per day, how many quotes landed late relative to their message time."""
    rows = history(spark, base).dropDuplicates()
    lag = whole_seconds_between("event_time", "processed_at")
    late = (F.unix_micros("processed_at") - F.unix_micros("event_time")) > F.lit(limit_seconds * 1_000_000)
    per_day = rows.withColumn("day", utc_date("event_time")).groupBy("day").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count(F.when(late, 1)).cast("long").alias("n_late"),
        F.max(lag).cast("long").alias("max_lag_seconds"),
    )
    return per_day.withColumn("late_pct", F.lit(100.0) * F.col("n_late") / F.col("n_rows"))


LATE_LANDINGS_SQL = """
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(processed_at) - epoch_us(event_time) > 3600000000) AS n_late,
       max(floor((epoch_us(processed_at) - epoch_us(event_time)) / 1000000))::BIGINT AS max_lag_seconds,
       100.0 * count(*) FILTER (WHERE epoch_us(processed_at) - epoch_us(event_time) > 3600000000) / count(*) AS late_pct
FROM (SELECT DISTINCT * FROM quote_history) d GROUP BY 1
"""


def new_assets_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Assets quoted for the first time, by day, after the first day of the history."""
    keyed = keyed_history(spark, base)
    firsts = keyed.groupBy("id").agg(
        F.min("event_time").alias("first_event_time"),
        F.min_by(F.struct("page", "position"), first_order()).alias("_slot"),
    )
    first_day = keyed.select(F.min(utc_date("event_time"))).scalar()
    rank = ((F.col("_slot.page") - 1) * 100 + F.col("_slot.position")).cast("long")
    out = firsts.withColumn("day", utc_date("first_event_time")).where(F.col("day") > first_day)
    return out.select("day", "id", "first_event_time", rank.alias("first_rank"))


NEW_ASSETS_BY_DAY_SQL = """
WITH k AS (SELECT * FROM quote_history WHERE id IS NOT NULL),
f AS (SELECT id, min(event_time) AS first_event_time,
             arg_min((page - 1) * 100 + position, (event_time, msg_partition, msg_offset, position, processed_at, symbol, name, current_price, market_cap, total_volume)) AS first_rank
      FROM k GROUP BY id)
SELECT (first_event_time AT TIME ZONE 'UTC')::DATE AS day, id, first_event_time, first_rank::BIGINT AS first_rank
FROM f WHERE (first_event_time AT TIME ZONE 'UTC')::DATE > (SELECT min((event_time AT TIME ZONE 'UTC')::DATE) FROM k)
"""


def quote_gaps(spark: SparkSession, base: str, limit_seconds: int = 21600) -> DataFrame:
    """Per asset, stretches without any quote longer than a limit."""
    times = keyed_history(spark, base).select("id", "event_time").distinct()
    prev = with_previous(times, "id", ["event_time"], utc_date("event_time"), ["event_time"])
    gap = whole_seconds_between("prev_event_time", "event_time")
    out = prev.where(F.col("prev_event_time").isNotNull()).select(
        "id", F.col("prev_event_time").alias("gap_start"), F.col("event_time").alias("gap_end"), gap.alias("gap_seconds")
    )
    limit_micros = F.lit(limit_seconds * 1_000_000)
    return out.where((F.unix_micros("gap_end") - F.unix_micros("gap_start")) > limit_micros)


QUOTE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT id, event_time FROM quote_history WHERE id IS NOT NULL),
g AS (SELECT id, lag(event_time) OVER (PARTITION BY id ORDER BY event_time) AS gap_start, event_time AS gap_end FROM t)
SELECT id, gap_start, gap_end, floor((epoch_us(gap_end) - epoch_us(gap_start)) / 1000000)::BIGINT AS gap_seconds
FROM g WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 21600000000
"""


def symbol_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Ticker symbols (trimmed, case-folded) shared by several different assets."""
    key = F.lower(F.regexp_replace("symbol", r"^\s+|\s+$", ""))
    pairs = keyed_history(spark, base).select(key.alias("symbol_key"), "id").where(
        F.col("symbol_key").isNotNull() & (F.col("symbol_key") != "")
    ).distinct()
    grouped = pairs.groupBy("symbol_key").agg(
        F.count(F.lit(1)).cast("long").alias("n_ids"), F.array_sort(F.collect_list("id")).alias("ids")
    )
    return grouped.where(F.col("n_ids") >= 2)


SYMBOL_COLLISIONS_SQL = """
WITH p AS (SELECT DISTINCT lower(trim(symbol)) AS symbol_key, id FROM quote_history
           WHERE id IS NOT NULL AND symbol IS NOT NULL AND trim(symbol) <> '')
SELECT symbol_key, count(*) AS n_ids, list(id ORDER BY id) AS ids FROM p GROUP BY symbol_key HAVING count(*) >= 2
"""


def freshness_report(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, max_age_seconds: int = 3600) -> DataFrame:
    """Per asset: last quote and landing times, the quote's age at ``as_of`` and whether it is stale."""
    t = to_timestamp_utc(as_of)
    rows = keyed_history(spark, base).where(F.col("processed_at") <= t)
    last = rows.groupBy("id").agg(F.max("event_time").alias("last_event_time"), F.max("processed_at").alias("last_processed_at"))
    age = whole_seconds_between(F.col("last_event_time"), t)
    return last.withColumn("age_seconds", age).withColumn("is_stale", F.col("age_seconds") > max_age_seconds)


FRESHNESS_REPORT_SQL = """
SELECT id, max(event_time) AS last_event_time, max(processed_at) AS last_processed_at,
       floor((epoch_us(TIMESTAMPTZ '2026-03-28 00:00:00+00') - epoch_us(max(event_time))) / 1000000)::BIGINT AS age_seconds,
       floor((epoch_us(TIMESTAMPTZ '2026-03-28 00:00:00+00') - epoch_us(max(event_time))) / 1000000) > 3600 AS is_stale
FROM quote_history WHERE id IS NOT NULL AND processed_at <= TIMESTAMPTZ '2026-03-28 00:00:00+00' GROUP BY id
"""
