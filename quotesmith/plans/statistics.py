"""Statistics over the landed quotes: summaries, approximate counts and quantiles, and a forecast."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotesmith.functions.order import usable_avg, usable
from quotesmith.functions.time import utc_date
from quotesmith.operators.quantiles import exact_median
from quotesmith.plans.history import history, keyed_history, with_price
from quotesmith.plans.prices import daily_closes
from quotesmith.schemas import MEASURES


def summary_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per asset and measure over listing quotes: count, mean, sample deviation, min, median, max.

    Count, mean, deviation and extremes are one aggregation with map-side
    combining; the exact median comes from :func:`exact_median`, which never
    holds a whole asset's values in one task, and is joined on (id, measure).
    """
    rows = keyed_history(spark, base).where(F.col("source") == "listing").dropDuplicates()
    long = rows.select("id", *MEASURES).unpivot("id", list(MEASURES), "measure", "value")
    long = long.withColumn("value", F.when(usable("value"), F.col("value")))
    v = F.col("value")
    stats = long.groupBy("id", "measure").agg(
        F.count(v).cast("long").alias("n"),
        usable_avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    )
    medians = exact_median(long, ["id", "measure"], "value", "median")
    out = stats.join(medians, ["id", "measure"], "left")
    return out.select("id", "measure", "n", "mean", "stddev", "min_value", "median", "max_value")


SUMMARY_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM quote_history WHERE id IS NOT NULL AND source = 'listing'),
l AS (SELECT id, 'current_price' AS measure, current_price AS value FROM d
      UNION ALL SELECT id, 'market_cap', market_cap FROM d
      UNION ALL SELECT id, 'total_volume', total_volume FROM d),
u AS (SELECT id, measure, CASE WHEN value IS NULL OR isnan(value) THEN NULL ELSE value END AS v FROM l)
SELECT id, measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min_value,
       median(v) AS median, max(v) AS max_value
FROM u GROUP BY id, measure
"""


def approx_distinct_assets_daily(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Per day: exact row count and a HyperLogLog++ estimate of distinct assets (1 % standard error)."""
    rows = keyed_history(spark, base).withColumn("day", utc_date("event_time"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).cast("long").alias("exact_rows"),
        F.approx_count_distinct("id", rsd).cast("long").alias("approx_assets"),
    )


def approx_heavy_assets(spark: SparkSession, base: str, min_share: float = 0.01) -> DataFrame:
    """Assets holding at least ``min_share`` of all landed quotes, with their row counts.

    The counts come from a grouped count with map-side combining, which is
    exact and costs one small shuffle (one row per asset and task); the total
    is a scalar subquery.
    """
    rows = history(spark, base).select("id")
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).cast("long").alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= F.lit(min_share) * total)


def approx_price_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Per asset: exact count and approximate price quartiles (Greenwald-Khanna, rank error 1/accuracy)."""
    rows = with_price(keyed_history(spark, base).where(F.col("source") == "listing"))
    q = F.percentile_approx("current_price", [0.25, 0.5, 0.75], accuracy)
    out = rows.groupBy("id").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
    return out.select("id", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


def price_forecast(spark: SparkSession, base: str, half_life_days: float = 7.0) -> DataFrame:
    """Next-day price forecast per asset: the last close, moved by part of the trend of all its closes."""
    return forecast_from_closes(daily_closes(spark, base), half_life_days)


#: Share of the fitted trend expected to continue for a day; prices mostly stay where they are.
TREND_SHARE = 0.1


def forecast_from_closes(closes: DataFrame, half_life_days: float = 7.0) -> DataFrame:
    """Forecast each asset's next daily close from rows of (id, day, close_price).

    A line is fitted to the logarithms of all positive closes, in which a close counts half as much as one
    ``half_life_days`` later.  The forecast is the last close moved by a small share of that trend; with one
    close it is that close.  Aggregates only, so it scales with the number of asset-days, not with the raw quotes.
    """
    closes = closes.where(F.col("close_price") > 0)
    aged = closes.withColumn("x", -F.datediff(F.max("day").over(Window.partitionBy("id")), "day").cast("double"))
    aged = aged.withColumns({"w": F.pow(F.lit(2.0), F.col("x") / half_life_days), "y": F.log("close_price")})
    w, x, y = F.col("w"), F.col("x"), F.col("y")
    fit = aged.groupBy("id").agg(
        F.max("day").alias("last_day"), F.max_by("close_price", "day").alias("last_close"), F.count(F.lit(1)).cast("long").alias("n_days"),
        F.sum(w).alias("sw"), F.sum(w * x).alias("sx"), F.sum(w * y).alias("sy"), F.sum(w * x * y).alias("sxy"), F.sum(w * x * x).alias("sxx"))
    spread = F.col("sw") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(F.col("n_days") > 1, (F.col("sw") * F.col("sxy") - F.col("sx") * F.col("sy")) / spread).otherwise(F.lit(0.0))
    drift = F.exp(slope * TREND_SHARE)
    return fit.select("id", "last_day", "last_close", "n_days", F.date_add("last_day", 1).alias("forecast_day"),
                      (F.col("last_close") * drift).alias("forecast_price"), (drift - 1).alias("daily_drift"))
