"""Price figures kept up to date from stored summaries instead of all quotes.

* The hourly trend is stored as partial aggregates per asset and hour.  A nightly run folds the day's newly landed quotes into them,
  late ones included, and writes only the buckets that change.
* Quartiles of the price over any period come from one small quantile sketch per asset and day.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotesmith.functions.time import MICROS_PER_HOUR, to_timestamp_utc, utc_bucket_start, utc_date
from quotesmith.plans.prices import PRICE_TREND_HOURLY_SQL, first_order, keyed_history, latest_order, with_price
from quotesmith.schemas import VERSION
from quotesmith.session import run_folder
from quotesmith.sinks.changes import merge_changes, read_changes, stored_rows
from quotesmith.sinks.commits import write_version

BUCKET = ["id", "bucket_start"]
SUMMARY = ["first", "last", "low_price", "high_price", "total", "quote_count"]
STORED = [*BUCKET, *SUMMARY, "change_pct", "is_new", "run_day"]
#: Size of the sketches: their ranks are off by about 0.3 % of the quotes.
SKETCH_SIZE = 1024


def hourly_summaries(quotes: DataFrame) -> DataFrame:
    """Partial aggregates per asset and hour of ``quotes``; rows equal in every column count once."""
    rows = quotes.dropDuplicates().withColumn("bucket_start", utc_bucket_start("event_time", MICROS_PER_HOUR))
    price = F.col("current_price")
    quote = F.struct(F.struct(*VERSION).alias("version"), price.alias("price"))
    return rows.groupBy(*BUCKET).agg(
        F.min_by(quote, first_order()).alias("first"), F.max_by(quote, latest_order()).alias("last"),
        F.min(price).alias("low_price"), F.max(price).alias("high_price"), F.sum(price).alias("total"), F.count(F.lit(1)).alias("quote_count"))


def with_changes(summaries: DataFrame) -> DataFrame:
    """Adds ``new_change``: the percent change of the last price since the asset's previous hour with quotes."""
    last = F.col("last.price")
    previous = F.lag(last).over(Window.partitionBy("id").orderBy("bucket_start"))
    return summaries.withColumn("new_change", F.when(previous != 0, F.lit(100.0) * (last - previous) / previous))


def store_trend(quotes: DataFrame, target: str) -> None:
    """Write the trend of all ``quotes`` landed so far as the table that nightly runs continue."""
    found = with_changes(hourly_summaries(quotes)).withColumnRenamed("new_change", "change_pct")
    write_version(found.select(*BUCKET, *SUMMARY, "change_pct", F.lit(True).alias("is_new"), F.lit(None).cast("date").alias("run_day")), target)


def stored_trend(spark: SparkSession, target: str) -> DataFrame | None:
    """The stored partial aggregates, one row per asset and hour."""
    return read_changes(spark, target, BUCKET, F.struct("run_day"), STORED)


def fold_day(landed: DataFrame, target: str, run_day: datetime.date) -> None:
    """Fold the quotes that landed on ``run_day`` into the stored trend; a day that was folded before changes nothing.

    Only stored hours of the day's assets are read.  Days are folded in order: earlier ones than the last are left out.
    """
    spark = landed.sparkSession
    stored, days = stored_trend(spark, target), stored_rows(spark, target, ["run_day"])
    last = None if days is None else days.agg(F.max("run_day")).first()[0]
    if last is not None and last >= run_day:
        return
    day = hourly_summaries(landed).withColumn("folded", F.lit(True)).persist()
    known = day.limit(0).select(*BUCKET, *SUMMARY, F.lit(None).cast("double").alias("change_pct")) if stored is None else stored
    known = known.join(day.select("id").distinct(), "id", "left_semi").select(*BUCKET, *SUMMARY, "change_pct", F.lit(True).alias("known"))
    # Of quotes equal in version the one that landed first counts, which is the stored one.
    first, last = F.struct("first.version", F.col("known").isNull()), F.struct("last.version", F.col("known").isNotNull())
    merged = known.unionByName(day, allowMissingColumns=True).groupBy(*BUCKET).agg(
        F.min_by("first", first).alias("first"), F.max_by("last", last).alias("last"), F.min("low_price").alias("low_price"), F.max("high_price").alias("high_price"),
        F.sum("total").alias("total"), F.sum("quote_count").alias("quote_count"), F.max("change_pct").alias("change_pct"),
        F.max("known").isNull().alias("is_new"), F.max("folded").isNotNull().alias("folded"))
    changed = with_changes(merged).where(F.col("folded") | ~F.col("change_pct").eqNullSafe(F.col("new_change")))
    rows = changed.withColumn("change_pct", F.col("new_change")).withColumn("run_day", F.lit(run_day)).select(*STORED)
    merge_changes(rows, target, BUCKET, F.struct("run_day"), STORED, (run_day - datetime.date(1970, 1, 1)).days)
    day.unpersist()


def trend_rows(stored: DataFrame) -> DataFrame:
    """Stored partial aggregates as the price trend that users see."""
    return stored.select(*BUCKET, "is_new", F.col("first.price").alias("first_price"), F.col("last.price").alias("last_price"), "low_price", "high_price",
                         (F.col("total") / F.col("quote_count")).alias("avg_price"), "quote_count", "change_pct")


def trend_nightly_update(spark: SparkSession, base: str, run_day: str = "2026-03-27", target: str | None = None) -> DataFrame:
    """The hours of the price trend that one day's landings change, after folding them into the stored trend.

    Without a ``target`` that holds a trend, one is first built from the quotes that landed before ``run_day``.
    """
    day = datetime.date.fromisoformat(run_day)
    start, end = (to_timestamp_utc(f"{d}T00:00:00Z") for d in (day, day + datetime.timedelta(days=1)))
    quotes = with_price(keyed_history(spark, base))
    target = target or run_folder(spark, "hourly-trend")
    if stored_trend(spark, target) is None:
        store_trend(quotes.where(F.col("processed_at") < start), target)
    fold_day(quotes.where((F.col("processed_at") >= start) & (F.col("processed_at") < end)), target, day)
    return trend_rows(stored_trend(spark, target).where(F.col("run_day") == F.lit(day)))


def _trend_before(moment: str) -> str:
    return PRICE_TREND_HOURLY_SQL.replace("WHERE id IS NOT NULL", f"WHERE processed_at < TIMESTAMPTZ '{moment} 00:00:00+00' AND id IS NOT NULL")


TREND_NIGHTLY_UPDATE_SQL = f"""
SELECT n.id, n.bucket_start, o.id IS NULL AS is_new, n.first_price, n.last_price, n.low_price, n.high_price, n.avg_price, n.quote_count, n.change_pct
FROM ({_trend_before("2026-03-28")}) n LEFT JOIN ({_trend_before("2026-03-27")}) o ON n.id = o.id AND n.bucket_start = o.bucket_start
WHERE o.id IS NULL OR n.quote_count <> o.quote_count OR n.change_pct IS DISTINCT FROM o.change_pct
"""


def daily_price_summaries(quotes: DataFrame) -> DataFrame:
    """One row per asset and UTC day: the number of finite prices and a quantile sketch of them."""
    price = F.col("current_price")
    rows = quotes.where(F.col("id").isNotNull() & price.isNotNull() & ~F.isnan(price) & (F.abs(price) < float("inf")))
    return rows.groupBy("id", utc_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(price, SKETCH_SIZE).alias("sketch"))


def price_bands(summaries: DataFrame, days: int) -> DataFrame:
    """For each asset and day with quotes: count and approximate quartiles of its prices over the last ``days`` days."""
    until = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    spread = summaries.select("id", until.alias("day"), "n", "sketch").join(summaries.select("id", "day"), ["id", "day"], "left_semi")
    merged = spread.groupBy("id", "day").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("id", "day", "n", *[F.kll_sketch_get_quantile_double("sketch", F.lit(q / 100)).alias(f"p{q}") for q in (25, 50, 75)])


def price_bands_weekly(spark: SparkSession, base: str, summaries: str | None = None) -> DataFrame:
    """Quartiles of each asset's price over seven days, for every day on which it was quoted.

    The daily summaries are stored at ``summaries`` and serve any other period through :func:`price_bands`.
    """
    summaries = summaries or f"{run_folder(spark, 'price-bands')}/daily"
    daily_price_summaries(spark.read.parquet(f"{base}/quote_history.parquet").select("id", "event_time", "current_price")).write.parquet(summaries)
    return price_bands(spark.read.parquet(summaries), 7)
