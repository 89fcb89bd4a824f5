"""The landed quote history: shared readers and version orders, and the keyed picks built on them.

Every query reads ``quote_history`` (and sometimes another table) from a base
folder and returns a DataFrame; the other plan modules build on the helpers here.  The per-key picks use ``max_by`` / ``min_by``
aggregates with map-side partial aggregation, windows only ever run over
aggregated rows (one per asset and bucket, or per poll), and global rankings
limit before they number rows.

Where the text of a query says that rows equal in every column count once,
the rows are de-duplicated first if the result depends on it (counts, means,
sums); picks by version, minima and maxima are unaffected by exact copies and
skip that shuffle.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotesmith.functions.order import first_version_order, latest_version_order, usable
from quotesmith.functions.time import utc_date
from quotesmith.operators.keyed import distinct_rows, first_per_key, latest_per_key
from quotesmith.schemas import QUOTE_FIELDS, VERSION
from quotesmith.sources.tables import read_table

LATEST_COLUMNS = QUOTE_FIELDS + VERSION + ("processed_at",)
DEFAULT_AS_OF = "2026-03-28T00:00:00Z"


def latest_order():
    """Greatest version wins; among equal versions the earliest landing (replay copies).

    Rows equal in both are told apart by their quote fields, so the pick is deterministic.
    """
    return latest_version_order()


def first_order():
    """Smallest version wins; among equal versions the earliest landing, then the quote fields."""
    return first_version_order()


def history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "quote_history")


def keyed_history(spark: SparkSession, base: str) -> DataFrame:
    """History rows with a non-null asset id."""
    return history(spark, base).where(F.col("id").isNotNull())


def listing_history(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the ranked listing pages that belong to a poll and name an asset."""
    return keyed_history(spark, base).where((F.col("source") == "listing") & F.col("poll_id").isNotNull())


def with_price(df: DataFrame) -> DataFrame:
    """Rows whose price is usable (not null, not NaN)."""
    return df.where(usable("current_price"))


# ---------------------------------------------------------------- keyed picks


def latest_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Latest quote per asset over the whole history, nulls included: the documented current table."""
    return latest_per_key(keyed_history(spark, base), "id", latest_order(), LATEST_COLUMNS)


LATEST_QUOTES_SQL = """
SELECT id, symbol, name, current_price, market_cap, total_volume, event_time, msg_partition, msg_offset, position, processed_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_time DESC, msg_partition DESC, msg_offset DESC,
                                   position DESC, processed_at ASC, symbol DESC NULLS LAST, name DESC NULLS LAST, current_price DESC NULLS LAST, market_cap DESC NULLS LAST, total_volume DESC NULLS LAST) AS rn
      FROM quote_history WHERE id IS NOT NULL) t
WHERE rn = 1
"""


def first_seen_quotes(spark: SparkSession, base: str) -> DataFrame:
    """First quote per asset: the batch form of letting each asset through only once."""
    return first_per_key(keyed_history(spark, base), "id", first_order(), LATEST_COLUMNS)


FIRST_SEEN_QUOTES_SQL = """
SELECT id, symbol, name, current_price, market_cap, total_volume, event_time, msg_partition, msg_offset, position, processed_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_time, msg_partition, msg_offset, position, processed_at, symbol NULLS FIRST, name NULLS FIRST, current_price NULLS FIRST, market_cap NULLS FIRST, total_volume NULLS FIRST) AS rn
      FROM quote_history WHERE id IS NOT NULL) t
WHERE rn = 1
"""


def distinct_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct six-field quote once, at its first occurrence by version."""
    rows = keyed_history(spark, base).select(*LATEST_COLUMNS)
    return distinct_rows(rows, QUOTE_FIELDS, first_order(), VERSION + ("processed_at",))


DISTINCT_QUOTES_SQL = """
SELECT id, symbol, name, current_price, market_cap, total_volume, event_time, msg_partition, msg_offset, position, processed_at
FROM (SELECT *, row_number() OVER (PARTITION BY id, symbol, name, current_price, market_cap, total_volume
                                   ORDER BY event_time, msg_partition, msg_offset, position, processed_at, symbol NULLS FIRST, name NULLS FIRST, current_price NULLS FIRST, market_cap NULLS FIRST, total_volume NULLS FIRST) AS rn
      FROM quote_history WHERE id IS NOT NULL) t
WHERE rn = 1
"""


def asset_dimension_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per asset: latest symbol and name, first and last quote time, quote and name counts."""
    keyed = keyed_history(spark, base)
    distinct = keyed.dropDuplicates()
    return distinct.groupBy("id").agg(
        F.max_by(F.struct("symbol", "name"), latest_order()).alias("_latest"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).cast("long").alias("n_quotes"),
        F.size(F.collect_set("name")).cast("long").alias("n_names"),
    ).select("id", "_latest.symbol", "_latest.name", "first_seen", "last_seen", "n_quotes", "n_names")


ASSET_DIMENSION_SQL = """
WITH d AS (SELECT DISTINCT * FROM quote_history WHERE id IS NOT NULL),
l AS (SELECT id, symbol, name, row_number() OVER (PARTITION BY id ORDER BY event_time DESC, msg_partition DESC,
                                                  msg_offset DESC, position DESC, processed_at, symbol DESC NULLS LAST, name DESC NULLS LAST, current_price DESC NULLS LAST, market_cap DESC NULLS LAST, total_volume DESC NULLS LAST) AS rn FROM d)
SELECT d.id, l.symbol, l.name, min(d.event_time) AS first_seen, max(d.event_time) AS last_seen,
       count(*) AS n_quotes, count(DISTINCT d.name) AS n_names
FROM d JOIN l ON l.id = d.id AND l.rn = 1
GROUP BY d.id, l.symbol, l.name
"""


def end_of_day_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """For every day, each asset's latest quote as of the end of that day, carried forward.

    The latest row per (asset, day) is one aggregation; each such row then
    stands for every day until the asset's next quoted day (or the last day
    of the history), which ``sequence`` + ``explode`` expands without a join.
    The last day is a scalar subquery, not a join.
    """
    keyed = keyed_history(spark, base).withColumn("day", utc_date("event_time"))
    cols = ("symbol", "name", "current_price", "market_cap", "total_volume", "event_time")
    daily = latest_per_key(keyed, ["id", "day"], latest_order(), cols)
    last_day = keyed.select(F.max("day")).scalar()
    following = F.lead("day").over(Window.partitionBy("id").orderBy("day"))
    until = F.coalesce(F.date_sub(following, 1), last_day)
    spread = daily.withColumn("_until", until).withColumn("_day", F.explode(F.sequence(F.col("day"), F.col("_until"))))
    return spread.select(F.col("_day").alias("day"), "id", *cols)


END_OF_DAY_SNAPSHOT_SQL = """
WITH k AS (SELECT *, (event_time AT TIME ZONE 'UTC')::DATE AS day FROM quote_history WHERE id IS NOT NULL),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM k),
c AS (SELECT d.day, k.*, row_number() OVER (PARTITION BY d.day, k.id ORDER BY k.event_time DESC, k.msg_partition DESC,
                                             k.msg_offset DESC, k.position DESC, k.processed_at, k.symbol DESC NULLS LAST, k.name DESC NULLS LAST, k.current_price DESC NULLS LAST, k.market_cap DESC NULLS LAST, k.total_volume DESC NULLS LAST) AS rn
      FROM days d JOIN k ON k.day <= d.day)
SELECT day, id, symbol, name, current_price, market_cap, total_volume, event_time FROM c WHERE rn = 1
"""


