"""Queries over the stored current table and its reconciliation with the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesmith.functions.order import QUOTE_TIE_BREAK, latest_first, version_key
from quotesmith.functions.time import to_timestamp_utc
from quotesmith.operators.clean import check_table_contract
from quotesmith.operators.keyed import current_version_order, latest_per_key, merge_latest
from quotesmith.schemas import QUOTE_FIELDS
from quotesmith.sources.tables import read_table

CURRENT_COLUMNS = QUOTE_FIELDS + ("event_time", "msg_partition", "msg_offset", "processed_at")


def upsert_order():
    """Version order of an upsert: event_time (null oldest), partition, offset, position, then latest write."""
    return version_key(("event_time", "msg_partition", "msg_offset", "position"), tie=latest_first("processed_at"),
                       then=QUOTE_TIE_BREAK)


def stored_current(spark: SparkSession, base: str) -> DataFrame:
    """The stored current table reduced to one row per id (its greatest version)."""
    rows = read_table(spark, base, "current_quotes")
    return latest_per_key(rows, "id", current_version_order(), CURRENT_COLUMNS)


def table_contract_violations(spark: SparkSession, base: str) -> DataFrame:
    """The stored current table checked against its key and length constraints."""
    return check_table_contract(read_table(spark, base, "current_quotes"))


TABLE_CONTRACT_VIOLATIONS_SQL = """
WITH g AS (SELECT id, count(*) AS n, max(length(id)) AS li, max(length(symbol)) AS ls, max(length(name)) AS ln
           FROM current_quotes GROUP BY id)
SELECT id, 'null_id' AS rule, NULL::BIGINT AS detail FROM g WHERE id IS NULL
UNION ALL SELECT id, 'duplicate_id', n FROM g WHERE id IS NOT NULL AND n > 1
UNION ALL SELECT id, 'id_too_long', li FROM g WHERE li > 50
UNION ALL SELECT id, 'symbol_too_long', ls FROM g WHERE ls > 10
UNION ALL SELECT id, 'name_too_long', ln FROM g WHERE ln > 100
"""


def stale_assets(spark: SparkSession, base: str, as_of: str = "2026-03-28T00:00:00Z", window_hours: int = 24) -> DataFrame:
    """Stored assets the history has not quoted within ``window_hours`` before ``as_of``.

    One aggregation over the history (filtered to ``event_time <= as_of`` at
    the scan) gives each asset's last quote and whether it falls inside the
    window; the stored ids are matched against it with a left join.
    """
    t = to_timestamp_utc(as_of)
    start = t - F.expr(f"INTERVAL {int(window_hours)} HOURS")
    hist = read_table(spark, base, "quote_history").where(F.col("id").isNotNull() & (F.col("event_time") <= t))
    seen = hist.groupBy("id").agg(
        F.max("event_time").alias("last_seen"),
        F.max(F.when(F.col("event_time") >= start, 1)).alias("_recent"),
    )
    ids = read_table(spark, base, "current_quotes").select("id").distinct()
    joined = ids.join(seen, "id", "left")
    return joined.where(F.col("_recent").isNull()).select("id", "last_seen")


STALE_ASSETS_SQL = """
SELECT c.id, (SELECT max(event_time) FROM quote_history h WHERE h.id = c.id AND h.event_time <= TIMESTAMPTZ '2026-03-28 00:00:00+00') AS last_seen
FROM (SELECT DISTINCT id FROM current_quotes) c
WHERE NOT EXISTS (SELECT 1 FROM quote_history h WHERE h.id = c.id
                  AND h.event_time BETWEEN TIMESTAMPTZ '2026-03-27 00:00:00+00' AND TIMESTAMPTZ '2026-03-28 00:00:00+00')
"""


def current_table_drift(spark: SparkSession, base: str) -> DataFrame:
    """Assets whose stored row is missing, orphaned, older, newer or different from the history's latest."""
    from quotesmith.plans.history import latest_quotes

    stored = stored_current(spark, base).select("id", *[F.col(c).alias(f"s_{c}") for c in CURRENT_COLUMNS if c != "id"])
    latest = latest_quotes(spark, base).select("id", *[F.col(c).alias(f"l_{c}") for c in QUOTE_FIELDS + ("event_time",) if c != "id"])
    both = stored.join(latest, "id", "full")
    in_s = F.col("s_processed_at").isNotNull()
    in_l = F.col("l_event_time").isNotNull()
    same = F.lit(True)
    for c in QUOTE_FIELDS[1:]:
        same = same & F.col(f"s_{c}").eqNullSafe(F.col(f"l_{c}"))
    status = (
        F.when(~in_s, F.lit("missing"))
        .when(~in_l, F.lit("orphan"))
        .when(F.col("s_event_time").isNull() | (F.col("s_event_time") < F.col("l_event_time")), F.lit("stale"))
        .when(F.col("s_event_time") > F.col("l_event_time"), F.lit("ahead"))
        .when(~same, F.lit("changed"))
    )
    out = both.withColumn("status", status).where(F.col("status").isNotNull())
    return out.select("id", "status", F.col("s_event_time").alias("stored_time"), F.col("l_event_time").alias("latest_time"))


CURRENT_TABLE_DRIFT_SQL = """
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_time DESC NULLS LAST, msg_partition DESC NULLS LAST,
                                                        msg_offset DESC NULLS LAST, processed_at DESC,
                                                        symbol DESC NULLS LAST, name DESC NULLS LAST, current_price DESC NULLS LAST,
                                                        market_cap DESC NULLS LAST, total_volume DESC NULLS LAST) AS rn
                          FROM current_quotes) t WHERE rn = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_time DESC, msg_partition DESC, msg_offset DESC,
                                                   position DESC, processed_at, symbol DESC NULLS LAST, name DESC NULLS LAST,
                                                   current_price DESC NULLS LAST, market_cap DESC NULLS LAST,
                                                   total_volume DESC NULLS LAST) AS rn
                     FROM quote_history WHERE id IS NOT NULL) t WHERE rn = 1),
j AS (SELECT coalesce(s.id, l.id) AS id, s.id IS NOT NULL AS in_s, l.id IS NOT NULL AS in_l, s.event_time AS stored_time,
             l.event_time AS latest_time,
             (s.symbol IS NOT DISTINCT FROM l.symbol AND s.name IS NOT DISTINCT FROM l.name
              AND s.current_price IS NOT DISTINCT FROM l.current_price AND s.market_cap IS NOT DISTINCT FROM l.market_cap
              AND s.total_volume IS NOT DISTINCT FROM l.total_volume) AS same
      FROM s FULL JOIN l ON s.id = l.id)
SELECT id, CASE WHEN NOT in_s THEN 'missing' WHEN NOT in_l THEN 'orphan'
                WHEN stored_time IS NULL OR stored_time < latest_time THEN 'stale'
                WHEN stored_time > latest_time THEN 'ahead' WHEN NOT same THEN 'changed' END AS status,
       stored_time, latest_time
FROM j
WHERE NOT (in_s AND in_l AND stored_time = latest_time AND same)
"""


def upsert_history_into_current(spark: SparkSession, base: str, target: str = None) -> DataFrame:
    """Merge the whole landed history into the stored current table; newest version per asset wins.

    The merged table is written as a new version of ``target`` (a fresh folder
    under the shared checkpoint root by default), never over the table it
    reads; running the merge again yields the same rows.
    """
    from quotesmith.session import run_folder
    from quotesmith.sinks.tables import table_upsert

    cols = CURRENT_COLUMNS + ("position",)
    current = read_table(spark, base, "current_quotes").withColumn("position", F.lit(0)).select(*cols)
    hist = read_table(spark, base, "quote_history").where(F.col("id").isNotNull()).select(*cols)
    target = target or run_folder(spark, "current-table")
    merged = table_upsert(hist, target, "id", upsert_order(), cols, initial=current)
    return merged.select(*CURRENT_COLUMNS)


def merged_current(spark: SparkSession, base: str) -> DataFrame:
    """The upsert's result without writing it (for readers that only need the rows)."""
    cols = CURRENT_COLUMNS + ("position",)
    current = read_table(spark, base, "current_quotes").withColumn("position", F.lit(0)).select(*cols)
    hist = read_table(spark, base, "quote_history").where(F.col("id").isNotNull()).select(*cols)
    return merge_latest(current, hist, "id", upsert_order(), cols).select(*CURRENT_COLUMNS)


UPSERT_HISTORY_INTO_CURRENT_SQL = """
WITH c AS (SELECT id, symbol, name, current_price, market_cap, total_volume, event_time, msg_partition, msg_offset, processed_at,
                  0 AS position FROM current_quotes
           UNION ALL
           SELECT id, symbol, name, current_price, market_cap, total_volume, event_time, msg_partition, msg_offset, processed_at,
                  position FROM quote_history WHERE id IS NOT NULL)
SELECT id, symbol, name, current_price, market_cap, total_volume, event_time, msg_partition, msg_offset, processed_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_time DESC NULLS LAST, msg_partition DESC NULLS LAST,
                                   msg_offset DESC NULLS LAST, position DESC NULLS LAST, processed_at DESC,
                                   symbol DESC NULLS LAST, name DESC NULLS LAST, current_price DESC NULLS LAST, market_cap DESC NULLS LAST, total_volume DESC NULLS LAST) AS rn FROM c) t
WHERE rn = 1
"""
