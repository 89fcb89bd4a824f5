"""Jobs that write a derived table: the asset dimension and the compacted history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotesmith.functions.time import utc_date
from quotesmith.schemas import HISTORY_COLUMNS
from quotesmith.sinks.tables import write_keyed_table
from quotesmith.sources.tables import read_table


def asset_dimension(spark: SparkSession, base: str, target: str = None) -> DataFrame:
    """Build and write the asset dimension keyed by id; returns the written table."""
    from quotesmith.plans.history import asset_dimension_rows
    from quotesmith.session import run_folder

    target = target or run_folder(spark, "asset-dimension")
    return write_keyed_table(asset_dimension_rows(spark, base), target, "id")


def compacted_history(history: DataFrame) -> DataFrame:
    """One row per quote coordinate (partition, offset, position): the earliest landing of it.

    Rows are range-partitioned once by the coordinates: copies of a
    coordinate always land in the same task, which satisfies the window that
    picks the earliest landing (no second shuffle), and because offsets grow
    with time each task holds a narrow span of event dates, so the
    date-partitioned write produces few files per task.  Coordinates are
    almost unique, so a map-side aggregation would not shrink anything.
    """
    coords = ["msg_partition", "msg_offset", "position"]
    rest = [c for c in HISTORY_COLUMNS if c not in coords and c != "processed_at"]
    w = Window.partitionBy(*coords).orderBy(F.col("processed_at").asc(), *[F.col(c).asc_nulls_first() for c in rest])
    ranged = history.repartitionByRange(*coords)
    first = ranged.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return first.withColumn("event_date", utc_date("event_time"))


def history_compaction(spark: SparkSession, base: str, target: str = None) -> DataFrame:
    """Rewrite the history without replay copies into a new table partitioned by event date.

    The new table goes to its own folder; the input is untouched and the
    output becomes visible only when Spark commits the whole write.
    """
    from quotesmith.session import run_folder

    target = target or run_folder(spark, "history-compacted")
    out = compacted_history(read_table(spark, base, "quote_history").select(*HISTORY_COLUMNS))
    out.sortWithinPartitions("event_date", "msg_partition", "msg_offset").write.mode("errorifexists").partitionBy(
        "event_date").parquet(target)
    return spark.read.parquet(target).select(*HISTORY_COLUMNS, "event_date")


HISTORY_COMPACTION_SQL = """
SELECT id, symbol, name, current_price, market_cap, total_volume, event_time, msg_partition, msg_offset, position, page, poll_id,
       source, processed_at, (event_time AT TIME ZONE 'UTC')::DATE AS event_date
FROM (SELECT *, row_number() OVER (PARTITION BY msg_partition, msg_offset, position
                                   ORDER BY processed_at, id NULLS FIRST, symbol NULLS FIRST, name NULLS FIRST,
                                            current_price NULLS FIRST, market_cap NULLS FIRST, total_volume NULLS FIRST,
                                            event_time NULLS FIRST, page NULLS FIRST, poll_id NULLS FIRST, source NULLS FIRST) AS rn
      FROM quote_history) t
WHERE rn = 1
"""
