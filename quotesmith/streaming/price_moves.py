"""Alerts for assets whose price on the live topic has moved far from where it was at their last alert.

Each partition's quotes of an asset are followed in order of their offsets.  The first price is the anchor; a price far enough from
the anchor raises an alert and becomes the next one.  Of an asset only its last place and its anchor are needed to go on.  A record
that arrives late changes what follows it, so the prices are stored as well, and its assets are followed anew from them.

Each micro-batch logs alerts as raised or withdrawn, once, before it notes how far it came: a restart neither repeats nor loses one.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesmith.plans.details import watchlist_items
from quotesmith.sinks.changes import merge_changes, read_changes
from quotesmith.sinks.tables import read_table_rows, table_append
from quotesmith.streaming.alerts import log_alerts, standing_alerts
from quotesmith.streaming.batches import load_micro_batches
from quotesmith.streaming.jobs import decode_stream, quotes_of

KEY = ["msg_partition", "id"]
PLACE = ["msg_offset", "position"]
PRICE = [*KEY, *PLACE, "at", "price"]
MOVE = "msg_partition int, id string, msg_offset long, position int, at long, price double, anchor_price double, change_pct double"
ANCHOR = [*KEY, *PLACE, "price", "batch"]


def _follow(move_pct: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads prices in order and holds one asset's anchor at a time.

    Gives each alert, and for each asset a row without ``change_pct``: its last place, with the anchor as the price.
    """
    def run(batches):
        key = anchor = place = schema = None
        for batch in batches:
            found = []
            schema = pa.schema([*batch.schema, ("anchor_price", pa.float64()), ("change_pct", pa.float64())])
            for partition, asset, offset, position, at, price in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if key != (partition, asset):
                    if key:
                        found.append((*key, *place, None, anchor, None, None))
                    key, anchor = (partition, asset), price
                change = 100 * (price - anchor) / anchor
                if abs(change) >= move_pct:
                    found.append((partition, asset, offset, position, at, price, anchor, change))
                    anchor = price
                place = offset, position
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in found], schema)
        if key:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*key, *place, None, anchor, None, None), strict=True))], schema)

    return run


def price_moves(prices: DataFrame, move_pct: float) -> DataFrame:
    """Alerts and last anchors of (msg_partition, id, msg_offset, position, at, price); the first price of an asset is its anchor."""
    return prices.select(*PRICE).repartition(*KEY).sortWithinPartitions(*KEY, *PLACE).mapInArrow(_follow(move_pct), MOVE)


def watch_prices(records: DataFrame, target: str, checkpoint: str, move_pct: float = 5.0, available_now: bool = True):
    """Log an alert at ``target`` when an asset's price is ``move_pct`` percent or more above or below that of its last alert.

    Read the alerts that hold with :func:`price_alerts`.
    """
    if move_pct <= 0:
        raise ValueError(f"move_pct must be above 0, not {move_pct}")
    spark, order = records.sparkSession, F.struct("batch")

    def write(batch: DataFrame, batch_id: int) -> None:
        quotes = quotes_of(batch).withColumn("at", F.unix_micros("event_time")).withColumnRenamed("current_price", "price")
        new = quotes.where((F.col("price") > 0) & (F.col("price") < float("inf"))).select(*PRICE).dropDuplicates([*KEY, *PLACE]).persist()
        table_append(new, f"{target}/prices", (), batch_id)
        rows, old = new, spark.createDataFrame([], MOVE)
        anchors = read_changes(spark, f"{target}/anchors", KEY, order, ANCHOR)
        if anchors is not None:
            first = new.groupBy(*KEY).agg(F.min(F.struct(*PLACE)).alias("first"))
            known = anchors.join(first, KEY).withColumn("late", F.col("first") <= F.struct(*PLACE)).persist()
            late = known.where("late").select(*KEY)
            rows = new.unionByName(known.where("not late").select(*KEY, *PLACE, F.lit(None).cast("long").alias("at"), "price"))
            if not late.isEmpty():
                stored = read_table_rows(spark, f"{target}/prices").select(*PRICE).join(late, KEY, "left_semi")
                rows = rows.unionByName(stored).dropDuplicates([*KEY, *PLACE])
                old = standing_alerts(spark, target, MOVE).join(late, KEY, "left_semi").select(*old.columns)
        moves = price_moves(rows, move_pct).persist()
        log_alerts(old, moves.where("change_pct is not null"), target, batch_id)
        last = moves.where("change_pct is null").withColumn("batch", F.lit(batch_id).cast("long"))
        merge_changes(last, f"{target}/anchors", KEY, order, ANCHOR, batch_id)
        for held in (new, moves):
            held.unpersist()

    return load_micro_batches(decode_stream(records), write, checkpoint, "raise", available_now=available_now)


def price_alerts(spark: SparkSession, target: str, watchlists: DataFrame) -> DataFrame:
    """The alerts that hold, for each watchlist that names the asset and was made by then."""
    made = watchlist_items(watchlists).join(watchlists.select("watchlist_id", "created_at"), "watchlist_id")
    alerts = standing_alerts(spark, target, MOVE).withColumn("event_time", F.timestamp_micros("at"))
    return alerts.join(made, "id").where("created_at <= event_time").select(
        "watchlist_id", "id", "msg_partition", "msg_offset", "position", "event_time", "anchor_price", "price", "change_pct")
