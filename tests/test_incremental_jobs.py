"""Jobs that read or write only what changed: the API poll, the table of changes and the index of seen quotes.

Topic records and API answers here are made up for the tests.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from quotesmith.functions.order import latest_version_order
from quotesmith.plans.streams import listing_api_stream
from quotesmith.sinks import changes
from quotesmith.sinks.commits import newest_version, read_appended
from quotesmith.streaming import jobs
from quotesmith.streaming.batches import run_to_end
from tests.test_streams import stream, write_batch

START = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
STEP = datetime.timedelta(hours=1)


def answers(spark, hours, status=200):
    """One answer per entry of ``hours``, numbered in order, each with one quote."""
    rows = [(n, n, 1, "usd", status if n % 3 else 429, '[{"id": "a", "current_price": %d}]' % n, START + h * STEP) for n, h in enumerate(hours)]
    return spark.createDataFrame(rows, "response_id long, poll_id long, page int, vs_currency string, status int, body string, fetched_at timestamp")


def places(tmp_path):
    return [str(tmp_path / n) for n in ("quotes", "rejects", "progress")]


def quotes(spark, *rows):
    """Landed quotes from (id, price, offset)."""
    found = [(i, i, i, float(p), 1.0, None, START, 0, o, 1, START) for i, p, o in rows]
    kinds = ["string"] * 3 + ["double"] * 3 + ["timestamp", "int", "long", "int", "timestamp"]
    return spark.createDataFrame(found, ", ".join(f"{c} {k}" for c, k in zip(jobs.LATEST_COLUMNS, kinds, strict=True)))


def test_only_rows_that_win_are_written(spark, tmp_path):
    table = str(tmp_path / "t")

    def merge(batch_id, *rows):
        changes.merge_changes(quotes(spark, *rows), table, "id", latest_version_order(), jobs.LATEST_COLUMNS, batch_id, compact_every=4)

    def prices():
        return {r.id: r.current_price for r in jobs.read_latest_quotes(spark, table).collect()}

    assert jobs.read_latest_quotes(spark, table) is None
    merge(0, ("a", 5, 5), ("b", 6, 6), ("a", 4, 4))
    merge(1, ("a", 3, 3), ("b", 6, 6))  # late and repeated quotes
    assert read_appended(spark, f"{table}/changes/0").groupBy("batch_id").count().collect() == [(0, 2)]
    merge(2, ("b", 7, 7), ("c", 1, 1))
    merge(3, ("c", 0, 0))
    assert newest_version(spark, table) == 0 and prices() == {"a": 5, "b": 7, "c": 1}
    merge(3, ("c", 0, 0))  # repeated after the full version was made
    merge(4, ("c", 2, 2))
    assert read_appended(spark, f"{table}/changes/2").count() == 1 and prices() == {"a": 5, "b": 7, "c": 2}


def test_seen_quotes_are_looked_up_in_their_own_partitions(spark, tmp_path):
    source, target, checkpoint = (str(tmp_path / n) for n in ("topic", "history", "checkpoint"))
    write_batch(source, 0, [(f"asset{n}", 1.0) for n in range(200)], offset=0)
    run_to_end(jobs.append_history(stream(spark, source), target, checkpoint))
    batch = quotes(spark, ("asset1", 1, 9), ("asset2", 2, 9)).withColumn("market_cap", F.col("current_price") * 10)
    batch = batch.withColumn("name", F.upper("id")).withColumn("total_volume", F.lit(1.0))
    found = jobs.unseen_quotes(batch, f"{target}/seen")
    assert [r.id for r in found.collect()] == ["asset2"]
    plan = found._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    parts = sorted(r.part for r in jobs.quote_digests(batch).select("part").distinct().collect())
    filters = next(line for line in plan.splitlines() if "PartitionFilters" in line)
    assert all(str(p) in filters for p in parts) and "part" in filters
    scan = spark.read.parquet(f"{target}/seen/data").where(F.col("part").isin(parts))
    assert 0 < len(scan.inputFiles()) <= 64
