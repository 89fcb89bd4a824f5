"""Operators on small made-up inputs, including odd rows, checked against brute force."""

import datetime
import random
from pyspark.sql import functions as F
from quotesmith.operators.keyed import distinct_rows, first_per_key, latest_per_key, merge_latest
from quotesmith.operators.quantiles import median_of_integers

T0 = datetime.datetime(2026, 3, 2, 23, 0, tzinfo=datetime.timezone.utc)


def test_keyed_picks_with_ties_and_nulls(spark):
    ts = datetime.datetime(2026, 3, 3, tzinfo=datetime.timezone.utc)
    rows = [
        ("a", 1.0, ts, 0, 5, 1, ts), ("a", 2.0, ts, 0, 6, 1, ts), ("a", 3.0, ts, 0, 6, 1, ts + datetime.timedelta(seconds=1)),
        ("b", None, ts, 0, 1, 1, ts), ("b", float("nan"), ts, 0, 1, 2, ts),
    ]
    schema = "id string, current_price double, event_time timestamp, msg_partition int, msg_offset long, position int, processed_at timestamp"
    df = spark.createDataFrame(rows, schema)
    latest = {r.id: r.current_price for r in latest_per_key(df).collect()}
    first = {r.id: r.current_price for r in first_per_key(df).collect()}
    assert latest["a"] == 2.0 and str(latest["b"]) == "nan"
    assert first["a"] == 1.0 and first["b"] is None
    q = spark.createDataFrame([("a", 1.0, 1), ("a", 1.0, 0), ("a", float("nan"), 2), ("a", float("nan"), 3), ("a", None, 4)],
                              "id string, p double, v int")
    picked = sorted((str(r.p), r.v) for r in distinct_rows(q, ["id", "p"], F.col("v"), ["v"]).collect())
    assert picked == [("1.0", 0), ("None", 4), ("nan", 2)]


def test_merge_keeps_newer_and_untouched_rows(spark):
    schema = "id string, price double, event_time long, processed_at long"
    current = spark.createDataFrame([("a", 1.0, 5, 0), ("b", 2.0, None, 0), ("c", 3.0, 9, 0)], schema)
    updates = spark.createDataFrame([("a", 9.0, 4, 1), ("b", 8.0, 1, 1), ("d", 7.0, 1, 1)], schema)
    order = F.struct("event_time", "processed_at")
    merged = {r.id: r.price for r in merge_latest(current, updates, "id", order).collect()}
    assert merged == {"a": 1.0, "b": 8.0, "c": 3.0, "d": 7.0}
    again = {r.id: r.price for r in merge_latest(merge_latest(current, updates, "id", order), updates, "id", order).collect()}
    assert again == merged


def test_median_of_integers_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [("p", rnd.randint(0, 50)) for _ in range(1001)] + [("q", 3), ("q", 8)] + [("r", None)]
    got = {r.g: r.median for r in median_of_integers(spark.createDataFrame(rows, "g string, v long"), "g", "v").collect()}
    p = sorted(v for g, v in rows if g == "p")
    assert got["p"] == p[500] and got["q"] == 5.5 and "r" not in got


def test_means_keep_small_and_large_values(spark):
    from quotesmith.functions.order import usable_avg, usable_sum

    df = spark.createDataFrame([(1.23456789e-8,), (1.23456789e-8,), (None,), (float("nan"),)], "v double")
    assert abs(df.select(usable_avg("v")).first()[0] / 1.23456789e-8 - 1) < 1e-9
    assert spark.createDataFrame([(1e27,), (1e27,)], "v double").select(usable_sum("v")).first()[0] == 2e27


def test_median_does_not_depend_on_exchange_reuse(spark):
    import statistics

    from quotesmith.operators.quantiles import exact_median

    values = [((i * 7919) % 1000 - 300) / 7.0 for i in range(1001)]
    df = spark.createDataFrame([("hot", v) for v in values] + [("one", 0.0), ("two", -1.0), ("two", 2.0)], "id string, v double")
    want = {"hot": statistics.median(values), "one": 0.0, "two": 0.5}
    before = spark.conf.get("spark.sql.exchange.reuse")
    try:
        for reuse in ("true", "false"):
            spark.conf.set("spark.sql.exchange.reuse", reuse)
            assert {r.id: r["median"] for r in exact_median(df, "id", "v").collect()} == want
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
