"""Stream scenarios: several micro-batches, restarts, replays, late batches and failing writers.

Topic records here are made up for the tests: small pages of (id, price) quotes
written one Parquet file per micro-batch, one day apart.
"""

import datetime
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotesmith.functions.order import version_key
from quotesmith.plans import streams
from quotesmith.schemas import VERSION
from quotesmith.sources.tables import read_table
from quotesmith.sources.topic import table_stream, topic_stream
from quotesmith.streaming import jobs
from quotesmith.streaming.batches import run_to_end

DAY0 = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
BATCHES = [
    [("a", 1.0), ("b", 2.0)],
    [("a", 3.0), ("b", 4.0)],
    [("a", 5.0), ("c", 6.0)],
]


def _quote(asset, price):
    return {"id": asset, "symbol": asset, "name": asset.upper(), "current_price": price, "market_cap": price * 10, "total_volume": 1.0}


def write_batch(folder, index, quotes, offset, day=None, wrapped=True):
    """One micro-batch: one record holding the page of quotes, in its own file."""
    os.makedirs(folder, exist_ok=True)
    text = json.dumps([_quote(a, p) for a, p in quotes])
    value = ("b'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'") if wrapped else text
    ts = DAY0 + datetime.timedelta(days=index if day is None else day)
    table = pa.table(
        {
            "key": pa.array([b"market_data"], pa.binary()),
            "value": pa.array([value.encode("utf-8")], pa.binary()),
            "topic": pa.array(["market_quotes"]),
            "partition": pa.array([0], pa.int32()),
            "offset": pa.array([offset], pa.int64()),
            "timestamp": pa.array([ts], pa.timestamp("us", tz="UTC")),
            "timestampType": pa.array([0], pa.int32()),
        }
    )
    path = os.path.join(folder, f"part-{offset:06d}.parquet")
    pq.write_table(table, path)
    mtime = 1_700_000_000 + offset * 10
    os.utime(path, (mtime, mtime))


def stream(spark, folder):
    return topic_stream(spark, folder, max_files_per_trigger=1)


def prices(df):
    return {r.id: r.current_price for r in df.select("id", "current_price").collect()}


def test_batch_log_spreads_each_file_over_the_cores(spark, tmp_path, monkeypatch):
    for i, quotes in enumerate([[("b", 1.0), ("a", 1.0), ("b", 2.0), ("a", 2.0)], [("a", 3.0), ("c", 3.0)]]):
        write_batch(str(tmp_path / "feed_messages.parquet"), i, quotes, offset=i)
    parts, contract_writer = [], streams._contract_writer

    def watched(*args, **kwargs):
        write = contract_writer(*args, **kwargs)

        def watch(batch, batch_id):
            parts.append(batch.rdd.getNumPartitions())
            write(batch, batch_id)

        return watch

    monkeypatch.setattr(streams, "_contract_writer", watched)
    log = streams.stream_micro_batch_log(spark, str(tmp_path)).orderBy("batch_id").collect()
    assert [(r.batch_id, r.n_rows, r.outcome, r.error) for r in log] == [
        (0, 4, "quarantined", "ValueError: constraint duplicate_id broken by id 'a'"), (1, 2, "ok", None)]
    assert parts == [spark.sparkContext.defaultParallelism] * 2


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_stream_latest_quotes_equals_batch(spark, tmp_path, data_root, table_set):
    from quotesmith.plans.history import latest_quotes

    base = f"{data_root}/{table_set}"
    run_to_end(jobs.latest_quotes_stream(table_stream(spark, base, "quote_history"), str(tmp_path / "t"), str(tmp_path / "cp")))
    got = jobs.read_latest_quotes(spark, str(tmp_path / "t"))
    cols = latest_quotes(spark, base).columns
    want = latest_quotes(spark, base)
    assert got.select(*cols).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(*cols)).count() == 0


def test_fan_out_outputs_are_independent(spark, tmp_path):
    src = str(tmp_path / "topic")
    for i, quotes in enumerate(BATCHES):
        write_batch(src, i, quotes, offset=i, wrapped=(i != 1))
    queries = jobs.fan_out(stream(spark, src), str(tmp_path / "raw"), str(tmp_path / "parsed"), str(tmp_path / "cp"))
    jobs.run_all(queries)
    raw = spark.read.parquet(str(tmp_path / "raw")).collect()
    parsed = spark.read.parquet(str(tmp_path / "parsed")).collect()
    assert len(raw) == 3 and len(parsed) == 3
    assert all(r.id is None for r in parsed)
    assert {r.msg_offset for r in raw} == {0, 1, 2}
    assert os.path.isdir(str(tmp_path / "cp" / "raw")) and os.path.isdir(str(tmp_path / "cp" / "parsed"))


def test_stream_upsert_matches_batch_merge(spark, data_root):
    """The main job's final table equals the batch merge of the stored table and every decoded quote."""
    from quotesmith.operators.keyed import merge_latest
    from quotesmith.plans.current import CURRENT_COLUMNS, upsert_order
    from quotesmith.plans.feed import decode_messages
    from quotesmith.plans.streams import stream_upsert_current_table

    for table_set in ("sf0.01", "odd"):
        base = f"{data_root}/{table_set}"
        got = stream_upsert_current_table(spark, base).drop("processed_at")
        cols = CURRENT_COLUMNS + ("position",)
        current = read_table(spark, base, "current_quotes").withColumn("position", F.lit(0)).select(*cols)
        quotes = decode_messages(spark, base).withColumn("processed_at", F.current_timestamp()).select(*cols)
        want = merge_latest(current, quotes, "id", upsert_order(), cols).select(*got.columns)
        assert got.count() == want.count() == current.select("id").union(quotes.select("id")).distinct().count()
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_append_history_matches_batch_distinct(spark, data_root):
    from quotesmith.operators.keyed import distinct_rows
    from quotesmith.plans.feed import decode_messages
    from quotesmith.plans.streams import stream_append_history
    from quotesmith.schemas import QUOTE_FIELDS

    base = f"{data_root}/sf0.01"
    got = stream_append_history(spark, base).drop("event_date")
    want = distinct_rows(decode_messages(spark, base), QUOTE_FIELDS, version_key(VERSION),
                         ("event_time", "msg_partition", "msg_offset", "position")).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_console_preview_matches_plain_parse(spark, data_root):
    from quotesmith.plans.streams import console_record_preview

    base = f"{data_root}/sf0.1"
    want = []
    for rec in pq.read_table(f"{base}/feed_messages.parquet").to_pylist():
        fields = (None,) * 6
        try:
            doc = json.loads(bytes(rec["value"]).decode("utf-8")) if rec["value"] else None
        except (UnicodeDecodeError, ValueError):
            doc = None
        if isinstance(doc, dict):
            def num(v):
                return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
            fields = (doc.get("id"), doc.get("symbol"), doc.get("name"), num(doc.get("current_price")),
                      num(doc.get("market_cap")), num(doc.get("total_volume")))
        want.append(tuple("NaN" if isinstance(x, float) and x != x else x for x in fields))
    got = [tuple("NaN" if isinstance(x, float) and x != x else x for x in r) for r in console_record_preview(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_raw_fan_out_text_matches_plain_decode(spark, data_root):
    from quotesmith.plans.streams import raw_and_parsed_fan_out

    base = f"{data_root}/sf0.01"
    want = []
    for rec in pq.read_table(f"{base}/feed_messages.parquet").to_pylist():
        try:
            text = None if rec["value"] is None else bytes(rec["value"]).decode("utf-8")
        except UnicodeDecodeError:
            text = None
        want.append((rec["partition"], rec["offset"], text))
    got = [tuple(r) for r in raw_and_parsed_fan_out(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_stream_first_seen_emits_each_id_once(spark, data_root):
    from quotesmith.plans.feed import decode_messages
    from quotesmith.plans.streams import stream_first_seen

    base = f"{data_root}/sf0.01"
    got = stream_first_seen(spark, base)
    decoded = decode_messages(spark, base).drop("position")
    assert got.count() == got.select("id").distinct().count() == decoded.select("id").distinct().count()
    assert got.select(*decoded.columns).exceptAll(decoded).count() == 0


UPSERT_COLUMNS = jobs.CURRENT_COLUMNS + ("position",)


def test_empty_marker_loses_no_batch(spark, tmp_path):
    from quotesmith.sinks import commits

    target = str(tmp_path / "t")
    rows = spark.createDataFrame([("a", 1.0)], "id string, current_price double")
    os.makedirs(f"{target}/_commits")
    open(f"{target}/_commits/batch={commits.commit_name(spark, 0)}", "w").close()  # as an interrupted writer left it
    assert commits.append_batch(rows, target, 0)
    assert prices(commits.read_appended(spark, target)) == {"a": 1.0}


def test_version_not_noted_yet_is_found(spark, tmp_path):
    from quotesmith.sinks import commits

    target = str(tmp_path / "t")
    df = spark.createDataFrame([("a", 1.0)], "id string, current_price double")
    commits.write_version(df, target, "q-0")
    commits.write_version(df.withColumn("current_price", F.lit(2.0)), target, "q-1")
    commits.put_text(spark, f"{target}/_newest/version", "0", replace=True)  # the writer died before noting version 1
    assert prices(commits.read_version(spark, target)) == {"a": 2.0}
    assert commits.version_of(spark, target, "q-1") == 1 and commits.version_of(spark, target, "q-2") is None


def test_earlier_copy_in_a_later_batch_wins(spark, tmp_path):
    src, target = str(tmp_path / "topic"), str(tmp_path / "hist")
    write_batch(src, 5, [("a", 1.0)], offset=0)
    write_batch(src, 1, [("a", 1.0)], offset=1)
    run_to_end(jobs.append_history(stream(spark, src), target, str(tmp_path / "cp")))
    assert [str(r.event_date) for r in jobs.read_history(spark, target).collect()] == ["2026-03-03"]


def test_undecodable_topic_leaves_the_stored_table(spark, tmp_path, data_root):
    from quotesmith.plans.streams import stream_upsert_current_table

    stored = read_table(spark, f"{data_root}/sf0.001", "current_quotes")
    stored.write.parquet(str(tmp_path / "current_quotes.parquet"))
    feed = read_table(spark, f"{data_root}/sf0.001", "feed_messages")
    feed.limit(5).withColumn("value", F.lit(None).cast("binary")).write.parquet(str(tmp_path / "feed_messages.parquet"))
    got = stream_upsert_current_table(spark, str(tmp_path))
    assert got.count() == stored.select("id").distinct().count()


def test_first_seen_with_watermark_bounds_state(spark, tmp_path):
    src = str(tmp_path / "topic")
    write_batch(src, 0, [("a", 1.0)], offset=0)
    write_batch(src, 1, [("a", 2.0)], offset=1)
    write_batch(src, 4, [("b", 3.0)], offset=2)
    write_batch(src, 4, [("c", 5.0)], offset=3)
    write_batch(src, 5, [("a", 4.0)], offset=4)
    run_to_end(jobs.first_seen(stream(spark, src), str(tmp_path / "seen"), str(tmp_path / "cp"), watermark="36 hours"))
    got = sorted((r.id, r.current_price) for r in spark.read.parquet(str(tmp_path / "seen")).collect())
    # "a" is a repeat on day 1; once the watermark (set by day 4) has passed its first sighting its state is
    # evicted at the end of the next batch, so "a" on day 5 is emitted again.
    assert got == [("a", 1.0), ("a", 4.0), ("b", 3.0), ("c", 5.0)]
    run_to_end(jobs.first_seen(stream(spark, src), str(tmp_path / "seen2"), str(tmp_path / "cp2")))
    assert sorted((r.id, r.current_price) for r in spark.read.parquet(str(tmp_path / "seen2")).collect()) == [
        ("a", 1.0), ("b", 3.0), ("c", 5.0)]


def test_uncommitted_attempts_are_ignored(spark, tmp_path):
    from quotesmith.sinks import commits

    target = str(tmp_path / "t")
    rows = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "id string, current_price double")
    assert commits.append_batch(rows, target, 0)
    assert not commits.append_batch(rows, target, 0)  # a replay of a committed batch appends nothing
    # An attempt that wrote its files but died before committing (made up for the test).
    stray = rows.withColumn("batch_id", F.lit(1).cast("long")).withColumn("attempt", F.lit("deadbeef"))
    stray.write.mode("append").partitionBy("batch_id", "attempt").parquet(f"{target}/data")
    assert prices(commits.read_appended(spark, target)) == {"a": 1.0, "b": 2.0}
    assert commits.read_appended(spark, target).count() == 2
    assert commits.append_batch(rows.where("id = 'a'"), target, 1)
    assert commits.read_appended(spark, target).count() == 3
