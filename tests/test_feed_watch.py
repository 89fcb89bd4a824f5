"""Payload fields and silence alerts against plain Python over the same records; small topics are made up for the tests."""

import collections
import datetime
import json

import pytest
from pyspark.sql import functions as F

from quotesmith.plans import payloads, streams
from quotesmith.sources.tables import api_responses, feed_messages, watchlists
from quotesmith.streaming import lost_answers, price_moves
from quotesmith.streaming.batches import run_to_end
from tests.reference_decoders import decode_value, parses_whole, unwrap
from tests.test_streams import DAY0, stream, write_batch

LIMIT = datetime.timedelta(hours=6)
TYPES = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_payload_fields_equal_plain_counts(spark, data_root, table_set):
    base = f"{data_root}/{table_set}"
    objects, held, first = collections.Counter(), collections.Counter(), {}
    records = {(r.partition, r.offset): r for r in feed_messages(spark, base).collect()}
    for r in records.values():
        if decode_value(r.value)[0] in (None, "no_quotes"):
            page = json.loads(unwrap(bytes(r.value).decode())[1])
            for quote in page if isinstance(page, list) else [page]:
                if quote is not None:
                    objects[r.timestamp.date()] += 1
                    for field, value in quote.items():
                        key = field, TYPES[type(value)]
                        held[(r.timestamp.date(), *key)] += 1
                        first[key] = min(first.get(key, r.timestamp), r.timestamp)
    got = {(r.day, r.field, r.json_type): (r.n_objects, round(r.share_pct, 6), r.first_seen) for r in payloads.payload_fields_daily(spark, base).collect()}
    assert got == {key: (n, round(100 * n / objects[key[0]], 6), first[key[1:]]) for key, n in held.items()}


def plain_alerts(rows, clock):
    """Alerts of (asset, time) pairs."""
    times = collections.defaultdict(set)
    for asset, at in rows:
        times[asset].add(at)
    found = set()
    for asset, own in times.items():
        for at, back in zip(sorted(own), [*sorted(own)[1:], None], strict=True):
            if (back or clock) - at > LIMIT:
                found |= {(asset, "silent", at, at + LIMIT)} | ({(asset, "returned", at, back)} if back else set())
    return found


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_alerts_of_a_whole_topic(spark, data_root, table_set):
    from quotesmith.plans.feed import decode_messages

    base = f"{data_root}/{table_set}"
    quotes = [(r.id, r.event_time) for r in decode_messages(spark, base).select("id", "event_time").distinct().collect()]
    clock = feed_messages(spark, base).agg(F.max("timestamp")).first()[0]
    got = [tuple(r) for r in streams.stream_silence_alerts(spark, base).collect()]
    assert len(got) == len(set(got)) > 0 and set(got) == plain_alerts(quotes, clock)


def plainly_lost(answers, records, wait=datetime.timedelta(minutes=15)):
    """Ids of accepted answers without a record of their text in time."""
    times, clock = collections.defaultdict(list), max(r.timestamp for r in records)
    for r in records:
        try:
            times[unwrap(bytes(r.value or b"").decode())[1]].append(r.timestamp)
        except UnicodeDecodeError:
            pass
    return {a.response_id for a in answers if a.vs_currency == "usd" and a.status == 200 and parses_whole(a.body) and a.fetched_at + wait < clock
            and not any(abs(a.fetched_at - t) <= wait for t in times[a.body])}


@pytest.mark.parametrize("table_set", ["sf0.1", "odd"])
def test_lost_answers_of_whole_tables(spark, data_root, table_set):
    base = f"{data_root}/{table_set}"
    got = [r.response_id for r in streams.stream_lost_answers(spark, base).collect()]
    want = plainly_lost(api_responses(spark, base).collect(), feed_messages(spark, base).collect())
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("first", ["answers", "records"])
def test_lost_answers_do_not_depend_on_which_stream_is_ahead(spark, tmp_path, first):
    rows = [(n, n, 1, "usd", 200, f"[{n % 4}]", DAY0 + datetime.timedelta(minutes=10 * n)) for n in range(9)]
    answers = spark.createDataFrame(rows, "response_id long, poll_id long, page int, vs_currency string, status int, body string, fetched_at timestamp")
    texts = [(f"[{n}]".encode(), DAY0 + datetime.timedelta(minutes=m)) for n, m in ((0, 1), (1, 20), (2, 60), (3, 31), (1, 45), (9, 99))]
    records = spark.createDataFrame(texts, "value binary, timestamp timestamp")
    places = {"answers": str(tmp_path / "answers"), "records": str(tmp_path / "records")}
    parts = {"answers": [answers.where("response_id < 5"), answers.where("response_id >= 5")], "records": [records.limit(3), records.exceptAll(records.limit(3))]}
    for df, name in ((answers, "answers"), (records, "records")):
        df.limit(0).write.parquet(places[name])
    for name in (first, *({"answers", "records"} - {first})):
        for part in parts[name]:
            part.coalesce(1).write.mode("append").parquet(places[name])
            both = [spark.readStream.schema(df.schema).parquet(places[n]) for df, n in ((answers, "answers"), (records, "records"))]
            run_to_end(lost_answers.watch_answers(*both, str(tmp_path / "lost"), str(tmp_path / "checkpoint")))
    got = [r.response_id for r in lost_answers.lost_answers(spark, str(tmp_path / "lost")).collect()]
    want = plainly_lost(answers.collect(), records.collect())
    assert len(got) == len(want) > 0 and set(got) == want


def plain_moves(quotes, move=5.0):
    """Alerts of (partition, offset, position, asset, price) rows."""
    anchors, found = {}, set()
    for partition, offset, position, asset, price in sorted(set(quotes)):
        anchor = anchors.setdefault((partition, asset), price)
        change = 100 * (price - anchor) / anchor
        if abs(change) >= move:
            anchors[partition, asset] = price
            found.add((asset, partition, offset, position, anchor, price, change))
    return found


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_price_alerts_of_a_whole_topic(spark, data_root, table_set):
    from quotesmith.plans.feed import decode_messages

    base = f"{data_root}/{table_set}"
    quotes = decode_messages(spark, base).where("current_price > 0 and current_price < double('inf')").collect()
    times = {(r.msg_partition, r.msg_offset): r.event_time for r in quotes}
    lists = [(w.watchlist_id, w.created_at, {i.strip().lower() for i in (w.ids or "").split(",")} - {""}) for w in watchlists(spark, base).collect()]
    moves = plain_moves((r.msg_partition, r.msg_offset, r.position, r.id, r.current_price) for r in quotes)
    want = {(n, *m[:4], times[m[1:3]], *m[4:]) for m in moves for n, made, ids in lists if m[0] in ids and made <= times[m[1:3]]}
    got = [tuple(r) for r in streams.stream_price_alerts(spark, base).collect()]
    assert len(got) == len(set(got)) > 0 and set(got) == want


def test_late_prices_correct_alerts_and_a_restart_repeats_none(spark, tmp_path):
    source, target, checkpoint = (str(tmp_path / n) for n in ("topic", "alerts", "checkpoint"))
    lists = spark.createDataFrame([(1, "a, b,A", DAY0), (2, "b", DAY0 + datetime.timedelta(days=5))], "watchlist_id long, ids string, created_at timestamp")
    seen = []
    # offsets and prices in order of arrival; offsets 2 and 1 come late, offset 4 comes twice
    for n, (offset, price) in enumerate([(0, 100.0), (3, 104.0), (4, 106.0), (2, 94.0), (4, 106.0), (6, 100.0), (1, 105.0), (7, 100.5)]):
        write_batch(source, n, [("a", price), ("b", 200 - price)], offset=offset, day=offset)
        seen += [(0, offset, 1, "a", price), (0, offset, 2, "b", 200 - price)]
        if n % 2:  # two batches in each run of the job
            run_to_end(price_moves.watch_prices(stream(spark, source), target, checkpoint))
            got = [(r.watchlist_id, r.id, r.msg_partition, r.msg_offset, r.position, r.anchor_price, r.price, r.change_pct) for r in price_moves.price_alerts(spark, target, lists).collect()]
            want = {(1, *m) for m in plain_moves(seen)} | {(2, *m) for m in plain_moves(seen) if m[0] == "b" and m[2] >= 5}
            assert len(got) == len(set(got)) and set(got) == want
