"""Queries without a one-to-one SQL check: approximations by their error bounds, jobs by their laws."""

import collections
import math

import pyarrow.parquet as pq
import pytest

from quotesmith.plans import board, current, details, feed, history, rewrites, statistics
from tests.oracle import assert_same_rows, duck, duck_rows, spark_rows

TABLE_SETS = ["sf0.01", "odd"]

SQL_CASES = [
    ("current_table_drift", current.current_table_drift, current.CURRENT_TABLE_DRIFT_SQL, ["id"]),
    ("history_compaction", rewrites.history_compaction, rewrites.HISTORY_COMPACTION_SQL, ["msg_partition", "msg_offset", "position"]),
    ("asset_dimension", rewrites.asset_dimension, history.ASSET_DIMENSION_SQL, ["id"]),
    ("upsert_history_into_current", current.upsert_history_into_current, current.UPSERT_HISTORY_INTO_CURRENT_SQL, ["id"]),
]


@pytest.mark.parametrize("table_set", TABLE_SETS)
@pytest.mark.parametrize("name,query,sql,key", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_reference_sql(spark, data_root, table_set, name, query, sql, key):
    base = f"{data_root}/{table_set}"
    df = query(spark, base)
    assert_same_rows(spark_rows(df, df.columns), duck_rows(duck(base), sql, df.columns), key, df.columns)


def _history(base):
    return pq.read_table(f"{base}/quote_history.parquet").to_pylist()


@pytest.mark.parametrize("table_set", TABLE_SETS + ["sf0.1"])
def test_approx_distinct_assets_daily_within_bound(spark, data_root, table_set):
    base = f"{data_root}/{table_set}"
    exact = collections.defaultdict(set)
    rows = collections.Counter()
    for r in _history(base):
        if r["id"] is not None:
            day = r["event_time"].date()
            exact[day].add(r["id"])
            rows[day] += 1
    got = {r.day: r for r in statistics.approx_distinct_assets_daily(spark, base).collect()}
    assert set(got) == set(exact)
    for day, ids in exact.items():
        assert got[day].exact_rows == rows[day]
        assert abs(got[day].approx_assets - len(ids)) <= 0.05 * len(ids)


@pytest.mark.parametrize("table_set", TABLE_SETS + ["sf0.1"])
def test_approx_heavy_assets_within_bound(spark, data_root, table_set):
    base = f"{data_root}/{table_set}"
    hist = _history(base)
    n = len(hist)
    counts = collections.Counter(r["id"] for r in hist if r["id"] is not None)
    got = {r.id: r.approx_rows for r in statistics.approx_heavy_assets(spark, base).collect()}
    for asset, c in counts.items():
        if c >= 0.011 * n:
            assert asset in got
        if c < 0.009 * n:
            assert asset not in got
    for asset, approx in got.items():
        assert abs(approx - counts[asset]) <= 0.001 * n


@pytest.mark.parametrize("table_set", TABLE_SETS + ["sf0.1"])
def test_approx_price_quantiles_within_bound(spark, data_root, table_set):
    base = f"{data_root}/{table_set}"
    observed = collections.defaultdict(list)
    for r in _history(base):
        p = r["current_price"]
        if r["source"] == "listing" and r["id"] is not None and p is not None and not math.isnan(p):
            observed[r["id"]].append(p)
    got = {r.id: r for r in statistics.approx_price_quantiles(spark, base).collect()}
    assert set(got) == set(observed)
    for asset, values in observed.items():
        values.sort()
        n = len(values)
        row = got[asset]
        assert row.n == n
        assert row.p25 <= row.p50 <= row.p75
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            tol = max(1, 0.01 * n)
            assert lo - tol <= q * n <= hi + tol


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_match_existing_and_unlanded(spark, data_root, table_set):
    base = f"{data_root}/{table_set}"
    stored = {r.id: r for r in current.stored_current(spark, base).collect()}
    decoded = feed.decode_messages(spark, base).collect()
    matched = feed.match_existing(spark, base).collect()
    assert len(matched) == len(decoded)
    for r in matched:
        s = stored.get(r.id)
        assert r.is_new == (s is None)
        if s is not None:
            assert (r.old_current_price is None and s.current_price is None) or r.old_current_price == s.current_price or (
                math.isnan(r.old_current_price) and math.isnan(s.current_price))
            assert r.old_event_time == s.event_time
    landed = {(r["msg_partition"], r["msg_offset"], r["position"]) for r in _history(base)}
    want = {(r.msg_partition, r.msg_offset, r.position) for r in decoded} - landed
    got = [(r.msg_partition, r.msg_offset, r.position) for r in feed.unlanded_feed_quotes(spark, base).collect()]
    assert len(got) == len(set(got)) and set(got) == want


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_board_with_logos_keeps_board_rows(spark, data_root, table_set):
    base = f"{data_root}/{table_set}"
    board_rows = board.market_board(spark, base).collect()
    logos = details.board_with_logos(spark, base).collect()
    docs = {r.id: r for r in details.detail_documents(spark, base).collect()}
    assert [r.market_rank for r in logos] == sorted(r.market_rank for r in logos)
    assert sorted((r.market_rank, r.id) for r in logos) == sorted((r.market_rank, r.id) for r in board_rows)
    for r in logos:
        d = docs.get(r.id)
        assert r.image == (d.image_large if d else None)
        assert r.homepage == (d.homepage if d else None)


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_resume_consumer_commits_progress(spark, data_root, table_set, tmp_path):
    base = f"{data_root}/{table_set}"
    group = str(tmp_path / "group")
    records = pq.read_table(f"{base}/feed_messages.parquet").to_pylist()
    distinct = {(r["partition"], r["offset"]) for r in records}
    first = feed.resume_consumer(spark, base, group).collect()
    assert {(r.partition, r.offset) for r in first} == distinct and len(first) == len(distinct)
    second = feed.resume_consumer(spark, base, group).collect()
    assert second == []
    last = max(o for _, o in distinct)
    part = next(p for p, o in distinct if o == last)
    from quotesmith.streaming.offsets import load_commit, save_commit

    commit = load_commit(spark, group)
    assert commit[part] == last + 1
    save_commit(spark, group, {part: last})
    assert load_commit(spark, group) == {part: last}
    third = feed.resume_consumer(spark, base, group).collect()
    assert [(r.partition, r.offset) for r in third] == [(part, last)]


def test_feed_board_is_top_of_merged_table(spark, data_root):
    base = f"{data_root}/sf0.01"
    top = feed.feed_board(spark, base).collect()
    assert [r.market_rank for r in sorted(top, key=lambda r: r.market_rank)] == list(range(1, len(top) + 1))
    caps = [r.market_cap for r in sorted(top, key=lambda r: r.market_rank)]
    finite = [c for c in caps if c is not None and not math.isnan(c)]
    assert finite == sorted(finite, reverse=True)


def test_exact_median_splits_hot_groups(spark):
    """A group far larger than a task still gets its exact median, odd and even counts alike."""
    from quotesmith.operators.quantiles import exact_median

    rows = [("hot", float(v)) for v in range(20001)] + [("even", 1.0), ("even", 4.0), ("one", 7.0), ("none", None)]
    rows += [("hot", 5.0)] * 3
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    got = {r.k: r.median for r in exact_median(df, "k", "v").collect()}
    hot = sorted([float(v) for v in range(20001)] + [5.0] * 3)
    mid = len(hot) // 2
    assert got["hot"] == (hot[mid] if len(hot) % 2 else (hot[mid - 1] + hot[mid]) / 2)
    assert got["even"] == 2.5 and got["one"] == 7.0 and "none" not in got
