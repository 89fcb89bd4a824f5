"""Stored trends and price bands against figures computed from all quotes."""

import bisect
import collections
import datetime

import pytest

from quotesmith.plans import trends
from tests.oracle import assert_same_rows, duck, duck_rows, spark_rows


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_nightly_update_equals_the_difference_of_two_trends(spark, tmp_path, data_root, table_set):
    base, target = f"{data_root}/{table_set}", str(tmp_path / "trend")
    got = trends.trend_nightly_update(spark, base, target=target)
    want = duck_rows(duck(base), trends.TREND_NIGHTLY_UPDATE_SQL, got.columns)
    assert len(want) > 0
    assert_same_rows(spark_rows(got, got.columns), want, trends.BUCKET, got.columns, rel=1e-9)
    again = trends.trend_nightly_update(spark, base, target=target)  # the same day once more
    assert_same_rows(spark_rows(again, got.columns), want, trends.BUCKET, got.columns, rel=1e-9)


@pytest.mark.parametrize("table_set", ["sf0.1", "odd"])
def test_quartiles_stand_near_their_ranks(spark, data_root, table_set):
    base = f"{data_root}/{table_set}"
    rows = duck(base).execute("""SELECT id, (event_time AT TIME ZONE 'UTC')::DATE, current_price FROM quote_history
                                 WHERE id IS NOT NULL AND isfinite(current_price)""").fetchall()
    by_day = collections.defaultdict(list)
    for asset, day, price in rows:
        by_day[asset, day].append(price)
    got = trends.price_bands_weekly(spark, base).collect()
    assert len(got) == len(by_day) == len({(r.id, r.day) for r in got})
    for r in got:
        week = sorted(p for n in range(7) for p in by_day.get((r.id, r.day - datetime.timedelta(days=n)), ()))
        assert r.n == len(week) and r.p25 <= r.p50 <= r.p75
        for share, price in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            low, high = bisect.bisect_left(week, price) + 1, bisect.bisect_right(week, price)
            assert low <= high and low - max(1, r.n / 100) <= share * r.n <= high + max(1, r.n / 100)
