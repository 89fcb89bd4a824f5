"""Properties: decoding undoes encoding, and the upsert ignores how updates are split and ordered."""

import math
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from quotesmith.functions.wire import bytes_literal, decode_records, explode_snapshot, quotes_json

# Made-up quote fields: arbitrary text (quotes, backslashes, non-ASCII) and doubles including NaN.
TEXT = st.one_of(st.none(), st.text(max_size=12))
NUMBER = st.one_of(st.none(), st.floats(allow_infinity=False, width=64))
QUOTE = st.tuples(st.text(min_size=1, max_size=8), TEXT, TEXT, NUMBER, NUMBER, NUMBER)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@SETTINGS
@given(pages=st.lists(st.lists(QUOTE, min_size=1, max_size=6), min_size=1, max_size=4), wrap=st.booleans())
def test_decoding_undoes_encoding(spark, pages, wrap):
    rows = [(p, pos + 1, *q) for p, page in enumerate(pages) for pos, q in enumerate(page)]
    df = spark.createDataFrame(
        rows, "page int, position int, id string, symbol string, name string, "
              "current_price double, market_cap double, total_volume double")
    encoded = df.groupBy("page").agg(quotes_json("position").alias("text"))
    text = bytes_literal(F.col("text")) if wrap else F.col("text")
    records = encoded.select("page", text.cast("binary").alias("value"))
    decoded = explode_snapshot(decode_records(records), "quotes", keep=("page",)).collect()
    got = sorted((r.page, r.position, r.id, r.symbol, r.name, r.current_price, r.market_cap, r.total_volume) for r in decoded)
    assert len(got) == len(rows)
    for g, w in zip(got, sorted(rows, key=lambda r: (r[0], r[1]))):
        assert all(_same(a, b) for a, b in zip(g, w)), (g, w)


UPDATE = st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(0, 5), st.integers(0, 3), st.floats(0, 100))
