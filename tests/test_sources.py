"""Readers: the listing data source, the detail lookup and table scans."""

import json

from quotesmith.plans.details import parse_details
from quotesmith.sources.rest import rest_detail_lookup
from quotesmith.sources.tables import table_path, table_scan


def test_live_scan_plans_one_partition_per_page():
    from quotesmith.sources.rest import ListingReader

    parts = ListingReader({"transport": "http", "url": "https://listing.invalid/markets", "pages": "3"}).partitions()
    assert [p.page for p in parts] == [1, 2, 3]


def test_pages_of_a_sweep_share_their_poll():
    from quotesmith.sources.rest import ListingReader, ListingStreamReader

    options = {"url": "https://listing.invalid/markets", "pages": "4"}
    assert len({p.poll_id for p in ListingReader(options).partitions()}) == 1
    batch = ListingStreamReader(options).partitions({"fetched_us": 1_000_000}, {"fetched_us": 7_000_000})
    assert [(p.poll_id, p.page) for p in batch] == [(7, 1), (7, 2), (7, 3), (7, 4)]


def test_detail_lookup_fetches_on_executors(spark, tmp_path):
    # Detail documents made up for the test, served from local files.
    docs = {"alpha-coin": {"id": "alpha-coin", "name": "Alpha", "image": {"large": "https://img/alpha.png"}},
            "beta-token": {"id": "beta-token", "name": "Beta é", "links": {"homepage": ["", "https://beta"]}}}
    folder = tmp_path / "coins"
    folder.mkdir()
    for asset, doc in docs.items():
        (folder / asset).write_text(json.dumps(doc))
    ids = spark.createDataFrame([("alpha-coin",), ("beta-token",), ("alpha-coin",)], "id string")
    fetched = rest_detail_lookup(ids, {"url": f"file://{folder}", "partitions": 2})
    rows = {r.id: r for r in parse_details(fetched).collect()}
    assert set(rows) == set(docs)
    assert rows["alpha-coin"].image_large == "https://img/alpha.png"
    assert rows["beta-token"].homepage == "https://beta" and rows["beta-token"].name == "Beta é"


def test_table_scan_parquet(spark, data_root):
    path = table_path(f"{data_root}/sf0.001", "watchlists")
    assert table_scan(spark, path).count() == spark.read.parquet(path).count()


def test_kafka_starting_offsets_json():
    import json

    from quotesmith.sources.topic import kafka_starting_offsets

    assert kafka_starting_offsets("market_quotes", {}) == "earliest"
    assert json.loads(kafka_starting_offsets("market_quotes", {1: 40, 0: 7})) == {"market_quotes": {"0": 7, "1": 40}}
