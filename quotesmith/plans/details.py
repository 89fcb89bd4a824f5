"""Detail documents, the board with logos and the watchlists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotesmith.functions.order import cap_rank_order
from quotesmith.functions.wire import JSON_OPTIONS, json_shape
from quotesmith.operators.clean import clean_id_list
from quotesmith.operators.ranking import rank_within
from quotesmith.sources.tables import read_table

# Fields read from an asset's detail document; everything else is ignored.
DETAIL_DOCUMENT = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("genesis_date", T.StringType()),
        T.StructField("market_cap_rank", T.IntegerType()),
        T.StructField("image", T.StructType([T.StructField("large", T.StringType())])),
        T.StructField("links", T.StructType([T.StructField("homepage", T.ArrayType(T.StringType()))])),
        T.StructField(
            "market_data",
            T.StructType(
                [
                    T.StructField("current_price", T.StructType([T.StructField("usd", T.DoubleType())])),
                    T.StructField("market_cap", T.StructType([T.StructField("usd", T.DoubleType())])),
                ]
            ),
        ),
    ]
)

DETAIL_COLUMNS = (
    "id", "fetched_at", "symbol", "name", "image_large", "categories", "genesis_date", "market_cap_rank",
    "homepage", "price_usd", "market_cap_usd",
)


def parse_details(details: DataFrame) -> DataFrame:
    """One flat row per asset from its latest usable detail document.

    Usable means status 200 and a body that parses whole as one JSON object.
    The latest such fetch is picked per id first, so only one body per asset
    is parsed with the full schema.
    """
    ok = details.where(F.col("status") == 200).where(json_shape(F.col("body")) == "object")
    latest = ok.groupBy("id").agg(F.max_by(F.struct("fetched_at", "body"), F.struct("fetched_at", "body")).alias("_r"))
    doc = F.from_json(F.col("_r.body"), DETAIL_DOCUMENT, JSON_OPTIONS)
    parsed = latest.select("id", F.col("_r.fetched_at").alias("fetched_at"), doc.alias("d"))
    homepage = F.get(F.filter(F.col("d.links.homepage"), lambda h: h.isNotNull() & (h != "")), 0)
    return parsed.select(
        "id", "fetched_at", F.col("d.symbol").alias("symbol"), F.col("d.name").alias("name"),
        F.col("d.image.large").alias("image_large"),
        F.coalesce(F.col("d.categories"), F.array().cast("array<string>")).alias("categories"),
        F.col("d.genesis_date").try_cast("date").alias("genesis_date"),
        F.col("d.market_cap_rank").alias("market_cap_rank"),
        homepage.alias("homepage"),
        F.col("d.market_data.current_price.usd").alias("price_usd"),
        F.col("d.market_data.market_cap.usd").alias("market_cap_usd"),
    )


def detail_documents(spark: SparkSession, base: str) -> DataFrame:
    """The per-asset detail documents as one flat row per asset."""
    return parse_details(read_table(spark, base, "asset_details"))


def board_with_logos(spark: SparkSession, base: str) -> DataFrame:
    """The dashboard board with each asset's logo and homepage from its detail document.

    The board has at most 100 rows (a proven bound), so its ids are broadcast
    to cut the detail table down before any document is parsed; the board is
    then left-joined to those few parsed rows, which never adds or drops rows.
    """
    from quotesmith.plans.board import market_board

    board = market_board(spark, base)
    ids = F.broadcast(board.select("id"))
    details = parse_details(read_table(spark, base, "asset_details").join(ids, "id", "left_semi"))
    joined = board.join(details.select("id", F.col("image_large").alias("image"), "homepage"), "id", "left")
    return joined.select("market_rank", "id", "name", "price_text", "market_cap_text", "image", "homepage")


def watchlist_items(watchlists: DataFrame) -> DataFrame:
    """(watchlist_id, id) pairs from the typed lists: trimmed, lower-cased, empty items dropped, once each."""
    return watchlists.select("watchlist_id", F.explode(clean_id_list("ids")).alias("id"))


def watchlist_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Each watchlist's known assets with their latest quote and rank within the list."""
    from quotesmith.plans.history import latest_quotes

    items = watchlist_items(read_table(spark, base, "watchlists"))
    latest = latest_quotes(spark, base).select("id", "current_price", "market_cap", "event_time")
    joined = items.join(latest, "id")
    ranked = rank_within(joined, "watchlist_id", cap_rank_order(), None, "list_rank")
    return ranked.select("watchlist_id", "id", "list_rank", "current_price", "market_cap", "event_time")


WATCHLIST_QUOTES_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_time DESC, msg_partition DESC, msg_offset DESC,
                                                        position DESC, processed_at,
                                   symbol DESC NULLS LAST, name DESC NULLS LAST, current_price DESC NULLS LAST, market_cap DESC NULLS LAST, total_volume DESC NULLS LAST) AS rn
                          FROM quote_history WHERE id IS NOT NULL) t WHERE rn = 1),
i AS (SELECT DISTINCT watchlist_id, lower(trim(item, ' \t\n\r')) AS id
      FROM (SELECT watchlist_id, unnest(string_split(ids, ',')) AS item FROM watchlists WHERE ids IS NOT NULL) s),
j AS (SELECT i.watchlist_id, l.* FROM i JOIN l ON l.id = i.id WHERE i.id <> '')
SELECT watchlist_id, id, row_number() OVER (PARTITION BY watchlist_id ORDER BY CASE WHEN isnan(market_cap) THEN NULL
                                            ELSE market_cap END DESC NULLS LAST, id) AS list_rank,
       current_price, market_cap, event_time
FROM j
"""
