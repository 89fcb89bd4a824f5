"""Schemas of the feed: the quote, the snapshot, the topic record and the tables."""

from pyspark.sql import types as T

# The six fields of one quote, in wire order.
QUOTE_FIELDS = ("id", "symbol", "name", "current_price", "market_cap", "total_volume")
MEASURES = ("current_price", "market_cap", "total_volume")

QUOTE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("current_price", T.DoubleType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("total_volume", T.DoubleType()),
    ]
)

# A snapshot is one page of quotes: a JSON array of quote objects.
SNAPSHOT = T.ArrayType(QUOTE)

# A topic record, in the column layout of Spark's Kafka source.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Columns that order two landed quotes of one asset: the message time, then
# the topic coordinates, then the place of the quote inside its message.
VERSION = ("event_time", "msg_partition", "msg_offset", "position")

HISTORY_COLUMNS = QUOTE_FIELDS + VERSION + ("page", "poll_id", "source", "processed_at")

# Documented constraints of the current table: maximum characters per column.
TABLE_LENGTH_LIMITS = {"id": 50, "symbol": 10, "name": 100}

# Message key the poller publishes every snapshot under.
MESSAGE_KEY = "market_data"
