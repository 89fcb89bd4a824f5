"""Queries over the topic log: decoding, rejects, deliveries, offsets and catch-up.

All of them start from :func:`decoded_records`, which reads each record's
bytes once and derives the payload text, the parsed snapshot and the reason a
record yields nothing, with built-in expressions only.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesmith.functions.order import cap_rank_order
from quotesmith.functions.wire import decode_records, explode_snapshot, parse_snapshot, payload_text, rows_where, rows_with, unwrap_payload
from quotesmith.operators.keyed import match_existing as match_to_current
from quotesmith.operators.keyed import merge_latest
from quotesmith.operators.ranking import top_n
from quotesmith.operators.sequence import with_previous
from quotesmith.plans.current import CURRENT_COLUMNS, stored_current, upsert_order
from quotesmith.schemas import QUOTE_FIELDS
from quotesmith.sources.tables import read_table



def record_coordinates():
    """A record's timestamp, partition and offset under the names quote rows use."""
    return (
        F.col("timestamp").alias("event_time"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
    )

DECODED_COLUMNS = QUOTE_FIELDS + ("event_time", "msg_partition", "msg_offset", "position")


def feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_messages")


def decoded_records(records: DataFrame) -> DataFrame:
    """Topic records with their decoding columns (``payload``, ``wrapped``, ``quotes``, ``reason``)."""
    return decode_records(records.select("value", "partition", "offset", "timestamp", "topic"))


def decode_quotes(records: DataFrame) -> DataFrame:
    """Quote rows of topic records: one per element with a non-null id, with the record's coordinates.

    Records that yield nothing need no filter of their own: their parsed
    array is null, empty or holds no element with an id, so the explode
    drops them, and the parse runs once per record inside code generation.
    """
    decoded = decoded_records(records).select("quotes", *record_coordinates())
    return explode_snapshot(decoded, "quotes", keep=("event_time", "msg_partition", "msg_offset")).select(*DECODED_COLUMNS)


def decode_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every topic record turned into quote rows (duplicate records give duplicate rows)."""
    return decode_quotes(feed(spark, base))


def rejected_messages(spark: SparkSession, base: str) -> DataFrame:
    """Topic records that yield no quote, with the reason."""
    recs = rows_with(decoded_records(feed(spark, base)), "reason")
    return recs.select(
        F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("event_time"), "reason", "value",
    )


def unwrap_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Each readable record's payload text with the bytes-literal wrapper removed and escapes undone."""
    recs = decoded_records(feed(spark, base))
    readable = F.col("value").isNotNull() & (F.length("value") > 0) & payload_text(F.col("value")).isNotNull()
    return recs.where(readable).select(
        F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"), "wrapped", F.col("payload").alias("text"),
    )


def duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Records delivered more than once: identical payload bytes at different offsets of a partition.

    Payloads are grouped by their SHA-256 digest and length instead of the
    bytes themselves, so the shuffle carries 32 bytes per record rather than a
    whole page.
    """
    recs = feed(spark, base).where(F.col("value").isNotNull() & (F.length("value") > 0))
    keyed = recs.select(
        "partition", "offset", "timestamp", F.sha2("value", 256).alias("_digest"), F.length("value").alias("_len")
    )
    per_offset = keyed.groupBy("partition", "_digest", "_len", "offset").agg(
        F.min("timestamp").alias("_t0"), F.max("timestamp").alias("_t1")
    )
    groups = per_offset.groupBy("partition", "_digest", "_len").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).cast("long").alias("copies"),
        F.min("_t0").alias("first_time"), F.max("_t1").alias("last_time"),
    )
    return groups.where(F.col("copies") >= 2).select(
        F.col("partition").alias("msg_partition"), "first_offset", "last_offset", "copies", "first_time", "last_time"
    )


DUPLICATE_DELIVERIES_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM feed_messages WHERE value IS NOT NULL AND octet_length(value) > 0)
SELECT "partition" AS msg_partition, min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS copies, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM r GROUP BY "partition", value HAVING count(DISTINCT "offset") >= 2
"""


def offset_gaps(spark: SparkSession, base: str, block: int = 1_000_000) -> DataFrame:
    """Runs of offsets missing from the retained log of each topic partition.

    The next present offset is found per block of ``block`` offsets with a
    hand-over between blocks, so a long partition is never sorted in one task.
    """
    offsets = feed(spark, base).select("topic", "partition", "offset").distinct()
    bucket = F.floor(F.col("offset") / F.lit(block))
    prev = with_previous(offsets, ["topic", "partition"], ["offset"], bucket, ["offset"])
    gaps = prev.where(F.col("prev_offset").isNotNull() & (F.col("offset") > F.col("prev_offset") + 1))
    return gaps.select(
        "topic", "partition", (F.col("prev_offset") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).cast("long").alias("n_missing"),
    )


OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM feed_messages),
g AS (SELECT topic, "partition", lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev, "offset" FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS n_missing
FROM g WHERE prev IS NOT NULL AND "offset" > prev + 1
"""


def match_existing(spark: SparkSession, base: str) -> DataFrame:
    """Each decoded topic quote joined to the stored current row of its asset, flagging new assets."""
    quotes = decode_messages(spark, base)
    current = stored_current(spark, base)
    matched = match_to_current(quotes, current, "id", ("current_price", "event_time"))
    return matched.select(
        "msg_partition", "msg_offset", "position", "id", "current_price", "is_new", "old_current_price", "old_event_time"
    )


def unlanded_feed_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Decoded topic quotes whose coordinates the history has not landed yet."""
    coords = ["msg_partition", "msg_offset", "position"]
    quotes = decode_messages(spark, base).select(*coords, "id", "event_time").dropDuplicates(coords)
    landed = read_table(spark, base, "quote_history").select(*coords)
    return quotes.join(landed, coords, "left_anti")


def feed_board(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The 100 largest assets after applying the topic backlog to the stored current table.

    The versioned merge is independent of how the records are split into
    micro-batches, so the batch merge of all records gives the table the
    streaming upsert ends with.
    """
    current = read_table(spark, base, "current_quotes").withColumn("position", F.lit(0))
    quotes = decode_messages(spark, base).withColumn("processed_at", F.current_timestamp())
    cols = CURRENT_COLUMNS + ("position",)
    merged = merge_latest(current.select(*cols), quotes.select(*cols), "id", upsert_order(), cols)
    top = top_n(merged, n, cap_rank_order(), "market_rank")
    return top.select("market_rank", *QUOTE_FIELDS, "event_time")


def resume_records(records: DataFrame, committed: dict = None) -> DataFrame:
    """Records at or after each partition's committed offset (the next offset to read).

    A partition missing from ``committed`` starts at its earliest record.
    The start offsets become one pushed-down filter; records with the same
    partition and offset count once.
    """
    committed = committed or {}
    cond = F.lit(True)
    for partition, start in committed.items():
        cond = cond & ~((F.col("partition") == int(partition)) & (F.col("offset") < int(start)))
    picked = records.where(cond).dropDuplicates(["partition", "offset"])
    return picked.select(
        "partition", "offset", "timestamp",
        payload_text(F.col("key")).alias("key_text"), payload_text(F.col("value")).alias("value_text"),
    )


def next_commit(returned: DataFrame, committed: dict = None) -> dict:
    """Offsets to commit after a read: one past the last returned offset per partition.

    Only one small row per partition reaches the driver.
    """
    out = dict(committed or {})
    for row in returned.groupBy("partition").agg(F.max("offset").alias("last")).collect():
        out[int(row["partition"])] = int(row["last"]) + 1
    return out


def resume_consumer(spark: SparkSession, base: str, group_dir: str = None, kafka_options: dict = None,
                    topic: str = "market_quotes") -> DataFrame:
    """Consumer-group read: store new records since the group's committed offsets, then commit and return them.

    The records are written before the commit, so a consumer that dies in between reads them again; the offsets committed
    are those of the stored records.

    Committed offsets live in ``group_dir`` (a JSON file per commit under the
    shared checkpoint folder by default); with no commit yet every record is
    returned.  With ``kafka_options`` the records come from Kafka, which
    starts each partition at its committed offset itself; otherwise from the
    topic log stored under ``base``.
    """
    from quotesmith.session import run_folder
    from quotesmith.sources.topic import topic_batch
    from quotesmith.streaming.offsets import load_commit, save_commit

    group_dir = group_dir or run_folder(spark, "consumer-group")
    committed = load_commit(spark, group_dir)
    records = feed(spark, base) if kafka_options is None else topic_batch(spark, kafka_options, topic, committed)
    output = run_folder(spark, "consumer-records")
    resume_records(records, committed).write.parquet(output)
    rows = spark.read.parquet(output)
    save_commit(spark, group_dir, next_commit(rows, committed))
    return rows


def trace_responses(spark: SparkSession, base: str) -> DataFrame:
    """Each accepted API answer that holds quotes, with its records on the topic and its quotes in the history.

    Texts are matched by their SHA-256 digest, so neither side shuffles whole pages.
    """
    answers = read_table(spark, base, "api_responses").where("status = 200 and vs_currency = 'usd'")
    quotes = F.size(F.filter(parse_snapshot("body"), lambda q: q["id"].isNotNull()))
    sent = answers.select("response_id", "poll_id", "page", "fetched_at", F.sha2("body", 256).alias("digest"), quotes.cast("long").alias("n_quotes"))
    records = feed(spark, base).select("topic", "partition", "offset", F.sha2(unwrap_payload(payload_text("value")), 256).alias("digest"))
    published = records.where("digest is not null").distinct().groupBy("digest").agg(F.count(F.lit(1)).alias("n_messages"))
    listed = read_table(spark, base, "quote_history").where("source = 'listing' and id is not null and poll_id is not null")
    landed = listed.select("poll_id", "page", "position").distinct().groupBy("poll_id", "page").agg(F.count(F.lit(1)).alias("n_landed"))
    stage = F.when(F.col("n_landed") > 0, "landed").when(F.col("n_messages") > 0, "published").otherwise("lost")
    return (rows_where(sent.withColumn("holds", F.col("n_quotes") > 0), "holds")
            .join(published, "digest", "left").join(landed, ["poll_id", "page"], "left").fillna(0, ["n_messages", "n_landed"])
            .select("response_id", "poll_id", "page", "fetched_at", "n_quotes", "n_messages", "n_landed", stage.alias("stage")))
