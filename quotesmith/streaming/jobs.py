"""The feed's streaming jobs.

* :func:`upsert_current_table` - the main job: topic -> decode -> rejects + versioned upsert of the
  latest quote per asset into the current table.
* :func:`append_history` - topic -> decode -> distinct quotes -> date-partitioned append.
* :func:`first_seen` - each asset once for the life of the query (keyed de-duplication in state).
* :func:`first_seen_overwrite` - overwrite variant: first-seen rows replace the table every batch.
* :func:`match_and_overwrite` - match-and-replace variant: left join of each batch to the stored table, then replace.
* :func:`latest_quotes_stream` - update-mode aggregation of the latest quote per asset into a keyed table.
* :func:`windowed_trend` - hourly trend per asset with an event-time watermark, emitted when windows close.
* :func:`decode_responses_stream` - recorded API responses -> quote rows, failed fetches to rejects.
* :func:`publish_responses_stream` - API responses -> topic log with continuing offsets.
* :func:`record_preview` / :func:`fan_out` - the console consumers.

Every job takes a checkpoint folder; the outputs are idempotent per batch id,
so a restart after a failure, or a replayed batch, leaves the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotesmith.functions.order import QUOTE_TIE_BREAK, usable_avg, first_version_order, latest_version_order, version_key
from quotesmith.functions.time import utc_date
from quotesmith.functions.wire import decode_records, explode_snapshot, parse_record, payload_text, rows_where, rows_with
from quotesmith.operators.clean import stamp_processing_time
from quotesmith.operators.keyed import latest_per_key
from quotesmith.operators.sequence import numbered
from quotesmith.schemas import QUOTE_FIELDS, VERSION
from quotesmith.sinks.changes import merge_changes, read_changes
from quotesmith.sinks.commits import commit_name, put_text, read_text
from quotesmith.sinks.tables import read_table_rows, read_versioned, table_append, table_overwrite, table_upsert
from quotesmith.sinks.topic import console_preview
from quotesmith.streaming.batches import load_micro_batches, run_to_end

CURRENT_COLUMNS = QUOTE_FIELDS + ("event_time", "msg_partition", "msg_offset", "processed_at")
LATEST_COLUMNS = QUOTE_FIELDS + VERSION + ("processed_at",)
DECODED_COLUMNS = QUOTE_FIELDS + ("event_time", "msg_partition", "msg_offset", "position")


def decode_stream(records: DataFrame) -> DataFrame:
    """Attach the decoding columns to topic records (stateless, so it runs inside each micro-batch)."""
    return decode_records(records.select("value", "partition", "offset", "timestamp"))


def quotes_of(decoded: DataFrame) -> DataFrame:
    """Quote rows of decoded records that yield quotes."""
    ok = decoded.select(
        "quotes", F.col("timestamp").alias("event_time"), F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
    )
    return explode_snapshot(ok, "quotes", keep=("event_time", "msg_partition", "msg_offset")).select(*DECODED_COLUMNS)


def rejects_of(decoded: DataFrame) -> DataFrame:
    return rows_with(decoded, "reason").select(
        F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("event_time"), "reason", "value",
    )


def upsert_version_order() -> Column:
    """Upsert order: greatest version, then the latest write, then the quote fields."""
    return version_key(VERSION, tie=F.unix_micros("processed_at"), then=QUOTE_TIE_BREAK)


def upsert_current_table(records: DataFrame, table: str, checkpoint: str, initial: DataFrame = None,
                         rejects: str = None, on_error: str = "raise", quarantine: str = None, log: str = None,
                         available_now: bool = True):
    """The main job: upsert the latest decoded quote per asset into a versioned current table.

    Per micro-batch: undecodable records go to ``rejects`` with their reason;
    quotes are stamped with the write time, reduced to the greatest version
    per asset and merged with the previous table version (``initial`` before
    the first batch).  Empty batches are skipped, so the table is never
    emptied, and a batch that the query repeats changes nothing.
    """
    cols = CURRENT_COLUMNS + ("position",)
    if initial is not None:
        initial = initial.withColumn("position", F.lit(0)).select(*cols)

    def write(batch: DataFrame, batch_id: int) -> None:
        if rejects:
            table_append(rejects_of(batch), rejects, partition_by=(), batch_id=batch_id)
        quotes = stamp_processing_time(quotes_of(batch), "processed_at")
        if quotes.isEmpty():
            return
        table_upsert(quotes.select(*cols), table, "id", upsert_version_order(), cols, batch_id=batch_id, initial=initial)

    query = load_micro_batches(decode_stream(records), write, checkpoint, on_error, log, quarantine,
                               available_now=available_now, query_name=None)
    return query


#: Partitions of the index of seen quotes.
SEEN_PARTS = 64
SEEN_COLUMNS = ("part", "digest", "check") + VERSION


def quote_digests(quotes: DataFrame) -> DataFrame:
    """``quotes`` with two digests of their six fields and the index partition of their asset."""
    fields = [*[F.col(c) for c in QUOTE_FIELDS], *[F.col(c).isNull() for c in QUOTE_FIELDS]]
    return (quotes.withColumn("digest", F.xxhash64(*fields)).withColumn("check", F.xxhash64(F.lit(1), *fields))
            .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(SEEN_PARTS)).cast("int")))


def unseen_quotes(quotes: DataFrame, index: str) -> DataFrame:
    """Those of ``quotes`` that the index does not hold at the same or an earlier version."""
    seen = read_table_rows(quotes.sparkSession, index)
    if seen is None:
        return quotes
    named = quote_digests(quotes)
    parts = [r.part for r in named.select("part").distinct().collect()]  # SEEN_PARTS at most
    seen = seen.where(F.col("part").isin(parts)).select("part", "digest", "check", version_key(VERSION).alias("seen_version"))
    own = [named[c] == seen[c] for c in ("part", "digest", "check")] + [seen["seen_version"] <= version_key([named[c] for c in VERSION])]
    return named.join(seen, own, "left_anti").select(*quotes.columns)


def append_history(records: DataFrame, target: str, checkpoint: str, log: str = None, available_now: bool = True,
                   dedup: str = "table", watermark: str = None):
    """Append each distinct six-field quote once to a history partitioned by event date.

    ``dedup="table"`` (exact): per micro-batch the earliest version of each
    distinct quote is kept, unless an earlier batch stored a copy that is no
    later (nulls are equal, and so are NaNs).  An earlier copy that arrives late is appended too;
    :func:`read_history` returns the earliest.  Seen quotes are known by digests in an index beside the
    history, partitioned by asset, of which a batch reads only the partitions of its own assets.

    ``dedup="state"``: the seen quotes live in the streaming state store
    (``dropDuplicates`` on the six fields), so a batch costs in proportion to
    its own size, for frequent triggers on a large history; which copy of a
    quote wins inside one batch is then not fixed.  ``watermark`` bounds that
    state (see :func:`_dedup_stream`).

    Rows are committed once per batch (partitioned by event date), so a
    replayed batch never appends twice; read them with
    :func:`quotesmith.sinks.tables.read_table_rows`.
    """
    from quotesmith.operators.keyed import distinct_rows

    spark = records.sparkSession
    if dedup not in ("table", "state"):
        raise ValueError("dedup must be 'table' or 'state'")
    quotes_stream = quotes_of(decode_stream(records))
    if dedup == "state":
        quotes_stream = _dedup_stream(quotes_stream, QUOTE_FIELDS, watermark)

    def write(batch: DataFrame, batch_id: int) -> None:
        order = version_key(VERSION)
        firsts = distinct_rows(batch, QUOTE_FIELDS, order, ("event_time", "msg_partition", "msg_offset", "position"))
        if dedup == "table":
            firsts = unseen_quotes(firsts, f"{target}/seen").persist()
        table_append(firsts.withColumn("event_date", utc_date("event_time")), target, ("event_date",), batch_id)
        if dedup == "table":
            table_append(quote_digests(firsts).select(*SEEN_COLUMNS).repartition("part"), f"{target}/seen", ("part",), batch_id)
            firsts.unpersist()

    return load_micro_batches(quotes_stream, write, checkpoint, "raise", log, available_now=available_now,
                              cache_batch=dedup == "table")


def read_history(spark, target: str) -> DataFrame:
    """The history that :func:`append_history` wrote: each distinct quote once, at its earliest version."""
    from quotesmith.operators.keyed import distinct_rows

    rest = ("event_time", "msg_partition", "msg_offset", "position")
    rows = distinct_rows(read_table_rows(spark, target), QUOTE_FIELDS, version_key(VERSION), rest)
    return rows.withColumn("event_date", utc_date("event_time"))


def _dedup_stream(quotes: DataFrame, keys, watermark: str = None) -> DataFrame:
    """Streaming de-duplication on ``keys``; with a watermark the state of old keys is evicted.

    Without a watermark every key seen stays in the state store for the life
    of the query.  With one, ``dropDuplicatesWithinWatermark`` forgets a key
    once the event-time watermark has passed it, so state stays bounded, and a
    key seen again after that is emitted again.
    """
    if watermark:
        return quotes.withWatermark("event_time", watermark).dropDuplicatesWithinWatermark(list(keys))
    # an asset with a large share of the quotes is first reduced in sixteen parts
    spread = quotes.withColumn("part", F.pmod("msg_offset", F.lit(16)))
    return spread.dropDuplicates([*keys, "part"]).drop("part").dropDuplicates(list(keys))


def first_seen(records: DataFrame, target: str, checkpoint: str, available_now: bool = True, watermark: str = None):
    """Emit each asset once for the life of the query: streaming ``dropDuplicates`` on the id.

    The set of seen ids lives in the state store inside the checkpoint, so a
    restart does not emit an id again; the file sink commits each batch once.
    ``watermark`` bounds the state (see :func:`_dedup_stream`).
    """
    quotes = _dedup_stream(quotes_of(decode_stream(records)).drop("position"), ["id"], watermark)
    w = quotes.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def first_seen_overwrite(records: DataFrame, table: str, checkpoint: str, allow_empty: bool = True,
                         available_now: bool = True):
    """Overwrite variant of ingest: first-seen rows of each batch replace the whole table (empty batches included)."""
    quotes = _dedup_stream(quotes_of(decode_stream(records)).drop("position"), ["id"])
    quotes = stamp_processing_time(quotes, "last_updated")

    def write(batch: DataFrame, batch_id: int) -> None:
        table_overwrite(batch, table, batch_id=batch_id, allow_empty=allow_empty)

    return load_micro_batches(quotes, write, checkpoint, "raise", skip_empty=not allow_empty, available_now=available_now)


def match_and_overwrite(records: DataFrame, table: str, checkpoint: str, initial: DataFrame,
                        available_now: bool = True):
    """Match-and-replace variant of ingest: left-join each batch to the stored table on id, then replace the table.

    The stored side is the previous table version (``initial`` before the
    first batch); the batch's rows, with ``is_new`` and the stored price they
    replace, become the new version.  Stored rows absent from the batch are
    not carried over, which is what distinguishes this variant from the upsert.
    """
    from quotesmith.operators.keyed import match_existing

    spark = records.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        quotes = stamp_processing_time(quotes_of(batch), "processed_at")
        stored = read_versioned(spark, table)
        stored = initial if stored is None else stored
        stored = latest_per_key(stored, "id", version_key(("event_time", "msg_partition", "msg_offset")), ("current_price", "event_time"))
        matched = match_existing(quotes, stored, "id", ("current_price", "event_time"))
        table_overwrite(matched, table, batch_id=batch_id)

    return load_micro_batches(decode_stream(records), write, checkpoint, "raise", available_now=available_now)


def latest_quotes_stream(history: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keep the latest quote per asset up to date from a stream of landed quotes.

    Each micro-batch writes only the quotes that are newer than the stored ones of their assets, so a batch of late
    quotes writes nothing; no state is kept besides the table.  Read it with :func:`read_latest_quotes`.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        merge_changes(batch, table, "id", latest_version_order(), LATEST_COLUMNS, batch_id)

    return load_micro_batches(history.where(F.col("id").isNotNull()), write, checkpoint, "raise", available_now=available_now,
                              cache_batch=False)


def read_latest_quotes(spark, table: str):
    """The table that :func:`latest_quotes_stream` keeps, one row per asset (None while it is empty)."""
    return read_changes(spark, table, "id", latest_version_order(), LATEST_COLUMNS)


def windowed_trend(history: DataFrame, target: str, checkpoint: str, watermark: str = "6 hours",
                   window: str = "1 hour", available_now: bool = True):
    """Hourly price trend per asset on the stream, each window emitted once after the watermark passes it.

    Exact copies of a landed row are counted once (a de-duplication bounded by
    the same watermark runs before the windowed aggregation), as in the batch
    trend; rows arriving later than the watermark are dropped.
    """
    rows = history.where(F.col("id").isNotNull() & F.col("current_price").isNotNull() & ~F.isnan("current_price"))
    rows = rows.withWatermark("event_time", watermark).dropDuplicatesWithinWatermark(list(rows.columns))
    agg = rows.groupBy(F.window("event_time", window), "id").agg(
        F.min_by("current_price", first_version_order()).alias("first_price"),
        F.max_by("current_price", latest_version_order()).alias("last_price"),
        F.min("current_price").alias("low_price"),
        F.max("current_price").alias("high_price"),
        usable_avg("current_price").alias("avg_price"),
        F.count(F.lit(1)).cast("long").alias("quote_count"),
    )
    out = agg.select("id", F.col("window.start").alias("bucket_start"), F.col("window.end").alias("bucket_end"),
                     "first_price", "last_price", "low_price", "high_price", "avg_price", "quote_count")
    w = out.writeStream.format("parquet").outputMode("append").option("path", target).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def file_sink(rows: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Append a stream's rows to a Parquet folder with Spark's file sink, which commits each micro-batch once."""
    w = rows.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def decode_responses_stream(responses: DataFrame, target: str, rejects: str, checkpoint: str, available_now: bool = True):
    """Recorded API responses as a stream: accepted pages to quote rows, failed fetches to rejects.

    Two independent queries, each with its own checkpoint; wait for them with :func:`run_all`.
    """
    from quotesmith.operators.clean import split_responses
    from quotesmith.plans.api import decode_response_pages

    failed = rows_where(split_responses(responses).withColumn("failed", ~F.col("accepted")), "failed")
    return [file_sink(decode_response_pages(responses), target, f"{checkpoint}/quotes", available_now),
            file_sink(failed.select("response_id", "poll_id", "page", "status", "reason", "fetched_at"), rejects, f"{checkpoint}/rejects", available_now)]


def publish_responses_stream(responses: DataFrame, target: str, rejects: str, checkpoint: str, log: str = None,
                             available_now: bool = True, processing_time: str = None):
    """The endless poller: publish each accepted dollar answer to the topic log as it arrives.

    The next offset is noted with each batch, so publishing never reads the log; offsets have no gaps.  Failed fetches go to ``rejects`` with status and reason
    and never stop the job; a batch that the query repeats is not published again.
    """
    from quotesmith.operators.clean import split_responses
    from quotesmith.plans.api import accepted_messages

    spark = responses.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        commit, noted = commit_name(spark, batch_id), (read_text(spark, f"{target}/_next_offset") or "0").split()
        if noted[1:] != [commit]:
            messages = numbered(accepted_messages(batch), "response_id", int(noted[0]), "offset")
            table_append(messages.select("response_id", F.lit(0).alias("partition"), "offset", "key", "value", "timestamp"), target, (), batch_id)
            put_text(spark, f"{target}/_next_offset", f"{int(noted[0]) + messages.count()} {commit}", replace=True)
        failed = split_responses(batch).withColumn("failed", ~F.col("accepted"))
        table_append(rows_where(failed, "failed").select("response_id", "poll_id", "page", "status", "reason", "fetched_at"), rejects, (), batch_id)

    return load_micro_batches(responses, write, checkpoint, "raise", log, available_now=available_now, processing_time=processing_time)


def preview_rows(records: DataFrame) -> DataFrame:
    """Each record's text parsed as one flat quote object (six nulls for anything else)."""
    parsed = parse_record(payload_text(F.col("value")))
    return records.select(*[parsed[f].alias(f) for f in QUOTE_FIELDS])


def record_preview(records: DataFrame, target: str, checkpoint: str, rows: int = 20, available_now: bool = True):
    """The console consumer: one query prints the first rows of each micro-batch of parsed records, another keeps all rows."""
    parsed = preview_rows(records)

    def write(batch: DataFrame, batch_id: int) -> None:
        console_preview(batch, rows, truncate=False)

    return [load_micro_batches(parsed, write, f"{checkpoint}/console", "raise", skip_empty=False, available_now=available_now, cache_batch=False),
            file_sink(parsed, target, f"{checkpoint}/rows", available_now)]


def raw_rows(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
        payload_text(F.col("value")).alias("value_text"),
    )


def fan_out(records: DataFrame, raw_target: str, parsed_target: str, checkpoint: str, available_now: bool = True):
    """Send one topic stream to two independent file sinks, each with its own checkpoint.

    The two queries share the source definition but keep separate progress,
    so one can stop or fail without stopping the other.
    """
    return [file_sink(raw_rows(records), raw_target, f"{checkpoint}/raw", available_now),
            file_sink(preview_rows(records), parsed_target, f"{checkpoint}/parsed", available_now)]


def run_all(queries) -> None:
    """Wait for every query of a fan-out to finish."""
    for q in queries if isinstance(queries, (list, tuple)) else [queries]:
        run_to_end(q)
