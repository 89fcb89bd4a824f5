"""Named streaming queries: each runs its job to the end of the available input and returns its output.

The jobs read the stored tables as file streams (``availableNow``), keep
their checkpoints and outputs in a fresh folder under the shared checkpoint
root, and return the output read back from storage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesmith.operators.clean import check_table_contract
from quotesmith.operators.keyed import latest_per_key
from quotesmith.session import run_folder
from quotesmith.sinks.tables import read_table_rows, read_versioned, table_append
from quotesmith.sources.tables import read_table
from quotesmith.sources.topic import feed_stream, table_stream
from quotesmith.streaming import jobs
from quotesmith.streaming.batches import load_micro_batches, run_to_end
from quotesmith.streaming.lost_answers import lost_answers, watch_answers
from quotesmith.streaming.polling import poll_responses
from quotesmith.streaming.price_moves import price_alerts, watch_prices
from quotesmith.streaming.silences import silence_alerts, watch_silences

CURRENT_COLUMNS = jobs.CURRENT_COLUMNS


def stream_upsert_current_table(spark: SparkSession, base: str, on_error: str = "raise", max_files_per_trigger: int = 64) -> DataFrame:
    """The main ingest job over the topic backlog: decoded quotes upserted into the current table.

    A long backlog is worked through in batches of at most ``max_files_per_trigger`` files.
    The newest version per asset wins and untouched assets stay; undecodable
    records go to a rejects output.  Returns the final current table.
    """
    run = run_folder(spark, "upsert-current")
    initial = read_table(spark, base, "current_quotes")
    q = jobs.upsert_current_table(
        feed_stream(spark, base, max_files_per_trigger), f"{run}/table", f"{run}/checkpoint", initial=initial, rejects=f"{run}/rejects",
        on_error=on_error, quarantine=f"{run}/quarantine", log=f"{run}/log",
    )
    run_to_end(q)
    table = read_versioned(spark, f"{run}/table")
    if table is None:  # nothing decodable: the stored table stands, one row per id
        return latest_per_key(initial.withColumn("position", F.lit(0)), "id", jobs.upsert_version_order(), CURRENT_COLUMNS)
    return table.select(*CURRENT_COLUMNS)


def stream_append_history(spark: SparkSession, base: str) -> DataFrame:
    """Ingest into the history instead: each distinct quote appended once, partitioned by date; returns the rows."""
    run = run_folder(spark, "append-history")
    run_to_end(jobs.append_history(feed_stream(spark, base), f"{run}/history", f"{run}/checkpoint", f"{run}/log"))
    cols = jobs.DECODED_COLUMNS + ("event_date",)
    return jobs.read_history(spark, f"{run}/history").select(*cols)


def stream_first_seen(spark: SparkSession, base: str) -> DataFrame:
    """Each asset emitted once, the first time a decoded quote for it arrives."""
    run = run_folder(spark, "first-seen")
    run_to_end(jobs.first_seen(feed_stream(spark, base), f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def stream_first_seen_overwrite(spark: SparkSession, base: str) -> DataFrame:
    """Overwrite variant of ingest: each asset passes once per query, every batch replaces the table; returns it."""
    run = run_folder(spark, "first-seen-overwrite")
    run_to_end(jobs.first_seen_overwrite(feed_stream(spark, base), f"{run}/table", f"{run}/checkpoint"))
    table = read_versioned(spark, f"{run}/table")
    return table if table is not None else spark.createDataFrame([], "id string")


def stream_match_and_overwrite(spark: SparkSession, base: str) -> DataFrame:
    """Match-and-replace variant of ingest: each batch is matched to the stored table on id, then replaces it."""
    run = run_folder(spark, "match-overwrite")
    initial = read_table(spark, base, "current_quotes")
    run_to_end(jobs.match_and_overwrite(feed_stream(spark, base), f"{run}/table", f"{run}/checkpoint", initial))
    return read_versioned(spark, f"{run}/table")


def stream_latest_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Latest quote per asset kept up to date from the landed history read as a stream; returns the keyed table."""
    run = run_folder(spark, "latest-quotes")
    run_to_end(jobs.latest_quotes_stream(table_stream(spark, base, "quote_history"), f"{run}/table", f"{run}/checkpoint"))
    table = jobs.read_latest_quotes(spark, f"{run}/table")
    return table if table is not None else read_table(spark, base, "quote_history").select(*jobs.LATEST_COLUMNS).limit(0)


def listing_api_stream(spark: SparkSession, base: str, run: str = None) -> DataFrame:
    """Recorded API answers polled by response time into quote rows; a rerun with the same ``run`` folder resumes.

    Every row names the latest response time of the batch that delivered it.
    """
    from quotesmith.plans.api import DECODED_RESPONSE_COLUMNS, decode_response_pages

    run = run or run_folder(spark, "listing-poll")
    poll_responses(spark, lambda: read_table(spark, base, "api_responses"), f"{run}/quotes", f"{run}/rejects", f"{run}/progress")
    rows = read_table_rows(spark, f"{run}/quotes")
    if rows is None:  # no accepted answer
        rows = decode_response_pages(read_table(spark, base, "api_responses")).withColumn("batch_end", F.col("fetched_at")).limit(0)
    return rows.select(*DECODED_RESPONSE_COLUMNS, "batch_end")


def stream_silence_alerts(spark: SparkSession, base: str, limit_seconds: int = 21_600) -> DataFrame:
    """Assets that were not quoted for six hours on the live topic, and their return; returns the alerts that hold at the end."""
    run = run_folder(spark, "silence-alerts")
    run_to_end(watch_silences(feed_stream(spark, base), f"{run}/alerts", f"{run}/checkpoint", limit_seconds))
    return silence_alerts(spark, f"{run}/alerts")


def stream_price_alerts(spark: SparkSession, base: str, move_pct: float = 5.0) -> DataFrame:
    """Every watchlist's assets that moved five percent on the live topic since their last alert; returns the alerts that hold at the end."""
    run = run_folder(spark, "price-alerts")
    run_to_end(watch_prices(feed_stream(spark, base), f"{run}/alerts", f"{run}/checkpoint", move_pct))
    return price_alerts(spark, f"{run}/alerts", read_table(spark, base, "watchlists"))


def stream_lost_answers(spark: SparkSession, base: str, wait_seconds: int = 900) -> DataFrame:
    """Accepted API answers whose text was not on the topic within a quarter of an hour before or after them."""
    run = run_folder(spark, "lost-answers")
    run_to_end(watch_answers(table_stream(spark, base, "api_responses"), feed_stream(spark, base), f"{run}/lost", f"{run}/checkpoint", wait_seconds))
    return lost_answers(spark, f"{run}/lost")


def stream_windowed_trend(spark: SparkSession, base: str) -> DataFrame:
    """Hourly first, last, low, high and mean price per asset on the stream, emitted once the watermark closes a window."""
    run = run_folder(spark, "windowed-trend")
    run_to_end(jobs.windowed_trend(table_stream(spark, base, "quote_history"), f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def stream_api_responses(spark: SparkSession, base: str, checkpoint_run: str = None) -> DataFrame:
    """Recorded listing responses read as a stream of files and decoded into quote rows.

    The checkpoint holds the files already read, so a rerun with the same ``checkpoint_run`` folder reads only files that
    came since, whatever the times of their responses.
    """
    from quotesmith.plans.api import DECODED_RESPONSE_COLUMNS, decode_response_pages

    run = checkpoint_run or run_folder(spark, "api-stream")
    responses = table_stream(spark, base, "api_responses")
    jobs.run_all(jobs.decode_responses_stream(responses, f"{run}/quotes", f"{run}/rejects", f"{run}/checkpoint"))
    return spark.read.schema(decode_response_pages(responses).schema).parquet(f"{run}/quotes").select(*DECODED_RESPONSE_COLUMNS)


def stream_publish_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Accepted API answers published on the topic as they arrive; returns the topic log."""
    run = run_folder(spark, "publish-stream")
    run_to_end(jobs.publish_responses_stream(
        table_stream(spark, base, "api_responses"), f"{run}/topic", f"{run}/rejects", f"{run}/checkpoint", f"{run}/log"))
    log = read_table_rows(spark, f"{run}/topic")
    if log is None:  # no answer at all
        return spark.createDataFrame([], "response_id long, partition int, offset long, key string, value string, timestamp timestamp")
    return log.select("response_id", "partition", "offset", "key", "value", "timestamp")


def _contract_writer(target: str, steady: bool = False):
    """A writer that enforces the current table's constraints, as a database with the declared table would.

    With ``steady`` the error names the first broken id in sort order, in whatever order the rows arrive.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        found = check_table_contract(batch.select("id", "symbol", "name"))
        broken = (found.orderBy("id", "rule") if steady else found).limit(1).collect()
        if broken:
            row = broken[0]
            raise ValueError(f"constraint {row['rule']} broken by id {row['id']!r}")
        table_append(batch, target, (), batch_id)

    return write


def stream_micro_batch_log(spark: SparkSession, base: str) -> DataFrame:
    """Decoded quotes handed to a constraint-checking writer; returns the per-batch log.

    A batch is one file, which one task would read and decode alone, so its records are spread over all cores first.
    """
    run = run_folder(spark, "batch-log")
    records = feed_stream(spark, base, max_files_per_trigger=1).repartition(spark.sparkContext.defaultParallelism)
    quotes = jobs.quotes_of(jobs.decode_stream(records))
    q = load_micro_batches(quotes, _contract_writer(f"{run}/table", steady=True), f"{run}/checkpoint", "quarantine",
                           f"{run}/log", f"{run}/quarantine")
    run_to_end(q)
    log = read_table_rows(spark, f"{run}/log")
    return log.select(F.col("batch_id").cast("long").alias("batch_id"), "n_rows", "outcome", "error", "logged_at")


def stream_quarantine_failed_batches(spark: SparkSession, base: str) -> DataFrame:
    """Batches the constraint-checking writer refused, stored aside with batch id and error."""
    run = run_folder(spark, "quarantine")
    quotes = jobs.quotes_of(jobs.decode_stream(feed_stream(spark, base)))
    q = load_micro_batches(quotes, _contract_writer(f"{run}/table"), f"{run}/checkpoint", "quarantine",
                           f"{run}/log", f"{run}/quarantine")
    run_to_end(q)
    aside = read_table_rows(spark, f"{run}/quarantine")
    if aside is None:
        return spark.createDataFrame([], "batch_id bigint, error string, id string")
    return aside.drop("attempt").withColumn("batch_id", F.col("batch_id").cast("long"))


def console_record_preview(spark: SparkSession, base: str) -> DataFrame:
    """Each record parsed as one flat quote object and printed per micro-batch; returns the rows."""
    run = run_folder(spark, "record-preview")
    records = feed_stream(spark, base)
    jobs.run_all(jobs.record_preview(records, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.schema(jobs.preview_rows(records).schema).parquet(f"{run}/out")


def raw_and_parsed_fan_out(spark: SparkSession, base: str) -> DataFrame:
    """One topic stream to a raw and a parsed output; returns the raw output."""
    run = run_folder(spark, "fan-out")
    jobs.run_all(jobs.fan_out(feed_stream(spark, base), f"{run}/raw", f"{run}/parsed", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/raw")
