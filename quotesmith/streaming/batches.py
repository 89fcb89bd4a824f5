"""The micro-batch runner: hand each batch to a writer, log it, and decide what a failure does.

Each micro-batch is persisted once (the writer and the row count reuse it),
written by the caller's ``writer(batch, batch_id)``, and recorded in a log
table with its row count, outcome and error text.  ``on_error='raise'``
stops the query, so a restart retries the batch from the checkpoint;
``on_error='quarantine'`` stores the batch aside with its id and error and
carries on.  The log has one row per attempt, so a batch that failed and then
succeeded shows both; quarantined rows are committed once per batch.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotesmith.sinks.commits import append_batch

LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)


def _write_log(batch: DataFrame, log_dir: str, batch_id: int, n_rows, outcome: str, error: str = None) -> None:
    if not log_dir:
        return
    spark = batch.sparkSession
    now = datetime.datetime.now(datetime.timezone.utc)
    values = {"n_rows": n_rows, "outcome": outcome, "error": error, "logged_at": now}
    row = spark.range(0, 1, 1, 1).select(*[F.lit(v).cast(LOG_SCHEMA[c].dataType).alias(c) for c, v in values.items()])  # one task
    append_batch(row, log_dir, batch_id, every_attempt=True)


def batch_handler(writer, on_error: str = "raise", log_dir: str = None, quarantine_dir: str = None,
                  skip_empty: bool = True, cache_batch: bool = True):
    """A ``foreachBatch`` function wrapping ``writer`` with logging and the error policy.

    ``cache_batch=False`` recomputes the batch for each action instead of
    caching it; stateful update-mode batches cannot be cached.
    """
    if on_error not in ("raise", "quarantine"):
        raise ValueError("on_error must be 'raise' or 'quarantine'")
    if on_error == "quarantine" and not quarantine_dir:
        raise ValueError("quarantine needs a quarantine_dir")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if cache_batch:
            batch.persist()
        try:
            n_rows = batch.count()
            if n_rows == 0 and skip_empty:
                _write_log(batch, log_dir, batch_id, 0, "skipped")
                return
            try:
                writer(batch, batch_id)
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
                if on_error == "raise":
                    _write_log(batch, log_dir, batch_id, n_rows, "failed", error)
                    raise
                append_batch(batch.withColumn("error", F.lit(error)), quarantine_dir, batch_id)
                _write_log(batch, log_dir, batch_id, n_rows, "quarantined", error)
                return
            _write_log(batch, log_dir, batch_id, n_rows, "ok")
        finally:
            if cache_batch:
                batch.unpersist()

    return handle


def load_micro_batches(stream: DataFrame, writer, checkpoint: str, on_error: str = "raise", log_dir: str = None,
                       quarantine_dir: str = None, skip_empty: bool = True, available_now: bool = True,
                       processing_time: str = None, output_mode: str = "append", query_name: str = None,
                       cache_batch: bool = True):
    """Start a streaming query that hands each micro-batch to ``writer`` (see module doc).

    With ``available_now`` the query processes everything available and
    stops; otherwise it keeps running on ``processing_time`` triggers.
    Returns the started query.
    """
    handler = batch_handler(writer, on_error, log_dir, quarantine_dir, skip_empty, cache_batch)
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if query_name:
        w = w.queryName(query_name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_until_idle(query) -> None:
    """Let a triggered query process everything its source offers, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
