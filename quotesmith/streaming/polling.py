"""The endless poll of recorded API answers, resumed by response time.

Each batch holds the answers of a span of response time, up to and including its last answer's, so answers of the same
moment are never parted.  The end of a batch is noted before its rows are written and the batch counts as done after: a run
that stops in between repeats exactly this batch, and its rows are committed once.
"""

import datetime
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesmith.functions.wire import rows_where
from quotesmith.operators.clean import split_responses
from quotesmith.plans.api import decode_response_pages
from quotesmith.sinks.commits import put_text, read_text
from quotesmith.sinks.tables import table_append

REJECT_COLUMNS = ("response_id", "poll_id", "page", "vs_currency", "status", "reason", "fetched_at", "batch_end")


def _at(micros: int):
    return F.timestamp_micros(F.lit(micros).cast("long"))


def _next_end(responses: DataFrame, after: int | None, step: datetime.timedelta) -> int | None:
    """Response time, in microseconds, of the last answer within ``step`` of the first one later than ``after``."""
    later = responses if after is None else responses.where(F.col("fetched_at") > _at(after))
    first = later.agg(F.unix_micros(F.min("fetched_at"))).first()[0]
    if first is None:
        return None
    return later.where(F.col("fetched_at") <= _at(first + step // datetime.timedelta(microseconds=1))).agg(F.unix_micros(F.max("fetched_at"))).first()[0]


def poll_responses(spark: SparkSession, read: Callable[[], DataFrame], quotes: str, rejects: str, progress: str,
                   step: datetime.timedelta = datetime.timedelta(days=1), wait_seconds: float | None = None, batches: int | None = None) -> int:
    """Turn answers into quote rows at ``quotes`` and failed fetches into rows with status and reason at ``rejects``.

    ``read`` returns the answers stored by now; each batch reads only those later than the response time saved in ``progress``.
    Without ``wait_seconds`` the poll ends when no later answer is left; with it, it looks again after that pause, for ever or until
    ``batches`` are done.  Rows carry ``batch_end``, the latest response time of their batch.  An answer that is stored after
    its response time has been passed is not read.  Returns the number of batches done.
    """
    done = 0
    while batches is None or done < batches:
        saved = (read_text(spark, f"{progress}/done") or "").split()
        number, after = (int(saved[0]) + 1, int(saved[1])) if saved else (0, None)
        responses, planned = read(), read_text(spark, f"{progress}/planned={number}")
        end = int(planned) if planned else _next_end(responses, after, step)
        if end is None:
            if wait_seconds is None:
                break
            time.sleep(wait_seconds)
            continue
        put_text(spark, f"{progress}/planned={number}", str(end))
        batch = responses.where(F.col("fetched_at") <= _at(end))
        batch = batch if after is None else batch.where(F.col("fetched_at") > _at(after))
        table_append(decode_response_pages(batch).withColumn("batch_end", _at(end)), quotes, (), number)
        failed = split_responses(batch).withColumn("failed", ~F.col("accepted")).withColumn("batch_end", _at(end))
        table_append(rows_where(failed, "failed").select(*REJECT_COLUMNS), rejects, (), number)
        put_text(spark, f"{progress}/done", f"{number} {end}", replace=True)
        done += 1
    return done
