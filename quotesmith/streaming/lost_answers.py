"""API answers that never reached the topic, found while answers and topic records both arrive.

Both streams run in one query, so one checkpoint holds the progress of both.  An answer is matched to records with its
exact text by digests of the two.  Answers are kept with whether they were published, records with digest and time only, by day.
Whichever stream is ahead, the later one finds what it needs; a record that turns up late withdraws the report of its answer.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesmith.functions.time import utc_date
from quotesmith.functions.wire import payload_text, unwrap_payload
from quotesmith.plans.api import accepted_messages
from quotesmith.sinks.changes import merge_changes, read_changes
from quotesmith.sinks.commits import put_text, read_text
from quotesmith.sinks.tables import read_table_rows, table_append
from quotesmith.streaming.alerts import log_alerts, standing_alerts
from quotesmith.streaming.batches import load_micro_batches

SECOND = 1_000_000
LOST = "response_id long, poll_id long, page int, fetched_at timestamp, due_at timestamp"
ANSWER = ["response_id", "poll_id", "page", "fetched_at", "due_at", "digest", "check", "published"]


def _digests(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("digest"), F.xxhash64(F.lit(1), text).alias("check")]


def _published(answers: DataFrame, records: DataFrame, wait: int) -> DataFrame:
    """``answers`` with ``published`` set where a record has the same text in time."""
    own = answers.drop("published")
    apart = F.abs(F.unix_micros(own["fetched_at"]) - F.unix_micros(records["at"]))
    same = (own["digest"] == records["digest"]) & (own["check"] == records["check"]) & (apart <= wait)
    hits = own.join(records, same, "left_semi").select("response_id", F.lit(True).alias("hit")).distinct()
    return own.join(hits, "response_id", "left").withColumn("published", F.col("hit").isNotNull()).select(*ANSWER)


def watch_answers(responses: DataFrame, records: DataFrame, target: str, checkpoint: str, wait_seconds: int = 900, available_now: bool = True):
    """Report at ``target`` each accepted dollar answer without a topic record of its text ``wait_seconds`` before or after it.

    An answer is reported once the topic's latest record is later than its due time.  Read the reports that hold with :func:`lost_answers`.
    """
    spark, wait, order = responses.sparkSession, wait_seconds * SECOND, F.struct("published")
    both = responses.select(F.struct(*responses.columns).alias("answer")).unionByName(
        records.select(F.struct("value", "timestamp").alias("record")), allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        noted = read_text(spark, f"{target}/_clock")
        before = int(noted) if noted else 0
        arrived = batch.where("record is not null").select("record.*")
        clock = max(before, arrived.agg(F.unix_micros(F.max("timestamp"))).first()[0] or 0)
        text = unwrap_payload(payload_text(F.col("value")))
        texts = arrived.select(*_digests(text), F.col("timestamp").alias("at")).distinct().persist()
        answers = accepted_messages(batch.where("answer is not null").select("answer.*")).select(
            "response_id", "poll_id", "page", F.col("timestamp").alias("fetched_at"),
            F.timestamp_micros(F.unix_micros("timestamp") + wait).alias("due_at"), *_digests(F.col("value")), F.lit(False).alias("published")).persist()

        days = answers.agg(F.min("fetched_at"), F.max("fetched_at")).first()
        seen = read_table_rows(spark, f"{target}/records")
        if seen is not None and days[0]:  # only the days that the batch's answers can match
            span = datetime.timedelta(seconds=wait_seconds)
            seen = seen.where(F.col("day").between(utc_date(F.lit(days[0] - span)), utc_date(F.lit(days[1] + span))))
            known = texts.unionByName(seen.select(*texts.columns))
        else:
            known = texts
        stored = read_changes(spark, f"{target}/answers", "response_id", order, ANSWER)
        stored = answers.limit(0) if stored is None else stored
        named = texts.select("digest", F.lit(True).alias("named")).distinct()
        # Open answers that this batch may settle: their record came, or their time ran out.
        touched = (stored.where("not published").join(named, "digest", "left")
                   .where(F.col("named") | (F.unix_micros("due_at") >= before)).select(*ANSWER))
        now = _published(touched, texts, wait).unionByName(_published(answers, known, wait)).persist()

        def lost(rows: DataFrame, clock: int) -> DataFrame:
            return rows.where(~F.col("published") & (F.unix_micros("due_at") < clock)).select(*ANSWER[:5])

        log_alerts(lost(touched, before), lost(now, clock), target, batch_id)
        merge_changes(now, f"{target}/answers", "response_id", order, ANSWER, batch_id)
        table_append(texts.withColumn("day", utc_date("at")), f"{target}/records", ("day",), batch_id)
        put_text(spark, f"{target}/_clock", str(clock), replace=True)
        for kept in (texts, answers, now):
            kept.unpersist()

    return load_micro_batches(both, write, checkpoint, "raise", available_now=available_now)


def lost_answers(spark: SparkSession, target: str) -> DataFrame:
    """The answers reported as lost and not found since."""
    return standing_alerts(spark, target, LOST)
