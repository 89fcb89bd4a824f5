"""Alerts for assets that fall silent on the live topic, and for their return.

What is kept of an asset is its runs: stretches of time in which no two neighbouring quotes are further apart than the limit.  The gaps
between runs are its silences.  A late quote can lengthen a run, join two or open a new one, so runs hold all that any later quote may
correct, in a few numbers per asset.

Each micro-batch compares the alerts before and after it, for the assets it quotes and those whose time ran out meanwhile, and
logs alerts as raised or withdrawn.  Alerts are logged before the runs are stored, and each batch's once, so a restart neither
repeats nor loses one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesmith.sinks.changes import merge_changes, read_changes
from quotesmith.sinks.commits import put_text, read_text
from quotesmith.streaming.alerts import log_alerts, standing_alerts
from quotesmith.streaming.batches import load_micro_batches
from quotesmith.streaming.jobs import decode_stream, quotes_of

SECOND = 1_000_000
RUNS = "array<struct<start: bigint, end: bigint>>"
RUN_COLUMNS = ("id", "runs", "batch")
ALERT = "id string, kind string, silent_since timestamp, alert_time timestamp"


def _joined(runs: Column, limit: int) -> Column:
    """Runs in order of time, those no further apart than ``limit`` made one."""
    def add(done: Column, run: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"))
        close = F.coalesce(run["start"] - last["end"] <= limit, F.lit(False))
        return F.when(close, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))).otherwise(F.concat(done, F.array(run)))

    return F.aggregate(F.array_sort(runs), F.array().cast(RUNS), add)


def quote_runs(quotes: DataFrame, limit: int) -> DataFrame:
    """The runs (id, runs) of each asset's quotes; ``limit`` is in microseconds."""
    at = F.unix_micros("event_time")
    # Quotes within one span of the limit's length are never further apart, so two numbers stand for them.
    spans = quotes.groupBy("id", F.floor(at / limit).alias("span")).agg(F.min(at).alias("start"), F.max(at).alias("end"))
    return spans.groupBy("id").agg(_joined(F.collect_list(F.struct("start", "end")), limit).alias("runs"))


def alerts_of(runs: DataFrame, clock: int | None, limit: int) -> DataFrame:
    """The alerts that the runs give when the latest record is of ``clock``."""
    gaps = runs.select("id", "runs", F.posexplode("runs").alias("n", "run")).select("id", F.col("run.end").alias("end"), F.get("runs", F.col("n") + 1)["start"].alias("back"))
    silent = gaps.where(F.col("back").isNotNull() | (F.lit(clock).cast("long") - F.col("end") > limit))
    raised = F.array(F.struct(F.lit("silent").alias("kind"), (F.col("end") + limit).alias("at")), F.struct(F.lit("returned").alias("kind"), F.col("back").alias("at")))
    return (silent.select("id", "end", F.explode(raised).alias("a")).where("a.at is not null")
            .select("id", "a.kind", F.timestamp_micros("end").alias("silent_since"), F.timestamp_micros("a.at").alias("alert_time")))


def watch_silences(records: DataFrame, target: str, checkpoint: str, limit_seconds: int = 21_600, available_now: bool = True):
    """Log an alert at ``target`` when an asset has not been quoted for ``limit_seconds``, and one when it is quoted again.

    The clock is the time of the latest record, decodable or not.  Read the alerts that hold with :func:`silence_alerts`.
    """
    spark, limit, state = records.sparkSession, limit_seconds * SECOND, f"{target}/runs"
    order = F.struct("batch")

    def write(batch: DataFrame, batch_id: int) -> None:
        noted = read_text(spark, f"{target}/_clock")
        before = int(noted) if noted else None
        clock = max(before or 0, batch.agg(F.unix_micros(F.max("timestamp"))).first()[0] or 0)
        new = quote_runs(quotes_of(batch), limit).persist()
        stored = read_changes(spark, state, "id", order, RUN_COLUMNS)
        stored = new.limit(0) if stored is None else stored.select("id", "runs")
        due = F.element_at("runs", -1)["end"] + limit
        own = stored.join(new.select("id", F.lit(True).alias("quoted")), "id", "left").where(F.col("quoted") | ((due >= (before or 0)) & (due < clock))).select("id", "runs")
        merged = own.unionByName(new).groupBy("id").agg(_joined(F.flatten(F.collect_list("runs")), limit).alias("runs"))
        old, now = alerts_of(own, before, limit), alerts_of(merged, clock, limit)
        log_alerts(old, now, target, batch_id)
        merge_changes(merged.join(new.select("id"), "id", "left_semi").withColumn("batch", F.lit(batch_id).cast("long")), state, "id", order, RUN_COLUMNS, batch_id)
        put_text(spark, f"{target}/_clock", str(clock), replace=True)
        new.unpersist()

    return load_micro_batches(decode_stream(records), write, checkpoint, "raise", available_now=available_now)


def silence_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Alerts that were raised and not withdrawn by a late quote."""
    return standing_alerts(spark, target, ALERT)
