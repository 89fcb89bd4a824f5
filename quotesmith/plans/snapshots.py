"""Landed listing quotes encoded back into snapshot messages and published on the topic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotesmith.plans.history import history


def encode_snapshot_rows(spark: SparkSession, base: str, wrap: bool = False) -> DataFrame:
    """Landed listing quotes serialised back into one JSON snapshot per poll and page.

    A (poll, page) landed from several messages uses the message with the
    smallest (partition, offset).  Rows are hash-partitioned once by
    (poll_id, page): the de-duplication, the choice of message and the
    encoding all reuse that partitioning, so the job shuffles once.  A page
    holds a bounded number of quotes, so no group is unbounded.  With
    ``wrap`` the JSON is written as a Python bytes literal, as older
    producers did; plain JSON is the default.
    """
    from quotesmith.functions.wire import bytes_literal, quotes_json

    rows = history(spark, base).where(F.col("source") == "listing").repartition("poll_id", "page").dropDuplicates()
    first_msg = F.min(F.struct("msg_partition", "msg_offset")).over(Window.partitionBy("poll_id", "page"))
    chosen = rows.withColumn("_first", first_msg).where(F.struct("msg_partition", "msg_offset") == F.col("_first"))
    encoded = chosen.groupBy("poll_id", "page").agg(
        F.count(F.lit(1)).cast("int").alias("n_quotes"),
        quotes_json("position").alias("value"),
    )
    return encoded.withColumn("value", bytes_literal("value")) if wrap else encoded


def encode_snapshots(spark: SparkSession, base: str, target: str = None) -> DataFrame:
    """Encode landed listing pages as snapshot messages and publish each as one topic message.

    Messages (key ``market_data``) are appended to the topic log at
    ``target`` (a Parquet log in the Kafka layout, under the shared
    checkpoint root by default); the published rows are returned.
    """
    from quotesmith.session import run_folder
    from quotesmith.sinks.topic import topic_publish

    target = target or run_folder(spark, "snapshot-topic")
    topic_publish(encode_snapshot_rows(spark, base), target, extra=("poll_id", "page", "n_quotes"))
    log = spark.read.parquet(target)
    return log.select("poll_id", "page", "n_quotes", F.col("value").cast("string").alias("value"))
