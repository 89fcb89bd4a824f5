"""What the topic's payloads hold beyond the six fields of a quote, so that a change of the API shows up."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotesmith.functions.time import utc_date
from quotesmith.functions.wire import JSON_OPTIONS, JSON_SPACE, decode_records, rows_with
from quotesmith.sources.tables import feed_messages


def json_type(value: Column) -> Column:
    """The JSON type of a variant; NaN and Infinity are numbers."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
            .when(F.startswith(kind, F.lit("OBJECT")), "object").when(F.startswith(kind, F.lit("ARRAY")), "array").otherwise("number"))


def payload_fields(records: DataFrame) -> DataFrame:
    """Per UTC day, field and JSON type: how many quote objects hold it, their share, and when it first came.

    Values are decoded as for quotes, but every object counts, also one without an id.  Records repeated with the same partition
    and offset count once.  Fields inside nested objects are not looked at.
    """
    # A day's counts are made per record first: a dozen small rows, which can be told from their repeats without moving payloads.
    decoded = rows_with(decode_records(records.select("partition", "offset", "timestamp", "value")), "quotes")
    page = F.when(F.startswith("payload", F.lit("[")), F.col("payload")).otherwise(F.concat(F.lit("["), "payload", F.lit("]")))
    decoded = decoded.withColumn("payload", F.btrim("payload", F.lit(JSON_SPACE))).withColumn("copy", F.monotonically_increasing_id())
    objects = F.from_json(page, "array<map<string,variant>>", JSON_OPTIONS)
    rows = decoded.select("partition", "offset", "timestamp", "copy", F.explode(objects).alias("quote")).where("quote is not null")
    whole = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("json_type")))
    fields = F.transform(F.map_entries("quote"), lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("json_type")))
    held = rows.select("partition", "offset", "timestamp", "copy", F.explode(F.concat(whole, F.array_distinct(fields))).alias("f"))
    by_copy = held.groupBy("copy", "partition", "offset", "f").agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("timestamp"))
    by_record = by_copy.groupBy("partition", "offset", "f").agg(F.max("n").alias("n"), F.min("timestamp").alias("timestamp"))
    by_day = by_record.groupBy(utc_date("timestamp").alias("day"), "f").agg(F.sum("n").alias("n_objects"), F.min("timestamp").alias("first"))
    total = F.max(F.when(F.col("f.field").isNull(), F.col("n_objects"))).over(Window.partitionBy("day"))
    return (by_day.withColumn("share_pct", F.lit(100.0) * F.col("n_objects") / total).withColumn("first_seen", F.min("first").over(Window.partitionBy("f")))
            .where("f.field is not null").select("day", "f.field", "f.json_type", "n_objects", "share_pct", "first_seen"))


def payload_fields_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per day, which fields the topic's quotes carry, with which types and how often."""
    return payload_fields(feed_messages(spark, base))
