"""A log of alerts that later data may correct: each micro-batch adds what it raises and what it withdraws, once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesmith.sinks.tables import read_table_rows, table_append


def log_alerts(before: DataFrame, now: DataFrame, target: str, batch_id: int) -> None:
    """Append the alerts that hold ``now`` but not ``before`` as raised, and the reverse as withdrawn."""
    changed = now.exceptAll(before).withColumn("change", F.lit(1)).unionByName(before.exceptAll(now).withColumn("change", F.lit(-1)))
    table_append(changed, target, (), batch_id)


def standing_alerts(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """Alerts of the given ``schema`` that were raised and not withdrawn."""
    log, none = read_table_rows(spark, target), spark.createDataFrame([], schema)
    return none if log is None else log.groupBy(*none.columns).agg(F.sum("change").alias("n")).where("n > 0").select(*none.columns)
