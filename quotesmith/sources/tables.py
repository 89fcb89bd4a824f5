"""Batch reads of the stored tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a base folder.
Queries select only the columns they need and filter before anything else, so
Catalyst prunes the scan and pushes predicates into the Parquet reader.
"""

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table by name from a base folder."""
    return spark.read.parquet(table_path(base, name))


def table_scan(spark: SparkSession, target: str, fmt: str = "parquet", options=None) -> DataFrame:
    """Read a stored table from a path, or from JDBC with ``fmt='jdbc'`` and connection options.

    For JDBC pass ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` so the read is split across executors.
    """
    reader = spark.read.format(fmt)
    if options:
        reader = reader.options(**options)
    if fmt == "jdbc":
        return reader.load()
    return reader.load(target)


def quote_history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "quote_history")


def feed_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_messages")


def api_responses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "api_responses")


def watchlists(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "watchlists")


def current_quotes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "current_quotes")


def asset_details(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "asset_details")
