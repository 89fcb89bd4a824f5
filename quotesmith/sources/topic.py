"""Topic and history readers for Structured Streaming.

With Kafka options the topic is read with Spark's Kafka source.  Without them
the topic is a Parquet log in the Kafka source's column layout, read with the
file source: new files become new micro-batches, and the file log in the
checkpoint is the stream's offset.  A single-file table is read from its
folder with ``pathGlobFilter``, because a file source needs a directory.
"""

from pyspark.sql import DataFrame, SparkSession

from quotesmith.sources.tables import table_path


def _file_stream(spark: SparkSession, folder: str, glob: str = None, max_files_per_trigger: int = None,
                 schema=None) -> DataFrame:
    if schema is None:
        schema = spark.read.parquet(f"{folder.rstrip('/')}/{glob}" if glob else folder).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


def topic_stream(spark: SparkSession, folder: str = None, glob: str = None, kafka_options: dict = None,
                 starting_offsets: str = "earliest", max_files_per_trigger: int = None,
                 max_offsets_per_trigger: int = None, min_partitions: int = None) -> DataFrame:
    """Topic records as a stream, from the earliest offset by default.

    ``max_offsets_per_trigger`` / ``max_files_per_trigger`` bound each
    micro-batch so a backlog is consumed in steps rather than all at once.
    ``min_partitions`` lets Spark split a busy topic partition's offset range
    over several tasks, so one hot partition does not become one task.
    """
    if kafka_options is not None:
        reader = spark.readStream.format("kafka").options(**kafka_options).option("startingOffsets", starting_offsets)
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
        if min_partitions:
            reader = reader.option("minPartitions", int(min_partitions))
        return reader.load()
    return _file_stream(spark, folder, glob, max_files_per_trigger)


def table_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int = None) -> DataFrame:
    """A stored table read as a stream of its files (``<base>/<name>.parquet``)."""
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(folder).isDirectory():
        return _file_stream(spark, path, None, max_files_per_trigger, schema)
    return _file_stream(spark, base, f"{name}.parquet", max_files_per_trigger, schema)


def feed_stream(spark: SparkSession, base: str, max_files_per_trigger: int = None) -> DataFrame:
    """The topic log stored as ``feed_messages`` under a base folder, as a stream."""
    return table_stream(spark, base, "feed_messages", max_files_per_trigger)


def kafka_starting_offsets(topic: str, committed: dict) -> str:
    """Kafka ``startingOffsets`` JSON for a consumer group: committed partitions resume, others start earliest."""
    import json

    return json.dumps({topic: {str(int(p)): int(o) for p, o in sorted(committed.items())}}) if committed else "earliest"


def topic_batch(spark: SparkSession, kafka_options: dict, topic: str, committed: dict = None,
                min_partitions: int = None) -> DataFrame:
    """Topic records from each partition's committed offset to the latest, as a batch DataFrame.

    Kafka applies the start offsets itself (partitions absent from
    ``committed`` start at their earliest record; ``-2`` means earliest).
    """
    committed = dict(committed or {})
    reader = spark.read.format("kafka").options(**kafka_options).option("subscribe", topic)
    reader = reader.option("startingOffsets", kafka_starting_offsets(topic, committed)).option("endingOffsets", "latest")
    if min_partitions:
        reader = reader.option("minPartitions", int(min_partitions))
    return reader.load()
