"""The scoring-message topic as a batch table or a stream.

A topic row is ``(partition, offset, timestamp, value)``: the append time and
the raw message bytes, exactly as a Kafka source delivers them.  Locally the
topic is a Parquet table in a data folder; on a cluster it is a Kafka topic
read with the same column shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_TABLE = "resale_topic"

TOPIC_SCHEMA = T.StructType([
    T.StructField("offset", T.LongType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("value", T.BinaryType(), True),
])


def read_topic(spark: SparkSession, data_dir: str, table: str = TOPIC_TABLE) -> DataFrame:
    """The whole topic table as a batch DataFrame."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def read_topic_stream(spark: SparkSession, data_dir: str, table: str = TOPIC_TABLE,
                      max_files_per_trigger: int = 1000) -> DataFrame:
    """The topic table ``<data_dir>/<table>.parquet``, one file or a folder of part files, as a stream.

    A table in fewer parts than the cluster has cores is dealt round-robin
    over them before the per-message parsing; any other is read as it is split.
    """
    # A stream's path must be a folder or a pattern; this pattern matches the table's own name only.
    stream = (spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(f"{data_dir.rstrip('/')}/{table}.parque[t]"))
    cores = spark.sparkContext.defaultParallelism
    return stream.repartition(cores) if read_topic(spark, data_dir, table).rdd.getNumPartitions() < cores else stream


def read_topic_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of topic Parquet files as a stream; files added later are picked up."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder.rstrip("/"))


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """A Kafka topic from its earliest offset, reshaped to the topic columns.

    Requires the Spark Kafka connector on the classpath.  Offsets that the
    topic no longer has stop the stream with an error.  Progress is kept
    by the streaming checkpoint, so a restart resumes where it stopped.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select("offset", "partition", "timestamp", "value")


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write unkeyed messages (a ``value`` column) to a Kafka topic."""
    (messages.select(F.col("value").cast("binary").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())


def publish_to_files(messages: DataFrame, path: str) -> None:
    """Append messages to a folder of text files, one message per line."""
    messages.select(F.col("value").cast("string").alias("value")).write.mode("append").text(path)
