"""The raw observation topic: subscribe, decode, publish.

Messages are unkeyed UTF-8 JSON payloads.  A message is identified by its
topic, partition and offset; those three columns seed every random draw made
for it, so a replay of the topic gives the same lake rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from asterion.operators.observations import inspect_payloads
from asterion.schemas import KAFKA_SOURCE
from asterion.sources.tables import spread

RAW_TOPIC = "sky-obs-raw"
MESSAGE_KEYS = ["msg_topic", "msg_partition", "msg_offset"]


def read_kafka(spark: SparkSession, servers: str, topic: str = RAW_TOPIC,
               starting: str = "earliest", streaming: bool = True,
               max_offsets_per_trigger: int | None = None,
               min_partitions: int | None = None) -> DataFrame:
    """Subscribe to one topic from ``starting`` (a stream, or a bounded batch read).

    ``min_partitions`` splits large Kafka partitions over more Spark tasks;
    ``max_offsets_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting))
    if max_offsets_per_trigger and streaming:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def only_topic(messages: DataFrame, topic: str = RAW_TOPIC) -> DataFrame:
    """Messages of one topic, all seven source columns unchanged (a pushed-down filter)."""
    return messages.filter(F.col("topic") == F.lit(topic)).select(*KAFKA_SOURCE.fieldNames())


def read_topic_table(spark: SparkSession, path: str, topic: str = RAW_TOPIC) -> DataFrame:
    """A Parquet export of a topic, in the Kafka source's schema, restricted to ``topic``."""
    return spread(only_topic(spark.read.schema(KAFKA_SOURCE).parquet(path), topic))


def read_topic_stream(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet export of a topic as a stream, in the Kafka source's schema.

    ``path`` may be one file, or a folder to which files are added.
    """
    return spark.readStream.schema(KAFKA_SOURCE).parquet(f"{path}*")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode and judge each message's payload.

    Keeps the message identity as ``msg_topic``, ``msg_partition``,
    ``msg_offset`` (and ``msg_key``, ``msg_value``, ``msg_timestamp``), then
    adds the decoded observation fields, ``event_time`` and ``reason``.
    """
    renamed = messages.select(
        F.col("topic").alias("msg_topic"), F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"), F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"), F.col("timestamp").alias("msg_timestamp"),
        F.col("value").cast("string").alias("payload"))
    return inspect_payloads(renamed, "payload")


def message_keys() -> list[Column]:
    return [F.col(k) for k in MESSAGE_KEYS]


def to_messages(payload_json: Column, topic: str = RAW_TOPIC) -> list[Column]:
    """Columns of an unkeyed message carrying ``payload_json`` as UTF-8."""
    return [F.lit(None).cast("binary").alias("key"), F.encode(payload_json, "UTF-8").alias("value"),
            F.lit(topic).alias("topic")]


def publish_kafka(messages: DataFrame, servers: str, topic: str = RAW_TOPIC) -> None:
    """Send ``key``/``value`` rows to the topic in one batch write."""
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
