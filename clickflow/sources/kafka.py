"""Broker topics: reading text records and publishing lines.

Records keep their broker position (topic, partition, offset), which
identifies a record: a redelivered copy has the same position (see
``clickflow.streaming.positions``). Offsets are committed in the streaming query's
checkpoint, so a restart continues after the last processed record; with no
checkpoint a live job starts at the latest offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]


def record_columns(raw: DataFrame) -> DataFrame:
    """The broker source's columns renamed, with the value as text."""
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("arrival_time"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka_lines(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    options: dict | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` and stream each record's value as text with its position."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return record_columns(reader.load())


def publish_lines(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send every row's ``value`` (and ``key``, NULL for none) as one message to ``topic``."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def line_messages(lines: DataFrame, column: str = "value") -> DataFrame:
    """One keyless message per line, the line's exact text as value."""
    return lines.select(F.lit(None).cast("string").alias("key"), F.col(column).alias("value"))
