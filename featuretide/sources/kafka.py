"""Kafka source for the logs and Kafka sink for feature messages.

Reading and writing require Spark's ``spark-sql-kafka-0-10`` package on the classpath.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader

from featuretide.operators.decode import typed_log
from featuretide.sources.logs import (
    EVENT_TOPIC,
    FEATURE_TOPIC,
    METADATA_TOPIC,
    TOPIC_MESSAGES,
    Log,
    LogFiles,
)

_ALL_TOPICS = f"{EVENT_TOPIC},{METADATA_TOPIC},{FEATURE_TOPIC}"


@dataclass(frozen=True)
class KafkaTopics:
    """Log reader that consumes the three Kafka topics from their earliest offsets.

    The raw log exposes the messages as is. Typed logs are decoded on read and drop malformed
    messages, which the ingest jobs would keep. Logs without a topic are read from ``files``.
    ``options`` are passed to the connector, e.g. for authentication or ``maxOffsetsPerTrigger``.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    files: LogFiles = field(default_factory=LogFiles)
    connector: str = "kafka"

    def read(self, spark: SparkSession, log: Log) -> DataFrame:
        """Read the log as a batch, up to the latest offsets of its topics."""
        return (
            self._load(spark.read, log)
            if _is_on_kafka(log)
            else self.files.read(spark, log)
        )

    def follow(self, spark: SparkSession, log: Log) -> DataFrame:
        """Read the log as a stream."""
        if not _is_on_kafka(log):
            return self.files.follow(spark, log)
        return self._load(spark.readStream, log)

    def send(self, messages: DataFrame) -> None:
        """Write keyed messages to the feature topic in order, with at-least-once delivery."""
        records = messages.select(
            lit(FEATURE_TOPIC).alias("topic"),
            col("message_key").cast("binary").alias("key"),
            col("message_value").cast("binary").alias("value"),
        )
        # Without idempotence, producer retries could reorder messages.
        options = {"kafka.enable.idempotence": "true"} | self._connection()
        records.write.options(**options).save(format=self.connector, mode="append")

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _load(self, reader: DataFrameReader | DataStreamReader, log: Log) -> DataFrame:
        subscription = {
            "subscribe": log.topic or _ALL_TOPICS,
            "startingOffsets": "earliest",
        }
        options = subscription | self._connection()
        if log.topic == METADATA_TOPIC:
            # Never rate-limit the metadata, because events are joined to it.
            options.pop("maxOffsetsPerTrigger", None)
        records = reader.options(**options).load(format=self.connector)
        messages = records.select(
            "topic",
            col("partition").cast("long").alias("log_partition"),
            col("offset").alias("log_offset"),
            col("timestamp").alias("arrived_at"),
            col("key").cast("string").alias("message_key"),
            col("value").cast("string").alias("message_value"),
        )
        return messages if log.name == TOPIC_MESSAGES.name else typed_log(messages, log)


def _is_on_kafka(log: Log) -> bool:
    return log.topic is not None or log == TOPIC_MESSAGES
