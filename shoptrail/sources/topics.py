"""Message topics backed by Kafka or a directory of Parquet files.

Both backends are read as a stream of ``msg_id, msg_key, value, arrived_at`` and accept
micro-batches of ``key, value, origin`` rows. Messages with the same key are published in ``origin``
order.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    struct,
)

from shoptrail import schemas
from shoptrail.sources.folders import is_directory, move
from shoptrail.sources.versioned import BatchTable

_KAFKA_PARTITION_BITS = 16
_FOLDER_BATCH_SHIFT = 42
_FOLDER_TASK_SHIFT = 26


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector and broker-side (LogAppendTime) timestamps.

    Delivery is at-least-once: a retried micro-batch resends its messages. Each message has an
    ``origin_id`` header that consumers can use to deduplicate.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Subscribe from the latest offsets, unless overridden by the options or a checkpoint."""
        reader = spark.readStream.format("kafka").options(**self._connection())
        return from_kafka_records(reader.option("subscribe", self.name).load())

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Publish one micro-batch to the topic."""
        writer = (
            to_kafka_records(messages)
            .write.format("kafka")
            .options(**self._connection())
        )
        writer.option("topic", self.name).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records.

    Kafka preserves order per producer, so all messages for a key are sent by the same task.
    """
    origin_id = col("origin.id").cast("string").cast("binary")
    headers = array(struct(lit("origin_id").alias("key"), origin_id.alias("value")))
    sorted_messages = messages.repartition("key").sortWithinPartitions("origin")
    return sorted_messages.select("key", "value", headers.alias("headers"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with unique ids that increase within each partition."""
    return records.select(
        (shiftleft("offset", _KAFKA_PARTITION_BITS) + col("partition")).alias("msg_id"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("value"),
        col("timestamp").alias("arrived_at"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Micro-batches are published atomically and exactly once."""

    path: str

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream files as they appear in the topic directory or its subdirectories."""
        reader = spark.readStream.schema(schemas.MESSAGES_SCHEMA)
        return reader.option("recursiveFileLookup", "true").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return BatchTable(self.path).read(spark)

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Write a micro-batch with ids increasing in ``origin`` order, unless it already exists."""
        spark = messages.sparkSession
        target_dir = BatchTable(self.path).folder(batch_id)
        if is_directory(spark, target_dir):
            return
        partition_offset = shiftleft(
            spark_partition_id().cast("long"), _FOLDER_TASK_SHIFT
        )
        row_index = monotonically_increasing_id() % (1 << _FOLDER_TASK_SHIFT)
        records = messages.orderBy("origin.time", "origin.id").select(
            (partition_offset + row_index + (batch_id << _FOLDER_BATCH_SHIFT)).alias(
                "msg_id"
            ),
            col("key").alias("msg_key"),
            "value",
            current_timestamp().alias("arrived_at"),
            col("origin.id").alias("origin_id"),
        )
        staging_dir = f"{self.path}/_unpublished-{uuid.uuid4().hex}"
        records.write.parquet(staging_dir, compression="zstd")
        move(spark, staging_dir, target_dir)


Topic = KafkaTopic | FolderTopic


def open_topic(uri: str) -> Topic:
    """Return a Kafka topic for ``kafka://servers/name?option=value``, otherwise a folder topic."""
    parts = urlsplit(uri)
    if parts.scheme == "kafka":
        return KafkaTopic(
            parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query))
        )
    return FolderTopic(uri)


def as_requests(messages: DataFrame) -> DataFrame:
    """Convert messages containing raw request bodies to ``request_id, body, received_at`` rows."""
    return messages.select(
        col("msg_id").alias("request_id"),
        col("value").alias("body"),
        col("arrived_at").alias("received_at"),
    )
