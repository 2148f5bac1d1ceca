"""Streaming jobs that parse raw requests and messages into typed events."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from shoptrail import schemas
from shoptrail.execution import cached, run_concurrently
from shoptrail.operators.ordering import union_all
from shoptrail.sources.messages import decode_events, encode_messages, validate_requests
from shoptrail.streaming.runtime import StreamHome

EVENT_LOG_TABLE = "collected_events"
REJECTED_REQUESTS_TABLE = "rejected_requests"
EVENT_TOPIC = "user-events"
TYPED_EVENTS_TABLE = "typed_events"
BAD_MESSAGES_TABLE = "bad_messages"

logger = logging.getLogger(__name__)


def _publish_pending_batches(
    home: StreamHome, accepted: DataFrame, batch_id: int
) -> None:
    """Publish pending micro-batches in order through ``batch_id``, stopping at the first failure.

    The current batch uses ``accepted`` directly; only earlier batches are read from the event log.
    """
    spark = accepted.sparkSession
    publish_state = home.state("first-unpublished")
    event_log = home.table(EVENT_LOG_TABLE)
    previous_state = publish_state.before(spark, batch_id)
    next_batch_id = 0 if previous_state is None else previous_state.first()[0]
    fields = ("session_id", "aid", col("event_type").alias("type"), "ts")
    try:
        while next_batch_id <= batch_id:
            events = accepted
            if next_batch_id < batch_id:
                events = spark.read.schema(schemas.EVENT_LOG_SCHEMA).parquet(
                    event_log.folder(next_batch_id)
                )
            messages = encode_messages(
                events, "session_id", *fields, origin=("created_at", "id")
            )
            home.topic(EVENT_TOPIC).publish(messages, next_batch_id)
            next_batch_id += 1
    except (PySparkException, Py4JJavaError, OSError):
        logger.warning(
            "Could not publish micro-batch %d of %s",
            next_batch_id,
            event_log.path,
            exc_info=True,
        )
    publish_state.write(
        spark.range(next_batch_id, next_batch_id + 1, numPartitions=1), batch_id
    )


def log_requests(home: StreamHome, validated: DataFrame, batch_id: int) -> None:
    """Log and publish a micro-batch's valid requests, and quarantine the rest with their reason.

    If the topic is unavailable, the logged events are retried in a later micro-batch.
    """
    accepted = validated.filter(col("reason").isNull()).select(
        col("request_id").alias("id"),
        "session_id",
        "aid",
        "event_type",
        "ts",
        col("received_at").alias("created_at"),
    )
    rejected = validated.dropna(subset="reason").select(
        "request_id", "body", "received_at", "reason"
    )

    def log_and_publish() -> None:
        home.table(EVENT_LOG_TABLE).write(accepted, batch_id)
        _publish_pending_batches(home, accepted, batch_id)

    run_concurrently(
        validated.sparkSession,
        log_and_publish,
        lambda: home.table(REJECTED_REQUESTS_TABLE).write(rejected, batch_id),
    )


def start_ingest(requests: DataFrame, home: StreamHome) -> StreamingQuery:
    """Start a query that logs and publishes valid requests and quarantines the rest."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            log_requests(home, batch, batch_id)

    return home.start("ingest", validate_requests(requests), process_batch)


def read_ingested_events(spark: SparkSession, home: StreamHome) -> DataFrame:
    """Read accepted events, renaming the stored ``id`` that batch jobs use to ``request_id``."""
    return home.table(EVENT_LOG_TABLE).read(spark).withColumnRenamed("id", "request_id")


def start_decoding(messages: DataFrame, home: StreamHome) -> StreamingQuery:
    """Append valid messages to a typed table, and quarantine the rest with their raw value."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            valid = batch.filter("is_valid").drop("is_valid", "msg_key", "value")
            invalid = batch.filter(~col("is_valid")).select(messages.columns)
            run_concurrently(
                batch.sparkSession,
                lambda: home.table(TYPED_EVENTS_TABLE).write(valid, batch_id),
                lambda: home.table(BAD_MESSAGES_TABLE).write(invalid, batch_id),
            )

    return home.start("decode", decode_events(messages), process_batch)


def read_decoded_messages(spark: SparkSession, home: StreamHome) -> DataFrame:
    """Return one row per message with an ``is_valid`` flag and, if valid, its decoded fields."""
    valid = home.table(TYPED_EVENTS_TABLE).read(spark).withColumn("is_valid", lit(True))
    invalid = (
        home.table(BAD_MESSAGES_TABLE).read(spark).withColumn("is_valid", lit(False))
    )
    return union_all([valid, invalid]).select(
        "msg_id", "is_valid", "session_id", "aid", "ts", "type"
    )
