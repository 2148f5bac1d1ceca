"""Run the event endpoint as a single streaming query to keep its logs and topic in sync."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from shoptrail.execution import cached, run_concurrently
from shoptrail.operators.ordering import rank_within_key, union_all
from shoptrail.operators.recommend import HybridRecommender
from shoptrail.sources.messages import validate_requests
from shoptrail.streaming import ingest, serving
from shoptrail.streaming.runtime import StreamHome


def start_endpoint(
    requests: DataFrame, home: StreamHome, recommender: HybridRecommender
) -> StreamingQuery:
    """Validate, log, publish and serve requests, storing rejected requests separately."""
    serve_requests = serving.request_handler(home, recommender)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # Materialize the cache first so jobs on different executors don't re-parse requests.
            batch.count()
            run_concurrently(
                batch.sparkSession,
                lambda: ingest.log_requests(home, batch, batch_id),
                lambda: serve_requests(batch, batch_id),
            )

    return home.start("endpoint", validate_requests(requests), process_batch)


def trace_requests(spark: SparkSession, home: StreamHome) -> DataFrame:
    """Join the endpoint's outputs into one row per request.

    ``message_no`` is the position of the request's message within its session. The event topic must
    be a folder topic.
    """
    messages = (
        home.topic(ingest.EVENT_TOPIC)
        .read(spark)
        .select("msg_key", "msg_id", "origin_id")
    )
    ranked_messages = rank_within_key(messages, "msg_key", ["msg_id"])
    ingested_events = ingest.read_ingested_events(spark, home).select(
        "request_id",
        lit(True).alias("accepted"),
        "session_id",
        "aid",
        "event_type",
        "ts",
    )
    accepted = ingested_events.join(
        ranked_messages.selectExpr("origin_id AS request_id", "rank AS message_no"),
        "request_id",
        "left",
    ).join(
        serving.read_served_predictions(spark, home).drop("session_id"),
        "request_id",
        "left",
    )
    rejected = home.table(ingest.REJECTED_REQUESTS_TABLE).read(spark)
    return union_all(
        [accepted, rejected.select("request_id", lit(False).alias("accepted"))]
    )
