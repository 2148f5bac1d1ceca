"""Full replays of stored topics through streaming jobs, and batch reports on the same messages."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail.execution import materialize, run_concurrently, new_scratch_path
from shoptrail.jobs.recommend import store_session_histories
from shoptrail.operators import funnels, monitoring
from shoptrail.plans.exports import load_export_activity
from shoptrail.plans.inputs import read_repartitioned_table, load_replay_log
from shoptrail.plans.recommendations import build_hybrid_recommender
from shoptrail.sources import messages
from shoptrail.sources.parquet import table_path
from shoptrail.sources.replay import StreamingJobHandle, replay
from shoptrail.streaming import (
    alerts,
    carts,
    endpoint,
    evaluation,
    ingest,
    serving,
    sessions,
    windows,
)
from shoptrail.streaming.monitoring import (
    LiveMonitoring,
    monitoring_summary,
    recent_progress,
)
from shoptrail.streaming.runtime import StreamHome

_EVENTS = "event_messages"
_PREDICTIONS = "prediction_messages"
_REQUESTS = "event_requests"


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[..., StreamingJobHandle],
    *topics: str
) -> StreamHome:
    """Replay stored topics through a streaming job in a new workspace and return the workspace."""
    workspace = StreamHome(new_scratch_path(spark, "stream"))
    replay(
        spark,
        [load_replay_log(data_dir, topic) for topic in topics],
        partial(start_job, home=workspace),
    )
    return workspace


def _read_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.valid_events(read_repartitioned_table(spark, data_dir, _EVENTS))


def ingest_event_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, log and publish all requests, and return the resulting event log."""
    return ingest.read_ingested_events(
        spark, _run_streaming_job(spark, data_dir, ingest.start_ingest, _REQUESTS)
    )


def decode_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every event topic message into typed columns, flagging invalid messages."""
    return ingest.read_decoded_messages(
        spark, _run_streaming_job(spark, data_dir, ingest.start_decoding, _EVENTS)
    )


def live_funnel_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute counts of events, sessions by funnel stage and items."""
    return windows.read_live_funnel(
        spark, _run_streaming_job(spark, data_dir, windows.start_live_funnel, _EVENTS)
    )


def trending_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular items in each five-minute window."""
    workspace = _run_streaming_job(
        spark, data_dir, windows.start_trending_items, _EVENTS
    )
    return windows.read_trending_items(spark, workspace)


def bot_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for sessions with more than 50 events in a one-minute window."""
    workspace = _run_streaming_job(spark, data_dir, alerts.start_bot_alerts, _EVENTS)
    return alerts.read_alerts(spark, workspace).select(
        "session_id", "anomaly_type", "details", "detected_at"
    )


def large_cart_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for visits that add more than 50 distinct items to the cart."""
    workspace = _run_streaming_job(
        spark, data_dir, alerts.start_large_cart_alerts, _EVENTS
    )
    return alerts.read_alerts(spark, workspace).select(
        "msg_id", "session_id", "anomaly_type", "detected_at"
    )


def click_fraud_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for sessions with five consecutive clicks on the same item."""
    workspace = _run_streaming_job(
        spark, data_dir, alerts.start_click_fraud_alerts, _EVENTS
    )
    return alerts.read_alerts(spark, workspace).select(
        "msg_id", "session_id", "aid", "anomaly_type", "detected_at"
    )


def live_monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live funnel and bot detector together and summarize input, output and progress."""
    return monitoring_summary(
        spark, _run_streaming_job(spark, data_dir, LiveMonitoring, _EVENTS)
    )


def recent_stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, rates and durations for the monitoring job's latest 50 micro-batches."""
    return recent_progress(
        spark, _run_streaming_job(spark, data_dir, LiveMonitoring, _EVENTS)
    )


def event_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly arrival lag and the number of messages dropped by the one-minute windows."""
    return windows.topic_health(read_repartitioned_table(spark, data_dir, _EVENTS))


def live_session_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length, start time, expiry and last 50 items of each session's latest visit."""
    workspace = _run_streaming_job(
        spark, data_dir, sessions.start_session_state, _EVENTS
    )
    return sessions.read_session_state(spark, workspace)


def enrich_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid event with calendar fields and running visit features."""
    workspace = _run_streaming_job(spark, data_dir, sessions.start_enrichment, _EVENTS)
    return sessions.read_enriched_events(spark, workspace)


def serve_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hybrid recommender's predictions for each accepted request, with hit flags."""
    start_job = partial(
        serving.start_serving, recommender=build_hybrid_recommender(spark, data_dir)
    )
    return serving.read_served_predictions(
        spark, _run_streaming_job(spark, data_dir, start_job, _REQUESTS)
    ).drop("latency_ms")


def event_endpoint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, log, publish and serve requests in one job, and return a trace of each request."""
    start_job = partial(
        endpoint.start_endpoint, recommender=build_hybrid_recommender(spark, data_dir)
    )
    return endpoint.trace_requests(
        spark, _run_streaming_job(spark, data_dir, start_job, _REQUESTS)
    )


def abandoned_carts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items carted but not ordered in each expired visit."""
    workspace = _run_streaming_job(
        spark, data_dir, carts.start_abandoned_carts, _EVENTS
    )
    return carts.read_abandoned_carts(spark, workspace)


def online_evaluation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each event against its session's latest prediction list."""
    workspace = _run_streaming_job(
        spark, data_dir, evaluation.start_list_evaluation, _EVENTS, _PREDICTIONS
    )
    return evaluation.read_list_evaluation(spark, workspace)


def online_click_evaluation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each event against the click list of its session's latest prediction."""
    workspace = _run_streaming_job(
        spark, data_dir, evaluation.start_click_evaluation, _EVENTS, _PREDICTIONS
    )
    return evaluation.read_click_evaluation(spark, workspace)


def evaluation_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize online evaluation: event count, hit count and prediction-to-event latency."""
    predictions = messages.decode_predictions(
        read_repartitioned_table(spark, data_dir, _PREDICTIONS)
    )
    decoded_dfs = run_concurrently(
        spark,
        partial(materialize, _read_valid_events(spark, data_dir), "valid-events"),
        partial(materialize, predictions, "predictions"),
    )
    return evaluation.latency_stats(evaluation.match_predictions(*decoded_dfs))


def anomaly_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the three detectors' alerts by anomaly type, overall and among the latest 50."""
    return monitoring.anomaly_breakdown(
        alerts.detect_anomalies(_read_valid_events(spark, data_dir))
    )


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 alerts across the three detectors for the dashboard's alert feed."""
    return alerts.alert_feed(
        alerts.detect_anomalies(_read_valid_events(spark, data_dir))
    )


def latest_stored_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three streaming detectors together, then read the dashboard's stored alert feed."""
    workspace = _run_streaming_job(spark, data_dir, alerts.start_all_alerts, _EVENTS)
    return alerts.latest_alerts(spark, workspace.folder)


def backtest_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the current models on the stored requests and return each model's hit rate."""
    requests = messages.validate_requests(
        read_repartitioned_table(spark, data_dir, _REQUESTS)
    )
    hits = serving.backtest(
        messages.accepted_events(requests), build_hybrid_recommender(spark, data_dir)
    )
    return monitoring.hit_rate_stats(hits, "model_used", "event_type")


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's funnel stages from the session export and the latest live minute."""
    batch_funnel = funnels.session_funnel(load_export_activity(spark, data_dir))
    live_funnel = windows.latest_minute_funnel(
        read_repartitioned_table(spark, data_dir, _EVENTS)
    )
    return monitoring.funnel_stages(batch_funnel, live_funnel)


def session_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current history of each session that called the event endpoint."""
    requests_path = table_path(data_dir, _REQUESTS)
    return store_session_histories(
        spark, requests_path, new_scratch_path(spark, "session-store")
    )
