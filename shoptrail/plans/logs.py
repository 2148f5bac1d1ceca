"""Reports and maintenance jobs for the server logs ``collected_events`` and ``predictions_log``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.execution import run_concurrently, new_scratch_path
from shoptrail.jobs import logs
from shoptrail.jobs.incremental import ItemStats
from shoptrail.operators import events, monitoring, traffic, visits
from shoptrail.operators.ordering import union_all
from shoptrail.plans.inputs import split_log_into_loads, read_repartitioned_table
from shoptrail.sources.parquet import read_table, table_path


def _read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "collected_events")


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions_log")


def _load_online_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.compute_online_hits(
        _read_event_log(spark, data_dir), _read_prediction_log(spark, data_dir)
    )


def session_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 30 events of each session in the event log."""
    latest_events = events.get_session_tail(
        _read_event_log(spark, data_dir), session="session_id", seq="id"
    )
    return latest_events.select(
        "id", "session_id", "recency", "aid", "event_type", "ts"
    )


def nest_collected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log as nested sessions for retraining and return them.

    Bot sessions and single-event sessions are excluded.
    """
    event_log_path = table_path(data_dir, "collected_events")
    return logs.nest_event_log(
        spark, event_log_path, new_scratch_path(spark, "nested-log")
    )


def collected_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event log into visits, splitting on inactivity gaps over 30 minutes."""
    return visits.sessionize_event_log(_read_event_log(spark, data_dir))


def active_sessions_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unexpired sessions at each minute of the event log."""
    return visits.count_active_sessions_per_minute(_read_event_log(spark, data_dir))


def hourly_stats_to_database(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Publish hourly traffic stats to a database (the session's by default) and read them back."""
    return logs.publish_hourly_stats(
        spark, table_path(data_dir, "collected_events"), url
    )


def recent_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stats for the latest 24 hours that had traffic, for the dashboard's traffic chart."""
    hourly_stats = traffic.hourly_log_stats(
        traffic.filter_latest_hours(_read_event_log(spark, data_dir), 24)
    )
    return monitoring.get_latest_rows(hourly_stats, ["window_start"], 24)


def approximate_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct session and item counts per hour, per day and overall."""
    return traffic.approximate_reach_rollup(_read_event_log(spark, data_dir))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes with traffic over three standard deviations above the prior hour's mean."""
    return traffic.detect_traffic_spikes(_read_event_log(spark, data_dir))


def session_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sessions that last more than 24 hours or less than one second."""
    return traffic.detect_session_duration_outliers(_read_event_log(spark, data_dir))


def archive_logs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both logs by day and return a summary of the archive per log and day."""
    archive_dir = new_scratch_path(spark, "archive")

    def archive_table(log_name: str) -> DataFrame:
        daily_summary = logs.archive_log(
            spark, table_path(data_dir, log_name), f"{archive_dir}/{log_name}"
        )
        return daily_summary.select(lit(log_name).alias("log_name"), "*")

    log_names = ("collected_events", "predictions_log")
    return union_all(
        run_concurrently(spark, *(partial(archive_table, name) for name in log_names))
    )


def item_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the event log into historical item stats and return totals and conversion rates."""
    stats = ItemStats(spark, new_scratch_path(spark, "item-stats"))
    stats.add_history(read_table(spark, data_dir, "history_sessions"))
    for load_id, load_df in split_log_into_loads(spark, data_dir).items():
        stats.add_load(load_df, load_id)
    return stats.read().select(
        "aid",
        "total_clicks",
        "total_carts",
        "total_orders",
        "click_to_cart_rate",
        "click_to_order_rate",
        "cart_to_order_rate",
    )


def online_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each logged cart or order item was in the session's preceding prediction."""
    return _load_online_hits(spark, data_dir).drop("created_at")


def hit_rate_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's hourly online hit rate for carts and orders."""
    return monitoring.hit_rate_by_model(_load_online_hits(spark, data_dir))


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's summary metrics."""
    return monitoring.dashboard_overview(
        _read_event_log(spark, data_dir), _read_prediction_log(spark, data_dir)
    )


def model_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prediction count and average latency of each recommendation model."""
    return monitoring.model_usage(_read_prediction_log(spark, data_dir))


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 logged predictions."""
    return monitoring.get_latest_rows(
        _read_prediction_log(spark, data_dir), ["created_at", "id"], 100
    )


def prediction_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and peak predictions per second for each minute that had predictions."""
    return monitoring.prediction_throughput(_read_prediction_log(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail latency of each model."""
    return monitoring.latency_percentiles(_read_prediction_log(spark, data_dir))


def coverage_and_popularity_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's catalogue coverage and popularity bias."""
    return monitoring.coverage_and_popularity_bias(
        _read_prediction_log(spark, data_dir), _read_event_log(spark, data_dir)
    )


def list_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's intra-list diversity from cosine distances between item embeddings."""
    predictions = read_repartitioned_table(spark, data_dir, "predictions_log")
    return monitoring.list_diversity(
        predictions, read_table(spark, data_dir, "item_vectors")
    )
