"""Data profiling plans for stored sessions: lengths, temporal patterns, items and purchases."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.execution import new_scratch_path
from shoptrail.jobs.history import profile_datasets
from shoptrail.operators import events, funnels, popularity, profiles, purchases
from shoptrail.sources.parquet import read_table, table_path


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history_sessions")


def _read_session_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, data_dir, f"{name}_sessions")
        for name in ("history", "recent")
    }


def dataset_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session, item and event type counts and density for both session datasets."""
    paths = (
        table_path(data_dir, name) for name in ("history_sessions", "recent_sessions")
    )
    return profile_datasets(spark, *paths, new_scratch_path(spark, "profiles"))


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten historical sessions into one row per event, with array position and event time."""
    return events.with_event_time(events.flatten_events(_read_history(spark, data_dir)))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one feature row per non-empty historical session."""
    return funnels.summarize_sessions(_read_history(spark, data_dir))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type in the historical sessions, the recent sessions and the event log."""
    datasets = {
        name: events.flatten_events(sessions_df, ["type"])
        for name, sessions_df in _read_session_datasets(spark, data_dir).items()
    }
    datasets["collected"] = events.normalize_event_log(
        read_table(spark, data_dir, "collected_events")
    )
    return profiles.per_dataset(profiles.event_type_counts, datasets)


def session_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, spread and exact quantiles of session length for both session datasets."""
    return profiles.per_dataset(
        profiles.session_length_stats, _read_session_datasets(spark, data_dir)
    )


def session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical sessions by number of events."""
    return profiles.session_length_histogram(_read_history(spark, data_dir))


def item_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5,000 items by historical event count."""
    return popularity.item_long_tail(
        events.flatten_events(_read_history(spark, data_dir), ["aid"])
    )


def item_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all catalogue items by event count, with cumulative shares."""
    return popularity.item_pareto(
        events.flatten_events(_read_history(spark, data_dir), ["aid"])
    )


def hour_of_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical events by UTC hour of day and event type."""
    events_df = events.flatten_events(_read_history(spark, data_dir), ["ts", "type"])
    return profiles.hour_of_day_counts(events_df)


def behaviour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize session length, event timing and event type distribution over the full history."""
    return profiles.behaviour_profile(_read_history(spark, data_dir))


def weekday_bounce_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic and bounce rate by day of the week."""
    return profiles.weekday_bounce_rates(_read_history(spark, data_dir))


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time and clicks from first click to order, per session and purchased item."""
    return purchases.time_to_purchase(_read_history(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute abandonment rates for carts and carted items by session length."""
    return purchases.cart_abandonment(_read_history(spark, data_dir))


def repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items with repeat purchases."""
    return purchases.repeat_purchases(_read_history(spark, data_dir))
