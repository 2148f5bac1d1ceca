"""Descriptive statistics of a session dataset."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    posexplode_outer,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from shoptrail.functions.arithmetic import floor_div, percent, safe_divide
from shoptrail.functions.clock import day_of_week, hour_of_day, seconds_between_ts
from shoptrail.functions.lists import complete_events, count_of_type, length
from shoptrail.operators.ordering import union_all
from shoptrail.operators.popularity import counts_by_type
from shoptrail.schemas import CARTS, CLICKS, EVENT_TYPES, ORDERS

LENGTH_PERCENTILES = (50, 75, 90, 95)
MIN_LENGTH_SPREAD = 2.0


def per_dataset(
    profile_fn: Callable[[DataFrame], DataFrame], datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply ``profile_fn`` to each dataset and union the results, adding a ``dataset`` column."""
    return union_all(
        [
            profile_fn(df).select(lit(name).alias("dataset"), "*")
            for name, df in datasets.items()
        ]
    )


def dataset_stats(sessions: DataFrame) -> DataFrame:
    """Return one row with counts of sessions, distinct items and events (total and by type).

    ``density`` is the number of events per 100 cells of the session-item matrix.
    """
    projected_events = arrays_zip(
        *(col("events")[name].alias(name) for name in ("aid", "type"))
    )
    exploded = sessions.select(posexplode_outer(projected_events).alias("seq", "event"))
    count_exprs = [
        count_if(coalesce("seq", lit(0)) == 0).alias("sessions"),
        count_distinct("event.aid").alias("n_items"),
        count("seq").alias("events"),
        *counts_by_type("n", "event.type"),
    ]
    matrix_size = col("sessions").cast("double") * col("n_items")
    return exploded.agg(*count_exprs).withColumn(
        "density", safe_divide(col("events") * 100.0, matrix_size)
    )


def event_type_counts(events: DataFrame) -> DataFrame:
    """Compute the count and percentage of each raw event type, including misspellings and null."""
    counts = events.groupBy(col("type").alias("event_type")).count()
    return counts.withColumn(
        "pct", percent(col("count"), counts.agg(F.sum("count")).scalar())
    )


def _cumulative_length_counts(sessions: DataFrame) -> DataFrame:
    """Count sessions by length, with cumulative and overall totals.

    An unpartitioned window is safe because n events yield at most sqrt(2n) + 1 distinct lengths.
    """
    running_window = Window.orderBy("session_length").rowsBetween(
        Window.unboundedPreceding, 0
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        sessions.groupBy(length(col("events.ts")).alias("session_length"))
        .agg(count("*").alias("sessions"))
        .withColumns(
            {
                "up_to": F.sum("sessions").over(running_window),
                "n": F.sum("sessions").over(full_window),
            }
        )
    )


def session_length_histogram(sessions: DataFrame) -> DataFrame:
    """Return the session count and cumulative percentage for each session length."""
    cumulative_pct = percent(col("up_to"), col("n")).alias("cumulative_pct")
    return _cumulative_length_counts(sessions).select(
        "session_length", "sessions", cumulative_pct
    )


def session_length_stats(sessions: DataFrame) -> DataFrame:
    """Return session length statistics as a single row.

    The mean, sample standard deviation, range and exact nearest-index quantiles are all computed
    from the histogram to avoid sorting the sessions.
    """
    session_length = col("session_length")
    frequency = col("sessions")

    def compute_percentile(pct: int) -> Column:
        index = floor_div((col("n") - 1) * pct + 50, 100)
        return F.min(when(col("up_to") > index, session_length)).alias(f"p{pct}")

    decimal_length = session_length.cast("decimal(12,0)")
    n = F.sum(frequency)
    n_events = F.sum(decimal_length * frequency)
    sum_squares = F.sum(decimal_length * decimal_length * frequency)
    variance = try_divide(
        (n * sum_squares - n_events * n_events).cast("double"), n * (n - 1.0)
    )
    return _cumulative_length_counts(sessions).agg(
        coalesce(n, lit(0)).alias("sessions"),
        (n_events.cast("double") / n).alias("mean_length"),
        sqrt(variance).alias("std_length"),
        F.min(session_length).alias("min_length"),
        *(compute_percentile(pct) for pct in LENGTH_PERCENTILES),
        F.max(session_length).alias("max_length"),
    )


def hour_of_day_counts(events: DataFrame, zone: str = "UTC") -> DataFrame:
    """Count events by hour of day and type, with each hour's total across all types."""
    hour = hour_of_day(col("ts"), zone).alias("hour_of_day")
    counts = (
        events.dropna(subset="ts")
        .groupBy(hour, col("type").alias("event_type"))
        .count()
    )
    return counts.withColumn(
        "hour_total", F.sum("count").over(Window.partitionBy("hour_of_day"))
    )


def behaviour_profile(sessions: DataFrame) -> DataFrame:
    """Return one row with session length statistics, mean inter-event gap and event type shares.

    Shares cover known event types only. The gaps between consecutive events sum to the session
    duration, so individual gaps do not need to be computed.
    """
    events = col("events")
    timestamps = col("events.ts")
    duration_s = seconds_between_ts(array_min(timestamps), array_max(timestamps))
    n_gaps = greatest(length(array_compact(timestamps)) - 1, lit(0))
    length_stddev = stddev_pop(length(events))
    type_counts = {
        event_type: F.sum(count_of_type(events, event_type))
        for event_type in EVENT_TYPES
    }
    n_known_events = type_counts[CLICKS] + type_counts[CARTS] + type_counts[ORDERS]
    return sessions.agg(
        avg(length(events)).alias("avg_length"),
        when(length_stddev < MIN_LENGTH_SPREAD, MIN_LENGTH_SPREAD)
        .otherwise(length_stddev)
        .alias("std_length"),
        try_divide(F.sum(duration_s), F.sum(n_gaps)).alias("avg_gap_s"),
        try_divide(type_counts[CLICKS], n_known_events).alias("click_share"),
        try_divide(type_counts[CARTS], n_known_events).alias("cart_share"),
        try_divide(type_counts[ORDERS], n_known_events).alias("order_share"),
    )


def weekday_bounce_rates(sessions: DataFrame) -> DataFrame:
    """Compute events, session starts, bounces (single-event sessions) and bounce rate by weekday."""
    timestamps = sessions.select(
        sort_array(complete_events("events")["ts"]).alias("times")
    )
    events = timestamps.select(size("times").alias("size"), "times").select(
        "size", posexplode_outer("times").alias("seq", "ts")
    )
    return (
        events.filter(col("ts").isNotNull())
        .groupBy(day_of_week(col("ts")).alias("day_of_week"))
        .agg(
            count("*").alias("events"),
            count_if(col("seq") == 0).alias("sessions"),
            count_if(col("size") == 1).alias("bounces"),
        )
        .withColumn("bounce_pct", percent(col("bounces"), col("sessions")))
    )
