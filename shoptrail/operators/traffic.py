"""Time-windowed traffic metrics and anomaly detection over stored events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sqrt,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
    zeroifnull,
)

from shoptrail.execution import materialize
from shoptrail.functions.arithmetic import floor_div
from shoptrail.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    period_index,
    period_start,
    seconds_between,
    add_milliseconds,
)
from shoptrail.operators.popularity import counts_by_type

# Sessions with more events than this in one clock minute are classified as bots.
BOT_EVENTS_PER_MINUTE = 50

# HyperLogLog sketches use 2**12 registers, for a relative standard error of about 1.6%.
SKETCH_BITS = 12


def hourly_stats(
    events: DataFrame, *extra_aggs: Column, window_ms: int = HOUR_MS
) -> DataFrame:
    """Compute total and per-``type`` counts, plus ``extra_aggs``, per ``event_time`` window."""
    window_start = period_start(col("event_time"), window_ms)
    return (
        events.dropna(subset="event_time")
        .groupBy(
            window_start.alias("window_start"),
            add_milliseconds(window_start, window_ms).alias("window_end"),
        )
        .agg(count("*").alias("total_events"), *counts_by_type("total"), *extra_aggs)
    )


def hourly_log_stats(event_log: DataFrame) -> DataFrame:
    """Compute :func:`hourly_stats` for the event log by server time, with exact distinct counts."""
    return hourly_stats(
        event_log.withColumnsRenamed(
            {"created_at": "event_time", "event_type": "type"}
        ),
        count_distinct("session_id").alias("unique_sessions"),
        count_distinct("aid").alias("unique_items"),
    )


def filter_latest_hours(event_log: DataFrame, num_hours: int) -> DataFrame:
    """Filter the log to the latest ``num_hours`` non-empty hours, using predicate pushdown."""
    hour_start = unix_micros(period_start(col("created_at"), HOUR_MS)).alias("start")
    latest_hours = (
        event_log.select(hour_start).distinct().orderBy(desc("start")).limit(num_hours)
    )
    cutoff_micros = min((row.start for row in latest_hours.collect()), default=0)
    return event_log.filter(col("created_at") >= timestamp_micros(lit(cutoff_micros)))


def approximate_reach_rollup(event_log: DataFrame) -> DataFrame:
    """Estimate distinct sessions and items per hour, per day and overall.

    The log is scanned once to build hourly HyperLogLog sketches, which are then merged for the
    daily and overall estimates.
    """
    hourly_sketches = event_log.groupBy(
        period_start(col("created_at"), HOUR_MS).alias("hour")
    ).agg(
        count("*").alias("events"),
        hll_sketch_agg("session_id", SKETCH_BITS).alias("sessions"),
        hll_sketch_agg("aid", SKETCH_BITS).alias("items"),
    )
    day = period_start(col("hour"), DAY_MS)
    period_by_grain = create_map(
        lit("hour"), "hour", lit("day"), day, lit("all"), lit(None)
    )
    return (
        hourly_sketches.select("*", explode(period_by_grain).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.min(coalesce("period", day)).alias("period_start"),
            F.sum("events").alias("total_events"),
            hll_sketch_estimate(hll_union_agg("sessions")).alias("unique_sessions"),
            hll_sketch_estimate(hll_union_agg("items")).alias("unique_items"),
        )
        .drop("period")
    )


def detect_traffic_spikes(
    event_log: DataFrame, baseline_minutes: int = 60, z_threshold: int = 3
) -> DataFrame:
    """Return minutes with traffic over ``z_threshold`` standard deviations above the trailing mean.

    Minutes are partitioned into blocks, each with a copy of the previous block for its baseline.
    Minutes without events add nothing to the sums and need no rows. The comparison uses integer
    arithmetic, so rounding errors never flag a minute that is exactly on the threshold.
    """
    minute = col("minute")
    event_count = col("count").cast("decimal(15,0)")
    minute_counts = event_log.groupBy(
        period_index(col("created_at"), MINUTE_MS).alias("minute")
    ).count()
    first_minute = event_log.agg(period_index(F.min("created_at"), MINUTE_MS)).scalar()

    block_index = floor_div(minute, baseline_minutes)
    baseline_window = (
        Window.partitionBy("block")
        .orderBy("minute")
        .rangeBetween(-baseline_minutes, -1)
    )
    baseline_sum = col("total")
    sum_of_squares = col("squares")
    scaled_deviation = event_count * baseline_minutes - baseline_sum
    scaled_variance = sum_of_squares * baseline_minutes - baseline_sum * baseline_sum
    return (
        minute_counts.withColumn("block", explode(array(block_index, block_index + 1)))
        .withColumns(
            {
                "total": zeroifnull(F.sum(event_count).over(baseline_window)),
                "squares": zeroifnull(
                    F.sum(event_count * event_count).over(baseline_window)
                ),
            }
        )
        .filter(
            (col("block") == block_index) & (minute >= first_minute + baseline_minutes)
        )
        .filter(
            (scaled_deviation > 0)
            & (scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2)
        )
        .select(
            timestamp_millis(minute * MINUTE_MS).alias("minute_start"),
            col("count").alias("total_events"),
            (baseline_sum.cast("double") / baseline_minutes).alias("baseline_mean"),
            (sqrt(scaled_variance.cast("double")) / baseline_minutes).alias(
                "baseline_std"
            ),
        )
    )


def detect_session_duration_outliers(
    event_log: DataFrame,
    max_duration_ms: int = DAY_MS,
    min_duration_ms: int = SECOND_MS,
) -> DataFrame:
    """Return sessions above the maximum duration and multi-event sessions below the minimum."""
    start = col("started_at")
    end = col("ended_at")
    session_length = col("session_length")
    anomaly_type = when(
        end > add_milliseconds(start, max_duration_ms), "LONG_SESSION"
    ).when(
        (session_length > 1) & (end < add_milliseconds(start, min_duration_ms)),
        "SHORT_SESSION",
    )
    return (
        event_log.groupBy("session_id")
        .agg(
            count("*").alias("session_length"),
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
        )
        .select(
            "session_id",
            anomaly_type.alias("anomaly_type"),
            session_length,
            start,
            seconds_between(start, end).alias("duration_s"),
        )
        .dropna(subset="anomaly_type")
    )


def remove_bot_sessions(
    event_log: DataFrame, max_events_per_minute: int = BOT_EVENTS_PER_MINUTE
) -> DataFrame:
    """Drop all events of sessions that exceed the rate limit in any clock minute."""
    minute_counts = event_log.groupBy(
        "session_id", period_index(col("created_at"), MINUTE_MS)
    ).count()
    bot_sessions = (
        minute_counts.filter(col("count") > max_events_per_minute)
        .select("session_id")
        .distinct()
    )
    return event_log.join(materialize(bot_sessions, "bots"), "session_id", "left_anti")
