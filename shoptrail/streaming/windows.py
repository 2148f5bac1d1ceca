"""Tumbling-window metrics by client event time. The aggregations also work on batch DataFrames."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    window,
)
from pyspark.sql.group import GroupedData
from pyspark.sql.streaming import StreamingQuery

from shoptrail.execution import cached, materialize
from shoptrail.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    event_time,
    period_start,
    add_milliseconds,
)
from shoptrail.operators.ordering import rank_within_key, top_k
from shoptrail.operators.traffic import SKETCH_BITS
from shoptrail.schemas import EVENT_TYPES
from shoptrail.sources.messages import decode_events, valid_events
from shoptrail.streaming.runtime import ALLOWED_LATENESS_MS, StreamHome

TRENDING_WINDOW_MS = 5 * MINUTE_MS

MINUTE_STATS_TABLE = "stats_minutely"
TRENDING_ITEMS_TABLE = "trending_items"
OPEN_ITEM_COUNTS_TABLE = "open_item_counts"


def classify_arrival(width_ms: int, lateness_ms: int = ALLOWED_LATENESS_MS) -> Column:
    """Classify an event's arrival as ``early``, ``late`` or ``kept`` for its ``ts`` window."""
    window_start = period_start(event_time(col("ts")), width_ms)
    arrived_at = col("arrived_at")
    return (
        when(coalesce(arrived_at < window_start, col("ts") > 0), "early")
        .when(
            arrived_at < add_milliseconds(window_start, width_ms + lateness_ms), "kept"
        )
        .otherwise("late")
    )


def group_by_window(
    events: DataFrame, width_ms: int, *keys: str, lateness_ms: int = ALLOWED_LATENESS_MS
) -> GroupedData:
    """Group events by the tumbling ``window`` of their ``ts``, dropping early and late arrivals.

    An event is included if it arrived between its window's start and ``lateness_ms`` after its end.
    Filtering on arrival time makes the result independent of batching and prevents one client's
    clock skew from closing windows early. The watermark column stays within the event's window and
    is capped at arrival time, so the watermark evicts state without dropping additional events.
    """
    return (
        events.filter(classify_arrival(width_ms, lateness_ms) == "kept")
        .withColumn("event_time", least(event_time(col("ts")), "arrived_at"))
        .withWatermark("event_time", f"{lateness_ms} milliseconds")
        .groupBy(window("event_time", f"{width_ms} milliseconds"), *keys)
    )


def window_funnel(
    events: DataFrame, width_ms: int = MINUTE_MS, exact: bool = False
) -> DataFrame:
    """Count events, distinct sessions (total and by event type) and distinct items per window.

    Distinct counts are estimated with bounded-size HyperLogLog sketches. ``exact`` is batch-only.
    """

    def count_distinct(column: Column) -> Column:
        if exact:
            return F.count_distinct(column)
        return hll_sketch_estimate(hll_sketch_agg(column, SKETCH_BITS))

    session_id = col("session_id")
    counts = {
        "total_events": F.count("*"),
        "total_sessions": count_distinct(session_id),
        **{
            f"sessions_with_{event_type}": count_distinct(
                when(col("type") == event_type, session_id)
            )
            for event_type in EVENT_TYPES
        },
        "unique_items": count_distinct(col("aid")),
    }
    return (
        group_by_window(events, width_ms)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            *counts,
        )
    )


def latest_minute_funnel(messages: DataFrame) -> DataFrame:
    """Compute the exact funnel for only the latest minute of a stored topic."""
    minute = period_start(event_time(col("ts")), MINUTE_MS)
    on_time_events = valid_events(messages).filter(
        classify_arrival(MINUTE_MS) == "kept"
    )
    latest_minute = timestamp_micros(
        lit(on_time_events.agg(F.max(unix_micros(minute))).first()[0] or 0)
    )
    recent_events = valid_events(messages.filter(col("arrived_at") >= latest_minute))
    return window_funnel(recent_events.filter(minute == latest_minute), exact=True)


def topic_health(messages: DataFrame) -> DataFrame:
    """Compute hourly message counts by arrival status and exact lag quantiles for a stored topic.

    The invalid, early and late counts are the messages that one-minute windows drop.
    """
    lag_seconds = (unix_micros("arrived_at") - col("ts").cast("double") * 1e3) / 1e6
    classified = decode_events(messages).select(
        period_start(col("arrived_at"), HOUR_MS).alias("hour_start"),
        when(col("is_valid"), classify_arrival(MINUTE_MS))
        .otherwise("invalid")
        .alias("fate"),
        lag_seconds.alias("lag"),
    )
    classified = materialize(classified, "arrivals")
    ranked = rank_within_key(classified, "hour_start", [asc_nulls_last("lag")])
    valid_counts = classified.groupBy("hour_start").agg(F.count("lag").alias("valid"))

    def compute_percentile(percent: int) -> Column:
        return F.min(when(100 * col("rank") >= percent * col("valid"), col("lag")))

    statuses = ("invalid", "early", "late", "kept")
    return (
        ranked.join(materialize(valid_counts, "valid-counts"), "hour_start")
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("messages"),
            *(
                count_if(col("fate") == status).alias(f"n_{status}")
                for status in statuses
            ),
            *(
                compute_percentile(percent).alias(f"p{percent}_lag_s")
                for percent in (50, 99)
            ),
        )
    )


def start_live_funnel(
    messages: DataFrame, home: StreamHome, title: str | None = None
) -> StreamingQuery:
    """Start a query that upserts per-minute funnel metrics as messages arrive."""

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        written_rows = home.upserts(MINUTE_STATS_TABLE, "window_start").write(
            updates, batch_id
        )
        home.mirror(written_rows, MINUTE_STATS_TABLE, batch_id)

    return home.start(
        "live-funnel",
        window_funnel(valid_events(messages)),
        process_batch,
        "update",
        title,
    )


def read_live_funnel(spark: SparkSession, home: StreamHome) -> DataFrame:
    """Read the latest funnel metrics for each minute."""
    return home.upserts(MINUTE_STATS_TABLE, "window_start").read(spark)


def start_trending_items(
    messages: DataFrame,
    home: StreamHome,
    k: int = 10,
    width_ms: int = TRENDING_WINDOW_MS,
) -> StreamingQuery:
    """Start a query that maintains the top ``k`` items by event count for each window.

    Only counts for open windows are retained between micro-batches. A window that opens and closes
    within one micro-batch, as most do while processing a backlog, is ranked without being written
    to state. Late messages for closed windows are dropped.
    """
    count_state = home.state(OPEN_ITEM_COUNTS_TABLE)
    close_micros = unix_micros(
        add_milliseconds(col("window_start"), width_ms + ALLOWED_LATENESS_MS)
    )

    def is_window_open(counts: DataFrame) -> Column:
        max_event_micros = counts.agg(F.max("latest")).first()[0]
        return (
            lit(True) if max_event_micros is None else close_micros > max_event_micros
        )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        counts = (
            group_by_window(events, width_ms, "aid")
            .agg(
                F.count("*").alias("count"),
                F.max(unix_micros("event_time")).alias("latest"),
            )
            .select(col("window.start").alias("window_start"), "aid", "count", "latest")
        )
        previous_counts = count_state.before(events.sparkSession, batch_id)
        if previous_counts is not None:
            counts = (
                counts.filter(is_window_open(previous_counts))
                .unionByName(previous_counts)
                .groupBy("window_start", "aid")
                .agg(F.sum("count").alias("count"), F.max("latest").alias("latest"))
            )
        with cached(counts):
            count_state.write(
                counts.filter(is_window_open(counts)).hint("rebalance"), batch_id
            )
            ranked = top_k(counts, ["window_start"], [desc("count"), asc("aid")], k)
            ranked = ranked.select("window_start", "rank", "aid", "count")
            home.upserts(TRENDING_ITEMS_TABLE, "window_start").write(ranked, batch_id)

    return home.start("trending-items", valid_events(messages), process_batch)


def read_trending_items(spark: SparkSession, home: StreamHome) -> DataFrame:
    """Read the latest item ranking for each window."""
    return home.upserts(TRENDING_ITEMS_TABLE, "window_start").read(spark)
