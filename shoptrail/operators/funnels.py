"""Session summaries, shopper segments and conversion funnels, all independent of event order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_min,
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    when,
)

from shoptrail.functions.arithmetic import percent_of_total, safe_divide
from shoptrail.functions.clock import seconds_between_ts
from shoptrail.functions.lists import count_of_type, length
from shoptrail.schemas import CARTS, CLICKS, EVENT_TYPES, ORDERS

_COUNT_COLUMNS = ("session_length", *(f"n_{event_type}" for event_type in EVENT_TYPES))


def _compute_row_activity(sessions: DataFrame) -> DataFrame:
    events = col("events")
    return sessions.select(
        "session",
        length(events).alias("session_length"),
        *(
            count_of_type(events, event_type).alias(f"n_{event_type}")
            for event_type in EVENT_TYPES
        ),
        length(array_compact(array_distinct(events["aid"]))).alias("n_items"),
        array_min(events["ts"]).alias("first_ts"),
        array_max(events["ts"]).alias("last_ts"),
    )


def classify_sessions(activity: DataFrame) -> DataFrame:
    """Add ``session_type``: buyer (any order), cart abandoner (cart, no order) or browse only."""
    session_type = (
        when(col("n_orders") > 0, "buyer")
        .when(col("n_carts") > 0, "cart_abandoner")
        .otherwise("browse_only")
    )
    return activity.withColumn("session_type", session_type)


def summarize_sessions(sessions: DataFrame) -> DataFrame:
    """Compute length, counts by type, distinct items, duration and type per non-empty session."""
    duration = seconds_between_ts(col("first_ts"), col("last_ts"))
    activity = _compute_row_activity(sessions).filter(col("session_length") > 0)
    return classify_sessions(
        activity.select(
            "session", *_COUNT_COLUMNS, "n_items", duration.alias("duration_s")
        )
    )


def aggregate_session_activity(sessions: DataFrame) -> DataFrame:
    """Aggregate counts per session id, for exports in which a session may span multiple rows.

    Each row is reduced to its counts first, so events are never shuffled.
    """
    return (
        _compute_row_activity(sessions)
        .groupBy("session")
        .agg(
            F.count("*").alias("lines"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            seconds_between_ts(F.min("first_ts"), F.max("last_ts")).alias("duration_s"),
        )
    )


def session_segments(activity: DataFrame) -> DataFrame:
    """Compute the count, mean length, mean duration and percent of total for each session type."""
    return (
        classify_sessions(activity.filter(col("session_length") > 0))
        .groupBy("session_type")
        .agg(
            F.count("*").alias("count"),
            avg("session_length").alias("avg_length"),
            avg("duration_s").alias("avg_duration_sec"),
        )
        .withColumn("pct_of_total", percent_of_total("count"))
    )


def conversion_rates(
    clicks_col: str, carts_col: str, orders_col: str
) -> dict[str, Column]:
    """Compute funnel conversion rates. Stages are counted independently, so rates may exceed 1."""
    return {
        "click_to_cart_rate": safe_divide(carts_col, clicks_col),
        "cart_to_order_rate": safe_divide(orders_col, carts_col),
        "click_to_order_rate": safe_divide(orders_col, clicks_col),
    }


def _aggregate_funnel(
    activity: DataFrame, total: Column, first_stage: str
) -> DataFrame:
    stages = [f"sessions_with_{event_type}" for event_type in EVENT_TYPES]
    stage_counts = (
        count_if(col(name) > 0) for name in (first_stage, "n_carts", "n_orders")
    )
    agg_exprs = (count.alias(stage) for count, stage in zip(stage_counts, stages))
    funnel = activity.agg(total.alias("total_sessions"), *agg_exprs)
    return funnel.withColumns(conversion_rates(*stages))


def session_funnel(activity: DataFrame) -> DataFrame:
    """Return a single-row funnel counting non-empty sessions, in total and per event type."""
    return _aggregate_funnel(activity, count_if(col("session_length") > 0), "n_clicks")


def visit_funnel(activity: DataFrame) -> DataFrame:
    """Like :func:`session_funnel`, but count each export row as a visit in the total.

    Any event qualifies a session for the first stage.
    """
    return _aggregate_funnel(
        activity, coalesce(F.sum("lines"), lit(0)), "session_length"
    )


def item_funnel(events: DataFrame) -> DataFrame:
    """Return a single-row funnel of (session, item) pairs clicked, also carted and also ordered."""
    clicked = col(CLICKS)
    carted = col(CARTS)
    ordered = col(ORDERS)
    return (
        events.filter(col("aid").isNotNull())
        .groupBy("session", "aid")
        .agg(
            *(
                bool_or(col("type") == event_type).alias(event_type)
                for event_type in EVENT_TYPES
            )
        )
        .agg(
            count_if(clicked).alias("items_clicked"),
            count_if(clicked & carted).alias("items_clicked_then_carted"),
            count_if(clicked & carted & ordered).alias("items_clicked_carted_ordered"),
        )
    )
