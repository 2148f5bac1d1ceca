"""Purchase metrics: time to purchase, cart abandonment and repeat purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    size,
    try_divide,
    when,
)

from shoptrail.functions.clock import seconds_between_ts
from shoptrail.functions.lists import complete_events, items_of_types, length_band
from shoptrail.operators.events import filter_types, flatten_events
from shoptrail.schemas import CARTS, CLICKS, EVENT_TYPES, ORDERS


def _filter_sessions_with_type(sessions: DataFrame, event_type: str) -> DataFrame:
    return sessions.filter(array_contains("events.type", event_type))


def time_to_purchase(sessions: DataFrame) -> DataFrame:
    """Compute the time from first click to first subsequent order per session and item.

    Also reports the click count and whether the item was carted within that interval.
    """
    ts, event_type = col("ts"), col("type")
    first_click_ts = col("first_click_ts")
    order_ts = col("order_ts")
    item_window = Window.partitionBy("session", "aid")
    return (
        filter_types(
            flatten_events(_filter_sessions_with_type(sessions, ORDERS)).dropna(),
            EVENT_TYPES,
        )
        .withColumn(
            "first_click_ts", F.min(when(event_type == CLICKS, ts)).over(item_window)
        )
        .filter(ts >= first_click_ts)
        .withColumn("order_ts", F.min(when(event_type == ORDERS, ts)).over(item_window))
        .filter(ts <= order_ts)
        .groupBy("session", "aid", "first_click_ts", "order_ts")
        .agg(
            seconds_between_ts(first_click_ts, order_ts).alias("seconds_to_order"),
            count_if(event_type == CLICKS).alias("n_clicks"),
            bool_or(event_type == CARTS).alias("via_cart"),
        )
    )


def cart_abandonment(sessions: DataFrame) -> DataFrame:
    """Compute session-level and item-level cart abandonment by session length band."""
    cart_sessions = (
        _filter_sessions_with_type(sessions, CARTS)
        .select(complete_events("events").alias("events"))
        .select(
            length_band(size("events")).alias("length_band"),
            items_of_types("events", [CARTS]).alias("carted"),
            items_of_types("events", [ORDERS]).alias("ordered"),
        )
    )
    has_cart = size("carted") > 0
    return (
        cart_sessions.groupBy("length_band")
        .agg(
            count_if(has_cart).alias("cart_sessions"),
            count_if(has_cart & (size("ordered") == 0)).alias("abandoned_sessions"),
            F.sum(size("carted")).alias("carted_items"),
            F.sum(size(array_except("carted", "ordered"))).alias("abandoned_items"),
        )
        .filter(col("cart_sessions") > 0)
        .withColumns(
            {
                "session_rate": col("abandoned_sessions") / col("cart_sessions"),
                "item_rate": col("abandoned_items") / col("carted_items"),
            }
        )
    )


def repeat_purchases(sessions: DataFrame) -> DataFrame:
    """Compute the in-session repeat purchase rate and mean gap for items bought at least twice.

    Orders with the same session, item and timestamp count as a single purchase.
    """
    n_purchases = col("purchases")
    return (
        filter_types(
            flatten_events(_filter_sessions_with_type(sessions, ORDERS)).dropna(),
            [ORDERS],
        )
        .groupBy("session", "aid")
        .agg(
            count_distinct("ts").alias("purchases"),
            seconds_between_ts(F.min("ts"), F.max("ts")).alias("span_s"),
        )
        .groupBy("aid")
        .agg(
            F.sum(n_purchases).alias("purchases"),
            count("*").alias("buyers"),
            count_if(n_purchases > 1).alias("repeat_buyers"),
            (count_if(n_purchases > 1) / count("*")).alias("repeat_rate"),
            try_divide(F.sum("span_s"), F.sum(n_purchases - 1)).alias(
                "avg_repeat_gap_s"
            ),
        )
        .filter(n_purchases > 1)
    )
