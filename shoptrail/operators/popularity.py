"""Item popularity rankings and traffic distribution across the catalogue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, count_if, desc, lit

from shoptrail.functions.arithmetic import percent
from shoptrail.operators.events import filter_types
from shoptrail.operators.ordering import top_n_rows, with_running_totals, top_k
from shoptrail.schemas import EVENT_TYPES

ALL_TIME = "all_time"


def _popularity_order() -> list[Column]:
    return [desc("count"), asc("aid")]


def _count_items(events: DataFrame, *group_cols: str) -> DataFrame:
    return (
        events.dropna(subset=["aid", *group_cols]).groupBy(*group_cols, "aid").count()
    )


def counts_by_type(prefix: str, type_col: str = "type") -> list[Column]:
    """Build aggregate expressions counting clicks, carts and orders as ``<prefix>_<type>``."""
    return [
        count_if(col(type_col) == event_type).alias(f"{prefix}_{event_type}")
        for event_type in EVENT_TYPES
    ]


def popular_items(events: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most frequent items per observed event type, with a 1-based rank."""
    return top_k(_count_items(events, "type"), ["type"], _popularity_order(), k).select(
        lit(ALL_TIME).alias("time_scope"),
        col("type").alias("event_type"),
        "aid",
        "count",
        "rank",
    )


def filter_popular_items(
    popular_items: DataFrame, limit: int = 10, event_types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Filter a popularity table to the all-time top ``limit`` items of each given event type."""
    in_scope = (col("time_scope") == ALL_TIME) & col("event_type").isin(*event_types)
    return popular_items.filter(in_scope & (col("rank") <= limit)).select(
        "event_type", "rank", "aid", "count"
    )


def collect_popular_lists(popular_items: DataFrame, limit: int) -> dict[str, list[int]]:
    """Collect the top ``limit`` item IDs per objective to the driver, in rank order."""
    rows = sorted(
        filter_popular_items(popular_items, limit).collect(),
        key=lambda row: row["rank"],
    )
    return {
        event_type: [row.aid for row in rows if row.event_type == event_type]
        for event_type in EVENT_TYPES
    }


def item_long_tail(events: DataFrame, limit: int = 5000) -> DataFrame:
    """Return the top ``limit`` items by event count, with a 0-based rank."""
    ranked = top_n_rows(_count_items(events), _popularity_order(), limit)
    return ranked.withColumn("rank", col("rank") - 1)


def item_pareto(events: DataFrame) -> DataFrame:
    """Rank all items by event count, with cumulative percentages of items and events."""
    return with_running_totals(
        _count_items(events), _popularity_order(), "count"
    ).select(
        "aid",
        "rank",
        "count",
        col("running_total").alias("cumulative_count"),
        percent(col("rank"), col("n_rows")).alias("item_pct"),
        percent(col("running_total"), col("grand_total")).alias("event_pct"),
    )


def item_totals(events: DataFrame) -> DataFrame:
    """Count clicks, carts and orders for each item with at least one such event."""
    valid_events = filter_types(events, EVENT_TYPES).dropna(subset="aid")
    return valid_events.groupBy("aid").agg(*counts_by_type("total"))
