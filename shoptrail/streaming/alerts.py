"""Streaming anomaly detectors that write to ``anomaly_logs``. Each also runs in batch mode."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lag,
    lit,
    sequence,
    struct,
    to_json,
)
from pyspark.sql.streaming import StreamingQuery

from shoptrail.execution import materialize
from shoptrail.functions.arithmetic import floor_div
from shoptrail.functions.clock import MINUTE_MS
from shoptrail.operators.monitoring import get_latest_rows
from shoptrail.operators.ordering import top_k, union_all
from shoptrail.operators.time_slices import SLICE_ROWS
from shoptrail.operators.traffic import BOT_EVENTS_PER_MINUTE
from shoptrail.operators.visits import VISIT_KEYS, number_events
from shoptrail.schemas import CARTS, CLICKS
from shoptrail.sources.messages import valid_events
from shoptrail.sources.versioned import MergedTable
from shoptrail.streaming.runtime import QueryGroup, StreamHome
from shoptrail.streaming.sessions import VisitJob, is_in_last_n_events
from shoptrail.streaming.windows import group_by_window

BOT_TRAFFIC = "BOT_TRAFFIC"
LARGE_CART = "LARGE_CART"
CLICK_FRAUD = "CLICK_FRAUD"
ANOMALY_TYPES = (BOT_TRAFFIC, LARGE_CART, CLICK_FRAUD)

MAX_CART_ITEMS = 50
FRAUD_CLICKS = 5

ANOMALY_LOGS_TABLE = "anomaly_logs"

_OPTIONAL_COLUMNS = {"msg_id": "long", "aid": "long", "details": "string"}
_ALERT_SCHEMA = (
    "session_id BIGINT, detected_at TIMESTAMP, msg_id BIGINT, aid BIGINT, details STRING, "
    "anomaly_type STRING"
)


def bot_alerts(events: DataFrame, limit: int = BOT_EVENTS_PER_MINUTE) -> DataFrame:
    """Return an alert for each session and one-minute window with more than ``limit`` events."""
    return (
        group_by_window(events, MINUTE_MS, "session_id")
        .agg(count("*").alias("event_count_per_min"))
        .filter(col("event_count_per_min") > limit)
        .select(
            "session_id",
            lit(BOT_TRAFFIC).alias("anomaly_type"),
            to_json(struct("event_count_per_min")).alias("details"),
            col("window.start").alias("detected_at"),
        )
    )


def _events_to_alerts(events: DataFrame, anomaly_type: str) -> DataFrame:
    return events.filter("is_new").select(
        "msg_id",
        "session_id",
        "aid",
        lit(anomaly_type).alias("anomaly_type"),
        col("arrived_at").alias("detected_at"),
    )


def _first_cart_items(numbered_events: DataFrame, n: int) -> DataFrame:
    """Return the first add-to-cart event for each of a visit's first ``n`` distinct cart items.

    ``item_no`` ranks the items in the order they were added.
    """
    cart_events = numbered_events.filter(col("type") == CARTS)
    first_additions = top_k(cart_events, [*VISIT_KEYS, "aid"], ["position"], 1).drop(
        "rank"
    )
    return top_k(first_additions, VISIT_KEYS, ["position"], n, rank="item_no")


def large_cart_alerts(
    numbered_events: DataFrame, limit: int = MAX_CART_ITEMS
) -> DataFrame:
    """Return an alert for the event where a visit's cart first exceeds ``limit`` distinct items."""
    first_over_limit = _first_cart_items(numbered_events, limit + 1).filter(
        col("item_no") > limit
    )
    return _events_to_alerts(first_over_limit, LARGE_CART)


def click_fraud_alerts(
    numbered_events: DataFrame, clicks: int = FRAUD_CLICKS, block: int = SLICE_ROWS
) -> DataFrame:
    """Return an alert for each event where consecutive clicks on an item reach exactly ``clicks``.

    Detection needs only a short lookback, so visits are partitioned into blocks by position, with
    the tail of each block replicated into the next.
    """
    position = col("position")
    source_block = floor_div(position, block)
    last_block = floor_div(position + clicks, block)
    item_window = Window.partitionBy(*VISIT_KEYS, "aid", "block").orderBy("position")
    meets_threshold, exceeds_threshold = (
        lag(position, offset).over(item_window).eqNullSafe(position - offset)
        for offset in (clicks - 1, clicks)
    )
    triggering_events = (
        numbered_events.filter(col("type") == CLICKS)
        .withColumn("block", explode(sequence(source_block, last_block)))
        .withColumn("completes_run", meets_threshold & ~exceeds_threshold)
        .filter(col("completes_run") & (col("block") == source_block))
    )
    return _events_to_alerts(triggering_events, CLICK_FRAUD)


def detect_anomalies(events: DataFrame) -> DataFrame:
    """Run all three detectors on a batch DataFrame of events and return their alerts."""
    events = materialize(events, "valid-events")
    numbered_events = materialize(number_events(events), "numbered-events")
    return union_all(
        [
            bot_alerts(events),
            large_cart_alerts(numbered_events),
            click_fraud_alerts(numbered_events),
        ]
    )


def alert_feed(alerts: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest alerts for the dashboard, with a 1-based ``recency`` rank."""
    sort_columns = ["detected_at", "anomaly_type", "session_id", "msg_id"]
    return get_latest_rows(alerts.select(*sort_columns, "details"), sort_columns, limit)


def _alert_partition(home: StreamHome, anomaly_type: str) -> MergedTable:
    """Return a detector's alert partition. Each detector has its own to avoid write conflicts."""
    name = f"{ANOMALY_LOGS_TABLE}/anomaly_type={anomaly_type}"
    return home.upserts(name, "session_id", "detected_at", "msg_id")


def _write_alerts(
    home: StreamHome, anomaly_type: str, alerts: DataFrame, batch_id: int
) -> None:
    null_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in _OPTIONAL_COLUMNS.items()
        if name not in alerts.columns
    }
    rows = alerts.withColumns(null_columns).select(
        "session_id", "detected_at", *_OPTIONAL_COLUMNS
    )
    written_alerts = _alert_partition(home, anomaly_type).write(rows, batch_id)
    home.mirror(
        written_alerts.withColumn("anomaly_type", lit(anomaly_type)),
        ANOMALY_LOGS_TABLE,
        batch_id,
    )


def start_bot_alerts(
    messages: DataFrame,
    home: StreamHome,
    limit: int = BOT_EVENTS_PER_MINUTE,
    title: str | None = None,
) -> StreamingQuery:
    """Start the bot detector, which updates its alerts as event counts increase."""
    alerts = bot_alerts(valid_events(messages), limit)
    return home.start(
        "bot-alerts", alerts, partial(_write_alerts, home, BOT_TRAFFIC), "update", title
    )


def start_large_cart_alerts(
    messages: DataFrame, home: StreamHome, limit: int = MAX_CART_ITEMS
) -> StreamingQuery:
    """Start the large-cart detector. State holds at most ``limit + 2`` events per open visit."""

    def emit(numbered_events: DataFrame, batch_id: int) -> None:
        _write_alerts(
            home, LARGE_CART, large_cart_alerts(numbered_events, limit), batch_id
        )

    def select_state(numbered_events: DataFrame) -> DataFrame:
        cart_items = _first_cart_items(numbered_events, limit + 1).drop("item_no")
        return cart_items.filter(~is_in_last_n_events(1)).unionByName(
            numbered_events.filter(is_in_last_n_events(1))
        )

    job = VisitJob("large-cart", emit, select_state)
    return job.start(valid_events(messages).drop("ts"), home)


def start_click_fraud_alerts(
    messages: DataFrame, home: StreamHome, clicks: int = FRAUD_CLICKS
) -> StreamingQuery:
    """Start the click-fraud detector. State holds the last ``clicks`` events per open visit."""

    def emit(numbered_events: DataFrame, batch_id: int) -> None:
        _write_alerts(
            home, CLICK_FRAUD, click_fraud_alerts(numbered_events, clicks), batch_id
        )

    job = VisitJob(
        "click-fraud", emit, lambda df: df.filter(is_in_last_n_events(clicks))
    )
    return job.start(valid_events(messages).drop("ts"), home)


def start_all_alerts(messages: DataFrame, home: StreamHome) -> QueryGroup:
    """Start the bot, large-cart and click-fraud detectors as one query group."""
    detectors = (start_bot_alerts, start_large_cart_alerts, start_click_fraud_alerts)
    return QueryGroup([start(messages, home) for start in detectors])


def read_alerts(
    spark: SparkSession, home: StreamHome, anomaly_type: str | None = None
) -> DataFrame:
    """Read the latest revision of each alert, optionally filtered by ``anomaly_type``.

    Detectors that have not committed a micro-batch yet are skipped.
    """
    alert_dfs = [spark.read.schema(_ALERT_SCHEMA).parquet()]
    for alert_type in ANOMALY_TYPES if anomaly_type is None else [anomaly_type]:
        partition = _alert_partition(home, alert_type)
        if (step := partition.last_step(spark)) >= 0:
            alert_dfs.append(
                partition.read(spark, step).withColumn("anomaly_type", lit(alert_type))
            )
    return union_all(alert_dfs)


def latest_alerts(spark: SparkSession, home: str, limit: int = 50) -> DataFrame:
    """Read the dashboard's alert feed from the workspace at ``home``."""
    return alert_feed(read_alerts(spark, StreamHome(home)), limit)
