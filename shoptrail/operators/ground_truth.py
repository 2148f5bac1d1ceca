"""Generate ground truth labels for each event from subsequent events in its session."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    explode,
    flatten,
    get,
    greatest,
    inline_outer,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from shoptrail.execution import get_parallelism
from shoptrail.functions.lists import (
    chunks,
    complete_events,
    sort_by_time,
    filter_by_types,
)
from shoptrail.schemas import BUY_TYPES, CARTS, CLICKS, ORDERS

# Longer sessions are split into chunks of this size and repartitioned to mitigate skew.
EVENTS_PER_CHUNK = 2_000

# Spark buffers all rows exploded from one array, and each row here carries a copy of the session's
# carts and orders. Explode each chunk in batches of this size to limit memory usage.
_EVENTS_PER_BATCH = 20


def _next_clicks(clicks: Column) -> Column:
    """Return an array with the next clicked item for each event before the last click."""

    def backfill_click(click: Column, index: Column) -> Column:
        prev_event_no = coalesce(get(clicks, index - 1)["event_no"], lit(1))
        return array_repeat(click["aid"], click["event_no"] - prev_event_no)

    return flatten(transform(clicks, backfill_click))


def _last_occurrences(sorted_events: Column) -> Column:
    """Return the distinct items (``aids``) and the last event number of each (``last_nos``).

    The input must be sorted by item and event number.
    """
    last_events = F.filter(
        sorted_events,
        lambda event, i: ~event["aid"].eqNullSafe(get(sorted_events, i + 1)["aid"]),
    )
    return struct(
        last_events["aid"].alias("aids"), last_events["event_no"].alias("last_nos")
    )


def _build_session_lookahead(sessions: DataFrame) -> DataFrame:
    """Build one row per session with the lookahead data needed for labelling.

    ``steps`` pairs each event except the last with its next click. The cart and order columns hold
    the last occurrence of each item.
    """
    numbered_events = transform(
        sort_by_time(complete_events("events")),
        lambda event, index: struct(
            event["aid"].alias("aid"),
            (index + 1).alias("event_no"),
            event["ts"].alias("ts"),
            event["type"].alias("type"),
        ),
    )
    return (
        sessions.select("session", numbered_events.alias("events"))
        .select(
            "session",
            F.slice("events", 1, greatest(size("events") - 1, lit(0))).alias("event"),
            filter_by_types("events", [CLICKS]).alias(CLICKS),
            *(
                sort_array(filter_by_types("events", [buy_type])).alias(buy_type)
                for buy_type in BUY_TYPES
            ),
        )
        .select(
            "session",
            arrays_zip("event", _next_clicks(col(CLICKS)).alias("next_click")).alias(
                "steps"
            ),
            *(
                _last_occurrences(col(buy_type)).alias(buy_type)
                for buy_type in BUY_TYPES
            ),
        )
    )


def build_event_ground_truth(
    sessions: DataFrame, piece_events: int = EVENTS_PER_CHUNK
) -> DataFrame:
    """Label each event with the next click and all items carted or ordered later in its session.

    The last event of each session is excluded. The last occurrence of each carted or ordered item
    is precomputed, so the cost per event scales with the number of those items rather than the
    session length. Only sessions longer than ``piece_events`` are shuffled.
    """

    def get_later_items(event_type: str) -> Column:
        aids = col(event_type)["aids"]
        last_event_nos = col(event_type)["last_nos"]
        return F.filter(
            aids, lambda _, i: get(last_event_nos, i) > col("event.event_no")
        )

    is_long = size("events") > piece_events
    chunked_sessions = (
        _build_session_lookahead(sessions.filter(is_long))
        .withColumn("steps", explode(chunks(col("steps"), piece_events)))
        .repartition(get_parallelism(sessions.sparkSession))
        .withColumn("steps", explode(chunks(col("steps"), _EVENTS_PER_BATCH)))
    )
    return (
        chunked_sessions.unionByName(
            _build_session_lookahead(sessions.filter(~is_long))
        )
        .select("session", *BUY_TYPES, inline_outer("steps"))
        .dropna(subset="event")
        .select(
            "session",
            col("event.event_no").cast("long").alias("event_no"),
            "event.aid",
            "event.ts",
            "next_click",
            get_later_items(CARTS).alias("later_carts"),
            get_later_items(ORDERS).alias("later_orders"),
        )
    )
