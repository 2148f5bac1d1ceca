"""Conversions between nested sessions and flat events.

Flat events have the columns ``session, seq, aid, ts, type``. ``seq`` is the array index or log id
and breaks ties between events with the same ``ts``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    col,
    count,
    desc,
    desc_nulls_last,
    inline,
    posexplode,
    struct,
)

from shoptrail.functions.clock import resolve_event_ts, event_time
from shoptrail.functions.lists import collect_in_order, complete_events, sort_by_time
from shoptrail.operators.ordering import top_k
from shoptrail.schemas import BUY_TYPES, EVENT_FIELDS

TAIL_EVENTS = 30


def flatten_events(
    sessions: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Explode sessions into one row per event, values unchanged. Empty sessions are dropped.

    Spark reads every nested field of an exploded array, so pass only the ``fields`` you need.
    """
    pruned_events = arrays_zip(*(col("events")[name].alias(name) for name in fields))
    exploded = sessions.select(
        "session", posexplode(pruned_events).alias("seq", "event")
    )
    return exploded.select("session", col("seq").cast("long"), "event.*")


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time`` by converting ``ts`` to a timestamp."""
    return events.withColumn("event_time", event_time(col("ts")))


def filter_types(events: DataFrame, types: Sequence[str] = BUY_TYPES) -> DataFrame:
    """Keep the flat events whose type exactly matches one of ``types``."""
    return events.filter(col("type").isin(*types))


def normalize_event_log(event_log: DataFrame) -> DataFrame:
    """Convert the server event log to flat events, using log time if client time is missing."""
    return event_log.select(
        col("session_id").alias("session"),
        col("id").alias("seq"),
        "aid",
        resolve_event_ts(col("ts"), col("created_at")).alias("ts"),
        col("event_type").alias("type"),
    )


def nest_sessions(events: DataFrame, min_events: int = 2) -> DataFrame:
    """Group flat events into time-ordered sessions, dropping those shorter than ``min_events``.

    Each session is collected into one row, so remove crawlers or truncate sessions in a raw log
    first.
    """
    ordered = collect_in_order(struct("aid", "ts", "type"), "ts", "seq")
    nested = events.groupBy("session").agg(
        ordered.alias("events"), count("*").alias("size")
    )
    return nested.filter(col("size") >= min_events).drop("size")


def get_session_tail(
    events: DataFrame, n: int = TAIL_EVENTS, session: str = "session", seq: str = "seq"
) -> DataFrame:
    """Return each session's latest ``n`` flat events with a ``recency`` rank, null ``ts`` last."""
    return top_k(
        events, [session], [desc_nulls_last("ts"), desc(seq)], n, rank="recency"
    )


def build_item_histories(sessions: DataFrame) -> DataFrame:
    """Build the recommender input ``session, aids`` from complete events, oldest first."""
    aids = sort_by_time(complete_events("events"))["aid"]
    return sessions.select("session", aids.alias("aids"))


def get_time_bounds(sessions: DataFrame) -> tuple[int, int]:
    """Return the min and max ``ts`` of all complete events, or ``(0, 0)`` if there are none."""
    events = sessions.select(inline("events")).dropna()
    min_ts, max_ts = events.agg(F.min("ts"), F.max("ts")).first()
    return (0, 0) if min_ts is None else (min_ts, max_ts)


def observe_time_bounds(
    sessions: DataFrame,
) -> tuple[DataFrame, Callable[[], tuple[int, int]]]:
    """Return the observed sessions and a callable giving the same as :func:`get_time_bounds`.

    Call it only after an action has read all of the returned sessions.
    """
    observation = Observation()
    timestamps = complete_events("events")["ts"]
    min_ts = F.min(array_min(timestamps))
    max_ts = F.max(array_max(timestamps))
    observed_df = sessions.observe(
        observation, min_ts.alias("first"), max_ts.alias("last")
    )
    return observed_df, lambda: (
        observation.get["first"] or 0,
        observation.get["last"] or 0,
    )
