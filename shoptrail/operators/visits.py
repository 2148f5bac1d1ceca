"""Sessionization: split a session into visits at inactivity gaps longer than the TTL.

To avoid skew, no window function runs over all events of a session, since one crawler can account
for much of a log. Events are grouped into time slices no longer than the TTL, so a visit can only
start at a slice's first event, and per-session windows sort just one summary row per slice.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    dense_rank,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    struct,
    timestamp_millis,
    unix_micros,
    when,
    zeroifnull,
)

from shoptrail.functions.arithmetic import floor_div
from shoptrail.functions.clock import (
    DAY_MS,
    MICROS_PER_MS,
    MINUTE_MS,
    period_index,
    add_milliseconds,
)
from shoptrail.functions.lists import collect_in_order, length, empty_event_list
from shoptrail.operators.ordering import union_all
from shoptrail.operators.time_slices import SLICE_ROWS, make_slice_key, with_time_slices

SESSION_TTL_MS = 30 * MINUTE_MS

VISIT_KEYS = ("session_id", "started_at")

_MIN_TIMESTAMP = -(2**63)
_MINUTES_PER_DAY = DAY_MS // MINUTE_MS


def _with_visit_start(slices: DataFrame, ttl_ms: int) -> DataFrame:
    """Add ``started_at`` and ``previous_at`` to slices that have ``first_at`` and ``last_at``."""
    session_window = Window.partitionBy("session_id").orderBy("slice")
    prev_slice_end = lag("last_at").over(session_window)
    previous_at = when(
        col("first_at") <= add_milliseconds(prev_slice_end, ttl_ms), prev_slice_end
    )
    new_visit_start = when(col("previous_at").isNull(), col("first_at"))
    started_at = F.max(new_visit_start).over(
        session_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return slices.withColumn("previous_at", previous_at).withColumn(
        "started_at", started_at
    )


def _slice_event_log(event_log: DataFrame, ttl_ms: int) -> tuple[DataFrame, DataFrame]:
    """Return the log with a ``slice`` column, and a summary mapping each slice to its visit."""
    sliced_events = event_log.withColumn(
        "slice", period_index(col("created_at"), ttl_ms)
    )
    slices = sliced_events.groupBy("session_id", "slice").agg(
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
    )
    return sliced_events, _with_visit_start(slices, ttl_ms)


def sessionize_event_log(
    event_log: DataFrame, ttl_ms: int = SESSION_TTL_MS
) -> DataFrame:
    """Return one row per visit with its number, start, end, event count and distinct item count."""
    sliced_events, slices = _slice_event_log(event_log, ttl_ms)
    visit_no = dense_rank().over(Window.partitionBy("session_id").orderBy("started_at"))
    return (
        sliced_events.groupBy("session_id", "slice", "aid")
        .count()
        .join(
            slices.withColumn("visit_no", visit_no.cast("long")),
            ["session_id", "slice"],
        )
        .groupBy("session_id", "visit_no", "started_at")
        .agg(
            F.max("last_at").alias("ended_at"),
            F.sum("count").alias("session_length"),
            count_distinct("aid").alias("n_items"),
        )
    )


def count_active_sessions(
    event_log: DataFrame, as_of: Column | None = None, ttl_ms: int = SESSION_TTL_MS
) -> DataFrame:
    """Return one row counting unexpired sessions at ``as_of`` (default: the latest event time)."""
    if as_of is None:
        as_of = event_log.agg(F.max("created_at")).scalar()
    recent_events = event_log.filter(
        col("created_at").between(add_milliseconds(as_of, -ttl_ms), as_of)
    )
    return recent_events.agg(count_distinct("session_id").alias("active_sessions"))


def _split_intervals_by_day(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Return the ``first`` and ``last`` minute boundary within each interval for each ``day``."""
    first_minute = -floor_div(-unix_micros(start), MINUTE_MS * MICROS_PER_MS)
    intervals = df.select(
        first_minute.alias("first"), period_index(end, MINUTE_MS).alias("last")
    )
    days = sequence(
        *(floor_div(col(name), _MINUTES_PER_DAY) for name in intervals.columns)
    )
    day_start = col("day") * _MINUTES_PER_DAY
    return (
        intervals.filter(col("first") <= col("last"))
        .withColumn("day", explode(days))
        .select(
            "day",
            greatest("first", day_start).alias("first"),
            least("last", day_start + _MINUTES_PER_DAY - 1).alias("last"),
        )
    )


def count_active_sessions_per_minute(
    event_log: DataFrame, ttl_ms: int = SESSION_TTL_MS
) -> DataFrame:
    """Return the exact number of unexpired sessions at each minute boundary the log spans.

    A session's visits never overlap, even when extended by the TTL, so the distinct count is a
    running sum of +1 at each visit start and -1 at each expiry. Visits are split at midnight so
    that the running sum can be partitioned by day.
    """
    _, slices = _slice_event_log(event_log, ttl_ms)
    visits = slices.groupBy(*VISIT_KEYS).agg(
        add_milliseconds(F.max("last_at"), ttl_ms).alias("expires_at")
    )
    active_intervals = _split_intervals_by_day(
        visits, col("started_at"), col("expires_at")
    )
    deltas = active_intervals.selectExpr(
        "day", "stack(2, first, 1, last + 1, -1) AS (minute, change)"
    )
    time_spine = _split_intervals_by_day(
        event_log, F.min("created_at"), F.max("created_at")
    ).select(
        "day",
        explode(sequence("first", "last")).alias("minute"),
        lit(0).alias("change"),
        lit(True).alias("reported"),
    )
    return (
        union_all([deltas, time_spine])
        .groupBy("day", "minute")
        .agg(F.sum("change").alias("change"), F.max("reported").alias("reported"))
        .withColumn(
            "active", F.sum("change").over(Window.partitionBy("day").orderBy("minute"))
        )
        .filter("reported")
        .select(
            timestamp_millis(col("minute") * MINUTE_MS).alias("as_of"),
            col("active").alias("active_sessions"),
        )
    )


def _compute_slice_offsets(
    sliced_events: DataFrame, conditions: Mapping[str, Column], ttl_ms: int
) -> DataFrame:
    """Return each slice's visit, with every counter's offset within the visit and visit total.

    A session's carried-over rows form one slice, summarized from their existing counter values.
    """
    slices = sliced_events.groupBy("session_id", "slice").agg(
        F.min(coalesce("started_at", "arrived_at")).alias("first_at"),
        F.max("arrived_at").alias("last_at"),
        *(
            coalesce(F.max(name), count_if(condition)).alias(name)
            for name, condition in conditions.items()
        ),
    )
    visit_window = Window.partitionBy(*VISIT_KEYS).orderBy("slice")
    preceding_window = visit_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = visit_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_start = F.max("started_at").over(Window.partitionBy("session_id"))
    return _with_visit_start(slices, ttl_ms).select(
        *VISIT_KEYS,
        "slice",
        "previous_at",
        add_milliseconds(F.max("last_at").over(full_window), ttl_ms).alias(
            "expires_at"
        ),
        (col("started_at") == latest_start).alias("is_latest_visit"),
        *(
            F.sum(name).over(preceding_window).alias(f"earlier_{name}")
            for name in conditions
        ),
        *(F.sum(name).over(full_window).alias(f"last_{name}") for name in conditions),
    )


def number_events(
    events: DataFrame,
    carried: DataFrame | None = None,
    counters: Mapping[str, Column] | None = None,
    ttl_ms: int = SESSION_TTL_MS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Assign events to visits per ``session_id`` and number them by ``arrived_at, msg_id``.

    Adds the following columns:

    * the visit's ``started_at``, ``expires_at`` and ``is_latest_visit``;
    * the 1-based ``position`` in the visit, and ``previous_at``, the previous event's timestamp;
    * for each of ``counters``, a running count of the visit's events that match its condition;
    * ``last_position`` and ``last_<counter>``, the values at the visit's last event.

    ``carried`` holds rows returned by a previous call and must include the last event of every
    open visit. Numbering resumes from these rows, which are also returned with ``is_new`` false.
    """
    conditions = {"position": lit(True), **(counters or {})}
    null_cols = {name: lit(None).cast("long") for name in conditions}
    null_cols["started_at"] = lit(None).cast("timestamp")
    sliced_events = with_time_slices(
        events, "session_id", "arrived_at", col("msg_id"), ttl_ms, slice_rows
    )
    all_events = sliced_events.withColumns(null_cols)
    if carried is not None:
        carried = carried.withColumn("slice", make_slice_key(_MIN_TIMESTAMP))
        all_events = all_events.union(carried.select(all_events.columns))

    slice_window = Window.partitionBy("session_id", "slice").orderBy(
        "arrived_at", "msg_id"
    )
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    running_counts = {
        name: coalesce(
            name,
            zeroifnull(f"earlier_{name}") + count_if(condition).over(running_window),
        )
        for name, condition in conditions.items()
    }
    is_new = col("slice.start") != _MIN_TIMESTAMP
    previous_at = when(
        is_new, coalesce(lag("arrived_at").over(slice_window), "previous_at")
    )
    return (
        all_events.drop("started_at")
        .join(
            _compute_slice_offsets(all_events, conditions, ttl_ms),
            ["session_id", "slice"],
        )
        .withColumns({**running_counts, "previous_at": previous_at, "is_new": is_new})
        .drop("slice", *(f"earlier_{name}" for name in conditions))
    )


def get_session_histories(
    events: DataFrame, session_ids: DataFrame, ttl_ms: int = SESSION_TTL_MS
) -> DataFrame:
    """Return all events of the latest visit for each given ``session_id``.

    Unknown sessions get empty arrays. Earlier visits are filtered out before events are collected.
    """
    ordered_events = collect_in_order(
        struct("aid", "ts", "type"), "arrived_at", "msg_id"
    )
    latest_visits = (
        number_events(events, ttl_ms=ttl_ms)
        .filter("is_latest_visit")
        .groupBy("session_id")
        .agg(ordered_events.alias("events"))
    )
    return (
        session_ids.select("session_id")
        .dropna()
        .distinct()
        .join(latest_visits, "session_id", "left")
        .withColumn("events", coalesce("events", empty_event_list()))
        .withColumns({"aids": col("events.aid"), "session_length": length("events")})
    )
