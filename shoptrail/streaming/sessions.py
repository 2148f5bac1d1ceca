"""Stateful streaming jobs that track each session's current visit.

A stateful function keyed by session would process all of a crawler's events in one Python call in
one task. To avoid this skew, micro-batches are numbered by
:func:`shoptrail.operators.visits.number_events`, which splits hot sessions. State is stored in a
table holding only the numbered events that the job still needs from each open visit. Each
micro-batch writes state only for its own sessions.

Events may be unordered within a micro-batch. Across micro-batches, a session's events must arrive
in ``arrived_at, msg_id`` order, as they do from a topic keyed by session, and no topic partition
may lag more than two minutes behind the others.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from shoptrail.execution import cached, run_concurrently
from shoptrail.functions.arithmetic import safe_divide
from shoptrail.functions.clock import (
    day_of_week,
    hour_of_day,
    seconds_between,
    add_milliseconds,
)
from shoptrail.functions.lists import collect_in_order
from shoptrail.models.sequence import MAX_LENGTH
from shoptrail.operators.visits import number_events
from shoptrail.schemas import CARTS, CLICKS
from shoptrail.sources.messages import encode_messages, valid_events
from shoptrail.sources.versioned import MergedTable
from shoptrail.streaming.runtime import ALLOWED_LATENESS_MS, BatchHandler, StreamHome

LIVE_SESSIONS_TABLE = "live_sessions"
ENRICHED_EVENTS_TABLE = "enriched_events"
ENRICHED_TOPIC = "processed-events"


def is_in_last_n_events(n: int) -> Column:
    """Return whether a numbered event is one of the last ``n`` in its visit."""
    return col("position") > col("last_position") - n


def _is_open_at(now_micros: Column | int, lateness_ms: int) -> Column:
    return unix_micros(add_milliseconds(col("expires_at"), lateness_ms)) >= now_micros


def _latest_arrival_times(
    revisions: DataFrame | None, events: DataFrame
) -> tuple[int, int]:
    """Return the latest arrival time before and after a micro-batch, in epoch microseconds."""
    arrival_micros = unix_micros("arrived_at")
    times = events.select(
        lit(None).cast("long").alias("before"), arrival_micros.alias("now")
    )
    if revisions is not None:
        times = times.union(revisions.select(arrival_micros, arrival_micros))
    previous_micros, now_micros = times.agg(F.max("before"), F.max("now")).first()
    return previous_micros or 0, now_micros or 0


def _latest_session_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest batch ID and visit expiry time for each session in state."""
    return revisions.groupBy("session_id").agg(
        *(F.max(name).alias(name) for name in ("batch_id", "expires_at"))
    )


def _get_revision_events(revision_keys: DataFrame, revisions: DataFrame) -> DataFrame:
    """Select the given revisions' events with a semi join; a window would skew on hot sessions."""
    return revisions.join(revision_keys, ["session_id", "batch_id"], "semi").drop(
        "batch_id"
    )


def open_visits_table(
    home: StreamHome, job_name: str, lateness_ms: int = ALLOWED_LATENESS_MS
) -> MergedTable:
    """Return a job's state table of retained events. Compaction removes closed visits."""

    def merge(revisions: DataFrame) -> DataFrame:
        now_micros = revisions.agg(unix_micros(F.max("arrived_at"))).scalar()
        return _get_revision_events(
            _latest_session_revisions(revisions).filter(
                _is_open_at(now_micros, lateness_ms)
            ),
            revisions,
        )

    return MergedTable(home.state(job_name).path, merge)


@dataclass(frozen=True)
class VisitJob:
    """A stateful streaming job over numbered events.

    ``number`` numbers a micro-batch's events, continuing from their sessions' state. ``emit``
    receives the new and retained events, with an ``is_open`` flag for visits that are still open,
    and writes the results. ``remember`` selects which events of open visits to retain in state, and
    must include each visit's last event. A visit closes once any event arrives more than
    ``lateness_ms`` after its expiry.

    Sessions without new events are neither renumbered nor rewritten. If ``sees_closing`` is set,
    ``emit`` receives their retained events once more in the micro-batch that closes them.
    """

    name: str
    emit: BatchHandler
    remember: Callable[[DataFrame], DataFrame]
    number: Callable[[DataFrame, DataFrame | None], DataFrame] = number_events
    lateness_ms: int = ALLOWED_LATENESS_MS
    sees_closing: bool = False

    def advance(self, home: StreamHome, events: DataFrame, batch_id: int) -> None:
        """Process one cached micro-batch, which must include ``msg_id, arrived_at, session_id``."""
        spark = events.sparkSession
        state = open_visits_table(home, self.name, self.lateness_ms)
        revisions = state.unmerged(spark, batch_id - 1) if batch_id else None
        previous_micros, now_micros = _latest_arrival_times(revisions, events)
        carried = (
            self._needed(revisions, events, previous_micros, now_micros)
            if batch_id
            else None
        )

        with cached(self.number(events, carried)) as df:
            is_open = col("is_latest_visit") & _is_open_at(now_micros, self.lateness_ms)
            numbered = df.withColumn("is_open", is_open)
            run_concurrently(
                spark,
                lambda: self.emit(numbered, batch_id),
                lambda: state.write(
                    self.remember(numbered.filter("is_open")), batch_id
                ),
            )

    def _needed(
        self,
        revisions: DataFrame,
        events: DataFrame,
        previous_micros: int,
        now_micros: int,
    ) -> DataFrame:
        """Return the retained events of open visits that a micro-batch continues or must close."""
        active_sessions = events.select(
            "session_id", lit(True).alias("is_active")
        ).distinct()
        visits = _latest_session_revisions(
            revisions.filter(_is_open_at(previous_micros, self.lateness_ms))
        )
        is_closing = ~_is_open_at(now_micros, self.lateness_ms) & self.sees_closing
        visits = visits.join(active_sessions, "session_id", "left")
        return _get_revision_events(
            visits.filter(col("is_active") | is_closing), revisions
        )

    def start(self, events: DataFrame, home: StreamHome) -> StreamingQuery:
        """Start the job on a stream of events."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                self.advance(home, batch, batch_id)

        return home.start(self.name, events, process_batch)


def session_state(numbered: DataFrame, recent: int = MAX_LENGTH) -> DataFrame:
    """Return the length, start, expiry and recent items of each updated session's latest visit."""
    return (
        numbered.filter(col("is_latest_visit") & is_in_last_n_events(recent))
        .groupBy("session_id")
        .agg(
            F.max("position").alias("session_length"),
            F.max("started_at").alias("started_at"),
            F.max("expires_at").alias("expires_at"),
            collect_in_order("aid", "position").alias("recent_aids"),
            bool_or("is_new").alias("changed"),
        )
        .filter("changed")
        .drop("changed")
    )


def start_session_state(
    messages: DataFrame, home: StreamHome, recent: int = MAX_LENGTH
) -> StreamingQuery:
    """Start a query that upserts session state into the live sessions table."""

    def upsert_sessions(numbered: DataFrame, batch_id: int) -> None:
        home.upserts(LIVE_SESSIONS_TABLE, "session_id").write(
            session_state(numbered, recent), batch_id
        )

    job = VisitJob(
        "session-state",
        upsert_sessions,
        lambda numbered: numbered.filter(is_in_last_n_events(recent)),
    )
    return job.start(valid_events(messages).drop("ts", "type"), home)


def read_session_state(spark: SparkSession, home: StreamHome) -> DataFrame:
    """Read the latest visit of each session, including expired visits."""
    return home.upserts(LIVE_SESSIONS_TABLE, "session_id").read(spark)


def count_live_sessions(sessions: DataFrame, as_of: Column) -> DataFrame:
    """Return a one-row count of sessions from :func:`read_session_state` active at ``as_of``."""
    return sessions.agg(count_if(col("expires_at") >= as_of).alias("active_sessions"))


def number_with_type_counts(
    events: DataFrame, carried: DataFrame | None = None
) -> DataFrame:
    """Number events and add the running click and cart counts that :func:`enrich_events` needs."""
    counters = {
        f"n_{event_type}": col("type") == event_type for event_type in (CLICKS, CARTS)
    }
    return number_events(events, carried, counters)


def enrich_events(numbered: DataFrame, *extra_columns: str) -> DataFrame:
    """Return new events with calendar fields, running visit features and ``extra_columns``."""
    arrived_at = col("arrived_at")
    return numbered.filter("is_new").select(
        "msg_id",
        "session_id",
        "aid",
        hour_of_day(col("ts")).alias("hour_of_day"),
        day_of_week(col("ts")).alias("day_of_week"),
        col("position").alias("session_length"),
        seconds_between(col("started_at"), arrived_at).alias("session_duration_s"),
        seconds_between(col("previous_at"), arrived_at).alias("since_previous_s"),
        safe_divide("n_carts", "n_clicks").alias("click_to_cart_rate"),
        *extra_columns,
    )


def start_enrichment(messages: DataFrame, home: StreamHome) -> StreamingQuery:
    """Start a query that stores enriched events and publishes them, keyed by session."""

    def write_and_publish(numbered: DataFrame, batch_id: int) -> None:
        fields = (
            home.table(ENRICHED_EVENTS_TABLE)
            .write(enrich_events(numbered), batch_id)
            .columns
        )
        messages = encode_messages(
            enrich_events(numbered, "arrived_at"), "session_id", *fields
        )
        home.topic(ENRICHED_TOPIC).publish(messages, batch_id)

    job = VisitJob(
        "enrichment",
        write_and_publish,
        lambda numbered: numbered.filter(is_in_last_n_events(1)),
        number_with_type_counts,
    )
    return job.start(valid_events(messages), home)


def read_enriched_events(spark: SparkSession, home: StreamHome) -> DataFrame:
    """Read all enriched events."""
    return home.table(ENRICHED_EVENTS_TABLE).read(spark)
