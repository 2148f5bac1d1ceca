"""Online evaluation: check whether each event's item is in its session's latest prediction.

Predictions never expire, so they are kept in Spark's state store, where the cost of a micro-batch
depends only on the sessions it contains. The state function is just a lookup: it receives a few
rows per session and returns the previous prediction. The events themselves bypass it and are
matched to predictions with an as-of join that splits hot sessions to handle skew.

The topics may be consumed at different rates. An event is buffered until the prediction topic's
watermark passes its arrival time, and a prediction is buffered across micro-batches until the event
topic's watermark passes it. Any message, even an empty one, advances its topic's watermark, so an
idle prediction topic should receive heartbeats. The results are the same as running
:func:`match_predictions` on the full tables.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    desc,
    from_json,
    lit,
    shiftright,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shoptrail.execution import cached, run_concurrently, register_pickle_by_value
from shoptrail.functions.clock import MICROS_PER_MS, event_time, seconds_between_ts
from shoptrail.operators.ordering import top_k, union_all
from shoptrail.operators.time_slices import as_of_join
from shoptrail.schemas import CLICKS
from shoptrail.sources.messages import decode_predictions, encode_messages, valid_events
from shoptrail.streaming.runtime import ALLOWED_LATENESS_MS, StreamHome

MAX_REPORTED_ITEMS = 20

LIST_RESULTS_TABLE = "online_list_evaluation"
CLICK_RESULTS_TABLE = "online_evaluation"
LIST_RESULTS_TOPIC = "evaluation-results"
CLICK_RESULTS_TOPIC = "click-evaluation-results"

# Sessions whose ids differ only in this many low-order bits share a state entry. This bounds the
# entry size and, when ids are sequential, avoids most of the calls into Python.
PAGE_BITS = 8

# A session's messages whose ids differ only in this many low-order bits share a partition. This
# spreads hot sessions across tasks while still allowing map-side combining before later shuffles.
RUN_BITS = 11

_LOOKUP_SCHEMA = "session_id BIGINT, arrived BIGINT, msg_id BIGINT, prediction STRING"
_LOOKUP_COLUMNS = [column.split()[0] for column in _LOOKUP_SCHEMA.split(",")]
_STATE_SCHEMA = f"predictions ARRAY<STRUCT<{_LOOKUP_SCHEMA}>>"
_PREDICTION_SCHEMA = "ts BIGINT, items ARRAY<BIGINT>"

# Row kinds in a micro-batch. Every row advances its topic's watermark; ticks have no other effect.
_EVENT = "event"
_MADE = "prediction"
_EVENT_TICK = "event tick"
_PREDICTION_TICK = "prediction tick"
_MIN_TIMESTAMP = -(2**62)

register_pickle_by_value(__name__)


def match_predictions(events: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join events to their session's latest strictly earlier prediction, adding hit and latency.

    Events with no earlier prediction are dropped.
    """
    return as_of_join(events, predictions, "session_id", "arrived_at", "msg_id").select(
        "msg_id",
        "arrived_at",
        col("session_id").alias("session"),
        event_time(col("ts")).alias("event_time"),
        col("aid").alias("actual_aid"),
        col("type").alias("event_type"),
        col("match.items").alias("predicted_items"),
        (array_position("match.items", col("aid")) > 0).alias("hit"),
        seconds_between_ts(col("match.ts"), col("ts")).alias("latency_s"),
    )


def latency_stats(outcomes: DataFrame) -> DataFrame:
    """Aggregate outcomes into one row: event count, hit count, and mean, min and max latency."""
    return outcomes.agg(
        count("*").alias("evaluated"),
        count_if("hit").alias("hits"),
        zeroifnull(avg("latency_s")).alias("avg_latency_s"),
        F.min("latency_s").alias("min_latency_s"),
        F.max("latency_s").alias("max_latency_s"),
    )


def _compact_sessions(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate chunks to one event and the latest prediction per session before the shuffle."""
    for chunk in chunks:
        is_event = chunk["prediction"].isna()
        predictions = chunk[~is_event].sort_values(["arrived", "msg_id"])
        yield predictions.drop_duplicates("session_id", keep="last")
        yield chunk[is_event].drop_duplicates("session_id")


def _lookup_and_update_state(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Yield the input sessions' previously stored predictions and update state with newer ones."""
    previous = (
        {entry[0]: tuple(entry) for entry in state.get[0]} if state.exists else {}
    )
    latest, session_ids = dict(previous), set()
    for chunk in chunks:
        for row in zip(*(chunk[name].tolist() for name in _LOOKUP_COLUMNS)):
            session_ids.add(row[0])
            if row[-1] is not None:
                latest[row[0]] = max(row, latest.get(row[0], row))
    if latest != previous:
        state.update((list(latest.values()),))
    if matches := [
        previous[session_id] for session_id in session_ids & previous.keys()
    ]:
        yield pd.DataFrame(matches, columns=_LOOKUP_COLUMNS)


def _lookup_previous_predictions(messages: DataFrame) -> DataFrame:
    """Return the latest prediction from earlier micro-batches for each session in this one.

    The lookup consumes the same rows and columns as the join, so Spark decodes the messages once
    for both. Ticks use session id 0 because a null would make pandas cast the ids to float and lose
    precision.
    """
    is_prediction = col("kind") == _MADE
    payload = to_json(
        struct("ts", "items", "aid", "type"), {"ignoreNullFields": "true"}
    )
    return (
        messages.select(
            zeroifnull("session_id").alias("session_id"),
            when(is_prediction, unix_micros("arrived_at"))
            .otherwise(0)
            .alias("arrived"),
            when(is_prediction, col("msg_id")).otherwise(0).alias("msg_id"),
            when(is_prediction, payload).alias("prediction"),
        )
        .mapInPandas(_compact_sessions, _LOOKUP_SCHEMA)
        .withColumn("page", shiftright("session_id", PAGE_BITS))
        .groupBy("page")
        .applyInPandasWithState(
            _lookup_and_update_state,
            _LOOKUP_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumns(
            {
                "arrived_at": timestamp_micros("arrived"),
                "prediction": from_json("prediction", _PREDICTION_SCHEMA),
            }
        )
        .select("msg_id", "arrived_at", "session_id", "prediction.*")
    )


def _filter_by_kind(df: DataFrame, *kinds: str) -> DataFrame:
    return df.where(col("kind").isin(*kinds))


def _with_kind(decoded: DataFrame, kind: str, tick_kind: str) -> DataFrame:
    return decoded.withColumn(
        "kind", when(col("session_id").isNull(), tick_kind).otherwise(kind)
    )


def _repartition_per_core(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core. A union of such DataFrames keeps this partitioning.

    Lookup results have one partition per state store partition, and every task that reads one, even
    from cache, reports state store metrics to the application. Adding a shuffle boundary avoids
    both costs in the many downstream stages.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores, "session_id", shiftright("msg_id", RUN_BITS))


def _evaluate_due_events(df: DataFrame, is_due: Column) -> DataFrame:
    events = _filter_by_kind(df, _EVENT).where(is_due).drop("kind", "items")
    return match_predictions(
        events, _filter_by_kind(df, _MADE).drop("kind", "aid", "type")
    )


def _latest_topic_ticks(df: DataFrame) -> DataFrame:
    """Return one tick row per topic with the arrival time of its latest message."""
    latest_arrivals = (
        F.max(when(col("kind").isin(kind, tick_kind), col("arrived_at"))).alias(
            tick_kind
        )
        for kind, tick_kind in ((_EVENT, _EVENT_TICK), (_MADE, _PREDICTION_TICK))
    )
    return df.agg(*latest_arrivals).unpivot([], None, "kind", "arrived_at").dropna()


def _rows_to_retain(
    df: DataFrame, is_due: Column, is_behind_watermarks: Column
) -> DataFrame:
    """Return rows still waiting on a watermark, plus their sessions' latest preceding predictions.

    The set of pending sessions grows with the lag between the topics, so it is never broadcast.
    """
    predictions = _filter_by_kind(df, _MADE)
    is_event = col("kind") == _EVENT
    pending = _filter_by_kind(df, _EVENT, _MADE).where(
        when(is_event, ~is_due).otherwise(~is_behind_watermarks)
    )
    newest_first = [desc("arrived_at"), desc("msg_id")]
    previous_predictions = top_k(
        predictions.where(is_behind_watermarks), ["session_id"], newest_first, 1
    ).drop("rank")
    pending_sessions = pending.select("session_id").distinct().hint("merge")
    previous_predictions = previous_predictions.join(
        pending_sessions, "session_id", "left_semi"
    )
    return union_all(
        [
            pending.where(is_event),
            pending.where(~is_event).distinct(),
            previous_predictions,
        ]
    )


@dataclass(frozen=True)
class _EvaluationConfig:
    """An evaluation job's prediction objective, output table and topic, and result format."""

    name: str
    objective: str | None
    table: str
    topic: str
    report: Callable[[DataFrame], DataFrame]
    published: Sequence[str] = ()

    def start(
        self,
        event_messages: DataFrame,
        prediction_messages: DataFrame,
        home: StreamHome,
    ) -> StreamingQuery:
        events = valid_events(event_messages, keep_skipped=True)
        predictions = decode_predictions(
            prediction_messages, self.objective, keep_skipped=True
        )
        streams = [
            _with_kind(events, _EVENT, _EVENT_TICK),
            _with_kind(predictions, _MADE, _PREDICTION_TICK),
        ]
        messages = _repartition_per_core(union_all(streams))
        previous_predictions = _repartition_per_core(
            _lookup_previous_predictions(messages)
        ).withColumn("kind", lit(_MADE))
        # Spark reuses a cached micro-batch only if it doesn't report the union's hash partitioning.
        num_cores = messages.sparkSession.sparkContext.defaultParallelism
        tagged = union_all([messages, previous_predictions]).coalesce(num_cores)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            buffered = home.state(self.name).before(batch.sparkSession, batch_id)
            df = batch if buffered is None else batch.unionByName(buffered)
            with cached(df), cached(_latest_topic_ticks(df)) as ticks:
                self._advance(home, df, ticks, batch_id)

        return home.start(self.name, tagged, process_batch)

    def _advance(
        self, home: StreamHome, df: DataFrame, ticks: DataFrame, batch_id: int
    ) -> None:
        """Evaluate due events, publish and store the results, and buffer pending rows.

        Each topic's watermark trails its latest arrival time by the allowed lateness, to account
        for its slowest partition.
        """
        latest_arrivals = dict(
            ticks.select("kind", unix_micros("arrived_at")).collect()
        )
        is_behind_event_watermark, is_due = (
            unix_micros("arrived_at") + ALLOWED_LATENESS_MS * MICROS_PER_MS
            <= latest_arrivals.get(tick_kind, _MIN_TIMESTAMP)
            for tick_kind in (_EVENT_TICK, _PREDICTION_TICK)
        )
        buffered = union_all(
            [_rows_to_retain(df, is_due, is_due & is_behind_event_watermark), ticks]
        )
        with cached(self.report(_evaluate_due_events(df, is_due))) as results:
            output = results.drop("arrived_at")
            messages = encode_messages(
                results, "session", *(self.published or output.columns)
            )
            run_concurrently(
                df.sparkSession,
                lambda: home.state(self.name).write(buffered, batch_id),
                lambda: home.topic(self.topic).publish(messages, batch_id),
            )
            home.table(self.table).write(output, batch_id)

    def read(self, spark: SparkSession, home: StreamHome) -> DataFrame:
        table = home.table(self.table)
        buffered = home.state(self.name).read(spark, table.last_step(spark))
        if _filter_by_kind(buffered, _EVENT).isEmpty():
            return table.read(spark)
        provisional_results = self.report(
            _evaluate_due_events(buffered, lit(True))
        ).drop("arrived_at")
        return table.read(spark).unionByName(provisional_results)


def _format_list_results(outcomes: DataFrame) -> DataFrame:
    top_predictions = F.slice("predicted_items", 1, MAX_REPORTED_ITEMS).alias(
        "predictions"
    )
    return outcomes.select(
        "msg_id",
        "arrived_at",
        "session",
        "actual_aid",
        "event_type",
        top_predictions,
        "hit",
        "latency_s",
    )


_LIST_EVALUATION = _EvaluationConfig(
    "list-evaluation",
    None,
    LIST_RESULTS_TABLE,
    LIST_RESULTS_TOPIC,
    _format_list_results,
)
_CLICK_EVALUATION = _EvaluationConfig(
    "click-evaluation",
    CLICKS,
    CLICK_RESULTS_TABLE,
    CLICK_RESULTS_TOPIC,
    lambda outcomes: outcomes.drop("event_type"),
    published=("session", "actual_aid", "hit", "latency_s"),
)


def start_list_evaluation(
    event_messages: DataFrame, prediction_messages: DataFrame, home: StreamHome
) -> StreamingQuery:
    """Evaluate events against single-list predictions, storing and publishing the results."""
    return _LIST_EVALUATION.start(event_messages, prediction_messages, home)


def start_click_evaluation(
    event_messages: DataFrame, prediction_messages: DataFrame, home: StreamHome
) -> StreamingQuery:
    """Evaluate events against click-objective predictions, storing and publishing the results."""
    return _CLICK_EVALUATION.start(event_messages, prediction_messages, home)


def read_list_evaluation(spark: SparkSession, home: StreamHome) -> DataFrame:
    """Read :func:`start_list_evaluation` results. Results for pending events are provisional."""
    return _LIST_EVALUATION.read(spark, home)


def read_click_evaluation(spark: SparkSession, home: StreamHome) -> DataFrame:
    """Read :func:`start_click_evaluation` results. Results for pending events are provisional."""
    return _CLICK_EVALUATION.read(spark, home)
