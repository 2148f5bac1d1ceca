"""Streaming inference: recommend after every event and evaluate earlier predictions for hits."""

import time
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    transform,
    unix_micros,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shoptrail.execution import cached, materialize, run_concurrently, get_parallelism
from shoptrail.functions.clock import SECOND_MS, add_milliseconds
from shoptrail.functions.lists import collect_in_order, or_empty
from shoptrail.models.sequence import SequenceModel
from shoptrail.operators.monitoring import recommended_items
from shoptrail.operators.ordering import top_k, union_all
from shoptrail.operators.recommend import (
    SEQUENCE_FROM,
    HybridRecommender,
    select_model,
    slice_by_objective,
    sequence_pool_size,
)
from shoptrail.operators.visits import SESSION_TTL_MS, VISIT_KEYS, number_events
from shoptrail.schemas import BUY_TYPES, PREDICTED_LISTS
from shoptrail.sources.messages import accepted_events, validate_requests
from shoptrail.streaming.runtime import ALLOWED_LATENESS_MS, BatchHandler, StreamHome
from shoptrail.streaming.sessions import VisitJob, is_in_last_n_events

PREDICTION_LOG_TABLE = "predictions_log"
ONLINE_HITS_TABLE = "online_hits"

# A visit's new events are split into segments that can be ranked in parallel tasks. Each segment
# needs the items seen before it, so long visits use larger segments rather than more of them, up
# to a maximum number of events per task.
EVENTS_PER_SEGMENT = 500
SEGMENTS_PER_VISIT = 8
MAX_SEGMENT_EVENTS = 20_000


def _with_known_flag(events: DataFrame, model: SequenceModel) -> DataFrame:
    """Add an ``is_known`` flag for items in the model's vocabulary, unless the column exists."""
    if "is_known" in events.columns:
        return events
    known_items = model.items.select("aid", lit(True).alias("is_known"))
    return events.join(known_items, "aid", "left").fillna({"is_known": False})


def number_steps(
    events: DataFrame, carried: DataFrame | None, model: SequenceModel
) -> DataFrame:
    """Number events within each visit, adding ``step``, a running count of in-vocabulary events.

    ``last_old_step`` is the step that a visit had reached before these events.
    """
    carried = None if carried is None else carried.withColumn("old_step", col("step"))
    counters = {"step": col("is_known"), "old_step": lit(False)}
    return number_events(_with_known_flag(events, model), carried, counters)


def _short_histories(numbered: DataFrame) -> DataFrame:
    """Return the item history of each new event early in its visit, with its ID as ``session``."""
    running_window = Window.partitionBy(*VISIT_KEYS).orderBy("position")
    return (
        numbered.filter(col("position") < SEQUENCE_FROM)
        .withColumn("aids", collect_list("aid").over(running_window))
        .filter("is_new")
        .select(col("msg_id").alias("session"), "aids")
    )


def _known_item_steps(numbered: DataFrame) -> DataFrame:
    """Return one row per in-vocabulary event of long visits; ``asked`` flags the steps to rank.

    Out-of-vocabulary items do not change the model input, so their events share the previous step.
    """
    return (
        numbered.filter((col("last_position") >= SEQUENCE_FROM) & (col("step") > 0))
        .groupBy(*VISIT_KEYS, "last_old_step", "last_step", "step")
        .agg(
            F.max(when(col("is_known"), col("aid"))).alias("aid"),
            bool_or(col("is_new") & (col("position") >= SEQUENCE_FROM)).alias("asked"),
        )
    )


def _build_history_segments(
    steps: DataFrame, context_length: int, min_segment_size: int
) -> DataFrame:
    """Build compact history segments whose prefixes represent a visit at each step to be ranked.

    The model uses only the last ``context_length`` in-vocabulary items and the set of older items.
    Each segment therefore holds its own steps, the preceding ``context_length`` steps and the first
    occurrence of each older item. Its size is bounded by the catalogue, regardless of visit length.
    The prefix of length ``n`` represents the visit at step ``n + skipped``.
    """
    step = col("step")
    even_split_size = ceil(
        (col("last_step") - col("last_old_step")) / SEGMENTS_PER_VISIT
    )
    segment_size = least(
        greatest(even_split_size, lit(min_segment_size)), lit(MAX_SEGMENT_EVENTS)
    )

    def get_segment_id(step_col: Column) -> Column:
        return greatest(ceil((step_col - col("last_old_step")) / segment_size), lit(1))

    step_segment = get_segment_id(step)
    last_segment = get_segment_id(col("last_step"))
    last_context_segment = least(get_segment_id(step + context_length), last_segment)
    context_steps = steps.withColumn(
        "stretch", explode(sequence(step_segment, last_context_segment))
    )
    older_items = (
        steps.filter(last_context_segment < last_segment)
        .groupBy(*VISIT_KEYS, "last_old_step", "last_step", "aid")
        .agg(F.min(step).alias("step"))
        .withColumn(
            "stretch", explode(sequence(last_context_segment + 1, last_segment))
        )
    )
    prefix_lengths = transform(
        "asked", lambda target_step: (target_step - col("skipped")).cast("int")
    )
    return (
        union_all([context_steps, older_items])
        .repartition(get_parallelism(steps.sparkSession), *VISIT_KEYS, "stretch")
        .groupBy(*VISIT_KEYS, "stretch")
        .agg(
            collect_in_order("aid", "step").alias("aids"),
            (F.max(step) - count("*")).alias("skipped"),
            collect_list(
                when(col("asked") & (col("stretch") == step_segment), step)
            ).alias("asked"),
        )
        .filter(size("asked") > 0)
        .select(*VISIT_KEYS, "skipped", "aids", prefix_lengths.alias("lengths"))
    )


def _recommend_for_early_events(
    numbered: DataFrame, recommender: HybridRecommender
) -> DataFrame:
    predictions = recommender.recommend_short(_short_histories(numbered))
    event_predictions = predictions.select(
        col("session").alias("msg_id"), *PREDICTED_LISTS
    )
    return numbered.filter(col("position") < SEQUENCE_FROM).join(
        event_predictions, "msg_id"
    )


def _recommend_for_later_events(
    numbered: DataFrame, recommender: HybridRecommender, min_segment_size: int
) -> DataFrame:
    model, k = recommender.model, recommender.k
    segments = _build_history_segments(
        _known_item_steps(numbered), model.max_length, min_segment_size
    )
    step = (col("length") + col("skipped")).alias("step")
    rankings = model.rank_prefixes(segments, sequence_pool_size(k)).select(
        *VISIT_KEYS, step, "ranked"
    )
    events = numbered.filter(col("is_new") & (col("position") >= SEQUENCE_FROM))
    ranked = events.join(rankings, [*VISIT_KEYS, "step"], "left")
    return slice_by_objective(ranked.withColumn("ranked", or_empty("ranked")), k)


def recommend_per_event(
    numbered: DataFrame,
    recommender: HybridRecommender,
    min_segment_size: int = EVENTS_PER_SEGMENT,
) -> DataFrame:
    """Generate recommendations for each new event from its visit up to and including that event.

    The input is the output of :func:`number_steps` for a micro-batch or a full table. The result
    has the prediction log columns, excluding latency, plus the visit's ``started_at``.
    """
    early_predictions = _recommend_for_early_events(numbered, recommender)
    return early_predictions.unionByName(
        _recommend_for_later_events(numbered, recommender, min_segment_size)
    ).select(
        col("msg_id").alias("id"),
        *VISIT_KEYS,
        col("position").alias("session_length"),
        select_model(col("position")).alias("model_used"),
        *PREDICTED_LISTS,
        col("arrived_at").alias("created_at"),
    )


def predictions_to_offers(predictions: DataFrame) -> DataFrame:
    """Return each prediction's items as ``offered``, keyed by visit and next event ``position``."""
    next_position = (col("session_length") + 1).alias("position")
    offered_at = col("created_at").alias("offered_at")
    return predictions.select(
        *VISIT_KEYS,
        next_position,
        "model_used",
        recommended_items().alias("offered"),
        offered_at,
    )


def _latest_active_offers(offers: DataFrame, now_micros: int) -> DataFrame:
    """Return the latest recommendations for each session whose visit is still open."""
    expires_at = add_milliseconds(
        col("offered_at"), SESSION_TTL_MS + ALLOWED_LATENESS_MS
    )
    active = offers.filter(unix_micros(expires_at) >= now_micros)
    return top_k(
        active, ["session_id"], [desc("started_at"), desc("position")], 1
    ).drop("rank")


def evaluate_hits(numbered: DataFrame, offers: DataFrame) -> DataFrame:
    """Flag whether the item of each new cart or order event was in the preceding recommendations.

    A visit's first event has no preceding recommendations and is excluded.
    """
    conversions = numbered.filter(col("is_new") & col("type").isin(*BUY_TYPES))
    return conversions.join(offers, [*VISIT_KEYS, "position"]).select(
        col("msg_id").alias("request_id"),
        "session_id",
        "aid",
        col("type").alias("event_type"),
        "model_used",
        array_contains("offered", col("aid")).alias("is_hit"),
        col("arrived_at").alias("created_at"),
    )


def backtest(events: DataFrame, recommender: HybridRecommender) -> DataFrame:
    """Replay historical events and return the hit results that serving would have logged.

    Use this to evaluate new matrices or weights on real traffic before deploying them.
    """
    events = materialize(events, "backtest-events")
    numbered = materialize(
        number_steps(events, None, recommender.model), "numbered-events"
    )
    return evaluate_hits(
        numbered, predictions_to_offers(recommend_per_event(numbered, recommender))
    )


def request_handler(home: StreamHome, recommender: HybridRecommender) -> BatchHandler:
    """Build a batch handler that serves validated requests and logs predictions and hit results.

    In the log, ``latency_ms`` is the time taken to compute the micro-batch's predictions, and
    ``queue_ms`` is how long a request waited before processing. The latest recommendations of open
    visits are stored as served, so hit results stay correct after a restart with a new model.
    """
    recommender = recommender.detached()
    offer_state = home.state("standing-offers")

    def write_results(start_ms: float, numbered: DataFrame, batch_id: int) -> None:
        spark = numbered.sparkSession
        # Materialize the cache first; otherwise Spark starts a stage to populate it for every scan.
        numbered.count()
        previous_offers = offer_state.before(spark, batch_id)
        with cached(recommend_per_event(numbered, recommender)) as predictions:
            offers = predictions_to_offers(predictions)
            if previous_offers is not None:
                offers = offers.unionByName(previous_offers)
            # This action also computes the predictions, so it must run before latency is measured.
            now_micros = offers.agg(unix_micros(F.max("offered_at"))).first()[0] or 0
            timing_columns = {
                "latency_ms": lit(max(time.time() * SECOND_MS - start_ms, 0.0)),
                "queue_ms": start_ms - unix_millis("created_at"),
            }
            home.table(PREDICTION_LOG_TABLE).write(
                predictions.withColumns(timing_columns), batch_id
            )
            run_concurrently(
                spark,
                lambda: home.table(ONLINE_HITS_TABLE).write(
                    evaluate_hits(numbered, offers), batch_id
                ),
                lambda: offer_state.write(
                    _latest_active_offers(offers, now_micros), batch_id
                ),
            )

    def select_state_events(numbered: DataFrame) -> DataFrame:
        is_known = col("is_known")
        in_context = is_known & (
            col("step") > col("last_step") - recommender.model.max_length
        )
        is_recent = (
            (col("last_position") < SEQUENCE_FROM) | in_context | is_in_last_n_events(1)
        )
        first_occurrences = top_k(
            numbered.filter(is_known), [*VISIT_KEYS, "aid"], ["position"], 1
        ).drop("rank")
        return numbered.filter(is_recent).unionByName(
            first_occurrences.filter(~is_recent)
        )

    def process_batch(requests: DataFrame, batch_id: int) -> None:
        numbering_fn = partial(number_steps, model=recommender.model)
        job = VisitJob(
            "serving",
            partial(write_results, time.time() * SECOND_MS),
            select_state_events,
            numbering_fn,
        )
        events = accepted_events(requests).drop("ts")
        with cached(_with_known_flag(events, recommender.model)) as flagged_events:
            job.advance(home, flagged_events, batch_id)

    return process_batch


def start_serving(
    requests: DataFrame, home: StreamHome, recommender: HybridRecommender
) -> StreamingQuery:
    """Start a query that serves valid requests and logs predictions and hit results."""
    handler = request_handler(home, recommender)
    return home.start("serving", validate_requests(requests).drop("body"), handler)


def read_served_predictions(spark: SparkSession, home: StreamHome) -> DataFrame:
    """Read all logged predictions, with ``is_hit`` set for requests that were evaluated."""
    hits = home.table(ONLINE_HITS_TABLE).read(spark).select("request_id", "is_hit")
    predictions = (
        home.table(PREDICTION_LOG_TABLE)
        .read(spark)
        .withColumnRenamed("id", "request_id")
    )
    output_columns = (
        "session_length",
        "model_used",
        *PREDICTED_LISTS,
        "is_hit",
        "latency_ms",
    )
    return predictions.join(hits, "request_id", "left").select(
        "request_id", "session_id", *output_columns
    )
