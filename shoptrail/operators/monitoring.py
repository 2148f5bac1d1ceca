"""Production monitoring reports built from the recommender's event, prediction and alert logs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    avg,
    bool_or,
    broadcast,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    isnan,
    lit,
    map_from_arrays,
    percentile_approx,
    size,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)

from shoptrail.execution import BROADCAST_BYTES, materialize, run_concurrently
from shoptrail.functions.arithmetic import percent, percent_of_total
from shoptrail.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    period_start,
    add_milliseconds,
)
from shoptrail.functions.lists import or_empty
from shoptrail.functions.vectors import squared_norm, vector_sum
from shoptrail.operators.ordering import top_n_rows, union_all
from shoptrail.operators.popularity import counts_by_type
from shoptrail.operators.time_slices import as_of_join
from shoptrail.operators.visits import SESSION_TTL_MS, count_active_sessions
from shoptrail.schemas import BUY_TYPES, EVENT_TYPES, PREDICTED_LISTS

LATENCY_TARGET_MS = 5_000
LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# Maps each chart stage label to its funnel column.
FUNNEL_STAGES = {
    "Sessions": "total_sessions",
    "Clicks": "sessions_with_clicks",
    "Carts": "sessions_with_carts",
    "Orders": "sessions_with_orders",
}


def combine_reports(*reports: DataFrame) -> DataFrame:
    """Merge single-row reports with different columns into one row."""
    unioned = union_all(reports)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def get_latest_rows(df: DataFrame, order_cols: Sequence[str], limit: int) -> DataFrame:
    """Return the latest ``limit`` rows by ``order_cols``, with a 1-based ``recency`` rank."""
    return top_n_rows(df, [desc(name) for name in order_cols], limit, rank="recency")


def recommended_items() -> Column:
    """Return the distinct items across a prediction's three recommendation lists."""
    return array_distinct(concat(*(or_empty(name) for name in PREDICTED_LISTS)))


def compute_online_hits(
    event_log: DataFrame, prediction_log: DataFrame, ttl_ms: int = SESSION_TTL_MS
) -> DataFrame:
    """Flag whether each carted or ordered item was in its session's latest unexpired prediction.

    Each log is scanned once to materialize a narrow projection for the as-of join. Recommendation
    lists are then joined to the matched rows only.
    """
    actions, predictions = run_concurrently(
        event_log.sparkSession,
        lambda: materialize(
            event_log.filter(col("event_type").isin(*BUY_TYPES)).drop("ts"), "buys"
        ),
        lambda: materialize(
            prediction_log.select("session_id", "created_at", "id"), "predictions"
        ),
    )
    recommendations = prediction_log.select(
        col("id").alias("prediction_id"), "model_used", *PREDICTED_LISTS
    )
    is_hit = (array_position(recommended_items(), col("aid")) > 0).alias("is_hit")
    matches = (
        as_of_join(actions, predictions, "session_id", "created_at", "id")
        .filter(col("created_at") <= add_milliseconds(col("match.created_at"), ttl_ms))
        .select(*actions.columns, col("match.id").alias("prediction_id"))
    )
    joined = materialize(matches, "matches").join(recommendations, "prediction_id")
    return joined.select(*matches.columns, "model_used", is_hit)


def hit_rate_stats(hits: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute the action count, hit count and hit rate per group.

    A null ``is_hit`` counts as a miss. The hit count and rate are null if there are no actions.
    """
    hit_flag = when(col("is_hit"), 1).otherwise(0)
    return hits.groupBy(*group_cols).agg(
        count("*").alias("total_actions"),
        F.sum(hit_flag).alias("total_hits"),
        avg(hit_flag).alias("hit_rate"),
    )


def hit_rate_by_model(hits: DataFrame) -> DataFrame:
    """Compute :func:`hit_rate_stats` per hour, model and event type."""
    hour = period_start(col("created_at"), HOUR_MS).alias("hour_start")
    return hit_rate_stats(hits, hour, "model_used", "event_type")


def prediction_stats(prediction_log: DataFrame) -> DataFrame:
    """Return one row with prediction and session counts, mean latency and mean session length."""
    return prediction_log.agg(
        count("*").alias("total_predictions"),
        count_distinct("session_id").alias("unique_sessions"),
        avg("latency_ms").alias("avg_latency_ms"),
        avg("session_length").alias("avg_session_length"),
    )


def dashboard_overview(event_log: DataFrame, prediction_log: DataFrame) -> DataFrame:
    """Return the dashboard's summary metrics as a single row."""
    (n_events, latest_event_micros), hits = run_concurrently(
        event_log.sparkSession,
        event_log.agg(count("*"), zeroifnull(unix_micros(F.max("created_at")))).first,
        lambda: compute_online_hits(event_log, prediction_log),
    )
    active_sessions = count_active_sessions(
        event_log, as_of=timestamp_micros(lit(latest_event_micros))
    )
    return combine_reports(
        active_sessions.withColumn("total_events", lit(n_events).cast("long")),
        prediction_stats(prediction_log),
        hit_rate_stats(hits),
    )


def model_usage(prediction_log: DataFrame) -> DataFrame:
    """Compute the prediction count, traffic share and mean latency per model."""
    return (
        prediction_log.groupBy("model_used")
        .agg(count("*").alias("count"), avg("latency_ms").alias("avg_latency"))
        .select(
            "model_used", "count", percent_of_total("count").alias("pct"), "avg_latency"
        )
    )


def latency_percentiles(prediction_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate latency percentiles per model, with relative rank error <= ``1 / accuracy``."""
    quantiles = percentile_approx(
        "latency_ms", list(LATENCY_QUANTILES.values()), accuracy
    )
    return (
        prediction_log.dropna(subset="latency_ms")
        .groupBy("model_used")
        .agg(
            count("*").alias("predictions"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
            F.max("latency_ms").alias("max_ms"),
        )
    )


def prediction_throughput(prediction_log: DataFrame) -> DataFrame:
    """Compute per-minute prediction counts, mean and peak throughput, and latency target misses."""
    is_slow = (col("latency_ms") >= LATENCY_TARGET_MS) & ~isnan("latency_ms")
    return (
        prediction_log.groupBy(
            period_start(col("created_at"), SECOND_MS).alias("second")
        )
        .agg(count("*").alias("count"), count_if(is_slow).alias("slow"))
        .groupBy(period_start(col("second"), MINUTE_MS).alias("minute_start"))
        .agg(
            F.sum("count").alias("predictions"),
            (F.sum("count") / (MINUTE_MS // SECOND_MS)).alias("avg_per_second"),
            F.max("count").alias("peak_per_second"),
            F.sum("slow").alias("over_target"),
        )
    )


def _unpivot_predictions(prediction_log: DataFrame) -> DataFrame:
    """Unpivot to one row per prediction and ``objective``, with the item list in ``aids``."""
    renamed = prediction_log.withColumnsRenamed(dict(zip(PREDICTED_LISTS, EVENT_TYPES)))
    return renamed.unpivot(["id", "model_used"], list(EVENT_TYPES), "objective", "aids")


def coverage_and_popularity_bias(
    prediction_log: DataFrame, event_log: DataFrame
) -> DataFrame:
    """Compute catalogue coverage and popularity bias per model and objective.

    ``bias`` is the mean popularity of recommended items divided by that of the items visitors
    interacted with. Both logs are pre-aggregated to per-item counts before the join.
    """
    item_counts = event_log.groupBy("aid").agg(
        count("*").cast("double").alias("popularity"),
        *counts_by_type("n", "event_type"),
    )
    item_counts = materialize(item_counts, "item-popularity")
    popularity = col("popularity")
    weighted_means = [
        try_divide(F.sum(popularity * col(f"n_{event_type}")), F.sum(f"n_{event_type}"))
        for event_type in EVENT_TYPES
    ]
    catalogue_size = item_counts.agg(count("*")).scalar()
    actual_popularity = item_counts.agg(
        map_from_arrays(lit(list(EVENT_TYPES)), array(*weighted_means))
    ).scalar()

    n_entries = F.sum("count")
    return (
        _unpivot_predictions(prediction_log)
        .select("model_used", "objective", explode("aids").alias("aid"))
        .dropna(subset="aid")
        .groupBy("model_used", "objective", "aid")
        .count()
        .join(item_counts, "aid", "left")
        .groupBy("model_used", "objective")
        .agg(
            n_entries.alias("entries"),
            count("*").alias("n_items"),
            count(popularity).alias("covered"),
            (F.sum(zeroifnull(popularity) * col("count")) / n_entries).alias(
                "predicted"
            ),
        )
        .withColumn("actual", try_element_at(actual_popularity, col("objective")))
        .select(
            "model_used",
            "objective",
            "entries",
            "n_items",
            percent(col("covered"), catalogue_size).alias("coverage_pct"),
            col("predicted").alias("predicted_popularity"),
            col("actual").alias("actual_popularity"),
            try_divide("predicted", "actual").alias("bias"),
        )
    )


def list_diversity(
    prediction_log: DataFrame,
    item_vectors: DataFrame,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Compute intra-list diversity (mean pairwise cosine distance) per model and objective.

    For n unit vectors, the total cosine similarity over all ordered pairs equals the squared norm
    of their sum minus n. Each list therefore needs one vector sum instead of a pairwise self-join.
    """
    n_items, embedding_dim = item_vectors.agg(
        count("*"), zeroifnull(F.max(size("embedding")))
    ).first()
    inverse_norm = try_divide(lit(1.0), sqrt(squared_norm(col("embedding"))))
    embeddings = item_vectors.withColumn("scale", inverse_norm).dropna(subset="scale")
    if n_items * (embedding_dim + 1) * 8 <= broadcast_bytes:
        embeddings = broadcast(embeddings)

    list_size = count("*")
    similarity_sum = (
        squared_norm(vector_sum("embedding", embedding_dim, "scale")) - list_size
    )
    return (
        _unpivot_predictions(prediction_log)
        .withColumn("aid", explode(array_distinct("aids")))
        .join(embeddings, "aid")
        .groupBy("id", "model_used", "objective")
        .agg(
            (1 - try_divide(similarity_sum, list_size * (list_size - 1))).alias(
                "diversity"
            )
        )
        .groupBy("model_used", "objective")
        .agg(
            count("diversity").alias("n_lists"), avg("diversity").alias("avg_diversity")
        )
        .filter(col("n_lists") > 0)
    )


def anomaly_breakdown(alerts: DataFrame, recent_limit: int = 50) -> DataFrame:
    """Compute the alert count, session count and last detection time per anomaly type.

    ``recent_alerts`` counts the type's occurrences among the latest ``recent_limit`` alerts.
    """
    recent_alerts = alerts.orderBy(desc("detected_at"), "anomaly_type").limit(
        recent_limit
    )
    return (
        union_all(
            [alerts, recent_alerts.select("anomaly_type", lit(True).alias("is_recent"))]
        )
        .groupBy("anomaly_type")
        .agg(
            count_if(col("is_recent").isNull()).alias("total_alerts"),
            count_distinct("session_id").alias("sessions"),
            count("is_recent").alias("recent_alerts"),
            F.max("detected_at").alias("last_detected_at"),
        )
    )


def funnel_stages(batch_funnel: DataFrame, live_windows: DataFrame) -> DataFrame:
    """Return one chart row per stage for both the batch funnel and the latest live window.

    ``shown`` is true for the live rows only when the batch funnel has no sessions.
    """
    count_cols = list(FUNNEL_STAGES.values())
    sources = {
        "batch": batch_funnel.filter(col("total_sessions") > 0),
        "live": live_windows.orderBy(desc("window_start")).limit(1),
    }
    funnels = union_all(
        [
            df.select(lit(name).alias("source"), *count_cols)
            for name, df in sources.items()
        ]
    )
    stages = (
        struct(
            lit(stage_no).alias("stage_no"),
            lit(stage).alias("stage"),
            col(count_col).alias("count"),
        )
        for stage_no, (stage, count_col) in enumerate(FUNNEL_STAGES.items(), start=1)
    )
    has_batch = bool_or(col("source") == "batch").over(Window.partitionBy())
    return funnels.withColumn("shown", (col("source") == "batch") | ~has_batch).select(
        "source", inline(array(*stages)), "shown"
    )
