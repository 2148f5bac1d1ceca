"""Per-session and mean ranking metrics for recommendation lists."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
)

from shoptrail.functions import metrics
from shoptrail.functions.clock import event_time, utc_date
from shoptrail.functions.lists import length_band, empty_event_list, or_empty
from shoptrail.operators.ordering import union_all
from shoptrail.schemas import CARTS, CLICKS, EVENT_TYPES, ORDERS

CUTOFFS = (5, 10, 20)

LIST_METRICS = {
    "recall": metrics.recall_at_k,
    "mrr": metrics.mrr_at_k,
    "ndcg": metrics.ndcg_at_k,
    "hit_rate": metrics.hit_rate_at_k,
    "precision_at_k": metrics.precision_at_k,
}


def _metrics_at_k(k: Column | int, weighted: bool) -> dict[str, Column]:
    predictions = col("predictions")
    truth = col("truth")
    scores = {
        name: metric(predictions, truth, k) for name, metric in LIST_METRICS.items()
    }
    if weighted:
        truth_types = col("truth_types")
        scores["weighted_recall"] = metrics.weighted_recall_at_k(
            predictions, truth, truth_types, k
        )
    return scores


def build_session_ground_truth(sessions: DataFrame) -> DataFrame:
    """Return each session's items, event types and start date.

    The output columns are ``session, truth, truth_types, eval_day``.
    """
    item_events = F.filter(
        coalesce("events", empty_event_list()), lambda event: event["aid"].isNotNull()
    )
    start_date = utc_date(event_time(array_min("events.ts")))
    return sessions.select(
        "session", item_events.alias("events"), start_date.alias("eval_day")
    ).select(
        "session",
        col("events.aid").alias("truth"),
        col("events.type").alias("truth_types"),
        "eval_day",
    )


def score_lists(cases: DataFrame, cutoffs: Sequence[int] = CUTOFFS) -> DataFrame:
    """Compute all metrics without a shuffle, returning one row per case and cutoff ``k``.

    Cases need ``predictions`` and ``truth``. Weighted recall is added if ``truth_types`` exists.
    """
    scores = _metrics_at_k(col("k"), weighted="truth_types" in cases.columns)
    return (
        cases.withColumn("k", explode(lit(list(cutoffs))))
        .withColumns(scores)
        .drop("predictions", "truth", "truth_types")
    )


def compute_mean_metrics(
    cases: DataFrame, by: Sequence[str] = (), cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Return mean scores as ``metric_name`` (e.g. ``recall@20``), ``metric_value``, ``sessions``.

    Without ``by``, every metric has a row even when the input is empty.
    """
    scores = score_lists(cases, cutoffs)
    metric_names = [
        name for name in (*LIST_METRICS, "weighted_recall") if name in scores.columns
    ]
    means = {
        f"{name.removesuffix('_at_k')}@{k}": avg(when(col("k") == k, col(name)))
        for name in metric_names
        for k in cutoffs
    }
    return (
        scores.groupBy(*by)
        .agg(
            count_if(col("k") == cutoffs[0]).alias("sessions"),
            *(mean.alias(name) for name, mean in means.items()),
        )
        .unpivot([*by, "sessions"], list(means), "metric_name", "metric_value")
        .select(*by, "metric_name", "metric_value", "sessions")
    )


def build_objective_cases(labelled: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot ``labels`` and three prediction lists to one case per objective with ground truth."""
    labels = col("labels")
    truth_by_objective = {
        CLICKS: array_compact(array(labels[CLICKS])),
        CARTS: labels[CARTS],
        ORDERS: labels[ORDERS],
    }
    cases = (
        struct(
            lit(objective).alias("objective"),
            or_empty(f"predicted_{objective}").alias("predictions"),
            truth.alias("truth"),
        )
        for objective, truth in truth_by_objective.items()
    )
    return labelled.select(*passthrough_cols, inline(array(*cases))).filter(
        size("truth") > 0
    )


def evaluate_objectives(
    recommendations: DataFrame, labels: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Average scores per objective and cutoff. Labelled sessions without predictions score 0."""
    cases = build_objective_cases(labels.join(recommendations, "session", "left"))
    placeholder_rows = (
        labels.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(list(EVENT_TYPES))).alias("objective"))
        .withColumn("k", explode(lit(list(cutoffs))))
    )
    return (
        union_all([score_lists(cases, cutoffs), placeholder_rows])
        .groupBy("objective", "k")
        .agg(
            count("recall").alias("sessions"),
            *(avg(name).alias(name) for name in LIST_METRICS),
        )
    )


def compare_models(
    recommendations: Mapping[str, DataFrame], labels: DataFrame, k: int = 20
) -> DataFrame:
    """Compute recall, MRR and NDCG by model, objective and history length.

    Each model's DataFrame has one row per session, with ``session_length`` and three prediction
    lists.
    """
    predictions = union_all(
        [df.withColumn("model", lit(name)) for name, df in recommendations.items()]
    )
    labelled = predictions.join(labels, "session").withColumn(
        "history_band", length_band(col("session_length"))
    )
    means = (avg(name).alias(name) for name in ("recall", "mrr", "ndcg"))
    return (
        score_lists(build_objective_cases(labelled, "model", "history_band"), [k])
        .groupBy("model", "objective", "history_band")
        .agg(count("*").alias("sessions"), *means)
    )
