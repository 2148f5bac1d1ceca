"""Ranking metrics that compare a prediction array with a ground-truth array.

Both arrays must be non-null. Null predictions count as misses, and every metric is 0 when there
are no hits.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    coalesce,
    create_map,
    get,
    lit,
    log2,
    size,
    transform,
    try_element_at,
    when,
)

from shoptrail.functions.arithmetic import safe_divide
from shoptrail.functions.lists import total
from shoptrail.schemas import CARTS, CLICKS, ORDERS

# Weight of each ground-truth event type in weighted recall.
RECALL_WEIGHTS = {CLICKS: 0.1, CARTS: 0.3, ORDERS: 0.6}
OTHER_TYPE_WEIGHT = 0.1


def _distinct_hits(predicted: Column, truth: Column, k: Column | int) -> Column:
    return size(array_intersect(truth, F.slice(predicted, 1, k)))


def _discount(index: Column) -> Column:
    return 1.0 / log2(index + 2)


def recall_at_k(predicted: Column, truth: Column, k: Column | int) -> Column:
    """Compute distinct hits / distinct ground-truth items, with no ``k`` cap on the denominator."""
    return safe_divide(_distinct_hits(predicted, truth, k), size(array_distinct(truth)))


def precision_at_k(predicted: Column, truth: Column, k: Column | int) -> Column:
    """Compute distinct hits / ``k``, even when there are fewer than ``k`` predictions."""
    return safe_divide(_distinct_hits(predicted, truth, k), lit(k))


def hit_rate_at_k(predicted: Column, truth: Column, k: Column | int) -> Column:
    """Return 1 if any of the top ``k`` predictions is in the ground truth, otherwise 0."""
    return (_distinct_hits(predicted, truth, k) > 0).cast("double")


def mrr_at_k(predicted: Column, truth: Column, k: Column | int) -> Column:
    """Compute the reciprocal rank of the first hit in the top ``k`` predictions."""
    hits = transform(F.slice(predicted, 1, k), lambda aid: array_contains(truth, aid))
    return safe_divide(lit(1.0), array_position(hits, True))


def ndcg_at_k(predicted: Column, truth: Column, k: Column | int) -> Column:
    """Compute DCG / ideal DCG. Duplicate hits each add gain, so the result can exceed 1."""
    gains = transform(
        F.slice(predicted, 1, k),
        lambda aid, index: when(array_contains(truth, aid), _discount(index)).otherwise(
            0.0
        ),
    )
    ideal_gains = transform(F.slice(truth, 1, k), lambda _, index: _discount(index))
    return safe_divide(total(gains), total(ideal_gains))


def weighted_recall_at_k(
    predicted: Column,
    truth: Column,
    truth_types: Column,
    k: Column | int,
    weights: Mapping[str, float] = RECALL_WEIGHTS,
) -> Column:
    """Compute recall@k over ground-truth events, weighted by event type.

    ``truth_types`` holds the event type of each ``truth`` element. If the two arrays differ in
    length, the extra elements are ignored.
    """
    weight_by_type = create_map(
        *(lit(part) for pair in weights.items() for part in pair)
    )
    truth_weights = transform(
        F.slice(truth_types, 1, size(truth)),
        lambda event_type: coalesce(
            try_element_at(weight_by_type, event_type), lit(OTHER_TYPE_WEIGHT)
        ),
    )
    hit_weights = transform(
        truth_weights,
        lambda weight, index: when(
            array_position(predicted, get(truth, index)).between(1, k), weight
        ).otherwise(0.0),
    )
    return safe_divide(total(hit_weights), total(truth_weights))
