"""Item embeddings learned from co-visitation within sessions.

Each embedding is initialized to a random unit vector and iteratively updated from its co-visited
neighbours: a random projection of the co-visitation graph's powers (Chen et al., "Fast and
Accurate Network Embeddings via Very Sparse Random Projection", 2019). Each step is a join and an
aggregation, so neither the vocabulary nor the embeddings ever have to fit on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    explode_outer,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sqrt,
    stack,
    transform,
    xxhash64,
    zip_with,
)

from shoptrail.execution import materialize, run_concurrently
from shoptrail.functions.vectors import l2_normalize, vector_sum

WIDTH = 32
MIN_EVENTS = 5

# Weight of an item's previous embedding, relative to a combined weight of 1 for its neighbours.
INERTIA = 0.5


def neighbour_counts(histories: DataFrame, window_size: int) -> DataFrame:
    """Count item pairs at most ``window_size`` events apart, as ``a, b, count`` with ``a < b``."""
    aids = col("aids")
    pair_arrays = (
        arrays_zip(aids.alias("x"), F.slice(aids, distance + 1, size(aids)).alias("y"))
        for distance in range(1, window_size + 1)
    )
    return (
        histories.select(inline(concat(*pair_arrays)))
        .filter(col("x") != col("y"))
        .groupBy(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
        .count()
    )


def learn_item_vectors(
    histories: DataFrame,
    width: int = WIDTH,
    min_events: int = MIN_EVENTS,
    window_size: int = 3,
    steps: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Learn unit vectors for items with at least ``min_events``, as ``aid, n_events, embedding``.

    Each neighbour's weight is divided by the square root of its event count so that popular items
    do not dominate. Rarer items are excluded from the output but still take part in propagation.
    """
    counts = (
        histories.select(explode_outer("aids").alias("aid"))
        .dropna()
        .groupBy("aid")
        .count()
    )
    noise = transform(
        sequence(lit(1), lit(width)),
        lambda dim: xxhash64(lit(seed), "aid", dim) / 2.0**63,
    )
    initial_vectors = counts.select(
        "aid", col("count").alias("n_events"), l2_normalize(noise).alias("embedding")
    )
    vectors, pairs = run_concurrently(
        histories.sparkSession,
        lambda: materialize(initial_vectors, "item-vectors"),
        lambda: materialize(
            neighbour_counts(histories, window_size), "item-neighbours"
        ),
    )
    edges = pairs.select(
        "count", stack(lit(2), "a", "b", "b", "a").alias("aid", "target")
    )

    for _ in range(steps):
        neighbour_sums = (
            edges.join(vectors, "aid")
            .withColumn("pull", col("count") / sqrt("n_events"))
            .groupBy(col("target").alias("aid"))
            .agg(vector_sum("embedding", width, "pull").alias("pulled"))
        )
        updated = zip_with(
            l2_normalize(col("pulled")),
            "embedding",
            lambda new, old: new + INERTIA * old,
        )
        vectors = vectors.join(neighbour_sums, "aid", "left").select(
            "aid",
            "n_events",
            coalesce(l2_normalize(updated), "embedding").alias("embedding"),
        )
        vectors = materialize(vectors, "item-vectors")
    return vectors.filter(col("n_events") >= min_events)
