"""Cluster sessions into three shopper segments using k-means on behavioural features."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    count,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
    zip_with,
)

from shoptrail.execution import materialize, run_concurrently
from shoptrail.functions.lists import complete_events
from shoptrail.functions.vectors import squared_norm
from shoptrail.operators.funnels import summarize_sessions

FEATURES = ("n_clicks", "n_carts", "n_orders", "n_items", "duration_s")
SEGMENTS = ("quick_buyer", "heavy_browser", "window_shopper")


def _weighted_points(points: DataFrame) -> DataFrame:
    """Deduplicate points and weight each by its session count."""
    return (
        points.groupBy("point")
        .agg(count("*").alias("sessions"))
        .sortWithinPartitions("point")
        .select(array_to_vector("point").alias("features"), "sessions")
    )


def _fit_centroids(
    weighted_points: DataFrame, restarts: int, seed: int
) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means run; restarts help avoid poor local optima."""
    first_rows = weighted_points.take(len(SEGMENTS) + 1)
    if len(first_rows) <= len(SEGMENTS):
        return [row.features.toArray().tolist() for row in first_rows]
    k_means = partial(
        KMeans,
        k=len(SEGMENTS),
        weightCol="sessions",
        initMode="random",
        maxIter=40,
        tol=0.01,
    )
    runs = (
        partial(k_means(seed=seed + run).fit, weighted_points)
        for run in range(restarts)
    )
    models = run_concurrently(weighted_points.sparkSession, *runs)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _nearest_cluster(centroids: Sequence[list[float]]) -> Column:
    deltas = (
        zip_with("point", lit(centroid), lambda x, y: x - y) for centroid in centroids
    )
    distances = (
        struct(squared_norm(delta), lit(cluster_id).alias("cluster"))
        for cluster_id, delta in enumerate(deltas)
    )
    return array_min(array(*distances))["cluster"]


def _segment_name(assignments: DataFrame) -> Column:
    """Map cluster ids to segment names.

    The cluster with the most orders per item is ``quick_buyer``. The rest are ``heavy_browser`` and
    ``window_shopper``, in descending order of mean clicks.
    """
    clusters = (
        assignments.groupBy("cluster")
        .agg(
            (F.sum("n_orders") / F.sum("n_items")).alias("orders_per_item"),
            avg("n_clicks").alias("mean_clicks"),
        )
        .collect()
    )
    buyer_cluster = max(clusters, key=lambda cluster: cluster.orders_per_item)
    others = sorted(
        set(clusters) - {buyer_cluster}, key=lambda cluster: -cluster.mean_clicks
    )
    labelled = zip([buyer_cluster, *others], SEGMENTS)
    return coalesce(
        *(when(F.col("cluster") == row.cluster, name) for row, name in labelled)
    )


def cluster_sessions(
    sessions: DataFrame, restarts: int = 6, seed: int = 0
) -> DataFrame:
    """Return the five features and ``segment`` of each session with at least one complete event.

    The features are heavy-tailed, so they are log-transformed and standardized before clustering.
    """
    features = summarize_sessions(
        sessions.withColumn("events", complete_events("events"))
    )
    features = materialize(features.select("session", *FEATURES), "session-figures")
    log_cols = [log1p(name) for name in FEATURES]
    n_sessions, means, stddevs = features.agg(
        count("*"), array(*map(avg, log_cols)), array(*map(stddev_pop, log_cols))
    ).first()
    if n_sessions == 0:
        return features.withColumn("segment", lit(None).cast("string"))

    scaled = (
        (col - mean) / (stddev or 1.0)
        for col, mean, stddev in zip(log_cols, means, stddevs)
    )
    points = features.withColumn("point", array(*scaled))
    weighted_points = materialize(_weighted_points(points), "behaviours")
    assignments = points.withColumn(
        "cluster", _nearest_cluster(_fit_centroids(weighted_points, restarts, seed))
    )
    return assignments.select(
        "session", *FEATURES, _segment_name(assignments).alias("segment")
    )


def segment_profiles(assignments: DataFrame) -> DataFrame:
    """Return the session count and feature means for each segment."""
    means = (avg(name).alias(f"avg_{name}") for name in FEATURES)
    return assignments.groupBy("segment").agg(count("*").alias("sessions"), *means)
