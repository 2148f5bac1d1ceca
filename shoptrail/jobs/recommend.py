"""Batch recommendation from stored matrices, popular items and a stored sequence model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail import schemas
from shoptrail.execution import materialize, run_concurrently, repartition_small_scan
from shoptrail.functions.lists import or_empty
from shoptrail.jobs.exports import read_popular_items
from shoptrail.models.sequence import SequenceModel
from shoptrail.operators.covisitation import Matrices
from shoptrail.operators.events import build_item_histories
from shoptrail.operators.popularity import collect_popular_lists
from shoptrail.operators.recommend import (
    LIST_SIZE,
    POPULAR_POOL_FACTOR,
    HybridRecommender,
)
from shoptrail.operators.visits import get_session_histories
from shoptrail.sources.messages import accepted_events, validate_requests
from shoptrail.sources.parquet import read_sessions, replace_table


def load_recommender(
    spark: SparkSession, matrices: str, popular: str, model: str, k: int = LIST_SIZE
) -> HybridRecommender:
    """Load the hybrid recommender from the outputs of the matrix, popularity and training jobs."""
    components = run_concurrently(
        spark,
        lambda: Matrices.load(spark, matrices),
        lambda: collect_popular_lists(
            read_popular_items(spark, popular), POPULAR_POOL_FACTOR * k
        ),
        lambda: SequenceModel.load(spark, model),
    )
    return HybridRecommender(*components, k=k)


def recommend_sessions(
    spark: SparkSession,
    sessions: str,
    matrices: str,
    popular: str,
    model: str,
    output: str,
    k: int = LIST_SIZE,
) -> DataFrame:
    """Overwrite the ``recommendations`` table with three item lists per nested session."""
    histories = build_item_histories(
        repartition_small_scan(read_sessions(spark, sessions))
    )
    recommendations = load_recommender(spark, matrices, popular, model, k).recommend(
        histories
    )
    return replace_table(recommendations, f"{output}/recommendations")


def store_session_histories(
    spark: SparkSession, requests: str, output: str
) -> DataFrame:
    """Overwrite the ``session_histories`` table with each requesting session's latest visit."""
    validated = validate_requests(
        repartition_small_scan(
            spark.read.schema(schemas.REQUESTS_SCHEMA).parquet(requests)
        )
    )
    validated = materialize(validated.drop("body"), "requests")
    histories = get_session_histories(accepted_events(validated), validated)
    return replace_table(histories, f"{output}/session_histories")


def recommend_live_sessions(
    spark: SparkSession,
    session_ids: str,
    store: str,
    matrices: str,
    popular: str,
    model: str,
    k: int = LIST_SIZE,
) -> DataFrame:
    """Return three recommendation lists per input ``session_id``, using only its stored history.

    Sessions missing from ``store`` fall back to the most popular items. Nothing is modified or
    logged.
    """
    requested = spark.read.parquet(session_ids).select("session_id").dropna().distinct()
    joined = requested.join(
        spark.read.parquet(f"{store}/session_histories"), "session_id", "left"
    )
    histories = joined.select(
        col("session_id").alias("session"), or_empty("aids").alias("aids")
    )
    recommendations = load_recommender(spark, matrices, popular, model, k).recommend(
        histories
    )
    return recommendations.withColumnRenamed("session", "session_id")
