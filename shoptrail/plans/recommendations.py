"""Recommendations for the recent sessions, from the history and the supplied sequence model."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from shoptrail.execution import materialize, run_concurrently, new_scratch_path
from shoptrail.jobs import recommend as jobs
from shoptrail.jobs.exports import store_popular_items
from shoptrail.models import retrieval, sequence
from shoptrail.models.sequence import SequenceModel
from shoptrail.operators import covisitation, recommend
from shoptrail.operators.events import (
    flatten_events,
    build_item_histories,
    get_time_bounds,
)
from shoptrail.operators.ordering import union_all
from shoptrail.operators.popularity import popular_items, collect_popular_lists
from shoptrail.plans import item_graph
from shoptrail.plans.inputs import read_repartitioned_table
from shoptrail.schemas import PREDICTED_LISTS
from shoptrail.sources.parquet import read_table, table_path

# What can be absent, and the matrices that are missing then.
OUTAGES = {
    "clicks": ["clicks"],
    "carts_orders": ["carts_orders"],
    "buy2buy": ["buy2buy"],
    "recommender": ["clicks", "carts_orders", "buy2buy"],
}


def _read_recent_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_item_histories(
        read_repartitioned_table(spark, data_dir, "recent_sessions")
    )


def _read_history_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_events(
        read_table(spark, data_dir, "history_sessions"), ["aid", "type"]
    )


def _matrices(spark: SparkSession, data_dir: str) -> covisitation.Matrices:
    return covisitation.Matrices.from_sessions(
        read_repartitioned_table(spark, data_dir, "history_sessions")
    )


def _write_recommender_artifacts(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Store the history's matrices and popular items, and name the folders of a recommender."""
    folder = new_scratch_path(spark, "recommender")
    events = _read_history_events(spark, data_dir)
    run_concurrently(
        spark,
        lambda: _matrices(spark, data_dir).store(folder),
        lambda: store_popular_items(events, folder),
    )
    return {"matrices": folder, "popular": folder, "model": data_dir}


def build_hybrid_recommender(
    spark: SparkSession, data_dir: str
) -> recommend.HybridRecommender:
    """The recommender that the history and the supplied model give, as loaded from storage."""
    return jobs.load_recommender(spark, **_write_recommender_artifacts(spark, data_dir))


def recommend_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every recent session, the 20 unseen items it is most likely to click."""
    bounds = get_time_bounds(read_table(spark, data_dir, "history_sessions"))
    matrix = covisitation.build_clicks_matrix(
        item_graph.covisit_pairs(spark, data_dir), *bounds
    )
    return recommend.recommend_clicks(
        _read_recent_histories(spark, data_dir), materialize(matrix, "clicks")
    )


def recommend_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every recent session, the 20 unseen items it is most likely to cart or order."""
    matrices = run_concurrently(
        spark,
        lambda: materialize(
            item_graph.carts_orders_matrix(spark, data_dir), "carts-orders"
        ),
        lambda: materialize(item_graph.buy2buy_matrix(spark, data_dir), "buy2buy"),
    )
    return recommend.recommend_buys(_read_recent_histories(spark, data_dir), *matrices)


def recommend_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists for the recent sessions with under three events: co-visitation, then popular items."""
    pool = recommend.POPULAR_POOL_FACTOR * recommend.LIST_SIZE
    popular = popular_items(_read_history_events(spark, data_dir), pool)
    matrices, lists = run_concurrently(
        spark,
        lambda: _matrices(spark, data_dir),
        lambda: collect_popular_lists(popular, pool),
    )
    short = _read_recent_histories(spark, data_dir).filter(
        size("aids") < recommend.COVISITATION_FROM
    )
    return recommend.recommend_cold_start(short, matrices, lists)


def recommend_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists for every recent session, from the model that suits its length."""
    return build_hybrid_recommender(spark, data_dir).recommend(
        _read_recent_histories(spark, data_dir)
    )


def recommend_live_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists for every session that called the event endpoint, from its stored history."""
    store = new_scratch_path(spark, "session-store")
    requests = table_path(data_dir, "event_requests")
    folders, _ = run_concurrently(
        spark,
        lambda: _write_recommender_artifacts(spark, data_dir),
        lambda: jobs.store_session_histories(spark, requests, store),
    )
    return jobs.recommend_live_sessions(
        spark, f"{store}/session_histories", store, **folders
    )


def recommend_with_absent_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each recent session served from matrices would get in each of the ``OUTAGES``."""
    folders = _write_recommender_artifacts(spark, data_dir)
    intact = jobs.load_recommender(spark, **folders)
    histories = materialize(_read_recent_histories(spark, data_dir), "histories")
    short = histories.filter(size("aids") < recommend.SEQUENCE_FROM)
    model_used = recommend.select_model(col("session_length")).alias("model_used")

    def lists_without(absent: str) -> DataFrame:
        matrices = covisitation.Matrices.load(
            spark, folders["matrices"], OUTAGES[absent]
        )
        lists = replace(intact, matrices=matrices).recommend_short(short)
        name = lit(absent).alias("absent")
        return lists.select(
            name, "session", "session_length", model_used, *PREDICTED_LISTS
        )

    return union_all(
        run_concurrently(spark, *(partial(lists_without, name) for name in OUTAGES))
    )


def ab_route_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent sessions assigned stably to co-visitation or the sequence model, with their lists."""
    matrices = _matrices(spark, data_dir)
    return recommend.ab_route(
        _read_recent_histories(spark, data_dir),
        matrices,
        SequenceModel.load(spark, data_dir),
    )


def prepare_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recent session as the padded item sequence and mask that the sequence model takes."""
    items = read_table(spark, data_dir, "item_vectors")
    return sequence.prepare_sequences(
        build_item_histories(read_table(spark, data_dir, "recent_sessions")), items
    )


def encode_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vector for every recent session that has an item known to the sequence model."""
    return SequenceModel.load(spark, data_dir).encode(
        _read_recent_histories(spark, data_dir)
    )


def sequence_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequence model's lists for every recent session, from its whole catalogue."""
    lists = recommend.recommend_sequence(
        _read_recent_histories(spark, data_dir), SequenceModel.load(spark, data_dir)
    )
    return lists.drop("session_length")


def approximate_sequence_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearly the sequence model's 20 best items per recent session, found through an index."""
    return retrieval.approximate_top_k_items(
        _read_recent_histories(spark, data_dir), SequenceModel.load(spark, data_dir)
    )
