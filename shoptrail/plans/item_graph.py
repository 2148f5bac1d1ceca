"""Item co-occurrence plans: co-visitation matrices, market basket analysis and affinity groups."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.execution import new_scratch_path
from shoptrail.jobs.history import build_matrices
from shoptrail.jobs.incremental import PurchaseMatrices
from shoptrail.operators import affinity, baskets, covisitation
from shoptrail.operators.events import get_time_bounds
from shoptrail.plans.inputs import split_log_into_loads, read_repartitioned_table
from shoptrail.sources.parquet import read_table, table_path


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned_table(spark, data_dir, "history_sessions")


def covisit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair events on different items within 24 hours, using each session's latest 30 events."""
    return covisitation.covisit_pairs(_read_history(spark, data_dir))


def buy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's distinct pairs of items carted or ordered within 14 days."""
    return covisitation.buy_pairs(_read_history(spark, data_dir))


def carts_orders_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 co-visited items per item, weighted toward carts and orders."""
    return covisitation.build_carts_orders_matrix(covisit_pairs(spark, data_dir))


def buy2buy_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item, return the 15 items most often carted or ordered in the same session."""
    return covisitation.build_buy2buy_matrix(buy_pairs(spark, data_dir))


def clicks_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 co-visited items per item, weighted by recency."""
    time_bounds = get_time_bounds(read_table(spark, data_dir, "history_sessions"))
    matrix = covisitation.build_clicks_matrix(
        covisit_pairs(spark, data_dir), *time_bounds
    )
    return matrix.select(*covisitation.EDGE_COLUMNS)


def build_covisitation_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and return all three co-visitation matrices."""
    history_path = table_path(data_dir, "history_sessions")
    return build_matrices(spark, history_path, new_scratch_path(spark, "matrices"))


def retrain_matrices_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both purchase matrices from history, then merge in the event log incrementally."""
    matrices = PurchaseMatrices(spark, new_scratch_path(spark, "buying-matrices"))
    matrices.add_history(_read_history(spark, data_dir))
    for load_id, load_df in split_log_into_loads(spark, data_dir).items():
        matrices.add_load(load_df, load_id)
    return covisitation.stack_matrices(matrices.read())


def item_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules, with confidence and lift, for items carted or ordered together."""
    return baskets.mine_association_rules(
        read_table(spark, data_dir, "history_sessions")
    )


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two to four items carted or ordered in the same session."""
    return baskets.mine_frequent_item_sets(
        read_table(spark, data_dir, "history_sessions")
    )


def item_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into connected components over strong, reciprocal buy2buy edges."""
    return affinity.affinity_groups(buy2buy_matrix(spark, data_dir))
