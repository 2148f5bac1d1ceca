"""Batch jobs over nested sessions in Parquet. Each job overwrites its previous output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.execution import repartition_small_scan
from shoptrail.models import clusters, item_vectors, training
from shoptrail.operators import covisitation, profiles, split
from shoptrail.operators.evaluation import evaluate_objectives
from shoptrail.operators.events import (
    flatten_events,
    build_item_histories,
    observe_time_bounds,
)
from shoptrail.operators.popularity import item_long_tail
from shoptrail.operators.recommend import LIST_SIZE, recommend_sequence
from shoptrail.sources.parquet import read_sessions, replace_table, replace_tables


def profile_datasets(
    spark: SparkSession, history: str, recent: str, output: str
) -> DataFrame:
    """Write five profiling tables comparing the two datasets and return ``dataset_stats``."""
    datasets = {
        "history": read_sessions(spark, history),
        "recent": read_sessions(spark, recent),
    }

    def flatten_datasets(*fields: str) -> dict[str, DataFrame]:
        return {name: flatten_events(df, fields) for name, df in datasets.items()}

    tables = {
        "dataset_stats": profiles.per_dataset(profiles.dataset_stats, datasets),
        "session_length_stats": profiles.per_dataset(
            profiles.session_length_stats, datasets
        ),
        "event_type_counts": profiles.per_dataset(
            profiles.event_type_counts, flatten_datasets("type")
        ),
        "hour_of_day_counts": profiles.per_dataset(
            profiles.hour_of_day_counts, flatten_datasets("ts", "type")
        ),
        "item_long_tail": profiles.per_dataset(item_long_tail, flatten_datasets("aid")),
    }
    return replace_tables(tables, output)["dataset_stats"]


def build_matrices(spark: SparkSession, history: str, output: str) -> DataFrame:
    """Write the co-visitation pairs, the buy pairs and the three matrices built from them."""
    sessions = read_sessions(spark, history)
    observed_sessions, get_time_bounds = observe_time_bounds(sessions)
    pair_tables = {
        "covisit_pairs": covisitation.covisit_pairs(repartition_small_scan(sessions)),
        "buy_pairs": covisitation.buy_pairs(observed_sessions),
    }
    covisit_pairs, buy_pairs = replace_tables(pair_tables, output).values()
    matrices = covisitation.Matrices.from_pairs(
        covisit_pairs, buy_pairs, get_time_bounds()
    )
    return covisitation.stack_matrices(matrices.store(output))


def split_history(
    spark: SparkSession,
    history: str,
    output: str,
    test_days: int = split.TEST_DAYS,
    seed: int = split.SEED,
) -> DataFrame:
    """Write training sessions, validation inputs and labels; return the labelled inputs."""
    sessions = read_sessions(spark, history)
    return (
        split.Split.from_sessions(sessions, test_days, seed)
        .store(output)
        .labelled_inputs()
    )


def audit_stored_split(spark: SparkSession, split_folder: str) -> DataFrame:
    """Check a stored split for mismatched ids, leakage, empty sessions, unseen items and order."""
    return split.audit_split(split.Split.load(spark, split_folder))


def segment_sessions(spark: SparkSession, history: str, output: str) -> DataFrame:
    """Cluster sessions, write the segment assignments and profiles, and return the assignments."""
    assignments = clusters.cluster_sessions(read_sessions(spark, history))
    assignments = replace_table(assignments, f"{output}/session_segments")
    replace_table(clusters.segment_profiles(assignments), f"{output}/segment_profiles")
    return assignments


def learn_vectors(spark: SparkSession, history: str, output: str) -> DataFrame:
    """Train, write and return embeddings for items with at least five events."""
    histories = build_item_histories(
        repartition_small_scan(read_sessions(spark, history))
    )
    return replace_table(
        item_vectors.learn_item_vectors(histories), f"{output}/item_embeddings"
    )


def train_model(
    spark: SparkSession,
    split_folder: str,
    output: str,
    epochs: int = training.TrainingSettings.epochs,
) -> DataFrame:
    """Train the sequence model on a stored split, save it, and evaluate it on the validation set.

    Evaluation uses the reloaded model and the same code path as serving.
    """
    data_split = split.Split.load(spark, split_folder)
    settings = training.TrainingSettings(epochs=epochs)
    model, losses = training.train_sequence_model(
        build_item_histories(data_split.train_sessions), settings
    )
    model = training.save_model(spark, model, output)
    recommendations = recommend_sequence(
        build_item_histories(repartition_small_scan(data_split.valid_inputs)), model
    )
    return evaluate_objectives(
        recommendations, data_split.valid_labels, [LIST_SIZE]
    ).withColumns(
        {
            "n_items": lit(model.n_items).cast("long"),
            "epoch_losses": lit(losses).cast("array<double>"),
        }
    )
