"""Offline experiments: the time-based split, its labels and audits, and ranking metrics."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.execution import (
    materialize,
    run_concurrently,
    new_scratch_path,
    repartition_small_scan,
)
from shoptrail.jobs.evaluation import (
    evaluate_predictions,
    build_evaluation_cases,
    record_daily_metrics,
)
from shoptrail.jobs.history import audit_stored_split, split_history
from shoptrail.models.sequence import SequenceModel
from shoptrail.operators import evaluation, ground_truth, recommend, split
from shoptrail.operators.covisitation import Matrices
from shoptrail.operators.events import flatten_events, build_item_histories
from shoptrail.operators.popularity import popular_items, collect_popular_lists
from shoptrail.plans.inputs import materialize_jsonl_files, read_repartitioned_table
from shoptrail.sources.parquet import read_table, table_path

_LINE_TABLES = ("session_lines", "prediction_lines")


def materialize_split(spark: SparkSession, data_dir: str) -> str:
    """Write a train/validation split of the history to a new directory and return its path."""
    split_dir = new_scratch_path(spark, "split")
    split_history(spark, table_path(data_dir, "history_sessions"), split_dir)
    return split_dir


def _build_split(spark: SparkSession, data_dir: str) -> split.Split:
    return split.Split.from_sessions(read_table(spark, data_dir, "history_sessions"))


def _load_evaluation_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_evaluation_cases(
        *(read_repartitioned_table(spark, data_dir, name) for name in _LINE_TABLES)
    )


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all three split tables and return the validation inputs with their labels."""
    return split_history(
        spark,
        table_path(data_dir, "history_sessions"),
        new_scratch_path(spark, "split"),
    )


def train_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions truncated to the events before the last seven days of history."""
    split_ts = split.compute_split_ts(read_table(spark, data_dir, "history_sessions"))
    return split.train_sessions(
        read_repartitioned_table(spark, data_dir, "history_sessions"), split_ts
    )


def validation_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last seven days' untruncated sessions, filtered to items seen before the split."""
    history = read_table(spark, data_dir, "history_sessions")
    return split.get_validation_sessions(history, split.compute_split_ts(history))


def audit_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six data quality checks on the stored split."""
    return audit_stored_split(spark, materialize_split(spark, data_dir))


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, null counts and session lengths for the three stored split tables."""
    return split.profile_split(
        split.Split.load(spark, materialize_split(spark, data_dir))
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the validation sessions that have a click, cart or order label."""
    return split.label_coverage(_build_split(spark, data_dir).valid_labels)


def event_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label historical events with the next click and all subsequent carts and orders."""
    return ground_truth.build_event_ground_truth(
        read_repartitioned_table(spark, data_dir, "history_sessions")
    )


def session_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six ranking metrics at three cutoffs for each session with predictions."""
    return evaluation.score_lists(
        _load_evaluation_cases(spark, data_dir).drop("eval_day")
    )


def offline_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the prediction file's mean ranking metrics to the results table and return them."""
    input_paths = (
        materialize_jsonl_files(spark, data_dir, name, keep_order=True)
        for name in _LINE_TABLES
    )
    return evaluate_predictions(
        spark, *input_paths, new_scratch_path(spark, "evaluation")
    )


def metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the daily ranking metrics and return the latest 100 rows."""
    return record_daily_metrics(
        _load_evaluation_cases(spark, data_dir), new_scratch_path(spark, "evaluation")
    )


def validate_covisitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate matrices built only from the training sessions, per objective and cutoff."""
    data_split = _build_split(spark, data_dir)
    matrices = Matrices.from_sessions(
        repartition_small_scan(materialize(data_split.train_sessions, "train-sessions"))
    )
    predictions = recommend.recommend_covisitation(
        build_item_histories(data_split.valid_inputs), matrices
    )
    return evaluation.evaluate_objectives(predictions, data_split.valid_labels)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the popularity, co-visitation and sequence models on the same validation sessions."""
    data_split = _build_split(spark, data_dir)
    histories = build_item_histories(repartition_small_scan(data_split.valid_inputs))
    train_df = materialize(data_split.train_sessions, "train-sessions")
    popular_lists, matrices, model = run_concurrently(
        spark,
        lambda: collect_popular_lists(
            popular_items(flatten_events(train_df)), recommend.LIST_SIZE
        ),
        lambda: Matrices.from_sessions(repartition_small_scan(train_df)),
        lambda: SequenceModel.load(spark, data_dir),
    )
    predictions_by_model = {
        "popular": recommend.recommend_popular(histories, popular_lists),
        "covisitation": recommend.recommend_covisitation(histories, matrices),
        "sequence": recommend.recommend_sequence(histories, model),
    }
    return evaluation.compare_models(predictions_by_model, data_split.valid_labels)
