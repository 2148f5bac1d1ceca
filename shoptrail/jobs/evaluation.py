"""Offline evaluation of a file of ranked predictions against a file of sessions."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, desc, lit, struct, zeroifnull

from shoptrail.operators.evaluation import (
    compute_mean_metrics,
    build_session_ground_truth,
)
from shoptrail.operators.ordering import top_k
from shoptrail.sources.json_lines import (
    last_line_per_session,
    parse_predictions,
    parse_sessions,
    read_lines,
)
from shoptrail.sources.parquet import read_or_empty


def build_evaluation_cases(
    session_lines: DataFrame, prediction_lines: DataFrame
) -> DataFrame:
    """Inner-join ground truth with predictions, using the last line per session in each input."""
    sessions = last_line_per_session(parse_sessions(session_lines), "events")
    predictions = last_line_per_session(
        parse_predictions(prediction_lines), "predictions"
    )
    return build_session_ground_truth(sessions).join(predictions, "session")


def evaluate_predictions(
    spark: SparkSession, sessions: str, predictions: str, output: str
) -> DataFrame:
    """Append this run's mean metrics to the ``evaluation_results`` table and return them."""
    mean_metrics = compute_mean_metrics(
        build_evaluation_cases(
            read_lines(spark, sessions), read_lines(spark, predictions)
        )
    )
    run_id = uuid.uuid4().hex
    path = f"{output}/evaluation_results"
    results_df = mean_metrics.withColumns(
        {"run_id": lit(run_id), "evaluated_at": current_timestamp()}
    )
    results_df.write.parquet(path, mode="append")
    stored_df = spark.read.schema(results_df.schema).parquet(path)
    return stored_df.filter(col("run_id") == run_id).select(mean_metrics.columns)


def record_daily_metrics(cases: DataFrame, output: str, limit: int = 100) -> DataFrame:
    """Append new or changed daily metrics to ``metric_history`` and return the latest records.

    A metric whose value has changed, e.g. because the day was first evaluated on partial data, is
    appended with the next ``revision``. The highest revision is the current one.
    """
    spark = cases.sparkSession
    path = f"{output}/metric_history"
    key_cols = ["eval_day", "metric_name"]
    daily_metrics = compute_mean_metrics(
        cases.dropna(subset="eval_day"), by=["eval_day"]
    )
    schema = daily_metrics.withColumn("revision", lit(0)).schema

    def read_latest_revisions() -> DataFrame:
        return top_k(
            read_or_empty(spark, path, schema), key_cols, [desc("revision")], 1
        )

    joined_df = daily_metrics.join(
        read_latest_revisions().select(*key_cols, struct("*").alias("old")),
        key_cols,
        "left",
    )
    changed_df = joined_df.filter(
        "old IS NULL OR sessions != old.sessions OR abs(metric_value - old.metric_value) > 1e-12"
    )
    revision = (zeroifnull("old.revision") + 1).alias("revision")
    changed_df.select(*daily_metrics.columns, revision).write.parquet(
        path, mode="append"
    )
    return (
        read_latest_revisions()
        .select(daily_metrics.columns)
        .orderBy(desc("eval_day"), "metric_name")
        .limit(limit)
    )


def track_metrics(
    spark: SparkSession, sessions: str, predictions: str, output: str
) -> DataFrame:
    """Record mean metrics by session start date and return the latest records."""
    cases = build_evaluation_cases(
        read_lines(spark, sessions), read_lines(spark, predictions)
    )
    return record_daily_metrics(cases, output)
