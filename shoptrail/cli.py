"""Command-line interface with one subcommand per batch or streaming job."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import evaluation, exports, history, incremental, logs, recommend
from shoptrail.sources.database import Database
from shoptrail.sources.topics import as_requests, open_topic
from shoptrail.streaming import (
    alerts,
    carts,
    endpoint,
    ingest,
    serving,
    sessions,
    windows,
)
from shoptrail.streaming.evaluation import start_click_evaluation, start_list_evaluation
from shoptrail.streaming.monitoring import LiveMonitoring
from shoptrail.streaming.runtime import StreamHome

# Batch jobs take a SparkSession followed by scalar parameters, which become CLI options.
BATCH_JOBS = {
    "convert-sessions": exports.convert_sessions,
    "batch-analysis": exports.batch_analysis,
    "funnel-analysis": exports.funnel_analysis,
    "latest-reports": exports.latest_reports,
    "latest-hours": exports.latest_hours,
    "latest-alerts": alerts.latest_alerts,
    "seed-popular-items": exports.seed_popular_items,
    "profile": history.profile_datasets,
    "build-matrices": history.build_matrices,
    "split": history.split_history,
    "audit-split": history.audit_stored_split,
    "segment-sessions": history.segment_sessions,
    "learn-item-vectors": history.learn_vectors,
    "train-model": history.train_model,
    "recommend": recommend.recommend_sessions,
    "store-histories": recommend.store_session_histories,
    "recommend-live": recommend.recommend_live_sessions,
    "evaluate": evaluation.evaluate_predictions,
    "track-metrics": evaluation.track_metrics,
    "nest-log": logs.nest_event_log,
    "archive-log": logs.archive_log,
    "publish-hourly-stats": logs.publish_hourly_stats,
    "publish-table": logs.publish_table,
    "import-server-tables": logs.import_server_tables,
    "update-item-stats": incremental.update_item_stats,
    "refresh-matrices": incremental.refresh_matrices,
}

# Streaming jobs take one stream per listed topic, followed by a StreamHome.
STREAMING_JOBS = {
    "endpoint": (endpoint.start_endpoint, ["requests"]),
    "ingest": (ingest.start_ingest, ["requests"]),
    "serve": (serving.start_serving, ["requests"]),
    "decode": (ingest.start_decoding, ["events"]),
    "monitor": (LiveMonitoring, ["events"]),
    "live-funnel": (windows.start_live_funnel, ["events"]),
    "trending-items": (windows.start_trending_items, ["events"]),
    "all-alerts": (alerts.start_all_alerts, ["events"]),
    "bot-alerts": (alerts.start_bot_alerts, ["events"]),
    "large-cart-alerts": (alerts.start_large_cart_alerts, ["events"]),
    "click-fraud-alerts": (alerts.start_click_fraud_alerts, ["events"]),
    "session-state": (sessions.start_session_state, ["events"]),
    "abandoned-carts": (carts.start_abandoned_carts, ["events"]),
    "enrich": (sessions.start_enrichment, ["events"]),
    "evaluate-online": (start_list_evaluation, ["events", "predictions"]),
    "evaluate-clicks-online": (start_click_evaluation, ["events", "predictions"]),
}

_RECOMMENDING_JOBS = (endpoint.start_endpoint, serving.start_serving)
_RECOMMENDER_FOLDERS = ("matrices", "popular", "model")


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).partition("\n")[0].replace("``", "")


def add_batch_commands(subparsers, jobs: Mapping[str, Callable]) -> None:
    """Add a subcommand for each job, exposing the job's parameters as options."""
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=_get_job_summary(job), description=inspect.getdoc(job)
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=int if parameter.annotation is int else str,
                required=parameter.default is parameter.empty,
                default=parameter.default,
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="shoptrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")
    add_batch_commands(subparsers, BATCH_JOBS)

    for name, (start_job, topics) in STREAMING_JOBS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_job_summary(start_job),
            description=inspect.getdoc(start_job),
        )
        for topic in topics:
            subparser.add_argument(
                f"--{topic}", required=True, help="kafka://servers/name or a folder"
            )
        subparser.add_argument(
            "--home", required=True, help="shared folder for results and state"
        )
        subparser.add_argument(
            "--interval", help="such as '1 minute'; by default, catch up and end"
        )
        subparser.add_argument(
            "--kafka-servers", help="publish to Kafka rather than into the home"
        )
        subparser.add_argument(
            "--url", help="JDBC database that also gets the funnel and alerts"
        )
        if start_job in _RECOMMENDING_JOBS:
            for folder in _RECOMMENDER_FOLDERS:
                subparser.add_argument(f"--{folder}", required=True)
    return parser


def _read_topic(spark: SparkSession, topic: str, address: str) -> DataFrame:
    messages = open_topic(address).stream(spark)
    return as_requests(messages) if topic == "requests" else messages


def _run_stream(spark: SparkSession, command: str, options: dict) -> None:
    start_job, topics = STREAMING_JOBS[command]
    database = Database(options["url"]) if options["url"] else None
    workspace = StreamHome(
        options["home"], options["interval"], options["kafka_servers"], database
    )
    job_args = [
        *(_read_topic(spark, topic, options[topic]) for topic in topics),
        workspace,
    ]
    if start_job in _RECOMMENDING_JOBS:
        folders = (options[folder] for folder in _RECOMMENDER_FOLDERS)
        job_args.append(recommend.load_recommender(spark, *folders))
    start_job(*job_args).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Master, memory and all other Spark settings come from ``spark-submit``."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    spark = SparkSession.builder.appName(f"shoptrail {command}").getOrCreate()
    if command in BATCH_JOBS:
        BATCH_JOBS[command](spark, **options).show(truncate=60)
    else:
        _run_stream(spark, command, options)
