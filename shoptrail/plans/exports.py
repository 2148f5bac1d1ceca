"""Reports on the raw session export, ``session_lines``."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.execution import new_scratch_path
from shoptrail.jobs import exports
from shoptrail.operators import funnels, popularity
from shoptrail.plans.inputs import materialize_jsonl_files, read_repartitioned_table
from shoptrail.sources.json_lines import parse_sessions


def load_export_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity counts per session, aggregated across all of its export lines."""
    return funnels.aggregate_session_activity(
        parse_sessions(read_repartitioned_table(spark, data_dir, "session_lines"))
    )


def convert_sessions_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the export to typed, nested Parquet, quarantining invalid lines."""
    export_path = materialize_jsonl_files(spark, data_dir, "session_lines")
    return exports.convert_sessions(
        spark, export_path, new_scratch_path(spark, "converted")
    )


def batch_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four batch report tables and return the hourly traffic."""
    export_path = materialize_jsonl_files(spark, data_dir, "session_lines")
    return exports.batch_analysis(
        spark, export_path, new_scratch_path(spark, "batch-report")
    )


def funnel_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the funnel report and return the stored session and item funnels."""
    export_path = materialize_jsonl_files(spark, data_dir, "session_lines")
    return exports.funnel_analysis(
        spark, export_path, new_scratch_path(spark, "funnel-report")
    )


def latest_stored_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the funnel report, then the batch report, and return the dashboard data."""
    export_path = materialize_jsonl_files(spark, data_dir, "session_lines")
    output_dir = new_scratch_path(spark, "reports")
    exports.funnel_analysis(spark, export_path, output_dir)
    exports.batch_analysis(spark, export_path, output_dir)
    return exports.latest_reports(spark, output_dir)


def latest_stored_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch report and return the latest 24 hourly traffic rows for the dashboard."""
    output_dir = new_scratch_path(spark, "reports")
    exports.batch_analysis(
        spark, materialize_jsonl_files(spark, data_dir, "session_lines"), output_dir
    )
    return exports.latest_hours(spark, output_dir)


def seed_popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the top 100 items per event type, used for cold starts."""
    export_path = materialize_jsonl_files(spark, data_dir, "session_lines")
    return exports.seed_popular_items(
        spark, export_path, new_scratch_path(spark, "popularity")
    )


def popular_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the popularity table and return its top ten items each for clicks, carts and orders."""
    output_dir = new_scratch_path(spark, "popularity")
    exports.seed_popular_items(
        spark, materialize_jsonl_files(spark, data_dir, "session_lines"), output_dir
    )
    return popularity.filter_popular_items(
        exports.read_popular_items(spark, output_dir)
    )


def session_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, share, mean length and mean duration for buyers, cart abandoners and browsers."""
    return funnels.session_segments(load_export_activity(spark, data_dir))


def visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel, counting each export line as a visit and any event as the first stage."""
    return funnels.visit_funnel(load_export_activity(spark, data_dir))
