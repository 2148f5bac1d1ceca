"""Batch jobs over JSON Lines session exports. A missing input raises an error."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    current_timestamp,
    desc,
    lit,
    md5,
    row_number,
    size,
    when,
    xxhash64,
)

from shoptrail.execution import cached, materialize, run_concurrently
from shoptrail.functions.arithmetic import WIDE_INTEGER
from shoptrail.operators import funnels
from shoptrail.operators.events import flatten_events, with_event_time
from shoptrail.operators.monitoring import get_latest_rows, combine_reports
from shoptrail.operators.ordering import top_n_rows
from shoptrail.operators.popularity import popular_items
from shoptrail.operators.traffic import hourly_stats
from shoptrail.sources.json_lines import (
    validate_session_lines,
    read_lines,
    read_session_export,
)
from shoptrail.sources.parquet import (
    append_missing,
    read_or_empty,
    replace_table,
    replace_tables,
)

_FUNNEL_METRICS_SCHEMA = (
    "total_sessions BIGINT, sessions_with_clicks BIGINT, sessions_with_carts BIGINT, "
    "sessions_with_orders BIGINT, click_to_cart_rate DOUBLE, cart_to_order_rate DOUBLE, "
    "click_to_order_rate DOUBLE"
)
_SEGMENT_METRICS_SCHEMA = (
    "count BIGINT, avg_length DOUBLE, avg_duration_sec DOUBLE, pct_of_total DOUBLE"
)
_HOURLY_METRIC_COLUMNS = ("total_events", "total_clicks", "total_carts", "total_orders")


def _with_computed_at(df: DataFrame) -> DataFrame:
    return df.withColumn("computed_at", current_timestamp())


def _fingerprint(sessions: DataFrame) -> str:
    """Return a content hash of the sessions, independent of row order and file location."""
    hash_sum = F.sum(xxhash64("session", "events").cast(WIDE_INTEGER))
    return sessions.agg(md5(concat_ws(":", count("*"), hash_sum))).first()[0]


def convert_sessions(spark: SparkSession, export: str, output: str) -> DataFrame:
    """Write valid lines to ``sessions`` as nested Parquet and invalid lines to ``bad_lines``.

    Blank lines are skipped.
    """
    validated_df = validate_session_lines(read_lines(spark, export).drop("line_no"))
    with cached(
        validated_df.withColumn("line", when(~col("is_good"), col("line")))
    ) as lines:
        valid_df = lines.filter("is_good").select("session", "events")
        invalid_df = lines.filter(col("line").rlike(r"\S")).select("line")
        return replace_tables({"sessions": valid_df, "bad_lines": invalid_df}, output)[
            "sessions"
        ]


def store_popular_items(events: DataFrame, output: str, k: int = 100) -> DataFrame:
    """Overwrite the ``popular_items`` table with the ``k`` most frequent items per event type."""
    stored_df = replace_table(
        _with_computed_at(popular_items(events, k)), f"{output}/popular_items"
    )
    return stored_df.drop("computed_at")


def seed_popular_items(
    spark: SparkSession, export: str, output: str, k: int = 100
) -> DataFrame:
    """Write an export's most popular items for use in cold-start recommendations."""
    return store_popular_items(
        flatten_events(read_session_export(spark, export)), output, k
    )


def read_popular_items(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest rankings from ``popular_items``, regardless of which job wrote them."""
    stored_df = spark.read.parquet(f"{folder}/popular_items")
    return stored_df.filter(
        col("computed_at") == stored_df.agg(F.max("computed_at")).scalar()
    )


def batch_analysis(spark: SparkSession, export: str, output: str) -> DataFrame:
    """Write an export's popular items, segments, hourly traffic and visit funnel.

    Segments are overwritten. The other tables are appended to with a ``load_id`` derived from the
    export's content, so reruns are idempotent. Returns the export's hourly traffic.
    """
    sessions = materialize(read_session_export(spark, export), "parsed-export")
    load_id = _fingerprint(sessions)
    events = flatten_events(sessions)
    activity = funnels.aggregate_session_activity(sessions)

    def append_load(df: DataFrame, table: str, *key_cols: str) -> DataFrame:
        load_df = _with_computed_at(df).withColumn("load_id", lit(load_id))
        stored_df = append_missing(load_df, f"{output}/{table}", ["load_id", *key_cols])
        return stored_df.filter(col("load_id") == load_id).select(df.columns)

    hourly_traffic, *_ = run_concurrently(
        spark,
        partial(
            append_load,
            hourly_stats(with_event_time(events)),
            "stats_hourly",
            "window_start",
        ),
        partial(
            append_load, popular_items(events), "popular_items", "event_type", "rank"
        ),
        partial(append_load, funnels.visit_funnel(activity), "funnel_stats"),
        partial(
            replace_table,
            _with_computed_at(funnels.session_segments(activity)),
            f"{output}/stats_sessions",
        ),
    )
    return hourly_traffic


def funnel_analysis(spark: SparkSession, export: str, output: str) -> DataFrame:
    """Overwrite the session funnel, item funnel and segments; return both funnels as one row.

    If the export has no sessions with events, the tables are unchanged and the result is empty.
    """
    sessions = materialize(read_session_export(spark, export), "parsed-export")
    activity = funnels.aggregate_session_activity(sessions)
    session_funnel = funnels.session_funnel(activity)
    item_funnel = funnels.item_funnel(flatten_events(sessions, ["aid", "type"]))
    if sessions.filter(size("events") > 0).isEmpty():
        return combine_reports(session_funnel, item_funnel).limit(0)

    tables = {
        "funnel_stats": session_funnel,
        "advanced_funnel_stats": item_funnel,
        "stats_sessions": funnels.session_segments(activity),
    }
    stored_tables = replace_tables(
        {name: _with_computed_at(df) for name, df in tables.items()}, output
    )
    return combine_reports(
        stored_tables["funnel_stats"], stored_tables["advanced_funnel_stats"]
    ).drop("computed_at")


def _unpivot_panel_metrics(panel_name: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per metric, keeping ``rank`` and ``session_type`` as id columns."""
    id_cols = ["rank", "session_type"]
    metric_cols = [
        col(name).cast("double") for name in df.columns if name not in id_cols
    ]
    unpivoted_df = df.select(*id_cols, *metric_cols).unpivot(
        id_cols, None, "figure", "value"
    )
    return unpivoted_df.select(lit(panel_name).alias("panel"), "*")


def latest_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest funnel and segment metrics from the report tables for the dashboard.

    A missing table leaves its panel empty.
    """
    funnel = read_or_empty(
        spark,
        f"{folder}/funnel_stats",
        f"{_FUNNEL_METRICS_SCHEMA}, computed_at TIMESTAMP",
    )
    funnel = funnel.withColumn("written_at", col("_metadata.file_modification_time"))
    latest_funnel = top_n_rows(funnel, [desc("computed_at"), desc("written_at")], 1)
    latest_funnel = latest_funnel.drop("computed_at", "written_at").withColumn(
        "session_type", lit(None).cast("string")
    )

    segments = read_or_empty(
        spark,
        f"{folder}/stats_sessions",
        f"session_type STRING, {_SEGMENT_METRICS_SCHEMA}",
    )
    size_rank = row_number().over(Window.orderBy(desc("count"), "session_type"))
    return _unpivot_panel_metrics("funnel", latest_funnel).union(
        _unpivot_panel_metrics("segments", segments.withColumn("rank", size_rank))
    )


def latest_hours(spark: SparkSession, folder: str, hours: int = 24) -> DataFrame:
    """Read the latest hourly totals from ``stats_hourly`` for the dashboard's traffic chart.

    Hours covered by multiple exports are summed. A missing table yields an empty result.
    """
    metrics_ddl = ", ".join(f"{name} BIGINT" for name in _HOURLY_METRIC_COLUMNS)
    stored_df = read_or_empty(
        spark,
        f"{folder}/stats_hourly",
        f"window_start TIMESTAMP, window_end TIMESTAMP, {metrics_ddl}",
    )
    hourly_totals = stored_df.groupBy("window_start", "window_end").agg(
        *(F.sum(name).alias(name) for name in _HOURLY_METRIC_COLUMNS)
    )
    return get_latest_rows(hourly_totals, ["window_start"], hours)
