"""Physical plan checks for performance problems that timings on small data would not reveal."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import array, col, lit

from shoptrail.operators.covisitation import Matrices
from shoptrail.operators.monitoring import list_diversity
from shoptrail.operators.recommend import recommend_covisitation
from shoptrail.plans import (
    item_graph,
    live,
    logs,
    profiles,
    recommendations,
    validation,
)
from shoptrail.schemas import PREDICTED_LISTS
from shoptrail.sources.messages import valid_events
from shoptrail.sources.parquet import read_table
from shoptrail.streaming.alerts import bot_alerts


def get_physical_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_keys(plan: str) -> list[list[str]]:
    """Return the partitioning keys of each hash shuffle, from the top of the plan down."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning(.*)", plan)
    ]


@pytest.mark.parametrize(
    "query",
    [
        profiles.flatten_events,
        profiles.session_summary,
        item_graph.covisit_pairs,
        item_graph.buy_pairs,
        validation.train_sessions,
        validation.event_ground_truth,
        recommendations.encode_sessions,
        recommendations.sequence_recommendations,
    ],
)
def test_per_session_queries_avoid_joins_and_hash_shuffles(spark, sample_shop, query):
    plan = get_physical_plan(query(spark, sample_shop))
    assert "Join" not in plan and not get_shuffle_keys(plan)


@pytest.mark.parametrize(
    "query",
    [
        logs.session_tail,
        item_graph.carts_orders_matrix,
        item_graph.clicks_matrix,
        recommendations.prepare_sequences,
    ],
)
def test_top_k_applies_partial_limit_before_shuffle(spark, sample_shop, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(query(spark, sample_shop))
    )


def test_matrix_shuffles_only_aggregated_edges(spark, sample_shop):
    assert get_shuffle_keys(
        get_physical_plan(item_graph.clicks_matrix(spark, sample_shop))
    ) == [
        ["aid1"],
        ["aid1", "aid2"],
    ]


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (profiles.item_long_tail, "events:array<struct<aid:bigint>>"),
        (profiles.hour_of_day_counts, "events:array<struct<ts:bigint,type:string>>"),
        (profiles.session_length_histogram, "events:array<struct<ts:bigint>>"),
        (logs.model_usage, "model_used:string,latency_ms:double"),
        (logs.traffic_spikes, "created_at:timestamp"),
    ],
)
def test_scans_prune_unused_columns(spark, sample_shop, query, columns):
    assert set(
        re.findall(
            r"ReadSchema: struct<(.*)>", get_physical_plan(query(spark, sample_shop))
        )
    ) == {columns}


@pytest.fixture
def scans(spark, sample_shop, configured, monkeypatch):
    """Return a helper that lists a table's scans in a query's final plan, writes and collects."""
    configured("spark.sql.maxMetadataStringLength", 1000)
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action, get_df):
        return lambda *args, **kwargs: plans.append(
            get_physical_plan(get_df(args[0]))
        ) or action(*args, **kwargs)

    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df),
    )
    monkeypatch.setattr(
        df_class, "collect", with_plan_capture(df_class.collect, lambda df: df)
    )

    def find_scans(query, table: str) -> list[str]:
        plans.append(get_physical_plan(query(spark, sample_shop)))
        return re.findall(rf"FileScan .*/{table}\.parquet.*", "\n".join(plans))

    return find_scans


@pytest.mark.parametrize(
    ("query", "table", "filters"),
    [
        (logs.online_hits, "collected_events", ["In(event_type"]),
        (
            logs.dashboard_overview,
            "collected_events",
            ["", "In(event_type", "GreaterThanOrEqual(created_at"],
        ),
        (
            logs.recent_hourly_traffic,
            "collected_events",
            ["", "GreaterThanOrEqual(created_at"],
        ),
        (live.funnel_stages, "event_messages", ["", "GreaterThanOrEqual(arrived_at"]),
        (recommendations.recommend_hybrid, "recent_sessions", [""]),
        (item_graph.build_covisitation_matrices, "history_sessions", ["", ""]),
    ],
)
def test_large_tables_have_expected_scan_count_and_predicate_pushdown(
    scans, query, table, filters
):
    table_scans = scans(query, table)
    assert len(table_scans) == len(filters)
    assert all(any(predicate in scan for scan in table_scans) for predicate in filters)


def test_message_json_is_parsed_once_despite_downstream_filters(spark, sample_shop):
    plan = get_physical_plan(
        bot_alerts(valid_events(read_table(spark, sample_shop, "event_messages")))
    )
    assert plan.count("from_json") == 1


@pytest.mark.parametrize(
    "query",
    [
        logs.dashboard_overview,
        logs.active_sessions_over_time,
        logs.coverage_and_popularity_bias,
        logs.list_diversity,
        live.funnel_stages,
        recommendations.recommend_cold_start,
        validation.session_ranking_metrics,
    ],
)
def test_reports_avoid_cross_joins_and_python_udfs(spark, sample_shop, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow|InPandas",
        get_physical_plan(query(spark, sample_shop)),
    )


def test_hot_key_triggers_skew_join_when_broadcast_is_disabled(
    spark, sample_shop, configured
):
    matrices = Matrices.from_sessions(
        read_table(spark, sample_shop, "history_sessions")
    )
    configured("spark.sql.autoBroadcastJoinThreshold", -1)
    configured("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    configured("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    configured("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)

    skewed_aids = array(lit(0), col("id"))
    sessions_df = spark.range(1, 20_000, numPartitions=8)
    histories_df = sessions_df.select(
        col("id").alias("session"), skewed_aids.alias("aids")
    )
    prediction_log_df = sessions_df.withColumns(
        {"model_used": lit("model"), **dict.fromkeys(PREDICTED_LISTS, skewed_aids)}
    )
    item_vectors_df = read_table(spark, sample_shop, "item_vectors")
    diversity_df = list_diversity(prediction_log_df, item_vectors_df, broadcast_bytes=0)
    for df in (recommend_covisitation(histories_df, matrices), diversity_df):
        df.collect()
        assert "skew=true" in get_physical_plan(df)
