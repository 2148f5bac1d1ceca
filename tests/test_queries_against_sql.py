"""Tests that each deterministic query returns the same rows as its DuckDB reference SQL."""

import pytest

from shoptrail.plans import (
    exports,
    exports_sql,
    item_graph,
    item_graph_sql,
    live,
    live_sql,
    logs,
    logs_sql,
    profiles,
    profiles_sql,
    recommendations,
    recommendations_sql,
    validation,
    validation_sql,
)
from tests.support import assert_same_rows, run_sql

EXPECTED_SQL_BY_QUERY = {
    exports.convert_sessions_to_parquet: exports_sql.CONVERTED_SESSIONS,
    exports.batch_analysis_job: exports_sql.HOURLY_TRAFFIC,
    exports.funnel_analysis_job: exports_sql.SESSION_AND_ITEM_FUNNEL,
    exports.seed_popular_items: exports_sql.POPULAR_ITEMS,
    exports.popular_lookup: exports_sql.TOP_TEN_ITEMS,
    exports.session_segments: exports_sql.SESSION_SEGMENTS,
    exports.visit_funnel: exports_sql.VISIT_FUNNEL,
    profiles.dataset_profile_job: profiles_sql.DATASET_TOTALS,
    profiles.flatten_events: profiles_sql.FLAT_EVENTS,
    profiles.session_summary: profiles_sql.SESSION_SUMMARY,
    profiles.event_type_counts: profiles_sql.EVENT_TYPE_COUNTS,
    profiles.session_length_stats: profiles_sql.SESSION_LENGTH_STATS,
    profiles.session_length_histogram: profiles_sql.SESSION_LENGTH_HISTOGRAM,
    profiles.item_long_tail: profiles_sql.ITEM_LONG_TAIL,
    profiles.item_pareto: profiles_sql.ITEM_PARETO,
    profiles.hour_of_day_counts: profiles_sql.HOUR_OF_DAY_COUNTS,
    profiles.behaviour_profile: profiles_sql.BEHAVIOUR_PROFILE,
    profiles.weekday_bounce_rates: profiles_sql.WEEKDAY_BOUNCE_RATES,
    profiles.time_to_purchase: profiles_sql.TIME_TO_PURCHASE,
    profiles.cart_abandonment: profiles_sql.CART_ABANDONMENT,
    profiles.repeat_purchases: profiles_sql.REPEAT_PURCHASES,
    item_graph.covisit_pairs: item_graph_sql.COVISIT_PAIRS,
    item_graph.buy_pairs: item_graph_sql.BUY_PAIRS,
    item_graph.carts_orders_matrix: item_graph_sql.CARTS_ORDERS_MATRIX,
    item_graph.buy2buy_matrix: item_graph_sql.BUY2BUY_MATRIX,
    item_graph.clicks_matrix: item_graph_sql.CLICKS_MATRIX,
    item_graph.build_covisitation_matrices: item_graph_sql.ALL_MATRICES,
    item_graph.retrain_matrices_from_log: item_graph_sql.REBUILT_BUYING_MATRICES,
    item_graph.item_association_rules: item_graph_sql.ASSOCIATION_RULES,
    item_graph.frequent_item_sets: item_graph_sql.FREQUENT_ITEM_SETS,
    item_graph.item_affinity_groups: item_graph_sql.AFFINITY_GROUPS,
    validation.train_validation_split: validation_sql.LABELLED_INPUTS,
    validation.train_sessions: validation_sql.TRAIN_SESSIONS,
    validation.validation_sessions: validation_sql.VALIDATION_SESSIONS,
    validation.audit_split: validation_sql.SPLIT_AUDIT,
    validation.split_profile: validation_sql.SPLIT_PROFILE,
    validation.label_coverage: validation_sql.LABEL_COVERAGE,
    validation.event_ground_truth: validation_sql.EVENT_GROUND_TRUTH,
    validation.session_ranking_metrics: validation_sql.SESSION_RANKING_METRICS,
    validation.offline_evaluation_job: validation_sql.MEAN_RANKING_METRICS,
    validation.metric_history: validation_sql.DAILY_RANKING_METRICS,
    validation.validate_covisitation: validation_sql.COVISITATION_SCORES,
    recommendations.recommend_clicks: recommendations_sql.CLICK_RECOMMENDATIONS,
    recommendations.recommend_buys: recommendations_sql.BUY_RECOMMENDATIONS,
    recommendations.recommend_cold_start: recommendations_sql.COLD_START_LISTS,
    recommendations.prepare_sequences: recommendations_sql.PADDED_SEQUENCES,
    logs.session_tail: logs_sql.SESSION_TAILS,
    logs.nest_collected_events: logs_sql.NESTED_EVENT_LOG,
    logs.collected_visits: logs_sql.VISITS,
    logs.active_sessions_over_time: logs_sql.ACTIVE_SESSIONS_PER_MINUTE,
    logs.hourly_stats_to_database: logs_sql.HOURLY_LOG_STATS,
    logs.recent_hourly_traffic: logs_sql.RECENT_HOURLY_TRAFFIC,
    logs.traffic_spikes: logs_sql.TRAFFIC_SPIKES,
    logs.session_duration_outliers: logs_sql.DURATION_OUTLIERS,
    logs.archive_logs_by_day: logs_sql.LOG_ROWS_PER_DAY,
    logs.item_stats_upsert: logs_sql.ITEM_STATS,
    logs.online_hits: logs_sql.ONLINE_HITS,
    logs.hit_rate_by_model: logs_sql.HIT_RATE_BY_MODEL,
    logs.dashboard_overview: logs_sql.DASHBOARD_OVERVIEW,
    logs.model_usage: logs_sql.MODEL_USAGE,
    logs.recent_predictions: logs_sql.RECENT_PREDICTIONS,
    logs.prediction_throughput: logs_sql.PREDICTION_THROUGHPUT,
    logs.coverage_and_popularity_bias: logs_sql.COVERAGE_AND_POPULARITY_BIAS,
    logs.list_diversity: logs_sql.LIST_DIVERSITY,
    live.ingest_event_requests: live_sql.ACCEPTED_REQUESTS,
    live.decode_event_messages: live_sql.DECODED_MESSAGES,
    live.trending_items_stream: live_sql.TRENDING_ITEMS,
    live.bot_alerts_stream: live_sql.BOT_ALERTS,
    live.large_cart_alerts_stream: live_sql.LARGE_CART_ALERTS,
    live.click_fraud_stream: live_sql.CLICK_FRAUD_ALERTS,
    live.live_session_state_stream: live_sql.LATEST_VISITS,
    live.enrich_events_stream: live_sql.ENRICHED_EVENTS,
    live.online_evaluation_stream: live_sql.LIST_OUTCOMES,
    live.online_click_evaluation_stream: live_sql.CLICK_OUTCOMES,
    live.evaluation_delay_stats: live_sql.EVALUATION_DELAY_STATS,
    live.anomaly_breakdown: live_sql.ANOMALY_BREAKDOWN,
    live.recent_alerts: live_sql.RECENT_ALERTS,
    live.funnel_stages: live_sql.FUNNEL_STAGES,
    live.session_histories: live_sql.SESSION_HISTORIES,
    live.abandoned_carts_stream: live_sql.ABANDONED_CARTS,
    live.event_topic_health: live_sql.TOPIC_HEALTH,
    exports.latest_stored_reports: exports_sql.DASHBOARD_PANELS,
    exports.latest_stored_hours: exports_sql.NEWEST_STORED_HOURS,
    live.latest_stored_alerts: live_sql.RECENT_ALERTS,
}


@pytest.mark.parametrize(
    "query", EXPECTED_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, shop, query):
    assert_same_rows(query(spark, shop), run_sql(EXPECTED_SQL_BY_QUERY[query], shop))
