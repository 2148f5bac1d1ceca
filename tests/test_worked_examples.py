"""Test operator and metric definitions on small examples with hand-computed results."""

import pytest
from pyspark.sql.functions import col, lit

from shoptrail import schemas
from shoptrail.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    day_of_week,
    event_time,
    hour_of_day,
)
from shoptrail.operators import (
    events,
    funnels,
    monitoring,
    profiles,
    split,
    traffic,
    visits,
)
from shoptrail.operators.evaluation import score_lists
from shoptrail.operators.ground_truth import build_event_ground_truth
from shoptrail.plans import logs, logs_sql
from tests.brute_force import fetch_rows
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    collect_sorted_rows,
    run_sql,
    make_sessions_df,
)


def make_event_log_df(spark, *session_offset_pairs):
    rows = [
        (i, session, 1, "clicks", None, timestamp_at(offset_ms))
        for i, (session, offset_ms) in enumerate(session_offset_pairs)
    ]
    return make_df(spark, rows, schemas.EVENT_LOG_SCHEMA)


def test_flatten_and_nest_round_trip(five_sessions):
    events_df = events.flatten_events(five_sessions).repartition(3)
    assert (
        collect_sorted_rows(events.nest_sessions(events_df, min_events=1))
        == collect_sorted_rows(five_sessions)[:4]
    )
    assert [row[0] for row in collect_sorted_rows(events.nest_sessions(events_df))] == [
        1,
        2,
        4,
    ]


def test_funnel_metrics_and_session_segments(five_sessions):
    activity_df = funnels.aggregate_session_activity(five_sessions)
    assert_same_rows(
        funnels.session_funnel(activity_df), [(4, 3, 2, 2, 2 / 3, 1, 2 / 3)]
    )
    assert_same_rows(funnels.visit_funnel(activity_df), [(5, 4, 2, 2, 0.5, 1, 0.5)])
    assert_same_rows(
        funnels.item_funnel(events.flatten_events(five_sessions)), [(4, 1, 1)]
    )
    expected_segments = [
        ("buyer", 2, 3, 50),
        ("cart_abandoner", 1, 3, 25),
        ("browse_only", 1, 1, 25),
    ]
    assert_same_rows(
        funnels.session_segments(activity_df).drop("avg_duration_sec"),
        expected_segments,
    )


def test_dataset_stats_include_empty_sessions(five_sessions):
    assert_same_rows(profiles.dataset_stats(five_sessions), [(5, 4, 10, 4, 3, 3, 50)])


def test_quantile_between_two_session_lengths_uses_higher_value(spark):
    sessions_df = make_sessions_df(spark, {n: [None] * n for n in (1, 2, 3, 10)})
    assert_same_rows(
        profiles.session_length_stats(sessions_df),
        [(4, 4, (50 / 3) ** 0.5, 1, 3, 3, 10, 10, 10)],
    )


def test_calendar_fields_handle_pre_epoch_timestamps_time_zones_and_overflow(spark):
    ts = col("ts")
    timestamps_df = make_df(
        spark, [(-1,), (4 * DAY_MS + 20 * HOUR_MS,), (2**63 - 1,)], "ts BIGINT"
    )
    calendar_df = timestamps_df.select(
        hour_of_day(ts),
        hour_of_day(ts, "GMT+7"),
        day_of_week(ts),
        event_time(ts).isNull(),
    )
    assert_same_rows(
        calendar_df, [(23, 6, 3, False), (20, 3, 1, False), (7, None, 7, True)]
    )


def test_labels_preserve_item_id_zero(spark):
    event_types = ["clicks", "clicks", "carts", "orders", "clicks"]
    sessions_df = make_sessions_df(
        spark, {1: list(zip([5, 0, 7, 7, 8], range(5), event_types))}
    )
    expected = [(1, 0, [7], [7]), (2, 8, [7], [7]), (3, 8, [], [7]), (4, 8, [], [])]
    assert (
        collect_sorted_rows(
            build_event_ground_truth(sessions_df).drop("session", "aid", "ts")
        )
        == expected
    )


@pytest.mark.parametrize(
    ("predictions", "truth", "types", "expected"),
    [
        (
            [1, 2, 3, 4, 5],
            [2, 5, 9],
            ["clicks", "orders", "carts"],
            (2 / 3, 0.5, 0.477624, 1, 0.4, 0.7),
        ),
        ([2, 2], [2], [None], (1, 1, 1.630930, 1, 0.2, 1)),
        ([2], [2, 2], ["carts"], (1, 1, 0.613147, 1, 0.2, 1)),
        (
            [None, 1, 0, 0, 0, 2],
            [1, 2],
            ["odd", "carts", "orders"],
            (0.5, 0.5, 0.386853, 1, 0.2, 0.25),
        ),
        ([], [1], ["clicks"], (0,) * 6),
        ([1], [], [], (0,) * 6),
    ],
)
def test_ranking_metrics_at_five(spark, predictions, truth, types, expected):
    schema = "predictions ARRAY<BIGINT>, truth ARRAY<BIGINT>, truth_types ARRAY<STRING>"
    [(_, *scores)] = collect_sorted_rows(
        score_lists(make_df(spark, [(predictions, truth, types)], schema), [5])
    )
    assert scores == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("strict", "inputs", "unknown_items"), [(False, [4], 1), (True, [], 0)]
)
def test_train_test_split_boundary_conditions(spark, strict, inputs, unknown_items):
    cutoff_ms, end_ms = DAY_MS, 8 * DAY_MS
    sessions = {
        1: [
            (1, 0, "clicks"),
            (2, cutoff_ms - 1, "clicks"),
            (3, cutoff_ms, "clicks"),
            (4, end_ms, "clicks"),
        ],
        2: [(5, 0, "clicks")],
        3: [(1, cutoff_ms, "clicks"), (2, end_ms, "clicks")],
        4: [
            (5, cutoff_ms + 1, "clicks"),
            (3, cutoff_ms + 2, "clicks"),
            (1, end_ms, "carts"),
        ],
    }
    data_split = split.Split.from_sessions(
        make_sessions_df(spark, sessions), strict=strict
    )
    assert collect_sorted_rows(data_split.train_sessions) == [(1, sessions[1][:2])]
    assert collect_sorted_rows(data_split.labelled_inputs()) == [
        (n, sessions[n][:1], None, [1], []) for n in inputs
    ]
    assert ("items_known", unknown_items, strict) in collect_sorted_rows(
        split.audit_split(data_split)
    )


def test_split_audit_reports_every_violation_type(spark):
    train_df = make_sessions_df(spark, {1: [(1, 0, "clicks")], 2: [], 3: None})
    inputs_df = make_sessions_df(
        spark, {1: [(1, 5, "clicks"), (8, 4, "clicks"), (8, 4, "carts")], 4: []}
    )
    labels_df = make_df(
        spark, [(1, None), (5, None), (6, (None, [], []))], schemas.LABELS_SCHEMA
    )
    failed_checks = {
        name: count
        for name, count, passed in collect_sorted_rows(
            split.audit_split(split.Split(train_df, inputs_df, labels_df))
        )
        if not passed
    }
    assert failed_checks == {
        "ids_match": 3,
        "no_overlap": 1,
        "train_not_empty": 2,
        "inputs_not_empty": 1,
        "items_known": 1,
        "inputs_sorted": 1,
    }
    assert split.label_coverage(labels_df).first().with_none == 3


def test_session_is_active_until_exactly_thirty_minutes_after_last_event(spark):
    log_df = make_event_log_df(
        spark, (1, -10 * MINUTE_MS), (2, 1), (3, 31 * MINUTE_MS + 1)
    )
    assert [
        n
        for _, n in collect_sorted_rows(visits.count_active_sessions_per_minute(log_df))
    ] == [1] * 11 + [2] * 20 + [1] * 10 + [0]
    assert collect_sorted_rows(
        visits.count_active_sessions(log_df, lit(timestamp_at(20 * MINUTE_MS)))
    ) == [(2,)]


@pytest.mark.parametrize(("traffic_then", "spikes"), [(1, []), (2, [(2, 0.1, 0.3)])])
def test_traffic_spike_threshold_is_exclusive(spark, traffic_then, spikes):
    log_df = make_event_log_df(
        spark,
        *((1, minute * MINUTE_MS) for minute in [*range(6), *[60] * traffic_then]),
    )
    assert_same_rows(traffic.detect_traffic_spikes(log_df).drop("minute_start"), spikes)


def test_funnel_falls_back_to_latest_live_window_when_batch_funnel_is_empty(
    spark, five_sessions
):
    batch_df = funnels.session_funnel(
        funnels.aggregate_session_activity(five_sessions.filter("session = 5"))
    )
    counts_ddl = ", ".join(
        f"{name} BIGINT" for name in monitoring.FUNNEL_STAGES.values()
    )
    live_df = make_df(
        spark,
        [(timestamp_at(1), 4, 3, 2, 1), (timestamp_at(0), 9, 9, 9, 9)],
        f"window_start TIMESTAMP, {counts_ddl}",
    )
    stages_df = monitoring.funnel_stages(batch_df, live_df).drop("stage")
    assert collect_sorted_rows(stages_df) == [
        ("live", stage, 5 - stage, True) for stage in (1, 2, 3, 4)
    ]


def test_null_and_nan_latencies_are_excluded(spark):
    rows = [
        ("model", latency, timestamp_at(0)) for latency in (None, float("nan"), 5000.0)
    ]
    log_df = make_df(
        spark, rows, "model_used STRING, latency_ms DOUBLE, created_at TIMESTAMP"
    )
    assert collect_sorted_rows(monitoring.latency_percentiles(log_df)) == [
        ("model", 1, *[5000.0] * 4)
    ]
    assert monitoring.prediction_throughput(log_df).first().over_target == 1


def test_latency_percentiles_are_within_rank_error_bound(spark, shop):
    latencies_sql = (
        "SELECT model_used, list(latency_ms ORDER BY latency_ms) FROM predictions_log"
    )
    latencies_by_model = dict(
        fetch_rows(f"{latencies_sql} WHERE latency_ms IS NOT NULL GROUP BY ALL", shop)
    )
    for model, n, *estimates, max_latency in collect_sorted_rows(
        logs.latency_percentiles(spark, shop)
    ):
        latencies = latencies_by_model.pop(model)
        assert (n, max_latency) == (len(latencies), latencies[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            within_tolerance = [
                latency
                for rank, latency in enumerate(latencies, 1)
                if abs(rank - quantile * n) <= n / 1000 + 1
            ]
            assert estimate in within_tolerance
    assert not latencies_by_model


def test_reach_estimates_are_within_five_percent(spark, shop):
    exact_rows = collect_sorted_rows(run_sql(logs_sql.EXACT_REACH, shop))
    for actual, expected in zip(
        collect_sorted_rows(logs.approximate_reach_rollup(spark, shop)),
        exact_rows,
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)
