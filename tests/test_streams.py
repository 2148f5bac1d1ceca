"""Test that streaming results are independent of micro-batch boundaries, restarts and failures."""

import json
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta
from functools import cache, partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile_approx, size

from shoptrail import schemas
from shoptrail.functions.clock import MINUTE_MS
from shoptrail.models.sequence import SequenceModel
from shoptrail.models.training import save_model
from shoptrail.operators.covisitation import Matrices
from shoptrail.operators.recommend import HybridRecommender
from shoptrail.operators.visits import SESSION_TTL_MS
from shoptrail.plans import live, live_sql
from shoptrail.plans.recommendations import build_hybrid_recommender
from shoptrail.sources import versioned
from shoptrail.sources.database import Database
from shoptrail.sources.messages import accepted_events, valid_events, validate_requests
from shoptrail.sources.parquet import read_table
from shoptrail.sources.replay import BATCH_ROWS_CONF_KEY, StoredLog, replay
from shoptrail.sources.topics import FolderTopic, as_requests
from shoptrail.streaming import (
    alerts,
    carts,
    endpoint,
    evaluation,
    ingest,
    monitoring,
    serving,
    sessions,
    windows,
)
from shoptrail.streaming.runtime import StreamHome
from tests.brute_force import BruteForceReference, fetch_rows
from tests.support import (
    START_MS,
    make_arrow_table,
    assert_same_rows,
    timestamp_at,
    make_event_message,
    make_df,
    collect_sorted_rows,
    run_sql,
)

EXPECTED_SQL_BY_QUERY = {
    live.ingest_event_requests: live_sql.ACCEPTED_REQUESTS,
    live.decode_event_messages: live_sql.DECODED_MESSAGES,
    live.trending_items_stream: live_sql.TRENDING_ITEMS,
    live.bot_alerts_stream: live_sql.BOT_ALERTS,
    live.large_cart_alerts_stream: live_sql.LARGE_CART_ALERTS,
    live.click_fraud_stream: live_sql.CLICK_FRAUD_ALERTS,
    live.live_session_state_stream: live_sql.LATEST_VISITS,
    live.abandoned_carts_stream: live_sql.ABANDONED_CARTS,
    live.enrich_events_stream: live_sql.ENRICHED_EVENTS,
    live.online_evaluation_stream: live_sql.LIST_OUTCOMES,
    live.online_click_evaluation_stream: live_sql.CLICK_OUTCOMES,
}


class Feed:
    """Feeds messages to a streaming job one micro-batch at a time, restarting it for each."""

    def __init__(self, spark, base_dir, start, topics=1):
        self.spark = spark
        self.start = start
        self.batches = 0
        self.home = StreamHome(str(base_dir / "home"))
        self.folders = [base_dir / f"topic{i}" for i in range(topics)]

    def send(self, *messages_by_topic):
        self.batches += 1
        for topic_dir, messages in zip(self.folders, messages_by_topic):
            topic_dir.mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(messages, schemas.MESSAGES_SCHEMA),
                topic_dir / f"{self.batches}.parquet",
            )
        query = self.start(
            *(
                FolderTopic(str(topic_dir)).stream(self.spark)
                for topic_dir in self.folders
            ),
            self.home,
        )
        query.awaitTermination()
        return query

    def published(self, topic: str) -> list[tuple]:
        messages_df = self.home.topic(topic).read(self.spark).select("msg_key", "value")
        return [
            (key, json.loads(value)) for key, value in collect_sorted_rows(messages_df)
        ]

    def remembered(
        self, job_name: str, column: str = "session_id", **lateness_kwargs: int
    ) -> list:
        state_df = sessions.open_visits_table(
            self.home, job_name, **lateness_kwargs
        ).read(self.spark)
        return [row[0] for row in collect_sorted_rows(state_df.select(column))]


def make_prediction_message(msg_id, offset_ms, items, session=7) -> tuple:
    return (
        msg_id,
        str(session),
        json.dumps({"session": session, "predictions": {"clicks": items}}),
        timestamp_at(offset_ms),
    )


def make_heartbeat_message(offset_ms) -> tuple:
    return None, None, None, timestamp_at(offset_ms)


@pytest.fixture
def feed(spark, tmp_path):
    return partial(Feed, spark, tmp_path)


@pytest.fixture
def popular_only(spark, awkward_shop) -> HybridRecommender:
    """Return a recommender with no co-visitation matrices, so short visits get items 1 to 3."""
    popular_items = dict.fromkeys(schemas.EVENT_TYPES, [1, 2, 3])
    return HybridRecommender(
        Matrices(), popular_items, SequenceModel.load(spark, awkward_shop)
    )


@pytest.fixture
def rough_ride(configured, monkeypatch):
    """Replay in small micro-batches and fail two of them just before Spark would commit them.

    The compaction interval is lowered so that one of the two failing batches compacts the tables.
    """
    configured(BATCH_ROWS_CONF_KEY, 350)
    monkeypatch.setattr(versioned, "FOLD_EVERY", 2)
    original_start = StreamHome.start
    batch_ids_to_fail = {1, 2}

    class RestartingQuery:
        def __init__(self, workspace, name, stream_df, handle_batch, *mode):
            def handle_with_failure(batch_df, batch_id):
                handle_batch(batch_df, batch_id)
                if batch_id in batch_ids_to_fail:
                    batch_ids_to_fail.remove(batch_id)
                    raise RuntimeError("stopped on purpose")

            self.start = partial(
                original_start, workspace, name, stream_df, handle_with_failure, *mode
            )

        def awaitTermination(self):
            try:
                self.start().awaitTermination()
            except StreamingQueryException as exc:
                if "stopped on purpose" not in str(exc):
                    raise
                self.awaitTermination()

    monkeypatch.setattr(StreamHome, "start", lambda *args: RestartingQuery(*args))
    yield
    assert not batch_ids_to_fail


@cache
def expected_answers(shop) -> list[tuple]:
    predictions, visit_state = [], {}
    requests = fetch_rows(
        f"{live_sql.ACCEPTED_REQUESTS} ORDER BY created_at, request_id", shop
    )
    for request_id, session, aid, event_type, _, created_at in requests:
        history, last_event_at, recommended_aids = visit_state.get(
            session, ([], created_at, [])
        )
        history = (
            [aid]
            if created_at - last_event_at > timedelta(minutes=30)
            else [*history, aid]
        )
        prediction = BruteForceReference(shop).hybrid(history)
        is_evaluated = event_type in ("carts", "orders") and len(history) > 1
        predictions.append(
            (
                request_id,
                session,
                *prediction,
                aid in recommended_aids if is_evaluated else None,
            )
        )
        visit_state[session] = history, created_at, sum(prediction[2:], [])
    return predictions


def assert_close_to_exact_funnel(estimated_df, shop):
    exact_rows = collect_sorted_rows(run_sql(live_sql.EXACT_MINUTE_FUNNEL, shop))
    for actual, expected in zip(
        collect_sorted_rows(estimated_df), exact_rows, strict=True
    ):
        assert actual[:3] == expected[:3]
        assert all(
            abs(estimate - exact) <= 0.05 * exact
            for estimate, exact in zip(actual[3:], expected[3:])
        )


@pytest.mark.parametrize(
    "query", EXPECTED_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_results_match_sql_across_batches_restarts_and_failures(
    spark, awkward_shop, rough_ride, query
):
    expected = run_sql(EXPECTED_SQL_BY_QUERY[query], awkward_shop)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, awkward_shop), expected)


def test_serving_matches_sequential_reference(spark, shop):
    assert_same_rows(live.serve_events_stream(spark, shop), expected_answers(shop))


def test_serving_tolerates_batching_restarts_and_failures(
    spark, awkward_shop, rough_ride
):
    assert_same_rows(
        live.serve_events_stream(spark, awkward_shop), expected_answers(awkward_shop)
    )


@pytest.mark.parametrize("stretch_events", [7, 64])
def test_predictions_are_independent_of_history_segment_size(
    spark, awkward_shop, stretch_events
):
    recommender = build_hybrid_recommender(spark, awkward_shop)
    events_df = accepted_events(
        validate_requests(read_table(spark, awkward_shop, "event_requests"))
    )
    numbered_df = serving.number_steps(events_df, None, recommender.model)
    predictions_df = serving.recommend_per_event(
        numbered_df, recommender, stretch_events
    )
    expected = [row[:-1] for row in expected_answers(awkward_shop)]
    assert_same_rows(predictions_df.drop("started_at", "created_at"), expected)


def test_history_segments_scale_linearly_with_visit_length(spark):
    def count_segment_aids(visit_length: int) -> int:
        steps_df = spark.range(1, visit_length + 1).selectExpr(
            "7 session_id",
            "0 started_at",
            "0 last_old_step",
            f"{visit_length} last_step",
            "id step",
            "id aid",
            "true asked",
        )
        segments_df = serving._build_history_segments(
            steps_df, 50, serving.EVENTS_PER_SEGMENT
        )
        return segments_df.agg(F.sum(size("aids"))).first()[0]

    assert (
        count_segment_aids(32_000)
        <= 2 * count_segment_aids(16_000)
        <= 4 * count_segment_aids(8_000)
    )


def test_serving_without_broadcast_tolerates_retraining_and_logs_latency(
    spark, awkward_shop, tmp_path
):
    recommender = build_hybrid_recommender(spark, awkward_shop)
    model_dir = str(tmp_path / "model")
    tiled_model = replace(
        save_model(spark, recommender.model, model_dir),
        broadcast_bytes=0,
        tile_items=50,
    )
    requests_df = read_table(spark, awkward_shop, "event_requests")
    topic_dir = tmp_path / "requests"
    topic_dir.mkdir()
    workspace = StreamHome(str(tmp_path / "home"), interval="100 milliseconds")
    stream_df = spark.readStream.schema(schemas.REQUESTS_SCHEMA).parquet(str(topic_dir))
    query = serving.start_serving(
        stream_df, workspace, replace(recommender, model=tiled_model)
    )
    try:
        is_first_half = (
            col("received_at")
            <= requests_df.agg(percentile_approx("received_at", 0.5)).scalar()
        )
        for batch_df in (
            requests_df.filter(is_first_half),
            requests_df.filter(~is_first_half),
        ):
            batch_df.coalesce(1).write.parquet(str(topic_dir), mode="append")
            query.processAllAvailable()
            save_model(spark, recommender.model, model_dir)
    finally:
        query.stop()
    served_df = serving.read_served_predictions(spark, workspace)
    assert_same_rows(served_df.drop("latency_ms"), expected_answers(awkward_shop))
    assert all(
        0 < latency < 10 * MINUTE_MS
        for (latency,) in collect_sorted_rows(served_df.select("latency_ms"))
    )


def test_serving_caches_item_lookup_and_does_not_reread_prediction_log(
    feed, popular_only, monkeypatch
):
    original_number_events = serving.number_events
    original_replace_table = versioned.replace_table
    cached_flags, input_files = [], []

    def spy_number_events(events_df, *args):
        cached_flags.append(events_df.storageLevel.useMemory)
        return original_number_events(events_df, *args)

    def spy_replace_table(df, path):
        input_files.extend(df.inputFiles())
        return original_replace_table(df, path)

    monkeypatch.setattr(serving, "number_events", spy_number_events)
    monkeypatch.setattr(versioned, "replace_table", spy_replace_table)
    feeder = feed(
        lambda df, workspace: serving.start_serving(
            as_requests(df), workspace, popular_only
        )
    )
    feeder.send(
        [make_event_message(1, 0, 7), make_event_message(2, 1, 7, aid=2, kind="carts")]
    )
    assert cached_flags == [True]
    assert not [path for path in input_files if serving.PREDICTION_LOG_TABLE in path]


def test_recommendations_persist_across_null_and_duplicate_requests_until_expiry(
    spark, feed, popular_only
):
    def read_active_recommendations() -> list[tuple]:
        state_df = feeder.home.state("standing-offers").read(spark, feeder.batches - 1)
        return collect_sorted_rows(state_df.select("session_id", "position"))

    feeder = feed(
        lambda df, workspace: serving.start_serving(
            as_requests(df), workspace, popular_only
        )
    )
    feeder.send(
        [
            make_event_message(1, 0, 7),
            *[make_event_message(2, 0, 8)] * 2,
            make_event_message(3, 0, None),
        ]
    )
    feeder.send([(4, None, None, timestamp_at(1))])
    assert read_active_recommendations() == [(7, 2), (8, 3)]
    feeder.send(
        [
            make_event_message(5, SESSION_TTL_MS, 7, aid=2, kind="carts"),
            make_event_message(6, 3 * SESSION_TTL_MS, 8, aid=2, kind="carts"),
        ]
    )
    assert read_active_recommendations() == [(8, 2)]
    served_df = serving.read_served_predictions(spark, feeder.home).select(
        "request_id", "session_length", "is_hit"
    )
    duplicate_rows = [(2, 1, None)] * 2 + [(2, 2, None)] * 2
    assert collect_sorted_rows(served_df) == [
        (1, 1, None),
        *duplicate_rows,
        (5, 2, True),
        (6, 1, None),
    ]


def assert_endpoint_results(spark, shop):
    events_by_request = {
        row[0]: row[1:5] for row in fetch_rows(live_sql.ACCEPTED_REQUESTS, shop)
    }
    expected = {
        row[0]: (False, *[None] * 11) for row in fetch_rows("FROM event_requests", shop)
    }
    published_counts = Counter()
    for request_id, session, *prediction in expected_answers(shop):
        published_counts[session] += 1
        expected[request_id] = (
            True,
            *events_by_request[request_id],
            published_counts[session],
            *prediction,
        )
    expected = [(request_id, *row) for request_id, row in expected.items()]
    assert_same_rows(live.event_endpoint_job(spark, shop).drop("latency_ms"), expected)


def test_endpoint_logs_publishes_and_serves_each_request(spark, shop):
    assert_endpoint_results(spark, shop)


def test_endpoint_tolerates_batching_restarts_and_failures(
    spark, awkward_shop, rough_ride
):
    assert_endpoint_results(spark, awkward_shop)


def test_endpoint_materializes_parsed_requests_before_running_handlers(
    feed, monkeypatch
):
    materialized_flags = []

    def record_cache_status(*args):
        plan = args[-2].select("*")._jdf.queryExecution().optimizedPlan()
        materialized_flags.append(
            plan.collectLeaves().head().cacheBuilder().isCachedColumnBuffersLoaded()
        )

    monkeypatch.setattr(ingest, "log_requests", record_cache_status)
    monkeypatch.setattr(serving, "request_handler", lambda *_: record_cache_status)
    feeder = feed(
        lambda df, workspace: endpoint.start_endpoint(as_requests(df), workspace, None)
    )
    feeder.send([make_event_message(1, 0, 7)])
    assert materialized_flags == [True, True]


def test_backtest_attributes_hits_to_model_that_served_previous_request(spark, shop):
    event_types = dict(
        fetch_rows(
            f"SELECT request_id, event_type FROM ({live_sql.ACCEPTED_REQUESTS})", shop
        )
    )
    last_model = {}
    hits_by_model_and_type = defaultdict(list)
    for request_id, session, _, model, *_, is_hit in expected_answers(shop):
        if is_hit is not None:
            hits_by_model_and_type[last_model[session], event_types[request_id]].append(
                is_hit
            )
        last_model[session] = model
    expected = [
        (*key, len(hits), sum(hits), sum(hits) / len(hits))
        for key, hits in hits_by_model_and_type.items()
    ]
    assert_same_rows(live.backtest_hit_rates(spark, shop), expected)


def test_live_funnel_estimates_are_within_five_percent(spark, shop):
    assert_close_to_exact_funnel(live.live_funnel_stream(spark, shop), shop)


def test_live_funnel_tolerates_batching_restarts_and_failures(
    spark, awkward_shop, rough_ride
):
    assert_close_to_exact_funnel(
        live.live_funnel_stream(spark, awkward_shop), awkward_shop
    )


def test_minute_window_accepts_late_events_for_two_minutes_then_is_evicted(spark, feed):
    feeder = feed(windows.start_live_funnel)
    feeder.send(
        [make_event_message(1, 0, 7), make_event_message(2, 1, 8, ts_ms=40 * MINUTE_MS)]
    )
    feeder.send([make_event_message(3, 2 * MINUTE_MS, 9, ts_ms=3 * MINUTE_MS - 1)])
    feeder.send(
        [
            make_event_message(4, 3 * MINUTE_MS - 1, 8, ts_ms=5),
            make_event_message(5, 3 * MINUTE_MS, 9, ts_ms=5),
        ]
    )
    query = feeder.send([make_event_message(6, 10 * MINUTE_MS, 7)])

    funnel_df = windows.read_live_funnel(spark, feeder.home).select(
        "window_start", "total_events"
    )
    assert collect_sorted_rows(funnel_df) == [
        (timestamp_at(0), 2),
        (timestamp_at(2 * MINUTE_MS), 1),
        (timestamp_at(10 * MINUTE_MS), 1),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_item_outside_top_k_can_rank_first_in_later_batch(spark, feed):
    feeder = feed(partial(windows.start_trending_items, k=1))
    feeder.send(
        [make_event_message(i, i, 7, aid) for i, aid in enumerate([1, 1, 1, 2, 2])]
    )
    feeder.send([make_event_message(5, 5, 7, 2), make_event_message(6, 6, 7, 2)])
    assert collect_sorted_rows(windows.read_trending_items(spark, feeder.home)) == [
        (timestamp_at(0), 1, 2, 4)
    ]


def test_state_holds_only_open_windows_and_closed_rankings_are_final(spark, feed):
    feeder = feed(windows.start_trending_items)
    query = feeder.send(
        [make_event_message(n, n * MINUTE_MS, 7, aid=n) for n in (0, 5, 10, 16)]
    )
    assert not any(progress.stateOperators for progress in query.recentProgress)
    state_df = feeder.home.state(windows.OPEN_ITEM_COUNTS_TABLE).read(spark, 0)
    assert collect_sorted_rows(state_df.select("aid", "count")) == [(10, 1), (16, 1)]

    allowed_late_event = make_event_message(
        21, 17 * MINUTE_MS - 1, 7, aid=10, ts_ms=10 * MINUTE_MS
    )
    feeder.send([make_event_message(20, 1, 7, aid=99), allowed_late_event])
    assert collect_sorted_rows(windows.read_trending_items(spark, feeder.home)) == [
        (timestamp_at(minute * MINUTE_MS), 1, aid, count)
        for minute, aid, count in [(0, 0, 1), (5, 5, 1), (10, 10, 2), (15, 16, 1)]
    ]


def test_bot_alert_requires_over_fifty_events_in_one_minute_tumbling_window(
    spark, feed
):
    def make_burst(session, start, n):
        return [
            make_event_message(session * 10**6 + ms, ms, session)
            for ms in range(start, start + n)
        ]

    feeder = feed(alerts.start_bot_alerts)
    feeder.send(make_burst(1, 0, 50) + make_burst(2, 0, 51))
    feeder.send(make_burst(2, 100, 4) + make_burst(3, MINUTE_MS - 30, 60))
    alerts_df = alerts.read_alerts(spark, feeder.home).select("session_id", "details")
    assert collect_sorted_rows(alerts_df) == [(2, '{"event_count_per_min":55}')]


def test_consecutive_clicks_raise_one_alert_across_batch_boundaries(spark, feed):
    feeder = feed(alerts.start_click_fraud_alerts)
    for msg_ids in (range(1, 5), [5], [6], range(7, 15)):
        feeder.send([make_event_message(msg_id, 0, 7) for msg_id in msg_ids])
    assert collect_sorted_rows(
        alerts.read_alerts(spark, feeder.home).select("msg_id")
    ) == [(5,)]


def test_cart_state_stays_bounded_and_raises_one_alert(spark, feed):
    feeder = feed(partial(alerts.start_large_cart_alerts, limit=3))
    for msg_ids in (range(5), range(5, 40), range(40, 80)):
        feeder.send(
            [
                make_event_message(msg_id, msg_id, 7, msg_id // 2, "carts")
                for msg_id in msg_ids
            ]
        )
    assert collect_sorted_rows(
        alerts.read_alerts(spark, feeder.home).select("msg_id")
    ) == [(6,)]
    assert feeder.remembered("large-cart", "msg_id") == [0, 2, 4, 6, 79]


def test_sessions_are_retained_for_exactly_the_ttl_then_evicted(spark, feed):
    feeder = feed(sessions.start_session_state)
    feeder.send(
        [make_event_message(1, 0, 7, aid=1), make_event_message(2, 0, 8, aid=1)]
    )
    feeder.send([make_event_message(3, SESSION_TTL_MS, 9)])
    assert feeder.remembered("session-state") == [7, 8, 9]
    feeder.send(
        [
            make_event_message(4, SESSION_TTL_MS, 7, aid=2),
            make_event_message(5, SESSION_TTL_MS + 1, 8, aid=2),
        ]
    )
    assert feeder.remembered("session-state", "msg_id") == [1, 3, 4, 5]
    feeder.send([make_event_message(6, 3 * SESSION_TTL_MS, 9)])
    assert feeder.remembered("session-state") == [9]
    state_df = sessions.read_session_state(spark, feeder.home)
    assert collect_sorted_rows(state_df.select("session_id", "recent_aids")) == [
        (7, [1, 2]),
        (8, [2]),
        (9, [1]),
    ]
    assert collect_sorted_rows(
        sessions.count_live_sessions(state_df, lit(timestamp_at(3 * SESSION_TTL_MS)))
    ) == [(1,)]


def test_sessions_without_new_events_are_not_renumbered(feed):
    numbered_batches = []
    job = sessions.VisitJob(
        "probe",
        lambda df, _: numbered_batches.append(collect_sorted_rows(df.select("msg_id"))),
        lambda df: df,
    )
    job = feed(
        lambda df, workspace, start=job.start: start(valid_events(df), workspace)
    )
    job.send([make_event_message(1, 0, 7), make_event_message(2, 0, 8)])
    job.send([make_event_message(3, 1, 8)])
    assert numbered_batches[1] == [(2,), (3,)] and job.remembered(
        "probe", "msg_id"
    ) == [1, 2, 3]


def test_idle_visits_are_written_once_and_compaction_drops_closed_visits(
    spark, feed, monkeypatch
):
    monkeypatch.setattr(versioned, "FOLD_EVERY", 3)
    feeder = feed(carts.start_abandoned_carts)
    state_table = sessions.open_visits_table(feeder.home, "abandoned-carts")
    events = [(0, 7), (10, 8), (SESSION_TTL_MS + 1, 9), (SESSION_TTL_MS + 2, 8)]
    for i, (ms, session) in enumerate([*events, (3 * SESSION_TTL_MS, 7)]):
        feeder.send([make_event_message(i, ms, session, aid=i, kind="carts")])
    assert collect_sorted_rows(
        state_table.unmerged(spark, 2).select("batch_id", "aid")
    ) == [(0, 0), (1, 1), (2, 2)]
    assert state_table.unmerged(spark, 3).filter("session_id = 7").isEmpty()
    abandoned_df = carts.read_abandoned_carts(spark, feeder.home).select(
        "session_id", "cart_aids"
    )
    assert collect_sorted_rows(abandoned_df) == [(7, [0]), (8, [1, 3]), (9, [2])]


def test_alert_feed_is_empty_before_any_detector_has_run(spark, tmp_path):
    assert alerts.latest_alerts(spark, str(tmp_path)).isEmpty()


def test_abandoned_cart_is_emitted_when_another_session_advances_time_past_ttl(
    spark, feed
):
    events = [
        (5, "carts"),
        (4, "carts"),
        (5, "orders"),
        (9, "orders"),
        (3, "carts"),
        (3, "carts"),
    ]
    feeder = feed(carts.start_abandoned_carts)
    feeder.send([make_event_message(i, 0, 7, *event) for i, event in enumerate(events)])
    feeder.send([make_event_message(10, SESSION_TTL_MS, 8)])
    assert carts.read_abandoned_carts(spark, feeder.home).isEmpty()
    feeder.send([make_event_message(11, SESSION_TTL_MS + 1, 8)])
    assert collect_sorted_rows(carts.read_abandoned_carts(spark, feeder.home)) == [
        (7, timestamp_at(0), timestamp_at(SESSION_TTL_MS), [3, 4], True)
    ]
    assert feeder.remembered("abandoned-carts", lateness_ms=0) == [8]


def test_enrichment_publishes_by_session_and_keeps_state_across_invalid_batch(feed):
    feeder = feed(sessions.start_enrichment)
    feeder.send([make_event_message(1, 0, 7)])
    feeder.send([(2, None, None, timestamp_at(1))])
    feeder.send([make_event_message(3, 1500, 7, kind="carts")])
    (_, first), (key, second) = feeder.published(sessions.ENRICHED_TOPIC)
    assert (key, first["since_previous_s"], second["since_previous_s"]) == (
        "7",
        None,
        1.5,
    )
    assert (
        second["session_length"],
        second["click_to_cart_rate"],
        second["day_of_week"],
    ) == (2, 1, 1)


def test_ingest_publishes_valid_requests_and_records_rejection_reasons(spark, feed):
    # Synthetic request bodies; all but the first are deliberately malformed.
    bodies = [
        '{"session_id": 7, "aid": 0, "type": "", "ts": 0}',
        '{"session_id": 7, "aid"',
        '{"session_id": "7", "aid": 1, "type": "clicks"}',
        '{"session_id": 7, "aid": 1.0, "type": "clicks"}',
        '{"session_id": 7, "aid": 1, "type": 2}',
        '{"session_id": 7, "aid": 1, "type": "clicks", "ts": "now"}',
    ]
    feeder = feed(lambda df, workspace: ingest.start_ingest(as_requests(df), workspace))
    feeder.send([(i, None, body, timestamp_at(0.9)) for i, body in enumerate(bodies)])

    assert feeder.published(ingest.EVENT_TOPIC) == [
        ("7", {"session_id": 7, "aid": 0, "type": "", "ts": START_MS})
    ]
    rejected_rows = collect_sorted_rows(
        feeder.home.table(ingest.REJECTED_REQUESTS_TABLE).read(spark)
    )
    assert [row[1] for row in rejected_rows] == bodies[1:]
    assert [row[3].split()[0] for row in rejected_rows] == [
        "body",
        "session_id",
        "aid",
        "type",
        "ts",
    ]

    ingest.start_decoding(
        feeder.home.topic(ingest.EVENT_TOPIC).stream(spark), feeder.home
    ).awaitTermination()
    assert collect_sorted_rows(
        ingest.read_decoded_messages(spark, feeder.home).drop("msg_id")
    ) == [(True, 7, 0, START_MS, "")]


def test_micro_batch_is_published_without_rereading_log(feed, monkeypatch):
    original_publish = FolderTopic.publish
    input_files = []

    def spy_publish(topic, messages_df, batch_id):
        input_files.extend(messages_df.inputFiles())
        original_publish(topic, messages_df, batch_id)

    monkeypatch.setattr(FolderTopic, "publish", spy_publish)
    feeder = feed(lambda df, workspace: ingest.start_ingest(as_requests(df), workspace))
    feeder.send([*[make_event_message(1, 0, 7)] * 2, (2, None, None, timestamp_at(1))])
    expected_message = (
        "7",
        {"session_id": 7, "aid": 1, "type": "clicks", "ts": START_MS},
    )
    assert feeder.published(ingest.EVENT_TOPIC) == [expected_message] * 2
    assert not input_files


def test_requests_are_consumed_exactly_once_in_order_after_outage_and_retry(
    spark, feed, monkeypatch
):
    def make_requests(offsets_ms: range) -> list[tuple]:
        return [
            make_event_message(100 - ms, ms, 7, aid=ms // 5)
            for ms in reversed(offsets_ms)
        ]

    def run_consumers() -> None:
        for start in (sessions.start_session_state, alerts.start_click_fraud_alerts):
            start(
                feeder.home.topic(ingest.EVENT_TOPIC).stream(spark), feeder.home
            ).awaitTermination()

    def fail_publish(*_):
        raise OSError("the topic is down on purpose")

    def log_then_fail(*args, original_log_requests=ingest.log_requests):
        original_log_requests(*args)
        raise RuntimeError("stopped on purpose")

    feeder = feed(lambda df, workspace: ingest.start_ingest(as_requests(df), workspace))
    with monkeypatch.context() as patch:
        patch.setattr(FolderTopic, "publish", fail_publish)
        feeder.send(make_requests(range(12)))
    assert ingest.read_ingested_events(spark, feeder.home).count() == 12
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ingest, "log_requests", log_then_fail)
        feeder.send(make_requests(range(12, 40)))
    run_consumers()
    feeder.send([])
    run_consumers()

    state_df = sessions.read_session_state(spark, feeder.home)
    assert collect_sorted_rows(state_df.select("recent_aids")) == [
        ([ms // 5 for ms in range(40)],)
    ]
    assert alerts.read_alerts(spark, feeder.home).count() == 8


@pytest.mark.parametrize("events_ahead_by", [-2, 2])
def test_evaluation_is_independent_of_lag_between_topics(spark, feed, events_ahead_by):
    interval_ms = 10 * MINUTE_MS
    prediction_batches = [
        [make_prediction_message(n, n * interval_ms, [n]) for n in msg_ids]
        for msg_ids in ([0, 1, 2], [3, 4], [6])
    ]
    event_batches = [
        [make_event_message(n, n * interval_ms + 1, 7, aid=n) for n in msg_ids]
        for msg_ids in ([0], [1, 2, 3], [5, 6])
    ]
    padding = [[]] * abs(events_ahead_by)
    batches = (
        zip(event_batches + padding, padding + prediction_batches)
        if events_ahead_by > 0
        else zip(padding + event_batches, prediction_batches + padding)
    )
    feeder = feed(evaluation.start_click_evaluation, topics=2)
    for events, predictions in batches:
        feeder.send(events, predictions)
    expected = [(0, [0]), (1, [1]), (2, [2]), (3, [3]), (5, [4]), (6, [6])]
    assert (
        collect_sorted_rows(
            evaluation.read_click_evaluation(spark, feeder.home).select(
                "msg_id", "predicted_items"
            )
        )
        == expected
    )

    feeder.send(
        [make_heartbeat_message(9 * interval_ms)],
        [make_heartbeat_message(9 * interval_ms)],
    )
    published = [
        (result["actual_aid"], result["hit"])
        for _, result in feeder.published(evaluation.CLICK_RESULTS_TOPIC)
    ]
    assert published == [(aid, aid in items) for aid, items in expected]
    state_df = feeder.home.state("click-evaluation").read(
        feeder.spark, feeder.batches - 1
    )
    assert collect_sorted_rows(state_df.select("session_id")) == [(None,), (None,)]


def test_event_does_not_match_same_timestamp_prediction_from_earlier_batch(feed):
    feeder = feed(evaluation.start_click_evaluation, topics=2)
    feeder.send(
        [],
        [
            make_prediction_message(1, 0, [1]),
            make_prediction_message(2, 1000, [2]),
            make_prediction_message(3, 1000, [3]),
        ],
    )
    feeder.send(
        [make_event_message(1, 1000, 7, aid=1)], [make_prediction_message(3, 1000, [3])]
    )
    feeder.send(
        [make_event_message(2, 10**9 + 1000, 7, aid=3)],
        [make_heartbeat_message(2 * 10**9)],
    )
    assert [
        result for _, result in feeder.published(evaluation.CLICK_RESULTS_TOPIC)
    ] == [
        {"session": 7, "actual_aid": 1, "hit": True, "latency_s": 1.0},
        {"session": 7, "actual_aid": 3, "hit": True, "latency_s": 10**6},
    ]


def test_matching_uses_one_task_per_core_not_per_state_partition(
    spark, feed, monkeypatch
):
    original_match_predictions = evaluation.match_predictions
    partition_counts = []

    def spy_match_predictions(events_df, predictions_df):
        partition_counts.append(events_df.rdd.getNumPartitions())
        return original_match_predictions(events_df, predictions_df)

    monkeypatch.setattr(evaluation, "match_predictions", spy_match_predictions)
    feeder = feed(evaluation.start_click_evaluation, topics=2)
    feeder.send(
        [make_event_message(1, 5, 7, aid=1)],
        [make_prediction_message(1, 0, [1]), make_heartbeat_message(10**6)],
    )
    assert partition_counts == [spark.sparkContext.defaultParallelism]
    assert [
        result["hit"] for _, result in feeder.published(evaluation.CLICK_RESULTS_TOPIC)
    ] == [True]


def test_evaluation_reads_each_message_once(feed, monkeypatch):
    original_replace_table = versioned.replace_table
    leaf_node_names = set()

    def spy_replace_table(df, path):
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        leaf_node_names.update(leaves.apply(i).nodeName() for i in range(leaves.size()))
        return original_replace_table(df, path)

    monkeypatch.setattr(versioned, "replace_table", spy_replace_table)
    feeder = feed(evaluation.start_click_evaluation, topics=2)
    events = [make_event_message(i, i, 7) for i in range(3)]
    query = feeder.send(
        events, [make_prediction_message(1, 0, [1]), make_heartbeat_message(10**6)]
    )
    assert sorted(source.numInputRows for source in query.lastProgress.sources) == [
        2,
        3,
    ]
    assert leaf_node_names == {"InMemoryRelation"}


def test_invalid_messages_only_advance_watermarks_and_duplicate_events_are_counted(
    spark, feed
):
    def make_invalid_messages(offset_ms) -> list[tuple]:
        return [
            make_heartbeat_message(offset_ms),
            *(
                make_prediction_message(n, offset_ms, [9], session=None)
                for n in range(100, 150)
            ),
        ]

    large_id = 2**60 + 1
    predictions = [
        make_prediction_message(1, 0, [1], session=0),
        *[make_prediction_message(2, 0, [2, None], session=large_id)] * 2,
    ]
    feeder = feed(evaluation.start_click_evaluation, topics=2)
    feeder.send(
        make_invalid_messages(10**6), predictions + make_invalid_messages(10**6)
    )
    events = [
        make_event_message(n, 10**6, session)
        for n, session in enumerate([0, large_id, large_id + 1])
    ]
    feeder.send(events * 2 + make_invalid_messages(10**7), make_invalid_messages(10**7))

    results_df = feeder.home.table(evaluation.CLICK_RESULTS_TABLE).read(spark)
    expected = [(0, 0, [1], True), (1, large_id, [2, None], False)] * 2
    assert_same_rows(
        results_df.select("msg_id", "session", "predicted_items", "hit"), expected
    )
    state_df = feeder.home.state("click-evaluation").read(spark, 1)
    assert (
        collect_sorted_rows(state_df.select("session_id", "arrived_at"))
        == [(None, timestamp_at(10**7))] * 2
    )


def test_replay_keeps_logs_of_different_sizes_time_aligned(spark, configured, tmp_path):
    logs, max_ids_per_batch = [], []
    for name, gap_ms in (("long", 1), ("short", 10)):
        rows = [make_event_message(ms, ms, name) for ms in range(0, 3000, gap_ms)]
        pq.write_table(make_arrow_table(rows, schemas.MESSAGES_SCHEMA), tmp_path / name)
        logs.append(
            StoredLog(str(tmp_path / name), schemas.MESSAGES_SCHEMA, "arrived_at")
        )

    def record_max_ids(batch_df, batch_id):
        max_ids_per_batch.append(
            dict(batch_df.groupBy("msg_key").max("msg_id").collect())
        )

    workspace = StreamHome(str(tmp_path / "home"))
    configured(BATCH_ROWS_CONF_KEY, 1000)
    replay(
        spark,
        logs,
        lambda long_df, short_df: workspace.start(
            "both", long_df.union(short_df), record_max_ids
        ),
    )
    assert len(max_ids_per_batch) == 3 and max_ids_per_batch[-1] == {
        "long": 2999,
        "short": 2990,
    }
    assert all(
        abs(max_ids["long"] - max_ids["short"]) < 300 for max_ids in max_ids_per_batch
    )


@pytest.mark.parametrize("batch_rows", [10**6, 500])
def test_monitoring_counts_every_message_once(
    spark, awkward_shop, configured, batch_rows
):
    configured(BATCH_ROWS_CONF_KEY, batch_rows)
    summary = collect_sorted_rows(live.live_monitoring_job(spark, awkward_shop))
    message_count, bot_alert_count, window_count = (
        run_sql(sql, awkward_shop).num_rows
        for sql in (
            "FROM event_messages",
            live_sql.BOT_ALERTS,
            live_sql.EXACT_MINUTE_FUNNEL,
        )
    )
    expected = [
        ("Anomaly-Detection-Query", message_count, bot_alert_count),
        ("Global-Stats-Query", message_count, window_count),
    ]
    assert [row[:3] for row in summary] == expected
    assert all(
        batch_count >= 1 and duration >= 0 for *_, batch_count, duration in summary
    )


def test_monitoring_counts_messages_whose_progress_report_was_lost(
    spark, feed, monkeypatch
):
    feeder = feed(monitoring.LiveMonitoring)
    with monkeypatch.context() as patch:
        patch.setattr(monitoring.ProgressLog, "_write", lambda _: None)
        feeder.send([make_event_message(i, i, 7) for i in range(5)])
    feeder.send([(5, None, None, timestamp_at(5))])
    assert [
        row[1]
        for row in collect_sorted_rows(
            monitoring.monitoring_summary(spark, feeder.home)
        )
    ] == [6, 6]

    recent_rows = (
        monitoring.recent_progress(spark, feeder.home)
        .filter("input_rows > 0")
        .orderBy("recency")
        .collect()
    )
    assert [(row.input_rows, row.batch_duration_ms is None) for row in recent_rows] == [
        (1, False)
    ] * 2 + [(5, True)] * 2
    assert recent_rows[0].processed_rows_per_second == pytest.approx(
        1000 / recent_rows[0].batch_duration_ms, rel=0.2
    )


def test_recent_progress_reads_only_latest_batches(spark, feed, monkeypatch):
    monkeypatch.setattr(monitoring, "PAGE_BATCHES", 1)
    feeder = feed(monitoring.LiveMonitoring)
    for msg_id in range(3):
        feeder.send([make_event_message(msg_id, 0, 7)])
    recent_df = monitoring.recent_progress(spark, feeder.home, limit=2)
    progress_df = monitoring.read_progress(spark, feeder.home)
    expected_df = progress_df.orderBy(
        "started_at", "query_name", "batch_id", ascending=False
    ).limit(2)
    assert_same_rows(recent_df.select(progress_df.columns), expected_df)
    assert not [
        path
        for path in recent_df.inputFiles()
        if "/page=0/" in path or "_id=0/" in path
    ]


def test_monitoring_syncs_results_to_database(spark, feed):
    feeder = feed(monitoring.LiveMonitoring)
    database = Database.resolve(spark)
    feeder.home = replace(feeder.home, database=database)
    feeder.send([make_event_message(i, i, 7) for i in range(60)])
    expected_by_table = {
        windows.MINUTE_STATS_TABLE: windows.read_live_funnel(spark, feeder.home),
        alerts.ANOMALY_LOGS_TABLE: alerts.read_alerts(spark, feeder.home),
    }
    for table, expected_df in expected_by_table.items():
        assert expected_df.count() == 1
        assert collect_sorted_rows(
            database.read(spark, table, expected_df.schema)
        ) == collect_sorted_rows(expected_df)


def test_query_with_trigger_interval_stays_active(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    messages_df = make_df(
        spark, [make_event_message(1, 0, 7)[1:3]], "key STRING, value STRING"
    )
    messages_df = messages_df.withColumn("origin", expr("struct(0 AS time, 0 AS id)"))
    workspace = StreamHome(str(tmp_path / "home"), interval="100 milliseconds")
    topic.publish(messages_df, 0)
    query = sessions.start_session_state(topic.stream(spark), workspace)
    try:
        query.processAllAvailable()
        topic.publish(messages_df, 1)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted_rows(
        sessions.read_session_state(spark, workspace).select("session_length")
    ) == [(2,)]


def test_monitoring_reports_zero_counts_for_empty_topic(spark, empty_shop):
    assert [
        row[1:3]
        for row in collect_sorted_rows(live.live_monitoring_job(spark, empty_shop))
    ] == [(0, 0)] * 2


def test_queries_continue_when_progress_write_fails(spark, feed, tmp_path, caplog):
    feeder = feed(monitoring.LiveMonitoring)
    (tmp_path / "home").mkdir()
    (tmp_path / "home" / monitoring.PROGRESS_TABLE).write_text(
        "a file where the table should be"
    )
    feeder.send([make_event_message(1, 0, 7)])
    assert windows.read_live_funnel(spark, feeder.home).count() == 1
    assert "Could not log query progress" in caplog.text
