"""Tests for co-visitation on a hand-computed example and for multi-model recommenders."""

import math
from collections import Counter, defaultdict
from copy import copy

import numpy as np
import pytest

from shoptrail.models.sequence import SequenceModel
from shoptrail.operators import covisitation, recommend
from shoptrail.plans import live_sql, recommendations, validation
from shoptrail.plans.inputs_sql import flatten_events_sql
from shoptrail.plans.item_graph_sql import BUY2BUY_MATRIX, CARTS_ORDERS_MATRIX
from shoptrail.plans.recommendations_sql import buy_candidates_sql, click_candidates_sql
from shoptrail.plans.validation_sql import LABELLED_INPUTS, TRAIN_SESSIONS
from tests.brute_force import (
    OBJECTIVES,
    BruteForceReference,
    load_histories,
    build_history,
    fetch_rows,
    metrics_at_20,
)
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    make_sessions_df,
)

HISTORIES_SCHEMA = "session BIGINT, aids ARRAY<BIGINT>"


@pytest.fixture
def matrices(five_sessions):
    return covisitation.Matrices.from_sessions(five_sessions)


def test_events_exactly_one_day_apart_are_not_paired(five_sessions):
    session_ids = [
        row[0] for row in collect_sorted_rows(covisitation.covisit_pairs(five_sessions))
    ]
    assert session_ids == [1] * 6 + [2] * 6


def test_matrix_weights_match_hand_computed_values(matrices):
    expected_carts_orders = [
        (10, 11, 9),
        (10, 12, 6),
        (11, 10, 11),
        (11, 12, 6),
        (12, 10, 1),
        (12, 11, 6),
    ]
    assert collect_sorted_rows(matrices.carts_orders) == expected_carts_orders
    assert collect_sorted_rows(matrices.buy2buy) == [(11, 12, 2), (12, 11, 2)]
    assert collect_sorted_rows(matrices.clicks)[0][:3] == (
        10,
        11,
        pytest.approx(4 + 3 * 9000 / 86_408_000),
    )


def test_buys_outside_session_tail_produce_buy_pairs_but_not_covisit_pairs(spark):
    events = [(1, 0, "carts"), (2, 1, "orders"), *((3, 2, "clicks") for _ in range(30))]
    sessions_df = make_sessions_df(spark, {7: events})
    assert covisitation.covisit_pairs(sessions_df).isEmpty()
    assert collect_sorted_rows(covisitation.buy_pairs(sessions_df)) == [
        (7, 1, 2),
        (7, 2, 1),
    ]


def test_pairs_have_unit_weight_when_all_timestamps_are_equal(spark):
    sessions_df = make_sessions_df(
        spark, {7: [(1, 5, "clicks"), (2, 5, "other"), (2, 5, "clicks")]}
    )
    clicks_df = covisitation.Matrices.from_sessions(sessions_df).clicks
    assert collect_sorted_rows(clicks_df.select(*covisitation.EDGE_COLUMNS)) == [
        (1, 2, 2.0),
        (2, 1, 2.0),
    ]


def test_extreme_client_timestamps_do_not_overflow_click_weights(spark):
    ts_by_aid = {1: -4 * 10**18, 3: 0, 5: 8 * 10**18}
    sessions_df = make_sessions_df(
        spark,
        {
            aid: [(aid, ts, "clicks"), (aid + 1, ts, "clicks")]
            for aid, ts in ts_by_aid.items()
        },
    )
    clicks_df = covisitation.Matrices.from_sessions(sessions_df).clicks.filter(
        "aid1 < aid2"
    )
    assert_same_rows(clicks_df.select("aid1", "weight"), [(1, 1.0), (3, 2.0), (5, 4.0)])


def test_load_skips_missing_or_corrupt_matrices_and_ignores_stale_exact_weights(
    spark, matrices, tmp_path, caplog
):
    covisitation.Matrices(clicks=matrices.clicks).store(str(tmp_path))
    # A deliberately corrupted dataset.
    (tmp_path / "buy2buy").mkdir()
    (tmp_path / "buy2buy" / "part.parquet").write_text("not a Parquet file")
    loaded = covisitation.Matrices.load(spark, str(tmp_path))
    assert list(loaded.present()) == ["clicks"] and "exact" in loaded.clicks.columns
    assert "buy2buy" in caplog.text

    edges_df = make_df(spark, [(1, 2, 0.5)], "aid1 BIGINT, aid2 BIGINT, weight DOUBLE")
    edges_df.write.parquet(str(tmp_path / "clicks"), mode="overwrite")
    loaded = covisitation.Matrices.load(spark, str(tmp_path))
    recommendations_df = recommend.recommend_covisitation(
        make_df(spark, [(7, [1])], HISTORIES_SCHEMA), loaded
    )
    assert collect_sorted_rows(recommendations_df) == [(7, 1, [2], [], [])]


def test_buy_scores_count_repeated_items_and_double_buy2buy_weights(spark, matrices):
    histories_df = make_df(
        spark, [(1, [11]), (2, [10, 10]), (3, []), (4, [99])], HISTORIES_SCHEMA
    )
    scores_df = recommend.recommend_buys(
        histories_df, matrices.carts_orders, matrices.buy2buy
    )
    assert collect_sorted_rows(scores_df) == [
        (1, 1, 10, 11),
        (1, 2, 12, 10),
        (2, 1, 11, 18),
        (2, 2, 12, 12),
    ]


def test_external_clicks_matrix_does_not_require_exact_column(spark):
    edges = [(1, 8, 0.3), (1, 9, 0.1), (2, 9, 0.2)]
    clicks_df = make_df(spark, edges, "aid1 BIGINT, aid2 BIGINT, weight DOUBLE")
    scores_df = recommend.recommend_clicks(
        make_df(spark, [(7, [1, 2])], HISTORIES_SCHEMA), clicks_df
    )
    assert collect_sorted_rows(scores_df) == [(7, 1, 8, 0.3), (7, 2, 9, 0.3)]


def test_cold_start_fills_only_from_top_2k_popular_items(spark, matrices):
    popular_items = {"clicks": [13, 98, 99, 5, 6], "carts": [], "orders": [12, 7]}
    histories_df = make_df(spark, [(1, []), (2, [13, 98, 99])], HISTORIES_SCHEMA)
    recommendations_df = recommend.recommend_cold_start(
        histories_df, matrices, popular_items, k=2
    )
    assert collect_sorted_rows(recommendations_df) == [
        (1, 0, [13, 98], [], [12, 7]),
        (2, 3, [5], [], [12, 7]),
    ]


def test_recommend_short_matches_cold_start_without_sum_aggregation(
    spark, awkward_shop, matrices
):
    rows = [
        (1, [11]),
        (2, [10, 10]),
        (3, []),
        (4, [99]),
        (5, [12, 99]),
        (6, [None, 11]),
    ]
    histories_df = make_df(spark, rows, HISTORIES_SCHEMA)
    popular_items = dict.fromkeys(OBJECTIVES, [99, 10, 5, 6])
    hybrid = recommend.HybridRecommender(
        matrices, popular_items, SequenceModel.load(spark, awkward_shop)
    )
    recommendations_df = hybrid.recommend_short(histories_df)
    assert collect_sorted_rows(recommendations_df) == collect_sorted_rows(
        recommend.recommend_cold_start(histories_df, matrices, popular_items)
    )
    assert (
        "sum(" not in recommendations_df._jdf.queryExecution().executedPlan().toString()
    )


def test_hybrid_matches_brute_force_reference(spark, shop):
    expected = [
        (session, *BruteForceReference(shop).hybrid(aids))
        for session, aids in load_histories(shop).items()
    ]
    assert_same_rows(recommendations.recommend_hybrid(spark, shop), expected)


def test_live_sessions_get_hybrid_recommendations_from_stored_history(spark, shop):
    stored_histories = fetch_rows(
        f"SELECT session_id, aids FROM ({live_sql.SESSION_HISTORIES})", shop
    )
    expected = [
        (session, *BruteForceReference(shop).hybrid(aids))
        for session, aids in stored_histories
    ]
    assert_same_rows(recommendations.recommend_live_sessions(spark, shop), expected)


def test_outage_fallbacks_match_brute_force_reference(spark, shop):
    def make_degraded_recommender(edges_attr: str, sql: str | None = None):
        reference = copy(BruteForceReference(shop))
        edges = defaultdict(Counter)
        for aid1, aid2, weight in fetch_rows(sql, shop) if sql else []:
            edges[aid1][aid2] = weight
        setattr(reference, edges_attr, edges)
        return reference.hybrid

    def recommend_popular_only(aids: list[int]) -> tuple:
        candidate_pools = (
            BruteForceReference(shop).popular[objective][:40]
            for objective in OBJECTIVES
        )
        return *BruteForceReference(shop).hybrid(aids)[:2], *(
            [aid for aid in pool if aid not in aids][:20] for pool in candidate_pools
        )

    fallbacks = {
        "clicks": make_degraded_recommender("click_edges"),
        "carts_orders": make_degraded_recommender("buy_edges", BUY2BUY_MATRIX),
        "buy2buy": make_degraded_recommender("buy_edges", CARTS_ORDERS_MATRIX),
        "recommender": recommend_popular_only,
    }
    expected = [
        (missing_component, session, *fallback(aids))
        for missing_component, fallback in fallbacks.items()
        for session, aids in load_histories(shop).items()
        if len(aids) < 10
    ]
    assert_same_rows(
        recommendations.recommend_with_absent_matrices(spark, shop), expected
    )


def test_ab_arms_are_balanced_and_use_their_assigned_models(spark, shop):
    reference = BruteForceReference(shop)
    histories = load_histories(shop)
    models = {
        "covisitation": reference.covisitation_lists,
        "sequence": reference.sequence_lists,
    }
    rows = collect_sorted_rows(recommendations.ab_route_sessions(spark, shop))
    assert [row[0] for row in rows] == sorted(
        session for session, aids in histories.items() if aids
    )
    for session, session_length, arm, *predictions in rows:
        assert (session_length, predictions) == (
            len(histories[session]),
            models[arm](histories[session]),
        )
    assert abs(
        sum(row[2] == "sequence" for row in rows) - len(rows) / 2
    ) <= 2 * math.sqrt(len(rows))


def test_ab_assignment_depends_only_on_session_id(spark, awkward_shop, matrices):
    def get_assignments(rows):
        routed_df = recommend.ab_route(
            make_df(spark, rows, HISTORIES_SCHEMA), matrices, model
        )
        return set(collect_sorted_rows(routed_df.select("session", "arm")))

    model = SequenceModel.load(spark, awkward_shop)
    assert get_assignments(
        (session, [10, 11]) for session in range(0, 60, 3)
    ) < get_assignments((session, [1]) for session in range(60))


def test_model_comparison_matches_brute_force_reference(spark, shop):
    inputs_sql = flatten_events_sql(f"({LABELLED_INPUTS})")
    train_sql = flatten_events_sql(f"({TRAIN_SESSIONS})")
    click_candidates, buy_candidates = (
        dict(
            fetch_rows(
                f"SELECT session, list(aid ORDER BY rank) FROM ({sql}) GROUP BY ALL",
                shop,
            )
        )
        for sql in (
            click_candidates_sql(inputs_sql, train_sql),
            buy_candidates_sql(inputs_sql, train_sql),
        )
    )
    counts_sql = f"SELECT type, aid, count(*) AS n FROM ({train_sql}) GROUP BY ALL"
    popular_items = dict(
        fetch_rows(
            f"SELECT type, list(aid ORDER BY -n, aid) FROM ({counts_sql}) GROUP BY ALL",
            shop,
        )
    )

    metrics_by_group = defaultdict(list)
    for session, events, click_label, *buy_labels in fetch_rows(LABELLED_INPUTS, shop):
        length_bucket = (
            "short" if len(events) <= 3 else "medium" if len(events) <= 10 else "long"
        )
        predictions_by_model = {
            "popular": [popular_items[objective][:20] for objective in OBJECTIVES],
            "covisitation": [
                candidates.get(session, [])
                for candidates in (click_candidates, buy_candidates, buy_candidates)
            ],
            "sequence": BruteForceReference(shop).sequence_lists(build_history(events)),
        }
        ground_truth = [[] if click_label is None else [click_label], *buy_labels]
        for model in predictions_by_model:
            for objective, predicted, labels in zip(
                OBJECTIVES, predictions_by_model[model], ground_truth
            ):
                if labels:
                    metrics_by_group[model, objective, length_bucket].append(
                        metrics_at_20(predicted, labels)
                    )

    expected = [
        (*key, len(rows), *np.mean(rows, axis=0).tolist())
        for key, rows in metrics_by_group.items()
    ]
    assert_same_rows(validation.compare_models(spark, shop), expected)
