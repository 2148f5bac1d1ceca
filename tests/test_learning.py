"""The learned models meet their quality bars on data that they have not seen."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from shoptrail.models import clusters, training
from shoptrail.models.encoder import Encoder
from shoptrail.models.item_vectors import learn_item_vectors
from shoptrail.operators.evaluation import evaluate_objectives
from shoptrail.operators.events import flatten_events, build_item_histories
from shoptrail.operators.popularity import popular_items, collect_popular_lists
from shoptrail.operators.recommend import recommend_popular
from shoptrail.operators.split import Split
from shoptrail.plans import learning, learning_sql
from shoptrail.sources.parquet import read_table
from tests.brute_force import load_histories
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    run_sql,
    make_sessions_df,
)

HISTORIES_SCHEMA = "session BIGINT, aids ARRAY<BIGINT>"


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def converged_k_means(points: np.ndarray, seed: int) -> np.ndarray:
    centres = np.random.default_rng(seed).permutation(np.unique(points, axis=0))[:3]
    for _ in range(100):
        labels = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return labels


@pytest.mark.parametrize("shop", ["sample_shop", "awkward_shop"], indirect=True)
def test_clusters_are_tight_and_named_by_behaviour(spark, shop):
    assigned = learning.cluster_sessions(spark, shop)
    assert_same_rows(
        assigned.drop("segment"), run_sql(learning_sql.SESSION_FEATURES, shop)
    )

    table = assigned.toPandas()
    logs = np.log1p(table.iloc[:, 1:6].to_numpy(float))
    points = (logs - logs.mean(axis=0)) / logs.std(axis=0)
    best = min(
        compute_inertia(points, converged_k_means(points, seed)) for seed in range(10)
    )
    assert compute_inertia(points, table["segment"].to_numpy()) <= 1.1 * best

    means = table.groupby("segment").mean()
    assert (means["n_orders"] / means["n_items"]).idxmax() == "quick_buyer"
    assert means["n_clicks"]["heavy_browser"] >= means["n_clicks"]["window_shopper"]


@pytest.mark.parametrize("kinds", [1, 2, 3, 4])
def test_there_are_as_many_segments_as_kinds_of_session_up_to_three(spark, kinds):
    sessions = {
        session: [(1, 0, "clicks")] * (session + 1 if session < kinds else 1)
        for session in range(200)
    }
    segments = {
        row.segment
        for row in clusters.cluster_sessions(
            make_sessions_df(spark, sessions)
        ).collect()
    }
    assert segments == set(["quick_buyer", "heavy_browser", "window_shopper"][:kinds])


def test_consecutive_items_of_later_sessions_lie_close(spark, sample_shop):
    aids, counts, vectors = zip(
        *collect_sorted_rows(learning.train_item_embeddings(spark, sample_shop))
    )
    events = Counter(
        aid
        for history in load_histories(sample_shop, "history_sessions").values()
        for aid in history
    )
    assert dict(zip(aids, counts)) == {aid: n for aid, n in events.items() if n >= 5}
    vectors = np.array(vectors)
    row_of = {aid: row for row, aid in enumerate(aids)}
    assert vectors.shape[1] == 32 and np.allclose(np.linalg.norm(vectors, axis=1), 1)

    cosines = vectors @ vectors.T
    steps = [
        step
        for history in load_histories(sample_shop).values()
        for step in pairwise(history)
    ]
    steps = [
        (row_of[a], row_of[b])
        for a, b in steps
        if a != b and a in row_of and b in row_of
    ]
    assert len(steps) >= 1000
    assert np.mean([(cosines[a] < cosines[a, b]).mean() for a, b in steps]) >= 0.85


def test_an_item_without_neighbours_still_gets_a_unit_vector(spark):
    [(aid, n_events, vector)] = collect_sorted_rows(
        learn_item_vectors(make_df(spark, [(1, [9] * 5), (2, [])], HISTORIES_SCHEMA))
    )
    assert (aid, n_events, np.linalg.norm(vector)) == (9, 5, pytest.approx(1))


def test_learning_from_nothing_gives_nothing(spark, empty_shop):
    assert learning.cluster_sessions(spark, empty_shop).isEmpty()
    assert learning.train_item_embeddings(spark, empty_shop).isEmpty()
    assert {
        row.sessions
        for row in learning.train_sequence_model(spark, empty_shop).collect()
    } == {0}


def test_gradients_match_finite_differences():
    random = np.random.default_rng(0)
    weights = training.initial_weights(training.TrainingSettings(width=4, max_length=5))
    weights = {
        name: tensor + random.normal(0, 0.3, tensor.shape)
        for name, tensor in weights.items()
    }
    embeddings = random.normal(size=(9, 4))
    items = np.array([[0, 0, 1, 2], [3, 4, 3, 5]])
    batch = items, items > 0, np.array([2, 6, 7, 7])

    _, grads, rows, row_grads = training.next_item_loss(
        Encoder(weights), embeddings, *batch
    )
    grads["embeddings"] = np.zeros_like(embeddings)
    np.add.at(grads["embeddings"], rows, row_grads)
    for name, tensor in {**weights, "embeddings": embeddings}.items():
        for index in np.ndindex(tensor.shape):
            losses, value = [], tensor[index]
            for step in (1e-6, -1e-6):
                tensor[index] = value + step
                losses.append(
                    training.next_item_loss(Encoder(weights), embeddings, *batch)[0]
                )
            tensor[index] = value
            slope = (losses[0] - losses[1]) / 2e-6
            assert grads[name][index] == pytest.approx(slope, abs=1e-6), name


def test_training_windows_hold_every_step_of_a_history_once(spark):
    rows = [(length, list(range(length))) for length in range(12)]
    windows = collect_sorted_rows(
        training.training_windows(make_df(spark, rows, HISTORIES_SCHEMA), max_length=4)
    )
    steps = [(session, step) for session, _, aids in windows for step in pairwise(aids)]
    assert steps == [
        (session, step) for session, aids in rows for step in pairwise(aids)
    ]
    assert {len(aids) for *_, aids in windows} == {2, 3, 4, 5}


def test_sharded_training_learns_a_direction_that_covisits_cannot_show(spark, tmp_path):
    walks = [
        (session, [(session + step) % 40 for step in range(6)])
        for session in range(2400)
    ]
    settings = training.TrainingSettings(
        shard_targets=3000, batch_targets=64, negatives=32
    )
    model, losses = training.train_sequence_model(
        make_df(spark, walks, HISTORIES_SCHEMA), settings
    )
    assert losses == sorted(losses, reverse=True)

    starts = make_df(spark, [(aid, [aid]) for aid in range(40)], HISTORIES_SCHEMA)
    ranked = collect_sorted_rows(
        training.save_model(spark, model, str(tmp_path)).rank(starts, 1)
    )
    assert ranked == [(aid, [(aid + 1) % 40]) for aid in range(40)]


def test_training_gives_the_same_model_on_any_number_of_cores(spark, monkeypatch):
    walks = [
        (session, [session * step % 30 for step in range(5)]) for session in range(300)
    ]
    settings = training.TrainingSettings(epochs=1, shard_targets=100, batch_targets=8)
    models = []
    for cores in (2, 16):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        models.append(
            training.train_sequence_model(
                make_df(spark, walks, HISTORIES_SCHEMA), settings
            )[0]
        )
    few, many = models
    assert all(
        np.allclose(tensor, many.weights[name], atol=1e-4)
        for name, tensor in few.weights.items()
    )


def test_the_trained_model_beats_popularity_on_held_out_clicks(spark, sample_shop):
    data = Split.from_sessions(read_table(spark, sample_shop, "history_sessions"))
    popular = collect_popular_lists(
        popular_items(flatten_events(data.train_sessions)), 20
    )
    lists = recommend_popular(build_item_histories(data.valid_inputs), popular)
    baseline, trained = (
        scores.where("objective = 'clicks' AND k = 20").first()
        for scores in (
            evaluate_objectives(lists, data.valid_labels),
            learning.train_sequence_model(spark, sample_shop),
        )
    )
    assert trained.sessions == baseline.sessions
    assert trained.recall > 1.5 * baseline.recall


def test_training_copes_with_awkward_sessions(spark, awkward_shop):
    report = learning.train_sequence_model(spark, awkward_shop).first()
    assert (
        np.isfinite(report.epoch_losses).all()
        and report.epoch_losses[-1] < report.epoch_losses[0]
    )
