"""Tests for sequence model inference on both the broadcast and sharded paths."""

import tracemalloc
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail import schemas
from shoptrail.models.retrieval import (
    CellIndex,
    approximate_top_k_items,
    encode_for_search,
)
from shoptrail.models.search import Exclusions, best_items, best_items_in_cells
from shoptrail.models.sequence import SequenceModel
from shoptrail.operators.events import build_item_histories
from shoptrail.operators.recommend import recommend_sequence
from shoptrail.plans import recommendations
from shoptrail.sources.parquet import read_table
from tests.brute_force import BruteForceReference, load_histories
from tests.support import assert_same_rows, make_df, collect_sorted_rows

HISTORIES_SCHEMA = "session BIGINT, aids ARRAY<BIGINT>"


def expected_vectors(shop):
    vectors = {
        session: BruteForceReference(shop).vector(aids)
        for session, aids in load_histories(shop).items()
    }
    return [
        (session, vector.tolist())
        for session, vector in vectors.items()
        if vector is not None
    ]


def expected_lists(shop):
    return [
        (session, *BruteForceReference(shop).sequence_lists(aids))
        for session, aids in load_histories(shop).items()
    ]


def test_session_vectors_match_brute_force(spark, shop):
    assert_same_rows(
        recommendations.encode_sessions(spark, shop), expected_vectors(shop)
    )


def test_recommendations_match_brute_force(spark, shop):
    assert_same_rows(
        recommendations.sequence_recommendations(spark, shop), expected_lists(shop)
    )


def test_sharded_inference_matches_brute_force_without_broadcast(
    spark, shop, monkeypatch
):
    monkeypatch.setattr(
        spark.sparkContext, "broadcast", lambda value: pytest.fail("broadcast")
    )
    tile_items = len(BruteForceReference(shop).aids) // 3
    model = SequenceModel.load(spark, shop, broadcast_bytes=0, tile_items=tile_items)
    histories_df = build_item_histories(read_table(spark, shop, "recent_sessions"))
    assert_same_rows(model.encode(histories_df), expected_vectors(shop))
    assert_same_rows(
        recommend_sequence(histories_df, model).drop("session_length"),
        expected_lists(shop),
    )


@pytest.mark.parametrize(
    "limits", [{}, {"broadcast_bytes": 0}], ids=["broadcast", "sharded"]
)
def test_rank_returns_fewer_than_k_items_when_candidates_are_exhausted(
    spark, awkward_shop, limits
):
    catalogue = BruteForceReference(awkward_shop).aids.tolist()
    rows = [(1, catalogue), (2, catalogue[3:]), (3, []), (4, [10**6])]
    ranked_df = SequenceModel.load(spark, awkward_shop, **limits).rank(
        make_df(spark, rows, HISTORIES_SCHEMA), 20
    )
    assert [sorted(aids) for _, aids in collect_sorted_rows(ranked_df)] == [
        [],
        catalogue[:3],
        [],
        [],
    ]


@pytest.mark.parametrize(
    "limits", [{}, {"broadcast_bytes": 0}], ids=["broadcast", "sharded"]
)
def test_scoring_supports_separate_output_embeddings_and_biases(
    spark, awkward_shop, limits
):
    reference = BruteForceReference(awkward_shop)
    history = [1, 2]
    output_embeddings = (
        np.random.default_rng(0)
        .normal(size=(len(reference.aids), 33))
        .astype(np.float32)
    )
    rows = zip(
        reference.aids.tolist(), reference.matrix.tolist(), output_embeddings.tolist()
    )
    items_df = make_df(
        spark, rows, f"{schemas.ITEM_VECTORS_SCHEMA}, output_embedding ARRAY<FLOAT>"
    )
    model = SequenceModel(
        items_df, SequenceModel.load(spark, awkward_shop).weights, **limits
    )

    scores = (
        output_embeddings[:, :32] @ reference.vector(history) + output_embeddings[:, 32]
    )
    expected_aids = [
        aid
        for aid in reference.aids[np.argsort(-scores)].tolist()
        if aid not in history
    ][:20]
    histories_df = make_df(spark, [(7, history)], HISTORIES_SCHEMA)
    assert collect_sorted_rows(model.rank(histories_df, 20)) == [(7, expected_aids)]
    assert [
        row[2]
        for row in collect_sorted_rows(approximate_top_k_items(histories_df, model))
    ] == expected_aids


def shuffled_columns(df) -> set[str]:
    """Return the columns shuffled in the physical plan, excluding the lineage of cached inputs."""
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    columns = set()
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            columns.update(node.schema().fieldNames())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return columns


def test_streaming_inference_does_not_reshuffle_large_catalogue(
    spark, awkward_shop, configured
):
    configured("spark.sql.autoBroadcastJoinThreshold", -1)
    broadcast_model = SequenceModel.load(spark, awkward_shop)
    sharded_model = replace(
        broadcast_model, broadcast_bytes=0, tile_items=broadcast_model.n_items // 3
    )
    serving_model = sharded_model.detached()
    histories_df = build_item_histories(
        read_table(spark, awkward_shop, "recent_sessions")
    )
    encoded_df = encode_for_search(histories_df, broadcast_model)
    for model, expect_shuffle in ((sharded_model, True), (serving_model, False)):
        assert (
            "embedding" in shuffled_columns(model.embeddings_in(histories_df))
        ) == expect_shuffle
        for n_vectors in (10, 1500, 1000, 10):
            columns = shuffled_columns(model.search(encoded_df, n_vectors, 20))
            assert ("embedding" in columns) == expect_shuffle
    assert_same_rows(
        serving_model.search(encoded_df, 1500, 20),
        sharded_model.search(encoded_df, 10, 20),
    )
    assert_same_rows(
        serving_model.rank(histories_df, 20), broadcast_model.rank(histories_df, 20)
    )


def validate_and_compute_recall(retrieved_df, shop) -> float:
    """Validate ranks, ordering, exclusions and scores, then return mean recall against brute force."""
    reference = BruteForceReference(shop)
    matches_by_session = defaultdict(list)
    recalls = []
    for session, *match in collect_sorted_rows(retrieved_df):
        matches_by_session[session].append(match)
    for session, history in load_histories(shop).items():
        expected_aids = reference.sequence_lists(history)[0]
        vector = reference.vector(history)
        assert [rank for rank, _, _ in matches_by_session[session]] == list(
            range(1, len(expected_aids) + 1)
        )
        assert matches_by_session[session] == sorted(
            matches_by_session[session], key=lambda match: (-match[2], match[1])
        )
        aids = {aid for _, aid, _ in matches_by_session[session]}
        assert len(aids - set(history)) == len(expected_aids)
        for _, aid, score in matches_by_session[session]:
            assert abs(score - vector @ reference.embeddings[aid]) < 1e-9
        recalls += (
            [len(aids & set(expected_aids)) / len(expected_aids)]
            if expected_aids
            else []
        )
    return np.mean(recalls or [1])


def test_approximate_retrieval_achieves_90_percent_recall(spark, shop):
    assert (
        validate_and_compute_recall(
            recommendations.approximate_sequence_retrieval(spark, shop), shop
        )
        >= 0.9
    )


def test_approximate_retrieval_probes_small_fraction_of_cells(spark, sample_shop):
    model = SequenceModel.load(spark, sample_shop)
    histories_df = build_item_histories(
        read_table(spark, sample_shop, "recent_sessions")
    )
    index = CellIndex.build(model)
    probes_df = index.with_probes(
        encode_for_search(histories_df, model), k=20, coverage=0.98
    )
    probe_counts = [
        len(cells) for (cells,) in collect_sorted_rows(probes_df.select("cells"))
    ]
    assert np.mean(probe_counts) <= len(index.cells.numbers) / 20


def test_approximate_retrieval_across_multiple_shards(spark, sample_shop):
    model = SequenceModel.load(spark, sample_shop, broadcast_bytes=0, tile_items=3000)
    histories_df = build_item_histories(
        read_table(spark, sample_shop, "recent_sessions")
    )
    assert (
        validate_and_compute_recall(
            approximate_top_k_items(histories_df, model), sample_shop
        )
        >= 0.9
    )


def test_approximate_retrieval_returns_k_items_when_probed_cells_are_exhausted(
    spark, awkward_shop
):
    histories_df = build_item_histories(
        read_table(spark, awkward_shop, "recent_sessions")
    )
    retrieved_df = approximate_top_k_items(
        histories_df, SequenceModel.load(spark, awkward_shop), target_recall=0
    )
    validate_and_compute_recall(retrieved_df, awkward_shop)


def test_approximate_retrieval_adapts_to_unclustered_embeddings(spark, awkward_shop):
    rng = np.random.default_rng(0)
    items_df = make_df(
        spark,
        enumerate(rng.normal(0, 0.2, (3000, 32)).tolist()),
        schemas.ITEM_VECTORS_SCHEMA,
    )
    model = SequenceModel(items_df, SequenceModel.load(spark, awkward_shop).weights)
    histories_df = make_df(
        spark, enumerate(rng.integers(3000, size=(2500, 4)).tolist()), HISTORIES_SCHEMA
    )
    exact_pairs = {
        (session, aid)
        for session, aids in collect_sorted_rows(model.rank(histories_df, 20))
        for aid in aids
    }
    retrieved_pairs = set(
        collect_sorted_rows(
            approximate_top_k_items(histories_df, model).select("session", "aid")
        )
    )
    assert len(retrieved_pairs & exact_pairs) >= 0.9 * len(exact_pairs)


@pytest.mark.parametrize("scale", [1e-30, 1.0, 1e30])
def test_search_resolves_score_differences_below_float32_precision(scale):
    rng = np.random.default_rng(0)
    vectors = np.vstack([rng.normal(size=(69, 8)), np.zeros(8)]) / scale
    embeddings = (rng.normal(size=8) + 1e-8 * rng.normal(size=(13_001, 8))) * scale
    order = np.argsort(-(vectors @ embeddings.T).round(11), kind="stable")
    exclusions = Exclusions(order[:, 0], np.arange(70), np.arange(1, 71))
    assert (
        best_items(vectors, embeddings, exclusions, 5)[1].tolist()
        == order[:, 1:6].ravel().tolist()
    )


def test_search_peak_memory_is_bounded_for_large_catalogue():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(32, 4))
    embeddings = rng.normal(size=(400_000, 4))
    no_exclusions = Exclusions(np.zeros(0, int), np.zeros(32, int), np.zeros(32, int))
    tracemalloc.start()
    items = best_items(vectors, embeddings, no_exclusions, 1)[1]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert items.tolist() == [(embeddings @ vector).argmax() for vector in vectors]
    assert peak_bytes < 3 * embeddings.nbytes


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(0, 300), st.integers(1, 12))
def test_search_matches_stable_sort_with_tied_scores(seed, n_items, k):
    rng = np.random.default_rng(seed)
    vectors, embeddings = (
        rng.integers(-1, 2, (n, 3)).astype(float) for n in (5, n_items)
    )
    seen_items = rng.integers(n_items, size=20) if n_items else np.zeros(0, int)
    offsets = np.sort(rng.integers(len(seen_items) + 1, size=6))
    item_cells = rng.integers(4, size=n_items)
    probed_cells = [rng.permutation(5)[:2] for _ in vectors]

    def brute_force_top_k(is_candidate):
        for session, scores in enumerate(vectors @ embeddings.T):
            excluded_items = seen_items[offsets[session] : offsets[session + 1]]
            order = [
                item
                for item in np.argsort(-scores, kind="stable")
                if item not in excluded_items
            ]
            yield from [
                (session, item, scores[item])
                for item in order
                if is_candidate(session, item)
            ][:k]

    search_args = (
        vectors,
        embeddings,
        Exclusions(seen_items, offsets[:-1], offsets[1:]),
        k,
    )
    assert list(zip(*best_items(*search_args))) == list(
        brute_force_top_k(lambda session, item: True)
    )
    cell_results = best_items_in_cells(
        *search_args, item_cells, (np.concatenate(probed_cells), np.arange(0, 11, 2))
    )
    assert list(zip(*cell_results)) == list(
        brute_force_top_k(
            lambda session, item: item_cells[item] in probed_cells[session]
        )
    )
