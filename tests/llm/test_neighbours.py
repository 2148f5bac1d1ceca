"""Tests for nearest neighbour search against a brute-force baseline."""

from itertools import product

import numpy as np

from shoptrail.llm import neighbours, queries
from shoptrail.llm.neighbours import HashTables, find_nearest_neighbours
from tests.llm.corpus import sample_data_dir, read_sample_rows, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def validate_and_compute_recall(
    results, vectors: np.ndarray, every: int, k: int
) -> float:
    """Assert that row counts, ranks and scores are exact, and return recall@k."""
    vectors, results, hits = (
        vectors.astype(np.float32).astype(float),
        iter(collect_sorted_rows(results)),
        [],
    )
    for query_id in range(0, len(vectors), every):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        exact_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        rows = [next(results) for _ in exact_ids]
        actual_ids = sorted(
            {row[2] for row in rows} - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )
        assert rows == [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(actual_ids, start=1)
        ]
        hits += [vec_id in actual_ids for vec_id in exact_ids]
    assert next(results, None) is None
    return np.mean(hits)


def test_recall_on_sample_embeddings_is_at_least_90_percent(spark):
    rows = sorted(
        read_sample_rows("embeddings", "sf0.1"), key=lambda row: row["vec_id"]
    )
    neighbours_df = queries.embedding_neighbours(spark, sample_data_dir("sf0.1"))
    assert (
        validate_and_compute_recall(
            neighbours_df, np.array([row["embedding"] for row in rows]), every=20, k=20
        )
        >= 0.9
    )


def test_recall_with_unequal_norms_and_split_skewed_buckets(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_PART_ROWS", 50)
    monkeypatch.setattr(neighbours, "_PART_QUERIES", 40)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 12))[rng.integers(30, size=3000)] + rng.normal(
        0, 0.2, (3000, 12)
    )
    vectors *= rng.uniform(0.5, 1.5, (3000, 1))
    vectors[::3] = 2 * vectors[0]
    embeddings_df = make_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    result = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 5 = 0"), k=10, sample_queries=100
    )
    assert result.sample_recall >= 0.95
    assert validate_and_compute_recall(result.neighbours, vectors, every=5, k=10) >= 0.9


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 5.0]),
        (4, [-9.0, 0.0]),
    ]
    embeddings_df = make_df(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [1.0])],
        EMBEDDINGS_SCHEMA,
    )
    embeddings_df = with_conflicting_columns(
        embeddings_df, "vector query_id bucket score rank"
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id NOT IN (2, 3, 4)"), target_recall=0
    ).neighbours
    assert collect_sorted_rows(neighbours_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -9.0),
    ]


def test_empty_embeddings_or_queries_return_no_neighbours(spark):
    single_row_df = make_df(spark, [(1, [1.0])], EMBEDDINGS_SCHEMA)
    assert find_nearest_neighbours(
        single_row_df.limit(0), single_row_df
    ).neighbours.isEmpty()
    assert find_nearest_neighbours(
        single_row_df, single_row_df.limit(0)
    ).neighbours.isEmpty()


def test_probe_sequence_returns_lowest_cost_perturbations_in_order():
    index = HashTables(
        dimensions=5, max_norm=1, slot_width=1, tables=3, hashes=4, probes=25, seed=1
    )
    query = np.array([[0.6, 0, 0.8, 0, 0]])
    [base_buckets], [slot_offsets], steps = index._project(
        np.pad(query, ((0, 0), (0, 1)))
    )
    costs = {}
    for table, perturbation in product(range(3), product((0, 1, -1), repeat=4)):
        cost = (
            np.choose(
                perturbation,
                [0, 1 - slot_offsets[table], slot_offsets[table]],
                mode="wrap",
            )
            ** 2
        ).sum()
        costs[np.append(steps[table] * perturbation, base_buckets[table]).sum()] = cost
    assert index.probe_sequence(query)[0].tolist() == sorted(costs, key=costs.get)[:25]
