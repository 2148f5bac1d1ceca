"""Test that near-duplicate detection matches brute force without comparing all pairs."""

import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from shoptrail.llm import near_duplicates, queries, queries_sql
from shoptrail.llm.components import connected_components
from shoptrail.llm.minhash import MinHashConfig
from shoptrail.llm.near_duplicates import find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    brute_force_duplicate_groups,
    generate_words,
    run_sql,
    sample_data_dir,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def replace_random_words(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"e{rng.random()}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record how many candidate pairs each step verifies against their full shingle sets."""
    pair_counts = []
    verify_pairs = near_duplicates._confirmed

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return verify_pairs(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_verify)
    return pair_counts


def test_sample_corpus_matches_reference_sql(spark):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, sample_data_dir())
    assert_same_rows(queries.near_duplicate_groups(spark, sample_data_dir()), expected)


def test_chains_and_clusters_near_threshold_match_brute_force(spark):
    rng = random.Random(0)
    base = generate_words(120, 0)
    passage = generate_words(60, 1)
    chain = [generate_words(100, 2)]
    for _ in range(40):
        chain.append(replace_random_words(chain[-1], rng.choice([1, 2, 2, 3]), rng))
    cluster = [replace_random_words(base, rng.randint(1, 3), rng) for _ in range(120)]
    shared_passage_docs = [
        passage + generate_words(rng.randint(5, 25), 10 + i) for i in range(120)
    ]
    texts = [" ".join(words) for words in chain + cluster + shared_passage_docs]
    texts = dict(zip(rng.sample(range(-(2**62), 2**61), len(texts)), texts))
    groups_df = find_near_duplicates(
        make_documents_df(spark, texts.items()), crowd=4, part_rows=7
    )
    assert collect_sorted_rows(groups_df) == brute_force_duplicate_groups(texts)


def test_handles_edge_case_texts_duplicate_rows_and_exact_threshold(spark):
    short_doc = generate_words(14, 0)
    long_doc = generate_words(104, 1)
    boundary_cases = [
        short_doc,
        short_doc[:12],
        long_doc,
        long_doc[:83],
        ["A", "b"],
        ["a\tB"],
        ["É"],
        ["é"],
    ]
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *map(" ".join, boundary_cases)])
    )
    docs_df = make_documents_df(
        spark, [*texts.items(), (16, texts[16]), (0, None), (None, "no id")]
    )
    actual = collect_sorted_rows(
        find_near_duplicates(
            with_conflicting_columns(docs_df, "digest sketch component_id kept")
        )
    )
    assert actual == brute_force_duplicate_groups(texts)
    assert [row[2] for row in actual[16:]] == [16, 16, 18, 19, 20, 20, 22, 23]


def test_large_groups_and_shared_passages_require_few_comparisons(spark, compared):
    rng = random.Random(0)
    base = generate_words(200, 0)
    passage = generate_words(70, 1)
    duplicates = [base] * 1000 + [
        replace_random_words(base, 1, rng) for _ in range(1500)
    ]
    shared_passage_docs = [passage + generate_words(18, 10 + i) for i in range(1500)]
    actual = collect_sorted_rows(
        find_near_duplicates(
            make_documents_df(spark, map(" ".join, duplicates + shared_passage_docs))
        )
    )
    assert [row[2] for row in actual] == [0] * 2500 + list(range(2500, 4000))
    assert compared[0] < 2 * len(actual) and not any(compared[1:])


def test_documents_just_below_threshold_are_not_compared_with_all_group_members(
    spark, compared
):
    def make_variant(doc_id: int, positions: range) -> str:
        return " ".join(
            f"e{doc_id}" if pos in positions else word for pos, word in enumerate(base)
        )

    base = generate_words(150, 0)
    group_members = [
        make_variant(doc_id, range(10 + doc_id % 100, 140, 200))
        for doc_id in range(600)
    ]
    non_members = [
        make_variant(doc_id, range(10 + doc_id % 20, 130, 30))
        for doc_id in range(600, 900)
    ]
    actual = collect_sorted_rows(
        find_near_duplicates(make_documents_df(spark, group_members + non_members))
    )
    assert [row[2] for row in actual] == [0] * 600 + list(range(600, 900))
    assert sum(compared[1:]) < len(group_members) * len(non_members) / 50


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_odd_sketches_estimate_high_jaccard_similarity_accurately(spark):
    minhash = MinHashConfig(shingle_words=1)
    lengths = [1000, 990, 950, 900, 800, 600]
    texts = [
        " ".join(generate_words(1000, seed)[:length])
        for seed in range(30)
        for length in lengths
    ]
    sketches_df = minhash.sketch(make_documents_df(spark, texts)).selectExpr(
        "doc_id", "doc_id div 6 AS family", "sketch"
    )
    pairs_df = sketches_df.join(
        sketches_df.filter("doc_id % 6 = 0").selectExpr("family", "sketch AS whole"),
        "family",
    )
    sketch_cols = col("sketch"), col("whole")
    metrics_df = pairs_df.select(
        "doc_id",
        minhash.similarity(*sketch_cols).alias("j"),
        minhash.distance(*sketch_cols).alias("d"),
    )
    _, estimates, distances = np.array(collect_sorted_rows(metrics_df)).T.reshape(
        3, 30, 6
    )
    rmse = np.sqrt(((estimates - np.array(lengths) / 1000) ** 2).mean(axis=0))
    assert (rmse[:5] <= [0, 0.005, 0.011, 0.016, 0.027]).all()
    assert distances[:, :5].max() <= minhash.max_distance() < distances[:, 5].min()


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(10**6), 400)
    chain, star = nodes[:100], nodes[100:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        (chain[1], chain[0]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in sorted(component)[1:]
    ]
    assert_same_rows(
        connected_components(make_df(spark, edges, "a BIGINT, b BIGINT")), expected
    )
