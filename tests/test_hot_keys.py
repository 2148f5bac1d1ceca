"""Test that skew-handling operators split hot keys and still return exact results."""

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    spark_partition_id,
)

from shoptrail.functions.clock import HOUR_MS
from shoptrail.operators import affinity, baskets, ordering
from shoptrail.operators.ground_truth import build_event_ground_truth
from shoptrail.operators.time_slices import as_of_join, with_time_slices
from shoptrail.operators.visits import number_events
from shoptrail.plans import item_graph_sql, live_sql, validation_sql
from shoptrail.sources.messages import valid_events
from shoptrail.sources.parquet import read_table
from shoptrail.streaming.alerts import click_fraud_alerts
from shoptrail.streaming.sessions import enrich_events
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    collect_sorted_rows,
    run_sql,
    make_sessions_df,
)

TIMESTAMPED_SCHEMA = "key BIGINT, time TIMESTAMP, id BIGINT"


def make_cart_sessions(spark, basket_items):
    return make_sessions_df(
        spark,
        {
            session_id: [(aid, 0, "carts") for aid in aids]
            for session_id, aids in enumerate(basket_items)
        },
    )


@pytest.mark.parametrize("copies", [0, 5000])
def test_splits_burst_into_bounded_ordered_slices_even_with_tied_timestamps(
    spark, copies
):
    burst_offsets_ms = sorted([*range(3000), *[1234] * copies])
    rows = [(1, timestamp_at(ms), row_id) for row_id, ms in enumerate(burst_offsets_ms)]
    rows += [(2, timestamp_at(ms), ms) for ms in range(0, 3000, 50)]
    sliced = with_time_slices(
        make_df(spark, rows, TIMESTAMPED_SCHEMA), "key", "time", col("id"), HOUR_MS, 100
    )
    sliced = collect_sorted_rows(sliced.select("key", "id", "slice"))
    slice_sizes = Counter((key, slice_id) for key, _, slice_id in sliced)
    assert max(slice_sizes.values()) <= 100
    assert [size for (key, _), size in slice_sizes.items() if key == 2] == [60]
    assert sliced == sorted(sliced, key=lambda row: (row[0], row[2]))


def test_slice_size_is_bounded_with_many_hot_keys_and_tied_timestamps(spark):
    df = spark.range(25_000 * 12).selectExpr(
        "id div 12 AS key",
        "timestamp_micros(if(id % 12 = 11, 1000000, id % 2)) AS time",
        "id",
    )
    sliced_df = with_time_slices(df, "key", "time", col("id"), HOUR_MS, 3)
    assert sliced_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0] <= 3


@pytest.mark.parametrize("slice_rows", [1, 7, 10**6])
def test_as_of_join_matches_brute_force(spark, slice_rows):
    rng = random.Random(slice_rows)
    left_rows, right_rows = (
        [
            (
                rng.choice([1, 1, 1, 2, unmatched_key]),
                timestamp_at(rng.randrange(40) * 600_000),
                row_id,
            )
            for row_id in range(size)
        ]
        for unmatched_key, size in ((3, 300), (4, 40))
    )
    expected = []
    for key, time, row_id in left_rows:
        earlier_rows = [
            row[1:] for row in right_rows if row[0] == key and row[1] < time
        ]
        expected += [(key, time, row_id, max(earlier_rows))] if earlier_rows else []
    joined_df = as_of_join(
        make_df(spark, left_rows, TIMESTAMPED_SCHEMA),
        make_df(spark, right_rows, TIMESTAMPED_SCHEMA),
        "key",
        "time",
        "id",
        slice_rows,
    )
    assert_same_rows(joined_df, expected)


@pytest.mark.parametrize("slice_rows", [1, 9])
def test_event_numbering_is_independent_of_slice_size(spark, awkward_shop, slice_rows):
    events_df = valid_events(read_table(spark, awkward_shop, "event_messages"))
    counters = {
        f"n_{event_type}": col("type") == event_type
        for event_type in ("clicks", "carts")
    }
    numbered_df = number_events(events_df, counters=counters, slice_rows=slice_rows)
    assert_same_rows(
        enrich_events(numbered_df), run_sql(live_sql.ENRICHED_EVENTS, awkward_shop)
    )
    assert_same_rows(
        click_fraud_alerts(numbered_df, block=slice_rows),
        run_sql(live_sql.CLICK_FRAUD_ALERTS, awkward_shop),
    )


def test_chunking_long_sessions_preserves_ground_truth_labels(spark, awkward_shop):
    labels_df = build_event_ground_truth(
        read_table(spark, awkward_shop, "history_sessions"), piece_events=3
    )
    assert_same_rows(
        labels_df, run_sql(validation_sql.EVENT_GROUND_TRUTH, awkward_shop)
    )


def test_running_totals_handle_skewed_sort_key(spark):
    values = [9, 4, 4, *[1] * 2000]
    df = make_df(spark, enumerate(values), "id BIGINT, value BIGINT")
    totals_df = ordering.with_running_totals(df, [desc("value"), "id"], "value")
    expected = [
        (rank, total, len(values), sum(values))
        for rank, total in enumerate(accumulate(values), 1)
    ]
    assert (
        collect_sorted_rows(
            totals_df.select("rank", "running_total", "n_rows", "grand_total")
        )
        == expected
    )


@pytest.mark.parametrize("size", [0, 3, 2000])
def test_rank_within_key_keeps_duplicates_and_drops_null_keys(spark, size):
    rng = random.Random(size)
    keys = [None, "", *["hot"] * 30, *"abcdefghijklmnopqrst"]
    rows = [
        (rng.choice(keys), rng.choice([None, *range(200)])) for _ in range(size)
    ] * 2
    expected = []
    for key in set(keys) - {None}:
        sorted_rows = collect_sorted_rows([row for row in rows if row[0] == key])
        expected += [(*row, rank) for rank, row in enumerate(sorted_rows, 1)]
    ranked_df = ordering.rank_within_key(
        make_df(spark, rows, "key STRING, id BIGINT"), "key", ["id"]
    )
    assert ranked_df.dtypes == [("key", "string"), ("id", "bigint"), ("rank", "bigint")]
    assert_same_rows(ranked_df, expected)


def test_rank_within_key_materializes_once_and_splits_hot_key_across_partitions(
    spark, configured, monkeypatch
):
    original_materialize = ordering.materialize
    materialized_labels = []

    def materialize_spy(rows, label):
        materialized_labels.append(label)
        return original_materialize(rows, label)

    monkeypatch.setattr(ordering, "materialize", materialize_spy)
    configured("spark.sql.adaptive.coalescePartitions.enabled", False)
    ranked_df = ordering.rank_within_key(
        spark.range(8000).withColumn("key", lit(7)), "key", ["id"]
    )
    assert len(materialized_labels) == 1
    rows = collect_sorted_rows(ranked_df.select("id", "rank", spark_partition_id()))
    assert [row[:2] for row in rows] == [(row_id, row_id + 1) for row_id in range(8000)]
    assert max(Counter(row[2] for row in rows).values()) < 8000 * 0.6


@pytest.mark.parametrize("small_basket", [0, 4])
def test_basket_results_are_independent_of_small_basket_threshold(
    spark, awkward_shop, small_basket
):
    sessions_df = read_table(spark, awkward_shop, "history_sessions")
    rules_df = baskets.mine_association_rules(sessions_df, small_basket)
    assert_same_rows(rules_df, run_sql(item_graph_sql.ASSOCIATION_RULES, awkward_shop))
    item_sets_df = baskets.mine_frequent_item_sets(
        sessions_df, small_basket=small_basket
    )
    assert_same_rows(
        item_sets_df, run_sql(item_graph_sql.FREQUENT_ITEM_SETS, awkward_shop)
    )


def test_huge_baskets_are_counted_exactly_without_enumerating_all_pairs(spark):
    # Enumerating the pairs of the first basket would produce five billion rows.
    n = 100_000
    two_item_baskets = [(aid, aid + 1) for aid in range(0, n, 2)]
    rules_df = baskets.mine_association_rules(
        make_cart_sessions(
            spark, [range(n), [*range(-n, 0), 0, 1, 5], *two_item_baskets]
        )
    )
    expected = {pair: 2 for pair in [*two_item_baskets, (0, 5), (1, 5)]} | {(0, 1): 3}
    assert {
        row[:2]: row[2] for row in collect_sorted_rows(rules_df.filter("aid1 < aid2"))
    } == expected


def test_pairs_from_huge_basket_of_frequent_items_are_spread_across_partitions(spark):
    n = 1500
    input_baskets = [(list(range(n)), -1, 1), *(([aid], aid, n) for aid in range(n))]
    input_baskets = make_df(
        spark, input_baskets, "aids ARRAY<BIGINT>, basket BIGINT, copies BIGINT"
    )
    pairs_df = baskets._get_pair_occurrences(
        input_baskets, baskets.MIN_BASKETS, baskets.SMALL_BASKET_SIZE
    )
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            pairs_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert (
        sum(partition_sizes) == n * (n - 1) // 2
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_duplicate_and_near_duplicate_large_baskets_avoid_row_explosion(spark):
    # Pairing the baskets first and then the items of each overlap would produce 500 million rows.
    near_duplicates = [
        [aid for aid in range(300) if aid != missing_aid] for missing_aid in range(150)
    ]
    rules_df = baskets.mine_association_rules(
        make_cart_sessions(spark, near_duplicates + [range(1000, 1200)] * 100)
    )
    expected = {
        pair: 150 - sum(aid < 150 for aid in pair)
        for pair in combinations(range(300), 2)
    }
    expected |= dict.fromkeys(combinations(range(1000, 1200), 2), 100)
    assert {
        row[:2]: row[2] for row in collect_sorted_rows(rules_df.filter("aid1 < aid2"))
    } == expected


def test_item_set_minimum_support_count_scales_with_basket_count(spark):
    rng = random.Random(0)
    basket_items = [sorted(rng.sample(range(9), rng.randint(1, 8))) for _ in range(101)]
    support_counts = Counter(
        aids
        for basket in basket_items
        for size in (2, 3, 4)
        for aids in combinations(basket, size)
    )
    expected = [
        (list(aids), len(aids), n, n / 101)
        for aids, n in support_counts.items()
        if n >= 15
    ]
    assert_same_rows(
        baskets.mine_frequent_item_sets(
            make_cart_sessions(spark, basket_items), one_in=7
        ),
        expected,
    )


@pytest.mark.parametrize("finish_links", [0, 10**6])
def test_connected_components_handles_long_chains_and_star_graphs(spark, finish_links):
    nodes = random.Random(0).sample(range(2**60, 2**60 + 10**6), 1200)
    chain = nodes[:1000]
    star = nodes[1000:-2]
    pair = nodes[-2:]
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star[1:]), pair]
    labels_df = affinity.connected_components(
        make_df(spark, edges, "a BIGINT, b BIGINT"), finish_links
    )
    components_df = (
        labels_df.groupBy("label").agg(sort_array(collect_list("node"))).drop("label")
    )
    assert_same_rows(
        components_df, [(sorted(component),) for component in (chain, star, pair)]
    )
