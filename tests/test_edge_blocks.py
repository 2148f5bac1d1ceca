"""Test that blockwise edge aggregation and ranking match row-by-row results."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from shoptrail.execution import ARROW_BYTES_SETTING, narrow_rows
from shoptrail.jobs.incremental import PurchaseMatrices
from shoptrail.operators import edge_blocks
from shoptrail.operators.covisitation import get_top_neighbours
from tests.support import make_df, collect_sorted_rows, make_sessions_df

EDGES_SCHEMA = "aid1 BIGINT, aid2 BIGINT, weight BIGINT"


def test_merged_edge_lists_yield_top_edges_regardless_of_packing(spark, monkeypatch):
    monkeypatch.setattr(edge_blocks, "PACKED_EDGES", 50)
    choice = random.Random(0).choice
    weight_sums = Counter()
    rows = [
        (choice([0, -1, 2**62]), choice(range(60)), choice([None, -1, 1, 6]))
        for _ in range(600)
    ]
    for aid1, aid2, weight in rows:
        weight_sums[aid1, aid2] += weight or 0
    expected = sorted((*edge, weight) for edge, weight in weight_sums.items() if weight)

    first_df, second_df = (
        edge_blocks.build_edge_lists(make_df(spark, rows[n::2], EDGES_SCHEMA))
        for n in (0, 1)
    )
    merged_df = edge_blocks.merge_edge_lists(first_df.union(second_df))
    assert (
        collect_sorted_rows(
            merged_df.selectExpr("aid1", "inline(arrays_zip(aid2, weight))")
        )
        == expected
    )
    top_neighbours_df = get_top_neighbours(
        edge_blocks.get_top_edge_candidates(merged_df, 3), 3
    )
    assert collect_sorted_rows(top_neighbours_df) == collect_sorted_rows(
        get_top_neighbours(make_df(spark, expected, EDGES_SCHEMA), 3)
    )


def test_refresh_writes_a_few_rows_per_item_rather_than_one_per_edge(spark, tmp_path):
    sessions_df = make_sessions_df(
        spark, {1: [(aid, aid, "carts") for aid in range(30)]}
    )
    PurchaseMatrices(spark, str(tmp_path)).add_history(sessions_df)
    [weights_path] = (tmp_path / "carts_orders").glob("weight_*")
    assert 30 <= spark.read.parquet(str(weights_path)).count() <= 4 * 30


def test_sum_by_key_raises_on_int64_overflow():
    edges = pa.table({"aid1": [1, 1, 1], "aid2": [2, 3, 3], "weight": [2**62] * 3})
    assert edge_blocks.sum_by_key(edges[:2])["weight"].to_pylist() == [2**62] * 2
    with pytest.raises(OverflowError):
        edge_blocks.sum_by_key(edges)


def test_arrow_byte_limit_is_restored_when_outermost_context_exits_even_on_error(
    spark, configured
):
    configured(ARROW_BYTES_SETTING, "4194304")
    with pytest.raises(RuntimeError), narrow_rows(spark):
        with narrow_rows(spark):
            overridden_limit = spark.conf.get(ARROW_BYTES_SETTING)
        assert spark.conf.get(ARROW_BYTES_SETTING) == overridden_limit != "4194304"
        raise RuntimeError("stopped on purpose")
    assert spark.conf.get(ARROW_BYTES_SETTING) == "4194304"
