"""Test the multi-pattern benchmark search against brute-force n-gram matching."""

import random
import re

import pytest

from shoptrail.llm import queries, queries_sql
from shoptrail.llm.decontamination import find_benchmark_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    run_sql,
    sample_data_dir,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_matches(text: str | None, items: list[tuple], width: int) -> tuple:
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        size = min(width, len(item))
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        }
        for start in range(len(words) if item else 0):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    starts, ends = (
        sorted(pos for pos in matched_positions if pos + step not in matched_positions)
        for step in (-1, 1)
    )
    spans = [(start, last + 1) for start, last in zip(starts, ends)]
    return (
        len(words),
        len(matched_positions),
        spans,
        sorted(map(str, matched_ids - {None})),
    )


def assert_matches_brute_force(
    spark, texts: list, items: list[tuple], width: int, **options
) -> None:
    docs_df = make_documents_df(
        spark, [*enumerate(texts), *enumerate(texts[:6]), (None, "no id")]
    )
    input_dfs = (
        with_conflicting_columns(df, "words spans n_hit item_ids")
        for df in (docs_df, make_df(spark, items, ITEMS_SCHEMA))
    )
    expected = [
        (doc_id, *brute_force_matches(text, items, width))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(find_benchmark_passages(*input_dfs, width, **options))
        == expected
    )


def test_sample_corpus_matches_reference_sql(spark):
    expected = run_sql(queries_sql.BENCHMARK_OVERLAP, sample_data_dir())
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, sample_data_dir()), expected)


@pytest.mark.parametrize("group_bytes", [2**27, 3000])
def test_finds_overlapping_variable_length_matches_for_any_group_size(
    spark, group_bytes
):
    rng = random.Random(0)

    def generate_text(num_words: int) -> str:
        return "".join(
            rng.choice("abCD") + rng.choice([" ", "-", ".\n"]) for _ in range(num_words)
        )

    items = [(i % 25, generate_text(rng.randint(3, 12))) for i in range(40)] + [
        (77, "rare"),
        (78, "rare a"),
    ]
    texts = [
        generate_text(rng.randrange(700))
        + rng.choice(["", "RARE ", "rarely "])
        + generate_text(2)
        for _ in range(40)
    ]
    assert_matches_brute_force(spark, texts, items, 6, group_bytes=group_bytes)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [*enumerate(EDGE_CASE_TEXTS), (None, "34"), (20, "one two")]
    assert_matches_brute_force(spark, [*EDGE_CASE_TEXTS, "one", "two", "34"], items, 10)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    assert_matches_brute_force(spark, ["some words", None], [], 10)
    assert find_benchmark_passages(
        make_documents_df(spark, []), make_df(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
