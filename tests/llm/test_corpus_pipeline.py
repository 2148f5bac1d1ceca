"""Test that each pipeline stage filters out exactly the expected documents."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shoptrail.execution import materialize
from shoptrail.sources.parquet import table_path
from tests.llm.corpus import (
    brute_force_duplicate_groups,
    sample_data_dir,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.llm.test_decontamination import ITEMS_SCHEMA, brute_force_matches
from tests.support import make_arrow_table, make_df, collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Synthetic documents and a synthetic benchmark question.
STORY = " ".join(
    f"the {animal} walks by the {place}"
    for animal in ("cat", "dog", "hen")
    for place in ("barn", "mill", "pond", "yard")
)
QUESTION = "which of the following rivers is the longest one in the world"
TEXTS = {
    1: (STORY, "en"),
    2: (STORY.upper(), "en"),
    3: (STORY + " today", None),
    4: ("der Hund läuft über die Straße", "de"),
    5: (f"I wonder: {QUESTION}?", "en"),
    6: ("which of the following rivers is the longest one", "en"),
    7: (None, "en"),
    8: ("", "de"),
    9: ("1 2 3", "de"),
    10: ("der Hund " * 20_000, None),
}


def test_each_stage_filters_documents_and_preserves_schema(spark, tmp_path):
    pq.write_table(
        make_arrow_table([(1, QUESTION)], ITEMS_SCHEMA),
        table_path(tmp_path, "benchmark"),
    )
    rows = [(doc_id, text, lang, None, None) for doc_id, (text, lang) in TEXTS.items()]
    docs_df = make_df(
        spark, [*rows, rows[3], (None, "the cat", "en", "a", 7)], DOCUMENTS_SCHEMA
    )
    docs_df = with_conflicting_columns(
        docs_df, "kept component_id n_hit row place count score length"
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), expected_ids in zip(
        filters,
        ([1, 2, 3, 4, 4, 5, 6, 10], [1, 4, 5, 6, 10], [1, 4, 6, 10]),
        strict=True,
    ):
        input_df, docs_df = docs_df, materialize(
            stage(spark, docs_df, str(tmp_path)), name
        )
        assert docs_df.dtypes == input_df.dtypes and set(
            collect_sorted_rows(docs_df)
        ) <= set(collect_sorted_rows(input_df))
        assert [row[0] for row in collect_sorted_rows(docs_df)] == expected_ids
    assert {
        row[0] for row in collect_sorted_rows(pack(spark, docs_df, str(tmp_path)))
    } == set(expected_ids)


def test_removes_only_duplicate_and_contaminated_documents_from_sample_corpus(spark):
    rows = read_sample_rows("documents", "sf0.001")
    texts = {
        row["doc_id"]: row["text"] for row in rows if any(map(str.isalpha, row["text"]))
    }
    items = [tuple(row.values()) for row in read_sample_rows("benchmark", "sf0.001")]
    deduplicated_ids = [
        doc_id for doc_id, *_, kept in brute_force_duplicate_groups(texts) if kept
    ]
    expected = [
        (doc_id,)
        for doc_id in deduplicated_ids
        if not brute_force_matches(texts[doc_id], items, 10)[1]
    ]
    assert len(expected) < len(deduplicated_ids) < len(rows)
    assert (
        collect_sorted_rows(
            corpus_pipeline.run_pipeline(spark, sample_data_dir("sf0.001"))
            .select("doc_id")
            .distinct()
        )
        == expected
    )


@pytest.mark.parametrize(("label", "kept"), [("en", [(1,)]), (None, [(1,), (2,)])])
def test_language_filter_keeps_prose_in_monolingual_or_unlabelled_corpus(
    spark, label, kept
):
    texts = [(1, STORY, label), (2, "点击", None), (3, "1 2 3", None), (4, None, None)]
    docs_df = make_df(spark, [(*row, None, None) for row in texts], DOCUMENTS_SCHEMA)
    assert (
        collect_sorted_rows(
            corpus_pipeline.keep_known_languages(spark, docs_df, "").select("doc_id")
        )
        == kept
    )


def test_empty_input_tables_produce_empty_output(spark, tmp_path):
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "benchmark": ITEMS_SCHEMA,
    }.items():
        pq.write_table(make_arrow_table([], schema), table_path(tmp_path, name))
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()
