"""Test the corpus jobs end to end through the CLI, from input tables to written output."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from shoptrail.llm import jobs
from shoptrail.llm.token_files import read_token_files
from shoptrail.llm.tokens import ID_TYPE, tokenizer_file
from shoptrail.llm.web_archives import read_warc
from tests.support import make_arrow_table, collect_sorted_rows

# Synthetic documents, pages and archive records.
ENGLISH = "the cat sleeps in the garden"
GERMAN = "der Hund läuft über die Straße"
DOCUMENTS = [(1, ENGLISH, "en"), (2, GERMAN, "de"), (3, ENGLISH, None)]
PAGES = [
    (1, "http://a.test/x", f"<nav>Home</nav><p>{ENGLISH}"),
    (2, "http://b.test/", None),
]
ARC_FILE = b"http://a.test/x 192.0.2.1 20050601120000 text/plain 5\nhello\n"


@pytest.fixture
def table(tmp_path):
    def write_table(name: str, rows: list[tuple], ddl: str) -> str:
        pq.write_table(make_arrow_table(rows, ddl), tmp_path / name)
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def documents(table) -> str:
    return table("documents", DOCUMENTS, "doc_id BIGINT, text STRING, lang STRING")


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command and returns its output path."""

    def run_command(command: str, **options) -> str:
        options["output"] = str(tmp_path / command)
        flags = (
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        )
        jobs.main([command, *flags])
        return options["output"]

    return run_command


def read_stored_rows(path: str, *columns: str) -> list[tuple]:
    return collect_sorted_rows(pq.read_table(path, columns=list(columns)))


def test_converts_arc_to_warc(spark, tmp_path, run):
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "a.arc").write_bytes(ARC_FILE)
    records_df = read_warc(spark, run("convert-archives", archives=tmp_path / "crawl"))
    assert collect_sorted_rows(records_df.select("uri", "payload")) == [
        ("http://a.test/x", b"hello")
    ]


def test_applies_url_rules_and_extracts_page_text(table, run):
    pages_path = table("pages", PAGES, "page_id BIGINT, url STRING, html STRING")
    rules_path = table(
        "rules", [("block", "b.test", "/")], "verdict STRING, host STRING, path STRING"
    )
    verdicts_path = run("judge-urls", pages=pages_path, rules=rules_path)
    assert read_stored_rows(verdicts_path, "page_id", "verdict") == [
        (1, "allow"),
        (2, "block"),
    ]
    assert read_stored_rows(
        run("extract-texts", pages=pages_path), "doc_id", "text"
    ) == [(1, ENGLISH), (2, "")]


def test_tags_documents_with_saved_language_id_model(documents, run):
    model_path = run("learn-languages", documents=documents)
    output_path = run("tag-languages", documents=documents, model=model_path)
    assert read_stored_rows(output_path, "doc_id", "lang") == [
        (1, "en"),
        (2, "de"),
        (3, "en"),
    ]


def test_removes_duplicates_and_preserves_columns(documents, run):
    output_path = run("deduplicate", documents=documents)
    assert read_stored_rows(output_path, "doc_id", "text", "lang") == DOCUMENTS[:2]


def test_reports_contamination_and_does_not_overwrite_output(table, documents, run):
    benchmark_path = table(
        "benchmark", [("q", "Hund läuft")], "item_id STRING, text STRING"
    )
    output_path = run(
        "find-contamination", documents=documents, benchmark=benchmark_path
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("find-contamination", documents=documents, benchmark=benchmark_path)
    assert read_stored_rows(output_path, "doc_id", "spans", "item_ids") == [
        (2, [(1, 3)], ["q"])
    ]


def test_scores_documents_against_target_set(table, documents, run):
    output_path = run(
        "score", documents=documents, target=table("target", [(1,)], "doc_id BIGINT")
    )
    assert read_stored_rows(output_path, "doc_id", "in_target") == [
        (1, True),
        (2, False),
        (3, False),
    ]


def test_finds_nearest_neighbours_for_each_query(table, run):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.5])]
    vectors_path = table("vectors", rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    output_path = run(
        "find-neighbours", embeddings=vectors_path, queries=vectors_path, k=1
    )
    assert read_stored_rows(output_path, "query_id", "vec_id", "score") == [
        (1, 2, 2.0),
        (2, 1, 2.0),
    ]


def test_token_files_and_packed_sequences_preserve_all_tokens(spark, documents, run):
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    encode = Tokenizer.from_file(tokenizer_path).encode
    expected_ids = [
        [*encode(text, add_special_tokens=False).ids, 7] for _, text, _ in DOCUMENTS
    ]
    options = {"documents": documents, "tokenizer": tokenizer_path, "end_id": 7}

    tokens_df = read_token_files(spark, run("store-tokens", **options)).select(
        "doc_id", "ids"
    )
    assert [
        np.frombuffer(id_bytes, ID_TYPE).tolist()
        for _, id_bytes in collect_sorted_rows(tokens_df)
    ] == expected_ids
    [(packed,)] = read_stored_rows(
        run("pack", pad_id=0, capacity=100, **options), "ids"
    )
    longest_first = sum(sorted(expected_ids, key=len, reverse=True), [])
    assert np.trim_zeros(np.frombuffer(packed, ID_TYPE), "b").tolist() == longest_first
