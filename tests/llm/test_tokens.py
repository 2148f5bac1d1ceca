"""Test that token ids match the reference tokenizer, round-trip through files and are packed exactly once."""

import json
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from shoptrail.llm import packing, queries, token_files, tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sample_data_dir,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
TOKENS_SCHEMA = "doc_id BIGINT, ids BINARY"

# Text fragments that exercise tokenization boundaries when concatenated.
BOUNDARY_FRAGMENTS = [
    *"aZs.,'9 \n\t\r\x1c\x85\xa0  　İΣé́ʼ点🛒",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@cache
def whole_text_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokens.tokenizer_file(name))


@cache
def word_encoder(name: str):
    definition = Path(tokens.tokenizer_file(name)).read_text()
    assert tokens._supports_wordwise_encoding(json.loads(definition))
    return tokens._Encoder(definition, by_word=True)


def reference_token_ids(text: str | None, name: str) -> list[int]:
    return whole_text_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def token_ids_to_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(BOUNDARY_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
        max_size=3,
    )
)
def test_wordwise_encoding_matches_whole_text_encoding(name, texts):
    ids, offsets = word_encoder(name).encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(text, name) for text in texts
    ]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_common_alphabets_encode_correctly_with_word_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 0)
    text = " ".join(
        f"{chr(code_point)}e{chr(code_point)} {chr(code_point)}"
        for code_point in range(0x600)
    )
    assert word_encoder(name).encode(pa.array([text]))[
        0
    ].tolist() == reference_token_ids(text, name)


def test_falls_back_to_whole_text_encoding_when_wordwise_is_unsupported(
    spark, tmp_path
):
    definition = json.loads(Path(tokens.tokenizer_file(BYTES)).read_text())
    definition["pre_tokenizer"] |= {"use_regex": False, "add_prefix_space": True}
    (path := tmp_path / "other.json").write_text(json.dumps(definition))
    text = "One, two.\n\nThree"
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    actual = collect_sorted_rows(
        tokens.tokenize(make_documents_df(spark, [text, None]), str(path), end_id=7)
    )
    assert actual == [
        (0, len(expected) + 1, token_ids_to_bytes([*expected, 7])),
        (1, 1, token_ids_to_bytes([7])),
    ]


def test_control_bytes_come_before_data_bytes():
    numbers = np.array([1, 0x0203, 0x040506, 0x0708090A, 0], np.uint32)
    assert (
        token_files.encode_numbers(numbers).hex(" ")
        == "e4 00 01 03 02 06 05 04 0a 09 08 07 00"
    )


@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65535, 65536, 2**24])
    )
)
def test_number_encoding_round_trips(numbers):
    encoded = token_files.encode_numbers(np.array(numbers, np.uint32))
    decoded, end_offset = token_files.decode_numbers(b"?" + encoded, 1, len(numbers))
    assert (decoded.tolist(), end_offset) == (numbers, len(encoded) + 1)


def test_edge_case_documents_round_trip_in_order_across_multiple_files(spark, tmp_path):
    rows = [
        *zip(range(2**62, -(2**62), -(2**60)), EDGE_CASE_TEXTS),
        (5, "twice"),
        (5, "twice"),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (None, "no id")]), "ids n_tokens start file"
    )
    output_dir = tmp_path / "tokens"
    token_files.write_token_files(
        tokens.tokenize(documents_df, tokens.tokenizer_file(BYTES), 0),
        str(output_dir),
        8,
    )

    tokenized_docs = [
        (doc_id, [*reference_token_ids(text, BYTES), 0])
        for doc_id, text in sorted(rows)
    ]
    start_offsets = accumulate(
        (len(token_ids) for _, token_ids in tokenized_docs), initial=0
    )
    expected = [
        (doc_id, start, len(token_ids), token_ids_to_bytes(token_ids))
        for (doc_id, token_ids), start in zip(tokenized_docs, start_offsets)
    ]
    assert (
        collect_sorted_rows(token_files.read_token_files(spark, str(output_dir)))
        == expected
    )

    token_counts = Counter(
        token for _, token_ids in tokenized_docs for token in token_ids
    )
    ranked_tokens = [
        token
        for _, token, _ in collect_sorted_rows(
            spark.read.parquet(str(output_dir / "ranks"))
        )
    ]
    assert ranked_tokens == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    files = sorted(output_dir.glob("*.svb"))
    assert (
        len(files) > 2
        and sum(file.stat().st_size for file in files) < 1.3 * token_counts.total()
    )

    # Add a deliberately truncated copy of a token file.
    (output_dir / "tokens-cut.svb").write_bytes(files[0].read_bytes()[:-9])
    with pytest.raises(PythonException, match="not a whole token file"):
        token_files.read_token_files(spark, str(output_dir)).collect()


def test_empty_input_produces_no_tokens_or_chunks(spark, tmp_path):
    empty_df = tokens.tokenize(
        make_documents_df(spark, []), tokens.tokenizer_file(BYTES), 0
    )
    token_files.write_token_files(empty_df, str(tmp_path / "tokens"))
    assert token_files.read_token_files(spark, str(tmp_path / "tokens")).isEmpty()
    assert packing.pack_pieces(packing.chunk_documents(empty_df, 8), 8).isEmpty()


def test_sample_corpus_round_trips_through_token_files(spark):
    documents = sorted(
        (row["doc_id"], row["text"]) for row in read_sample_rows("documents", "sf0.001")
    )
    tokens_by_doc = {
        doc_id: [*reference_token_ids(text, BYTES), 0] for doc_id, text in documents
    }
    start_offsets = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (
            doc_id,
            next(start_offsets),
            len(token_ids),
            zlib.crc32(token_ids_to_bytes(token_ids)),
        )
        for doc_id, token_ids in tokens_by_doc.items()
    ]
    assert (
        collect_sorted_rows(queries.stored_tokens(spark, sample_data_dir("sf0.001")))
        == expected
    )


@given(st.dictionaries(st.integers(1, 20), st.integers(1, 40)))
def test_packing_plan_matches_worst_fit_decreasing(histogram):
    expected_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        fits = expected_sizes and expected_sizes[0] + length <= 20
        expected_sizes = sorted(
            [length + (expected_sizes.pop(0) if fits else 0), *expected_sizes]
        )
    sequence_sizes, rank = Counter(), 0
    for slots in packing.plan_packs(histogram, 20):
        assert slots.first_rank == rank
        rank += slots.sequences * slots.copies
        for sequence_id in range(
            slots.first_sequence, slots.first_sequence + slots.sequences
        ):
            assert sequence_sizes[sequence_id] == slots.offset
            sequence_sizes[sequence_id] += slots.length * slots.copies
    assert sorted(sequence_sizes.values()) == expected_sizes


def test_packing_plan_size_does_not_grow_with_chunk_count():
    assert (
        len(list(packing.plan_packs({100: 10**12, 3000: 10**10, 7: 10**9}, 4096))) < 20
    )


def test_sequences_contain_each_token_once_and_are_padded_unless_size_is_power_of_two(
    spark,
):
    rng = random.Random(0)
    lengths = [*(rng.randrange(1, 40) for _ in range(60)), *[5] * 100, 12, 24]
    rows = [
        (doc_id, token_ids_to_bytes(range(100 * doc_id + 1, 100 * doc_id + 1 + n)))
        for doc_id, n in enumerate(lengths)
    ]
    chunks_df = packing.chunk_documents(
        make_df(spark, [*rows, rows[0], (-1, None), (-2, b"")], TOKENS_SCHEMA), 12
    )
    packed_df = packing.pack_pieces(
        with_conflicting_columns(chunks_df, "rank offset sequence_id copies piece"), 12
    )
    assert collect_sorted_rows(
        packed_df.select("rank", "copies", "piece").distinct()
    ) == [("clash",) * 3]

    token_counts = Counter()
    for index, (sequence_id, size, chunk_lengths, ids) in enumerate(
        collect_sorted_rows(packing.build_sequences(packed_df, 12, pad_id=0))
    ):
        ids = np.frombuffer(ids, "<u4")
        assert (sequence_id, sum(chunk_lengths), len(ids)) == (
            index,
            size,
            size if size in (1, 2, 4, 8) else 12,
        )
        assert not ids[size:].any()
        token_counts.update(ids[:size].tolist())
    assert token_counts == Counter(
        np.frombuffer(b"".join(ids for _, ids in [*rows, rows[0]]), "<u4").tolist()
    )


def test_packs_sample_corpus_and_edge_cases_without_gaps_and_with_little_padding(spark):
    texts = [*EDGE_CASE_TEXTS, *(row["text"] for row in read_sample_rows("documents"))]
    tokens_by_doc = [[*reference_token_ids(text, WORDS), 2] for text in texts]
    packed_token_counts = Counter()
    chunks_by_sequence = defaultdict(list)
    for (
        doc_id,
        start,
        length,
        checksum,
        doc_length,
        sequence_id,
        offset,
    ) in collect_sorted_rows(queries.pack_documents(make_documents_df(spark, texts))):
        assert (start, doc_length) == (
            packed_token_counts[doc_id],
            len(tokens_by_doc[doc_id]),
        )
        assert checksum == zlib.crc32(
            token_ids_to_bytes(tokens_by_doc[doc_id][start : start + length])
        )
        packed_token_counts[doc_id] += length
        chunks_by_sequence[sequence_id].append((offset, length))
    assert list(packed_token_counts.values()) == list(map(len, tokens_by_doc))
    for chunks in chunks_by_sequence.values():
        offsets, lengths = zip(*sorted(chunks))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= 4096
    assert packed_token_counts.total() > 0.99 * 4096 * len(chunks_by_sequence)
