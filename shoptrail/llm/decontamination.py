"""Benchmark contamination detection using Wu-Manber multi-pattern matching (1994).

Matching operates on words rather than characters. A shift table maps the two-word block at the end
of the search window to how far the window can advance without missing a match. When the shift is
zero, that block selects a bucket of patterns, the prefix hash filters the bucket, and the remaining
candidates are verified word by word. The corpus is only scanned; its text is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_prepend,
    array_remove,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from shoptrail.llm.batches import (
    combine_hashes,
    expand_ranges,
    split_batches,
    split_words,
)
from shoptrail.llm.tables import ascii_lower, materialize_and_sum, select_id_and_text

# A word is a sequence of digits, letters a-z and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_BLOCK_WORDS = 2
_LANE_WORDS = 256


@dataclass(frozen=True)
class _PatternTable:
    """Equal-length patterns, stored as rows of word IDs sorted by suffix bucket and prefix hash.

    Each pattern length has its own tables so that one short item does not limit every shift.
    """

    words: np.ndarray
    windows: np.ndarray
    keys: np.ndarray
    shifts: np.ndarray

    @classmethod
    def of(cls, word_ids: np.ndarray, window_ids: np.ndarray) -> Self:
        width = word_ids.shape[1]
        block_size = min(_BLOCK_WORDS, width)
        shifts = np.full(
            8 * word_ids.size + 1, width - block_size + 1, np.min_scalar_type(width)
        )
        for end in range(block_size, width + 1):
            shifts[_suffix_buckets(word_ids[:, :end], len(shifts))] = width - end
        keys = _pattern_keys(word_ids, len(shifts))
        order = np.argsort(keys)
        return cls(word_ids[order], window_ids[order], keys[order], shifts)

    def find(
        self, word_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all matches as arrays of start offsets, end offsets and window IDs.

        The search is vectorized by splitting the input into lanes, each with its own cursor.
        """
        width = self.words.shape[1]
        if len(word_ids) < width:
            return
        ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, width)
        cursors = np.arange(0, len(ngrams), _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, len(ngrams))
        while len(cursors):
            shifts = self.shifts[
                _suffix_buckets(ngrams[cursors, -_BLOCK_WORDS:], len(self.shifts))
            ]
            candidates = cursors[shifts == 0]
            keys = _pattern_keys(ngrams[candidates], len(self.shifts))
            candidate_idx, pattern_idx = expand_ranges(
                np.searchsorted(self.keys, keys),
                np.searchsorted(self.keys, keys, side="right"),
            )
            is_match = (
                ngrams[candidates[candidate_idx]] == self.words[pattern_idx]
            ).all(axis=1)
            starts = candidates[candidate_idx[is_match]]
            yield starts, starts + width, self.windows[pattern_idx[is_match]]
            cursors = cursors + np.maximum(shifts, 1)
            cursors, lane_ends = (
                cursors[cursors < lane_ends],
                lane_ends[cursors < lane_ends],
            )


def _suffix_buckets(ngrams: np.ndarray, table_size: int) -> np.ndarray:
    """Return the shift table index of each n-gram's last block."""
    return combine_hashes(ngrams[:, -_BLOCK_WORDS:].T) % np.uint64(table_size)


def _pattern_keys(ngrams: np.ndarray, table_size: int) -> np.ndarray:
    """Pack each n-gram's suffix bucket (high 32 bits) and prefix hash (low 32 bits) into a key."""
    prefix_hashes = combine_hashes(ngrams[:, :-_BLOCK_WORDS].T) >> np.uint64(32)
    return _suffix_buckets(ngrams, table_size) << np.uint64(32) | prefix_hashes


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return ``words, item_ids``: each distinct window and the benchmark items containing it."""
    words = regexp_extract_all(ascii_lower(col("text").cast("string")), lit(_WORD), 0)
    items = benchmark.select(col("item_id").cast("string"), words.alias("words"))
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = items.filter(size("words") > 0).withColumn("first", explode(starts))
    return windows.groupBy(
        F.slice("words", col("first"), window_words).alias("words")
    ).agg(collect_set("item_id").alias("item_ids"))


def _group_values_by_row(
    row_idx: np.ndarray, values: pa.Array, num_rows: int
) -> pa.ListArray:
    """Group values into ``num_rows`` lists, one per row. Input must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(num_rows + 1)), values
    )


def _covered_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Return each document's match spans, merging those that overlap."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = starts >= np.concatenate([[0], max_ends])[:-1]
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]
    row_idx = np.searchsorted(offsets, starts, side="right") - 1
    spans = pa.StructArray.from_arrays(
        [starts - offsets[row_idx], ends - offsets[row_idx]], ["start", "end"]
    )
    return _group_values_by_row(row_idx, spans, len(offsets) - 1)


def _match_windows(texts: DataFrame, windows: pa.Table) -> DataFrame:
    """Match one group of windows, returning ``doc_id, n_words, spans, item_ids`` per input row."""
    words, item_ids = (windows[name].combine_chunks() for name in ("words", "item_ids"))
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary())
    word_ids = encoded.indices.to_numpy().astype(np.uint32)
    widths = pc.list_value_length(words).to_numpy()
    tables = [
        _PatternTable.of(
            word_ids[np.repeat(widths, widths) == width].reshape(-1, width),
            np.flatnonzero(widths == width),
        )
        for width in np.unique(widths)
    ]

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes=2**22):
            tokens, offsets = split_words(batch["text"], _SEPARATORS)
            vocab_ids = pc.index_in(tokens.dictionary, vocabulary).fill_null(
                len(vocabulary)
            )
            tokens = vocab_ids.take(tokens.indices).to_numpy().astype(np.uint32)
            matches = [chunk for table in tables for chunk in table.find(tokens)]
            starts, ends, window_ids = np.hstack([np.empty((3, 0), np.int64), *matches])
            row_idx = np.searchsorted(offsets, starts, side="right") - 1
            within_doc = ends <= offsets[row_idx + 1]

            row_idx, window_ids = np.unique(
                [row_idx[within_doc], window_ids[within_doc]], axis=1
            )
            hit_items = item_ids.take(window_ids)
            hits = pa.table(
                {
                    "row": row_idx[hit_items.value_parent_indices()],
                    "item": hit_items.flatten(),
                }
            )
            hits = (
                hits.group_by(["row", "item"], use_threads=False)
                .aggregate([])
                .sort_by("row")
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(offsets),
                    "spans": _covered_spans(
                        starts[within_doc], ends[within_doc], offsets
                    ),
                    "item_ids": _group_values_by_row(
                        hits["row"].to_numpy(),
                        hits["item"].combine_chunks(),
                        len(batch),
                    ),
                }
            )

    return texts.mapInArrow(
        match_batches,
        "doc_id BIGINT, n_words BIGINT, spans ARRAY<STRUCT<start BIGINT, end BIGINT>>, "
        "item_ids ARRAY<STRING>",
    )


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent."""
    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    gaps = zip_with(
        array_prepend(ends, -1),
        starts,
        lambda end, start: struct(end.alias("end"), start.alias("start")),
    )
    gaps = F.filter(gaps, lambda gap: gap.start.isNull() | (gap.end < gap.start))
    return zip_with(
        array_compact(gaps["start"]),
        array_remove(gaps["end"], -1),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    group_bytes: int = 2**27,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, spans, item_ids`` for documents with ``doc_id, text``.

    A window is ``window_words`` consecutive words of a ``benchmark`` item (``item_id, text``), or
    the whole item if it is shorter. Matching is ASCII case-insensitive. ``spans`` holds the
    half-open ranges of word positions covered by matches, and ``n_hit`` is their total length.
    ``item_ids`` lists the items with a matching window, as sorted strings.

    Windows are sent to tasks in groups of about ``group_bytes``. A larger benchmark requires one
    corpus scan per group; grouping does not affect the result.

    Null text has no words, and items without words match nothing. Items with a null ID produce
    hits but are omitted from ``item_ids``. Documents with a null ID are dropped, and results for
    rows with the same ID are merged.
    """
    row_bytes = octet_length(concat_ws(" ", "words", "item_ids")) + 8 * size("words")
    windows, total_bytes = materialize_and_sum(
        _benchmark_windows(benchmark, window_words), "benchmark-windows", row_bytes
    )
    num_groups = total_bytes // group_bytes + 1
    texts = select_id_and_text(documents)
    scans = (
        _match_windows(
            texts,
            windows.filter(pmod(xxhash64("words"), lit(num_groups)) == group).toArrow(),
        )
        for group in range(num_groups)
    )
    matches = (
        reduce(DataFrame.union, scans)
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            flatten(collect_set("spans")).alias("spans"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    n_hit = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return matches.withColumn("spans", _merge_spans(col("spans"))).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), "spans", "item_ids"
    )
