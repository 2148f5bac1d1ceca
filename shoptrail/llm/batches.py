"""NumPy and Arrow helpers for processing batches of text within a task."""

from collections.abc import Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\v\f\r"

# 2**64 divided by the golden ratio: an odd multiplier with good bit mixing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = 2**21,
    row_bytes: int = 0,
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries, limiting each to ``max_bytes`` of ``column`` plus one row.

    ``row_bytes`` is added as per-row overhead. Unused memory in the Arrow pool is released at the
    end, because the worker process is reused.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + row_bytes
        _, starts = np.unique(
            sizes_to_offsets(sizes)[:-1] // max_bytes, return_index=True
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches of up to 500 rows."""
    for chunk in batched(rows, 500):
        yield pa.record_batch(list(zip(*chunk)), schema)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and positions."""
    offsets = sizes_to_offsets(ends - starts)
    range_ids = offsets_to_segment_ids(offsets)
    return range_ids, np.arange(offsets[-1]) + (starts - offsets[:-1])[range_ids]


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array with one element per segment of ``values``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert each row of a 64-bit integer matrix to an ARRAY<BIGINT> value."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel().view(np.int64))


def byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask marking the bytes of ``data`` that are in ``members``."""
    lookup_table = bytes(byte in members for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def split_words(
    texts: pa.Array, separators: bytes
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize texts, returning ASCII-lowercased words as bytes and each text's offsets into them.

    A word is a run of bytes other than the ASCII ``separators``. Null texts produce no words.
    """
    texts = pc.ascii_lower(texts).cast(pa.binary()).fill_null(b"")
    data, offsets = flatten_text_bytes(
        pc.binary_join_element_wise(texts, b"", separators[:1])
    )
    boundaries = np.flatnonzero(
        np.diff(byte_membership_mask(data, separators), prepend=True)
    )
    words_and_separators = to_binary_array(data, np.append(boundaries, len(data)))
    words = words_and_separators.take(np.arange(0, len(boundaries), 2))
    return words.dictionary_encode(), np.searchsorted(boundaries[::2], offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine unsigned integer columns into one 64-bit hash per row. Column order matters."""
    hashes = _GOLDEN_RATIO_64
    for column in columns:
        hashes = (hashes ^ column) * _GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(32)
    return hashes


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each complete sliding window of ``width`` values."""
    num_windows = max(len(values) - width + 1, 0)
    return combine_hashes(values[shift : shift + num_windows] for shift in range(width))
