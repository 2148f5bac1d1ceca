"""Conversions between Arrow list columns and NumPy arrays, for use inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shoptrail.execution import register_pickle_by_value

Batches = Iterator[pa.RecordBatch]

register_pickle_by_value(__name__)


def flatten_list_column(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the offsets delimiting each list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten(recursive=True).to_numpy(), offsets - offsets[0]


def matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of vectors, or lists of vectors, to a float64 matrix, one row per vector."""
    return flatten_list_column(lists)[0].astype(np.float64).reshape(-1, width)


def list_column(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a list column by splitting ``values`` into consecutive lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def vector_column(vectors: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to a list column."""
    return list_column(vectors.ravel(), np.full(len(vectors), vectors.shape[1]))


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``starts[i]:ends[i]`` into parallel (range id, index) arrays."""
    sizes = ends - starts
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return range_ids, np.arange(len(range_ids)) + np.repeat(
        ends - np.cumsum(sizes), sizes
    )


def lookup_sorted_ids(
    sorted_ids: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``sorted_ids`` indices of matching ``ids`` and the match count before each index."""
    indices = np.searchsorted(sorted_ids, ids)
    found = indices < len(sorted_ids)
    found[found] = sorted_ids[indices[found]] == ids[found]
    return indices[found], np.concatenate([[0], np.cumsum(found)])


def left_pad_ranges(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each range's last ``max_length`` values as left-padded rows, and a non-padding mask."""
    index = ends[:, None] + np.arange(-min(max_length, (ends - starts).max()), 0)
    valid_mask = index >= starts[:, None]
    return values[np.where(valid_mask, index, 0)], valid_mask
