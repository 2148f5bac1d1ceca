"""Aggregation and ranking of large weighted edge sets as a block-partitioned sparse matrix.

Edges have source, target and weight columns, all BIGINT and in that order. Most edges occur only
once or twice, so a plain aggregation buffers and shuffles nearly every edge as a separate row.
Instead, each task packs a bounded chunk of edges into one row of arrays per block, and Spark groups
these rows by block. Edges are hash-partitioned by source into a ``band`` and then by target into a
``part``. Each ``band, part`` is one block, so a skewed source is also split across blocks.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.group import GroupedData

from shoptrail.execution import register_pickle_by_value, get_parallelism

# Approximate number of edges that a task packs at a time.
PACKED_EDGES = 500_000

_NUM_PARTS = 4
_MIN_BANDS = 128
_BANDS_PER_TASK = 2
_BLOCK_KEYS = ["band", "part"]

register_pickle_by_value(__name__)


def _find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary).astype(np.int32)


def sum_by_key(edges: pa.Table, n_keys: int = 2) -> pa.Table:
    """Sum weights grouped by the first ``n_keys`` columns. As in SQL, overflow raises an error."""
    keys = edges.column_names[:n_keys]
    weight_cols = edges.column_names[n_keys:]

    def sum_columns(table: pa.Table, cols: list[str]) -> pa.Table:
        sums = table.group_by(keys, use_threads=False).aggregate(
            [(name, "sum") for name in cols]
        )
        return sums.rename_columns({f"{name}_sum": name for name in cols}).select(
            keys + cols
        )

    def max_abs(values: pa.ChunkedArray) -> float:
        return max(abs(bound or 0) for bound in pc.min_max(values).as_py().values())

    for name in weight_cols:
        if max_abs(edges[name]) * len(edges) >= 2**63:
            approx = edges.select(keys).append_column(
                name, edges[name].cast("double", safe=False)
            )
            if max_abs(sum_columns(approx, [name])[name]) >= 2**63:
                raise OverflowError(f"A sum of {name} does not fit 64 bits")
    return sum_columns(edges, weight_cols)


def _to_list_arrays(edges: pa.Table, offsets: np.ndarray) -> dict[str, pa.Array]:
    return {
        name: pa.ListArray.from_arrays(offsets, edges[name].combine_chunks())
        for name in edges.column_names
    }


def _buffer_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= size:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _buffer_batches(batches, PACKED_EDGES):
        edges = sum_by_key(chunk, n_keys=3).combine_chunks().sort_by("block")
        blocks = edges["block"].to_numpy()
        offsets = _find_run_offsets(blocks)
        block_keys = dict(zip(_BLOCK_KEYS, np.divmod(blocks[offsets[:-1]], _NUM_PARTS)))
        yield pa.record_batch(
            block_keys | _to_list_arrays(edges.drop_columns("block"), offsets)
        )


def _unpack_edges(packed: pa.Table) -> pa.Table:
    """Unpack a block into one row per edge. The source column may be an array or a scalar."""
    source, *array_cols = packed.drop_columns(_BLOCK_KEYS).column_names
    if pa.types.is_integer(packed[source].type):
        sources = packed[source].take(
            pc.list_parent_indices(packed[array_cols[0]].combine_chunks())
        )
    else:
        sources = pc.list_flatten(packed[source])
    return pa.table(
        {source: sources} | {name: pc.list_flatten(packed[name]) for name in array_cols}
    )


def _band_id(edges: DataFrame) -> Column:
    """Hash the source into a band. The band count scales with parallelism to keep blocks small."""
    n_bands = max(_MIN_BANDS, _BANDS_PER_TASK * get_parallelism(edges.sparkSession))
    return pmod(F.hash(col(edges.columns[0]).cast("long")), lit(n_bands))


def _pack_edges(edges: DataFrame) -> DataFrame:
    """Pack edges into ``band, part`` and an array per column, dropping any with a null endpoint."""
    cols = edges.columns
    edges = edges.select(*(col(name).cast("long") for name in cols)).dropna(
        subset=cols[:2]
    )
    block_id = _band_id(edges) * _NUM_PARTS + pmod(F.hash(cols[1]), lit(_NUM_PARTS))
    schema = f"band INT, part INT, {_build_schema_ddl(cols, 'ARRAY<BIGINT>')}"
    return edges.select(block_id.alias("block"), *cols).mapInArrow(
        _pack_batches, schema
    )


def _build_schema_ddl(cols: Sequence[str], kind: str = "BIGINT") -> str:
    return ", ".join(f"{name} {kind}" for name in cols)


def top_k_indices_per_source(
    edges: pa.Table, order_by: list[tuple[str, str]], k: int
) -> np.ndarray:
    """Return row indices of each source's top ``k`` edges, sorted by source, then ``order_by``."""
    sort_keys = [(edges.column_names[0], "ascending"), *order_by]
    indices = pc.sort_indices(edges.combine_chunks(), sort_keys).to_numpy()
    offsets = _find_run_offsets(edges[0].to_numpy()[indices])
    return indices[
        np.arange(len(indices)) - np.repeat(offsets[:-1], np.diff(offsets)) < k
    ]


def _group_by_block(edge_lists: DataFrame) -> GroupedData:
    return edge_lists.withColumn("band", _band_id(edge_lists)).groupBy(*_BLOCK_KEYS)


def _sum_lists(blocks: GroupedData, cols: Sequence[str]) -> DataFrame:
    source, *array_cols = cols

    def aggregate_block(block: pa.Table) -> pa.Table:
        edges = sum_by_key(_unpack_edges(block))
        nonzero_masks = (pc.not_equal(edges[name], 0) for name in array_cols[1:])
        edges = (
            edges.filter(reduce(pc.or_kleene, nonzero_masks))
            .combine_chunks()
            .sort_by(source)
        )
        offsets = _find_run_offsets(edges[source].to_numpy())
        sources = edges[source].take(offsets[:-1])
        arrays = _to_list_arrays(edges.select(array_cols), offsets)
        part = pa.repeat(block["part"][0], len(sources))
        return pa.table({source: sources, **arrays, "part": part})

    schema = (
        f"{source} BIGINT, {_build_schema_ddl(array_cols, 'ARRAY<BIGINT>')}, part INT"
    )
    return blocks.applyInArrow(aggregate_block, schema)


def build_edge_lists(edges: DataFrame) -> DataFrame:
    """Sum edge weights into one row per source and ``part``, with the other columns as arrays.

    Edges whose sums are all zero or null are dropped. Evaluate the result within ``narrow_rows``.
    """
    return _sum_lists(_pack_edges(edges).groupBy(*_BLOCK_KEYS), edges.columns)


def merge_edge_lists(edge_lists: DataFrame) -> DataFrame:
    """Sum edge weights across a union of :func:`build_edge_lists` results, keeping the schema."""
    return _sum_lists(_group_by_block(edge_lists), edge_lists.drop("part").columns)


def get_top_edge_candidates(edge_lists: DataFrame, k: int) -> DataFrame:
    """Sum a union of edge lists and return a small superset of each source's top ``k`` edges.

    The result has the top ``k`` edges by weight for each source and part, one per row. Ties are
    broken by descending target.
    """
    _, target, *weight_cols = cols = edge_lists.drop("part").columns
    order_by = [(name, "descending") for name in (*weight_cols, target)]

    def get_block_top_k(block: pa.Table) -> pa.Table:
        sums = sum_by_key(_unpack_edges(block))
        return sums.take(top_k_indices_per_source(sums, order_by, k))

    return _group_by_block(edge_lists).applyInArrow(
        get_block_top_k, _build_schema_ddl(cols)
    )


def get_top_ranked_edges(
    edges: DataFrame,
    rankings: Mapping[str, Sequence[str]],
    k: int,
    settle: Callable[[pa.Table], pa.Table] = lambda sums: sums,
) -> DataFrame:
    """Sum edge weights and keep the edges in their source's top ``k`` for any of the rankings.

    ``rankings`` maps each output rank column to the weight columns it sorts by. Ranks start at 1
    and are null beyond ``k``; ties are broken by descending target. ``settle`` can transform the
    sums before ranking. Only each part's top edges are shuffled for the final ranking. Evaluate the
    result within ``narrow_rows``.
    """
    _, target, *_ = cols = edges.columns

    def rank_top_k(sums: pa.Table) -> pa.Table:
        is_top_k = np.zeros(len(sums), dtype=bool)
        for rank_col, weight_cols in rankings.items():
            order_by = [(name, "descending") for name in (*weight_cols, target)]
            indices = top_k_indices_per_source(sums, order_by, k)
            ranks = np.zeros(len(sums), np.int64)
            offsets = _find_run_offsets(sums[0].to_numpy()[indices])
            ranks[indices] = np.arange(1, len(indices) + 1) - np.repeat(
                offsets[:-1], np.diff(offsets)
            )
            sums = sums.append_column(rank_col, pa.array(ranks, mask=ranks == 0))
            is_top_k[indices] = True
        return sums.filter(is_top_k)

    def get_block_top_k(block: pa.Table) -> pa.Table:
        top_edges = rank_top_k(settle(sum_by_key(_unpack_edges(block)))).select(cols)
        block_keys = {name: block[name][:1] for name in _BLOCK_KEYS}
        return pa.table(
            block_keys | _to_list_arrays(top_edges, np.int32([0, len(top_edges)]))
        )

    packed = _pack_edges(edges)
    return (
        packed.groupBy(*_BLOCK_KEYS)
        .applyInArrow(get_block_top_k, packed.schema)
        .groupBy("band")
        .applyInArrow(
            lambda band: rank_top_k(_unpack_edges(band)),
            _build_schema_ddl([*cols, *rankings]),
        )
    )
