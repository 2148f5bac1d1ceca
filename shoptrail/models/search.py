"""Maximum inner product search over item embeddings for each session vector."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from shoptrail.execution import cogroup_tiles, register_pickle_by_value
from shoptrail.models.arrays import (
    lookup_sorted_ids,
    matrix,
    flatten_list_column,
    expand_ranges,
)
from shoptrail.operators.ordering import top_k

# Approximate limits on sessions and items per tile, since a task holds a whole tile in memory.
TILE_SESSIONS = 50_000
TILE_ITEMS = 100_000

# Minimum number of sessions that justifies another replica of the items.
_SESSIONS_PER_REPLICA = 500

# Round scores before ranking so identical embeddings tie regardless of matmul blocking.
SCORE_DECIMALS = 11

_SCORES_PER_BATCH = 1_000_000

# Prefilter the full catalogue in blocks whose scores fit in the CPU cache.
_PREFILTER_SESSIONS = 64
_PREFILTER_ITEMS = 4_000

Pairs = tuple[np.ndarray, np.ndarray]
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class Exclusions:
    """Items to exclude from the results: ``items[starts[i]:ends[i]]`` for session ``i``."""

    items: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def pairs(self, sessions: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return excluded (session, item) arrays, with session indices relative to the slice."""
        session_idx, positions = expand_ranges(
            self.starts[sessions], self.ends[sessions]
        )
        return session_idx, self.items[positions]


def _top_k_matches(matches: Iterable[Matches], k: int) -> Matches:
    """Return each session's top ``k`` matches in rank order, breaking ties by lower item index."""
    empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    sessions, items, scores = map(np.concatenate, zip(empty, *matches))
    scores = scores.round(SCORE_DECIMALS)
    order = np.lexsort((items, -scores, sessions))
    ranks = np.arange(len(order)) - np.searchsorted(sessions[order], sessions[order])
    top_idx = order[ranks < k]
    return sessions[top_idx], items[top_idx], scores[top_idx]


def _session_batches(n_sessions: int, n_items: int) -> Iterator[slice]:
    """Slice sessions into batches whose scores fit in the CPU cache."""
    batch_size = max(32, _SCORES_PER_BATCH // max(n_items, 1))
    return (
        slice(start, start + batch_size) for start in range(0, n_sessions, batch_size)
    )


def _normalize(values: np.ndarray, norms: np.ndarray | float) -> np.ndarray:
    return (values / np.where(norms > 0, norms, 1)).astype(np.float32)


def _candidate_pairs(
    vectors: np.ndarray,
    embeddings: np.ndarray,
    seen: Pairs,
    tolerance: np.ndarray,
    k: int,
) -> Iterator[Pairs]:
    """Yield candidate pairs that may score within ``tolerance`` of their session's top ``k``.

    This avoids a sort: with items split into groups, the k-th largest group maximum is a lower
    bound on a session's k-th best score. The bound tightens as more blocks are scored.
    """
    n_groups, n_sessions = 8 * k, len(vectors)
    block_size = n_groups * math.ceil(_PREFILTER_ITEMS / n_groups)
    maxima = np.full((n_groups, n_sessions), -2, np.float32)
    score_buffer, (seen_sessions, seen_items), pending = (
        np.empty((block_size, n_sessions), np.float32),
        seen,
        [],
    )
    for block_idx, start in enumerate(range(0, len(embeddings), block_size)):
        block = embeddings[start : start + block_size]
        scores = score_buffer[: n_groups * math.ceil(len(block) / n_groups)]
        np.matmul(block, vectors.T, out=scores[: len(block)])
        scores[len(block) :] = -np.inf
        in_block = (seen_items >= start) & (seen_items < start + block_size)
        scores[seen_items[in_block] - start, seen_sessions[in_block]] = -np.inf
        np.fmax(
            maxima, scores.reshape(-1, n_groups, n_sessions).max(axis=0), out=maxima
        )
        is_last = start + block_size >= len(embeddings)
        if is_last or block_idx.bit_count() <= 1:
            threshold = np.partition(maxima, -k, axis=0)[-k] - tolerance
        items, sessions = np.divmod(np.flatnonzero(scores >= threshold), n_sessions)
        pending.append((sessions, items + start, scores[items, sessions]))
        if is_last or sum(len(matches[0]) for matches in pending) > score_buffer.size:
            sessions, items, approx_scores = map(np.concatenate, zip(*pending))
            is_candidate, pending = approx_scores >= threshold[sessions], []
            yield sessions[is_candidate], items[is_candidate]


def best_items(
    vectors: np.ndarray, embeddings: np.ndarray, seen: Exclusions, k: int
) -> Matches:
    """Return each vector's exact top ``k`` unseen items as (session, item, score) arrays.

    All items are first scored in float32, with scores scaled to [-1, 1]. The top ``k``, plus any
    items within rounding error of them, are rescored in float64 for the final ranking.
    """
    norms = np.linalg.norm(vectors, axis=1)
    item_norms = np.linalg.norm(embeddings, axis=1)
    max_norm = item_norms.max(initial=0, where=np.isfinite(item_norms))
    vectors_f32 = _normalize(vectors, norms[:, None])
    embeddings_f32 = _normalize(embeddings, max_norm)
    resolution = 10.0**-SCORE_DECIMALS
    error_bound = (vectors.shape[1] + 4) * np.finfo(np.float32).eps
    tolerance = (
        2 * error_bound + 2 * resolution / np.maximum(norms * max_norm, resolution)
    ).astype(np.float32)
    matches = [_top_k_matches([], k)]
    for start in range(0, len(vectors), _PREFILTER_SESSIONS):
        batch = slice(start, start + _PREFILTER_SESSIONS)
        top_matches = matches[0]
        candidates = _candidate_pairs(
            vectors_f32[batch], embeddings_f32, seen.pairs(batch), tolerance[batch], k
        )
        for rows, items in candidates:
            scores = np.einsum("ij,ij->i", vectors[batch][rows], embeddings[items])
            top_matches = _top_k_matches(
                [top_matches, (rows + start, items, scores)], k
            )
        matches.append(top_matches)
    return tuple(map(np.concatenate, zip(*matches)))


def _group_indices_by_cell(cells: np.ndarray) -> defaultdict[int, np.ndarray]:
    """Map each cell ID to its indices in ``cells``, in ascending order."""
    order = np.argsort(cells, kind="stable")
    cell_ids, starts = np.unique(cells[order], return_index=True)
    return defaultdict(lambda: order[:0], zip(cell_ids, np.split(order, starts[1:])))


def best_items_in_cells(
    vectors: np.ndarray,
    embeddings: np.ndarray,
    seen: Exclusions,
    k: int,
    item_cells: np.ndarray,
    probes: tuple[np.ndarray, np.ndarray],
) -> Matches:
    """Like :func:`best_items`, but score each vector only against items in its probed cells.

    Tracks each session's running top ``k`` scores and discards matches that fall below them.
    """
    probe_cells, offsets = probes
    probe_sessions = expand_ranges(offsets[:-1], offsets[1:])[0]
    seen_sessions, seen_items = seen.pairs(slice(None))
    probes_by_cell = _group_indices_by_cell(probe_cells)
    seen_by_cell = _group_indices_by_cell(item_cells[seen_items])
    top_scores = np.full((len(vectors), k), -np.inf)
    matches = []
    for cell, items in _group_indices_by_cell(item_cells).items():
        for batch in _session_batches(len(probes_by_cell[cell]), len(items)):
            sessions = probe_sessions[probes_by_cell[cell][batch]]
            scores = vectors[sessions] @ embeddings[items].T
            excluded = seen_by_cell[cell][
                np.isin(seen_sessions[seen_by_cell[cell]], sessions)
            ]
            excluded_rows = sessions.searchsorted(seen_sessions[excluded])
            scores[excluded_rows, items.searchsorted(seen_items[excluded])] = -np.inf
            top_scores[sessions] = np.partition(
                np.hstack([top_scores[sessions], scores]), -k, axis=1
            )[:, -k:]
            rows, columns = np.nonzero(
                (scores >= top_scores[sessions, :1]) & np.isfinite(scores)
            )
            matches.append(
                _top_k_matches(
                    [(sessions[rows], items[columns], scores[rows, columns])], k
                )
            )
    return _top_k_matches(matches, k)


def prefix_ranges(
    positions: np.ndarray, offsets: np.ndarray, lengths: pa.Array
) -> Matches:
    """Return (history index, start, end) arrays locating the entries of each history prefix.

    History ``i`` spans entries ``offsets[i]:offsets[i + 1]``, whose ``positions`` must be
    ascending. A prefix includes the entries whose position is less than its length.
    """
    lengths, length_offsets = flatten_list_column(lengths)
    history_idx = expand_ranges(length_offsets[:-1], length_offsets[1:])[0]
    entry_history_idx = expand_ranges(offsets[:-1], offsets[1:])[0]
    ends = np.searchsorted(
        (entry_history_idx << 32) + positions, (history_idx << 32) + lengths
    )
    return history_idx, offsets[history_idx], ends


def _search_tile(queries: pa.Table, items: pa.Table, k: int, width: int) -> pa.Table:
    items = items.sort_by("aid")
    aids = items["aid"].to_numpy()
    seen_aids, offsets = flatten_list_column(queries["seen"])
    query_idx, starts, ends = prefix_ranges(
        flatten_list_column(queries["seen_at"])[0], offsets, queries["lengths"]
    )
    item_idx, known_offsets = lookup_sorted_ids(aids, seen_aids)
    seen = Exclusions(item_idx, known_offsets[starts], known_offsets[ends])
    search_fn = best_items
    if "cell" in items.column_names:
        item_cells = items["cell"].to_numpy()
        probes = flatten_list_column(queries["cells"])
        search_fn = partial(best_items_in_cells, item_cells=item_cells, probes=probes)
    vectors = matrix(queries["vector"], width)
    embeddings = matrix(items["embedding"], width)
    rows, columns, scores = search_fn(vectors, embeddings, seen, k)
    return pa.table(
        {
            "session": queries["session"].take(query_idx[rows]),
            "length": flatten_list_column(queries["lengths"])[0][rows],
            "aid": aids[columns],
            "score": scores,
        }
    )


@dataclass(frozen=True)
class Tiling:
    """A shard's tile grid: ``blocks`` session blocks by ``parts`` item partitions."""

    blocks: int
    parts: int

    @classmethod
    def fitting(
        cls, n_vectors: int, n_items: int, tile_items: int, parallelism: int
    ) -> "Tiling":
        """Choose a tiling that bounds tile size and, given enough work, has a tile per task."""
        n_parts = math.ceil(n_items / tile_items) or 1
        target_blocks = min(
            math.ceil(parallelism / n_parts),
            math.ceil(n_vectors / _SESSIONS_PER_REPLICA),
        )
        return cls(max(target_blocks, math.ceil(n_vectors / TILE_SESSIONS), 1), n_parts)

    def of_items(self, items: DataFrame) -> DataFrame:
        """Assign items to tiles, replicating each item partition across all session blocks."""
        replicated = items.withColumn(
            "block", explode(sequence(lit(0), lit(self.blocks - 1)))
        )
        return replicated.withColumn(
            "tile", self._number(col("block"), self._part(col("aid")))
        )

    def of_queries(self, queries: DataFrame) -> DataFrame:
        """Replicate each query to every tile in its block, filtering ``seen`` by item partition."""
        entries = transform(
            "seen", lambda aid, pos: struct(aid.alias("aid"), pos.alias("at"))
        )
        block = pmod(xxhash64("session"), lit(self.blocks))
        return (
            queries.withColumn("part", explode(sequence(lit(0), lit(self.parts - 1))))
            .withColumn(
                "seen",
                F.filter(entries, lambda seen: self._part(seen.aid) == col("part")),
            )
            .withColumns({"seen": col("seen.aid"), "seen_at": col("seen.at")})
            .withColumn("tile", self._number(block, col("part")))
        )

    def _part(self, aid: Column) -> Column:
        return pmod(xxhash64(aid), lit(self.parts))

    def _number(self, block: Column, part: Column) -> Column:
        return ((col("shard") * self.parts + part) * self.blocks + block).cast("int")


def search_shards(
    queries: DataFrame, items: DataFrame, tiling: Tiling, k: int, width: int
) -> DataFrame:
    """Return the top ``k`` across each session's shards as ``session, length, rank, aid, score``.

    ``items`` has columns ``shard, aid, embedding``. ``queries`` has ``shard, session, seen,
    lengths, vector``, where ``lengths`` lists prefix lengths of the history ``seen`` and ``vector``
    concatenates one vector per prefix. If items also have a ``cell``, each query must have a single
    length and list the ``cells`` to probe. Nothing is broadcast: each tile is one matrix
    multiplication and emits only the top ``k`` items per vector.
    """
    matches = cogroup_tiles(
        tiling.of_queries(queries),
        tiling.of_items(items),
        partial(_search_tile, k=k, width=width),
        "session BIGINT, length INT, aid BIGINT, score DOUBLE",
    )
    top_matches = top_k(matches, ["session", "length"], [desc("score"), asc("aid")], k)
    return top_matches.select("session", "length", "rank", "aid", "score")
