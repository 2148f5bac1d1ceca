"""Maximum inner product search (MIPS) using multi-probe p-stable LSH (Lv et al., 2007).

Vectors are scaled into the unit ball and mapped onto the unit sphere with an extra coordinate,
which reduces MIPS to Euclidean nearest neighbour search. Each hash function quantizes a Gaussian
projection into slots, and a table's bucket is a tuple of slots. A query probes its own buckets and
those one slot away in some hashes, ordered by its distance to the slot boundaries crossed.
Candidates from all tables are merged and reranked by exact inner product.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    size,
    sqrt,
    xxhash64,
)

from shoptrail.execution import cogroup_tiles, materialize, run_concurrently
from shoptrail.llm.batches import matrix_to_list_array
from shoptrail.llm.tables import (
    first_per_key,
    materialize_lookup,
    salt_key,
    materialize_and_sum,
)

_SCORES_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"

# Approximate number of rows and queries per split of a skewed bucket.
_PART_ROWS, _PART_QUERIES = 2048, 1024
# Buckets are grouped into tiles of roughly this many vector components in total.
_TILE_VALUES = 2**22
_MIN_TILES = 8
_HASH_BATCH_SIZE = 256


@dataclass(frozen=True)
class HashTables:
    """LSH functions for indexing vectors up to a given dimension and norm."""

    dimensions: int
    max_norm: float
    slot_width: float
    tables: int
    hashes: int
    probes: int
    seed: int

    def _project(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return bucket keys, fractional offsets within each slot, and per-hash key multipliers."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.hashes)
        directions = rng.standard_normal((self.dimensions + 1, *shape))
        positions = np.tensordot(points, directions, 1) / self.slot_width + rng.random(
            shape
        )
        strides = rng.integers(2**63, size=shape)
        salts = rng.integers(2**63, size=self.tables)
        slots = np.floor(positions)
        return (
            (slots.astype(np.int64) * strides).sum(axis=2) + salts,
            positions - slots,
            strides,
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each indexed vector in each table."""
        scaled = vectors / self.max_norm
        extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return self._project(np.column_stack([scaled, extra_coord]))[0]

    def probe_sequence(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's top ``probes`` buckets across all tables, most likely first.

        The cost of a perturbation is the sum of squared distances to the boundaries it crosses.
        Costs are additive, so pruning to the cheapest after each hash finds the cheapest overall.
        A query's own buckets have zero cost and are returned in table order.
        """
        normalized = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        keys, offsets, strides = self._project(np.pad(normalized, ((0, 0), (0, 1))))
        keys = keys[:, :, None]
        costs = np.zeros(keys.shape)
        for offset, stride in zip(
            np.moveaxis(offsets, 2, 0)[..., None], strides.T[..., None]
        ):
            keys = np.concatenate([keys, keys - stride, keys + stride], axis=2)
            costs = np.concatenate(
                [costs, costs + offset**2, costs + (1 - offset) ** 2], axis=2
            )
            if costs.shape[2] > self.probes:
                cheapest = np.argpartition(costs, self.probes, axis=2)[
                    :, :, : self.probes
                ]
                keys, costs = (
                    np.take_along_axis(arr, cheapest, axis=2) for arr in (keys, costs)
                )
        order = np.argsort(costs.reshape(len(queries), -1), axis=1, kind="stable")[
            :, : self.probes
        ]
        return np.take_along_axis(keys.reshape(len(queries), -1), order, axis=1)


class SearchResult(NamedTuple):
    """Neighbours as ``query_id, rank, vec_id, score``, and the recall on the tuning sample."""

    neighbours: DataFrame
    sample_recall: float


def _prepare_vectors(rows: DataFrame, key: str) -> DataFrame:
    """Materialize finite, non-zero vectors as ``key, vector``, deduplicated by id."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    rows = rows.where(is_finite & exists("embedding", lambda value: value != 0))
    rows = rows.select(
        col("vec_id").cast("long").alias(key), col("embedding").alias("vector")
    )
    return materialize(first_per_key(rows.dropna(), [key], ["vector"]), "vectors")


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix with one row per vector."""
    vectors = pa.chunked_array(vectors).combine_chunks()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def _top_k_in_blocks(
    queries: pa.Table, rows: pa.Table, blocks: Iterable[tuple], dimensions: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` rows across blocks of (query indices, row indices).

    A matrix product selects candidates. Its rounding error depends on the block, so candidates are
    rescored component by component to give a pair the same score in every task.
    """
    query_matrix = _to_padded_matrix(queries["vector"], dimensions)
    row_matrix = _to_padded_matrix(rows["vector"], dimensions)
    tolerance = (
        1e-12
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(row_matrix, axis=1).max(initial=0)
    )
    cutoffs = np.full(len(query_matrix), -np.inf)
    candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for query_idx, row_idx in blocks:
        approx_scores = query_matrix[query_idx] @ row_matrix[row_idx].T
        if len(row_idx) > k:
            kth_score = np.partition(approx_scores, -k - 1, axis=1)[:, -k - 1]
            cutoffs[query_idx] = np.maximum(
                cutoffs[query_idx], kth_score - tolerance[query_idx]
            )
        query, row = np.nonzero(approx_scores >= cutoffs[query_idx, None])
        candidates.append((query_idx[query], row_idx[row], approx_scores[query, row]))
    query, row, approx_scores = map(np.concatenate, zip(*candidates))
    query, row = (
        query[approx_scores >= cutoffs[query]],
        row[approx_scores >= cutoffs[query]],
    )

    scores = np.zeros(len(query))
    for left, right in zip(query_matrix.T.copy(), row_matrix.T.copy()):
        scores += left[query] * right[row]
    pairs = {
        "query_id": queries["query_id"].take(query),
        "vec_id": rows["vec_id"].take(row),
    }
    pairs = pa.table(pairs | {"score": scores}).to_pandas().drop_duplicates()
    ranked = pairs[pairs.query_id != pairs.vec_id].sort_values(
        ["score", "vec_id"], ascending=[False, True]
    )
    return pa.Table.from_pandas(
        ranked.groupby("query_id").head(k), preserve_index=False
    )


def _merge(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` candidates, deduplicating those found by multiple tasks."""
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.select(
        "query_id", dense_rank().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(col("rank") <= k).distinct()


def _exact_neighbours(
    sample: pa.Table, vectors: DataFrame, dimensions: int, k: int
) -> pa.Table:
    """Find the exact neighbours of a small query sample by brute force, as ``query_id, vector``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = np.array_split(np.arange(len(batch)), len(batch) // _PART_ROWS + 1)
            blocks = ((np.arange(len(sample)), chunk) for chunk in chunks)
            yield from _top_k_in_blocks(
                sample, pa.table(batch), blocks, dimensions, k
            ).to_batches()

    nearest = _merge(vectors.mapInArrow(score_batches, _SCORES_SCHEMA), k)
    return (
        vectors.join(broadcast(nearest), "vec_id")
        .select("query_id", "vector")
        .toArrow()
    )


def _tune_bucket_width(
    index: HashTables, sample: pa.Table, ground_truth: pa.Table, target: float
) -> tuple[HashTables, float]:
    """Search for the smallest slot width that reaches the target recall on the sample."""
    if not len(ground_truth):
        return index, 1.0
    queries, neighbours = (
        _to_padded_matrix(table["vector"], index.dimensions)
        for table in (sample, ground_truth)
    )
    query_idx = np.searchsorted(
        sample["query_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )

    def measure_recall(width: float) -> float:
        trial = replace(index, slot_width=width)
        probed = trial.probe_sequence(queries)[query_idx]
        return float(
            (probed[:, :, None] == trial.buckets(neighbours)[:, None])
            .any(axis=(1, 2))
            .mean()
        )

    low, high = 2.0**-6, 2.0**3
    while (recall := measure_recall(high)) < min(target, 1):
        low, high = high, 4 * high
    while high > 1.1 * low:
        mid = (low * high) ** 0.5
        if (mid_recall := measure_recall(mid)) >= target:
            high, recall = mid, mid_recall
        else:
            low = mid
    return replace(index, slot_width=high), recall


def _assign_buckets(rows: DataFrame, hash_fn: Callable, dimensions: int) -> DataFrame:
    """Explode rows by ``bucket``, using ``hash_fn`` to map a matrix of vectors to bucket keys."""

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _HASH_BATCH_SIZE):
                chunk = batch.slice(start, _HASH_BATCH_SIZE)
                keys = hash_fn(_to_padded_matrix(chunk["vector"], dimensions))
                yield chunk.append_column("buckets", matrix_to_list_array(keys))

    keyed = rows.mapInArrow(add_keys, f"{rows.schema.toDDL()}, buckets ARRAY<BIGINT>")
    return materialize(keyed, "hashed").select(
        *rows.columns, explode("buckets").alias("bucket")
    )


def _search_tile(
    rows: pa.Table, visitors: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """For each query in ``visitors``, return the top ``k`` rows from the ``buckets`` it probes."""
    probe_keys = visitors["buckets"].combine_chunks()
    query_idx = probe_keys.value_parent_indices().to_numpy()
    entries, probes = (
        keys.to_pandas().groupby(keys.to_numpy()).indices
        for keys in (rows["bucket"], probe_keys.flatten())
    )
    blocks = (
        (query_idx[probes[key]], entries[key]) for key in probes.keys() & entries.keys()
    )
    return _top_k_in_blocks(visitors, rows, blocks, dimensions, k)


def _probe_index(
    index: HashTables, vectors: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Cogroup vectors and probes by bucket and return each query's top ``k`` per tile."""
    entries, probes = run_concurrently(
        vectors.sparkSession,
        lambda: _assign_buckets(vectors, index.buckets, index.dimensions),
        lambda: _assign_buckets(queries, index.probe_sequence, index.dimensions).drop(
            "vector"
        ),
    )
    sizes = entries.groupBy("bucket").agg(count("*").alias("rows"))
    sizes = sizes.join(
        probes.groupBy("bucket").agg(count("*").alias("visits")), "bucket"
    )
    salt_counts = {
        "row_parts": ceil(col("rows") / _PART_ROWS),
        "query_parts": ceil(col("visits") / _PART_QUERIES),
    }
    plans = materialize_lookup(sizes.withColumns(salt_counts), "bucket-plans", 48)
    shuffle_rows = (
        plans.selectExpr("sum(rows * query_parts + visits * row_parts)").first()[0] or 0
    )
    num_tiles = max(shuffle_rows * index.dimensions // _TILE_VALUES + 1, _MIN_TILES)
    tile = pmod("bucket", lit(num_tiles)).cast("int").alias("tile")

    plans = plans.select("bucket", *salt_counts)
    entries = salt_key(
        entries.join(plans, "bucket"), "bucket", "vec_id", "row_parts", "query_parts"
    )
    probes = salt_key(
        probes.join(plans, "bucket"), "bucket", "query_id", "query_parts", "row_parts"
    )
    tile_probes = probes.groupBy("query_id", tile).agg(
        collect_list("bucket").alias("buckets")
    )
    search = partial(_search_tile, dimensions=index.dimensions, k=k)
    return cogroup_tiles(
        entries.select("*", tile),
        tile_probes.join(queries, "query_id"),
        search,
        _SCORES_SCHEMA,
    )


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    tables: int = 4,
    hashes: int = 10,
    probes: int = 192,
    target_recall: float = 0.95,
    sample_queries: int = 200,
    seed: int = 0,
) -> SearchResult:
    """Find each query's approximate top ``k`` neighbours by inner product, excluding itself.

    Both inputs have ``vec_id, embedding``. Scores are exact doubles, and ties go to the smaller id.
    To tune the slot width, up to ``sample_queries`` queries are sampled by id hash and their exact
    neighbours are computed by brute force. Slots are then widened until recall on that sample
    reaches ``target_recall``. Queries with fewer than ``k`` candidates fall back to a blockwise
    brute-force search.

    Rows with a null id are dropped, as are vectors that are null, zero or have a null or non-finite
    component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the vector that
    sorts first. Identical vectors are indexed only under their ``k + 1`` smallest ids, since
    tie-breaking would never select the others.
    """
    vectors, queries = run_concurrently(
        embeddings.sparkSession,
        lambda: _prepare_vectors(embeddings, "vec_id"),
        lambda: _prepare_vectors(queries, "query_id"),
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    stats = vectors.select(
        size("vector").alias("size"), sqrt(squared_norm).alias("norm")
    )
    stats = stats.union(queries.select(size("vector"), lit(0.0)))
    dimensions, max_norm = stats.agg(F.max("size"), F.max("norm")).first()
    index = HashTables(
        dimensions or 1, max_norm or 1.0, 1.0, tables, hashes, probes, seed
    )

    vectors = materialize(
        first_per_key(vectors, ["vector"], ["vec_id"], k + 1), "indexed-vectors"
    )
    sample = (
        queries.orderBy(xxhash64("query_id"))
        .limit(sample_queries)
        .toArrow()
        .sort_by("query_id")
    )
    ground_truth = _exact_neighbours(sample, vectors, index.dimensions, k)
    index, recall = _tune_bucket_width(index, sample, ground_truth, target_recall)
    top_k = materialize(
        _merge(_probe_index(index, vectors, queries, k), k), "neighbours"
    )

    complete = top_k.where(col("rank") == k)
    incomplete, num_incomplete = materialize_and_sum(
        queries.join(complete, "query_id", "anti"), "short-queries"
    )
    if num_incomplete:
        flat_index = replace(index, slot_width=np.inf, tables=1, probes=1)
        top_k = _merge(
            top_k.drop("rank").union(_probe_index(flat_index, vectors, incomplete, k)),
            k,
        )
    return SearchResult(top_k, recall)
