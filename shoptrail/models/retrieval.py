"""Approximate nearest neighbour search for the sequence model, using an inverted-file (IVF) index.

Items are clustered into cells by cosine similarity. Each cell's size, mean and standard deviation
give an estimate of how many of a session's top items it contains. A session probes the cells with
the highest estimates until it reaches the target coverage, so it probes few cells when embeddings
are well clustered and many when they are not.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    avg,
    col,
    count,
    explode,
    size,
    transform,
    xxhash64,
)

from shoptrail.execution import (
    materialize,
    run_concurrently,
    register_pickle_by_value,
    get_parallelism,
)
from shoptrail.functions.vectors import squared_norm, vector_sum
from shoptrail.models.arrays import list_column, matrix
from shoptrail.models.search import Tiling, search_shards
from shoptrail.models.sequence import SequenceModel, with_full_length

_VECTOR_BATCH_SIZE = 256
_BISECTION_STEPS = 10

register_pickle_by_value(__name__)


def _split_into_batches(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, len(vectors) // _VECTOR_BATCH_SIZE + 1)


def _normal_cdf(z: np.ndarray) -> np.ndarray:
    """Compute the standard normal CDF using Page's approximation (1977)."""
    return (1 + np.tanh(math.sqrt(2 / math.pi) * z * (1 + 0.044715 * z * z))) / 2


def _nearest_cell(vector_col: str, centroids: np.ndarray) -> Column:
    """Return the index of the centroid with the highest cosine similarity to each vector."""
    unit_centroids = centroids / np.maximum(
        np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12
    )

    @arrow_udf("bigint")
    def assign_cell(column: pa.Array) -> pa.Array:
        batches = _split_into_batches(matrix(column, unit_centroids.shape[1]))
        return pa.array(
            np.concatenate(
                [(batch @ unit_centroids.T).argmax(axis=1) for batch in batches]
            )
        )

    return assign_cell(vector_col)


@dataclass(frozen=True)
class CellStats:
    """Each cell's ID, size, mean embedding and standard deviation (pooled across dimensions)."""

    numbers: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    spreads: np.ndarray

    def _expected_hits(self, vectors: np.ndarray, top_n: np.ndarray) -> np.ndarray:
        """Estimate how many of each vector's ``top_n`` items fall in each cell."""
        score_means = vectors @ self.means.T
        score_stds = np.outer(np.linalg.norm(vectors, axis=1), self.spreads) + 1e-9

        def estimate_hits(threshold: np.ndarray) -> np.ndarray:
            return self.sizes * _normal_cdf(
                (score_means - threshold[:, None]) / score_stds
            )

        low = (score_means - 5 * score_stds).min(axis=1)
        high = (score_means + 5 * score_stds).max(axis=1)
        for _ in range(_BISECTION_STEPS):
            middle = (low + high) / 2
            has_enough = estimate_hits(middle).sum(axis=1) >= top_n
            low = np.where(has_enough, middle, low)
            high = np.where(has_enough, high, middle)
        return estimate_hits(low)

    def worth_probing(self, vector_col: str, top_n: Column, coverage: float) -> Column:
        """Select the fewest cells expected to hold ``coverage`` of a vector's ``top_n`` items."""

        def select_for_batch(vectors: np.ndarray, counts: np.ndarray) -> pa.Array:
            hits = self._expected_hits(vectors, counts)
            order = np.argsort(-hits, axis=1)
            hits = np.take_along_axis(hits, order, axis=1)
            probe_mask = hits.cumsum(axis=1) - hits <= coverage * hits.sum(
                axis=1, keepdims=True
            )
            return list_column(self.numbers[order[probe_mask]], probe_mask.sum(axis=1))

        @arrow_udf("array<bigint>")
        def select_cells(vectors: pa.Array, counts: pa.Array) -> pa.Array:
            vectors = matrix(vectors, self.means.shape[1])
            return pa.concat_arrays(
                list(
                    map(
                        select_for_batch,
                        _split_into_batches(vectors),
                        _split_into_batches(counts.to_numpy()),
                    )
                )
            )

        return select_cells(vector_col, top_n)


def _compute_cell_stats(items: DataFrame, width: int) -> CellStats:
    """Aggregate embedding statistics by ``cell``, collecting only one row per cell."""
    stats = items.groupBy("cell").agg(
        count("*").alias("size"),
        vector_sum("embedding", width).alias("total"),
        avg(squared_norm(col("embedding"))).alias("square"),
    )
    stats = stats.toArrow().sort_by("cell")
    sizes = stats["size"].to_numpy()
    means = matrix(stats["total"], width) / sizes[:, None]
    variances = (stats["square"].to_numpy() - (means**2).sum(axis=1)) / width
    return CellStats(
        stats["cell"].to_numpy(), sizes, means, np.sqrt(np.maximum(variances, 0))
    )


@dataclass(frozen=True)
class CellIndex:
    """IVF index of a model's items by ``cell``, sharded into about one tile of items per shard."""

    model: SequenceModel
    cells: CellStats
    items: DataFrame

    @classmethod
    def build(
        cls, model: SequenceModel, n_cells: int | None = None, iterations: int = 4
    ) -> "CellIndex":
        """Cluster the catalogue with spherical k-means and materialize each item with its cell.

        ``n_cells`` defaults to twice the square root of the catalogue size. Cell statistics are
        sent to every task: 18 MB for a billion items with 32-dimensional embeddings.
        """
        seeds = model.outputs.orderBy(xxhash64("aid")).limit(
            n_cells or 2 * math.isqrt(model.n_items)
        )
        centroids = matrix(seeds.toArrow()["embedding"], model.output_width)
        for _ in range(iterations - 1):
            items = model.outputs.withColumn(
                "cell", _nearest_cell("embedding", centroids)
            )
            centroids = _compute_cell_stats(items, model.output_width).means
        items = model.outputs.withColumn("cell", _nearest_cell("embedding", centroids))
        items = materialize(items, "item-cells")
        return cls(model, _compute_cell_stats(items, model.output_width), items)

    def with_probes(self, encoded: DataFrame, k: int, coverage: float) -> DataFrame:
        """Add the ``cells`` each session probes, over-fetching to allow for excluded seen items."""
        top_n = k + size(array_distinct("seen"))
        return encoded.withColumn(
            "cells", self.cells.worth_probing("vector", top_n, coverage)
        )

    def search(self, encoded: DataFrame, k: int, coverage: float) -> DataFrame:
        """Return the top ``k`` items in each session's probed cells, querying their shards once."""
        model = self.model
        n_shards = math.ceil(model.n_items / model.tile_items) or 1
        max_shard_size = np.bincount(
            self.cells.numbers % n_shards, self.cells.sizes, minlength=1
        ).max()
        parallelism = get_parallelism(encoded.sparkSession)
        probed_shards = array_distinct(transform("cells", lambda cell: cell % n_shards))
        return search_shards(
            self.with_probes(encoded, k, coverage).withColumn(
                "shard", explode(probed_shards)
            ),
            self.items.withColumn("shard", col("cell") % n_shards),
            Tiling.fitting(
                encoded.count(), max_shard_size, model.tile_items, parallelism
            ),
            k,
            model.output_width,
        )


def encode_for_search(histories: DataFrame, model: SequenceModel) -> DataFrame:
    """Encode each history and materialize the result as ``session, seen, lengths, vector``."""
    histories = histories.select("session", "aids", col("aids").alias("seen"))
    return materialize(model.encode(with_full_length(histories)), "session-vectors")


def approximate_top_k_items(
    histories: DataFrame, model: SequenceModel, k: int = 20, target_recall: float = 0.97
) -> DataFrame:
    """Return the approximate top ``k`` unseen items as ``session, rank, aid, score``.

    Scores are exact. A session whose probed cells contain fewer than ``k`` unseen items falls back
    to a search of the full catalogue.
    """
    encoded, index = run_concurrently(
        histories.sparkSession,
        lambda: encode_for_search(histories, model),
        lambda: CellIndex.build(model),
    )
    results = materialize(index.search(encoded, k, target_recall), "probed-items")
    complete_sessions = results.filter(col("rank") == k).select("session")
    fallback_queries = encoded.join(complete_sessions, "session", "left_anti")
    if n_fallback := fallback_queries.count():
        results = results.join(complete_sessions, "session", "left_semi").unionByName(
            model.search(fallback_queries, n_fallback, k)
        )
    return results.drop("length")
