"""Cache a catalogue that is too large to broadcast, for reuse across streaming searches."""

import math
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame

from shoptrail.execution import repartition_by_tile, get_parallelism
from shoptrail.models.search import Tiling

# Repartition the cached tiles if they have at least this many times the blocks a search needs.
_OVERSIZE_FACTOR = 4


def _cache_eagerly(df: DataFrame) -> DataFrame:
    """Cache ``df`` eagerly, since Spark only uses a cache's partitioning once it is materialized."""
    df.persist().count()
    return df


class CachedCatalogue:
    """Caches the items in two layouts so that a micro-batch shuffles only its own sessions.

    Both retain their lineage, so partitions on a lost executor are recomputed. They are built on
    first use and stay cached for the lifetime of the application.
    """

    def __init__(self, items: DataFrame):
        self._items = items
        self._tiling: Tiling | None = None
        self._tiles: DataFrame | None = None

    @cached_property
    def by_aid(self) -> DataFrame:
        """Cached ``aid, embedding`` rows, partitioned and sorted by the join key ``aid``."""
        embeddings = self._items.select("aid", "embedding")
        n_partitions = get_parallelism(embeddings.sparkSession)
        return _cache_eagerly(
            embeddings.repartition(n_partitions, "aid").sortWithinPartitions("aid")
        )

    def tiling(
        self, outputs: DataFrame, requested: Tiling, n_partitions: int
    ) -> Tiling:
        """Return a tiling with at least the requested blocks, caching its tiles of ``outputs``.

        Searches hit the cache through Spark's plan matching. The block count is rounded up to a
        power of two so that normal traffic fluctuations do not trigger a repartition.
        """
        if self._tiling is not None:
            if (
                requested.blocks
                <= self._tiling.blocks
                < _OVERSIZE_FACTOR * requested.blocks
            ):
                return self._tiling
            self._tiles.unpersist()
        tiling = replace(requested, blocks=2 ** math.ceil(math.log2(requested.blocks)))
        self._tiling, self._tiles = tiling, _cache_eagerly(
            repartition_by_tile(tiling.of_items(outputs), n_partitions)
        )
        return tiling
