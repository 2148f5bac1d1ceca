"""Versioned Parquet tables for jobs that run in numbered steps: micro-batches or incremental loads.

Each step writes only to directories determined by its step number. Retrying a failed step
overwrites its partial output and never modifies the previous step's output.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    desc,
    lit,
    rank,
)

from shoptrail.sources.folders import glob_paths
from shoptrail.sources.parquet import read_or_empty, replace_table

# Number of steps between compactions of a MergedTable's deltas into its base snapshot.
FOLD_EVERY = 16


def latest_revisions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with the highest ``batch_id`` for each key."""
    recency_rank = rank().over(Window.partitionBy(*keys).orderBy(desc("batch_id")))
    return (
        rows.withColumn("age", recency_rank)
        .filter(col("age") == 1)
        .drop("age", "batch_id")
    )


@dataclass(frozen=True)
class BatchTable:
    """A table with one ``batch_id`` partition per step."""

    path: str

    def folder(self, batch_id: int) -> str:
        """Return the partition directory for a batch."""
        return f"{self.path}/batch_id={batch_id}"

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite a batch's partition and read it back."""
        return replace_table(rows, self.folder(batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all partitions as a single log, without the ``batch_id`` column."""
        return spark.read.parquet(self.path).drop("batch_id")

    def last_step(self, spark: SparkSession) -> int:
        """Return the last committed step, or -1 if none. Steps must be consecutive from 0."""

        def is_committed(step: int) -> bool:
            return bool(glob_paths(spark, f"{self.folder(step)}/_SUCCESS"))

        low, high = -1, 0
        while is_committed(high):
            low, high = high, 2 * high + 1
        return low + bisect_left(
            range(low + 1, high), True, key=lambda n: not is_committed(n)
        )


@dataclass(frozen=True)
class SnapshotTable:
    """A table rebuilt from its previous snapshot each step, alternating between two directories."""

    path: str

    def write(self, rows: DataFrame, version: int) -> DataFrame:
        """Write a snapshot version and read it back."""
        return replace_table(rows, self._folder(version))

    def read(self, spark: SparkSession, version: int) -> DataFrame:
        """Read a snapshot version. Only the latest two versions are retained."""
        return spark.read.parquet(self._folder(version))

    def before(self, spark: SparkSession, version: int) -> DataFrame | None:
        """Return the snapshot preceding ``version``, or ``None`` for the first version."""
        return self.read(spark, version - 1) if version > 0 else None

    def _folder(self, version: int) -> str:
        return f"{self.path}/{'odd' if version % 2 else 'even'}"


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table stored as a base snapshot plus one delta per step.

    ``merge`` combines rows from multiple steps, tagged by ``batch_id``, into the table's contents.
    A read scans the base and at most ``FOLD_EVERY`` deltas, regardless of the number of steps.
    """

    path: str
    merge: Callable[[DataFrame], DataFrame]

    @classmethod
    def upserted(cls, path: str, *keys: str) -> "MergedTable":
        """Create an upsert table: each step's rows replace all earlier rows with the same key."""
        return cls(path, partial(latest_revisions, keys=keys))

    def write(self, changes: DataFrame, step: int) -> DataFrame:
        """Write a step's changes and read them back, compacting every ``FOLD_EVERY`` steps."""
        if step > 0 and step % FOLD_EVERY == 0:
            self._bases.write(
                self.read(changes.sparkSession, step - 1), step // FOLD_EVERY
            )
        return BatchTable(self.path).write(changes, step)

    def unmerged(self, spark: SparkSession, up_to: int) -> DataFrame:
        """Return base and delta rows as of a step, so callers can filter by key before merging."""
        first_step = up_to - up_to % FOLD_EVERY
        delta_dirs = map(BatchTable(self.path).folder, range(first_step, up_to + 1))
        changes = spark.read.option("basePath", self.path).parquet(*delta_dirs)
        if first_step == 0:
            return changes
        base = self._bases.read(spark, first_step // FOLD_EVERY)
        return changes.unionByName(base.withColumn("batch_id", lit(first_step - 1)))

    def read(self, spark: SparkSession, up_to: int | None = None) -> DataFrame:
        """Read the merged table as of step ``up_to``, defaulting to the last committed step."""
        return self.merge(
            self.unmerged(spark, self.last_step(spark) if up_to is None else up_to)
        )

    def last_step(self, spark: SparkSession) -> int:
        """Return the last committed step, or -1 if none."""
        return BatchTable(self.path).last_step(spark)

    @property
    def _bases(self) -> SnapshotTable:
        """The base snapshot table.

        Spark ignores underscore-prefixed directories, so the parent path still reads as a log.
        """
        return SnapshotTable(f"{self.path}/_base")


@dataclass(frozen=True)
class LoadLedger:
    """The commit log of an incremental job. A load is committed once it is recorded here."""

    spark: SparkSession
    path: str

    def next_version(self, load_id: str) -> int | None:
        """Return the version a load should write, or ``None`` if it has already been applied."""
        num_loads, already_applied = (
            self._entries().agg(count("*"), count_if(col("load_id") == load_id)).first()
        )
        return None if already_applied else num_loads

    def current_version(self) -> int:
        """Return the version written by the last committed load."""
        num_loads = self._entries().count()
        if num_loads == 0:
            raise ValueError(f"No load has been finished in {self.path}")
        return num_loads - 1

    def record(self, load_id: str, version: int) -> None:
        """Commit a load after all of its tables have been written."""
        entry = self.spark.range(1, numPartitions=1).select(
            lit(load_id).alias("load_id"),
            lit(version).cast("long").alias("version"),
            current_timestamp().alias("applied_at"),
        )
        entry.write.parquet(self.path, mode="append")

    def _entries(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, "load_id STRING, version BIGINT")
