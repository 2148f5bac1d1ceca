"""Helpers for materialization, caching, partitioning and concurrent execution."""

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Size limit checked before broadcasting item embeddings.
BROADCAST_BYTES = 128 * 2**20

ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_ARROW_BATCH_BYTES = str(2**31 - 1)

# Per SparkSession: the number of active ``narrow_rows`` contexts and the config value to restore.
_arrow_limit_overrides: dict[SparkSession, tuple[int, str | None]] = {}
_arrow_limit_lock = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under the shared folder that ``spark.checkpoint.dir`` names.

    Paths are grouped by application id, so a retention rule can expire finished applications.
    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/shoptrail/{sc.applicationId}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared scratch directory and read it back.

    This truncates lineage, and the result survives executor loss. It also has accurate size
    statistics and no fixed partitioning, so a join can broadcast it when it is small and split the
    other side's skewed keys otherwise. Neither holds for the direct output of an aggregation.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context, preserving its lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def narrow_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily lift the Arrow batch byte limit so batches are limited by row count only.

    With a byte limit, Spark recomputes the batch size after every row, which costs several times
    as much as sending a narrow numeric row. The config is restored when the last context exits.
    """
    with _arrow_limit_lock:
        ref_count, original_limit = _arrow_limit_overrides.get(spark) or (
            0,
            spark.conf.get(ARROW_BYTES_SETTING, None),
        )
        spark.conf.set(ARROW_BYTES_SETTING, _MAX_ARROW_BATCH_BYTES)
        _arrow_limit_overrides[spark] = ref_count + 1, original_limit
    try:
        yield
    finally:
        with _arrow_limit_lock:
            ref_count, original_limit = _arrow_limit_overrides.pop(spark)
            if ref_count > 1:
                _arrow_limit_overrides[spark] = ref_count - 1, original_limit
            elif original_limit is None:
                spark.conf.unset(ARROW_BYTES_SETTING)
            else:
                spark.conf.set(ARROW_BYTES_SETTING, original_limit)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions to use for a CPU-bound stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores to parallelize costly per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def repartition_by_tile(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Assign tiles to partitions round-robin. Tiles are few and costly, so hashing risks skew."""
    return rows.repartitionById(num_partitions, "tile")


def cogroup_tiles(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``tile``, a zero-based INT column, and apply ``func`` per tile."""
    num_partitions = get_parallelism(left.sparkSession)
    left, right = (
        repartition_by_tile(df, num_partitions).groupBy("tile") for df in (left, right)
    )
    return left.cogroup(right).applyInArrow(
        lambda left_table, right_table: func(left_table, right_table), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
