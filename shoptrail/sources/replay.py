"""Backfills: replay a stored log through a streaming or incremental job in arrival order."""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, to_timestamp, unix_micros

from shoptrail.execution import run_concurrently, new_scratch_path
from shoptrail.sources.folders import glob_paths, set_modification_time

BATCH_ROWS_CONF_KEY = "spark.shoptrail.replay.batchRows"
DEFAULT_BATCH_ROWS_PER_CORE = 250_000

END_OF_TIME = "9999-01-01T00:00:00Z"


class StreamingJobHandle(Protocol):
    """A streaming query or query group that terminates after processing all available data."""

    def awaitTermination(self) -> object:
        """Block until the job terminates, raising an exception if it failed."""


@dataclass(frozen=True)
class StoredLog:
    """A Parquet table of messages or requests with an arrival-time column.

    The first column is the id used to break timestamp ties. If ``closed`` is set, the replay ends
    with an empty sentinel message at ``END_OF_TIME`` to signal the end of the stream.
    """

    path: str
    schema: str
    time_column: str
    closed: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the log as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path)

    def stream(self, spark: SparkSession, batch_rows: int) -> DataFrame:
        """Stream the log in arrival order, in micro-batches of about ``batch_rows`` rows."""
        return self.stream_in(spark, _count_batches(spark, [self], batch_rows))

    def stream_in(self, spark: SparkSession, num_batches: int) -> DataFrame:
        """Stream the log in arrival order, in ``num_batches`` micro-batches of similar size.

        The source files are unordered, so the log is range-partitioned once into one file per core
        per micro-batch. Spark picks up files by modification time, so those are set in range order.
        """
        df = self.read(spark)
        num_cores = spark.sparkContext.defaultParallelism
        if self.closed:
            sentinel = spark.range(1, numPartitions=1).select(
                to_timestamp(lit(END_OF_TIME))
            )
            df = df.unionByName(
                sentinel.toDF(self.time_column), allowMissingColumns=True
            )
        staging_dir = new_scratch_path(spark, "replay")
        partitioned = df.repartitionByRange(
            num_batches * num_cores, self.time_column, df.columns[0]
        )
        partitioned.write.option("maxRecordsPerFile", 0).parquet(staging_dir)
        for file in glob_paths(spark, f"{staging_dir}/part-*"):
            set_modification_time(
                spark, file, 1000 * (1 + int(re.findall(r"/part-(\d+)", file)[-1]))
            )
        return (
            spark.readStream.schema(self.schema)
            .option("maxFilesPerTrigger", num_cores)
            .parquet(staging_dir)
        )


def _count_batches(
    spark: SparkSession, logs: Sequence[StoredLog], batch_rows: int
) -> int:
    return math.ceil(max(log.read(spark).count() for log in logs) / batch_rows) or 1


def replay(
    spark: SparkSession,
    logs: Sequence[StoredLog],
    start_job: Callable[..., StreamingJobHandle],
) -> None:
    """Replay full logs through one streaming job run. ``start_job`` receives one stream per log.

    ``spark.shoptrail.replay.batchRows`` sets the micro-batch size for the largest log. The other
    logs are split into the same number of micro-batches. Otherwise a small log would run far ahead,
    and a job that joins the logs would have to buffer most of it across every micro-batch.
    """
    default_batch_rows = (
        DEFAULT_BATCH_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    batch_rows = int(spark.conf.get(BATCH_ROWS_CONF_KEY, str(default_batch_rows)))
    num_batches = _count_batches(spark, logs, batch_rows)
    streams = run_concurrently(
        spark, *(partial(log.stream_in, spark, num_batches) for log in logs)
    )
    start_job(*streams).awaitTermination()


def split_into_loads(
    log: DataFrame, time_column: str, num_loads: int
) -> list[DataFrame]:
    """Split a log into consecutive time ranges with roughly equal row counts."""
    timestamp = col(time_column)
    boundaries = [
        timestamp_micros(lit(micros))
        for micros in _time_boundaries(log, time_column, num_loads)
    ]
    if not boundaries:
        return [log]
    middle_loads = [
        log.filter((timestamp >= start) & (timestamp < end))
        for start, end in pairwise(boundaries)
    ]
    return [
        log.filter(timestamp < boundaries[0]),
        *middle_loads,
        log.filter(timestamp >= boundaries[-1]),
    ]


def _time_boundaries(df: DataFrame, time_column: str, num_ranges: int) -> list[int]:
    micros = df.select(unix_micros(time_column).alias("micros"))
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    return sorted(
        {
            int(quantile)
            for quantile in micros.approxQuantile(
                "micros", probabilities, 0.1 / num_ranges
            )
        }
    )
