"""Live monitoring job: per-minute funnel and bot detection queries, with progress logging."""

import logging
import threading
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    desc,
    expr,
    lit,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from shoptrail.execution import cached
from shoptrail.operators.monitoring import get_latest_rows
from shoptrail.operators.ordering import top_k, union_all
from shoptrail.sources.parquet import read_or_empty
from shoptrail.sources.versioned import BatchTable
from shoptrail.streaming.alerts import BOT_TRAFFIC, read_alerts, start_bot_alerts
from shoptrail.streaming.runtime import BatchHandler, QueryGroup, StreamHome
from shoptrail.streaming.windows import read_live_funnel, start_live_funnel

FUNNEL_QUERY_NAME = "Global-Stats-Query"
BOT_QUERY_NAME = "Anomaly-Detection-Query"

PROGRESS_TABLE = "spark_metrics"
PROGRESS_SCHEMA = (
    "query_id STRING, query_name STRING, batch_id BIGINT, input_rows BIGINT, "
    "input_rows_per_second DOUBLE, processed_rows_per_second DOUBLE, batch_duration_ms BIGINT, "
    "started_at TIMESTAMP"
)
INPUT_COUNTS_TABLE = "input_counts"

# Number of micro-batches per ``page`` partition of the progress table.
PAGE_BATCHES = 64

# Each query scans the topic once for its result and once to count it, and Spark reports both.
_SCANS = 2

_LAST_EVENT_SECONDS = 60

logger = logging.getLogger(__name__)


class ProgressLog(StreamingQueryListener):
    """Listener that appends a progress row for every micro-batch of the named queries.

    Rows that fail to write stay buffered and are retried on the next event. Write failures do not
    affect the queries.
    """

    def __init__(self, spark: SparkSession, path: str, query_names: Sequence[str]):
        self._spark = spark
        self._path = path
        self._query_names = query_names
        self._unwritten: list[dict] = []
        self._ended_runs: set[str] = set()
        self._run_ended = threading.Condition()

    def onQueryStarted(self, event) -> None:
        """Do nothing; there is no progress to log until a micro-batch has run."""

    def onQueryProgress(self, event) -> None:
        """Log the metrics of one micro-batch."""
        progress = event.progress
        if progress.name in self._query_names:
            self._unwritten.append(
                {
                    "query_id": str(progress.id),
                    "query_name": progress.name,
                    "batch_id": progress.batchId,
                    "input_rows": progress.numInputRows // _SCANS,
                    "input_rows_per_second": progress.inputRowsPerSecond / _SCANS,
                    "processed_rows_per_second": progress.processedRowsPerSecond
                    / _SCANS,
                    "batch_duration_ms": progress.batchDuration,
                    "started_at": datetime.fromisoformat(progress.timestamp),
                }
            )
            self._write()

    def onQueryTerminated(self, event) -> None:
        """Retry any buffered rows and mark the run as terminated."""
        self._write()
        with self._run_ended:
            self._ended_runs.add(str(event.runId))
            self._run_ended.notify_all()

    def wait_for(self, queries: Sequence[StreamingQuery]) -> None:
        """Block until the queries' termination events are handled or the wait times out."""
        run_ids = {str(query.runId) for query in queries}
        with self._run_ended:
            self._run_ended.wait_for(
                lambda: run_ids <= self._ended_runs, _LAST_EVENT_SECONDS
            )

    def _write(self) -> None:
        if not self._unwritten:
            return
        try:
            metrics = self._spark.createDataFrame(
                pa.Table.from_pylist(self._unwritten), PROGRESS_SCHEMA
            )
            metrics_with_page = metrics.withColumn(
                "page", expr(f"batch_id div {PAGE_BATCHES}")
            )
            metrics_with_page.coalesce(1).write.parquet(
                self._path, mode="append", partitionBy="page"
            )
            self._unwritten.clear()
        except Exception:
            logger.warning(
                "Could not log query progress to %s", self._path, exc_info=True
            )


def _input_counts_table(home: StreamHome, query_name: str) -> BatchTable:
    return home.table(f"{INPUT_COUNTS_TABLE}/query_name={query_name}")


@dataclass(frozen=True, kw_only=True)
class _InputCountingWorkspace(StreamHome):
    """Workspace whose queries persist their count of input ``messages`` with each micro-batch.

    Spark reports progress only after a commit, so stopping between the two would lose the count.
    """

    messages: DataFrame

    def start(
        self,
        name: str,
        stream: DataFrame,
        handle_batch: BatchHandler,
        output_mode: str = "append",
        title: str | None = None,
    ) -> StreamingQuery:
        counts_table = _input_counts_table(self, title or name)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            counted_at = current_timestamp().alias("counted_at")
            with cached(batch):
                counts_table.write(
                    batch.agg(count("is_input").alias("messages"), counted_at), batch_id
                )
                handle_batch(
                    batch.filter(col("is_input").isNull()).drop("is_input"), batch_id
                )

        input_markers = self.messages.select(lit(True).alias("is_input"))
        return super().start(
            name, union_all([stream, input_markers]), process_batch, output_mode, title
        )


class LiveMonitoring(QueryGroup):
    """Runs the funnel and bot detection queries on a message stream, with separate checkpoints."""

    def __init__(self, messages: DataFrame, home: StreamHome):
        self._streams = messages.sparkSession.streams
        self._progress = ProgressLog(
            messages.sparkSession,
            home.table(PROGRESS_TABLE).path,
            (FUNNEL_QUERY_NAME, BOT_QUERY_NAME),
        )
        self._streams.addListener(self._progress)
        self.queries: list[StreamingQuery] = []
        home = _InputCountingWorkspace(**vars(home), messages=messages)
        try:
            self.queries.append(
                start_live_funnel(messages, home, title=FUNNEL_QUERY_NAME)
            )
            self.queries.append(start_bot_alerts(messages, home, title=BOT_QUERY_NAME))
        except Exception:
            self.stop()
            raise

    def stop(self) -> None:
        """Stop both queries, wait for progress logging to finish and remove the listener."""
        super().stop()
        self._progress.wait_for(self.queries)
        self._streams.removeListener(self._progress)


def _join_progress_reports(counts: DataFrame, reports: DataFrame) -> DataFrame:
    join_keys = ["query_name", "batch_id"]
    overrides = {
        "batch_id": col("batch_id").cast("long"),
        "input_rows": col("messages"),
        "started_at": coalesce("started_at", "counted_at"),
    }
    latest_reports = top_k(reports, join_keys, [desc("started_at")], 1)
    return (
        counts.join(latest_reports, join_keys, "left")
        .withColumns(overrides)
        .select(reports.columns)
    )


def read_progress(spark: SparkSession, home: StreamHome) -> DataFrame:
    """Read metrics per query and micro-batch. Rates and duration are null for missing reports."""
    reports = read_or_empty(spark, home.table(PROGRESS_TABLE).path, PROGRESS_SCHEMA)
    return _join_progress_reports(
        spark.read.parquet(home.table(INPUT_COUNTS_TABLE).path), reports.drop("page")
    )


def recent_progress(
    spark: SparkSession, home: StreamHome, limit: int = 50
) -> DataFrame:
    """Return the latest rows of :func:`read_progress` for the dashboard's performance charts.

    Only each query's last ``limit`` input counts and the matching progress partitions are read,
    regardless of how long the job has run.
    """
    count_paths, partition_paths = [], set()
    for name in (FUNNEL_QUERY_NAME, BOT_QUERY_NAME):
        table = _input_counts_table(home, name)
        for batch_id in range(table.last_step(spark) + 1)[-limit:]:
            count_paths.append(table.folder(batch_id))
            partition_paths.add(
                f"{home.table(PROGRESS_TABLE).path}/page={batch_id // PAGE_BATCHES}"
            )
    counts = spark.read.option("basePath", home.table(INPUT_COUNTS_TABLE).path).parquet(
        *count_paths
    )
    reports = union_all(
        [
            read_or_empty(spark, path, PROGRESS_SCHEMA)
            for path in sorted(partition_paths)
        ]
    )
    order_by = ["started_at", "query_name", "batch_id"]
    return get_latest_rows(_join_progress_reports(counts, reports), order_by, limit)


def monitoring_summary(spark: SparkSession, home: StreamHome) -> DataFrame:
    """Return input and result row counts, batch count and total duration for each query."""
    results = {
        FUNNEL_QUERY_NAME: read_live_funnel(spark, home),
        BOT_QUERY_NAME: read_alerts(spark, home, BOT_TRAFFIC),
    }
    result_counts = [
        df.agg(lit(name).alias("query_name"), count("*").alias("result_rows"))
        for name, df in results.items()
    ]
    return (
        union_all([read_progress(spark, home), *result_counts])
        .groupBy("query_name")
        .agg(
            F.sum("input_rows").alias("input_rows"),
            F.sum("result_rows").alias("result_rows"),
            count("batch_id").alias("batches"),
            zeroifnull(F.sum("batch_duration_ms")).alias("total_duration_ms"),
        )
    )
