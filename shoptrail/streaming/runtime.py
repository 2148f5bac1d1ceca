"""Shared runtime for streaming jobs: storage layout and query lifecycle."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.clock import MINUTE_MS
from shoptrail.sources.database import Database
from shoptrail.sources.topics import FolderTopic, KafkaTopic, Topic
from shoptrail.sources.versioned import BatchTable, MergedTable, SnapshotTable

# How long state is retained for late messages after its window or visit has ended.
ALLOWED_LATENESS_MS = 2 * MINUTE_MS

BatchHandler = Callable[[DataFrame, int], object]

_POLL_SECONDS = 0.1


class QueryGroup:
    """Streaming queries that run as one job."""

    def __init__(self, queries: list[StreamingQuery]):
        self.queries = queries

    def awaitTermination(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others and raise."""
        try:
            while not all(
                [query.awaitTermination(_POLL_SECONDS) for query in self.queries]
            ):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class StreamHome:
    """Shared root directory for streaming jobs' tables, checkpoints and state.

    A job restarted in the same workspace resumes from its checkpoint. Writes are keyed by batch ID
    and idempotent, so a replayed micro-batch produces no duplicate rows.

    With a trigger ``interval`` such as ``"1 minute"``, jobs run until stopped; without one, they
    process the available input and terminate. They publish to Kafka if ``kafka_servers`` is set,
    and otherwise to directories in the workspace. If ``database`` is set, the per-minute funnel and
    alerts are also written there for dashboards; the row with the highest ``batch_id`` is current.
    """

    folder: str
    interval: str | None = None
    kafka_servers: str | None = None
    database: Database | None = None

    def table(self, name: str) -> BatchTable:
        """Return the named output table."""
        return BatchTable(f"{self.folder}/{name}")

    def upserts(self, name: str, *keys: str) -> MergedTable:
        """Return an output table that upserts each micro-batch by ``keys``."""
        return MergedTable.upserted(f"{self.folder}/{name}", *keys)

    def state(self, name: str) -> SnapshotTable:
        """Return a snapshot table that persists state between micro-batches."""
        return SnapshotTable(f"{self.folder}/state/{name}")

    def topic(self, name: str) -> Topic:
        """Return a Kafka topic if Kafka is configured, otherwise a file-backed topic."""
        if self.kafka_servers:
            return KafkaTopic(self.kafka_servers, name)
        return FolderTopic(f"{self.folder}/topics/{name}")

    def mirror(self, batch: DataFrame, table: str, batch_id: int) -> None:
        """Append a micro-batch's stored rows to the database, if one is configured."""
        if self.database is not None:
            self.database.append_batch(batch, table, batch_id)

    def start(
        self,
        name: str,
        stream: DataFrame,
        handle_batch: BatchHandler,
        output_mode: str = "append",
        title: str | None = None,
    ) -> StreamingQuery:
        """Start a query that calls ``handle_batch`` for each micro-batch.

        ``name`` identifies the checkpoint and is also the query name unless ``title`` is set.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.queryName(title or name)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .trigger(**trigger)
            .foreachBatch(handle_batch)
            .start()
        )
