"""Tables that are bootstrapped from historical data and updated incrementally from the event log.

Each load has a caller-supplied ID. A load is committed once its ID is in the table's ledger, which
is written last: an interrupted load can simply be rerun, and a committed load is skipped.
Only one load may run on a table at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from shoptrail.execution import (
    narrow_rows,
    run_concurrently,
    repartition_small_scan,
    get_parallelism,
)
from shoptrail.operators import covisitation
from shoptrail.operators.edge_blocks import (
    build_edge_lists,
    get_top_edge_candidates,
    merge_edge_lists,
)
from shoptrail.operators.events import (
    filter_types,
    flatten_events,
    normalize_event_log,
    nest_sessions,
    get_session_tail,
)
from shoptrail.operators.funnels import conversion_rates
from shoptrail.operators.ordering import union_all
from shoptrail.operators.popularity import item_totals
from shoptrail.schemas import BUY_TYPES, EVENT_TYPES
from shoptrail.sources.parquet import read_event_log, read_sessions, replace_tables
from shoptrail.sources.versioned import LoadLedger, MergedTable, SnapshotTable

HISTORY_LOAD = "history"

_TOTAL_COLUMNS = [f"total_{event_type}" for event_type in EVENT_TYPES]


class ItemStats:
    """The ``stats_items`` table: clicks, carts, orders and conversion rates per item."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self._table = SnapshotTable(f"{base_path}/stats_items")
        self._ledger = LoadLedger(spark, f"{base_path}/stats_items/loads")

    def add_history(self, sessions: DataFrame) -> None:
        """Add the event counts from the nested historical sessions."""
        self._merge(flatten_events(sessions, ["aid", "type"]), HISTORY_LOAD)

    def add_load(self, event_log: DataFrame, load_id: str) -> None:
        """Upsert item statistics from one incremental load of the event log."""
        self._merge(normalize_event_log(event_log), load_id)

    def read(self) -> DataFrame:
        """Read the latest committed snapshot, including each row's last update time."""
        return self._table.read(self._spark, self._ledger.current_version())

    def _merge(self, events: DataFrame, load_id: str) -> None:
        version = self._ledger.next_version(load_id)
        if version is None:
            return
        totals = item_totals(events).withColumn("last_updated", current_timestamp())
        previous_snapshot = self._table.before(self._spark, version)
        if previous_snapshot is not None:
            totals = (
                totals.union(previous_snapshot.select(totals.columns))
                .groupBy("aid")
                .agg(
                    *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
                    F.max("last_updated").alias("last_updated"),
                )
            )
        self._table.write(
            totals.withColumns(conversion_rates(*_TOTAL_COLUMNS)), version
        )
        self._ledger.record(load_id, version)


def _carts_orders_pairs(sessions: DataFrame) -> DataFrame:
    return covisitation.covisit_pairs(sessions).withColumn(
        "weight", covisitation.type_weight()
    )


def _buy2buy_pairs(sessions: DataFrame) -> DataFrame:
    return covisitation.buy_pairs(sessions).withColumn("weight", lit(1))


def _to_signed_sessions(tails: DataFrame, sign: int) -> DataFrame:
    """Nest session tails and mark their pairs to be added (1) or subtracted (-1)."""
    by_session = tails.repartition(get_parallelism(tails.sparkSession), "session")
    return nest_sessions(by_session).withColumn("sign", lit(sign))


def _sum_edge_weights(pairs: DataFrame) -> DataFrame:
    return build_edge_lists(pairs.select(*covisitation.EDGE_COLUMNS))


def _merge_weight_deltas(changes: DataFrame) -> DataFrame:
    return merge_edge_lists(changes.drop("batch_id"))


def _rank_neighbours(changes: DataFrame) -> DataFrame:
    """Return each item's top neighbours, ranked by the sum of their weight deltas."""
    k = covisitation.BUY_NEIGHBOURS
    candidates = get_top_edge_candidates(changes.drop("batch_id"), k)
    return covisitation.get_top_neighbours(candidates.filter(col("weight") != 0), k)


@dataclass(frozen=True)
class _IncrementalMatrix:
    """A co-visitation matrix and the two state tables needed to refresh it incrementally.

    An edge outside the top 15 can enter it later, so the weights of all edges are stored, as a
    few lists per item. A new event can evict an old one from its session's tail, so the tails are
    stored too.
    """

    folder: str
    weighted_pairs: Callable[[DataFrame], DataFrame]
    types: Sequence[str] | None = None

    @property
    def matrix(self) -> SnapshotTable:
        return SnapshotTable(f"{self.folder}/matrix")

    @property
    def changes(self) -> MergedTable:
        return MergedTable(f"{self.folder}/weight_lists", _merge_weight_deltas)

    @property
    def tails(self) -> MergedTable:
        return MergedTable.upserted(f"{self.folder}/session_tails", "session")

    def build(self, sessions: DataFrame) -> None:
        weights = self.changes.write(
            _sum_edge_weights(self.weighted_pairs(sessions)), 0
        )
        self.matrix.write(_rank_neighbours(weights), 0)

    def refresh(self, events: DataFrame, version: int) -> None:
        """Recompute the pairs for the sessions in this load and re-rank the affected items."""
        events = filter_types(events, self.types) if self.types else events
        old_tails = events.limit(0)
        num_prior_loads = version - 1
        if num_prior_loads:
            old_tails = self._tails_of(
                events.select("session").distinct(), num_prior_loads - 1
            )
        new_tails = get_session_tail(events.unionByName(old_tails)).drop("recency")
        new_tails = self.tails.write(new_tails, num_prior_loads)

        signed = union_all(
            [_to_signed_sessions(new_tails, 1), _to_signed_sessions(old_tails, -1)]
        )
        pairs = self.weighted_pairs(signed).withColumn(
            "weight", col("weight") * col("sign")
        )
        self._rank_again(self.changes.write(_sum_edge_weights(pairs), version), version)

    def _tails_of(self, sessions: DataFrame, batch_id: int) -> DataFrame:
        """Read the sessions' tails. With sequential IDs, the range filter prunes older sessions."""
        in_range = col("session").between(
            *sessions.agg(F.min("session"), F.max("session")).first()
        )
        stored_tails = self.tails.unmerged(sessions.sparkSession, batch_id).filter(
            in_range
        )
        return self.tails.merge(stored_tails.join(sessions, "session", "left_semi"))

    def _rank_again(self, weight_deltas: DataFrame, version: int) -> None:
        spark = weight_deltas.sparkSession
        affected = weight_deltas.select("aid1").distinct()
        ranked = _rank_neighbours(
            self.changes.unmerged(spark, version).join(affected, "aid1", "left_semi")
        )
        unaffected = self.matrix.read(spark, version - 1).join(
            affected, "aid1", "left_anti"
        )
        self.matrix.write(unaffected.unionByName(ranked), version)


class PurchaseMatrices:
    """Incrementally maintained carts-orders and buy2buy matrices, always equal to a full rebuild.

    Pairs are generated only for the sessions in a load. Historical sessions are treated as distinct
    from event log sessions, even when their IDs match.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self._ledger = LoadLedger(spark, f"{base_path}/matrix_loads")
        self._matrices = {
            "carts_orders": _IncrementalMatrix(
                f"{base_path}/carts_orders", _carts_orders_pairs
            ),
            "buy2buy": _IncrementalMatrix(
                f"{base_path}/buy2buy", _buy2buy_pairs, BUY_TYPES
            ),
        }

    def add_history(self, sessions: DataFrame) -> None:
        """Build the initial matrices from nested historical sessions. Must run before any load."""
        if self._ledger.next_version(HISTORY_LOAD) is not None:
            tasks = (
                partial(matrix.build, sessions) for matrix in self._matrices.values()
            )
            with narrow_rows(self._spark):
                run_concurrently(self._spark, *tasks)
            self._ledger.record(HISTORY_LOAD, 0)

    def add_load(self, event_log: DataFrame, load_id: str) -> None:
        """Merge one incremental load of the event log. Sessions may span loads."""
        version = self._ledger.next_version(load_id)
        if version == 0:
            raise ValueError("The history must be added before the first load")
        if version is not None:
            events = normalize_event_log(event_log)
            tasks = (
                partial(matrix.refresh, events, version)
                for matrix in self._matrices.values()
            )
            with narrow_rows(self._spark):
                run_concurrently(self._spark, *tasks)
            self._ledger.record(load_id, version)

    def read(self) -> dict[str, DataFrame]:
        """Read the latest committed snapshot of both matrices, keyed by name."""
        version = self._ledger.current_version()
        return {
            name: incremental_matrix.matrix.read(self._spark, version)
            for name, incremental_matrix in self._matrices.items()
        }


def update_item_stats(
    spark: SparkSession, history: str, load: str, load_id: str, output: str
) -> DataFrame:
    """Merge an event log load into ``stats_items``, bootstrapping from history on the first run."""
    stats = ItemStats(spark, output)
    stats.add_history(read_sessions(spark, history))
    stats.add_load(read_event_log(spark, load), load_id)
    return stats.read()


def refresh_matrices(
    spark: SparkSession, history: str, load: str, load_id: str, output: str
) -> DataFrame:
    """Merge an event log load into the purchase matrices, building them on the first run.

    The result overwrites both datasets in the directory that recommenders load matrices from.
    """
    matrices = PurchaseMatrices(spark, f"{output}/refresh")
    matrices.add_history(repartition_small_scan(read_sessions(spark, history)))
    matrices.add_load(read_event_log(spark, load), load_id)
    return covisitation.stack_matrices(replace_tables(matrices.read(), output))
