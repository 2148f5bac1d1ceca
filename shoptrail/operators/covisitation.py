"""Item-to-item co-visitation matrices.

Pairs are generated within each session's row, using only its latest 30 events. A session therefore
yields at most 870 pairs regardless of length, and the first shuffle carries partial edge sums.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, fields
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode_outer,
    get,
    lit,
    rint,
    struct,
    transform,
    try_subtract,
    when,
    xxhash64,
)

from shoptrail.execution import materialize, narrow_rows, run_concurrently
from shoptrail.functions import wide
from shoptrail.functions.clock import DAY_MS
from shoptrail.functions.lists import complete_events, sort_by_time, filter_by_types
from shoptrail.operators.edge_blocks import get_top_ranked_edges
from shoptrail.operators.events import TAIL_EVENTS, get_time_bounds
from shoptrail.operators.ordering import top_k, union_all
from shoptrail.schemas import BUY_TYPES, CARTS, CLICKS, ORDERS
from shoptrail.sources.folders import glob_paths
from shoptrail.sources.parquet import replace_tables

VISIT_WINDOW_MS = DAY_MS
BUY_WINDOW_MS = 14 * DAY_MS

# Pair weights for the carts-orders matrix, keyed by the type of the second event.
TYPE_WEIGHTS = {CLICKS: 1, CARTS: 6, ORDERS: 3}

# Extra weight for a pair at the end of the time range, on top of the base weight of 1 at its start.
RECENCY_BONUS = 3

CLICK_NEIGHBOURS = 20
BUY_NEIGHBOURS = 15

EDGE_COLUMNS = ("aid1", "aid2", "weight")

# Sidecar dataset for the clicks matrix, containing the same edges with unrounded weights.
EXACT_CLICKS = "clicks_exact"

logger = logging.getLogger(__name__)


def truncate_sessions(
    sessions: DataFrame, n: int = TAIL_EVENTS, types: Sequence[str] | None = None
) -> DataFrame:
    """Keep each session's latest ``n`` complete events, filtering by ``types`` first if given."""
    events = complete_events(filter_by_types("events", types) if types else "events")
    return sessions.withColumn(
        "events", F.slice(sort_by_time(events, newest_first=True), 1, n)
    )


def _is_covisit(x: Column, y: Column, window_ms: int) -> Column:
    gap_ms = try_subtract(x["ts"], y["ts"])
    return (x["aid"] != y["aid"]) & (gap_ms > -window_ms) & (gap_ms < window_ms)


def generate_event_pairs(session_tails: DataFrame, window_ms: int) -> DataFrame:
    """Generate each session's ordered event pairs on different items less than ``window_ms`` apart.

    ``events`` is replaced by ``aid1, aid2, ts1, type2``; other columns are preserved.
    """
    passthrough_cols = [name for name in session_tails.columns if name != "events"]
    # explode_outer prevents Spark from evaluating the session tail again for an emptiness check.
    exploded = session_tails.withColumn("x", explode_outer("events"))
    return (
        exploded.select(*passthrough_cols, "x", explode_outer("events").alias("y"))
        .filter(_is_covisit(col("x"), col("y"), window_ms))
        .select(
            *passthrough_cols,
            col("x.aid").alias("aid1"),
            col("y.aid").alias("aid2"),
            col("x.ts").alias("ts1"),
            col("y.type").alias("type2"),
        )
    )


def covisit_pairs(
    sessions: DataFrame, max_events: int = TAIL_EVENTS, window_ms: int = VISIT_WINDOW_MS
) -> DataFrame:
    """Generate pairs from events of any type. Duplicates are kept because each adds weight."""
    return generate_event_pairs(truncate_sessions(sessions, max_events), window_ms)


def buy_pairs(
    sessions: DataFrame, max_events: int = TAIL_EVENTS, window_ms: int = BUY_WINDOW_MS
) -> DataFrame:
    """Generate each session's distinct pairs of carted or ordered items.

    Clicks do not count toward ``max_events``. Pairs are deduplicated per item on primitive ids,
    because Spark needs a quadratic number of comparisons to deduplicate an array of structs.
    """
    session_tails = truncate_sessions(sessions, max_events, BUY_TYPES)
    passthrough_cols = [name for name in session_tails.columns if name != "events"]

    def get_item_events(aid: Column) -> Column:
        return F.filter("events", lambda x: x["aid"] == aid)

    def is_neighbour(y: Column) -> Column:
        return exists("own", lambda x: _is_covisit(x, y, window_ms))

    item_events = explode_outer(
        transform(array_distinct("events.aid"), get_item_events)
    )
    neighbours = explode_outer(array_distinct(F.filter("events", is_neighbour)["aid"]))
    return (
        session_tails.withColumn("own", item_events)
        .select(
            *passthrough_cols,
            get("own", 0)["aid"].alias("aid1"),
            neighbours.alias("aid2"),
        )
        .dropna(subset="aid2")
    )


def get_top_neighbours(
    edges: DataFrame, k: int, by: Sequence[str] = ("weight",)
) -> DataFrame:
    """Return the top ``k`` edges by weight per ``aid1``, breaking ties by descending ``aid2``."""
    return top_k(edges, ["aid1"], [desc(name) for name in (*by, "aid2")], k).drop(
        "rank"
    )


def type_weight() -> Column:
    """Return a pair's carts-orders weight, or null if its second event has an unknown type."""
    weights = (
        when(col("type2") == event_type, weight)
        for event_type, weight in TYPE_WEIGHTS.items()
    )
    return coalesce(*weights)


def build_carts_orders_matrix(pairs: DataFrame, k: int = BUY_NEIGHBOURS) -> DataFrame:
    """Return each item's top ``k`` co-visited items, weighted toward carts and orders."""
    weighted = pairs.withColumn("weight", type_weight()).dropna(subset="weight")
    return get_top_neighbours(
        weighted.groupBy("aid1", "aid2").agg(F.sum("weight").alias("weight")), k
    )


def build_buy2buy_matrix(pairs: DataFrame, k: int = BUY_NEIGHBOURS) -> DataFrame:
    """Return each item's top ``k`` neighbours by session count, from :func:`buy_pairs`."""
    return get_top_neighbours(
        pairs.groupBy("aid1", "aid2").agg(count("*").alias("weight")), k
    )


def _exact_weight_struct(high: Column, low: Column, divisor: int) -> Column:
    divisor_col = lit(float(divisor)).alias("divisor")
    return struct(high.alias("high"), low.alias("low"), divisor_col)


@dataclass(frozen=True)
class _RecencyWeighting:
    """Pair weights that increase linearly from 1 at the start of the time range to 4 at its end.

    Floating-point sums would make tie-breaking depend on row order, so weights are scaled by the
    length of the time range and summed as wide integers.
    """

    first_ts: int
    last_ts: int

    @property
    def span(self) -> int:
        return max(self.last_ts - self.first_ts, 1)

    def of_pair(self) -> list[Column]:
        ts_parts = wide.split(col("ts1"))
        offset_parts = wide.split_constant(self.span - RECENCY_BONUS * self.first_ts)
        return [
            ts * RECENCY_BONUS + offset for ts, offset in zip(ts_parts, offset_parts)
        ]

    def sums(self) -> list[Column]:
        high, low = wide.total(*self.of_pair())
        return [high.alias("high"), low.alias("low")]

    def matrix(self, edges: DataFrame) -> DataFrame:
        weight = wide.to_double(col("high"), col("low")) / float(self.span)
        exact_weight = _exact_weight_struct(col("high"), col("low"), self.span)
        return edges.select(
            "aid1", "aid2", weight.alias("weight"), exact_weight.alias("exact")
        )


def build_clicks_matrix(
    pairs: DataFrame, first_ts: int, last_ts: int, k: int = CLICK_NEIGHBOURS
) -> DataFrame:
    """Return each item's top ``k`` co-visited items, weighted by recency.

    ``weight`` is rounded; the ``exact`` column lets recommenders rank without rounding error.
    """
    recency = _RecencyWeighting(first_ts, last_ts)
    edges = pairs.groupBy("aid1", "aid2").agg(*recency.sums())
    return recency.matrix(get_top_neighbours(edges, k, by=["high", "low"]))


def with_exact_weights(clicks: DataFrame) -> DataFrame:
    """Add ``exact`` to a clicks matrix that lacks it, using ``weight`` to nine decimal places."""
    if "exact" in clicks.columns:
        return clicks
    divisor = 10**9
    high, low = wide.split(rint(col("weight") * divisor).cast("long"))
    return clicks.withColumn("exact", _exact_weight_struct(high, low, divisor))


def stack_matrices(matrices: dict[str, DataFrame]) -> DataFrame:
    """Union the matrices into one DataFrame of ``matrix, aid1, aid2, weight``."""
    return union_all(
        [
            df.select(lit(name).alias("matrix"), *EDGE_COLUMNS)
            for name, df in matrices.items()
        ]
    )


def _read_matrix(spark: SparkSession, path: str) -> tuple[DataFrame | None, int | None]:
    """Return a stored matrix and its edge checksum, or ``(None, None)`` if absent or unreadable."""
    if not glob_paths(spark, path):
        return None, None
    try:
        edges = spark.read.parquet(path)
        return edges, edges.agg(bit_xor(xxhash64(*EDGE_COLUMNS))).first()[0] or 0
    except (PySparkException, Py4JJavaError):
        logger.warning(
            "Could not read the matrix %s; going on without it", path, exc_info=True
        )
        return None, None


@dataclass(frozen=True)
class Matrices:
    """The three matrices used by the recommenders. A matrix set to ``None`` is ignored."""

    clicks: DataFrame | None = None
    carts_orders: DataFrame | None = None
    buy2buy: DataFrame | None = None

    @classmethod
    def from_pairs(
        cls,
        covisit_pairs: DataFrame,
        buy_pairs: DataFrame,
        time_bounds: tuple[int, int],
    ) -> "Matrices":
        """Build the matrices from co-visit pairs, buy pairs and the time bounds of all events.

        The co-visit pairs, by far the largest input, are read and shuffled once for both the clicks
        and carts-orders matrices. They are aggregated and ranked in blocks, so only the top edges
        are expanded back into rows.
        """
        spark = covisit_pairs.sparkSession
        recency = _RecencyWeighting(*time_bounds)
        weighted = covisit_pairs.select(
            "aid1", "aid2", *recency.of_pair(), type_weight()
        )
        ranked = get_top_ranked_edges(
            weighted.toDF("aid1", "aid2", "high", "low", "weight"),
            {"click_rank": ["high", "low"], "buy_rank": ["weight"]},
            max(CLICK_NEIGHBOURS, BUY_NEIGHBOURS),
            settle=wide.carried,
        )
        with narrow_rows(spark):
            ranked, buy2buy = run_concurrently(
                spark,
                partial(materialize, ranked, "matrices"),
                partial(materialize, build_buy2buy_matrix(buy_pairs), "buy2buy"),
            )
        clicks = ranked.filter(col("click_rank") <= CLICK_NEIGHBOURS)
        carts_orders = ranked.filter(col("buy_rank") <= BUY_NEIGHBOURS).dropna(
            subset="weight"
        )
        return cls(recency.matrix(clicks), carts_orders.select(*EDGE_COLUMNS), buy2buy)

    @classmethod
    def from_sessions(cls, sessions: DataFrame) -> "Matrices":
        """Build the matrices from nested sessions without materializing any pairs."""
        return cls.from_pairs(
            covisit_pairs(sessions), buy_pairs(sessions), get_time_bounds(sessions)
        )

    @classmethod
    def load(
        cls, spark: SparkSession, input_dir: str, exclude: Collection[str] = ()
    ) -> "Matrices":
        """Load all readable matrices from ``input_dir``, except those named in ``exclude``.

        Unrounded click weights are used only if their checksum matches the stored clicks matrix.
        """
        names = [field.name for field in fields(cls) if field.name not in exclude]
        readers = (
            partial(_read_matrix, spark, f"{input_dir}/{name}")
            for name in (*names, EXACT_CLICKS)
        )
        *results, (exact_clicks, exact_checksum) = run_concurrently(spark, *readers)
        return cls(
            **{
                name: (
                    exact_clicks
                    if name == "clicks" and checksum == exact_checksum
                    else edges
                )
                for name, (edges, checksum) in zip(names, results)
            }
        )

    def present(self) -> dict[str, DataFrame]:
        """Return the available matrices, keyed by name."""
        return {name: edges for name, edges in vars(self).items() if edges is not None}

    def store(self, output_dir: str) -> dict[str, DataFrame]:
        """Write each matrix as a separate ``aid1, aid2, weight`` dataset and read it back."""
        tables = {
            name: edges.select(*EDGE_COLUMNS) for name, edges in self.present().items()
        }
        sidecar = (
            {}
            if self.clicks is None
            else {EXACT_CLICKS: with_exact_weights(self.clicks)}
        )
        stored = replace_tables(tables | sidecar, output_dir)
        return {name: stored[name] for name in tables}
