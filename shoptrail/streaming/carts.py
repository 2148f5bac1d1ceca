"""Track the cart of each open visit and record abandoned carts when visits expire."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, sort_array
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.ordering import top_k
from shoptrail.operators.visits import VISIT_KEYS, number_events
from shoptrail.schemas import BUY_TYPES, CARTS, ORDERS
from shoptrail.sources.messages import valid_events
from shoptrail.streaming.runtime import StreamHome
from shoptrail.streaming.sessions import VisitJob, is_in_last_n_events

ABANDONED_CARTS_TABLE = "abandoned_carts"


def _cart_contents(numbered_events: DataFrame) -> DataFrame:
    """Return the latest add-to-cart event per visit and item, excluding items ordered since."""
    buy_events = numbered_events.filter(col("type").isin(*BUY_TYPES))
    latest_per_item = top_k(
        buy_events, [*VISIT_KEYS, "aid"], [desc("position")], 1
    ).drop("rank")
    return latest_per_item.filter(col("type") == CARTS)


def start_abandoned_carts(messages: DataFrame, home: StreamHome) -> StreamingQuery:
    """Start a query that records each non-empty cart when its visit expires.

    A visit expires as soon as an event from any session arrives after its expiry time, so the cart
    is recorded even if its own session has no further events.
    """

    def emit(numbered_events: DataFrame, batch_id: int) -> None:
        abandoned_items = _cart_contents(numbered_events.filter(~col("is_open")))
        carts = abandoned_items.groupBy(
            *VISIT_KEYS, col("expires_at").alias("expired_at")
        ).agg(
            sort_array(collect_list("aid")).alias("cart_aids"),
            (F.max("last_n_orders") > 0).alias("has_orders"),
        )
        home.table(ABANDONED_CARTS_TABLE).write(carts, batch_id)

    def select_state(numbered_events: DataFrame) -> DataFrame:
        cart_items = _cart_contents(numbered_events).filter(~is_in_last_n_events(1))
        return cart_items.unionByName(numbered_events.filter(is_in_last_n_events(1)))

    numbering_fn = partial(number_events, counters={"n_orders": col("type") == ORDERS})
    job = VisitJob(
        "abandoned-carts",
        emit,
        select_state,
        numbering_fn,
        lateness_ms=0,
        sees_closing=True,
    )
    return job.start(valid_events(messages).drop("ts"), home)


def read_abandoned_carts(spark: SparkSession, home: StreamHome) -> DataFrame:
    """Read all abandoned carts recorded so far."""
    return home.table(ABANDONED_CARTS_TABLE).read(spark)
