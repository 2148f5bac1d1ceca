"""Market-basket analysis of items carted or ordered in the same session.

Identical baskets are deduplicated and weighted by their count, ``copies``. Large baskets are
handled without truncating them or enumerating all their pairs. Items are ordered by support count.
A pair is generated directly only if the basket is small, or no larger than the support count of
the pair's more frequent item. The basket's other items are *deferred*: a pair of them can only be
frequent if it also occurs in a second basket, so it is generated as a candidate from that basket
and then looked up in this one. The ordering follows Chiba and Nishizeki, "Arboricity and Subgraph
Listing Algorithms" (1985).
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from shoptrail.execution import materialize, get_parallelism
from shoptrail.functions.lists import id_list, items_of_types
from shoptrail.operators.ordering import union_all
from shoptrail.schemas import BUY_TYPES

SMALL_BASKET_SIZE = 128
MIN_BASKETS = 2


def get_distinct_baskets(sessions: DataFrame) -> DataFrame:
    """Return ``aids, basket, copies`` per distinct non-empty set of carted or ordered items."""
    return (
        sessions.select("session", items_of_types("events", BUY_TYPES).alias("aids"))
        .groupBy("aids")
        .agg(
            F.min("session").alias("basket"), count_if(size("aids") > 0).alias("copies")
        )
        .filter(col("copies") > 0)
    )


def _materialize_baskets(sessions: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized distinct baskets and the number of sessions with a basket."""
    baskets = materialize(get_distinct_baskets(sessions), "baskets")
    return baskets, baskets.agg(F.sum("copies")).first()[0] or 0


def _get_frequent_basket_items(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return ``basket, copies, size, item`` for frequent items; ``item`` sorts by support count."""
    sized = baskets.withColumn("size", size("aids"))
    basket_items = sized.select(
        "basket", "copies", "size", explode("aids").alias("aid")
    )
    item_counts = basket_items.groupBy("aid").agg(F.sum("copies").alias("holders"))
    item_counts = materialize(
        item_counts.filter(col("holders") >= min_baskets), "item-holders"
    )
    item = struct("holders", "aid").alias("item")
    return basket_items.join(item_counts, "aid").select(
        "basket", "copies", "size", item
    )


def _generate_pairs(
    high_items: DataFrame, low_items: DataFrame, *keys: str
) -> DataFrame:
    """Join the inputs on ``keys`` and return their ``high, low`` item pairs with ``low < high``."""
    high_df = high_items.select(*keys, col("item").alias("high"))
    low_df = low_items.select(*keys, col("item").alias("low"))
    return high_df.join(low_df, list(keys)).filter(col("low") < col("high"))


def _generate_salted_pairs(
    high_items: DataFrame, low_items: DataFrame, *keys: str
) -> DataFrame:
    """Run :func:`_generate_pairs` with salted keys to spread each group over ``salts`` tasks."""
    salted_dfs = (
        high_items.withColumn("salt", pmod(xxhash64("item"), "salts") + 1),
        low_items.withColumn("salt", explode(sequence(lit(1), "salts"))),
    )
    join_inputs = (
        df.repartition(get_parallelism(df.sparkSession), *keys, "salt")
        for df in salted_dfs
    )
    return _generate_pairs(*join_inputs, *keys, "salt").drop("salt")


def _generate_direct_pairs(basket_items: DataFrame, is_direct: Column) -> DataFrame:
    """Generate pairs whose more frequent item is direct, salting baskets with many direct items."""
    is_large = col("size") > SMALL_BASKET_SIZE
    n_salts = ceil(
        count_if(is_direct).over(Window.partitionBy("basket")) / SMALL_BASKET_SIZE
    )
    large_df = (
        basket_items.filter(is_large)
        .withColumn("salts", n_salts)
        .filter(col("salts") > 0)
    )
    salted_df = (
        basket_items.filter(~is_large).withColumn("salts", lit(1)).union(large_df)
    )
    return _generate_salted_pairs(
        salted_df.filter(is_direct), salted_df, "basket", "copies"
    )


def _generate_overlap_pairs(deferred: DataFrame, min_baskets: int) -> DataFrame:
    """Generate ``high, low`` candidates covering all pairs frequent within ``deferred`` alone.

    Such a pair occurs in the intersection of two baskets, or in one basket with enough copies. If
    a basket's intersections would yield more pairs than the basket itself, they are merged into
    one. Large intersections are salted to distribute pair generation across tasks.
    """
    basket = col("basket")
    other = col("other")
    overlap = col("overlap")
    is_candidate = (basket < other) | (
        (basket == other) & (col("copies") >= min_baskets)
    )
    shared_items = deferred.join(
        deferred.select("item", basket.alias("other")), "item"
    ).filter(is_candidate)

    is_dense = F.sum(overlap**2).over(Window.partitionBy("basket")) > col("size") ** 2
    pools = (
        shared_items.groupBy("basket", "size", "other")
        .agg(count("*").alias("overlap"))
        .filter(overlap > 1)
        .select(
            "basket",
            "other",
            when(is_dense, basket).otherwise(other).alias("pool"),
            ceil(
                when(is_dense, col("size")).otherwise(overlap) / SMALL_BASKET_SIZE
            ).alias("salts"),
        )
    )
    pooled = shared_items.join(pools, ["basket", "other"]).select(
        "basket", "pool", "salts", "item"
    )
    pooled = materialize(pooled.distinct(), "basket-overlaps")
    return _generate_salted_pairs(pooled, pooled, "basket", "pool").select(
        "high", "low"
    )


def _get_pair_occurrences(
    baskets: DataFrame, min_baskets: int, small_basket: int
) -> DataFrame:
    """Return ``basket, copies, high, low``, including every occurrence of each frequent pair."""
    basket_items = materialize(
        _get_frequent_basket_items(baskets, min_baskets), "basket-members"
    )
    is_direct = col("size") <= greatest("item.holders", lit(small_basket))
    direct_pairs = _generate_direct_pairs(basket_items, is_direct)
    deferred = basket_items.filter(~is_direct)
    if deferred.isEmpty():
        return direct_pairs

    high_df = deferred.select("basket", "copies", col("item").alias("high"))
    low_df = deferred.select("basket", col("item").alias("low"))
    direct_candidates = direct_pairs.join(high_df, "high", "left_semi").select(
        "high", "low"
    )
    candidates = direct_candidates.union(
        _generate_overlap_pairs(deferred, min_baskets)
    ).distinct()
    deferred_pairs = candidates.join(high_df, "high").join(
        low_df, ["basket", "low"], "left_semi"
    )
    return direct_pairs.unionByName(deferred_pairs)


def _filter_by_min_support(
    occurrences: DataFrame, min_baskets: int, *keys: str
) -> DataFrame:
    counts = occurrences.groupBy(*keys).agg(F.sum("copies").alias("baskets"))
    return counts.filter(col("baskets") >= min_baskets)


def mine_association_rules(
    sessions: DataFrame, small_basket: int = SMALL_BASKET_SIZE
) -> DataFrame:
    """Compute support, confidence and lift in both directions for pairs in at least two baskets."""
    baskets, n_baskets = _materialize_baskets(sessions)
    pairs = _get_pair_occurrences(baskets, MIN_BASKETS, small_basket)
    directions = stack(lit(2), "high", "low", "low", "high").alias("given", "then")
    rules = _filter_by_min_support(pairs, MIN_BASKETS, "high", "low").select(
        "baskets", directions
    )
    confidence = col("baskets") / col("given.holders")
    return rules.select(
        col("given.aid").alias("aid1"),
        col("then.aid").alias("aid2"),
        "baskets",
        (col("baskets") / n_baskets).alias("support"),
        confidence.alias("confidence"),
        (confidence * n_baskets / col("then.holders")).alias("lift"),
    )


def mine_frequent_item_sets(
    sessions: DataFrame,
    one_in: int = 2000,
    max_size: int = 4,
    small_basket: int = SMALL_BASKET_SIZE,
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` items with a minimum support of ``1 / one_in``.

    An itemset must also occur in at least two baskets. It is stored as a prefix (``stem``) plus
    its most frequent ``item``, and is extended one item at a time. Candidates are generated only
    by joining two frequent itemsets that occur in the same basket and share a prefix.
    """

    def extend_itemsets(pairs: DataFrame) -> DataFrame:
        prefix = array_append("stem", col("low.aid")).alias("stem")
        return pairs.select("basket", "copies", prefix, col("high").alias("item"))

    baskets, n_baskets = _materialize_baskets(sessions)
    min_baskets = max(MIN_BASKETS, math.ceil(n_baskets / one_in))
    pairs = _get_pair_occurrences(baskets, min_baskets, small_basket)
    candidates = extend_itemsets(pairs.withColumn("stem", id_list()))
    levels = []
    for _ in range(2, max_size):
        levels.append(
            materialize(
                _filter_by_min_support(candidates, min_baskets, "stem", "item"),
                "frequent-sets",
            )
        )
        frequent = materialize(
            candidates.join(levels[-1], ["stem", "item"], "left_semi"), "held-sets"
        )
        candidates = extend_itemsets(
            _generate_pairs(frequent, frequent, "basket", "copies", "stem")
        )
    levels.append(_filter_by_min_support(candidates, min_baskets, "stem", "item"))

    aids = sort_array(array_append("stem", col("item.aid")))
    return union_all(levels).select(
        aids.alias("aids"),
        size(aids).alias("set_size"),
        "baskets",
        (col("baskets") / n_baskets).alias("support"),
    )
