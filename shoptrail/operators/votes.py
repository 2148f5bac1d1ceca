"""Rank candidate items for short session histories using per-item adjacency lists.

A short history matches at most a few hundred edges, so they fit in a single row. Spark therefore
joins and shuffles one row per event rather than one per matched edge.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, flatten, lit, struct

from shoptrail.execution import register_pickle_by_value, get_parallelism
from shoptrail.functions.wide import carried
from shoptrail.models.arrays import Batches, list_column
from shoptrail.operators.edge_blocks import top_k_indices_per_source, sum_by_key

_RANKING_SORT_KEYS = [
    ("high", "descending"),
    ("low", "descending"),
    ("aid2", "ascending"),
]

register_pickle_by_value(__name__)


def build_neighbour_lists(edges: DataFrame) -> DataFrame:
    """Group matrix edges into adjacency lists: one row per ``aid1``, other columns as arrays."""
    value_cols = edges.drop("aid1").columns
    edge = struct(*(col(name).cast("long").alias(name) for name in value_cols))
    adjacency = edges.groupBy("aid1").agg(collect_list(edge).alias("edges"))
    return adjacency.select(
        "aid1", *(col("edges")[name].alias(name) for name in value_cols)
    )


def _entries(batch: pa.RecordBatch, list_cols: Sequence[str]) -> pa.Table:
    parent_indices = pc.list_parent_indices(batch[list_cols[0]])
    return pa.table(
        {"row": parent_indices} | {name: batch[name].flatten() for name in list_cols}
    )


def _rank_batches(rankings: Sequence[str], k: int, batches: Batches) -> Batches:
    for batch in batches:
        candidates = _entries(
            batch, batch.drop_columns(["session", "seen"]).column_names
        )
        seen = _entries(batch, ["seen"]).rename_columns(["row", "aid2"])
        seen = seen.append_column("times", pa.repeat(1, len(seen)))
        totals = sum_by_key(
            pa.concat_tables([candidates, seen], promote_options="default")
        )
        unseen = totals.filter(totals["times"].is_null())
        ranked_lists = {}
        for name in rankings:
            scores = unseen.select(
                ["row", "aid2", f"{name}_high", f"{name}_low"]
            ).drop_null()
            scores = carried(scores.rename_columns(["row", "aid2", "high", "low"]))
            top_k = scores.take(top_k_indices_per_source(scores, _RANKING_SORT_KEYS, k))
            list_sizes = np.bincount(top_k["row"].to_numpy(), minlength=len(batch))
            ranked_lists[name] = list_column(top_k["aid2"].to_numpy(), list_sizes)
        yield pa.record_batch({"session": batch["session"], **ranked_lists})


def get_top_unseen_items(
    histories: DataFrame, neighbours: DataFrame, rankings: Sequence[str], k: int
) -> DataFrame:
    """Return each session's top ``k`` unseen items by total weight, as one array per ranking.

    ``neighbours`` is the output of :func:`build_neighbour_lists`. Each ranking names a wide-integer
    weight stored in its ``<name>_high`` and ``<name>_low`` columns. Repeated history items
    contribute once per occurrence, and ties are broken by the lower item ID.
    """
    neighbour_aggs = (
        flatten(collect_list(name)).alias(name) for name in neighbours.columns[1:]
    )
    null_array = lit(None).cast("array<bigint>")
    schema = histories.select(
        "session", *(null_array.alias(name) for name in rankings)
    ).schema
    return (
        histories.select("session", explode("aids").alias("aid1"))
        .withColumn("aid1", col("aid1").cast("long"))
        .join(neighbours, "aid1", "left")
        .repartition(get_parallelism(histories.sparkSession), "session")
        .groupBy("session")
        .agg(collect_list("aid1").alias("seen"), *neighbour_aggs)
        .mapInArrow(partial(_rank_batches, rankings, k), schema)
    )
