"""Item affinity groups: connected components of strong, mutual co-purchase edges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    stack,
    xxhash64,
)

from shoptrail.execution import materialize, register_pickle_by_value

# Once the contracted graph has at most this many edges, it is processed in a single task.
LOCAL_EDGE_THRESHOLD = 200_000

register_pickle_by_value(__name__)


def mutual_edges(matrix: DataFrame, min_weight: int = 2) -> DataFrame:
    """Return pairs ``a, b`` (``a < b``) with at least ``min_weight`` in both directions."""
    return (
        matrix.filter(col("weight") >= min_weight)
        .groupBy(least("aid1", "aid2").alias("a"), greatest("aid1", "aid2").alias("b"))
        .count()
        .filter(col("count") == 2)
        .drop("count")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("label").alias("new_label"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("new_label", column))
        .drop("new_label")
    )


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label the connected components of a small graph using union-find with pointer jumping."""
    edge_chunks = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_chunks:
        return
    nodes, endpoints = np.unique(np.concatenate(edge_chunks), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while (parent[endpoints[:, 0]] != parent[endpoints[:, 1]]).any():
        np.minimum.at(
            parent, parent[endpoints].max(axis=1), parent[endpoints].min(axis=1)
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    yield pa.record_batch({"node": nodes, "label": nodes[parent]})


def connected_components(
    edges: DataFrame, max_local_edges: int = LOCAL_EDGE_THRESHOLD
) -> DataFrame:
    """Return ``node, label`` for edges ``a, b``, with a unique label per connected component.

    Each iteration labels every node with the lowest-hash node among itself and its neighbours,
    then drops the resulting self-loops. The node count shrinks by a constant factor per iteration
    on any graph, so long chains take logarithmic time (Bögeholz, Brand and Todor, "In-database
    Connected Component Analysis", 2020). Each iteration is materialized, truncating its lineage.
    """
    label_mappings = []
    while not label_mappings or edges.count() > max_local_edges:
        neighbourhoods = _symmetrize_edges(edges).select(
            "node", explode(array("node", "neighbour")).alias("near")
        )
        label = min_by("near", xxhash64(lit(len(label_mappings)), "near"))
        mapping = materialize(
            neighbourhoods.groupBy("node").agg(label.alias("label")), "contraction"
        )
        label_mappings.append(mapping)
        edges = materialize(
            _relabel(_relabel(edges, "a", mapping), "b", mapping)
            .filter(col("a") != col("b"))
            .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .distinct(),
            "links",
        )

    labels = edges.coalesce(1).mapInArrow(
        _label_components_locally, "node BIGINT, label BIGINT"
    )
    for mapping in reversed(label_mappings):
        labels = _relabel(mapping, "label", materialize(labels, "labels"))
    return labels


def affinity_groups(matrix: DataFrame, min_weight: int = 2) -> DataFrame:
    """Return each connected item's group id (the group's lowest item id), group size and degree."""
    edges = materialize(mutual_edges(matrix, min_weight), "mutual-links")
    degrees = _symmetrize_edges(edges).groupBy("node").agg(count("*").alias("links"))
    members = materialize(
        connected_components(edges).join(degrees, "node"), "group-members"
    )
    groups = members.groupBy("label").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return members.join(materialize(groups, "groups"), "label").select(
        col("node").alias("aid"), "group_id", "group_size", "links"
    )
