"""Connected components of a document graph, computed using only joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from shoptrail.execution import materialize
from shoptrail.llm.tables import materialize_and_sum


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``doc_id, component_id`` for an edge list given as two columns of IDs.

    The component ID is the smallest document ID in the component. That document has no output row.

    In each iteration, a document's parent is its smallest neighbour with a lower ID. The edge to
    the parent is redirected to the grandparent, and any other edge to the parents of its endpoints.
    This preserves connectivity and halves path lengths until every component is a star. No step
    collects a document's neighbours, so even a hub with a third of all edges only causes join skew.
    """
    id_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*id_cols).alias("high"), least(*id_cols).alias("low")
    )
    edges = edges.filter("high > low")
    any_changed = True
    while any_changed:
        parents = materialize(
            edges.groupBy("high").agg(F.min("low").alias("parent")), "parents"
        )
        with_parents = edges.join(parents, "high").join(
            parents.toDF("low", "low_parent"), "low", "left"
        )
        src = when(col("low") == col("parent"), col("high")).otherwise(col("parent"))
        dst = coalesce("low_parent", "low")
        rewired = with_parents.filter(src != dst).groupBy(
            greatest(src, dst).alias("high"), least(src, dst).alias("low")
        )
        changed = bool_or((src != col("high")) | (dst != col("low"))).alias("changed")
        edges, any_changed = materialize_and_sum(
            rewired.agg(changed), "edges", col("changed")
        )
    return edges.select(col("high").alias("doc_id"), col("low").alias("component_id"))
