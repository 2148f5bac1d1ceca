"""Ranking and running total helpers that avoid sending a hot key or a whole table to one task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lead,
    lit,
    spark_partition_id,
    zeroifnull,
)

from shoptrail.execution import materialize, get_parallelism


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based rank.

    For ``k`` up to 1,000 Spark also applies the limit before the shuffle, so each task shuffles at
    most ``k`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_cols))
    return df.withColumn(rank, row_number).filter(col(rank) <= k)


def top_n_rows(
    df: DataFrame, order_cols: Sequence[Column | str], limit: int, rank: str = "rank"
) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based rank, avoiding a full sort."""
    row_number = F.row_number().over(Window.orderBy(*order_cols))
    return df.orderBy(*order_cols).limit(limit).select(row_number.alias(rank), "*")


def _compute_global_offsets(subtotals: DataFrame) -> DataFrame:
    """Compute each range partition's rank and running total offsets, plus the global totals."""
    preceding_window = Window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return subtotals.select(
        "range_no",
        F.sum("size").over(preceding_window).alias("rank"),
        F.sum("subtotal").over(preceding_window).alias("running_total"),
        F.sum("size").over(full_window).alias("n_rows"),
        F.sum("subtotal").over(full_window).alias("grand_total"),
    )


def _compute_key_offsets(subtotals: DataFrame, key: str) -> DataFrame:
    """Compute the per-key rank and running total offsets carried into each range partition.

    Only the last key of the previous partition can span the boundary and need an offset.
    """
    last_keys = top_k(subtotals, ["range_no"], [desc(key)], 1)
    running_window = Window.partitionBy(key).orderBy("range_no")
    return last_keys.withColumn(
        "next", lead("range_no").over(Window.orderBy("range_no"))
    ).select(
        col("next").alias("range_no"),
        key,
        F.sum("size").over(running_window).alias("rank"),
        F.sum("subtotal").over(running_window).alias("running_total"),
    )


def with_running_totals(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    value_col: str,
    key: str | None = None,
) -> DataFrame:
    """Add global ``rank``, ``running_total``, ``n_rows`` and ``grand_total`` columns.

    If ``key`` is given, only ``rank`` and ``running_total`` are added. They are computed per key,
    and rows with a null key are dropped.

    The data is range-partitioned by the sort order. Only the subtotals are shuffled to a single
    partition, and the resulting offsets (one row per partition) are small enough to broadcast.
    """
    key_cols = [key] if key else []
    df = df.dropna(subset=key) if key else df
    partitioned = df.repartitionByRange(
        get_parallelism(df.sparkSession), *key_cols, *order_cols
    )
    partitioned = materialize(
        partitioned.withColumn("range_no", spark_partition_id()), "ranges"
    )

    partition_cols = ["range_no", *key_cols]
    subtotals = partitioned.groupBy(partition_cols).agg(
        count("*").alias("size"), F.sum(value_col).alias("subtotal")
    )
    offsets = (
        _compute_key_offsets(subtotals, key)
        if key
        else _compute_global_offsets(subtotals)
    )
    window = (
        Window.partitionBy(partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(broadcast(offsets), partition_cols, "left")
        .withColumns(
            {
                "rank": zeroifnull("rank") + count("*").over(window),
                "running_total": zeroifnull("running_total")
                + F.sum(value_col).over(window),
            }
        )
        .drop("range_no")
    )


def rank_within_key(
    df: DataFrame, key: str, order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``rank`` within each key, splitting hot keys across partitions."""
    ranked = with_running_totals(df.withColumn("one", lit(1)), order_cols, "one", key)
    return ranked.select(*df.columns, "rank")
