"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    translate,
    xxhash64,
)

from shoptrail.execution import materialize
from shoptrail.operators.ordering import with_running_totals

# Broadcast threshold for the measured size of a lookup table.
LOOKUP_BYTES = 16 * 2**20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already configures a size.

    By default a batch of text takes tens of megabytes, and an executor holds several off-heap
    copies of it for every running task.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id, text`` to avoid column name collisions, dropping rows with null ids."""
    use_small_batches(documents.sparkSession)
    return documents.select(
        col("doc_id").cast("long"), col("text").cast("string")
    ).filter(col("doc_id").isNotNull())


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence, count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows per key. Up to 1,000, Spark prunes before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ranked = df.select(struct("*").alias("row"), row_number.alias("place"))
    return ranked.filter(col("place") <= count).select("row.*")


def materialize_and_sum(
    df: DataFrame, label: str, value: Column | int = 1
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and sum ``value`` over its rows in the same pass."""
    observation = Observation()
    total = F.sum(lit(value).cast("long")).alias("total")
    materialized = materialize(df.observe(observation, total), label)
    return materialized, observation.get["total"] or 0


def materialize_lookup(df: DataFrame, label: str, row_bytes: Column | int) -> DataFrame:
    """Materialize a lookup table, adding a broadcast hint if its size is at most ``LOOKUP_BYTES``.

    Larger tables use a shuffle join, where Spark can split skewed keys on the other side.
    """
    materialized, total_bytes = materialize_and_sum(df, label, row_bytes)
    return broadcast(materialized) if total_bytes <= LOOKUP_BYTES else materialized


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence, value: Column | int, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over all preceding rows in a global ordering."""
    totals = with_running_totals(
        df.withColumn("amount", lit(value)), order_by, "amount"
    )
    return totals.select(
        *df.columns, (col("running_total") - col("amount")).alias(output_col)
    )


def salt_key(
    df: DataFrame, key: str, by: str, splits_col: str, other_splits_col: str
) -> DataFrame:
    """Salt one side's join key to spread a hot key over a grid of tasks.

    ``splits_col`` and ``other_splits_col`` hold the key's number of splits on this side and the
    other side of the join. Each row is assigned to one split on its own side by hashing ``by``, and
    is replicated for every split on the other. When the other side is salted with the two columns
    swapped, each pair of rows sharing a key matches on exactly one salted key.
    """
    salts = {
        splits_col: pmod(xxhash64(by), col(splits_col).cast("long")),
        other_splits_col: explode(
            sequence(lit(0).cast("long"), col(other_splits_col).cast("long") - 1)
        ),
    }
    return (
        df.withColumns(salts)
        .withColumn(key, xxhash64(key, *sorted(salts)))
        .drop(splits_col, other_splits_col)
    )
