"""Skew-resistant, time-ordered processing per key.

Each key's rows are split into consecutive slices so that a hot key is not processed by one task.
Ordered operations run within each slice, and only one summary per slice is carried forward.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    last,
    least,
    lit,
    pmod,
    sqrt,
    struct,
    unix_micros,
    when,
    width_bucket,
    zeroifnull,
)

from shoptrail.execution import cached, materialize
from shoptrail.functions.clock import HOUR_MS, period_start
from shoptrail.operators.ordering import union_all

# Target number of rows per slice for a single key.
SLICE_ROWS = 2_000

_NUM_SALTS = 2**20


def make_slice_key(start_micros: Column | int, bucket: Column | int = 0) -> Column:
    """Build a slice key from a start time and a bucket index for rows sharing that timestamp."""
    return struct(
        lit(start_micros).cast("long").alias("start"),
        lit(bucket).cast("long").alias("part"),
    )


def _find_skewed_groups(
    df: DataFrame, group_cols: list[str], bucket_by: Column, slice_rows: int
) -> DataFrame:
    """Return groups larger than one slice, with the ``bucket_by`` range and bucket count in ``cut``.

    The bucket count is capped at the square root of the row count, because all of a key's slice
    summaries are processed by one task.
    """
    row_count = count("*")
    num_buckets = ceil(least(row_count / slice_rows, sqrt(row_count)))
    bucket_spec = struct(
        F.min(bucket_by).alias("low"),
        F.max(bucket_by).alias("high"),
        num_buckets.alias("parts"),
    )
    group_stats = df.groupBy(*group_cols).agg(
        row_count.alias("size"), bucket_spec.alias("cut")
    )
    return group_stats.filter(col("size") > slice_rows).drop("size")


def _join_slice_boundaries(
    df: DataFrame, boundaries: DataFrame, key_col: str
) -> DataFrame | None:
    """Left-join ``boundaries`` on key and slice start, or return ``None`` if there are none."""
    with cached(boundaries):
        if boundaries.count() == 0:
            return None
        return df.join(
            materialize(boundaries, "cuts"), [key_col, "slice_start"], "left"
        )


def _part(bucket_by: Column, bucket_spec: Column) -> Column:
    return zeroifnull(
        width_bucket(
            bucket_by, bucket_spec["low"], bucket_spec["high"], bucket_spec["parts"]
        )
    )


def with_time_slices(
    df: DataFrame,
    key_col: str,
    time_col: str,
    tie_breaker: Column,
    period_ms: int,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add a ``slice`` column that is non-decreasing per key in ``time_col, tie_breaker`` order.

    Each slice lies within one fixed period. Periods with too many rows for a key are subdivided by
    time. Hot timestamps, such as those produced by bulk copies, are subdivided by ``tie_breaker``.
    """
    input_cols = df.columns
    micros = unix_micros(time_col)
    slice_start = col("slice_start")
    bucket_spec = col("cut")
    df = df.withColumn(
        "slice_start", unix_micros(period_start(col(time_col), period_ms))
    )
    with_boundaries = _join_slice_boundaries(
        df,
        _find_skewed_groups(df, [key_col, "slice_start"], micros, slice_rows),
        key_col,
    )
    if with_boundaries is None:
        return df.select(*input_cols, make_slice_key(slice_start).alias("slice"))

    bucket_width = ceil(
        (bucket_spec["high"] - bucket_spec["low"] + 1) / bucket_spec["parts"]
    )
    df = with_boundaries.withColumn(
        "slice_start",
        coalesce(micros - (micros - bucket_spec["low"]) % bucket_width, slice_start),
    )
    skewed_rows = df.dropna(subset="cut").withColumn("instant", micros)
    hot_timestamps = _find_skewed_groups(
        skewed_rows, [key_col, "slice_start", "instant"], tie_breaker, slice_rows
    )
    hot_timestamps = hot_timestamps.groupBy(key_col, "slice_start").agg(
        collect_list(struct("instant", "cut")).alias("piles")
    )
    with_hot_timestamps = _join_slice_boundaries(df, hot_timestamps, key_col)
    if with_hot_timestamps is None:
        return df.select(*input_cols, make_slice_key(slice_start).alias("slice"))

    last_hot_ts = array_max(
        F.filter("piles", lambda hot_ts: hot_ts["instant"] <= micros)
    )
    slice_key = (
        when(
            micros == last_hot_ts["instant"],
            make_slice_key(micros, _part(tie_breaker, last_hot_ts["cut"])),
        )
        .when(
            micros > last_hot_ts["instant"], make_slice_key(last_hot_ts["instant"] + 1)
        )
        .otherwise(make_slice_key(slice_start))
    )
    return with_hot_timestamps.select(*input_cols, slice_key.alias("slice"))


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key_col: str,
    time_col: str,
    tie_breaker: str,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Join each left row to the latest strictly earlier right row with the same key, as ``match``.

    Both sides must have the three named columns. Timestamp ties on the right are resolved by the
    highest ``tie_breaker``. Unmatched left rows are dropped. To avoid a many-to-many join, the
    sides are merged within slices, each seeded with the latest right row from preceding slices.
    """
    value_cols = [
        name for name in right.columns if name not in (key_col, time_col, tie_breaker)
    ]
    candidates = right.select(
        key_col,
        time_col,
        tie_breaker,
        struct(time_col, tie_breaker, *value_cols).alias("match"),
    )
    combined = union_all([left, candidates]).withColumn(
        "is_left", col("match").isNull()
    )
    left_first_salt = (
        pmod(F.hash(tie_breaker), lit(_NUM_SALTS))
        - col("is_left").cast("int") * _NUM_SALTS
    )
    combined = with_time_slices(
        combined, key_col, time_col, left_first_salt, HOUR_MS, slice_rows
    )

    preceding_window = (
        Window.partitionBy(key_col)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        combined.groupBy(key_col, "slice")
        .agg(F.max("match").alias("match"), F.max("is_left").alias("needed"))
        .withColumn("match", F.max("match").over(preceding_window))
        .filter(col("needed") & col("match").isNotNull())
        .select(key_col, "slice", "match", lit(False).alias("is_left"))
    )
    forward_fill_window = (
        Window.partitionBy(key_col, "slice")
        .orderBy(asc_nulls_first(time_col), desc("is_left"), tie_breaker)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all([combined, seed_rows])
        .withColumn("match", last("match", ignorenulls=True).over(forward_fill_window))
        .filter(col("is_left") & col("match").isNotNull())
        .select(*left.columns, "match")
    )
