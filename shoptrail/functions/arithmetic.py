"""Helpers for ANSI-safe division and exact sums."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide

# For integer sums and products that can overflow 64 bits.
WIDE_INTEGER = "decimal(38,0)"


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for all 64-bit values."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 when the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null when ``total`` is 0."""
    return try_divide(part * 100.0, total)


def percent_of_total(column: str, *partition_cols: str) -> Column:
    """Return each row's percentage of the column total. Intended for small, aggregated reports."""
    return percent(col(column), F.sum(column).over(Window.partitionBy(*partition_cols)))
