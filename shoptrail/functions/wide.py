"""Exact integer sums beyond 64 bits, at the speed of 64-bit arithmetic.

A wide integer is a pair of BIGINT columns representing ``high * 2**22 + low``. It supports sums of
up to two trillion terms and totals up to 2**85, and summed pairs sort in numeric order.
DECIMAL(38) would also work, but Spark aggregates and sorts it using heap objects, which makes
building a matrix take about 50% longer.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from shoptrail.execution import register_pickle_by_value

_LOW_BITS = 22
_LOW_MASK = 2**_LOW_BITS - 1

register_pickle_by_value(__name__)


def alias_parts(name: str, high: Column, low: Column) -> tuple[Column, Column]:
    """Alias a wide integer's parts as ``<name>_high`` and ``<name>_low``."""
    return high.alias(f"{name}_high"), low.alias(f"{name}_low")


def columns(name: str) -> tuple[Column, Column]:
    """Return the high and low columns named by :func:`alias_parts`."""
    return col(f"{name}_high"), col(f"{name}_low")


def split(value: Column) -> tuple[Column, Column]:
    """Split a BIGINT column into high and low parts."""
    return shiftright(value, _LOW_BITS), value.bitwiseAND(_LOW_MASK)


def split_constant(value: int) -> tuple[int, int]:
    """Split a Python integer into high and low parts."""
    return value >> _LOW_BITS, value & _LOW_MASK


def total(high: Column, low: Column) -> tuple[Column, Column]:
    """Sum wide integers across rows, carrying overflow from the low part into the high part."""
    carry, remainder = split(F.sum(low))
    return F.sum(high) + carry, remainder


def carried(sums: pa.Table) -> pa.Table:
    """Carry overflow from ``low`` into ``high`` in an Arrow table of sums. Runs on executors."""
    high = pc.add_checked(sums["high"], pc.shift_right(sums["low"], _LOW_BITS))
    low = pc.bit_wise_and(sums["low"], _LOW_MASK)
    return pa.table(dict(zip(sums.column_names, sums.columns), high=high, low=low))


def to_long(high: Column, low: Column) -> Column:
    """Convert a wide integer to BIGINT. The value must fit in 64 bits."""
    return high * 2**_LOW_BITS + low


def to_double(high: Column, low: Column) -> Column:
    """Convert a wide integer to DOUBLE, possibly losing precision."""
    return to_long(high.cast("double"), low)
