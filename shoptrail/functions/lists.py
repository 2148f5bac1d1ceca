"""Array expressions for nested session events and item ids.

A nested session is a single row, so per-session computations need no shuffle.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from shoptrail.schemas import EVENT_ARRAY_TYPE


def id_list(aids: Iterable[int] = ()) -> Column:
    """Build an array literal of item ids, empty by default."""
    return expr(
        f"CAST(array({', '.join(str(int(aid)) for aid in aids)}) AS ARRAY<BIGINT>)"
    )


def or_empty(aids: Column | str) -> Column:
    """Replace a null array of item ids with an empty array."""
    return coalesce(aids, id_list())


def empty_event_list() -> Column:
    """Return an empty event array."""
    return array().cast(EVENT_ARRAY_TYPE)


def length(values: Column | str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return coalesce(array_size(values), lit(0)).cast("long")


def total(values: Column) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def chunks(values: Column, size: int, overlap: int = 0) -> Column:
    """Split an array into chunks of up to ``size + overlap`` elements, with stride ``size``."""
    starts = sequence(lit(1), greatest(F.size(values) - overlap, lit(1)), lit(size))
    return transform(starts, lambda start: F.slice(values, start, size + overlap))


def is_complete(event: Column) -> Column:
    """Check that an event's ``aid``, ``ts`` and ``type`` are all non-null."""
    return (
        event["aid"].isNotNull() & event["ts"].isNotNull() & event["type"].isNotNull()
    )


def complete_events(events: Column | str) -> Column:
    """Drop incomplete events, preserving order. A null array is treated as empty."""
    return F.filter(coalesce(events, empty_event_list()), is_complete)


def filter_by_types(events: Column | str, types: Sequence[str]) -> Column:
    """Keep events whose type exactly matches one of ``types``."""
    return F.filter(events, lambda event: event["type"].isin(*types))


def items_of_types(events: Column | str, types: Sequence[str]) -> Column:
    """Return the distinct item ids for the given event types, sorted ascending."""
    return sort_array(
        array_distinct(array_compact(filter_by_types(events, types)["aid"]))
    )


def count_of_type(events: Column, event_type: str) -> Column:
    """Count events whose type exactly matches ``event_type``."""
    return length(events) - length(array_remove(events["type"], event_type))


def sort_by_time(events: Column | str, newest_first: bool = False) -> Column:
    """Sort events by ``ts``, breaking ties by array position."""
    keyed_events = transform(
        events,
        lambda event, seq: struct(event["ts"], seq.alias("seq"), event.alias("event")),
    )
    return sort_array(keyed_events, asc=not newest_first)["event"]


def collect_in_order(value: Column | str, *order_by: Column | str) -> Column:
    """Collect values into an array sorted by ``order_by``. The caller must bound the group size."""
    value = col(value) if isinstance(value, str) else value
    return sort_array(collect_list(struct(*order_by, value.alias("value"))))["value"]


def length_band(n_events: Column) -> Column:
    """Bucket an event count as ``short`` (up to 3), ``medium`` (4-10) or ``long`` (over 10)."""
    return when(n_events <= 3, "short").when(n_events <= 10, "medium").otherwise("long")
