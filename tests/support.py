"""Helpers for building small inputs and comparing results."""

import json
import math
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail import schemas
from shoptrail.sources.parquet import table_path

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Monday, 21 April 2025, 00:00 UTC.
START_MS = 1_745_193_600_000


def timestamp_at(offset_ms: float) -> datetime:
    """Return the timestamp ``offset_ms`` milliseconds after ``START_MS``."""
    return EPOCH + timedelta(milliseconds=START_MS) + timedelta(milliseconds=offset_ms)


def make_arrow_table(rows, ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, rows, ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, ddl))


def make_sessions_df(spark, events_by_session: dict) -> DataFrame:
    """Build a nested sessions DataFrame from per-session lists of ``(aid, ts, type)``."""
    return make_df(spark, events_by_session.items(), schemas.SESSIONS_SCHEMA)


def make_event_message(
    msg_id, arrival_ms, session_id, aid=1, kind="clicks", ts_ms=None
) -> tuple:
    """Build an event topic row from times given as offsets from ``START_MS``."""
    ts = START_MS + int(arrival_ms if ts_ms is None else ts_ms)
    value = json.dumps({"session_id": session_id, "aid": aid, "type": kind, "ts": ts})
    return msg_id, str(session_id), value, timestamp_at(arrival_ms)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=value.tzinfo or UTC).astimezone(UTC)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return type(value)(map(_normalize_value, value))
    return value


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(element) for element in value]
    if value is None or value != value:
        return 0, str(value)
    return 1, round(value, 6) if isinstance(value, float) else value


def collect_sorted_rows(result) -> list[tuple]:
    """Return the sorted rows of a DataFrame, Arrow table or list, with structs as tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    return sorted(map(_normalize_value, result), key=_sort_key)


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal, ignoring row order and floating-point rounding errors."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)
