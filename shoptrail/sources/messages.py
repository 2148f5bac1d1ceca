"""Encode and decode the JSON messages exchanged by shop services, in batch or streaming mode."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    struct,
    to_json,
    try_element_at,
    unix_millis,
    when,
)

from shoptrail.functions.clock import resolve_event_ts
from shoptrail.functions.lists import or_empty
from shoptrail.functions.strict_json import (
    as_integer,
    as_string,
    is_absent,
    with_columns_once,
    with_parsed_json,
)

_EVENT_FIELDS = (
    "session_id: BIGINT, session: VARIANT, aid: BIGINT, ts: BIGINT, type: VARIANT"
)
_REQUEST_FIELDS = "session_id: VARIANT, aid: VARIANT, ts: VARIANT, type: VARIANT"


def decode_events(messages: DataFrame) -> DataFrame:
    """Add ``is_valid``, ``session_id``, ``aid``, ``ts`` and ``type`` to event messages.

    One producer sends the id as ``session``, which is used when ``session_id`` is null or missing.
    A valid message has an integer session id, ``aid`` and ``ts``, and a string ``type``. All four
    fields are null for invalid messages.
    """
    fields = {
        "session_id": coalesce("doc.session_id", as_integer(col("doc.session"))),
        "aid": col("doc.aid"),
        "ts": col("doc.ts"),
        "type": as_string(col("doc.type")),
    }
    is_valid = expr(" AND ".join(f"{name} IS NOT NULL" for name in fields))
    return with_columns_once(
        with_parsed_json(messages, "value", _EVENT_FIELDS), fields
    ).select(
        *messages.columns,
        is_valid.alias("is_valid"),
        *(when(is_valid, col(name)).alias(name) for name in fields),
    )


def valid_events(messages: DataFrame, keep_skipped: bool = False) -> DataFrame:
    """Return the valid event messages as ``msg_id, arrived_at, session_id, aid, ts, type``.

    With ``keep_skipped``, invalid messages are retained with a null ``session_id``.
    """
    decoded_df = decode_events(messages).filter(col("is_valid") | keep_skipped)
    return decoded_df.select("msg_id", "arrived_at", "session_id", "aid", "ts", "type")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's event fields and a rejection ``reason``, which is null if it is accepted.

    The body must be a JSON object with an integer ``session_id`` and ``aid``, a string ``type`` and
    a ``ts`` that is an integer, null or missing. Without a usable ``ts``, ``received_at`` is used.
    """
    client_ts = as_integer(col("doc.ts"))
    fields = {
        "session_id": as_integer(col("doc.session_id")),
        "aid": as_integer(col("doc.aid")),
        "event_type": as_string(col("doc.type")),
        "ts": resolve_event_ts(client_ts, col("received_at")),
    }
    rejection_reason = (
        when(col("doc").isNull(), "body is not a JSON object")
        .when(col("session_id").isNull(), "session_id is not an integer")
        .when(col("aid").isNull(), "aid is not an integer")
        .when(col("event_type").isNull(), "type is not a string")
        .when(client_ts.isNull() & ~is_absent(col("doc.ts")), "ts is not an integer")
    )
    parsed_df = with_parsed_json(requests, "body", _REQUEST_FIELDS)
    return (
        with_columns_once(parsed_df, fields)
        .withColumn("reason", rejection_reason)
        .drop("doc")
    )


def accepted_events(validated_df: DataFrame) -> DataFrame:
    """Return accepted requests in the :func:`valid_events` schema, using their id as ``msg_id``."""
    return validated_df.filter(col("reason").isNull()).select(
        col("request_id").alias("msg_id"),
        col("received_at").alias("arrived_at"),
        "session_id",
        "aid",
        "ts",
        col("event_type").alias("type"),
    )


def decode_predictions(
    messages: DataFrame, objective: str | None = None, keep_skipped: bool = False
) -> DataFrame:
    """Decode prediction messages into ``msg_id, arrived_at, session_id, ts, items``.

    A message contains either a single ranked list or a map from objective to list. The map format
    is read if ``objective`` is set, and the list format otherwise; the other format is skipped.
    A missing list defaults to empty and a missing ``ts`` defaults to the arrival time.
    With ``keep_skipped``, skipped messages are retained with a null ``session_id``.
    """
    predictions_type = "ARRAY<BIGINT>"
    items = col("doc.predictions")
    if objective is not None:
        predictions_type = "MAP<STRING, ARRAY<BIGINT>>"
        items = try_element_at(items, lit(objective))
    return (
        with_parsed_json(
            messages,
            "value",
            f"session: BIGINT, ts: BIGINT, predictions: {predictions_type}",
        )
        .filter(col("doc.session").isNotNull() | keep_skipped)
        .select(
            "msg_id",
            "arrived_at",
            col("doc.session").alias("session_id"),
            coalesce("doc.ts", unix_millis("arrived_at")).alias("ts"),
            or_empty(items).alias("items"),
        )
    )


def encode_messages(
    df: DataFrame,
    key_col: str,
    *fields: Column | str,
    origin: Sequence[str] = ("arrived_at", "msg_id"),
) -> DataFrame:
    """Encode rows as ``key, value, origin``, with a string key and the fields as a JSON object.

    ``origin`` names the timestamp and id columns of the source record, which determine the
    message's order within a topic.
    """
    origin_time, origin_id = map(col, origin)
    return df.select(
        col(key_col).cast("string").alias("key"),
        to_json(
            struct(*fields), {"ignoreNullFields": "false", "timeZone": "UTC"}
        ).alias("value"),
        struct(origin_time.alias("time"), origin_id.alias("id")).alias("origin"),
    )
