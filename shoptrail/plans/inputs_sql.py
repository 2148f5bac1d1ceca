"""DuckDB SQL for the parsed and flattened inputs that the other ``*_sql`` modules build on."""


def _json_object_or_null(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN if(json_type({expr}) = 'OBJECT', {expr}, NULL) END"


def _json_integer_or_null(expr: str) -> str:
    return f"if(json_type({expr}) IN ('BIGINT', 'UBIGINT'), try_cast({expr} AS BIGINT), NULL)"


def _text(expr: str) -> str:
    return f"if(json_type({expr}) = 'VARCHAR', ({expr}) ->> '$', NULL)"


def _is_json_null(expr: str) -> str:
    return f"coalesce(json_type({expr}), 'NULL') = 'NULL'"


def _is_integer_or_null(expr: str) -> str:
    return f"({_is_json_null(expr)} OR {_json_integer_or_null(expr)} IS NOT NULL)"


def _transform_json_array(expr: str, element_expr: str) -> str:
    return f"list_transform(json_extract({expr}, '$[*]'), lambda entry: {element_expr})"


def _is_valid_array_or_null(expr: str, element_predicate: str) -> str:
    all_valid = (
        f"NOT list_contains({_transform_json_array(expr, element_predicate)}, false)"
    )
    return f"({_is_json_null(expr)} OR (json_type({expr}) = 'ARRAY' AND {all_valid}))"


def flatten_events_sql(sessions: str) -> str:
    """Return SQL that flattens nested sessions into one row per ``events`` element."""
    return f"""
    SELECT session, seq, entry.aid AS aid, entry.ts AS ts, entry.type AS type
    FROM (SELECT session, generate_subscripts(events, 1) - 1 AS seq, unnest(events) AS entry
          FROM {sessions})
    """


def complete_events_sql(sessions: str) -> str:
    """Return SQL that selects the events with non-null ``aid``, ``ts`` and ``type``."""
    return f"""
    FROM ({flatten_events_sql(sessions)}) WHERE aid IS NOT NULL AND ts IS NOT NULL AND type IS NOT NULL
    """


HISTORY_ENTRIES = flatten_events_sql("history_sessions")
HISTORY_EVENTS = complete_events_sql("history_sessions")
RECENT_EVENTS = complete_events_sql("recent_sessions")

_EVENT_IS_VALID = f"""
    coalesce(json_type(entry), 'NULL') IN ('NULL', 'OBJECT')
    AND {_is_integer_or_null("entry.aid")} AND {_is_integer_or_null("entry.ts")}
    AND coalesce(json_type(entry.type), 'NULL') IN ('NULL', 'VARCHAR')
"""
_EVENT_STRUCT = f"""
    if(json_type(entry) = 'OBJECT',
       struct_pack(aid := {_json_integer_or_null("entry.aid")},
                   ts := {_json_integer_or_null("entry.ts")},
                   type := {_text("entry.type")}),
       NULL)
"""

VALID_SESSION_LINES = f"""
SELECT line_no, {_json_integer_or_null("doc.session")} AS session,
       if(json_type(doc.events) = 'ARRAY', {_transform_json_array("doc.events", _EVENT_STRUCT)}, NULL) AS events
FROM (SELECT line_no, ({_json_object_or_null("line")})::JSON AS doc FROM session_lines)
WHERE session IS NOT NULL AND {_is_valid_array_or_null("doc.events", _EVENT_IS_VALID)}
"""

VALID_PREDICTION_LINES = f"""
SELECT line_no, {_json_integer_or_null("doc.session")} AS session,
       coalesce({_transform_json_array("doc.predictions", _json_integer_or_null("entry"))}, []) AS predictions
FROM (SELECT line_no, ({_json_object_or_null("line")})::JSON AS doc FROM prediction_lines)
WHERE session IS NOT NULL AND {_is_valid_array_or_null("doc.predictions", _is_integer_or_null("entry"))}
"""

VALID_MESSAGES = f"""
FROM (SELECT msg_id, arrived_at,
             if({_is_json_null("doc.session_id")}, {_json_integer_or_null("doc.session")},
                {_json_integer_or_null("doc.session_id")}) AS session_id,
             {_json_integer_or_null("doc.aid")} AS aid, {_json_integer_or_null("doc.ts")} AS ts, {_text("doc.type")} AS type
      FROM (SELECT *, ({_json_object_or_null("value")})::JSON AS doc FROM event_messages))
WHERE COLUMNS(*) IS NOT NULL
"""

VALIDATED_REQUESTS = f"""
SELECT request_id, {_json_integer_or_null("doc.session_id")} AS session_id, {_json_integer_or_null("doc.aid")} AS aid,
       {_text("doc.type")} AS event_type,
       coalesce(nullif({_json_integer_or_null("doc.ts")}, 0), epoch_us(received_at) // 1000) AS ts,
       received_at AS created_at,
       session_id IS NOT NULL AND aid IS NOT NULL AND event_type IS NOT NULL
           AND {_is_integer_or_null("doc.ts")} AS accepted
FROM (SELECT *, ({_json_object_or_null("body")})::JSON AS doc FROM event_requests)
"""


def _prediction_messages(json_type: str, items_expr: str, arrays_expr: str) -> str:
    is_valid_array = _is_valid_array_or_null("listed", _is_integer_or_null("entry"))
    return f"""
    SELECT msg_id, arrived_at, {_json_integer_or_null("doc.session")} AS session_id,
           coalesce({_json_integer_or_null("doc.ts")}, epoch_us(arrived_at) // 1000) AS ts,
           coalesce({_transform_json_array(items_expr, _json_integer_or_null("entry"))}, []) AS items
    FROM (SELECT *, ({_json_object_or_null("value")})::JSON AS doc FROM prediction_messages)
    WHERE session_id IS NOT NULL AND {_is_integer_or_null("doc.ts")}
      AND coalesce(json_type(doc.predictions), 'NULL') IN ('NULL', '{json_type}')
      AND coalesce(list_bool_and([{is_valid_array} FOR listed IN {arrays_expr}]), true)
    """


LIST_PREDICTIONS = _prediction_messages("ARRAY", "doc.predictions", "[doc.predictions]")
CLICK_PREDICTIONS = _prediction_messages(
    "OBJECT", "doc.predictions.clicks", "json_extract(doc.predictions, '$.*')"
)


def with_visit_no(relation: str, time_col: str, tie_breaker: str) -> str:
    """Return SQL that adds ``visit_no``, incremented after each inactivity gap over 30 minutes."""
    return f"""
    SELECT * EXCLUDE (pause), (sum(coalesce(pause > 1800000000, true)::INT) OVER (
               PARTITION BY session_id ORDER BY {time_col}, {tie_breaker}))::BIGINT AS visit_no
    FROM (SELECT *, epoch_us({time_col}) - lag(epoch_us({time_col})) OVER (
                        PARTITION BY session_id ORDER BY {time_col}, {tie_breaker}) AS pause
          FROM {relation})
    """
