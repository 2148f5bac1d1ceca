"""Event types and the schemas of the input tables.

``aid`` is an item id and ``ts`` is the client timestamp in epoch milliseconds. TIMESTAMP columns
hold server timestamps. Event types are free-form strings and are always matched exactly.
"""

CLICKS = "clicks"
CARTS = "carts"
ORDERS = "orders"

# The known event types, which are also the recommendation objectives.
EVENT_TYPES = (CLICKS, CARTS, ORDERS)
BUY_TYPES = (CARTS, ORDERS)
PREDICTED_LISTS = tuple(f"predicted_{objective}" for objective in EVENT_TYPES)

EVENT_FIELDS = ("aid", "ts", "type")
EVENT_ARRAY_TYPE = "ARRAY<STRUCT<aid: BIGINT, ts: BIGINT, type: STRING>>"
SESSIONS_SCHEMA = f"session BIGINT, events {EVENT_ARRAY_TYPE}"
LABELS_SCHEMA = "session BIGINT, labels STRUCT<clicks: BIGINT, carts: ARRAY<BIGINT>, orders: ARRAY<BIGINT>>"
LINES_SCHEMA = "line_no BIGINT, line STRING"
REQUESTS_SCHEMA = "request_id BIGINT, body STRING, received_at TIMESTAMP"
MESSAGES_SCHEMA = "msg_id BIGINT, msg_key STRING, value STRING, arrived_at TIMESTAMP"
EVENT_LOG_SCHEMA = "id BIGINT, session_id BIGINT, aid BIGINT, event_type STRING, ts BIGINT, created_at TIMESTAMP"
PREDICTION_LOG_SCHEMA = (
    "id BIGINT, session_id BIGINT, model_used STRING, session_length BIGINT, "
    "predicted_clicks ARRAY<BIGINT>, predicted_carts ARRAY<BIGINT>, "
    "predicted_orders ARRAY<BIGINT>, latency_ms DOUBLE, created_at TIMESTAMP"
)
HIT_LOG_SCHEMA = (
    "id BIGINT, session_id BIGINT, aid BIGINT, event_type STRING, is_hit BOOLEAN, "
    "created_at TIMESTAMP"
)
ITEM_VECTORS_SCHEMA = "aid BIGINT, embedding ARRAY<FLOAT>"
ENCODER_WEIGHTS_SCHEMA = "tensor STRING, n_rows INT, n_cols INT, weights ARRAY<FLOAT>"

TABLE_SCHEMAS = {
    "history_sessions": SESSIONS_SCHEMA,
    "recent_sessions": SESSIONS_SCHEMA,
    "session_lines": LINES_SCHEMA,
    "prediction_lines": LINES_SCHEMA,
    "event_requests": REQUESTS_SCHEMA,
    "event_messages": MESSAGES_SCHEMA,
    "prediction_messages": MESSAGES_SCHEMA,
    "collected_events": EVENT_LOG_SCHEMA,
    "predictions_log": PREDICTION_LOG_SCHEMA,
    "item_vectors": ITEM_VECTORS_SCHEMA,
    "encoder_weights": ENCODER_WEIGHTS_SCHEMA,
}
