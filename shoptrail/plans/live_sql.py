"""DuckDB SQL for the final results of :mod:`shoptrail.plans.live`.

The session time zone must be UTC.
"""

from shoptrail.plans.exports_sql import SESSION_AND_ITEM_FUNNEL
from shoptrail.plans.inputs_sql import (
    VALIDATED_REQUESTS,
    CLICK_PREDICTIONS,
    LIST_PREDICTIONS,
    VALID_MESSAGES,
    with_visit_no,
)


def _windowed_events_sql(window_ms: int) -> str:
    return f"""
    SELECT *, epoch_ms(opens) AS window_start, epoch_ms(opens + {window_ms}) AS window_end
    FROM (SELECT *, ts // {window_ms} * {window_ms} AS opens FROM ({VALID_MESSAGES}))
    WHERE epoch_us(arrived_at) // 1000 - opens BETWEEN 0 AND {window_ms} + 120000 - 1
    """


def _match_predictions_sql(predictions_sql: str) -> str:
    return f"""
    SELECT e.msg_id, e.session_id AS session, epoch_ms(e.ts) AS event_time, e.aid AS actual_aid,
           e.type AS event_type, p.items AS predicted_items, list_contains(p.items, e.aid) AS hit,
           (e.ts - p.ts) / 1000 AS latency_s
    FROM ({VALID_MESSAGES}) e
    ASOF JOIN (FROM ({predictions_sql}) QUALIFY 1 = row_number() OVER (
                   PARTITION BY session_id, arrived_at ORDER BY msg_id DESC)) p
        ON e.session_id = p.session_id AND e.arrived_at > p.arrived_at
    """


_SESSIONIZED_MESSAGES = with_visit_no(f"({VALID_MESSAGES})", "arrived_at", "msg_id")

ACCEPTED_REQUESTS = (
    f"SELECT * EXCLUDE (accepted) FROM ({VALIDATED_REQUESTS}) WHERE accepted"
)

DECODED_MESSAGES = f"""
SELECT msg_id, session_id IS NOT NULL AS is_valid, session_id, aid, ts, type
FROM event_messages LEFT JOIN ({VALID_MESSAGES}) USING (msg_id)
"""

EXACT_MINUTE_FUNNEL = f"""
SELECT window_start, window_end, count(*) AS total_events,
       count(DISTINCT session_id) AS total_sessions,
       count(DISTINCT session_id) FILTER (type = 'clicks') AS sessions_with_clicks,
       count(DISTINCT session_id) FILTER (type = 'carts') AS sessions_with_carts,
       count(DISTINCT session_id) FILTER (type = 'orders') AS sessions_with_orders,
       count(DISTINCT aid) AS unique_items
FROM ({_windowed_events_sql(60_000)}) GROUP BY ALL
"""

TRENDING_ITEMS = f"""
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, aid)::INT AS rank,
       aid, count(*) AS count
FROM ({_windowed_events_sql(300_000)}) GROUP BY window_start, aid QUALIFY rank <= 10
"""

BOT_ALERTS = f"""
SELECT session_id, 'BOT_TRAFFIC' AS anomaly_type,
       json_object('event_count_per_min', count(*))::VARCHAR AS details, window_start AS detected_at
FROM ({_windowed_events_sql(60_000)}) GROUP BY session_id, window_start HAVING count(*) > 50
"""

LARGE_CART_ALERTS = f"""
SELECT msg_id, session_id, 'LARGE_CART' AS anomaly_type, arrived_at AS detected_at
FROM (FROM ({_SESSIONIZED_MESSAGES}) WHERE type = 'carts' QUALIFY 1 = row_number() OVER (
          PARTITION BY session_id, visit_no, aid ORDER BY arrived_at, msg_id))
QUALIFY row_number() OVER (PARTITION BY session_id, visit_no ORDER BY arrived_at, msg_id) = 51
"""

CLICK_FRAUD_ALERTS = f"""
SELECT msg_id, session_id, aid, 'CLICK_FRAUD' AS anomaly_type, arrived_at AS detected_at
FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY arrived_at, msg_id)
              - row_number() OVER (PARTITION BY session_id, aid, type ORDER BY arrived_at, msg_id)
                AS run
      FROM ({_SESSIONIZED_MESSAGES}))
WHERE type = 'clicks'
QUALIFY 5 = row_number() OVER (
    PARTITION BY session_id, visit_no, aid, run ORDER BY arrived_at, msg_id)
"""

_ALL_ALERTS = f"""
FROM ({BOT_ALERTS})
UNION ALL BY NAME FROM ({LARGE_CART_ALERTS})
UNION ALL BY NAME FROM ({CLICK_FRAUD_ALERTS})
"""

ANOMALY_BREAKDOWN = f"""
SELECT anomaly_type, count(*) AS total_alerts, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (recency <= 50) AS recent_alerts, max(detected_at) AS last_detected_at
FROM (SELECT *, row_number() OVER (ORDER BY detected_at DESC, anomaly_type) AS recency
      FROM ({_ALL_ALERTS}))
GROUP BY anomaly_type
"""

RECENT_ALERTS = f"""
SELECT row_number() OVER (
           ORDER BY detected_at DESC, anomaly_type DESC, session_id DESC, msg_id DESC
       )::INT AS recency,
       detected_at, anomaly_type, session_id, msg_id, details
FROM ({_ALL_ALERTS}) QUALIFY recency <= 50
"""

LATEST_VISITS = f"""
SELECT session_id, count(*) AS session_length, min(arrived_at) AS started_at,
       max(arrived_at) + INTERVAL 30 MINUTE AS expires_at,
       list(aid ORDER BY arrived_at, msg_id)[-50:] AS recent_aids
FROM (FROM ({_SESSIONIZED_MESSAGES}) QUALIFY visit_no = max(visit_no) OVER (PARTITION BY session_id))
GROUP BY session_id
"""

ENRICHED_EVENTS = f"""
SELECT msg_id, session_id, aid,
       hour(epoch_ms(ts))::INT AS hour_of_day, isodow(epoch_ms(ts))::INT AS day_of_week,
       count(*) OVER so_far AS session_length,
       (epoch_us(arrived_at) - min(epoch_us(arrived_at)) OVER so_far) / 1e6 AS session_duration_s,
       (epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER so_far) / 1e6 AS since_previous_s,
       coalesce(count(*) FILTER (type = 'carts') OVER so_far
           / nullif(count(*) FILTER (type = 'clicks') OVER so_far, 0), 0) AS click_to_cart_rate
FROM ({_SESSIONIZED_MESSAGES})
WINDOW so_far AS (PARTITION BY session_id, visit_no ORDER BY arrived_at, msg_id)
"""

LIST_OUTCOMES = f"""
SELECT msg_id, session, actual_aid, event_type, predicted_items[:20] AS predictions, hit, latency_s
FROM ({_match_predictions_sql(LIST_PREDICTIONS)})
"""

CLICK_OUTCOMES = (
    f"SELECT * EXCLUDE (event_type) FROM ({_match_predictions_sql(CLICK_PREDICTIONS)})"
)

EVALUATION_DELAY_STATS = f"""
SELECT count(*) AS evaluated, count(*) FILTER (hit) AS hits,
       coalesce(avg(latency_s), 0) AS avg_latency_s,
       min(latency_s) AS min_latency_s, max(latency_s) AS max_latency_s
FROM ({LIST_OUTCOMES})
"""

FUNNEL_STAGES = f"""
WITH funnels AS (
    SELECT 'batch' AS source, * FROM ({SESSION_AND_ITEM_FUNNEL})
    UNION ALL BY NAME
    (SELECT 'live' AS source, * FROM ({EXACT_MINUTE_FUNNEL}) ORDER BY window_start DESC LIMIT 1))
SELECT source, unnest([1, 2, 3, 4]) AS stage_no,
       unnest(['Sessions', 'Clicks', 'Carts', 'Orders']) AS stage,
       unnest([total_sessions, sessions_with_clicks, sessions_with_carts, sessions_with_orders])
           AS count,
       source = (SELECT min(source) FROM funnels) AS shown
FROM funnels
"""

SESSION_HISTORIES = f"""
SELECT session_id, coalesce(history, []) AS events,
       coalesce([entry.aid FOR entry IN history], []) AS aids,
       coalesce(len(history), 0) AS session_length
FROM (SELECT DISTINCT session_id FROM ({VALIDATED_REQUESTS}) WHERE session_id IS NOT NULL)
LEFT JOIN (
    SELECT session_id,
           list(struct_pack(aid, ts, type := event_type) ORDER BY created_at, request_id) AS history
    FROM (FROM ({with_visit_no(f"({ACCEPTED_REQUESTS})", "created_at", "request_id")})
          QUALIFY visit_no = max(visit_no) OVER (PARTITION BY session_id))
    GROUP BY session_id) USING (session_id)
"""

ABANDONED_CARTS = f"""
SELECT session_id, min(arrived_at) AS started_at,
       max(arrived_at) + INTERVAL 30 MINUTE AS expired_at,
       list(aid ORDER BY aid) FILTER (type = 'carts' AND age = 1) AS cart_aids,
       bool_or(type = 'orders') AS has_orders
FROM (SELECT *, row_number() OVER (
                    PARTITION BY session_id, visit_no, aid, type IN ('carts', 'orders')
                    ORDER BY arrived_at DESC, msg_id DESC) AS age
      FROM ({_SESSIONIZED_MESSAGES}))
GROUP BY session_id, visit_no
HAVING cart_aids IS NOT NULL AND expired_at < (SELECT max(arrived_at) FROM ({VALID_MESSAGES}))
"""

TOPIC_HEALTH = f"""
SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS messages,
       count(*) - count(lag) AS n_invalid, count(*) FILTER (into_minute < 0) AS n_early,
       count(*) FILTER (into_minute >= 180000) AS n_late,
       count(*) FILTER (into_minute BETWEEN 0 AND 179999) AS n_kept,
       list(lag ORDER BY lag)[(count(lag) + 1) // 2] AS p50_lag_s,
       list(lag ORDER BY lag)[(99 * count(lag) + 99) // 100] AS p99_lag_s
FROM (SELECT arrived_at, (epoch_us(arrived_at) - ts::HUGEINT * 1000) / 1e6 AS lag,
             epoch_us(arrived_at) // 1000 - ts::HUGEINT // 60000 * 60000 AS into_minute
      FROM event_messages LEFT JOIN ({VALID_MESSAGES}) USING (msg_id, arrived_at))
GROUP BY hour_start
"""
