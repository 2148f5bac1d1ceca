"""DuckDB reference queries for :mod:`shoptrail.plans.exports`."""

from shoptrail.plans.inputs_sql import VALID_SESSION_LINES, flatten_events_sql

_ENTRIES = flatten_events_sql(f"({VALID_SESSION_LINES})")

_RATES = """
    coalesce(sessions_with_carts / nullif(sessions_with_clicks, 0), 0) AS click_to_cart_rate,
    coalesce(sessions_with_orders / nullif(sessions_with_carts, 0), 0) AS cart_to_order_rate,
    coalesce(sessions_with_orders / nullif(sessions_with_clicks, 0), 0) AS click_to_order_rate
"""

CONVERTED_SESSIONS = f"SELECT session, events FROM ({VALID_SESSION_LINES})"

HOURLY_TRAFFIC = f"""
SELECT date_trunc('hour', epoch_ms(ts)) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS total_events,
       count(*) FILTER (type = 'clicks') AS total_clicks,
       count(*) FILTER (type = 'carts') AS total_carts,
       count(*) FILTER (type = 'orders') AS total_orders
FROM ({_ENTRIES}) WHERE ts IS NOT NULL GROUP BY window_start
"""

NEWEST_STORED_HOURS = f"""
SELECT row_number() OVER (ORDER BY window_start DESC)::INT AS recency, *
FROM ({HOURLY_TRAFFIC}) QUALIFY recency <= 24
"""

SESSION_AND_ITEM_FUNNEL = f"""
WITH entries AS ({_ENTRIES}),
by_session AS (
    SELECT count(DISTINCT session) AS total_sessions,
           count(DISTINCT session) FILTER (type = 'clicks') AS sessions_with_clicks,
           count(DISTINCT session) FILTER (type = 'carts') AS sessions_with_carts,
           count(DISTINCT session) FILTER (type = 'orders') AS sessions_with_orders, {_RATES}
    FROM entries),
by_item AS (
    SELECT count(*) FILTER (types @> ['clicks']) AS items_clicked,
           count(*) FILTER (types @> ['clicks', 'carts']) AS items_clicked_then_carted,
           count(*) FILTER (types @> ['clicks', 'carts', 'orders']) AS items_clicked_carted_ordered
    FROM (SELECT list(type) AS types FROM entries WHERE aid IS NOT NULL GROUP BY session, aid))
FROM by_session POSITIONAL JOIN by_item WHERE total_sessions > 0
"""

POPULAR_ITEMS = f"""
SELECT 'all_time' AS time_scope, type AS event_type, aid, count(*) AS count,
       row_number() OVER (PARTITION BY type ORDER BY count(*) DESC, aid)::INT AS rank
FROM ({_ENTRIES}) WHERE aid IS NOT NULL AND type IS NOT NULL
GROUP BY type, aid QUALIFY rank <= 100
"""

TOP_TEN_ITEMS = f"""
SELECT event_type, rank, aid, count FROM ({POPULAR_ITEMS})
WHERE rank <= 10 AND event_type IN ('clicks', 'carts', 'orders')
"""

SESSION_SEGMENTS = f"""
SELECT CASE WHEN types @> ['orders'] THEN 'buyer' WHEN types @> ['carts'] THEN 'cart_abandoner'
            ELSE 'browse_only' END AS session_type,
       count(*) AS count, avg(len(types)) AS avg_length, avg(duration) AS avg_duration_sec,
       100 * count(*) / sum(count(*)) OVER () AS pct_of_total
FROM (SELECT list(type) AS types, (max(ts) - min(ts)) / 1000 AS duration
      FROM ({_ENTRIES}) GROUP BY session)
GROUP BY session_type
"""

VISIT_FUNNEL = f"""
SELECT (SELECT count(*) FROM ({VALID_SESSION_LINES})) AS total_sessions,
       count(DISTINCT session) AS sessions_with_clicks,
       count(DISTINCT session) FILTER (type = 'carts') AS sessions_with_carts,
       count(DISTINCT session) FILTER (type = 'orders') AS sessions_with_orders, {_RATES}
FROM ({_ENTRIES})
"""

DASHBOARD_PANELS = f"""
SELECT 'funnel' AS panel, 1 AS rank, NULL::VARCHAR AS session_type, figure, value
FROM (SELECT COLUMNS(*)::DOUBLE FROM ({VISIT_FUNNEL}))
UNPIVOT INCLUDE NULLS (value FOR figure IN (COLUMNS(*)))
UNION ALL
SELECT 'segments', rank, session_type, figure, value
FROM (SELECT * REPLACE (count::DOUBLE AS count),
             row_number() OVER (ORDER BY count DESC, session_type)::INT AS rank
      FROM ({SESSION_SEGMENTS}))
UNPIVOT INCLUDE NULLS (value FOR figure IN (count, avg_length, avg_duration_sec, pct_of_total))
"""
