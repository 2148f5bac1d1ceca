"""DuckDB SQL for the results of :mod:`shoptrail.plans.profiles`."""

from shoptrail.plans.inputs_sql import (
    HISTORY_ENTRIES,
    HISTORY_EVENTS,
    flatten_events_sql,
)

_ALL_DATASET_ENTRIES = f"""
SELECT 'history' AS dataset, aid, type FROM ({HISTORY_ENTRIES})
UNION ALL SELECT 'recent', aid, type FROM ({flatten_events_sql("recent_sessions")})
"""


def _dataset_totals_sql(dataset: str) -> str:
    return f"""
    SELECT *, coalesce(100 * events / nullif(sessions * n_items, 0), 0) AS density
    FROM (SELECT '{dataset}' AS dataset, (SELECT count(*) FROM {dataset}_sessions) AS sessions,
                 count(DISTINCT aid) AS n_items, count(*) AS events,
                 count(*) FILTER (type = 'clicks') AS n_clicks,
                 count(*) FILTER (type = 'carts') AS n_carts,
                 count(*) FILTER (type = 'orders') AS n_orders
          FROM ({flatten_events_sql(f"{dataset}_sessions")}))
    """


def _length_stats_sql(dataset: str) -> str:
    quantiles = (
        f"list(n ORDER BY n)[round((count(*) - 1) * 0.{pct})::BIGINT + 1] AS p{pct}"
        for pct in (50, 75, 90, 95)
    )
    return f"""
    SELECT '{dataset}' AS dataset, count(*) AS sessions, avg(n) AS mean_length,
           stddev_samp(n) AS std_length, min(n) AS min_length, {", ".join(quantiles)},
           max(n) AS max_length
    FROM (SELECT coalesce(len(events), 0) AS n FROM {dataset}_sessions)
    """


DATASET_TOTALS = (
    f"{_dataset_totals_sql('history')} UNION ALL {_dataset_totals_sql('recent')}"
)

SESSION_LENGTH_STATS = (
    f"{_length_stats_sql('history')} UNION ALL {_length_stats_sql('recent')}"
)

FLAT_EVENTS = f"SELECT *, epoch_ms(ts) AS event_time FROM ({HISTORY_ENTRIES})"

SESSION_SUMMARY = f"""
SELECT session, count(*) AS session_length,
       count(*) FILTER (type = 'clicks') AS n_clicks,
       count(*) FILTER (type = 'carts') AS n_carts,
       count(*) FILTER (type = 'orders') AS n_orders,
       count(DISTINCT aid) AS n_items, (max(ts) - min(ts)) / 1000 AS duration_s,
       CASE WHEN n_orders > 0 THEN 'buyer' WHEN n_carts > 0 THEN 'cart_abandoner'
            ELSE 'browse_only' END AS session_type
FROM ({HISTORY_ENTRIES}) GROUP BY session
"""

EVENT_TYPE_COUNTS = f"""
SELECT dataset, type AS event_type, count(*) AS count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS pct
FROM ({_ALL_DATASET_ENTRIES} UNION ALL SELECT 'collected', aid, event_type FROM collected_events)
GROUP BY dataset, type
"""

SESSION_LENGTH_HISTOGRAM = """
SELECT session_length, count(*) AS sessions,
       100 * sum(count(*)) OVER (ORDER BY session_length) / sum(count(*)) OVER () AS cumulative_pct
FROM (SELECT coalesce(len(events), 0) AS session_length FROM history_sessions)
GROUP BY session_length
"""

ITEM_PARETO = f"""
SELECT aid, row_number() OVER ranking AS rank, count,
       (sum(count) OVER ranking)::BIGINT AS cumulative_count,
       100 * rank / count(*) OVER () AS item_pct,
       100 * cumulative_count / sum(count) OVER () AS event_pct
FROM (SELECT aid, count(*) AS count FROM ({HISTORY_ENTRIES}) WHERE aid IS NOT NULL GROUP BY aid)
WINDOW ranking AS (ORDER BY count DESC, aid)
"""

ITEM_LONG_TAIL = f"""
SELECT (ranked.rank - 1)::INT AS rank, aid, count FROM ({ITEM_PARETO}) ranked
WHERE ranked.rank <= 5000
"""

HOUR_OF_DAY_COUNTS = f"""
SELECT *, (sum(count) OVER (PARTITION BY hour_of_day))::BIGINT AS hour_total
FROM (SELECT hour(epoch_ms(ts))::INT AS hour_of_day, type AS event_type, count(*) AS count
      FROM ({HISTORY_ENTRIES}) WHERE ts IS NOT NULL GROUP BY ALL)
"""

BEHAVIOUR_PROFILE = f"""
WITH entries AS ({HISTORY_ENTRIES}),
lengths AS (SELECT coalesce(len(events), 0) AS n FROM history_sessions),
gaps AS (SELECT ts - lag(ts) OVER (PARTITION BY session ORDER BY ts) AS gap FROM entries)
SELECT (SELECT avg(n) FROM lengths) AS avg_length,
       (SELECT if(count(*) > 0, greatest(stddev_pop(n), 2), NULL) FROM lengths) AS std_length,
       (SELECT avg(gap) / 1000 FROM gaps) AS avg_gap_s,
       avg((type = 'clicks')::INT) AS click_share,
       avg((type = 'carts')::INT) AS cart_share,
       avg((type = 'orders')::INT) AS order_share
FROM entries WHERE type IN ('clicks', 'carts', 'orders')
"""

WEEKDAY_BOUNCE_RATES = f"""
SELECT isodow(epoch_ms(ts))::INT AS day_of_week, count(*) AS events,
       count(*) FILTER (event_no = 1) AS sessions, count(*) FILTER (n = 1) AS bounces,
       100 * bounces / nullif(sessions, 0) AS bounce_pct
FROM (SELECT ts, row_number() OVER (PARTITION BY session ORDER BY ts) AS event_no,
             count(*) OVER (PARTITION BY session) AS n
      FROM ({HISTORY_EVENTS}))
GROUP BY day_of_week
"""

TIME_TO_PURCHASE = f"""
WITH history AS ({HISTORY_EVENTS}),
clicked AS (
    SELECT session, aid, min(ts) AS first_click_ts FROM history WHERE type = 'clicks' GROUP BY ALL),
bought AS (
    SELECT session, aid, first_click_ts, min(ts) AS order_ts
    FROM clicked JOIN history USING (session, aid)
    WHERE type = 'orders' AND ts >= first_click_ts GROUP BY ALL)
SELECT bought.*, (order_ts - first_click_ts) / 1000 AS seconds_to_order,
       count(*) FILTER (type = 'clicks') AS n_clicks, bool_or(type = 'carts') AS via_cart
FROM bought JOIN history USING (session, aid)
WHERE ts BETWEEN first_click_ts AND order_ts GROUP BY ALL
"""

CART_ABANDONMENT = f"""
WITH items AS (
    SELECT session, bool_or(type = 'carts') AS carted, bool_or(type = 'orders') AS ordered,
           sum(count(*)) OVER (PARTITION BY session) AS n,
           bool_or(bool_or(type = 'orders')) OVER (PARTITION BY session) AS any_order
    FROM ({HISTORY_EVENTS}) GROUP BY session, aid)
SELECT CASE WHEN n <= 3 THEN 'short' WHEN n <= 10 THEN 'medium' ELSE 'long' END AS length_band,
       count(DISTINCT session) AS cart_sessions,
       count(DISTINCT session) FILTER (NOT any_order) AS abandoned_sessions,
       count(*) AS carted_items, count(*) FILTER (NOT ordered) AS abandoned_items,
       abandoned_sessions / cart_sessions AS session_rate,
       abandoned_items / carted_items AS item_rate
FROM items WHERE carted GROUP BY length_band
"""

REPEAT_PURCHASES = f"""
SELECT aid, count(*) AS purchases, count(DISTINCT session) AS buyers,
       count(DISTINCT session) FILTER (gap IS NOT NULL) AS repeat_buyers,
       repeat_buyers / buyers AS repeat_rate, avg(gap) / 1000 AS avg_repeat_gap_s
FROM (SELECT *, ts - lag(ts) OVER (PARTITION BY session, aid ORDER BY ts) AS gap
      FROM (SELECT DISTINCT session, aid, ts FROM ({HISTORY_EVENTS}) WHERE type = 'orders'))
GROUP BY aid HAVING purchases >= 2
"""
