"""DuckDB SQL for the results of :mod:`shoptrail.plans.logs`. The session time zone must be UTC."""

from shoptrail.plans.inputs_sql import HISTORY_ENTRIES, with_visit_no

SESSION_TAILS = """
SELECT id, session_id,
       row_number() OVER (PARTITION BY session_id ORDER BY ts DESC NULLS LAST, id DESC)::INT
           AS recency,
       aid, event_type, ts
FROM collected_events QUALIFY recency <= 30
"""

NESTED_EVENT_LOG = """
SELECT session_id AS session,
       list(struct_pack(aid, ts, type := event_type) ORDER BY ts, id) AS events
FROM (SELECT * REPLACE (coalesce(nullif(ts, 0), epoch_us(created_at) // 1000) AS ts)
      FROM collected_events)
WHERE session_id NOT IN (SELECT session_id FROM collected_events
                         GROUP BY session_id, date_trunc('minute', created_at) HAVING count(*) > 50)
GROUP BY session_id HAVING count(*) >= 2
"""

VISITS = f"""
SELECT session_id, visit_no, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) AS session_length, count(DISTINCT aid) AS n_items
FROM ({with_visit_no("collected_events", "created_at", "id")}) GROUP BY ALL
"""

ACTIVE_SESSIONS_PER_MINUTE = """
WITH logged AS (SELECT session_id, epoch_us(created_at) AS micros FROM collected_events),
minutes AS (
    SELECT unnest(generate_series((min(micros) + 59999999) // 60000000, max(micros) // 60000000))
        AS minute_no
    FROM logged),
alive AS (
    SELECT session_id,
           unnest(generate_series((micros + 59999999) // 60000000, micros // 60000000 + 30))
               AS minute_no
    FROM logged)
SELECT epoch_ms(minute_no * 60000) AS as_of, count(DISTINCT session_id) AS active_sessions
FROM minutes LEFT JOIN alive USING (minute_no) GROUP BY ALL
"""

HOURLY_LOG_STATS = """
SELECT date_trunc('hour', created_at) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS total_events,
       count(*) FILTER (event_type = 'clicks') AS total_clicks,
       count(*) FILTER (event_type = 'carts') AS total_carts,
       count(*) FILTER (event_type = 'orders') AS total_orders,
       count(DISTINCT session_id) AS unique_sessions, count(DISTINCT aid) AS unique_items
FROM collected_events GROUP BY window_start
"""

RECENT_HOURLY_TRAFFIC = f"""
SELECT row_number() OVER (ORDER BY window_start DESC)::INT AS recency, *
FROM ({HOURLY_LOG_STATS}) QUALIFY recency <= 24
"""

EXACT_REACH = """
SELECT grain, min(date_trunc(if(grain = 'hour', 'hour', 'day'), created_at)) AS period_start,
       count(*) AS total_events,
       count(DISTINCT session_id) AS unique_sessions, count(DISTINCT aid) AS unique_items
FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain FROM collected_events)
GROUP BY grain, date_trunc(nullif(grain, 'all'), created_at)
"""

TRAFFIC_SPIKES = """
WITH logged AS (SELECT id, epoch_us(created_at) // 60000000 AS minute_no FROM collected_events),
counts AS (
    SELECT minute_no, count(id) AS n
    FROM (SELECT unnest(generate_series(min(minute_no), max(minute_no))) AS minute_no FROM logged)
    LEFT JOIN logged USING (minute_no) GROUP BY ALL),
judged AS (
    SELECT *, sum(n) OVER baseline AS total,
           60 * sum(n * n) OVER baseline - total * total AS scatter
    FROM counts WINDOW baseline AS (ORDER BY minute_no ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER baseline = 60)
SELECT epoch_ms(minute_no * 60000) AS minute_start, n AS total_events,
       total / 60 AS baseline_mean, sqrt(scatter) / 60 AS baseline_std
FROM judged WHERE 60 * n > total AND (60 * n - total) * (60 * n - total) > 9 * scatter
"""

DURATION_OUTLIERS = """
SELECT session_id, if(duration_s > 1, 'LONG_SESSION', 'SHORT_SESSION') AS anomaly_type,
       session_length, started_at, duration_s
FROM (SELECT session_id, count(*) AS session_length, min(created_at) AS started_at,
             (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 1000000 AS duration_s
      FROM collected_events GROUP BY session_id)
WHERE duration_s > 86400 OR (session_length >= 2 AND duration_s < 1)
"""

LOG_ROWS_PER_DAY = """
SELECT log_name, created_at::DATE AS log_day, count(*) AS n_rows,
       count(DISTINCT session_id) AS sessions, min(id) AS min_id, max(id) AS max_id
FROM (SELECT 'collected_events' AS log_name, id, session_id, created_at FROM collected_events
      UNION ALL SELECT 'predictions_log', id, session_id, created_at FROM predictions_log)
GROUP BY ALL
"""

ITEM_STATS = f"""
SELECT aid, count(*) FILTER (type = 'clicks') AS total_clicks,
       count(*) FILTER (type = 'carts') AS total_carts,
       count(*) FILTER (type = 'orders') AS total_orders,
       coalesce(total_carts / nullif(total_clicks, 0), 0) AS click_to_cart_rate,
       coalesce(total_orders / nullif(total_clicks, 0), 0) AS click_to_order_rate,
       coalesce(total_orders / nullif(total_carts, 0), 0) AS cart_to_order_rate
FROM (SELECT aid, type FROM ({HISTORY_ENTRIES})
      UNION ALL SELECT aid, event_type FROM collected_events)
WHERE aid IS NOT NULL AND type IN ('clicks', 'carts', 'orders') GROUP BY aid
"""

_HITS_WITH_TIMESTAMP = """
SELECT e.id, e.session_id, e.aid, e.event_type, p.id AS prediction_id, p.model_used,
       list_contains(list_concat([], p.predicted_clicks, p.predicted_carts, p.predicted_orders),
                     e.aid) AS is_hit,
       e.created_at
FROM collected_events e
ASOF JOIN (FROM predictions_log QUALIFY id = max(id) OVER (PARTITION BY session_id, created_at)) p
    ON e.session_id = p.session_id AND e.created_at > p.created_at
WHERE e.event_type IN ('carts', 'orders')
  AND epoch_us(e.created_at) - epoch_us(p.created_at) <= 1800000000
"""

ONLINE_HITS = f"SELECT * EXCLUDE (created_at) FROM ({_HITS_WITH_TIMESTAMP})"

_HIT_RATE = """
count(*) AS total_actions, sum(is_hit::INT)::BIGINT AS total_hits, avg(is_hit::INT) AS hit_rate
"""

HIT_RATE_BY_MODEL = f"""
SELECT date_trunc('hour', created_at) AS hour_start, model_used, event_type, {_HIT_RATE}
FROM ({_HITS_WITH_TIMESTAMP}) GROUP BY ALL
"""

DASHBOARD_OVERVIEW = f"""
FROM (SELECT count(DISTINCT session_id) FILTER (
                 created_at >= (SELECT max(created_at) FROM collected_events) - INTERVAL 30 MINUTE
             ) AS active_sessions,
             count(*) AS total_events
      FROM collected_events)
POSITIONAL JOIN (
    SELECT count(*) AS total_predictions, count(DISTINCT session_id) AS unique_sessions,
           avg(latency_ms) AS avg_latency_ms, avg(session_length) AS avg_session_length
    FROM predictions_log)
POSITIONAL JOIN (SELECT {_HIT_RATE} FROM ({_HITS_WITH_TIMESTAMP}))
"""

MODEL_USAGE = """
SELECT model_used, count(*) AS count, 100 * count(*) / sum(count(*)) OVER () AS pct,
       avg(latency_ms) AS avg_latency
FROM predictions_log GROUP BY model_used
"""

RECENT_PREDICTIONS = """
SELECT row_number() OVER (ORDER BY created_at DESC, id DESC)::INT AS recency, *
FROM predictions_log QUALIFY recency <= 100
"""

PREDICTION_THROUGHPUT = """
SELECT date_trunc('minute', created_at) AS minute_start, count(*) AS predictions,
       count(*) / 60 AS avg_per_second, max(in_second) AS peak_per_second,
       count(*) FILTER (latency_ms >= 5000 AND NOT isnan(latency_ms)) AS over_target
FROM (SELECT *, count(*) OVER (PARTITION BY date_trunc('second', created_at)) AS in_second
      FROM predictions_log)
GROUP BY ALL
"""

_RECOMMENDED_ITEMS = """
SELECT id, model_used, 'clicks' AS objective, unnest(predicted_clicks) AS aid FROM predictions_log
UNION ALL SELECT id, model_used, 'carts', unnest(predicted_carts) FROM predictions_log
UNION ALL SELECT id, model_used, 'orders', unnest(predicted_orders) FROM predictions_log
"""

COVERAGE_AND_POPULARITY_BIAS = f"""
WITH catalogue AS (SELECT aid, count(*) AS popularity FROM collected_events GROUP BY aid)
SELECT *, predicted_popularity / actual_popularity AS bias
FROM (SELECT model_used, objective, count(*) AS entries, count(DISTINCT aid) AS n_items,
             100 * count(DISTINCT aid) FILTER (popularity > 0)
                 / nullif((SELECT count(*) FROM catalogue), 0) AS coverage_pct,
             avg(coalesce(popularity, 0)) AS predicted_popularity
      FROM ({_RECOMMENDED_ITEMS}) LEFT JOIN catalogue USING (aid)
      WHERE aid IS NOT NULL GROUP BY model_used, objective)
LEFT JOIN (SELECT event_type AS objective, avg(popularity) AS actual_popularity
           FROM collected_events JOIN catalogue USING (aid) GROUP BY ALL) USING (objective)
"""

LIST_DIVERSITY = f"""
WITH listed AS (
    SELECT id, model_used, objective, aid, embedding::DOUBLE[] AS vector
    FROM (SELECT DISTINCT * FROM ({_RECOMMENDED_ITEMS})) JOIN item_vectors USING (aid)
    WHERE list_dot_product(vector, vector) > 0)
SELECT model_used, objective, count(*) AS n_lists, avg(diversity) AS avg_diversity
FROM (SELECT id, x.model_used, objective,
             avg(1 - list_cosine_similarity(x.vector, y.vector)) AS diversity
      FROM listed x JOIN listed y USING (id, objective) WHERE x.aid < y.aid GROUP BY ALL)
GROUP BY ALL
"""
