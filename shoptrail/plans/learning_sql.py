"""DuckDB SQL for the deterministic part of the results of :mod:`shoptrail.plans.learning`."""

from shoptrail.plans.inputs_sql import HISTORY_EVENTS

SESSION_FEATURES = f"""
SELECT session, count(*) FILTER (type = 'clicks') AS n_clicks,
       count(*) FILTER (type = 'carts') AS n_carts, count(*) FILTER (type = 'orders') AS n_orders,
       count(DISTINCT aid) AS n_items, (max(ts) - min(ts)) / 1000 AS duration_s
FROM ({HISTORY_EVENTS}) GROUP BY session
"""
