"""DuckDB SQL for the results of :mod:`shoptrail.plans.item_graph`."""

from shoptrail.plans.inputs_sql import HISTORY_ENTRIES, HISTORY_EVENTS


def _event_pairs_sql(events_sql: str, window_ms: int) -> str:
    return f"""
    WITH tail AS (
        FROM ({events_sql})
        QUALIFY row_number() OVER (PARTITION BY session ORDER BY ts DESC, seq DESC) <= 30)
    SELECT session, x.aid AS aid1, y.aid AS aid2, x.ts AS ts1, y.type AS type2
    FROM tail x JOIN tail y USING (session)
    WHERE x.aid <> y.aid AND abs(x.ts - y.ts) < {window_ms}
    """


def _buy_pairs_sql(events_sql: str) -> str:
    buys_sql = f"FROM ({events_sql}) WHERE type IN ('carts', 'orders')"
    return f"SELECT DISTINCT session, aid1, aid2 FROM ({_event_pairs_sql(buys_sql, 14 * 86_400_000)})"


def carts_orders_matrix_sql(events_sql: str) -> str:
    """Return SQL that builds the carts-orders matrix from flattened events."""
    return f"""
    SELECT aid1, aid2,
           sum(CASE type2 WHEN 'carts' THEN 6 WHEN 'orders' THEN 3 ELSE 1 END)::BIGINT AS weight
    FROM ({_event_pairs_sql(events_sql, 86_400_000)}) WHERE type2 IN ('clicks', 'carts', 'orders')
    GROUP BY aid1, aid2
    QUALIFY row_number() OVER (PARTITION BY aid1 ORDER BY weight DESC, aid2 DESC) <= 15
    """


def buy2buy_matrix_sql(events_sql: str) -> str:
    """Return SQL that builds the buy2buy matrix from flattened events."""
    return f"""
    SELECT aid1, aid2, count(*) AS weight FROM ({_buy_pairs_sql(events_sql)}) GROUP BY aid1, aid2
    QUALIFY row_number() OVER (PARTITION BY aid1 ORDER BY weight DESC, aid2 DESC) <= 15
    """


def clicks_matrix_sql(events_sql: str) -> str:
    """Return SQL for the clicks matrix of flattened events; each weight is ``numerator / span``."""
    return f"""
    WITH bounds AS (SELECT min(ts) AS low, greatest(max(ts) - min(ts), 1) AS span FROM ({events_sql}))
    SELECT aid1, aid2, span, sum(span + 3 * (ts1 - low)) AS numerator
    FROM (SELECT *, (SELECT low FROM bounds) AS low, (SELECT span FROM bounds) AS span
          FROM ({_event_pairs_sql(events_sql, 86_400_000)}))
    GROUP BY aid1, aid2, span
    QUALIFY row_number() OVER (PARTITION BY aid1 ORDER BY numerator DESC, aid2 DESC) <= 20
    """


COVISIT_PAIRS = _event_pairs_sql(HISTORY_EVENTS, 86_400_000)
BUY_PAIRS = _buy_pairs_sql(HISTORY_EVENTS)
CARTS_ORDERS_MATRIX = carts_orders_matrix_sql(HISTORY_EVENTS)
BUY2BUY_MATRIX = buy2buy_matrix_sql(HISTORY_EVENTS)

CLICKS_MATRIX = f"""
SELECT aid1, aid2, numerator / span AS weight FROM ({clicks_matrix_sql(HISTORY_EVENTS)})
"""

ALL_MATRICES = f"""
SELECT 'clicks' AS matrix, * FROM ({CLICKS_MATRIX})
UNION ALL SELECT 'carts_orders', * FROM ({CARTS_ORDERS_MATRIX})
UNION ALL SELECT 'buy2buy', * FROM ({BUY2BUY_MATRIX})
"""

_HISTORY_AND_LOG = f"""
SELECT 'history ' || session AS session, seq, aid, ts, type FROM ({HISTORY_EVENTS})
UNION ALL
SELECT 'log ' || session_id, id, aid, coalesce(nullif(ts, 0), epoch_us(created_at) // 1000),
       event_type
FROM collected_events
"""

REBUILT_BUYING_MATRICES = f"""
SELECT 'carts_orders' AS matrix, * FROM ({carts_orders_matrix_sql(_HISTORY_AND_LOG)})
UNION ALL SELECT 'buy2buy', * FROM ({buy2buy_matrix_sql(_HISTORY_AND_LOG)})
"""

_BASKETS = f"""
SELECT *, count(*) OVER (PARTITION BY aid) AS holders, count(DISTINCT session) OVER () AS n
FROM (SELECT DISTINCT session, aid FROM ({HISTORY_ENTRIES})
      WHERE aid IS NOT NULL AND type IN ('carts', 'orders'))
"""

ASSOCIATION_RULES = f"""
WITH items AS ({_BASKETS})
SELECT x.aid AS aid1, y.aid AS aid2, count(*) AS baskets, count(*) / x.n AS support,
       count(*) / x.holders AS confidence, count(*) * x.n / (x.holders * y.holders) AS lift
FROM items x JOIN items y ON x.session = y.session AND x.aid <> y.aid
GROUP BY x.aid, y.aid, x.n, x.holders, y.holders HAVING count(*) >= 2
"""


def _extend_item_sets_sql(item_sets_cte: str) -> str:
    return f"""
    SELECT session, list_append(aids, aid) AS aids, items.n
    FROM {item_sets_cte} smaller JOIN items USING (session) WHERE aid > smaller.aids[-1]
    QUALIFY count(*) OVER (PARTITION BY smaller.aids, aid) >= greatest(2, ceil(items.n / 2000))
    """


FREQUENT_ITEM_SETS = f"""
WITH items AS ({_BASKETS}),
ones AS (SELECT session, [aid] AS aids FROM items),
twos AS ({_extend_item_sets_sql("ones")}), threes AS ({_extend_item_sets_sql("twos")}), fours AS ({_extend_item_sets_sql("threes")})
SELECT aids, len(aids)::INT AS set_size, count(*) AS baskets, count(*) / n AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) GROUP BY aids, n
"""

AFFINITY_GROUPS = f"""
WITH RECURSIVE strong AS (FROM ({BUY2BUY_MATRIX}) WHERE weight >= 2),
mutual AS (SELECT aid1, aid2 FROM strong INTERSECT SELECT aid2, aid1 FROM strong),
reached(aid, origin) AS (
    SELECT aid1, aid1 FROM mutual
    UNION SELECT aid2, origin FROM reached JOIN mutual ON aid = aid1 WHERE origin < aid2)
SELECT aid, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, links
FROM (SELECT aid, min(origin) AS group_id FROM reached GROUP BY aid)
JOIN (SELECT aid1 AS aid, count(*) AS links FROM mutual GROUP BY aid1) USING (aid)
"""
