"""DuckDB SQL for those results of :mod:`shoptrail.plans.recommendations` that need no encoder."""

from shoptrail.plans.inputs_sql import HISTORY_ENTRIES, HISTORY_EVENTS, RECENT_EVENTS
from shoptrail.plans.item_graph_sql import (
    buy2buy_matrix_sql,
    carts_orders_matrix_sql,
    clicks_matrix_sql,
)


def click_candidates_sql(histories_sql: str, train_events_sql: str) -> str:
    """Build SQL for each session's top 20 unseen items, scored by the training clicks matrix."""
    return f"""
    WITH seen AS ({histories_sql})
    SELECT session,
           row_number() OVER (PARTITION BY session ORDER BY total DESC, aid)::INT AS rank,
           aid, total / span AS score
    FROM (SELECT session, aid2 AS aid, span, sum(numerator) AS total
          FROM seen JOIN ({clicks_matrix_sql(train_events_sql)}) ON seen.aid = aid1 GROUP BY ALL)
    ANTI JOIN seen USING (session, aid) QUALIFY rank <= 20
    """


def buy_candidates_sql(histories_sql: str, train_events_sql: str) -> str:
    """Build SQL for each session's top 20 unseen items by carts-orders and buy2buy weight."""
    return f"""
    WITH seen AS ({histories_sql}),
    edges AS (FROM ({carts_orders_matrix_sql(train_events_sql)})
              UNION ALL SELECT aid1, aid2, 2 * weight FROM ({buy2buy_matrix_sql(train_events_sql)}))
    SELECT session,
           row_number() OVER (PARTITION BY session ORDER BY score DESC, aid)::INT AS rank,
           aid, score
    FROM (SELECT session, aid2 AS aid, sum(weight)::BIGINT AS score
          FROM seen JOIN edges ON seen.aid = aid1 GROUP BY ALL)
    ANTI JOIN seen USING (session, aid) QUALIFY rank <= 20
    """


CLICK_RECOMMENDATIONS = click_candidates_sql(RECENT_EVENTS, HISTORY_EVENTS)
BUY_RECOMMENDATIONS = buy_candidates_sql(RECENT_EVENTS, HISTORY_EVENTS)


def _backfill_with_popular_sql(candidates_col: str, objective: str) -> str:
    return f"""
    list_concat({candidates_col}, list_filter(popular['{objective}'],
        lambda aid: NOT list_contains(list_concat([], {candidates_col}, seen), aid)), [])[:20]
    AS predicted_{objective}
    """


COLD_START_LISTS = f"""
WITH counts AS (
    SELECT type, aid, count(*) AS n FROM ({HISTORY_ENTRIES})
    WHERE aid IS NOT NULL AND type IS NOT NULL GROUP BY ALL),
pools AS (SELECT type, list(aid ORDER BY n DESC, aid)[:40] AS aids FROM counts GROUP BY type)
SELECT session, coalesce(len(seen), 0) AS session_length,
       {_backfill_with_popular_sql("clicks", "clicks")}, {_backfill_with_popular_sql("buys", "carts")}, {_backfill_with_popular_sql("buys", "orders")}
FROM (SELECT session, (SELECT map(list(type), list(aids)) FROM pools) AS popular
      FROM recent_sessions)
LEFT JOIN (SELECT session, list(aid) AS seen FROM ({RECENT_EVENTS}) GROUP BY ALL) USING (session)
LEFT JOIN (SELECT session, list(aid ORDER BY rank) AS clicks
           FROM ({CLICK_RECOMMENDATIONS}) GROUP BY ALL) USING (session)
LEFT JOIN (SELECT session, list(aid ORDER BY rank) AS buys
           FROM ({BUY_RECOMMENDATIONS}) GROUP BY ALL) USING (session)
WHERE session_length < 3
"""

PADDED_SEQUENCES = f"""
SELECT session, list_concat(repeat([0::BIGINT], 50), ids)[-50:] AS item_indices,
       list_concat(repeat([0], 50), list_transform(ids, lambda id: 1))[-50:] AS mask
FROM recent_sessions
LEFT JOIN (SELECT session, list(aid + 1 ORDER BY ts, seq) AS ids
           FROM ({RECENT_EVENTS}) SEMI JOIN item_vectors USING (aid) GROUP BY ALL) USING (session)
"""
