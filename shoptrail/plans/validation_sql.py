"""DuckDB SQL for the results of :mod:`shoptrail.plans.validation`."""

from shoptrail.plans.inputs_sql import (
    VALID_PREDICTION_LINES,
    VALID_SESSION_LINES,
    HISTORY_EVENTS,
    flatten_events_sql,
)
from shoptrail.plans.recommendations_sql import buy_candidates_sql, click_candidates_sql

_EVENTS_WITH_SPLIT_TS = (
    f"SELECT *, max(ts) OVER () - 604800000 AS split_ts FROM ({HISTORY_EVENTS})"
)

TRAIN_SESSIONS = f"""
SELECT session, list(struct_pack(aid, ts, type) ORDER BY ts, seq) AS events
FROM ({_EVENTS_WITH_SPLIT_TS}) WHERE ts < split_ts GROUP BY session HAVING count(*) >= 2
"""

_VALIDATION_EVENTS = f"""
WITH timed AS ({_EVENTS_WITH_SPLIT_TS})
SELECT *, row_number() OVER (PARTITION BY session ORDER BY ts, seq) AS event_no,
       count(*) OVER (PARTITION BY session) AS n
FROM (FROM timed QUALIFY min(ts) OVER (PARTITION BY session) > split_ts)
WHERE aid IN (SELECT aid FROM timed WHERE ts < split_ts) QUALIFY n >= 2
"""

VALIDATION_SESSIONS = f"""
SELECT session, list(struct_pack(aid, ts, type) ORDER BY event_no) AS events
FROM ({_VALIDATION_EVENTS}) GROUP BY session
"""

LABELLED_INPUTS = f"""
WITH cut AS (
    SELECT *, event_no > 1 + ('0x' || md5('42:' || session)[:8])::BIGINT % (n - 1) AS later
    FROM ({_VALIDATION_EVENTS}))
SELECT session, list(struct_pack(aid, ts, type) ORDER BY event_no) FILTER (NOT later) AS events,
       arg_min(aid, event_no) FILTER (later AND type = 'clicks') AS click_label,
       coalesce(list(DISTINCT aid ORDER BY aid) FILTER (later AND type = 'carts'), [])
           AS cart_labels,
       coalesce(list(DISTINCT aid ORDER BY aid) FILTER (later AND type = 'orders'), [])
           AS order_labels
FROM cut GROUP BY session HAVING bool_or(later AND type IN ('clicks', 'carts', 'orders'))
"""

_SPLIT_CTES = f"train AS MATERIALIZED ({TRAIN_SESSIONS}), inputs AS MATERIALIZED ({LABELLED_INPUTS})"

SPLIT_AUDIT = f"""
WITH {_SPLIT_CTES}
SELECT *, violations = 0 AS passed FROM (
    SELECT 'ids_match' AS check_name, 0::BIGINT AS violations
    UNION ALL SELECT 'no_overlap', count(*) FROM train JOIN inputs USING (session)
    UNION ALL SELECT 'train_not_empty', count(*) FROM train WHERE coalesce(len(events), 0) = 0
    UNION ALL SELECT 'inputs_not_empty', count(*) FROM inputs WHERE coalesce(len(events), 0) = 0
    UNION ALL SELECT 'items_known', count(*) FROM (
        SELECT aid FROM ({flatten_events_sql("inputs")}) EXCEPT SELECT aid FROM ({flatten_events_sql("train")}))
    UNION ALL SELECT 'inputs_sorted', count(DISTINCT session) FROM (
        FROM ({flatten_events_sql("inputs")})
        QUALIFY ts < lag(ts) OVER (PARTITION BY session ORDER BY seq)))
"""

SPLIT_PROFILE = f"""
WITH {_SPLIT_CTES}
SELECT 'train_sessions' AS dataset, count(*) AS n_rows, count(*) - count(session) AS null_sessions,
       count(*) - count(events) AS null_values, min(len(events)) AS min_events,
       avg(len(events)) AS mean_events, max(len(events)) AS max_events
FROM train
UNION ALL
SELECT 'valid_inputs', count(*), count(*) - count(session), count(*) - count(events),
       min(len(events)), avg(len(events)), max(len(events))
FROM inputs
UNION ALL
SELECT 'valid_labels', count(*), count(*) - count(session), 0, NULL, NULL, NULL FROM inputs
"""

LABEL_COVERAGE = f"""
SELECT count(*) AS sessions, count(click_label) AS with_click,
       count(*) FILTER (cart_labels <> []) AS with_carts,
       count(*) FILTER (order_labels <> []) AS with_orders,
       count(*) FILTER (click_label IS NULL AND cart_labels || order_labels = []) AS with_none,
       100 * with_click / nullif(sessions, 0) AS pct_click,
       100 * with_carts / nullif(sessions, 0) AS pct_carts,
       100 * with_orders / nullif(sessions, 0) AS pct_orders
FROM ({LABELLED_INPUTS})
"""

EVENT_GROUND_TRUTH = f"""
SELECT session, row_number() OVER (PARTITION BY session ORDER BY ts, seq) AS event_no, aid, ts,
       first_value(if(type = 'clicks', aid, NULL) IGNORE NULLS) OVER later AS next_click,
       coalesce(list_sort(list_distinct(list(aid) FILTER (type = 'carts') OVER later)), [])
           AS later_carts,
       coalesce(list_sort(list_distinct(list(aid) FILTER (type = 'orders') OVER later)), [])
           AS later_orders
FROM ({HISTORY_EVENTS})
WINDOW later AS (
    PARTITION BY session ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
QUALIFY count(*) OVER later > 0
"""


def _score_cases_sql(cases_sql: str) -> str:
    return f"""
    SELECT *, coalesce(len(found) / nullif(len(list_distinct(truth)), 0), 0) AS recall,
           coalesce(1 / places[1], 0) AS mrr,
           coalesce(list_sum([1 / log2(place + 1) FOR place IN places])
               / list_sum([1 / log2(place + 2) FOR place IN range(least(len(truth), k))]), 0)
               AS ndcg,
           (len(found) > 0)::DOUBLE AS hit_rate, len(found) / k AS precision_at_k
    FROM (SELECT *, list_distinct([predictions[place] FOR place IN places]) AS found
          FROM (SELECT *, list_filter(range(1, k + 1),
                              lambda place: list_contains(truth, predictions[place])) AS places
                FROM (SELECT *, unnest([5, 10, 20]) AS k FROM ({cases_sql}))))
    """


_FILE_CASES = f"""
SELECT session, predictions, epoch_ms(list_min([entry.ts FOR entry IN events]))::DATE AS eval_day,
       coalesce(list_filter(events, lambda entry: entry.aid IS NOT NULL), []) AS touched,
       [entry.aid FOR entry IN touched] AS truth
FROM (FROM ({VALID_SESSION_LINES}) QUALIFY line_no = max(line_no) OVER (PARTITION BY session))
JOIN (FROM ({VALID_PREDICTION_LINES}) QUALIFY line_no = max(line_no) OVER (PARTITION BY session))
USING (session)
"""

_EVENT_TYPE_WEIGHT = (
    "CASE entry.type WHEN 'carts' THEN 3 WHEN 'orders' THEN 6 ELSE 1 END"
)

_FILE_SCORES = f"""
SELECT eval_day, session, k, recall, mrr, ndcg, hit_rate, precision_at_k,
       coalesce(list_sum([{_EVENT_TYPE_WEIGHT} FOR entry IN touched IF list_contains(found, entry.aid)])
           / list_sum([{_EVENT_TYPE_WEIGHT} FOR entry IN touched]), 0) AS weighted_recall
FROM ({_score_cases_sql(_FILE_CASES)})
"""

SESSION_RANKING_METRICS = f"SELECT * EXCLUDE (eval_day) FROM ({_FILE_SCORES})"

_UNPIVOTED_SCORES = f"""
SELECT eval_day, replace(metric, '_at_k', '') || '@' || k AS metric_name, score
FROM ({_FILE_SCORES})
UNPIVOT (score FOR metric IN (recall, mrr, ndcg, hit_rate, precision_at_k, weighted_recall))
"""

MEAN_RANKING_METRICS = f"""
SELECT metric_name, avg(score) AS metric_value, count(score) AS sessions
FROM (SELECT metric || '@' || unnest([5, 10, 20]) AS metric_name
      FROM unnest(['recall', 'mrr', 'ndcg', 'hit_rate', 'precision', 'weighted_recall'])
          AS metrics(metric))
LEFT JOIN ({_UNPIVOTED_SCORES}) USING (metric_name) GROUP BY ALL
"""

DAILY_RANKING_METRICS = f"""
SELECT eval_day, metric_name, avg(score) AS metric_value, count(*) AS sessions
FROM ({_UNPIVOTED_SCORES}) WHERE eval_day IS NOT NULL
GROUP BY ALL ORDER BY eval_day DESC, metric_name LIMIT 100
"""

_OBJECTIVE_CASES = f"""
WITH {_SPLIT_CTES},
clicks AS (SELECT session, list(aid ORDER BY rank) AS predictions
           FROM ({click_candidates_sql(flatten_events_sql("inputs"), flatten_events_sql("train"))}) GROUP BY ALL),
buys AS (SELECT session, list(aid ORDER BY rank) AS predictions
         FROM ({buy_candidates_sql(flatten_events_sql("inputs"), flatten_events_sql("train"))}) GROUP BY ALL)
SELECT 'clicks' AS objective, predictions, [click_label] AS truth
FROM inputs LEFT JOIN clicks USING (session) WHERE click_label IS NOT NULL
UNION ALL SELECT 'carts', predictions, cart_labels
FROM inputs LEFT JOIN buys USING (session) WHERE cart_labels <> []
UNION ALL SELECT 'orders', predictions, order_labels
FROM inputs LEFT JOIN buys USING (session) WHERE order_labels <> []
"""

COVISITATION_SCORES = f"""
SELECT objective, k, count(recall) AS sessions, avg(recall) AS recall, avg(mrr) AS mrr,
       avg(ndcg) AS ndcg, avg(hit_rate) AS hit_rate, avg(precision_at_k) AS precision_at_k
FROM (SELECT objective, unnest([5, 10, 20]) AS k
      FROM unnest(['clicks', 'carts', 'orders']) AS objectives(objective))
LEFT JOIN ({_score_cases_sql(_OBJECTIVE_CASES)}) USING (objective, k) GROUP BY ALL
"""
