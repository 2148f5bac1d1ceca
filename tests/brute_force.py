"""Plain Python reference recommenders that process one session at a time to verify Spark output."""

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np

from shoptrail.plans import item_graph_sql
from shoptrail.plans.inputs_sql import HISTORY_ENTRIES, HISTORY_EVENTS
from tests.support import run_sql

OBJECTIVES = ("clicks", "carts", "orders")


def fetch_rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def build_history(events: list | None) -> list[int]:
    valid_events = [
        event for event in events or [] if event and None not in event.values()
    ]
    return [
        event["aid"] for event in sorted(valid_events, key=lambda event: event["ts"])
    ]


def load_histories(
    data_dir: str, table: str = "recent_sessions"
) -> dict[int, list[int]]:
    return {
        session: build_history(events)
        for session, events in fetch_rows(f"FROM {table}", data_dir)
    }


def metrics_at_20(
    predicted: list[int], ground_truth: list[int]
) -> tuple[float, float, float]:
    """Return recall, MRR and NDCG."""
    hit_ranks = [
        rank for rank, aid in enumerate(predicted, start=1) if aid in ground_truth
    ]
    ideal_dcg = sum(1 / math.log2(i + 2) for i in range(min(len(ground_truth), 20)))
    dcg = sum(1 / math.log2(rank + 1) for rank in hit_ranks)
    return (
        len(hit_ranks) / len(ground_truth),
        1 / hit_ranks[0] if hit_ranks else 0.0,
        dcg / ideal_dcg,
    )


@cache
class BruteForceReference:
    """Reference recommenders using one dataset's co-visitation matrices, top items and model."""

    def __init__(self, data_dir: str):
        tensors = fetch_rows("FROM encoder_weights", data_dir)
        self.weights = {
            name: np.reshape(values, shape).squeeze()
            for name, *shape, values in tensors
        }
        self.embeddings = dict(fetch_rows("FROM item_vectors ORDER BY aid", data_dir))
        self.aids = np.array(list(self.embeddings))
        self.matrix = np.array(list(self.embeddings.values()))

        self.click_edges = defaultdict(Counter)
        self.buy_edges = defaultdict(Counter)
        for aid1, aid2, _, weight in fetch_rows(
            item_graph_sql.clicks_matrix_sql(HISTORY_EVENTS), data_dir
        ):
            self.click_edges[aid1][aid2] += int(weight)
        for factor, sql in (
            (1, item_graph_sql.CARTS_ORDERS_MATRIX),
            (2, item_graph_sql.BUY2BUY_MATRIX),
        ):
            for aid1, aid2, weight in fetch_rows(sql, data_dir):
                self.buy_edges[aid1][aid2] += factor * weight

        self.popular = defaultdict(list)
        popularity_clauses = (
            "WHERE aid IS NOT NULL GROUP BY ALL ORDER BY count(*) DESC, aid"
        )
        for event_type, aid in fetch_rows(
            f"SELECT type, aid FROM ({HISTORY_ENTRIES}) {popularity_clauses}", data_dir
        ):
            self.popular[event_type].append(aid)

    def _map(self, name: str, x: np.ndarray) -> np.ndarray:
        return self.weights[f"{name}.weight"] @ x + self.weights[f"{name}.bias"]

    def _norm(self, name: str, x: np.ndarray) -> np.ndarray:
        normalized = (x - x.mean()) / math.sqrt(x.var() + 1e-5)
        return normalized * self.weights[f"{name}.gain"] + self.weights[f"{name}.bias"]

    def vector(self, history: list[int]) -> np.ndarray | None:
        embeddings = [
            np.array(self.embeddings[aid]) for aid in history if aid in self.embeddings
        ][-50:]
        if not embeddings:
            return None
        states = (
            math.sqrt(32) * np.array(embeddings)
            + self.weights["position"][50 - len(embeddings) :]
        )
        for layer in ("layer0", "layer1"):
            normed = [self._norm(f"{layer}.norm1", x) for x in states]
            keys = np.array([self._map(f"{layer}.key", h) for h in normed])
            values = np.array([self._map(f"{layer}.value", h) for h in normed])
            for pos, x in enumerate(states):
                query = self._map(f"{layer}.query", normed[pos])
                attention = np.exp(keys[: pos + 1] @ query / math.sqrt(32))
                x += self._map(
                    f"{layer}.out", attention @ values[: pos + 1] / attention.sum()
                )
                hidden = self._map(f"{layer}.ff1", self._norm(f"{layer}.norm2", x))
                x += self._map(f"{layer}.ff2", np.maximum(hidden, 0))
        return self._norm("final_norm", states[-1])

    def sequence_lists(self, history: list[int]) -> list[list[int]]:
        vector = self.vector(history)
        if vector is None:
            return [[], [], []]
        order = np.argsort(-(self.matrix * vector).sum(axis=1), kind="stable")
        ranked = [
            aid
            for aid in self.aids[order[: 25 + len(history)]].tolist()
            if aid not in history
        ]
        return [ranked[:20], ranked[2:22], ranked[5:25]]

    def covisitation_lists(self, history: list[int]) -> list[list[int]]:
        recommendations = []
        for edges in (self.click_edges, self.buy_edges, self.buy_edges):
            scores = sum((edges[aid] for aid in history), Counter())
            recommendations.append(
                sorted(set(scores) - set(history), key=lambda aid: (-scores[aid], aid))[
                    :20
                ]
            )
        return recommendations

    def hybrid(self, history: list[int]) -> tuple:
        """Return the history length, the model name and one recommendation list per objective."""
        if len(history) >= 10:
            return len(history), "sasrec_deep_learning", *self.sequence_lists(history)
        recommendations = self.covisitation_lists(history)
        if len(history) >= 3:
            return len(history), "covisitation", *recommendations
        for objective, items in zip(OBJECTIVES, recommendations):
            items += [
                aid
                for aid in self.popular[objective][:40]
                if aid not in items + history
            ]
        return len(history), "cold_start", *(items[:20] for items in recommendations)
