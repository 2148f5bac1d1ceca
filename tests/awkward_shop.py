"""A small synthetic e-commerce dataset with many edge cases that are rare in real logs.

It covers ties, time gaps exactly at each threshold, nulls in all nullable fields, ids above 2**53,
deliberately malformed JSON, and skew from a crawler that sends a third of all events.
"""

import json
import random

from shoptrail.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from shoptrail.models.training import TrainingSettings, initial_weights
from tests.support import START_MS, timestamp_at

CRAWLER_SESSION_ID = 2**62 + 1
ITEMS = [0, 2**60 + 1, 2**60 + 2, -5, *range(1, 90)]
TYPES = (
    ["clicks"] * 9 + ["carts"] * 5 + ["orders"] * 3 + ["CARTS", "orders ", "", "点击"]
)
TTL_MS = 30 * MINUTE_MS

MALFORMED_PAYLOADS = [
    "",
    "  ",
    "null",
    "7",
    "[1, 2]",
    '[{"session": 1}]',
    "{}",
    "{'session': 1}",
    "ping",
]
INVALID_FIELD_VALUES = ["12", "", 1.5, 3.0, 10**19, True, [1], {"aid": 1}]


class EdgeCaseDataGenerator:
    """Generates rows for every input table from a single seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        traffic = self._traffic()
        return {
            "history_sessions": self._sessions(260),
            "recent_sessions": self._sessions(90),
            "session_lines": self._lines("events", self._event_objects),
            "prediction_lines": self._lines("predictions", self._list),
            "event_requests": self._numbered(
                (self._event_text(event), timestamp_at(event[0])) for event in traffic
            ),
            "event_messages": self._numbered(
                (None, self._event_text(event), timestamp_at(event[0]))
                for event in traffic
            ),
            "prediction_messages": self._prediction_messages(traffic),
            "collected_events": self._numbered(
                (
                    session,
                    aid,
                    event_type,
                    self._client_ts(offset_ms),
                    timestamp_at(offset_ms),
                )
                for offset_ms, session, aid, event_type in traffic
            ),
            "predictions_log": self._numbered(
                self._logged(event) for event in traffic[::2]
            ),
            "item_vectors": self._item_vectors(),
            "encoder_weights": [
                (
                    name,
                    *tensor.shape,
                    [value + self.random.gauss(0, 0.1) for value in tensor.flat],
                )
                for name, tensor in initial_weights(TrainingSettings()).items()
            ],
        }

    def _pick(self, *choices):
        return self.random.choice(choices)

    def _or_null(self, value, probability=0.04):
        return None if self.random.random() < probability else value

    def _item(self) -> int:
        return ITEMS[int(len(ITEMS) * self.random.random() ** 2)]

    def _numbered(self, rows) -> list[tuple]:
        """Assign unique random ids and shuffle, so neither id nor row order is chronological."""
        rows = list(rows)
        ids = self.random.sample(range(2**54, 2**54 + 3 * len(rows)), len(rows))
        return self.random.sample(
            [(row_id, *row) for row_id, row in zip(ids, rows)], len(rows)
        )

    def _events(self) -> list | None:
        ts = START_MS + self.random.randrange(-30, 0) * DAY_MS
        events = []
        for _ in range(
            self._pick(0, 1, 1, 2, 2, 3, 3, 4, 5, 9, 10, 11, 12, self._pick(31, 70))
        ):
            long_gap_ms = self._pick(
                HOUR_MS, HOUR_MS, DAY_MS - 1, DAY_MS, self._pick(0, 14 * DAY_MS)
            )
            ts = min(
                START_MS, ts + self._pick(0, 0, 0, 1, 1000, 1000, -1000, long_gap_ms)
            )
            fields = self._item(), ts, self._pick(*TYPES)
            events.append(self._or_null(tuple(map(self._or_null, fields))))
        return self._or_null(events + events[: self._pick(0, 0, 0, 1)])

    def _sessions(self, num_sessions: int) -> list[tuple]:
        return [(i * 2**54 - 7, self._events()) for i in range(num_sessions)]

    def _event_objects(self) -> list | None:
        events = self._events()
        return events and [
            event and self._spoiled(dict(zip(("aid", "ts", "type"), event)), 0.01)
            for event in events
        ]

    def _list(self) -> list | None:
        size = self._pick(0, 1, 2, 6, 20, 20, 30)
        return self._or_null([self._or_null(self._item()) for _ in range(size)])

    def _spoiled(self, fields: dict, probability: float) -> dict:
        if self.random.random() < probability:
            name = self._pick(*fields)
            fields[name] = self._pick(5, *INVALID_FIELD_VALUES)
        if self.random.random() < probability:
            del fields[self._pick(*fields)]
        return fields

    def _text(self, fields: dict) -> str:
        extra = self._pick(
            {}, {}, {"note": 'ñ "quoted" {x} 🛒', "nested": {"session": "x"}}
        )
        text = json.dumps(
            extra | self._spoiled(fields, 0.03), ensure_ascii=self._pick(True, False)
        )
        if self.random.random() < 0.04:
            return self._pick(
                text[: self.random.randrange(len(text))],
                text + "}",
                self._pick(*MALFORMED_PAYLOADS),
            )
        return text

    def _lines(self, field_name: str, value_factory) -> list[tuple]:
        sessions = (self.random.randrange(150) * 2**54 + 1 for _ in range(220))
        return self._numbered(
            (self._text({"session": session, field_name: value_factory()}),)
            for session in sessions
        )

    def _traffic(self) -> list[tuple]:
        """Return time-ordered ``(offset_ms, session, aid, type)`` for the hours around midnight."""
        events = []
        for session in range(-3, 57):
            offset_ms = self.random.randrange(-120, 120) * MINUTE_MS
            aid = self._item()
            for _ in range(self._pick(1, 2, 3, 9, 12, 25, 40)):
                long_gap_ms = self._pick(
                    MINUTE_MS, MINUTE_MS, TTL_MS, TTL_MS, TTL_MS + 0.5
                )
                offset_ms += self._pick(0, 0, 0.25, 1000, 1000, 20_000, long_gap_ms)
                aid = self._pick(aid, aid, aid, self._item())
                events.append(
                    (offset_ms, session, aid, self._pick("clicks", self._pick(*TYPES)))
                )
        offset_ms = -20 * MINUTE_MS
        for i in range(len(events) // 2):
            offset_ms += self._pick(0, 200, 500) if i % 150 < 100 else 40_000
            events.append(
                (
                    offset_ms,
                    CRAWLER_SESSION_ID,
                    self._pick(*ITEMS),
                    self._pick("carts", "clicks"),
                )
            )
        events.append((DAY_MS + 3 * HOUR_MS, 0, 0, "orders"))
        return sorted(events)

    def _client_ts(self, offset_ms: float) -> int | None:
        now = START_MS + int(offset_ms)
        bad_timestamps = (
            None,
            0,
            now // 1000,
            now - 2 * MINUTE_MS,
            now - 3 * MINUTE_MS,
            now + 40 * MINUTE_MS,
        )
        return self._pick(*[now] * 30, now + 5000, now - 6 * MINUTE_MS, *bad_timestamps)

    def _event_text(self, event: tuple) -> str | None:
        offset_ms, session, aid, event_type = event
        id_variants = [
            {"session": session},
            {"session_id": None, "session": session},
            {"session_id": session, "session": "x"},
        ]
        id_fields = self._pick(*[{"session_id": session}] * 20, *id_variants)
        return self._or_null(
            self._text(
                {
                    **id_fields,
                    "aid": aid,
                    "type": event_type,
                    "ts": self._client_ts(offset_ms),
                }
            ),
            0.01,
        )

    def _prediction_messages(self, traffic: list[tuple]) -> list[tuple]:
        def make_message(offset_ms, session):
            by_objective = {
                name: self._list()
                for name in self._pick(["clicks", "carts"], ["orders"])
            }
            fields = {
                "session": session,
                "ts": self._client_ts(offset_ms),
                "predictions": self._pick(
                    self._list(), self._spoiled(by_objective, 0.05)
                ),
            }
            return (
                None,
                self._or_null(self._text(fields)),
                timestamp_at(offset_ms + self._pick(0, 0, 1000)),
            )

        rows = self._numbered(make_message(*event[:2]) for event in traffic[::2])
        return rows + rows[:20]

    def _logged(self, event: tuple) -> tuple:
        model = self._pick("cold_start", "covisitation", "Covisitation", None)
        latency = self._pick(
            None, 4999.5, 5000.0, *(self.random.expovariate(0.02) for _ in range(5))
        )
        predictions = self._list(), self._list(), self._list()
        return (
            event[1],
            model,
            self._or_null(3),
            *predictions,
            latency,
            timestamp_at(event[0] + self._pick(0, 0, 1)),
        )

    def _item_vectors(self) -> list[tuple]:
        vectors = {
            aid: [self.random.gauss(0, 0.2) for _ in range(32)]
            for aid in ITEMS
            if aid % 7 != 6
        }
        return list(
            (vectors | {3: [0.0] * 32, 80: vectors[40], 81: vectors[40]}).items()
        )
