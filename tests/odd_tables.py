"""Small input tables in which odd rows are the rule. Everything here is made up for the tests.

One user has a third of the events. Times crowd around a midnight that also starts a week, on a
grid that makes ties and gaps of exactly one, ten or thirty minutes common.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cache
from random import Random

from quayside.functions.clock import DAY_MS, MINUTE_MS, WEEK_MS
from tests.samples import (
    LONG_MAX,
    LONG_MIN,
    MIDNIGHT_MS,
    Event,
    Landed,
    Message,
    as_avro,
    as_json,
    make_message,
    millis_to_datetime,
)

ORDERS = [
    (
        LONG_MAX,
        LONG_MIN,
        "",
        math.nan,
        datetime(1969, 12, 31, 23, 59, 59, 999_500),
        "é😀",
    ),
    (1, None, None, None, None, None),
    (1, 64, "O", -0.5, datetime(2025, 3, 9, 2, 30, 0, 999), "1-URGENT"),
    (None, 1, "F", 1.0, None, ""),
]

HOT_USER = "u_guest0"
USERS = [f"u_user{index:02}" for index in range(8)]
LABELS = ["view", "click", "add_to_cart", "purchase", "login"]

EDGE_CASE_USERS = ["", "U_USER01", " u_user01", "u_user01\n", 'u_"é\\', "😀", "x" * 300]
EDGE_CASE_LABELS = ["", "PURCHASE", "view ", "a/b=c"]
EDGE_CASE_AMOUNTS = [math.nan, math.inf, -math.inf, -3.5, 0.0, 2.675, 1e-5, 2e9]
EDGE_CASE_TIMESTAMPS = [
    0,
    -1,
    MIDNIGHT_MS // 1000,
    MIDNIGHT_MS * 1000,
    MIDNIGHT_MS * 10**6,
    LONG_MIN,
    LONG_MAX,
]

# Deliberately corrupted payloads.
MALFORMED_JSON = [
    None,
    b"",
    b"null",
    b"{}",
    b"plain text",
    b'[{"user":"u_user01"}]',
    b'{"user":"u_user01","event":',
    b'{"USER":"u_user01","extra":{"user":[1,null]},"flag":true}',
    b'{"user":7,"event":"view","amount":"1.5","ts":1.5}',
    b'{"user":"first","user":"u_user02","amount":1,"amount":"no"}',
    b' {\n "ts": %d,\n "user": "u_user03"\n} and more' % MIDNIGHT_MS,
    as_json(Event(user=None)),
    as_json(Event(HOT_USER, None, None)),
    as_avro(Event()),
]
MALFORMED_AVRO = [
    None,
    b"",
    bytes(11),
    bytes(20),
    as_avro(Event())[:-1],
    as_avro(Event()) + b"\xff",
    as_avro(Event()) * 2,
    b"\0\xff\0\0\x07" + as_avro(Event(event="purchase")),
    b"\x04\xc3\x28" + as_avro(Event(user=""))[1:],
    b"\xff" * 11 + as_avro(Event()),
    as_json(Event()),
    as_json(Event(amount=None)),
]


@cache
def odd_tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table in random order, keyed by table name."""
    rng = Random(7)
    events = _generate_events(rng)
    overlapping_events = events[:60] + [
        event._replace(amount=1.25) for event in events[60:70]
    ]
    json_messages = _generate_topic_messages(
        rng, "json", events, [as_json], MALFORMED_JSON
    )
    avro_messages = _generate_topic_messages(
        rng,
        "avro",
        _generate_events(rng) + overlapping_events,
        [as_avro],
        MALFORMED_AVRO,
    )
    tables = {
        "json_messages": list(json_messages),
        "avro_messages": list(avro_messages),
        "mixed_messages": list(
            _generate_topic_messages(
                rng,
                "mixed",
                events,
                [as_json, as_avro],
                MALFORMED_JSON + MALFORMED_AVRO,
            )
        ),
        "outbox_events": [_inject_nulls(rng, event) for event in events + events[:20]],
        "landed_events": _generate_landed_rows(rng, json_messages),
        "orders": ORDERS,
        "batch_ranges": _generate_batch_ranges(rng, list(avro_messages)),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _generate_events(rng: Random) -> list[Event]:
    def maybe_inject_edge_case(value, edge_cases: Sequence):
        return rng.choice(edge_cases) if rng.random() < 0.12 else value

    def generate_timestamp() -> int:
        day_offset = rng.choice([0, 0, 0, 0, 0, 0, -8, 1])
        return (
            MIDNIGHT_MS
            + day_offset * DAY_MS
            + 5 * MINUTE_MS * rng.randint(-30, 30)
            + maybe_inject_edge_case(0, [1])
        )

    base_events = [
        Event(
            (
                HOT_USER
                if rng.random() < 0.3
                else maybe_inject_edge_case(rng.choice(USERS), EDGE_CASE_USERS)
            ),
            maybe_inject_edge_case(rng.choice(LABELS), EDGE_CASE_LABELS),
            maybe_inject_edge_case(rng.randrange(2000) / 100, EDGE_CASE_AMOUNTS),
            maybe_inject_edge_case(generate_timestamp(), EDGE_CASE_TIMESTAMPS),
        )
        for _ in range(400)
    ]
    burst_events = [
        Event("u_robot0", "click", 1.0, MIDNIGHT_MS + 3000 * (n // 2))
        for n in range(-15, 32)
    ]
    return base_events + burst_events


def _inject_nulls(rng: Random, event: Event) -> Event:
    return Event(*(None if rng.random() < 0.05 else field for field in event))


def _generate_topic_messages(
    rng: Random,
    topic_prefix: str,
    events: list[Event],
    encoders: list[Callable[[Event], bytes]],
    malformed_values: list[bytes | None],
) -> dict[Message, Event]:
    """Generate messages for two topics, each mapped to its source event."""
    payloads = [(rng.choice(encoders)(event), event) for event in events]
    payloads += [
        (value, rng.choice(events)) for value in malformed_values * 2 + [None] * 12
    ]
    records = []
    for value, event in payloads:
        key = rng.choice([event.user.encode()] * 12 + [None, None, b"", b"\xff\xfe"])
        created_ms = (
            event.ts if abs(event.ts - MIDNIGHT_MS) < 2 * WEEK_MS else MIDNIGHT_MS
        )
        sent_ms = created_ms + rng.choice(
            [0] * 8 + [250, -MINUTE_MS, -MINUTE_MS - 1, 45 * MINUTE_MS]
        )
        topic = f"{topic_prefix}.{rng.choice(['shop', 'shop', 'App'])}"
        for _ in range(rng.choice([1] * 9 + [3])):
            records.append((sent_ms, topic, key, value, event))
            sent_ms += rng.choice([0, 10 * MINUTE_MS, 10 * MINUTE_MS + 1])

    offsets, messages = {}, {}
    records.sort(key=lambda record: record[0] + rng.randrange(20 * MINUTE_MS))
    for sent_ms, topic, key, value, event in records:
        topic_partition = topic, rng.randrange(3)
        offsets[topic_partition] = offsets.get(
            topic_partition, 2**32 * topic_partition[1] + 65_500
        ) + rng.choice([1, 1, 1, 3])
        messages[
            make_message(
                offsets[topic_partition], value, key, *topic_partition, sent_ms
            )
        ] = event
    return messages


def _generate_landed_rows(rng: Random, messages: dict[Message, Event]) -> list[Landed]:
    """Simulate an append-mode consumer that replays, duplicates and drops batches, and rewinds."""
    rows = []
    for topic in sorted({message.topic for message in messages}):
        retained = [
            (message, event)
            for message, event in messages.items()
            if message.topic == topic
        ]
        expired = [
            (message._replace(offset=message.offset - 900), event)
            for message, event in retained[:30]
        ]
        batches = [
            (expired + retained)[start : start + 20]
            for start in range(0, len(retained), 20)
        ]
        reread_batches = [retained[start : start + 20] for start in range(5, 100, 20)]
        written_ms = MIDNIGHT_MS - 60 * MINUTE_MS
        for batch_id, batch in [*enumerate(batches), *enumerate(reread_batches)]:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
                written_ms += 7 * MINUTE_MS
                batch_metadata = millis_to_datetime(written_ms), batch_id
                for message, event in batch:
                    row = Landed(
                        *_inject_nulls(rng, event), *message[2:6], *batch_metadata
                    )
                    rows += [row] * rng.choice([1] * 15 + [2])
    return rows


def _generate_batch_ranges(rng: Random, messages: list[Message]) -> list[tuple]:
    """Generate offset ranges, some overlapping, empty or reversed, for all but one partition."""
    start_offsets = {
        (message.topic, message.partition): message.offset
        for message in reversed(messages)
    }
    start_offsets.popitem()
    start_offsets["avro.expired", 0] = 0
    rows = []
    for (topic, partition), min_offset in start_offsets.items():
        for batch_id in range(5):
            start = min_offset - 20 + 15 * batch_id
            end = start + rng.choice([15, 15, 15, 0, -4, 70])
            commit_ts = (
                millis_to_datetime(MIDNIGHT_MS + 900 * batch_id)
                if batch_id < 4
                else None
            )
            rows.append(
                (
                    batch_id,
                    topic,
                    partition,
                    start,
                    end,
                    millis_to_datetime(MIDNIGHT_MS),
                    commit_ts,
                )
            )
    return rows
