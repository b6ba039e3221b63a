"""Tests for the synthetic event generator: distributions, determinism and event rate."""

from __future__ import annotations

import math
import re
import time
from collections import Counter
from statistics import fmean, pstdev

import pytest

from quayside.plans import publishing
from quayside.schemas import EVENT_LABELS
from quayside.sources.generator import event_stream, generate_events
from tests.odd_tables import odd_tables

EVENT_COUNT = 40_000


@pytest.fixture(scope="module")
def events(spark):
    return generate_events(spark, EVENT_COUNT, seed=42, start_ms=1000).collect()


def test_user_ids_are_distributed_across_id_space(events):
    assert all(re.fullmatch("u_[a-z0-9]{6}", row.user) for row in events)
    assert len({row.user for row in events}) > 0.999 * EVENT_COUNT
    assert all(
        len({row.user[position] for row in events}) == 36 for position in range(2, 8)
    )


def test_labels_are_uniform(events):
    shares = {
        label: count / EVENT_COUNT
        for label, count in Counter(row.event for row in events).items()
    }
    assert shares == pytest.approx(
        dict.fromkeys(EVENT_LABELS, 0.2), abs=2 / math.sqrt(EVENT_COUNT)
    )


def test_amounts_are_normally_distributed_clipped_at_zero_and_rounded(events):
    amounts = [row.amount for row in events]
    assert all(amount >= 0 and amount == round(amount, 2) for amount in amounts)
    assert fmean(amounts) == pytest.approx(10.0425, abs=25 / math.sqrt(EVENT_COUNT))
    assert pstdev(amounts) == pytest.approx(4.90, abs=0.1)
    assert amounts.count(0) / EVENT_COUNT == pytest.approx(
        0.0228, abs=0.8 / math.sqrt(EVENT_COUNT)
    )


def test_default_rate_is_twenty_events_per_second(events):
    assert [row.ts for row in events] == [
        1000 + 50 * index for index in range(EVENT_COUNT)
    ]


def test_rate_below_one_is_clamped_to_one(spark):
    assert [row.ts for row in generate_events(spark, 3, 1, 0, rate=-5).collect()] == [
        0,
        1000,
        2000,
    ]


def test_events_depend_on_seed_not_partitioning(spark, set_conf, events):
    set_conf("spark.sql.leafNodeDefaultParallelism", "3")
    assert generate_events(spark, 500, seed=42, start_ms=1000).collect() == events[:500]
    other_users = {row.user for row in generate_events(spark, 500, 43, 1000).collect()}
    assert other_users.isdisjoint(row.user for row in events[:500])


def test_stream_emits_same_events_as_batch_at_default_rate(spark, folders, events):
    writer = (
        event_stream(spark, seed=42).writeStream.format("memory").queryName("paced")
    )
    query = writer.start(checkpointLocation=folders.checkpoint)
    try:
        deadline = time.monotonic() + 60
        while (
            len(rows := spark.table("paced").collect()) < 40
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
    finally:
        query.stop()
    rows = sorted(rows)[:40]
    assert [row[:4] for row in rows] == [row[:4] for row in events[:40]]
    assert rows[20].ts - rows[0].ts == 1000


def test_generated_row_count_matches_outbox(spark, odd_dir):
    rows = publishing.generate_events(spark, odd_dir).collect()
    assert len(rows) == len(odd_tables()["outbox_events"])


@pytest.mark.parametrize(("asked", "rate"), [({}, 20), ({"rate": 0}, 1)])
def test_both_formats_use_wall_clock_timestamps_at_expected_rate(
    spark, odd_dir, events, asked, rate
):
    start_ms = time.time() * 1000
    streamed_rows = (
        publishing.publish_generated_stream(spark, odd_dir, **asked)
        .orderBy("ts")
        .collect()
    )
    for wire_format in ("json", "avro"):
        format_rows = [row for row in streamed_rows if row.format == wire_format]
        counts_per_second = Counter(
            (row.ts - format_rows[0].ts) // 1000 for row in format_rows
        )
        assert len(counts_per_second) >= 2 and set(counts_per_second.values()) == {rate}
        assert (
            start_ms <= format_rows[0].ts and format_rows[-1].ts <= time.time() * 1000
        )
        assert [row[2:5] for row in format_rows] == [
            row[1:4] for row in events[: len(format_rows)]
        ]
        assert not any(row.known_user for row in format_rows)
