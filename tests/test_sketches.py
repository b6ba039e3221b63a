"""Test sketch-based estimates against exact results computed from the same rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from quayside.functions.clock import DAY_MS
from quayside.plans import insights, live
from quayside.sources.files import BATCH_BYTES_SETTING
from tests.samples import (
    MIDNIGHT_MS,
    Event,
    as_avro,
    as_json,
    make_landed_row,
    make_message,
    make_consecutive_messages,
    write_tables,
)


def test_distinct_users_per_day_week_and_overall(spark, tmp_path):
    rng = Random(1)
    visits = [
        (f"u{rng.randrange(20_000)}", rng.randrange(-3, 5)) for _ in range(40_000)
    ]
    visits += [("", 20), (None, 20), (None, 30)]
    rows = [
        make_landed_row(0, Event(user), sent=MIDNIGHT_MS + day * DAY_MS)
        for user, day in visits
    ]

    first_day = min(row.kafka_ts for row in rows).date()
    users_by_period = defaultdict(set)
    for row in rows:
        day = row.kafka_ts.date()
        periods = {"day": day, "week": day - timedelta(day.weekday()), "all": first_day}
        if row.user is not None:
            for period in periods.items():
                users_by_period[period].add(row.user)

    estimates_df = insights.approx_distinct_users(
        spark, write_tables(tmp_path, {"landed_events": rows})
    )
    exact_counts = {period: len(users) for period, users in users_by_period.items()}
    assert {row[:2]: row.users for row in estimates_df.collect()} == pytest.approx(
        exact_counts, rel=0.03
    )


def test_user_overlap_between_source_tables(spark, tmp_path):
    id_ranges = {
        "avro": range(9000),
        "json": range(6000, 20_000),
        "landed": range(15_000, 19_000),
    }
    users = {source: {"", *map(str, ids)} for source, ids in id_ranges.items()}
    tables = {
        "avro_messages": make_consecutive_messages(
            [None, *(as_avro(Event(user)) for user in users["avro"])]
        ),
        "json_messages": make_consecutive_messages(
            [b"{", *(as_json(Event(user)) for user in users["json"])] * 2
        ),
        "landed_events": [
            make_landed_row(0, Event(user)) for user in [None, *users["landed"]]
        ],
    }
    rows = insights.approx_user_overlap(spark, write_tables(tmp_path, tables)).collect()

    assert [row[:2] for row in rows] == [
        ("avro", "json"),
        ("avro", "landed"),
        ("json", "landed"),
    ]
    for a, b, union_size, intersection_size in rows:
        exact_counts = len(users[a] | users[b]), len(users[a] & users[b])
        assert (union_size, intersection_size) == pytest.approx(
            exact_counts, abs=0.03 * exact_counts[0]
        )
        assert 0 <= intersection_size <= union_size


def test_amount_quantiles_are_input_values_within_rank_error(spark, tmp_path):
    rng = Random(2)
    amounts = {
        "view": [round(rng.gauss(10, 5), 2) for _ in range(30_000)],
        "click": [0.0] * 90 + [1e6] * 10,
        "login": [-4.0],
    }
    events = [
        Event(event=label, amount=amount)
        for label in amounts
        for amount in amounts[label]
    ]
    events += [
        Event(event="View"),
        Event(amount=math.nan),
        Event("u", "purchase", math.inf),
    ]
    data_dir = write_tables(
        tmp_path,
        {"avro_messages": make_consecutive_messages([b"", *map(as_avro, events)])},
    )
    rows = insights.approx_amount_quantiles(spark, data_dir).collect()

    assert {row[:2] for row in rows} == {
        (e, p) for e in amounts for p in (25, 50, 75, 95, 99)
    }
    for label, percentile, count, estimate in rows:
        quantile, values = percentile / 100, amounts[label]
        assert count == len(values)
        assert estimate in values
        assert (
            sum(amount < estimate for amount in values)
            <= (quantile + 0.002) * count + 1
        )
        assert (
            sum(amount <= estimate for amount in values)
            >= (quantile - 0.002) * count - 1
        )


@pytest.mark.usefixtures("every_batch_twice")
def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path, set_conf
):
    keys = [b"%d" % i for i in range(60_000)]
    keys += [b"guest"] * 30_000 + [b""] * 500 + [b"\xff"] * 190 + [b"lukewarm"] * 85
    counts = Counter(key.hex().upper() for key in keys)
    keyed_message_count = len(keys)
    Random(3).shuffle(keys)

    set_conf(BATCH_BYTES_SETTING, "1")
    messages = [
        make_message(offset, None, key)
        for offset, key in enumerate([None] * 900 + keys)
    ]
    for batch in (messages[:900], messages[900:40_000], messages[40_000:]):
        data_dir = write_tables(tmp_path, {"json_messages": batch})

    expected = {
        key: count
        for key, count in counts.items()
        if count >= 0.002 * keyed_message_count
    }
    actual = dict(live.approx_hot_keys(spark, data_dir).collect())
    assert actual == pytest.approx(expected, abs=0.001 * keyed_message_count)
