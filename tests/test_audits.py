"""Tests for consumer, key, payload and lag audits against hand-computed results."""

from __future__ import annotations

import math

from quayside.audits import consumers, keys, landed, payloads
from quayside.functions.clock import DAY_MS
from quayside.operators.codecs import AVRO, JSON
from quayside.schemas import (
    BATCH_RANGE_SCHEMA,
    EVENT_SCHEMA,
    LANDED_SCHEMA,
    MESSAGE_SCHEMA,
)
from tests.samples import (
    MIDNIGHT_MS,
    Event,
    as_avro,
    as_json,
    make_df,
    make_landed_df,
    make_landed_row,
    make_message,
    millis_to_datetime,
    make_consecutive_messages,
)

VALID_AVRO = as_avro(Event())


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def make_progress_df(spark, *ranges: tuple):
    """Build batch ranges from (batch ID, partition, start, end, commit delay in ms or ``None``)."""
    rows = [
        (
            batch_id,
            "shop",
            *offset_range,
            millis_to_datetime(MIDNIGHT_MS),
            delay_ms and millis_to_datetime(MIDNIGHT_MS + delay_ms),
        )
        for batch_id, *offset_range, delay_ms in ranges
    ]
    return make_df(spark, BATCH_RANGE_SCHEMA, rows)


def make_landed_batches(spark, *batches: tuple[int, list[int]]):
    """Build a landed table from (batch ID, offsets) pairs with increasing write timestamps."""
    rows = [
        make_landed_row(offset, batch_id=batch_id, written=MIDNIGHT_MS + index)
        for index, (batch_id, offsets) in enumerate(batches)
        for offset in offsets
    ]
    return make_df(spark, LANDED_SCHEMA, rows)


def test_consumer_lag_counts_uncommitted_messages_not_offset_difference(spark):
    messages = [
        make_message(4, b"a"),
        make_message(5, b"bc"),
        make_message(9, None),
        make_message(0, b"d", partition=1),
    ]
    ranges_df = make_progress_df(
        spark, (0, 0, 0, 5, 1), (1, 0, 5, 9, None), (0, 2, 0, 3, 1)
    )
    lag_df = consumers.consumer_lag(make_df(spark, MESSAGE_SCHEMA, messages), ranges_df)
    columns = (
        "partition",
        "committed_offset",
        "log_end_offset",
        "waiting",
        "waiting_bytes",
    )
    assert collect_sorted_rows(lag_df, *columns) == [
        (0, 5, 10, 2, 2),
        (1, None, 1, 1, 1),
        (2, 3, None, 0, 0),
    ]


def test_replay_counts_overlapping_ranges_twice_and_reversed_ranges_as_empty(spark):
    ranges_df = make_progress_df(
        spark, (0, 0, 0, 4, 1), (1, 0, 3, 9, None), (2, 0, 4, 2, 1)
    )
    retained_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        make_consecutive_messages([VALID_AVRO, b"", VALID_AVRO], first=2),
    )
    counts_df = consumers.replay_counts(ranges_df, retained_df, AVRO)
    assert collect_sorted_rows(
        counts_df, "batch_id", "planned", "messages", "records", "committed"
    ) == [
        (0, 4, 2, 1, True),
        (1, 6, 2, 1, False),
        (2, 0, 0, 0, True),
    ]


def test_throughput_counts_only_fully_committed_batches(spark):
    ranges_df = make_progress_df(
        spark, (0, 0, 0, 30, 500), (0, 1, 0, 20, 500), (1, 0, 30, 40, None)
    )
    columns = "batches", "uncommitted", "committed_offsets", "offsets_per_second"
    assert collect_sorted_rows(consumers.throughput(ranges_df), *columns) == [
        (2, 1, 50, 100.0)
    ]


def test_daily_start_offset_is_min_offset_on_or_after_that_day(spark):
    messages = [
        make_message(offset, b"", sent=MIDNIGHT_MS + day * DAY_MS)
        for offset, day in enumerate([0, 2, 0, 1])
    ]
    offsets_df = consumers.offsets_by_day(make_df(spark, MESSAGE_SCHEMA, messages))
    assert collect_sorted_rows(offsets_df, "start_offset", "messages_to_read") == [
        (0, 4),
        (1, 3),
        (1, 3),
    ]


def test_key_audits_report_skew_misrouting_and_compaction_savings(spark):
    value = as_json(Event("a"))
    key_value_pairs = [
        (b"a", value),
        (b"a", value),
        (b"A", value),
        (b"A", None),
        (None, b"xy"),
        (None, None),
    ]
    messages = [
        make_message(offset, payload, key)
        for offset, (key, payload) in enumerate(key_value_pairs)
    ]
    messages_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        messages + make_consecutive_messages([value] * 2, key=b"a", partition=1),
    )

    skew = collect_sorted_rows(
        keys.partition_skew(messages_df), "skew", "unkeyed", "top_key_hex"
    )
    assert skew == [(0.5, 0, "61"), (1.5, 2, "41")]
    misrouted_df = keys.misrouted_keys(messages_df, JSON)
    assert collect_sorted_rows(misrouted_df, "key_hex", "partitions", "mismatched") == [
        ("41", 1, 1),
        ("61", 2, 0),
    ]
    savings = collect_sorted_rows(
        keys.compaction_savings(messages_df), "partition", "kept_messages", "kept_bytes"
    )
    assert savings == [(0, 3, len(value) + 2), (1, 1, len(value))]


def test_replayed_batch_adds_rows_and_writes_but_counts_each_message_once(spark):
    landed_df = make_landed_batches(spark, (0, [1, 2, 2]), (0, [2, 3, 64]), (1, [3]))
    columns = "batch_id", "landed_rows", "records", "messages", "writes"
    assert collect_sorted_rows(landed.batch_counts(landed_df), *columns) == [
        (0, 6, 6, 4, 2),
        (1, 1, 1, 1, 1),
    ]


def test_new_consumer_run_starts_when_batch_id_decreases(spark):
    landed_df = make_landed_batches(spark, (0, [0]), (3, [1]), (3, [1, 2]), (0, [2, 3]))
    columns = "run", "writes", "replays", "absent_batches", "messages", "reread"
    runs = collect_sorted_rows(landed.consumer_runs(landed_df), *columns)
    assert runs == [(1, 3, 1, 2, 3, 0), (2, 1, 0, 0, 2, 1)]


def test_linked_folders_are_grouped_transitively(spark):
    groups_df = landed.linked_folders(
        make_landed_batches(spark, (1, [10]), (2, [20]), (3, [30]), (4, [10, 30]))
    )
    expected = [(1, 1, 3), (2, 2, 1), (3, 1, 3), (4, 1, 3)]
    assert (
        collect_sorted_rows(groups_df, "batch_id", "group_id", "group_folders")
        == expected
    )


def test_column_profile_distinguishes_null_from_nonfinite_amounts(spark):
    events = [Event(amount=amount) for amount in (1.0, 4.0, math.nan, -math.inf)]
    profile_df = landed.column_profile(
        make_landed_df(spark, [*events, Event(None, None, None, None)])
    )
    columns = (
        "null_amounts",
        "nonfinite_amounts",
        "empty_rows",
        "min_amount",
        "mean_amount",
    )
    assert collect_sorted_rows(profile_df, *columns) == [(1, 2, 1, 1.0, 2.5)]


def test_migration_parity_classifies_events_and_treats_nans_as_equal(spark):
    shared_events = [Event(), Event(amount=math.nan)]
    json_events = [
        *shared_events,
        Event(),
        Event(amount=1.0),
        Event(ts=1),
        Event(amount=None),
    ]
    parity_df = payloads.migration_parity(
        make_df(
            spark, MESSAGE_SCHEMA, make_consecutive_messages(map(as_json, json_events))
        ),
        make_df(
            spark,
            MESSAGE_SCHEMA,
            make_consecutive_messages(map(as_avro, [*shared_events, Event("other")])),
        ),
    )
    actual = collect_sorted_rows(
        parity_df, "format", "messages", "matched", "changed", "alone"
    )
    assert actual == [("avro", 3, 2, 0, 1), ("json", 5, 3, 1, 1)]


def test_schema_drift_reports_type_of_last_occurrence_of_each_field(spark):
    values = [b'{"ts": 1, "new": []}', b'{"ts": 1, "ts": "2"}', b"[]"]
    drift_df = payloads.json_schema_drift(
        make_df(spark, MESSAGE_SCHEMA, make_consecutive_messages(values))
    )
    assert collect_sorted_rows(
        drift_df, "field", "json_type", "messages", "expected"
    ) == [
        ("new", "array", 1, False),
        ("ts", "number", 1, True),
        ("ts", "string", 1, False),
    ]


def test_flags_avro_records_with_trailing_bytes_or_empty_strings(spark):
    messages_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        make_consecutive_messages([VALID_AVRO, VALID_AVRO + b"xy", bytes(11), b""]),
    )
    suspect_df = payloads.suspect_avro_records(messages_df)
    assert collect_sorted_rows(suspect_df, "offset", "trailing_bytes", "blank") == [
        (1, 2, False),
        (2, 0, True),
    ]


def test_avro_savings_compares_sizes_of_complete_events_only(spark):
    values = [b'{"user":"a","event":"b","amount":1,"ts":64}', b'{"user":"a"}']
    savings_df = payloads.avro_savings(
        make_df(spark, MESSAGE_SCHEMA, make_consecutive_messages(values))
    )
    assert collect_sorted_rows(savings_df, "json_bytes", "avro_bytes") == [
        (43, 2 + 2 + 8 + 2)
    ]


def test_amount_drift_reports_kolmogorov_smirnov_distance(spark):
    old_df, new_df = (
        make_df(spark, EVENT_SCHEMA, [Event(amount=amount) for amount in amounts])
        for amounts in ([1.0, 2.0, 3.0, 4.0], [3.0, 9.0, math.nan])
    )
    drift_df = payloads.amount_drift(old_df, new_df)
    assert collect_sorted_rows(drift_df, "old_mean", "new_mean", "distance") == [
        (2.5, 6.0, 0.5)
    ]
