"""Incremental streaming tables: hand-computed boundary cases and per-batch cost."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayside.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from quayside.operators.codecs import AVRO, JSON
from quayside.schemas import LANDED_SCHEMA
from quayside.sinks import deltas, tables
from quayside.sinks.tables import read_table
from quayside.sources.files import stream_parquet
from quayside.streaming import daily, ingest, monitors, resends, totals, upserts, users
from quayside.streaming.batches import drain
from quayside.streaming.incremental import KeyLog
from tests.compare import assert_same_rows
from tests.samples import (
    MIDNIGHT_MS,
    Event,
    write_input_file,
    as_avro,
    as_json,
    make_df,
    make_landed_df,
    make_landed_row,
    make_message,
    millis_to_datetime,
    make_consecutive_messages,
    stored,
    read_topic_stream,
)
from tests.shuffles import count_shuffled_rows

HALF_HOUR_MS = 30 * MINUTE_MS


def event_at(
    millis: int, user: str | None = "a", event: str = "click", amount: float = 1.0
) -> Event:
    return Event(user, event, amount, MIDNIGHT_MS + millis)


def run_micro_batches(spark, folders, job, *batches: list, **options) -> None:
    """Run an Avro streaming job with one micro-batch per list of events or messages."""
    for batch_index, rows in enumerate(batches):
        is_events = isinstance(rows[0], Event)
        write_input_file(
            folders.topic,
            (
                make_consecutive_messages(map(as_avro, rows), 100 * batch_index)
                if is_events
                else rows
            ),
        )
    messages = read_topic_stream(spark, folders, max_files=1)
    drain(
        job(
            messages,
            AVRO,
            output=folders.output,
            checkpoint=folders.checkpoint,
            **options,
        )
    )


def count_rows_by_file(folder: str) -> dict[Path, int]:
    return {
        file: pq.read_metadata(file).num_rows
        for file in Path(folder).rglob("*.parquet")
    }


def test_session_gap_is_inclusive_and_late_event_merges_sessions(spark, folders):
    first_batch = [
        event_at(-HALF_HOUR_MS),
        event_at(HALF_HOUR_MS),
        event_at(0, "b"),
        event_at(HALF_HOUR_MS + 1, "b"),
    ]
    run_micro_batches(
        spark,
        folders,
        users.sessions,
        first_batch,
        [event_at(0, event="purchase", amount=2.5)],
    )
    assert sorted(users.read_sessions(spark, folders.output).collect()) == [
        ("a", MIDNIGHT_MS - HALF_HOUR_MS, MIDNIGHT_MS + HALF_HOUR_MS, 3, 1, 2.5),
        ("b", MIDNIGHT_MS, MIDNIGHT_MS, 1, 0, 0.0),
        (
            "b",
            MIDNIGHT_MS + HALF_HOUR_MS + 1,
            MIDNIGHT_MS + HALF_HOUR_MS + 1,
            1,
            0,
            0.0,
        ),
    ]
    with pytest.raises(ValueError, match="another gap"):
        run_micro_batches(spark, folders, users.sessions, gap_ms=5)


def test_late_purchase_converts_carts_from_preceding_thirty_minutes(spark, folders):
    carts = [
        event_at(millis, event="add_to_cart")
        for millis in (-HALF_HOUR_MS - 1, -HALF_HOUR_MS, 0, 1)
    ]
    purchases = [event_at(0, event="purchase"), event_at(5, "b", "purchase")]
    run_micro_batches(spark, folders, users.cart_outcomes, carts, purchases)
    outcomes = (
        users.read_cart_outcomes(spark, folders.output).orderBy("offset").collect()
    )
    converted = (MIDNIGHT_MS, False)
    abandoned = (None, True)
    assert [row[-2:] for row in outcomes] == [
        abandoned,
        converted,
        converted,
        abandoned,
    ]


def test_burst_window_excludes_events_exactly_one_minute_old(spark, folders):
    late_events = [event_at(-59_999), event_at(-60_000, "b")]
    run_micro_batches(
        spark,
        folders,
        users.burst_alerts,
        [event_at(0), event_at(0, "b")] * 19,
        late_events,
    )
    alerts = users.read_burst_alerts(spark, folders.output)
    assert alerts.collect() == [("a", MIDNIGHT_MS, MIDNIGHT_MS, 20)]


def test_resend_window_is_inclusive_and_applies_to_late_originals(spark, folders):
    def make_duplicate(offset: int, millis: int, key: bytes | None = None):
        return make_message(offset, as_avro(Event()), key, sent=MIDNIGHT_MS + millis)

    def run_and_get_original_offsets(*messages) -> set[int]:
        run_micro_batches(spark, folders, resends.drop_resends, messages)
        return {
            row.offset
            for row in resends.read_originals(spark, folders.output).collect()
        }

    window_ms = 10 * MINUTE_MS
    first_batch = [
        make_duplicate(1, 0),
        make_duplicate(2, window_ms),
        make_duplicate(3, 2 * window_ms + 1),
        make_duplicate(4, 1, b""),
    ]
    assert run_and_get_original_offsets(*first_batch) == {1, 3, 4}
    assert run_and_get_original_offsets(
        make_duplicate(0, -window_ms), make_duplicate(5, 0, b"")
    ) == {0, 3, 5}


def test_distinct_messages_are_shuffled_only_for_deduplication_and_write(
    spark, folders, monkeypatch
):
    original_overwrite = tables.overwrite_partitions
    shuffled_row_counts = []

    def overwrite_spy(df, *args):
        original_overwrite(df, *args)
        shuffled_row_counts.append(count_shuffled_rows(df))

    monkeypatch.setattr(tables, "overwrite_partitions", overwrite_spy)
    run_micro_batches(
        spark,
        folders,
        resends.drop_resends,
        [event_at(millis) for millis in range(100)],
    )
    assert shuffled_row_counts == [0, 200]


def test_read_originals_shuffles_only_days_written_by_multiple_batches(spark, folders):
    def make_message_on_day(offset: int, day: int):
        return make_message(
            offset, as_avro(event_at(offset)), sent=MIDNIGHT_MS + day * DAY_MS
        )

    first_batch = [make_message_on_day(offset, 0) for offset in range(50)] + [
        make_message_on_day(50, 1)
    ]
    run_micro_batches(
        spark, folders, resends.drop_resends, first_batch, [make_message_on_day(51, 1)]
    )
    originals = resends.read_originals(spark, folders.output)
    assert count_shuffled_rows(originals) == 2
    assert sorted(row.offset for row in originals.collect()) == list(range(52))


def test_drop_resends_handles_retry_loop_across_midnight_and_edge_cases(spark, folders):
    value = as_avro(Event())
    retries = [
        make_message(n, value, sent=MIDNIGHT_MS + (n - 30) * MINUTE_MS)
        for n in range(60)
    ]
    exact_duplicates = [make_message(60, value, b"twice")] * 2
    null_partition_tie = [
        make_message(61, value, b"tie"),
        make_message(62, value, b"tie", partition=None),
    ]
    invalid_messages = [
        make_message(63, None),
        make_message(64, b""),
        make_message(65, value)._replace(timestamp=None),
    ]
    run_micro_batches(
        spark,
        folders,
        resends.drop_resends,
        retries[20:] + exact_duplicates + null_partition_tie,
        invalid_messages,
        retries[:20],
    )
    originals = resends.read_originals(spark, folders.output).collect()
    assert sorted(row.offset for row in originals) == [0, 60, 62]


def test_stale_message_does_not_overwrite_newer_value_or_tombstone(spark, folders):
    def make_version(offset: int, key: bytes, millis: int, user: str | None):
        return make_message(
            offset, user and as_avro(Event(user)), key, sent=MIDNIGHT_MS + millis
        )

    users_by_key = {b"gone": None, b"kept": "new", b"back": None}
    first_batch = [
        make_version(n, key, 5, user)
        for n, (key, user) in enumerate(users_by_key.items())
    ]
    second_batch = [
        make_version(3, b"gone", 4, "old"),
        make_version(4, b"kept", 4, "old"),
    ]
    second_batch += [make_version(5, b"back", 5, "tie")]
    run_micro_batches(spark, folders, upserts.latest_per_key, first_batch, second_batch)
    latest = upserts.read_latest_per_key(spark, folders.output).select("key", "user")
    assert sorted(latest.collect()) == [(b"back", "tie"), (b"kept", "new")]


def test_hourly_totals_count_distinct_users_across_batches(spark, folders):
    first_batch = [
        event_at(0),
        event_at(HOUR_MS - 1, amount=float("nan")),
        event_at(HOUR_MS),
    ]
    run_micro_batches(
        spark,
        folders,
        totals.hourly_totals,
        first_batch,
        [event_at(7, amount=2.0), event_at(8, "b")],
    )
    assert stored(
        spark, folders.output, "hour_start", "events", "users", "amount_sum"
    ) == [
        (MIDNIGHT_MS, 4, 2, 4.0),
        (MIDNIGHT_MS + HOUR_MS, 1, 1, 1.0),
    ]


def test_purchase_counts_in_four_overlapping_sliding_windows(spark, folders):
    slide_ms = 15 * MINUTE_MS
    purchases = (
        [event_at(millis, "a", "purchase", amount)]
        for millis, amount in [(0, 1.0), (-1, 2.0)]
    )
    run_micro_batches(spark, folders, totals.sliding_revenue, *purchases)
    assert stored(spark, folders.output, "window_start", "revenue") == [
        (MIDNIGHT_MS + window_index * slide_ms, revenue)
        for window_index, revenue in enumerate([2, 3, 3, 3, 1], -4)
    ]


def test_error_rate_of_exactly_ten_percent_does_not_alert(spark, folders):
    valid_values = [as_avro(Event())] * 8
    messages = make_consecutive_messages(
        [*valid_values, None, b""]
    ) + make_consecutive_messages(
        [*valid_values, b"", b""], 10, sent=MIDNIGHT_MS + HOUR_MS
    )
    run_micro_batches(
        spark, folders, monitors.topic_health, messages[::2], messages[1::2]
    )
    columns = "malformed", "null_values", "messages", "alert"
    assert stored(spark, folders.output, *columns) == [
        (1, 1, 10, False),
        (2, 0, 10, True),
    ]


def test_late_message_splits_gap_and_only_gaps_over_thirty_minutes_are_reported(
    spark, folders
):
    for times_ms in ([0, 2 * HALF_HOUR_MS + 1], [HALF_HOUR_MS]):
        write_input_file(
            folders.topic,
            [
                make_message(millis, b"", sent=MIDNIGHT_MS + millis)
                for millis in times_ms
            ],
        )
        messages = read_topic_stream(spark, folders)
        drain(monitors.topic_silences(messages, folders.output, folders.checkpoint))
    assert stored(spark, folders.output, "silent_ms") == [(HALF_HOUR_MS + 1,)]


def test_purchases_are_enriched_with_user_history(spark, folders):
    landed = make_landed_df(
        spark,
        [
            event_at(0),
            event_at(1, "a", "purchase", 2.0),
            event_at(2, "a", "purchase", 5.0),
        ],
    )
    purchases = [
        event_at(9, "a", "purchase"),
        event_at(9, "new", "purchase"),
        event_at(9),
    ]
    run_micro_batches(spark, folders, users.enrich_purchases, purchases, landed=landed)
    columns = "user", "history_events", "history_purchases", "history_mean_amount"
    assert stored(spark, folders.output, *columns) == [
        ("a", 3, 2, 3.5),
        ("new", 0, 0, None),
    ]


def test_events_are_deduplicated_across_formats(spark, folders, tmp_path):
    json_folders = folders._replace(topic=str(tmp_path / "json"))
    write_input_file(
        json_folders.topic,
        make_consecutive_messages(
            map(as_json, [event_at(0), event_at(0), event_at(0, None)])
        ),
    )
    for events in ([event_at(0, amount=1.5)], [event_at(0)]):
        write_input_file(folders.topic, make_consecutive_messages(map(as_avro, events)))
        streams = {
            JSON: read_topic_stream(spark, json_folders),
            AVRO: read_topic_stream(spark, folders),
        }
        drain(upserts.distinct_events(streams, folders.output, folders.checkpoint))
    events = upserts.read_distinct_events(spark, folders.output)
    copy_counts = events.select("amount", "json_copies", "avro_copies").collect()
    assert sorted(copy_counts) == [(1, 2, 1), (1.5, 0, 1)]


def test_rule_violations_are_flagged_and_unknown_event_types_route_to_other(
    spark, folders, tmp_path
):
    valid_event = Event(ts=MIDNIGHT_MS + MINUTE_MS)
    invalid_values = {
        "user": "U_AB12CD",
        "event": "a/b=c",
        "amount": 0.125,
        "ts": valid_event.ts + 1,
    }
    invalid_events = [
        Event(**{field: value}) for field, value in invalid_values.items()
    ]
    run_micro_batches(
        spark,
        folders,
        ingest.ingest_validated,
        [*invalid_events, valid_event],
        invalid=folders.rejects,
    )
    assert stored(spark, folders.output, "offset") == [(4,)]
    flags = stored(
        spark, folders.rejects, "offset", "user_ok", "event_ok", "amount_ok", "ts_ok"
    )
    assert flags == [
        (offset, *(rule_index != offset for rule_index in range(4)))
        for offset in range(4)
    ]

    routing_folders = folders._replace(
        output=str(tmp_path / "routed"), checkpoint=str(tmp_path / "routing")
    )
    run_micro_batches(spark, routing_folders, ingest.route_by_event)
    assert stored(spark, routing_folders.output, "route") == [("click",)] * 4 + [
        ("other",)
    ]


def test_daily_totals_use_earliest_duplicate_even_when_it_arrives_late(spark, folders):
    first_batch = [
        make_landed_row(0, event_at(0, "b", amount=1e30), written=MIDNIGHT_MS + 9),
        make_landed_row(1, event_at(0)),
    ]
    second_batch = [
        make_landed_row(0, event_at(DAY_MS, "b")),
        make_landed_row(1, event_at(0, "c"), written=MIDNIGHT_MS + 9),
    ]

    def run_and_get_totals(*batches: list) -> list:
        for rows in batches:
            write_input_file(folders.topic, rows, LANDED_SCHEMA)
        landed = stream_parquet(spark, folders.topic, LANDED_SCHEMA, max_files=1)
        drain(daily.daily_totals(landed, folders.output, folders.checkpoint))
        return stored(spark, folders.output, "day", "events", "users", "amount_sum")

    today = millis_to_datetime(MIDNIGHT_MS).date()
    tomorrow = millis_to_datetime(MIDNIGHT_MS + DAY_MS).date()
    assert run_and_get_totals(first_batch, second_batch) == [
        (today, 1, 1, 1.0),
        (tomorrow, 1, 1, 1.0),
    ]
    assert run_and_get_totals([make_landed_row(2, event_at(0, "b"))])[0] == (
        today,
        2,
        2,
        2.0,
    )


@pytest.mark.parametrize(
    "job",
    [
        upserts.user_totals,
        upserts.latest_per_key,
        users.sessions,
        users.cart_outcomes,
        resends.drop_resends,
    ],
)
def test_small_batch_on_large_table_has_no_write_amplification(spark, folders, job):
    def make_cart_messages(user_ids: range, millis: int) -> list:
        events = ((n, event_at(millis, str(n), "add_to_cart")) for n in user_ids)
        return [
            make_message(millis + n, as_avro(event), event.user.encode())
            for n, event in events
        ]

    run_micro_batches(spark, folders, job, make_cart_messages(range(10_000), 0))
    before = count_rows_by_file(folders.output)
    run_micro_batches(
        spark, folders, job, make_cart_messages(range(0, 10_000, 100), 2 * HOUR_MS)
    )
    after = count_rows_by_file(folders.output)
    assert before.items() <= after.items()
    assert sum(after.values()) - sum(before.values()) == 100


def test_key_log_filters_to_batch_keys_before_any_shuffle(spark, folders):
    key_log = KeyLog(folders.output, ["user"], HOUR_MS, back=1)
    schema = "user int, slot long"
    history_rows = [(user, hour * HOUR_MS) for user in range(100) for hour in range(48)]
    key_log.recall(make_df(spark, schema, history_rows), 0)
    state_df = key_log.recall(make_df(spark, schema, [(7, DAY_MS)]), 1).select(
        "user", "slot"
    )
    assert sorted(state_df.collect()) == [
        (7, hour * HOUR_MS) for hour in (23, 24, 24, 25)
    ]
    assert (
        "hashpartitioning"
        not in state_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    "repeats", [[0] * 80, [*range(1000)]], ids=["one hot key", "all keys"]
)
def test_key_log_aggregates_rows_when_duplicate_keys_accumulate(
    spark, folders, repeats
):
    def sum_events(df):
        return df.groupBy("user", "slot").agg(F.sum("events").alias("events"))

    key_log = KeyLog(folders.output, ["user"], HOUR_MS, condense=sum_events)
    rows = [(user, 0, 1) for user in [*range(1000), *repeats]]
    state_df = key_log.recall(
        make_df(spark, "user int, slot long, events long", rows), 0
    )
    expected = [(user, 1 + repeats.count(user)) for user in range(1000)]
    assert sorted(state_df.select("user", "events").collect()) == expected


@pytest.mark.usefixtures("every_batch_twice")
def test_deltas_are_compacted_once_they_reach_a_fraction_of_partition_size(
    spark, folders
):
    def run_and_count_deltas(*batches: list) -> int:
        run_micro_batches(spark, folders, upserts.user_totals, *batches, buckets=1)
        return len(list(Path(folders.output).glob("changes/part=0/delta=*")))

    large_batch = [event_at(user_id, str(user_id)) for user_id in range(5000)]
    assert (
        run_and_count_deltas(large_batch, *[[event_at(0)]] * deltas.MIN_DELTAS)
        == deltas.MIN_DELTAS + 1
    )
    assert run_and_count_deltas(large_batch, [event_at(1, event="view")]) == 1
    actual = upserts.read_user_totals(spark, folders.output).select(
        "user", "events", "last_event"
    )
    expected = [(event.user, 2, "click") for event in large_batch]
    expected += [("a", deltas.MIN_DELTAS + 1, "view")]
    assert_same_rows(actual.collect(), expected)
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA|CONFLICTING"):
        read_table(spark, folders.output)
