"""Maintenance jobs on a landed table: reported results and idempotency."""

from __future__ import annotations

import math
from pathlib import Path

import pytest

from quayside.functions.clock import DAY_MS
from quayside.maintenance import backfill, rewrite
from quayside.maintenance.fields import repair_fields
from quayside.maintenance.recovery import recover_events
from quayside.operators.codecs import JSON
from quayside.plans import repairs
from quayside.schemas import EVENT_SCHEMA, LANDED_SCHEMA, MESSAGE_SCHEMA
from quayside.sinks.ownership import TableOwnershipError
from quayside.sinks.tables import read_table
from tests.samples import (
    LONG_MIN,
    MIDNIGHT_MS,
    Event,
    write_input_file,
    as_avro,
    as_json,
    make_df,
    make_landed_df,
    make_landed_row,
    make_message,
    make_consecutive_messages,
    stored,
    write_tables,
)


def test_backfill_rewrites_only_retained_ranges_and_is_idempotent(spark, folders):
    retained_offset = 2**40
    rows = [
        make_landed_row(5),
        make_landed_row(retained_offset),
        make_landed_row(retained_offset + 1, Event(amount=None)),
    ]
    messages = make_df(
        spark,
        MESSAGE_SCHEMA,
        make_consecutive_messages([as_json(Event())] * 3, first=retained_offset),
    )
    backfill.create_history(make_df(spark, LANDED_SCHEMA, rows), folders.output)
    expired_row, *_ = stored(spark, folders.output, "offset", "_metadata.file_name")

    def merge_and_get_actions(merge_id: str) -> list[str]:
        backfill.merge_into_history(messages, JSON, folders.output, merge_id)
        return [
            action for _, action in stored(spark, folders.output, "offset", "action")
        ]

    assert merge_and_get_actions("first") == ["kept", "kept", "updated", "inserted"]
    assert merge_and_get_actions("second") == ["kept"] * 4
    assert (
        stored(spark, folders.output, "offset", "_metadata.file_name")[0] == expired_row
    )


def test_backfill_requires_existing_history_table(spark, folders):
    with pytest.raises(FileNotFoundError):
        backfill.merge_into_history(
            make_df(spark, MESSAGE_SCHEMA, []), JSON, folders.output, "first"
        )


def test_deduplicate_keeps_earliest_write_and_breaks_ties_by_lowest_batch_id(
    spark, folders
):
    duplicates = [(1, "late", 0), (0, "higher", 9), (0, "first", 8), (0, "first", 8)]
    rows = [
        make_landed_row(0, Event(user), batch_id, written=MIDNIGHT_MS + delay_ms)
        for delay_ms, user, batch_id in duplicates
    ]
    rewrite.deduplicate(
        make_df(spark, LANDED_SCHEMA, [*rows, make_landed_row(1, Event("only"))]),
        folders.output,
    )
    assert stored(spark, folders.output, "user", "copies") == [
        ("first", 4),
        ("only", 1),
    ]


def test_compaction_splits_skewed_day_preserves_rows_and_is_idempotent(spark, folders):
    write_input_file(
        folders.topic,
        [make_landed_row(0)] * 450 + [make_landed_row(1, sent=MIDNIGHT_MS + DAY_MS)],
        LANDED_SCHEMA,
    )
    landed = spark.read.parquet(folders.topic)
    for _ in range(2):
        assert rewrite.compact_by_day(landed, folders.output, rows_per_file=40) == 451

    large_partition, small_partition = sorted(Path(folders.output).glob("day=*"))
    assert len(list(large_partition.glob("*.parquet"))) == 11
    assert len(list(small_partition.glob("*.parquet"))) == 1
    before, after = (
        stored(spark, path, *LANDED_SCHEMA.names)
        for path in (folders.topic, folders.output)
    )
    assert after == before


def test_compaction_rejects_input_path_as_output(spark, folders):
    write_input_file(folders.topic, [make_landed_row(0)], LANDED_SCHEMA)
    with pytest.raises(TableOwnershipError):
        rewrite.compact_by_day(spark.read.parquet(folders.topic), folders.topic)


def test_erasure_deletes_rows_up_to_tombstone_and_returns_count(spark, folders):
    users = ["gone", "gone", "Gone", None, "�"]
    rows = [make_landed_row(offset, Event(user)) for offset, user in enumerate(users)]
    landed = make_df(
        spark,
        LANDED_SCHEMA,
        [*rows, make_landed_row(5, Event("gone"), sent=MIDNIGHT_MS + 1)],
    )
    tombstone_candidates = [
        make_message(0, None, b"gone"),
        make_message(1, None, b"\xff"),
        make_message(2, b"", b"Gone"),
    ]
    messages = make_df(spark, MESSAGE_SCHEMA, tombstone_candidates)

    assert rewrite.erase_tombstoned_users(landed, messages, folders.output) == 2
    assert stored(spark, folders.output, "offset") == [(2,), (3,), (4,), (5,)]
    remaining = read_table(spark, folders.output)
    assert (
        rewrite.erase_tombstoned_users(remaining, messages, f"{folders.output}-again")
        == 0
    )


def test_recovery_rerun_adds_only_new_messages(spark, folders):
    values = [
        as_avro(Event()),
        as_json(Event()),
        b"\0\xff\xff\xff\xff" + as_avro(Event()),
    ]
    for num_messages in (2, 3, 3):
        recover_events(
            make_df(
                spark, MESSAGE_SCHEMA, make_consecutive_messages(values[:num_messages])
            ),
            folders.output,
        )
    assert stored(
        spark, folders.output, "offset", "method", "schema_id", *EVENT_SCHEMA.names
    ) == [
        (1, "json", None, *Event()),
        (2, "framed", 2**32 - 1, *Event()),
    ]


def test_fields_are_repaired_only_when_result_is_valid(spark):
    repairable = [
        Event(" U_AB12CD\n", "Click ", ts=MIDNIGHT_MS // 1000),
        Event(ts=MIDNIGHT_MS * 1000 + 999),
        Event(ts=MIDNIGHT_MS * 10**6),
    ]
    unrepairable = [
        Event(" Guest", "Refund", ts=LONG_MIN),
        Event(None, None, None, None),
    ]
    repaired = repair_fields(make_landed_df(spark, repairable + unrepairable))

    assert [Event(*row[:4]) for row in repaired.collect()] == [
        Event()
    ] * 3 + unrepairable
    assert repaired.first()[-3:] == (True, True, True)
    assert {row[-3:] for row in repair_fields(repaired).collect()} == {
        (False, False, False)
    }


def test_sampling_keeps_all_rows_per_user_and_is_independent_of_other_users(
    spark, tmp_path
):
    def run_sampling(dir_name: str, users: list[str | None]) -> list:
        rows = [
            make_landed_row(offset, Event(user)) for offset, user in enumerate(users)
        ]
        data_dir = write_tables(
            tmp_path / dir_name, {"landed_events": rows + rows[::3]}
        )
        return repairs.sample_users(spark, data_dir).collect()

    users = ["", "é", *(f"u_{user_id:06}" for user_id in range(2000))]
    report = run_sampling("all", [None, *users])
    sampled_users = {row.user for row in report if row.chosen}
    assert {row.user for row in report} == set(users)
    assert all(row.sampled_rows == row.landed_rows * row.chosen for row in report)
    assert abs(len(sampled_users) - len(users) / 10) <= 2 + 1.5 * math.sqrt(len(users))

    user_subset = users[:500:-2]
    assert {
        row.user for row in run_sampling("some", user_subset) if row.chosen
    } == sampled_users.intersection(user_subset)
