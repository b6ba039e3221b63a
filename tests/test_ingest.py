"""Topic ingestion: batching, record counts, starting offsets, restarts and replays."""

from __future__ import annotations

import math
import os
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from quayside.operators.codecs import AVRO, JSON
from quayside.plans.ingestion import ingest_after_history, ingest_bounded_batches
from quayside.schemas import LANDED_SCHEMA, MESSAGE_ID_COLUMNS
from quayside.sinks.ownership import TableOwnershipError
from quayside.sinks.tables import read_table
from quayside.sources.topics import FolderSource
from quayside.streaming.batches import drain
from quayside.streaming.ingest import BatchReport, archive_messages, ingest
from tests.odd_tables import odd_tables
from tests.samples import (
    LONG_MAX,
    LONG_MIN,
    Event,
    write_input_file,
    as_avro,
    as_json,
    make_df,
    make_landed_row,
    make_message,
    make_consecutive_messages,
    stored,
    read_topic_stream,
    write_tables,
)

GOOD_JSON = as_json(Event())
GOOD_AVRO = as_avro(Event())


def run_ingest(
    spark, folders, wire_format=JSON, source=None, **options
) -> list[BatchReport]:
    reports = []
    options.setdefault("report", reports.append)
    messages = read_topic_stream(spark, folders, **(source or {"max_files": 1}))
    drain(ingest(messages, wire_format, folders.output, folders.checkpoint, **options))
    return reports


def list_batch_folders(folders) -> list[str]:
    return sorted(folder.name for folder in Path(folders.output).glob("batch_id=*"))


def assert_bounded_and_in_order(rows: list[tuple], limit: int) -> None:
    """Check batch sizes and offset order, given sorted (topic, partition, offset, batch_id) rows."""
    batch_sizes = Counter(row[-1] for row in rows)
    assert max(batch_sizes.values()) <= limit
    assert sorted(batch_sizes) == list(range(len(batch_sizes)))
    assert len(batch_sizes) <= 2 * math.ceil(len(rows) / limit)
    assert all(a[-1] <= b[-1] for a, b in zip(rows, rows[1:]) if a[:2] == b[:2])


def test_json_ingest_keeps_bad_messages_as_null_rows_and_partitions_by_batch(
    spark, folders
):
    write_input_file(folders.topic, make_consecutive_messages([GOOD_JSON, None, b"{"]))
    write_input_file(folders.topic, make_consecutive_messages([GOOD_JSON], first=3))

    assert run_ingest(spark, folders) == [
        BatchReport(0, 3, 3, 1, 1),
        BatchReport(1, 1, 1, 0, 0),
    ]
    assert read_table(spark, folders.output).schema == LANDED_SCHEMA
    assert list_batch_folders(folders) == ["batch_id=0", "batch_id=1"]
    rows = stored(spark, folders.output, "offset", "user", "batch_id", "ingest_ts")
    assert [row[1] for row in rows] == ["u_ab12cd", None, None, "u_ab12cd"]
    assert len({row[2:] for row in rows}) == len({row[3] for row in rows}) == 2


def test_avro_ingest_drops_bad_messages_and_continues_after_fully_dropped_batch(
    spark, folders
):
    write_input_file(folders.topic, make_consecutive_messages([None, GOOD_JSON]))
    write_input_file(
        folders.topic, make_consecutive_messages([GOOD_AVRO, b""], first=2)
    )

    assert run_ingest(spark, folders, AVRO) == [
        BatchReport(0, 2, 0, 1, 1),
        BatchReport(1, 2, 1, 0, 1),
    ]
    assert list_batch_folders(folders) == ["batch_id=1"]
    assert stored(spark, folders.output, "offset", *Event._fields) == [(2, *Event())]


def test_keep_undecoded_overrides_format_default(spark, folders):
    write_input_file(folders.topic, make_consecutive_messages([b"{", GOOD_JSON]))
    run_ingest(spark, folders, keep_undecoded=False)
    assert stored(spark, folders.output, "offset") == [(1,)]


def test_restart_ingests_only_new_messages(spark, folders):
    columns = ("offset", "batch_id", "ingest_ts")
    write_input_file(folders.topic, make_consecutive_messages([GOOD_JSON]))
    run_ingest(spark, folders)
    (first,) = stored(spark, folders.output, *columns)

    write_input_file(folders.topic, make_consecutive_messages([GOOD_JSON], first=1))
    run_ingest(spark, folders)
    assert run_ingest(spark, folders) == []
    unchanged, second = stored(spark, folders.output, *columns)
    assert (unchanged, second[:2]) == (first, (1, 1))


@pytest.mark.parametrize(
    ("idempotent", "offsets"), [(True, [0, 1]), (False, [0, 1, 1])]
)
def test_crash_before_commit_duplicates_rows_only_in_append_mode(
    spark, folders, idempotent, offsets
):
    def crash_on_second_batch(report: BatchReport) -> None:
        if report.batch_id == 1:
            raise RuntimeError("crash")

    for offset in range(2):
        write_input_file(
            folders.topic, make_consecutive_messages([GOOD_JSON], first=offset)
        )
    with pytest.raises(StreamingQueryException, match="crash"):
        run_ingest(spark, folders, idempotent=idempotent, report=crash_on_second_batch)

    assert [
        report.batch_id for report in run_ingest(spark, folders, idempotent=idempotent)
    ] == [1]
    assert stored(spark, folders.output, "offset") == list(zip(offsets))


def test_rejects_table_owned_by_another_checkpoint(spark, folders, tmp_path):
    write_input_file(folders.topic, make_consecutive_messages([GOOD_JSON]))
    run_ingest(spark, folders)
    for idempotent in (True, False):
        with pytest.raises(TableOwnershipError):
            run_ingest(
                spark,
                folders._replace(checkpoint=str(tmp_path / "new")),
                idempotent=idempotent,
            )


def test_rejects_output_folder_containing_unrelated_data(spark, folders):
    write_input_file(folders.topic, make_consecutive_messages([GOOD_JSON]))
    with pytest.raises(TableOwnershipError):
        run_ingest(spark, folders._replace(output=folders.topic))


@pytest.mark.parametrize("limit", [{}, {"max_messages": 5}])
def test_latest_offsets_are_resolved_once_and_new_partition_is_read_from_earliest(
    spark, folders, limit
):
    write_input_file(folders.topic, make_consecutive_messages([GOOD_JSON] * 2))
    run_ingest(spark, folders, source={"start": "latest", **limit})
    assert stored(spark, folders.output, "offset") == []

    write_input_file(
        folders.topic,
        make_consecutive_messages([GOOD_JSON], first=2)
        + make_consecutive_messages([GOOD_JSON], partition=1),
    )
    run_ingest(spark, folders, source={"start": "latest", **limit})
    assert stored(spark, folders.output, "partition", "offset") == [(0, 2), (1, 0)]


def test_checkpoint_takes_precedence_over_start_offsets(spark, folders):
    def make_start_options(offset: int) -> dict:
        schema = "topic string, partition int, next_offset bigint"
        return {"start": make_df(spark, schema, [("shop", 0, offset)])}

    write_input_file(folders.topic, make_consecutive_messages([GOOD_JSON] * 3))
    run_ingest(spark, folders, source=make_start_options(2))
    write_input_file(folders.topic, make_consecutive_messages([GOOD_JSON], first=3))
    run_ingest(spark, folders, source=make_start_options(99))
    assert stored(spark, folders.output, "offset") == [(2,), (3,)]


def test_message_limit_applies_across_partitions_and_restarts(spark, folders):
    all_messages = []
    for first_offset in (0, 4):
        new_messages = [
            row
            for n in range(3)
            for row in make_consecutive_messages(
                [GOOD_JSON] * 4, first_offset, partition=n
            )
        ]
        write_input_file(
            folders.topic, Random(first_offset).sample(new_messages, len(new_messages))
        )
        run_ingest(spark, folders, source={"max_messages": 7})
        all_messages += new_messages

    rows = stored(spark, folders.output, *MESSAGE_ID_COLUMNS, "batch_id")
    assert [row[:3] for row in rows] == sorted(row[2:5] for row in all_messages)
    assert_bounded_and_in_order(rows, 7)
    with pytest.raises(ValueError, match="another limit"):
        run_ingest(spark, folders, source={"max_messages": 8})


def test_file_with_month_old_modification_time_is_ingested(spark, folders):
    for offset, age_in_days in enumerate([0, 30]):
        write_input_file(
            folders.topic, make_consecutive_messages([GOOD_JSON], first=offset)
        )
        mtime = (100 - age_in_days) * 86_400
        os.utime(f"{folders.topic}/arrival-{offset + 1}.parquet", (mtime, mtime))
        run_ingest(spark, folders)
    assert stored(spark, folders.output, "offset") == [(0,), (1,)]


def test_rate_limited_ingest_reads_lower_offsets_arriving_after_restart(spark, folders):
    for offsets in ([10, 12, 14], [0, 1, 11, 13, 15], []):
        write_input_file(
            folders.topic, [make_message(offset, GOOD_JSON) for offset in offsets]
        )
        run_ingest(spark, folders, source={"max_messages": 4})
    assert stored(spark, folders.output, "offset") == list(zip([0, 1, *range(10, 16)]))


def test_rate_limited_batch_prunes_files_and_pushes_down_offset_filter(
    spark, folders, set_conf
):
    for first_offset in (0, 5):
        messages = [
            row
            for n in (0, 1)
            for row in make_consecutive_messages([b""] * 5, first_offset, partition=n)
        ]
        write_input_file(folders.topic, messages)
    second_batch = read_topic_stream(spark, folders, max_messages=10).batch(1)
    # Deliberately corrupt the first batch's file so the test fails if it is read.
    Path(folders.topic, "arrival-1.parquet").write_bytes(b"")
    assert sorted(row.offset for row in second_batch.collect()) == sorted(
        [*range(5, 10)] * 2
    )
    set_conf("spark.sql.maxMetadataStringLength", "2000")
    pushed_filters = (
        second_batch._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("PushedFilters")[2]
    )
    assert "GreaterThanOrEqual(offset,5)" in pushed_filters


def test_rate_limited_batch_filter_does_not_grow_with_partition_count(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.maxMetadataStringLength", "1000000")

    def count_plan_comparisons(num_partitions: int) -> int:
        topic, checkpoint = (
            f"{tmp_path}/{name}-{num_partitions}" for name in ("topic", "checkpoint")
        )
        messages = [
            row
            for n in range(num_partitions)
            for row in make_consecutive_messages([b""] * 2, 10 * n, partition=n)
        ]
        write_input_file(topic, messages)
        first_batch = (
            FolderSource(topic, max_messages=num_partitions)
            .read(spark, checkpoint)
            .batch(0)
        )
        assert sorted(row[2:5] for row in first_batch.collect()) == [
            row[2:5] for row in messages[::2]
        ]
        plan = first_batch._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning" not in plan
        return plan.count(" >= ")

    assert count_plan_comparisons(120) == count_plan_comparisons(30)


def test_ingests_exactly_once_across_partitions_with_overlapping_and_extreme_offsets(
    spark, folders
):
    first_offsets = [LONG_MIN, LONG_MAX - 5, *(n**3 for n in range(30))]
    messages = [
        row
        for topic, count in (("shop", 6), ("app", 2))
        for partition, first_offset in enumerate(first_offsets)
        for row in make_consecutive_messages(
            [GOOD_JSON] * count, first_offset, topic=topic, partition=partition
        )
    ]
    for file_index in range(2):
        write_input_file(folders.topic, messages[file_index::2])
    run_ingest(spark, folders, source={"max_messages": 100})

    rows = stored(spark, folders.output, *MESSAGE_ID_COLUMNS, "batch_id")
    assert [row[:3] for row in rows] == sorted(row[2:5] for row in messages)
    assert_bounded_and_in_order(rows, 100)


def test_file_over_byte_limit_is_ingested_in_one_batch_with_warning(
    spark, folders, caplog
):
    write_input_file(folders.topic, make_consecutive_messages([GOOD_JSON] * 3))
    assert [
        report.records
        for report in run_ingest(spark, folders, source={"max_bytes": 10})
    ] == [3]
    assert "exceed 10 bytes" in caplog.text


def test_append_mode_table_accepts_new_checkpoint(spark, folders, tmp_path):
    write_input_file(folders.topic, make_consecutive_messages([GOOD_JSON]))
    for checkpoint in ("old", "new"):
        run_ingest(
            spark,
            folders._replace(checkpoint=str(tmp_path / checkpoint)),
            idempotent=False,
        )
    assert stored(spark, folders.output, "offset", "batch_id") == [(0, 0), (0, 0)]


def test_ingest_resumes_after_highest_offset_in_history(spark, tmp_path):
    retained_messages = make_consecutive_messages(
        [GOOD_JSON] * 4, first=3
    ) + make_consecutive_messages([GOOD_JSON], partition=1)
    tables = {
        "json_messages": retained_messages,
        "landed_events": [make_landed_row(1), make_landed_row(4)],
    }
    landed = ingest_after_history(spark, write_tables(tmp_path, tables))
    assert sorted(landed.select("partition", "offset").collect()) == [
        (0, 5),
        (0, 6),
        (1, 0),
    ]


def test_backlog_plan_ingests_every_message_in_bounded_batches(spark, odd_dir):
    expected_ids = sorted(row[2:5] for row in odd_tables()["json_messages"])
    rows = sorted(map(tuple, ingest_bounded_batches(spark, odd_dir).collect()))
    assert [row[:3] for row in rows] == expected_ids
    assert_bounded_and_in_order(rows, max(100, math.ceil(len(expected_ids) / 6)))


@pytest.mark.parametrize(
    "limits", [{"max_files": 0}, {"max_files": 1, "max_messages": 5}]
)
def test_rejects_invalid_or_conflicting_limits(limits):
    with pytest.raises(ValueError, match="one positive limit"):
        FolderSource("anywhere", **limits)


def test_archive_can_be_replayed_as_topic(spark, folders, tmp_path):
    write_input_file(
        folders.topic,
        make_consecutive_messages([GOOD_JSON, None])
        + make_consecutive_messages([b""], first=2, sent=0),
    )
    archive = str(tmp_path / "archive")
    checkpoint = str(tmp_path / "archiving")
    drain(
        archive_messages(
            FolderSource(folders.topic).read(spark, checkpoint), archive, checkpoint
        )
    )

    run_ingest(spark, folders._replace(topic=archive), source={"max_files": 9})
    users = stored(spark, folders.output, "offset", "user")
    assert users == [(0, "u_ab12cd"), (1, None), (2, None)]
