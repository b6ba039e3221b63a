"""Tests for batch and streaming publishing, topic transcoding and backfills from landed events."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from quayside.operators.codecs import AVRO, JSON
from quayside.schemas import EVENT_SCHEMA, LANDED_SCHEMA, MESSAGE_ID_COLUMNS
from quayside.sinks.ownership import TableOwnershipError
from quayside.sinks.topics import FolderSink
from quayside.sources.files import stream_parquet
from quayside.streaming.batches import drain
from quayside.streaming.publish import (
    PublishReport,
    publish,
    publish_stream,
    republish,
    transcode,
)
from tests.samples import (
    Event,
    write_input_file,
    as_avro,
    as_json,
    make_df,
    make_landed_row,
    make_message,
    stored,
    read_topic_stream,
)


@pytest.mark.parametrize(
    ("key_by", "keys"), [(None, [None] * 3), ("user", [None, b"", "é".encode()])]
)
def test_message_key_is_utf8_encoded_user_or_null(spark, folders, key_by, keys):
    events_df = make_df(spark, EVENT_SCHEMA, [Event("é"), Event(""), Event(None)])
    publish(events_df, JSON, FolderSink(folders.output), "shop", key_by=key_by)
    assert stored(spark, folders.output, "topic", "key") == [
        ("shop", key) for key in keys
    ]


def test_unencodable_avro_rows_are_counted_and_quarantined(spark, folders):
    events_df = make_df(spark, EVENT_SCHEMA, [Event(), Event(), Event(amount=None)])
    report = publish(
        events_df, AVRO, FolderSink(folders.output), "shop", rejects=folders.rejects
    )

    assert report == PublishReport(sent=2, unencodable=1)
    assert stored(spark, folders.output, "value") == [(as_avro(Event()),)] * 2
    assert stored(spark, folders.rejects, *EVENT_SCHEMA.names) == [Event(amount=None)]


@pytest.mark.parametrize(
    "columns",
    [
        "event string, amount double, ts bigint",
        "user int, event string, amount double, ts bigint",
    ],
)
def test_publish_rejects_schema_without_string_user_column(spark, folders, columns):
    with pytest.raises(ValueError, match="lacks user:string"):
        publish(make_df(spark, columns, []), JSON, FolderSink(folders.output), "shop")


def test_folder_sink_assigns_unique_message_ids(spark, folders):
    for _ in range(2):
        publish(
            make_df(spark, EVENT_SCHEMA, [Event()] * 20),
            JSON,
            FolderSink(folders.output),
            "shop",
        )
    assert len(set(stored(spark, folders.output, *MESSAGE_ID_COLUMNS))) == 40


@pytest.mark.usefixtures("every_batch_twice")
def test_stream_publishes_exactly_once_and_rejects_other_writers(spark, folders):
    sink = FolderSink(folders.output)
    for batch in ([Event("a"), Event("a")], [Event("b")]):
        write_input_file(folders.topic, batch, EVENT_SCHEMA)
        events_df = stream_parquet(spark, folders.topic, EVENT_SCHEMA)
        drain(
            publish_stream(
                events_df, JSON, sink, "shop", folders.checkpoint, key_by="user"
            )
        )

    assert stored(spark, folders.output, "key") == [(b"a",), (b"a",), (b"b",)]
    with pytest.raises(TableOwnershipError):
        publish(make_df(spark, EVENT_SCHEMA, [Event()]), JSON, sink, "shop")


def test_transcode_forwards_tombstones_and_quarantines_invalid_messages(spark, folders):
    incomplete = as_json(Event(ts=None))
    keyed = [make_message(0, as_json(Event()), b"\xff"), make_message(1, None, b"gone")]
    write_input_file(
        folders.topic,
        [
            *keyed,
            make_message(2, None),
            make_message(3, b"{"),
            make_message(4, incomplete),
        ],
    )
    messages_df = read_topic_stream(spark, folders)
    sink = FolderSink(folders.output)
    drain(transcode(messages_df, JSON, AVRO, sink, folders.rejects, folders.checkpoint))

    assert stored(spark, folders.output, "offset", "topic", "key", "value") == [
        (0, "shop.avro", b"\xff", as_avro(Event())),
        (1, "shop.avro", b"gone", None),
    ]
    assert stored(spark, folders.rejects, "offset", "reason", "value") == [
        (2, "null_value", None),
        (3, "malformed", b"{"),
        (4, "incomplete", incomplete),
    ]


def test_republish_deduplicates_and_orders_by_offset(spark, folders):
    rows = [make_landed_row(offset) for offset in [*range(50), 7]] + [
        make_landed_row(50, Event(user=None))
    ]
    landed_df = make_df(spark, LANDED_SCHEMA, Random(1).sample(rows, len(rows)))
    report = republish(landed_df, AVRO, FolderSink(folders.output), folders.rejects)

    files = sorted(Path(folders.output).rglob("*.parquet"))
    offsets = [
        offset for file in files for offset in pq.read_table(file)["offset"].to_pylist()
    ]
    assert offsets == list(range(50))
    assert report == PublishReport(sent=50, unencodable=1)
    assert stored(spark, folders.rejects, "offset") == [(50,)]
