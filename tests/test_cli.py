"""End-to-end CLI tests: publishing events, ingesting topics and maintaining derived tables."""

from __future__ import annotations

import json
import shlex
import signal
import threading
import time
from pathlib import Path

import pytest

from quayside import cli
from quayside.plans.catalog import all_plans
from quayside.schemas import EVENT_SCHEMA
from quayside.sinks.topics import KafkaSink
from quayside.sources.topics import KafkaSource
from tests.samples import (
    MIDNIGHT_MS,
    Event,
    write_input_file,
    as_avro,
    as_json,
    make_consecutive_messages,
    stored,
)


@pytest.fixture
def quayside(spark, monkeypatch, tmp_path):
    """Return a CLI runner that uses the test SparkSession and expands ``@`` to ``tmp_path``."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main(shlex.split(command.replace("@", f"{tmp_path}/")))


def parse_command(command: str):
    return cli.build_parser().parse_args(command.split())


@pytest.mark.parametrize("mode", ["", "--checkpoint @publishing --drain"])
def test_published_events_are_ingested_unchanged(
    spark, quayside, tmp_path, folders, mode
):
    write_input_file(tmp_path / "events", [Event("a"), Event("b")], EVENT_SCHEMA)
    quayside(
        f"publish --events @events --to-folder @topic --topic shop --format avro {mode}"
    )
    quayside(
        "ingest --folder @topic --format avro --output @output --checkpoint @landing --drain"
    )
    assert stored(spark, folders.output, *EVENT_SCHEMA.names) == [
        Event("a"),
        Event("b"),
    ]


def test_generate_runs_until_sigterm(spark, quayside, folders, monkeypatch):
    handlers = {}
    monkeypatch.setattr(signal, "signal", handlers.__setitem__)

    def terminate_after_two_batches() -> None:
        deadline = time.monotonic() + 60
        while (
            not Path(folders.checkpoint, "commits", "1").exists()
            and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        handlers[signal.SIGTERM]()

    threading.Thread(target=terminate_after_two_batches).start()
    quayside(
        "generate --to-folder @topic --topic shop --key-by-user --checkpoint @checkpoint"
    )

    messages = stored(spark, folders.topic, "key", "value")
    assert len(messages) >= 20
    assert all(json.loads(value)["user"] == key.decode() for key, value in messages)


def test_strict_ingestion_writes_rejected_records(spark, quayside, folders):
    write_input_file(
        folders.topic, make_consecutive_messages([as_json(Event()), b"{}"])
    )
    quayside(
        "ingest --folder @topic --output @output --rejects @rejects --checkpoint @c --drain"
    )
    assert stored(spark, folders.output, "offset") == [(0,)]
    assert stored(spark, folders.rejects, "offset", "reason") == [(1, "no_user")]


def test_follow_builds_derived_table_from_topic(spark, quayside, folders):
    write_input_file(
        folders.topic, make_consecutive_messages([as_json(Event())] * 3, key=b"k")
    )
    quayside("follow hot-keys --folder @topic --output @output --checkpoint @c --drain")
    assert stored(spark, folders.output, "messages") == [(3,)]


def test_exports_snapshot_of_changelog_table(spark, quayside, folders):
    for _ in range(2):
        write_input_file(
            folders.topic, make_consecutive_messages([as_json(Event())] * 3)
        )
        quayside(
            "follow user-totals --folder @topic --output @totals --checkpoint @c --drain"
        )
    quayside("export user-totals @totals --output @output")
    assert stored(spark, folders.output, "events") == [(6,)]


def test_two_checkpoints_can_append_to_one_table(spark, quayside, folders):
    write_input_file(folders.topic, make_consecutive_messages([as_json(Event())]))
    for checkpoint in ("@old", "@new"):
        quayside(
            f"ingest --folder @topic --output @output --checkpoint {checkpoint} --append --drain"
        )
    assert stored(spark, folders.output, "offset") == [(0,), (0,)]


def test_printed_schema_can_be_edited_and_reused(
    spark, quayside, folders, tmp_path, capsys
):
    quayside("schema")
    schema = json.loads(capsys.readouterr().out)
    schema["fields"][2]["type"] = ["null", "double"]
    (tmp_path / "own.avsc").write_text(json.dumps(schema))
    write_input_file(tmp_path / "events", [Event(amount=None)], EVENT_SCHEMA)

    schema_flags = "--format avro --schema @own.avsc"
    quayside(f"publish --events @events --to-folder @topic --topic shop {schema_flags}")
    limit_flags = "--drain --max-messages 5"
    quayside(
        f"ingest --folder @topic --output @output --checkpoint @c {limit_flags} {schema_flags}"
    )
    assert stored(spark, folders.output, *EVENT_SCHEMA.names) == [Event(amount=None)]


def test_only_model_training_plans_accept_cutoff(spark, quayside, odd_dir, folders):
    quayside(f"run traffic_forecast {odd_dir} --cutoff 2025-03-10 --output @output")
    assert stored(spark, folders.output, "hour_start")[0] == (MIDNIGHT_MS,)
    with pytest.raises(SystemExit, match="takes no cutoff"):
        quayside(f"run consumer_lag {odd_dir} --cutoff 2025-03-10")


def test_transcode_converts_json_topic_to_avro(spark, quayside, folders):
    write_input_file(folders.topic, make_consecutive_messages([as_json(Event())]))
    quayside(
        "transcode --folder @topic --to-folder @output --to-format avro"
        " --rejects @rejects --checkpoint @c --drain"
    )
    assert stored(spark, folders.output, "value") == [(as_avro(Event()),)]


def test_run_writes_plan_result(spark, quayside, odd_dir, folders):
    quayside(f"run wire_size_comparison {odd_dir} --output @output")
    assert stored(spark, folders.output, "topic") == [("json.App",), ("json.shop",)]


def test_lists_every_plan_with_description(quayside, capsys):
    quayside("plans")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_plans().keys()


def test_broker_options_are_passed_to_source_and_sink(spark):
    consumer_args = parse_command(
        "ingest --bootstrap host:1 --topic shop --output o --checkpoint c"
    )
    assert cli.build_message_source(spark, consumer_args) == KafkaSource(
        "host:1", "shop", "latest", 100
    )

    producer_args = parse_command(
        "generate --to-bootstrap host:1 --topic shop --checkpoint c --key-by-user"
    )
    assert cli.build_message_sink(producer_args) == KafkaSink("host:1")
    assert (producer_args.rps, producer_args.seed, producer_args.key_by) == (
        20,
        None,
        "user",
    )


def test_starting_offsets_cover_all_partitions_and_ssl_options_are_forwarded(
    spark, folders
):
    spark.sql("SELECT 'shop' topic, 1 partition, 7L next_offset").write.parquet(
        folders.output
    )
    ssl_flags = "--kafka-option kafka.ssl.truststore.location=/a=b"
    consumer_args = parse_command(
        f"ingest --bootstrap host:1 --topic shop --output o --checkpoint c --start {folders.output}"
        f" --partitions shop=3 --skip-lost-offsets {ssl_flags}"
    )
    options = cli.build_message_source(spark, consumer_args).options()
    assert json.loads(options["startingOffsets"]) == {
        "shop": {"0": -2, "1": 7, "2": -2}
    }
    assert options["failOnDataLoss"] == "false"
    assert options["kafka.ssl.truststore.location"] == "/a=b"

    producer_args = parse_command(
        f"generate --to-bootstrap host:1 --topic shop --checkpoint c {ssl_flags}"
    )
    assert (
        cli.build_message_sink(producer_args).options()["kafka.ssl.truststore.location"]
        == "/a=b"
    )


@pytest.mark.parametrize(
    ("origin", "complaint"),
    [
        ("--bootstrap host:1", "needs --topic"),
        ("--folder f --topic shop", "only with --bootstrap"),
        ("--folder f --max-messages 5", "add --drain"),
    ],
)
def test_rejects_invalid_source_options(spark, origin, complaint):
    with pytest.raises(SystemExit, match=complaint):
        cli.build_message_source(
            spark, parse_command(f"ingest {origin} --output o --checkpoint c")
        )


def test_follow_rejects_max_messages_for_folder_source(spark):
    args = parse_command(
        "follow sessions --folder f --max-messages 5 --drain --output o --checkpoint c"
    )
    with pytest.raises(SystemExit, match="file by file"):
        cli.build_message_source(spark, args)
