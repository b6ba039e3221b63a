"""Command-line interface to publish, ingest and follow topics, or run a plan on stored tables."""

from __future__ import annotations

import inspect
import logging
import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quayside.avro_schemas import parse_schema, schema_json
from quayside.operators.codecs import WIRE_FORMATS
from quayside.plans.catalog import all_plans
from quayside.schemas import EVENT_SCHEMA
from quayside.session import build_session
from quayside.sinks.tables import create_table, read_table
from quayside.sinks.topics import FolderSink, KafkaSink, MessageSink
from quayside.sources.backlog import Backlog
from quayside.sources.files import stream_parquet
from quayside.sources.generator import DEFAULT_RATE, event_stream
from quayside.sources.topics import (
    EARLIEST,
    LATEST,
    FolderSource,
    KafkaSource,
    MessageSource,
)
from quayside.streaming import (
    ingest,
    monitors,
    publish,
    resends,
    totals,
    upserts,
    users,
)
from quayside.streaming.batches import drain

# Jobs for ``quayside follow``. Event jobs take a wire format argument; message jobs do not.
_EVENT_JOBS = {
    "burst-alerts": users.burst_alerts,
    "cart-outcomes": users.cart_outcomes,
    "drop-resends": resends.drop_resends,
    "hourly-totals": totals.hourly_totals,
    "latest-per-key": upserts.latest_per_key,
    "route-by-event": ingest.route_by_event,
    "sessions": users.sessions,
    "sliding-revenue": totals.sliding_revenue,
    "topic-health": monitors.topic_health,
    "user-totals": upserts.user_totals,
}
_MESSAGE_JOBS = {
    "archive": ingest.archive_messages,
    "hot-keys": monitors.hot_keys,
    "mixed-formats": ingest.ingest_mixed,
    "topic-silences": monitors.topic_silences,
}

# Table readers for the jobs that write only a changelog for each micro-batch.
_READERS = {
    "burst-alerts": users.read_burst_alerts,
    "cart-outcomes": users.read_cart_outcomes,
    "drop-resends": resends.read_originals,
    "latest-per-key": upserts.read_latest_per_key,
    "sessions": users.read_sessions,
    "user-totals": upserts.read_user_totals,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    options.handler(options)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="quayside", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    ingest_parser = add_command(
        "ingest", _ingest, _add_consumer_options, _add_schema_option
    )
    ingest_parser.add_argument(
        "--output", required=True, help="folder of the landed table"
    )
    mode_group = ingest_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--rejects", help="land strictly and keep bad messages in this table"
    )
    mode_group.add_argument(
        "--append",
        action="store_true",
        help="go on in a table of any checkpoint; a replayed batch then lands twice",
    )

    follow_parser = add_command("follow", _follow, _add_consumer_options)
    follow_parser.add_argument("job", choices=sorted([*_EVENT_JOBS, *_MESSAGE_JOBS]))
    follow_parser.add_argument(
        "--output", required=True, help="folder of the table to keep"
    )

    export_parser = add_command("export", _export)
    export_parser.add_argument("job", choices=_READERS)
    export_parser.add_argument("table", help="folder of the table that the job keeps")
    export_parser.add_argument(
        "--output", help="new table for the rows; without it some rows print"
    )

    transcode_parser = add_command(
        "transcode",
        _transcode,
        _add_consumer_options,
        _add_destination_options,
        _add_schema_option,
    )
    transcode_parser.add_argument("--to-format", required=True, choices=WIRE_FORMATS)
    transcode_parser.add_argument(
        "--rejects", required=True, help="table for what cannot be converted"
    )

    publish_parser = add_command(
        "publish",
        _publish,
        _add_destination_options,
        _add_producer_options,
        _add_schema_option,
    )
    publish_parser.add_argument(
        "--events", required=True, help="Parquet table of events"
    )
    mode_group = publish_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--checkpoint", help="follow the table as a stream, with progress kept here"
    )
    mode_group.add_argument(
        "--rejects", help="new table for the rows that cannot be encoded"
    )

    generate_parser = add_command(
        "generate", _generate, _add_destination_options, _add_producer_options
    )
    generate_parser.add_argument(
        "--checkpoint", required=True, help="folder for the job's progress"
    )
    generate_parser.add_argument(
        "--rps", type=int, default=DEFAULT_RATE, help="events per second"
    )
    generate_parser.add_argument(
        "--seed", type=int, help="repeat the users, labels and amounts"
    )

    run_parser = add_command("run", _run_plan)
    run_parser.add_argument(
        "plan", choices=all_plans(), metavar="plan", help="see: quayside plans"
    )
    run_parser.add_argument(
        "data_dir", help="folder that holds the tables as <name>.parquet"
    )
    run_parser.add_argument(
        "--output", help="new table for the result; without it some rows print"
    )
    run_parser.add_argument(
        "--cutoff", help="for a plan that learns: the UTC date that ends the past"
    )

    add_command("plans", _list_plans)
    add_command("schema", _print_schema)
    for kafka_parser in (
        ingest_parser,
        follow_parser,
        transcode_parser,
        publish_parser,
        generate_parser,
    ):
        kafka_parser.add_argument(
            "--kafka-option",
            action="append",
            default=[],
            type=_parse_key_value,
            metavar="NAME=VALUE",
            help="further option for the connector, such as kafka.security.protocol=SSL",
        )
    return parser


def build_message_source(spark: SparkSession, options: Namespace) -> MessageSource:
    """Build a Kafka or folder source from consumer options, using its defaults for unset ones."""
    start = options.start
    if start not in (None, EARLIEST, LATEST):
        start = read_table(spark, start)
    overrides = {"start": start, "max_messages": options.max_messages}
    source_kwargs = {
        name: value for name, value in overrides.items() if value is not None
    }
    if options.folder:
        for name in ("topic", "min_partitions", "partitions", "skip_lost_offsets"):
            if getattr(options, name):
                raise SystemExit(
                    f"--{name.replace('_', '-')} applies only with --bootstrap"
                )
        if options.max_messages and options.command == "follow":
            raise SystemExit(
                "follow takes a folder file by file; leave out --max-messages"
            )
        if options.max_messages and not options.drain:
            raise SystemExit(
                "--max-messages covers only what a folder holds now; add --drain"
            )
        return FolderSource(options.folder, **source_kwargs)
    if not options.topic:
        raise SystemExit("--bootstrap needs --topic")
    return KafkaSource(
        options.bootstrap,
        options.topic,
        min_partitions=options.min_partitions,
        partition_counts={topic: int(count) for topic, count in options.partitions},
        extra_options=dict(options.kafka_option),
        skip_lost_offsets=options.skip_lost_offsets,
        **source_kwargs,
    )


def build_message_sink(options: Namespace) -> MessageSink:
    """Build a Kafka or folder sink from producer options."""
    if options.to_folder:
        return FolderSink(options.to_folder)
    return KafkaSink(options.to_bootstrap, dict(options.kafka_option))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_schema_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--schema", help="file with an Avro schema as JSON, if not the event's"
    )


def _add_consumer_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--bootstrap", help="Kafka brokers to read from, as host:port"
    )
    source_group.add_argument(
        "--folder", help="message folder to read in place of a broker"
    )
    parser.add_argument("--topic", help="comma-separated topics on the broker")
    parser.add_argument("--format", default="json", choices=WIRE_FORMATS)
    parser.add_argument(
        "--start",
        help="earliest (a folder's default), latest (a broker's default), "
        "or a table of topic, partition and next_offset",
    )
    parser.add_argument(
        "--partitions",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="TOPIC=COUNT",
        help="a topic's number of partitions; those that a start table lacks are read in full",
    )
    parser.add_argument(
        "--skip-lost-offsets",
        action="store_true",
        help="go on where messages have expired unread",
    )
    parser.add_argument(
        "--max-messages", type=int, help="limit per batch; 100 on a broker"
    )
    parser.add_argument(
        "--min-partitions", type=int, help="read the broker with this many tasks"
    )
    parser.add_argument(
        "--checkpoint", required=True, help="folder for the job's progress"
    )
    parser.add_argument("--drain", action="store_true", help="stop after catching up")


def _add_destination_options(parser: ArgumentParser) -> None:
    destination_group = parser.add_mutually_exclusive_group(required=True)
    destination_group.add_argument(
        "--to-bootstrap", help="Kafka brokers to send to, as host:port"
    )
    destination_group.add_argument(
        "--to-folder", help="message folder to write in place of a broker"
    )


def _add_producer_options(parser: ArgumentParser) -> None:
    parser.add_argument("--topic", required=True)
    parser.add_argument("--format", default="json", choices=WIRE_FORMATS)
    parser.add_argument(
        "--key-by-user",
        dest="key_by",
        action="store_const",
        const="user",
        help="keep each user's events in one partition",
    )
    parser.add_argument(
        "--drain", action="store_true", help="stop a stream after catching up"
    )


def _ingest(options: Namespace) -> None:
    """Ingest topics into a Parquet table, one folder per micro-batch."""
    messages = _messages(options)
    wire_format = WIRE_FORMATS[options.format]
    output = options.output
    checkpoint = options.checkpoint
    schema = _schema(options)
    if options.rejects:
        job = ingest.ingest_with_quarantine(
            messages, wire_format, output, options.rejects, checkpoint, schema=schema
        )
    else:
        idempotent = not options.append
        job = ingest.ingest(
            messages,
            wire_format,
            output,
            checkpoint,
            schema=schema,
            idempotent=idempotent,
        )
    _run_streaming_job(job, options)


def _follow(options: Namespace) -> None:
    """Incrementally update a derived table, such as sessions or hourly totals, from topics."""
    messages = _messages(options)
    paths = (options.output, options.checkpoint)
    if options.job in _MESSAGE_JOBS:
        job = _MESSAGE_JOBS[options.job](messages, *paths)
    else:
        job = _EVENT_JOBS[options.job](messages, WIRE_FORMATS[options.format], *paths)
    _run_streaming_job(job, options)


def _export(options: Namespace) -> None:
    """Export the current snapshot of a changelog table, such as sessions or user totals."""
    _write_or_show(
        _READERS[options.job](_create_spark_session(options), options.table), options
    )


def _transcode(options: Namespace) -> None:
    """Mirror topics in another wire format, preserving message keys."""
    source_format = WIRE_FORMATS[options.format]
    target_format = WIRE_FORMATS[options.to_format]
    messages = _messages(options)
    sink = build_message_sink(options)
    paths = options.rejects, options.checkpoint
    job = publish.transcode(
        messages, source_format, target_format, sink, *paths, schema=_schema(options)
    )
    _run_streaming_job(job, options)


def _publish(options: Namespace) -> None:
    """Publish a table of events to a topic, as a batch or as a stream."""
    spark = _create_spark_session(options)
    schema = _schema(options)
    if options.checkpoint:
        _publish_stream(stream_parquet(spark, options.events, schema), options, schema)
        return
    publish.publish(
        read_table(spark, options.events),
        WIRE_FORMATS[options.format],
        build_message_sink(options),
        options.topic,
        key_by=options.key_by,
        schema=schema,
        rejects=options.rejects,
    )


def _generate(options: Namespace) -> None:
    """Publish an unbounded stream of synthetic events to a topic at a fixed rate."""
    _publish_stream(
        event_stream(_create_spark_session(options), options.rps, options.seed), options
    )


def _run_plan(options: Namespace) -> None:
    """Run an audit, repair, report or other plan over a folder of tables."""
    plan = all_plans()[options.plan]
    plan_kwargs = {"cutoff": options.cutoff} if options.cutoff else {}
    if not plan_kwargs.keys() <= inspect.signature(plan).parameters.keys():
        raise SystemExit(f"{options.plan} takes no cutoff")
    _write_or_show(
        plan(_create_spark_session(options), options.data_dir, **plan_kwargs), options
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        create_table(df, options.output)
    else:
        df.show()


def _list_plans(options: Namespace) -> None:
    """List the plans and what each returns."""
    for name, plan in all_plans().items():
        print(f"{name:30}{inspect.getdoc(plan).splitlines()[0]}")


def _print_schema(options: Namespace) -> None:
    """Print the event's Avro schema as JSON, which other consumers need to decode raw datums."""
    print(schema_json(EVENT_SCHEMA))


def _schema(options: Namespace) -> StructType:
    return (
        parse_schema(Path(options.schema).read_text())
        if options.schema
        else EVENT_SCHEMA
    )


def _create_spark_session(options: Namespace) -> SparkSession:
    return build_session(f"quayside {options.command}")


def _messages(options: Namespace) -> DataFrame | Backlog:
    spark = _create_spark_session(options)
    return build_message_source(spark, options).read(spark, options.checkpoint)


def _publish_stream(
    events: DataFrame, options: Namespace, schema: StructType = EVENT_SCHEMA
) -> None:
    wire_format = WIRE_FORMATS[options.format]
    sink = build_message_sink(options)
    job = publish.publish_stream(
        events,
        wire_format,
        sink,
        options.topic,
        options.checkpoint,
        key_by=options.key_by,
        schema=schema,
    )
    _run_streaming_job(job, options)


def _run_streaming_job(job: DataStreamWriter, options: Namespace) -> None:
    """Run a job until it catches up (``--drain``), or otherwise until failure, SIGINT or SIGTERM."""
    if options.drain:
        drain(job)
        return
    stop_requested = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_requested.set())
    query = job.start()
    while not query.awaitTermination(timeout=1):
        if stop_requested.is_set():
            query.stop()
