"""Plans that publish events, using a message folder in place of a Kafka broker."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from quayside.functions.clock import epoch_millis
from quayside.operators.codecs import AVRO, JSON, WireFormat, decode_json
from quayside.operators.skew import broadcast_if_small
from quayside.plans.run import PlanRun, read_input
from quayside.schemas import EVENT_SCHEMA, MESSAGE_ID_COLUMNS
from quayside.sinks.tables import read_table
from quayside.sinks.topics import FolderSink
from quayside.sources import generator
from quayside.sources.topics import FolderSource
from quayside.streaming.batches import run_until
from quayside.streaming.ingest import ingest
from quayside.streaming.publish import (
    PublishReport,
    publish,
    publish_stream,
    republish,
    transcode,
)

TOPIC = "events"

_SEED = 42
_FIRST_EVENT_MS = epoch_millis("2025-01-01")
_ORIGIN_COLUMNS = tuple(f"origin.{name}" for name in MESSAGE_ID_COLUMNS)


def publish_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox as unkeyed JSON and return each message with its decoded fields."""
    run = PlanRun(spark, data_dir, "publish-json")
    publish(run.table("outbox_events"), JSON, FolderSink(run.output), TOPIC)
    return as_json_text(read_table(spark, run.output))


def publish_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish complete outbox rows as Avro, keyed by user, and return the messages as hex."""
    run = PlanRun(spark, data_dir, "publish-avro")
    sink = FolderSink(run.output)
    publish(
        run.table("outbox_events"),
        AVRO,
        sink,
        TOPIC,
        key_by="user",
        rejects=run.rejects,
    )
    return read_table(spark, run.output).select("topic", _hex("key"), _hex("value"))


def publish_and_ingest_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox as Avro, ingest it as a stream and return the landed events."""
    run = PlanRun(spark, data_dir, "round-trip")
    return round_trip(run.table("outbox_events"), AVRO, run).select(*EVENT_SCHEMA.names)


def transcode_json_to_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcode the JSON topics to Avro, preserving keys; return hex messages with their origin."""
    transcoded = _run_transcode(
        PlanRun(spark, data_dir, "to-avro"), "json_messages", JSON, AVRO
    )
    return transcoded.select(*_ORIGIN_COLUMNS, _hex("key"), _hex("value"))


def transcode_avro_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcode the Avro topics to JSON and return each new message with its decoded fields."""
    transcoded = _run_transcode(
        PlanRun(spark, data_dir, "to-json"), "avro_messages", AVRO, JSON
    )
    json_text = col("value").cast("string")
    return decode_json(transcoded).select(
        *_ORIGIN_COLUMNS, _hex("key"), json_text, "data.*"
    )


def republish_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish landed events as Avro and return hex messages with their origin."""
    run = PlanRun(spark, data_dir, "republish")
    republish(run.table("landed_events"), AVRO, FolderSink(run.output), run.rejects)
    return read_table(spark, run.output).select(
        *_ORIGIN_COLUMNS, _hex("key"), _hex("value"), col("timestamp").alias("kafka_ts")
    )


def generate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many seeded events as the outbox has rows, timestamped at 20 per second."""
    count = read_input(spark, data_dir, "outbox_events").count()
    return generator.generate_events(spark, count, _SEED, _FIRST_EVENT_MS)


def publish_generated_stream(
    spark: SparkSession,
    data_dir: str,
    rate: int = generator.DEFAULT_RATE,
    seconds: int = 2,
) -> DataFrame:
    """Publish a synthetic stream in each format at ``rate`` events per second (minimum 1).

    The jobs run in real time and stop once each has sent ``seconds`` worth of events. The
    ``known_user`` column flags users that also appear in the landed events, whose totals would be
    distorted by synthetic events on a shared topic.
    """
    run = PlanRun(spark, data_dir, "generated-stream")
    events = generator.event_stream(spark, rate, _SEED)
    reports: dict[WireFormat, list[PublishReport]] = {JSON: [], AVRO: []}

    def build_writer(fmt: WireFormat) -> DataStreamWriter:
        sink = FolderSink(run.path(fmt.name))
        checkpoint = f"{run.checkpoint}/{fmt.name}"
        report = reports[fmt].append
        return publish_stream(
            events, fmt, sink, TOPIC, checkpoint, key_by="user", report=report
        )

    def is_done() -> bool:
        return all(
            sum(r.sent for r in batches) >= seconds * max(rate, 1)
            for batches in reports.values()
        )

    def read_published(fmt: WireFormat) -> DataFrame:
        decoded = fmt.events(read_table(spark, run.path(fmt.name)))
        return decoded.select(
            lit(fmt.name).alias("format"), "topic", *EVENT_SCHEMA.names
        )

    run_until(map(build_writer, reports), is_done)
    sent = reduce(DataFrame.union, map(read_published, reports))
    matched = run.table("landed_events").join(
        broadcast_if_small(sent.select("user")), "user", "semi"
    )
    known_users = matched.select("user", lit(True).alias("known_user")).distinct()
    return (
        sent.join(known_users, "user", "left")
        .select(*sent.columns, "known_user")
        .fillna(False)
    )


def round_trip(events: DataFrame, fmt: WireFormat, run: PlanRun) -> DataFrame:
    """Publish events to a message folder, ingest it as a stream and return the landed table."""
    topic_folder = run.path("topic")
    publish(events, fmt, FolderSink(topic_folder), TOPIC, key_by="user")
    messages = FolderSource(topic_folder).read(events.sparkSession, run.checkpoint)
    return run.finish(ingest(messages, fmt, run.output, run.checkpoint))


def as_json_text(messages: DataFrame) -> DataFrame:
    """Return JSON messages with their key and value cast to strings, plus the decoded fields."""
    string_cols = (col(name).cast("string") for name in ("key", "value"))
    return decode_json(messages).select("topic", *string_cols, "data.*")


def _run_transcode(
    run: PlanRun, table: str, source: WireFormat, target: WireFormat
) -> DataFrame:
    messages = run.messages(table)
    sink = FolderSink(run.output)
    return run.finish(
        transcode(messages, source, target, sink, run.rejects, run.checkpoint)
    )


def _hex(name: str) -> Column:
    return F.hex(name).alias(f"{name}_hex")
