"""Plans for Avro decode error analysis, custom schemas and schema evolution."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull

from quayside.avro_schemas import parse_schema, schema_json
from quayside.functions.clock import timestamp_to_utc_date, ntz_to_epoch_millis
from quayside.operators.codecs import AVRO, JSON
from quayside.operators.evolution import SchemaStore, schema_id
from quayside.plans.run import PlanRun
from quayside.schemas import EVENT_SCHEMA, MESSAGE_ID_COLUMNS
from quayside.sinks.tables import read_table
from quayside.sinks.topics import FolderSink
from quayside.sources.topics import FolderSource
from quayside.streaming.batches import drain
from quayside.streaming.ingest import ingest, ingest_with_quarantine
from quayside.streaming.publish import forward, publish


def avro_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Avro decode errors by topic, day, field and cause, with first and last seen times."""
    run = PlanRun(spark, data_dir, "error-causes")
    messages = run.messages("avro_messages")
    drain(
        ingest_with_quarantine(messages, AVRO, run.output, run.rejects, run.checkpoint)
    )
    decode_errors = read_table(spark, run.rejects).select(
        "topic", "kafka_ts", "detail.*"
    )
    return decode_errors.groupBy(
        "topic", timestamp_to_utc_date("kafka_ts").alias("day"), "field", "cause"
    ).agg(
        count("*").alias("messages"),
        F.min("kafka_ts").alias("first_seen"),
        F.max("kafka_ts").alias("last_seen"),
    )


def avro_schema_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish orders with a JSON-defined Avro schema and ingest them using only the stored copy."""
    run = PlanRun(spark, data_dir, "own-schema")
    store = SchemaStore(spark, run.path("schemas"))
    sink = FolderSink(run.path("topic"))
    schema_text = _read_schema_text("order")
    store.register(1, schema_text)
    orders = run.table("orders").withColumn(
        "o_orderdate", ntz_to_epoch_millis(col("o_orderdate"))
    )
    publish(orders, AVRO, sink, "orders", schema=parse_schema(schema_text))

    stored_schema = store.schemas()[1]
    messages = FolderSource(sink.path).read(spark, run.checkpoint)
    job = ingest(
        messages, AVRO, run.output, run.checkpoint, schema=stored_schema, also=["value"]
    )
    return run.finish(job).select(
        *stored_schema.names, F.hex("value").alias("value_hex")
    )


def avro_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish JSON events as Avro, with ``device`` if set, and ingest both schema versions."""
    run = PlanRun(spark, data_dir, "schema-evolution")
    store = SchemaStore(spark, run.path("schemas"))
    sink = FolderSink(run.path("topic"))
    store.register(1, schema_json(EVENT_SCHEMA))
    store.register(2, _read_schema_text("event_with_device"))
    schemas = store.schemas()
    events = JSON.events(run.table("json_messages"), schema=schemas[2])
    for version, condition in {1: isnull("device"), 2: isnotnull("device")}.items():
        forward(
            events.filter(condition),
            store.wire_format(version),
            sink,
            schema=schemas[version],
        )

    messages = FolderSource(sink.path).read(spark, run.checkpoint)
    wire_format = store.wire_format()
    job = ingest(
        messages,
        wire_format,
        run.output,
        run.checkpoint,
        schema=schemas[2],
        also=["value"],
    )
    return run.finish(job).select(
        *MESSAGE_ID_COLUMNS,
        schema_id(col("value")).alias("schema_id"),
        F.hex("value").alias("value_hex"),
        *EVENT_SCHEMA.names,
        "device",
    )


def _read_schema_text(name: str) -> str:
    return Path(__file__).with_name(f"{name}.avsc").read_text()
