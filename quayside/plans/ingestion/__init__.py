"""Plans that ingest topics into Parquet."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quayside.functions.events import RULE_NAMES
from quayside.operators.codecs import AVRO, JSON, WireFormat
from quayside.operators.offsets import committed_offsets, get_end_offsets
from quayside.plans.run import PlanRun, input_path
from quayside.schemas import EVENT_SCHEMA, MESSAGE_ID_COLUMNS
from quayside.sinks.tables import read_table
from quayside.sources.topics import DEFAULT_MAX_MESSAGES, FolderSource
from quayside.streaming import ingest, resends, upserts
from quayside.streaming.batches import drain

_BATCH_METADATA_COLUMNS = ("ingest_ts", "batch_id")
_BACKLOG_BATCHES = 6


def ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON topics with lineage; malformed messages become rows with null fields."""
    run = PlanRun(spark, data_dir, "ingest-json")
    job = ingest.ingest(run.messages("json_messages"), JSON, run.output, run.checkpoint)
    return run.finish(job).drop("ingest_ts")


def ingest_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the Avro topics with lineage, dropping and counting messages that fail to decode."""
    run = PlanRun(spark, data_dir, "ingest-avro")
    job = ingest.ingest(run.messages("avro_messages"), AVRO, run.output, run.checkpoint)
    return run.finish(job).drop("ingest_ts")


def ingest_bounded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON backlog in offset order and return each message's batch ID.

    The batch size limit is a sixth of the backlog or ``DEFAULT_MAX_MESSAGES``, whichever is larger.
    """
    run = PlanRun(spark, data_dir, "ingest-bounded")
    backlog_size = run.table("json_messages").count()
    max_batch_size = max(
        DEFAULT_MAX_MESSAGES, math.ceil(backlog_size / _BACKLOG_BATCHES)
    )
    messages = run.messages("json_messages", max_messages=max_batch_size)
    landed = run.finish(ingest.ingest(messages, JSON, run.output, run.checkpoint))
    return landed.select(*MESSAGE_ID_COLUMNS, "batch_id")


def ingest_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume ingesting the Avro topics from a stopped consumer's last committed offsets."""
    run = PlanRun(spark, data_dir, "ingest-takeover")
    messages = run.messages(
        "avro_messages", start=committed_offsets(run.table("batch_ranges"))
    )
    return run.finish(ingest.ingest(messages, AVRO, run.output, run.checkpoint)).drop(
        *_BATCH_METADATA_COLUMNS
    )


def ingest_after_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume JSON ingestion from the landed history's end offsets after a checkpoint is lost."""
    run = PlanRun(spark, data_dir, "ingest-after-history")
    messages = run.messages(
        "json_messages", start=get_end_offsets(run.table("landed_events"))
    )
    return run.finish(ingest.ingest(messages, JSON, run.output, run.checkpoint)).drop(
        *_BATCH_METADATA_COLUMNS
    )


def ingest_appending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the JSON topics and then the Avro topics to one table, using separate checkpoints."""
    run = PlanRun(spark, data_dir, "ingest-appending")
    for run_number, wire_format in enumerate((JSON, AVRO), 1):
        checkpoint = run.path(f"checkpoint-{run_number}")
        source = FolderSource(input_path(data_dir, f"{wire_format.name}_messages"))
        messages = source.read(spark, checkpoint).withColumn("run", lit(run_number))
        drain(
            ingest.ingest(
                messages,
                wire_format,
                run.output,
                checkpoint,
                also=["run"],
                idempotent=False,
            )
        )
    landed = read_table(spark, run.output)
    return landed.select(
        *EVENT_SCHEMA.names, *MESSAGE_ID_COLUMNS, "kafka_ts", "batch_id", "run"
    )


def ingest_mixed_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest topics containing both JSON and Avro, recording each message's detected format."""
    run = PlanRun(spark, data_dir, "ingest-mixed")
    job = ingest.ingest_mixed(
        run.messages("mixed_messages"), run.output, run.checkpoint
    )
    return run.finish(job).drop(*_BATCH_METADATA_COLUMNS)


def ingest_dual_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate JSON and Avro events into one table, counting each event's copies per format."""
    run = PlanRun(spark, data_dir, "ingest-dual")
    streams = {JSON: run.messages("json_messages"), AVRO: run.messages("avro_messages")}
    job = upserts.distinct_events(streams, run.output, run.checkpoint)
    return run.finish(job, upserts.read_distinct_events)


def ingest_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON events that pass the producer rules; return validation flags for all messages."""
    run = PlanRun(spark, data_dir, "ingest-validated")
    messages = run.messages("json_messages")
    job = ingest.ingest_validated(
        messages, JSON, run.output, run.rejects, run.checkpoint
    )
    valid = run.finish(job).withColumns(
        dict.fromkeys([*RULE_NAMES, "valid"], lit(True))
    )
    invalid = read_table(spark, run.rejects).withColumn("valid", lit(False))
    return valid.unionByName(invalid).select(*MESSAGE_ID_COLUMNS, *RULE_NAMES, "valid")


def quarantine_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON topics with strict parsing and return the quarantined messages.

    Messages are quarantined if they are malformed, have a type mismatch or are missing a user.
    """
    return _run_quarantine_ingest(spark, data_dir, "json_messages", JSON)


def quarantine_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the Avro topics and return the messages that fail to decode, with their raw bytes."""
    return _run_quarantine_ingest(spark, data_dir, "avro_messages", AVRO)


def route_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the Avro topics into one directory per event type, plus one for unknown types."""
    run = PlanRun(spark, data_dir, "route")
    job = ingest.route_by_event(
        run.messages("avro_messages"), AVRO, run.output, run.checkpoint
    )
    return run.finish(job).drop(*_BATCH_METADATA_COLUMNS)


def stream_dedupe_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the Avro topics, dropping duplicates resent within ten minutes."""
    run = PlanRun(spark, data_dir, "drop-resends")
    job = resends.drop_resends(
        run.messages("avro_messages"), AVRO, run.output, run.checkpoint
    )
    return run.finish(job, resends.read_originals)


def archive_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive raw mixed-format messages by day and return them with hex-encoded keys and values."""
    run = PlanRun(spark, data_dir, "archive")
    job = ingest.archive_messages(
        run.messages("mixed_messages"), run.output, run.checkpoint
    )
    return run.finish(job).select(
        *MESSAGE_ID_COLUMNS,
        F.hex("key").alias("key_hex"),
        F.hex("value").alias("value_hex"),
        col("timestamp").alias("kafka_ts"),
        col("timestampType").alias("timestamp_type"),
        "day",
    )


def _run_quarantine_ingest(
    spark: SparkSession, data_dir: str, table: str, wire: WireFormat
) -> DataFrame:
    run = PlanRun(spark, data_dir, f"quarantine-{wire.name}")
    messages = run.messages(table)
    drain(
        ingest.ingest_with_quarantine(
            messages, wire, run.output, run.rejects, run.checkpoint
        )
    )
    rejects = read_table(spark, run.rejects)
    return rejects.select(
        *MESSAGE_ID_COLUMNS, "kafka_ts", "reason", F.hex("value").alias("value_hex")
    )
