"""Plans that audit topics, consumers and the landed event history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.audits import consumers, keys, landed, payloads
from quayside.operators.codecs import AVRO, JSON
from quayside.operators.history import deduplicate_messages
from quayside.operators.offsets import find_offset_gaps
from quayside.plans.run import read_input


def landed_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each landed batch and the number of times the batch was written."""
    return landed.batch_counts(read_input(spark, data_dir, "landed_events"))


def landed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls and anomalous values accepted by permissive decoding, per topic and day."""
    return landed.column_profile(read_input(spark, data_dir, "landed_events"))


def landed_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that were never ingested, e.g. due to skipped backlogs or lost batches."""
    return find_offset_gaps(read_input(spark, data_dir, "landed_events"))


def checkpoint_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer runs between checkpoint resets, and what each replayed, lost or reread."""
    return landed.consumer_runs(read_input(spark, data_dir, "landed_events"))


def linked_batch_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group batch directories that share messages and must be deduplicated together."""
    return landed.linked_folders(read_input(spark, data_dir, "landed_events"))


def reconcile_landed_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matching, mismatched, duplicate and missing landed messages per JSON partition."""
    messages = read_input(spark, data_dir, "json_messages")
    return landed.reconcile(
        read_input(spark, data_dir, "landed_events"), messages, JSON
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stopped Avro consumer's lag in messages, bytes and time."""
    messages = read_input(spark, data_dir, "avro_messages")
    return consumers.consumer_lag(messages, read_input(spark, data_dir, "batch_ranges"))


def consumer_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the Avro consumer's committed batches, committed offsets and throughput per day."""
    return consumers.throughput(read_input(spark, data_dir, "batch_ranges"))


def planned_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count what each batch in the Avro consumer's progress log would return if replayed now."""
    messages = read_input(spark, data_dir, "avro_messages")
    return consumers.replay_counts(
        read_input(spark, data_dir, "batch_ranges"), messages, AVRO
    )


def offsets_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start offsets for replaying a JSON topic from any given day."""
    return consumers.offsets_by_day(read_input(spark, data_dir, "json_messages"))


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure skew across the JSON topic partitions and find the hottest key in each."""
    return keys.partition_skew(read_input(spark, data_dir, "json_messages"))


def key_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys in the JSON topics whose routing breaks per-user ordering."""
    return keys.misrouted_keys(read_input(spark, data_dir, "json_messages"), JSON)


def log_compaction_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the messages and bytes each JSON partition would retain after log compaction."""
    return keys.compaction_savings(read_input(spark, data_dir, "json_messages"))


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the field names and types observed in JSON payloads and when each first appeared."""
    return payloads.json_schema_drift(read_input(spark, data_dir, "json_messages"))


def suspect_avro_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Avro messages that pass ingestion but whose bytes suggest corruption."""
    return payloads.suspect_avro_records(read_input(spark, data_dir, "avro_messages"))


def wire_size_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bytes each JSON topic would save if encoded as Avro."""
    return payloads.avro_savings(read_input(spark, data_dir, "json_messages"))


def migration_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which events match across JSON and Avro, differ, or exist in only one format."""
    return payloads.migration_parity(
        read_input(spark, data_dir, "json_messages"),
        read_input(spark, data_dir, "avro_messages"),
    )


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of amounts in the Avro topics against the landed JSON history."""
    baseline = deduplicate_messages(
        read_input(spark, data_dir, "landed_events"), "event", "amount"
    )
    return payloads.amount_drift(
        baseline, AVRO.events(read_input(spark, data_dir, "avro_messages"))
    )
