"""Plans that write a repaired, compacted or filtered copy of the landed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from quayside.maintenance import backfill, fields, recovery, rewrite
from quayside.operators.codecs import JSON
from quayside.plans.run import PlanRun
from quayside.sinks.tables import create_table, read_table

_SAMPLE_OPTIONS = {"share": 0.1, "seed": 42}


def dedupe_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate landed events, keeping each message's first ingested row and its copy count."""
    run = PlanRun(spark, data_dir, "dedupe")
    rewrite.deduplicate(run.table("landed_events"), run.output)
    return read_table(spark, run.output)


def backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the JSON topics into the landed events and return each row with its merge outcome."""
    run = PlanRun(spark, data_dir, "backfill")
    backfill.create_history(run.table("landed_events"), run.output)
    backfill.merge_into_history(
        run.table("json_messages"), JSON, run.output, "retained"
    )
    return read_table(spark, run.output).drop("bucket")


def compact_landed_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact landed events into large files by day and return a summary of each day."""
    run = PlanRun(spark, data_dir, "compact")
    rewrite.compact_by_day(run.table("landed_events"), run.output)
    return rewrite.describe_days(read_table(spark, run.output))


def erase_tombstoned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed events, excluding those deleted by tombstones in the JSON topics."""
    run = PlanRun(spark, data_dir, "erase")
    landed = run.table("landed_events")
    messages = run.table("json_messages")
    rewrite.erase_tombstoned_users(landed, messages, run.output)
    return read_table(spark, run.output)


def recover_avro_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover events sent to the Avro topics as JSON or with a schema id prefix."""
    run = PlanRun(spark, data_dir, "recover")
    recovery.recover_events(run.table("avro_messages"), run.output)
    return read_table(spark, run.output)


def repair_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize users and labels and convert timestamps to milliseconds, where unambiguous."""
    run = PlanRun(spark, data_dir, "repair-fields")
    create_table(fields.repair_fields(run.table("landed_events")), run.output)
    return read_table(spark, run.output)


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% sample of users; return input and sample row counts per user."""
    run = PlanRun(spark, data_dir, "sample")
    landed = run.table("landed_events")
    rewrite.sample_users(landed, run.output, **_SAMPLE_OPTIONS)
    sample = read_table(spark, run.output)
    return (
        landed.select("user", lit(False).alias("sampled"))
        .union(sample.select("user", lit(True)))
        .filter(col("user").isNotNull())
        .groupBy("user")
        .agg(
            count_if(~col("sampled")).alias("landed_rows"),
            rewrite.is_sampled_user(**_SAMPLE_OPTIONS).alias("chosen"),
            count_if("sampled").alias("sampled_rows"),
        )
    )
