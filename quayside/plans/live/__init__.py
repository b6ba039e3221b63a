"""Plans that incrementally update a table from a stream and return it once caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.codecs import AVRO, JSON
from quayside.plans.run import PlanRun
from quayside.schemas import MESSAGE_ID_COLUMNS
from quayside.streaming import daily, monitors, totals, upserts, users


def upsert_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest event per key from the Avro topics, excluding tombstoned keys."""
    run = PlanRun(spark, data_dir, "latest-per-key")
    job = upserts.latest_per_key(
        run.messages("avro_messages"), AVRO, run.output, run.checkpoint
    )
    latest = run.finish(job, upserts.read_latest_per_key)
    return latest.withColumn("key", F.hex("key")).withColumnRenamed("key", "key_hex")


def upsert_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's running totals and latest event from the JSON topics."""
    run = PlanRun(spark, data_dir, "user-totals")
    job = upserts.user_totals(
        run.messages("json_messages"), JSON, run.output, run.checkpoint
    )
    return run.finish(job, upserts.read_user_totals)


def incremental_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate landed events by day and event type, ignoring replayed messages."""
    run = PlanRun(spark, data_dir, "daily-totals")
    job = daily.daily_totals(run.stream("landed_events"), run.output, run.checkpoint)
    return run.finish(job).select("day", "event", "events", "users", "amount_sum")


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, users and amounts in the JSON topics by event-time hour and event type."""
    run = PlanRun(spark, data_dir, "hourly-totals")
    job = totals.hourly_totals(
        run.messages("json_messages"), JSON, run.output, run.checkpoint
    )
    return run.finish(job).drop("day")


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum purchase revenue from the Avro topics over one-hour windows sliding every 15 minutes."""
    run = PlanRun(spark, data_dir, "sliding-revenue")
    job = totals.sliding_revenue(
        run.messages("avro_messages"), AVRO, run.output, run.checkpoint
    )
    return run.finish(job).drop("day")


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize user events from the JSON topics with a 30-minute inactivity timeout."""
    run = PlanRun(spark, data_dir, "sessions")
    job = users.sessions(
        run.messages("json_messages"), JSON, run.output, run.checkpoint
    )
    return run.finish(job, users.read_sessions)


def stream_cart_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each JSON add-to-cart event to a purchase within 30 minutes, or mark it abandoned."""
    run = PlanRun(spark, data_dir, "cart-outcomes")
    job = users.cart_outcomes(
        run.messages("json_messages"), JSON, run.output, run.checkpoint
    )
    return run.finish(job, users.read_cart_outcomes)


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours in which a user sent at least 20 events within a minute to the Avro topics."""
    run = PlanRun(spark, data_dir, "burst-alerts")
    job = users.burst_alerts(
        run.messages("avro_messages"), AVRO, run.output, run.checkpoint
    )
    return run.finish(job, users.read_burst_alerts)


def stream_enrich_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich Avro purchases with each buyer's landed history, defaulting to 0 for new buyers."""
    run = PlanRun(spark, data_dir, "enriched-purchases")
    messages = run.messages("avro_messages")
    landed = run.table("landed_events")
    job = users.enrich_purchases(messages, AVRO, landed, run.output, run.checkpoint)
    return run.finish(job).select(
        *MESSAGE_ID_COLUMNS,
        "user",
        "amount",
        "history_events",
        "history_purchases",
        "history_mean_amount",
    )


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly throughput and decode errors per Avro topic, flagging unhealthy hours."""
    run = PlanRun(spark, data_dir, "topic-health")
    job = monitors.topic_health(
        run.messages("avro_messages"), AVRO, run.output, run.checkpoint
    )
    return run.finish(job).drop("day")


def stream_topic_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of over 30 minutes in which no partition of a JSON topic received a message."""
    run = PlanRun(spark, data_dir, "topic-silences")
    job = monitors.topic_silences(
        run.messages("json_messages"), run.output, run.checkpoint
    )
    return run.finish(job).drop("bucket")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for roughly 0.2% or more of keyed messages in the JSON topics."""
    run = PlanRun(spark, data_dir, "hot-keys")
    job = monitors.hot_keys(run.messages("json_messages"), run.output, run.checkpoint)
    return run.finish(job).drop("bucket")
