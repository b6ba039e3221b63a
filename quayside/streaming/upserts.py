"""Streaming jobs that upsert messages into tables with one row per key.

Each micro-batch writes only its own changes. Read each table with its job's ``read_`` function.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from quayside.functions.events import event_day, is_complete, is_purchase, revenue
from quayside.operators.codecs import WireFormat
from quayside.operators.envelope import is_tombstone
from quayside.schemas import EVENT_SCHEMA, MESSAGE_ID_COLUMNS
from quayside.sinks.deltas import DeltaTable
from quayside.sinks.merge import DEFAULT_BUCKETS, bucket_of, get_or_init_bucket_count
from quayside.streaming.incremental import append_stream_deltas


def latest_per_key(
    messages: DataFrame,
    wire: WireFormat,
    output: str,
    checkpoint: str,
    *,
    buckets: int = DEFAULT_BUCKETS,
) -> DataStreamWriter:
    """Upsert the latest event for each topic and message key; a tombstone deletes its key.

    Tombstones are retained so that an older, late-arriving message cannot restore a deleted key.
    """
    buckets = get_or_init_bucket_count(messages.sparkSession, checkpoint, buckets)
    bucket = bucket_of("topic", "key", buckets=buckets)
    version = struct(col("timestamp").alias("kafka_ts"), "partition", "offset", "data")
    versions = (
        wire.decode(messages.filter(col("key").isNotNull()), EVENT_SCHEMA)
        .filter(col("data").isNotNull() | is_tombstone())
        .select("topic", "key", bucket, version.alias("latest"))
    )
    return append_stream_deltas(
        versions, DeltaTable(output, "bucket", _get_latest_per_key), checkpoint
    )


def read_latest_per_key(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the table written by :func:`latest_per_key`."""
    versions = DeltaTable(path, "bucket", _get_latest_per_key).read(spark)
    return versions.filter(col("latest.data").isNotNull()).select(
        "topic",
        "key",
        "latest.data.*",
        "latest.partition",
        "latest.offset",
        "latest.kafka_ts",
    )


def user_totals(
    messages: DataFrame,
    wire: WireFormat,
    output: str,
    checkpoint: str,
    *,
    buckets: int = DEFAULT_BUCKETS,
) -> DataStreamWriter:
    """Maintain per-user event and purchase counts, revenue, first/last timestamp and last event."""
    bucket = bucket_of(
        "user",
        buckets=get_or_init_bucket_count(messages.sparkSession, checkpoint, buckets),
    )
    increments = (
        wire.events(messages)
        .filter(col("user").isNotNull() & col("ts").isNotNull())
        .select(
            "user",
            bucket,
            lit(1).alias("events"),
            is_purchase().cast("int").alias("purchases"),
            revenue().alias("revenue"),
            col("ts").alias("first_ts"),
            struct("ts", *MESSAGE_ID_COLUMNS, "event").alias("last"),
        )
    )
    return append_stream_deltas(
        increments, DeltaTable(output, "bucket", _aggregate_user_totals), checkpoint
    )


def read_user_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the table written by :func:`user_totals`."""
    last_event_columns = {"last_ts": col("last.ts"), "last_event": col("last.event")}
    return (
        DeltaTable(path, "bucket", _aggregate_user_totals)
        .read(spark)
        .withColumns(last_event_columns)
        .drop("last", "bucket")
    )


def distinct_events(
    streams: Mapping[WireFormat, DataFrame], output: str, checkpoint: str
) -> DataStreamWriter:
    """Deduplicate complete events across wire formats and count their occurrences per format.

    Duplicates share a ``ts``, so they go to the same day partition regardless of arrival time.
    """
    count_columns = {wire: f"{wire.name}_copies" for wire in streams}

    def decode_with_counts(wire: WireFormat) -> DataFrame:
        complete_events = wire.events(streams[wire]).filter(is_complete())
        return complete_events.select(
            *EVENT_SCHEMA.names,
            *(
                lit(int(other_wire == wire)).alias(name)
                for other_wire, name in count_columns.items()
            ),
            col("kafka_ts").alias("first_kafka_ts"),
        )

    all_events = reduce(DataFrame.unionByName, map(decode_with_counts, streams))
    return append_stream_deltas(
        all_events, DeltaTable(output, "day", _duplicate_totals), checkpoint
    )


def read_distinct_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the table written by :func:`distinct_events`."""
    return DeltaTable(path, "day", _duplicate_totals).read(spark).drop("day")


def _get_latest_per_key(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key", "topic", "bucket").agg(F.max("latest").alias("latest"))


def _aggregate_user_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user", "bucket").agg(
        *map(_sum_column, ("events", "purchases", "revenue")),
        F.min("first_ts").alias("first_ts"),
        F.max("last").alias("last"),
    )


def _duplicate_totals(rows: DataFrame) -> DataFrame:
    totals = rows.groupBy(*EVENT_SCHEMA.names).agg(
        *(_sum_column(name) for name in rows.columns if name.endswith("_copies")),
        F.min("first_kafka_ts").alias("first_kafka_ts"),
    )
    return totals.withColumn("day", event_day())


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)
