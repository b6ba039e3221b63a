"""Message key audits: partition skew, misrouting that breaks per-user ordering, and compaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from quayside.operators.codecs import WireFormat
from quayside.schemas import EVENT_SCHEMA, TOPIC_PARTITION_COLUMNS


def partition_skew(messages: DataFrame) -> DataFrame:
    """Return each partition's load relative to the topic mean, and its most frequent key."""
    key_stats_df = messages.groupBy(*TOPIC_PARTITION_COLUMNS, "key").agg(
        count("*").alias("messages"), F.sum(octet_length("value")).alias("value_bytes")
    )
    is_keyed = col("key").isNotNull()
    sort_key = struct((-col("messages")).alias("negated"), "key")
    partition_stats_df = key_stats_df.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.sum("messages").alias("messages"),
        zeroifnull(F.sum(when(~is_keyed, col("messages")))).alias("unkeyed"),
        zeroifnull(F.sum("value_bytes")).alias("value_bytes"),
        F.min(when(is_keyed, sort_key)).alias("top"),
    )
    return partition_stats_df.withColumns(
        {
            "skew": col("messages") / avg("messages").over(Window.partitionBy("topic")),
            "top_key_hex": F.hex("top.key"),
            "top_key_messages": zeroifnull(-col("top.negated")),
        }
    ).drop("top")


def misrouted_keys(messages: DataFrame, wire_format: WireFormat) -> DataFrame:
    """Find keys that span multiple partitions or do not match the user in the payload."""
    return (
        wire_format.decode(messages.filter(col("key").isNotNull()), EVENT_SCHEMA)
        .groupBy("topic", "key")
        .agg(
            count("*").alias("messages"),
            count_distinct("partition").alias("partitions"),
            count_if(col("data.user").cast("binary") != col("key")).alias("mismatched"),
        )
        .filter((col("partitions") > 1) | (col("mismatched") > 0))
        .select(
            "topic",
            F.hex("key").alias("key_hex"),
            "messages",
            "partitions",
            "mismatched",
        )
    )


def compaction_savings(messages: DataFrame) -> DataFrame:
    """Compute the messages and bytes that each partition would retain after log compaction.

    Only the latest message per key is retained, or none if it is a tombstone. Unkeyed messages
    count as retained and are also reported separately, since compacted topics reject them.
    """
    key_stats_df = (
        messages.withColumn("size", octet_length("value"))
        .groupBy(*TOPIC_PARTITION_COLUMNS, "key")
        .agg(
            count("*").alias("messages"),
            zeroifnull(F.sum("size")).alias("value_bytes"),
            max_by("size", "offset").alias("last_size"),
        )
    )

    def sum_retained(unkeyed_col: str, keyed_value: Column) -> Column:
        return F.sum(when(col("key").isNull(), col(unkeyed_col)).otherwise(keyed_value))

    return key_stats_df.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.sum("messages").alias("messages"),
        sum_retained("messages", lit(0)).alias("unkeyed"),
        F.sum("value_bytes").alias("value_bytes"),
        sum_retained("messages", col("last_size").isNotNull().cast("int")).alias(
            "kept_messages"
        ),
        sum_retained("value_bytes", zeroifnull("last_size")).alias("kept_bytes"),
    )
