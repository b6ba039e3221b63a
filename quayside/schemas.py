"""Schemas for events, messages and the tables derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The event types that producers send.
EVENT_LABELS = ("click", "view", "purchase", "add_to_cart", "login")

# Event fields in serialization order; ``ts`` is the producer timestamp in epoch milliseconds.
EVENT_SCHEMA = (
    StructType()
    .add("user", StringType())
    .add("event", StringType())
    .add("amount", DoubleType())
    .add("ts", LongType())
)

# Schema of Spark's Kafka source. Message folders use the same columns.
MESSAGE_SCHEMA = (
    StructType()
    .add("key", BinaryType())
    .add("value", BinaryType())
    .add("topic", StringType())
    .add("partition", IntegerType())
    .add("offset", LongType())
    .add("timestamp", TimestampType())
    .add("timestampType", IntegerType())
)

# Events have no id of their own, so only (topic, partition, offset) identifies a row.
TOPIC_PARTITION_COLUMNS = ("topic", "partition")
MESSAGE_ID_COLUMNS = (*TOPIC_PARTITION_COLUMNS, "offset")

LANDED_SCHEMA = StructType(
    [
        *EVENT_SCHEMA,
        *(MESSAGE_SCHEMA[name] for name in MESSAGE_ID_COLUMNS),
        StructField("kafka_ts", TimestampType()),
        StructField("ingest_ts", TimestampType()),
        StructField("batch_id", LongType()),
    ]
)

# Consumer progress log: the offset ranges each batch consumed. ``end_offset`` is exclusive.
BATCH_RANGE_SCHEMA = (
    StructType()
    .add("batch_id", LongType())
    .add("topic", StringType())
    .add("partition", IntegerType())
    .add("start_offset", LongType())
    .add("end_offset", LongType())
    .add("planned_ts", TimestampType())
    .add("commit_ts", TimestampType())
)

# A non-event table, published with its own schema.
ORDER_SCHEMA = (
    StructType()
    .add("o_orderkey", LongType())
    .add("o_custkey", LongType())
    .add("o_orderstatus", StringType())
    .add("o_totalprice", DoubleType())
    .add("o_orderdate", TimestampNTZType())
    .add("o_orderpriority", StringType())
)


def require_fields(rows: DataFrame, schema: StructType) -> None:
    """Raise ``ValueError`` unless ``rows`` has every field of ``schema`` with a matching type.

    Spark would otherwise silently resolve a missing ``user`` column to the SQL function ``user``.
    """
    actual_types = {field.name: field.dataType for field in rows.schema}
    mismatched = [
        field.simpleString()
        for field in schema
        if actual_types.get(field.name) != field.dataType
    ]
    if mismatched:
        raise ValueError(
            f"input lacks {', '.join(mismatched)}; it has {rows.schema.simpleString()}"
        )
