"""Ingest Kafka topics and deduplicate messages resent by producers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    unix_micros,
    unix_millis,
)
from pyspark.sql.streaming import DataStreamWriter

from quayside.functions.clock import MICROS_PER_MS, MINUTE_MS, floor_to
from quayside.operators.codecs import WireFormat
from quayside.schemas import EVENT_SCHEMA, MESSAGE_ID_COLUMNS
from quayside.streaming.incremental import KeyLog, recompute_stream, versioned_table

_KEY_SLOT_COLUMNS = ("digest", "slot")


def drop_resends(
    messages: DataFrame,
    wire: WireFormat,
    output: str,
    checkpoint: str,
    *,
    within_ms: int = 10 * MINUTE_MS,
) -> DataStreamWriter:
    """Write messages partitioned by day, dropping any within ``within_ms`` of an earlier duplicate.

    Duplicates share a digest of topic, key and value. A late-arriving original replaces its resend.
    Only the first occurrence in a time slot of ``within_ms`` can be an original, so messages from a
    producer stuck in a retry loop are pre-aggregated to one row per slot before being compared.
    """

    def aggregate_by_slot(df: DataFrame) -> DataFrame:
        return df.groupBy(*_KEY_SLOT_COLUMNS).agg(
            F.min("first").alias("first"), F.max("sent").alias("sent")
        )

    def flag_resends(log_df: DataFrame) -> DataFrame:
        preceding_window = Window.partitionBy("digest").orderBy("first")
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        gap_micros = unix_micros("first.kafka_ts") - F.max("sent").over(
            preceding_window
        )
        return (
            log_df.withColumn(
                "resent", coalesce(gap_micros <= within_ms * MICROS_PER_MS, lit(False))
            )
            .withColumn(
                "opens_slot",
                ~F.max("slot").over(preceding_window).eqNullSafe(col("slot")),
            )
            .filter("opens_slot")
            .select(*_KEY_SLOT_COLUMNS, "first.*", "resent")
        )

    content = concat_ws(
        ":", isnull("key"), sha2("key", 256), sha2("value", 256), "topic"
    )
    hashed_events = wire.events(messages, "key", "value").select(
        substring(unhex(sha2(content, 256)), 1, 16).alias("digest"),
        floor_to(unix_millis("kafka_ts"), within_ms).alias("slot"),
        struct("kafka_ts", *MESSAGE_ID_COLUMNS, *EVENT_SCHEMA.names).alias("first"),
        unix_micros("kafka_ts").alias("sent"),
    )
    key_log = KeyLog(
        f"{checkpoint}/log", ["digest"], within_ms, back=1, condense=aggregate_by_slot
    )
    table = versioned_table(output, *_KEY_SLOT_COLUMNS, precombined=True)
    return recompute_stream(
        hashed_events, lambda batch: batch, flag_resends, key_log, table, checkpoint
    )


def read_originals(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the table written by :func:`drop_resends`."""
    first_per_slot = versioned_table(path, *_KEY_SLOT_COLUMNS, precombined=True).read(
        spark
    )
    return first_per_slot.filter(~col("resent")).select(
        *EVENT_SCHEMA.names, *MESSAGE_ID_COLUMNS, "kafka_ts"
    )
