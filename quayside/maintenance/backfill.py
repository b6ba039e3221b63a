"""Backfill a history table from the messages still retained in Kafka.

The table is bucketed by large offset ranges. Topics retain only their latest messages, so a merge
reads and rewrites only the most recent ranges of each topic partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, shiftright, struct, when

from quayside import storage
from quayside.operators.codecs import WireFormat
from quayside.operators.history import deduplicate_messages
from quayside.schemas import EVENT_SCHEMA, MESSAGE_ID_COLUMNS, TOPIC_PARTITION_COLUMNS
from quayside.sinks.merge import bucket_of, merge_partitions, partition_values
from quayside.sinks.ownership import reserve_table
from quayside.sinks.tables import replace_partitions

_CONTENT_COLUMNS = (*EVENT_SCHEMA.names, "kafka_ts")
_CREATED_FILE = "_created"

# Each range spans about 16 million offsets. Hashing ranges into buckets caps the directory count.
_RANGE_BITS = 24
_NUM_BUCKETS = 2**16


def create_history(landed_df: DataFrame, path: str) -> None:
    """Create the history table if it does not exist, keeping the first copy of each message."""
    spark = landed_df.sparkSession
    if storage.exists(spark, f"{path}/{_CREATED_FILE}"):
        return
    reserve_table(spark, path, "backfill")
    deduplicated_df = deduplicate_messages(landed_df, *_CONTENT_COLUMNS).withColumn(
        "action", lit("kept")
    )
    replace_partitions(_to_history_rows(deduplicated_df), path, "bucket")
    storage.create_text(spark, f"{path}/{_CREATED_FILE}", "")


def merge_into_history(
    messages: DataFrame, wire_format: WireFormat, path: str, merge_id: str
) -> None:
    """Upsert ``messages`` into the history table, inserting missing rows and updating changed ones.

    A row's ``action`` records the effect of the latest merge into its bucket. An interrupted merge
    is finished by rerunning it; rerunning a completed merge with the same ``merge_id`` is a no-op.
    """
    spark = messages.sparkSession
    if not storage.exists(spark, f"{path}/{_CREATED_FILE}"):
        raise FileNotFoundError(f"{path} is not a complete history; create it first")

    def pack_content(rows: DataFrame, alias: str) -> DataFrame:
        return rows.select(*MESSAGE_ID_COLUMNS, struct(*_CONTENT_COLUMNS).alias(alias))

    def upsert(existing_df: DataFrame) -> DataFrame:
        old, new = col("old"), col("new")
        action = (
            when(old.isNull(), "inserted").when(old != new, "updated").otherwise("kept")
        )
        merged_df = (
            pack_content(existing_df, "old")
            .join(
                pack_content(wire_format.events(messages), "new"),
                list(reversed(MESSAGE_ID_COLUMNS)),
                "full",
            )
            .select(
                *MESSAGE_ID_COLUMNS,
                coalesce(new, old).alias("row"),
                action.alias("action"),
            )
        )
        return _to_history_rows(merged_df.select("*", "row.*"))

    affected_buckets = partition_values(messages.select(_bucket()), "bucket")
    merge_partitions(spark, path, "bucket", affected_buckets, upsert, merge_id)


def _to_history_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        *EVENT_SCHEMA.names, *MESSAGE_ID_COLUMNS, "kafka_ts", "action", _bucket()
    )


def _bucket() -> Column:
    return bucket_of(
        *TOPIC_PARTITION_COLUMNS,
        shiftright("offset", _RANGE_BITS),
        buckets=_NUM_BUCKETS,
    )
