"""Sinks for outgoing messages: a Kafka cluster, or a folder when no broker is available.

Outgoing messages have ``topic``, ``key`` and ``value``. Those derived from a source message also
have ``origin``, a struct of that message's topic, partition, offset and ``kafka_ts``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    date_trunc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    unix_millis,
)

from quayside import storage
from quayside.schemas import MESSAGE_SCHEMA, MESSAGE_ID_COLUMNS, TOPIC_PARTITION_COLUMNS
from quayside.sinks.ownership import require_unclaimed
from quayside.sinks.tables import declare_table

# Producer settings: wait for all in-sync replicas, deduplicate retries, batch for 5 ms.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.linger.ms": "5",
}

_PRODUCER_TIME = 0
_ROWS_PER_TASK = 1 << 33


class MessageSink(Protocol):
    """Destination for the messages of a publishing job."""

    @property
    def tables(self) -> tuple[str, ...]:
        """Table paths that a streaming query must reserve before sending."""

    def in_offset_order(self, rows: DataFrame) -> DataFrame:
        """Repartition and sort rows so each source partition is sent in offset order."""

    def send(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Write a table of messages, or the micro-batch ``batch_id`` of a stream."""


@dataclass(frozen=True)
class KafkaSink:
    """Writes from the executors to Kafka, partitioning by key, with at-least-once delivery.

    Spark's connector cannot set record timestamps, so ``origin`` is sent in record headers.
    """

    bootstrap: str
    extra_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def tables(self) -> tuple[str, ...]:
        return ()

    def options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap,
            **PRODUCER_OPTIONS,
            **self.extra_options,
        }

    def records(self, messages: DataFrame) -> DataFrame:
        """Select the columns that the Kafka connector expects."""
        if "origin" not in messages.columns:
            return messages.select("topic", "key", "value")
        origin = {name: col("origin")[name] for name in MESSAGE_ID_COLUMNS}
        origin["timestamp"] = unix_millis("origin.kafka_ts")
        headers = (
            struct(
                lit(f"origin.{name}").alias("key"),
                value.cast("string").cast("binary").alias("value"),
            )
            for name, value in origin.items()
        )
        return messages.select(
            "topic", "key", "value", array(*headers).alias("headers")
        )

    def in_offset_order(self, rows: DataFrame) -> DataFrame:
        # Kafka orders records by arrival, so each source partition must be sent by a single task.
        return rows.repartition(*TOPIC_PARTITION_COLUMNS).sortWithinPartitions("offset")

    def send(self, messages: DataFrame, batch_id: int | None = None) -> None:
        self.records(messages).write.format("kafka").options(**self.options()).save()


@dataclass(frozen=True)
class FolderSink:
    """Writes a message folder, partitioned by ``batch_id``, that can be read like a topic.

    Messages with an origin keep their partition, offset and timestamp. For new messages, each task
    acts as one topic partition to avoid a shuffle. A replayed batch overwrites its earlier output.
    """

    path: str

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.path,)

    def in_offset_order(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionByRange(*MESSAGE_ID_COLUMNS).sortWithinPartitions(
            *MESSAGE_ID_COLUMNS
        )

    def send(self, messages: DataFrame, batch_id: int | None = None) -> None:
        spark = messages.sparkSession
        mode = "errorifexists" if batch_id is None else "overwrite"
        if batch_id is None:
            batch_id = self._next_batch_id(spark)
        records = self._with_envelope(messages, batch_id)
        with_batch_id = records.withColumn("batch_id", lit(batch_id).cast("long"))
        declare_table(spark, self.path, with_batch_id.schema)
        records.write.parquet(f"{self.path}/batch_id={batch_id}", mode=mode)

    def _next_batch_id(self, spark: SparkSession) -> int:
        require_unclaimed(spark, self.path)
        folders = (name.partition("=") for name in storage.children(spark, self.path))
        return max(
            (int(n) + 1 for column, _, n in folders if column == "batch_id"), default=0
        )

    @staticmethod
    def _with_envelope(messages: DataFrame, batch_id: int) -> DataFrame:
        records = messages.withColumn("timestampType", lit(_PRODUCER_TIME))
        if "origin" in messages.columns:
            origin_fields = {
                "partition": "partition",
                "offset": "offset",
                "timestamp": "kafka_ts",
            }
            metadata = {
                name: col("origin")[source] for name, source in origin_fields.items()
            }
            return records.withColumns(metadata).select(*MESSAGE_SCHEMA.names, "origin")
        row_in_task = monotonically_increasing_id() % _ROWS_PER_TASK
        metadata = {
            "partition": spark_partition_id(),
            "offset": batch_id * _ROWS_PER_TASK + row_in_task,
            "timestamp": date_trunc("millisecond", current_timestamp()),
        }
        return records.withColumns(metadata).select(*MESSAGE_SCHEMA.names)
