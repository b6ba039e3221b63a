"""Streaming message sources: a Kafka cluster, or a Parquet directory when no broker is available.

A source's ``start`` is ``"earliest"``, ``"latest"`` or a DataFrame of ``topic``, ``partition`` and
``next_offset``. It applies only to a job's first run; later runs resume from the checkpoint.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside import storage
from quayside.operators.offsets import get_end_offsets, filter_from_offsets
from quayside.schemas import MESSAGE_SCHEMA, TOPIC_PARTITION_COLUMNS
from quayside.sources.backlog import Backlog, plan_backlog
from quayside.sources.files import stream_parquet

EARLIEST = "earliest"
LATEST = "latest"
DEFAULT_MAX_MESSAGES = 100

# Sentinel for the earliest retained offset in the Kafka connector's ``startingOffsets``.
_KAFKA_EARLIEST = -2


class MessageSource(Protocol):
    """A source of messages for a streaming job."""

    def read(self, spark: SparkSession, checkpoint: str) -> DataFrame | Backlog:
        """Return the message stream for the job that tracks its progress in ``checkpoint``."""


@dataclass(frozen=True)
class KafkaSource:
    """Reads comma-separated Kafka ``topics``, at most ``max_messages`` per batch across all topics.

    ``min_partitions`` splits large partitions across several tasks. Kafka requires a start offset
    for every partition: ``partition_counts`` identifies any that are missing from a ``start``
    DataFrame, and those are read from the earliest offset.

    The job fails if an offset it needs has expired. With ``skip_lost_offsets`` it resumes at the
    next available offset. Enable this only for the run that needs it, or later data loss will be
    ignored too.
    """

    bootstrap: str
    topics: str
    start: str | DataFrame = LATEST
    max_messages: int = DEFAULT_MAX_MESSAGES
    min_partitions: int | None = None
    partition_counts: Mapping[str, int] = field(default_factory=dict)
    extra_options: Mapping[str, str] = field(default_factory=dict)
    skip_lost_offsets: bool = False

    def __post_init__(self) -> None:
        _check_start(self.start)

    def read(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        return spark.readStream.load(format="kafka", **self.options())

    def options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.bootstrap,
            "subscribe": self.topics,
            "maxOffsetsPerTrigger": str(self.max_messages),
            "startingOffsets": (
                self.start if isinstance(self.start, str) else self._start_offsets()
            ),
            "failOnDataLoss": "false" if self.skip_lost_offsets else "true",
        }
        if self.min_partitions is not None:
            options["minPartitions"] = str(self.min_partitions)
        return {**options, **self.extra_options}

    def _start_offsets(self) -> str:
        offsets = {
            topic: dict.fromkeys(
                range(self.partition_counts.get(topic, 0)), _KAFKA_EARLIEST
            )
            for topic in map(str.strip, self.topics.split(","))
        }
        subscribed = _deduplicate_start_offsets(self.start).filter(
            self.start["topic"].isin(*offsets)
        )
        for topic, partition, offset in subscribed.collect():
            offsets[topic][partition] = _KAFKA_EARLIEST if offset is None else offset
        for topic, partitions in offsets.items():
            if not partitions or max(partitions) >= len(partitions):
                raise ValueError(
                    f"the start table lacks partitions of {topic}; give their count"
                )
        return json.dumps(offsets, sort_keys=True)


@dataclass(frozen=True)
class FolderSource:
    """Reads messages from a Parquet file or directory, such as an archive or folder sink output.

    Batches contain whole files, limited by ``max_files`` or ``max_bytes``. With ``max_messages``
    they are limited by message count and follow offset order: the files present at job start are
    read as a :class:`Backlog`, which ingest and transcode jobs accept.
    """

    path: str
    start: str | DataFrame = EARLIEST
    max_files: int | None = None
    max_bytes: int | None = None
    max_messages: int | None = None

    def __post_init__(self) -> None:
        _check_start(self.start)
        limits = [
            n
            for n in (self.max_files, self.max_bytes, self.max_messages)
            if n is not None
        ]
        if len(limits) > 1 or any(limit < 1 for limit in limits):
            raise ValueError(
                "give at most one positive limit: files, bytes or messages"
            )

    def read(self, spark: SparkSession, checkpoint: str) -> DataFrame | Backlog:
        offsets = self._first_positions(spark, checkpoint)

        def apply_start_offsets(messages: DataFrame) -> DataFrame:
            return (
                messages if offsets is None else filter_from_offsets(messages, offsets)
            )

        if self.max_messages is not None:
            with_file_path = self._table(spark).withColumn(
                "file", col("_metadata.file_path")
            )
            pending = apply_start_offsets(with_file_path)
            return plan_backlog(pending, self.max_messages, f"{checkpoint}/backlog")
        limits = {"max_files": self.max_files, "max_bytes": self.max_bytes}
        return apply_start_offsets(
            stream_parquet(spark, self.path, MESSAGE_SCHEMA, **limits)
        )

    def _table(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def _first_positions(
        self, spark: SparkSession, checkpoint: str
    ) -> DataFrame | None:
        """Return the start offsets resolved on the job's first run, or ``None`` for earliest."""
        path = f"{checkpoint}/start_offsets"
        has_run = storage.exists(spark, f"{checkpoint}/metadata")
        from_earliest = isinstance(self.start, str) and self.start == EARLIEST
        if (has_run or from_earliest) and not storage.has_snapshot(spark, path):
            return None

        def resolve_start_offsets() -> DataFrame:
            is_latest = isinstance(self.start, str)
            return (
                get_end_offsets(self._table(spark))
                if is_latest
                else _deduplicate_start_offsets(self.start)
            )

        return storage.get_or_create_snapshot(spark, path, resolve_start_offsets)


def _deduplicate_start_offsets(start: DataFrame) -> DataFrame:
    """Keep the highest offset per partition, so joining to the result cannot duplicate messages."""
    max_offsets = start.groupBy(*TOPIC_PARTITION_COLUMNS).max("next_offset")
    return max_offsets.toDF(*TOPIC_PARTITION_COLUMNS, "next_offset")


def _check_start(start: str | DataFrame) -> None:
    if isinstance(start, str) and start not in (EARLIEST, LATEST):
        raise ValueError(
            f"start must be {EARLIEST!r}, {LATEST!r} or a table, not {start!r}"
        )
