"""Read a backlog in micro-batches limited by message count, like the Kafka source.

Spark's file source can only limit batches by files or bytes. Each batch's offset ranges are
therefore planned from message positions alone and stored with the checkpoint. A stream with one
trigger file per planned batch drives the job, and each batch reads its ranges from the files that
contain them.
"""

from __future__ import annotations

import operator
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from heapq import nlargest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    floor,
    lit,
    shiftright,
    struct,
)

from quayside import storage
from quayside.operators.ordered import with_running_sum
from quayside.operators.skew import lookup_join
from quayside.schemas import MESSAGE_SCHEMA, TOPIC_PARTITION_COLUMNS
from quayside.sources.files import stream_parquet

_BLOCKS_PER_BATCH = 64
_PROGRESS_STEPS = 4096
_MAX_PUSHED_SPANS = 16
_RANGES_SCHEMA = "batch_id long, topic string, partition int, first long, last long, files array<string>"


@dataclass(frozen=True)
class Backlog:
    """Planned micro-batches that ingestion jobs accept in place of a message stream."""

    ticks: DataFrame
    batch: Callable[[int], DataFrame]
    template: DataFrame

    @property
    def sparkSession(self) -> SparkSession:
        return self.ticks.sparkSession

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Backlog:
        """Apply ``func`` to every batch, like ``DataFrame.transform`` on a stream."""
        return Backlog(
            self.ticks, lambda batch_id: func(self.batch(batch_id)), func(self.template)
        )


def plan_backlog(messages: DataFrame, max_messages: int, folder: str) -> Backlog:
    """Split ``messages``, which need a ``file`` column, into batches of at most ``max_messages``.

    All partitions advance together, each in offset order. Each call plans only files that have not
    been planned before, regardless of their offsets, and must use the same limit.
    """
    spark = messages.sparkSession
    if storage.get_or_create_text(spark, f"{folder}/_limit", str(max_messages)) != str(
        max_messages
    ):
        raise ValueError(
            f"the backlog in {folder} was cut for another limit than {max_messages}"
        )

    def read_ranges(*plan_ids: int) -> DataFrame:
        return spark.read.schema(_RANGES_SCHEMA).parquet(
            *(f"{folder}/ranges/{n}" for n in plan_ids)
        )

    plan_starts = [0]
    while end := storage.read_text(spark, f"{folder}/ends/{len(plan_starts) - 1}"):
        plan_starts.append(int(end))
    plan_id = len(plan_starts) - 1
    planned_files = (
        read_ranges(*range(plan_id)).select(explode("files").alias("file")).distinct()
    )
    unplanned = messages.join(planned_files, "file", "anti") if plan_id else messages
    new_ranges = _plan_offset_ranges(unplanned, max_messages, plan_starts[-1]).orderBy(
        "batch_id"
    )
    new_ranges.write.parquet(f"{folder}/ranges/{plan_id}", mode="overwrite")

    last_batch_id = read_ranges(plan_id).agg(F.max("batch_id")).first()[0]
    if last_batch_id is not None:
        _write_trigger_files(
            spark, last_batch_id + 1 - plan_starts[-1], f"{folder}/ticks/{plan_id}"
        )
        plan_starts.append(last_batch_id + 1)
        storage.create_text(spark, f"{folder}/ends/{plan_id}", str(plan_starts[-1]))

    def read_batch(batch_id: int) -> DataFrame:
        if batch_id >= plan_starts[-1]:
            raise ValueError(
                f"batch {batch_id} is not planned; the checkpoint began without a limit"
            )
        batch_ranges = read_ranges(bisect_right(plan_starts, batch_id) - 1).filter(
            col("batch_id") == batch_id
        )
        return _filter_to_ranges(messages, batch_ranges)

    storage.create_folder(spark, f"{folder}/ticks")
    trigger_stream = stream_parquet(
        spark, f"{folder}/ticks", spark.range(0).schema, max_files=1
    )
    return Backlog(trigger_stream, read_batch, messages.select(*MESSAGE_SCHEMA.names))


def _write_trigger_files(spark: SparkSession, count: int, path: str) -> None:
    """Write exactly ``count`` files, avoiding empty tasks because they could write extra files."""
    triggers = spark.range(
        count, numPartitions=min(count, spark.sparkContext.defaultParallelism)
    )
    triggers.write.option("maxRecordsPerFile", 1).parquet(path, mode="overwrite")


def _plan_offset_ranges(
    messages: DataFrame, limit: int, first_batch_id: int
) -> DataFrame:
    """Sort offset blocks by relative position within their partition and assign them to batches."""
    block_bits = max(limit // _BLOCKS_PER_BATCH, 1).bit_length() - 1
    blocks = storage.materialize(
        messages.groupBy(
            *TOPIC_PARTITION_COLUMNS, shiftright("offset", block_bits).alias("block")
        ).agg(
            F.count("*").alias("messages"),
            F.min("offset").alias("first"),
            F.max("offset").alias("last"),
            collect_set("file").alias("files"),
        ),
        "offset-blocks",
    )
    block = col("block").cast("double")
    extents = blocks.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.min(block).alias("lowest"), (F.max(block) - F.min(block) + 1).alias("extent")
    )
    with_progress = lookup_join(blocks, extents, TOPIC_PARTITION_COLUMNS).withColumn(
        "progress", (block - col("lowest")) / col("extent")
    )
    order_cols = ["progress", *TOPIC_PARTITION_COLUMNS, "block"]
    progress_bucket = floor(col("progress") * _PROGRESS_STEPS)
    # Assign blocks by start position, leaving headroom so a batch's last block fits the limit.
    batch_index = expr(f"(through - messages) div {limit - 2**block_bits + 1}")
    return (
        with_running_sum(
            with_progress, [], order_cols, progress_bucket, through="messages"
        )
        .groupBy(
            (first_batch_id + batch_index).alias("batch_id"), *TOPIC_PARTITION_COLUMNS
        )
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            array_distinct(flatten(collect_list("files"))).alias("files"),
        )
    )


def _filter_to_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Filter messages to one batch's offset ``ranges``, with at most one range per partition.

    A broadcast join keeps the per-message cost independent of the number of partitions. The
    filters before the join only serve to let Parquet skip files, row groups and pages.
    """
    bounds, files = (
        ranges.select(
            struct("first", "last").alias("bounds"), explode("files").alias("file")
        )
        .agg(collect_set("bounds"), collect_set("file"))
        .first()
    )
    offset = col("offset")
    predicates = (offset.between(*span) for span in _covering_spans(bounds))
    return (
        messages.filter(
            col("file").isin(files) & reduce(operator.or_, predicates, lit(False))
        )
        .join(
            broadcast(ranges.select(*TOPIC_PARTITION_COLUMNS, "first", "last")),
            list(TOPIC_PARTITION_COLUMNS),
        )
        .filter(offset.between(col("first"), col("last")))
        .select(*MESSAGE_SCHEMA.names)
    )


def _covering_spans(bounds: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge ``bounds`` into at most ``_MAX_PUSHED_SPANS`` spans, splitting at the widest gaps."""
    firsts = sorted(first for first, _ in bounds)
    lasts = sorted(last for _, last in bounds)
    gaps = [(last, first) for last, first in zip(lasts, firsts[1:]) if first > last + 1]
    widest_gaps = sorted(
        nlargest(_MAX_PUSHED_SPANS - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    starts = firsts[:1] + [first for _, first in widest_gaps]
    ends = [last for last, _ in widest_gaps] + lasts[-1:]
    return list(zip(starts, ends))
