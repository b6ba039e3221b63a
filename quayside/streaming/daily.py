"""Incremental daily totals over a growing landing table that may contain duplicate messages.

Each counted record is logged under its event day, and a small index tracks the offset range per
topic partition and day. A batch checks for duplicates only in the days whose offset ranges it
overlaps. An in-order stream has no such overlaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from quayside.functions.clock import DAY_MS, is_plausible_epoch_millis
from quayside.functions.events import event_day, finite_amount
from quayside.operators.history import WRITE_ORDER, deduplicate_messages
from quayside.operators.skew import broadcast_if_small
from quayside.schemas import EVENT_SCHEMA, MESSAGE_ID_COLUMNS, TOPIC_PARTITION_COLUMNS
from quayside.sinks.deltas import DeltaTable
from quayside.sinks.merge import partition_values
from quayside.streaming.incremental import merge_stream
from quayside.streaming.totals import compute_incremental_totals

_FIELD_NAMES = (*WRITE_ORDER, *EVENT_SCHEMA.names)


def daily_totals(landed: DataFrame, output: str, checkpoint: str) -> DataStreamWriter:
    """Maintain deduplicated totals per day and event type from a stream of landed rows.

    A duplicate written after the logged record is ignored. If files are read out of order, an
    earlier duplicate supersedes the logged record, which may have been counted on another day.
    """
    message_log = DeltaTable(f"{checkpoint}/copies", "day")
    offset_ranges = DeltaTable(
        f"{checkpoint}/offset_spans", "bucket", _merge_offset_ranges
    )

    def aggregate_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        for table in (message_log, offset_ranges):
            table.fold(spark, batch_id)
        days = (
            _find_overlapping_days(batch, offset_ranges.read(spark))
            if batch_id
            else set()
        )
        logged = (
            message_log.stored(spark, days).filter(col("log_batch") < batch_id)
            if days
            else None
        )
        changes = _compute_changes(batch, logged).withColumn(
            "log_batch", lit(batch_id).cast("long")
        )
        message_log.add(changes, batch_id)

        batch_log = message_log.added(spark, batch_id)
        row_ranges = batch_log.withColumns(
            {"first": col("offset"), "last": col("offset")}
        )
        offset_ranges.add(_merge_offset_ranges(row_ranges), batch_id)
        signed = batch_log.withColumn("events", when(col("displaced"), -1).otherwise(1))
        deltas = compute_incremental_totals(
            signed, DAY_MS, f"{checkpoint}/users", batch_id
        ).drop("slot")
        if days and (
            restated_days := partition_values(batch_log.filter("displaced"), "day")
        ):
            sums = _recompute_sums(message_log.stored(spark, restated_days))
            return deltas.unionByName(sums, allowMissingColumns=True)
        return deltas

    events = landed.select(*MESSAGE_ID_COLUMNS, *_FIELD_NAMES)
    return merge_stream(
        events, _combine_totals, output, checkpoint, by="day", summarise=aggregate_batch
    )


def _merge_offset_ranges(spans: DataFrame) -> DataFrame:
    bounds = F.min("first").alias("first"), F.max("last").alias("last")
    return (
        spans.groupBy(*TOPIC_PARTITION_COLUMNS, "day")
        .agg(*bounds)
        .withColumn("bucket", lit(0))
    )


def _find_overlapping_days(batch: DataFrame, spans: DataFrame) -> set:
    bounds = F.min("offset").alias("lowest"), F.max("offset").alias("highest")
    joined = spans.join(
        batch.groupBy(*TOPIC_PARTITION_COLUMNS).agg(*bounds),
        list(TOPIC_PARTITION_COLUMNS),
    )
    return partition_values(joined.filter("first <= highest AND lowest <= last"), "day")


def _compute_changes(batch: DataFrame, logged: DataFrame | None) -> DataFrame:
    """Return the batch records to count, plus superseded ``logged`` ones flagged ``displaced``."""
    incoming = _build_entries(batch, "new", displaced=False)
    changes = array("new")
    if logged is not None:
        matched = logged.join(
            broadcast_if_small(batch.select(*MESSAGE_ID_COLUMNS)),
            list(MESSAGE_ID_COLUMNS),
            "semi",
        )
        existing = _build_entries(matched, "old", displaced=True)
        incoming = incoming.join(
            existing, list(reversed(MESSAGE_ID_COLUMNS)), "left"
        ).filter(col("old").isNull() | (col("new_order") < col("old_order")))
        changes = array_compact(array("new", "old"))
    return incoming.select(*MESSAGE_ID_COLUMNS, inline(changes)).withColumn(
        "day", event_day()
    )


def _build_entries(rows: DataFrame, alias: str, displaced: bool) -> DataFrame:
    entry = struct(*_FIELD_NAMES, lit(displaced).alias("displaced"))
    return deduplicate_messages(rows, *EVENT_SCHEMA.names).select(
        *MESSAGE_ID_COLUMNS,
        struct(*WRITE_ORDER).alias(f"{alias}_order"),
        entry.alias(alias),
    )


def _recompute_sums(log: DataFrame) -> DataFrame:
    """Recompute sums for whole days, as subtracting a large amount loses floating-point precision."""
    superseded = broadcast_if_small(
        log.filter("displaced").select(*MESSAGE_ID_COLUMNS, *WRITE_ORDER)
    )
    return (
        log.filter(is_plausible_epoch_millis(col("ts")))
        .join(superseded, superseded.columns, "anti")
        .groupBy("day", "event")
        .agg(zeroifnull(F.sum(finite_amount())).alias("exact_sum"))
    )


def _combine_totals(totals: DataFrame) -> DataFrame:
    exact_sum_exprs = [F.max("exact_sum")] if "exact_sum" in totals.columns else []
    return (
        totals.groupBy("day", "event")
        .agg(
            F.sum("events").alias("events"),
            F.sum("users").alias("users"),
            coalesce(*exact_sum_exprs, F.sum("amount_sum")).alias("amount_sum"),
        )
        .filter(col("events") > 0)
    )
