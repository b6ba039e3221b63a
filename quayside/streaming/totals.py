"""Streaming event-time aggregations in which late events update earlier windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    timestamp_millis,
    unix_millis,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from quayside.functions.clock import (
    HOUR_MS,
    millis_to_utc_date,
    floor_to,
    is_plausible_epoch_millis,
)
from quayside.functions.events import finite_amount, is_purchase
from quayside.operators.codecs import WireFormat
from quayside.schemas import EVENT_SCHEMA
from quayside.streaming.incremental import KeyLog, merge_stream


def hourly_totals(
    messages: DataFrame, wire: WireFormat, output: str, checkpoint: str
) -> DataStreamWriter:
    """Maintain event count, exact distinct users and total amount per UTC hour and event type."""

    def aggregate_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        increments = compute_incremental_totals(
            batch, HOUR_MS, f"{checkpoint}/users", batch_id
        )
        return increments.withColumnRenamed("slot", "hour_start")

    def merge_totals(totals: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("events", "users", "amount_sum"))
        return totals.groupBy("day", "hour_start", "event").agg(*sums)

    events = wire.events(messages).select(*EVENT_SCHEMA.names, lit(1).alias("events"))
    return merge_stream(
        events, merge_totals, output, checkpoint, by="day", summarise=aggregate_batch
    )


def compute_incremental_totals(
    batch: DataFrame, slot_ms: int, log_path: str, batch_id: int
) -> DataFrame:
    """Compute a batch's change in events, distinct users and amount per ``slot`` and event type.

    Each row is weighted by its ``events`` column, which is -1 for a retraction. A key log
    determines whether a user is new to a slot; only users present in the batch are looked up.
    """
    per_user = (
        batch.filter(is_plausible_epoch_millis(col("ts")))
        .groupBy(floor_to(col("ts"), slot_ms).alias("slot"), "event", "user")
        .agg(
            F.sum("events").alias("events"),
            F.sum(finite_amount() * col("events")).alias("sum"),
        )
    )
    is_current_batch = col("log_batch") == batch_id
    was_present, is_present = (
        (count > 0).cast("int") for count in (col("before"), col("after"))
    )
    return (
        KeyLog(log_path, ["user", "event"], slot_ms)
        .recall(per_user, batch_id)
        .groupBy("day", "slot", "event", "user")
        .agg(
            F.sum(when(is_current_batch, 0).otherwise(col("events"))).alias("before"),
            F.sum("events").alias("after"),
            F.sum(when(is_current_batch, col("sum"))).alias("sum"),
        )
        .groupBy("day", "slot", "event")
        .agg(
            F.sum(col("after") - col("before")).alias("events"),
            F.sum(when(isnotnull("user"), is_present - was_present).otherwise(0)).alias(
                "users"
            ),
            zeroifnull(F.sum("sum")).alias("amount_sum"),
        )
    )


def sliding_revenue(
    messages: DataFrame,
    wire: WireFormat,
    output: str,
    checkpoint: str,
    *,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> DataStreamWriter:
    """Maintain the purchase count, revenue and maximum amount per sliding window."""

    def merge_totals(df: DataFrame) -> DataFrame:
        totals = df.groupBy("window_start").agg(
            F.sum("purchases").alias("purchases"),
            F.sum("revenue").alias("revenue"),
            F.max("max_amount").alias("max_amount"),
        )
        return totals.withColumn("day", millis_to_utc_date(col("window_start")))

    event_time = when(is_plausible_epoch_millis(col("ts")), timestamp_millis("ts"))
    windowed = (
        wire.events(messages)
        .filter(
            is_purchase()
            & finite_amount().isNotNull()
            & is_plausible_epoch_millis(col("ts"))
        )
        .select(window(event_time, length, slide), "amount")
        .select(
            unix_millis("window.start").alias("window_start"),
            lit(1).alias("purchases"),
            col("amount").alias("revenue"),
            col("amount").alias("max_amount"),
        )
    )
    return merge_stream(windowed, merge_totals, output, checkpoint, by="day")
