"""Streaming user activity jobs. Each user's events are bucketed by time before any windowing.

Sessions, carts and alerts are stored as deltas. Read each table with its job's ``read_`` function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from quayside import storage
from quayside.functions.clock import HOUR_MS, MINUTE_MS, millis_to_utc_date, floor_to
from quayside.functions.events import (
    SESSION_GAP_MS,
    finite_amount,
    is_purchase,
    is_user_activity,
    revenue,
)
from quayside.operators import skew
from quayside.operators.codecs import WireFormat
from quayside.operators.history import deduplicate_messages
from quayside.operators.ordered import block_of
from quayside.operators.periods import merge_intervals
from quayside.schemas import MESSAGE_ID_COLUMNS, TOPIC_PARTITION_COLUMNS
from quayside.sinks.deltas import DeltaTable
from quayside.sinks.tables import land_batch
from quayside.streaming.batches import foreach_batch
from quayside.streaming.incremental import (
    KeyLog,
    append_stream_deltas,
    recompute_stream,
    versioned_table,
)

# A stuck clock can give any number of events one timestamp, so split by offset block to limit skew.
_USER_TIMESTAMP_KEYS = ["ts", "user", *TOPIC_PARTITION_COLUMNS, "block"]


def sessions(
    messages: DataFrame,
    wire: WireFormat,
    output: str,
    checkpoint: str,
    *,
    gap_ms: int = SESSION_GAP_MS,
) -> DataStreamWriter:
    """Maintain user sessions, partitioned by end date. A late event may merge two sessions."""
    event_intervals = (
        wire.events(messages)
        .filter(is_user_activity())
        .select(
            "user",
            col("ts").alias("start_ts"),
            col("ts").alias("end_ts"),
            lit(1).alias("events"),
            is_purchase().cast("int").alias("purchases"),
            revenue().alias("revenue"),
        )
    )
    writer = append_stream_deltas(
        event_intervals, _session_table(output, gap_ms), checkpoint
    )
    if storage.get_or_create_text(
        messages.sparkSession, f"{output}/_gap", str(gap_ms)
    ) != str(gap_ms):
        raise ValueError(
            f"the sessions in {output} were made with another gap than {gap_ms} ms"
        )
    return writer


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the table written by :func:`sessions`."""
    gap_ms = int(storage.read_text(spark, f"{path}/_gap"))
    return _session_table(path, gap_ms).read(spark).drop("day")


def _session_table(path: str, gap_ms: int) -> DeltaTable:
    def merge_sessions(intervals: DataFrame) -> DataFrame:
        merged = merge_intervals(
            intervals, "user", gap_ms, "events", "purchases", "revenue"
        )
        return merged.withColumn("day", millis_to_utc_date(col("end_ts")))

    return DeltaTable(path, "day", merge_sessions)


def cart_outcomes(
    messages: DataFrame,
    wire: WireFormat,
    output: str,
    checkpoint: str,
    *,
    wait_ms: int = SESSION_GAP_MS,
) -> DataStreamWriter:
    """Match each add-to-cart to the user's next purchase within ``wait_ms`` or flag it abandoned."""
    is_cart = col("event") == "add_to_cart"

    def assign_slots(batch: DataFrame) -> DataFrame:
        return batch.withColumn("slot", floor_to(col("ts"), wait_ms))

    def compute_outcomes(log_df: DataFrame) -> DataFrame:
        keyed_events = log_df.withColumn("block", block_of("offset"))
        joined = keyed_events.filter(is_cart).join(
            _find_next_purchases(keyed_events, wait_ms), _USER_TIMESTAMP_KEYS, "left"
        )
        return joined.select(
            *MESSAGE_ID_COLUMNS,
            "user",
            col("ts").alias("cart_ts"),
            "purchase_ts",
            col("purchase_ts").isNull().alias("abandoned"),
            "slot",
        )

    events = (
        wire.events(messages)
        .filter(is_user_activity() & (is_cart | is_purchase()))
        .select(*MESSAGE_ID_COLUMNS, "user", "event", "ts")
    )
    key_log = KeyLog(f"{checkpoint}/log", ["user"], wait_ms, ahead=1)
    table = versioned_table(output, *reversed(MESSAGE_ID_COLUMNS))
    return recompute_stream(
        events, assign_slots, compute_outcomes, key_log, table, checkpoint
    )


def read_cart_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the table written by :func:`cart_outcomes`."""
    return (
        versioned_table(path, *reversed(MESSAGE_ID_COLUMNS))
        .read(spark)
        .drop("slot", "day", "version")
    )


def _find_next_purchases(events: DataFrame, wait_ms: int) -> DataFrame:
    """Return the next ``purchase_ts`` for each user and timestamp that has one within ``wait_ms``.

    Purchases are replicated to the previous slot, so no window spans more than two slots.
    """
    user_timestamps = events.groupBy(*_USER_TIMESTAMP_KEYS).agg(
        bool_or(is_purchase()).alias("bought")
    )
    event_slot = floor_to(col("ts"), wait_ms)
    slots = when(col("bought"), array(event_slot, event_slot - wait_ms)).otherwise(
        array(event_slot)
    )
    lookahead_window = Window.partitionBy("user", "slot").orderBy(desc("ts"))
    return (
        user_timestamps.withColumn("slot", explode(slots))
        .withColumn(
            "purchase_ts", F.min(when(col("bought"), col("ts"))).over(lookahead_window)
        )
        .filter(
            (col("slot") == event_slot) & (col("purchase_ts") - col("ts") <= wait_ms)
        )
        .select(*_USER_TIMESTAMP_KEYS, "purchase_ts")
    )


def burst_alerts(
    messages: DataFrame,
    wire: WireFormat,
    output: str,
    checkpoint: str,
    *,
    min_load: int = 20,
) -> DataStreamWriter:
    """Record the hours in which a user sent at least ``min_load`` events within one minute."""

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        event_counts = batch.groupBy("user", "ts").agg(count("*").alias("events"))
        return event_counts.withColumn("slot", floor_to(col("ts"), HOUR_MS))

    def detect_bursts(log_df: DataFrame) -> DataFrame:
        # Replicate each hour's last minute to the next hour, whose rolling counts include it.
        hours = array(
            floor_to(col("ts"), HOUR_MS), floor_to(col("ts") + MINUTE_MS, HOUR_MS)
        )
        # Subtract running totals: Spark computes these in one pass but re-sums a sliding frame per row.
        hour_window = Window.partitionBy("user", "hour_start").orderBy("ts")
        running_total, expired_total = (
            F.sum("events").over(
                hour_window.rangeBetween(Window.unboundedPreceding, frame_end)
            )
            for frame_end in (0, -MINUTE_MS)
        )
        return (
            log_df.withColumn("hour_start", explode(array_distinct(hours)))
            .withColumn("load", running_total - zeroifnull(expired_total))
            .filter((col("ts") >= col("hour_start")) & (col("load") >= min_load))
            .groupBy("user", "hour_start")
            .agg(F.min("ts").alias("first_ts"), F.max("load").alias("peak_load"))
            .withColumn("slot", col("hour_start"))
        )

    events = wire.events(messages).filter(is_user_activity()).select("user", "ts")
    key_log = KeyLog(f"{checkpoint}/log", ["user"], HOUR_MS, back=1)
    table = versioned_table(output, "user", "hour_start")
    return recompute_stream(
        events, aggregate_batch, detect_bursts, key_log, table, checkpoint
    )


def read_burst_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the table written by :func:`burst_alerts`."""
    return (
        versioned_table(path, "user", "hour_start")
        .read(spark)
        .drop("slot", "day", "version")
    )


def enrich_purchases(
    messages: DataFrame,
    wire: WireFormat,
    landed: DataFrame,
    output: str,
    checkpoint: str,
) -> DataStreamWriter:
    """Write each purchase enriched with its buyer's historical totals from ``landed``.

    The totals are snapshotted on the first run and stored with the checkpoint, so batches never
    rescan the history and replays produce the same rows. If the snapshot is too large to broadcast,
    it is first filtered to the batch's buyers with a semi join.
    """
    buyer_totals = storage.get_or_create_snapshot(
        messages.sparkSession,
        f"{checkpoint}/buyers",
        lambda: _aggregate_buyer_history(landed),
    )
    can_broadcast = skew.fits_broadcast(buyer_totals)

    def join_buyer_totals(batch: DataFrame) -> DataFrame:
        if can_broadcast:
            return batch.join(broadcast(buyer_totals), "user", "left")
        batch_users = skew.broadcast_if_small(batch.select("user").distinct())
        return skew.lookup_join(
            batch, buyer_totals.join(batch_users, "user", "semi"), ["user"]
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with storage.cached(batch):
            enriched = join_buyer_totals(batch).fillna(
                0, ["history_events", "history_purchases"]
            )
            land_batch(enriched, batch_id, output)

    purchases = (
        wire.events(messages)
        .filter(is_purchase())
        .select(*MESSAGE_ID_COLUMNS, "user", "amount")
    )
    return foreach_batch(purchases, write_batch, checkpoint, output)


def _aggregate_buyer_history(landed: DataFrame) -> DataFrame:
    history = deduplicate_messages(landed, "user", "event", "amount").filter(
        col("user").isNotNull()
    )
    return history.groupBy("user").agg(
        count("*").alias("history_events"),
        count_if(is_purchase()).alias("history_purchases"),
        avg(when(is_purchase(), finite_amount())).alias("history_mean_amount"),
    )
