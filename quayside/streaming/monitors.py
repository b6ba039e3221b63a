"""Jobs that monitor topics for decode errors, outages and hot keys."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    floor,
    inline,
    lead,
    lit,
    octet_length,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    unix_millis,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from quayside.functions.clock import (
    HOUR_MS,
    MICROS_PER_MS,
    MINUTE_MS,
    millis_to_utc_date,
    floor_to,
)
from quayside.operators.codecs import MALFORMED, NULL_VALUE, WireFormat
from quayside.operators.periods import merge_intervals
from quayside.schemas import EVENT_SCHEMA
from quayside.sinks.merge import bucket_of
from quayside.streaming.incremental import merge_stream

# A frequent-items sketch with n counters has an error below 3.5 / n of the total count.
_COUNTERS_PER_HOT_KEY = 20
_SKETCHES_PER_MERGE = 256


def topic_health(
    messages: DataFrame,
    wire: WireFormat,
    output: str,
    checkpoint: str,
    *,
    min_messages: int = 10,
    max_error_rate: float = 0.1,
) -> DataStreamWriter:
    """Track throughput and decode errors per topic and hour; set ``alert`` on high error rates."""
    metrics = {
        "messages": lit(1),
        "value_bytes": zeroifnull(octet_length("value")),
        "null_values": col("error").eqNullSafe(NULL_VALUE).cast("int"),
        "malformed": col("error").eqNullSafe(MALFORMED).cast("int"),
    }

    def aggregate_metrics(df: DataFrame) -> DataFrame:
        totals = df.groupBy("topic", "hour_start").agg(
            *(F.sum(n).alias(n) for n in metrics)
        )
        error_rate = col("malformed") / col("messages")
        return totals.withColumns(
            {
                "error_rate": error_rate,
                "alert": (col("messages") >= min_messages)
                & (error_rate > max_error_rate),
                "day": millis_to_utc_date(col("hour_start")),
            }
        )

    message_metrics = wire.decode(messages, EVENT_SCHEMA).select(
        "topic",
        floor_to(unix_millis("timestamp"), HOUR_MS).alias("hour_start"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    return merge_stream(
        message_metrics, aggregate_metrics, output, checkpoint, by="day"
    )


def topic_silences(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    *,
    longer_than_ms: int = 30 * MINUTE_MS,
) -> DataStreamWriter:
    """Track gaps in which a topic received no messages. A late message splits or removes a gap.

    The state holds only the active intervals between gaps, so it is no larger than the result.
    """

    def merge_active_intervals(intervals: DataFrame) -> DataFrame:
        active_intervals = merge_intervals(
            intervals, "topic", longer_than_ms * MICROS_PER_MS
        )
        return active_intervals.select("*", bucket_of("topic"))

    def find_gaps(active_intervals: DataFrame) -> DataFrame:
        next_start = lead("start_ts").over(
            Window.partitionBy("topic").orderBy("start_ts")
        )
        return (
            active_intervals.withColumn("resumed", next_start)
            .filter(col("resumed").isNotNull())
            .select(
                "topic",
                timestamp_micros("end_ts").alias("silent_from"),
                timestamp_micros("resumed").alias("silent_until"),
                expr(f"(resumed - end_ts) div {MICROS_PER_MS}").alias("silent_ms"),
                "bucket",
            )
        )

    ts_micros = unix_micros("timestamp")
    point_intervals = messages.select(
        "topic", ts_micros.alias("start_ts"), ts_micros.alias("end_ts")
    )
    return merge_stream(
        point_intervals,
        merge_active_intervals,
        output,
        checkpoint,
        by="bucket",
        present=find_gaps,
    )


def hot_keys(
    messages: DataFrame, output: str, checkpoint: str, *, min_share: float = 0.002
) -> DataStreamWriter:
    """Track keys with at least ``min_share`` of all keyed messages, using a frequent-items sketch.

    Keys below half that share are never reported, and the count error is below a quarter of it.
    The only state between batches is one sketch, whose size depends only on ``min_share``.
    """
    num_counters = math.ceil(_COUNTERS_PER_HOT_KEY / min_share)
    share_threshold = 0.75 * min_share

    def aggregate_sketch(
        grouped: GroupedData, function_name: str, column: str
    ) -> DataFrame:
        return grouped.agg(
            call_function(function_name, col(column), lit(num_counters)).alias(
                "sketch"
            ),
            F.sum("messages").alias("messages"),
        )

    def merge_sketches(sketches: DataFrame) -> DataFrame:
        merged = aggregate_sketch(
            sketches.groupBy("bucket"), "approx_top_k_combine", "sketch"
        )
        return merged.select("sketch", "messages", "bucket")

    def build_batch_sketch(batch: DataFrame, batch_id: int) -> DataFrame:
        # Merge the per-task sketches in groups first, so no single task receives all of them.
        with_group = batch.withColumn(
            "group", floor(spark_partition_id() / _SKETCHES_PER_MERGE)
        )
        sketches = aggregate_sketch(
            with_group.groupBy("group"), "approx_top_k_accumulate", "key_hex"
        )
        return merge_sketches(sketches.withColumn("bucket", lit(0)))

    def estimate_hot_keys(state: DataFrame) -> DataFrame:
        top_k = call_function("approx_top_k_estimate", col("sketch"), lit(num_counters))
        return (
            state.select("messages", "bucket", inline(top_k))
            .filter(col("count") >= share_threshold * col("messages"))
            .select(
                col("item").alias("key_hex"), col("count").alias("messages"), "bucket"
            )
        )

    keyed = messages.filter(col("key").isNotNull())
    return merge_stream(
        keyed.select(F.hex("key").alias("key_hex"), lit(1).alias("messages")),
        merge_sketches,
        output,
        checkpoint,
        by="bucket",
        summarise=build_batch_sketch,
        present=estimate_hot_keys,
    )
