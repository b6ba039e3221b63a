"""Consumer audits: lag, throughput and replay offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    octet_length,
    struct,
    try_divide,
    unix_millis,
    when,
    zeroifnull,
)

from quayside.functions.clock import SECOND_MS, timestamp_to_utc_date
from quayside.operators.codecs import WireFormat
from quayside.operators.offsets import (
    committed_offsets,
    count_offsets_below,
    build_offset_bitmaps,
)
from quayside.operators.skew import lookup_join
from quayside.schemas import EVENT_SCHEMA, MESSAGE_ID_COLUMNS, TOPIC_PARTITION_COLUMNS
from quayside.storage import materialize


def consumer_lag(messages: DataFrame, batch_ranges: DataFrame) -> DataFrame:
    """Return the count, bytes and oldest timestamp of uncommitted messages per partition."""
    committed_df = committed_offsets(batch_ranges).withColumnRenamed(
        "next_offset", "committed_offset"
    )
    sizes_df = messages.select(
        *MESSAGE_ID_COLUMNS, "timestamp", octet_length("value").alias("bytes")
    )
    is_pending = coalesce(col("offset") >= col("committed_offset"), lit(True))
    backlog_df = (
        lookup_join(sizes_df, committed_df, TOPIC_PARTITION_COLUMNS)
        .groupBy(*TOPIC_PARTITION_COLUMNS)
        .agg(
            (F.max("offset") + 1).alias("log_end_offset"),
            count_if(is_pending).alias("waiting"),
            F.sum(when(is_pending, col("bytes"))).alias("waiting_bytes"),
            F.min(when(is_pending, col("timestamp"))).alias("oldest_waiting_ts"),
        )
    )
    lag_df = committed_df.join(backlog_df, list(TOPIC_PARTITION_COLUMNS), "full")
    return lag_df.fillna(0, ["waiting", "waiting_bytes"])


def throughput(batch_ranges: DataFrame) -> DataFrame:
    """Return a consumer's batch counts and commit throughput per topic and planning date."""
    duration_ms = unix_millis(F.max("commit_ts")) - unix_millis(F.min("planned_ts"))
    batches_df = batch_ranges.groupBy("topic", "batch_id").agg(
        timestamp_to_utc_date(F.min("planned_ts")).alias("day"),
        F.sum(greatest(col("end_offset") - col("start_offset"), lit(0))).alias(
            "offsets"
        ),
        when(bool_and(col("commit_ts").isNotNull()), duration_ms).alias("took"),
    )
    is_committed = col("took").isNotNull()
    daily_df = batches_df.groupBy("topic", "day").agg(
        count("*").alias("batches"),
        count_if(~is_committed).alias("uncommitted"),
        F.sum(when(is_committed, col("offsets")).otherwise(0)).alias(
            "committed_offsets"
        ),
        zeroifnull(F.sum("took")).alias("busy_ms"),
        F.max("took").alias("slowest_ms"),
    )
    offsets_per_second = try_divide("committed_offsets", "busy_ms") * SECOND_MS
    return daily_df.withColumn("offsets_per_second", offsets_per_second)


def replay_counts(
    batch_ranges: DataFrame, messages: DataFrame, wire_format: WireFormat
) -> DataFrame:
    """Count the messages and decodable records currently available to replay per planned batch."""
    decoded_df = wire_format.decode(messages, EVENT_SCHEMA)
    bitmaps_df = build_offset_bitmaps(
        decoded_df, messages=lit(True), records=col("data").isNotNull()
    )

    # A range's count is the count below its end offset minus the count below its start offset.
    start = col("start_offset")
    end = greatest("start_offset", "end_offset")
    bounds = array(
        struct(start.alias("border"), lit(-1).alias("sign"), lit(0).alias("planned")),
        struct(
            end.alias("border"), lit(1).alias("sign"), (end - start).alias("planned")
        ),
    )
    bounds_df = batch_ranges.select(
        *TOPIC_PARTITION_COLUMNS, "batch_id", "commit_ts", inline(bounds)
    )
    return (
        count_offsets_below(
            bounds_df, "border", materialize(bitmaps_df, "offset-words")
        )
        .groupBy("topic", "batch_id")
        .agg(
            F.sum("planned").alias("planned"),
            *(
                F.sum(col("sign") * col(name)).alias(name)
                for name in ("messages", "records")
            ),
            bool_and(col("commit_ts").isNotNull()).alias("committed"),
        )
    )


def offsets_by_day(messages: DataFrame) -> DataFrame:
    """Return each partition's replay start offset for every day on which its topic has messages.

    Timestamps may be out of order, so this is the minimum offset on or after that day.
    """
    daily_df = messages.groupBy(
        *TOPIC_PARTITION_COLUMNS, timestamp_to_utc_date("timestamp").alias("day")
    ).agg(F.min("offset").alias("lowest"), count("*").alias("messages"))
    daily_df = materialize(daily_df, "daily-offsets")
    topic_days_df = daily_df.groupBy("topic").agg(collect_set("day").alias("days"))
    date_spine_df = (
        daily_df.groupBy(*TOPIC_PARTITION_COLUMNS)
        .agg(F.sum("messages").alias("retained"))
        .join(topic_days_df, "topic")
        .select(*TOPIC_PARTITION_COLUMNS, explode("days").alias("day"), "retained")
    )
    day_desc_window = Window.partitionBy(*TOPIC_PARTITION_COLUMNS).orderBy(desc("day"))
    start_offsets_df = date_spine_df.join(
        daily_df, [*TOPIC_PARTITION_COLUMNS, "day"], "left"
    ).select(
        *date_spine_df.columns,
        F.min("lowest").over(day_desc_window).alias("start_offset"),
    )
    counts_df = count_offsets_below(
        start_offsets_df,
        "start_offset",
        build_offset_bitmaps(messages, skipped=lit(True)),
    )
    return counts_df.select(
        *TOPIC_PARTITION_COLUMNS,
        "day",
        "start_offset",
        zeroifnull(col("retained") - col("skipped")).alias("messages_to_read"),
    )
