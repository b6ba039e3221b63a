"""Audits of landed tables and the consumer runs that wrote them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    struct,
    unix_micros,
)

from quayside.functions.clock import (
    MICROS_PER_MS,
    MINUTE_MS,
    timestamp_to_utc_date,
    floor_to,
)
from quayside.functions.events import finite_amount
from quayside.operators.codecs import WireFormat
from quayside.operators.components import connected_components
from quayside.operators.history import WRITE_ORDER, deduplicate_messages
from quayside.operators.offsets import aggregate_by_offset_word, count_offsets
from quayside.operators.ordered import with_lag_and_lead, with_running_sum
from quayside.operators.skew import lookup_join
from quayside.schemas import EVENT_SCHEMA, MESSAGE_ID_COLUMNS, TOPIC_PARTITION_COLUMNS
from quayside.storage import materialize


def batch_counts(landed: DataFrame) -> DataFrame:
    """Count rows, records with a non-null user, distinct messages and writes per topic and batch."""
    count_exprs = count("*").alias("landed_rows"), count("user").alias("records")
    partial_counts_df = aggregate_by_offset_word(
        landed, ["topic", "batch_id"], ["ingest_ts"], *count_exprs
    )
    return partial_counts_df.groupBy("topic", "batch_id").agg(
        *(F.sum(name).alias(name) for name in ("landed_rows", "records", "messages")),
        count_distinct("ingest_ts").alias("writes"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )


def column_profile(landed: DataFrame) -> DataFrame:
    """Profile the event columns for nulls and anomalous values per topic and ingestion date."""
    user_is_null, event_is_null, amount_is_null, ts_is_null = (
        col(name).isNull() for name in EVENT_SCHEMA.names
    )
    return landed.groupBy("topic", timestamp_to_utc_date("ingest_ts").alias("day")).agg(
        count("*").alias("landed_rows"),
        count_if(user_is_null).alias("null_users"),
        count_if(event_is_null).alias("null_events"),
        count_if(amount_is_null).alias("null_amounts"),
        count_if(ts_is_null).alias("null_ts"),
        count_if(user_is_null & event_is_null & amount_is_null & ts_is_null).alias(
            "empty_rows"
        ),
        count_distinct("event").alias("labels"),
        F.max(length("user")).cast("long").alias("max_user_length"),
        (count("amount") - count(finite_amount())).alias("nonfinite_amounts"),
        F.min(finite_amount()).alias("min_amount"),
        F.max(finite_amount()).alias("max_amount"),
        avg(finite_amount()).alias("mean_amount"),
    )


def reconcile(
    landed: DataFrame, messages: DataFrame, wire_format: WireFormat
) -> DataFrame:
    """Reconcile landed rows with the ``messages`` still retained in Kafka, per partition.

    A missing message is ``lost`` if a later offset has landed, and ``pending`` otherwise. Only the
    overlapping offset range is decoded and joined; offsets outside it are just counted.
    """
    offset_stats_df = materialize(_partition_offset_stats(landed, messages), "extents")

    def filter_to_overlap(df: DataFrame) -> DataFrame:
        in_overlap = col("offset").between(col("first_retained"), col("last_landed"))
        return (
            lookup_join(df, offset_stats_df, TOPIC_PARTITION_COLUMNS)
            .filter(in_overlap)
            .select(*df.columns)
        )

    def select_payload(events: DataFrame, alias: str) -> DataFrame:
        return events.select(
            *MESSAGE_ID_COLUMNS, struct(*EVENT_SCHEMA.names).alias(alias)
        )

    deduplicated_df = select_payload(
        deduplicate_messages(filter_to_overlap(landed), *EVENT_SCHEMA.names), "landed"
    )
    comparison_df = (
        select_payload(wire_format.events(filter_to_overlap(messages)), "sent")
        .join(deduplicated_df, list(reversed(MESSAGE_ID_COLUMNS)), "left")
        .groupBy(*TOPIC_PARTITION_COLUMNS)
        .agg(
            count_if(col("landed") == col("sent")).alias("matched"),
            count_if(col("landed") != col("sent")).alias("differing"),
            count_if(col("landed").isNull()).alias("lost"),
        )
    )
    status_cols = ["matched", "differing", "lost"]
    common_count = col("matched") + col("differing")
    return (
        offset_stats_df.join(comparison_df, list(TOPIC_PARTITION_COLUMNS), "left")
        .fillna(0, status_cols)
        .select(
            *TOPIC_PARTITION_COLUMNS,
            *status_cols,
            (col("retained") - common_count - col("lost")).alias("pending"),
            (col("landed_messages") - common_count).alias("expired"),
            (col("landed_rows") - col("landed_messages")).alias("surplus_rows"),
        )
    )


def _partition_offset_stats(landed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each partition's landed counts and max offset, and retained count and min offset."""
    retained_stats_df = messages.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        count("*").alias("retained"), F.min("offset").alias("first_retained")
    )
    landed_stats_df = count_offsets(landed).toDF(
        *TOPIC_PARTITION_COLUMNS, "landed_rows", "landed_messages", "last_landed"
    )
    joined_df = retained_stats_df.join(
        landed_stats_df, list(TOPIC_PARTITION_COLUMNS), "full"
    )
    return joined_df.fillna(0, ["retained", "landed_rows", "landed_messages"])


def consumer_runs(landed: DataFrame) -> DataFrame:
    """Split each topic's writes into consumer runs, starting a new run when ``batch_id`` decreases.

    Each run reports counts of writes, replayed and missing batches, messages and reread messages.
    """
    write_keys = ["topic", *WRITE_ORDER]
    minute = floor_to(unix_micros("ingest_ts"), MINUTE_MS * MICROS_PER_MS)
    window_kwargs = {"keys": ["topic"], "order": WRITE_ORDER, "block": minute}
    lagged_df = with_lag_and_lead(
        landed.select(*write_keys).distinct(), value=col("batch_id"), **window_kwargs
    )
    is_run_start = coalesce(col("batch_id") < col("previous"), lit(True)).cast("long")
    flagged_df = lagged_df.select(*write_keys, is_run_start.alias("starts"))
    numbered_df = with_running_sum(flagged_df, run="starts", **window_kwargs)
    writes_df = materialize(numbered_df.select(*write_keys, "run"), "runs")

    batch_count = count_distinct("batch_id")
    runs_df = writes_df.groupBy("topic", "run").agg(
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"),
        count("*").alias("writes"),
        (count("*") - batch_count).alias("replays"),
        (F.max("batch_id") - F.min("batch_id") + 1 - batch_count).alias(
            "absent_batches"
        ),
    )

    joined_df = lookup_join(
        landed.select(*MESSAGE_ID_COLUMNS, *WRITE_ORDER), writes_df, write_keys
    )
    message_runs_df = joined_df.select(*MESSAGE_ID_COLUMNS, "run").distinct()
    first_runs_df = message_runs_df.groupBy(*MESSAGE_ID_COLUMNS).agg(
        F.min("run").alias("run")
    )
    combined_df = message_runs_df.withColumn("is_first", lit(False)).unionByName(
        first_runs_df.withColumn("is_first", lit(True))
    )
    message_count = count_if(~col("is_first"))
    read_counts_df = combined_df.groupBy("topic", "run").agg(
        message_count.alias("messages"),
        (message_count - count_if("is_first")).alias("reread"),
    )
    return runs_df.join(read_counts_df, ["topic", "run"])


def linked_folders(landed: DataFrame) -> DataFrame:
    """Group each topic's batch directories into connected components based on shared messages.

    Batches that share a message get an edge only to its lowest ``batch_id``, not pairwise edges.
    """
    message_batches_df = landed.select(
        *MESSAGE_ID_COLUMNS, col("batch_id").alias("node")
    )
    shared_df = (
        message_batches_df.groupBy(*MESSAGE_ID_COLUMNS)
        .agg(F.min("node").alias("parent"), F.max("node").alias("highest"))
        .filter(col("parent") < col("highest"))
    )
    joined_df = lookup_join(
        message_batches_df,
        materialize(shared_df.drop("highest"), "shared-messages"),
        MESSAGE_ID_COLUMNS,
    )
    edges_df = joined_df.filter(col("node") > col("parent"))
    batches_df = (
        message_batches_df.select("topic", "node")
        .distinct()
        .join(connected_components(edges_df, "topic"), ["topic", "node"], "left")
        .select(
            "topic",
            col("node").alias("batch_id"),
            coalesce("parent", "node").alias("group_id"),
        )
    )
    group_sizes_df = batches_df.groupBy("topic", "group_id").agg(
        count("*").alias("group_folders")
    )
    return batches_df.join(group_sizes_df, ["topic", "group_id"]).select(
        *batches_df.columns, "group_folders"
    )
