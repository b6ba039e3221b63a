"""Deduplicated views of a landed table, where a message may have been written more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, xxhash64

from quayside.functions.clock import MINUTE_MS, floor_to
from quayside.functions.events import SESSION_GAP_MS, is_user_activity
from quayside.operators.ordered import block_of, with_lag_and_lead
from quayside.operators.skew import hot_shares, get_shuffle_partitions
from quayside.schemas import MESSAGE_ID_COLUMNS

WRITE_ORDER = ("ingest_ts", "batch_id")


def deduplicate_messages(landed: DataFrame, *columns: str) -> DataFrame:
    """Return the earliest written row for each message, with its occurrence count in ``copies``.

    Only ``columns`` are carried through the shuffle, or all columns if none are given.
    """
    value_columns = [
        name
        for name in columns or landed.columns
        if name not in MESSAGE_ID_COLUMNS + WRITE_ORDER
    ]
    # The aggregate sorts by its grouping keys, which is fastest with the most selective key first.
    return (
        landed.groupBy(*reversed(MESSAGE_ID_COLUMNS))
        .agg(
            F.min(struct(*WRITE_ORDER, *value_columns)).alias("first"),
            count("*").alias("copies"),
        )
        .select(*MESSAGE_ID_COLUMNS, "first.*", "copies")
    )


def get_user_activity(landed: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated events that have a ``user`` and a plausible ``ts``."""
    return deduplicate_messages(landed, "user", "ts", *columns).filter(
        is_user_activity()
    )


def get_session_steps(
    landed: DataFrame, condition: Column, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return user events matching ``condition``, each with its ``previous`` and ``next`` event.

    Both are structs of ``event`` and ``ts``, null where the inactivity gap exceeds ``gap_ms``.
    To limit skew, a hot user's events are split by minute. A minute that is itself a hot key, for
    example because of a stuck clock, is split further by position in the topic.
    """
    minute = floor_to(col("ts"), MINUTE_MS)
    user_key = xxhash64("user")
    minute_key = xxhash64("user", minute)
    hot_users, hot_minutes = (
        list(hot_shares(landed, key)) for key in (user_key, minute_key)
    )
    is_hot_user = user_key.isin(hot_users)
    is_hot_minute = minute_key.isin(hot_minutes)
    position = struct("ts", "topic", "partition", block_of("offset"))
    block = struct(
        when(is_hot_user, minute), when(is_hot_user & is_hot_minute, position)
    )
    # Without hot users the block is constant, and Spark would not match it to the window's key.
    partition_keys = ["user", block] if hot_users else ["user"]
    activity_df = (
        get_user_activity(landed, "event")
        .filter(condition)
        .select("user", "event", "ts", *MESSAGE_ID_COLUMNS)
    )
    steps_df = with_lag_and_lead(
        # Repartition here to avoid shuffling the block and value, which duplicate other columns.
        # An explicit count stops Spark from coalescing partitions that grow again before the sort.
        activity_df.repartition(get_shuffle_partitions(landed), *partition_keys),
        keys=["user"],
        order=["ts", *MESSAGE_ID_COLUMNS],
        block=block,
        value=struct("event", "ts"),
        cut=is_hot_user,
    )
    return steps_df.withColumns(
        {
            neighbour: when(
                F.abs(col(neighbour)["ts"] - col("ts")) <= gap_ms, col(neighbour)
            )
            for neighbour in ("previous", "next")
        }
    )
