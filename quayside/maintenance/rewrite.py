"""Rewrite a landed table to a new one with deduplication, compaction, erasure or sampling."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from quayside import storage
from quayside.functions.clock import timestamp_to_utc_date
from quayside.operators.envelope import is_tombstone, message_key
from quayside.operators.history import deduplicate_messages
from quayside.operators.offsets import aggregate_by_offset_word
from quayside.operators.skew import lookup_join
from quayside.sinks.ownership import reserve_table
from quayside.sinks.tables import create_table, overwrite_partitions, read_partitions

logger = logging.getLogger(__name__)

_SAMPLE_RESOLUTION = 2**53


def deduplicate(landed: DataFrame, output: str) -> None:
    """Write the earliest landed row for each message, with its occurrence count in ``copies``."""
    create_table(deduplicate_messages(landed).select(*landed.columns, "copies"), output)


def compact_by_day(
    landed: DataFrame, output: str, *, rows_per_file: int = 5_000_000
) -> int:
    """Compact a Parquet table into large files partitioned by day and return its row count.

    Each day gets one file per full ``rows_per_file``, and at least one. Rows are assigned to files
    by hashing their input position, which spreads skewed days or messages evenly and is stable
    across task retries. Reruns overwrite the same partitions; an output directory containing any
    other data is rejected.
    """
    spark = landed.sparkSession
    reserve_table(spark, output, "compaction")
    position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    dated_df = landed.withColumns(
        {"day": timestamp_to_utc_date("kafka_ts"), "_place": position_hash}
    )
    num_files = greatest(floor(col("_rows") / rows_per_file), lit(1))
    counts_df = (
        dated_df.groupBy("day")
        .agg(count("*").alias("_rows"))
        .withColumn("_files", num_files)
    )
    file_ranges_df = counts_df.withColumn(
        "_end", F.sum("_files").over(Window.orderBy("day"))
    )
    day_sizes_df = storage.materialize(file_ranges_df, "day-sizes")
    day_sizes = day_sizes_df.collect()

    partition_id = (col("_end") - 1 - pmod("_place", "_files")).cast("int")
    num_partitions = max((row["_end"] for row in day_sizes), default=1)
    repartitioned_df = lookup_join(dated_df, day_sizes_df, ["day"]).repartitionById(
        num_partitions, partition_id
    )
    overwrite_partitions(repartitioned_df.select(*landed.columns, "day"), output, "day")

    rows_by_day = {row["day"]: row["_rows"] for row in day_sizes}
    expected_count = sum(rows_by_day.values())
    written_count = read_partitions(spark, output, "day", rows_by_day).count()
    if written_count != expected_count:
        raise RuntimeError(
            f"compaction read {expected_count} rows but {output} holds {written_count}"
        )
    return written_count


def describe_days(compacted_df: DataFrame) -> DataFrame:
    """Return daily row, message, batch and file counts and time ranges for a compacted table."""
    offset_words_df = aggregate_by_offset_word(
        compacted_df.withColumn("file", col("_metadata.file_name")),
        ["day"],
        ["batch_id", "file"],
        count("*").alias("rows"),
        F.min("kafka_ts").alias("first"),
        F.max("kafka_ts").alias("last"),
    )
    return offset_words_df.groupBy("day").agg(
        F.sum("rows").alias("landed_rows"),
        F.sum("messages").alias("messages"),
        count_distinct("topic", "batch_id").alias("batches"),
        F.min("first").alias("first_kafka_ts"),
        F.max("last").alias("last_kafka_ts"),
        count_distinct("file").alias("files"),
    )


def erase_tombstoned_users(landed: DataFrame, messages: DataFrame, output: str) -> int:
    """Write ``landed`` without each user's rows up to their latest tombstone.

    A tombstone from any topic applies if its key is the UTF-8 encoded user ID. Returns the number
    of rows erased.
    """
    tombstones_by_key = messages.filter(is_tombstone()).groupBy("key")
    deletions_df = storage.materialize(
        tombstones_by_key.agg(F.max("timestamp").alias("until")), "tombstones"
    )

    observation = Observation()
    is_erased = coalesce(col("kafka_ts") <= col("until"), lit(False))
    joined_df = lookup_join(
        landed.select("*", message_key("user")), deletions_df, ["key"]
    )
    observed_df = joined_df.observe(observation, count_if(is_erased).alias("erased"))
    create_table(observed_df.filter(~is_erased).select(*landed.columns), output)

    erased_count = observation.get["erased"]
    logger.info("erased %d rows on the way to %s", erased_count, output)
    return erased_count


def is_sampled_user(share: float, seed: int) -> Column:
    """Return a predicate that samples a ``share`` of users by hashing the seed and user ID."""
    hash_bucket = pmod(
        xxhash64(lit(seed).cast("long"), "user"), lit(_SAMPLE_RESOLUTION)
    )
    return col("user").isNotNull() & (hash_bucket < share * _SAMPLE_RESOLUTION)


def sample_users(landed: DataFrame, output: str, *, share: float, seed: int) -> None:
    """Write all rows for a deterministic sample of users, keeping their sessions intact."""
    create_table(landed.filter(is_sampled_user(share, seed)), output)
