"""Hot key detection and skew-aware lookup joins."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BinaryType, StringType

MAX_BROADCAST_BYTES = 64 * 2**20

_FIELD_BYTES = 16
_MAX_HOT_KEYS = 10_000
_SAMPLES_PER_HOT_KEY = 500

# Salted keys are hash-partitioned, so many salts per partition are needed to balance the load.
_SALTS_PER_PARTITION = 64


def hot_shares(rows: DataFrame, key_hash: Column) -> dict[int, float]:
    """Estimate the row share of each ``key_hash`` value that would fill half a shuffle partition.

    Uses a sample just large enough to detect hot keys. Missing one affects performance, not
    correctness.
    """
    max_hot_keys = _hot_key_limit(rows)
    row_count = max(rows.count(), 1)
    sample_size = min(max_hot_keys * _SAMPLES_PER_HOT_KEY, row_count)
    counts = (
        rows.select(key_hash.alias("hash"))
        .sample(sample_size / row_count, 0)
        .groupBy("hash")
        .count()
    )
    hot_keys = counts.filter(col("count") * max_hot_keys >= sample_size)
    return {hash_value: count / sample_size for hash_value, count in hot_keys.collect()}


def fits_broadcast(table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Scan a table with a flat schema to check whether it is small enough to broadcast."""
    row_bytes = lit(_FIELD_BYTES * len(table.columns)).cast("long")
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += zeroifnull(octet_length(field.name))
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to the table if its measured size is within the broadcast limit."""
    return broadcast(table) if fits_broadcast(table) else table


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
    *,
    counts: str | None = None,
) -> DataFrame:
    """Left-join ``rows`` to a lookup table with one row per join key.

    The table is broadcast if it fits in ``max_bytes``. Otherwise each hot key is salted in
    proportion to its row share, and only the lookup rows for those keys are replicated. To skip
    sampling, set ``counts`` to a column of ``table`` holding each key's row count in ``rows``.
    """
    if fits_broadcast(table, max_bytes):
        return rows.join(broadcast(table), list(join_keys), "left")
    key_hash = xxhash64(*join_keys)
    shares = (
        _hot_key_shares_from_counts(table, key_hash, counts)
        if counts
        else hot_shares(rows, key_hash)
    )
    num_salts = _salt_count(shares, key_hash, get_shuffle_partitions(rows))
    # Hashing the partition ID also spreads duplicate rows and, unlike a random salt, is retry-safe.
    salted = rows.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *rows.columns), num_salts)
    )
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*join_keys, "_salt"], "left").drop("_salt")


def _hot_key_shares_from_counts(
    table: DataFrame, key_hash: Column, counts: str
) -> dict[int, float]:
    share = col(counts) / (table.agg(F.sum(counts)).first()[0] or 1)
    return dict(
        table.filter(share * _hot_key_limit(table) >= 1)
        .select(key_hash, share)
        .collect()
    )


def _hot_key_limit(rows: DataFrame) -> int:
    return min(2 * get_shuffle_partitions(rows), _MAX_HOT_KEYS)


def _salt_count(shares: dict[int, float], key_hash: Column, partitions: int) -> Column:
    if not shares:
        return lit(1)
    total_salts = _SALTS_PER_PARTITION * partitions
    salt_counts = [math.ceil(share * total_salts) for share in shares.values()]
    salt_count_by_hash = map_from_arrays(
        lit(list(shares)).cast("array<bigint>"), lit(salt_counts)
    )
    return when(key_hash.isin(*shares), salt_count_by_hash[key_hash]).otherwise(1)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
