"""Exactly-once merges into a partitioned Parquet table.

Rewriting a partition from its own rows is not idempotent: a retry would apply the changes twice or
read a partially replaced partition. The merged partitions are therefore staged and marked as
pending before being copied into the table. A retry only needs to finish that copy.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from quayside import storage
from quayside.sinks.tables import read_partitions, replace_partitions

DEFAULT_BUCKETS = 16


def bucket_of(*keys: Column | str, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Hash ``keys`` into a ``bucket`` column, for tables with no natural date partition."""
    return pmod(xxhash64(*keys), lit(buckets)).cast("int").alias("bucket")


def get_or_init_bucket_count(spark: SparkSession, folder: str, buckets: int) -> int:
    """Return the bucket count stored in ``folder``, initializing it to ``buckets`` on first use.

    Changing the count would make existing keys hash to the wrong buckets.
    """
    return int(storage.get_or_create_text(spark, f"{folder}/_buckets", str(buckets)))


def partition_values(rows: DataFrame, by: str) -> set:
    """Return the distinct values of partition column ``by`` in ``rows``."""
    return set(rows.agg(collect_set(by)).first()[0])


def merge_partitions(
    spark: SparkSession,
    path: str,
    by: str,
    values: Iterable,
    merge: Callable[[DataFrame], DataFrame],
    merge_id: str,
) -> None:
    """Rewrite the partitions in ``values`` by applying ``merge``, once per ``merge_id``."""
    values = list(values)

    def build_merged() -> DataFrame:
        return merge(read_partitions(spark, path, by, values))

    replace_partitions_once(spark, path, by, values, build_merged, merge_id)


def replace_partitions_once(
    spark: SparkSession,
    path: str,
    by: str,
    values: Iterable,
    build: Callable[[], DataFrame],
    merge_id: str,
) -> None:
    """Replace the partitions in ``values`` with the result of ``build``, which may read them."""
    finish_pending_merge(spark, path)
    if is_merged(spark, path, merge_id):
        return
    partitions = sorted(map(str, values))
    build().write.parquet(f"{path}/_merge/rows", mode="overwrite")
    pending = {"id": merge_id, "by": by, "partitions": partitions}
    storage.create_text(spark, f"{path}/_merge/pending", json.dumps(pending))
    finish_pending_merge(spark, path)


def finish_pending_merge(spark: SparkSession, path: str) -> None:
    """Complete any pending or interrupted merge by copying its staged rows into the table."""
    marker = storage.read_text(spark, f"{path}/_merge/pending")
    if marker is None:
        return
    pending = json.loads(marker)
    staged = spark.read.parquet(f"{path}/_merge/rows")
    replace_partitions(staged, path, pending["by"], covering=pending["partitions"])
    storage.rename(
        spark, f"{path}/_merge/pending", _merge_marker_path(path, pending["id"])
    )


def is_merged(spark: SparkSession, path: str, merge_id: str) -> bool:
    return storage.exists(spark, _merge_marker_path(path, merge_id))


def _merge_marker_path(path: str, merge_id: str) -> str:
    return f"{path}/_merge/done-{merge_id}"
