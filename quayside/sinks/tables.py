"""Parquet tables with partition-level writes.

Tables are ordinary Parquet folders. A ``_schema.json`` sidecar file lets :func:`read_table` read
an empty table and preserves the declared types of its partition columns.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from quayside import storage
from quayside.operators.envelope import add_batch_metadata

_SCHEMA_FILE = "_schema.json"
_OPEN_PARTITIONS = 16


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a job's output table, using its declared schema if it has one."""
    return get_table_reader(spark, path).parquet(path)


def read_partitions(
    spark: SparkSession, path: str, by: str, values: Iterable
) -> DataFrame:
    """Read the given partitions without listing files in the rest of the table."""
    folders = list_partition_folders(spark, path, by, values)
    return get_table_reader(spark, path).option("basePath", path).parquet(*folders)


def declare_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Write the table's schema file if it does not already exist."""
    storage.get_or_create_text(spark, f"{path}/{_SCHEMA_FILE}", schema.json())


def create_table(rows: DataFrame, path: str) -> None:
    """Write a new table. Fails if the path exists, so an input can never be overwritten."""
    rows.write.parquet(path)
    declare_table(rows.sparkSession, path, rows.schema)


def overwrite_partitions(rows: DataFrame, path: str, *by: str) -> None:
    """Overwrite only the partitions present in ``rows``, without a shuffle."""
    declare_table(rows.sparkSession, path, rows.schema)
    writer = rows.write.partitionBy(*by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite")


def replace_partitions(
    rows: DataFrame,
    path: str,
    *by: str,
    covering: Iterable = (),
    clustered: bool = False,
) -> set:
    """Overwrite partitions with well-sized files and return the ``by[0]`` values written.

    Partitions in ``covering`` that no longer have rows are truncated. Set ``clustered`` to skip
    the rebalance when each task already holds rows for only a few partitions.
    """
    observation = Observation()
    values = collect_set(by[0]).alias("values")
    if clustered:
        with storage.unsorted_writes(rows.sparkSession, _OPEN_PARTITIONS):
            overwrite_partitions(rows.observe(observation, values), path, *by)
    else:
        # Rebalancing coalesces small partitions and splits large ones.
        overwrite_partitions(
            rows.hint("rebalance", by[0]).observe(observation, values), path, *by
        )
    written = set(observation.get["values"])
    to_truncate = set(map(str, covering)) - set(map(str, written))
    for folder in list_partition_folders(rows.sparkSession, path, by[0], to_truncate):
        rows.drop(*by).limit(0).write.parquet(folder, mode="overwrite")
    return written


def declare_landing_table(rows: DataFrame, path: str) -> None:
    """Declare the landing table schema for ``rows`` so it is readable before the first batch."""
    declare_table(rows.sparkSession, path, add_batch_metadata(rows, 0).schema)


def land_batch(
    rows: DataFrame,
    batch_id: int,
    path: str,
    *partition_cols: str,
    idempotent: bool = True,
) -> None:
    """Write a micro-batch with its metadata, partitioned by ``partition_cols`` then ``batch_id``.

    A replayed batch overwrites its own rows. With ``idempotent=False`` it is appended again.
    """
    batch_df = add_batch_metadata(rows, batch_id)
    if idempotent:
        overwrite_partitions(batch_df, path, *partition_cols, "batch_id")
    else:
        declare_table(rows.sparkSession, path, batch_df.schema)
        batch_df.write.parquet(
            path, mode="append", partitionBy=[*partition_cols, "batch_id"]
        )


def get_table_reader(spark: SparkSession, path: str) -> DataFrameReader:
    """Return a reader that uses the table's declared schema, if it has one."""
    schema_json = storage.read_text(spark, f"{path}/{_SCHEMA_FILE}")
    if schema_json is None:
        return spark.read
    return spark.read.schema(StructType.fromJson(json.loads(schema_json)))


def list_partition_folders(
    spark: SparkSession, path: str, by: str, values: Iterable
) -> list[str]:
    """Return the existing partition folders for ``values``."""
    requested = {f"{by}={value}" for value in values}
    existing = requested and requested.intersection(storage.children(spark, path))
    return [f"{path}/{name}" for name in sorted(existing)]
