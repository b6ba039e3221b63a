"""Streaming source for Parquet files."""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside import storage

BATCH_BYTES_SETTING = "spark.quayside.maxBytesPerBatch"

_BATCH_BYTES_PER_CORE = 512 * 2**20

# By default, Spark silently skips new files more than a week older than the latest it has seen.
_MAX_FILE_AGE = "36500d"


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    max_files: int | None = None,
    max_bytes: int | None = None,
    partitioned: bool = False,
) -> DataFrame:
    """Stream a Parquet file or folder in place, oldest files first, in size-limited micro-batches.

    Each batch reads whole files, up to either ``max_files`` or ``max_bytes``. The byte limit
    defaults to the session's ``BATCH_BYTES_SETTING``, or scales with the cluster if that is unset.
    Set ``partitioned`` if some of the schema's columns come from partition folder names.
    """
    if max_files is not None and max_bytes is not None:
        raise ValueError("limit a batch by files or by bytes, not both")
    if max_bytes is not None:
        _warn_on_oversized_files(spark, path, max_bytes)
    reader = spark.readStream.schema(schema).option(
        "recursiveFileLookup", not partitioned
    )
    reader = reader.option("maxFileAge", _MAX_FILE_AGE)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", max_bytes or _default_batch_bytes(spark)
        )
    return reader.parquet(_as_stream_path(spark, path)).select(*schema.names)


def _warn_on_oversized_files(spark: SparkSession, path: str, max_bytes: int) -> None:
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    if oversized_count := files.filter(files["length"] > max_bytes).count():
        logging.getLogger(__name__).warning(
            "%d files in %s exceed %d bytes; each will be one batch",
            oversized_count,
            path,
            max_bytes,
        )


def _default_batch_bytes(spark: SparkSession) -> int:
    cluster_default = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(cluster_default)))


def _as_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single file path to a glob, since Spark only streams from folders and globs."""
    if not storage.is_file(spark, path):
        return path
    return re.sub(r"[^/]+$", r"{\g<0>}", path)
