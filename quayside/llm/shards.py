"""Task-side file I/O on shared storage, for formats that Spark does not support.

Each task attempt writes to a unique file name and returns a manifest entry for it. The entries are
committed as a Parquet manifest, so files from failed or duplicate attempts are never listed or read.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession


def new_shard_name(suffix: str) -> str:
    return f"shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"


def create_shard(folder: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=2**20
    )


def open_shard(path: str) -> pa.NativeFile:
    """Open a shard for reading, memory-mapped if the filesystem supports it."""
    filesystem, path = _resolve_filesystem(path)
    return filesystem.open_input_file(path)


def write_manifest(entries: DataFrame, folder: str) -> None:
    """Run the write tasks and commit their manifest entries. Fails if a manifest already exists."""
    entries.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest")


def repartition_by_shard(manifest: DataFrame) -> DataFrame:
    """Repartition the small manifest into as many partitions as it lists files."""
    return manifest.repartitionByRange(max(manifest.count(), 1), "file")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    parts = urlsplit(path)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), os.path.abspath(parts.path)
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
