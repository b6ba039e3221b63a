"""Table ownership checks that allow only one writer to overwrite a table's partitions.

With a new checkpoint, batch ids restart at 0, so new batches would overwrite existing ones. A
batch job pointed at the wrong folder would likewise overwrite another writer's partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from quayside import storage

_TOKEN_FILE = "_writer"


class TableOwnershipError(RuntimeError):
    """Raised when a job tries to write to a table that belongs to another writer."""


def reserve_table(spark: SparkSession, path: str, writer_id: str) -> None:
    """Reserve an empty table for ``writer_id``, or verify that this writer already owns it."""
    owner = storage.read_text(spark, f"{path}/{_TOKEN_FILE}")
    if owner == writer_id:
        return
    if owner or any(
        not name.startswith(("_", ".")) for name in storage.children(spark, path)
    ):
        raise TableOwnershipError(
            f"{path} was written by another job or under another checkpoint"
        )
    storage.create_text(spark, f"{path}/{_TOKEN_FILE}", writer_id)


def claim_table(spark: SparkSession, path: str, checkpoint: str) -> None:
    """Reserve a table for the streaming query that uses ``checkpoint``.

    The table and checkpoint store the same random token, so a checkpoint recreated at the same
    path is treated as a different writer.
    """
    token = storage.get_or_create_text(
        spark, f"{checkpoint}/{_TOKEN_FILE}", uuid.uuid4().hex
    )
    reserve_table(spark, path, token)


def require_unclaimed(spark: SparkSession, path: str) -> None:
    """Raise if the table is reserved by a streaming query or another job."""
    if storage.exists(spark, f"{path}/{_TOKEN_FILE}"):
        raise TableOwnershipError(f"{path} is reserved for another writer")
