"""Merge-on-read tables where each micro-batch writes only its own changes.

Each partition folder holds base files and one delta subfolder per batch, which readers merge. A
partition is compacted only when its deltas have grown to a fraction of its base size, so
maintenance cost scales with batch size rather than table size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayside import storage
from quayside.sinks.merge import finish_pending_merge, replace_partitions_once
from quayside.sinks.tables import (
    list_partition_folders,
    replace_partitions,
    get_table_reader,
)

# Compact at MAX_DELTAS, or from MIN_DELTAS once deltas reach COMPACTION_RATIO of the base size.
MIN_DELTAS = 4
MAX_DELTAS = 256
COMPACTION_RATIO = 0.5


@dataclass(frozen=True)
class DeltaTable:
    """A table at ``path`` partitioned on column ``by``; ``combine`` must accept its own output.

    Set ``precombined`` if rows only ever combine within a partition and across different batches.
    """

    path: str
    by: str
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows
    precombined: bool = False

    @property
    def _root(self) -> str:
        # Nest the data so a plain Parquet read of the table fails instead of returning raw deltas.
        return f"{self.path}/changes"

    def add(self, changes: DataFrame, batch_id: int, *, clustered: bool = False) -> set:
        """Write a batch's changes, overwriting on replay, and return the affected partitions."""
        self.fold(changes.sparkSession, batch_id)
        delta_id = lit(batch_id).cast("long")
        delta_rows = changes.withColumns({"part": col(self.by), "delta": delta_id})
        return replace_partitions(
            delta_rows, self._root, "part", "delta", clustered=clustered
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current rows, merging base files and deltas."""
        if not self.precombined:
            return self.combine(self._rows(spark, [self._root]))
        merged_paths, unmerged_paths = [], []
        for name in storage.children(spark, self._root):
            if name.startswith("part="):
                folder = f"{self._root}/{name}"
                if paths := _single_write_paths(spark, folder):
                    merged_paths += paths
                else:
                    unmerged_paths.append(folder)
        return self.combine(self._rows(spark, unmerged_paths)).unionByName(
            self._rows(spark, merged_paths)
        )

    def stored(self, spark: SparkSession, partitions: Iterable) -> DataFrame:
        """Return the base and delta rows of the given partitions without merging them."""
        return self._rows(
            spark, list_partition_folders(spark, self._root, "part", partitions)
        )

    def added(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Return the changes written by ``batch_id``, which must be the latest batch."""
        return self._rows(spark, self._deltas_of(spark, batch_id))

    def fold(self, spark: SparkSession, batch_id: int) -> None:
        """Before adding a batch, compact partitions the previous one brought to the threshold."""
        finish_pending_merge(spark, self._root)
        if self._deltas_of(spark, batch_id):
            return
        updated_folders = (
            delta.rpartition("/")[0] for delta in self._deltas_of(spark, batch_id - 1)
        )
        to_compact = [
            folder.rpartition("=")[2]
            for folder in updated_folders
            if _needs_compaction(spark, folder)
        ]

        def build_compacted() -> DataFrame:
            return self.combine(self.stored(spark, to_compact)).withColumn(
                "part", col(self.by)
            )

        if to_compact:
            replace_partitions_once(
                spark,
                self._root,
                "part",
                to_compact,
                build_compacted,
                f"batch-{batch_id}",
            )

    def _deltas_of(self, spark: SparkSession, batch_id: int) -> list[str]:
        return storage.glob_paths(spark, f"{self._root}/part=*/delta={batch_id}")

    def _rows(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        rows = get_table_reader(spark, self._root).parquet(
            *folders, recursiveFileLookup=True
        )
        return rows.drop("part", "delta")


def _single_write_paths(spark: SparkSession, folder: str) -> list[str]:
    """Return a partition's paths if it has only base files or only one delta, otherwise ``[]``.

    Reading these paths instead of the folder avoids picking up a concurrently written delta.
    """
    names = storage.children(spark, folder)
    deltas = [name for name in names if name.startswith("delta=")]
    base = [name for name in names if name.endswith(".parquet")]
    return (
        [f"{folder}/{name}" for name in base + deltas]
        if len(deltas) + bool(base) == 1
        else []
    )


def _needs_compaction(spark: SparkSession, folder: str) -> bool:
    names = storage.children(spark, folder)
    delta_ids = sorted(int(name[6:]) for name in names if name.startswith("delta="))
    if not MIN_DELTAS <= len(delta_ids) < MAX_DELTAS:
        return len(delta_ids) >= MAX_DELTAS
    # Until the first compaction, treat the oldest delta as the base.
    base_names = [name for name in names if name.endswith(".parquet")] or [
        f"delta={delta_ids[0]}"
    ]
    base_size = sum(storage.size(spark, f"{folder}/{name}") for name in base_names)
    return storage.size(spark, folder) - base_size >= COMPACTION_RATIO * base_size
