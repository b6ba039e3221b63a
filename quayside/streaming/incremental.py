"""Three strategies for incrementally updating a Parquet table from a stream with unbounded lateness.

A watermark would drop late rows, and without one Spark's state store would grow indefinitely, so
state is stored in partitioned Parquet. Small aggregates are merged in place, large tables append a
delta per batch, and results that cannot be merged are recomputed for the keys in each batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    explode,
    lit,
    max_by,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from quayside.functions.clock import DAY_MS, millis_to_utc_date
from quayside.operators.skew import broadcast_if_small, hot_shares
from quayside.sinks.deltas import DeltaTable
from quayside.sinks.merge import merge_partitions, partition_values
from quayside.sinks.tables import read_partitions, replace_partitions
from quayside.storage import cached
from quayside.streaming.batches import foreach_batch

Transform = Callable[[DataFrame], DataFrame]

# Pre-aggregate the whole batch if it averages more than this many rows per key and slot.
_DUPLICATION_THRESHOLD = 1.1


def merge_stream(
    rows: DataFrame,
    combine: Transform,
    output: str,
    checkpoint: str,
    *,
    by: str,
    summarise: Callable[[DataFrame, int], DataFrame] | None = None,
    present: Transform | None = None,
) -> DataStreamWriter:
    """Merge each micro-batch into a small table partitioned ``by`` a column that ``combine`` returns.

    ``combine`` must accept its own output. It also aggregates each batch before the merge, unless
    ``summarise`` is given. With ``present``, the merged state is stored under the checkpoint, and
    ``present`` transforms each updated partition into the output.
    """
    state_path = output if present is None else f"{checkpoint}/merged"

    def merge_changes(changes: DataFrame, batch_id: int) -> set:
        if batch_id == 0:
            return replace_partitions(changes, state_path, by)
        with cached(changes):
            partitions = partition_values(changes, by)
            merge_partitions(
                changes.sparkSession,
                state_path,
                by,
                partitions,
                lambda existing: combine(
                    existing.unionByName(changes, allowMissingColumns=True)
                ),
                merge_id=f"batch-{batch_id}",
            )
        return partitions

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partitions = merge_changes(
            summarise(batch, batch_id) if summarise else combine(batch), batch_id
        )
        if present is not None:
            merged = read_partitions(batch.sparkSession, state_path, by, partitions)
            replace_partitions(present(merged), output, by, covering=partitions)

    return foreach_batch(rows, write_batch, checkpoint, output)


def append_stream_deltas(
    rows: DataFrame, table: DeltaTable, checkpoint: str
) -> DataStreamWriter:
    """Aggregate each micro-batch with ``table.combine`` and append it to a large table as a delta."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(table.combine(batch), batch_id)

    return foreach_batch(rows, write_batch, checkpoint, table.path)


@dataclass(frozen=True)
class KeyLog:
    """A log of summaries by ``keys`` and time ``slot``, used to look up history for a batch's keys.

    A slot is the start of a window of ``slot_ms`` milliseconds. The result for a key and slot may
    depend on that key's rows in the preceding ``back`` slots and the following ``ahead`` slots.

    Rows that arrive roughly in time order and rarely share a key and slot do not benefit from a
    shuffle. With ``condense`` they are logged as is, and on lookup ``condense`` pre-aggregates only
    the rows that can accumulate per key and slot. Its output rows have no ``log_batch``.
    """

    path: str
    keys: Sequence[str]
    slot_ms: int
    back: int = 0
    ahead: int = 0
    condense: Transform | None = None

    @property
    def _table(self) -> DeltaTable:
        return DeltaTable(self.path, "day")

    def recall(self, summary: DataFrame, batch_id: int) -> DataFrame:
        """Log a summary and return it with its keys' history in range, tagged with ``log_batch``."""
        metadata_cols = {
            "day": millis_to_utc_date(col("slot")),
            "log_batch": lit(batch_id).cast("long"),
        }
        skip_shuffle = self.condense is not None
        batch_days = self._table.add(
            summary.withColumns(metadata_cols), batch_id, clustered=skip_shuffle
        )
        slot_margin = self.back + self.ahead
        day_margin = -(-slot_margin * self.slot_ms // DAY_MS)
        days = {
            day + timedelta(shift)
            for day in batch_days
            for shift in range(-day_margin, day_margin + 1)
        }
        history = self._near(
            self._table.stored(summary.sparkSession, days),
            batch_id,
            slot_margin,
            slot_margin,
        )
        return self._condensed(history, batch_id) if skip_shuffle else history

    def affected(self, results: DataFrame, batch_id: int) -> DataFrame:
        """Filter to the results the batch may have changed; only their input was fully loaded."""
        return self._near(results, batch_id, self.ahead, self.back)

    def _condensed(self, history: DataFrame, batch_id: int) -> DataFrame:
        """Pre-aggregate earlier rows and the batch's hot keys (all its keys if duplication is high)."""
        batch = self._table.added(history.sparkSession, batch_id)
        key_hash = xxhash64(*self.keys)
        distinct_groups = approx_count_distinct(xxhash64(key_hash, "slot"), rsd=0.03)
        row_count, group_count = batch.agg(count("*"), distinct_groups).first()
        should_aggregate = (
            lit(True)
            if row_count > _DUPLICATION_THRESHOLD * group_count
            else key_hash.isin(list(hot_shares(batch, key_hash)))
        )
        previous_rows = history.filter(col("log_batch") != batch_id)
        aggregated = self.condense(
            previous_rows.unionByName(batch.filter(should_aggregate))
        )
        return batch.filter(~should_aggregate).unionByName(
            aggregated, allowMissingColumns=True
        )

    def _near(
        self, rows: DataFrame, batch_id: int, slots_before: int, slots_after: int
    ) -> DataFrame:
        def build_join_key(shift: int) -> Column:
            return xxhash64(*self.keys, col("slot") + shift * self.slot_ms)

        if batch_id == 0:
            return rows
        join_keys = explode(
            array(*map(build_join_key, range(-slots_before, slots_after + 1)))
        ).alias("_cell")
        batch_keys = self._table.added(rows.sparkSession, batch_id).select(join_keys)
        return rows.join(
            broadcast_if_small(batch_keys), build_join_key(0) == col("_cell"), "semi"
        )


def versioned_table(path: str, *key_cols: str, precombined: bool = False) -> DeltaTable:
    """Return a table partitioned by ``day`` that keeps the highest ``version`` of each key.

    Set ``precombined`` if ``key_cols`` determine the day and keys are unique within each batch.
    """

    def get_latest_versions(rows: DataFrame) -> DataFrame:
        latest = max_by(
            struct(*(name for name in rows.columns if name not in key_cols)), "version"
        )
        return (
            rows.groupBy(*key_cols)
            .agg(latest.alias("_row"))
            .select("*", "_row.*")
            .select(*rows.columns)
        )

    return DeltaTable(path, "day", get_latest_versions, precombined)


def recompute_stream(
    rows: DataFrame,
    summarise: Transform,
    finalize: Transform,
    log: KeyLog,
    table: DeltaTable,
    checkpoint: str,
) -> DataStreamWriter:
    """Log a summary of each micro-batch and recompute the affected keys and slots with ``finalize``.

    Both transforms must return the log's keys and ``slot``. Results go to a :func:`versioned_table`.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        results = log.affected(
            finalize(log.recall(summarise(batch), batch_id)), batch_id
        )
        metadata_cols = {
            "day": millis_to_utc_date(col("slot")),
            "version": lit(batch_id).cast("long"),
        }
        table.add(results.withColumns(metadata_cols), batch_id)

    return foreach_batch(rows, write_batch, checkpoint, table.path)
