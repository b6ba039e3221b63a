"""Helpers for writing micro-batches with ``foreachBatch`` and running streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from quayside.sinks.ownership import claim_table
from quayside.sinks.tables import declare_landing_table, land_batch
from quayside.sources.backlog import Backlog


def foreach_batch(
    rows: DataFrame | Backlog,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    *tables: str,
) -> DataStreamWriter:
    """Claim ``tables`` and build a job that calls ``write_batch`` with each micro-batch and its ID.

    An uncommitted batch is replayed with the same ID, so ``write_batch`` must be idempotent.
    Spark does not prune columns inside ``write_batch``; select the ones it needs beforehand.
    """
    if isinstance(rows, Backlog):
        return foreach_batch(
            rows.ticks, lambda _, n: write_batch(rows.batch(n), n), checkpoint, *tables
        )
    for path in tables:
        claim_table(rows.sparkSession, path, checkpoint)
    writer = rows.writeStream.outputMode("append").option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(write_batch)


def batch_template(rows: DataFrame | Backlog) -> DataFrame:
    """Return a DataFrame with the same schema as each micro-batch."""
    return rows.template if isinstance(rows, Backlog) else rows


def land_stream(
    rows: DataFrame, output: str, checkpoint: str, *partition_cols: str
) -> DataStreamWriter:
    """Build a job that writes ``rows`` as is, partitioned by ``partition_cols``, then ``batch_id``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, batch_id, output, *partition_cols)

    job = foreach_batch(rows, write_batch, checkpoint, output)
    declare_landing_table(rows, output)
    return job


def drain(job: DataStreamWriter) -> None:
    """Run a job until it has processed all currently available data."""
    query = job.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_until(jobs: Iterable[DataStreamWriter], is_done: Callable[[], bool]) -> None:
    """Run streaming jobs concurrently until ``is_done()`` is true or one terminates or fails."""
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(job.start())
            stack.callback(queries[-1].stop)
        while not (is_done() or any(query.awaitTermination(0.1) for query in queries)):
            continue
