"""Input tables and output paths for a single run of a plan."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quayside.schemas import (
    BATCH_RANGE_SCHEMA,
    EVENT_SCHEMA,
    LANDED_SCHEMA,
    MESSAGE_SCHEMA,
    ORDER_SCHEMA,
)
from quayside.sinks.tables import read_table
from quayside.sources.backlog import Backlog
from quayside.sources.files import stream_parquet
from quayside.sources.topics import FolderSource
from quayside.storage import work_folder
from quayside.streaming.batches import drain

INPUT_SCHEMAS = {
    "json_messages": MESSAGE_SCHEMA,
    "avro_messages": MESSAGE_SCHEMA,
    "mixed_messages": MESSAGE_SCHEMA,
    "outbox_events": EVENT_SCHEMA,
    "landed_events": LANDED_SCHEMA,
    "batch_ranges": BATCH_RANGE_SCHEMA,
    "orders": ORDER_SCHEMA,
}


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


class PlanRun:
    """Run context with inputs in ``data_dir`` and a new output folder on shared storage."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._folder = work_folder(spark, name)

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    @property
    def output(self) -> str:
        return self.path("output")

    @property
    def rejects(self) -> str:
        return self.path("rejects")

    @property
    def checkpoint(self) -> str:
        return self.path("checkpoint")

    def table(self, name: str) -> DataFrame:
        return read_input(self._spark, self._data_dir, name)

    def messages(self, name: str, **settings) -> DataFrame | Backlog:
        """Read a message table as a stream, passing ``settings`` to :class:`FolderSource`."""
        source = FolderSource(input_path(self._data_dir, name), **settings)
        return source.read(self._spark, self.checkpoint)

    def stream(self, name: str) -> DataFrame:
        """Read any input table as a stream."""
        path = input_path(self._data_dir, name)
        return stream_parquet(self._spark, path, INPUT_SCHEMAS[name], partitioned=True)

    def finish(
        self, job: DataStreamWriter, read_fn: Callable = read_table
    ) -> DataFrame:
        """Run a streaming job on all available input, then read :attr:`output` with ``read_fn``."""
        drain(job)
        return read_fn(self._spark, self.output)
