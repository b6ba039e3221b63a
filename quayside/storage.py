"""Helpers for directories and small marker files on any file system accessible to the cluster."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SNAPSHOT_COLUMNS_FILE = "_columns"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"
_MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def work_folder(spark: SparkSession, name: str) -> str:
    """Return a new path under the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session without that setting falls back on a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quayside-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back to avoid recomputation."""
    path = work_folder(rows.sparkSession, name)
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchSpace:
    """Holds a job's intermediate tables in a new shared directory that is deleted on exit.

    Data that must outlive the context has to be written elsewhere, e.g. with :func:`materialize`.
    Inside the context, Spark deletes each step's shuffle files as soon as the step finishes.
    """

    _lock = threading.Lock()
    _earlier_settings: dict[SparkSession, list[str]] = {}

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._folder = work_folder(spark, name)

    def __enter__(self) -> ScratchSpace:
        with self._lock:
            previous_values = self._earlier_settings.setdefault(self._spark, [])
            previous_values.append(self._spark.conf.get(_SHUFFLE_CLEANUP_SETTING))
            self._spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        return self

    def __exit__(self, *_) -> None:
        with self._lock:
            self._spark.conf.set(
                _SHUFFLE_CLEANUP_SETTING, self._earlier_settings[self._spark].pop()
            )
        fs, hadoop_path = _get_fs_and_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def table(self, rows: DataFrame, name: str) -> DataFrame:
        """Write ``rows`` and read them back to truncate their lineage."""
        path = f"{self._folder}/{name}-{uuid.uuid4().hex[:12]}"
        rows.write.option("parquet.compression.codec.zstd.level", 1).parquet(
            path, compression="zstd"
        )
        return self._spark.read.schema(rows.schema).parquet(path)

    def bucketed_table(
        self, rows: DataFrame, name: str, by: str, buckets: int
    ) -> DataFrame:
        """Like :meth:`table`, but bucketed so that grouping on column ``by`` needs no shuffle.

        Each task writes one file per bucket, so it should hold only a few values of ``by``.
        """
        table_name = f"quayside_{name}_{uuid.uuid4().hex[:12]}"
        buckets = min(buckets, int(self._spark.conf.get(_MAX_BUCKETS_SETTING)))
        writer = rows.write.option("parquet.compression.codec.zstd.level", 1).bucketBy(
            buckets, by
        )
        writer.saveAsTable(
            table_name,
            "parquet",
            path=f"{self._folder}/{table_name}",
            compression="zstd",
        )
        # Spark reads bucketing metadata only from the catalog; the entry can be dropped once loaded.
        try:
            return self._spark.table(table_name)
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def unsorted_writes(spark: SparkSession, files: int) -> Iterator[None]:
    """Allow each task up to ``files`` concurrent file writers before it falls back to sorting."""
    previous_value = spark.conf.get(_MAX_FILE_WRITERS_SETTING)
    spark.conf.set(_MAX_FILE_WRITERS_SETTING, files)
    try:
        yield
    finally:
        spark.conf.set(_MAX_FILE_WRITERS_SETTING, previous_value)


def get_or_create_snapshot(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the snapshot at ``path``, building and writing it first if no complete one exists."""
    if not has_snapshot(spark, path):
        df = build()
        df.write.parquet(path, mode="overwrite")
        create_text(spark, f"{path}/{_SNAPSHOT_COLUMNS_FILE}", df.schema.toDDL())
    return spark.read.schema(
        read_text(spark, f"{path}/{_SNAPSHOT_COLUMNS_FILE}")
    ).parquet(path)


def has_snapshot(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/{_SNAPSHOT_COLUMNS_FILE}")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    return [statuses[index].getPath().getName() for index in range(len(statuses))]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return [statuses[index].getPath().toString() for index in range(len(statuses))]


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or ``None`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically, so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def get_or_create_text(spark: SparkSession, path: str, text: str) -> str:
    """Return the contents of a small file, creating it with ``text`` if it does not exist."""
    existing_text = read_text(spark, path)
    if existing_text is None:
        create_text(spark, path, text)
    return text if existing_text is None else existing_text


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, failing if the destination already exists."""
    fs, source = _get_fs_and_path(spark, path)
    _, target = _get_fs_and_path(spark, new_path)
    if fs.exists(target):
        raise FileExistsError(new_path)
    if not fs.rename(source, target):
        raise OSError(f"could not rename {path} to {new_path}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
