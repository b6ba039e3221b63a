"""Tests for shared storage, partitioned tables and recovery from interrupted merges."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayside import storage
from quayside.sinks import merge
from quayside.sinks.tables import create_table, replace_partitions
from tests.samples import make_df, stored


@pytest.fixture
def table(spark, folders) -> str:
    df = make_df(spark, "total bigint, bucket int", [(10, 0), (20, 1), (30, 2)])
    replace_partitions(df, folders.output, "bucket")
    return folders.output


def add_one(rows: DataFrame) -> DataFrame:
    return rows.withColumn("total", col("total") + 1)


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (storage.work_folder(spark, "job") for _ in range(2))
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_work_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.work_folder(SimpleNamespace(conf={}, sparkContext=context), "job")


def test_scratch_space_deletes_only_its_tables_and_restores_config_on_exit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "work_folder", lambda _, name: str(tmp_path / name))
    original_setting = spark.conf.get(storage._SHUFFLE_CLEANUP_SETTING)
    with storage.ScratchSpace(spark, "job") as scratch:
        result_df = storage.materialize(scratch.table(spark.range(3), "step"), "result")
    assert [folder.name for folder in tmp_path.iterdir()] == ["result"]
    assert (
        result_df.count() == 3
        and spark.conf.get(storage._SHUFFLE_CLEANUP_SETTING) == original_setting
    )


def test_create_table_fails_if_table_exists(spark, table):
    with pytest.raises(AnalysisException, match="already exists"):
        create_table(spark.range(1), table)


def test_bucket_count_is_fixed_after_initialization(spark, folders):
    assert [
        merge.get_or_init_bucket_count(spark, folders.checkpoint, n) for n in (4, 9)
    ] == [4, 4]


def test_merge_is_idempotent_and_preserves_other_partitions(spark, table):
    for _ in range(2):
        merge.merge_partitions(spark, table, "bucket", [0, 1], add_one, "first")
    assert stored(spark, table, "total") == [(11,), (21,), (30,)]


def test_merge_can_delete_all_rows_in_partition(spark, table):
    merge.merge_partitions(
        spark, table, "bucket", [0, 1], lambda df: df.filter("total > 10"), "first"
    )
    assert stored(spark, table, "total") == [(20,), (30,)]


def test_interrupted_merge_resumes_without_reapplying_updates(
    spark, table, monkeypatch
):
    def fail_after_partial_write(
        rows: DataFrame, path: str, by: str, covering: list[str]
    ) -> None:
        replace_partitions(rows.filter("bucket = 0"), path, by, covering=covering)
        raise OSError("disk gone")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk gone"):
        patch.setattr(merge, "replace_partitions", fail_after_partial_write)
        merge.merge_partitions(spark, table, "bucket", [0, 1], add_one, "first")
    assert stored(spark, table, "total") == [(11,), (30,)]

    merge.merge_partitions(spark, table, "bucket", [0, 1], add_one, "first")
    assert stored(spark, table, "total") == [(11,), (21,), (30,)]
