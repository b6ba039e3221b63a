"""Shared Spark session and table fixtures. ``TEST_DATA_DIR`` points to the sample tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quayside.session import build_session
from tests.odd_tables import odd_tables
from tests.samples import Folders, write_tables

# The tests run thousands of tiny jobs, which are faster with only the JVM's C1 JIT compiler.
_SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

_OUTCOMES_KEY = pytest.StashKey[dict]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a Spark session in a non-UTC time zone to expose time zone dependencies."""
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _SHORT_JOB_JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small input tables of edge-case rows and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables())


@pytest.fixture
def folders(tmp_path: Path) -> Folders:
    return Folders(*(str(tmp_path / name) for name in Folders._fields))


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def every_batch_twice(monkeypatch: pytest.MonkeyPatch) -> None:
    """Write each micro-batch twice to simulate a replay after a crash just before the commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_replay(
        writer: DataStreamWriter, write_batch: Callable
    ) -> DataStreamWriter:
        def write_twice(batch: DataFrame, batch_id: int) -> None:
            write_batch(batch, batch_id)
            write_batch(batch, batch_id)

        return original_foreach_batch(writer, write_twice)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_replay)


@pytest.fixture
def side_by_side(
    request: pytest.FixtureRequest, name: str
) -> Callable[[Callable], None]:
    """Run ``check(name)`` concurrently for the cases of a test parametrized by ``name``.

    Small jobs leave most cores idle, so the first case runs the checks for all selected cases in a
    thread pool. Each case then reports the result of its own check.
    """
    test_function = request.function
    futures_by_test = request.session.stash.setdefault(_OUTCOMES_KEY, {})

    def run_check(check: Callable[[str], None]) -> None:
        if test_function not in futures_by_test:
            cases = (
                item for item in request.session.items if item.function is test_function
            )
            case_names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(min(os.cpu_count(), 6)) as pool:
                futures_by_test[test_function] = {
                    case_name: pool.submit(check, case_name) for case_name in case_names
                }
        futures_by_test[test_function][name].result()

    return run_check
