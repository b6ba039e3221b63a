"""Test every plan that has an exact expected result against its reference SQL."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from quayside.plans import run
from quayside.plans.catalog import all_plans, expected_sql
from quayside.sinks import deltas
from quayside.sources.files import BATCH_BYTES_SETTING
from tests.compare import assert_matches_sql
from tests.odd_tables import odd_tables
from tests.samples import write_tables

PLANS = all_plans()
PLANS_WITH_EXPECTED_SQL = [name for name, plan in PLANS.items() if expected_sql(plan)]

# Streaming plans, mapped to the tables they read as streams.
STREAMING_INPUTS = {
    "archive_raw_messages": ["mixed_messages"],
    "avro_error_causes": ["avro_messages"],
    "incremental_daily_totals": ["landed_events"],
    "ingest_avro": ["avro_messages"],
    "ingest_dual_written": ["json_messages", "avro_messages"],
    "ingest_from_offsets": ["avro_messages"],
    "ingest_json": ["json_messages"],
    "ingest_mixed_formats": ["mixed_messages"],
    "ingest_validated": ["json_messages"],
    "quarantine_avro": ["avro_messages"],
    "quarantine_json": ["json_messages"],
    "route_by_event": ["avro_messages"],
    "stream_burst_alerts": ["avro_messages"],
    "stream_cart_outcomes": ["json_messages"],
    "stream_dedupe_resends": ["avro_messages"],
    "stream_enrich_purchases": ["avro_messages"],
    "stream_hourly_totals": ["json_messages"],
    "stream_sessions": ["json_messages"],
    "stream_sliding_revenue": ["avro_messages"],
    "stream_topic_health": ["avro_messages"],
    "stream_topic_silences": ["json_messages"],
    "transcode_avro_to_json": ["avro_messages"],
    "transcode_json_to_avro": ["json_messages"],
    "upsert_latest_per_key": ["avro_messages"],
    "upsert_user_totals": ["json_messages"],
}

# One plan for each multi-step batch write pattern.
MULTI_STEP_PLANS = [
    "incremental_daily_totals",
    "quarantine_avro",
    "stream_cart_outcomes",
    "stream_sessions",
    "upsert_latest_per_key",
    "upsert_user_totals",
]


@pytest.fixture
def resumable_file_by_file(tmp_path, monkeypatch, set_conf) -> None:
    """Make plans resume from their checkpoint when rerun and read one file per micro-batch."""
    monkeypatch.setattr(
        run, "work_folder", lambda spark, job: str(tmp_path / "work" / job)
    )
    set_conf(BATCH_BYTES_SETTING, "1")


@pytest.fixture
def folding_every_batch(monkeypatch) -> None:
    monkeypatch.setattr(deltas, "MAX_DELTAS", 1)


def assert_plan_matches_sql(spark, data_dir: str, name: str) -> None:
    result_df = PLANS[name](spark, data_dir)
    # The assignment of messages to micro-batches is not part of the expected result.
    ignored_columns = (
        ["batch_id"]
        if name in STREAMING_INPUTS and "batch_id" in result_df.columns
        else []
    )
    assert_matches_sql(
        result_df, expected_sql(PLANS[name]), data_dir, ignoring=ignored_columns
    )


@pytest.mark.parametrize("name", PLANS_WITH_EXPECTED_SQL)
def test_plan_matches_sql(spark, data_root, side_by_side):
    side_by_side(partial(assert_plan_matches_sql, spark, str(data_root / "sf0.001")))


@pytest.mark.parametrize(
    "name", [name for name in PLANS_WITH_EXPECTED_SQL if name not in STREAMING_INPUTS]
)
def test_plan_matches_sql_on_edge_cases(spark, odd_dir, side_by_side):
    side_by_side(partial(assert_plan_matches_sql, spark, odd_dir))


@pytest.mark.parametrize("name", PLANS_WITH_EXPECTED_SQL)
def test_plan_matches_sql_on_sparse_sample(spark, tmp_path, side_by_side):
    data_dir = write_tables(
        tmp_path, {table: rows[::20] for table, rows in odd_tables().items()}
    )
    side_by_side(partial(assert_plan_matches_sql, spark, data_dir))


@pytest.mark.parametrize("name", MULTI_STEP_PLANS)
@pytest.mark.usefixtures("resumable_file_by_file", "folding_every_batch")
def test_stream_recovers_from_crash_after_every_write(
    spark, tmp_path, monkeypatch, side_by_side
):
    original_write = DataFrameWriter.parquet
    crashed_writes = set()

    def write_and_crash_once(writer: DataFrameWriter, path: str, **options) -> None:
        original_write(writer, path, **options)
        write_key = path, spark.sparkContext.getLocalProperty("streaming.sql.batchId")
        if write_key not in crashed_writes:
            crashed_writes.add(write_key)
            raise OSError("staged crash")

    def check_with_retries(name: str) -> None:
        for _ in range(20):
            try:
                return assert_plan_matches_sql(spark, str(tmp_path), name)
            except StreamingQueryException as exc:
                assert "staged crash" in str(exc)
        pytest.fail("the job never got through")

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_crash_once)
    for half in range(2):
        write_tables(
            tmp_path, {table: rows[half::2] for table, rows in odd_tables().items()}
        )
    side_by_side(check_with_retries)


@pytest.mark.parametrize("name", PLANS)
def test_plan_runs_on_empty_tables(spark, tmp_path, side_by_side):
    data_dir = write_tables(tmp_path, dict.fromkeys(run.INPUT_SCHEMAS, ()))
    # Even with empty input, every source pair is compared and the generated stream runs for at least two seconds.
    expected_counts = {"approx_user_overlap": 3}

    def check_row_count(name: str) -> None:
        row_count = len(PLANS[name](spark, data_dir).collect())
        assert (
            row_count >= 80
            if name == "publish_generated_stream"
            else row_count == expected_counts.get(name, 0)
        )

    side_by_side(check_row_count)
