"""Tests for physical plan properties that affect performance on large tables."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayside.operators.codecs import AVRO, JSON
from quayside.plans import audits, insights
from quayside.plans.run import read_input
from quayside.schemas import EVENT_SCHEMA
from quayside.sinks.tables import land_batch, read_table


def executed_plan(rows: DataFrame) -> str:
    """Execute ``rows`` and return the final physical plan, without repeating reused subtrees."""
    rows.collect()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        rows.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


def test_json_is_parsed_once_in_the_jvm_without_a_shuffle(spark, odd_dir):
    events_df = JSON.events(read_input(spark, odd_dir, "json_messages"))
    plan = executed_plan(events_df.filter("event = 'view' AND ts > 0"))
    assert plan.count("from_json(StructField(user") == 1
    assert not re.search("Python|Exchange", plan)


def test_avro_is_decoded_once_in_batches_without_a_shuffle(spark, odd_dir):
    events_df = AVRO.events(read_input(spark, odd_dir, "avro_messages"))
    plan = executed_plan(events_df.filter("event = 'view' AND ts > 0").select("amount"))
    assert re.findall(r"\w*Python\w*|Exchange", plan) == ["ArrowEvalPython"]
    assert "ReadSchema: struct<value:binary>" in plan


@pytest.mark.parametrize("wire", [JSON, AVRO], ids=lambda wire: wire.name)
def test_encoding_does_not_shuffle(spark, odd_dir, wire):
    events_df = read_input(spark, odd_dir, "outbox_events")
    assert "Exchange" not in executed_plan(wire.encode(events_df, EVENT_SCHEMA))


def test_batch_id_filter_prunes_partitions(spark, folders):
    for batch_id in range(2):
        land_batch(spark.range(3), batch_id, folders.output)
    plan = executed_plan(read_table(spark, folders.output).filter(col("batch_id") == 1))
    assert re.search(r"PartitionFilters: \[.*batch_id\S* = 1", plan)


@pytest.mark.parametrize(
    ("report", "tables"),
    [
        (audits.amount_drift, 2),
        (audits.landed_offset_gaps, 1),
    ],
)
def test_reports_scan_each_input_table_once(spark, odd_dir, report, tables):
    plan = executed_plan(report(spark, odd_dir))
    assert plan.count("FileScan") == tables
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)


def test_migration_parity_avoids_repeated_decoding_and_skew_prone_windows(
    spark, odd_dir
):
    plan = executed_plan(audits.migration_parity(spark, odd_dir))
    assert not re.search("_messages|Window|SinglePartition|Cartesian|NestedLoop", plan)


def test_top_spenders_uses_partial_window_group_limit(spark, odd_dir):
    plan = executed_plan(insights.top_spenders(spark, odd_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)
