"""Test the skew-handling operators against plain Python reference implementations."""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, groupby
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    shiftright,
    spark_partition_id,
    unix_millis,
)

from quayside.functions.clock import (
    millis_to_utc_date,
    epoch_millis,
    floor_to,
    week_start,
)
from quayside.operators.components import connected_components
from quayside.operators.envelope import add_batch_metadata
from quayside.operators.history import get_session_steps
from quayside.operators.offsets import (
    count_offsets_below,
    find_offset_gaps,
    build_offset_bitmaps,
)
from quayside.operators.ordered import (
    with_lag_and_lead,
    with_running_max,
    with_running_sum,
)
from quayside.operators.periods import merge_intervals
from quayside.operators.skew import fits_broadcast, hot_shares, lookup_join
from tests.compare import assert_same_rows
from tests.samples import (
    MIDNIGHT_MS,
    Event,
    make_df,
    make_landed_df,
    millis_to_datetime,
)

POSITION_SCHEMA = "topic string, partition int, offset bigint"
OFFSETS = sorted(
    {*range(60, 200), *Random(2).sample(range(65_400, 65_700), 150), 2**40, 2**40 + 2}
)


@pytest.fixture(scope="module")
def series() -> list[list[tuple]]:
    """Return sorted (key, place, number) rows for each of three keys with skewed row counts."""
    rng = Random(1)
    return [
        [
            (key, position, rng.randint(-9, 9))
            for position in sorted(rng.sample(range(-300, 300), n))
        ]
        for key, n in (("hot", 400), ("few", 12), ("one", 1))
    ]


def make_block_kwargs(spark, series) -> dict:
    df = make_df(spark, "key string, place bigint, number bigint", sum(series, []))
    return {
        "rows": df,
        "keys": ["key"],
        "order": ["place"],
        "block": shiftright("place", 3),
    }


def test_lag_and_lead_cross_block_boundaries(spark, series):
    expected = []
    for rows in series:
        values = [None, *map(itemgetter(2), rows), None]
        expected += [
            (*row, *lag_and_lead)
            for row, *lag_and_lead in zip(rows, values, values[2:])
        ]
    actual_df = with_lag_and_lead(
        value=col("number"), **make_block_kwargs(spark, series)
    )
    assert_same_rows(actual_df.collect(), expected)


@pytest.mark.parametrize(
    ("operator", "step"), [(with_running_sum, None), (with_running_max, max)]
)
def test_running_aggregates_carry_over_from_earlier_blocks(
    spark, series, operator, step
):
    expected = []
    for rows in series:
        running_values = list(accumulate(map(itemgetter(2), rows), step))
        expected += [
            (*row, value, running_values[-1])
            for row, value in zip(rows, running_values)
        ]
    assert_same_rows(
        operator(so_far="number", **make_block_kwargs(spark, series)).collect(),
        expected,
    )


def test_identical_timestamps_are_ordered_by_offset(spark):
    landed_df = make_landed_df(spark, [Event(event=str(i)) for i in range(100)])
    sparse_df = landed_df.withColumn("offset", col("offset") * 10_000)
    steps = (
        get_session_steps(sparse_df, lit(True))
        .orderBy("offset")
        .select("next.event")
        .collect()
    )
    assert [step.event for step in steps] == [*map(str, range(1, 100)), None]


def test_offset_gaps_span_bitmap_words_and_blocks(spark):
    df = make_df(
        spark, POSITION_SCHEMA, [("shop", 0, n) for n in OFFSETS * 2] + [("shop", 1, 5)]
    )
    gaps = [
        ("shop", 0, a + 1, b - 1, b - a - 1)
        for a, b in zip(OFFSETS, OFFSETS[1:])
        if b > a + 1
    ]
    assert_same_rows(find_offset_gaps(df).collect(), gaps)


def test_counts_offsets_below_any_upper_bound(spark):
    bounds = [
        0,
        60,
        61,
        63,
        64,
        128,
        199,
        200,
        65_535,
        65_536,
        65_600,
        2**40 + 1,
        2**50,
    ]
    offsets_df, bounds_df = (
        make_df(spark, POSITION_SCHEMA, [("t", 0, n) for n in ns])
        for ns in (OFFSETS, bounds)
    )
    actual_df = count_offsets_below(
        bounds_df, "offset", build_offset_bitmaps(offsets_df, below=lit(True))
    )
    expected = [
        ("t", 0, bound, sum(offset < bound for offset in OFFSETS)) for bound in bounds
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_merge_intervals_treats_max_gap_as_inclusive(spark):
    rng, max_gap = Random(3), 10
    starts = [(rng.choice("ab"), rng.randrange(-1500, 1500)) for _ in range(300)]
    intervals = sorted(
        (key, ts, ts + rng.choice([0, 0, 4, 45]), 1) for key, ts in starts
    )

    expected = []
    for key, start, end, count in intervals:
        if expected and expected[-1][0] == key and start - expected[-1][2] <= max_gap:
            _, start, prev_end, prev_count = expected.pop()
            end = max(end, prev_end)
            count = count + prev_count
        expected.append((key, start, end, count))

    df = make_df(
        spark, "key string, start_ts bigint, end_ts bigint, n bigint", intervals
    )
    assert_same_rows(merge_intervals(df, "key", max_gap, "n").collect(), expected)


def test_connected_components_resolve_long_paths_within_each_scope(spark):
    nodes = Random(4).sample(range(60), 60)
    paths = [("a", nodes[:40]), ("a", nodes[40:]), ("b", nodes[35:45])]
    edges = [
        (scope, max(pair), min(pair))
        for scope, path in paths
        for pair in zip(path, path[1:])
    ]
    expected = [
        (scope, node, min(path)) for scope, path in paths for node in sorted(path)[1:]
    ]

    edges_df = make_df(spark, "scope string, node bigint, parent bigint", edges)
    assert_same_rows(connected_components(edges_df, "scope").collect(), expected)


def test_fits_broadcast_respects_byte_limit(spark):
    df = make_df(spark, "name string", [("x" * 1000,), (None,)])
    assert fits_broadcast(df, 2000)
    assert not fits_broadcast(df, 1000)


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys = [7] * 400 + list(range(800)) + [None]
    names = {key: f"name {key}" for key in range(1, 800, 2)}
    df = make_df(spark, "id bigint, key bigint", enumerate(keys))
    lookup_df = make_df(spark, "key bigint, name string", names.items())

    assert hot_shares(df, col("key")) == {7: 401 / len(keys)}
    joined_df = lookup_join(df, lookup_df, ["key"], max_bytes=0).select(
        "id", "name", spark_partition_id()
    )
    actual = joined_df.collect()
    assert_same_rows([row[:2] for row in actual], enumerate(map(names.get, keys)))
    assert (
        max(
            len(list(partition_rows))
            for _, partition_rows in groupby(actual, itemgetter(2))
        )
        < 400
    )


def test_lookup_join_detects_hot_keys_from_counts_without_sampling(
    spark, set_conf, monkeypatch
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    monkeypatch.delattr("quayside.operators.skew.hot_shares")
    df = spark.range(9000).withColumn("key", greatest(col("id") - 6000, lit(0)))
    joined_df = lookup_join(
        df, df.groupBy("key").count(), ["key"], max_bytes=0, counts="count"
    )
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(F.count("count"))
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 2000


def test_salting_distributes_identical_rows_across_partitions(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = spark.range(0, 3200, 1, 32).select(shiftright("id", 20).alias("id"))
    joined_df = lookup_join(
        duplicates_df,
        spark.range(5).withColumn("known", lit(True)),
        ["id"],
        max_bytes=0,
    )
    partition_sizes = Counter(joined_df.select("known", spark_partition_id()).collect())
    assert (
        sum(size for (matched, _), size in partition_sizes.items() if matched) == 3200
    )
    assert max(partition_sizes.values()) < 3200 / 3


def test_days_weeks_and_time_buckets_round_down_in_utc(spark):
    timestamps_df = make_df(
        spark, "millis bigint", [(MIDNIGHT_MS - 1,), (MIDNIGHT_MS,), (-1,)]
    )
    day = millis_to_utc_date(col("millis"))
    actual = timestamps_df.select(
        day, week_start(day), floor_to(col("millis"), 1000)
    ).collect()
    assert [(str(day), str(monday), bucket) for day, monday, bucket in actual] == [
        ("2025-03-09", "2025-03-03", MIDNIGHT_MS - 1000),
        ("2025-03-10", "2025-03-10", MIDNIGHT_MS),
        ("1969-12-31", "1969-12-29", -1000),
    ]
    assert epoch_millis("2025-03-10T01:00+01:00") == MIDNIGHT_MS == 1741564800000


def test_batch_metadata_uses_given_timestamp(spark):
    batch_df = add_batch_metadata(
        spark.range(1), 2**31, now=millis_to_datetime(MIDNIGHT_MS)
    )
    assert batch_df.select(unix_millis("ingest_ts"), "batch_id").first() == (
        MIDNIGHT_MS,
        2**31,
    )
