"""Approximate aggregations using mergeable sketches, which shuffle kilobytes at any input size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from quayside.functions.clock import timestamp_to_utc_date, week_start
from quayside.functions.events import finite_amount, has_known_label

QUANTILE_PERCENTS = (25, 50, 75, 95, 99)

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15
_QUANTILE_ACCURACY = 10_000


def daily_user_sketches(landed: DataFrame) -> DataFrame:
    """Build a bounded-size HyperLogLog sketch of users for each UTC date of ``kafka_ts``."""
    identified_df = landed.filter(col("user").isNotNull())
    return identified_df.groupBy(timestamp_to_utc_date("kafka_ts").alias("day")).agg(
        _user_sketch()
    )


def distinct_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall distinct users by merging daily sketches."""
    day = col("day")
    grains = {"day": day, "week": week_start(day), "all": lit(None).cast("date")}
    periods = (
        struct(lit(grain).alias("grain"), start.alias("start"))
        for grain, start in grains.items()
    )
    return (
        daily_sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "start")
        .agg(
            coalesce("start", F.min(day)).alias("period_start"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("users"),
        )
        .drop("start")
    )


def user_overlap(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the distinct users in the union and intersection of each pair of sources."""
    user_dfs = (
        events.filter(col("user").isNotNull()).select(lit(name).alias("source"), "user")
        for name, events in sources.items()
    )
    sketches_df = (
        reduce(DataFrame.union, user_dfs).groupBy("source").agg(_user_sketch())
    )

    def estimate(*source_names: str) -> Column:
        source_sketch = when(col("source").isin(*source_names), col("sketch"))
        return hll_sketch_estimate(hll_union_agg(source_sketch))

    def compare_sources(a: str, b: str) -> Column:
        overlap = least(
            estimate(a) + estimate(b) - estimate(a, b),
            estimate(a),
            estimate(b),
            estimate(a, b),
        )
        return struct(
            lit(a).alias("source_a"),
            lit(b).alias("source_b"),
            estimate(a, b).alias("either_users"),
            greatest(overlap, lit(0)).alias("both_users"),
        )

    pairs = array(*(compare_sources(a, b) for a, b in combinations(sorted(sources), 2)))
    return sketches_df.agg(pairs.alias("pairs")).select(inline("pairs"))


def amount_quantiles(
    events: DataFrame, percents: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Estimate quantiles of finite amounts per known event type, within 0.01% rank error."""
    probabilities = [percent / 100 for percent in percents]
    event_stats_df = (
        events.filter(has_known_label() & finite_amount().isNotNull())
        .groupBy("event")
        .agg(
            count("*").alias("amounts"),
            percentile_approx("amount", probabilities, _QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
    )
    quantiles = arrays_zip(lit(list(percents)).alias("percent"), "estimate")
    return event_stats_df.select("event", "amounts", inline(quantiles)).select(
        "event", "percent", "amounts", "estimate"
    )


def _user_sketch() -> Column:
    # Hash first because the sketch ignores empty strings, which are valid user ids.
    return hll_sketch_agg(xxhash64("user"), _HLL_LG_CONFIG_K).alias("sketch")
