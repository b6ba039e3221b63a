"""Forecast a week of hourly message counts as a topic's baseline times hour and weekday factors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    floor,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    unix_millis,
    when,
    zeroifnull,
)

from quayside.functions.clock import DAY_MS, HOUR_MS, WEEK_MS, floor_to

# Pseudo-count of messages that shrinks each seasonal factor towards 1.
_PRIOR_MESSAGES = 20
_WEEKLY_DECAY = 0.8


def forecast_traffic(messages: DataFrame, cutoff_ms: int) -> DataFrame:
    """Return ``forecast`` and ``actual`` counts per topic and hour for the week from the cutoff.

    Factors are fitted by proportional scaling, as for a Poisson model, to all hours from a topic's
    first message to the cutoff, with older weeks downweighted. Each window has at most 168 rows.
    """
    if cutoff_ms % HOUR_MS:
        raise ValueError("the cutoff must be the start of an hour")

    def sum_over_topic(value: Column, *extra_keys: Column) -> Column:
        return F.sum(value).over(Window.partitionBy("topic", *extra_keys))

    hour, past, weight, forecast = map(
        col, ("hour_start", "past", "weight", "forecast")
    )
    fitted_df = _build_forecast_hours(messages, cutoff_ms).withColumn(
        "forecast", sum_over_topic(past) / sum_over_topic(weight)
    )
    for season in (pmod(hour, lit(DAY_MS)), floor_to(pmod(hour, lit(WEEK_MS)), DAY_MS)):
        observed, expected = (
            sum_over_topic(n, season) + _PRIOR_MESSAGES
            for n in (past, weight * forecast)
        )
        fitted_df = fitted_df.withColumn("forecast", forecast * observed / expected)
    return fitted_df.drop("past", "weight")


def _build_forecast_hours(messages: DataFrame, cutoff_ms: int) -> DataFrame:
    """Return each topic's forecast hours with their weighted ``past`` count and total ``weight``.

    Both cover the same hour in all earlier weeks, including empty ones, so the total weight is a
    geometric sum.
    """
    hour = floor_to(unix_millis("timestamp"), HOUR_MS)
    forecast_hour = cutoff_ms + pmod(hour - cutoff_ms, lit(WEEK_MS))
    decay_weight = when(
        hour < cutoff_ms, F.pow(_WEEKLY_DECAY, (forecast_hour - hour) / WEEK_MS - 1)
    )
    counts = struct(
        count_if(hour >= cutoff_ms).alias("actual"), F.sum(decay_weight).alias("past")
    )
    topics_df = (
        messages.filter(hour < cutoff_ms + WEEK_MS)
        .groupBy("topic", forecast_hour.alias("hour"))
        .agg(F.min(hour).alias("first_hour"), counts.alias("counts"))
        .groupBy("topic")
        .agg(
            F.min("first_hour").alias("first_hour"),
            map_from_entries(collect_list(struct("hour", "counts"))).alias("counts"),
        )
        .filter(col("first_hour") < cutoff_ms)
    )
    sequence_args = (
        lit(millis).cast("long")
        for millis in (cutoff_ms, cutoff_ms + WEEK_MS - 1, HOUR_MS)
    )
    hour_counts = col("counts")[col("hour_start")]
    history_weeks = floor((col("hour_start") - col("first_hour")) / WEEK_MS)
    return topics_df.withColumn("hour_start", explode(sequence(*sequence_args))).select(
        "topic",
        "hour_start",
        *(zeroifnull(hour_counts[name]).alias(name) for name in ("actual", "past")),
        ((1 - F.pow(_WEEKLY_DECAY, history_weeks)) / (1 - _WEEKLY_DECAY)).alias(
            "weight"
        ),
    )
