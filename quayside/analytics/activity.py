"""User activity, retention and spending metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from quayside.functions.clock import millis_to_utc_date, week_start
from quayside.functions.events import amount_in_cents, is_purchase
from quayside.operators.history import get_user_activity


def event_totals(events: DataFrame) -> DataFrame:
    """Return the row count, total amount in cents and distinct user count per event type."""
    return events.groupBy("event").agg(
        count("*").alias("events"),
        zeroifnull(F.sum(amount_in_cents())).alias("cents"),
        count_distinct("user").alias("users"),
    )


def cohort_retention(landed: DataFrame) -> DataFrame:
    """Compute weekly retention rates, with users assigned to cohorts by first active week."""
    week = week_start(millis_to_utc_date(col("ts")))
    user_weeks_df = (
        get_user_activity(landed).select("user", week.alias("week")).distinct()
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        user_weeks_df.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user"))
        )
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .select("cohort_week", "weeks_later", "cohort_users", "active_users")
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def rolling_active_users(
    landed: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return exact rolling distinct user counts and new user counts for each day with activity.

    Each user is counted once per window, via their most recent active day. User-days are
    pre-aggregated by the gap to the next active day, so only those few counts are exploded by date.
    """
    day = millis_to_utc_date(col("ts")).alias("day")
    user_window = Window.partitionBy("user").orderBy("day")
    gap_days = least(
        datediff(lead("day").over(user_window), "day"), lit(max(window_days))
    )
    counts_df = (
        get_user_activity(landed)
        .select("user", day)
        .distinct()
        .select(
            "day",
            gap_days.alias("stays"),
            lag("day").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("day", "stays", "is_new")
        .count()
    )

    def count_users_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    age = col("age")
    return (
        counts_df.withColumn("age", explode(sequence(lit(0), col("stays") - 1)))
        .groupBy(date_add("day", age).alias("day"))
        .agg(
            *(
                count_users_if(age < days).alias(f"users_{days}d")
                for days in window_days
            ),
            count_users_if(col("is_new") & (age == 0)).alias("new_users"),
            bool_or(age == 0).alias("has_activity"),
        )
        .filter("has_activity")
        .drop("has_activity")
    )


def top_spenders(landed: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N users by daily spend. Each task shuffles only its local top N per day."""
    spend_window = Window.partitionBy("day").orderBy(desc("cents"), "user")
    return (
        get_user_activity(landed, "event", "amount")
        .filter(is_purchase() & amount_in_cents().isNotNull())
        .groupBy(millis_to_utc_date(col("ts")).alias("day"), "user")
        .agg(count("*").alias("purchases"), F.sum(amount_in_cents()).alias("cents"))
        .withColumn("place", row_number().over(spend_window))
        .filter(col("place") <= top_n)
        .select("day", "place", "user", "purchases", "cents")
    )
