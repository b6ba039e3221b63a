"""Plans for user behaviour analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.analytics import activity, journeys, sketches
from quayside.operators.codecs import AVRO, JSON
from quayside.plans.run import PlanRun, read_input
from quayside.sinks.tables import create_table, read_table


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users at each step of the ordered view, click, cart and purchase funnel."""
    return journeys.conversion_funnel(read_input(spark, data_dir, "landed_events"))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report same-user event type transitions within 30 minutes and the time between events."""
    return journeys.event_transitions(read_input(spark, data_dir, "landed_events"))


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase probability from each event type, with and without another type blocked."""
    return journeys.purchase_reach(read_input(spark, data_dir, "landed_events"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each weekly cohort of new users in subsequent weeks."""
    return activity.cohort_retention(read_input(spark, data_dir, "landed_events"))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day active users, and new users, for each day."""
    return activity.rolling_active_users(read_input(spark, data_dir, "landed_events"))


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by spend for each day."""
    return activity.top_spenders(read_input(spark, data_dir, "landed_events"))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches and use them to estimate daily, weekly and total distinct users."""
    run = PlanRun(spark, data_dir, "user-sketches")
    create_table(sketches.daily_user_sketches(run.table("landed_events")), run.output)
    return sketches.distinct_users(read_table(spark, run.output))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper quantiles of amounts per event type in the Avro topics."""
    return sketches.amount_quantiles(
        AVRO.events(read_input(spark, data_dir, "avro_messages"))
    )


def approx_user_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate user overlap between the Avro topics, the JSON topics and the landed history."""
    return sketches.user_overlap(
        {
            "avro": AVRO.events(read_input(spark, data_dir, "avro_messages")),
            "json": JSON.events(read_input(spark, data_dir, "json_messages")),
            "landed": read_input(spark, data_dir, "landed_events"),
        }
    )
