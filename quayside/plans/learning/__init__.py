"""Plans that fit models to historical data. Those with a ``cutoff`` also return holdout actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.clock import epoch_millis
from quayside.models import anomalies, next_event, propensity, segments, traffic
from quayside.plans.run import PlanRun, read_input

HISTORY_CUTOFF = "2025-02-24"
TRAFFIC_CUTOFF = "2025-03-24"


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users with at least ten events into four segments by event type distribution."""
    run = PlanRun(spark, data_dir, "segments")
    return segments.segment_users(run.table("landed_events"), run.path("centres"))


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: str = HISTORY_CUTOFF
) -> DataFrame:
    """Predict each user's purchase probability for the week starting at the cutoff."""
    run = PlanRun(spark, data_dir, "propensity")
    landed = run.table("landed_events")
    return propensity.score_purchase_propensity(
        landed, epoch_millis(cutoff), run.path("model")
    )


def next_event_prediction(
    spark: SparkSession, data_dir: str, cutoff: str = HISTORY_CUTOFF
) -> DataFrame:
    """Return the predicted and actual next event type for events at or after the cutoff."""
    run = PlanRun(spark, data_dir, "next-event")
    landed = run.table("landed_events")
    return next_event.predict_next_events(
        landed, epoch_millis(cutoff), run.path("model")
    )


def traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = TRAFFIC_CUTOFF
) -> DataFrame:
    """Forecast hourly message counts per JSON topic for the week starting at the cutoff."""
    messages = read_input(spark, data_dir, "json_messages")
    return traffic.forecast_traffic(messages, epoch_millis(cutoff))


def abnormal_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by how anomalous their event rate, event type distribution and amounts are."""
    return anomalies.rank_abnormal_users(read_input(spark, data_dir, "landed_events"))
