"""Segment users by their event type distribution using k-means."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, lit

from quayside.functions.events import has_known_label
from quayside.operators.history import deduplicate_messages
from quayside.schemas import EVENT_LABELS
from quayside.sinks.tables import create_table
from quayside.storage import cached, materialize

SHARE_COLUMNS = tuple(f"{label}_share" for label in EVENT_LABELS)

_USERS_PER_TASK = 20_000


def compute_event_shares(landed: DataFrame, min_events: int) -> DataFrame:
    """Return each known label's share per user, for users with at least ``min_events`` events."""
    shares = (count_if(col("event") == label) / count("*") for label in EVENT_LABELS)
    return (
        deduplicate_messages(landed, "user", "event")
        .filter(col("user").isNotNull() & has_known_label())
        .groupBy("user")
        .agg(
            count("*").alias("events"),
            *(s.alias(name) for s, name in zip(shares, SHARE_COLUMNS)),
        )
        .filter(col("events") >= min_events)
    )


def segment_users(
    landed: DataFrame,
    centroids_path: str,
    *,
    segments: int = 4,
    min_events: int = 10,
    starts: int = 8,
) -> DataFrame:
    """Assign each user a ``segment`` and write segment sizes and centroids to ``centroids_path``.

    K-means can converge to a poor local optimum, so the best of ``starts`` seeded runs is used.
    """
    shares_df = materialize(compute_event_shares(landed, min_events), "event-mix")
    model = _fit_best_model(shares_df, segments, starts)
    if model is None:
        segmented_df = shares_df.withColumn("segment", lit(0))
    else:
        segmented_df = model.transform(_with_features(shares_df)).drop("features")
    means = (avg(name).alias(name) for name in SHARE_COLUMNS)
    create_table(
        segmented_df.groupBy("segment").agg(count("*").alias("users"), *means),
        centroids_path,
    )
    return segmented_df


def _with_features(rows: DataFrame) -> DataFrame:
    return rows.withColumn("features", array_to_vector(array(*SHARE_COLUMNS)))


def _fit_best_model(
    shares_df: DataFrame, segments: int, starts: int
) -> KMeansModel | None:
    points_df = shares_df.groupBy(*SHARE_COLUMNS).count()
    num_points = points_df.count()
    if num_points < 2:
        return None
    # Fitting fails unless initialization finds k centroids, and each step may find only one.
    k = min(segments, num_points)
    params = {
        "k": k,
        "initSteps": k - 1,
        "weightCol": "count",
        "predictionCol": "segment",
    }
    # Initial centroids are sampled by position, so partitioning and order must be deterministic.
    num_partitions = 1 + num_points // _USERS_PER_TASK
    sorted_df = points_df.repartition(
        num_partitions, *SHARE_COLUMNS
    ).sortWithinPartitions(*SHARE_COLUMNS)

    with cached(_with_features(sorted_df)) as training_df, ThreadPoolExecutor(
        starts
    ) as pool:

        def fit(seed: int) -> KMeansModel:
            return KMeans(seed=seed, **params).fit(training_df)

        inherit_session = inheritable_thread_target(shares_df.sparkSession)
        futures = [pool.submit(inherit_session(fit), seed) for seed in range(starts)]
        models = [future.result() for future in futures]
    return min(models, key=lambda model: model.summary.trainingCost)
