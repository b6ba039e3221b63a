"""Rank users by how anomalous their event rate, event mix and amounts are."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from quayside.functions.clock import MINUTE_MS, floor_to
from quayside.functions.events import finite_amount, has_known_label
from quayside.operators.history import get_user_activity
from quayside.operators.ordered import with_running_sum
from quayside.operators.skew import lookup_join
from quayside.schemas import EVENT_LABELS
from quayside.storage import materialize

# Pseudo-count added to each user's event total, so that a single event cannot dominate a share.
_PRIOR_EVENTS = 5
_RIDGE = 0.1
_SCORE_DECIMALS = 4


def rank_abnormal_users(landed: DataFrame) -> DataFrame:
    """Return each user's anomaly ``score``, descending ``rank`` and most anomalous feature.

    The score is the Mahalanobis distance from the feature means, so correlated features, such as
    volume and event rate, are not double-counted. All users have equal weight in the baseline.
    """
    features_df = materialize(build_user_features(landed), "user-traits")
    feature_names = [
        name for name in features_df.columns if name not in ("user", "events")
    ]
    means, stddevs, whitening = _fit_whitening(features_df, feature_names)

    z_scores = {
        name: (col(name) - mean) / stddev
        for name, mean, stddev in zip(feature_names, means.tolist(), stddevs.tolist())
    }
    distance = sqrt(
        sum(F.pow(_weighted_sum(feature_names, axis), 2) for axis in whitening.tolist())
    )
    abs_z_scores = (
        struct(F.abs(name).alias("by"), lit(name).alias("trait"))
        for name in feature_names
    )
    scored_df = features_df.withColumns(z_scores).select(
        "user",
        "events",
        F.round(distance, _SCORE_DECIMALS).alias("score"),
        greatest(*abs_z_scores)["trait"].alias("main_trait"),
    )
    scored_df = materialize(scored_df, "user-scores")
    ranked_df = lookup_join(
        scored_df, materialize(_rank_scores(scored_df), "score-ranks"), ["score"]
    )
    return ranked_df.select("rank", *scored_df.columns)


def build_user_features(landed: DataFrame) -> DataFrame:
    """Return one row per user with an ``events`` count and numeric behavioural features."""
    log_amount = when(finite_amount() >= 0, log1p("amount"))
    share_conditions = {
        **{f"{label}_share": col("event") == label for label in EVENT_LABELS},
        "unknown_label_share": ~has_known_label() | col("event").isNull(),
        "odd_amount_share": log_amount.isNull(),
    }
    per_minute_df = (
        get_user_activity(landed, "event", "amount")
        .groupBy("user", floor_to(col("ts"), MINUTE_MS))
        .agg(
            count("*").alias("events"),
            F.sum(log_amount).alias("log_amounts"),
            count(log_amount).alias("amounts"),
            *(
                count_if(condition).alias(name)
                for name, condition in share_conditions.items()
            ),
        )
    )
    event_count = F.sum("events")
    return per_minute_df.groupBy("user").agg(
        event_count.alias("events"),
        log(event_count).alias("volume"),
        log(F.max("events")).alias("peak_pace"),
        log(avg("events")).alias("mean_pace"),
        zeroifnull(try_divide(F.sum("log_amounts"), F.sum("amounts"))).alias(
            "amount_level"
        ),
        *(
            (F.sum(name) / (event_count + _PRIOR_EVENTS)).alias(name)
            for name in share_conditions
        ),
    )


def _fit_whitening(
    features_df: DataFrame, feature_names: list[str]
) -> tuple[np.ndarray, ...]:
    """Return the feature means, standard deviations and the whitening matrix for their z-scores."""
    products = (
        f"avg({a} * {b})" for a, b in combinations_with_replacement(feature_names, 2)
    )
    moments = features_df.selectExpr(
        *(f"avg({name})" for name in feature_names), *products
    ).first()
    means, second_moments = np.split(
        np.nan_to_num(np.array(moments, dtype=float)), [len(feature_names)]
    )

    covariance = np.zeros((len(feature_names), len(feature_names)))
    covariance[np.triu_indices(len(feature_names))] = second_moments
    covariance += np.triu(covariance, 1).T - np.outer(means, means)
    stddevs = np.sqrt(np.maximum(np.diag(covariance), 1e-9))
    correlation = covariance / np.outer(stddevs, stddevs) + _RIDGE * np.eye(
        len(feature_names)
    )
    return means, stddevs, np.linalg.inv(np.linalg.cholesky(correlation))


def _weighted_sum(column_names: list[str], weights: list[float]) -> Column:
    terms = (
        f"{name} * {weight!r}D" for name, weight in zip(column_names, weights) if weight
    )
    return expr(" + ".join(terms))


def _rank_scores(scored_df: DataFrame) -> DataFrame:
    """Return the descending rank of each distinct score; tied users share a rank."""
    histogram_df = scored_df.groupBy("score").count()
    cumulative_df = with_running_sum(
        histogram_df, [], ["score"], floor("score"), users="count"
    )
    return cumulative_df.select(
        "score", (col("users_overall") - col("users") + 1).alias("rank")
    )
