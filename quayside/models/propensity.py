"""Logistic regression model of each user's purchase probability in the week after a cutoff."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    log1p,
    when,
)

from quayside.functions.clock import DAY_MS, WEEK_MS, floor_to
from quayside.functions.events import is_purchase
from quayside.operators.history import get_user_activity
from quayside.storage import materialize

FEATURE_COLUMNS = (
    "activity",
    "buying",
    "idleness",
    "regularity",
    "recent_activity",
    "intent",
)


def score_purchase_propensity(
    landed: DataFrame, cutoff_ms: int, model_path: str
) -> DataFrame:
    """Train and save a model, then use the saved model to score users seen before the cutoff.

    Training labels come from the last week before the cutoff and features from earlier activity,
    which prevents data leakage. ``bought`` holds the actual outcome for evaluating the scores.
    """
    training_cutoff = cutoff_ms - WEEK_MS
    profiles_df = materialize(
        build_user_profiles(landed, training_cutoff, cutoff_ms), "user-profiles"
    )
    train(profiles_df.filter(col("cutoff") == training_cutoff)).save(model_path)
    return score(profiles_df.filter(col("cutoff") == cutoff_ms), model_path)


def build_user_profiles(landed: DataFrame, *cutoffs_ms: int) -> DataFrame:
    """Return user features as of each ``cutoff``, with a ``bought`` label for the next week."""
    daily_df = (
        get_user_activity(landed, "event")
        .withColumn("cutoff", explode(lit(list(cutoffs_ms))))
        .withColumn("since", col("ts") - col("cutoff"))
        .filter(col("since") < WEEK_MS)
        .groupBy("user", "cutoff", floor_to(col("since"), DAY_MS).alias("day"))
        .agg(
            count("*").alias("events"),
            count_if(is_purchase()).alias("purchases"),
            count_if(col("event") == "add_to_cart").alias("carts"),
            F.max("since").alias("last"),
        )
    )
    is_before_cutoff = col("day") < 0

    def sum_if(column_name: str, condition: Column = is_before_cutoff) -> Column:
        return F.sum(when(condition, col(column_name)).otherwise(0))

    features = (
        log1p(sum_if("events")),
        log1p(sum_if("purchases")),
        log1p(-F.max(when(is_before_cutoff, col("last"))) / DAY_MS),
        log(count_if(is_before_cutoff)),
        log1p(sum_if("events", is_before_cutoff & (col("day") >= -WEEK_MS))),
        (sum_if("purchases") + sum_if("carts") + 1) / (sum_if("events") + 5),
    )
    return (
        daily_df.groupBy("user", "cutoff")
        .agg(
            sum_if("events").alias("past_events"),
            sum_if("purchases").alias("past_purchases"),
            (sum_if("purchases", ~is_before_cutoff) > 0).alias("bought"),
            *(feature.alias(name) for feature, name in zip(features, FEATURE_COLUMNS)),
        )
        .filter(col("past_events") > 0)
    )


def train(profiles_df: DataFrame) -> LogisticRegressionModel:
    """Fit a model that predicts ``bought`` from the features of :func:`build_user_profiles`."""
    examples_df = profiles_df.select(
        *FEATURE_COLUMNS, col("bought").cast("long").alias("label")
    )
    # Add one all-zero example per class so the fit is defined for small or single-class datasets.
    prior_df = profiles_df.sparkSession.range(0, 2, 1, 1).select(
        *(lit(0.0) for _ in FEATURE_COLUMNS), "id"
    )
    return LogisticRegression(regParam=0.01).fit(
        _with_features(examples_df.union(prior_df))
    )


def score(profiles_df: DataFrame, model_path: str) -> DataFrame:
    """Score profiles with a saved model."""
    scored_df = LogisticRegressionModel.load(model_path).transform(
        _with_features(profiles_df)
    )
    probability = vector_to_array(col("probability"))[1]
    return scored_df.select(
        "user", "past_events", "past_purchases", "bought", probability.alias("score")
    )


def _with_features(rows: DataFrame) -> DataFrame:
    return rows.withColumn("features", array_to_vector(array(*FEATURE_COLUMNS)))
