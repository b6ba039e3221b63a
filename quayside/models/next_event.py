"""Predict a session's next event from the last two events, backing off to the last one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    max_by,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from quayside.functions.events import has_known_label
from quayside.operators.history import get_session_steps
from quayside.operators.skew import lookup_join
from quayside.schemas import EVENT_LABELS, MESSAGE_ID_COLUMNS
from quayside.sinks.tables import create_table, read_table
from quayside.storage import materialize

SESSION_START = "start"

_CONTEXT_COLUMNS = ("event", "before")
_Z_SCORE_THRESHOLD = 3


def predict_next_events(
    landed: DataFrame, cutoff_ms: int, model_path: str
) -> DataFrame:
    """Train on examples completed before the cutoff, save the model and predict later examples."""
    examples_df = materialize(build_session_examples(landed), "visit-cases")
    create_table(train(examples_df.filter(col("next_ts") < cutoff_ms)), model_path)
    return predict(examples_df.filter(col("ts") >= cutoff_ms), model_path)


def build_session_examples(landed: DataFrame) -> DataFrame:
    """Return each known event that has a successor in its session.

    ``before`` holds the previous event's label and ``actual`` holds the next event's label.
    """
    return (
        get_session_steps(landed, has_known_label())
        .filter(col("next").isNotNull())
        .select(
            *MESSAGE_ID_COLUMNS,
            "event",
            "ts",
            coalesce("previous.event", lit(SESSION_START)).alias("before"),
            col("next.event").alias("actual"),
            col("next.ts").alias("next_ts"),
        )
    )


def train(examples_df: DataFrame) -> DataFrame:
    """Return the ``predicted`` label for each observed ``event`` and possible ``before`` value.

    The prediction is the event's most frequent successor, unless a sign test shows that another is
    more frequent after that specific pair. The counts have at most one row per label trigram.
    """
    counts_df = examples_df.groupBy(*_CONTEXT_COLUMNS, "actual").count()
    bigram_count = F.sum("count").over(Window.partitionBy("event", "actual"))
    default_label = max_by("actual", struct("overall", "actual")).over(
        Window.partitionBy("event")
    )
    contexts_df = (
        counts_df.withColumn("overall", bigram_count)
        .withColumn("usual", default_label)
        .groupBy(*_CONTEXT_COLUMNS, "usual")
        .agg(
            F.max(struct("count", "actual")).alias("best"),
            F.sum(when(col("actual") == col("usual"), col("count"))).alias(
                "usual_count"
            ),
        )
    )
    best_count = col("best.count")
    default_count = zeroifnull("usual_count")
    is_significant = best_count - default_count > _Z_SCORE_THRESHOLD * sqrt(
        best_count + default_count
    )
    overrides = collect_list(when(is_significant, struct("before", "best.actual")))
    return (
        contexts_df.groupBy("event", "usual")
        .agg(map_from_entries(overrides).alias("exceptions"))
        .withColumn("before", explode(lit([SESSION_START, *EVENT_LABELS])))
        .select(
            *_CONTEXT_COLUMNS,
            coalesce(col("exceptions")[col("before")], "usual").alias("predicted"),
        )
    )


def predict(examples_df: DataFrame, model_path: str) -> DataFrame:
    """Predict with a saved model; events not seen in training are predicted to repeat."""
    joined_df = lookup_join(
        examples_df, read_table(examples_df.sparkSession, model_path), _CONTEXT_COLUMNS
    )
    predicted = coalesce("predicted", "event").alias("predicted")
    return joined_df.select(*MESSAGE_ID_COLUMNS, "event", "actual", predicted)
