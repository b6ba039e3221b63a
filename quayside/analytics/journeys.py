"""User journey analytics: conversion funnels, event transitions and paths to purchase."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    avg,
    col,
    collect_list,
    collect_set,
    count_if,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)

from quayside.functions.clock import MINUTE_MS, millis_to_utc_date, floor_to
from quayside.functions.events import has_known_label, is_purchase
from quayside.operators.history import get_user_activity, get_session_steps
from quayside.storage import materialize

# Maps each funnel step's event type to the output column for its user count.
PURCHASE_FUNNEL = {
    "view": "viewed",
    "click": "clicked",
    "add_to_cart": "carted",
    "purchase": "purchased",
}

NO_BLOCKED_EVENT = "none"


def conversion_funnel(
    landed: DataFrame, steps: Mapping[str, str] = PURCHASE_FUNNEL
) -> DataFrame:
    """Count the users who reach each funnel step per day, in strictly increasing timestamp order.

    Each user-minute is pre-aggregated into a transition table from start step to end step. At most
    1,440 tables are composed per day, so a hot user's events are never collected in one group.
    """
    step = array_position(lit(list(steps)), col("event")).cast("int")

    def advance_step(current_step: Column, event: Column) -> Column:
        return current_step + (-event["negated_step"] == current_step + 1).cast("int")

    # Break ``ts`` ties by descending step so that simultaneous events advance at most one step.
    sorted_events = sort_array(collect_set(struct("ts", (-step).alias("negated_step"))))
    end_steps = transform(
        sequence(lit(0), lit(len(steps))),
        lambda start: aggregate("events", start, advance_step),
    )
    sorted_minutes = sort_array(
        collect_list(struct("minute", end_steps.alias("outcomes")))
    )
    furthest_step = aggregate(
        sorted_minutes, lit(0), lambda acc, minute: minute["outcomes"][acc]
    )
    return (
        get_user_activity(landed, "event")
        .filter(step > 0)
        .groupBy(floor_to(col("ts"), MINUTE_MS).alias("minute"), "user")
        .agg(sorted_events.alias("events"))
        .groupBy("user", millis_to_utc_date(col("minute")).alias("day"))
        .agg(furthest_step.alias("reached"))
        .groupBy("day")
        .agg(
            *(
                count_if(col("reached") >= step_number).alias(name)
                for step_number, name in enumerate(steps.values(), start=1)
            )
        )
        .filter(col(next(iter(steps.values()))) > 0)
    )


def event_transitions(landed: DataFrame) -> DataFrame:
    """Return the count, probability and mean time gap of event transitions within user sessions."""
    transitions_df = (
        get_session_steps(landed, col("event").isNotNull())
        .filter(col("next").isNotNull())
        .groupBy("event", col("next.event").alias("next_event"))
        .agg(
            F.count("*").alias("transitions"),
            avg(col("next.ts") - col("ts")).alias("mean_gap_ms"),
        )
    )
    transitions_df = materialize(transitions_df, "transitions")
    outgoing_df = transitions_df.groupBy("event").agg(
        F.sum("transitions").alias("leaving")
    )
    share = col("transitions") / col("leaving")
    return transitions_df.join(outgoing_df, "event").select(
        "event", "next_event", "transitions", share.alias("share"), "mean_gap_ms"
    )


def purchase_reach(landed: DataFrame) -> DataFrame:
    """Compute the purchase probability from each event type, modeling sessions as a Markov chain.

    The probability is recomputed with each other type ``blocked`` to measure its removal effect.
    Spark counts transitions among the five known labels; the driver only solves that small matrix.
    """
    transitions_df = (
        get_session_steps(landed, has_known_label())
        .filter(~is_purchase())
        .groupBy("event", col("next.event").alias("target"))
        .count()
    )
    counts = {
        (event, target): count for event, target, count in transitions_df.collect()
    }
    outgoing_counts = {
        label: sum(count for (event, _), count in counts.items() if event == label)
        for label in sorted({event for event, _ in counts})
    }

    rows = []
    for blocked in (NO_BLOCKED_EVENT, *outgoing_counts):
        labels = [label for label in outgoing_counts if label != blocked]
        count_matrix = [
            [counts.get((event, target), 0) for target in labels] for event in labels
        ]
        purchase_counts = [counts.get((event, "purchase"), 0) for event in labels]
        coefficients = np.diag([outgoing_counts[label] for label in labels]) - np.array(
            count_matrix
        )
        probabilities = np.linalg.solve(coefficients, purchase_counts).clip(0, 1)
        rows += [
            {
                "event": label,
                "blocked": blocked,
                "moves": outgoing_counts[label],
                "probability": prob,
            }
            for label, prob in zip(labels, probabilities.tolist())
        ]
    columns = {
        "event": "string",
        "blocked": "string",
        "moves": "int64",
        "probability": "double",
    }
    return landed.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(columns))
    )
