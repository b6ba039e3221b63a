"""Predicates and derived columns for event fields."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_multiply, unix_micros, when
from pyspark.sql.types import StructType

from quayside.functions.clock import (
    MICROS_PER_MS,
    MINUTE_MS,
    WEEK_MS,
    millis_to_utc_date,
    is_plausible_epoch_millis,
)
from quayside.schemas import EVENT_SCHEMA, EVENT_LABELS

# Inactivity timeout: after a longer gap, the user's next event starts a new session.
SESSION_GAP_MS = 30 * MINUTE_MS

RULE_NAMES = ("user_ok", "event_ok", "amount_ok", "ts_ok")

_MAX_AMOUNT = 1e9


def is_complete(schema: StructType = EVENT_SCHEMA) -> Column:
    """Check that every field in ``schema`` is non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in schema.names))


def is_user_activity() -> Column:
    """Check that the event has a non-null user and a plausible timestamp."""
    return col("user").isNotNull() & is_plausible_epoch_millis(col("ts"))


def event_day() -> Column:
    """Return the event's UTC date, or 1970-01-01 if ``ts`` is null or implausible."""
    return millis_to_utc_date(
        when(is_plausible_epoch_millis(col("ts")), col("ts")).otherwise(0)
    )


def has_known_label() -> Column:
    return col("event").isin(*EVENT_LABELS)


def is_purchase() -> Column:
    return col("event").eqNullSafe("purchase")


def finite_amount() -> Column:
    """Return the amount, or null for NaN and infinities, which would propagate through sums."""
    return when(F.abs("amount") < float("inf"), col("amount"))


def revenue() -> Column:
    """Return the amount of a purchase if it is finite, and 0 in all other cases."""
    return coalesce(when(is_purchase(), finite_amount()), lit(0.0))


def amount_in_cents() -> Column:
    """Convert the amount to cents, rounding half away from zero; null if NaN or beyond +/-1e9."""
    return when(
        F.abs("amount") <= _MAX_AMOUNT, F.round(col("amount") * 100).cast("long")
    )


def is_user_id(text: Column) -> Column:
    """Check that the entire string is ``u_`` followed by six characters from a-z and 0-9."""
    return text.rlike(r"\Au_[a-z0-9]{6}\z")


def is_near_message_time(millis: Column) -> Column:
    """Check that ``millis`` is between one week before and one minute after ``kafka_ts``."""
    kafka_micros = unix_micros("kafka_ts")
    return try_multiply(millis, lit(MICROS_PER_MS)).between(
        kafka_micros - WEEK_MS * MICROS_PER_MS, kafka_micros + MINUTE_MS * MICROS_PER_MS
    )


def producer_rules() -> dict[str, Column]:
    """Return a flag per field that validates it against the producer contract; nulls fail."""
    amount = finite_amount()
    rules = (
        is_user_id(col("user")),
        has_known_label(),
        (amount >= 0) & (F.round(amount, 2) == amount),
        is_near_message_time(col("ts")),
    )
    return {name: coalesce(rule, lit(False)) for name, rule in zip(RULE_NAMES, rules)}
