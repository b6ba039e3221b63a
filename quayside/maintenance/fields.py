"""Repair producer errors in fields where the intended value is unambiguous."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, coalesce, col, expr, lit, lower, when

from quayside.functions.events import is_near_message_time, is_user_id
from quayside.schemas import EVENT_LABELS

_WHITESPACE = " \t\r\n"


def repair_fields(landed: DataFrame) -> DataFrame:
    """Trim and lowercase user IDs and event labels, and convert timestamps to milliseconds.

    A field is updated only if the new value passes its validation rule, so the repair is
    idempotent. No rows are dropped, and ``<field>_repaired`` flags the fields that changed.
    """
    user = _normalize_text("user")
    label = _normalize_text("event")
    ts_candidates = (
        col("ts"),
        expr("try_multiply(ts, 1000)"),
        expr("ts div 1000"),
        expr("ts div 1000000"),
    )
    valid_values = {
        "user": when(is_user_id(user), user),
        "event": when(label.isin(*EVENT_LABELS), label),
        "ts": coalesce(
            *(when(is_near_message_time(millis), millis) for millis in ts_candidates)
        ),
    }
    repair_flags = {
        f"{name}_repaired": coalesce(value != col(name), lit(False))
        for name, value in valid_values.items()
    }
    repaired_columns = {
        name: coalesce(value, name) for name, value in valid_values.items()
    }
    return landed.withColumns({**repaired_columns, **repair_flags})


def _normalize_text(column_name: str) -> Column:
    return lower(btrim(column_name, lit(_WHITESPACE)))
