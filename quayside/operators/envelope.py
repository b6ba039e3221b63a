"""Projections and filters for converting between message envelopes and landed rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, when

from quayside.schemas import MESSAGE_ID_COLUMNS


def lineage_columns() -> list[Column]:
    """Return the columns that trace a row to its source message."""
    return [*map(col, MESSAGE_ID_COLUMNS), col("timestamp").alias("kafka_ts")]


def is_tombstone() -> Column:
    """Return a predicate matching tombstones: messages with a key and a null value."""
    return col("value").isNull() & col("key").isNotNull()


def flatten_with_lineage(decoded_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the decoded event fields, followed by the lineage columns and ``extra_columns``."""
    return decoded_df.select("data.*", *lineage_columns(), *extra_columns)


def drop_undecoded(decoded_df: DataFrame) -> DataFrame:
    """Drop messages that could not be decoded into an event."""
    return decoded_df.filter(col("data").isNotNull())


def require_field(decoded_df: DataFrame, field: str) -> DataFrame:
    """Set ``error`` to ``no_<field>`` on otherwise valid messages where ``field`` is null."""
    missing_field_error = when(col("data")[field].isNull(), f"no_{field}")
    return decoded_df.withColumn("error", coalesce("error", missing_field_error))


def get_rejected_messages(decoded_df: DataFrame) -> DataFrame:
    """Return failed messages with lineage, ``reason``, any ``detail``, and raw key and value."""
    rejected_df = decoded_df.filter(col("error").isNotNull())
    detail_columns = ["detail"] if "detail" in decoded_df.columns else []
    return rejected_df.select(
        *lineage_columns(),
        col("error").alias("reason"),
        *detail_columns,
        "key",
        "value",
    )


def add_batch_metadata(
    rows: DataFrame, batch_id: int, now: datetime | None = None
) -> DataFrame:
    """Add ``ingest_ts``, which Spark evaluates once per write, and ``batch_id``."""
    ingest_ts = current_timestamp() if now is None else lit(now)
    return rows.withColumns(
        {"ingest_ts": ingest_ts, "batch_id": lit(batch_id).cast("long")}
    )


def message_key(column_name: str | None) -> Column:
    """Encode a column as a UTF-8 message ``key``, or return a null key if no column is given."""
    key = lit(None) if column_name is None else col(column_name)
    return key.cast("string").cast("binary").alias("key")
