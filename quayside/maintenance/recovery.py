"""Recover events that were published to an Avro topic in a different encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, lit, substr, substring, when

from quayside.functions.avro import from_datum
from quayside.functions.events import is_complete
from quayside.operators.codecs import decode_avro, decode_json
from quayside.operators.envelope import flatten_with_lineage
from quayside.schemas import EVENT_SCHEMA, MESSAGE_ID_COLUMNS
from quayside.sinks.tables import declare_table, read_table

# Schema registry wire format: a zero magic byte, a big-endian schema ID, then the Avro datum.
_MAGIC_BYTE = b"\0"
_SCHEMA_ID_BYTES = 4


def find_recoverable_events(messages: DataFrame) -> DataFrame:
    """Decode JSON or registry-framed Avro events from values that are not exactly one raw datum.

    ``method`` is ``json`` or ``framed``; framed events also have a ``schema_id``.
    """
    value = col("value")
    invalid_avro_df = decode_avro(messages.filter(value.isNotNull())).filter(
        ~col("trailing_bytes").eqNullSafe(0)
    )
    id_start = len(_MAGIC_BYTE) + 1
    payload = when(
        substring(value, 1, len(_MAGIC_BYTE)) == lit(_MAGIC_BYTE),
        substr(value, lit(id_start + _SCHEMA_ID_BYTES)),
    )
    schema_id = conv(F.hex(substring(value, id_start, _SCHEMA_ID_BYTES)), 16, 10).cast(
        "long"
    )
    is_framed = col("framed.trailing_bytes") == 0
    decoded_df = (
        decode_json(invalid_avro_df.select(*messages.columns))
        .withColumn("framed", from_datum(payload, EVENT_SCHEMA))
        .withColumns(
            {
                "data": when(is_framed, col("framed.data")).otherwise(col("data")),
                "method": when(is_framed, "framed").otherwise("json"),
                "schema_id": when(is_framed, schema_id),
            }
        )
    )
    return flatten_with_lineage(decoded_df, "method", "schema_id").filter(is_complete())


def recover_events(messages: DataFrame, output: str) -> None:
    """Append recoverable events to the output table, skipping those already present."""
    spark = messages.sparkSession
    recovered_df = find_recoverable_events(messages)
    declare_table(spark, output, recovered_df.schema)
    new_df = recovered_df.join(
        read_table(spark, output), list(MESSAGE_ID_COLUMNS), "anti"
    )
    new_df.select(*recovered_df.columns).write.parquet(output, mode="append")
