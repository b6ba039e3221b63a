"""Encode and decode messages in batch and streaming DataFrames.

Encoders add ``value``. Decoders keep every message and add two columns: ``data``, a struct that is
null if nothing could be decoded, and ``error``, which is null, ``null_value`` or ``malformed``.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when
from pyspark.sql.types import StructType

from quayside.avro_schemas import is_optional
from quayside.functions import avro, json
from quayside.functions.events import is_complete
from quayside.operators.envelope import drop_undecoded, flatten_with_lineage
from quayside.schemas import EVENT_SCHEMA, require_fields

NULL_VALUE = "null_value"
MALFORMED = "malformed"


def decode_json(messages: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Parse the JSON object at the start of each value.

    Missing, null or mistyped fields become null individually; a type mismatch also sets ``error``.
    Unknown keys and trailing text are ignored, and duplicate keys use the last value.
    """
    parsed = col("_typed")
    members = col("_members")
    is_corrupt = parsed[json.CORRUPT_RECORD_COLUMN].isNotNull()

    def build_result(fields: list[Column], has_type_mismatch: Column) -> Column:
        data = struct(*(field.alias(name) for field, name in zip(fields, schema.names)))
        return struct(data.alias("data"), has_type_mismatch.alias("_mistyped"))

    # Spark marks both invalid JSON and type mismatches as corrupt, and keeps the earlier value when
    # a duplicate key is mistyped. Only the few corrupt records are reparsed to resolve both cases.
    valid_values = [
        when(json.member_matches_type(members[f.name], f), parsed[f.name])
        for f in schema
    ]
    mismatches = [
        members[f.name].isNotNull() & value.isNull()
        for f, value in zip(schema, valid_values)
    ]
    reparsed_result = when(
        members[json.CORRUPT_RECORD_COLUMN].isNull(),
        build_result(valid_values, reduce(operator.or_, mismatches)),
    )
    clean_result = build_result([parsed[name] for name in schema.names], lit(False))
    return (
        messages.withColumn("_typed", json.from_object(col("value"), schema))
        .withColumn(
            "_members", when(is_corrupt, json.named_members(col("value"), schema))
        )
        # The generator blocks predicate pushdown, which would make filters parse the JSON again.
        .select(
            "*",
            inline(
                array(
                    when(is_corrupt, reparsed_result).when(
                        parsed.isNotNull(), clean_result
                    )
                )
            ),
        )
        .withColumn("error", decode_error(col("data").isNull() | col("_mistyped")))
        .drop("_typed", "_members", "_mistyped")
    )


def decode_avro(messages: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Decode each value as a raw Avro datum, without returning partial records.

    Also adds ``trailing_bytes`` or, on failure, the first error's field and cause in ``detail``.
    """
    return (
        messages.withColumn("_datum", avro.from_datum(col("value"), schema))
        .select(*messages.columns, "_datum.*")
        .withColumn("error", decode_error(col("data").isNull()))
    )


def decode_mixed(messages: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Decode each value and report its detected ``format``: ``json``, ``avro`` or ``unknown``.

    Almost any bytes can start an Avro datum, so JSON is tried first and Avro is accepted only if
    there are no trailing bytes.
    """
    is_json = col("data").isNotNull()
    is_avro = col("_datum.trailing_bytes") == 0
    return (
        decode_json(messages, schema)
        .withColumn("_datum", avro.from_datum(when(~is_json, col("value")), schema))
        .withColumns(
            {
                "data": when(is_avro, col("_datum.data")).otherwise(col("data")),
                "error": when(is_avro, None).otherwise(col("error")),
                "format": when(is_json, "json")
                .when(is_avro, "avro")
                .otherwise("unknown"),
            }
        )
        .drop("_datum")
    )


def encode_json(events: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Encode each row as a compact JSON object."""
    require_fields(events, schema)
    return events.withColumn("value", json.to_object(schema))


def encode_avro(events: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Encode each row as a raw Avro datum. The value is null if any required field is null."""
    require_fields(events, schema)
    return events.withColumn("value", avro.to_datum(schema))


@dataclass(frozen=True)
class WireFormat:
    """The serialization format of the events in a topic.

    ``keeps_undecoded`` controls whether an undecodable message is still ingested, as a row of
    nulls, and ``carries_nulls`` whether an event with a null in any field can be encoded.
    """

    name: str
    decode: Callable[[DataFrame, StructType], DataFrame]
    encode: Callable[[DataFrame, StructType], DataFrame]
    keeps_undecoded: bool
    carries_nulls: bool

    def can_encode(self, schema: StructType = EVENT_SCHEMA) -> Column:
        required_fields = [
            field for field in schema if not (self.carries_nulls or is_optional(field))
        ]
        return (
            is_complete(StructType(required_fields)) if required_fields else lit(True)
        )

    def events(
        self,
        messages: DataFrame,
        *extra_columns: str,
        schema: StructType = EVENT_SCHEMA,
    ) -> DataFrame:
        """Return the rows that ingestion would write, plus ``extra_columns`` from the messages."""
        decoded_df = self.decode(messages, schema)
        retained_df = decoded_df if self.keeps_undecoded else drop_undecoded(decoded_df)
        return flatten_with_lineage(retained_df, *extra_columns)


JSON = WireFormat(
    "json", decode_json, encode_json, keeps_undecoded=True, carries_nulls=True
)
AVRO = WireFormat(
    "avro", decode_avro, encode_avro, keeps_undecoded=False, carries_nulls=False
)
WIRE_FORMATS = {wire_format.name: wire_format for wire_format in (JSON, AVRO)}


def decode_error(is_malformed: Column) -> Column:
    """Return a message's error code: ``null_value``, ``malformed``, or null on success."""
    return when(col("value").isNull(), NULL_VALUE).when(is_malformed, MALFORMED)
