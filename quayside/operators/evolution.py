"""Avro schema evolution: messages carry a schema ID so that producers can upgrade independently.

Each value is a zero magic byte, a four-byte big-endian schema ID, and one Avro datum.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    isnull,
    lit,
    octet_length,
    struct,
    substr,
    substring,
    when,
)
from pyspark.sql.types import StructField, StructType

from quayside import storage
from quayside.avro_schemas import (
    get_field_default,
    parse_schema,
    validate_schema_compatibility,
)
from quayside.functions.avro import from_datum
from quayside.operators.codecs import WireFormat, decode_error, encode_avro

_HEADER_BYTES = 5


def schema_id(value: Column) -> Column:
    """Return the schema ID from a value's header, or null if it has no header."""
    has_header = value.startswith(lit(b"\0")) & (octet_length(value) >= _HEADER_BYTES)
    return when(has_header, conv(F.hex(substring(value, 2, 4)), 16, 10).cast("long"))


@dataclass(frozen=True)
class SchemaStore:
    """A directory storing each version of one record schema as Avro JSON in ``<id>.avsc``."""

    spark: SparkSession
    path: str

    def register(self, version: int, schema_json: str) -> None:
        """Register a schema, requiring backward compatibility with all earlier versions."""
        schema = parse_schema(schema_json)
        schemas_by_id = self.schemas()
        if schemas_by_id.get(version) == schema:
            return
        if not max(schemas_by_id, default=-1) < version < 2**31:
            raise ValueError(
                f"a new schema needs a higher id than those in {self.path}"
            )
        for previous_schema in schemas_by_id.values():
            validate_schema_compatibility(previous_schema, schema)
        storage.create_text(self.spark, f"{self.path}/{version}.avsc", schema_json)

    def schemas(self) -> dict[int, StructType]:
        matches = (
            re.fullmatch(r"(\d+)\.avsc", name)
            for name in storage.children(self.spark, self.path)
        )
        return {
            int(match[1]): parse_schema(
                storage.read_text(self.spark, f"{self.path}/{match[0]}")
            )
            for match in filter(None, matches)
        }

    def wire_format(self, writer_schema_id: int | None = None) -> WireFormat:
        """Return a format that encodes with ``writer_schema_id`` and decodes any stored version.

        The writer schema defaults to the latest. Schemas are loaded once, at call time, so restart
        consumers before producers switch to a new schema.
        """
        schemas_by_id = self.schemas()
        writer_schema_id = (
            max(schemas_by_id) if writer_schema_id is None else writer_schema_id
        )

        def encode(events: DataFrame, schema: StructType) -> DataFrame:
            if schema != schemas_by_id[writer_schema_id]:
                raise ValueError(
                    f"the events must be written with the stored schema {writer_schema_id}"
                )
            header = lit(b"\0" + writer_schema_id.to_bytes(_HEADER_BYTES - 1, "big"))
            return encode_avro(events, schema).withColumn(
                "value", concat(header, "value")
            )

        def decode(messages: DataFrame, schema: StructType) -> DataFrame:
            message_schema_id = schema_id(col("value"))
            payload = substr("value", lit(_HEADER_BYTES + 1))
            datums = {
                f"_v{n}": from_datum(
                    when(message_schema_id == n, payload), schemas_by_id[n]
                )
                for n in schemas_by_id
            }
            resolved_records = (
                _resolve_to_reader_schema(col(f"_v{n}.data"), schemas_by_id[n], schema)
                for n in schemas_by_id
            )
            return (
                messages.withColumns(datums)
                .withColumn("data", coalesce(*resolved_records))
                .withColumn("error", decode_error(isnull("data")))
                .drop(*datums)
            )

        return WireFormat(
            "avro", decode, encode, keeps_undecoded=False, carries_nulls=False
        )


def _resolve_to_reader_schema(
    data: Column, writer_schema: StructType, reader_schema: StructType
) -> Column:
    def resolve_field(field: StructField) -> Column:
        value = (
            data[field.name]
            if field.name in writer_schema.names
            else lit(get_field_default(field))
        )
        return value.cast(field.dataType).alias(field.name)

    validate_schema_compatibility(writer_schema, reader_schema)
    return when(data.isNotNull(), struct(*map(resolve_field, reader_schema)))
