"""Conversion between Avro record schemas (JSON) and Spark schemas.

Supported field types are ``string``, ``double`` and ``long``, either required or in a
``["null", type]`` union. Spark field metadata stores the ``optional`` flag and ``default`` value.
"""

from __future__ import annotations

import json
import re

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

_TYPES = {"string": StringType(), "double": DoubleType(), "long": LongType()}
_DEFAULTS = {"string": (str,), "double": (float, int), "long": (int,)}


def parse_schema(avro_json: str) -> StructType:
    """Parse an Avro record schema into a Spark schema. Raise ``ValueError`` if unsupported."""
    record = json.loads(avro_json)
    if (
        not isinstance(record, dict)
        or record.get("type") != "record"
        or not record.get("fields")
    ):
        raise ValueError("an Avro schema must be a record with fields")
    schema = StructType([_parse_field(field) for field in record["fields"]])
    if len({name.lower() for name in schema.names}) < len(schema):
        raise ValueError("the names of Avro fields must differ by more than their case")
    return schema


def schema_json(schema: StructType, name: str = "Event") -> str:
    """Return the Avro schema JSON that consumers need to read records written with ``schema``."""

    def to_avro_field(field: StructField) -> dict:
        avro_type = field.dataType.typeName()
        avro_field = {
            "name": field.name,
            "type": ["null", avro_type] if is_optional(field) else avro_type,
        }
        _parse_field(avro_field)
        return avro_field | (
            {"default": get_field_default(field)} if "default" in field.metadata else {}
        )

    return json.dumps(
        {"type": "record", "name": name, "fields": list(map(to_avro_field, schema))}
    )


def is_optional(field: StructField) -> bool:
    return field.metadata.get("optional", False)


def get_field_default(field: StructField) -> object:
    return json.loads(field.metadata["default"])


def validate_schema_compatibility(
    writer_schema: StructType, reader_schema: StructType
) -> None:
    """Raise ``ValueError`` if the reader cannot resolve the writer schema. Fields match by name."""
    for field in reader_schema:
        if field.name not in writer_schema.names:
            if "default" not in field.metadata:
                raise ValueError(
                    f"{field.name} needs a default, as other messages lack it"
                )
            continue
        writer_field = writer_schema[field.name]
        is_promotable = (writer_field.dataType, field.dataType) == (
            LongType(),
            DoubleType(),
        )
        if writer_field.dataType != field.dataType and not is_promotable:
            raise ValueError(
                f"{field.name} cannot be read from {writer_field.dataType.typeName()}"
            )
        if is_optional(writer_field) and not is_optional(field):
            raise ValueError(
                f"{field.name} must be optional, as other messages may hold null"
            )


def _parse_field(field: object) -> StructField:
    name = field.get("name") if isinstance(field, dict) else None
    if not isinstance(name, str) or not re.fullmatch("[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"{field!r} is not an Avro field")
    avro_type = field.get("type")
    optional = (
        isinstance(avro_type, list) and len(avro_type) == 2 and avro_type[0] == "null"
    )
    avro_type = avro_type[1] if optional else avro_type
    if not isinstance(avro_type, str) or avro_type not in _TYPES:
        raise ValueError(
            f"{field['name']} must be string, double or long, alone or after null"
        )
    metadata = {"optional": True} if optional else {}
    if "default" in field:
        if type(field["default"]) not in (
            (type(None),) if optional else _DEFAULTS[avro_type]
        ):
            raise ValueError(f"the default of {field['name']} does not fit its type")
        metadata["default"] = json.dumps(field["default"])
    return StructField(field["name"], _TYPES[avro_type], metadata=metadata)
