"""Encode and decode columns as JSON objects using only Spark's built-in functions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_json,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

CORRUPT_RECORD_COLUMN = "_unparsed"

# The fast path covers typical producer output: unescaped ASCII strings and plain decimal numbers.
_INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]{0,17})"
_FAST_PATH_VALUE_PATTERNS = {
    StringType(): r'"[ !#-\[\]-~]*+"',
    DoubleType(): _INTEGER_PATTERN + r"\.[0-9]{1,18}",
    LongType(): _INTEGER_PATTERN,
}
_FAST_PATH_NAME_PATTERN = "[A-Za-z0-9_]+"
_MAX_FAST_PATH_EXTRA_FIELDS = 16

# When parsed as strings, "1" and 1 are indistinguishable. To preserve the type, prefix every
# string, including keys, with a letter that no other JSON value can start with.
_STRING_TAG = "s"
_STRING_TOKEN = r"""(")((?:[^"\\]++|\\.)*+")|(')((?:[^'\\]++|\\.)*+')"""
_TYPE_BY_INITIAL = {
    _STRING_TAG: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}
_QUOTED_DOUBLES = [
    _STRING_TAG + literal for literal in ("NaN", "Infinity", "-Infinity")
]


def to_object(schema: StructType) -> Column:
    """Serialize the columns in ``schema`` as compact UTF-8 JSON, in order and including nulls."""
    return to_json(struct(*schema.names), {"ignoreNullFields": "false"}).cast("binary")


def from_object(value: Column, schema: StructType) -> Column:
    """Parse a JSON value with ``schema``, populating ``CORRUPT_RECORD_COLUMN`` on any error.

    Spark allocates a parser with kilobytes of buffer for every value, which dominates the cost for
    short messages. Values in the usual producer layout take an equivalent regex fast path instead.
    """
    text = value.cast("string")
    if not all(
        f.dataType in _FAST_PATH_VALUE_PATTERNS
        and re.fullmatch(_FAST_PATH_NAME_PATTERN, f.name)
        for f in schema
    ):
        return _parse_json(text, schema)
    fields = (_extract_fast_path_field(text, field) for field in schema)
    fast_path_result = struct(
        *fields, lit(None).cast("string").alias(CORRUPT_RECORD_COLUMN)
    )
    return when(text.rlike(_fast_path_pattern(schema)), fast_path_result).otherwise(
        _parse_json(text, schema)
    )


def members(value: Column) -> Column:
    """Parse the JSON object at the start of ``value`` into a map of its top-level members.

    Duplicate keys are preserved, and the result is null if there is no complete object. Inspect
    keys with :func:`member_name` and values with :func:`member_type`.
    """
    return from_json(_tag_strings(value), "map<string, string>")


def named_members(value: Column, schema: StructType) -> Column:
    """Like :func:`members`, but return a struct with the last value for each field in ``schema``.

    Any value type is accepted, so ``CORRUPT_RECORD_COLUMN`` is set only for a malformed object.
    """
    tagged_schema = StructType(
        [StructField(_STRING_TAG + name, StringType()) for name in schema.names]
    )
    result_schema = StructType(
        [
            StructField(name, StringType())
            for name in [*schema.names, CORRUPT_RECORD_COLUMN]
        ]
    )
    return _parse_json(_tag_strings(value), tagged_schema).cast(result_schema)


def member_name(key: Column) -> Column:
    return substr(key, lit(len(_STRING_TAG) + 1))


def member_type(member: Column) -> Column:
    """Return the type: ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
    json_type = when(member.isNull(), "null")
    for prefix, type_name in _TYPE_BY_INITIAL.items():
        json_type = json_type.when(member.startswith(prefix), type_name)
    return json_type.otherwise("number")


def member_matches_type(member: Column, field: StructField) -> Column:
    """Check that a member is valid for a numeric field; always true for other field types."""
    if field.dataType == DoubleType():
        return (member_type(member) == "number") | member.isin(_QUOTED_DOUBLES)
    if field.dataType == LongType():
        return member.try_cast("long").isNotNull()
    return lit(True)


def _parse_json(text: Column, schema: StructType) -> Column:
    read_schema = StructType(
        [*schema, StructField(CORRUPT_RECORD_COLUMN, StringType())]
    )
    return from_json(
        text, read_schema, {"columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}
    )


def _fast_path_pattern(schema: StructType) -> str:
    """Build a regex for compact JSON with the schema's fields in order, then any extra scalars."""
    schema_fields = ",".join(
        f'"{field.name}":{_FAST_PATH_VALUE_PATTERNS[field.dataType]}'
        for field in schema
    )
    name_pattern = "|".join(schema.names)
    value_pattern = "|".join(_FAST_PATH_VALUE_PATTERNS.values())
    extra_field = f',(?!"(?:{name_pattern})")"{_FAST_PATH_NAME_PATTERN}":(?:{value_pattern}|true|false|null)'
    return (
        rf"\A\{{{schema_fields}(?:{extra_field}){{0,{_MAX_FAST_PATH_EXTRA_FIELDS}}}\}}"
    )


def _extract_fast_path_field(text: Column, field: StructField) -> Column:
    value_pattern = '"([^"]*+)' if field.dataType == StringType() else "([^,}]*+)"
    extracted = regexp_extract(text, f'"{field.name}":{value_pattern}', 1)
    return extracted.try_cast(field.dataType).alias(field.name)


def _tag_strings(value: Column) -> Column:
    return regexp_replace(value.cast("string"), _STRING_TOKEN, f"$1$3{_STRING_TAG}$2$4")
