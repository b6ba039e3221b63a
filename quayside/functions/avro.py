"""Encode and decode columns as raw Avro datums.

A datum is a record's fields in order, with no header. A ``long`` is a zigzag-encoded varint, a
``string`` is its byte length as a ``long`` followed by UTF-8, and a ``double`` is eight
little-endian bytes. An optional field starts with a ``long`` union index: 0 for null, 1 for a value.

Spark's built-in ``from_avro`` needs an extra package, accepts invalid UTF-8 and does not report
where a datum ends, so the conversion runs on Arrow batches, field by field and vectorized over rows.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, when, zeroifnull
from pyspark.sql.types import LongType, StructField, StructType

from quayside.avro_schemas import is_optional

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECODE_ERROR_CAUSES = [
    "null_value",
    "cut_off",
    "negative_length",
    "overlong_integer",
    "invalid_utf8",
    "bad_union",
]

_MAX_LONG_BYTES = 10
_DOUBLE_BYTES = 8

# Matches well-formed UTF-8 byte sequences as defined by RFC 3629.
_UTF8_PATTERN = (
    r"^(?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2})*$"
)


def from_datum(value: Column, schema: StructType) -> Column:
    """Decode the datum at the start of ``value`` into a struct of ``data`` and ``trailing_bytes``.

    If decoding fails, both are null and ``detail`` holds the first failing ``field`` and the
    ``cause``, one of :data:`DECODE_ERROR_CAUSES`. Select the struct as a column before accessing
    its fields.
    """
    field_specs = list(zip(_field_type_names(schema), map(is_optional, schema)))
    field_names = schema.names

    def decode(values: pa.Array) -> pa.Array:
        decoder = _BatchDecoder(values)
        fields = [
            decoder.read_field(type_name, optional)
            for type_name, optional in field_specs
        ]
        data = pa.StructArray.from_arrays(
            fields, field_names, mask=pa.array(~decoder.ok)
        )
        error_arrays = (
            pa.array(labels).take(pa.array(indices, mask=decoder.ok))
            for labels, indices in [
                (["value", *field_names], decoder.fields),
                (DECODE_ERROR_CAUSES, decoder.causes),
            ]
        )
        detail = pa.StructArray.from_arrays(
            [*error_arrays], ["field", "cause"], mask=pa.array(decoder.ok)
        )
        trailing_bytes = pa.array(decoder.remaining, mask=~decoder.ok)
        return pa.StructArray.from_arrays(
            [data, trailing_bytes, detail], result_schema.names
        )

    result_schema = (
        StructType()
        .add(
            "data",
            StructType([StructField(field.name, field.dataType) for field in schema]),
        )
        .add("trailing_bytes", LongType())
        .add("detail", StructType().add("field", "string").add("cause", "string"))
    )
    # Spark would inline a deterministic UDF into every filter on its result and re-evaluate it.
    return arrow_udf(decode, result_schema).asNondeterministic()(value)


def to_datum(schema: StructType) -> Column:
    """Encode the columns in ``schema`` as an Avro datum, or null if a required field is null."""
    field_specs = list(zip(_field_type_names(schema), map(is_optional, schema)))

    def encode(*columns: pa.Array) -> pa.Array:
        encoded_fields = (
            _write_field(column, *spec) for column, spec in zip(columns, field_specs)
        )
        return pc.binary_join_element_wise(*encoded_fields, b"")

    return arrow_udf(encode, "binary").asNondeterministic()(*schema.names)


def datum_size(schema: StructType) -> Column:
    """Compute the byte length of the :func:`to_datum` output without encoding it."""

    def varint_size(number: Column) -> Column:
        limits = (1 << (7 * size - 1) for size in range(1, _MAX_LONG_BYTES))
        return 1 + sum(
            (~number.between(-limit, limit - 1)).cast("int") for limit in limits
        )

    size_functions = {
        "long": varint_size,
        "double": lambda number: when(number.isNotNull(), _DOUBLE_BYTES),
        "string": lambda text: varint_size(octet_length(text)) + octet_length(text),
    }
    value_sizes = (
        size_functions[type_name](col(name))
        for type_name, name in zip(_field_type_names(schema), schema.names)
    )
    field_sizes = (
        1 + zeroifnull(n) if is_optional(field) else n
        for field, n in zip(schema, value_sizes)
    )
    return sum(field_sizes, lit(0).cast("long"))


def _field_type_names(schema: StructType) -> list[str]:
    unsupported = [
        field.simpleString()
        for field in schema
        if field.dataType.typeName() not in _WRITERS
    ]
    if unsupported:
        raise ValueError(
            f"Avro fields must be string, double or bigint, not {', '.join(unsupported)}"
        )
    return [field.dataType.typeName() for field in schema]


class _BatchDecoder:
    """Vectorized Avro decoder with one cursor per row. A row stops advancing at its first error.

    For a failed row, ``fields`` holds the number of fields attempted and ``causes`` holds an index
    into :data:`DECODE_ERROR_CAUSES`.
    """

    def __init__(self, values: pa.Array) -> None:
        values = values.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = values.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
        )
        self._bytes = np.frombuffer(data_buffer or b"\0", np.uint8)
        self._position = offsets[:-1]
        self._end = offsets[1:]
        self._present: np.ndarray | bool = True
        self.ok = values.is_valid().to_numpy(zero_copy_only=False)
        self.fields, self.causes = np.zeros((2, len(values)), np.int32)

    @property
    def remaining(self) -> np.ndarray:
        return self._end - self._position

    def read_field(self, type_name: str, optional: bool) -> pa.Array:
        self.fields += self.ok
        self._present = True
        if optional:
            union_index = self.read_long().to_numpy()
            self._require((union_index == 0) | (union_index == 1), "bad_union")
            self._present = union_index == 1
        column = getattr(self, f"read_{type_name}")()
        return pc.if_else(self._present, column, None) if optional else column

    def read_long(self) -> pa.Array:
        zigzag = np.zeros(len(self.ok), np.uint64)
        has_more = self.ok & self._present
        for shift in range(0, 7 * _MAX_LONG_BYTES, 7):
            start, consumed = self._advance(has_more)
            byte = np.where(consumed, self._bytes.take(start, mode="clip"), 0).astype(
                np.uint64
            )
            zigzag |= (byte & 0x7F) << shift
            has_more = byte > 0x7F
            if not has_more.any():
                break
        self._require(~has_more, "overlong_integer")
        return pa.array((zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64))

    def read_double(self) -> pa.Array:
        start, _ = self._advance(_DOUBLE_BYTES * self._present)
        raw = self._bytes.take(start[:, None] + np.arange(_DOUBLE_BYTES), mode="clip")
        return pa.array(raw.view("<f8").ravel())

    def read_string(self) -> pa.Array:
        declared_length = self.read_long().to_numpy()
        self._require(declared_length >= 0, "negative_length")
        start, length = self._advance(declared_length)
        output_offsets = np.cumsum(length) - length
        byte_indices = np.repeat(start - output_offsets, length) + np.arange(
            length.sum()
        )
        raw = _binary_array(self._bytes[byte_indices], length)
        is_valid_utf8 = pc.match_substring_regex(raw, _UTF8_PATTERN)
        self._require(is_valid_utf8.to_numpy(zero_copy_only=False), "invalid_utf8")
        return pc.if_else(is_valid_utf8, raw, None).view(pa.string())

    def _advance(self, num_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Advance by ``num_bytes`` and return each row's start offset and bytes consumed."""
        self._require(num_bytes <= self.remaining, "cut_off")
        start = self._position
        consumed = np.where(self.ok, num_bytes, 0)
        self._position = start + consumed
        return start, consumed

    def _require(self, condition: np.ndarray, cause: str) -> None:
        self.causes[self.ok & ~condition] = DECODE_ERROR_CAUSES.index(cause)
        self.ok &= condition


def _binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def _write_field(column: pa.Array, type_name: str, optional: bool) -> pa.Array:
    encoded = pc.if_else(column.is_valid(), _WRITERS[type_name](column), None)
    if not optional:
        return encoded
    return pc.binary_join_element_wise(b"\x02", encoded, b"").fill_null(b"\x00")


def _write_long(column: pa.Array) -> pa.Array:
    numbers = column.fill_null(0).to_numpy().astype(np.int64)
    zigzag = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    shifted = zigzag[:, None] >> np.arange(0, 7 * _MAX_LONG_BYTES, 7, dtype=np.uint64)
    varint_bytes = (shifted.astype(np.uint8) & 0x7F) | (
        (shifted > 0x7F).view(np.uint8) << 7
    )
    keep_mask = shifted > 0
    keep_mask[:, 0] = True
    return _binary_array(varint_bytes[keep_mask], keep_mask.sum(axis=1))


def _write_double(column: pa.Array) -> pa.Array:
    numbers = column.fill_null(0).to_numpy()
    canonical = np.where(np.isnan(numbers), np.nan, numbers).astype("<f8")
    return _binary_array(canonical, np.full(len(numbers), _DOUBLE_BYTES))


def _write_string(column: pa.Array) -> pa.Array:
    raw = column.cast(pa.binary())
    return pc.binary_join_element_wise(_write_long(pc.binary_length(raw)), raw, b"")


_WRITERS = {"long": _write_long, "double": _write_double, "string": _write_string}
