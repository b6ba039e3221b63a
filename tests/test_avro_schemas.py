"""Tests for Avro schemas: JSON serialization, optional fields, validation and evolution."""

from __future__ import annotations

import json

import pytest

from quayside.avro_schemas import parse_schema, schema_json
from quayside.functions.avro import datum_size
from quayside.operators.codecs import decode_avro, encode_avro
from quayside.operators.evolution import SchemaStore
from quayside.schemas import EVENT_SCHEMA
from tests.samples import make_df


def make_record_schema(**fields) -> str:
    avro_fields = [
        {"name": name, **(spec if isinstance(spec, dict) else {"type": spec})}
        for name, spec in fields.items()
    ]
    return json.dumps({"type": "record", "name": "Event", "fields": avro_fields})


def test_schemas_round_trip_through_json():
    assert schema_json(EVENT_SCHEMA) == make_record_schema(
        user="string", event="string", amount="double", ts="long"
    )
    assert parse_schema(schema_json(EVENT_SCHEMA)) == EVENT_SCHEMA
    optional_field = {"type": ["null", "long"], "default": None}
    schema_text = make_record_schema(
        a=optional_field, b={"type": "string", "default": ""}
    )
    assert schema_json(parse_schema(schema_text)) == schema_text


@pytest.mark.parametrize(
    "text",
    [
        "{",
        '"string"',
        make_record_schema(),
        make_record_schema(a="int"),
        make_record_schema(a=["long", "null"]),
        make_record_schema(a={"type": {"type": "array", "items": "long"}}),
        make_record_schema(a={"type": "long", "default": "1"}),
        make_record_schema(a="long", A="long"),
        make_record_schema(**{"a.b": "long"}),
    ],
)
def test_rejects_unsupported_schema(text):
    with pytest.raises(ValueError):
        parse_schema(text)


def test_optional_field_encodes_as_union_index_then_value(spark):
    schema_text = make_record_schema(
        a=["null", "string"], b=["null", "double"], c=["null", "long"], d="long"
    )
    schema = parse_schema(schema_text)
    hex_by_row = {
        (None, None, None, 1): "00000002",
        ("", 1.0, -1, 0): "020002000000000000F03F020100",
        ("é", None, 64, 2): "0204C3A90002800104",
    }
    encoded_df = encode_avro(make_df(spark, schema, hex_by_row), schema)
    actual = encoded_df.select("value", datum_size(schema)).collect()
    assert actual == [
        (bytes.fromhex(hex_value), len(hex_value) // 2)
        for hex_value in hex_by_row.values()
    ]
    # The last value is a synthetic payload with an out-of-range union index.
    values_df = make_df(
        spark, "value binary", [*((row.value,) for row in actual), (b"\x00\x04",)]
    )
    *valid_rows, invalid_row = decode_avro(values_df, schema).collect()
    assert [tuple(row.data) for row in valid_rows] == list(hex_by_row)
    assert invalid_row.detail == ("b", "bad_union")


def test_resolves_fields_by_name_across_schema_versions(spark, tmp_path):
    store = SchemaStore(spark, str(tmp_path))
    store.register(1, make_record_schema(gone="string", n="long"))
    store.register(
        258, make_record_schema(n="double", added={"type": "string", "default": "none"})
    )
    # Synthetic payloads: the last three have an unknown schema ID, a bad magic byte and no header.
    hex_values = ["0000000001026106", "0000000102000000000000F03F0262"]
    hex_values += ["000000000900", "0100000001026106", "00"]
    values_df = make_df(
        spark, "value binary", [(bytes.fromhex(hex_value),) for hex_value in hex_values]
    )
    decoded_rows = store.wire_format().decode(values_df, store.schemas()[258]).collect()
    actual = [row.data or row.error for row in decoded_rows]
    assert actual == [(3.0, "none"), (1.0, "b"), *["malformed"] * 3]


@pytest.mark.parametrize(
    ("number", "text", "complaint"),
    [
        (2, make_record_schema(a=["null", "double"], b="long"), "needs a default"),
        (2, make_record_schema(a=["null", "long"]), "cannot be read"),
        (2, make_record_schema(a="double"), "must be optional"),
        (1, make_record_schema(a=["null", "string"]), "higher id"),
    ],
)
def test_rejects_backward_incompatible_schema(spark, tmp_path, number, text, complaint):
    store = SchemaStore(spark, str(tmp_path))
    for _ in range(2):
        store.register(1, make_record_schema(a=["null", "double"]))
    with pytest.raises(ValueError, match=complaint):
        store.register(number, text)
    assert list(store.schemas()) == [1]
