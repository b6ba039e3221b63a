"""JSON codec: permissive decoding, error flags and exact serialized output."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import col, from_json
from pyspark.sql.types import StructType

from quayside.functions.json import CORRUPT_RECORD_COLUMN, from_object
from quayside.operators.codecs import decode_json, decode_mixed, encode_json
from quayside.schemas import EVENT_SCHEMA
from tests.samples import LONG_MAX, LONG_MIN, Event, as_avro, as_json, make_df

NULL_EVENT = Event(None, None, None, None)

# Synthetic edge-case and corrupt payloads, as (value, expected event, expected error).
CASES = [
    (as_json(Event()), Event(), None),
    (b'{"user":"a","x":{"ts":2}}', NULL_EVENT._replace(user="a"), None),
    (b' \n{"user":"a"} junk {', NULL_EVENT._replace(user="a"), None),
    (b'{"\\u0075ser":"\\u00e9\\n"}', NULL_EVENT._replace(user="é\n"), None),
    (b"{}", NULL_EVENT, None),
    (b'{"USER":"a"}', NULL_EVENT, None),
    (b'{"user":"a","user":null}', NULL_EVENT, None),
    (
        b'{"user":7,"event":{"a": [1, true]}}',
        Event("7", '{"a":[1,true]}', None, None),
        None,
    ),
    (b'{"amount":2,"ts":-9223372036854775808}', Event(None, None, 2.0, LONG_MIN), None),
    (b'{"amount":NaN}', NULL_EVENT._replace(amount=math.nan), None),
    (b'{"amount":"-Infinity"}', NULL_EVENT._replace(amount=-math.inf), None),
    (b'{"amount":"x","amount":1e2}', NULL_EVENT._replace(amount=100.0), None),
    (b'{"amount":1,"amount":"x"}', NULL_EVENT, "malformed"),
    (
        b'{"amount":"1.5","ts":"1","user":"a"}',
        NULL_EVENT._replace(user="a"),
        "malformed",
    ),
    (b'{"amount":{"user":"b"},"user":"a"}', NULL_EVENT._replace(user="a"), "malformed"),
    (b'{"amount":"NaN","ts":1.0}', NULL_EVENT._replace(amount=math.nan), "malformed"),
    (b'{"amount":"","ts":5}', NULL_EVENT._replace(ts=5), "malformed"),
    (
        b'{"ts":9223372036854775808,"user":"a"}',
        NULL_EVENT._replace(user="a"),
        "malformed",
    ),
    (b'{"user":"a","event":', None, "malformed"),
    (b'{"user":"a","event":"cli', None, "malformed"),
    (b'{"user":"a","amount":"x"', None, "malformed"),
    (b'{"user":"a",}', None, "malformed"),
    (b'[{"user":"a"}]', None, "malformed"),
    (b'"{}"', None, "malformed"),
    (b"null", None, "malformed"),
    (b"", None, "malformed"),
    (as_avro(Event()), None, "malformed"),
    (None, None, "null_value"),
]


@pytest.fixture(scope="module")
def outcomes(spark):
    rows = decode_json(
        make_df(spark, "value binary", [case[:1] for case in CASES])
    ).collect()
    return {row.value: (row.data and Event(*row.data), row.error) for row in rows}


@pytest.mark.parametrize(("value", "event", "error"), CASES)
def test_decode_json_returns_expected_event_and_error(outcomes, value, event, error):
    assert repr(outcomes[value]) == repr((event, error))


def test_from_object_matches_spark_from_json_on_mutated_payloads(spark):
    valid_payload = b'{"user":"event","event":"a:b,}","amount":-10.25,"ts":170,"v":"2","tss":3,"on":true}'
    # Deliberately corrupt the payload by inserting, replacing or deleting bytes at each position.
    replacements = [
        b"",
        *map(str.encode, '"\\,:{}0-.e \té'),
        b"\xff",
        b"9" * 17,
        b',"ts":1',
    ]
    values = {
        valid_payload[:position] + replacement + valid_payload[position + num_removed :]
        for position in range(len(valid_payload) + 1)
        for replacement in replacements
        for num_removed in (0, 1)
    }
    permissive_schema = f"{EVENT_SCHEMA.toDDL()}, {CORRUPT_RECORD_COLUMN} string"
    text = col("value").cast("string")
    expected = from_json(
        text, permissive_schema, {"columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}
    )
    df = make_df(spark, "value binary", zip(values)).repartition(2)
    assert (
        df.filter(
            ~from_object(col("value"), EVENT_SCHEMA).eqNullSafe(expected)
        ).collect()
        == []
    )


def test_round_trip_with_custom_schema(spark):
    schema = StructType.fromDDL("`page id` int, tags array<string>")
    values = encode_json(make_df(spark, schema, [(3, ["a"])]), schema).select("value")
    assert tuple(decode_json(values, schema).first().data) == (3, ["a"])


def test_error_is_reported_when_malformed_field_is_not_selected(spark):
    values = make_df(spark, "value binary", [(b'{"user":"a","ts":"x"}',)]).repartition(
        1
    )
    assert tuple(decode_json(values).select("data.user", "error").first()) == (
        "a",
        "malformed",
    )


def test_encoded_json_is_compact_in_schema_order_and_includes_nulls(spark):
    events = make_df(
        spark, EVENT_SCHEMA, [Event("u_k2m9x4", "view", 7.0, 1742800000000), NULL_EVENT]
    )
    assert [
        row.value
        for row in encode_json(events.select(*reversed(EVENT_SCHEMA.names))).collect()
    ] == [
        b'{"user":"u_k2m9x4","event":"view","amount":7.0,"ts":1742800000000}',
        b'{"user":null,"event":null,"amount":null,"ts":null}',
    ]


def test_round_trip_preserves_edge_case_events(spark):
    events = [
        Event('"\\\n\0\t', "😀é", math.nan, LONG_MAX),
        Event("", " ", -math.inf, LONG_MIN),
        Event("x" * 9000, "'", 5e-324, 0),
        Event(amount=1.7976931348623157e308),
        NULL_EVENT,
    ]
    rows = decode_json(
        encode_json(make_df(spark, EVENT_SCHEMA, events)).select("value")
    ).collect()
    assert repr([Event(*row.data) for row in rows]) == repr(events)


def test_decode_mixed_detects_format_of_each_value(spark):
    values = [as_json(Event()), as_avro(Event()), as_avro(Event()) + b"\0", b"", None]
    rows = decode_mixed(make_df(spark, "value binary", zip(values))).collect()
    assert [row.format for row in rows] == [
        "json",
        "avro",
        "unknown",
        "unknown",
        "unknown",
    ]
    assert [row.data and Event(*row.data) for row in rows] == [
        Event(),
        Event(),
        None,
        None,
        None,
    ]
