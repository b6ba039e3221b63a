"""Tests for raw Avro datums: exact bytes, malformed input and parity with the reference codec."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from quayside.functions.avro import datum_size
from quayside.operators.codecs import decode_avro, encode_avro
from quayside.schemas import EVENT_SCHEMA
from tests.samples import (
    LONG_MAX,
    LONG_MIN,
    Event,
    as_avro,
    as_json,
    make_df,
    from_avro,
)

# Records mapped to the bytes that Apache Avro's Java library writes for them.
TEST_VECTORS = {
    Event("u_ab12cd", "click", 12.5, 1700000000000): (
        "10755F6162313263640A636C69636B000000000000294080A0ABFEF962"
    ),
    Event("", "", 0.0, -1): "0000000000000000000001",
    Event("é", "view", -1.5, 64): "04C3A90876696577000000000000F8BF8001",
    Event("u_zzzzzz", "login", 10.01, LONG_MAX): (
        "10755F7A7A7A7A7A7A0A6C6F67696E85EB51B81E052440FEFFFFFFFFFFFFFFFF01"
    ),
    Event("a", "b", 1.0, LONG_MIN): "02610262000000000000F03FFFFFFFFFFFFFFFFFFF01",
}

EVENTS = st.builds(
    Event, st.text(), st.text(), st.floats(), st.integers(LONG_MIN, LONG_MAX)
)

# Each example is a batch of rows and triggers a Spark job, so generate a few large examples.
few_large_batches = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@st.composite
def damaged_datums(draw) -> bytes:
    value = as_avro(draw(EVENTS))
    position = draw(st.integers(0, len(value)))
    return (
        value[:position]
        + draw(st.binary(max_size=3))
        + value[position + draw(st.integers(0, 2)) :]
    )


def decode_values(spark, values):
    rows = decode_avro(
        make_df(spark, "value binary", zip(values)).coalesce(1)
    ).collect()
    return [row.data and (Event(*row.data), row.trailing_bytes) for row in rows]


def encode_events(spark, events):
    return [
        row.value
        for row in encode_avro(
            make_df(spark, EVENT_SCHEMA, events).coalesce(1)
        ).collect()
    ]


def test_encodes_and_decodes_known_vectors(spark):
    values = [bytes.fromhex(hex_value) for hex_value in TEST_VECTORS.values()]
    assert encode_events(spark, TEST_VECTORS) == values
    assert decode_values(spark, values) == [(event, 0) for event in TEST_VECTORS]


def test_event_with_null_field_encodes_to_null(spark):
    events = [Event()._replace(**{name: None}) for name in EVENT_SCHEMA.names]
    assert encode_events(spark, [*events, Event()]) == [None] * 4 + [as_avro(Event())]


def test_nan_encoding_is_canonical(spark):
    values = encode_events(
        spark, [Event("", "", math.nan, 0), Event("", "", -math.nan, 0)]
    )
    assert values == [bytes.fromhex("0000000000000000F87F00")] * 2


def test_decode_error_reports_field_and_reason(spark):
    # Synthetic malformed payloads.
    expected_errors = {
        None: ("value", "null_value"),
        b"": ("user", "cut_off"),
        b"\xfe\xff\xff\xff\x7f": ("user", "cut_off"),
        b"\x01": ("user", "negative_length"),
        b"\x00\x02\xff": ("event", "invalid_utf8"),
        bytes(9): ("amount", "cut_off"),
        bytes(10) + b"\x80" * 9: ("ts", "cut_off"),
        bytes(10) + b"\x80" * 10: ("ts", "overlong_integer"),
        bytes(11): None,
    }
    rows = decode_avro(make_df(spark, "value binary", zip(expected_errors))).collect()
    assert {row.value: row.detail for row in rows} == expected_errors


def test_truncated_datum_fails_without_affecting_other_rows(spark):
    datum = as_avro(Event())
    prefixes = [datum[:size] for size in range(len(datum) + 1)]
    assert decode_values(spark, prefixes) == [None] * len(datum) + [(Event(), 0)]


def test_malformed_values_report_error_reason(spark):
    bytes_after_user = as_avro(Event(user=""))[1:]
    # Synthetic, deliberately corrupted payloads.
    malformed = [
        b"",
        as_json(Event()),
        b"\x01" + bytes_after_user,
        b"\x80" * 10 + b"\x00" + bytes_after_user,
        b"\xfe" + b"\xff" * 8 + b"\x01" + bytes_after_user,
        b"\x04\xc0\x80" + bytes_after_user,
        b"\x06\xed\xa0\x80" + bytes_after_user,
    ]
    rows = decode_avro(
        make_df(spark, "value binary", zip([None, *malformed]))
    ).collect()
    assert [row.error for row in rows] == ["null_value"] + ["malformed"] * len(
        malformed
    )
    assert {row.data for row in rows} == {None}


def test_accepts_blank_records_trailing_bytes_and_padded_varints(spark):
    values = [bytes(11), as_avro(Event()) + b"\xff", b"\x80" * 9 + bytes(11)]
    blank_event = Event("", "", 0.0, 0)
    assert decode_values(spark, values) == [
        (blank_event, 0),
        (Event(), 1),
        (blank_event, 0),
    ]


@few_large_batches
@given(events=st.lists(EVENTS, min_size=30, max_size=60))
def test_arbitrary_events_round_trip(spark, events):
    events = [*events, Event(user="ü" * 9000)]
    encoded_df = encode_avro(make_df(spark, EVENT_SCHEMA, events)).select(
        "value", datum_size(EVENT_SCHEMA)
    )
    values, sizes = zip(*encoded_df.collect())
    assert list(sizes) == [len(value) for value in values]
    assert repr([from_avro(value) for value in values]) == repr(
        [(event, 0) for event in events]
    )
    assert repr(decode_values(spark, values)) == repr([(event, 0) for event in events])


@few_large_batches
@given(values=st.lists(damaged_datums() | st.binary(), min_size=40, max_size=80))
def test_batch_decoding_matches_reference_decoder(spark, values):
    assert repr(decode_values(spark, values)) == repr(
        [from_avro(value) for value in values]
    )


def test_supports_custom_flat_schemas(spark):
    schema = StructType.fromDDL("id bigint, weight double, note string")
    encoded_df = encode_avro(make_df(spark, schema, [(-3, 0.5, "ok")]), schema).select(
        "value"
    )
    assert tuple(decode_avro(encoded_df, schema).first().data) == (-3, 0.5, "ok")


def test_rejects_unsupported_types_before_any_job_runs(spark):
    with pytest.raises(ValueError, match="tags:array"):
        decode_avro(
            make_df(spark, "value binary", []), StructType.fromDDL("tags array<string>")
        )
