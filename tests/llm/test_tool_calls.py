"""Test formatting and validation of tool-call transcripts. All chat turns here are synthetic."""

from __future__ import annotations

import json
from random import Random

import pytest
from pyspark.sql.functions import col

from quayside.llm.json_schema import find_violations
from quayside.llm.tool_calls import format_transcripts
from quayside.operators import skew
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_df_with_extra_columns,
    random_text,
)
from tests.samples import make_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {"x": {"type": "integer"}},
    "required": ["x"],
}


def make_tool_call(
    call_id: str, *depends_on: str, name: str = "any", arguments: object = None
) -> str:
    body = {
        "name": name,
        "id": call_id,
        "depends_on": depends_on,
        "arguments": arguments or {},
    }
    return f"<tool_call>{json.dumps(body, indent=1)}</tool_call>"


def result(call_id: str, content: object = "ok") -> str:
    return f"<tool_response>{json.dumps({'id': call_id, 'content': content})}</tool_response>"


def collect_formatted_records(spark, turns: list[tuple], **options) -> list:
    tools = [
        ("add", json.dumps(ADD_TOOL_SCHEMA)),
        ("any", None),
        ("any", None),
        (None, "{}"),
    ]
    records_df = format_transcripts(
        make_df_with_extra_columns(spark, turns, TURN_SCHEMA),
        make_df_with_extra_columns(spark, tools, "name string, parameters string"),
        **options,
    )
    assert_no_python_udfs(records_df)
    return records_df.orderBy("conv_id", "part", "split").collect()


def to_canonical_json(*messages: dict) -> str:
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    return json.dumps({"messages": messages}, **json_options)


def test_calls_are_ordered_and_followed_by_their_results_in_canonical_json(spark):
    calls = make_tool_call(
        "b", "a", name="add", arguments='{"y": [1.50], "x": 2}'
    ) + make_tool_call("a")
    turns = [
        (1, 0, "user", 'Add "é"\n\\'),
        (1, 1, "assistant", f"One moment. {calls}"),
        (1, 2, "tool", result("b", {"z": None, "sum": 3})),
        (1, 3, "tool", result("a")),
        (1, 4, "assistant", "3"),
    ]
    ordered_calls = [
        {"id": "a", "name": "any", "arguments": {}},
        {
            "id": "b",
            "name": "add",
            "arguments": {"x": 2, "y": [1.5]},
            "depends_on": ["a"],
        },
    ]
    expected = to_canonical_json(
        {"role": "user", "content": 'Add "é"\n\\'},
        {"role": "assistant", "content": "One moment.", "tool_calls": ordered_calls},
        {"role": "tool", "tool_call_id": "a", "content": "ok"},
        {"role": "tool", "tool_call_id": "b", "content": {"sum": 3, "z": None}},
        {"role": "assistant", "content": "3"},
    )
    assert collect_formatted_records(spark, turns[::-1] + turns) == [
        (1, 0, 0, 5, 2, 2, [], True, expected)
    ]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_reports_every_validation_error(spark, monkeypatch, broadcasts):
    monkeypatch.setattr(skew, "fits_broadcast", lambda *_: broadcasts)
    a, b = result("a"), result("b")
    cases = [
        ([make_tool_call("a")], ["a: missing_result"]),
        ([a], ["a: orphan_result"]),
        ([a, make_tool_call("a")], ["a: missing_result", "a: orphan_result"]),
        ([make_tool_call("a"), a, a], ["a: orphan_result"]),
        ([make_tool_call("a"), a, make_tool_call("a")], ["a: duplicate_id"]),
        ([make_tool_call("a", name="new"), a], ["a: unknown_tool"]),
        (
            [make_tool_call("a", name="add", arguments={"x": "1"}), a],
            ["a: type at $.x"],
        ),
        ([make_tool_call("a", name="add"), a], ["a: required at $.x"]),
        ([make_tool_call("a", arguments=[1]), a], ["a: malformed_call"]),
        (['<tool_call>{"id": "a", "na'], ["malformed_call"]),
        (["<tool_response>}</tool_response>"], ["orphan_result"]),
        ([make_tool_call("a", "z"), a], ["a: unknown_dependency"]),
        (
            [make_tool_call("a", "b"), a, make_tool_call("b"), b],
            ["a: later_dependency"],
        ),
        ([make_tool_call("a"), a, make_tool_call("b", "a"), b], []),
        (
            [make_tool_call("a", "b") + make_tool_call("b", "a"), a + b],
            [f"{n}: cyclic_dependency" for n in "ab"],
        ),
    ]
    turns = [
        (conv_id, turn, "tool" if "response>" in text else "assistant", text)
        for conv_id, (texts, _) in enumerate(cases)
        for turn, text in enumerate(texts)
    ]
    records = collect_formatted_records(spark, turns)
    assert [record.errors for record in records] == [errors for _, errors in cases]
    assert all(
        record.json == to_canonical_json(*json.loads(record.json)["messages"])
        for record in records
    )
    assert all(
        record.n_messages >= len(texts) for record, (texts, _) in zip(records, cases)
    )


def test_shuffled_calls_are_topologically_sorted(spark):
    rng = Random(0)
    deps = {
        f"c{n}": [f"c{m}" for m in range(n) if rng.random() < 0.2] for n in range(40)
    }
    text = "".join(
        make_tool_call(call_id, *deps[call_id])
        for call_id in rng.sample(list(deps), len(deps))
    )
    (record,) = collect_formatted_records(spark, [(1, 0, "assistant", text)])
    order = [
        call["id"] for call in json.loads(record.json)["messages"][0]["tool_calls"]
    ]
    assert sorted(order) == sorted(deps)
    assert all(
        order.index(dep) < order.index(call_id)
        for call_id in deps
        for dep in deps[call_id]
    )


def test_long_conversations_and_tied_turns_are_split_without_breaking_call_links(spark):
    turns = [
        (1, 9, "assistant", make_tool_call("a")),
        (1, 10, "user", "?"),
        (1, 25, "tool", result("a")),
    ]
    turns += [(2, 0, "user", f"tie {i}") for i in range(100)]
    first, second, *tied_records = collect_formatted_records(
        spark, turns, turns_per_record=10
    )
    assert [(record.part, record.n_messages) for record in (first, second)] == [
        (0, 2),
        (1, 1),
    ]
    assert first.valid and second.valid
    sizes = [record.n_messages for record in tied_records]
    assert sum(sizes) == 100 and max(sizes) <= 20


def test_preserves_nulls_and_empty_and_long_texts(spark):
    long_text = random_text(1, 200_000)
    turns = [
        (None,) * 4,
        (None, 0, "assistant", make_tool_call("a")),
        (None, 1, "tool", result("a")),
    ]
    turns += [
        (1, 0, "user", ""),
        (1, 1, "assistant", long_text),
        (1, 2, "user", make_tool_call("x")),
    ]
    null_turn_record, null_id_record, text_record = collect_formatted_records(
        spark, turns
    )
    assert null_turn_record.json == to_canonical_json({"role": None, "content": None})
    assert (null_id_record.n_linked, null_id_record.valid) == (1, True)
    assert text_record.json == to_canonical_json(
        *({"role": r, "content": text} for _, _, r, text in turns[3:])
    )


def test_empty_input_returns_no_records(spark):
    assert collect_formatted_records(spark, []) == []


def test_validates_basic_keywords_and_deeply_nested_schemas(spark):
    nested_schema = {"type": "string"}
    nested_value = 1
    for _ in range(8):
        nested_schema = {"items": nested_schema}
        nested_value = [nested_value]
    cases = [
        (nested_schema, nested_value, ["type at $" + "[0]" * 8]),
        ({"type": "integer"}, 2.0, []),
        ({"type": "integer"}, 2.5, ["type at $"]),
        ({"type": "number"}, True, ["type at $"]),
        ({"type": ["string", "null"]}, None, []),
        ({"type": "object", "required": ["a"]}, "{}", ["type at $"]),
        ({"enum": [1, {"b": 1, "a": 2}]}, {"a": 2, "b": 1}, []),
        ({"enum": [1], "const": 1}, "1", ["enum at $", "const at $"]),
        (
            {"items": {"minimum": 1, "maximum": 2}},
            [0, 1, 2, 3, "9"],
            ["minimum at $[0]", "maximum at $[3]"],
        ),
        (
            {"items": {"minLength": 1, "maxLength": 1}},
            ["", "é", "ab", 10],
            ["minLength at $[0]", "maxLength at $[2]"],
        ),
        (
            {"items": {"minItems": 1, "maxItems": 1}},
            [[], [1], [1, 2]],
            ["minItems at $[0]", "maxItems at $[2]"],
        ),
        (
            {**ADD_TOOL_SCHEMA, "additionalProperties": False},
            {"x": 1, "b": 2},
            ["forbidden at $.b"],
        ),
        ({"additionalProperties": False}, {"b": 2}, ["forbidden at $.b"]),
        (ADD_TOOL_SCHEMA, {"x": None}, ["type at $.x"]),
    ]
    assert_violations(spark, cases)


def test_validates_patterns_bounds_and_tuples(spark):
    tuple_schema = {
        "prefixItems": [{"type": "string"}, {"type": "integer"}],
        "items": False,
    }
    pattern_schema = {
        "patternProperties": {"^x-": {"type": "string"}},
        "additionalProperties": False,
    }
    cases = [
        ({"items": {"pattern": r"^\d+$"}}, ["12", "1a", 1.5], ["pattern at $[1]"]),
        (
            {"items": {"exclusiveMinimum": 0, "exclusiveMaximum": 2}},
            [0, 1, 2],
            ["exclusiveMinimum at $[0]", "exclusiveMaximum at $[2]"],
        ),
        (
            {"items": {"multipleOf": 0.01}},
            [19.99, 0, -3, 0.015],
            ["multipleOf at $[3]"],
        ),
        (
            {"items": {"uniqueItems": True}},
            [[1, "1"], [{"a": 1, "b": 2}, {"b": 2, "a": 1.0}]],
            ["uniqueItems at $[1]"],
        ),
        (
            {"items": {"minProperties": 1, "maxProperties": 1}},
            [{}, {"a": 1}, {"a": 1, "b": 2}],
            ["minProperties at $[0]", "maxProperties at $[2]"],
        ),
        (tuple_schema, ["a", 1], []),
        (tuple_schema, [1, 1, 1], ["type at $[0]", "forbidden at $[2]"]),
        (
            pattern_schema,
            {"x-a": "b", "x-c": 1, "y": "d"},
            ["type at $.x-c", "forbidden at $.y"],
        ),
    ]
    assert_violations(spark, cases)


def test_validates_schema_composition_and_resolves_refs(spark):
    nullable_schema = {"anyOf": [{"$ref": "#/$defs/a~1b.c"}, {"type": "null"}]}
    array_schema = {"items": nullable_schema, "$defs": {"a/b.c": ADD_TOOL_SCHEMA}}
    tree_schema = {
        "properties": {"x": {"type": "integer"}, "below": {"items": {"$ref": "#"}}}
    }
    one_of_schema = {"oneOf": [{"multipleOf": 2}, {"multipleOf": 3}]}
    cases = [
        (
            array_schema,
            [None, {"x": 1}, {"x": "1"}, {}],
            ["anyOf at $[2]", "anyOf at $[3]"],
        ),
        (
            tree_schema,
            {"below": [{"below": [{"x": 1}, {"x": "1"}]}]},
            ["type at $.below[0].below[1].x"],
        ),
        ({"items": one_of_schema}, [2, 3, 5, 6], ["oneOf at $[2]", "oneOf at $[3]"]),
        ({"items": {"not": one_of_schema}}, [2, 5, 6], ["not at $[0]"]),
        (
            {"allOf": [ADD_TOOL_SCHEMA, {"required": ["y"]}]},
            {"x": 0.5},
            ["required at $.y", "type at $.x"],
        ),
        ({"allOf": [{"$ref": "#"}, {"$ref": "#"}], "type": "string"}, 1, ["type at $"]),
        (
            {"$ref": "#/allOf/0/not", "allOf": [{"not": ADD_TOOL_SCHEMA}]},
            {},
            ["required at $.x"],
        ),
        ({"$ref": "#/$defs/absent"}, 1, ["$ref at $"]),
        ({"$ref": "other.json#/it's?"}, 1, ["$ref at $"]),
    ]
    assert_violations(spark, cases)


def assert_violations(spark, cases: list[tuple]) -> None:
    rows = [(json.dumps(value), json.dumps(schema)) for schema, value, _ in cases]
    df = make_df(spark, "value string, schema string", rows)
    actual = df.select(find_violations(col("value"), col("schema"))).collect()
    assert [row[0] for row in actual] == [expected for *_, expected in cases]
