"""Validate JSON values against per-row JSON Schemas using Spark SQL functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_repeat,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    flatten,
    format_string,
    get,
    least,
    length,
    lit,
    map_entries,
    map_keys,
    md5,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    replace,
    reverse,
    rint,
    size,
    struct,
    substring,
    to_json,
    transform,
    try_divide,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

from quayside.llm.columns import let

_OBJECT_TYPE = "map<string,variant>"
_ARRAY_TYPE = "array<variant>"

# Maximum nesting depth supported by Spark's JSON parser.
_MAX_DEPTH = 1000

# The relative error of dividing two decimals, such as 19.99 by 0.01, in double precision.
_ROUNDING_TOLERANCE = 1e-15


def get_member(value: Column, name: str, data_type: str = "variant") -> Column:
    """Return a JSON object member as ``data_type``, or null if it is missing or cannot be cast."""
    return try_variant_get(value, f"$.{name}", data_type)


def find_violations(value: Column, schema: Column) -> Column:
    """Validate ``value`` against ``schema`` and return each violation as ``keyword at path``.

    Both columns hold JSON strings. The following keywords are supported; all others are ignored:

    - any value: ``type``, ``enum``, ``const``, ``allOf``, ``anyOf``, ``oneOf``, ``not``, and
      ``$ref``, which is reported as a violation unless it resolves within the same schema;
    - numbers: ``minimum``, ``maximum``, their ``exclusive`` forms and ``multipleOf``;
    - strings: ``minLength``, ``maxLength`` and ``pattern``;
    - arrays: ``items``, ``prefixItems``, ``minItems``, ``maxItems`` and ``uniqueItems``;
    - objects: ``required``, ``properties``, ``patternProperties``, ``additionalProperties``,
      ``minProperties`` and ``maxProperties``.

    Patterns use Java regex syntax, and an invalid pattern fails the job. The value is traversed
    breadth-first. A violation inside ``anyOf``, ``oneOf`` or ``not`` counts only against its own
    branch, and these keywords are evaluated last, from the innermost out.
    """

    def traverse(root: Column) -> Column:
        def descend(state: Column, _: Column) -> Column:
            children = flatten(
                transform(state["pending"], lambda node: _child_nodes(node, root))
            )
            next_state = make_state(
                children, concat(state["visited"], state["pending"])
            )
            return when(size(state["pending"]) > 0, next_state).otherwise(state)

        root_nodes = array(
            _make_node(
                lit("$"), try_parse_json(value), root, lit(""), _empty_string_array()
            )
        )
        initial_state = let(
            root_nodes, lambda nodes: make_state(nodes, F.slice(nodes, 1, 0))
        )
        return aggregate(_traversal_steps(value, schema), initial_state, descend)[
            "visited"
        ]

    def make_state(pending: Column, visited: Column) -> Column:
        return struct(pending.alias("pending"), visited.alias("visited"))

    def collect_violations(nodes: Column) -> Column:
        choices = reverse(flatten(transform(nodes, _schema_alternatives)))
        violations = aggregate(
            choices, flatten(transform(nodes, _node_violations)), _check_alternatives
        )
        return array_distinct(F.filter(violations, lambda v: v["branch"] == "")["text"])

    return let(let(try_parse_json(schema), traverse), collect_violations)


def _traversal_steps(value: Column, schema: Column) -> Column:
    """Return one element per possible traversal step, allowing for ``$ref`` reuse at any depth."""
    depth = regexp_count(value, lit(r"[\[{]")) + 1
    max_reuses = when(
        schema.contains('"$ref"'), least(depth, lit(_MAX_DEPTH + 1))
    ).otherwise(1)
    return array_repeat(lit(0), (regexp_count(schema, lit(r"\{")) + 2) * max_reuses)


def _make_node(
    path: Column, value: Column, schema: Column, branch: Column, refs: Column
) -> Column:
    """Build a traversal node from a value, its schema, its ``branch`` and the ``refs`` followed."""
    fields = {
        "path": path,
        "value": value,
        "schema": schema,
        "branch": branch,
        "refs": refs,
    }
    return struct(*(field.alias(name) for name, field in fields.items()))


def _make_violation(branch: Column, message: Column) -> Column:
    return struct(branch.alias("branch"), message.alias("text"))


def _try_cast_variant(value: Column, data_type: str) -> Column:
    return try_variant_get(value, "$", data_type)


def _array_or_empty(elements: Column) -> Column:
    return coalesce(elements, array())


def _empty_string_array() -> Column:
    return array().cast("array<string>")


def _child_nodes(node: Column, root: Column) -> Column:
    """Return the child nodes for a node's object properties, array items and subschemas."""
    children = concat(
        *map(
            _array_or_empty,
            [_property_nodes(node), _item_nodes(node), *_subschema_nodes(node, root)],
        )
    )
    return F.filter(
        children, lambda child: child["schema"].isNotNull() | (size(child["refs"]) > 0)
    )


def _property_nodes(node: Column) -> Column:
    schema = node["schema"]

    def expand_property(entry: Column) -> Column:
        def make_child(subschema: Column) -> Column:
            path = concat_ws(".", node["path"], entry["key"])
            return _make_node(
                path, entry["value"], subschema, node["branch"], _empty_string_array()
            )

        declared = try_element_at(
            get_member(schema, "properties", _OBJECT_TYPE), entry["key"]
        )
        patterns = _array_or_empty(
            map_entries(get_member(schema, "patternProperties", _OBJECT_TYPE))
        )
        matching = F.filter(
            patterns, lambda pattern: regexp_like(entry["key"], pattern["key"])
        )
        explicit = array_compact(concat(array(declared), matching["value"]))
        additional = array(get_member(schema, "additionalProperties"))
        schemas = let(
            explicit, lambda arr: when(size(arr) > 0, arr).otherwise(additional)
        )
        return transform(schemas, make_child)

    return flatten(
        transform(
            map_entries(_try_cast_variant(node["value"], _OBJECT_TYPE)), expand_property
        )
    )


def _item_nodes(node: Column) -> Column:
    def make_child(item: Column, index: Column) -> Column:
        prefix_schema = get(
            get_member(node["schema"], "prefixItems", _ARRAY_TYPE), index
        )
        subschema = coalesce(prefix_schema, get_member(node["schema"], "items"))
        path = format_string("%s[%d]", node["path"], index)
        return _make_node(path, item, subschema, node["branch"], _empty_string_array())

    return transform(_try_cast_variant(node["value"], _ARRAY_TYPE), make_child)


def _subschema_nodes(node: Column, root: Column) -> list[Column]:
    """Pair the node's value with each subschema. An unresolved ``$ref`` yields a null schema."""

    def make_child(
        subschema: Column, branch: Column = node["branch"], refs: Column = node["refs"]
    ) -> Column:
        return _make_node(node["path"], node["value"], subschema, branch, refs)

    def expand_branches(choice: Column) -> Column:
        return zip_with(
            choice["schemas"],
            choice["branches"],
            lambda subschema, branch: make_child(subschema, branch),
        )

    pointer = get_member(node["schema"], "$ref", "string")
    ref_node = make_child(
        _resolve_pointer(pointer, root), refs=array_append(node["refs"], pointer)
    )
    return [
        when(~array_contains(node["refs"], pointer), array(ref_node)),
        transform(
            get_member(node["schema"], "allOf", _ARRAY_TYPE),
            lambda subschema: make_child(subschema),
        ),
        flatten(transform(_schema_alternatives(node), expand_branches)),
    ]


def _resolve_pointer(pointer: Column, root: Column) -> Column:
    """Resolve a JSON pointer such as ``#/$defs/name`` in ``root``; return null if not found."""

    def resolve_token(current: Column, token: Column) -> Column:
        name = replace(replace(token, lit("~1"), lit("/")), lit("~0"), lit("~"))
        item = get(_try_cast_variant(current, _ARRAY_TYPE), token.try_cast("int"))
        return coalesce(
            try_element_at(_try_cast_variant(current, _OBJECT_TYPE), name), item
        )

    tokens = regexp_extract_all(pointer, lit("/([^/]*)"), 1)
    return when(pointer.rlike("^#(/|$)"), aggregate(tokens, root, resolve_token))


def _schema_alternatives(node: Column) -> Column:
    """Return a node's ``anyOf``, ``oneOf`` and ``not`` subschemas, with an id for each branch."""
    schema = node["schema"]

    def with_branch_ids(choice: Column) -> Column:
        message = concat_ws(" at ", choice["keyword"], node["path"])
        context = array(node["branch"], message, to_json(node["refs"]), to_json(schema))
        branch_ids = transform(
            choice["schemas"],
            lambda _, index: md5(concat_ws(" ", to_json(context), index)),
        )
        violation = _make_violation(node["branch"], message)
        return choice.withField("branches", branch_ids).withField("fault", violation)

    subschemas = {
        "anyOf": get_member(schema, "anyOf", _ARRAY_TYPE),
        "oneOf": get_member(schema, "oneOf", _ARRAY_TYPE),
        "not": array_compact(array(get_member(schema, "not"))),
    }
    choices = (
        struct(lit(k).alias("keyword"), v.alias("schemas"))
        for k, v in subschemas.items()
    )
    return transform(
        F.filter(array(*choices), lambda x: size(x["schemas"]) > 0), with_branch_ids
    )


def _check_alternatives(faults: Column, choice: Column) -> Column:
    """Add the violation for ``choice`` to ``faults`` unless the required number of branches pass."""
    num_passing = size(array_except(choice["branches"], faults["branch"]))
    keyword = choice["keyword"]
    num_expected = (keyword == "oneOf").cast("int")
    is_valid = when(keyword == "anyOf", num_passing > 0).otherwise(
        num_passing == num_expected
    )
    return when(is_valid, faults).otherwise(concat(array(choice["fault"]), faults))


def _node_violations(node: Column) -> Column:
    """Return violations of the node's own schema keywords, without descending into subschemas."""
    path = node["path"]
    value = node["value"]
    schema = node["schema"]

    def check_keywords(value_types: Column) -> Column:
        def when_type(json_type: str, expr: Column) -> Column:
            return when(array_contains(value_types, json_type), expr)

        def get_bound(keyword: str) -> Column:
            return get_member(schema, keyword, "double")

        def to_json_strings(values: Column) -> Column:
            return transform(values, lambda x: to_json(x))

        number = when_type("number", _try_cast_variant(value, "double"))
        string = when_type("string", _try_cast_variant(value, "string"))
        num_items = when_type("array", size(_try_cast_variant(value, _ARRAY_TYPE)))
        num_properties = when_type(
            "object", size(_try_cast_variant(value, _OBJECT_TYPE))
        )
        allowed_types = coalesce(
            get_member(schema, "type", "array<string>"),
            array(get_member(schema, "type", "string")),
        )
        quotient = try_divide(number, get_bound("multipleOf"))
        has_duplicates = num_items > size(
            array_distinct(to_json_strings(_try_cast_variant(value, _ARRAY_TYPE)))
        )
        rules = {
            "$ref": schema.isNull() & (size(node["refs"]) > 0),
            "forbidden": to_json(schema) == "false",
            "type": ~arrays_overlap(value_types, allowed_types),
            "enum": ~array_contains(
                to_json_strings(get_member(schema, "enum", _ARRAY_TYPE)), to_json(value)
            ),
            "const": to_json(get_member(schema, "const")) != to_json(value),
            "minimum": number < get_bound("minimum"),
            "maximum": number > get_bound("maximum"),
            "exclusiveMinimum": number <= get_bound("exclusiveMinimum"),
            "exclusiveMaximum": number >= get_bound("exclusiveMaximum"),
            "multipleOf": F.abs(quotient - rint(quotient))
            > _ROUNDING_TOLERANCE * F.abs(quotient),
            "minLength": length(string) < get_bound("minLength"),
            "maxLength": length(string) > get_bound("maxLength"),
            "pattern": ~regexp_like(string, get_member(schema, "pattern", "string")),
            "minItems": num_items < get_bound("minItems"),
            "maxItems": num_items > get_bound("maxItems"),
            "uniqueItems": when(
                get_member(schema, "uniqueItems", "boolean"), has_duplicates
            ),
            "minProperties": num_properties < get_bound("minProperties"),
            "maxProperties": num_properties > get_bound("maxProperties"),
        }
        messages = (
            when(fails, concat(lit(f"{keyword} at "), path))
            for keyword, fails in rules.items()
        )
        return array_compact(array(*messages))

    required = get_member(schema, "required", "array<string>")
    missing = _array_or_empty(
        array_except(required, map_keys(_try_cast_variant(value, _OBJECT_TYPE)))
    )
    messages = concat(
        let(_json_types(value), check_keywords),
        transform(missing, lambda name: format_string("required at %s.%s", path, name)),
    )
    return transform(messages, lambda message: _make_violation(node["branch"], message))


def _json_types(value: Column) -> Column:
    """Return a value's JSON Schema types. A whole number is both ``number`` and ``integer``."""

    def infer_types(first_char: Column) -> Column:
        return (
            when(first_char == "{", lit(["object"]))
            .when(first_char == "[", lit(["array"]))
            .when(first_char == '"', lit(["string"]))
            .when(first_char == "n", lit(["null"]))
            .when(first_char.isin("t", "f"), lit(["boolean"]))
            .when(
                _try_cast_variant(value, "double") % 1 == 0, lit(["number", "integer"])
            )
            .otherwise(lit(["number"]))
        )

    return let(substring(to_json(value), 1, 1), infer_types)
