"""Convert chat logs with tool calls to canonical JSON transcripts using only Spark SQL functions.

Assistant turns contain calls and ``tool`` turns contain their results, as tagged JSON blocks::

    <tool_call>{"id": "b", "name": "add", "arguments": {"x": 1}, "depends_on": ["a"]}</tool_call>
    <tool_response>{"id": "b", "content": 2}</tool_response>

Calls and results may be logged in any order. A transcript lists each message's calls in dependency
order, immediately followed by their results in the same order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    btrim,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    nullif,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
    zeroifnull,
)

from quayside.llm.columns import let, salted_left_join, num_splits
from quayside.llm.json_schema import get_member, find_violations
from quayside.storage import materialize

# An unclosed block extends to the end of its turn.
_CALL_PATTERN = r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)"
_RESULT_PATTERN = r"(?s)<tool_response>(.*?)(?:</tool_response>|\z)"

_TURN_COLUMNS = ("conv_id", "turn", "turn_key")


def format_transcripts(
    turns: DataFrame, tools: DataFrame, *, turns_per_record: int = 1024
) -> DataFrame:
    """Link, order, validate and serialize rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``tools`` holds each tool's ``name`` and the JSON Schema of its arguments as ``parameters``. If a
    name has several schemas, the lexicographically smallest is used. Returns one record per
    conversation: compact ``json`` with sorted keys, ``n_messages``, ``n_calls``, ``n_linked``,
    ``errors``, and ``valid`` (true if there are no errors). Errors never cause data to be dropped:

    - ``malformed_call``: the id or name is missing, or the arguments are not an object;
    - ``unknown_tool``, or the schema keyword that the arguments violate, with their path;
    - ``duplicate_id``: an earlier call in the conversation has the same id and gets the result;
    - ``cyclic_dependency`` (these calls sort last), ``unknown_dependency``, ``later_dependency``;
    - ``missing_result``, and ``orphan_result`` for a result that is malformed, has no matching call,
      precedes its call or is not the call's first result. Orphan results stay in their own turn.

    To bound task memory, each range of ``turns_per_record`` turn numbers is a ``part`` with its own
    record. A part that exceeds that many rows because of tied turn numbers is hash-partitioned into
    numbered ``split``s. Calls and results are linked across records.

    Rows are deduplicated, and ties are broken by a hash of role and text. Null ids form one
    conversation, null turns form one part, and a null role or text becomes JSON null. Empty and long
    texts are unchanged. Other columns are ignored, and empty input produces no records.
    """
    turns = turns.select(
        "conv_id",
        col("turn").cast("long"),
        *(col(c).cast("string") for c in ("role", "text")),
    ).withColumn("turn_key", xxhash64("role", isnull("role"), "text"))
    calls = materialize(_extract_calls(turns), "tool-calls")
    results = materialize(_extract_results(turns), "tool-results")
    links = materialize(_link_calls_to_results(calls, results), "tool-links")
    entry_dfs = [
        _build_turn_entries(turns),
        _build_result_entries(results, links),
        _find_call_errors(calls, links, tools),
        _find_dependency_errors(calls, links),
    ]
    entries = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), entry_dfs
    )
    return _build_records(entries, turns, turns_per_record)


def _extract_blocks(pattern: str, role: str) -> Column:
    matches = when(col("role") == role, regexp_extract_all("text", lit(pattern), 1))
    return coalesce(matches, array())


def _text_outside_blocks(pattern: str) -> Column:
    """Return the turn's trimmed text with matching blocks removed, or null if none remains."""
    return nullif(btrim(regexp_replace("text", pattern, ""), lit(" \t\r\n")), lit(""))


def _link_key(call_id: Column | str) -> Column:
    """Build a join key from the conversation id, which may be null, and a call id."""
    return to_json(array(col("conv_id").cast("string"), call_id)).alias("link_key")


def _position() -> Column:
    return struct("turn", "turn_key", "step")


def _json_object(**members: Column) -> Column:
    """Build a JSON object from already serialized values, sorting keys and omitting nulls."""
    pairs = [concat(lit(f'"{name}":'), members[name]) for name in sorted(members)]
    return concat(lit("{"), concat_ws(",", *pairs), lit("}"))


def _json_array(elements: Column) -> Column:
    return concat(lit("["), array_join(elements, ","), lit("]"))


def _json_string(text: Column) -> Column:
    return btrim(to_json(array(text)), lit("[]"))


def _ordered_calls() -> Column:
    """Parse a turn's calls and return them in topological order."""

    def parse_call(block: Column, call: Column) -> Column:
        # Reading a member as a string also unwraps arguments that were sent as a JSON string.
        raw_arguments = coalesce(get_member(call, "arguments", "string"), lit("{}"))
        arguments = coalesce(
            to_json(try_parse_json(raw_arguments)), _json_string(raw_arguments)
        )
        dependencies = array_compact(get_member(call, "depends_on", "array<string>"))
        return struct(
            get_member(call, "id", "string").alias("id"),
            get_member(call, "name", "string").alias("name"),
            when(call.isNull(), _json_string(block))
            .otherwise(arguments)
            .alias("arguments"),
            coalesce(sort_array(array_distinct(dependencies)), array()).alias(
                "depends_on"
            ),
        )

    calls = transform(
        _extract_blocks(_CALL_PATTERN, "assistant"),
        lambda block: let(try_parse_json(block), lambda call: parse_call(block, call)),
    )
    return let(calls, _topological_sort)


def _topological_sort(calls: Column) -> Column:
    """Sort calls with Kahn's algorithm.

    Each pass emits the calls with no pending dependencies, in their original order. Dependencies on
    earlier turns are already satisfied, so each turn is sorted independently.
    """

    def make_state(done: Column, waiting: Column) -> Column:
        return struct(done.alias("done"), waiting.alias("waiting"))

    def run_pass(state: Column, _: Column) -> Column:
        def emit_ready_calls(waiting_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return arrays_overlap(call["depends_on"], waiting_ids)

            ready = F.filter(state["waiting"], lambda call: ~is_blocked(call))
            return make_state(
                concat(state["done"], ready), F.filter(state["waiting"], is_blocked)
            )

        return let(array_compact(state["waiting"]["id"]), emit_ready_calls)

    def with_cyclic_flag(call_array: Column, is_cyclic: bool) -> Column:
        return transform(
            call_array, lambda call: call.withField("cyclic", lit(is_cyclic))
        )

    return aggregate(
        calls,
        make_state(F.slice(calls, 1, 0), calls),
        run_pass,
        lambda state: concat(
            with_cyclic_flag(state["done"], False),
            with_cyclic_flag(state["waiting"], True),
        ),
    )


def _extract_calls(turns: DataFrame) -> DataFrame:
    calls = turns.select(
        *_TURN_COLUMNS, posexplode(_ordered_calls()).alias("step", "call")
    )
    return calls.select(
        *_TURN_COLUMNS, "step", "call.*", _link_key("call.id")
    ).distinct()


def _extract_results(turns: DataFrame) -> DataFrame:
    blocks = turns.select(
        *_TURN_COLUMNS,
        posexplode(_extract_blocks(_RESULT_PATTERN, "tool")).alias("step", "block"),
    )
    result = try_parse_json("block")
    call_id = get_member(result, "id", "string")
    content = when(call_id.isNotNull(), to_json(get_member(result, "content")))
    return blocks.distinct().select(
        *_TURN_COLUMNS,
        "step",
        call_id.alias("id"),
        coalesce(content, _json_string(col("block"))).alias("content"),
        _link_key(call_id),
    )


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the positions of the first ``call`` and its matching ``result`` for each link key."""

    def get_first_positions(df: DataFrame, alias: str) -> DataFrame:
        rows_with_id = df.filter(col("id").isNotNull())
        return rows_with_id.groupBy("link_key").agg(F.min(_position()).alias(alias))

    first_results = get_first_positions(results, "result").hint("shuffle_hash")
    result_precedes_call = col("result.turn") < col("call.turn")
    return (
        get_first_positions(calls, "call")
        .join(first_results, "link_key", "left")
        .withColumn("result", when(result_precedes_call, None).otherwise(col("result")))
    )


def _build_turn_entries(turns: DataFrame) -> DataFrame:
    """Build one message per turn, skipping turns that contain only tool results."""

    def serialize_call(call: Column) -> Column:
        dependencies = _json_array(transform(call["depends_on"], _json_string))
        return _json_object(
            id=_json_string(call["id"]),
            name=_json_string(call["name"]),
            arguments=call["arguments"],
            depends_on=when(size(call["depends_on"]) > 0, dependencies),
        )

    has_calls = size("calls") > 0
    has_results = size(_extract_blocks(_RESULT_PATTERN, "tool")) > 0
    content = (
        when(has_calls, _text_outside_blocks(_CALL_PATTERN))
        .when(has_results, _text_outside_blocks(_RESULT_PATTERN))
        .otherwise(col("text"))
    )
    message = _json_object(
        role=_json_string(col("role")),
        content=_json_string(content),
        tool_calls=when(has_calls, _json_array(transform("calls", serialize_call))),
    )
    return (
        turns.filter(~has_results | _text_outside_blocks(_RESULT_PATTERN).isNotNull())
        .withColumn("calls", _ordered_calls())
        .select(
            *_TURN_COLUMNS,
            lit(-1).alias("step"),
            message.alias("json"),
            size("calls").alias("calls"),
        )
    )


def _build_result_entries(results: DataFrame, links: DataFrame) -> DataFrame:
    """Build one message per result, at its call's position if linked and at its own otherwise."""
    is_linked = _position().eqNullSafe(col("result"))
    message = _json_object(
        role=lit('"tool"'), content=col("content"), tool_call_id=_json_string(col("id"))
    )
    return (
        salted_left_join(results, links, ["link_key"])
        .select(
            "conv_id",
            when(is_linked, col("call")).otherwise(_position()).alias("place"),
            message.alias("json"),
            is_linked.cast("int").alias("linked"),
            when(~is_linked, _format_error(lit("orphan_result"))).alias("error"),
        )
        .select("conv_id", "place.*", "json", "linked", "error")
    )


def _format_error(error: Column) -> Column:
    return concat_ws(": ", "id", error)


def _find_call_errors(
    calls: DataFrame, links: DataFrame, tools: DataFrame
) -> DataFrame:
    schema = coalesce(F.min("parameters"), lit("{}")).alias("schema")
    schemas = tools.groupBy("name").agg(schema)
    enriched_calls = salted_left_join(
        salted_left_join(calls, links, ["link_key"]), schemas, ["name"]
    )
    is_malformed = isnull("id") | isnull("name") | ~col("arguments").startswith("{")
    error_conditions = {
        "malformed_call": is_malformed,
        "unknown_tool": ~is_malformed & isnull("schema"),
        "duplicate_id": col("call") != _position(),
        "cyclic_dependency": col("cyclic"),
        "missing_result": (col("call") == _position()) & isnull("result"),
    }
    errors = array_compact(
        array(*(when(condition, name) for name, condition in error_conditions.items()))
    )
    violations = when(~is_malformed, find_violations(col("arguments"), col("schema")))
    return enriched_calls.select(
        *_TURN_COLUMNS,
        "id",
        explode(concat(errors, coalesce(violations, array()))).alias("fault"),
    ).select(*_TURN_COLUMNS, _format_error(col("fault")).alias("error"))


def _find_dependency_errors(calls: DataFrame, links: DataFrame) -> DataFrame:
    dependencies = calls.select(
        *_TURN_COLUMNS, "id", explode("depends_on").alias("needed")
    )
    is_later = struct("call.turn", "call.turn_key") > struct("turn", "turn_key")
    error = when(isnull("call"), "unknown_dependency").when(
        is_later, "later_dependency"
    )
    return (
        salted_left_join(
            dependencies.select("*", _link_key("needed")), links, ["link_key"]
        )
        .filter(error.isNotNull())
        .select(*_TURN_COLUMNS, _format_error(error).alias("error"))
    )


def _build_records(
    entries: DataFrame, turns: DataFrame, turns_per_record: int
) -> DataFrame:
    turn = col("turn")
    part = call_function(
        "div", turn - pmod(turn, turns_per_record), lit(turns_per_record)
    )
    group_key = xxhash64("conv_id", part).alias("group")
    oversized_parts = (
        turns.groupBy(group_key)
        .agg(
            num_splits(
                count_distinct(xxhash64(*_TURN_COLUMNS)), turns_per_record
            ).alias("splits")
        )
        .filter(col("splits") > 1)
    )
    split = zeroifnull(pmod(xxhash64(*_TURN_COLUMNS), "splits"))
    message = when(isnotnull("json"), struct(_position(), "json", "calls", "linked"))

    def sum_array(column: str) -> Column:
        return aggregate(
            column, lit(0).cast("long"), lambda acc, x: acc + zeroifnull(x)
        )

    return (
        salted_left_join(
            entries.select("*", group_key),
            materialize(oversized_parts, "crowded-parts"),
            ["group"],
        )
        .groupBy("conv_id", part.alias("part"), split.alias("split"))
        .agg(
            sort_array(collect_set(message)).alias("messages"),
            sort_array(collect_set("error")).alias("errors"),
        )
        .select(
            "conv_id",
            "part",
            "split",
            size("messages").cast("long").alias("n_messages"),
            sum_array("messages.calls").alias("n_calls"),
            sum_array("messages.linked").alias("n_linked"),
            "errors",
            (size("errors") == 0).alias("valid"),
            _json_object(messages=_json_array(col("messages.json"))).alias("json"),
        )
    )
