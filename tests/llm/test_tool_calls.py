"""Tests for tool call linking, ordering and validation. All chat turns are synthetic."""

import json

import pytest
from pyspark.sql.functions import lit, parse_json

from starmart.llm.json_schema import find_violations
from starmart.llm.tool_calls import link_tool_calls
from tests.rows import make_df, collect_sorted_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TOOLS = {"ping": {"type": "object"}, "weather": {"required": ["city"]}}
SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 5, "pattern": "^[A-Z]"},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", 1]},
        "stops": {
            "type": "array",
            "items": {"additionalProperties": {"type": "boolean"}},
        },
    },
}


def format_tool_call(call_id, name="ping", **extra_fields):
    return f"<tool_call>{json.dumps({'name': name, 'id': call_id, **extra_fields})}</tool_call>"


def result(call_id, content="ok"):
    return (
        f"<tool_result>{json.dumps({'id': call_id, 'content': content})}</tool_result>"
    )


def collect_linked_calls(spark, rows, *columns):
    linked_df = link_tool_calls(make_df(spark, rows, TURN_SCHEMA), TOOLS)
    return [
        row[3:]
        for row in collect_sorted_rows(linked_df, "conv_id", "turn", "step", *columns)
    ]


def test_reports_each_schema_violation(spark):
    cases = [
        ({"city": "Oslo", "days": 2.0, "unit": 1, "stops": [{"a": True}]}, []),
        ({"city": "Oslo", "days": None}, []),
        ({"town": "Oslo"}, ["$.city: required", "$: additionalProperties"]),
        ({"city": None, "days": "3"}, ["$.city: type", "$.days: type"]),
        (
            {"city": "o", "unit": "1"},
            ["$.city: minLength", "$.city: pattern", "$.unit: enum"],
        ),
        (
            {"city": "Bergen", "days": 7.5},
            ["$.city: maxLength", "$.days: type", "$.days: maximum"],
        ),
        ({"city": "Oslo", "days": 0}, ["$.days: minimum"]),
        ({"city": "Oslo", "stops": [{"a": 1}] * 2}, ["$.stops[].*: type"]),
        ([1], ["$: type"]),
    ]
    rows = [(n, json.dumps(value)) for n, (value, _) in enumerate(cases)]
    violations_col = find_violations(parse_json("value"), SCHEMA).alias("broken")
    actual = collect_sorted_rows(
        make_df(spark, rows, "n int, value string"), "n", violations_col
    )
    assert [violations for _, violations in actual] == [
        violations for _, violations in cases
    ]
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(parse_json("value"), {"oneOf": []})


def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    calls = (
        format_tool_call("d", depends_on=["b", "c"])
        + format_tool_call("c", depends_on=["a"])
        + format_tool_call("b")
        + format_tool_call("a")
    )
    rows = [
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", f"On it. {calls}"),
        (1, 2, "tool", result("d") + "\n" + result("a")),
        (1, 3, "user", "Well?"),
        (1, 4, "tool", result("c") + result("b")),
        (2, 0, "assistant", format_tool_call("a")),
        (2, 1, "tool", result("a")),
    ]
    actual = collect_linked_calls(spark, rows, "kind", "call_id", "problems")
    exchanges = {
        call_id: [("call", call_id, []), ("result", call_id, [])] for call_id in "abcd"
    }
    text = [("text", None, [])]
    assert actual == sum(
        [text, text, *map(exchanges.get, "bacd"), text, exchanges["a"]], []
    )


def test_topologically_sorts_long_reversed_dependency_chain(spark):
    chain = [
        format_tool_call(f"c{n}", depends_on=[f"c{n - 1}"] * (n > 0))
        for n in range(1000)
    ]
    actual = collect_linked_calls(
        spark, [(1, 0, "assistant", "".join(reversed(chain)))], "call_id", "problems"
    )
    assert actual == [(f"c{n}", ["unanswered"]) for n in range(1000)]


def test_serializes_messages_as_canonical_json(spark):
    arguments = '{ "z": [1.50, {"b": null, "a": "é\\n"}],\n "city": "Oslo" }'
    rows = [
        (
            1,
            0,
            "assistant",
            format_tool_call("x", "weather", arguments=json.loads(arguments)),
        ),
        (1, 1, "tool", result("x", {"wind": 3, "sky": "clear"})),
        (2, 0, "assistant", format_tool_call("x", "weather", arguments=arguments)),
    ]
    first_call, tool_result, second_call = (
        message for (message,) in collect_linked_calls(spark, rows, "message")
    )
    assert first_call == second_call
    assert json.loads(first_call)["tool_call"]["arguments"] == json.loads(arguments)
    assert json.loads(tool_result)["name"] == "weather"
    for message in (first_call, tool_result):
        options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
        assert message == json.dumps(json.loads(message), **options)


def test_reports_all_validation_errors_without_dropping_rows(spark, without_broadcasts):
    rows = [
        (
            1,
            0,
            "assistant",
            format_tool_call("a", "fly")
            + format_tool_call("b", "weather")
            + "<tool_call>{cut off",
        ),
        (
            1,
            1,
            "tool",
            result("a") + result("a") + result("z") + "<tool_result>7</tool_result>",
        ),
        (2, 0, "tool", result("a")),
        (
            2,
            1,
            "assistant",
            format_tool_call("a", depends_on=["b"])
            + format_tool_call("b", depends_on=["a"]),
        ),
        (
            3,
            0,
            "assistant",
            format_tool_call("a", depends_on=["b"])
            + format_tool_call("c", depends_on=["gone"]),
        ),
        (3, 1, "assistant", format_tool_call("b") + format_tool_call("b")),
    ]
    assert collect_linked_calls(spark, rows, "kind", "call_id", "problems") == [
        ("call", "a", ["unknown_tool"]),
        ("result", "a", []),
        ("call", "b", ["$.city: required", "unanswered"]),
        ("call", None, ["malformed"]),
        ("result", "a", ["repeated_id"]),
        ("result", "z", ["unknown_call"]),
        ("result", None, ["malformed"]),
        ("call", "a", ["cycle"]),
        ("result", "a", ["early_result"]),
        ("call", "b", ["unanswered", "cycle"]),
        ("call", "a", ["unanswered", "cycle"]),
        ("call", "c", ["unanswered", "unknown_dependency"]),
        ("call", "b", ["unanswered"]),
        ("call", "b", ["repeated_id"]),
    ]


def test_handles_edge_case_rows(spark):
    long_text = "word " * 300_000
    exchange = [
        (None, 1, "assistant", long_text + format_tool_call("a")),
        (None, 2, "tool", result("a")),
    ]
    rows = [
        (1, None, None, None),
        (1, 0, "user", format_tool_call("q")),
        (1, 0, "user", ""),
        *exchange * 2,
    ]
    turns_df = make_df(spark, rows, TURN_SCHEMA).withColumns(
        {"tie": lit("x"), "place": lit(0)}
    )
    actual = collect_sorted_rows(
        link_tool_calls(turns_df, TOOLS), "conv_id", "turn", "step", "kind", "message"
    )
    assert [row[:4] for row in actual] == [
        (1, 0, 0, "text"),
        (1, 0, 1, "text"),
        (1, None, 0, "text"),
        (None, 1, 0, "text"),
        (None, 1, 1, "call"),
        (None, 1, 2, "result"),
    ]
    assert [json.loads(row[4])["content"] for row in actual[2:4]] == ["", long_text]


def test_empty_input_returns_no_rows(spark):
    assert link_tool_calls(make_df(spark, [], TURN_SCHEMA), {}).isEmpty()
