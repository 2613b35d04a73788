"""Test tool call linking, ordering, validation and serialization. All chat turns are synthetic."""

import json
import random

from pyspark.sql.functions import lit, parse_json, to_json

from ratemill.llm.json_schema import parse_strict_json, find_schema_violations
from ratemill.llm.tool_calls import TOOL_CALLS_SCHEMA, link_tool_calls
from tests.llm.support import table
from tests.plain_model import group_by
from tests.support import collect_sorted_rows

MESSAGE_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
TOOLS = [
    ("look", '{"required": ["q"]}'),
    ("free", None),
    ("free", "no schema"),
    (None, "{}"),
]


def call(
    call_id: str | None,
    *depends_on: str,
    name: str | None = "free",
    arguments: str | None = "{}",
) -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def link(spark, messages: list[tuple]):
    return link_tool_calls(
        table(spark, messages, MESSAGE_SCHEMA),
        table(spark, TOOLS, "name string, parameters string"),
    )


def test_serializes_conversation_to_canonical_json_lines(spark, plans):
    arguments = '{ "q": "caf\\u00e9",\n "a": {"z": [1.50, 2.0, null], "b": true} }'
    messages = [
        (1, 0, "user", 'Where is "it"?'),
        (
            1,
            1,
            "assistant",
            None,
            [call("b", "a"), call("a", name="look", arguments=arguments)],
        ),
        (1, 2, "tool", "second", None, "b"),
        (1, 3, "assistant", "Here."),
        (1, 4, "tool", "first", None, "a"),
    ]
    assert [
        line
        for _, line in collect_sorted_rows(
            plans.add(link(spark, messages * 2)), "position", "json"
        )
    ] == [
        '{"content":"Where is \\"it\\"?","role":"user","type":"message"}',
        '{"arguments":{"a":{"b":true,"z":[1.5,2,null]},"q":"café"},"id":"a","name":"look","type":"call"}',
        '{"content":"first","id":"a","name":"look","type":"result"}',
        '{"arguments":{},"depends_on":["a"],"id":"b","name":"free","type":"call"}',
        '{"content":"second","id":"b","name":"free","type":"result"}',
        '{"content":"Here.","role":"assistant","type":"message"}',
    ]
    assert not plans.leave_the_jvm() and plans.mention("HashJoin")


def test_orders_calls_after_their_dependencies_in_large_conversations(spark_at_scale):
    rng = random.Random(1)
    messages = []
    dependencies = {}
    for conv_id, n_turns in enumerate([40, 3, 1]):
        call_ids = []
        for turn in range(n_turns):
            calls = []
            for _ in range(rng.randint(1, 8)):
                dependencies[conv_id, f"c{len(call_ids)}"] = dep_ids = rng.sample(
                    call_ids[-6:], min(len(call_ids), rng.randint(0, 3))
                )
                call_ids.append(f"c{len(call_ids)}")
                calls.append(call(call_ids[-1], *dep_ids))
                messages.append(
                    (conv_id, rng.randrange(50), "tool", "done", None, call_ids[-1])
                )
            messages.append(
                (conv_id, turn, "assistant", "", rng.sample(calls, len(calls)))
            )
    rows = collect_sorted_rows(
        link(spark_at_scale, messages),
        "conv_id",
        "position",
        "kind",
        "call_id",
        "problems",
    )
    assert len(rows) == 2 * len(dependencies) and not any(
        problems for *_, problems in rows
    )
    for conv_rows in group_by(rows, lambda row: row[0]).values():
        assert [row[1] for row in conv_rows] == list(range(1, len(conv_rows) + 1))
    positions = {
        (conv_id, kind, call_id): position
        for conv_id, position, kind, call_id, _ in rows
    }
    for (conv_id, call_id), dep_ids in dependencies.items():
        assert (
            positions[conv_id, "result", call_id]
            == positions[conv_id, "call", call_id] + 1
        )
        assert all(
            positions[conv_id, "result", dep_id] < positions[conv_id, "call", call_id]
            for dep_id in dep_ids
        )


def test_retains_invalid_and_edge_case_rows_with_validation_errors(spark):
    calls = [
        call("x", "y"),
        call("y", "x"),
        call("a", "gone", "late", name="look"),
        None,
    ]
    calls += [
        call("a", name="other", arguments="{"),
        call(None, name=None, arguments=None),
    ]
    messages = [
        (None, None, None, "long " * 200_000),
        (None, 1, "assistant", None, calls),
    ]
    messages += [
        (None, 2, "assistant", None, [call("late")]),
        (None, 3, "tool", None),
        (7, 0, "tool", "", None, "a"),
    ]
    messages += [(None, 4, "tool", text, None, "a") for text in ("once", "again")]
    assert [
        row[2:]
        for row in collect_sorted_rows(
            link(spark, messages), "conv_id", "position", "call_id", "problems"
        )
    ] == [
        ("a", ["no_call"]),
        (None, []),
        ("a", ["$.q: required", "later_dependency", "unknown_dependency"]),
        *[("a", ["several_results"])] * 2,
        ("a", ["invalid_json", "repeated_id", "unknown_tool"]),
        (None, ["invalid_json", "missing_id", "unknown_tool"]),
        ("x", ["cyclic_dependency", "no_result"]),
        ("y", ["cyclic_dependency", "no_result"]),
        ("late", ["no_result"]),
        (None, ["no_call"]),
    ]
    assert link(spark, []).isEmpty()


def test_arguments_must_be_exactly_one_json_value(spark):
    cases = dict.fromkeys(
        [
            "",
            '{"a": 1} and more',
            '"a": 1}',
            "1, 2",
            "1]",
            "{'a': 1}",
            '{"a": 1, "a": 2}',
        ]
    )
    cases |= {' {"a": 1}\n': '{"a":1}', "null": "null"}
    assert (
        dict(
            collect_sorted_rows(
                table(spark, enumerate(cases)).select(
                    "text", to_json(parse_strict_json("text"))
                )
            )
        )
        == cases
    )


def test_validates_nested_schemas(spark):
    stop_schema = {
        "type": "object",
        "properties": {"by": {"enum": ["bus", 1, None]}},
        "required": ["by"],
    }
    properties = {
        "n": {"type": "integer", "minimum": 1, "maximum": 5},
        "x": {"type": ["number", "null"]},
    }
    properties["trips"] = {"type": "array", "items": {"items": stop_schema}}
    schema = json.dumps(
        {"type": "object", "properties": properties, "additionalProperties": False}
    )
    cases = {
        '{"n": 5.0, "x": null, "trips": [[{"by": null}, {"by": 1, "more": 0}], []]}': [],
        '{"n": "3", "x": 2}': ["$.n: type"],
        '{"n": 0.5, "x": true}': ["$.n: type", "$.n: minimum", "$.x: type"],
        '{"n": 6, "a.b": {}}': ["$.a.b: unexpected", "$.n: maximum"],
        '{"trips": [[], [{"by": "1"}, {}]]}': [
            "$.trips[1][1].by: required",
            "$.trips[1][0].by: enum",
        ],
        "[1]": ["$: type"],
    }
    violations = find_schema_violations(
        parse_json("text"), parse_json(lit(schema))
    ).alias("found")
    assert (
        dict(
            collect_sorted_rows(
                table(spark, enumerate(cases)).select("text", violations)
            )
        )
        == cases
    )


def test_constraints_are_validated_or_reported_as_unchecked(spark):
    next_schema = {"anyOf": [{"type": "null"}, {"$ref": "#/$defs/a~1b"}]}
    recursive_schema = {
        "$ref": "#/$defs/a~1b",
        "$defs": {"a/b": {"type": "object", "properties": {"next": next_schema}}},
    }
    one_of_schema = {
        "oneOf": [{"type": "integer"}, {"anyOf": [{"minimum": 5}, {"const": 0.5}]}]
    }
    schema_cases = [
        (
            recursive_schema,
            {"next": {"next": {"next": None}}},
            {"next": {"next": {"next": 1}}},
            "$.next: anyOf",
        ),
        (
            {"type": "array", "items": {"$ref": "#"}},
            [[[[]]]],
            [[[[1]]]],
            "$[0][0][0][0]: type",
        ),
        (one_of_schema, 0.5, 7, "$: oneOf"),
        (one_of_schema, 1, 1.5, "$: oneOf"),
        (
            {
                "allOf": [{"minimum": 1}, {"not": {"const": 2}}],
                "title": "x",
                "$id": "x",
            },
            1,
            2.0,
            "$: not",
        ),
        (
            {"prefixItems": [{"type": "string"}], "items": False},
            ["a"],
            ["a", 1],
            "$[1]: unexpected",
        ),
    ]
    keyword_cases = [
        ("const", None, None, 0),
        ("pattern", "b+$", "abb", "ba"),
        ("multipleOf", 0.1, 0.3, 0.35),
    ]
    keyword_cases += [
        ("minLength", 2, 1, "😀"),
        ("maxLength", 1, "😀", "ab"),
        ("uniqueItems", True, [1, "1"], [1, 1.0]),
    ]
    keyword_cases += [
        ("minItems", 1, [None], []),
        ("maxItems", 0, [], [1]),
        ("minProperties", 1, {"a": 1}, {}),
    ]
    keyword_cases += [
        ("exclusiveMinimum", 1, 2, 1),
        ("exclusiveMaximum", 1, 0, 1),
        ("maxProperties", 0, {}, {"a": 1}),
    ]
    schema_cases += [
        ({keyword: constraint}, valid, invalid, f"$: {keyword}")
        for keyword, constraint, valid, invalid in keyword_cases
    ]
    cases = [
        case
        for schema, valid, invalid, error in schema_cases
        for case in [(schema, valid, []), (schema, invalid, [error])]
    ]
    for keyword, constraint in [
        ("format", "date"),
        ("pattern", "("),
        ("$ref", "#"),
        ("$ref", "#/no"),
        ("$ref", "other.json"),
    ]:
        cases.append(
            (
                {"anyOf": [{keyword: constraint}]},
                "a",
                [f"$: unchecked_keyword {keyword}"],
            )
        )
    rows = [
        (n, json.dumps(schema), json.dumps(value))
        for n, (schema, value, _) in enumerate(cases)
    ]
    violations = find_schema_violations(parse_json("text"), parse_json("schema")).alias(
        "found"
    )
    result_df = table(spark, rows, "n long, schema string, text string").select(
        "n", violations
    )
    assert collect_sorted_rows(result_df) == [
        (n, expected) for n, (*_, expected) in enumerate(cases)
    ]
