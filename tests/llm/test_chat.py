"""Tests for conversation formatting and tool argument validation. All conversations and tools are synthetic."""

import json
import random

from pyspark.sql import functions as F

from loanloom.llm.chat import format_conversations
from loanloom.llm.json_schema import find_schema_violations
from loanloom.operators.frames import create_literal_df
from tests.llm.corpus import documents, read_table_rows

SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string"},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "note": {"type": ["string", "null"]},
        "stops": {
            "type": "array",
            "items": {"required": ["unit"], "properties": {"unit": {"enum": ["C", 1]}}},
        },
    },
}
TOOLS = [
    ("weather", json.dumps(SCHEMA)),
    ("weather", json.dumps(SCHEMA)),
    ("any", None),
    (None, "{}"),
]


def make_tool_call(call_id, *depends_on, name="any", **fields) -> tuple:
    return "tool_call", json.dumps(
        {"id": call_id, "name": name, "depends_on": depends_on} | fields, indent=1
    )


def result(call_id, content="done") -> tuple:
    return "tool_result", json.dumps({"id": call_id, "content": content})


def make_conversation(conv_id, *turns) -> list[tuple]:
    return [(conv_id, turn_index, *turn) for turn_index, turn in enumerate(turns)]


def collect_formatted_conversations(spark, rows: list[tuple], **options) -> list:
    turns_df = documents(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    tools_df = documents(spark, TOOLS, "name string, parameters string")
    return (
        format_conversations(turns_df, tools_df, **options)
        .orderBy("conv_id", "part")
        .collect()
    )


def extract_messages(*records) -> list[dict]:
    return [
        message for record in records for message in json.loads(record.json)["messages"]
    ]


def test_validates_nested_arguments(spark):
    cases = {
        '{"city": "Oz", "days": 7.0, "note": null, "stops": [{"unit": "C"}, {"unit": 1, "more": 2}]}': [],
        '{"days": 0}': ["$.city: missing", "$.days: too small"],
        '{"city": 5, "days": 7.5}': [
            "$.city: wrong type",
            "$.days: wrong type",
            "$.days: too large",
        ],
        '{"city": null, "days": "3", "x": 1}': [
            "$.city: wrong type",
            "$.days: wrong type",
            "$.x: not allowed",
        ],
        '{"city": "", "stops": [{}, {"unit": "1"}]}': [
            "$.stops[0].unit: missing",
            "$.stops[1].unit: not among the choices",
        ],
        "[1]": ["$: wrong type"],
    }
    df = create_literal_df(spark, [(value,) for value in cases], "value string")
    assert (
        dict(
            df.select(
                "value",
                find_schema_violations(
                    F.parse_json("value"), F.lit(json.dumps(SCHEMA))
                ),
            ).collect()
        )
        == cases
    )


def test_schema_keywords_accept_boundary_values_and_report_violations(spark):
    cases = [
        (
            {"const": {"a": 1, "b": None}},
            {"b": None, "a": 1.0},
            {"a": 1},
            "$: not the constant",
        ),
        ({"const": None}, None, 0, "$: not the constant"),
        ({"exclusiveMinimum": 0}, 0.1, 0, "$: too small"),
        ({"exclusiveMaximum": 0}, "1", 0, "$: too large"),
        ({"multipleOf": 0.1}, 0.3, 0.35, "$: not a multiple"),
        ({"minLength": 2}, 7, "😀", "$: too short"),
        ({"maxLength": 2}, "\n😀", "abc", "$: too long"),
        ({"minItems": 1}, "", [], "$: too short"),
        ({"maxItems": 1}, [None], [1, 2], "$: too long"),
        ({"minProperties": 1}, {"a": None}, {}, "$: too short"),
        ({"maxProperties": 0}, [1], {"a": 1}, "$: too long"),
        (
            {"uniqueItems": True},
            [1, "1", True],
            [{"a": 1, "b": 2}, {"b": 2, "a": 1}],
            "$: not unique",
        ),
        (
            {"prefixItems": [{"type": "string"}], "items": False},
            ["a"],
            ["a", "b"],
            "$[1]: not allowed",
        ),
        (
            {"allOf": [{"type": "array"}, {"allOf": [{"items": {"maximum": 1}}]}]},
            [1],
            [2],
            "$[0]: too large",
        ),
        (
            {"title": "x", "properties": {"not": {"pattern": "("}}},
            {},
            {"not": "a"},
            "$.not: pattern not checked",
        ),
    ]
    rows = [
        (json.dumps(schema), json.dumps(value))
        for schema, valid, invalid, _ in cases
        for value in (valid, invalid)
    ]
    df = create_literal_df(spark, rows, "schema string, value string")
    found = [
        row[0]
        for row in df.select(
            find_schema_violations(F.parse_json("value"), F.col("schema"))
        ).collect()
    ]
    assert found == [
        expected for *_, violation in cases for expected in ([], [violation])
    ]


def test_outputs_canonical_json_and_reports_all_validation_errors(spark):
    string_args_call = make_tool_call(
        "w", name="weather", arguments='{ "days": 2.0, "city": "\\u00c5" }'
    )
    object_args_call = make_tool_call(
        "w", name="weather", arguments={"city": "Å", "days": 2}
    )
    cyclic_calls = [
        make_tool_call("a", "b", "d"),
        make_tool_call("b", "a"),
        make_tool_call("c", "b"),
        make_tool_call("d"),
    ]
    invalid_cases = {
        3: ([make_tool_call("a")], ["unanswered_call"]),
        4: ([result("a")], ["orphan_result"]),
        5: ([make_tool_call("a"), result("a"), result("a", "again")], ["duplicate_id"]),
        6: (
            [make_tool_call("a", "gone", name="nope"), result("a")],
            ["unknown_dependency", "unknown_tool"],
        ),
        7: (
            [make_tool_call("a", arguments="{oops"), result("a")],
            ["malformed_arguments"],
        ),
        8: ([make_tool_call("a", name="weather"), result("a")], ["$.city: missing"]),
        9: (
            [("tool_call", "not json"), ("tool_result", None), make_tool_call(None)],
            ["malformed_tool_turn"],
        ),
        10: ([make_tool_call("a", "a"), result("a")], ["cyclic_dependency"]),
        11: (cyclic_calls, ["cyclic_dependency", "unanswered_call"]),
    }
    rows = make_conversation(
        1,
        ("user", 'Say "hi"\n'),
        string_args_call,
        ("assistant", "Soon."),
        result("w", {"z": 1, "a": [2]}),
    )
    rows += make_conversation(
        2,
        ("user", 'Say "hi"\n'),
        result("w", {"a": [2], "z": 1}),
        object_args_call,
        ("assistant", "Soon."),
    )
    rows += [
        row
        for conv_id, (turns, _) in invalid_cases.items()
        for row in make_conversation(conv_id, *turns)
    ]
    first, second, *invalid_records = collect_formatted_conversations(
        spark, rows + rows
    )
    assert first[1:] == second[1:] == (0, 4, 1, [], first.json)
    assert first.json == (
        '{"messages":[{"content":"Say \\"hi\\"\\n","role":"user"},'
        '{"arguments":{"city":"Å","days":2},"id":"w","name":"weather","role":"tool_call"},'
        '{"content":{"a":[2],"z":1},"id":"w","role":"tool_result"},{"content":"Soon.","role":"assistant"}]}'
    )
    assert [(len(extract_messages(row)), row.problems) for row in invalid_records] == [
        (len(turns), problems) for turns, problems in invalid_cases.values()
    ]


def test_sorts_shuffled_tool_calls_topologically(spark):
    rng, rows, dependencies = random.Random(0), [], {}
    for conv_id in range(20):
        dependencies[conv_id] = {
            f"c{n}": [f"c{m}" for m in range(n) if rng.random() < 0.3] for n in range(7)
        }
        turns = [
            turn
            for call_id, deps in dependencies[conv_id].items()
            for turn in (make_tool_call(call_id, *deps), result(call_id))
        ]
        rows += [(conv_id, rng.choice([None, *range(8)]), *turn) for turn in turns]
    for record in collect_formatted_conversations(spark, rows):
        ids = [message["id"] for message in extract_messages(record)]
        assert [message["role"] for message in extract_messages(record)] == [
            "tool_call",
            "tool_result",
        ] * 7
        assert record.problems == [] and ids[::2] == ids[1::2]
        assert all(
            ids.index(dep) < ids.index(call_id)
            for call_id in ids
            for dep in dependencies[record.conv_id][call_id]
        )


def test_splits_large_and_edge_case_conversations_without_data_loss(spark):
    rows = make_conversation(
        1,
        *[
            turn
            for n in range(100)
            for turn in (make_tool_call(f"c{n}"), result(f"c{n}"), ("user", str(n)))
        ],
    )
    rows += [(None, None, "user", str(n)) for n in range(300)]
    rows += [
        (2, 1, None, None),
        (2, None, "user", ""),
        (2, 2, "user", "long " * 200_000),
    ]
    records = collect_formatted_conversations(spark, rows, max_messages=50)
    null_id_parts, long_conv_parts, edge_case_parts = (
        [record for record in records if record.conv_id == conv_id]
        for conv_id in (None, 1, 2)
    )
    assert max(record.n_messages for record in records) <= 75
    assert sorted(
        int(message["content"]) for message in extract_messages(*null_id_parts)
    ) == list(range(300))
    assert [
        message["content"] for message in extract_messages(*long_conv_parts)[2::3]
    ] == [str(n) for n in range(100)]
    assert all(
        extract_messages(record)[0]["role"] != "tool_result"
        for record in long_conv_parts
    )
    assert [message["content"] for message in extract_messages(*edge_case_parts)] == [
        "",
        None,
        "long " * 200_000,
    ]


def test_conversations_without_tools_round_trip(spark, sample_dir):
    rows = sorted(
        read_table_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    )
    assert extract_messages(*collect_formatted_conversations(spark, rows)) == [
        {"role": role, "content": text} for _, _, role, text in rows
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_formatted_conversations(spark, []) == []
