"""Tests for tool-call transcripts and JSON Schema validation. All chats and tools are synthetic."""

import json
import random
from graphlib import TopologicalSorter

import pytest
from pyspark.sql.functions import col, lit

from pacewatch.llm.json_schema import parse_json, find_schema_violations
from pacewatch.llm.tool_calls import MESSAGE_SCHEMA, format_tool_chats
from tests.llm import corpus

WEATHER_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string"},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F"]},
        "stops": {
            "items": {"required": ["km"], "properties": {"km": {"type": "number"}}}
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}


def make_text_turn(turn, role, text):
    return turn, role, text, None, None


def make_tool_call_turn(turn, *calls, text=None):
    return turn, "assistant", text, list(calls), None


def make_tool_call(call_id, *dependencies, name="any", arguments="{}"):
    return call_id, name, arguments, list(dependencies)


def make_tool_result_turn(turn, call_id, text="ok"):
    return turn, "tool", text, None, call_id


def make_random_graph():
    rng = random.Random(3)
    dependencies = {
        f"c{n}": [f"c{m}" for m in range(n) if rng.random() < 0.2] for n in range(30)
    }
    return dict(rng.sample(list(dependencies.items()), 30))


CHATS = {
    "tidy": [
        make_text_turn(0, "user", 'Rain in "Köln"?\n'),
        make_tool_call_turn(
            1,
            make_tool_call(
                "b",
                "a",
                name="weather",
                arguments='{ "unit": "C",\n"city": "K\\u00f6ln" }',
            ),
            make_tool_call("a", arguments='{"z": {"y": 1.50, "x": null}, "a": []}'),
            text="Checking.",
        ),
        make_tool_result_turn(2, "b", "dry"),
        (3, "assistant", "No.", [], None),
        make_tool_result_turn(5_000, "a"),
    ],
    "graph": [
        make_tool_call_turn(
            0,
            *(
                make_tool_call(call_id, *dependencies)
                for call_id, dependencies in make_random_graph().items()
            ),
        ),
        *(make_tool_result_turn(1, call_id) for call_id in make_random_graph()),
    ],
    "faulty": [
        make_tool_call_turn(
            0,
            make_tool_call("x", "y"),
            make_tool_call("y", "x"),
            make_tool_call("z", "late", name="weather"),
            None,
        ),
        make_tool_call_turn(
            1,
            make_tool_call("z", "x", name="nope", arguments="{} {}"),
            make_tool_call("late"),
            make_tool_call(None, "gone"),
        ),
        *(
            make_tool_result_turn(turn, call_id)
            for turn, call_id in enumerate(["x", "y", "z", "z", "stray"], 2)
        ),
    ],
    "odd": [
        make_text_turn(0, None, None),
        make_text_turn(1, "user", ""),
        make_text_turn(1, "user", "y" * 10**6),
    ],
    "unplaced": [
        make_text_turn(None, "user", "when?"),
        make_tool_result_turn(None, None),
    ],
    "long": [make_text_turn(turn, "user", "more") for turn in range(2_500)],
}


def collect_transcripts(spark, rows, **options):
    tools = [
        ("any", None),
        ("weather", json.dumps(WEATHER_TOOL_SCHEMA)),
        ("weather", json.dumps(WEATHER_TOOL_SCHEMA)),
    ]
    messages_df = corpus.with_conflicting_columns(
        corpus.make_dataframe(spark, rows, MESSAGE_SCHEMA), "place", "call_id"
    )
    tools_df = corpus.make_dataframe(spark, tools, "name string, parameters string")
    result_df = format_tool_chats(messages_df, tools_df, **options)
    corpus.assert_native_plan(result_df)
    return result_df.orderBy("part", "piece", "transcript").collect()


@pytest.fixture(scope="module")
def formatted(spark):
    """Return each chat's transcript parts, built from duplicated input rows in random order."""
    rows = [
        (conv_id, *row) for conv_id, chat in enumerate(CHATS.values()) for row in chat
    ] * 2
    transcripts = collect_transcripts(spark, random.Random(1).sample(rows, len(rows)))
    return {
        name: [row for row in transcripts if row.conv_id == n]
        for n, name in enumerate(CHATS)
    }


def test_transcript_is_canonical_json_in_dependency_order(formatted):
    first_call = {
        "id": "a",
        "name": "any",
        "arguments": {"z": {"y": 1.5, "x": None}, "a": []},
    }
    second_call = {
        "id": "b",
        "name": "weather",
        "arguments": {"unit": "C", "city": "Köln"},
    }
    expected = [
        {"role": "user", "content": 'Rain in "Köln"?\n'},
        {"role": "assistant", "content": "Checking.", "tool_calls": [first_call]},
        {"role": "tool", "content": "ok", "name": "any", "tool_call_id": "a"},
        {"role": "assistant", "tool_calls": [second_call]},
        {"role": "tool", "content": "dry", "name": "weather", "tool_call_id": "b"},
        {"role": "assistant", "content": "No."},
    ]
    expected_json = json.dumps(
        expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert formatted["tidy"] == [(0, 0, 0, expected_json, 6, 2, [])]


def test_call_layers_match_topological_sort(formatted):
    sorter = TopologicalSorter(make_random_graph())
    layers = []
    sorter.prepare()
    while ready := sorter.get_ready():
        layers.append(sorted(ready, key=list(make_random_graph()).index))
        sorter.done(*ready)
    actual = [
        message.get("tool_call_id") or [call["id"] for call in message["tool_calls"]]
        for message in json.loads(formatted["graph"][0].transcript)
    ]
    assert actual == [entry for layer in layers for entry in [layer, *layer]]


def test_reports_problems_without_dropping_messages(formatted):
    (row,) = formatted["faulty"]
    assert (row.n_messages, row.n_calls) == (8, 6)
    assert '"arguments":"{} {}"' in row.transcript
    assert row.problems == [
        (0, "x", "dependency_cycle"),
        (0, "y", "dependency_cycle"),
        (0, "z", "missing $.city"),
        (0, "z", "unmet_dependency"),
        (1, None, "unanswered"),
        (1, None, "unmet_dependency"),
        (1, "late", "unanswered"),
        (1, "z", "duplicate_id"),
        (1, "z", "invalid_json"),
        (1, "z", "unknown_tool"),
        (5, "z", "duplicate_result"),
        (6, "stray", "orphan_result"),
    ]


def test_handles_nulls_tied_turns_and_long_texts(formatted):
    first, *tied = json.loads(formatted["odd"][0].transcript)
    assert first == {} and sorted(len(message["content"]) for message in tied) == [
        0,
        10**6,
    ]
    null_turn_rows = [
        (row.part, row.n_messages, row.problems) for row in formatted["unplaced"]
    ]
    assert null_turn_rows == [(None, 1, [(None, None, "unplaced")])] * 2


def test_splits_long_conversation_into_parts(formatted):
    parts = [(row.part, row.n_messages) for row in formatted["long"]]
    assert parts == [(0, 1024), (1, 1024), (2, 452)]


def test_splitting_oversized_turn_preserves_transcript(spark):
    tied = [make_text_turn(1, "user", f"tie {n}") for n in range(1_000)]
    rows = [
        (0, *row)
        for row in [
            *CHATS["tidy"][:4],
            make_tool_result_turn(4, "a"),
            make_tool_result_turn(1, "stray"),
            *tied,
        ]
    ]
    rows += [(1, *make_text_turn(turn, "user", "again")) for turn in range(3)] * 500
    unsplit, deduplicated = sorted(collect_transcripts(spark, rows))
    *pieces, deduplicated_with_limit = sorted(
        collect_transcripts(spark, rows, messages_per_piece=100)
    )
    assert deduplicated_with_limit == deduplicated
    assert max(row.n_messages for row in pieces) < 150
    concatenated = [message for row in pieces for message in json.loads(row.transcript)]
    assert concatenated == json.loads(unsplit.transcript)
    assert (
        [problem for row in pieces for problem in row.problems]
        == unsplit.problems
        != []
    )


def test_empty_input_returns_no_transcripts(spark):
    assert collect_transcripts(spark, []) == []


def violations(spark, texts, schema):
    df = corpus.make_dataframe(spark, [(text,) for text in texts], "text string", 1)
    violations_col = find_schema_violations(
        parse_json(col("text")), parse_json(lit(json.dumps(schema)))
    )
    return dict(df.select("text", violations_col).collect())


def test_schema_violations(spark):
    cases = {
        '{"city": "x", "days": 2.0, "unit": "F", "stops": [{"km": 1e3}]}': [],
        '{"city": "x", "days": null}': [],
        '{"city": 1, "days": "9"}': ["wrong_type $.city", "wrong_type $.days"],
        '{"city": null}': ["wrong_type $.city"],
        '{"city": "", "days": 0.5}': ["wrong_type $.days", "too_small $.days"],
        '{"days": 8, "unit": "K"}': [
            "missing $.city",
            "too_large $.days",
            "not_in_enum $.unit",
        ],
        '{"city": "", "x": 1}': ["not_allowed $.x"],
        '{"city": "", "stops": [{}, {"km": true}]}': [
            "missing $.stops[0].km",
            "wrong_type $.stops[1].km",
        ],
        "[1]": ["wrong_type $"],
    }
    assert violations(spark, cases, WEATHER_TOOL_SCHEMA) == cases


def test_validates_lengths_exclusive_bounds_const_and_all_of(spark):
    properties = {
        "code": {"minLength": 2, "maxLength": 3},
        "tags": {"minItems": 1, "maxItems": 2, "uniqueItems": True},
        "share": {"exclusiveMinimum": 0, "exclusiveMaximum": 1},
        "old": {"minimum": 0, "exclusiveMinimum": False},
        "none": {"const": None},
        "both": {"allOf": [{"type": "integer"}, {"allOf": [{"const": 2}]}]},
    }
    cases = {
        '{"code": "😀😀😀", "tags": [1, "1"], "share": 0.5, "old": 0, "none": null}': [],
        '{"code": [], "tags": "", "share": "7", "both": 2.0}': [],
        '{"code": "a", "tags": []}': ["too_short $.code", "too_short $.tags"],
        '{"code": "abcd", "tags": [1, 2, 3]}': ["too_long $.code", "too_long $.tags"],
        '{"tags": [{"a": 1, "b": 2}, {"b": 2, "a": 1}]}': ["repeated_items $.tags"],
        '{"share": 0, "none": 0}': ["not_the_constant $.none", "too_small $.share"],
        '{"share": 1}': ["too_large $.share"],
        '{"both": 2.5}': ["wrong_type $.both", "not_the_constant $.both"],
    }
    assert violations(spark, cases, {"properties": properties}) == cases


def test_validates_any_of_one_of_not_and_conditionals(spark):
    properties = {
        "maybe": {
            "items": {"anyOf": [{"type": "string", "minLength": 2}, {"type": "null"}]}
        },
        "one": {
            "oneOf": [
                {"multipleOf": 0.2},
                {"anyOf": [{"multipleOf": 0.3}, {"const": 7.7}]},
            ]
        },
        "other": {"not": {"not": {"not": {"required": ["x"]}}}},
        "post": {
            "if": {"type": "string"},
            "then": {"pattern": r"\d{5}"},
            "else": {"minimum": 1},
        },
        "loose": {"then": False, "else": False},
    }
    cases = {
        '{"maybe": ["ab", null], "one": 0.9, "other": {}, "post": "50667", "loose": 1}': [],
        '{"maybe": [1, null, "a"]}': [
            "no_alternative $.maybe[0]",
            "no_alternative $.maybe[2]",
        ],
        '{"one": 7.7, "post": 1}': [],
        '{"one": 0.6}': ["several_alternatives $.one"],
        '{"one": 0.5}': ["no_alternative $.one"],
        '{"other": {"x": 1}}': ["not_allowed $.other"],
        '{"post": "5066"}': ["wrong_pattern $.post"],
        '{"post": 0}': ["too_small $.post"],
        json.dumps({"maybe": [None] * 20_000 + [1]}): ["no_alternative $.maybe[20000]"],
    }
    assert violations(spark, cases, {"properties": properties}) == cases


def test_handles_refs_prefix_items_and_invalid_schemas(spark):
    tree = {
        "properties": {
            "n": {"type": "integer"},
            "kids": {"items": {"$ref": "#/$defs/a~1b"}},
        }
    }
    schema = {
        "$defs": {"a/b": tree, "x y": [{"multipleOf": 2}]},
        "properties": {
            "tree": {"$ref": "#/$defs/a~1b"},
            "pair": {
                "prefixItems": [True, {"$ref": "#/$defs/x%20y/0"}],
                "items": False,
            },
            "self": {"$ref": "#"},
            "loop": {"$ref": "#/properties/loop"},
            "lost": {"$ref": "#/$defs/none"},
            "open": {"pattern": "("},
        },
        "patternProperties": {"^x-": {"type": "string"}},
        "additionalProperties": False,
    }
    nested_json = '{"kids": [' * 40 + '{"n": "1"}' + "]}" * 40
    cases = {
        '{"tree": {"kids": [{"n": 1}, {}]}, "pair": ["a", 4], "x-note": "", "open": 1}': [],
        f'{{"tree": {nested_json}}}': [f"wrong_type $.tree{'.kids[0]' * 40}.n"],
        '{"pair": ["a", 3, 0]}': ["not_a_multiple $.pair[1]", "not_allowed $.pair[2]"],
        '{"self": {"self": {"x-": 1}}, "y": 1}': [
            "wrong_type $.self.self.x-",
            "not_allowed $.y",
        ],
        '{"loop": 1, "lost": 1}': ["bad_schema $.loop", "bad_schema $.lost"],
        '{"open": "a"}': ["bad_schema $.open"],
    }
    assert violations(spark, cases, schema) == cases


def test_parse_json_accepts_only_a_single_valid_value(spark):
    invalid_texts = [
        None,
        "",
        "{",
        "{} x",
        "1,2",
        "{}]",
        '{"a": 1, "a": 2}',
        "NaN",
        "{'a': 1}",
    ]
    df = corpus.make_dataframe(
        spark, [(text,) for text in [*invalid_texts, " null "]], "text string", 1
    )
    assert df.filter(parse_json(col("text")).isNotNull()).collect() == [(" null ",)]
