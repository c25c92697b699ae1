"""All conversations, tool calls and results in this module are synthetic."""

import json
import random

import pytest

from tests.brute_force.tables import group_rows
from tests.compare import collect_rows
from tests.llm.helpers import create_df, read_parquet_rows
from threadlake.llm import jobs
from threadlake.llm.json_values import (
    canonical,
    check_schema,
    parse_strict_json,
    iter_violations,
)
from threadlake.llm.tool_calls import format_chats, link_tool_calls

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
CALLS_SCHEMA = """conv_id BIGINT, turn BIGINT, call_id STRING, tool STRING, arguments STRING,
    depends_on ARRAY<STRING>"""
RESULTS_SCHEMA = "conv_id BIGINT, call_id STRING, content STRING"
WEATHER_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2},
        "days": {"type": "array", "items": {"type": "integer", "maximum": 7}},
        "unit": {"anyOf": [{"enum": ["C", 1]}, {"type": "null"}]},
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOL_SCHEMAS = {"weather": WEATHER_TOOL_SCHEMA, "noop": {}}


@pytest.mark.parametrize(
    "arguments, expected",
    [
        ('{"city": "Oslo", "days": [1, 7.0], "unit": null}', []),
        (
            '{"days": [true, 8]}',
            ["$.city: required", "$.days[0]: type", "$.days[1]: maximum"],
        ),
        ('{"city": "", "unit": true}', ["$.city: minLength", "$.unit: anyOf"]),
        ('{"city": "Oslo", "x": 1}', ["$.x: not allowed"]),
        ("[]", ["$: type"]),
    ],
)
def test_validates_arguments_against_schema(arguments, expected):
    assert (
        list(iter_violations(parse_strict_json(arguments), WEATHER_TOOL_SCHEMA))
        == expected
    )


@pytest.mark.parametrize(
    "text",
    ["", "{", '{"a":1,"a":2}', "NaN", "1e999", r'"\ud800"', "[" * 100_000],
    ids=lambda text: text[:15],
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse_strict_json(text)


def test_serializes_json_in_canonical_form():
    text = r'{ "b": [1.0, 25e-1], "a": "é\u001F" }'
    assert canonical(parse_strict_json(text)) == r'{"a":"é\u001f","b":[1,2.5]}'


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"oneOf": []}}})


def test_links_orders_and_validates_tool_calls(any_spark):
    # Calls in conversation 1, as call_id: (turn, dependencies, expected step, expected problems).
    cases = {
        "early": (0, None, 0, []),
        "d": (1, ["early"], 0, []),
        "c": (1, ["d", "d"], 1, []),
        "b": (1, ["d"], 1, []),
        "a": (1, ["b", "c", "d"], 2, []),
        "loop1": (1, ["loop2", "d"], None, ["circular_dependency"]),
        "loop2": (1, ["loop1"], None, ["circular_dependency"]),
        "after": (1, ["loop1"], None, ["circular_dependency"]),
        "self": (2, ["self"], None, ["circular_dependency"]),
        "ahead": (0, ["d"], 0, ["unmet_dependency"]),
        "lost": (None, ["absent", None], 0, ["unmet_dependency"]),
    }
    calls = [
        (1, turn, call_id, "noop", "{}", deps)
        for call_id, (turn, deps, *_) in cases.items()
    ]
    results = [(1, call_id, "ok") for call_id in cases]
    calls += [
        calls[0],
        (None, 0, "a", "weather", '{"city": 5}', []),
        (None, 0, "b", "other", "{", None),
        (None, 0, "c", "noop", "1", None),
        (None, 0, "c", "noop", "2", None),
        (2, 0, None, None, None, None),
    ]
    results += [
        (None, "a", None),
        (None, "c", "x"),
        (None, "c", "y"),
        (3, "a", "stray"),
    ] * 2
    linked_df = link_tool_calls(
        create_df(any_spark, calls, CALLS_SCHEMA, "content", "step"),
        create_df(any_spark, results, RESULTS_SCHEMA, "turn", "call"),
        TOOL_SCHEMAS,
    )
    actual = {
        (r["conv_id"], r["call_id"][:7]): (r["step"], r["problems"])
        for r in collect_rows(linked_df)
    }
    assert actual == {(1, call_id): case[2:] for call_id, case in cases.items()} | {
        (None, "a"): (0, ["invalid_arguments"]),
        (None, "b"): (0, ["no_result", "unknown_tool", "malformed_arguments"]),
        (None, "c"): (0, ["conflicting_calls", "conflicting_results"]),
        (2, "unnamed"): (0, ["no_result", "unknown_tool", "malformed_arguments"]),
        (3, "a"): (0, ["no_call"]),
    }


def test_formats_chats_as_canonical_json_in_size_limited_parts(any_spark):
    turns = [(1, 1, "assistant", None), (1, 0, "user", 'Rain in "Tromsø"?\n')] * 2
    turns += [(2, turn, "user", f"{turn} " + "x" * 200) for turn in range(40)]
    turns += [(None, None, None, ""), (None, None, None, "y" * 100_000)]
    calls = [
        (1, 1, "a", "noop", "oops", ["z"]),
        (1, 1, "z", "weather", '{"days": [2.0], "city": "Tromsø"}', None),
    ]
    results = [(1, "z", "wet"), (1, "q", "stray")]
    linked_df = link_tool_calls(
        create_df(any_spark, calls, CALLS_SCHEMA),
        create_df(any_spark, results, RESULTS_SCHEMA),
        TOOL_SCHEMAS,
    )
    chats = format_chats(
        create_df(any_spark, turns, TURNS_SCHEMA, "message", "part"),
        linked_df,
        part_bytes=1000,
    )
    chats = sorted(collect_rows(chats), key=lambda row: row["part"])

    (first_chat,) = (row for row in chats if row["conv_id"] == 1)
    assert first_chat["chat"] == (
        r'{"messages":[{"content":"Rain in \"Tromsø\"?\n","role":"user"},'
        '{"content":null,"role":"assistant"},'
        '{"role":"assistant","tool_calls":'
        '[{"arguments":{"city":"Tromsø","days":[2]},"id":"z","name":"weather"}]},'
        '{"content":"wet","role":"tool","tool_call_id":"z"},'
        '{"role":"assistant","tool_calls":[{"arguments":"oops","id":"a","name":"noop"}]},'
        '{"content":"stray","role":"tool","tool_call_id":"q"}]}'
    )
    assert (first_chat["n_messages"], first_chat["n_calls"]) == (6, 2)
    assert first_chat["problems"] == ["malformed_arguments", "no_call", "no_result"]
    parts = [
        json.loads(row["chat"])["messages"] for row in chats if row["conv_id"] == 2
    ]
    assert max(map(len, parts)) <= 5
    assert [int(message["content"][:2]) for part in parts for message in part] == list(
        range(40)
    )
    assert sum(row["n_messages"] for row in chats if row["conv_id"] is None) == 2


def test_keeps_call_and_result_in_same_part_and_rejects_oversized_row(spark):
    turns_df = create_df(
        spark, [(1, turn, "assistant", "x") for turn in range(6)], TURNS_SCHEMA
    )
    calls = [
        (1, turn, str(turn), "noop", json.dumps("a" * 700), None) for turn in range(6)
    ]
    results = [(1, str(turn), "b" * 700) for turn in range(6)]
    linked_df = link_tool_calls(
        create_df(spark, calls, CALLS_SCHEMA),
        create_df(spark, results, RESULTS_SCHEMA),
        TOOL_SCHEMAS,
    )
    (full_chat,) = collect_rows(format_chats(turns_df, linked_df))
    parts = collect_rows(
        format_chats(turns_df, linked_df, part_bytes=500, max_bytes=2000).orderBy(
            "part"
        )
    )
    parts = [json.loads(row["chat"])["messages"] for row in parts]
    assert [[m["role"] for m in part] for part in parts] == [
        ["assistant", "assistant", "tool"]
    ] * 6
    assert sum(parts, []) == json.loads(full_chat["chat"])["messages"]
    with pytest.raises(ValueError, match="conversation 1 .* set part_bytes"):
        format_chats(turns_df, linked_df, max_bytes=2000)


def reference_chat(turns, calls, results):
    """Recursively link and order a conversation's calls; return its message groups and problems."""
    calls_by_id = {call[2]: call for call in calls}
    problems = set()
    message_groups = []

    def turn_sort_key(turn):
        return -1 if turn is None else turn

    def compute_step(call, path=()):
        deps = [
            calls_by_id[dep_id]
            for dep_id in call[5]
            if dep_id in calls_by_id and calls_by_id[dep_id][1] == call[1]
        ]
        if call in path:
            return float("inf")
        return max((compute_step(dep, (*path, call)) + 1 for dep in deps), default=0)

    for turn in sorted({row["turn"] for row in turns}, key=turn_sort_key):
        turn_messages = {
            (row["role"], row["text"]) for row in turns if row["turn"] == turn
        }
        message_groups.append(
            [{"role": role, "content": text} for role, text in turn_messages]
        )
        for call in sorted(
            (c for c in calls if c[1] == turn), key=lambda c: (compute_step(c), c[2])
        ):
            _, _, call_id, tool, text, dep_ids = call
            arguments = text if text == "{" else json.loads(text)
            tool_call = {"id": call_id, "name": tool, "arguments": arguments}
            message_groups.append([{"role": "assistant", "tool_calls": [tool_call]}])
            if call_id in results:
                message_groups.append(
                    [dict(role="tool", tool_call_id=call_id, content=results[call_id])]
                )
            problem_flags = {
                "no_result": call_id not in results,
                "unknown_tool": tool not in TOOL_SCHEMAS,
                "malformed_arguments": text == "{",
                "invalid_arguments": tool == "weather" and text == "{}",
                "circular_dependency": compute_step(call) == float("inf"),
                "unmet_dependency": any(
                    dep_id not in calls_by_id
                    or turn_sort_key(calls_by_id[dep_id][1]) > turn_sort_key(turn)
                    for dep_id in dep_ids
                ),
            }
            problems |= {
                name for name, is_flagged in problem_flags.items() if is_flagged
            }
    for call_id in sorted(results.keys() - calls_by_id.keys()):
        message_groups.append(
            [dict(role="tool", tool_call_id=call_id, content=results[call_id])]
        )
        problems.add("no_call")
    return message_groups, sorted(problems)


def test_job_matches_reference_implementation(spark, sample_tables):
    rng = random.Random(0)
    calls = []
    results = []
    expected = {}
    for conv_id, turns in group_rows(
        read_parquet_rows(sample_tables, "conversations"), "conv_id"
    ).items():
        conv_calls = [
            (
                *(conv_id, rng.choice(turns[:2])["turn"], call_id),
                rng.choice(["weather", "noop", "noop", "other"]),
                rng.choice(['{"city": "Oslo"}'] * 6 + ["{}", "{"]),
                rng.sample("abcde", rng.choice([0, 0, 1, 2])),
            )
            for call_id in rng.sample("abcde", rng.randrange(6))
        ]
        conv_results = {
            call_id: f"result {call_id}" for call_id in "abcde" if rng.random() < 0.8
        }
        calls = calls + conv_calls
        results = results + [(conv_id, *pair) for pair in conv_results.items()]
        expected[conv_id] = reference_chat(turns, conv_calls, conv_results)
    input_dfs = create_df(spark, calls, CALLS_SCHEMA), create_df(
        spark, results, RESULTS_SCHEMA
    )
    for row in collect_rows(
        jobs.chats_with_tool_calls(spark, sample_tables, TOOL_SCHEMAS, *input_dfs)
    ):
        groups, problems = expected.pop(row["conv_id"])
        messages = iter(json.loads(row["chat"])["messages"])
        for group in groups:
            assert {canonical(next(messages)) for _ in group} == set(
                map(canonical, group)
            )
        assert (row["problems"], row["n_messages"]) == (problems, sum(map(len, groups)))
    assert not expected


def test_empty_input_returns_no_chats(spark):
    linked_df = link_tool_calls(
        create_df(spark, [], CALLS_SCHEMA),
        create_df(spark, [], RESULTS_SCHEMA),
        TOOL_SCHEMAS,
    )
    assert format_chats(create_df(spark, [], TURNS_SCHEMA), linked_df).collect() == []
