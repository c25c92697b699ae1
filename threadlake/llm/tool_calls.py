"""Format conversations in which an assistant calls tools.

Logs store turns, calls and results separately and in any order. ``link_tool_calls`` joins each call
to its result, validates its arguments and orders it after its dependencies. ``format_chats`` then
serialises every conversation as canonical JSON. Nothing is dropped: a call's validation failures
are listed in ``problems``, and the caller decides which conversations to train on.
"""

import json
from collections.abc import Mapping
from contextlib import suppress
from functools import reduce
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.llm.json_values import (
    canonical,
    check_schema,
    parse_strict_json,
    iter_violations,
)
from threadlake.operators.sequences import with_window_measures, sum_before
from threadlake.operators.skew import skew_join, split_oversized_groups
from threadlake.sources.scratch import Workspace, stage

# The conversation id is wrapped in a struct to make the join key null-safe.
_CALL_KEY = ["conversation", "call_id"]
_PROBLEM_CONDITIONS = {
    "no_call": "call IS NULL",
    "no_result": "result IS NULL",
    "conflicting_calls": "call <> other_call",
    "conflicting_results": "result <> other_result",
    "unknown_tool": "call IS NOT NULL AND NOT checked.known",
    "malformed_arguments": "call IS NOT NULL AND NOT checked.parsed",
    "invalid_arguments": "size(checked.errors) > 0",
    "unmet_dependency": "unmet",
    "circular_dependency": "step < 0",
}


def link_tool_calls(
    calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Link ``calls(conv_id, turn, call_id, tool, arguments, depends_on)`` to their results.

    ``results(conv_id, call_id, content)`` are matched by hash join, and ``schemas`` maps each tool
    to its JSON Schema. Returns one row per conversation and call id: ``(conv_id, turn, call_id,
    step, tool, arguments, content, argument_errors, problems)``. ``arguments`` is canonical JSON;
    unparseable text becomes a JSON string. ``step`` orders the calls of a turn topologically: it is
    the length of the longest ``depends_on`` chain before the call, or null if the call is in or
    downstream of a cycle. A dependency on a call in an earlier turn is valid; a dependency on a
    missing call or one in a later turn is unmet.

    Rows are deduplicated. If different rows share an id, the minimum is used and the conflict is
    reported. A row without a call id gets one derived from its content and so stays unmatched. Null
    is a valid ``conv_id`` and a valid ``turn``, which sorts first. Other columns are ignored. Empty
    inputs return no rows.
    """
    for schema in schemas.values():
        check_schema(schema)

    @F.arrow_udf(
        "arguments STRING, parsed BOOLEAN, known BOOLEAN, errors ARRAY<STRING>"
    )
    def validate_arguments(tools: pa.Array, arguments: pa.Array) -> pa.Array:
        fields = {"arguments": pa.string(), "parsed": pa.bool_(), "known": pa.bool_()}
        checked = map(
            _check_arguments, arguments.to_pylist(), map(schemas.get, tools.to_pylist())
        )
        return pa.array(checked, pa.struct(fields | {"errors": pa.list_(pa.string())}))

    with Workspace(calls.sparkSession) as workspace:
        calls = workspace.stage(
            _aggregate_by_call_id(
                calls, "call", "turn", "tool", "arguments", "depends_on"
            )
        )
        results = _aggregate_by_call_id(results, "result", "content")
        joined = calls.join(results.hint("shuffle_hash"), _CALL_KEY, "full")
        problem_cols = (
            F.when(F.expr(condition), name)
            for name, condition in _PROBLEM_CONDITIONS.items()
        )
        return stage(
            joined.join(_topological_sort(calls, workspace), _CALL_KEY, "left")
            .withColumn(
                "checked",
                validate_arguments(
                    *map(F.make_valid_utf8, ("call.tool", "call.arguments"))
                ),
            )
            .select(
                "conversation.conv_id",
                "call.turn",
                "call_id",
                F.expr("nullif(coalesce(step, 0), -1) AS step"),
                "call.tool",
                "checked.arguments",
                "result.content",
                F.col("checked.errors").alias("argument_errors"),
                F.array_compact(F.array(*problem_cols)).alias("problems"),
            )
        )


def format_chats(
    turns: DataFrame,
    linked_calls: DataFrame,
    part_bytes: int | None = None,
    max_bytes: int = 2**28,
) -> DataFrame:
    """Format ``turns(conv_id, turn, role, text)`` and ``link_tool_calls`` output as canonical JSON.

    Returns one row per conversation: ``(conv_id, n_messages, n_calls, problems, chat)``, where
    ``chat`` is ``{"messages":[...]}``. Each turn is followed by its calls, ordered by step and then
    id, and each call by its result. Results without a call come last.

    Each row must fit in a single task, so sizes are computed first, and a row above ``max_bytes``
    raises a ``ValueError`` that identifies its conversation. To avoid this, set ``part_bytes`` to
    split conversations into parts of roughly that size, numbered by ``part``. Splits only occur
    between turns, so a call always stays with its turn and its result.

    Turns are deduplicated, and different turns with the same number are all kept, in a
    deterministic order. A null turn sorts first, a null role or text is written as null, and a null
    ``conv_id`` is treated as one conversation. Other columns are ignored. Texts are never
    truncated, and empty inputs return no rows.
    """

    @F.arrow_udf("string")
    def serialise(messages: pa.Array) -> pa.Array:
        return pa.array(map(_canonicalise_message, messages.to_pylist()), pa.string())

    def build_message_expr(fields: str) -> str:
        return f"to_json(named_struct({fields}), map('ignoreNullFields', 'false')) AS message"

    turn_messages = turns.selectExpr(
        "conv_id", "turn", build_message_expr("'role', role, 'content', text")
    )
    linked_calls = linked_calls.fillna(2**31 - 1, ["step"])
    linked_calls = linked_calls.withColumn(
        "orphan", F.array_contains("problems", "no_call")
    )
    order_cols = "conv_id", "orphan", "turn", "step", "call_id"
    call_struct = "named_struct('id', call_id, 'name', tool, 'arguments', arguments)"
    tool_calls_field = f"'tool_calls', array({call_struct})"
    call_messages = linked_calls.where("NOT orphan").selectExpr(
        *order_cols,
        "problems",
        "false AS answers",
        build_message_expr(f"'role', 'assistant', {tool_calls_field}"),
    )
    result_messages = linked_calls.where(
        "NOT array_contains(problems, 'no_result')"
    ).selectExpr(
        *order_cols,
        "problems",
        "true AS answers",
        build_message_expr(
            "'role', 'tool', 'tool_call_id', call_id, 'content', content"
        ),
    )
    messages = turn_messages.unionByName(
        call_messages.union(result_messages), allowMissingColumns=True
    ).select(
        F.struct("conv_id").alias("conversation"),
        F.expr("struct(orphan IS TRUE, turn, IF(orphan, call_id, NULL)) AS turn"),
        F.expr("struct(step, call_id, answers, xxhash64(message)) AS place"),
        "problems",
        F.make_valid_utf8("message").alias("message"),
    )
    total_bytes = F.sum(F.octet_length("message")).alias("size")
    group_keys = ["conversation"]
    if part_bytes is None:
        sizes = messages.groupBy(*group_keys).agg(total_bytes)
    else:
        turn_keys = [*group_keys, "turn"]
        sizes = stage(
            messages.groupBy(*turn_keys).agg(total_bytes, F.count("*").alias("count"))
        )
        sizes = with_window_measures(
            sizes, group_keys, ["turn"], before=sum_before("size")
        )
        sizes = stage(sizes.selectExpr("*", f"before DIV {part_bytes} AS part"))
        group_keys = [*group_keys, "part"]
        messages = skew_join(
            messages, sizes, turn_keys, salt_by=["place"], key_counts=sizes
        )
        sizes = sizes.groupBy(*group_keys).agg(F.sum("size").alias("size"))
    if oversized := sizes.where(F.col("size") > max_bytes).first():
        raise ValueError(
            f"conversation {oversized.conversation.conv_id} would make a row of {oversized.size} bytes; "
            "set part_bytes to continue it in parts, or raise max_bytes"
        )

    entry = F.struct("turn", "place", "message")
    chats = messages.withColumn("message", serialise("message")).groupBy(*group_keys)
    return chats.agg(
        F.sort_array(F.collect_set(entry)).alias("entries"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("problems")))).alias(
            "problems"
        ),
    ).selectExpr(
        "conversation.conv_id",
        *group_keys[1:],
        "bigint(size(entries)) AS n_messages",
        "bigint(size(filter(entries, entry -> NOT entry.place.answers))) AS n_calls",
        "problems",
        """'{"messages":[' || array_join(entries.message, ',') || ']}' AS chat""",
    )


def topological_steps(edges: list[tuple[str, str]]) -> dict[str, int]:
    """Map each call in ``(call, dependency)`` edges to its step, or -1 if a cycle blocks it."""
    sorter = TopologicalSorter()
    for call, dependency in edges:
        sorter.add(call, dependency)
    with suppress(CycleError):
        sorter.prepare()
    steps, step = dict.fromkeys((call for call, _ in edges), -1), 0
    while ready := sorter.get_ready():
        steps |= {call: step for call in ready if call in steps}
        sorter.done(*ready)
        step += 1
    return steps


def _aggregate_by_call_id(df: DataFrame, name: str, *columns: str) -> DataFrame:
    """Return the minimum and maximum content per call id, as ``<name>`` and ``other_<name>``."""
    content = F.struct(*columns)
    fallback_id = F.concat(F.lit(f"unnamed-{name}-"), F.md5(F.to_json(content)))
    return df.groupBy(
        F.struct("conv_id").alias("conversation"),
        F.coalesce("call_id", fallback_id).alias("call_id"),
    ).agg(F.min(content).alias(name), F.max(content).alias(f"other_{name}"))


def _check_arguments(
    text: str | None, schema: Mapping | None
) -> tuple[str, bool, bool, list[str]]:
    try:
        value = parse_strict_json(text or "")
    except ValueError:
        return canonical(text), False, schema is not None, []
    return (
        canonical(value),
        True,
        schema is not None,
        list(iter_violations(value, schema or True)),
    )


def _canonicalise_message(text: str) -> str:
    message = json.loads(text)
    for call in message.get("tool_calls", ()):
        call["arguments"] = json.loads(call["arguments"])
    return canonical(message)


def _topological_sort(calls: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``step`` and ``unmet`` for each call that has dependencies."""
    dependency_expr = "explode(array_distinct(call.depends_on)) AS needs"
    dependencies = workspace.stage(
        calls.selectExpr(*_CALL_KEY, "struct(call.turn) AS asked", dependency_expr)
    )
    upstream_calls = calls.selectExpr(
        "conversation", "call_id AS needs", "struct(call.turn) AS made"
    )
    edges = skew_join(
        dependencies,
        upstream_calls,
        ["conversation", "needs"],
        "left",
        salt_by=["call_id"],
    )
    edges = workspace.stage(edges)
    unmet = edges.where("made IS NULL OR made > asked").selectExpr(
        *_CALL_KEY, "true AS unmet"
    )
    regular, oversized = split_oversized_groups(
        edges.where("made = asked"), ["conversation", "asked"]
    )
    steps = _topological_sort_in_tasks(regular)
    if oversized is not None:
        steps = steps.union(_topological_sort_by_joins(oversized, workspace))
    grouped_by_call = steps.unionByName(unmet, allowMissingColumns=True).groupBy(
        *_CALL_KEY
    )
    return grouped_by_call.agg(
        F.max("step").alias("step"), F.max("unmet").alias("unmet")
    )


def _topological_sort_in_tasks(edges: DataFrame) -> DataFrame:
    @F.arrow_udf("map<string, int>")
    def compute_steps(edge_lists: pa.Array) -> pa.Array:
        step_maps = map(topological_steps, edge_lists.to_pylist())
        return pa.array(step_maps, pa.map_(pa.string(), pa.int32()))

    edge_list = F.collect_list(F.array("call_id", "needs")).alias("edges")
    edges_by_turn = edges.groupBy("conversation", "asked").agg(edge_list)
    return edges_by_turn.select(
        "conversation", F.explode(compute_steps("edges")).alias("call_id", "step")
    )


def _topological_sort_by_joins(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Run Kahn's algorithm on turns too large for one task, removing ready calls in each pass."""
    passes, edge_count, prev_edge_count = [], None, 0
    while edge_count != prev_edge_count:
        prev_edge_count = edge_count
        edges, edge_count = workspace.stage_measured(
            edges.select(*_CALL_KEY, "needs"), F.count("*")
        )
        passes.append(edges.select(*_CALL_KEY, F.lit(len(passes) + 1).alias("step")))
        blocked_calls = edges.selectExpr("conversation", "call_id AS needs").distinct()
        edges = skew_join(
            edges, blocked_calls, ["conversation", "needs"], "semi", salt_by=["call_id"]
        )
    step = F.expr(f"IF(max(step) = {len(passes)}, -1, max(step)) AS step")
    return reduce(DataFrame.union, passes).groupBy(*_CALL_KEY).agg(step)
