import random
from collections import Counter
from itertools import cycle

import numpy as np
import pytest

from tests.compare import collect_rows, create_large_table_session
from tests.llm.helpers import EDGE_CASE_TEXTS, create_df, read_parquet_rows
from threadlake.llm import jobs
from threadlake.llm.mixing import (
    expand_plan_to_rows,
    pivotal_sample,
    plan_mix,
    apply_mix_plan,
)

SCHEMA = "doc_id BIGINT, source STRING, text STRING"


def count_words(text):
    return len((text or "").encode().split())


def reference_targets(sizes):
    """Allocate the budget by weight, capping sources at twice their size and redistributing the excess."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name in weights if allocations[name] > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | allocations
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            remaining_budget -= targets[name]
            del weights[name]


def assert_meets_targets(result, rows):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for _, source, text in rows:
        sizes[source] += count_words(text)
        max_doc_sizes[source] = max(max_doc_sizes[source], count_words(text))
    targets = reference_targets(sizes)
    assert Counter((r["doc_id"], r["size"]) for r in result) == Counter(
        (doc_id, count_words(text)) for doc_id, _, text in rows
    )
    for row in result:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["copies"] <= 2
        sampled_sizes[row["source"]] += row["copies"] * row["size"]
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max_doc_sizes[name] / 2 + 1e-6
        for name in sizes
    )


def test_pivotal_sample_preserves_total_and_inclusion_probabilities():
    sizes = [9, 1, 4, 4, 20, 2, 3]
    probabilities = [0.2, 0.9, 0.5, 0.0, 0.35, 0.6, 1.0]
    draws = np.random.default_rng(0).random((20_000, len(sizes)))
    outcomes = np.array(
        [pivotal_sample(sizes, probabilities, row) for row in draws.tolist()]
    )
    assert outcomes @ sizes == pytest.approx(np.dot(sizes, probabilities))
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) == pytest.approx(probabilities, abs=0.015)


def test_deep_tree_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = ["hot"] * 5 + ["B", "a", "é", None]
    rows = [(n, rng.choice(sources), "word " * rng.randint(1, 30)) for n in range(300)]
    rows += [(None, "odd", text) for text in EDGE_CASE_TEXTS] + [(7, "mute", None)]
    rows += [(1000, "hot", "said again and again")] * 150 + [
        (1001, "a", "long " * 5000)
    ]
    input_df = create_df(spark, rows, SCHEMA, "size", "copies", "row", "unit")
    plan_df = plan_mix(input_df, jobs.assign_cyclic_weights(input_df), fan_in=6)
    result = collect_rows(expand_plan_to_rows(plan_df))
    assert_meets_targets(result, rows)

    mixed_df = apply_mix_plan(input_df, plan_df)
    assert mixed_df.dtypes == input_df.dtypes
    assert Counter(
        (r["doc_id"], count_words(r["text"])) for r in collect_rows(mixed_df)
    ) == Counter((r["doc_id"], r["size"]) for r in result for _ in range(r["copies"]))

    repartitioned_df = create_df(
        create_large_table_session(spark), reversed(rows), SCHEMA
    ).repartition(5)
    repartitioned_plan_df = plan_mix(
        repartitioned_df, jobs.assign_cyclic_weights(repartitioned_df), fan_in=6
    )
    assert Counter(repartitioned_plan_df.collect()) == Counter(plan_df.collect())


def test_excludes_sources_with_zero_or_missing_weight(spark):
    input_df = create_df(
        spark, [(1, "a", "x y"), (2, "b", "x y"), (3, "c", "x y")], SCHEMA
    )
    weights_df = create_df(
        spark, [("a", 1.0), ("b", 0.0), ("gone", 5.0)], "source STRING, weight DOUBLE"
    )
    assert dict(
        plan_mix(input_df, weights_df).select("source", "copies").collect()
    ) == {
        "a": 2,
        "b": 0,
        "c": 0,
    }


def test_empty_input_returns_no_rows(spark):
    input_df = create_df(spark, [], SCHEMA)
    assert (
        apply_mix_plan(
            input_df, plan_mix(input_df, jobs.assign_cyclic_weights(input_df))
        ).collect()
        == []
    )


def test_job_meets_targets(spark, sample_tables):
    rows = [
        (r["doc_id"], r["source"], r["text"])
        for r in read_parquet_rows(sample_tables, "documents")
    ]
    result = collect_rows(jobs.source_mix(spark, sample_tables))
    assert_meets_targets(result, rows)
    assert all(row["taken"] == row["copies"] * row["size"] for row in result)
