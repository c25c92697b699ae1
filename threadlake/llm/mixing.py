"""Resample sources to target weights using pivotal dependent rounding.

A source's target gives each of its documents the same expected number of copies. The integer part
is always sampled. The fractional parts are rounded jointly: for each pair, word mass is randomly
transferred between the two until one probability is 0 or 1. This preserves each document's
expectation and the source's total. Each node of a reduction tree rounds a bounded set of documents
and passes its one remaining fraction to its parent, so large sources are distributed across tasks.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlake.operators.skew import skew_join
from threadlake.sources.scratch import Workspace, stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Compute how many copies to sample of each row in ``documents(doc_id, source, text)``.

    The total budget is ``budget`` times the corpus word count, allocated to sources according to
    ``weights(source, weight)``. Each source is capped at ``max_copies`` times its own word count,
    and its sampled word count is within half a document of its target. The result depends on
    ``seed`` and ``fan_in`` (the typical number of fractions per tree node), but not on row order
    or partitioning.

    Returns ``(doc_id, source, text_hash, repeats, size, source_size, target, copies)``. Rows with
    the same id, source and text are grouped: ``repeats`` is the number of duplicates and ``copies``
    is their combined total. Null is a valid source and id. Sources without a positive weight and
    texts that are null or have no words get zero copies. Texts are not truncated and other columns
    are ignored. Empty input returns no rows.
    """
    if budget < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError("expected budget >= 0, max_copies >= 1 and fan_in >= 2")
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = documents.select(*_row_key_columns(), word_count.alias("size"))
    with Workspace(documents.sparkSession) as workspace:
        unique_docs = workspace.stage(
            doc_sizes.groupBy(doc_sizes.columns).agg(F.count("*").alias("repeats"))
        )
        unique_docs = unique_docs.withColumn("origin", F.struct("source"))
        targets = workspace.stage(
            _compute_source_targets(unique_docs, weights, budget, max_copies)
        )
        expected_copies = F.expr("IF(size > 0, repeats * (target / source_size), 0D)")
        pending = skew_join(
            unique_docs, targets, ["origin"], salt_by=["doc_id", "text_hash"]
        ).withColumns(
            {
                "copies": F.floor(expected_copies),
                "chance": expected_copies - F.floor(expected_copies),
                "ticket": F.xxhash64(F.lit(seed), "doc_id", "source", "text_hash"),
            }
        )
        rounded_dfs, num_pending = [], True
        while num_pending:
            level_df = _round_tree_level(
                pending.drop("origin"), len(rounded_dfs), fan_in
            )
            level_df, num_pending = workspace.stage_measured(
                level_df, F.expr("count_if(chance > 0)")
            )
            rounded_dfs.append(
                level_df.where("chance = 0").drop("chance", "ticket", "nodes", "node")
            )
            pending = level_df.where("chance > 0")
        return stage(reduce(DataFrame.union, rounded_dfs))


def apply_mix_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``documents``, with all its columns, as specified by ``plan_mix``.

    Rows with the same id, source and text are deduplicated first, keeping an arbitrary one.
    """
    keyed_docs = documents.select(
        F.struct(*_row_key_columns()).alias("unit"), F.struct("*").alias("row")
    )
    copy_counts = plan.where("copies > 0").select(
        F.struct("doc_id", "source", "text_hash").alias("unit"), "copies"
    )
    sampled_docs = keyed_docs.dropDuplicates(["unit"]).join(copy_counts, "unit")
    return _repeat_rows(sampled_docs, "copies").select("row.*")


def expand_plan_to_rows(plan: DataFrame) -> DataFrame:
    """Expand a plan to one row per input row, distributing copies evenly across duplicates."""
    copies_per_row = F.expr("(copies + repeat) DIV repeats")
    return (
        _repeat_rows(plan, "repeats")
        .withColumn("copies", copies_per_row)
        .drop("repeat", "repeats")
    )


def pivotal_sample(
    sizes: list[int], probs: list[float], random_draws: list[float]
) -> list[float]:
    """Round all but one probability to 0 or 1, preserving expectations and the size-weighted sum."""
    probs, pivot = list(probs), None
    for i, draw in enumerate(random_draws):
        if not 0 < probs[i] < 1:
            continue
        if pivot is None:
            pivot = i
            continue
        pivot_mass = sizes[pivot] * probs[pivot]
        total_mass = pivot_mass + sizes[i] * probs[i]
        lower = max(total_mass - sizes[i], 0)
        upper = min(total_mass, sizes[pivot])
        winner, loser = (
            (pivot, i) if draw * (upper - lower) < pivot_mass - lower else (i, pivot)
        )
        probs[winner] = min(total_mass / sizes[winner], 1.0)
        probs[loser] = min(max(total_mass - sizes[winner], 0) / sizes[loser], 1.0)
        pivot = loser if probs[winner] == 1 else winner
    return probs


def _row_key_columns() -> list[Column]:
    return [F.col("doc_id"), F.col("source"), F.xxhash64("text").alias("text_hash")]


def _compute_source_targets(
    unique_docs: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by water-filling: equal words per unit weight, capped per source.

    Sources reach their caps in ascending order of size / weight. Assuming that only the sources
    before a given one are capped yields a lower bound on the fill level, so the true level is the
    maximum of these bounds.
    """
    positive_weights = weights.where("weight > 0").groupBy(
        F.struct("source").alias("origin")
    )
    source_stats = (
        unique_docs.groupBy("origin")
        .agg(F.expr("sum(size * repeats) AS source_size"), F.count("*").alias("nodes"))
        .join(
            positive_weights.agg(F.expr("double(max(weight)) AS weight")),
            "origin",
            "left",
        )
        .withColumn(
            "cap", F.expr(f"IF(weight IS NULL, 0D, {max_copies}D * source_size)")
        )
    )
    asc_window = Window.orderBy(F.expr("source_size / weight"), "origin")
    preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    desc_window = Window.orderBy(
        F.expr("source_size / weight").desc(), F.desc("origin")
    )
    word_budget = budget * F.sum("source_size").over(full_window)
    level = (word_budget - F.zeroifnull(F.sum("cap").over(preceding_window))) / F.sum(
        "weight"
    ).over(desc_window)
    target = F.least("cap", F.col("weight") * F.max("level").over(full_window))
    source_levels = source_stats.withColumn("level", level)
    return source_levels.select(
        "origin", "nodes", "source_size", target.alias("target")
    )


def _round_tree_level(pending: DataFrame, depth: int, fan_in: int) -> DataFrame:
    """Round one level of each source's reduction tree. ``nodes`` is the previous level's width."""
    assigned = pending.withColumn("nodes", F.ceil(F.col("nodes") / fan_in)).withColumn(
        "node", F.pmod(F.xxhash64("ticket", F.lit(depth)), "nodes")
    )

    def round_node(rows: pa.Table) -> pa.Table:
        # Process long documents first so the remaining fraction tends to belong to a short one.
        rows = rows.sort_by([("size", "descending"), ("ticket", "ascending")])
        rng = np.random.default_rng([depth, rows["ticket"][0].as_py() % 2**64])
        sizes = rows["size"].to_pylist()
        probs = rows["chance"].to_pylist()
        probs = np.array(pivotal_sample(sizes, probs, rng.random(len(rows)).tolist()))
        if rows["nodes"][0].as_py() == 1:
            probs = probs.round()
        rounded = {
            "copies": rows["copies"].to_numpy() + (probs == 1),
            "chance": probs % 1,
        }
        return pa.table(
            {name: rounded.get(name, rows[name]) for name in rows.column_names}
        )

    return assigned.groupBy("source", "node").applyInArrow(
        round_node, assigned.schema.toNullable()
    )


def _repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row with a 0-based ``repeat`` index, exploding twice to limit array size."""
    chunk_starts = df.withColumn(
        "repeat", F.expr(f"explode(sequence(0L, {count_col} - 1, 65536))")
    )
    repeat_index = F.expr(
        f"explode(sequence(repeat, least(repeat + 65536, {count_col}) - 1))"
    )
    return chunk_starts.withColumn("repeat", repeat_index)
