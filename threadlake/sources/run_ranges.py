"""Tables partitioned by ``run_id`` range, so reads of specific runs can prune partitions.

Each partition folder is named ``runs=<first>..<last>`` and its files are sorted by run. The names
are self-describing, so appends with different range sizes can share a table.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.sources import files

RUN_RANGE_COLUMN = "runs"
RUNS_PER_FOLDER = 2**16


def run_range(runs_per_folder: int) -> Column:
    """Return the ``<first>..<last>`` partition value for a row's ``run_id``."""
    if runs_per_folder < 1 or runs_per_folder & (runs_per_folder - 1):
        raise ValueError(
            f"runs_per_folder must be a power of two, got {runs_per_folder}"
        )
    return F.expr(
        f"concat(run_id & {-runs_per_folder}L, '..', run_id | {runs_per_folder - 1}L)"
    )


def append_by_run(
    rows: DataFrame,
    path: str,
    *partition_columns: str,
    runs_per_folder: int = RUNS_PER_FOLDER,
    span: float = math.inf,
) -> None:
    """Append rows, partitioned by ``partition_columns`` and then by run range.

    ``span`` is the difference between the highest and lowest ``run_id``, if known. When it is less
    than the range size, the shuffle is skipped because each task writes to at most two ranges.
    """
    with_range = rows.withColumn(RUN_RANGE_COLUMN, run_range(runs_per_folder))
    if span >= runs_per_folder:
        # Unlike repartition, rebalance splits a range skewed by a huge run across several tasks.
        with_range = with_range.hint("rebalance", *partition_columns, RUN_RANGE_COLUMN)
    writer = with_range.sortWithinPartitions(
        *partition_columns, RUN_RANGE_COLUMN, "run_id"
    ).write.mode("append")
    writer.partitionBy(*partition_columns, RUN_RANGE_COLUMN).parquet(path)


def list_range_folders(spark: SparkSession, parent_paths: Iterable[str]) -> list[str]:
    """List the run range partition folders directly under ``parent_paths``."""
    entries = (
        (parent, name)
        for parent in parent_paths
        for name in files.children(spark, parent)
    )
    return [
        f"{parent}/{name}"
        for parent, name in entries
        if name.startswith(f"{RUN_RANGE_COLUMN}=")
    ]


def prune_range_folders(
    folders: list[str], runs: DataFrame
) -> tuple[list[str], Column]:
    """Select the partition folders that may contain a ``run_id`` from ``runs``.

    Also returns a min/max ``run_id`` predicate that lets Parquet skip row groups outside those bounds.
    """
    range_names = [folder.rpartition(f"{RUN_RANGE_COLUMN}=")[2] for folder in folders]
    range_sizes = {
        1 + int(last) - int(first)
        for first, last in (name.split("..") for name in range_names)
    }
    if not range_sizes:
        return [], F.lit(False)
    # Collects at most one row per folder, regardless of how many runs are requested.
    range_bounds = (
        runs.select(
            "run_id",
            F.explode(F.array(*map(run_range, range_sizes))).alias(RUN_RANGE_COLUMN),
        )
        .groupBy(RUN_RANGE_COLUMN)
        .agg(F.min("run_id").alias("first"), F.max("run_id").alias("last"))
        .where(f"{RUN_RANGE_COLUMN} IN ({', '.join(map(repr, set(range_names)))})")
        .collect()
    )
    matched_ranges = {row[RUN_RANGE_COLUMN] for row in range_bounds}
    min_run_id = min((row.first for row in range_bounds), default=0)
    max_run_id = max((row.last for row in range_bounds), default=0)
    matched_folders = [
        folder for folder, name in zip(folders, range_names) if name in matched_ranges
    ]
    return matched_folders, F.col("run_id").between(min_run_id, max_run_id)
