"""Planning helpers based on DataFrame size estimates, for which PySpark has no public API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.sources import files

_DEFAULT_ROW_GROUP_BYTES = 128 * 2**20
_SCAN_PLAN_NODES = {
    "Project",
    "Filter",
    "Union",
    "LogicalRelation",
    "InMemoryRelation",
    "LocalRelation",
}


def estimate_size_bytes(df: DataFrame) -> int:
    """Return a DataFrame's estimated size in bytes; for a stored table, its total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(table: DataFrame) -> bool:
    """Tell whether a table's size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(table) <= sql_conf.autoBroadcastJoinThreshold()


def is_simple_scan(df: DataFrame) -> bool:
    """Return whether the plan only scans, projects, filters and unions, so it is cheap to rerun."""
    nodes = [df._jdf.queryExecution().optimizedPlan()]
    for node in nodes:
        if node.nodeName() not in _SCAN_PLAN_NODES:
            return False
        children = node.children()
        nodes.extend(children.apply(index) for index in range(children.size()))
    return True


def ensure_parallelism(
    table: DataFrame, bytes_per_task: int, by: str = "_metadata.row_index"
) -> DataFrame:
    """Repartition a Parquet table if needed to spread expensive processing across cores.

    A row group is always read by a single task. Only moderately sized tables with too few row
    groups are shuffled to compensate; all others are returned unchanged.
    """
    spark = table.sparkSession
    size_bytes = estimate_size_bytes(table)
    num_tasks = min(spark.sparkContext.defaultParallelism, size_bytes // bytes_per_task)
    if num_tasks < 2 or size_bytes > num_tasks * _DEFAULT_ROW_GROUP_BYTES:
        return table
    input_files = table.inputFiles()
    if (
        len(input_files) >= num_tasks
        or sum(files.row_groups(spark, path) for path in input_files) >= num_tasks
    ):
        return table
    return table.repartition(num_tasks, F.col(by))
