"""Sequential row ids that are unique within a table.

An append first stages its rows, so task retries cannot change per-file row counts or row order.
It then reserves that many ids from the table's counter and offsets each file by the cumulative
row count of the preceding files. This puts no limit on the number of tasks, rows or appends.
"""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from threadlake.operators.skew import skew_join
from threadlake.sources import files
from threadlake.sources.sizes import fits_broadcast

_ID_COUNTER = "_next_id"


def assign_record_ids(
    staged: DataFrame, reserve_ids: Callable[[int], range]
) -> tuple[DataFrame, range]:
    """Add a ``record_id`` to a staged table, using the range from ``reserve_ids(row_count)``.

    Ids follow row order, and adjacent rows stay together in the output.
    """
    indexed = staged.selectExpr(
        "*", "_metadata.file_name AS _part", "_metadata.row_index AS _place"
    )
    # Safe to collect: there is one row per file, and the driver already holds the file listing.
    file_counts = indexed.groupBy("_part").count().toArrow()
    ids = reserve_ids(pc.sum(file_counts["count"]).as_py() or 0)
    offsets = staged.sparkSession.createDataFrame(
        compute_id_offsets(file_counts, ids.start)
    )
    joined = skew_join(
        indexed,
        offsets.drop("count"),
        ["_part"],
        salt_by=["_place"],
        key_counts=offsets,
    )
    with_ids = joined.selectExpr(*staged.columns, "_first + _place AS record_id")
    return (
        with_ids
        if fits_broadcast(offsets)
        else with_ids.repartitionByRange("record_id")
    ), ids


def compute_id_offsets(file_counts: pa.Table, start_id: int) -> pa.Table:
    """Add each file's starting id as ``_first``, accumulating ``count`` in ``_part`` order."""
    file_counts = file_counts.sort_by("_part")
    end_offsets = pc.cumulative_sum_checked(file_counts["count"], start_id)
    return file_counts.append_column(
        "_first", pc.subtract(end_offsets, file_counts["count"])
    )


def claim_ids(
    spark: SparkSession, table: str, count: int, first_free: Callable[[], int]
) -> range:
    """Reserve ``count`` ids from a table's counter, initializing it from ``first_free`` if missing.

    The counter is stored as a folder name and advanced by a single rename before any row is
    written, so ids reserved by a failed append are never reused.
    """
    counter_path = f"{table}/{_ID_COUNTER}"
    if counter_values := files.children(spark, counter_path):
        start_id = max(map(int, counter_values))
    else:
        start_id = first_free()
        files.ManagedFolder(spark, f"{counter_path}/{start_id}")
    if count:
        files.move(
            spark, f"{counter_path}/{start_id}", f"{counter_path}/{start_id + count}"
        )
    return range(start_id, start_id + count)
