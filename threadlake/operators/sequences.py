"""Ordered window functions that scale to groups of any size.

A standard window sorts each group in a single task. Here, oversized groups are first
range-partitioned into slices. One window runs within each slice, a second runs over one summary row
per slice, and the two are combined. The result matches that of a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from threadlake.operators.skew import split_oversized_groups
from threadlake.settings import get_shuffle_partitions
from threadlake.sources.scratch import stage

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation over the SQL expression ``value`` that can be merged across slices."""

    value: str
    over: Callable[[str, WindowSpec], Column]
    per_slice: str
    combine: str


def previous_non_null(value: str) -> WindowMeasure:
    """Return a measure for the last non-null value before the current row."""
    per_slice = "max_by({value}, IF({value} IS NULL, NULL, {order}))"
    return WindowMeasure(value, _last_before, per_slice, "coalesce({own}, {carried})")


def next_non_null(value: str) -> WindowMeasure:
    """Return a measure for the first non-null value after the current row."""
    per_slice = "min_by({value}, IF({value} IS NULL, NULL, {order}))"
    return WindowMeasure(value, _first_after, per_slice, "coalesce({own}, {carried})")


def sum_before(value: str) -> WindowMeasure:
    """Return a measure that sums ``value`` over preceding rows; ``sum_before("1")`` counts them."""
    return WindowMeasure(
        value, _sum_before, "sum({value})", "{own} + coalesce({carried}, 0)"
    )


def sum_after(value: str) -> WindowMeasure:
    """Return a measure that sums ``value`` over following rows."""
    return WindowMeasure(
        value, _sum_after, "sum({value})", "{own} + coalesce({carried}, 0)"
    )


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioning by ``keys`` and sorting ascending by ``order_by``.

    ``keys`` must not be null and ``order_by`` must be unique within a group. ``df`` is read more
    than once, so it should be materialized or cheap to recompute.
    """
    regular, oversized = split_oversized_groups(df, keys)
    result = _apply_measures(regular, keys, order_by, measures)
    if oversized is None:
        return result

    # Range boundaries are sampled, so materialize the slices before two plans depend on them.
    range_partitioned = oversized.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys, *order_by
    )
    sliced = stage(range_partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id()))
    sort_key_sql = f"struct({', '.join(order_by)})"
    slice_summaries = sliced.groupBy(*keys, _SLICE_COLUMN).agg(
        *(
            F.expr(
                measure.per_slice.format(value=f"({measure.value})", order=sort_key_sql)
            ).alias(name)
            for name, measure in measures.items()
        )
    )
    slice_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    across_slices = slice_summaries.select(
        *keys,
        _SLICE_COLUMN,
        *(
            measure.over(name, slice_window).alias(f"_{name}")
            for name, measure in measures.items()
        ),
    )
    combined_columns = {
        name: F.expr(measure.combine.format(own=name, carried=f"_{name}"))
        for name, measure in measures.items()
    }
    within_slices = _apply_measures(sliced, [*keys, _SLICE_COLUMN], order_by, measures)
    oversized_result = within_slices.join(
        across_slices, [*keys, _SLICE_COLUMN]
    ).withColumns(combined_columns)
    return result.unionByName(oversized_result.select(*result.columns))


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, output_column: str
) -> DataFrame:
    """Return each group's exact median of the non-null values, as ``output_column``.

    Spark's ``median`` holds all of a group's distinct values in one task's memory. This counts
    each value first and then averages the one or two values at the middle position.
    """
    value_counts = stage(df.dropna(subset=[value]).groupBy(*keys, value).count())
    ranked = with_window_measures(
        value_counts, keys, [value], below=sum_before("count"), above=sum_after("count")
    )
    middle_values = ranked.where("abs(below - above) <= count")
    return middle_values.groupBy(*keys).agg(F.avg(value).alias(output_column))


def _apply_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {name: m.over(m.value, window) for name, m in measures.items()}
    )


def _last_before(value: str, window: WindowSpec) -> Column:
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.last(F.expr(value), ignorenulls=True).over(preceding_frame)


def _first_after(value: str, window: WindowSpec) -> Column:
    # Spark re-evaluates an unbounded following frame for every row; lead runs in linear time.
    return F.expr(f"lead({value}) IGNORE NULLS").over(window)


def _sum_before(value: str, window: WindowSpec) -> Column:
    return _sum_up_to(value, window, -1)


def _sum_after(value: str, window: WindowSpec) -> Column:
    return _sum_up_to(value, window, Window.unboundedFollowing) - _sum_up_to(
        value, window, 0
    )


def _sum_up_to(value: str, window: WindowSpec, frame_end: int) -> Column:
    frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
    return F.coalesce(F.sum(F.expr(value)).over(frame), F.lit(0))
