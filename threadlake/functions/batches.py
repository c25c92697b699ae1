"""Apply Python functions to an Arrow batch in slices to limit memory usage."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa

SLICE_BYTES = 2**18


def map_slices(
    func: Callable[..., Iterable], return_type: pa.DataType, *columns: pa.Array
) -> pa.Array:
    """Apply ``func`` to each slice. It takes one list per column and returns one value per row.

    Pages and their parsed results use many times more memory as Python objects. Each slice holds
    at most ``SLICE_BYTES`` or a single row, and its results are converted to Arrow before the next
    slice is materialized. ``large_binary`` values are passed as zero-copy views into the batch.
    """
    return pa.concat_arrays(
        [pa.array(list(func(*chunk)), return_type) for chunk in _iter_slices(columns)]
    )


def map_rows(func: Callable, return_type: pa.DataType, *columns: pa.Array) -> pa.Array:
    """Like ``map_slices``, but call ``func`` once per row with that row's values."""
    return map_slices(lambda *values: map(func, *values), return_type, *columns)


def _iter_slices(columns: Sequence[pa.Array]) -> Iterator[list[list]]:
    midpoint = len(columns[0]) // 2
    if midpoint and sum(column.nbytes for column in columns) > SLICE_BYTES:
        yield from _iter_slices([column[:midpoint] for column in columns])
        yield from _iter_slices([column[midpoint:] for column in columns])
    else:
        yield [_to_python_values(column) for column in columns]


def _to_python_values(column: pa.Array) -> list:
    if column.type != pa.large_binary() or column.null_count == len(column):
        return column.to_pylist()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = pa.Array.from_buffers(
        pa.int64(), len(column) + 1, [None, offsets_buffer], 0, column.offset
    )
    view = memoryview(data_buffer or b"").cast("B")
    spans = pairwise(offsets.to_pylist())
    validity = column.is_valid().to_pylist()
    return [
        view[start:end] if is_valid else None
        for (start, end), is_valid in zip(spans, validity)
    ]
