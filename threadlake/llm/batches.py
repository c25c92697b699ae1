"""Views of Arrow batches as flat NumPy arrays, so that tasks need no Python loop over words.

A ragged array is a pair of ``values`` and ``bounds``: row i is ``values[bounds[i]:bounds[i + 1]]``.
"""

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2**20


def chunk_ranges(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Cut rows into ranges that hold at most ``chunk_bytes`` besides their first text.

    That bounds a task's working memory however many long texts one Arrow batch has.
    """
    filled = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // chunk_bytes
    yield from pairwise(
        [*np.flatnonzero(np.diff(filled, prepend=-1)).tolist(), len(texts)]
    )
    release_memory()


def release_memory() -> None:
    """Give freed memory back. Workers outlive their tasks, and each would otherwise keep it."""
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def map_chunks(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    sized_by: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``compute``, which returns the columns of ``schema``, to ``chunk_ranges`` of rows."""
    declared = StructType.fromDDL(schema)
    fields = to_arrow_schema(declared)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_ranges(batch[sized_by], chunk_bytes):
                yield pa.record_batch(list(compute(batch[start:end])), schema=fields)

    return rows.mapInArrow(apply, declared)


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the bounds of consecutive rows with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row that each value of a ragged array belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Add up the integers or booleans in each row of a ragged array."""
    return np.diff(sizes_to_offsets(values)[bounds])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View texts or byte strings, none of them null, as a ragged array of bytes."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """View a ragged array of bytes as byte strings."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """View a ragged array of numbers as lists."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers, one to one (the finaliser of SplitMix64)."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class TokenizedTexts(NamedTuple):
    """The words of some texts: ``slots`` is a ragged array of places in ``distinct``."""

    distinct: pa.Array
    slots: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word in turn."""
        digests = map(
            xxhash.xxh3_64_intdigest, self.distinct.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(digests, np.uint64)[self.slots]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts at spaces and at the control characters from tab to carriage return."""
    data, bounds = flatten_bytes(texts)
    solid = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    breaks = np.diff(solid, prepend=False, append=False)
    breaks[bounds] = True
    starts = np.flatnonzero(solid & breaks[:-1])
    ends = np.flatnonzero(solid & breaks[1:]) + 1
    words = to_binary_array(
        data[solid], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, bounds)
    )
