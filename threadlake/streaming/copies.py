"""Deduplication for streams that may contain any number of duplicates per key."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def drop_copies(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys`` across all micro-batches.

    Spark's streaming ``dropDuplicates`` shuffles every duplicate to the task that holds the key's
    state. Deduplicating each Arrow batch first cuts a hot key's shuffled rows to one in thousands.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {key: batch[key] for key in keys} | {"row": np.arange(len(batch))}
            )
            first_occurrences = indexed_keys.group_by(
                keys, use_threads=False
            ).aggregate([("row", "min")])
            yield batch.take(first_occurrences["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)
