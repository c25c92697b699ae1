"""Compute exact counts of all short phrases (n-grams) in a corpus and return the frequent ones.

Most phrases occur only once, so shuffling one row per phrase would cost far more than the text
itself. Instead, tasks pre-aggregate one chunk of text at a time and shuffle the counts as compressed
blocks, one per phrase shard. When there are too many shards to fill a block for each, the shuffle
runs in several passes, each of which merges its input and splits it into narrower shard ranges.

A phrase is stored as a *key*: its group (e.g. a language) followed by its words, joined by spaces.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.llm.batches import (
    chunk_ranges,
    to_binary_array,
    flatten_bytes,
    offsets_to_row_indices,
    splitmix64,
    split_words,
)

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

_BLOCK_SCHEMA = "station BIGINT, phrases BIGINT, size BIGINT, packed BINARY"
_CHUNK_BYTES = 2**22


def count_phrases(
    texts: DataFrame,
    max_words: int,
    min_count: int,
    shard_bytes: int = 2**22,
    max_fan_out: int = 2**14,
) -> DataFrame:
    """Return ``(key, count)`` for phrases in ``texts(group, text)`` that reach ``min_count``.

    ASCII letters are lower-cased. Texts are split into segments on ``PHRASE_DELIMITERS``, then into
    words on spaces and tabs. Overlapping occurrences are all counted. A key consisting of only the
    group holds that group's word count. Both columns must be non-null, and groups must not contain
    whitespace.

    One shard is created per ``shard_bytes`` of text, and each pass splits a task's counts into at
    most ``max_fan_out`` blocks. Neither setting affects the result.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    target_shards = math.ceil(text_bytes / shard_bytes)
    num_passes = max(math.ceil(math.log(target_shards, max_fan_out)), 1)
    fan_out = math.ceil(target_shards ** (1 / num_passes))
    num_shards = fan_out**num_passes

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for chunk in _iter_chunks(batches, "text"):
            counts = pa.concat_tables(_count_chunk(chunk, max_words, num_shards))
            yield _pack_blocks(counts, num_shards // fan_out, partition_id)

    def merge_and_filter(blocks: pa.Table) -> pa.Table:
        frequent = _merge_blocks(blocks).filter(pc.field("count") >= min_count)
        return pa.table(
            {"key": frequent["key"].cast(pa.string()), "count": frequent["count"]}
        )

    blocks = texts.select("group", "text").mapInArrow(count_partition, _BLOCK_SCHEMA)
    for remaining_passes in reversed(range(num_passes - 1)):
        blocks = _merge_and_reshard(blocks, fan_out**remaining_passes)
    return blocks.groupBy("station").applyInArrow(
        merge_and_filter, "key STRING, count BIGINT"
    )


def _merge_and_reshard(blocks: DataFrame, shards_per_range: int) -> DataFrame:
    """Merge blocks by shuffle key (``station``) and repack them into narrower shard ranges."""

    def repack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, "packed"):
            yield _pack_blocks(
                _merge_blocks(chunk), shards_per_range, chunk["station"][0].as_py()
            )

    return blocks.groupBy("station").applyInArrow(repack_blocks, _BLOCK_SCHEMA)


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], data_col: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in chunk_ranges(batch[data_col], _CHUNK_BYTES):
            yield batch[start:end]


def _count_chunk(
    chunk: pa.RecordBatch, max_words: int, num_shards: int
) -> Iterator[pa.Table]:
    """Yield a ``(key, shard, count)`` table for each phrase length from 0 to ``max_words``."""
    data, text_offsets = flatten_bytes(pc.ascii_lower(chunk["text"]))
    is_delimiter = np.isin(np.arange(256), list(PHRASE_DELIMITERS))[data]
    segment_offsets = np.union1d(text_offsets, np.flatnonzero(is_delimiter))
    words = split_words(
        to_binary_array(np.where(is_delimiter, ord(" "), data), segment_offsets)
    )
    word_hashes = _hash_values(words.distinct)
    vocab_size = len(words.distinct)

    segment_ids = offsets_to_row_indices(words.bounds)
    starts = np.arange(len(segment_ids))
    ends = words.bounds[1:][segment_ids]
    groups = chunk["group"].cast(pa.binary()).dictionary_encode()
    keys = groups.dictionary
    hashes = _hash_values(groups.dictionary)
    key_ids = groups.indices.to_numpy()[
        np.searchsorted(text_offsets, segment_offsets[:-1], "right") - 1
    ][segment_ids]
    for length in range(max_words + 1):
        if length:
            in_bounds = starts + length <= ends
            starts, ends = starts[in_bounds], ends[in_bounds]
            pair_ids = (
                key_ids[in_bounds].astype(np.int64) * vocab_size
                + words.slots[starts + length - 1]
            )
            encoded = pa.array(pair_ids).dictionary_encode()
            prefix_ids, word_ids = np.divmod(encoded.dictionary.to_numpy(), vocab_size)
            keys = pc.binary_join_element_wise(
                keys.take(prefix_ids), words.distinct.take(word_ids), b" "
            )
            hashes = splitmix64(hashes[prefix_ids] + word_hashes[word_ids])
            key_ids = encoded.indices.to_numpy()
        counts = np.bincount(key_ids, minlength=len(keys))
        yield pa.table(
            {
                "key": keys,
                "shard": (hashes % num_shards).astype(np.uint32),
                "count": counts,
            }
        )


def _hash_values(values: pa.Array) -> np.ndarray:
    digests = map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False))
    return np.fromiter(digests, np.uint64)


def _pack_blocks(counts: pa.Table, shards_per_range: int, salt: int) -> pa.RecordBatch:
    """Serialise counts into one compressed block per range of ``shards_per_range`` shards.

    A range has as many shuffle keys (``station``) as shards, so each key receives about one shard's
    worth of data. ``salt`` selects the key deterministically, so a retried task routes each phrase
    the same way.
    """
    range_ids = (counts["shard"].to_numpy() // shards_per_range).astype(np.int64)
    order = pc.sort_indices(range_ids).to_numpy()
    counts = counts.take(order).combine_chunks()
    range_ids = range_ids[order]
    offsets = np.flatnonzero(np.diff(range_ids, prepend=-1, append=-1))
    key_lists = pa.ListArray.from_arrays(
        offsets.astype(np.int32), counts["key"].chunk(0)
    )
    count_values = counts["count"].to_numpy()
    shard_ids = counts["shard"].to_numpy()
    codec = pa.Codec("zstd", 1)
    sizes = []
    compressed = []
    for (start, end), keys in zip(pairwise(offsets), pc.binary_join(key_lists, b"\n")):
        payload = b"".join(
            [count_values[start:end], shard_ids[start:end], keys.as_buffer()]
        )
        sizes.append(len(payload))
        compressed.append(codec.compress(payload, asbytes=True))
    shuffle_keys = range_ids[offsets[:-1]] * shards_per_range + salt % shards_per_range
    columns = {
        "station": shuffle_keys,
        "phrases": np.diff(offsets),
        "size": sizes,
        "packed": compressed,
    }
    return pa.record_batch(columns)


def _merge_blocks(blocks: pa.Table | pa.RecordBatch) -> pa.Table:
    """Decompress blocks and aggregate them to one ``(key, shard, count)`` row per phrase."""
    codec = pa.Codec("zstd")
    count_buffers = []
    shard_buffers = []
    key_buffers = []
    columns = (blocks[name].to_pylist() for name in ("phrases", "size", "packed"))
    for num_phrases, size, compressed in zip(*columns):
        payload = memoryview(codec.decompress(compressed, size))
        count_buffers.append(payload[: 8 * num_phrases])
        shard_buffers.append(payload[8 * num_phrases : 12 * num_phrases])
        key_buffers.append(payload[12 * num_phrases :])
    counts = {
        "key": pc.split_pattern(pa.array([b"\n".join(key_buffers)]), b"\n").flatten(),
        "shard": np.frombuffer(b"".join(shard_buffers), np.uint32),
        "count": np.frombuffer(b"".join(count_buffers), np.int64),
    }
    totals = pa.table(counts).group_by("key", use_threads=False)
    totals = totals.aggregate([("shard", "min"), ("count", "sum")])
    pa.default_memory_pool().release_unused()
    return totals.rename_columns({"shard_min": "shard", "count_sum": "count"})
