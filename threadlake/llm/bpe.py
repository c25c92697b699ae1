"""Byte-level BPE tokenization using a global shuffle of distinct words.

Each distinct pre-token ("word") in the corpus is encoded exactly once into a lexicon, and its token
ids are joined back to the positions where it occurs. Word frequencies are heavily skewed, so the
join is split: a bounded set of frequent words is broadcast, and all other occurrences use a shuffle
join with the lexicon. Documents are then reassembled by position. Document text is never shuffled.
"""

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.llm.batches import (
    TokenizedTexts,
    sizes_to_offsets,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    map_chunks,
    release_memory,
    row_sums,
)
from threadlake.llm.pretokens import split_pre_tokens
from threadlake.llm.tables import SHUFFLE_CLEANUP_CONF, text_or_empty
from threadlake.llm.vocabulary import Ranks, encode_word
from threadlake.settings import temporarily
from threadlake.sources.scratch import Workspace, stage

_MAX_FREQUENT_WORD_LENGTH = 32
# Per-row overhead far exceeds the cost of a lookup, so decoding puts several ids in each exploded
# row and joins on each one.
_IDS_PER_ROW = 16
_OUTPUT_BUFFER_BYTES = 128 * 2**20


def encode_documents(
    documents_df: DataFrame, ranks: Ranks, frequent_words: int = 2**19
) -> DataFrame:
    """Encode ``documents_df(doc_id, text)`` and return ``(doc_id, ids, packed_ids)``.

    ``packed_ids`` holds the same ids as little-endian unsigned 32-bit integers, the format data
    loaders read. At most ``frequent_words`` words of up to 32 bytes are broadcast; this limit
    affects only performance, never the result. There are no special tokens.

    Each input row produces one output row, including duplicate rows and rows with a null or
    non-unique id. Null or empty text produces no ids, long text is never truncated, and other
    columns are ignored. Empty input returns no rows.
    """
    spark = documents_df.sparkSession
    texts_df = documents_df.select("doc_id", text_or_empty()).withColumn(
        "text_hash", F.xxhash64("text")
    )
    with Workspace(spark) as workspace, temporarily(spark, SHUFFLE_CLEANUP_CONF):
        lexicon_df = workspace.stage(build_lexicon(texts_df, ranks))
        frequent_bc = spark.sparkContext.broadcast(
            _collect_frequent_words(lexicon_df, frequent_words)
        )
        rare_words_df = stage(
            _explode_rare_words(texts_df, frequent_bc)
            .join(lexicon_df, "word")
            .groupBy(F.struct("doc_id", "text_hash").alias("document"))
            .agg(F.collect_set(F.struct("position", "packed_ids")).alias("rare"))
        )
    ranks_df = _encode_frequency_ranks(texts_df, frequent_bc).withColumn(
        "document", F.struct("doc_id", "text_hash")
    )
    joined_df = ranks_df.join(rare_words_df, "document", "left").select(
        "doc_id", "draft", "rare"
    )
    return _assemble_token_ids(joined_df, frequent_bc)


def build_lexicon(texts_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Return ``(word, occurrences, packed_ids)`` for each distinct pre-token of non-null texts."""
    vocabulary_bc = texts_df.sparkSession.sparkContext.broadcast(ranks)

    def count_words(chunk: pa.RecordBatch) -> list:
        words = split_pre_tokens(chunk["text"])
        return [words.distinct, np.bincount(words.slots)]

    def encode_words(chunk: pa.RecordBatch) -> list:
        encoded = (
            encode_word(word, vocabulary_bc.value) for word in chunk["word"].to_pylist()
        )
        return [*chunk.columns, [struct.pack(f"<{len(ids)}I", *ids) for ids in encoded]]

    partial_counts_df = map_chunks(
        texts_df.select("text"), count_words, "word BINARY, occurrences BIGINT"
    )
    word_counts_df = partial_counts_df.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences")
    )
    schema = "word BINARY, occurrences BIGINT, packed_ids BINARY"
    return map_chunks(word_counts_df, encode_words, schema, sized_by="word")


def decode_documents(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Replace the ``ids`` column with ``decoded``, the concatenated bytes of its tokens.

    The ids are exploded with their positions and broadcast-joined to a table of token bytes.
    That join preserves partitioning and row order, so reassembling documents needs no shuffle.

    Each input row produces one output row. Null or empty ``ids`` decode to empty bytes, and a null
    or unknown id makes ``decoded`` null. Other columns are preserved, except that an existing
    ``decoded`` column is overwritten. Empty input returns no rows.
    """
    tokens = pa.table(
        {"id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
    )
    tokens = F.broadcast(
        stage(encoded_df.sparkSession.createDataFrame(tokens).coalesce(1))
    )
    passthrough_cols = [
        f"`{name}`" for name in encoded_df.drop("ids", "decoded").columns
    ]
    id_indices = range(_IDS_PER_ROW)
    exploded_df = (
        encoded_df.select(
            F.struct(*passthrough_cols or [F.lit(0)]).alias("others"), "ids"
        )
        .selectExpr("*", "coalesce(array_size(ids), 0) AS size")
        .selectExpr(
            "*", f"explode(sequence(0, greatest(size - 1, 0), {_IDS_PER_ROW})) AS start"
        )
        .selectExpr(
            "* EXCEPT (ids)", *(f"get(ids, start + {i}) AS id{i}" for i in id_indices)
        )
    )
    for i in id_indices:
        exploded_df = exploded_df.join(
            tokens.toDF(f"id{i}", f"bytes{i}"), f"id{i}", "left"
        )
    concat_args = ", ".join(
        f"IF(start + {i} < size, bytes{i}, X'')" for i in id_indices
    )
    fragments_df = exploded_df.selectExpr(
        "IF(start = 0, others, NULL) AS others",
        f"concat({concat_args}) AS decoded",
        f"start DIV {_IDS_PER_ROW} AS position",
    )
    schema = fragments_df.drop("position").schema.toNullable()
    decoded_df = fragments_df.mapInArrow(
        lambda batches: _buffer_output(_concat_document_pieces(batches)), schema
    )
    return decoded_df.select(
        *(f"others.{name}" for name in passthrough_cols), "decoded"
    )


def _collect_frequent_words(lexicon_df: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` short, repeated words, using a histogram to pick the count cutoff."""
    frequency_bucket = F.floor(8 * F.log2("occurrences"))
    candidates_df = lexicon_df.where(
        f"occurrences > 1 AND length(word) <= {_MAX_FREQUENT_WORD_LENGTH}"
    )
    for bucket, word_count in sorted(
        candidates_df.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        limit -= word_count
        if limit < 0:
            candidates_df = candidates_df.where(frequency_bucket > bucket)
            break
    return (
        candidates_df.toArrow()
        .sort_by([("occurrences", "descending")])
        .drop_columns("occurrences")
    )


def _lookup_frequency_ranks(
    words: TokenizedTexts, frequent_table: pa.Table
) -> np.ndarray:
    """Return the 1-based frequency rank of each word occurrence, or 0 for a rare word."""
    # Build the hash table on the chunk's words, the smaller side. Misses go to the extra last slot.
    indices = (
        pc.index_in(frequent_table["word"], value_set=words.distinct)
        .fill_null(-1)
        .to_numpy()
    )
    ranks = np.zeros(len(words.distinct) + 1, np.int32)
    ranks[indices] = np.arange(1, len(indices) + 1)
    return ranks[words.slots]


def _explode_rare_words(texts_df: DataFrame, frequent_bc: Broadcast) -> DataFrame:
    """Return one row per occurrence of a non-broadcast word, with its position in the document."""

    def explode_chunk(chunk: pa.RecordBatch) -> list:
        words = split_pre_tokens(chunk["text"])
        rare_indices = np.flatnonzero(
            _lookup_frequency_ranks(words, frequent_bc.value) == 0
        )
        row_indices = np.searchsorted(words.bounds, rare_indices, "right") - 1
        doc_keys = chunk.select(["doc_id", "text_hash"]).take(row_indices)
        return [
            *doc_keys.columns,
            rare_indices - words.bounds[row_indices],
            words.distinct.take(words.slots[rare_indices]),
        ]

    schema = "doc_id BIGINT, text_hash BIGINT, position INT, word BINARY"
    return map_chunks(texts_df, explode_chunk, schema, chunk_bytes=2**21)


def _encode_frequency_ranks(texts_df: DataFrame, frequent_bc: Broadcast) -> DataFrame:
    """Encode each text as varint word frequency ranks (``draft``), about a third of its size."""

    def encode_chunk(chunk: pa.RecordBatch) -> list:
        words = split_pre_tokens(chunk["text"])
        data, offsets = _encode_varints(
            _lookup_frequency_ranks(words, frequent_bc.value)
        )
        return [
            chunk["doc_id"],
            chunk["text_hash"],
            to_binary_array(data, offsets[words.bounds]),
        ]

    schema = "doc_id BIGINT, text_hash BIGINT, draft BINARY"
    return map_chunks(texts_df, encode_chunk, schema, chunk_bytes=2**21)


def _assemble_token_ids(joined_df: DataFrame, frequent_bc: Broadcast) -> DataFrame:
    """Merge the token ids of each document's frequent and rare words in position order."""

    def assemble_chunk(chunk: pa.RecordBatch) -> list:
        data, offsets = flatten_bytes(chunk["draft"])
        indices = _decode_varints(data) - 1
        doc_word_offsets = sizes_to_offsets(row_sums(data < 0x80, offsets))
        frequent_ids = frequent_bc.value["packed_ids"]
        rare_words = chunk["rare"].flatten()
        base_offsets = np.repeat(
            doc_word_offsets[:-1], chunk["rare"].value_lengths().fill_null(0).to_numpy()
        )
        indices[base_offsets + rare_words.field("position").to_numpy()] = len(
            frequent_ids
        ) + np.arange(len(rare_words))
        id_lookup = pa.concat_arrays(
            [*frequent_ids.chunks, rare_words.field("packed_ids")]
        )
        packed, word_byte_offsets = flatten_bytes(id_lookup.take(indices))
        doc_offsets = word_byte_offsets[doc_word_offsets]
        return [
            chunk["doc_id"],
            to_list_array(packed.view("<i4"), doc_offsets // 4),
            to_binary_array(packed, doc_offsets),
        ]

    schema = "doc_id BIGINT, ids ARRAY<INT>, packed_ids BINARY"
    return map_chunks(
        joined_df, assemble_chunk, schema, sized_by="draft", chunk_bytes=2**19
    )


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers as LEB128 varints: 7 bits per byte, lowest first, plus a continuation bit."""
    sizes = 1 + sum((values >> shift > 0).view(np.int8) for shift in (7, 14, 21, 28))
    offsets = sizes_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) & 0x7F | has_more.view(np.uint8) << 7
        values, positions = values[has_more] >> 7, positions[has_more] + 1
    return data, offsets


def _decode_varints(data: np.ndarray) -> np.ndarray:
    end_indices = np.flatnonzero(data < 0x80)
    values = data[end_indices].astype(np.int64)
    sizes = np.diff(end_indices, prepend=-1)
    for offset_from_end in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > offset_from_end)
        values[pending] = (
            values[pending] << 7 | data[end_indices[pending] - offset_from_end] & 0x7F
        )
    return values


def _concat_document_pieces(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate each document's consecutive fragments (positions 0, 1, 2...) into one row."""
    for fragments in _rebatch_by_document(batches):
        positions = fragments["position"].to_numpy()
        if np.any((np.diff(positions, prepend=-1) != 1) & (positions != 0)):
            raise RuntimeError(
                "the join to the token table did not keep the order of the ids"
            )
        doc_starts = np.flatnonzero(positions == 0)
        doc_offsets = np.append(doc_starts, len(positions))
        data, offsets = flatten_bytes(
            fragments["decoded"].fill_null(b"").combine_chunks()
        )
        decoded = to_binary_array(data, offsets[doc_offsets])
        if fragments["decoded"].null_count:
            null_counts = row_sums(
                fragments["decoded"].is_null().to_numpy(), doc_offsets
            )
            decoded = pc.if_else(null_counts > 0, None, decoded)
        passthrough = fragments["others"].drop_null().combine_chunks()
        yield pa.record_batch({"others": passthrough, "decoded": decoded})


def _rebatch_by_document(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch fragments at document boundaries, so that no document spans two tables."""
    pending = []
    for batch in filter(len, batches):
        last_doc_start = len(batch) - 1 - batch["position"][-1].as_py()
        if last_doc_start >= 0 and pending:
            yield pa.Table.from_batches([*pending, batch[:last_doc_start]])
            pending, batch = [], batch[last_doc_start:]
        pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)


def _buffer_output(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer output batches up to a size limit so that the worker keeps reading input.

    Spark does not read output while it can still send input to the worker. A worker faster than its
    input would block on writing with both socket buffers full, which can stall the connection.
    """
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _OUTPUT_BUFFER_BYTES:
            yield from buffer
            buffer, buffered_bytes = [], 0
    yield from buffer
    buffer.clear()
    release_memory()
