"""Incremental token counts that stay exact under edits without re-encoding whole documents.

Each document stores a segment tree over its pre-tokens. A leaf covers a short run of pre-tokens,
and every node holds the character and token counts of its subtree. An edit locates its leaf by
character offset, re-encodes the text from there until the pre-token boundaries realign with the old
ones, and updates the sums in the ancestor nodes.
"""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.llm.batches import map_chunks
from threadlake.llm.pretokens import LOOKAHEAD, PATTERN, split_pre_tokens
from threadlake.llm.tables import text_or_empty
from threadlake.llm.vocabulary import Ranks, encode_word

LEAF_PRE_TOKENS = 32
_CHARS, _TOKENS = 0, 1
_REMEMBERED_WORDS, _LONGEST_REMEMBERED_WORD = 2**19, 64
_INDEX_SCHEMA = "doc_id BIGINT, text STRING, n_tokens BIGINT, tree BINARY"


class Edit(NamedTuple):
    """A replacement of the code points in the range ``[start, end)``."""

    start: int
    end: int
    replacement: str


def index_documents(documents: DataFrame, ranks: Ranks) -> DataFrame:
    """Count the tokens of ``documents(doc_id, text)``; return ``(doc_id, text, n_tokens, tree)``.

    The result can be stored and passed to ``apply_edits``. Each input row produces one output row,
    including duplicates and rows with a null id. A null text becomes an empty string with no
    tokens. Texts are never truncated, and other columns are ignored. Empty input returns no rows.
    """
    count_tokens = _make_token_counter(documents.sparkSession, ranks)

    def index_chunk(chunk: pa.RecordBatch) -> list:
        pre_tokens = split_pre_tokens(chunk["text"])
        char_counts = pc.utf8_length(pre_tokens.distinct.view(pa.string())).to_numpy()
        distinct_pre_tokens = pre_tokens.distinct.to_numpy(zero_copy_only=False)
        token_counts = np.fromiter(map(count_tokens, distinct_pre_tokens), np.int32)
        sizes = np.column_stack([char_counts, token_counts]).take(
            pre_tokens.slots, axis=0
        )
        trees = [
            TokenTree.over(_build_leaves(doc_sizes))
            for doc_sizes in np.split(sizes, pre_tokens.bounds[1:-1])
        ]
        return [
            *chunk.columns,
            [tree.n_tokens for tree in trees],
            list(map(bytes, trees)),
        ]

    return map_chunks(
        documents.select("doc_id", text_or_empty()), index_chunk, _INDEX_SCHEMA
    )


def apply_edits(index: DataFrame, edits: DataFrame, ranks: Ranks) -> DataFrame:
    """Apply ``edits(doc_id, start, end, replacement)`` to the result of ``index_documents``.

    Returns the updated index, which can be edited again, with ``n_tokens_before``,
    ``applied_edits``, ``skipped_edits`` and ``reencoded_chars``. Offsets are code point positions
    in the text before this call, and ``end`` is exclusive. A null replacement deletes the range.

    An edit is skipped, and counted in ``skipped_edits``, if its range is null, reversed or out of
    bounds, or if it duplicates or overlaps an earlier edit when ordered by start, end and
    replacement. All distinct insertions at one offset are therefore applied, before any replacement
    that starts there. Edits apply to every row with a matching ``doc_id``; edits with a null or
    unknown ``doc_id`` are ignored, as are other columns. With no edits, the index is unchanged.

    Duplicate edits and conflicting replacements are dropped before edits are collected per
    document. However many remain, the text is copied once and no leaf is encoded twice.
    """
    count_tokens = _make_token_counter(index.sparkSession, ranks)
    change = F.struct("end", text_or_empty("replacement"))
    insertion = F.when(F.col("start") == F.col("end"), change)
    edits_by_doc = (
        edits.dropna(subset=["doc_id"])
        .groupBy("doc_id", "start", insertion)
        .agg(
            F.min(F.when(F.expr("start BETWEEN 0 AND end"), change)).alias("change"),
            F.count("*").alias("given"),
        )
        .withColumn("edit", F.expr("IF(change IS NULL, NULL, struct(start, change.*))"))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list("edit")).alias("edits"),
            F.sum("given").alias("given"),
        )
    )

    def edit_row(row: dict) -> tuple:
        tree = TokenTree.from_bytes(row["tree"])
        n_tokens_before = tree.n_tokens
        valid_edits = _filter_valid_edits(row["edits"] or [], len(row["text"]))
        text, reencoded_chars = edit_text(row["text"], tree, count_tokens, valid_edits)
        metrics = (
            n_tokens_before,
            len(valid_edits),
            (row["given"] or 0) - len(valid_edits),
            reencoded_chars,
        )
        return row["doc_id"], text, tree.n_tokens, bytes(tree), *metrics

    return map_chunks(
        index.select("doc_id", "text", "tree").join(edits_by_doc, "doc_id", "left"),
        lambda chunk: list(zip(*map(edit_row, chunk.to_pylist()))),
        f"""{_INDEX_SCHEMA}, n_tokens_before BIGINT, applied_edits BIGINT, skipped_edits BIGINT,
        reencoded_chars BIGINT""",
    )


class TokenTree:
    """Segment tree of (characters, tokens) sums. The root is node 1; i has children 2i, 2i + 1."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> "TokenTree":
        """Build a tree from its leaves, padding with empty leaves up to a power of two."""
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * capacity, 2), "<i4"))
        tree.replace(0, capacity, leaves)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> "TokenTree":
        """Deserialise a tree from the output of ``bytes(tree)``."""
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    def __bytes__(self) -> bytes:
        return self.sums.tobytes()

    @property
    def n_tokens(self) -> int:
        """The token count of the whole text."""
        return self.sums.item(1, _TOKENS)

    @property
    def leaves(self) -> np.ndarray:
        """The leaf nodes, from left to right."""
        return self.sums[len(self.sums) // 2 :]

    def leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf that contains a character offset."""
        node, start, num_leaves = 1, 0, len(self.leaves)
        while node < num_leaves:
            node *= 2
            if offset >= (right_start := start + self.sums.item(node, _CHARS)):
                node, start = node + 1, right_start
        return node - num_leaves, start

    def patch(self, patches: Sequence[tuple[int, int, np.ndarray]]) -> None:
        """Apply ``replace`` for each patch in order. If any does not fit, rebuild the tree once."""
        if all(len(leaves) <= stop - start for start, stop, leaves in patches):
            for patch in patches:
                self.replace(*patch)
            return
        parts, prev_stop = [], 0
        for start, stop, leaves in patches:
            parts += [self.leaves[prev_stop:start], leaves]
            prev_stop = stop
        spliced = np.concatenate([*parts, self.leaves[prev_stop:]])
        self.sums = self.over(spliced[spliced[:, _CHARS] > 0]).sums

    def replace(self, start: int, stop: int, leaves: np.ndarray) -> None:
        """Replace the leaves in ``start:stop``. The new leaves must fit within that range."""
        sums = self.sums
        low = start + len(self.leaves)
        high = stop + len(self.leaves)
        sums[low:high] = 0
        sums[low : low + len(leaves)] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            sums[low:high] = (
                sums[2 * low : 2 * high : 2] + sums[2 * low + 1 : 2 * high : 2]
            )


def edit_text(
    text: str,
    tree: TokenTree,
    count_tokens: Callable[[bytes], int],
    edits: Sequence[Edit],
) -> tuple[str, int]:
    """Apply sorted edits and update ``tree``; return the new text and re-encoded character count."""
    segments = zip(
        [0, *(edit.end for edit in edits)], [*edits, Edit(len(text), len(text), "")]
    )
    text = "".join(
        text[prev_end : edit.start] + edit.replacement for prev_end, edit in segments
    )
    pending, patches, old_leaves, offset_delta, edit_end = (
        deque(edits),
        [],
        tree.leaves,
        0,
        0,
    )

    def consume_edit() -> None:
        nonlocal offset_delta, edit_end
        edit_start, edit_end, replacement = pending.popleft()
        offset_delta += len(replacement) - (edit_end - edit_start)

    while pending:
        start_leaf, boundary = tree.leaf_at(max(pending[0].start - LOOKAHEAD, 0))
        stop_leaf, sizes, matches = (
            start_leaf,
            [],
            PATTERN.finditer(text, boundary + offset_delta),
        )
        consume_edit()
        for match in matches:
            # Merge any edit close enough to affect this pre-token boundary into the current patch.
            while pending and match.start() - offset_delta >= max(
                edit_end, pending[0].start - LOOKAHEAD + 1
            ):
                consume_edit()
            if (old_offset := match.start() - offset_delta) >= edit_end:
                while boundary < old_offset:
                    boundary, stop_leaf = (
                        boundary + old_leaves.item(stop_leaf, _CHARS),
                        stop_leaf + 1,
                    )
                if boundary == old_offset:
                    break
            sizes.append((len(match[0]), count_tokens(match[0].encode())))
        else:
            stop_leaf = len(old_leaves)
            pending.clear()
        # Leaves may grow to twice their default size before new ones are allocated.
        required_size = -(-len(sizes) // max(stop_leaf - start_leaf, 1))
        leaf_size = (
            required_size
            if LEAF_PRE_TOKENS < required_size <= 2 * LEAF_PRE_TOKENS
            else LEAF_PRE_TOKENS
        )
        patches.append(
            (
                start_leaf,
                stop_leaf,
                _build_leaves(np.array(sizes, np.int32).reshape(-1, 2), leaf_size),
            )
        )
    tree.patch(patches)
    return text, sum(int(leaves[:, _CHARS].sum()) for *_, leaves in patches)


def _build_leaves(sizes: np.ndarray, leaf_size: int = LEAF_PRE_TOKENS) -> np.ndarray:
    """Sum the (characters, tokens) counts of each run of ``leaf_size`` consecutive pre-tokens."""
    return np.add.reduceat(sizes, np.arange(0, len(sizes), leaf_size))


def _filter_valid_edits(edits: list[dict], text_length: int) -> list[Edit]:
    valid_edits, prev_end = [], 0
    for edit in edits:
        if prev_end <= edit["start"] and edit["end"] <= text_length:
            valid_edits.append(Edit(**edit))
            prev_end = edit["end"]
    return valid_edits


def _make_token_counter(spark: SparkSession, ranks: Ranks) -> Callable[[bytes], int]:
    """Return a function that counts the tokens in a pre-token, backed by a bounded cache."""
    # Workers reuse their copy of a broadcast variable, so the cache persists across tasks.
    broadcast_state = spark.sparkContext.broadcast((ranks, {}))

    def count_tokens(word: bytes) -> int:
        vocabulary, cache = broadcast_state.value
        if not (n_tokens := cache.get(word)):
            n_tokens = len(encode_word(word, vocabulary))
            if len(cache) < _REMEMBERED_WORDS and len(word) <= _LONGEST_REMEMBERED_WORD:
                cache[word] = n_tokens
        return n_tokens

    return count_tokens
