"""Byte-level BPE vocabulary, stored as a dict from token bytes to token id (the merge rank)."""

import base64
import os
from heapq import heapify, heappop, heappush

Ranks = dict[bytes, int]

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Vocabularies are broadcast, so their size is capped. Published ones are under 4 MB.
MAX_RANK_FILE_BYTES = 32 * 2**20


def load_ranks(path: str | None = None) -> Ranks:
    """Load a file of ``<token in base64> <rank>`` lines, by default from ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    if os.path.getsize(path) > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{path} is too large to broadcast")
    with open(path, "rb") as lines:
        entries = filter(None, map(bytes.split, lines))
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is not byte-level: some byte has no token")
    return ranks


def encode_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode one pre-token by repeatedly merging the lowest-rank adjacent pair, leftmost first.

    A heap of candidate merges keeps the cost at O(n log n), even for a multi-megabyte word.
    """
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # For a part that starts at i, ends[i] is its end (0 once it has been merged into the previous
    # part) and prev_starts[i] is the start of the previous part.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size - 1))
    merge_heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heappop(merge_heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heappush(merge_heap, (rank, prev_starts[start], start, end))
        if end < size:
            prev_starts[end] = start
            if (rank := get_rank(word[start : ends[end]])) is not None:
                heappush(merge_heap, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]
