"""Word shingles and their two sketches: circulant MinHash signatures and parity bitmaps."""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from threadlake.llm.batches import splitmix64, split_words

BAND_ROWS = 5
_UNIVERSE_SIZE = 2**20
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SHINGLES_AT_ONCE, _WORDS_AT_ONCE = 1024, 2**20
_FEWEST_BITS, _MOST_BITS = 2**8, 2**17


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return a text's distinct ``width``-word shingles. A shorter text forms a single shingle.

    Only ASCII letters are lower-cased, and words are split on ASCII whitespace.
    """
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def meets_jaccard_threshold(left: set, right: set, threshold_pct: int) -> bool:
    """Check that two sets intersect and have a Jaccard similarity of at least ``threshold_pct``."""
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= threshold_pct * (
        len(left) + len(right) - overlap
    )


def hash_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's ``shingle_set`` as sorted 64-bit hashes."""
    words = split_words(pc.ascii_lower(texts.cast(pa.string())))
    word_hashes = words.hashes()
    ngram_hashes = _hash_ngrams(word_hashes, width)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < width:
            yield _hash_ngrams(word_hashes[start:end], max(end - start, 1))
        else:
            shingles = np.sort(ngram_hashes[start : end - width + 1])
            yield shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


def compute_num_bands(threshold_pct: int, miss_rate: float) -> int:
    """Return the number of LSH bands for a false negative rate of ``miss_rate`` at the threshold."""
    p_collision = (threshold_pct / 100) ** BAND_ROWS
    return (
        math.ceil(math.log(miss_rate) / math.log1p(-p_collision))
        if p_collision < 1
        else 1
    )


def generate_permutations(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the two permutations of the hashed shingle universe used for all signatures."""
    rng = np.random.default_rng(seed)
    return tuple(rng.permutation(_UNIVERSE_SIZE).astype(np.int32) for _ in range(2))


class CirculantMinHash:
    """C-MinHash (Li and Li, 2022).

    The first permutation scatters a set over the universe. Coordinate k of its signature is then
    its minimum under the second permutation shifted circularly by k. All shifts of one element are
    adjacent in memory, so a signature costs one contiguous read per shingle and no hashing.
    """

    def __init__(self, permutations: tuple[np.ndarray, np.ndarray], bands: int):
        self._scatter, circulant = permutations
        num_hashes = bands * BAND_ROWS
        self._shifts = sliding_window_view(
            np.concatenate([circulant, circulant[: num_hashes - 1]]), num_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a set of shingle hashes."""
        positions = self._scatter[shingles & (_UNIVERSE_SIZE - 1)]
        min_hashes = np.full(self._shifts.shape[1], _UNIVERSE_SIZE, np.int32)
        for start in range(0, len(positions), _SHINGLES_AT_ONCE):
            batch = self._shifts[positions[start : start + _SHINGLES_AT_ONCE]]
            np.minimum(min_hashes, batch.min(axis=0), out=min_hashes)
        return min_hashes

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the LSH bucket keys: one row per set, with one hash per band of its signature."""
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets], np.uint64
        )
        keys = splitmix64(
            np.arange(1, 1 + signatures.shape[1] // BAND_ROWS, dtype=np.uint64)
        )
        for row in range(BAND_ROWS):
            keys = splitmix64(keys + signatures[:, row::BAND_ROWS])
        return keys.view(np.int64)


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Hash a set to a bitmap of four to eight bits per shingle, each shingle flipping one bit.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    size of their sets' symmetric difference (the bitmap filter of Sandes et al., 2020). Pairs can
    therefore be pruned with no false negatives.
    """
    num_bits = min(max(1 << (4 * len(shingles)).bit_length(), _FEWEST_BITS), _MOST_BITS)
    flip_counts = np.bincount(
        (shingles >> 32).astype(np.int64) % num_bits, minlength=num_bits
    )
    return np.packbits(flip_counts & 1).tobytes()


def fold_bitmaps(bitmaps: list[bytes]) -> np.ndarray:
    """XOR-fold parity bitmaps to the size of the smallest and return rows of 64-bit words."""
    num_words = min(map(len, bitmaps)) // 8
    blocks = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(-1, num_words)
    block_counts = np.array([len(bitmap) // (8 * num_words) for bitmap in bitmaps])
    return np.bitwise_xor.reduceat(blocks, np.cumsum(block_counts) - block_counts)


def build_sketches(shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sizes and parity bitmaps of the given shingle sets."""
    return np.array(list(map(len, shingle_sets))), np.array(
        list(map(parity_bitmap, shingle_sets)), object
    )


def compute_candidate_mask(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray], threshold_pct: int
) -> np.ndarray:
    """Flag every pair from two ``build_sketches`` results that could meet the Jaccard threshold."""
    (left_sizes, left_bitmaps), (right_sizes, right_bitmaps) = left, right
    mask = np.zeros((len(left_sizes), len(right_sizes)), bool)
    exponents = np.frexp(left_sizes)[1]
    for exponent in set(exponents.tolist()):
        left_indices = np.flatnonzero(exponents == exponent)
        in_size_range = (200 * right_sizes >= threshold_pct << exponent) & (
            threshold_pct * right_sizes <= 100 << exponent
        )
        right_indices = np.flatnonzero(in_size_range)
        folded = fold_bitmaps(
            [*left_bitmaps[left_indices], *right_bitmaps[right_indices]]
        )
        folded, right_folded = (
            folded[: len(left_indices), None],
            folded[len(left_indices) :],
        )
        batch_size = max(_WORDS_AT_ONCE // max(right_folded.size, 1), 1)
        for start in range(0, len(left_indices), batch_size):
            rows = left_indices[start : start + batch_size, None]
            hamming = np.bitwise_count(
                folded[start : start + batch_size] ^ right_folded
            ).sum(2, np.int64)
            min_distance = np.maximum(
                hamming, abs(left_sizes[rows] - right_sizes[right_indices])
            )
            scaled_limit = (100 - threshold_pct) * (
                left_sizes[rows] + right_sizes[right_indices]
            )
            mask[rows, right_indices] = (
                100 + threshold_pct
            ) * min_distance <= scaled_limit
    return mask


def _hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    ngram_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        ngram_hashes = (
            ngram_hashes * _HASH_MULTIPLIER
            + word_hashes[offset : offset + len(ngram_hashes)]
        )
    return splitmix64(ngram_hashes)
