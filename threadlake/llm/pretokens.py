"""Split text into pre-tokens, the substrings that byte-level BPE encodes independently."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex

from threadlake.llm.batches import TokenizedTexts, to_binary_array, flatten_bytes

# The split pattern used by the 50k byte-level BPE vocabularies, and the contractions it matches.
PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# A match needs no lookbehind, and depends on at most this many characters after its end.
LOOKAHEAD = 2

# A character's class is the index of the capture group that matches it.
_CHAR_CLASS_PATTERN = regex.compile(r"(\s)|(\p{L})|(\p{N})|(.)")
_WHITESPACE_CLASS = 1


def split_pre_tokens(texts: pa.Array) -> TokenizedTexts:
    """Return the matches of ``PATTERN`` in each text, vectorised over the whole batch.

    A pre-token starts wherever the character class changes, with three exceptions: the last
    character of a whitespace run is split off, a space attaches to the following pre-token, and
    contractions are kept intact.
    """
    data, text_offsets = flatten_bytes(texts)
    char_classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_token_start = is_text_boundary.copy()
    is_token_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    is_whitespace = char_classes == _WHITESPACE_CLASS
    after_whitespace = (
        np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
        )
        + 1
    )
    last_whitespace = after_whitespace - 1
    while (is_continuation_byte := (data[last_whitespace] & 0xC0) == 0x80).any():
        last_whitespace -= is_continuation_byte
    is_token_start[last_whitespace] = True
    is_token_start[after_whitespace[data[last_whitespace] == ord(" ")]] = False

    apostrophes = np.flatnonzero((data == ord("'")) & is_token_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_token_start[matches + 1] = False
        is_token_start[matches + 1 + len(suffix)] = True

    token_offsets = np.flatnonzero(is_token_start)
    tokens = to_binary_array(data, token_offsets).dictionary_encode()
    return TokenizedTexts(
        tokens.dictionary,
        tokens.indices.to_numpy(),
        np.searchsorted(token_offsets, text_offsets),
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte of UTF-8 text with the class of the character it belongs to."""
    classes = _classify_code_points(range(256))[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    classes[non_ascii] = np.repeat(
        _classify_code_points(distinct)[inverse],
        2 + (code_points > 0x7FF) + (code_points > 0xFFFF),
    )
    return classes


def _classify_code_points(code_points: Iterable[int]) -> np.ndarray:
    return np.array(
        [
            _CHAR_CLASS_PATTERN.match(chr(code_point)).lastindex
            for code_point in code_points
        ],
        np.uint8,
    )
