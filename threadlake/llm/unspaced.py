"""Word segmentation for text with few spaces, so that word-based metrics also apply to it.

Scripts written without spaces are split into character n-grams close to their typical word length.
Any other run that is too long to be a word is also split, and its pieces are marked as non-words.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from threadlake.llm.batches import TokenizedTexts, sizes_to_offsets, split_words

# Prefix for pieces that are not real words. It is unambiguous because words never contain spaces.
CONTINUATION_MARKER = " "
LONGEST_WORD, _PIECE_LENGTH = 40, 8

_SYLLABIC_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}"
_ALPHABETIC_SCRIPTS = r"\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}"
_NEEDS_SEGMENTATION_PATTERN = (
    rf"[{_SYLLABIC_SCRIPTS}{_ALPHABETIC_SCRIPTS}]|^.{{{LONGEST_WORD + 1}}}"
)
_UNIT_PATTERN = regex.compile(
    rf"([{_SYLLABIC_SCRIPTS}]{{1,2}}|[{_ALPHABETIC_SCRIPTS}]{{1,4}})\p{{P}}{{0,3}}|[^{_SYLLABIC_SCRIPTS}{_ALPHABETIC_SCRIPTS}]+"
)
# National character sets encode the common ideographs first, in these lead byte ranges.
_COMMON_LEAD_BYTE_RANGES = {
    "gb2312": (0xB0, 0xD7),
    "big5": (0xA4, 0xC6),
    "euc_jp": (0xB0, 0xCF),
}


def cut_word(word: str) -> list[str]:
    """Segment a run of non-whitespace characters into word-like units."""
    units = []
    for match in _UNIT_PATTERN.finditer(word):
        if len(text := match[0]) > LONGEST_WORD:
            starts = range(0, len(text), _PIECE_LENGTH)
            units += [
                CONTINUATION_MARKER + text[start : start + _PIECE_LENGTH]
                for start in starts
            ]
        else:
            units.append(
                CONTINUATION_MARKER
                * any(_RARE_IDEOGRAPH_CACHE[char] for char in match[1] or "")
                + text
            )
    return units


def split_units(texts: pa.Array) -> TokenizedTexts:
    """Split texts on whitespace, then segment each distinct run once with ``cut_word``."""
    words = split_words(texts)
    distinct_words = words.distinct.view(pa.string())
    needs_split = np.asarray(
        pc.match_substring_regex(distinct_words, _NEEDS_SEGMENTATION_PATTERN)
    )
    if not needs_split.any():
        return words
    segments = pa.array(
        map(cut_word, distinct_words.filter(needs_split).to_pylist()),
        pa.list_(pa.binary()),
    )
    units = pa.concat_arrays(
        [words.distinct.filter(~needs_split), segments.flatten()]
    ).dictionary_encode()
    order = np.argsort(needs_split, stable=True)
    unit_counts, unit_starts = np.ones((2, len(needs_split)), np.int64)
    unit_counts[needs_split] = segments.value_lengths()
    unit_starts[order] = sizes_to_offsets(unit_counts[order])[:-1]
    offsets = sizes_to_offsets(unit_counts[words.slots])
    positions = np.repeat(
        unit_starts[words.slots] - offsets[:-1], np.diff(offsets)
    ) + np.arange(offsets[-1])
    return TokenizedTexts(
        units.dictionary, units.indices.to_numpy()[positions], offsets[words.bounds]
    )


class _RareIdeographCache(dict):
    def __missing__(self, character: str) -> bool:
        self[character] = character >= "\u3400" and not any(
            first <= character.encode(charset, "replace")[0] <= last
            for charset, (first, last) in _COMMON_LEAD_BYTE_RANGES.items()
        )
        return self[character]


_RARE_IDEOGRAPH_CACHE = _RareIdeographCache()
