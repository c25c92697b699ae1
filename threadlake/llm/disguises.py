"""Transducers that normalise obfuscated identifiers and track offsets into the original text."""

import html
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import unquote

import regex

# Cyrillic, Greek and punctuation homoglyphs, mapped to the ASCII characters they resemble.
_LOOKALIKES = {
    "АВЕКМНОРСТУХЅІЈаеорсухѕіјһԁ": "ABEKMHOPCTYXSIJaeopcyxsijhd",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυ": "ABEZHIKMNOPTYXaikvopu",
    "‐‑‒–−": "-----",
}
# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
# A bare "at" is a common word, so it only matches before a domain with one of these TLDs.
_COMMON_TLDS = (
    "com|org|net|edu|gov|info|biz|io|co|me|us|uk|ca|au|de|fr|es|ch|nl|eu|ru|cn|jp"
)
# A dotted name with one of these suffixes is a file name or a domain rather than a mailbox.
_NON_MAILBOX_SUFFIXES = (
    "com|org|net|js|py|php|html?|pdf|txt|csv|json|xml|zip|exe|png|jpe?g"
)

_DIGIT_BY_NAME = {
    name: str(value)
    for names in _DIGIT_NAMES
    for value, name in enumerate(names.split())
}
_DIGIT_BY_NAME["oh"] = "0"
_ANY_DIGIT = "|".join(_DIGIT_BY_NAME)
_ENGLISH_DIGIT = _DIGIT_NAMES[0].replace(" ", "|")
# "un", "dos" and "oh" are also common words, so they only match in runs of three or more digits.
_SPELLED_DIGITS = (
    rf"\b(?:(?:{_ANY_DIGIT})(?:(?:, |[ -])(?:{_ANY_DIGIT})){{2,}}"
    rf"|(?:{_ENGLISH_DIGIT})(?:[ -](?:{_ENGLISH_DIGIT}))?)\b"
)
_OH_AS_ZERO = (
    r"[ -]?\boh\b(?<=[0-9][ .-]?(?:oh[ -]){0,3}oh)|\boh\b(?=(?:[ -]oh){0,3}[ .-]?[0-9])"
)
_ENCODED_CHAR = (
    r"&#0{0,6}[0-9]{2,3};|&#x0{0,6}[2-7][0-9a-f];|&(?:commat|period|plus);|%40|%2e"
)
_OPTIONAL_SPACES = r"[ \t]{0,8}"
_MARKED_AT, _MARKED_DOT = (
    rf"{_OPTIONAL_SPACES}[\[({{<]{_OPTIONAL_SPACES}(?:{name}|[{symbol}]){_OPTIONAL_SPACES}[\])}}>]{_OPTIONAL_SPACES}|_{name}_|{_OPTIONAL_SPACES} -{name}- {_OPTIONAL_SPACES}"
    for name, symbol in (("at", "@"), ("dot", "."))
)
_DOT = f"{_MARKED_DOT}|{_OPTIONAL_SPACES} dot {_OPTIONAL_SPACES}"
_DOMAIN_LABEL = "[a-z0-9-]{1,63}"
_DOMAIN = rf"(?:{_DOMAIN_LABEL}(?:\.| \. |{_DOT})){{1,6}}(?:{_COMMON_TLDS})\b"
_MAILBOX = rf"[a-z]{{3}}[0-9]{{2,8}}|[a-z][._](?!(?:{_NON_MAILBOX_SUFFIXES}) )[a-z][a-z0-9]{{0,31}}"
# A bare "at" also needs evidence of an email address: it is uppercase after lowercase text,
# follows a mailbox-like name, or precedes an obfuscated dot.
_BARE_AT = (
    rf"(?:{_OPTIONAL_SPACES} @{_OPTIONAL_SPACES}|@ {_OPTIONAL_SPACES}|(?-i:{_OPTIONAL_SPACES} AT (?<=[a-z][0-9]{{0,8}}{_OPTIONAL_SPACES} AT )){_OPTIONAL_SPACES}"
    rf"|{_OPTIONAL_SPACES} at (?:(?<=(?:{_MAILBOX}){_OPTIONAL_SPACES} at )|(?={_OPTIONAL_SPACES}[a-z0-9.-]{{1,99}}(?:{_DOT}))){_OPTIONAL_SPACES})"
    rf"(?={_DOMAIN})"
)

# Prefilter in RE2 syntax. A text without a match contains no identifier, plain or obfuscated.
PII_CANDIDATE_PATTERN = (
    rf"(?i)[0-9@]|[^\x00-\x7F\xC0-\xFF]|{_ENCODED_CHAR}|{_SPELLED_DIGITS}|{_MARKED_AT}|{_DOT}"
    rf"| at {_OPTIONAL_SPACES}{_DOMAIN}"
)


class Rewrite(NamedTuple):
    """The output and input offsets of one replaced span."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Replaces each match of ``pattern`` with the result of calling ``output`` on it."""

    pattern: "regex.Pattern"
    output: Callable[[str], str]

    def apply(self, text: str) -> tuple[str, list[Rewrite]]:
        """Return the rewritten text and its alignment with the input."""
        rewrites = []

        def replace(match: regex.Match) -> str:
            replacement = self.output(match[0])
            start = match.start() + (
                rewrites[-1].end - rewrites[-1].source_end if rewrites else 0
            )
            rewrites.append(Rewrite(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace, text), rewrites


class NormalisedText(NamedTuple):
    """Deobfuscated text and the alignment from each transducer, in the order applied."""

    text: str
    alignments: list[list[Rewrite]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the normalised text back to its offsets in the original text."""
        for rewrites in reversed(self.alignments):
            if index := bisect_right(rewrites, start, key=attrgetter("start")):
                previous = rewrites[index - 1]
                is_inside = start < previous.end
                start = (
                    previous.source_start
                    if is_inside
                    else previous.source_end + start - previous.end
                )
            if index := bisect_left(rewrites, end, key=attrgetter("start")):
                previous = rewrites[index - 1]
                end = previous.source_end + max(end - previous.end, 0)
        return start, end


class _HomoglyphTable(dict):
    """A lazily filled ``str.translate`` table that maps homoglyphs to single ASCII characters."""

    def __missing__(self, code_point: int) -> int:
        character = chr(code_point)
        normalised = str(
            unicodedata.decimal(character, unicodedata.normalize("NFKC", character))
        )
        self[code_point] = (
            ord(normalised)
            if len(normalised) == 1 and normalised.isascii()
            else code_point
        )
        return self[code_point]


def _words_to_digits(names: str) -> str:
    return "".join(
        _DIGIT_BY_NAME.get(name, name) for name in regex.split("[, -]+", names.lower())
    )


_HOMOGLYPHS = _HomoglyphTable(
    str.maketrans("".join(_LOOKALIKES), "".join(_LOOKALIKES.values()))
)
_TRANSDUCERS = [
    Transducer(regex.compile(pattern, regex.IGNORECASE), output)
    for pattern, output in (
        (r"\p{Cf}+", lambda _: ""),
        (_ENCODED_CHAR, lambda encoded: unquote(html.unescape(encoded))),
        (_SPELLED_DIGITS, _words_to_digits),
        (r"\bplus ?(?=[0-9])", lambda _: "+"),
        (f"{_MARKED_AT}|{_BARE_AT}", lambda _: "@"),
        (rf"{_DOT}| \. (?<=@(?:[a-z0-9.-]{{1,99}} \. ){{1,6}})", lambda _: "."),
        (_OH_AS_ZERO, lambda _: "0"),
    )
]


def normalise(text: str) -> NormalisedText:
    """Normalise homoglyphs, invisible and encoded characters, spelled digits, "at" and "dot"."""
    text, alignments = text.translate(_HOMOGLYPHS), []
    for transducer in _TRANSDUCERS:
        text, rewrites = transducer.apply(text)
        alignments.append(rewrites)
    return NormalisedText(text, alignments)
