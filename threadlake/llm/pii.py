"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Detection runs on the raw text, and again after ``disguises.normalise`` to catch obfuscated values.
Matches from the second pass are mapped back to offsets in the original text. No shuffle is needed,
and every scan is linear in the length of the text.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from threadlake.llm.batches import release_memory
from threadlake.llm.disguises import PII_CANDIDATE_PATTERN, normalise

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "disguised": pa.bool_(),
}
_SPAN_LIST_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))


class Span(NamedTuple):
    """A PII match with its code point offsets (end exclusive) and whether it was obfuscated."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_pii(documents: DataFrame) -> DataFrame:
    """Add ``pii``, an array of each ``Span`` found in ``text``, ordered by start, kind and end.

    Spans may overlap. Rows are processed independently, so duplicates and null ids need no special
    handling. Null or empty texts have no spans, and texts are never truncated. Other columns are
    preserved, but an existing ``pii`` column is overwritten. Empty input returns no rows.
    """

    @F.arrow_udf(from_arrow_type(_SPAN_LIST_TYPE))
    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = [[]] * len(texts)
        for row_idx, text in _iter_candidate_rows(texts):
            spans_by_row[row_idx] = find_spans(text)
        return pa.array(spans_by_row, _SPAN_LIST_TYPE)

    return documents.withColumn("pii", detect_spans(F.make_valid_utf8("text")))


def redact_pii(documents: DataFrame) -> DataFrame:
    """Replace each PII match in column ``text`` with a tag such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's tag. All rows and columns are preserved,
    and texts that are null or contain no PII are unchanged. Empty input returns no rows.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row_idx, text in _iter_candidate_rows(texts):
            redacted[row_idx] = _redact_spans(text, find_spans(text))
        return pc.coalesce(pa.array(redacted, texts.type), texts)

    return documents.withColumn("text", redact(F.make_valid_utf8("text")))


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in a text, including obfuscated ones found after normalisation."""
    matches = dict.fromkeys(_iter_identifiers(text), False)
    normalised = normalise(text)
    if normalised.text != text:
        for kind, start, end in _iter_identifiers(normalised.text):
            matches.setdefault((kind, *normalised.source_span(start, end)), True)
    spans = (Span(*match, is_obfuscated) for match, is_obfuscated in matches.items())
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def _iter_candidate_rows(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield ``(index, text)`` for rows that may contain PII, prefiltered by one Arrow regex scan."""
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, PII_CANDIDATE_PATTERN)
    ).to_pylist():
        yield row_idx, texts[row_idx].as_py()
    release_memory()


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _iter_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind, skipping any that fail validation."""
    # Scan backwards from the "@" to avoid trying every start position in a long run of letters.
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_CHARS))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield "email", start, cursor
    detectors = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15
