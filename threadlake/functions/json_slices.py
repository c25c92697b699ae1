"""Split a JSON page into raw item strings without deserializing any values.

Spark rejects an entire page if one item is nested a thousand levels deep, has a duplicate key or
contains a thousand-digit number. This scanner has no such limits, so each item can be parsed
individually and rejected items can be stored verbatim.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from threadlake.functions.batches import map_rows
from threadlake.functions.markup import extract_body_text

_TOKEN = re.compile(
    r"""[ \t\r\n]*+ ( (?P<string> "(?: [^"\\]++ | \\["\\/bfnrt] | \\u[0-9a-fA-F]{4} )*+" )
    | -?(?:0|[1-9][0-9]*+) (?:\.[0-9]++)? (?:[eE][-+]?[0-9]++)? | NaN | -?Infinity
    | true | false | null | \[[ \t\r\n]*+\] | \{[ \t\r\n]*+\} | [][{}:,] | \Z )""",
    re.VERBOSE,
)
_CLOSING_BRACKETS = {"[": "]", "{": "}"}
_NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity")
_CONTROL_CHAR_ESCAPES = {point: f"\\u{point:04x}" for point in range(0x20)}
# Limits that keep sanitized JSON parseable by Spark. No valid item field comes close to them.
_MAX_DEPTH, _MAX_DIGITS, _MAX_KEY_LENGTH = 200, 400, 10_000

_STRING_LIST_TYPE = pa.list_(pa.string())
_PAGE_SLICES_TYPE = pa.struct(
    {"data": _STRING_LIST_TYPE, "stand_ins": _STRING_LIST_TYPE, "paging": pa.string()}
)


class _ValueSpan(NamedTuple):
    depth: int
    key: str | None
    start: int
    end: int


def _iter_value_spans(text: str) -> Iterator[_ValueSpan]:
    """Yield the span of each value in post-order. Raise ``ValueError`` on invalid JSON."""
    position = 0

    def consume_token(*allowed: str) -> re.Match:
        nonlocal position
        token = _TOKEN.match(text, position)
        if token is None or allowed and token[1] not in allowed:
            raise ValueError(f"not JSON at character {position}")
        position = token.end()
        return token

    containers: list[tuple[str, str | None, int]] = []
    while True:
        key = None
        if containers and containers[-1][0] == "}":
            if (key := consume_token()["string"]) is None:
                raise ValueError(f"no key at character {position}")
            consume_token(":")
        token = consume_token()
        if token[1] in _CLOSING_BRACKETS:
            containers.append((_CLOSING_BRACKETS[token[1]], key, token.start(1)))
            continue
        if token[1] in ("", *"]}:,"):
            raise ValueError(f"no value at character {position}")
        yield _ValueSpan(len(containers), key, *token.span(1))
        while containers and consume_token(",", containers[-1][0])[1] != ",":
            _, key, start = containers.pop()
            yield _ValueSpan(len(containers), key, start, position)
        if not containers:
            consume_token("")
            return


def slice_page(text: str) -> tuple[list[str] | None, str | None]:
    """Return the raw JSON of each item in a page's ``data`` and of its ``paging`` field.

    Either is None if absent or null. For duplicate keys, the last value is used. Raises
    ``ValueError`` unless the page is a JSON object whose ``data`` is an array, null or absent.
    """
    members, children = {}, []
    for span in _iter_value_spans(text):
        if span.depth == 2:
            children.append(text[span.start : span.end])
        elif span.depth == 1 and span.key:
            members[json.loads(span.key, strict=False)] = (
                text[span.start : span.end],
                children,
            )
            children = []
    data, items = members.get("data", ("null", None))
    if text[span.start] != "{" or data[0] not in "[n":
        raise ValueError("not a page")
    return None if data == "null" else items, members.get("paging", [None])[0]


def stand_in(text: str) -> str:
    """Sanitize a JSON value so that Spark can parse it, preserving its fields.

    For duplicate keys, the last value is kept. Only content that cannot be a valid field is
    replaced or truncated: non-finite or oversized numbers, containers nested hundreds of levels
    deep and keys with thousands of characters.
    """
    values_by_depth = defaultdict(dict)
    for depth, key, start, end in _iter_value_spans(text):
        children = values_by_depth.pop(depth + 1, {})
        first_char = text[start]
        if first_char in _CLOSING_BRACKETS:
            content = ",".join(children.values()) if depth < _MAX_DEPTH else ""
            serialized = first_char + content + _CLOSING_BRACKETS[first_char]
        elif first_char != '"' and (
            end - start > _MAX_DIGITS or text[start:end] in _NON_FINITE_LITERALS
        ):
            serialized = "1e999"
        else:
            serialized = text[start:end].translate(_CONTROL_CHAR_ESCAPES)
        normalized_key = key and json.dumps(
            json.loads(key, strict=False)[:_MAX_KEY_LENGTH]
        )
        values_by_depth[depth][normalized_key or start] = (
            f"{normalized_key}:{serialized}" if normalized_key else serialized
        )
    return serialized


def _try_slice_page(text: str | None) -> tuple[list[str] | None, str | None] | None:
    try:
        return None if text is None else slice_page(text)
    except ValueError:
        return None


@F.arrow_udf(from_arrow_type(_STRING_LIST_TYPE))
def item_texts(pages: pa.Array) -> pa.Array:
    """Return the raw JSON of each page's items, or null for an invalid page."""
    return map_rows(
        lambda text: (page := _try_slice_page(text)) and page[0],
        _STRING_LIST_TYPE,
        pages,
    )


@F.arrow_udf(from_arrow_type(_PAGE_SLICES_TYPE))
def page_slices(pages: pa.Array, documents: pa.Array) -> pa.Array:
    """Split each page into raw items (``data``), sanitized items (``stand_ins``) and ``paging``.

    Each row supplies its page either as JSON in ``pages`` or wrapped in HTML in ``documents``.
    Returns null for an invalid page.
    """

    def build_struct(items: list[str] | None, paging: str | None) -> tuple:
        return items, items and list(map(stand_in, items)), paging and stand_in(paging)

    def parse_row(text: str | None, document: str | None) -> tuple | None:
        page = _try_slice_page(extract_body_text(document) if document else text)
        return page and build_struct(*page)

    return map_rows(parse_row, _PAGE_SLICES_TYPE, pages, documents)
