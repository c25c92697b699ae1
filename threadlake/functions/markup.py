"""Extract text and links from HTML columns.

Spark has no HTML tokenizer or entity decoder, so these run as Arrow-batched Python UDFs. Only
``extract_simple_body_text``, which handles markup that needs neither, uses native Spark functions.
"""

import html
import re
from collections.abc import Iterator
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from threadlake.functions.batches import map_rows

_REGEX_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE
# A tag ends at the first ">" outside a quoted value, or at the end of the input.
_REST_OF_TAG = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+>?"""
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\Z))"
_SCRIPT, _STYLE = (
    rf"{name}(?=[\s/>]){_REST_OF_TAG}.*?(?:</{name}(?=[\s/>])[^>]*+>?|\Z)"
    for name in ("script", "style")
)
_DECLARATION = r"(?:[!?]|/(?!\Z))[^>]*+>?"
# Plain end tags come first purely for speed: they are half of all markup and cheapest to match.
_MARKUP = re.compile(
    rf"(<(?:/[a-z]++>|{_SCRIPT}|{_STYLE}|/?[a-z]{_REST_OF_TAG}|{_COMMENT}|{_DECLARATION}))",
    _REGEX_FLAGS,
)
_MARKUP_BYTES = re.compile(_MARKUP.pattern.encode(), _REGEX_FLAGS)
_TAG_NAME = re.compile(r"</?(?!(?:script|style)[\s/>])([a-z][^\s/>]*+)", _REGEX_FLAGS)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", _REGEX_FLAGS
)
_ENTITY = re.compile(r"&#\w+;?|&([a-z0-9]++[;=]?)", _REGEX_FLAGS)
# Eight significant digits already exceed the Unicode range, so longer references can be truncated.
_LONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")

# The only entities a browser emits when serializing text. "&amp;" is last to avoid double decoding.
_BROWSER_ESCAPES = {"&lt;": "<", "&gt;": ">", "&nbsp;": "\xa0", "&amp;": "&"}
_SIMPLE_TAG = r"""<(?!script|style)/?[a-z][a-z0-9]*+(?: [a-z-]++="[^"<>]*+")*+>"""
_COMPLEX_MARKUP = rf"(?=[<&])(?!{_SIMPLE_TAG}|{'|'.join(_BROWSER_ESCAPES)})"
_HEAD_AND_TAGS = r"(?s)\A.*?</?body(?: [^>]*+)?>|<[^>]*+>"


def split_markup(source: str) -> list[str]:
    """Split HTML into text (even indexes) and tags, comments, scripts or styles (odd indexes)."""
    return _MARKUP.split(source)


def find_markup(source: bytes | memoryview, start: int = 0) -> Iterator[re.Match]:
    """Lazily match the same markup as ``split_markup`` in UTF-8 bytes, without copying them."""
    return _MARKUP_BYTES.finditer(source, start)


def join_text(fragments: list[str]) -> str:
    """Concatenate text fragments, decoding the entities in each exactly once."""
    return "".join(
        [
            decode_text(fragment) if "&" in fragment else fragment
            for fragment in fragments
        ]
    )


def parse_tag_name(markup: str) -> str | None:
    """Return a tag's lowercase name, or None for a comment, script, style or truncated tag."""
    match = _TAG_NAME.match(markup)
    return match[1].lower() if match and markup.endswith(">") else None


def parse_tag_attributes(tag: str) -> dict[str, str]:
    """Return a start tag's decoded attributes by lowercase name, keeping the first duplicate."""
    attributes = {}
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
        tag, _TAG_NAME.match(tag).end()
    ):
        value = double_quoted or single_quoted or unquoted
        attributes.setdefault(
            name.lower(), decode_attribute(value) if "&" in value else value
        )
    return attributes


def is_self_closing(tag: str) -> bool:
    """Return whether a tag ends in ``/>`` and the slash is not part of an unquoted value."""
    if not tag.endswith("/>"):
        return False
    return all(match.end() < len(tag) - 1 for match in _ATTRIBUTE.finditer(tag))


def _unescape(text: str) -> str:
    return html.unescape(_LONG_CHAR_REF.sub(r"&#\1", text))


def decode_text(text: str) -> str:
    """Decode the HTML entities in a text fragment exactly once."""
    # Most entities in escaped markup are angle brackets, and plain replacement is much faster.
    return _unescape(text.replace("&lt;", "<").replace("&gt;", ">"))


def decode_attribute(value: str) -> str:
    """Decode an attribute value, matching only whole entity names to preserve ``?a=1&copy=2``."""
    return _ENTITY.sub(
        lambda match: (
            match[0] if match[1] and match[1] not in html5 else _unescape(match[0])
        ),
        value,
    )


def _text(source: str | None) -> str | None:
    return source and join_text(split_markup(source)[::2])


def _extract_hrefs(source: str) -> list[str]:
    anchors = (
        parse_tag_attributes(tag)
        for tag in _MARKUP.findall(source)
        if parse_tag_name(tag) == "a"
    )
    return [anchor["href"] for anchor in anchors if "href" in anchor]


def extract_body_text(source: str) -> str | None:
    """Return a document's text from ``<body>`` onward, or None if it does not start with a tag."""
    if not source.lstrip().startswith("<"):
        return None
    tokens = split_markup(source)
    body_starts = (
        i + 1 for i in range(1, len(tokens), 2) if parse_tag_name(tokens[i]) == "body"
    )
    return join_text(tokens[next(body_starts, 0) :: 2])


def extract_simple_body_text(source: Column) -> Column:
    """Compute ``extract_body_text`` with native Spark functions.

    Returns null unless the document contains only simple tags and browser-emitted entities.
    """
    text = F.regexp_replace(source, _HEAD_AND_TAGS, "")
    for entity, character in _BROWSER_ESCAPES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.when(source.startswith("<") & ~source.rlike(_COMPLEX_MARKUP), text)


@F.arrow_udf(StringType())
def html_text(sources: pa.Array) -> pa.Array:
    """Extract the text from HTML, removing tags, comments, scripts and styles.

    Entities are decoded once. No separator is inserted for tags and whitespace is not trimmed.
    """
    return map_rows(_text, pa.string(), sources)


@F.arrow_udf(ArrayType(StringType()))
def html_texts(lists: pa.Array) -> pa.Array:
    """Apply ``html_text`` to each element of an array column."""
    return map_rows(
        lambda row: row and list(map(_text, row)), pa.list_(pa.string()), lists
    )


@F.arrow_udf(ArrayType(StringType()))
def html_links(sources: pa.Array) -> pa.Array:
    """Return the ``href`` of every anchor in HTML, in document order."""
    return map_rows(
        lambda source: _extract_hrefs(source or ""), pa.list_(pa.string()), sources
    )
