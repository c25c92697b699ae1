"""Clean text columns of invisible characters, unencodable characters and invalid bytes."""

from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# The well-formed UTF-8 byte sequences (Unicode standard, table 3-7).
_WELL_FORMED_UTF8 = (
    r"[\x00-\x7F]++",
    r"[\xC2-\xDF][\x80-\xBF]",
    r"\xE0[\xA0-\xBF][\x80-\xBF]",
    r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
    r"\xED[\x80-\x9F][\x80-\xBF]",
    r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
    r"[\xF1-\xF3][\x80-\xBF]{3}",
    r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
)
# ASCII plus common Chinese characters and punctuation: a GBK subset that covers nearly all text.
_COMMON_GBK = r"\x{4E00}-\x{9FA5}\x00-\x7F\x{3000}-\x{3003}\x{FF01}-\x{FF5E}"


def clean_text(text: Column | str, drop_newlines: bool = False) -> Column:
    """Replace zero-width spaces, which the site inserts next to icons, with regular spaces."""
    cleaned = F.replace(text, F.lit("\N{ZWSP}"), F.lit(" "))
    return F.replace(cleaned, F.lit("\n")) if drop_newlines else cleaned


def decode_utf8(raw: Column | str) -> Column:
    """Decode bytes as UTF-8, dropping any that are not part of a well-formed sequence.

    No replacement character is inserted, so any U+FFFD in the result came from the input.
    """
    latin1_text = F.decode(raw, "ISO-8859-1")
    pattern = f"(?s)((?:{'|'.join(_WELL_FORMED_UTF8)})++)|."
    valid_bytes = F.encode(F.regexp_replace(latin1_text, pattern, "$1"), "ISO-8859-1")
    return F.coalesce(F.try_validate_utf8(raw), valid_bytes.cast("string"))


def gbk_filter(text: Column | str) -> Column:
    """Remove characters that cannot be encoded in GBK."""
    # Check the small character class first, so only rare characters are tested against the full one.
    return F.regexp_replace(text, f"[^{_COMMON_GBK}](?<![{_build_gbk_ranges()}])", "")


def character_pairs(text: Column | str) -> Column:
    """Tokenize text into overlapping Chinese character bigrams and whole Latin words."""
    pattern = r"(?=(\p{IsHan}{2}|[a-z0-9]++))(?:[a-z0-9]++|.)"
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern), 1)


@cache
def _build_gbk_ranges() -> str:
    ranges = []
    for is_encodable, run in groupby(
        range(0x10000), lambda code: bool(chr(code).encode("gbk", "ignore"))
    ):
        if is_encodable:
            code_points = list(run)
            ranges.append(rf"\u{code_points[0]:04X}-\u{code_points[-1]:04X}")
    return "".join(ranges)
