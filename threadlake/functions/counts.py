"""Parse counts from the site's display formats, such as ``1,305`` or ``2.6 万``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Action bar labels: "agree" (upvotes), "comments", and the unit for ten thousand.
_AGREE_LABEL = "赞同"
_COMMENTS_LABEL = "条评论"
_TEN_THOUSAND = "万"

_NUMBER = rf"([0-9][0-9,]*+(?:\.[0-9]++)? ?{_TEN_THOUSAND}?)"


def agree_count(action_text: Column | str) -> Column:
    """Parse the upvote count from action bar text, or return null if it is absent.

    Exactly one character must separate the label from the number. An action bar without upvotes
    has several spaces there, and the number after them is the comment count.
    """
    return _parse_scaled_number(
        F.regexp_extract(action_text, f"{_AGREE_LABEL}[^0-9]{_NUMBER}", 1)
    )


def comment_count(action_text: Column | str) -> Column:
    """Parse the comment count from action bar text, or return null if it is absent."""
    return _parse_scaled_number(
        F.regexp_extract(action_text, f"(?<![0-9]){_NUMBER} ?{_COMMENTS_LABEL}", 1)
    )


def parse_digits(text: Column | str) -> Column:
    """Cast a string of 1 to 18 ASCII digits to bigint; return null for any other input."""
    return F.regexp_extract(text, r"\A([0-9]{1,18})\z", 1).try_cast("bigint")


def leading_number(text: Column | str) -> Column:
    """Parse the number before the first space of a heading such as ``2,480 个回答``."""
    return parse_digits(F.translate(F.substring_index(text, " ", 1), ",", ""))


def _parse_scaled_number(number: Column) -> Column:
    """Scale by shifting digits to avoid floating-point error: ``1.13 万`` is 11300, not 11299."""
    integer_part = F.translate(
        F.substring_index(number, ".", 1), f", {_TEN_THOUSAND}", ""
    )
    padded_fraction = F.rpad(F.regexp_extract(number, r"\.([0-9]+)", 1), 4, "0")
    shifted_digits = F.when(number.endswith(_TEN_THOUSAND), padded_fraction).otherwise(
        ""
    )
    return F.nullif(F.concat(integer_part, shifted_digits), F.lit("")).try_cast(
        "bigint"
    )
