"""Derive local timestamps from epoch seconds and from the time text displayed on cards.

All timestamps are ``TIMESTAMP_NTZ`` and independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadlake.settings import SITE_TIME_ZONE

# The labels that precede a card's timestamps: "published at" and "edited at".
_TIME_LABELS = ("发布于 ", "编辑于 ")
# The label that precedes the author's region, and the dot that separates it from the time.
_REGION_LABEL = "IP 属地"
_REGION_SEPARATOR = "・"

_TIME_OF_DAY = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
# Relative time formats: "just now", "5 minutes ago", "09:30" and "yesterday 09:30".
_RELATIVE_FORMS = {
    "now": "刚刚",
    "minutes": "[0-9]{1,3} 分钟前",
    "today": _TIME_OF_DAY,
    "yesterday": f"昨天 {_TIME_OF_DAY}",
}


def local_time(epoch_seconds: Column | str, time_zone: str = SITE_TIME_ZONE) -> Column:
    """Convert epoch seconds to a local timestamp in ``time_zone``."""
    utc = F.timestamp_add(
        "SECOND", epoch_seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc)


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds between two local timestamp columns, truncated toward zero."""
    return F.expr(f"CAST({end_col} - {start_col} AS BIGINT)")


def month_start(timestamp_col: str) -> Column:
    """Truncate a local timestamp column to the first day of its month."""
    return F.trunc(F.col(timestamp_col).cast("date"), "month")


def strip_labels(text: Column | str) -> Column:
    """Remove the "published at" and "edited at" labels from a card's time text."""
    return F.regexp_replace(text, "|".join(_TIME_LABELS), "")


def parse_display_time(text: Column | str) -> Column:
    """Parse the first ``yyyy-MM-dd`` with optional ``HH:mm``; return null if absent or invalid."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2})?"
    return F.regexp_extract(text, pattern, 0).try_cast("timestamp_ntz")


def strip_region(text: Column | str) -> Column:
    """Remove the region separator and everything after it from a card's time text."""
    return F.substring_index(text, _REGION_SEPARATOR, 1)


def extract_region(text: Column | str) -> Column:
    """Return the author's region from the end of a card's time text, or null."""
    return F.nullif(
        F.trim(F.regexp_extract(text, f"(?s){_REGION_LABEL}(.*)", 1)), F.lit("")
    )


def classify_relative_time(text: Column) -> Column:
    """Classify a relative time as ``now``, ``minutes``, ``today``, ``yesterday`` or null."""
    return F.coalesce(
        *(
            F.when(text.rlike(rf"\A{pattern}\z"), kind)
            for kind, pattern in _RELATIVE_FORMS.items()
        )
    )


def resolve_relative_time(text: Column, kind: Column, seen_at: Column) -> Column:
    """Resolve a relative time against ``seen_at``, returning a timestamp with minute precision."""
    zero = F.lit(0)
    midnight = seen_at.cast("date").cast("timestamp_ntz")
    now = midnight + F.make_dt_interval(zero, F.hour(seen_at), F.minute(seen_at))
    minutes_ago = F.make_dt_interval(
        zero, zero, F.substring_index(text, " ", 1).try_cast("int")
    )
    hour, minute = (F.substring(text, start, 2).try_cast("int") for start in (-5, -2))
    return (
        F.when(kind == "now", now)
        .when(kind == "minutes", now - minutes_ago)
        .when(kind == "today", midnight + F.make_dt_interval(zero, hour, minute))
        .when(
            kind == "yesterday", midnight + F.make_dt_interval(F.lit(-1), hour, minute)
        )
    )
