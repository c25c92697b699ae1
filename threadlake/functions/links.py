"""Column functions for extracting and normalizing ids, and for parsing and building URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substring that identifies the URL of a column article, which has no parent question.
_ARTICLE_URL_MARKER = "zhuanlan"


def canonical_id(text: Column | str) -> Column:
    """Normalize spreadsheet-formatted ids: ``123.0`` to ``123``; ``1e+16`` and ``nan`` to null.

    Ids are never cast to a numeric type, so no precision is lost at any length.
    """
    return F.nullif(
        F.regexp_extract(text, r"\A *+([0-9]++)(?:\.0*+)? *+\z", 1), F.lit("")
    )


def is_article(url: Column | str) -> Column:
    """Return whether a URL points to an article rather than an answer."""
    return F.contains(url, F.lit(_ARTICLE_URL_MARKER))


def extract_url_path(url: Column | str) -> Column:
    """Return a URL without its scheme, host, query and fragment. Never fails on malformed URLs."""
    return F.regexp_extract(
        url, r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)", 1
    )


def strip_query(url: Column | str) -> Column:
    """Remove the query string, fragment and trailing slashes from a URL."""
    return F.rtrim(F.regexp_extract(url, r"\A[^?#]*", 0), F.lit("/"))


def parse_card_link(url: Column | str) -> dict[str, Column]:
    """Parse a card's URL into ``is_article``, ``question_id`` and ``answer_id``.

    The ids are the third-last and last path segments. Both are null for articles and for paths
    with fewer than three segments.
    """
    is_article_url = is_article(url)
    segments = F.array_remove(F.split(extract_url_path(url), "/"), "")
    segments = F.when(~is_article_url & (F.size(segments) >= 3), segments)
    return {
        "is_article": is_article_url,
        "question_id": F.try_element_at(segments, F.lit(-3)),
        "answer_id": F.try_element_at(segments, F.lit(-1)),
    }


def parse_link_target(url: Column | str) -> dict[str, Column]:
    """Parse an inline link into ``link_kind``, ``to_question_id`` and ``to_answer_id``."""
    is_article_url = is_article(url)
    path = extract_url_path(url)
    pattern = r"/question/([0-9]+)(?:/answer/([0-9]+))?/*\z"
    question_id, answer_id = (
        F.when(
            ~is_article_url, F.nullif(F.regexp_extract(path, pattern, group), F.lit(""))
        )
        for group in (1, 2)
    )
    link_kind = (
        F.when(is_article_url, "article")
        .when(answer_id.isNotNull(), "answer")
        .when(question_id.isNotNull(), "question")
        .otherwise("other")
    )
    return {
        "link_kind": link_kind,
        "to_question_id": question_id,
        "to_answer_id": answer_id,
    }


def percent_encode(text: Column | str) -> Column:
    """Percent-encode all characters except ASCII letters, digits and ``-._~`` (RFC 3986)."""
    encoded = F.url_encode(text)
    for form_encoded, url_encoded in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = F.replace(encoded, F.lit(form_encoded), F.lit(url_encoded))
    return encoded


def fill_template(template: Column | str, **values: Column | str) -> Column:
    """Replace ``{name}`` placeholders with the given values, leaving other text unchanged."""
    for name, value in values.items():
        template = F.replace(template, F.lit(f"{{{name}}}"), value)
    return template
