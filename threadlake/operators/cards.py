"""Parse captured HTML pages into listing cards, question headers and full answer texts."""

from collections.abc import Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlake.functions import counts, times
from threadlake.functions.batches import map_rows
from threadlake.functions.browser_tree import as_browser_builds
from threadlake.functions.layouts import Field, Layout, page_cards
from threadlake.functions.links import parse_card_link
from threadlake.functions.mending import repair_listing
from threadlake.functions.text import clean_text
from threadlake.operators.pages import FETCH_ORDER
from threadlake.operators.records import get_latest_records
from threadlake.operators.skew import skew_join

# "Read more": the button text at the end of a truncated body.
READ_MORE = "阅读全文"

# CSS selectors for each field on the site's pages.
_ANSWER_ID_FIELD = Field("answer_id", "div.ContentItem.AnswerItem", "name")
_TITLE_LINK_SELECTOR = "a[data-za-detail-view-element_name=Title]"
_AUTHOR_FIELDS = (
    Field("author_url", "div.AuthorInfo meta[itemprop=url]", "content"),
    Field("author_name", "div.AuthorInfo meta", "content"),
)
_TIME_FIELDS = (
    Field("published_text", "div.ContentItem-time span", "data-tooltip"),
    Field("edited_text", "div.ContentItem-time"),
)
_ACTIONS_FIELD = Field("action_text", "div.ContentItem-actions")
_BODY_FIELD = Field("body", "div.RichContent-inner")

LISTING_LAYOUTS = {
    "question": Layout(
        ".List-item",
        (_ANSWER_ID_FIELD, *_AUTHOR_FIELDS, *_TIME_FIELDS, _ACTIONS_FIELD, _BODY_FIELD),
    ),
    "search": Layout(
        ".List-item",
        (
            Field("answer_url", "a[target=_blank]", "href"),
            *_AUTHOR_FIELDS,
            *_TIME_FIELDS,
            _ACTIONS_FIELD,
            _BODY_FIELD,
        ),
    ),
    "topic": Layout(
        ".List-item.TopicFeedItem",
        (
            Field("title", _TITLE_LINK_SELECTOR),
            Field("answer_url", _TITLE_LINK_SELECTOR, "href"),
            *_AUTHOR_FIELDS,
            *(replace(field, required=False) for field in _TIME_FIELDS),
            _ACTIONS_FIELD,
            _BODY_FIELD,
        ),
    ),
}
LISTING_KINDS = tuple(LISTING_LAYOUTS)

_QUESTION_HEADER_LAYOUT = Layout(
    None,
    (
        Field("declared", ".List-headerText", required=False),
        Field("title", "h1.QuestionHeader-title", required=False),
        Field("followers", "meta[itemprop=followerCount]", "content", required=False),
        Field("views", "meta[itemprop=visitsCount]", "content", required=False),
    ),
)
_ANSWER_PAGE_LAYOUT = Layout(None, (replace(_BODY_FIELD, required=False),))


def listing_pages(
    captures: DataFrame, fields: Sequence[str] | None = None, with_html: bool = True
) -> DataFrame:
    """Parse question, search and topic captures, replacing ``payload`` with ``cards``."""
    listings = captures.where(F.col("kind").isin(*LISTING_KINDS))
    cards = page_cards("payload", "kind", LISTING_LAYOUTS, fields, with_html)
    return listings.withColumn("cards", cards).drop("payload")


def parse_listings_html5(captures: DataFrame) -> DataFrame:
    """Like ``listing_pages``, but parse each payload into the DOM tree a browser would build.

    An unclosed card ends where the next one starts, so it cannot pick up that card's fields.
    """
    layouts = {
        kind: replace(layout, ends_at_next=True)
        for kind, layout in LISTING_LAYOUTS.items()
    }
    listings = captures.where(F.col("kind").isin(*LISTING_KINDS))
    cards = page_cards(as_browser_builds("payload"), "kind", layouts)
    return listings.withColumn("cards", cards).drop("payload")


def parse_with_layout(captures: DataFrame, layout: Layout) -> DataFrame:
    """Parse captures with a custom layout, replacing ``payload`` with ``cards``."""
    cards = page_cards("payload", F.lit("custom"), {"custom": layout})
    return captures.withColumn("cards", cards).drop("payload")


def explode_cards(pages: DataFrame) -> DataFrame:
    """Return one row per card, complete or not, with its zero-based position ``pos``."""
    exploded = pages.selectExpr(
        "* EXCEPT (cards)", "posexplode_outer(cards) AS (pos, _card)"
    )
    # With an inner explode, Catalyst would infer a non-empty filter and parse each page twice.
    return exploded.where("pos IS NOT NULL").selectExpr("* EXCEPT (_card)", "_card.*")


def get_rejected_cards(pages: DataFrame) -> DataFrame:
    """Return the cards that lack a required field, with ``missing_fields`` and ``card_html``."""
    return explode_cards(pages).where("card_html IS NOT NULL")


def complete_cards(pages: DataFrame) -> DataFrame:
    """Return the complete cards from listing pages as cleaned records with ids and counts."""
    cards = explode_cards(pages).where("card_html IS NULL")
    return _to_records(cards.drop("missing_fields", "card_html"))


def repair_cards(captures: DataFrame) -> DataFrame:
    """Return all listing cards after repairing the HTML with ``mending.repair_listing``.

    ``repaired`` flags cards that are missing or different in a strict parse of the original page.
    ``missing_fields`` lists the fields that are still missing after the repair.
    """
    layout_classes = set().union(
        *(layout.classes() for layout in LISTING_LAYOUTS.values())
    )

    @F.arrow_udf("string")
    def repair_html(payloads: pa.Array) -> pa.Array:
        return map_rows(
            lambda html: repair_listing(html or "", "List-item", layout_classes),
            pa.string(),
            payloads,
        )

    pages = captures.where(F.col("kind").isin(*LISTING_KINDS)).withColumns(
        {
            "_strict": page_cards("payload", "kind", LISTING_LAYOUTS),
            "cards": page_cards(repair_html("payload"), "kind", LISTING_LAYOUTS),
        }
    )

    def hash_card(card: Column) -> Column:
        return F.xxhash64(card.dropFields("card_html"))

    changed_hashes = F.array_except(
        F.transform("cards", hash_card), F.transform("_strict", hash_card)
    )
    flagged_cards = F.transform(
        "cards",
        lambda card: card.withField(
            "repaired", F.array_contains("_changed", hash_card(card))
        ),
    )
    pages = pages.withColumn("_changed", changed_hashes).drop("payload", "_strict")
    pages = (
        pages.dropDuplicates(["capture_id"])
        .withColumn("cards", flagged_cards)
        .drop("_changed")
    )
    return _to_records(explode_cards(pages).drop("card_html"))


def with_question_header(captures: DataFrame) -> DataFrame:
    """Add a question page's ``declared`` answer count, ``title``, ``followers`` and ``views``."""
    header = page_cards("payload", "kind", {"question": _QUESTION_HEADER_LAYOUT})
    return (
        captures.withColumn("_header", F.get(header, 0))
        .withColumns(
            {
                "declared": counts.leading_number("_header.declared"),
                "title": F.col("_header.title"),
                "followers": counts.parse_digits("_header.followers"),
                "views": counts.parse_digits("_header.views"),
            }
        )
        .drop("_header")
    )


def latest_declared_count() -> Column:
    """Return an aggregate expression for the most recently fetched non-null ``declared`` count."""
    sort_key = F.when(F.col("declared").isNotNull(), F.struct(*FETCH_ORDER))
    return F.max_by("declared", sort_key).alias("declared")


def with_action_counts(cards: DataFrame) -> DataFrame:
    """Add ``agree_count`` and ``comment_count``, parsed from each card's action bar."""
    return cards.withColumns(
        {
            "agree_count": counts.agree_count("action_text"),
            "comment_count": counts.comment_count("action_text"),
        }
    )


def with_card_times(cards: DataFrame) -> DataFrame:
    """Strip the labels from both time strings and add ``published_at`` and ``edited_at``."""
    return _strip_time_labels(cards).withColumns(
        {
            "published_at": times.parse_display_time("published_text"),
            "edited_at": times.parse_display_time("edited_text"),
        }
    )


def relative_times(cards: DataFrame) -> DataFrame:
    """Keep the cards with a relative edit time, adding ``shown``, ``form`` and ``edited_at``."""
    time_text = F.col("shown")
    time_format = F.col("form")
    return (
        cards.withColumn("shown", times.strip_region("edited_text"))
        .withColumn("form", times.classify_relative_time(time_text))
        .where("form IS NOT NULL")
        .withColumn(
            "edited_at",
            times.resolve_relative_time(time_text, time_format, F.col("stored_at")),
        )
    )


def filter_period(cards: DataFrame, period: str) -> DataFrame:
    """Keep the cards whose ``edited_text`` contains a period such as ``2023-02-``."""
    return cards.where(F.col("edited_text").contains(period))


def filter_truncated_cards(cards: DataFrame) -> DataFrame:
    """Keep the cards whose body was truncated on the page."""
    return cards.where(F.col("body").contains(READ_MORE))


def extract_question_seeds(cards: DataFrame) -> DataFrame:
    """Return the distinct question ids of the answers in search results."""
    answers = cards.where(
        "kind = 'search' AND NOT is_article AND question_id IS NOT NULL"
    )
    return answers.select("question_id").distinct()


def backfill_text(cards: DataFrame, captures: DataFrame) -> DataFrame:
    """Replace each stored card's body with the full text from its answer page, if captured.

    ``source_capture_id`` identifies the latest capture with text, skipping login and error pages.
    """
    keyed = cards.drop("source_capture_id").withColumn("_page", answer_page_subject())
    joined = skew_join(
        keyed,
        _get_latest_full_texts(captures),
        ["_page"],
        "left",
        salt_by=["record_id"],
    )
    return joined.withColumn("body", F.coalesce("_text", "body")).drop("_page", "_text")


def expand_truncated(cards: DataFrame, captures: DataFrame) -> DataFrame:
    """Expand newly parsed cards to their full text; ``is_cut`` flags those still truncated."""
    is_truncated = F.col("body").contains(READ_MORE)
    keyed = cards.withColumn("_page", F.when(is_truncated, answer_page_subject()))
    joined = skew_join(
        keyed,
        _get_latest_full_texts(captures),
        ["_page"],
        "left",
        salt_by=["capture_id", "pos"],
    )
    body = F.coalesce(clean_text("_text"), "body")
    expanded = joined.withColumns(
        {"body": body, "is_cut": is_truncated & F.isnull("_text")}
    )
    return expanded.drop("_page", "_text")


def answer_page_subject() -> Column:
    """Return the ``subject_id`` under which an answer page is captured."""
    return F.expr("question_id || '/' || answer_id")


def _get_latest_full_texts(captures: DataFrame) -> DataFrame:
    text = F.get(page_cards("payload", "kind", {"answer": _ANSWER_PAGE_LAYOUT}), 0)[
        "body"
    ]
    pages = captures.where("kind = 'answer'").select(
        F.col("subject_id").alias("_page"), *FETCH_ORDER, text.alias("_text")
    )
    return get_latest_records(
        pages, ["_page"], ["_text IS NOT NULL", *FETCH_ORDER]
    ).selectExpr(
        "_page", "_text", "IF(_text IS NULL, NULL, capture_id) AS source_capture_id"
    )


def _strip_time_labels(cards: DataFrame) -> DataFrame:
    return cards.withColumns(
        {c: times.strip_labels(c) for c in ("published_text", "edited_text")}
    )


def _to_records(cards: DataFrame) -> DataFrame:
    page_question_id = F.expr("IF(kind = 'question', subject_id, NULL)")
    is_topic_page = F.expr("kind = 'topic'")
    link_fields = parse_card_link("answer_url")
    cleaned = cards.withColumns(
        {
            "is_article": link_fields["is_article"],
            "question_id": F.coalesce(page_question_id, link_fields["question_id"]),
            "answer_id": F.coalesce("answer_id", link_fields["answer_id"]),
            "action_text": clean_text("action_text"),
            "body": F.when(is_topic_page, clean_text("body", True)).otherwise(
                clean_text("body")
            ),
        }
    )
    return with_action_counts(_strip_time_labels(cleaned))
