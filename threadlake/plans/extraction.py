"""Jobs that extract fields from captured pages and stored text, and quarantine invalid records."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from threadlake.functions.layouts import Field, Layout
from threadlake.functions.markup import html_text
from threadlake.functions.text import gbk_filter
from threadlake.operators import cards, pages
from threadlake.operators.answers import extract_answer_links
from threadlake.operators.records import union_records
from threadlake.sources import files, versions
from threadlake.sources.scratch import resolve_output_folder, stage
from threadlake.sources.tables import (
    read_captures,
    read_for_parsing,
    read_table,
    table_path,
)

SIGNATURES_AND_PICTURES = Layout(
    ".List-item",
    (
        Field("answer_id", "div.ContentItem.AnswerItem", "name", required=False),
        Field("signature", "div.AuthorInfo-badgeText", required=False),
        Field(
            "avatar_url",
            "div.AuthorInfo meta[itemprop=image]",
            "content",
            required=False,
        ),
        Field("image_url", "div.RichContent-inner img", "src", required=False),
        Field("caption", "div.RichContent-inner figcaption", required=False),
    ),
)

_PLACE = ("capture_id", "pos", "kind", "subject_id")
_LISTINGS = ("captures", "damaged_listings")
_CARD = (
    *(
        "is_article",
        "title",
        "answer_url",
        "question_id",
        "answer_id",
        "author_url",
        "author_name",
    ),
    *("published_text", "edited_text", "action_text", "body"),
)


def triage_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each captured JSON page as ok, empty, blocked or malformed, with pagination fields.

    A blocked page is a verification challenge; any other page without an item list is malformed.
    Invalid items do not affect the page's status.
    """
    parsed = pages.parse_pages(read_captures(spark, folder, *pages.JSON_KINDS))
    return parsed.select(
        "capture_id",
        "run_id",
        "kind",
        "subject_id",
        "status",
        "item_count",
        "is_end",
        "next_url",
    ).distinct()


def quarantine_json_items(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid answers and comments, with their JSON and the names of the invalid fields.

    A field is invalid if it is missing, null or of the wrong type, such as a count sent as a string.
    """
    rejected = pages.get_rejected_items(
        pages.checked_pages(read_captures(spark, folder))
    )
    rejected = rejected.select(*_PLACE, "item_id", "bad_fields", "item_json").distinct()
    output = resolve_output_folder(spark, output, "rejected-items")
    return versions.publish_and_read(rejected, output).drop("item_json")


def quarantine_cards(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine listing cards that are missing a required field (e.g. adverts), with their HTML.

    Empty fields do not count as missing, and timestamps are optional on topic cards.
    """
    rejected = cards.get_rejected_cards(
        cards.listing_pages(read_captures(spark, folder), fields=())
    )
    rejected = rejected.select(*_PLACE, "missing_fields", "card_html").distinct()
    output = resolve_output_folder(spark, output, "rejected-cards")
    return versions.publish_and_read(rejected, output).drop("card_html")


def question_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the declared answer count, title, followers and views of each captured question page.

    Returns one row per capture. Missing values and counts that are not plain numbers are null.
    """
    headers = cards.with_question_header(read_captures(spark, folder, "question"))
    return headers.selectExpr(
        "capture_id",
        "run_id",
        "subject_id AS question_id",
        "fetched_at",
        "declared",
        "title",
        "followers",
        "views",
    ).distinct()


def extract_custom_layout(
    spark: SparkSession,
    folder: str,
    layout: Layout = SIGNATURES_AND_PICTURES,
    kind: str = "answer",
) -> DataFrame:
    """Extract the fields defined by ``layout`` from the cards on pages of the given ``kind``.

    Returns one row per card, including incomplete ones. Missing elements or attributes yield null.
    """
    captures = read_captures(spark, folder, kind).select("capture_id", "payload")
    parsed_cards = cards.explode_cards(cards.parse_with_layout(captures, layout))
    return parsed_cards.select(
        "capture_id", "pos", *(field.name for field in layout.fields)
    ).distinct()


def repair_broken_listings(
    spark: SparkSession,
    folder: str,
    tables: Sequence[str] = _LISTINGS,
    output: str | None = None,
) -> DataFrame:
    """Recover cards from listings with malformed HTML by parsing them as a browser would.

    Listings from whichever ``tables`` exist in the folder are parsed with the HTML5 error recovery
    rules for misnested, stray and truncated tags. Returns one row per complete card, with its
    ``source_table``. Incomplete cards are published to ``output`` with their ``missing_fields``.
    """
    listings_by_table = {
        name: cards.parse_listings_html5(df)
        for name, df in _read_listings(spark, folder, tables)
    }
    listings = union_records(**listings_by_table).withColumnRenamed(
        "source", "source_table"
    )
    listings = stage(listings.dropDuplicates(["source_table", "capture_id"]))
    lineage_columns = "source_table", *_PLACE
    rejected = cards.get_rejected_cards(listings).select(
        *lineage_columns, "missing_fields", "card_html"
    )
    versions.publish(rejected, resolve_output_folder(spark, output, "incomplete-cards"))
    return cards.complete_cards(listings).select(*lineage_columns, *_CARD)


def salvage_broken_listings(
    spark: SparkSession, folder: str, tables: Sequence[str] = _LISTINGS
) -> DataFrame:
    """Reconstruct damaged listing tags to recover cards that even a browser's parser would drop.

    Returns every listing card from whichever ``tables`` exist in the folder, with its
    ``source_table``. ``repaired`` flags cards that strict parsing extracts incorrectly, and
    ``missing_fields`` lists the fields that could not be recovered.
    """
    cards_by_table = {
        name: cards.repair_cards(df)
        for name, df in _read_listings(spark, folder, tables)
    }
    recovered = union_records(**cards_by_table)
    return recovered.withColumnRenamed("source", "source_table").select(
        "source_table",
        *_PLACE,
        "repaired",
        "missing_fields",
        *_CARD,
        "agree_count",
        "comment_count",
    )


def comment_plain_text(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the HTML bodies of all stored comments to plain text.

    Strips tags, HTML comments, scripts and styles, and decodes entities once. Nothing is added or
    trimmed.
    """
    comments = read_for_parsing(spark, folder, "comment_records")
    return comments.select(
        "record_id", "comment_id", html_text("body_raw").alias("body")
    )


def page_plain_text(spark: SparkSession, folder: str) -> DataFrame:
    """Convert full pages from other sites to plain text, using the ``comment_plain_text`` rules."""
    web_pages = read_for_parsing(spark, folder, "pages")
    return web_pages.select("page_id", "url", html_text("html").alias("body"))


def gbk_filter_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Strip characters that GBK cannot encode from stored answers and count them in ``removed``.

    Intended for tools that only read GBK. Emoji and many accented letters are dropped without a
    replacement character.
    """
    text_columns = ("title", "author_name", "body")
    length_sql = " + ".join(f"coalesce(length({name}), 0L)" for name in text_columns)
    return (
        read_for_parsing(spark, folder, "answer_records")
        .selectExpr("*", f"{length_sql} AS before")
        .withColumns({name: gbk_filter(name) for name in text_columns})
        .selectExpr("record_id", *text_columns, f"before - ({length_sql}) AS removed")
    )


def parse_card_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the publish and edit times displayed on stored cards into timestamps.

    Dates without a time default to midnight. Relative and invalid times yield null.
    """
    return cards.with_card_times(read_table(spark, folder, "card_records")).select(
        "record_id", "published_text", "edited_text", "published_at", "edited_at"
    )


def resolve_relative_times(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve card times like "yesterday" or "5 minutes ago", which a month filter would miss.

    Times are relative to ``stored_at``, truncated to the minute. Other cards are excluded.
    """
    resolved = cards.relative_times(read_table(spark, folder, "card_records"))
    return resolved.select("record_id", "shown", "form", "edited_at")


def classify_answer_links(spark: SparkSession, folder: str) -> DataFrame:
    """Extract links from captured answers and classify them as article, answer, question or other.

    Returns one row per answer and distinct ``href`` across all usable feed pages. Links are
    classified by URL path, regardless of host.
    """
    return extract_answer_links(read_captures(spark, folder))


def _read_listings(
    spark: SparkSession, folder: str, tables: Sequence[str]
) -> Iterator[tuple[str, DataFrame]]:
    existing_tables = [
        name for name in tables if files.exists(spark, table_path(folder, name))
    ]
    return (
        (name, read_for_parsing(spark, folder, name))
        for name in existing_tables or tables
    )


PARSE_CARD_TIMES_SQL = r"""
    WITH bare AS (
        SELECT record_id,
               regexp_replace(published_text, '(发布|编辑)于 ', '', 'g') AS published_text,
               regexp_replace(edited_text, '(发布|编辑)于 ', '', 'g') AS edited_text
        FROM card_records
    )
    SELECT *, try_strptime(regexp_extract(published_text, '\d{4}-\d\d-\d\d( \d\d:\d\d)?'),
                           ['%Y-%m-%d %H:%M', '%Y-%m-%d']) AS published_at,
           try_strptime(regexp_extract(edited_text, '\d{4}-\d\d-\d\d( \d\d:\d\d)?'),
                        ['%Y-%m-%d %H:%M', '%Y-%m-%d']) AS edited_at
    FROM bare
"""

RESOLVE_RELATIVE_TIMES_SQL = r"""
    WITH cut AS (
        SELECT record_id, split_part(edited_text, '・', 1) AS shown,
               date_trunc('minute', stored_at) AS seen
        FROM card_records
    )
    SELECT record_id, shown,
           CASE WHEN shown = '刚刚' THEN 'now' WHEN shown LIKE '%前' THEN 'minutes'
                WHEN shown LIKE '昨天%' THEN 'yesterday' ELSE 'today' END AS form,
           CASE form WHEN 'now' THEN seen
                     WHEN 'minutes' THEN seen - to_minutes(split_part(shown, ' ', 1)::INT)
                     WHEN 'today' THEN seen::DATE + (shown || ':00')::TIME
                     ELSE seen::DATE - 1 + (right(shown, 5) || ':00')::TIME END AS edited_at
    FROM cut
    WHERE regexp_full_match(shown, '刚刚|\d{1,3} 分钟前|(昨天 )?([01]\d|2[0-3]):[0-5]\d')
"""
