"""Parse captured JSON pages into status, pagination fields, answers and comments."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlake.functions.json_slices import item_texts, page_slices
from threadlake.functions.json_values import (
    COUNT,
    EPOCH,
    BOOLEAN,
    ID,
    TEXT,
    JsonType,
    build_struct_schema,
)
from threadlake.functions.markup import html_texts, extract_simple_body_text
from threadlake.functions.text import gbk_filter
from threadlake.functions.times import local_time
from threadlake.settings import SITE_TIME_ZONE

COMMENT_KINDS = ("root_comment", "child_comment")
JSON_KINDS = ("feed", *COMMENT_KINDS)
# Sort key that orders captures by fetch time.
FETCH_ORDER = ("fetched_at", "capture_id")

ItemFields = Mapping[str, tuple[str, JsonType]]

# Item schemas: the JSON path and required type of each field.
ANSWER_FIELDS: ItemFields = {
    "answer_id": ("target.id", ID),
    "title": ("target.question.title", TEXT),
    "author_id": ("target.author.id", ID),
    "author_name": ("target.author.name", TEXT),
    "body": ("target.content", TEXT),
    "published_at": ("target.created_time", EPOCH),
    "edited_at": ("target.updated_time", EPOCH),
    "agree_count": ("target.voteup_count", COUNT),
    "comment_count": ("target.comment_count", COUNT),
    "thanks_count": ("target.thanks_count", COUNT),
}
COMMENT_FIELDS: ItemFields = {
    "comment_id": ("id", ID),
    "parent_id": ("reply_comment_id", ID),
    "author_name": ("author.name", TEXT),
    "published_at": ("created_time", EPOCH),
    "body_raw": ("content", TEXT),
    "like_count": ("like_count", COUNT),
    "dislike_count": ("dislike_count", COUNT),
    "child_comment_count": ("child_comment_count", COUNT),
}

# from_json ignores anything after the first value. Inside this envelope, a page is only valid if it
# is exactly one object and the parser reaches the sentinel, a random key no payload can predict.
_SENTINEL = f"seal_{uuid.uuid4().hex}"
_JSON_OPTIONS = "'allowUnquotedControlChars', 'true', 'allowSingleQuotes', 'false'"
_ENVELOPE_SQL = f"""
    from_json(
        concat('{{"{_SENTINEL}":[', _json, ',{{"{_SENTINEL}":true}}]}}'),
        '{_SENTINEL} ARRAY<STRUCT<data: ARRAY<VARIANT>, paging: VARIANT, {_SENTINEL}: BOOLEAN>>,
         bad STRING',
        map({_JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'bad'))"""
_PARSED_PAGE_SQL = f"IF(get(_envelope.{_SENTINEL}, 1).{_SENTINEL}, get(_envelope.{_SENTINEL}, 0), NULL)"
# Pages that Spark cannot parse fall back to Python, unless they are clearly truncated.
_UNPARSED_JSON_SQL = (
    r"IF(_envelope.bad IS NOT NULL AND _json RLIKE r'\}\s*\z', _json, NULL)"
)
_PARSE_ITEMS_SQL = f"""
    zip_with(_slices.data, _slices.stand_ins, (item, stand_in) -> coalesce(
        from_json('{{"item":' || item || '}}', 'item VARIANT', map({_JSON_OPTIONS})).item,
        try_parse_json(stand_in),
        parse_json('null')))"""
_PAGE_SQL = f"""
    CASE WHEN _slices IS NOT NULL THEN
             struct({_PARSE_ITEMS_SQL} AS data, try_parse_json(_slices.paging) AS paging,
                    true AS {_SENTINEL})
         ELSE {_PARSED_PAGE_SQL} END"""
_STATUS_SQL = """
    CASE WHEN array_size(_page.data) > 0 THEN 'ok'
         WHEN array_size(_page.data) = 0 THEN 'empty'
         WHEN _slices IS NOT NULL OR _page IS NOT NULL AND _envelope.bad IS NULL THEN 'blocked'
         ELSE 'malformed' END"""


def parse_pages(captures: DataFrame) -> DataFrame:
    """Replace ``payload`` with the page's ``status``, ``items`` and pagination columns.

    The payload is JSON, either raw or wrapped in HTML by a browser. A page is ``ok`` or ``empty``
    (both ``usable``) if it has a ``data`` array, ``blocked`` if it is an object without one, such
    as the site's verification page, and ``malformed`` otherwise. Only usable pages have
    ``item_count``, ``is_end``, ``next_url`` and ``totals``. Captures of non-JSON kinds are not
    parsed and are never usable.

    If Spark cannot parse a page, its items are extracted and parsed individually, so an item that
    exceeds the parser's limits does not affect the others. The same fallback applies to pages
    whose HTML needs a tokenizer to unwrap.
    """
    sliced = _with_envelope(captures).withColumn("_slices", _slice_unparsed_pages())
    return _with_status(sliced).drop("_slices")


def deduplicate_captures(pages: DataFrame) -> DataFrame:
    """Deduplicate by ``capture_id``. Call this after parsing, when rows are small."""
    return pages.dropDuplicates(["capture_id"])


def parse_typed_pages(
    captures: DataFrame, fields: ItemFields, keep: Sequence[str]
) -> DataFrame:
    """Parse captures and convert their ``items`` to structs of the typed fields in ``keep``.

    Every item also gets ``bad_fields``, the sorted names of all ``fields`` that are missing, null
    or of the wrong type. If there are any, ``item_json`` holds the item's original JSON text.
    """
    return _with_typed_items(
        captures, _build_typed_items_sql(fields, {name: name for name in keep})
    )


def parse_feed_pages(
    captures: DataFrame, keep: Sequence[str] = tuple(ANSWER_FIELDS)
) -> DataFrame:
    """Parse the feed captures into pages of typed answers."""
    return parse_typed_pages(captures.where("kind = 'feed'"), ANSWER_FIELDS, keep)


def plain_feed_pages(captures: DataFrame) -> DataFrame:
    """Parse the feed captures with ``parse_feed_pages`` and convert HTML bodies to plain text."""
    parsed = parse_feed_pages(captures).selectExpr(
        "* EXCEPT (items)", "explode(array(items)) AS items"
    )
    plain_text_items = F.zip_with(
        "items", "_texts", lambda item, text: item.withField("body", text)
    )
    with_texts = parsed.withColumn("_texts", html_texts("items.body"))
    return with_texts.withColumn("items", plain_text_items).drop("_texts")


def comment_pages(
    captures: DataFrame, keep: Sequence[str] = tuple(COMMENT_FIELDS)
) -> DataFrame:
    """Parse the comment and reply captures into pages of typed comments."""
    return parse_typed_pages(
        captures.where(F.col("kind").isin(*COMMENT_KINDS)), COMMENT_FIELDS, keep
    )


def checked_pages(captures: DataFrame) -> DataFrame:
    """Parse all JSON captures, keeping only the ``item_id`` and validation errors of each item."""
    answers_sql = _build_typed_items_sql(ANSWER_FIELDS, {"item_id": "answer_id"})
    comments_sql = _build_typed_items_sql(COMMENT_FIELDS, {"item_id": "comment_id"})
    json_captures = captures.where(F.col("kind").isin(*JSON_KINDS))
    return _with_typed_items(
        json_captures, f"IF(kind = 'feed', {answers_sql}, {comments_sql})"
    )


def explode_items(pages: DataFrame) -> DataFrame:
    """Explode typed pages into one row per item, with its zero-based position ``pos``."""
    exploded = pages.selectExpr(
        "* EXCEPT (items)", "posexplode_outer(items) AS (pos, _item)"
    )
    # An inner explode would make Catalyst evaluate the items a second time to check their size.
    return exploded.where("pos IS NOT NULL").selectExpr("* EXCEPT (_item)", "_item.*")


def get_complete_items(pages: DataFrame) -> DataFrame:
    """Return the items whose fields are all present and valid."""
    return (
        explode_items(pages).where("item_json IS NULL").drop("bad_fields", "item_json")
    )


def get_rejected_items(pages: DataFrame) -> DataFrame:
    """Return the items that failed validation, with ``bad_fields`` and ``item_json``."""
    return explode_items(pages).where("item_json IS NOT NULL")


def extract_feed_answers(
    pages: DataFrame, time_zone: str = SITE_TIME_ZONE, gbk: bool = False
) -> DataFrame:
    """Return the complete answers from ``plain_feed_pages``, with local timestamps.

    With ``gbk``, characters that GBK cannot encode are removed from titles, names and bodies.
    """
    answers = get_complete_items(pages).withColumns(
        {
            "question_id": F.col("subject_id"),
            "published_at": local_time("published_at", time_zone),
            "edited_at": local_time("edited_at", time_zone),
        }
    )
    if gbk:
        return answers.withColumns(
            {name: gbk_filter(name) for name in ("title", "author_name", "body")}
        )
    return answers


def extract_comments(pages: DataFrame, time_zone: str = SITE_TIME_ZONE) -> DataFrame:
    """Return the complete comments from comment pages, with raw markup and local timestamps."""
    return get_complete_items(pages).withColumn(
        "published_at", local_time("published_at", time_zone)
    )


def _with_envelope(captures: DataFrame) -> DataFrame:
    """Parse the ``_json`` that Spark can extract natively, and keep other payloads as ``_html``."""
    payload = F.expr(f"IF(kind IN {JSON_KINDS}, payload, NULL)")
    is_raw_json = payload.startswith("{") | ~payload.rlike(r"\A[^{<]*+<")
    return (
        captures.withColumn(
            "_json",
            F.when(is_raw_json, payload).otherwise(extract_simple_body_text(payload)),
        ).withColumn("_html", F.when(F.isnull("_json"), payload))
        # A single-element explode stops predicate pushdown from duplicating the parse.
        .selectExpr(
            "* EXCEPT (payload)", f"explode(array({_ENVELOPE_SQL})) AS _envelope"
        )
    )


def _slice_unparsed_pages() -> Column:
    return page_slices(F.expr(_UNPARSED_JSON_SQL), "_html")


def _with_status(sliced: DataFrame) -> DataFrame:
    paging_field_sql = (
        "IF(_page.data IS NULL, NULL, try_variant_get(_page.paging, '$.{}'))".format
    )
    return sliced.selectExpr("*", f"explode(array({_PAGE_SQL})) AS _page").selectExpr(
        "* EXCEPT (_json, _html, _envelope, _page)",
        f"{_STATUS_SQL} AS status",
        "_page.data IS NOT NULL AS usable",
        "_page.data AS items",
        "array_size(_page.data) AS item_count",
        f"IF(_page.data IS NULL, NULL, {BOOLEAN.read(paging_field_sql('is_end'))} <=> true) AS is_end",
        f"{TEXT.read(paging_field_sql('next'))} AS next_url",
        f"{COUNT.read(paging_field_sql('totals'))} AS totals",
    )


def _with_typed_items(captures: DataFrame, typed_items_sql: str) -> DataFrame:
    """Convert items to typed structs and attach the original JSON text to the invalid ones.

    Each Python UDF pass needs its own worker process per task. Pages that Spark can parse are
    therefore typed first, so those with invalid items share one pass with the unparsed pages.
    """

    def restore_raw_json(item: Column, index: Column) -> Column:
        raw_json = F.coalesce(F.get("_written", index), item["item_json"])
        return item.withField(
            "item_json", F.when(item["item_json"].isNotNull(), raw_json)
        )

    json_with_invalid_items = F.expr(
        "IF(exists(_typed, item -> item.item_json IS NOT NULL), _json, NULL)"
    )
    items_sql = f"IF(_slices IS NULL, _typed, {typed_items_sql})"
    restored_items = F.when(
        F.isnotnull("_written"), F.transform("items", restore_raw_json)
    )
    return (
        _with_envelope(captures)
        .selectExpr("*", f"{_PARSED_PAGE_SQL}.data AS items")
        .selectExpr("* EXCEPT (items)", f"explode(array({typed_items_sql})) AS _typed")
        .withColumns(
            {
                "_slices": _slice_unparsed_pages(),
                "_written": item_texts(json_with_invalid_items),
            }
        )
        .transform(_with_status)
        .selectExpr("* EXCEPT (items, _typed)", f"explode(array({items_sql})) AS items")
        .withColumn("_written", F.coalesce("_slices.data", "_written"))
        .withColumn("items", F.coalesce(restored_items, "items"))
        .drop("_slices", "_written")
    )


def _build_typed_items_sql(fields: ItemFields, keep: Mapping[str, str]) -> str:
    """Build SQL that validates each item's ``fields`` and selects ``keep`` ({alias: field})."""
    cast_items_sql = f"try_cast(items AS ARRAY<{build_struct_schema(path for path, _ in fields.values())}>)"
    field_exprs = (
        f"{json_type.read('raw.' + path)} AS {name}"
        for name, (path, json_type) in fields.items()
    )
    is_invalid_sql = " OR ".join(f"item.{name} IS NULL" for name in fields)
    bad_field_exprs = (
        f"IF(item.{name} IS NULL, '{name}', NULL)" for name in sorted(fields)
    )
    return f"""
        transform(
            transform({cast_items_sql}, raw -> struct({", ".join(field_exprs)})),
            (item, index) -> struct(
                {", ".join(f"item.{field} AS {alias}" for alias, field in keep.items())},
                IF({is_invalid_sql}, array_compact(array({", ".join(bad_field_exprs)})), array()) AS bad_fields,
                IF({is_invalid_sql}, to_json(items[index]), NULL) AS item_json))"""
