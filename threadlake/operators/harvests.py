"""Extract valid records and rejects from the requested captures.

``requests`` has a ``collection`` column (null for the default); its other columns, such as
``run_id``, are the join keys that select captures. Each payload is parsed once, map-side. Parsed
pages are staged in the caller's workspace, which must outlive the returned DataFrames.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.operators import cards, cursors, pages
from threadlake.operators.pruning import prefilter_by_bitmap
from threadlake.operators.records import get_latest_records
from threadlake.operators.skew import skew_join
from threadlake.settings import SITE_TIME_ZONE
from threadlake.sources.scratch import Workspace

_LINEAGE_COLUMNS = ("capture_id", "run_id", "kind", "subject_id", "url")


class HarvestResult(NamedTuple):
    """Valid ``records``, and ``rejects``: invalid pages, items and cards with their ``reasons``."""

    records: DataFrame
    rejects: DataFrame


def build_requests(
    runs: DataFrame, *kinds: str, by: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Build requests from runs of the given kinds, using the ``by`` columns as join keys."""
    return runs.where(F.col("kind").isin(*kinds)).select(*by, "collection")


def with_latest_run_id(subjects: DataFrame, captures: DataFrame) -> DataFrame:
    """Add the highest ``run_id`` that captured each ``subject_id``, or null if there is none."""
    latest_runs = captures.groupBy("subject_id").agg(F.max("run_id").alias("run_id"))
    return subjects.join(latest_runs, "subject_id", "left")


def harvest_feeds(
    captures: DataFrame,
    requests: DataFrame,
    templates: DataFrame,
    space: Workspace,
    time_zone: str = SITE_TIME_ZONE,
    gbk: bool = False,
) -> HarvestResult:
    """Traverse each requested feed from its first page and extract the complete answers."""
    parsed = space.stage(
        pages.plain_feed_pages(_filter_requested_captures(captures, requests))
    )
    reachable_pages = _join_requests(cursors.follow_cursor(parsed, templates), requests)
    numbered_pages = cursors.attach_page_numbers(parsed, reachable_pages, "collection")
    answers = extract_records(numbered_pages, "feed", time_zone, gbk)
    return HarvestResult(
        answers, _join_requests(extract_page_rejects(parsed), requests, "semi")
    )


def harvest_listings(
    captures: DataFrame, requests: DataFrame, space: Workspace
) -> HarvestResult:
    """Extract the complete cards from the requested question, search or topic pages."""
    parsed = pages.deduplicate_captures(
        cards.listing_pages(_filter_requested_captures(captures, requests))
    )
    return split_listings(space.stage(parsed), requests)


def split_listings(listings: DataFrame, requests: DataFrame) -> HarvestResult:
    """Split the requested parsed listing pages into card records and rejected cards."""
    records = _join_requests(cards.complete_cards(listings), requests)
    rejects = _extract_card_rejects(listings)
    return HarvestResult(
        _with_default_collection(records, "subject_id"),
        _join_requests(rejects, requests, "semi"),
    )


def harvest_comments(
    captures: DataFrame,
    requests: DataFrame,
    templates: DataFrame,
    space: Workspace,
    time_zone: str = SITE_TIME_ZONE,
    replies: bool = False,
) -> HarvestResult:
    """Extract each requested answer's top-level comments and, optionally, their ``replies``.

    Each list is read up to its page budget, which is derived from the total reported by its first
    page or its root comment.
    """
    comment_captures = captures if replies else captures.where("kind = 'root_comment'")
    parsed = space.stage(
        pages.comment_pages(_filter_requested_captures(comment_captures, requests))
    )
    root_pages = parsed.where("kind = 'root_comment'")
    pages_in_budget = cursors.limit_to_page_budget(
        cursors.follow_cursor(root_pages, templates)
    )
    numbered_pages = cursors.attach_page_numbers(
        root_pages, _join_requests(pages_in_budget, requests), "collection"
    )
    comments = extract_records(numbered_pages, "root_comment", time_zone)
    if replies:
        comments = space.stage(comments)
        reply_pages = parsed.where("kind = 'child_comment'")
        comments = comments.unionByName(
            _extract_replies(comments, reply_pages, templates, time_zone)
        )
        requests = requests.select("run_id")
    return HarvestResult(
        comments, _join_requests(extract_page_rejects(parsed), requests, "semi")
    )


def harvest_responses(
    responses: DataFrame, space: Workspace, time_zone: str = SITE_TIME_ZONE
) -> HarvestResult:
    """Extract comments from decoded responses. They have no run, so cursors are not followed."""
    captures = responses.selectExpr(
        "* EXCEPT (response_id)",
        "response_id AS capture_id",
        "CAST(NULL AS BIGINT) AS run_id",
    )
    parsed = space.stage(pages.deduplicate_captures(pages.comment_pages(captures)))
    collection_expr = (
        "IF(kind = 'root_comment', 'Comments_', 'Replies_') || subject_id AS collection"
    )
    answer_id_expr = "IF(kind = 'root_comment', subject_id, NULL) AS answer_id"
    comments = pages.extract_comments(parsed, time_zone).selectExpr(
        "*", collection_expr, answer_id_expr
    )
    return HarvestResult(comments, extract_page_rejects(parsed))


def group_kinds_by_parser(kinds: Sequence[str]) -> list[list[str]]:
    """Group kinds by parser: one group per JSON kind, and one for all listing kinds."""
    listing_kinds = [kind for kind in kinds if kind in cards.LISTING_KINDS]
    json_groups = [[kind] for kind in kinds if kind not in listing_kinds]
    return [*json_groups, listing_kinds] if listing_kinds else json_groups


def parse_kind(captures: DataFrame, kind: str) -> DataFrame:
    """Parse captures of one kind, or of its parser group, into pages for ``extract_records``."""
    parsers = {"feed": pages.plain_feed_pages, "root_comment": pages.comment_pages}
    return parsers.get(kind, cards.listing_pages)(captures)


def extract_records(
    parsed: DataFrame, kind: str, time_zone: str = SITE_TIME_ZONE, gbk: bool = False
) -> DataFrame:
    """Extract records from pages of one kind, using each page's ``collection`` or the default."""
    if kind == "feed":
        return _with_default_collection(
            pages.extract_feed_answers(parsed, time_zone, gbk), "subject_id || '_API'"
        )
    if kind == "root_comment":
        root_comments = pages.extract_comments(parsed, time_zone).selectExpr(
            "*", "subject_id AS answer_id", "comment_id AS root_id", "false AS is_reply"
        )
        return _with_default_collection(root_comments, "'Comments_' || subject_id")
    return with_subject_aliases(
        _with_default_collection(cards.complete_cards(parsed), "subject_id")
    )


def extract_rejects(parsed: DataFrame, kind: str) -> DataFrame:
    """Return the rejected pages, items or cards from parsed pages of one kind."""
    return (
        extract_page_rejects(parsed)
        if kind in pages.JSON_KINDS
        else _extract_card_rejects(parsed)
    )


def with_subject_aliases(records: DataFrame) -> DataFrame:
    """Alias ``subject_id`` as ``keyword`` and ``topic_id``, the names used by the card stores."""
    return records.selectExpr("*", "subject_id AS keyword", "subject_id AS topic_id")


def extract_page_rejects(parsed: DataFrame) -> DataFrame:
    """Return unusable JSON pages (with a null ``pos``) and incomplete items from usable pages."""
    return (
        parsed.selectExpr(
            *_LINEAGE_COLUMNS,
            "status",
            "usable",
            "posexplode_outer(items) AS (pos, item)",
        )
        .where("NOT usable OR item.item_json IS NOT NULL")
        .selectExpr(
            *_LINEAGE_COLUMNS,
            "pos",
            "coalesce(item.bad_fields, array(status)) AS reasons",
            "item.item_json AS content",
        )
        .distinct()
    )


def _extract_card_rejects(listings: DataFrame) -> DataFrame:
    return cards.get_rejected_cards(listings).selectExpr(
        *_LINEAGE_COLUMNS, "pos", "missing_fields AS reasons", "card_html AS content"
    )


def _extract_replies(
    root_comments: DataFrame,
    reply_pages: DataFrame,
    templates: DataFrame,
    time_zone: str,
) -> DataFrame:
    inherited_cols = ["answer_id", "root_id", "collection"]
    root_versions = root_comments.select(
        "run_id", "capture_id", "pos", "child_comment_count", *inherited_cols
    )
    parent_comments = (
        get_latest_records(
            root_versions, ["run_id", "root_id"], ["-capture_id", "-pos"]
        )
        .where("child_comment_count > 0")
        .selectExpr(
            "run_id",
            "root_id AS subject_id",
            "child_comment_count AS total",
            *inherited_cols,
        )
    )
    reachable_pages = cursors.follow_cursor(reply_pages, templates)
    pages_with_parent = skew_join(
        reachable_pages,
        parent_comments,
        ["run_id", "subject_id"],
        salt_by=["capture_id"],
    )
    pages_in_budget = cursors.limit_to_page_budget(pages_with_parent, "total")
    numbered_pages = cursors.attach_page_numbers(
        reply_pages, pages_in_budget, *inherited_cols
    )
    return pages.extract_comments(numbered_pages, time_zone).withColumn(
        "is_reply", F.lit(True)
    )


def _join_requests(df: DataFrame, requests: DataFrame, how: str = "inner") -> DataFrame:
    join_keys = [name for name in requests.columns if name != "collection"]
    return skew_join(df, requests, join_keys, how, salt_by=["capture_id"])


def _filter_requested_captures(captures: DataFrame, requests: DataFrame) -> DataFrame:
    """Prefilter captures by requested ``run_id`` without shuffling payloads."""
    return prefilter_by_bitmap(captures, requests, "run_id")


def _with_default_collection(records: DataFrame, default_expr: str) -> DataFrame:
    return records.withColumn(
        "collection", F.expr(f"coalesce(collection, {default_expr})")
    )
