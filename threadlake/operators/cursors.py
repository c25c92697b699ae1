"""Cursor pagination: determine which captured pages belong to a list, and in what order.

A list is the set of captures with the same run, JSON kind and subject. Fetch order is unreliable
because pages can be refetched, skipped or fetched past the end, so ``next`` links define the order.
These operators scan their input more than once; stage the parsed pages first.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from threadlake.functions.batches import map_rows
from threadlake.functions.links import fill_template
from threadlake.operators.graphs import rank_chain_nodes
from threadlake.operators.pages import FETCH_ORDER, JSON_KINDS, deduplicate_captures
from threadlake.operators.records import get_latest_records
from threadlake.operators.sequences import with_window_measures, sum_before
from threadlake.operators.skew import skew_join, split_oversized_groups
from threadlake.operators.urls import get_templates
from threadlake.sources.scratch import stage

LIST_KEY = ("run_id", "kind", "subject_id")
# Page size used to compute the page budget, the maximum number of comment pages to read.
ITEMS_PER_BUDGET_PAGE = 20

_LINK_COLUMNS = (*FETCH_ORDER, "url", "item_count", "is_end", "next_url", "totals")


def follow_cursor(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the pages reachable from each list's first URL, with a 1-based ``page_no``.

    Each URL resolves to its latest usable capture. Traversal stops after the list's final page,
    or before a URL that was already visited or never captured. The result has the pagination
    columns but no items, and ``list_total`` is the total reported by page 1.
    """
    links = pages.where("usable").select(
        *LIST_KEY,
        *_LINK_COLUMNS,
        (F.col("url") == first_url(templates)).alias("is_first"),
        F.expr("IF(is_end, NULL, next_url) AS onward"),
    )
    bounded, oversized = split_oversized_groups(links, LIST_KEY)
    reachable_pages = _walk_within_tasks(bounded)
    return (
        reachable_pages
        if oversized is None
        else reachable_pages.unionByName(_walk_by_doubling(oversized))
    )


def first_url(templates: DataFrame) -> Column:
    """Return the first URL of the row's list; null if its kind has no template."""
    template_expr = F.lit(None).cast("string")
    for kind, template in get_templates(templates, *JSON_KINDS).items():
        template_expr = F.when(F.col("kind") == kind, template).otherwise(template_expr)
    return fill_template(template_expr, id="subject_id")


def limit_to_page_budget(
    reachable_pages: DataFrame, total_col: str = "list_total"
) -> DataFrame:
    """Keep the first ``floor(total / 20) + 1`` pages of each list, or all if the total is null."""
    return reachable_pages.where(
        f"{total_col} IS NULL OR (page_no - 1L) * {ITEMS_PER_BUDGET_PAGE} <= {total_col}"
    )


def page_budget(total_col: str) -> Column:
    """Return the number of pages to fetch for a positive item total."""
    return F.expr(f"{total_col} DIV {ITEMS_PER_BUDGET_PAGE} + 1")


def find_over_budget_lists(reachable_pages: DataFrame) -> DataFrame:
    """Return the lists with items beyond their page budget, with excess page and item counts."""
    return (
        reachable_pages.where(
            f"(page_no - 1L) * {ITEMS_PER_BUDGET_PAGE} > list_total AND item_count > 0"
        )
        .groupBy(*LIST_KEY, F.col("list_total").alias("declared"))
        .agg(
            F.min("page_no").alias("first_lost_page"),
            F.count("*").alias("lost_pages"),
            F.sum("item_count").alias("lost_items"),
        )
    )


def attach_page_numbers(
    pages: DataFrame, reachable_pages: DataFrame, *extra_cols: str
) -> DataFrame:
    """Deduplicate pages and inner join ``page_no`` and ``extra_cols`` from ``reachable_pages``."""
    page_numbers = reachable_pages.select("capture_id", "page_no", *extra_cols)
    return deduplicate_captures(pages).join(page_numbers, "capture_id")


def find_moved_pages(
    reachable_pages: DataFrame, previous_pages: DataFrame
) -> DataFrame:
    """Return the pages whose page number differs from the one in ``previous_pages``.

    ``page_no`` is the new page number, or null if the page is no longer reachable. ``had_place``
    indicates whether the page had a number in the previous traversal.
    """
    join_keys = ["run_id", "capture_id"]
    return (
        reachable_pages.select(*join_keys, "page_no")
        .join(
            previous_pages.selectExpr(*join_keys, "page_no AS earlier"),
            join_keys,
            "full",
        )
        .where("NOT page_no <=> earlier")
        .selectExpr(*join_keys, "page_no", "earlier IS NOT NULL AS had_place")
    )


def summarize_walks(reachable_pages: DataFrame) -> DataFrame:
    """Return each list's page count, start time, completion flag and last ``next_url``."""
    return reachable_pages.groupBy(*LIST_KEY).agg(
        F.count("*").alias("pages_done"),
        F.min_by("fetched_at", "page_no").alias("started"),
        F.bool_or("is_end").alias("finished"),
        F.max_by("next_url", "page_no").alias("next_url"),
    )


def rank_in_site_order(pages: DataFrame, reachable_pages: DataFrame) -> DataFrame:
    """Rank each list's complete items in the order served, and flag repeat occurrences.

    ``pages`` is the output of ``checked_pages``. Only pages are sorted: an item's rank is the
    number of items on preceding pages plus its position within its page.
    """
    complete_items_expr = """
        array_compact(transform(items, (item, pos) ->
            IF(item.item_json IS NULL, struct(pos, item.item_id AS item_id), NULL))) AS items"""
    numbered_pages = stage(
        attach_page_numbers(pages, reachable_pages).selectExpr(
            *LIST_KEY, "page_no", complete_items_expr
        )
    )
    ranked = (
        with_window_measures(
            numbered_pages, LIST_KEY, ["page_no"], earlier=sum_before("size(items)")
        )
        .selectExpr(
            *LIST_KEY, "page_no", "earlier", "posexplode(items) AS (place, item)"
        )
        .selectExpr(*LIST_KEY, "earlier + place + 1 AS site_rank", "page_no", "item.*")
    )
    item_key = [*LIST_KEY, "item_id"]
    first_ranks = ranked.groupBy(*item_key).agg(F.min("site_rank").alias("first_rank"))
    return skew_join(ranked, first_ranks, item_key, salt_by=["site_rank"]).selectExpr(
        *ranked.columns, "site_rank > first_rank AS is_repeat"
    )


def find_unfinished_lists(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the resume URL and stop reason for each list with incomplete pagination."""
    summaries = summarize_walks(follow_cursor(pages, templates))
    start_url = first_url(templates)
    resume_url = F.when(F.isnull("pages_done"), start_url).otherwise(F.col("next_url"))
    unfinished = (
        pages.where(start_url.isNotNull())
        .select(*LIST_KEY)
        .distinct()
        .join(summaries, list(LIST_KEY), "left")
        .where("NOT finished <=> true")
        .withColumn("url", resume_url)
    )
    fetch_attempts = (
        deduplicate_captures(pages)
        .groupBy(*LIST_KEY, "url")
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or("usable").alias("usable"),
            F.max_by("status", F.struct(*FETCH_ORDER)).alias("status"),
        )
    )
    # Traversal only stops before a usable page if it was already visited, which implies a cycle.
    reason_expr = """
        CASE WHEN url IS NULL THEN 'no_next'
             WHEN usable THEN 'loop'
             ELSE coalesce(status, 'missing') END AS reason"""
    return unfinished.join(fetch_attempts, [*LIST_KEY, "url"], "left").selectExpr(
        *LIST_KEY,
        "coalesce(pages_done, 0) AS pages_done",
        "url AS resume_url",
        reason_expr,
        "coalesce(attempts, 0) AS attempts",
    )


@F.arrow_udf(ArrayType(IntegerType()))
def _walk(urls: pa.Array, onwards: pa.Array, firsts: pa.Array) -> pa.Array:
    """Given each list's captures in fetch order, return the visited indexes in traversal order."""

    def traverse(
        page_urls: list[str], next_urls: list[str | None], start_url: str | None
    ) -> list[int]:
        unvisited = {url: index for index, url in enumerate(page_urls)}
        path, url = [], start_url
        while url in unvisited:
            path.append(unvisited.pop(url))
            url = next_urls[path[-1]]
        return path

    return map_rows(traverse, pa.list_(pa.int32()), urls, onwards, firsts)


def _walk_within_tasks(links: DataFrame) -> DataFrame:
    """Traverse lists known to fit in a single task, shuffling their links only once."""
    grouped_links = links.groupBy(*LIST_KEY).agg(
        F.sort_array(F.collect_list(F.struct(*_LINK_COLUMNS, "onward"))).alias("links"),
        F.expr("max(IF(is_first, url, NULL)) AS first"),
    )
    return (
        grouped_links.withColumn("path", _walk("links.url", "links.onward", "first"))
        .selectExpr(
            *LIST_KEY,
            "get(links, get(path, 0)).totals AS list_total",
            "transform(path, index -> links[index]) AS visited",
        )
        .selectExpr(
            *LIST_KEY, "list_total", "posexplode_outer(visited) AS (step, link)"
        )
        .where("step IS NOT NULL")
        .selectExpr(
            *LIST_KEY,
            "step + 1 AS page_no",
            "list_total",
            *(f"link.{name}" for name in _LINK_COLUMNS),
        )
    )


def _walk_by_doubling(links: DataFrame) -> DataFrame:
    """Traverse lists of any length by pointer doubling, without collecting a list in one task."""
    nodes = stage(get_latest_records(links, [*LIST_KEY, "url"], FETCH_ORDER))
    targets = nodes.selectExpr(*LIST_KEY, "url AS onward", "capture_id AS successor")
    edges = skew_join(nodes, targets, [*LIST_KEY, "onward"], salt_by=["capture_id"])
    start_nodes = nodes.where("is_first").selectExpr(
        "capture_id AS start", "totals AS list_total"
    )
    ranked_nodes = rank_chain_nodes(
        start_nodes.selectExpr("start AS node"),
        edges.selectExpr("capture_id AS node", "successor"),
    )
    return (
        skew_join(ranked_nodes, start_nodes, ["start"], salt_by=["node"])
        .withColumnRenamed("node", "capture_id")
        .join(nodes, "capture_id")
        .selectExpr(
            *LIST_KEY, "CAST(step + 1 AS INT) AS page_no", "list_total", *_LINK_COLUMNS
        )
    )
