"""Crawl history analysis: blocking, schema drift, compaction and snapshot comparison."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from threadlake.functions.links import strip_query
from threadlake.operators import cursors
from threadlake.operators.cards import listing_pages
from threadlake.operators.pages import (
    FETCH_ORDER,
    JSON_KINDS,
    deduplicate_captures,
    parse_pages,
)
from threadlake.operators.pruning import prefilter_by_bitmap
from threadlake.operators.sequences import (
    next_non_null,
    with_window_measures,
    previous_non_null,
)
from threadlake.operators.skew import skew_join
from threadlake.sources.scratch import stage

_KEY_PATHS_TYPE = pa.list_(
    pa.struct({"key_path": pa.string(), "json_type": pa.string()})
)
# Matches one token of a schema string such as OBJECT<a: ARRAY<STRING>, `b c`: BIGINT>:
# either a type with an optional key and opening "<", or a closing ">".
_SCHEMA_TOKEN_PATTERN = re.compile(
    r"(?:(?:`((?:[^`]|``)*+)`|(\w++)): )?([A-Z]++)(<)?|>"
)
# Maps non-numeric Spark types to JSON types.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}
# Captures in the same ID range are written to the same file of the compacted archive.
_IDS_PER_SLICE = 4096


def find_block_episodes(pages: DataFrame) -> DataFrame:
    """Return each sequence of consecutive blocked pages in a run, and when the run resumed."""
    fetches = stage(pages.select("run_id", *FETCH_ORDER, "status", "usable").distinct())
    # Blocked pages belong to the same episode if they share the same next non-blocked page.
    sequenced = with_window_measures(
        fetches,
        ["run_id"],
        FETCH_ORDER,
        ended_by=next_non_null("IF(status = 'blocked', NULL, capture_id)"),
        resumed_at=next_non_null("IF(usable, fetched_at, NULL)"),
    )
    return (
        sequenced.where("status = 'blocked'")
        .groupBy("run_id", "ended_by", "resumed_at")
        .agg(
            F.min(F.struct(*FETCH_ORDER)).alias("first"),
            F.count("*").alias("blocked_pages"),
        )
        .selectExpr(
            "first.capture_id AS first_capture_id",
            "run_id",
            "first.fetched_at AS started_at",
            "blocked_pages",
            "resumed_at",
            "CAST(resumed_at - first.fetched_at AS BIGINT) AS pause_seconds",
        )
    )


def profile_json_keys(pages: DataFrame) -> DataFrame:
    """Return item counts and first/last seen times per kind, key path and JSON type.

    Items are grouped by schema first, so key paths are extracted once per schema, not per item.
    """
    items = pages.selectExpr(
        "capture_id", "kind", "fetched_at", "posexplode_outer(items) AS (pos, item)"
    )
    schema_counts = (
        items.groupBy(
            "capture_id",
            "kind",
            "fetched_at",
            F.schema_of_variant("item").alias("shape"),
        )
        # Count distinct positions so that duplicate deliveries of a page are not double-counted.
        .agg(F.size(F.collect_set("pos")).alias("item_count")).withColumns(
            {"first_seen": F.col("fetched_at"), "last_seen": F.col("fetched_at")}
        )
    )
    agg_exprs = (
        F.sum("item_count").alias("item_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return (
        schema_counts.groupBy("kind", "shape")
        .agg(*agg_exprs)
        .select("*", F.inline(_extract_key_paths("shape")))
        .groupBy("kind", "key_path", "json_type")
        .agg(*agg_exprs)
    )


def select_best_capture_keys(captures: DataFrame) -> DataFrame:
    """Return the key of each page's latest good capture per run, or its latest if none is good.

    Payloads are validated map-side, so only keys are shuffled.
    """
    page_key = [*cursors.LIST_KEY, "url"]
    parsed = parse_pages(
        captures.selectExpr("*", "coalesce(payload, '') <> '' AS has_content")
    )
    is_good_expr = f"IF(kind IN {JSON_KINDS}, usable, has_content) AS is_good"
    return (
        parsed.selectExpr(
            *page_key, f"struct({is_good_expr}, {', '.join(FETCH_ORDER)}) AS attempt"
        )
        .distinct()
        .groupBy(*page_key)
        .agg(F.max("attempt").alias("best"), F.count("*").alias("attempts"))
        .select("kind", "best.*", "attempts")
    )


def get_selected_captures(captures: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row per capture in ``select_best_capture_keys``, clustered by kind and date.

    Payloads are shuffled only once: the repartition also co-locates each capture with its
    selection marker row, which sorts immediately before it.
    """
    markers = selected_keys.selectExpr(
        "kind", *FETCH_ORDER, "struct(is_good, attempts) AS verdict"
    )
    partition_cols = ["kind", "fetch_date", "slice"]
    capture_window = Window.partitionBy(*partition_cols, "capture_id").orderBy(
        F.isnull("verdict")
    )
    return (
        prefilter_by_bitmap(captures, selected_keys, "capture_id")
        .unionByName(markers, allowMissingColumns=True)
        .selectExpr(
            "*",
            "date(fetched_at) AS fetch_date",
            f"capture_id DIV {_IDS_PER_SLICE} slice",
        )
        .repartition(*partition_cols)
        .withColumn("verdict", F.lag("verdict").over(capture_window))
        .where("verdict IS NOT NULL")
        .selectExpr(
            *captures.columns,
            "fetch_date",
            "verdict.is_good",
            "CAST(octet_length(payload) AS BIGINT) AS payload_bytes",
            "verdict.attempts",
        )
    )


def detect_feed_changes(pages: DataFrame, reachable_pages: DataFrame) -> DataFrame:
    """Return the answers added or removed between consecutive finished crawls of a question."""
    finished = cursors.summarize_walks(reachable_pages).where("finished")
    crawls = _with_adjacent_snapshots(
        finished.select("subject_id", "run_id", "started"), ["started", "run_id"]
    )
    page_answers = cursors.attach_page_numbers(pages, reachable_pages).select(
        "subject_id",
        "run_id",
        "capture_id",
        F.col("items.answer_id").alias("answer_ids"),
    )
    answers = (
        skew_join(
            page_answers, crawls, ["subject_id", "run_id"], salt_by=["capture_id"]
        )
        .selectExpr("*", "explode(answer_ids) AS item", "1 AS place")
        .where("item IS NOT NULL")
    )
    return (
        _align_snapshots(answers, "run_id")
        .where("place IS NULL OR previous_place IS NULL")
        .selectExpr(
            "subject_id AS question_id",
            "later AS run_id",
            "item AS answer_id",
            "earlier AS previous_run_id",
            "IF(place IS NULL, 'vanished', 'appeared') AS movement",
        )
    )


def detect_rank_changes(topic_captures: DataFrame) -> DataFrame:
    """Return each item's rank change between consecutive captures of a topic's hot list."""
    urls = F.transform(
        "cards",
        lambda card: F.when(
            card["card_html"].isNull(), strip_query(card["answer_url"])
        ),
    )
    parsed = listing_pages(topic_captures, ["answer_url"])
    snapshots = stage(
        deduplicate_captures(
            parsed.select("subject_id", *FETCH_ORDER, urls.alias("urls"))
        )
    )
    items = (
        _with_adjacent_snapshots(
            snapshots.where("exists(urls, url -> url IS NOT NULL)"), FETCH_ORDER
        )
        .selectExpr("*", "posexplode(urls) AS (pos, item)")
        .where("item IS NOT NULL")
        .selectExpr("*", "pos + 1 AS place")
    )
    movement_expr = """
        CASE WHEN previous_place IS NULL THEN 'entered'
             WHEN place IS NULL THEN 'left'
             WHEN place < previous_place THEN 'up'
             WHEN place > previous_place THEN 'down'
             ELSE 'same' END AS movement"""
    return _align_snapshots(items, "capture_id").selectExpr(
        "later AS capture_id",
        "item AS item_url",
        "subject_id AS topic_id",
        "earlier AS previous_capture_id",
        "place",
        "previous_place",
        movement_expr,
    )


def _with_adjacent_snapshots(
    snapshots: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Add the previous and next snapshot IDs per subject. The last of ``order_cols`` is the ID."""
    id_col = order_cols[-1]
    return with_window_measures(
        snapshots,
        ["subject_id"],
        order_cols,
        before=previous_non_null(id_col),
        after=next_non_null(id_col),
    )


def _align_snapshots(items: DataFrame, snapshot_col: str) -> DataFrame:
    """Return each item's ``place`` and ``previous_place`` for every pair of consecutive snapshots.

    Each item is emitted twice, as the later and as the earlier side of a comparison, so a single
    aggregation replaces a full outer self-join.
    """
    stack_expr = f"""
        stack(2, before, {snapshot_col}, place, NULL, {snapshot_col}, after, NULL, place)
        AS (earlier, later, place, previous_place)"""
    return (
        items.selectExpr("subject_id", "item", stack_expr)
        .dropna(subset=["earlier", "later"])
        .groupBy("subject_id", "earlier", "later", "item")
        .agg(
            F.min("place").alias("place"),
            F.min("previous_place").alias("previous_place"),
        )
    )


@F.arrow_udf(from_arrow_type(_KEY_PATHS_TYPE))
def _extract_key_paths(shapes: pa.Array) -> pa.Array:
    """Extract dotted key paths and JSON types from each VARIANT schema, skipping array contents."""
    results = []
    for schema in shapes.to_pylist():
        # Track a stack of path prefixes, one per nesting level; None inside an array.
        paths, prefixes = set(), []
        for (
            quoted_key,
            unquoted_key,
            spark_type,
            open_bracket,
        ) in _SCHEMA_TOKEN_PATTERN.findall(schema or ""):
            child_prefix = None if prefixes else ""
            if not spark_type:
                prefixes.pop()
            elif prefixes and prefixes[-1] is not None:
                path = prefixes[-1] + (unquoted_key or quoted_key.replace("``", "`"))
                paths.add((path, _JSON_TYPES.get(spark_type, "number")))
                child_prefix = f"{path}."
            if open_bracket:
                prefixes.append(child_prefix if spark_type == "OBJECT" else None)
        results.append(sorted(paths))
    return pa.array(results, _KEY_PATHS_TYPE)
