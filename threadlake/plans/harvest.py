"""Harvest jobs: parse requested captures into stored answers, cards and comments.

``output_format`` is ``table``, for one of the record tables in ``output``, or ``csv``, for one
export per collection in ``<output>/exports``. Each job appends to that target, writes rejects to
``<output>/quarantine``, and returns all records read back from the output. ``run_ids`` limits a job
to the given runs; in an archive written by ``archive_captures``, only their files are scanned.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.concurrency import run_concurrently
from threadlake.operators import harvests
from threadlake.operators.answers import select_top_answers
from threadlake.operators.cards import expand_truncated, extract_question_seeds
from threadlake.operators.harvests import HarvestResult
from threadlake.operators.pages import COMMENT_KINDS
from threadlake.operators.records import union_records
from threadlake.plans import resuming, seeded
from threadlake.plans.current import read_current_answers
from threadlake.settings import SITE_TIME_ZONE
from threadlake.sources import harvest_outputs as stores
from threadlake.sources import responses
from threadlake.sources.page_ledger import PageLedger
from threadlake.sources.scratch import Workspace, resolve_output_folder, staging_scope
from threadlake.sources.tables import (
    check_schemas,
    read_captures,
    read_for_parsing,
    read_table,
)

# Record store for each run kind that supports harvesting.
STORES = {
    "feed": stores.FEED_ANSWERS,
    "question": stores.QUESTION_CARDS,
    "search": stores.SEARCH_CARDS,
    "topic": stores.TOPIC_CARDS,
    "root_comment": stores.ROOT_COMMENTS,
}


def harvest_feed_answers(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    output_format: str = "table",
    time_zone: str = SITE_TIME_ZONE,
    gbk: bool = False,
    run_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Store the answers in each requested question's feed, with plain text, timestamps and counts.

    Pagination follows next links from the first URL, so unreachable and superseded pages are
    ignored. Writes one row per complete item, identified by ``capture_id`` and ``pos``; repeated
    answers are not deduplicated. Rows go to the run's collection (default: ``<question_id>_API``).
    If ``gbk`` is set, characters that GBK cannot encode are stripped from text fields.
    """
    options = {"time_zone": time_zone, "gbk": gbk}
    return _run_harvest(
        spark, folder, "feed", output, output_format, run_ids, **options
    )


def harvest_question_listings(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    output_format: str = "table",
    run_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Store the answers on each requested question's scrolled page, with their counts.

    Writes one row per complete card, identified by ``capture_id`` and ``pos``, to the run's
    collection (default: the question id). Times are kept as the displayed text.
    """
    return _run_harvest(spark, folder, "question", output, output_format, run_ids)


def harvest_search_results(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    output_format: str = "csv",
    run_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Export the answers and articles returned by each keyword search, with ids and counts.

    Writes one row per complete card to the run's collection (default: named after the keyword).
    Ids are parsed from the card's link; articles have none. Truncated bodies are not expanded.
    """
    return _run_harvest(spark, folder, "search", output, output_format, run_ids)


def harvest_expanded_search_results(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    output_format: str = "csv",
) -> DataFrame:
    """Export search results, replacing truncated bodies with their full text.

    The text comes from the answer page identified by ``source_capture_id``. ``is_cut`` flags results
    that remain truncated because no answer page was captured.
    """
    store = stores.EXPANDED_CARDS.in_format(output_format)
    requests = harvests.build_requests(
        read_table(spark, folder, "crawl_runs"), "search"
    )
    with staging_scope(spark) as workspace:
        cards, rejects = _build_harvest(folder, "search", requests, workspace)
        expanded = expand_truncated(cards, read_captures(spark, folder, "answer"))
        return _write_harvest(
            HarvestResult(expanded, rejects),
            store,
            resolve_output_folder(spark, output, "search"),
        )


def harvest_topic_items(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    output_format: str = "csv",
    run_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Export the titled answers and articles on each topic's hot list, with ids and counts.

    Writes one row per complete card to the run's collection (default: named after the topic).
    Unlike other cards, these have optional timestamps and bodies with line breaks removed.
    """
    return _run_harvest(spark, folder, "topic", output, output_format, run_ids)


def harvest_root_comments(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    output_format: str = "table",
    time_zone: str = SITE_TIME_ZONE,
    run_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Store each requested answer's top-level comments, up to the page limit.

    The limit is one page plus one for every 20 comments declared on page 1. Bodies keep their
    markup. Rows go to the run's collection (default: ``Comments_<answer_id>``).
    """
    options = {"time_zone": time_zone}
    return _run_harvest(
        spark, folder, "root_comment", output, output_format, run_ids, **options
    )


def harvest_comments_with_replies(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    output_format: str = "table",
    time_zone: str = SITE_TIME_ZONE,
    run_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Store each requested answer's top-level comments and their replies in one collection.

    For each root comment that declares replies, reads its reply list from the same run, up to the
    page limit for that count. ``root_id`` identifies the thread; ``parent_id`` may reference
    another reply.
    """
    store = stores.THREADS.in_format(output_format)
    requests = harvests.build_requests(
        _read_runs(spark, folder, run_ids), "root_comment"
    )
    captures = read_captures(spark, folder, *COMMENT_KINDS, runs=requests)
    templates = read_table(spark, folder, "url_templates")
    with staging_scope(spark) as workspace:
        harvest = harvests.harvest_comments(
            captures, requests, templates, workspace, time_zone, replies=True
        )
        return _write_harvest(
            harvest, store, resolve_output_folder(spark, output, "threads")
        )


def harvest_answers_from_search_exports(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    output_format: str = "csv",
    time_zone: str = SITE_TIME_ZONE,
    gbk: bool = False,
    exports: str | None = None,
) -> DataFrame:
    """Harvest all answers to the questions in existing search exports.

    Reads the ``exports`` folder if provided, otherwise the ``export_files`` table. Uses each
    question's latest feed. Questions without one are written to ``<output>/to_fetch``.
    """
    store = stores.SEARCHED_ANSWERS.in_format(output_format)
    output = resolve_output_folder(spark, output, "searched-answers")
    questions = extract_question_seeds(
        seeded.read_exported_cards(spark, folder, "search", exports, output)
    )
    answers = seeded.collect_answers(
        folder, questions, store, output, time_zone=time_zone, gbk=gbk
    )
    return answers.select(*store.columns)


def harvest_comments_from_topic_exports(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    output_format: str = "csv",
    time_zone: str = SITE_TIME_ZONE,
    replies: bool = False,
    exports: str | None = None,
) -> DataFrame:
    """Harvest the top-level comments of all answers in existing topic exports, grouped by topic.

    Reads the ``exports`` folder if provided, otherwise the ``export_files`` table. Uses each
    answer's latest comment list, plus replies from the same run if ``replies`` is set. Answers
    without a comment list are written to ``<output>/to_fetch``.
    """
    store = (stores.TOPIC_THREADS if replies else stores.TOPIC_COMMENTS).in_format(
        output_format
    )
    output = resolve_output_folder(spark, output, "gathered-comments")
    exported_cards = seeded.read_exported_cards(spark, folder, "topic", exports, output)
    answers = seeded.group_answers_by_topic(exported_cards, "subject_id")
    options = {"time_zone": time_zone, "replies": replies}
    return seeded.collect_comments(folder, answers, store, output, **options).select(
        *store.columns
    )


def harvest_comments_of_top_answers(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    output_format: str = "table",
    places: int = 10,
    time_zone: str = SITE_TIME_ZONE,
    replies: bool = False,
) -> DataFrame:
    """Harvest the top-level comments of each question's most upvoted answers, grouped by question.

    Uses each answer's latest comment list, plus replies from the same run if ``replies`` is set.
    Answers without a comment list are written to ``<output>/to_fetch``.
    """
    current_answers = read_current_answers(
        spark, folder, "question_id", "agree_count", "published_at"
    )
    top_answers = select_top_answers(current_answers, places).selectExpr(
        "answer_id",
        "question_id",
        "'comments_of_question_' || question_id AS collection",
    )
    store = stores.QUESTION_THREADS if replies else stores.QUESTION_COMMENTS
    store = store.in_format(output_format)
    output = resolve_output_folder(spark, output, "top-comments")
    options = {"time_zone": time_zone, "replies": replies}
    return seeded.collect_comments(
        folder, top_answers, store, output, **options
    ).select(*store.columns)


def harvest_comments_from_raw_responses(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    output_format: str = "table",
) -> DataFrame:
    """Store the comments in responses that were saved as raw bytes and never harvested.

    ``capture_id`` is the response id. ``dropped_bytes`` counts the invalid bytes in that response,
    which identifies comments that may have lost characters during decoding.
    """
    store = stores.RESPONSE_COMMENTS.in_format(output_format)
    decoded = responses.decode_responses(
        read_for_parsing(spark, folder, "raw_responses")
    )
    with staging_scope(spark) as workspace:
        harvest = harvests.harvest_responses(decoded, workspace)
        return _write_harvest(
            harvest, store, resolve_output_folder(spark, output, "response-comments")
        )


def run_harvests(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    output_format: str = "table",
    started_before: str | None = None,
    run_ids: Sequence[int] | None = None,
    compact: bool = False,
) -> DataFrame:
    """Incrementally harvest new captures and report each run's status and row count.

    The job can be safely interrupted at any point and rerun when more captures arrive. Each kind's
    records, in ``<output>/<kind>``, then match a single pass over all captures received so far.
    No capture is parsed twice, so the input only needs to contain new captures.

    Every call adds small files and tombstones that readers must apply. Set ``compact`` periodically
    to merge the files and purge the tombstones. Compaction does not change any records.
    """
    if compact and output_format != "table":
        raise ValueError("only records that are stored as a table can be compacted")
    check_schemas(spark, folder, "crawl_runs", "url_templates", "captures")
    runs = _read_runs(spark, folder, run_ids)
    if started_before is not None:
        runs = runs.where(
            F.col("started_at") < F.lit(started_before).cast("timestamp_ntz")
        )
    ledgers = _ingest_into_stores(
        folder, runs, resolve_output_folder(spark, output, "harvests"), output_format
    )
    if compact:
        run_concurrently(spark, *(ledger.compact for ledger in ledgers.values()))
    count_dfs = [
        ledger.pages().selectExpr("run_id", "0 AS rows") for ledger in ledgers.values()
    ]
    count_dfs += [
        ledger.records().selectExpr("run_id", "1 AS rows")
        for ledger in ledgers.values()
    ]
    row_counts = (
        reduce(DataFrame.union, count_dfs)
        .groupBy("run_id")
        .agg(F.sum("rows").alias("rows"))
    )
    status = (
        F.when(~F.col("kind").isin(*STORES), "skipped")
        .when(F.col("rows").isNull(), "no_captures")
        .otherwise("done")
    )
    return runs.join(row_counts, "run_id", "left").select(
        "run_id",
        "kind",
        status.alias("status"),
        F.expr("coalesce(rows, 0) AS rows_written"),
    )


def run_harvests_with_restart(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    output_format: str = "table",
    stop_at: str = "2023-03-16",
) -> DataFrame:
    """Harvest the runs started before ``stop_at``, then resume over all runs.

    The result matches a single ``run_harvests`` call: one row per run, with status ``done``,
    ``no_captures``, or ``skipped`` if its kind does not support harvesting.
    """
    output = resolve_output_folder(spark, output, "harvests")
    run_harvests(spark, folder, output, output_format, started_before=stop_at)
    return run_harvests(spark, folder, output, output_format)


def resume_harvests_after_late_pages(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    output_format: str = "table",
    deliveries: Sequence[str | DataFrame] | None = None,
) -> DataFrame:
    """Ingest batches of captures in order and return a snapshot of the output after each batch.

    Each batch in ``deliveries`` is a captures DataFrame or a folder containing that table (default:
    the input folder). A late page that fills a pagination gap makes subsequent pages reachable, a
    newer capture of a URL replaces the older capture's items, and items no longer in a list or
    within its page limit are removed. Listings are append-only. Returns one row per ``delivery``
    (1-based) and record visible to downstream jobs at that point.
    """
    check_schemas(spark, folder, "crawl_runs", "url_templates")
    output = resolve_output_folder(spark, output, "harvests")
    runs = read_table(spark, folder, "crawl_runs")
    snapshots = []
    for batch_number, batch in enumerate(deliveries or [folder], 1):
        captures = read_captures(spark, batch) if isinstance(batch, str) else batch
        ledgers = _ingest_into_stores(folder, runs, output, output_format, captures)
        records_by_kind = {
            kind: ledgers[kind].records().select(*STORES[kind].columns)
            for kind in ledgers
        }
        snapshots.append(
            union_records(**records_by_kind).withColumn("delivery", F.lit(batch_number))
        )
    return reduce(DataFrame.union, snapshots).selectExpr(
        *(
            "delivery",
            "capture_id",
            "pos",
            "run_id",
            "source AS kind",
            "collection",
            "page_no",
        ),
        *("question_id", "answer_id", "comment_id", "author_name", "body", "body_raw"),
        *("agree_count", "like_count"),
    )


def _ingest_into_stores(
    folder: str,
    runs: DataFrame,
    output: str,
    output_format: str,
    captures: DataFrame | None = None,
) -> dict[str, PageLedger]:
    """Ingest ``captures`` (default: those in ``folder``) into the record store for each kind."""
    spark = runs.sparkSession
    templates = read_table(spark, folder, "url_templates")

    def read_requested_captures(kind: str) -> DataFrame:
        requests = harvests.build_requests(runs, kind)
        return read_captures(spark, folder, kind, runs=requests)

    targets = {kind: store.in_format(output_format) for kind, store in STORES.items()}
    if captures is None:
        captures = reduce(
            DataFrame.union,
            run_concurrently(
                spark, *(partial(read_requested_captures, k) for k in STORES)
            ),
        )
    return resuming.ingest_capture_batch(captures, runs, templates, targets, output)


def _read_runs(
    spark: SparkSession, folder: str, run_ids: Sequence[int] | None
) -> DataFrame:
    runs = read_table(spark, folder, "crawl_runs")
    return runs if run_ids is None else runs.where(F.col("run_id").isin(list(run_ids)))


def _build_harvest(
    folder: str, kind: str, requests: DataFrame, workspace: Workspace, **options
) -> HarvestResult:
    spark = requests.sparkSession
    captures = read_captures(spark, folder, kind, runs=requests)
    if kind in ("feed", "root_comment"):
        harvest_fn = (
            harvests.harvest_feeds if kind == "feed" else harvests.harvest_comments
        )
        templates = read_table(spark, folder, "url_templates")
        return harvest_fn(captures, requests, templates, workspace, **options)
    cards, rejects = harvests.harvest_listings(captures, requests, workspace)
    return HarvestResult(harvests.with_subject_aliases(cards), rejects)


def _run_harvest(
    spark: SparkSession,
    folder: str,
    kind: str,
    output: str | None,
    output_format: str,
    run_ids: Sequence[int] | None,
    **options,
) -> DataFrame:
    store = STORES[kind].in_format(output_format)
    requests = harvests.build_requests(_read_runs(spark, folder, run_ids), kind)
    with staging_scope(spark) as workspace:
        harvest = _build_harvest(folder, kind, requests, workspace, **options)
        return _write_harvest(
            harvest, store, resolve_output_folder(spark, output, kind)
        )


def _write_harvest(
    harvest: HarvestResult, store: stores.RecordStore, output: str
) -> DataFrame:
    return seeded.store_harvest(harvest, store, output).select(*store.columns)
