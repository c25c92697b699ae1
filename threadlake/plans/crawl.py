"""Crawl planning and auditing: fetcher worklists, coverage reports and archive maintenance.

Each worklist is published as a new version of ``output``; the fetcher reads the latest version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.operators import audits, cards, crawls, cursors, harvests, pages, urls
from threadlake.operators.threads import IS_ROOT
from threadlake.plans.current import (
    CURRENT_ANSWERS_SQL,
    CURRENT_COMMENTS_SQL,
    read_current_answers,
    read_current_comments,
)
from threadlake.sources import files, run_ranges, versions
from threadlake.sources.page_ledger import read_pagination
from threadlake.sources.scratch import (
    Workspace,
    resolve_output_folder,
    stage,
    staging_scope,
)
from threadlake.sources.tables import read_captures, read_table, table_path


def request_urls(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """List the first-page URL of each requested run, or the reason it cannot be built.

    Spreadsheet formatting (``123.0``) is stripped from ids and keywords are percent-encoded.
    ``problem`` is ``no_template`` or ``bad_subject``.
    """
    runs = read_table(spark, folder, "crawl_runs")
    worklist = urls.build_request_urls(runs, _read_templates(spark, folder))
    return versions.publish_and_read(
        worklist, resolve_output_folder(spark, output, "requests")
    )


def refetch_worklist(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """List the resume point and stop reason for each unfinished paginated list.

    ``reason`` is ``no_next`` if the last page has no next link, ``loop`` if it links to an
    earlier page, ``missing`` if the next page was never fetched, and otherwise the status of that
    page's latest fetch attempt. If ``store`` is set to one kind's folder in a ``run_harvests``
    output, pagination state is read from there and no payloads are read.
    """
    with staging_scope(spark):
        pagination = (
            _stage_pagination(spark, folder)
            if store is None
            else read_pagination(spark, store)
        )
        unfinished_lists = cursors.find_unfinished_lists(
            pagination, _read_templates(spark, folder)
        )
        return versions.publish_and_read(
            unfinished_lists, resolve_output_folder(spark, output, "refetches")
        )


def reply_fetch_worklist(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """List top-level comments with unfetched replies, along with the URL and page budget.

    A comment is excluded once any run has captured a usable page of its replies, even an empty one.
    """
    comments = read_current_comments(
        spark, folder, "answer_id", "parent_id", "child_comment_count"
    )
    fetched_pages = pages.parse_pages(
        read_captures(spark, folder, "child_comment")
    ).where("usable")
    pending_comments = (
        comments.where(f"{IS_ROOT} AND child_comment_count > 0")
        .join(
            fetched_pages.selectExpr("subject_id AS comment_id").distinct(),
            "comment_id",
            "anti",
        )
        .drop("parent_id")
        .withColumn("page_budget", cursors.page_budget("child_comment_count"))
    )
    templates = _read_templates(spark, folder)
    worklist = urls.with_first_url(
        pending_comments, templates, "child_comment", id="comment_id"
    )
    return versions.publish_and_read(
        worklist, resolve_output_folder(spark, output, "reply-requests")
    )


def truncated_card_worklist(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """List answers whose stored body is truncated, with the URL of the full text.

    ``attempts`` counts existing captures of that page, so the fetcher can limit retries.
    """
    key_columns = ["question_id", "answer_id"]
    truncated_answers = (
        cards.filter_truncated_cards(read_table(spark, folder, "card_records"))
        .dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("cut_records"),
            F.max("stored_at").alias("last_stored_at"),
        )
    )
    attempt_counts = (
        read_table(spark, folder, "captures")
        .where("kind = 'answer'")
        .groupBy("subject_id")
        .agg(F.count_distinct("capture_id").alias("attempts"))
    )
    worklist = (
        urls.with_first_url(
            truncated_answers,
            _read_templates(spark, folder),
            "answer",
            **dict(zip(key_columns, key_columns)),
        )
        .join(
            attempt_counts, F.col("subject_id") == cards.answer_page_subject(), "left"
        )
        .drop("subject_id")
        .fillna(0, ["attempts"])
    )
    return versions.publish_and_read(
        worklist, resolve_output_folder(spark, output, "answer-requests")
    )


def follow_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Assign page numbers within each captured list by following its next links.

    Returns one row per page reachable from the first URL. Gaps are never filled from other runs.
    """
    reachable_pages = cursors.follow_cursor(
        _stage_pagination(spark, folder), _read_templates(spark, folder)
    )
    return reachable_pages.select(
        *cursors.LIST_KEY, "page_no", "capture_id", "url", "item_count", "is_end"
    )


def page_budget_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Report captured comments that harvests skip because the site underreported their total.

    Returns one row per affected list: its ``declared`` total, the first over-budget page with
    items, and the counts of such pages and items.
    """
    parsed_pages = stage(
        pages.parse_pages(read_captures(spark, folder, "root_comment")).drop("items")
    )
    over_budget_lists = cursors.find_over_budget_lists(
        cursors.follow_cursor(parsed_pages, _read_templates(spark, folder))
    )
    return over_budget_lists.drop("kind").withColumnRenamed("subject_id", "answer_id")


def feed_order(spark: SparkSession, folder: str) -> DataFrame:
    """Rank answers and comments in the order the site served them.

    ``site_rank`` is the 1-based position among a list's complete items. An item served twice gets
    two ranks, and the later one is flagged ``is_repeat``.
    """
    parsed_pages = stage(pages.checked_pages(read_captures(spark, folder)))
    return cursors.rank_in_site_order(
        parsed_pages,
        cursors.follow_cursor(parsed_pages, _read_templates(spark, folder)),
    )


def feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each feed run's collected answer count with its question's declared total.

    ``shortfall`` is based on the distinct answers on reachable pages. It is null if
    none of the run's question pages shows a total.
    """
    parsed_pages = stage(
        pages.parse_feed_pages(read_captures(spark, folder), ["answer_id"])
    )
    reachable_pages = cursors.follow_cursor(
        parsed_pages, _read_templates(spark, folder)
    )
    return audits.feed_coverage(
        harvests.build_requests(read_table(spark, folder, "crawl_runs"), "feed"),
        pages.get_complete_items(
            cursors.attach_page_numbers(parsed_pages, reachable_pages)
        ),
        read_captures(spark, folder, "question"),
    )


def listing_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the answers on each question's captured listing pages with its declared total.

    A question's captures are combined across all runs and compared with the latest declared total.
    """
    return audits.listing_coverage(read_captures(spark, folder, "question"))


def comment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each answer's stored comment and reply counts with the site's declared totals.

    ``shortfall`` is measured against the answer's comment count, and ``reply_shortfall`` against
    the reply counts of its top-level comments. Answer ids found only in comments also get a row.
    """
    return audits.audit_comment_coverage(
        read_current_answers(spark, folder, "comment_count"),
        read_current_comments(
            spark, folder, "answer_id", "parent_id", "child_comment_count"
        ),
    )


def integrity_violations(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the answers and comments with missing ids, invalid timestamps or dangling references.

    Returns one row per record and violated ``rule``. Every snapshot is checked.
    """
    violations = audits.find_integrity_violations(
        read_table(spark, folder, "answer_records"),
        read_table(spark, folder, "comment_records"),
    )
    return versions.publish_and_read(
        violations, resolve_output_folder(spark, output, "violations")
    )


def compact_captures(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compact the archive to the best capture of each page, partitioned by kind and fetch date.

    Keeps the latest usable JSON page or non-empty HTML page per run and URL, so pagination
    resolves the same way before and after compaction. Payloads are written unchanged.
    """
    output = resolve_output_folder(spark, output, "compacted")
    captures = read_captures(spark, folder)
    with Workspace(spark) as workspace, versions.draft(spark, output) as draft_path:
        best_capture_keys = workspace.stage(crawls.select_best_capture_keys(captures))
        selected_captures = crawls.get_selected_captures(
            read_table(spark, folder, "captures"), best_capture_keys
        )
        selected_captures.write.partitionBy("kind", "fetch_date").parquet(draft_path)
    archive = spark.read.schema(selected_captures.schema).parquet(
        versions.latest_path(spark, output)
    )
    return archive.select(
        "capture_id",
        *cursors.LIST_KEY,
        "url",
        "fetch_date",
        "is_good",
        "payload_bytes",
        "attempts",
    )


def archive_captures(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    runs_per_folder: int = run_ranges.RUNS_PER_FOLDER,
) -> DataFrame:
    """Archive new captures, partitioned by kind and run range so harvests can prune partitions.

    Captures are appended to the ``captures`` table in ``output``; redeliveries are deduplicated.
    Returns one row per archive partition, with its run count, capture count and payload bytes.
    """
    output = resolve_output_folder(spark, output, "archive")
    archive_path = table_path(output, "captures")
    new_captures = read_table(spark, folder, "captures")
    entry_names = files.children(spark, archive_path)
    if not all(name.startswith("kind=") for name in entry_names):
        raise FileExistsError(f"{archive_path} is not an archive by kind and run")
    if kinds := [name.removeprefix("kind=") for name in entry_names]:
        new_captures = new_captures.join(
            read_captures(spark, output, *kinds, runs=new_captures),
            "capture_id",
            "anti",
        )
    run_ranges.append_by_run(
        pages.deduplicate_captures(new_captures),
        archive_path,
        "kind",
        runs_per_folder=runs_per_folder,
    )
    first_run = F.col("run_id").bitwiseAND(-runs_per_folder).alias("first_run")
    return (
        read_table(spark, output, "captures")
        .groupBy("kind", first_run)
        .agg(
            F.count_distinct("run_id").alias("runs"),
            F.count("*").alias("captures"),
            F.expr("coalesce(sum(octet_length(payload)), 0) AS payload_bytes"),
        )
    )


def block_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find each episode in which a run received only verification pages, and its duration.

    Any non-blocked page ends an episode, but only a usable page sets ``resumed_at``.
    """
    return crawls.find_block_episodes(
        pages.parse_pages(read_captures(spark, folder, *pages.JSON_KINDS))
    )


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the keys and types in the site's JSON items to detect schema drift.

    Returns one row per kind, dotted key path and JSON type, with the item count and the
    first and last seen times. Arrays are not traversed.
    """
    return crawls.profile_json_keys(
        pages.parse_pages(read_captures(spark, folder, *pages.JSON_KINDS))
    )


def feed_changes_between_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the answers added or removed between a question's completed crawls.

    Each crawl is compared with the previous one. To avoid false deletions, unfinished crawls are
    skipped and a malformed item still counts as present if its id can be parsed.
    """
    parsed_pages = stage(
        pages.parse_feed_pages(read_captures(spark, folder), ["answer_id"])
    )
    reachable_pages = stage(
        cursors.follow_cursor(parsed_pages, _read_templates(spark, folder))
    )
    return crawls.detect_feed_changes(parsed_pages, reachable_pages)


def topic_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Track additions, rank changes and removals in each topic's hot list.

    Each capture with a complete card is compared with the previous one. Items are keyed by URL
    without the query string, and ranked among all cards, including ads.
    """
    return crawls.detect_rank_changes(read_captures(spark, folder, "topic"))


def _read_templates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "url_templates")


def _stage_pagination(spark: SparkSession, folder: str) -> DataFrame:
    return stage(
        pages.parse_pages(read_captures(spark, folder, *pages.JSON_KINDS)).drop("items")
    )


TRUNCATED_CARD_WORKLIST_SQL = """
    WITH cut AS (
        SELECT question_id, answer_id, count(*) AS cut_records, max(stored_at) AS last_stored_at
        FROM card_records
        WHERE contains(body, '阅读全文') AND question_id IS NOT NULL AND answer_id IS NOT NULL
        GROUP BY ALL
    )
    SELECT *, replace(replace((SELECT url_template FROM url_templates WHERE kind = 'answer'),
                              '{question_id}', question_id), '{answer_id}', answer_id) AS url,
           (SELECT count(DISTINCT capture_id) FROM captures
            WHERE kind = 'answer' AND subject_id = question_id || '/' || answer_id) AS attempts
    FROM cut
"""

COMMENT_COVERAGE_SQL = f"""
    WITH counted AS (
        SELECT answer_id, comment_count AS declared, count(*) FILTER (parent_id = '0') AS roots,
               count(comment_id) - roots AS replies,
               coalesce(sum(child_comment_count) FILTER (parent_id = '0'), 0)::BIGINT
                   AS declared_replies
        FROM ({CURRENT_ANSWERS_SQL}) FULL JOIN ({CURRENT_COMMENTS_SQL}) USING (answer_id)
        WHERE answer_id IS NOT NULL GROUP BY answer_id, comment_count
    )
    SELECT *, if(declared < roots + replies, 0, declared - roots - replies) AS shortfall,
           greatest(declared_replies - replies, 0) AS reply_shortfall
    FROM counted
"""

INTEGRITY_VIOLATIONS_SQL = """
    WITH checked AS (
        SELECT 'answer' AS source, record_id, collection,
               question_id IS NULL OR answer_id IS NULL AS missing_id,
               body IS NULL OR body = '' AS missing_body,
               edited_at < published_at AS edited_before_published
        FROM answer_records
        UNION ALL BY NAME
        SELECT 'comment' AS source, record_id, collection,
               answer_id IS NULL OR comment_id IS NULL OR parent_id IS NULL AS missing_id,
               body_raw IS NULL OR body_raw = '' AS missing_body,
               answer_id IS NOT NULL AND NOT EXISTS (
                   FROM answer_records a WHERE a.answer_id = c.answer_id) AS unknown_answer,
               parent_id <> '0' AND NOT EXISTS (
                   FROM comment_records p WHERE p.comment_id = c.parent_id) AS unknown_parent,
               published_at < (SELECT min(a.published_at) FROM answer_records a
                               WHERE a.answer_id = c.answer_id) AS before_answer
        FROM comment_records c
    )
    SELECT source, record_id, rule, collection
    FROM checked UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (source, record_id, collection))))
    WHERE broken
"""

ARCHIVE_CAPTURES_SQL = f"""
    SELECT kind, run_id & -{run_ranges.RUNS_PER_FOLDER} AS first_run,
           count(DISTINCT run_id) AS runs, count(*) AS captures,
           coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
    FROM (SELECT DISTINCT * FROM captures) GROUP BY ALL
"""
