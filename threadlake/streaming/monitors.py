"""Streaming monitors for crawl progress and discussion activity.

Each job computes incremental changes from a micro-batch and merges them into its output table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from threadlake.operators import cards, pages
from threadlake.operators.keywords import match_keywords
from threadlake.operators.records import METADATA_COLUMNS
from threadlake.sources.change_log import ChangeLog
from threadlake.sources.scratch import staging_scope
from threadlake.streaming.copies import drop_copies
from threadlake.streaming.sinks import append_batch_to_log, merge_into

BURST_GAP_MINUTES = 30


def track_runs(captures: DataFrame, output: str) -> DataStreamWriter:
    """Track each feed run's page and distinct answer counts against the question's declared total."""
    with_headers = cards.with_question_header(
        captures.where("kind IN ('feed', 'question')")
    )
    # Explode each page into one page row plus one row per answer, so a single deduplication step
    # covers both the pages and the answers of a run.
    events = (
        pages.parse_typed_pages(with_headers, pages.ANSWER_FIELDS, ["answer_id"])
        .withColumn(
            "answer_ids",
            F.expr("filter(items, item -> item.item_json IS NULL).answer_id"),
        )
        .withColumn(
            "answer_id", F.expr("explode_outer(array_append(answer_ids, NULL))")
        )
        .withColumn("page", F.expr("IF(answer_id IS NULL, capture_id, NULL)"))
        .select(
            "run_id",
            "page",
            "answer_id",
            "kind",
            "usable",
            "is_end",
            "declared",
            *pages.FETCH_ORDER,
        )
        .transform(drop_copies, ["run_id", "page", "answer_id"])
    )
    fetch_order_sql = ", ".join(pages.FETCH_ORDER)
    changes = events.selectExpr(
        "run_id",
        "bigint(kind = 'feed' AND page IS NOT NULL) AS pages_fetched",
        "bigint(usable AND page IS NOT NULL) AS pages_usable",
        "bigint(answer_id IS NOT NULL) AS answers",
        "is_end <=> true AS end_seen",
        "IF(kind = 'feed', fetched_at, NULL) AS last_fetched",
        f"IF(declared IS NULL, NULL, struct({fetch_order_sql}, declared)) AS header",
    )
    return merge_into(changes, open_run_log(output))


def open_run_log(output: str) -> ChangeLog:
    """Open the change log of each run's counts and latest ``header`` with a declared total."""
    sums = map(F.sum, ("pages_fetched", "pages_usable", "answers"))
    return _open_aggregate_log(
        output, ["run_id"], *sums, *map(F.max, ("end_seen", "last_fetched", "header"))
    )


def watch_page_health(captures: DataFrame, output: str) -> DataStreamWriter:
    """Count blocked and malformed JSON pages per kind in 1-hour windows sliding by 30 minutes."""
    parsed = pages.parse_pages(captures.where(F.col("kind").isin(*pages.JSON_KINDS)))
    deduplicated = drop_copies(
        parsed.select("kind", "status", *pages.FETCH_ORDER), ["capture_id"]
    )
    changes = deduplicated.selectExpr(
        "kind",
        "window(fetched_at, '1 hour', '30 minutes').start AS window_start",
        "1L AS pages_fetched",
        "bigint(status = 'blocked') AS blocked",
        "bigint(status = 'malformed') AS malformed",
    )
    return merge_into(changes, open_health_log(output))


def open_health_log(output: str) -> ChangeLog:
    """Open the change log of page counts per kind and window."""
    counts = map(F.sum, ("pages_fetched", "blocked", "malformed"))
    return _open_aggregate_log(output, ["kind", "window_start"], *counts)


def raise_keyword_alerts(
    records: DataFrame, output: str, keywords: DataFrame
) -> DataStreamWriter:
    """Log an alert for each answer whose title or body matches a keyword. This query is stateless."""
    text_columns = ["title", "body"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        metadata = F.struct(*METADATA_COLUMNS, "question_id").alias("first")
        with staging_scope(batch.sparkSession):
            matches = match_keywords(batch, keywords, text_columns).select(
                "keyword", "answer_id", metadata
            )
            append_batch_to_log(open_alert_log(output), matches, batch_id)

    answers = records.where("answer_id IS NOT NULL")
    answers = answers.select(
        "answer_id", "question_id", *METADATA_COLUMNS, *text_columns
    )
    return answers.writeStream.foreachBatch(process_batch)


def open_alert_log(output: str) -> ChangeLog:
    """Open the change log of the ``first`` matching record per keyword and answer."""
    return _open_aggregate_log(output, ["keyword", "answer_id"], F.min("first"))


def detect_bursts(records: DataFrame, output: str) -> DataStreamWriter:
    """Merge each new comment into the burst change log as a single-comment burst."""
    dedup_keys = ["answer_id", "comment_id", "published_at"]
    changes = drop_copies(records.select(*dedup_keys).dropna(), dedup_keys).selectExpr(
        "answer_id",
        "published_at AS started_at",
        "published_at AS ended_at",
        "1L AS comments",
    )
    return merge_into(changes, open_burst_log(output))


def open_burst_log(output: str) -> ChangeLog:
    """Open the change log of comment bursts per answer.

    A burst is a session of comments with gaps of at most 30 minutes. A late-arriving comment can
    merge two bursts.
    """
    return ChangeLog(f"{output}/records", _merge_bursts)


def _open_aggregate_log(output: str, keys: list[str], *aggregates: Column) -> ChangeLog:
    """Open a change log that merges rows by grouping on ``keys`` and applying ``aggregates``.

    Columns must be ordered with the keys first, followed by one column per aggregate.
    """
    return ChangeLog(
        f"{output}/records",
        lambda df: df.groupBy(*keys).agg(*aggregates).toDF(*df.columns),
    )


def _merge_bursts(bursts: DataFrame) -> DataFrame:
    aggregates = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("comments").alias("comments"),
    )
    # Bursts that start in the same 30-minute bucket always merge. Pre-aggregating them map-side
    # limits the window function's input to 48 rows per answer per day, even for hot keys.
    time_bucket = F.window("started_at", f"{BURST_GAP_MINUTES} minutes")
    answer_window = Window.partitionBy("answer_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        answer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_cutoff = previous_end + F.expr(f"INTERVAL {BURST_GAP_MINUTES} MINUTES")
    return (
        bursts.groupBy("answer_id", time_bucket)
        .agg(*aggregates)
        .withColumn("after_gap", F.col("started_at") > gap_cutoff)
        .withColumn("burst", F.count_if("after_gap").over(answer_window))
        .groupBy("answer_id", "burst")
        .agg(*aggregates)
        .drop("burst")
    )
