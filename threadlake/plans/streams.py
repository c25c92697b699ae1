"""Streaming jobs that process all available input, then stop and return their output table.

Each job reads its input table as a file stream. Rerun it with the same ``output`` when new files
arrive to resume from its checkpoint. ``intake`` can override the ``inbox`` path and set
``files_per_batch`` and state ``partitions`` (see ``runner.run_available_now``).
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from threadlake.operators.keywords import get_watched_keywords
from threadlake.sources import tables, versions
from threadlake.sources.harvest_outputs import STREAMED_ANSWERS, STREAMED_CARDS
from threadlake.sources.live_rows import filter_live_rows
from threadlake.sources.scratch import resolve_output_folder
from threadlake.streaming import ingest, monitors, runner


def stream_feed_ingest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    intake: Mapping | None = None,
) -> DataFrame:
    """Append feed answers as each captured page arrives.

    Every usable page is ingested, even if unreachable by pagination. Rows are not deduplicated.
    """
    output = _run_stream_job(spark, folder, ingest.ingest_feeds, output, intake)
    return STREAMED_ANSWERS.result(spark, output)


def stream_comment_ingest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    intake: Mapping | None = None,
) -> DataFrame:
    """Append comments and replies, dropping duplicates caused by refetches.

    A refetched comment is appended again if any field, such as its like count, has changed.
    """
    output = _run_stream_job(spark, folder, ingest.ingest_comments, output, intake)
    return spark.read.parquet(f"{output}/records")


def stream_card_ingest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    intake: Mapping | None = None,
) -> DataFrame:
    """Extract cards from all three listing layouts and route them to their collections.

    The output matches the union of the three listing harvests. Redelivered pages and pages from
    unknown runs are skipped.
    """
    job = partial(
        ingest.ingest_cards, runs=tables.read_table(spark, folder, "crawl_runs")
    )
    output = _run_stream_job(spark, folder, job, output, intake)
    return STREAMED_CARDS.result(spark, output).select(
        "capture_id",
        "pos",
        "kind",
        "collection",
        "is_article",
        "title",
        "question_id",
        "answer_id",
        "author_name",
        "edited_text",
        "body",
        "agree_count",
        "comment_count",
    )


def stream_answer_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    intake: Mapping | None = None,
) -> DataFrame:
    """Upsert into the current answers table as feed pages arrive, in any order.

    A late page may update ``first_seen`` or ``peak_agree``, but never overwrites newer values.
    """
    output = _run_stream_job(spark, folder, ingest.upsert_answers, output, intake)
    answers = ingest.open_answer_log(output).read(spark)
    return answers.selectExpr(
        "newest.row.*", "first_seen", "newest.fetched_at AS last_seen", "peak_agree"
    )


def stream_reply_join(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    intake: Mapping | None = None,
) -> DataFrame:
    """Join replies to their answer through their root comment, regardless of arrival order.

    The root must have been fetched in the same run, at most 24 hours before the reply. Unmatched
    replies remain pending indefinitely.
    """
    output = _run_stream_job(spark, folder, ingest.attach_replies, output, intake)
    return versions.read_all(spark, f"{output}/records").drop(versions.VERSION_COLUMN)


def stream_run_progress(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    intake: Mapping | None = None,
) -> DataFrame:
    """Report each feed run's progress: pages fetched and answers seen against the declared total.

    ``progress`` is the number of distinct complete answers divided by the latest declared total,
    and may exceed 1.
    """
    output = _run_stream_job(spark, folder, monitors.track_runs, output, intake)
    runs = monitors.open_run_log(output).read(spark).where("pages_fetched > 0")
    return runs.selectExpr(
        "* EXCEPT (header)",
        "header.declared",
        "try_divide(answers, header.declared) AS progress",
    )


def stream_page_health(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    intake: Mapping | None = None,
) -> DataFrame:
    """Monitor the rate of blocked and malformed pages, and alert when the site blocks requests.

    Returns one row per JSON kind and one-hour fetch-time window, sliding every 30 minutes.
    ``alert`` is true when at least two pages, and at least 20% of the window's pages, were blocked.
    """
    output = _run_stream_job(spark, folder, monitors.watch_page_health, output, intake)
    counts = monitors.open_health_log(output).read(spark)
    return counts.selectExpr(
        "*",
        "(blocked + malformed) / pages_fetched AS failure_rate",
        "blocked >= 2 AND blocked * 5 >= pages_fetched AS alert",
    )


def stream_keyword_alerts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    intake: Mapping | None = None,
) -> DataFrame:
    """Emit one alert per watched keyword and stored answer that mentions it.

    Each alert references the earliest matching record, even if it arrives late. Later edits do not
    retract alerts.
    """
    keywords = get_watched_keywords(tables.read_table(spark, folder, "search_keywords"))
    job = partial(monitors.raise_keyword_alerts, keywords=keywords)
    output = _run_stream_job(spark, folder, job, output, intake, table="answer_records")
    alerts = monitors.open_alert_log(output).read(spark).select("*", "first.*")
    return alerts.select(
        "keyword", "answer_id", "record_id", "stored_at", "question_id"
    )


def stream_comment_bursts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    intake: Mapping | None = None,
) -> DataFrame:
    """Detect comment bursts on each answer as comments are stored.

    A burst is a session of two or more distinct comments, each published at most 30 minutes after
    the previous one.
    """
    output = _run_stream_job(
        spark, folder, monitors.detect_bursts, output, intake, table="comment_records"
    )
    return monitors.open_burst_log(output).read(spark).where("comments >= 2")


def _run_stream_job(
    spark: SparkSession,
    folder: str,
    job: runner.StreamJob,
    output: str | None,
    intake: Mapping | None,
    table: str = "captures",
) -> str:
    """Run a streaming job on a table's unprocessed live rows and return its output folder."""
    output = resolve_output_folder(spark, output, "stream")
    # Use a glob pattern so the path can match either a single file or a directory.
    options = {"inbox": tables.table_path(folder, f"{{{table}}}"), **(intake or {})}

    def process_live_rows(df: DataFrame, output: str) -> DataStreamWriter:
        return job(filter_live_rows(df, tables.table_path(folder, table)), output)

    schema = tables.SCHEMAS[table]
    runner.run_available_now(
        spark, process_live_rows, schema=schema, output=output, **options
    )
    return output


STREAM_KEYWORD_ALERTS_SQL = """
    SELECT keyword, answer_id, record_id, stored_at, question_id
    FROM answer_records JOIN search_keywords ON contains(title, keyword) OR contains(body, keyword)
    WHERE keyword <> '' AND answer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY keyword, answer_id ORDER BY stored_at, record_id) = 1
"""

STREAM_COMMENT_BURSTS_SQL = """
    WITH times AS (
        SELECT answer_id, published_at, count(DISTINCT comment_id) AS events,
               published_at - lag(published_at) OVER by_time > INTERVAL 30 MINUTES AS after_gap
        FROM comment_records
        WHERE answer_id IS NOT NULL AND comment_id IS NOT NULL AND published_at IS NOT NULL
        GROUP BY answer_id, published_at
        WINDOW by_time AS (PARTITION BY answer_id ORDER BY published_at)
    ), numbered AS (
        SELECT *, count(*) FILTER (after_gap) OVER by_time AS burst FROM times
        WINDOW by_time AS (PARTITION BY answer_id ORDER BY published_at)
    )
    SELECT answer_id, min(published_at) AS started_at, max(published_at) AS ended_at,
           sum(events)::BIGINT AS comments
    FROM numbered GROUP BY answer_id, burst HAVING comments >= 2
"""
