"""Streaming ingestion of answers, cards and comments from captured pages.

Answers and cards are written to the same locations as in a batch harvest, with rejected records in
``<output>/quarantine``. The other jobs write to ``<output>/records``.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from threadlake.concurrency import run_concurrently
from threadlake.operators import cards, harvests, pages
from threadlake.operators.merges import ANSWER_COLUMNS
from threadlake.operators.skew import skew_join
from threadlake.sources.change_log import ChangeLog
from threadlake.sources.harvest_outputs import (
    STREAMED_ANSWERS,
    STREAMED_CARDS,
    RecordStore,
)
from threadlake.sources.scratch import cached, staging_scope
from threadlake.streaming.copies import drop_copies
from threadlake.streaming.sinks import (
    append_batch_to_log,
    merge_into,
    outside_stream,
    publish_batch,
)

_REPLY_COLUMNS = ("comment_id", "parent_id", "author_name", "body_raw")


def ingest_feeds(captures: DataFrame, output: str) -> DataStreamWriter:
    """Append all complete answers from usable feed pages. This query is stateless."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as parsed:
            with_collection = parsed.selectExpr(
                "*", "subject_id || '_API' AS collection"
            )
            answers = pages.extract_feed_answers(with_collection)
            harvest = harvests.HarvestResult(
                answers, harvests.extract_page_rejects(parsed)
            )
            _publish_harvest(harvest, STREAMED_ANSWERS, output, batch_id)

    return pages.plain_feed_pages(captures).writeStream.foreachBatch(process_batch)


def ingest_cards(captures: DataFrame, output: str, runs: DataFrame) -> DataStreamWriter:
    """Append cards from question, search and topic pages to the collections given in ``runs``."""
    run_collections = runs.select("run_id", "kind", "collection")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with outside_stream(batch, runs.sparkSession) as parsed:
            harvest = harvests.split_listings(parsed, run_collections)
            _publish_harvest(harvest, STREAMED_CARDS, output, batch_id)

    listings = drop_copies(cards.listing_pages(captures), ["capture_id"])
    return listings.writeStream.foreachBatch(process_batch)


def ingest_comments(captures: DataFrame, output: str) -> DataStreamWriter:
    """Append new or changed comments and replies, deduplicated by a hash of their fields."""
    comments = pages.extract_comments(pages.comment_pages(captures))
    return (
        comments.select("kind", "subject_id", *pages.COMMENT_FIELDS)
        .withColumn("digest", F.expr("unhex(sha2(to_json(struct(*)), 256))"))
        .transform(drop_copies, ["digest"])
        .drop("digest")
        .writeStream.format("parquet")
        .option("path", f"{output}/records")
    )


def upsert_answers(captures: DataFrame, output: str) -> DataStreamWriter:
    """Upsert each answer snapshot into the answer change log. This query is stateless."""
    snapshots = pages.extract_feed_answers(pages.plain_feed_pages(captures)).select(
        "answer_id",
        F.struct(
            *pages.FETCH_ORDER, "pos", F.struct(*ANSWER_COLUMNS).alias("row")
        ).alias("newest"),
        F.col("fetched_at").alias("first_seen"),
        F.col("agree_count").alias("peak_agree"),
    )
    return merge_into(snapshots, open_answer_log(output))


def open_answer_log(output: str) -> ChangeLog:
    """Open the change log of each answer's latest snapshot, first-seen time and peak upvotes."""
    aggregates = F.max("newest"), F.min("first_seen"), F.max("peak_agree")
    return ChangeLog(
        f"{output}/records",
        lambda df: df.groupBy("answer_id").agg(*aggregates).toDF(*df.columns),
    )


def attach_replies(captures: DataFrame, output: str) -> DataStreamWriter:
    """Join replies to their root comments and append them with the matching answer ID.

    A reply is emitted once both sides have arrived, provided the root comment was fetched in the
    24 hours up to the reply's fetch time.

    A stream-stream join would match every reply to every refetch of its root comment, and skew a
    large thread into one state partition. Instead, both sides are logged in ``<output>/sightings``
    and each micro-batch reads only the relevant day partitions.
    """
    log = ChangeLog(f"{output}/sightings", DataFrame.distinct, folder_by="day")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with staging_scope(batch.sparkSession) as workspace:
            incoming = workspace.stage(batch)
            # Safe to collect: one row per calendar day, regardless of batch size.
            affected_days = incoming.selectExpr(
                "explode(sequence(day - 1, day + 1)) AS day"
            ).distinct()
            days = [row.day for row in affected_days.collect()]
            history = log.read_folders(batch.sparkSession, batch.schema, batch_id, days)
            publish_batch(
                _find_new_reply_matches(history, incoming),
                f"{output}/records",
                batch_id,
            )
            append_batch_to_log(log, incoming, batch_id)

    comments = pages.get_complete_items(
        pages.comment_pages(captures, [*_REPLY_COLUMNS, "child_comment_count"])
    )
    snapshots = comments.where(
        "kind = 'child_comment' OR child_comment_count > 0"
    ).selectExpr(
        "run_id",
        "IF(kind = 'root_comment', comment_id, subject_id) AS root_id",
        "fetched_at",
        "CAST(fetched_at AS DATE) AS day",
        "IF(kind = 'root_comment', subject_id, NULL) AS answer_id",
        f"IF(kind = 'root_comment', NULL, struct(capture_id, pos, {', '.join(_REPLY_COLUMNS)})) AS reply",
    )
    return snapshots.writeStream.foreachBatch(process_batch)


def _find_new_reply_matches(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return this batch's reply-to-answer matches, excluding those found by earlier batches."""
    thread_keys = incoming.select("run_id", "root_id").distinct()
    old_rows = skew_join(
        history,
        thread_keys,
        thread_keys.columns,
        "semi",
        salt_by=["fetched_at", "reply"],
    )
    new_rows = incoming.withColumn("old", F.lit(False))
    candidates = old_rows.withColumn("old", F.lit(True)).unionByName(new_rows)
    # Only a root comment's first and last fetch of each day need to be joined. If any fetch falls
    # in the 24 hours before a reply, so does that day's first or the previous day's last.
    roots = (
        candidates.where("answer_id IS NOT NULL")
        .groupBy(
            "run_id", "root_id", "answer_id", "day", F.col("old").alias("old_root")
        )
        .agg(F.expr("array(min(fetched_at), max(fetched_at)) AS times"))
        .withColumn("day", F.expr("explode(array(day, day + 1))"))
    )
    replies = candidates.where("answer_id IS NULL").drop("answer_id")
    return (
        skew_join(
            replies, roots, ["run_id", "root_id", "day"], salt_by=["reply.capture_id"]
        )
        .where(
            "exists(times, seen -> fetched_at >= seen AND fetched_at <= seen + INTERVAL 1 DAY)"
        )
        .groupBy("reply", "answer_id", "root_id")
        .agg(F.expr("bool_or(old AND old_root) AS attached_before"))
        .where("NOT attached_before")
        .select("reply.*", "answer_id", "root_id")
        .select("capture_id", "pos", "answer_id", "root_id", *_REPLY_COLUMNS)
    )


def _publish_harvest(
    harvest: harvests.HarvestResult, store: RecordStore, output: str, batch_id: int
) -> None:
    append_records = partial(store.append, table=store.path_in(output))
    run_concurrently(
        harvest.records.sparkSession,
        lambda: publish_batch(
            harvest.records, store.path_in(output), batch_id, append_records
        ),
        lambda: publish_batch(harvest.rejects, f"{output}/quarantine", batch_id),
    )
