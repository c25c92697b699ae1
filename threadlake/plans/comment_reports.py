"""Comment reports: thread structure, response times, influence and audience overlap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.operators import comments, graphs, overlap, threads
from threadlake.plans.current import (
    CURRENT_ANSWERS_SQL,
    CURRENT_COMMENTS_SQL,
    read_current_answers,
    read_current_comments,
)
from threadlake.sources import versions
from threadlake.sources.scratch import resolve_output_folder, stage
from threadlake.sources.tables import read_table


def comments_for_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the comment records that match a stored answer.

    All comment snapshots and duplicates are kept. Multiple answer snapshots do not cause fan-out.
    """
    comment_records = read_table(spark, folder, "comment_records").drop("stored_at")
    return comments.filter_comments_by_answers(
        comment_records, read_table(spark, folder, "answer_records")
    )


def comment_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Classify comments as top-level or replies, and join each reply to its parent.

    Returns one row per comment, from its latest snapshot. ``role`` is ``root``, ``reply``, or
    ``orphan`` if the parent is not found under the same answer.
    """
    columns = ("answer_id", "parent_id", "author_name", "published_at")
    return threads.link_replies(stage(read_current_comments(spark, folder, *columns)))


def reply_depths(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each reply's root comment, at any depth, and compute thread sizes.

    Returns one row per comment. Comments with a missing ancestor or a cyclic parent chain are
    marked ``broken`` or ``cycle`` and belong to no thread.
    """
    return threads.trace_roots(
        stage(read_current_comments(spark, folder, "answer_id", "parent_id"))
    )


def commenter_influence(
    spark: SparkSession, folder: str, iterations: int = 20
) -> DataFrame:
    """Rank commenters by PageRank over the reply graph.

    Each reply is an edge to the parent comment's author. Anonymous users and self-replies are
    excluded. Scores sum to 1.
    """
    current_comments = read_current_comments(
        spark, folder, "answer_id", "parent_id", "author_name"
    )
    ranks = graphs.page_rank(threads.build_reply_edges(current_comments), iterations)
    return ranks.toDF("author_name", "score", "replies_received")


def comment_response_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each answer's comment response times and the number of comments by its author.

    Delays are whole seconds from the answer's publication, and the median is exact. Comments that
    have no timestamp or predate their answer are excluded.
    """
    return comments.compute_response_times(
        read_current_answers(spark, folder, "author_name", "published_at"),
        read_current_comments(
            spark, folder, "answer_id", "author_name", "published_at"
        ),
    )


def comment_activity_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate comment activity by weekday (1 is Monday), hour and role, with all subtotals.

    A null dimension marks a subtotal over all its values. Distinct commenter counts are exact.
    """
    columns = ("parent_id", "author_name", "published_at", "like_count")
    return comments.build_activity_cube(read_current_comments(spark, folder, *columns))


def approx_distinct_commenters(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct commenters per collection and month, with totals.

    The input's sketches are appended to ``output``, and the estimates cover all stored sketches.
    New batches can therefore be processed incrementally, without rescanning earlier ones.
    """
    output = resolve_output_folder(spark, output, "commenter-sketches")
    records = read_table(spark, folder, "comment_records")
    versions.publish(comments.build_commenter_sketches(records), output)
    return comments.estimate_commenters(versions.read_all(spark, output))


def approx_audience_overlap(
    spark: SparkSession, folder: str, prefix: str = "comments_of_topic_"
) -> DataFrame:
    """Estimate how many commenters each pair of topics has in common.

    Topics are the collections whose name starts with ``prefix``. The error is about 1% of the
    number of distinct names in the pair's union.
    """
    is_named_topic_comment = F.col("collection").startswith(prefix) & (
        F.col("author_name") != threads.ANONYMOUS
    )
    return overlap.estimate_audience_overlap(
        read_table(spark, folder, "comment_records").where(is_named_topic_comment)
    )


def approx_heavy_commenters(
    spark: SparkSession, folder: str, share: float = 0.002
) -> DataFrame:
    """Find author names with over ``share`` of all comments (heavy hitters), with estimated counts."""
    return comments.find_frequent_commenters(
        read_current_comments(spark, folder, "author_name"), share
    )


COMMENTS_FOR_ANSWERS_SQL = """
    SELECT * EXCLUDE (stored_at) FROM comment_records
    WHERE answer_id IN (SELECT answer_id FROM answer_records)
"""

_LINKED_SQL = f"""
    comments AS ({CURRENT_COMMENTS_SQL}), linked AS (
        SELECT c.*, p.comment_id AS parent, p.author_name AS parent_author,
               p.published_at AS parent_published
        FROM comments c LEFT JOIN comments p
          ON p.comment_id = nullif(c.parent_id, '0') AND p.answer_id = c.answer_id
         AND p.comment_id <> c.comment_id
    )
"""

COMMENT_THREADS_SQL = f"""
    WITH {_LINKED_SQL}
    SELECT comment_id, answer_id, parent_id, author_name,
           if(parent_id = '0', 'root', if(parent IS NULL, 'orphan', 'reply')) AS role,
           parent_author,
           trunc(epoch(published_at - parent_published))::BIGINT AS delay_seconds,
           (SELECT count(*) FROM linked r WHERE r.parent = c.comment_id) AS direct_replies
    FROM linked c
"""

REPLY_DEPTHS_SQL = f"""
    WITH RECURSIVE {_LINKED_SQL}, placed AS (
        SELECT comment_id, if(parent_id = '0', comment_id, NULL) AS root_id, 0 AS steps
        FROM linked WHERE parent IS NULL
        UNION ALL
        SELECT c.comment_id, root_id, steps + 1 FROM linked c JOIN placed p ON parent = p.comment_id
    )
    SELECT comment_id, answer_id,
           if(steps IS NULL, 'cycle', if(root_id IS NULL, 'broken', 'rooted')) AS status, root_id,
           if(root_id IS NULL, NULL, steps) AS depth,
           nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS thread_size
    FROM linked LEFT JOIN placed USING (comment_id)
"""

COMMENT_RESPONSE_TIMES_SQL = f"""
    WITH delays AS (
        SELECT answer_id, floor(epoch(c.published_at - a.published_at))::BIGINT AS delay,
               c.author_name = nullif(a.author_name, '匿名用户') AS own
        FROM ({CURRENT_COMMENTS_SQL}) c JOIN ({CURRENT_ANSWERS_SQL}) a USING (answer_id)
        WHERE c.published_at >= a.published_at
    )
    SELECT answer_id, count(*) AS comments, min(delay) AS first_delay,
           median(delay) AS median_delay, count(*) FILTER (delay < 86400) AS first_day,
           count(*) FILTER (own) AS by_author
    FROM delays GROUP BY answer_id
"""

COMMENT_ACTIVITY_CUBE_SQL = f"""
    WITH cells AS (
        SELECT *, isodow(published_at)::INT AS day_of_week, hour(published_at)::INT AS hour_of_day,
               if(parent_id = '0', 'root', 'reply') AS role
        FROM ({CURRENT_COMMENTS_SQL}) WHERE published_at IS NOT NULL
    )
    SELECT day_of_week, hour_of_day, role, count(*) AS comments,
           count(DISTINCT author_name) AS commenters, coalesce(sum(like_count), 0)::BIGINT AS likes
    FROM cells GROUP BY CUBE (day_of_week, hour_of_day, role) HAVING count(*) > 0
"""
