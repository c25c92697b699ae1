"""Comment analytics: response times, activity patterns and commenter counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.functions.times import month_start, seconds_between
from threadlake.operators.sequences import exact_median
from threadlake.operators.skew import skew_join
from threadlake.operators.threads import ANONYMOUS, IS_ROOT
from threadlake.sources.scratch import stage

_SECONDS_PER_DAY = 86_400
# 2^14 registers: a standard error of 0.8%. Small groups get far smaller, near-exact sketches.
_HLL_LG_K = 14


def filter_comments_by_answers(comments: DataFrame, answers: DataFrame) -> DataFrame:
    """Semi-join comment records to ``answers``; duplicate answers do not duplicate comments."""
    answer_ids = answers.select("answer_id").distinct()
    matched = skew_join(
        comments, answer_ids, ["answer_id"], "semi", salt_by=["record_id"]
    )
    return matched.select(*comments.columns)


def compute_response_times(answers: DataFrame, comments: DataFrame) -> DataFrame:
    """Summarize the delays between each answer's publication and its comments."""
    answers = answers.selectExpr(
        "answer_id", "published_at AS answered_at", "author_name AS author"
    )
    delays = stage(
        skew_join(comments, answers, ["answer_id"], salt_by=["comment_id"])
        .where("published_at >= answered_at")
        .select(
            "answer_id",
            seconds_between("answered_at", "published_at").alias("delay"),
            F.expr(f"author_name = author AND author <> '{ANONYMOUS}' AS by_author"),
        )
    )
    totals = delays.groupBy("answer_id").agg(
        F.count("*").alias("comments"),
        F.min("delay").alias("first_delay"),
        F.expr(f"count_if(delay < {_SECONDS_PER_DAY}) AS first_day"),
        F.count_if("by_author").alias("by_author"),
    )
    medians = exact_median(delays, ["answer_id"], "delay", "median_delay")
    return totals.join(medians, "answer_id").select(
        "answer_id", "comments", "first_delay", "median_delay", "first_day", "by_author"
    )


def build_activity_cube(comments: DataFrame) -> DataFrame:
    """Count comments, commenters and likes by weekday, hour and role; null keys mark subtotals."""
    # The cube expands each row into eight grouping sets, so pre-aggregate by cell and commenter.
    per_commenter = (
        comments.where("published_at IS NOT NULL")
        .groupBy(
            F.expr("weekday(published_at) + 1 AS day_of_week"),
            F.expr("hour(published_at) AS hour_of_day"),
            F.expr(f"IF({IS_ROOT}, 'root', 'reply') AS role"),
            "author_name",
        )
        .agg(F.count("*").alias("comments"), F.sum("like_count").alias("likes"))
    )
    return per_commenter.cube("day_of_week", "hour_of_day", "role").agg(
        F.sum("comments").alias("comments"),
        F.count_distinct("author_name").alias("commenters"),
        F.expr("coalesce(sum(likes), 0) AS likes"),
    )


def build_commenter_sketches(records: DataFrame) -> DataFrame:
    """Build HLL sketches of commenter names per collection and month, mergeable across batches."""
    # Hash the names first because the sketch ignores empty strings.
    name_sketch = F.hll_sketch_agg(F.xxhash64("author_name"), _HLL_LG_K)
    return (
        records.dropna(subset=["author_name", "published_at"])
        .groupBy("collection", month_start("published_at").alias("month_start"))
        .agg(F.count("*").alias("records"), name_sketch.alias("names"))
    )


def estimate_commenters(sketches: DataFrame) -> DataFrame:
    """Merge HLL sketches to estimate distinct commenters per collection and month.

    Null keys mark subtotals.
    """
    return sketches.cube("collection", "month_start").agg(
        F.sum("records").alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("names")).alias("commenters"),
    )


def find_frequent_commenters(
    comments: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find all names with over ``min_share`` of the comments, and none with under half that share.

    Each task builds a fixed-size frequent-items sketch, so names are never shuffled. With
    ``16 / min_share`` counters, the error in each estimated share is below ``min_share / 4``.
    """
    top_k = F.expr(
        f"approx_top_k(author_name, {int(2 / min_share)}, {int(16 / min_share)}) AS top"
    )
    return (
        comments.where("author_name IS NOT NULL")
        .agg(top_k, F.count("*").alias("total_comments"))
        .selectExpr("inline(top) AS (author_name, comments)", "total_comments")
        .where(F.col("comments") > F.col("total_comments") * (0.75 * min_share))
    )
