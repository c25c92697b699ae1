"""Data quality checks for the completeness and consistency of collected data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.operators import cards
from threadlake.operators.pages import deduplicate_captures
from threadlake.operators.skew import skew_join
from threadlake.operators.threads import IS_ROOT
from threadlake.sources.scratch import stage

# Map each rule name to the SQL predicate that matches violating records.
_ANSWER_RULES = {
    "missing_id": "question_id IS NULL OR answer_id IS NULL",
    "missing_body": "coalesce(body, '') = ''",
    "edited_before_published": "edited_at < published_at",
}
_COMMENT_RULES = {
    "missing_id": "answer_id IS NULL OR comment_id IS NULL OR parent_id IS NULL",
    "missing_body": "NOT has_body",
    "unknown_answer": "answer_id IS NOT NULL AND answer_found IS NULL",
    "unknown_parent": "parent_id <> '0' AND parent_found IS NULL",
    "before_answer": "published_at < answer_published",
}


def feed_coverage(
    runs: DataFrame, answers: DataFrame, question_pages: DataFrame
) -> DataFrame:
    """Compare each run's collected ``answers`` with the count declared on its question page."""
    headers = cards.with_question_header(question_pages)
    declared_counts = headers.groupBy("run_id").agg(cards.latest_declared_count())
    collected_counts = answers.groupBy("run_id").agg(
        F.count("*").alias("collected"),
        F.count_distinct("answer_id").alias("distinct_answers"),
    )
    return (
        runs.select("run_id")
        .join(declared_counts, "run_id", "left")
        .join(collected_counts, "run_id", "left")
        .fillna(0, ["collected", "distinct_answers"])
        .selectExpr(
            "*", f"{_missing_count_sql('declared', 'distinct_answers')} AS shortfall"
        )
        .selectExpr("*", "shortfall = 0 AS is_complete")
    )


def listing_coverage(question_pages: DataFrame) -> DataFrame:
    """Compare the cards on all of a question's captured pages with its declared answer count."""
    with_headers = cards.with_question_header(question_pages)
    parsed = cards.listing_pages(with_headers, ["answer_id"], with_html=False)
    listings = stage(
        deduplicate_captures(
            parsed.selectExpr(
                "subject_id AS question_id",
                "capture_id",
                "fetched_at",
                "declared",
                "size(cards) AS cards",
                "filter(cards, card -> size(card.missing_fields) = 0).answer_id AS answer_ids",
            )
        )
    )
    totals = listings.groupBy("question_id").agg(
        F.count("*").alias("capture_count"),
        F.sum("cards").alias("cards"),
        F.sum(F.size("answer_ids")).alias("complete_cards"),
        cards.latest_declared_count(),
    )
    answers = listings.selectExpr("question_id", "explode(answer_ids)").distinct()
    answer_counts = answers.groupBy("question_id").agg(
        F.count("*").alias("distinct_answers")
    )
    return (
        totals.join(answer_counts, "question_id", "left")
        .fillna(0, ["distinct_answers"])
        .selectExpr(
            "* EXCEPT (declared)",
            "declared",
            f"{_missing_count_sql('declared', 'distinct_answers')} AS shortfall",
        )
    )


def audit_comment_coverage(answers: DataFrame, comments: DataFrame) -> DataFrame:
    """Compare each answer's current comments and replies with the counts the site declared."""
    comment_counts = (
        comments.where("answer_id IS NOT NULL")
        .groupBy("answer_id")
        .agg(
            F.expr(f"count_if({IS_ROOT}) AS roots"),
            F.expr(f"count_if(NOT {IS_ROOT}) AS replies"),
            F.expr(f"sum(IF({IS_ROOT}, child_comment_count, 0)) AS declared_replies"),
        )
    )
    return (
        answers.selectExpr("answer_id", "comment_count AS declared")
        .join(comment_counts, "answer_id", "full")
        .fillna(0, ["roots", "replies", "declared_replies"])
        .selectExpr(
            "*",
            f"{_missing_count_sql('declared', 'roots + replies')} AS shortfall",
            f"{_missing_count_sql('declared_replies', 'replies')} AS reply_shortfall",
        )
    )


def find_integrity_violations(
    answer_records: DataFrame, comment_records: DataFrame
) -> DataFrame:
    """Return one row per stored record and violated rule."""
    answers = answer_records.groupBy("answer_id").agg(
        F.min("published_at").alias("answer_published"),
        F.lit(True).alias("answer_found"),
    )
    parents = comment_records.selectExpr(
        "comment_id AS parent_id", "true AS parent_found"
    )
    comments = comment_records.selectExpr(
        "*", "coalesce(body_raw, '') <> '' AS has_body"
    )
    comments = skew_join(
        comments, answers, ["answer_id"], "left", salt_by=["record_id"]
    )
    comments = skew_join(
        comments, parents.distinct(), ["parent_id"], "left", salt_by=["record_id"]
    )
    return _find_rule_violations(answer_records, "answer", _ANSWER_RULES).unionByName(
        _find_rule_violations(comments, "comment", _COMMENT_RULES)
    )


def _find_rule_violations(
    records: DataFrame, source: str, rules: dict[str, str]
) -> DataFrame:
    checks_sql = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in rules.items()
    )
    return records.selectExpr(
        f"'{source}' AS source",
        "record_id",
        f"explode(array_compact(array({checks_sql}))) AS rule",
        "collection",
    )


def _missing_count_sql(expected: str, actual: str) -> str:
    """Return SQL for the missing count, floored at zero and null when ``expected`` is null."""
    return f"{expected} - least({expected}, {actual})"
