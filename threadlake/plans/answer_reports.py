"""Answer reports: edit history, vote metrics, question summaries and author profiles."""

from pyspark.sql import DataFrame, SparkSession

from threadlake.operators import answers
from threadlake.plans.current import CURRENT_ANSWERS_SQL, read_current_answers
from threadlake.sources import versions
from threadlake.sources.scratch import resolve_output_folder, staging_scope
from threadlake.sources.tables import read_table


def answer_edit_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the history of each answer's body, with a validity interval per version (SCD Type 2).

    A new version starts whenever the body differs from the previous snapshot, even if it reverts
    to earlier text. The latest version's ``valid_to`` is null.
    """
    with staging_scope(spark):
        history = answers.build_edit_history(
            read_table(spark, folder, "answer_records")
        )
        return versions.publish_and_read(
            history, resolve_output_folder(spark, output, "edit-history")
        )


def vote_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each answer's upvote growth rate between consecutive snapshot dates.

    Uses the latest snapshot per day. Gains may be negative, and missing dates are not
    filled in.
    """
    return answers.vote_growth(read_table(spark, folder, "answer_records"))


def card_feed_reconciliation(
    spark: SparkSession, folder: str, max_days: int = 7
) -> DataFrame:
    """Reconcile card upvote counts against the exact feed count stored nearest in time.

    The ``verdict`` is ``equal``, ``rounded`` if the card differs only in precision, ``differs``,
    or ``unmatched`` if there is no feed record within ``max_days``.
    """
    cards = read_table(spark, folder, "card_records")
    return answers.reconcile_votes(
        cards, read_table(spark, folder, "answer_records"), max_days
    )


def question_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate answers, authors, upvotes and the top answer's upvote share per question.

    Uses the latest snapshot of each answer. The author count excludes anonymous authors, and the
    median is exact.
    """
    return answers.summarize_questions(read_table(spark, folder, "answer_records"))


def author_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each author across all questions: latest name, answer count, upvotes and h-index.

    The h-index is the largest h such that h of the author's answers have at least h upvotes. Names
    come from all snapshots, so ``name_count`` reflects name changes.
    """
    return answers.profile_authors(read_table(spark, folder, "answer_records"))


def top_answers_per_question(
    spark: SparkSession, folder: str, places: int = 10
) -> DataFrame:
    """Return each question's top answers by upvotes, typically used to seed comment crawls.

    Uses the latest snapshot of each answer. Ties are broken by earliest publication, then lowest id.
    """
    output_columns = (
        "answer_id",
        "author_name",
        "agree_count",
        "comment_count",
        "published_at",
    )
    top_answers = answers.select_top_answers(
        read_current_answers(spark, folder, "question_id", *output_columns), places
    )
    return top_answers.select("question_id", "place", *output_columns)


def review_sample(
    spark: SparkSession, folder: str, size: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of answers for manual review, stratified by question.

    Sampling is uniform within each question, and the question's sample weights sum to its
    ``population``.
    """
    population = read_current_answers(
        spark, folder, "question_id", "body", "agree_count"
    )
    return answers.sample_answers(population, size, seed)


def approx_vote_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of answer upvotes per publication month.

    Each estimate is an upvote count observed among that month's answers.
    """
    return answers.estimate_vote_quantiles(
        read_current_answers(spark, folder, "published_at", "agree_count")
    )


def region_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Count authors by region for each question, keyword or topic.

    The region is parsed from the card's timestamp text. Each named author counts once per subject.
    """
    return answers.count_authors_by_region(read_table(spark, folder, "card_records"))


ANSWER_EDIT_HISTORY_SQL = """
    WITH marked AS (
        SELECT *, body IS DISTINCT FROM lag(body) OVER by_time AS changed
        FROM answer_records WHERE answer_id IS NOT NULL AND body IS NOT NULL
        WINDOW by_time AS (PARTITION BY answer_id ORDER BY stored_at, record_id)
    ), numbered AS (
        SELECT *, (count_if(changed) OVER by_time)::INT AS version_no FROM marked
        WINDOW by_time AS (PARTITION BY answer_id ORDER BY stored_at, record_id)
    )
    SELECT answer_id, version_no, body, min(stored_at) AS valid_from,
           lead(min(stored_at)) OVER by_version AS valid_to, count(*) AS snapshots,
           length(body) - lag(length(body)) OVER by_version AS length_change
    FROM numbered GROUP BY answer_id, version_no, body
    WINDOW by_version AS (PARTITION BY answer_id ORDER BY version_no)
"""

VOTE_GROWTH_SQL = """
    WITH daily AS (
        SELECT answer_id, stored_at::DATE AS seen_on,
               last(agree_count ORDER BY stored_at, record_id) AS agree_count
        FROM answer_records WHERE answer_id IS NOT NULL AND agree_count IS NOT NULL GROUP BY ALL
    ), steps AS (
        SELECT answer_id, seen_on, lag(seen_on) OVER by_day AS previous_on, agree_count,
               agree_count - lag(agree_count) OVER by_day AS gain
        FROM daily WINDOW by_day AS (PARTITION BY answer_id ORDER BY seen_on)
    )
    SELECT *, gain / (seen_on - previous_on) AS gain_per_day FROM steps WHERE gain IS NOT NULL
"""

QUESTION_SUMMARY_SQL = f"""
    SELECT question_id,
           last(title ORDER BY stored_at, record_id) FILTER (title IS NOT NULL) AS title,
           count(*) AS answers, count(DISTINCT nullif(author_id, '0')) AS authors,
           coalesce(sum(agree_count), 0)::BIGINT AS upvotes, median(agree_count) AS median_upvotes,
           max(agree_count) / nullif(sum(agree_count), 0) AS top_share,
           min(published_at) AS first_published, max(published_at) AS last_published
    FROM ({CURRENT_ANSWERS_SQL}) WHERE question_id IS NOT NULL GROUP BY question_id
"""

AUTHOR_PROFILES_SQL = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY agree_count DESC) AS place
        FROM ({CURRENT_ANSWERS_SQL}) WHERE author_id <> '0'
    ), named AS (
        SELECT author_id, last(author_name ORDER BY stored_at, record_id) AS latest_name,
               count(DISTINCT author_name) AS used
        FROM answer_records WHERE author_name IS NOT NULL GROUP BY author_id
    )
    SELECT author_id, latest_name AS author_name, coalesce(used, 0) AS name_count,
           count(*) AS answers, count(DISTINCT question_id) AS questions,
           coalesce(sum(agree_count), 0)::BIGINT AS upvotes,
           coalesce(sum(thanks_count), 0)::BIGINT AS thanks,
           count(*) FILTER (agree_count >= place) AS h_index, max(published_at) AS last_published
    FROM ranked LEFT JOIN named USING (author_id) GROUP BY ALL
"""

TOP_ANSWERS_PER_QUESTION_SQL = f"""
    SELECT question_id, (row_number() OVER best)::INT AS place, answer_id, author_name,
           agree_count, comment_count, published_at
    FROM ({CURRENT_ANSWERS_SQL}) WHERE question_id IS NOT NULL AND agree_count IS NOT NULL
    WINDOW best AS (
        PARTITION BY question_id ORDER BY agree_count DESC, published_at NULLS LAST, answer_id)
    QUALIFY place <= 10
"""

REGION_BREAKDOWN_SQL = """
    WITH located AS (
        SELECT *, trim(regexp_extract(edited_text, '(?s)IP 属地(.*)', 1), ' ') AS region
        FROM card_records WHERE NOT ends_with(author_url, '/people/')
    ), writers AS (
        SELECT kind, subject_id, author_url, last(region ORDER BY stored_at, record_id) AS region
        FROM located WHERE region <> '' GROUP BY ALL
    )
    SELECT kind, subject_id, region, count(*) AS authors,
           count(*) / sum(count(*)) OVER (PARTITION BY kind, subject_id) AS share
    FROM writers GROUP BY kind, subject_id, region
"""
