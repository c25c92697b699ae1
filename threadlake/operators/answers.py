"""Answer analytics: edit history, votes, question summaries and author profiles.

``records`` are all stored snapshots; ``answers`` are the current ones, one per ``answer_id``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlake.functions import counts, times
from threadlake.functions.links import parse_link_target
from threadlake.functions.markup import html_links
from threadlake.operators.pages import get_complete_items, parse_feed_pages
from threadlake.operators.records import (
    METADATA_COLUMNS,
    current,
    top_n_per_group,
    get_latest_records,
)
from threadlake.operators.sequences import (
    exact_median,
    next_non_null,
    with_window_measures,
    previous_non_null,
    sum_after,
    sum_before,
)
from threadlake.operators.skew import skew_join
from threadlake.sources.scratch import stage

# All anonymous answers share the author id "0".
KNOWN_AUTHOR_FILTER = "author_id <> '0'"


def extract_answer_links(captures: DataFrame) -> DataFrame:
    """Return the distinct links in captured feed answers, with their parsed targets."""
    links = get_complete_items(
        parse_feed_pages(captures, ["answer_id", "body"])
    ).select(
        F.col("subject_id").alias("question_id"),
        "answer_id",
        # Most answers have no links, so avoid serializing their bodies to the Python UDF.
        F.explode(html_links(F.expr("IF(body RLIKE '<[aA]', body, NULL)"))).alias(
            "href"
        ),
    )
    return links.distinct().withColumns(parse_link_target("href"))


def build_edit_history(records: DataFrame) -> DataFrame:
    """Collapse consecutive snapshots with the same body into SCD Type 2 versions.

    Snapshots are sorted and compared using digests in place of bodies. The body is joined back
    only for the first snapshot of each version.
    """
    snapshots = records.dropna(subset=["answer_id", "body"])
    digests = snapshots.selectExpr(
        "answer_id",
        *METADATA_COLUMNS,
        "unhex(sha2(body, 256)) AS digest",
        "length(body) AS size",
    )
    with_previous = with_window_measures(
        stage(digests),
        ["answer_id"],
        METADATA_COLUMNS,
        before=previous_non_null("struct(digest, size)"),
        remaining=sum_after("1"),
    )
    version_starts = with_window_measures(
        with_previous.where("NOT digest <=> before.digest"),
        ["answer_id"],
        METADATA_COLUMNS,
        earlier=sum_before("1"),
        next_start=next_non_null("struct(stored_at, remaining)"),
    )
    return version_starts.join(
        snapshots.select("record_id", "body"), "record_id"
    ).selectExpr(
        "answer_id",
        "CAST(earlier + 1 AS INT) AS version_no",
        "body",
        "stored_at AS valid_from",
        "next_start.stored_at AS valid_to",
        "remaining - coalesce(next_start.remaining, -1) AS snapshots",
        "CAST(size - before.size AS BIGINT) AS length_change",
    )


def vote_growth(records: DataFrame) -> DataFrame:
    """Return each answer's change in upvotes between consecutive snapshot dates."""
    vote_snapshots = records.dropna(subset=["answer_id", "agree_count"]).selectExpr(
        "answer_id",
        "CAST(stored_at AS DATE) AS seen_on",
        "agree_count",
        *METADATA_COLUMNS,
    )
    # Snapshots are deduplicated first, so the window has one row per answer and calendar day.
    daily_window = Window.partitionBy("answer_id").orderBy("seen_on")
    return (
        get_latest_records(vote_snapshots, ["answer_id", "seen_on"])
        .select(
            "answer_id",
            "seen_on",
            F.lag("seen_on").over(daily_window).alias("previous_on"),
            "agree_count",
            (F.col("agree_count") - F.lag("agree_count").over(daily_window)).alias(
                "gain"
            ),
        )
        .where("previous_on IS NOT NULL")
        .selectExpr("*", "gain / datediff(seen_on, previous_on) AS gain_per_day")
    )


def reconcile_votes(
    cards: DataFrame, records: DataFrame, max_days: int = 7
) -> DataFrame:
    """Compare each card's upvotes with the feed record that has the nearest ``stored_at``.

    This as-of join unions cards and feed records into one timeline per answer and checks only the
    previous and next record for each card, which avoids a many-to-many join on ``answer_id``.
    """
    vote_snapshots = records.dropna(subset=["answer_id", "agree_count"])
    feed_votes = get_latest_records(
        vote_snapshots.select("answer_id", "agree_count", *METADATA_COLUMNS),
        ["answer_id", "stored_at"],
    ).selectExpr(
        "answer_id",
        *METADATA_COLUMNS,
        "struct(stored_at, record_id, agree_count) AS feed",
    )
    card_votes = cards.select(
        "answer_id",
        *METADATA_COLUMNS,
        counts.agree_count("action_text").alias("card_count"),
    )
    timeline = with_window_measures(
        card_votes.where("answer_id IS NOT NULL").unionByName(
            feed_votes, allowMissingColumns=True
        ),
        ["answer_id"],
        [*METADATA_COLUMNS, "feed"],
        before=previous_non_null("feed"),
        after=next_non_null("feed"),
    )
    nearest_sql = f"""
        array_max(transform(
            filter(array(before, after),
                   near -> abs(near.stored_at - stored_at) <= make_dt_interval({max_days})),
            near -> struct(-abs(near.stored_at - stored_at), near.record_id AS feed_record_id,
                           near.agree_count AS feed_count))) AS nearest"""
    # The site rounds counts of 10,000 or more down to a multiple of 1,000.
    verdict_sql = """
        CASE WHEN feed_count IS NULL THEN 'unmatched'
             WHEN feed_count = card_count THEN 'equal'
             WHEN feed_count >= 10000 AND feed_count DIV 1000 * 1000 = card_count THEN 'rounded'
             ELSE 'differs' END AS verdict"""
    return (
        timeline.where("card_count IS NOT NULL")
        .selectExpr("record_id", "answer_id", "card_count", nearest_sql)
        .selectExpr(
            "* EXCEPT (nearest)", "nearest.feed_record_id", "nearest.feed_count"
        )
        .selectExpr("*", verdict_sql)
    )


def summarize_questions(records: DataFrame) -> DataFrame:
    """Return each question's title, answer and author counts, and upvote statistics."""
    columns = (
        "question_id",
        "title",
        "author_id",
        "agree_count",
        "published_at",
        *METADATA_COLUMNS,
    )
    answers = stage(
        current(records, "answer_id", *columns).where("question_id IS NOT NULL")
    )
    # Pre-aggregate by author so that skewed questions are aggregated in parallel.
    totals = (
        answers.groupBy("question_id", "author_id")
        .agg(
            F.expr(
                "max(IF(title IS NULL, NULL, struct(stored_at, record_id, title))) AS titled"
            ),
            F.count("*").alias("answers"),
            F.sum("agree_count").alias("upvotes"),
            F.max("agree_count").alias("best"),
            F.min("published_at").alias("first_published"),
            F.max("published_at").alias("last_published"),
        )
        .groupBy("question_id")
        .agg(
            F.expr("max(titled).title AS title"),
            F.sum("answers").alias("answers"),
            F.expr(f"count_if({KNOWN_AUTHOR_FILTER}) AS authors"),
            F.expr("coalesce(sum(upvotes), 0) AS upvotes"),
            F.expr("try_divide(max(best), sum(upvotes)) AS top_share"),
            F.min("first_published").alias("first_published"),
            F.max("last_published").alias("last_published"),
        )
    )
    medians = exact_median(answers, ["question_id"], "agree_count", "median_upvotes")
    return totals.join(medians, "question_id", "left").select(
        "question_id",
        "title",
        "answers",
        "authors",
        "upvotes",
        "median_upvotes",
        "top_share",
        "first_published",
        "last_published",
    )


def profile_authors(records: DataFrame) -> DataFrame:
    """Return each known author's current name, activity counts, upvotes and h-index."""
    columns = (
        "author_id",
        "question_id",
        "agree_count",
        "thanks_count",
        "published_at",
    )
    answers = stage(current(records, "answer_id", *columns).where(KNOWN_AUTHOR_FILTER))
    names = (
        records.where(f"{KNOWN_AUTHOR_FILTER} AND author_name IS NOT NULL")
        .groupBy("author_id", "author_name")
        .agg(F.max(F.struct(*METADATA_COLUMNS)).alias("used"))
        .groupBy("author_id")
        .agg(
            F.max_by("author_name", "used").alias("author_name"),
            F.count("*").alias("name_count"),
        )
    )
    totals = answers.groupBy("author_id").agg(
        F.count("*").alias("answers"),
        F.count_distinct("question_id").alias("questions"),
        F.sum("agree_count").alias("upvotes"),
        F.sum("thanks_count").alias("thanks"),
        F.max("published_at").alias("last_published"),
    )
    vote_histogram = (
        answers.where("agree_count > 0").groupBy("author_id", "agree_count").count()
    )
    h_index = (
        with_window_measures(
            vote_histogram, ["author_id"], ["agree_count"], better=sum_after("count")
        )
        .groupBy("author_id")
        .agg(F.expr("max(least(agree_count, count + better)) AS h_index"))
    )
    return (
        totals.join(names, "author_id", "left")
        .join(h_index, "author_id", "left")
        .fillna(0, ["name_count", "upvotes", "thanks", "h_index"])
        .select(
            "author_id",
            "author_name",
            "name_count",
            "answers",
            "questions",
            "upvotes",
            "thanks",
            "h_index",
            "last_published",
        )
    )


def select_top_answers(answers: DataFrame, n: int = 10) -> DataFrame:
    """Return each question's top ``n`` answers by upvotes with ``place``, oldest first on ties."""
    order_by = [F.desc("agree_count"), F.asc_nulls_last("published_at"), "answer_id"]
    candidates = answers.dropna(subset=["question_id", "agree_count"])
    return top_n_per_group(candidates, ["question_id"], order_by, n)


def sample_answers(answers: DataFrame, size: int = 10, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` answers per question, adding an inverse-probability ``weight``.

    Answers are ordered by a seeded hash of their id, so the sample is independent of row order.
    """
    answers = answers.where("question_id IS NOT NULL")
    sort_key = F.sha2(F.concat(F.lit(f"{seed}:"), "answer_id"), 256)
    populations = answers.groupBy("question_id").agg(F.count("*").alias("population"))
    return (
        top_n_per_group(answers, ["question_id"], [sort_key], size)
        .join(populations, "question_id")
        .selectExpr(
            *answers.columns,
            "population",
            f"population / least(population, {size}) AS weight",
        )
    )


def estimate_vote_quantiles(answers: DataFrame) -> DataFrame:
    """Estimate monthly p50, p90 and p99 upvotes, with a relative rank error of 0.01%."""
    return (
        answers.dropna(subset=["published_at", "agree_count"])
        .groupBy(times.month_start("published_at").alias("month_start"))
        .agg(
            F.count("*").alias("answers"),
            F.percentile_approx("agree_count", [0.5, 0.9, 0.99], 10_000).alias("at"),
        )
        .selectExpr(
            "month_start", "answers", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def count_authors_by_region(cards: DataFrame) -> DataFrame:
    """Count authors per subject and region, using each author's latest region in that subject."""
    subject_keys = ["kind", "subject_id"]
    # Anonymous authors all share a profile URL with no username.
    author_regions = (
        cards.where("NOT endswith(author_url, '/people/')")
        .select(
            *subject_keys,
            "author_url",
            *METADATA_COLUMNS,
            times.extract_region("edited_text").alias("region"),
        )
        .where("region IS NOT NULL")
    )
    region_counts = (
        get_latest_records(author_regions, [*subject_keys, "author_url"])
        .groupBy(*subject_keys, "region")
        .agg(F.count("*").alias("authors"))
    )
    totals = region_counts.groupBy(*subject_keys).agg(F.sum("authors").alias("total"))
    return skew_join(
        region_counts, totals, subject_keys, salt_by=["region"]
    ).selectExpr(*subject_keys, "region", "authors", "authors / total AS share")
