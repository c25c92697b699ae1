"""Keyword analysis and question discovery through the question link graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.functions.times import month_start
from threadlake.operators import graphs, keywords, overlap
from threadlake.operators.answers import extract_answer_links
from threadlake.operators.cards import extract_question_seeds
from threadlake.operators.records import union_records
from threadlake.operators.skew import skew_join
from threadlake.plans.current import (
    CURRENT_ANSWERS_SQL,
    CURRENT_COMMENTS_SQL,
    read_current_answers,
    read_current_comments,
)
from threadlake.sources.scratch import stage
from threadlake.sources.tables import read_captures, read_for_parsing, read_table


def search_stored_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Run each saved search against the stored cards within its lookback window.

    A card matches if its body contains the literal keyword and it was last edited in the 7 or 30
    days up to the search's ``as_of``. Cards with only a relative timestamp never match.
    """
    cards = read_for_parsing(spark, folder, "card_records")
    return keywords.run_saved_searches(
        cards, read_table(spark, folder, "search_keywords")
    )


def keyword_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count the answers that mention each watched keyword, by month.

    Returns one row per keyword and publication month, even with zero mentions. ``share`` is the
    fraction of all answers published that month.
    """
    answers = (
        read_current_answers(spark, folder, "published_at", "agree_count", "body")
        .where("published_at IS NOT NULL")
        .withColumn("month_start", month_start("published_at"))
    )
    watched_keywords = keywords.get_watched_keywords(
        read_table(spark, folder, "search_keywords")
    )
    return keywords.count_monthly_mentions(answers, watched_keywords)


def keyword_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the result overlap between search keywords to identify redundant ones.

    Returns one row per keyword pair with a shared result; ``jaccard`` is the Jaccard similarity
    of their result sets.
    """
    cards = read_table(spark, folder, "card_records")
    search_results = cards.where("kind = 'search' AND answer_url IS NOT NULL")
    return overlap.compute_result_overlap(
        search_results.selectExpr("subject_id AS keyword", "answer_url")
    )


def author_mentions(spark: SparkSession, folder: str, min_length: int = 2) -> DataFrame:
    """Count mentions of answer authors in other users' answers and comments.

    Every author name of at least ``min_length`` characters from any answer snapshot is matched as
    a literal substring against current answers and comments, excluding those posted under that
    name. Returns one row per mentioned name, with the counts of matching answers and comments.
    """
    author_names = read_table(spark, folder, "answer_records").selectExpr(
        "author_name AS keyword"
    )
    author_names = stage(
        keywords.get_watched_keywords(
            author_names.where(F.length("keyword") >= min_length)
        )
    )
    posts = union_records(
        answer=read_current_answers(spark, folder, "author_name", "body"),
        comment=read_current_comments(spark, folder, "author_name", "body_raw"),
    ).selectExpr("source", "author_name", "coalesce(body, body_raw) AS text")
    return keywords.count_mentions(posts, author_names).withColumnRenamed(
        "keyword", "author_name"
    )


def snowball_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Discover questions by following answer links from the seed questions of a keyword search.

    ``hops`` is the shortest path length from a seed, and ``has_feed`` flags crawled questions.
    """
    seed_nodes = extract_question_seeds(read_table(spark, folder, "card_records")).toDF(
        "node"
    )
    crawled_questions = _read_crawled_questions(spark, folder).withColumn(
        "crawled", F.lit(True)
    )
    return (
        graphs.shortest_path_lengths(seed_nodes, _read_question_links(spark, folder))
        .join(crawled_questions, "node", "left")
        .selectExpr("node AS question_id", "hops", "crawled IS NOT NULL AS has_feed")
    )


def linked_question_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the question link graph, labeled by their smallest id.

    Links in answers are treated as undirected edges. A crawled question without links forms a
    singleton cluster.
    """
    component_labels = graphs.connected_components(_read_question_links(spark, folder))
    non_root_counts = component_labels.groupBy("leader").count()
    cluster_members = (
        _read_crawled_questions(spark, folder)
        .union(non_root_counts.select("leader"))
        .selectExpr("node", "node AS leader")
        .unionByName(component_labels)
        .groupBy("node")
        .agg(F.min("leader").alias("leader"))
    )
    return skew_join(
        cluster_members, non_root_counts, ["leader"], "left", salt_by=["node"]
    ).selectExpr(
        "node AS question_id",
        "leader AS cluster_id",
        "coalesce(count, 0) + 1 AS cluster_size",
    )


def _read_question_links(spark: SparkSession, folder: str) -> DataFrame:
    links = extract_answer_links(read_captures(spark, folder)).where(
        "to_question_id IS NOT NULL"
    )
    return links.selectExpr("question_id AS source", "to_question_id AS target")


def _read_crawled_questions(spark: SparkSession, folder: str) -> DataFrame:
    feed_captures = read_table(spark, folder, "captures").where("kind = 'feed'")
    return feed_captures.selectExpr("subject_id AS node").distinct()


SEARCH_STORED_CARDS_SQL = r"""
    WITH dated AS (
        SELECT *, try_strptime(regexp_extract(edited_text, '\d{4}-\d\d-\d\d( \d\d:\d\d)?'),
                               ['%Y-%m-%d %H:%M', '%Y-%m-%d']) AS edited_at
        FROM card_records
    )
    SELECT search_id, record_id, keyword, answer_id, edited_at
    FROM dated JOIN search_keywords ON keyword <> '' AND contains(body, keyword)
    WHERE edited_at <= as_of AND (answers_only AND is_article) IS NOT TRUE
      AND edited_at > as_of - to_days(MAP {'a_week': 7, 'a_month': 30}[time_interval])
"""

KEYWORD_MONTHLY_TREND_SQL = f"""
    WITH tested AS (
        SELECT date_trunc('month', published_at)::DATE AS month_start, body, agree_count,
               unnest((SELECT list(DISTINCT keyword) FROM search_keywords)) AS keyword
        FROM ({CURRENT_ANSWERS_SQL}) WHERE published_at IS NOT NULL
    )
    SELECT keyword, month_start, count(*) FILTER (contains(body, keyword)) AS mentions,
           coalesce(sum(agree_count) FILTER (contains(body, keyword)), 0)::BIGINT AS upvotes,
           mentions / count(*) AS share
    FROM tested WHERE keyword <> '' GROUP BY keyword, month_start
"""

KEYWORD_OVERLAP_SQL = """
    WITH results AS (
        SELECT subject_id, answer_url, count(*) OVER (PARTITION BY subject_id) AS total
        FROM card_records WHERE kind = 'search' AND answer_url IS NOT NULL
        GROUP BY subject_id, answer_url
    )
    SELECT a.subject_id AS keyword_a, b.subject_id AS keyword_b, a.total AS results_a,
           b.total AS results_b, count(*) AS shared,
           count(*) / (a.total + b.total - count(*)) AS jaccard
    FROM results a JOIN results b ON a.answer_url = b.answer_url AND a.subject_id < b.subject_id
    GROUP BY a.subject_id, b.subject_id, a.total, b.total
"""

AUTHOR_MENTIONS_SQL = f"""
    WITH names AS (
        SELECT DISTINCT author_name FROM answer_records WHERE length(author_name) >= 2
    ), posts AS (
        SELECT true AS is_answer, author_name AS writer, body AS text FROM ({CURRENT_ANSWERS_SQL})
        UNION ALL SELECT false, author_name, body_raw FROM ({CURRENT_COMMENTS_SQL})
    )
    SELECT author_name, count(*) FILTER (is_answer) AS in_answers,
           count(*) FILTER (NOT is_answer) AS in_comments
    FROM names JOIN posts ON contains(text, author_name) AND writer IS DISTINCT FROM author_name
    GROUP BY author_name
"""
