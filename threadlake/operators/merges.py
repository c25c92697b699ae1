"""Upsert newly captured answers and comments into the stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.operators import cursors
from threadlake.operators.cards import READ_MORE
from threadlake.operators.pages import ANSWER_FIELDS, get_complete_items
from threadlake.operators.records import (
    METADATA_COLUMNS,
    get_latest_records,
    union_records,
)
from threadlake.operators.skew import skew_join
from threadlake.operators.threads import IS_ROOT

ANSWER_COLUMNS = ("question_id", *ANSWER_FIELDS)
ROOT_VALUE_COLUMNS = ("author_name", "body_raw", "like_count")

# The version of an answer that sorts last by these columns takes precedence.
_PRECEDENCE_COLUMNS = ("seen_at", "from_capture", "source_id", "pos")
_ROOT_KEY = ["answer_id", "comment_id"]


def build_answer_table(records: DataFrame) -> DataFrame:
    """Return the latest record for each answer, in the target schema of ``merge_answers``."""
    versions = records.where("answer_id IS NOT NULL").selectExpr(
        *ANSWER_COLUMNS,
        "stored_at AS seen_at",
        "false AS from_capture",
        "record_id AS source_id",
        "0 AS pos",
    )
    return get_latest_records(versions, ["answer_id"], _PRECEDENCE_COLUMNS).withColumn(
        "outcome", F.lit("kept")
    )


def merge_answers(table: DataFrame, captured_answers: DataFrame) -> DataFrame:
    """Upsert captured feed answers into the table, keeping the latest version of each answer.

    Rows carry their lineage, so duplicate or stale captures have no effect. ``outcome`` is
    ``kept`` while a stored record is the latest, ``updated`` once a capture supersedes it, and
    ``inserted`` for an answer with no stored record.
    """
    new_versions = captured_answers.selectExpr(
        *ANSWER_COLUMNS,
        "fetched_at AS seen_at",
        "true AS from_capture",
        "capture_id AS source_id",
        "pos",
        "'inserted' AS outcome",
    )
    latest_version = F.max_by(
        F.struct(*ANSWER_COLUMNS, *_PRECEDENCE_COLUMNS), F.struct(*_PRECEDENCE_COLUMNS)
    )
    outcome_sql = (
        "IF(NOT winner.from_capture, 'kept', IF(was_stored, 'updated', 'inserted'))"
    )
    return (
        table.unionByName(new_versions)
        .groupBy("answer_id")
        .agg(
            latest_version.alias("winner"),
            F.expr("bool_or(outcome <> 'inserted') AS was_stored"),
        )
        .selectExpr("winner.*", f"{outcome_sql} AS outcome")
    )


def build_root_comment_table(records: DataFrame) -> DataFrame:
    """Return one row per stored root comment, in the target schema of ``merge_root_comments``."""
    keyed_records = records.dropna(subset=_ROOT_KEY)
    latest = get_latest_records(
        keyed_records.select(
            *_ROOT_KEY, "parent_id", *ROOT_VALUE_COLUMNS, *METADATA_COLUMNS
        ),
        _ROOT_KEY,
    )
    return latest.where(IS_ROOT).selectExpr(
        *_ROOT_KEY, *ROOT_VALUE_COLUMNS, "'kept' AS outcome"
    )


def get_latest_finished_pages(reachable_pages: DataFrame) -> DataFrame:
    """Return the pages of each subject's latest run that paginated to the end of the list."""
    last_pages = reachable_pages.where("is_end")
    latest_runs = last_pages.groupBy("kind", "subject_id").agg(
        F.max("run_id").alias("run_id")
    )
    return skew_join(
        reachable_pages, latest_runs, cursors.LIST_KEY, "semi", salt_by=["capture_id"]
    )


def merge_root_comments(table: DataFrame, source_pages: DataFrame) -> DataFrame:
    """Merge the numbered pages of fully paginated comment lists into the root comment table.

    A missing comment is only marked ``removed`` if its answer's list has no invalid items, because
    an invalid item could be that comment. It stays ``removed`` until it is captured again.
    """
    source_pages = source_pages.selectExpr(
        "subject_id AS answer_id", "page_no", "items"
    )
    source_comments = get_latest_records(
        get_complete_items(source_pages), _ROOT_KEY, ["-page_no", "-pos"]
    )
    list_validity = source_pages.groupBy("answer_id").agg(
        F.expr("bool_and(forall(items.item_json, json -> json IS NULL)) AS intact")
    )
    values = F.struct(*ROOT_VALUE_COLUMNS)
    joined = table.select(*_ROOT_KEY, values.alias("old"), "outcome").join(
        source_comments.select(*_ROOT_KEY, values.alias("fresh")), _ROOT_KEY, "full"
    )
    outcome_sql = """
        CASE WHEN old IS NULL THEN 'inserted'
             WHEN fresh IS NOT NULL THEN 'updated'
             WHEN intact OR outcome = 'removed' THEN 'removed'
             ELSE 'kept' END AS outcome"""
    return (
        skew_join(joined, list_validity, ["answer_id"], "left", salt_by=["comment_id"])
        .selectExpr(*_ROOT_KEY, "coalesce(fresh, old) AS winner", outcome_sql)
        .select(*_ROOT_KEY, "winner.*", "outcome")
    )


def reroute_answers(records: DataFrame) -> DataFrame:
    """Reassign each answer in a default-named ``..._API`` collection to ``<question_id>_API``."""
    can_reroute_sql = "endswith(collection, '_API') AND question_id <> ''"
    target_collection_sql = f"IF({can_reroute_sql}, question_id || '_API', collection)"
    return records.withColumns(
        {
            "old_collection": F.col("collection"),
            "collection": F.expr(target_collection_sql),
            "moved": F.expr(f"collection <> {target_collection_sql}"),
        }
    )


def consolidate_posts(cards: DataFrame, answers: DataFrame) -> DataFrame:
    """Merge card and feed records into one row per answer or article, in a single aggregation."""
    combined = union_records(card=cards, feed=answers).selectExpr(
        "* EXCEPT (is_article)",
        "is_article IS TRUE AS is_article",
        "IF(is_article IS TRUE, answer_url, answer_id) AS post_id",
        "struct(stored_at, source = 'feed', record_id) AS recency",
        f"source = 'card' AND contains(body, '{READ_MORE}') AS is_cut",
    )
    latest_non_null_aggs = (
        f"max_by({name}, IF({name} IS NULL, NULL, recency)) AS {name}"
        for name in ("question_id", "title", "author_id", "author_url", "author_name")
    )
    body_agg = """
        max_by(struct(body, source AS body_source, record_id AS body_record_id, is_cut),
               IF(body IS NULL, NULL, struct(NOT is_cut, recency))) AS text"""
    subject_aggs = (
        f"sort_array(collect_set(IF(kind = '{kind}', subject_id, NULL))) AS {name}"
        for kind, name in (("search", "keywords"), ("topic", "topics"))
    )
    grouped_posts = combined.where("post_id IS NOT NULL").groupBy(
        "is_article", "post_id"
    )
    return grouped_posts.agg(
        *map(F.expr, (*latest_non_null_aggs, body_agg, *subject_aggs))
    ).selectExpr("* EXCEPT (text, keywords, topics)", "text.*", "keywords", "topics")
