"""Study pipelines that chain several harvests, each consuming the previous step's output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.operators import cards
from threadlake.operators.merges import ANSWER_COLUMNS
from threadlake.operators.records import get_latest_records
from threadlake.operators.skew import skew_join
from threadlake.plans import harvest, maintenance, seeded
from threadlake.plans.exchange import MONTHLY_COLUMNS
from threadlake.settings import SITE_TIME_ZONE
from threadlake.sources import collections, csv_exports, versions
from threadlake.sources import harvest_outputs as stores
from threadlake.sources.scratch import resolve_output_folder, stage
from threadlake.sources.tables import read_table


def search_to_monthly_export(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    period: str = "2023-02-",
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Store search results, enrich them with action counts, and export one month, deduplicated.

    Cards are written to ``<output>/card_records.parquet`` and enriched into ``<output>/counted``.
    The collections in ``names`` (all by default) are then exported to ``<output>/monthly``.
    Rerunning with the same output produces the same exports.
    """
    output = resolve_output_folder(spark, output, "monthly-study")
    harvest.harvest_search_results(spark, folder, output, "table")
    maintenance.enrich_action_counts(spark, output, f"{output}/counted")
    schema = cards.with_action_counts(read_table(spark, output, "card_records")).schema
    enriched_path = versions.latest_path(spark, f"{output}/counted")
    enriched = collections.read_collections(spark, enriched_path, schema, names)
    columns = *MONTHLY_COLUMNS, "agree_count", "comment_count"
    monthly_cards = cards.filter_period(enriched, period).select(*columns)
    return csv_exports.export_period(monthly_cards, f"{output}/monthly", period)


def harvest_keyword_study(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    time_zone: str = SITE_TIME_ZONE,
    gbk: bool = False,
) -> DataFrame:
    """Export search results, then store all answers to the matched questions and their comments.

    Exports are written to ``<output>/searches``. Answers and comments are written to the
    ``answer_records`` and ``comment_records`` tables in ``output``, one collection per question.
    Returns one row per answer (its first occurrence in the feed) with the ``keywords`` that matched
    its question, an ``in_search`` flag for whether the answer itself was a search result, and
    counts of its stored ``root_comments`` and ``replies``.
    """
    output = resolve_output_folder(spark, output, "keyword-study")
    join_keys = ["question_id", "answer_id"]
    exported = harvest.harvest_search_results(
        spark, folder, f"{output}/searches", "csv"
    )
    search_hits = stage(
        exported.where("question_id IS NOT NULL")
        .select(*join_keys, "keyword")
        .distinct()
    )
    keywords = F.sort_array(F.collect_set("keyword")).alias("keywords")
    questions = search_hits.groupBy("question_id").agg(keywords)

    new_answers = seeded.collect_answers(
        folder, questions, stores.SEARCHED_ANSWERS, output, time_zone=time_zone, gbk=gbk
    ).where("is_new")
    collection_expr = "'comments_of_question_' || question_id"
    seed_answers = new_answers.selectExpr(
        *join_keys, f"{collection_expr} AS collection"
    )
    comments = seeded.collect_comments(
        folder,
        seed_answers,
        stores.QUESTION_THREADS,
        output,
        time_zone=time_zone,
        replies=True,
    ).where("is_new")

    comment_counts = comments.groupBy(*join_keys).agg(
        F.expr("count_if(NOT is_reply) AS root_comments"),
        F.expr("count_if(is_reply) AS replies"),
    )
    answers = (
        get_latest_records(
            new_answers.select(*ANSWER_COLUMNS, "page_no", "pos"),
            join_keys,
            ["-page_no", "-pos"],
        )
        .join(search_hits.groupBy(*join_keys).count(), join_keys, "left")
        .join(comment_counts, join_keys, "left")
    )
    answer_counts = new_answers.groupBy("question_id").count()
    enriched = skew_join(
        answers,
        questions,
        ["question_id"],
        salt_by=["answer_id"],
        key_counts=answer_counts,
    )
    return enriched.selectExpr(
        *join_keys,
        "keywords",
        "count IS NOT NULL AS in_search",
        *(name for name in ANSWER_COLUMNS if name not in join_keys),
        f"{collection_expr} AS comment_collection",
        "coalesce(root_comments, 0) AS root_comments",
        "coalesce(replies, 0) AS replies",
    )


def harvest_topic_discussions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    output_format: str = "table",
    time_zone: str = SITE_TIME_ZONE,
    exports: str | None = None,
    answer_ids: Sequence[str] | None = None,
    collection: str = "comments_of_chosen_answers",
) -> DataFrame:
    """Export the topics' hot lists, then store each listed answer's comments and replies by topic.

    The lists are written to ``<output>/topics``. Alternatively, answers can be read from an
    existing ``exports`` folder or passed as ``answer_ids``. With ``answer_ids``, all comments are
    stored in ``collection``.
    """
    store = stores.TOPIC_THREADS.in_format(output_format)
    output = resolve_output_folder(spark, output, "topic-study")
    if answer_ids is not None:
        rows = [(str(answer_id), None, collection) for answer_id in answer_ids]
        schema = "answer_id STRING, topic_id STRING, collection STRING"
        answers = spark.createDataFrame(rows, schema)
    elif exports is not None:
        exported = seeded.read_exported_cards(spark, folder, "topic", exports, output)
        answers = seeded.group_answers_by_topic(exported, "subject_id")
    else:
        exported = harvest.harvest_topic_items(spark, folder, f"{output}/topics", "csv")
        answers = seeded.group_answers_by_topic(exported, "topic_id")
    comments = seeded.collect_comments(
        folder, answers, store, output, time_zone=time_zone, replies=True
    )
    return comments.select(*store.columns)
