"""Steps for harvests seeded from a list of questions or answers rather than from crawl runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.concurrency import run_concurrently
from threadlake.operators import harvests
from threadlake.operators.harvests import HarvestResult
from threadlake.operators.pages import COMMENT_KINDS
from threadlake.operators.skew import skew_join
from threadlake.operators.urls import with_first_url
from threadlake.sources import export_files, versions
from threadlake.sources.harvest_outputs import RecordStore
from threadlake.sources.scratch import stage, staging_scope
from threadlake.sources.tables import read_captures, read_for_parsing, read_table


def store_harvest(harvest: HarvestResult, store: RecordStore, output: str) -> DataFrame:
    """Append records and rejects to ``output``; return all records with an ``is_new`` flag."""
    spark = harvest.records.sparkSession
    new_ids, _ = run_concurrently(
        spark,
        lambda: store.append(harvest.records, store.path_in(output)),
        lambda: harvest.rejects.write.mode("append").parquet(f"{output}/quarantine"),
    )
    stored = store.read(spark, store.path_in(output))
    return stored.withColumn(
        "is_new", F.col("record_id").between(new_ids.start, new_ids.stop - 1)
    )


def read_exported_cards(
    spark: SparkSession, folder: str, kind: str, exports_path: str | None, output: str
) -> DataFrame:
    """Read cards of one kind from ``exports_path``, or from the ``export_files`` table if None.

    Records with an unknown header or wrong column count are written to ``<output>/unread_exports``.
    """
    if exports_path is None:
        raw_exports = read_for_parsing(spark, folder, "export_files").where(
            F.col("kind") == kind
        )
        records = export_files.split_records(raw_exports)
    else:
        records = export_files.read_export_folder(spark, exports_path, kind)
    versions.publish(
        export_files.get_rejected_records(records), f"{output}/unread_exports"
    )
    cards = export_files.parse_typed_records(
        records.where(export_files.KNOWN_LAYOUT_SQL)
    )
    return cards.where(F.col("kind") == kind)


def collect_answers(
    folder: str, questions: DataFrame, store: RecordStore, output: str, **options
) -> DataFrame:
    """Store all answers from the latest feed of each distinct ``question_id``."""
    spark = questions.sparkSession
    templates = read_table(spark, folder, "url_templates")
    with staging_scope(spark) as workspace:
        subjects = questions.selectExpr("question_id AS subject_id")
        requests = _request_latest_lists(folder, "feed", subjects, output)
        captures = read_captures(spark, folder, "feed", runs=requests)
        harvest = harvests.harvest_feeds(
            captures, requests, templates, workspace, **options
        )
        return store_harvest(harvest, store, output)


def collect_comments(
    folder: str, answers: DataFrame, store: RecordStore, output: str, **options
) -> DataFrame:
    """Store the comments from each answer's latest crawl in every ``collection`` that lists it."""
    spark = answers.sparkSession
    templates = read_table(spark, folder, "url_templates")
    with staging_scope(spark) as workspace:
        answers = workspace.stage(answers.distinct())
        subjects = answers.selectExpr("answer_id AS subject_id").distinct()
        requests = _request_latest_lists(folder, "root_comment", subjects, output)
        captures = read_captures(spark, folder, *COMMENT_KINDS, runs=requests)
        harvest = harvests.harvest_comments(
            captures, requests, templates, workspace, **options
        )
        comments = harvest.records.drop("collection")
        routed_comments = skew_join(
            comments, answers, ["answer_id"], salt_by=["capture_id"]
        )
        return store_harvest(
            HarvestResult(routed_comments, harvest.rejects), store, output
        )


def group_answers_by_topic(cards: DataFrame, topic_col: str) -> DataFrame:
    """Map each answer in the topic cards to its topic id and that topic's comment collection."""
    return cards.where("answer_id IS NOT NULL").selectExpr(
        "answer_id",
        f"{topic_col} AS topic_id",
        f"'comments_of_topic_' || {topic_col} AS collection",
    )


def _request_latest_lists(
    folder: str, kind: str, subjects: DataFrame, output: str
) -> DataFrame:
    """Build a request for each subject's latest run; publish fetch URLs for subjects with none."""
    spark = subjects.sparkSession
    captures = read_table(spark, folder, "captures").where(F.col("kind") == kind)
    latest_runs = stage(harvests.with_latest_run_id(subjects, captures))
    missing = latest_runs.where("run_id IS NULL").drop("run_id")
    templates = read_table(spark, folder, "url_templates")
    to_fetch = with_first_url(missing, templates, kind, id="subject_id")
    versions.publish(to_fetch, f"{output}/to_fetch/{kind}")
    return latest_runs.where("run_id IS NOT NULL").selectExpr(
        "*", "CAST(NULL AS STRING) AS collection"
    )
