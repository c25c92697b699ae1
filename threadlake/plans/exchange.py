"""Import and export jobs for raw responses, legacy collections, CSV exports and nested JSON."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.concurrency import run_concurrently
from threadlake.operators import threads
from threadlake.operators.cards import filter_period
from threadlake.operators.merges import ANSWER_COLUMNS
from threadlake.operators.records import union_records
from threadlake.operators.urls import with_first_url
from threadlake.plans import seeded
from threadlake.plans.current import (
    CURRENT_ANSWERS_SQL,
    CURRENT_COMMENTS_SQL,
    read_current_answers,
    read_current_comments,
)
from threadlake.sources import (
    csv_exports,
    export_files,
    files,
    legacy,
    responses,
    versions,
)
from threadlake.sources.harvest_outputs import IMPORT_STORES
from threadlake.sources.scratch import resolve_output_folder, staging_scope
from threadlake.sources.tables import read_for_parsing, read_table

MONTHLY_COLUMNS = (
    "collection",
    "is_article",
    "answer_url",
    "question_id",
    "answer_id",
    "author_url",
    "author_name",
    "published_text",
    "edited_text",
    "action_text",
    "body",
)
# Maps each export kind to the crawl kind it seeds.
_SEEDED_KINDS = {"search": "feed", "topic": "root_comment"}


def decode_raw_responses(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Decode raw responses as UTF-8 and publish the text, dropping and counting invalid bytes.

    Responses are deduplicated by ``response_id``. There is no fallback to other encodings.
    """
    raw_responses = read_table(spark, folder, "raw_responses").dropDuplicates(
        ["response_id"]
    )
    decoded = responses.decode_responses(raw_responses)
    return versions.publish_and_read(
        decoded, resolve_output_folder(spark, output, "decoded")
    )


def read_csv_exports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Read existing search and topic exports into one typed table with canonical ids.

    Malformed records that do not match their file's header are written to ``output`` instead.
    """
    records = export_files.split_records(
        read_for_parsing(spark, folder, "export_files")
    )
    versions.publish(
        export_files.get_malformed_records(records),
        resolve_output_folder(spark, output, "misfits"),
    )
    return export_files.parse_typed_records(records)


def seed_crawls_from_large_exports(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    exports: str | None = None,
) -> DataFrame:
    """Build the next crawl's question and answer seeds from search and topic exports of any size.

    Reads the ``search`` and ``topic`` subfolders of ``exports`` (default: ``<folder>/exports``).
    Returns one row per (keyword or topic, seed). A seed is either the question of an answer in the
    search results or an answer listed under a topic. Each row has the number of source ``records``,
    the ``first_record`` among them, and the ``url`` to fetch. Seeds are published as the next
    version of ``<output>/seeds``, and unreadable records go to ``<output>/<kind>/unread_exports``.
    """
    output, exports = (
        resolve_output_folder(spark, output, "seeds"),
        exports or f"{folder}/exports",
    )
    kinds = [kind for kind in _SEEDED_KINDS if files.exists(spark, f"{exports}/{kind}")]
    if not kinds:
        raise FileNotFoundError(
            f"{exports} has none of the folders {list(_SEEDED_KINDS)}"
        )
    templates = read_table(spark, folder, "url_templates")

    def build_seeds(kind: str) -> DataFrame:
        cards = seeded.read_exported_cards(
            spark, folder, kind, f"{exports}/{kind}", f"{output}/{kind}"
        )
        seed_counts = export_files.count_seeds(cards)
        return with_first_url(seed_counts, templates, _SEEDED_KINDS[kind], id="seed_id")

    with staging_scope(spark):
        seed_dfs = run_concurrently(
            spark, *(partial(build_seeds, kind) for kind in kinds)
        )
        return versions.publish_and_read(
            reduce(DataFrame.union, seed_dfs), f"{output}/seeds"
        )


def import_legacy_collections(
    spark: SparkSession, folder: str, output: str | None = None, dump: str | None = None
) -> DataFrame:
    """Import document dumps and CSV files with legacy field names into typed collections.

    Reads the JSON and CSV files under ``dump`` (default: ``<folder>/dump``), which may mix cards,
    feed answers and comments. Records are appended to the matching record table in ``output``
    without deduplication and keep their ``legacy_id``. Unreadable records and those with an unknown
    schema or invalid types go to ``<output>/quarantine``. Returns all imported records, with the
    detected record type in ``source``.
    """
    output = resolve_output_folder(spark, output, "imported")
    with staging_scope(spark) as workspace:
        raw_documents = legacy.read_documents(spark, dump or f"{folder}/dump")
        # Materialize the target for predicate pushdown: Parquet cannot skip row groups by array size.
        target_expr = F.expr("IF(size(reasons) = 0, source, 'quarantine')")
        documents = workspace.stage(
            legacy.parse_typed_documents(raw_documents).withColumn(
                "target", target_expr
            )
        )
        target = F.col("target")
        rejects = documents.where(target == "quarantine")
        rejects = rejects.select("path", "legacy_id", "reasons", "content").write.mode(
            "append"
        )
        append_tasks = (
            partial(
                store.append, documents.where(target == source), store.path_in(output)
            )
            for source, store in IMPORT_STORES.items()
        )
        run_concurrently(
            spark, partial(rejects.parquet, f"{output}/quarantine"), *append_tasks
        )
    records_by_source = {
        source: store.result(spark, output) for source, store in IMPORT_STORES.items()
    }
    return union_records(**records_by_source).select(
        *(
            "source",
            "legacy_id",
            "collection",
            "is_article",
            "title",
            "answer_url",
            "question_id",
        ),
        *(
            "answer_id",
            "comment_id",
            "parent_id",
            "author_id",
            "author_url",
            "author_name",
        ),
        *(
            "published_text",
            "edited_text",
            "action_text",
            "body",
            "body_raw",
            "published_at",
        ),
        *("edited_at", "agree_count", "comment_count", "thanks_count", "like_count"),
        *("dislike_count", "child_comment_count"),
    )


def overwrite_answers_csv(
    spark: SparkSession, folder: str, output: str | None = None, name: str = "answers"
) -> DataFrame:
    """Export the current answers as CSV, overwriting any existing export with the same name.

    Reads the export back and returns one row per answer, with empty strings as null.
    """
    answers = csv_exports.blank_to_null(
        read_current_answers(spark, folder, *ANSWER_COLUMNS)
    )
    path = csv_exports.overwrite_csv(
        answers, resolve_output_folder(spark, output, "exports"), name
    )
    return csv_exports.read_csv(spark, path, answers.schema)


def append_comments_csv(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    name: str = "comments",
    batch: DataFrame | None = None,
) -> DataFrame:
    """Append the stored comments, or ``batch`` if provided, to a CSV export.

    The export is created on first use and keeps its original column order. Reads back and returns
    the full export, with empty strings as null.
    """
    records = read_table(spark, folder, "comment_records") if batch is None else batch
    comments = csv_exports.blank_to_null(records.drop("stored_at"))
    path = csv_exports.append_csv(
        comments, resolve_output_folder(spark, output, "exports"), name
    )
    return csv_exports.read_csv(
        spark, path, comments[csv_exports.read_header(spark, path)].schema
    )


def export_monthly_csv(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    period: str = "2023-02-",
) -> DataFrame:
    """Export each keyword collection's distinct cards that were last edited in ``period``.

    Overwrites existing exports for that period only.
    """
    search_cards = read_table(spark, folder, "card_records").where("kind = 'search'")
    cards = filter_period(search_cards, period).select(*MONTHLY_COLUMNS)
    return csv_exports.export_period(
        cards, resolve_output_folder(spark, output, "exports"), period
    )


def nested_thread_export(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    replies_per_part: int | None = None,
) -> DataFrame:
    """Export each top-level comment as one JSON line with its question and its direct replies.

    Replies are sorted by publication time, nulls last. Replies to replies are excluded. A thread
    too large for one line fails the job; set ``replies_per_part`` to split it across lines.
    """
    output = resolve_output_folder(spark, output, "nested-threads")
    answers = read_current_answers(spark, folder, "question_id", "title")
    columns = (
        "answer_id",
        "parent_id",
        "author_name",
        "published_at",
        "body_raw",
        "like_count",
    )
    comments = read_current_comments(spark, folder, *columns)
    with staging_scope(spark) as workspace, versions.draft(spark, output) as draft_path:
        nested = threads.nest_threads(
            workspace.stage(comments), answers, replies_per_part
        )
        nested.write.json(draft_path)
    return spark.read.json(
        versions.latest_path(spark, output), nested.schema, mode="FAILFAST"
    )


OVERWRITE_ANSWERS_CSV_SQL = f"""
    SELECT nullif(COLUMNS('^(question_id|answer_id|title|author_id|author_name|body)$'), ''),
           published_at, edited_at, agree_count, comment_count, thanks_count
    FROM ({CURRENT_ANSWERS_SQL})
"""

APPEND_COMMENTS_CSV_SQL = """
    SELECT record_id,
           nullif(COLUMNS('^(collection|answer_id|comment_id|parent_id|author_name)$'), ''),
           published_at, nullif(body_raw, '') AS body_raw, like_count, dislike_count,
           child_comment_count
    FROM comment_records
"""

EXPORT_MONTHLY_CSV_SQL = """
    SELECT DISTINCT nullif(collection, '') AS collection, is_article,
           nullif(COLUMNS('^(answer_url|question_id|answer_id|author_url|author_name)$'), ''),
           nullif(published_text, '') AS published_text,
           nullif(COLUMNS('^(edited_text|action_text|body)$'), '')
    FROM card_records WHERE kind = 'search' AND contains(edited_text, '2023-02-')
"""

NESTED_THREAD_EXPORT_SQL = f"""
    WITH comments AS ({CURRENT_COMMENTS_SQL}), nested AS (
        SELECT answer_id, parent_id AS comment_id,
               list(struct_pack(comment_id, author_name, body_raw, like_count)
                    ORDER BY published_at NULLS LAST, comments.comment_id) AS replies
        FROM comments WHERE parent_id <> '0' GROUP BY answer_id, parent_id
    )
    SELECT comment_id AS root_id, question_id, title, answer_id, c.author_name, body_raw,
           like_count, coalesce(replies, []) AS replies
    FROM comments c LEFT JOIN nested USING (answer_id, comment_id)
    LEFT JOIN ({CURRENT_ANSWERS_SQL}) USING (answer_id)
    WHERE parent_id = '0'
"""
