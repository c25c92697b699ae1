"""Maintenance jobs that enrich, repair, update, merge and union stored collections.

Jobs that rewrite records publish them as the next version of ``output``, leaving the input and
earlier versions unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadlake.operators import cards, cursors, merges, pages, records
from threadlake.sources import collections, files, versions
from threadlake.sources.harvest_outputs import get_column_type
from threadlake.sources.keyed_table import KeyedTable
from threadlake.sources.scratch import resolve_output_folder, staging_scope
from threadlake.sources.tables import read_captures, read_table, table_path


def enrich_action_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse the upvote and comment counts from each stored card's action bar and publish them.

    ``1.7 万`` is parsed as 17,000. A count missing from the action bar is null, not 0.
    """
    enriched = cards.with_action_counts(read_table(spark, folder, "card_records"))
    return _publish_collections(
        enriched, resolve_output_folder(spark, output, "cards")
    ).select(
        "record_id",
        "collection",
        "answer_id",
        "action_text",
        "agree_count",
        "comment_count",
    )


def backfill_full_text(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replace the bodies of stored cards with the full text from each answer's detail page.

    ``source_capture_id`` identifies the source page. Cards with no matching page keep their body.
    """
    stored = read_table(spark, folder, "card_records")
    backfilled = cards.backfill_text(stored, read_captures(spark, folder, "answer"))
    return _publish_collections(
        backfilled, resolve_output_folder(spark, output, "cards")
    ).select(
        "record_id",
        "collection",
        "question_id",
        "answer_id",
        "body",
        "source_capture_id",
    )


def apply_field_updates(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    fields: Sequence[str] = ("title", "author_name", "body", "review_tag"),
) -> DataFrame:
    """Set or add fields on stored cards from the update log, without inserting records.

    Only ``fields`` can be set. The latest non-null update takes precedence, regardless of log
    order. ``fields_set`` is the number of fields updated on each card.
    """
    stored = read_table(spark, folder, "card_records")
    updated = records.apply_updates(
        stored, read_table(spark, folder, "field_updates"), fields
    )
    return _publish_collections(
        updated, resolve_output_folder(spark, output, "cards")
    ).select("record_id", "collection", *fields, "fields_set")


def patch_card_store(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    fields: Sequence[str] = ("title", "author_name", "body", "review_tag"),
) -> DataFrame:
    """Apply pending updates to the cards in ``output``, rewriting only the affected files.

    ``output`` may be the output of any card harvest; if it has no cards, they are copied from the
    input. Already applied and stale updates trigger no rewrite. The changes are visible to all
    later jobs on ``output``. Returns one row per card updated so far.
    """
    table = KeyedTable(
        spark, table_path(resolve_output_folder(spark, output, "cards"), "card_records")
    )
    if not files.children(spark, table.path):
        _publish_collections(read_table(spark, folder, "card_records"), table.path)
    updates = records.get_latest_updates(
        read_table(spark, folder, "field_updates"), fields
    )
    with staging_scope(spark) as workspace:
        pending = workspace.stage(
            records.get_pending_updates(updates, table.fulfilled(updates.schema))
        )
        table.revise(
            pending,
            lambda df: records.apply_updates(df, pending, fields).drop("fields_set"),
        )
    schema_ddl = ", ".join(
        f"{n} {get_column_type(n)}" for n in ("record_id", "collection", *fields)
    )
    stored = collections.read_collections(
        spark, table.path, StructType.fromDDL(schema_ddl)
    )
    return stored.join(table.fulfilled(updates.schema), "record_id", "semi")


def trim_answer_store(
    spark: SparkSession, folder: str, output: str | None = None, snapshots: int = 2
) -> DataFrame:
    """Retain only the latest ``snapshots`` records per collection and answer in ``output``.

    ``output`` may be the output of any answer harvest; if it has no answers, they are copied from
    the input. Records with a null answer id are always retained. Only files that contain expired
    rows or qualify for compaction are rewritten, which also purges their superseded rows. Returns
    one row per remaining record.
    """
    if snapshots < 1:
        raise ValueError(f"keep at least one snapshot of each answer, got {snapshots}")
    output = resolve_output_folder(spark, output, "answers")
    table = KeyedTable(spark, table_path(output, "answer_records"))
    if not files.children(spark, table.path):
        _publish_collections(read_table(spark, folder, "answer_records"), table.path)
    group_keys = ["collection", "answer_id"]
    order_by = [F.desc(name) for name in records.METADATA_COLUMNS]
    stored = read_table(spark, output, "answer_records").where("answer_id IS NOT NULL")
    retained = records.top_n_per_group(stored, group_keys, order_by, snapshots)
    table.compact(expired=stored.join(retained, "record_id", "anti"))
    remaining = read_table(spark, output, "answer_records")
    return remaining.select(
        "record_id", "stored_at", *group_keys, "agree_count", "body"
    )


def reroute_answer_collections(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Move feed answers stored in another question's collection to the correct one.

    Only default collection names, which end in ``_API``, are corrected. Custom names are preserved.
    """
    rerouted = merges.reroute_answers(read_table(spark, folder, "answer_records"))
    return _publish_collections(
        rerouted, resolve_output_folder(spark, output, "answers")
    ).select(
        "record_id", "question_id", "answer_id", "old_collection", "collection", "moved"
    )


def dedup_answer_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Remove duplicate answer records created by reruns, preserving distinct snapshots.

    Duplicates match on all columns except ``record_id`` and ``stored_at``. The earliest record in
    each group is kept, and ``copies`` holds the group's size.
    """
    deduplicated = records.collapse_copies(read_table(spark, folder, "answer_records"))
    return _publish_collections(
        deduplicated, resolve_output_folder(spark, output, "answers")
    )


def upsert_answers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert captured feed answers into the current answers table, one row per answer.

    On the first run, the table is initialized from the stored records.
    """
    output = resolve_output_folder(spark, output, "current-answers")
    if not versions.list_published_versions(spark, output):
        versions.publish(
            merges.build_answer_table(read_table(spark, folder, "answer_records")),
            output,
        )
    incoming = pages.extract_feed_answers(
        pages.plain_feed_pages(read_captures(spark, folder))
    )
    versions.publish(
        merges.merge_answers(versions.read_latest(spark, output), incoming), output
    )
    return versions.read_latest(spark, output).select(
        *merges.ANSWER_COLUMNS, "seen_at", "outcome"
    )


def sync_root_comments(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sync root comments from each answer's latest finished crawl, flagging those now missing.

    On the first run, the table is initialized from the stored records.
    """
    output = resolve_output_folder(spark, output, "current-comments")
    if not versions.list_published_versions(spark, output):
        versions.publish(
            merges.build_root_comment_table(
                read_table(spark, folder, "comment_records")
            ),
            output,
        )
    captures = read_captures(spark, folder, "root_comment")
    templates = read_table(spark, folder, "url_templates")
    with staging_scope(spark) as workspace:
        parsed = workspace.stage(
            pages.comment_pages(captures, ["comment_id", *merges.ROOT_VALUE_COLUMNS])
        )
        reachable = workspace.stage(cursors.follow_cursor(parsed, templates))
        latest_pages = workspace.stage(
            cursors.attach_page_numbers(
                parsed, merges.get_latest_finished_pages(reachable)
            )
        )
        versions.publish(
            merges.merge_root_comments(
                versions.read_latest(spark, output), latest_pages
            ),
            output,
        )
    return versions.read_latest(spark, output)


def read_collection_distinct(
    spark: SparkSession,
    folder: str,
    names: Sequence[str] | None = None,
    prefix: str = "comments_of_topic_",
    where: records.Filter = "parent_id = '0' AND like_count >= 1",
    keep_id: bool = False,
    table: str = "comment_records",
) -> DataFrame:
    """Read distinct records from selected collections; by default, liked root comments of topics.

    Collections are selected by ``names`` if given, otherwise by name ``prefix``. ``where`` may be
    None. ``keep_id`` retains the record id, so duplicates are retained as well.
    """
    collection_col = F.col("collection")
    is_selected = (
        collection_col.startswith(prefix)
        if names is None
        else collection_col.isin(list(names))
    )
    stored = read_table(spark, folder, table).where(is_selected)
    return records.deduplicate_records(records.filter_records(stored, where), keep_id)


def union_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Union card and feed records, which have different schemas, into one table.

    Records are not parsed or deduplicated. ``source`` identifies each row's origin, and columns
    missing from one side are null.
    """
    combined = records.union_records(
        card=read_table(spark, folder, "card_records"),
        feed=read_table(spark, folder, "answer_records"),
    )
    return combined.select(
        "source",
        "record_id",
        "stored_at",
        "collection",
        "kind",
        "subject_id",
        "is_article",
        "answer_url",
        "author_url",
        "published_text",
        "edited_text",
        "action_text",
        *merges.ANSWER_COLUMNS,
    )


def consolidate_posts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the records from all harvests into one record per answer or article.

    Articles are keyed by URL and answers by id. Each field takes its latest value, with feeds
    preferred over cards on timestamp ties. The body is the latest untruncated one, if available.
    ``keywords`` and ``topics`` list the searches and hot lists in which the post appeared.
    """
    posts = merges.consolidate_posts(
        read_table(spark, folder, "card_records"),
        read_table(spark, folder, "answer_records"),
    )
    return versions.publish_and_read(
        posts, resolve_output_folder(spark, output, "posts")
    )


def _publish_collections(df: DataFrame, output: str) -> DataFrame:
    spark = df.sparkSession
    with versions.draft(spark, output) as draft_path:
        collections.append_collections(df, draft_path)
    return collections.read_collections(
        spark, versions.latest_path(spark, output), df.schema
    )


APPLY_FIELD_UPDATES_SQL = """
    WITH newest AS (
        SELECT record_id, field_name, last(new_value ORDER BY issued_at, update_id) AS new_value
        FROM field_updates
        WHERE field_name IN ('title', 'author_name', 'body', 'review_tag') AND new_value IS NOT NULL
        GROUP BY ALL
    ), changed AS (
        SELECT record_id, map_from_entries(list((field_name, new_value))) AS changes
        FROM newest GROUP BY record_id
    )
    SELECT record_id, collection, coalesce(changes['title'], title) AS title,
           coalesce(changes['author_name'], author_name) AS author_name,
           coalesce(changes['body'], body) AS body, changes['review_tag'] AS review_tag,
           coalesce(cardinality(changes), 0)::INT AS fields_set
    FROM card_records LEFT JOIN changed USING (record_id)
"""

PATCH_CARD_STORE_SQL = f"""
    SELECT * EXCLUDE (fields_set) FROM ({APPLY_FIELD_UPDATES_SQL}) WHERE fields_set > 0
"""

REROUTE_ANSWER_COLLECTIONS_SQL = """
    WITH routed AS (
        SELECT *, if(ends_with(collection, '_API') AND question_id <> '',
                     question_id || '_API', collection) AS target
        FROM answer_records
    )
    SELECT record_id, question_id, answer_id, routed.collection AS old_collection,
           target AS collection, target <> routed.collection AS moved
    FROM routed
"""

DEDUP_ANSWER_RECORDS_SQL = """
    SELECT first(record_id ORDER BY stored_at, record_id) AS record_id,
           min(stored_at) AS stored_at, * EXCLUDE (record_id, stored_at), count(*) AS copies
    FROM answer_records GROUP BY ALL
"""

READ_COLLECTION_DISTINCT_SQL = """
    SELECT DISTINCT * EXCLUDE (record_id, stored_at) FROM comment_records
    WHERE starts_with(collection, 'comments_of_topic_') AND parent_id = '0' AND like_count >= 1
"""

UNION_COLLECTIONS_SQL = """
    SELECT source, record_id, stored_at, collection, kind, subject_id, is_article, answer_url,
           author_url, published_text, edited_text, action_text, question_id, answer_id, title,
           author_id, author_name, body, published_at, edited_at, agree_count, comment_count,
           thanks_count
    FROM (SELECT 'card' AS source, * FROM card_records
          UNION ALL BY NAME SELECT 'feed' AS source, * FROM answer_records)
"""

CONSOLIDATE_POSTS_SQL = """
    WITH records AS (
        SELECT * EXCLUDE (is_article), 'card' AS source, is_article IS TRUE AS article,
               IF(is_article, answer_url, answer_id) AS post_id, contains(body, '阅读全文') AS cut
        FROM card_records
        UNION ALL BY NAME
        SELECT *, 'feed' AS source, false AS article, answer_id AS post_id, false AS cut
        FROM answer_records
    ), aged AS (
        SELECT *, row_number() OVER (ORDER BY stored_at DESC, source DESC, record_id DESC) AS age
        FROM records WHERE post_id IS NOT NULL
    ), texts AS (
        SELECT article, post_id, body, source AS body_source, record_id AS body_record_id,
               cut AS is_cut
        FROM aged WHERE body IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY article, post_id ORDER BY cut, age) = 1
    ), posts AS (
        SELECT article, post_id,
               any_value(COLUMNS('^(question_id|title|author_.*)$') ORDER BY age),
               list_sort(list_distinct(list(IF(kind = 'search', subject_id, NULL)))) AS keywords,
               list_sort(list_distinct(list(IF(kind = 'topic', subject_id, NULL)))) AS topics
        FROM aged GROUP BY article, post_id
    )
    SELECT article AS is_article, post_id, question_id, title, author_id, author_url, author_name,
           body, body_source, body_record_id, is_cut, keywords, topics
    FROM posts LEFT JOIN texts USING (article, post_id)
"""

TRIM_ANSWER_STORE_SQL = """
    SELECT record_id, stored_at, collection, answer_id, agree_count, body FROM answer_records
    QUALIFY answer_id IS NULL OR row_number() OVER (
        PARTITION BY collection, answer_id ORDER BY stored_at DESC, record_id DESC) <= 2
"""
