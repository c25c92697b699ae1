"""Comment thread operators: parent links, reply depth and nested thread documents.

These operators take current comments, one row per ``comment_id``. A root has the parent id "0".
Any other comment's parent is a different comment with that id under the same answer.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from threadlake.functions.times import seconds_between
from threadlake.operators.graphs import find_roots
from threadlake.operators.sequences import with_window_measures, sum_before
from threadlake.operators.skew import skew_join, split_oversized_groups

IS_ROOT = "parent_id <=> '0'"
# The display name that the site uses for all anonymous users.
ANONYMOUS = "匿名用户"
# Caps the row size, since a task holds several copies of a row while sorting and writing it.
MAX_THREAD_BYTES = 256 * 2**20

_PARENT_KEY = f"IF({IS_ROOT} OR parent_id = comment_id, NULL, parent_id) AS _parent"
_REPLY = ("comment_id", "author_name", "body_raw", "like_count")
_REPLY_ORDER = ("undated", "published_at", "comment_id")
_PLACES = pa.list_(
    pa.struct(
        {
            "comment_id": pa.string(),
            "root_id": pa.string(),
            "depth": pa.int64(),
            "thread_size": pa.int64(),
        }
    )
)


def with_parent(comments: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``parent``, a struct of the given columns of each comment's parent; null if none."""
    parents = comments.select(
        "answer_id",
        F.col("comment_id").alias("_parent"),
        F.struct(*columns).alias("parent"),
    )
    children = comments.selectExpr("*", _PARENT_KEY)
    joined = skew_join(
        children, parents, ["answer_id", "_parent"], "left", salt_by=["comment_id"]
    )
    return joined.drop("_parent")


def link_replies(comments: DataFrame) -> DataFrame:
    """Return each comment with its role, parent author, reply delay and direct reply count."""
    reply_counts = (
        comments.selectExpr("answer_id", _PARENT_KEY)
        .groupBy("answer_id", F.col("_parent").alias("comment_id"))
        .count()
    )
    role_sql = f"CASE WHEN {IS_ROOT} THEN 'root' WHEN parent IS NULL THEN 'orphan' ELSE 'reply' END"
    return (
        with_parent(comments, ["author_name", "published_at"])
        .join(reply_counts, ["answer_id", "comment_id"], "left")
        .select(
            "comment_id",
            "answer_id",
            "parent_id",
            "author_name",
            F.expr(role_sql).alias("role"),
            F.col("parent.author_name").alias("parent_author"),
            seconds_between("parent.published_at", "published_at").alias(
                "delay_seconds"
            ),
            F.expr("coalesce(count, 0) AS direct_replies"),
        )
    )


def build_reply_edges(comments: DataFrame) -> DataFrame:
    """Return weighted reply edges between authors, excluding anonymous users and self-replies."""
    return (
        with_parent(comments, ["author_name"])
        .selectExpr("author_name AS source", "parent.author_name AS target")
        .where(f"source <> target AND '{ANONYMOUS}' NOT IN (source, target)")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def trace_roots(comments: DataFrame) -> DataFrame:
    """Resolve each comment's root by following its parent chain. ``comments`` should be staged.

    ``status`` is ``rooted`` if the chain reaches a root, ``broken`` if it ends elsewhere and
    ``cycle`` if it loops. Rooted comments get ``root_id``, ``depth`` and ``thread_size``.
    """
    traced = comments.where("answer_id IS NULL").selectExpr(
        "answer_id",
        "comment_id",
        f"IF({IS_ROOT}, comment_id, NULL) AS root_id",
        "0L AS depth",
        "1L AS thread_size",
    )
    regular, oversized = split_oversized_groups(
        comments.where("answer_id IS NOT NULL"), ["answer_id"]
    )
    traced = traced.unionByName(_trace_within_tasks(regular))
    if oversized is not None:
        traced = traced.unionByName(_trace_by_pointer_jumping(oversized))
    return traced.selectExpr(
        "comment_id",
        "answer_id",
        "IF(depth IS NULL, 'cycle', IF(root_id IS NULL, 'broken', 'rooted')) AS status",
        "root_id",
        "CAST(IF(root_id IS NULL, NULL, depth) AS INT) AS depth",
        "IF(root_id IS NULL, NULL, thread_size) AS thread_size",
    )


def nest_threads(
    comments: DataFrame, answers: DataFrame, replies_per_part: int | None = None
) -> DataFrame:
    """Return each root comment with its question and direct ``replies`` in chronological order.

    ``comments`` should be staged. The result has one row per thread, or one per zero-based ``part``
    with ``replies_per_part``. Raises ``ValueError`` up front if a row would exceed
    ``MAX_THREAD_BYTES``.
    """
    thread_key = ["answer_id", "root_id"]
    replies = comments.where("parent_id <> '0' AND answer_id IS NOT NULL").selectExpr(
        "answer_id",
        "parent_id AS root_id",
        "published_at IS NULL AS undated",
        "published_at",
        *_REPLY,
        "0L AS part",
    )
    if replies_per_part:
        numbered = with_window_measures(
            replies, thread_key, _REPLY_ORDER, place=sum_before("1")
        )
        replies = numbered.withColumn("part", F.expr(f"place DIV {replies_per_part}"))
    grouped_replies = replies.groupBy(*thread_key, "part")
    size_bytes = F.sum(F.octet_length(F.to_json(F.struct(*_REPLY)))).alias("size")
    if (
        oversized_part := grouped_replies.agg(size_bytes)
        .where(F.col("size") > MAX_THREAD_BYTES)
        .first()
    ):
        raise ValueError(
            f"thread {oversized_part.root_id} has {oversized_part.size} bytes of replies, more than one row"
            " may hold; set replies_per_part to continue it over several rows"
        )
    sortable_reply = F.struct(*_REPLY_ORDER, F.struct(*_REPLY).alias("reply"))
    nested_replies = grouped_replies.agg(
        F.sort_array(F.collect_list(sortable_reply))["reply"].alias("replies")
    )
    roots = comments.where(IS_ROOT).withColumnRenamed("comment_id", "root_id")
    return (
        skew_join(roots, answers, ["answer_id"], "left", salt_by=["root_id"])
        .join(nested_replies, thread_key, "left")
        .selectExpr(
            "root_id",
            "question_id",
            "title",
            "answer_id",
            "author_name",
            "body_raw",
            "like_count",
            "coalesce(replies, array()) AS replies",
            *(["coalesce(part, 0) AS part"] if replies_per_part else []),
        )
    )


def _traverse_comment_tree(parents: dict[str, str | None]) -> list[tuple]:
    """Traverse breadth-first from parentless comments; unvisited ones are in or below a cycle."""
    children, queue = defaultdict(list), []
    for comment, parent in parents.items():
        if parent in ("0", comment) or parent not in parents:
            queue.append((comment, comment if parent == "0" else None, 0))
        else:
            children[parent].append(comment)
    for comment, root, depth in queue:
        queue.extend((child, root, depth + 1) for child in children.pop(comment, ()))
    thread_sizes = Counter(root for _, root, _ in queue)
    cycle_rows = [
        (comment, None, None, None)
        for unvisited in children.values()
        for comment in unvisited
    ]
    return [
        (comment, root, depth, thread_sizes[root]) for comment, root, depth in queue
    ] + cycle_rows


@F.arrow_udf(from_arrow_type(_PLACES))
def _traverse_comment_trees(comment_ids: pa.Array, parent_ids: pa.Array) -> pa.Array:
    ids_per_answer = zip(comment_ids.to_pylist(), parent_ids.to_pylist())
    return pa.array(
        [_traverse_comment_tree(dict(zip(*id_lists))) for id_lists in ids_per_answer],
        _PLACES,
    )


def _trace_within_tasks(comments: DataFrame) -> DataFrame:
    """Resolve roots in memory after one shuffle of the ids. Each answer must fit in one task."""
    edges = F.collect_list(F.struct("comment_id", "parent_id")).alias("links")
    edges_by_answer = comments.groupBy("answer_id").agg(edges)
    return edges_by_answer.select(
        "answer_id",
        F.inline(_traverse_comment_trees("links.comment_id", "links.parent_id")),
    )


def _trace_by_pointer_jumping(comments: DataFrame) -> DataFrame:
    """Resolve roots with joins, for answers with any number of comments."""
    with_parents = with_parent(comments, ["comment_id"])
    top_ancestors = find_roots(
        with_parents.selectExpr("comment_id AS node", "parent.comment_id AS parent")
    )
    roots = comments.where(IS_ROOT).selectExpr(
        "comment_id AS top", "comment_id AS root_id"
    )
    threads = (
        top_ancestors.groupBy("top")
        .agg(F.count("*").alias("thread_size"))
        .join(roots, "top")
    )
    traced = skew_join(top_ancestors, threads, ["top"], "left", salt_by=["node"])
    traced = traced.selectExpr("node AS comment_id", "root_id", "depth", "thread_size")
    return comments.select("answer_id", "comment_id").join(traced, "comment_id", "left")
