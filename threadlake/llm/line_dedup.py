"""Deduplicate lines shared by many documents, keeping each line in only one of them.

The sort never handles text. Each line is reduced to a 128-bit hash, a document id and a position.
These rows are range-partitioned by hash and sorted by document and position within each hash, so a
single scan sees each line's first occurrence before its duplicates. The result is a small keep
bitmap per document. Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlake.settings import get_max_group_rows, get_shuffle_partitions
from threadlake.sources.scratch import Workspace, stage

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HASH_COLUMNS = ("high", "low")
# Caps the broadcast table of hot lines. Any line beyond the cap has under 1/100,000 of the rows.
_MAX_HOT_LINES = 100_000
_SAMPLES_PER_SLICE = 100

# All lines between two stored bitmap words are kept, so they are copied as a single slice.
_KEPT_LINES_SQL = """
    concat(
        flatten(transform(keep, (entry, place) -> concat(
            slice(lines, 64 * coalesce(get(keep, place - 1).word + 1, 0) + 1,
                  64 * (entry.word - coalesce(get(keep, place - 1).word + 1, 0))),
            filter(slice(lines, 64 * entry.word + 1, 64),
                   (line, bit) -> getbit(entry.bits, bit) = 1)))),
        slice(lines, 64 * element_at(keep, -1).word + 65, size(lines)))"""


def build_keep_bitmaps(
    documents: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    keep: str = "largest",
) -> DataFrame:
    """Return ``(doc_id, text_hash, keep)`` for the ``documents(doc_id, text)`` with lines to drop.

    Text is split on line feeds. A line's deduplication key is the line with ASCII whitespace
    trimmed and A-Z lowercased. If a key has at least ``min_length`` code points and appears in at
    least ``min_documents`` documents, it is kept only in the document with the ``largest`` or
    ``smallest`` id, which retains all of its occurrences.

    The ``keep`` column is a sparse bitmap of sorted ``(word, bits)`` entries: line
    ``64 * word + n`` is kept if bit n is set. Words and documents with no dropped lines are omitted.

    Null or empty text counts as one empty line, and text is never truncated. Rows with the same id
    are treated as one document, with ``text_hash`` distinguishing their texts. Rows with a null id
    are treated as one document that sorts last. Other columns are ignored. Empty input returns no
    rows.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', got {keep!r}")
    with Workspace(documents.sparkSession) as workspace:
        hashed_lines = _hash_lines(documents, min_length)
        occurrences, total_rows = workspace.stage_measured(hashed_lines, F.count("*"))
        hot_lines = workspace.stage(_find_hot_lines(occurrences, total_rows, keep))
        return stage(
            _build_sparse_bitmaps(
                _find_duplicate_occurrences(occurrences, hot_lines, min_documents, keep)
            )
        )


def apply_keep_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove the lines flagged by ``build_keep_bitmaps`` from ``text``, leaving the rest unchanged.

    Preserves all rows and columns, and adds or overwrites ``n_lines`` (the original line count) and
    ``n_dropped``. Null text stays null. Text with all lines removed becomes an empty string.
    """
    rows = documents.select(F.struct("*").alias("row"))
    join_condition = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (
        F.xxhash64("row.text") == F.col("text_hash")
    )
    joined = rows.join(bitmaps, join_condition, "left").select(
        "row", "keep", _split_lines("row.text").alias("lines")
    )
    field_updates = {
        "text": f"IF(keep IS NULL OR row.text IS NULL, row.text, array_join({_KEPT_LINES_SQL}, '\n'))",
        "n_lines": "bigint(size(lines))",
        "n_dropped": "coalesce(aggregate(keep, 0L, (n, entry) -> n + bit_count(~entry.bits)), 0)",
    }
    row = F.col("row")
    for name, expression in field_updates.items():
        row = row.withField(name, F.expr(expression))
    return joined.select(row.alias("row")).select("row.*")


def drop_duplicate_lines(documents: DataFrame, **options) -> DataFrame:
    """Remove duplicate lines across documents, passing ``options`` to ``build_keep_bitmaps``."""
    return apply_keep_bitmaps(documents, build_keep_bitmaps(documents, **options))


def _split_lines(text_column: str) -> Column:
    return F.split(F.coalesce(text_column, F.lit("")), "\n")


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Return ``(high, low, doc_id, text_hash, pos)`` for trimmed lines of at least ``min_length``."""
    lines = documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        _split_lines("text").alias("lines"),
    ).select("doc_id", "text_hash", F.posexplode_outer("lines").alias("pos", "line"))
    stripped = F.btrim("line", F.lit(_ASCII_WHITESPACE))
    # lower() is much faster than translate(), but would also lowercase non-ASCII letters.
    is_ascii = F.length("line") == F.octet_length("line")
    key = F.when(is_ascii, F.lower("line")).otherwise(
        F.translate("line", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    return (
        lines.withColumn("line", stripped)
        .where(F.length("line") >= min_length)
        .withColumn("key", key)
        .withColumns({"high": F.xxhash64("key"), "low": F.xxhash64(F.lit(1), "key")})
        .select(*_HASH_COLUMNS, "doc_id", "text_hash", "pos")
    )


def _find_hot_lines(occurrences: DataFrame, total_rows: int, keep: str) -> DataFrame:
    """Find skewed line hashes with too many occurrences for a single task.

    Returns each hash with its salt bucket count (``slices``), the document that keeps the line
    (``head``) and its distinct document count (``documents``). Hot lines are detected by sampling,
    which only affects partitioning; ``head`` and ``documents`` are computed from all occurrences.
    """
    spark = occurrences.sparkSession
    max_task_rows = min(
        get_max_group_rows(spark), total_rows // get_shuffle_partitions(spark) + 1
    )
    sample_fraction = min(_SAMPLES_PER_SLICE / max_task_rows, 1.0)
    hot_lines = (
        occurrences.sample(sample_fraction, seed=0)
        .groupBy(*_HASH_COLUMNS)
        .agg(F.ceil(F.count("*") / (sample_fraction * max_task_rows)).alias("slices"))
        .where("slices > 1")
        .orderBy(F.desc("slices"), *_HASH_COLUMNS)
        .limit(_MAX_HOT_LINES)
    )
    kept_doc_id = F.max("doc_id") if keep == "largest" else F.min("doc_id")
    return (
        occurrences.join(F.broadcast(hot_lines), list(_HASH_COLUMNS))
        .groupBy(*_HASH_COLUMNS, "slices")
        .agg(
            kept_doc_id.alias("head"),
            F.count_distinct(F.struct("doc_id")).alias("documents"),
        )
    )


def _find_duplicate_occurrences(
    occurrences: DataFrame, hot_lines: DataFrame, min_documents: int, keep: str
) -> DataFrame:
    """Return the occurrences of each duplicated line outside the document that keeps it.

    Hot lines are salted into slices. A slice sees only some of the occurrences, so it takes the
    kept document and the document count from ``hot_lines``.
    """
    doc_order = (
        F.desc_nulls_last("doc_id") if keep == "largest" else F.asc_nulls_last("doc_id")
    )
    partition_keys = (*_HASH_COLUMNS, "slice")
    line_window = Window.partitionBy(*partition_keys).orderBy(doc_order)
    is_unsalted = F.isnull("slices")
    return (
        occurrences.join(F.broadcast(hot_lines), list(_HASH_COLUMNS), "left")
        .withColumn(
            "slice",
            F.expr("pmod(xxhash64(doc_id, text_hash, pos), coalesce(slices, 1))"),
        )
        .repartitionByRange(*partition_keys)
        .sortWithinPartitions(*partition_keys, doc_order, "pos")
        .withColumns(
            {
                "head": F.when(
                    is_unsalted, F.first("doc_id").over(line_window)
                ).otherwise(F.col("head")),
                "seen": F.dense_rank().over(line_window),
            }
        )
        .withColumn("seen", F.max("seen").over(Window.partitionBy(*partition_keys)))
        .where(f"coalesce(documents, seen) >= {min_documents} AND NOT doc_id <=> head")
        .select("doc_id", "text_hash", "pos")
    )


def _build_sparse_bitmaps(dropped_lines: DataFrame) -> DataFrame:
    """Build bitmaps with the dropped lines' bits cleared, omitting words with no cleared bits."""
    return (
        dropped_lines.groupBy(
            "doc_id", "text_hash", F.expr("shiftright(pos, 6) AS word")
        )
        .agg(F.expr("~bit_or(shiftleft(1L, pos & 63)) AS bits"))
        .groupBy("doc_id", "text_hash")
        .agg(F.expr("sort_array(collect_list(struct(word, bits))) AS keep"))
    )
