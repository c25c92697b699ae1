"""Parse CSV files from earlier harvests, stored in a directory or in the ``export_files`` table.

Spark's CSV reader cannot report a record's field count or apply a different header to each file.
Records and fields are therefore parsed with regular expressions, which still run in the JVM.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.functions.links import canonical_id
from threadlake.operators.skew import skew_join
from threadlake.sources import files
from threadlake.sources.csv_exports import BYTE_ORDER_MARK
from threadlake.sources.csv_records import (
    RECORD_PATTERN,
    split_fields_sql,
    file_stem,
    read_records,
)

# Optional ``(file_stem, subject_id)`` lookup table in an export directory.
SUBJECTS_FILE = "subjects.parquet"

# Maps each column to its legacy header name. This library's exports use the column name itself.
LEGACY_HEADER_NAMES = {
    "is_article": "zhuanlna",
    "title": "title",
    "answer_url": "answer_url",
    "question_id": "question_id",
    "answer_id": "answer_id",
    "author_url": "user_url",
    "author_name": "user_name",
    "published_text": "first_datetime",
    "edited_text": "least_datetime",
    "action_text": "action",
    "body": "answerRaw",
}

_FILE_COLUMNS = ("file_id", "record_no", "kind", "subject_id")

# Matches current or legacy headers with the columns that link a card to its question or answer.
KNOWN_LAYOUT_SQL = f"""
    arrays_overlap(header, array('is_article', '{LEGACY_HEADER_NAMES["is_article"]}'))
    AND array_contains(header, 'question_id') AND array_contains(header, 'answer_id')"""


def read_export_folder(
    spark: SparkSession, folder: str, kind: str, **options
) -> DataFrame:
    """Read search or topic exports of any size, with the same schema as ``split_records``.

    Legacy files are named after their keyword or topic, which becomes the ``subject_id``. For
    subjects that are not valid file names, ``SUBJECTS_FILE`` maps the file stem to the subject.
    Records exported by this library include their own kind and subject.
    """
    records = read_records(spark, folder, **options).withColumn(
        "file_stem", file_stem("path")
    )
    subject_id = F.col("file_stem")
    if files.exists(spark, f"{folder}/{SUBJECTS_FILE}"):
        subject_lookup = spark.read.schema("file_stem STRING, subject_id STRING")
        subject_lookup = subject_lookup.parquet(f"{folder}/{SUBJECTS_FILE}")
        records = skew_join(
            records, subject_lookup, ["file_stem"], "left", salt_by=["record_no"]
        )
        subject_id = F.coalesce("subject_id", subject_id)
    return records.select(
        "file_id",
        F.lit(kind).alias("kind"),
        subject_id.alias("subject_id"),
        *("header", "record_no", "record", "fields"),
    )


def split_records(exports: DataFrame) -> DataFrame:
    """Return one row per record after the header, with its ``fields`` and the file's ``header``.

    Blank lines are skipped, quoted fields may span lines, and ``record_no`` starts at 1.
    """
    text = F.regexp_replace("content", rf"\A{BYTE_ORDER_MARK}", "")
    return (
        exports.select(
            "file_id",
            "kind",
            "subject_id",
            F.regexp_extract(text, RECORD_PATTERN, 0).alias("first"),
            F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0).alias("records"),
        )
        .selectExpr("*", f"{split_fields_sql('first')} AS header")
        .selectExpr(
            "* EXCEPT (first, records)",
            "posexplode_outer(records) AS (record_no, record)",
        )
        .where("record_no > 0")
        # Exploding a single-element array stops downstream filters from re-evaluating the split.
        .selectExpr("*", f"explode(array({split_fields_sql('record')})) AS fields")
    )


def parse_typed_records(records: DataFrame) -> DataFrame:
    """Parse records whose field count matches the header into named columns with canonical IDs."""
    source_exprs = (
        f"coalesce({_field_sql(name)}, {name}) AS {name}"
        for name in ("kind", "subject_id")
    )
    column_exprs = (
        f"nullif(coalesce({_field_sql(legacy_name)}, {_field_sql(name)}), '') AS {name}"
        for name, legacy_name in LEGACY_HEADER_NAMES.items()
    )
    is_article_sql = (
        r"try_cast(regexp_extract(is_article, r'(?i)\A(true|false)\z') AS BOOLEAN)"
    )
    canonical_ids = {name: canonical_id(name) for name in ("question_id", "answer_id")}
    return (
        records.where("size(fields) = size(header) AND fields <> header")
        .selectExpr("file_id", "record_no", *source_exprs, *column_exprs)
        .withColumns({"is_article": F.expr(is_article_sql), **canonical_ids})
    )


def get_malformed_records(records: DataFrame) -> DataFrame:
    """Return the records that have more or fewer fields than their header."""
    return records.where("size(fields) <> size(header)").selectExpr(
        *_FILE_COLUMNS,
        "size(header) AS expected_fields",
        "size(fields) AS found_fields",
        "record",
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that cannot seed a harvest, with a rejection ``reason``."""
    reason_sql = f"""
        CASE WHEN NOT ({KNOWN_LAYOUT_SQL}) THEN 'unknown_layout'
             WHEN size(fields) <> size(header) THEN 'wrong_width' END AS reason"""
    return records.selectExpr(*_FILE_COLUMNS, reason_sql, "header", "record").where(
        "reason IS NOT NULL"
    )


def count_seeds(cards: DataFrame) -> DataFrame:
    """Count ``parse_typed_records`` rows per seed: questions for searches, answers for topics."""
    seed_id_sql = "IF(kind = 'topic', answer_id, IF(NOT is_article, question_id, NULL))"
    return (
        cards.groupBy("kind", "subject_id", F.expr(seed_id_sql).alias("seed_id"))
        .agg(
            F.count("*").alias("records"),
            F.min("record_no").cast("long").alias("first_record"),
        )
        .where("seed_id IS NOT NULL")
    )


def _field_sql(name: str) -> str:
    return f"get(fields, CAST(array_position(header, '{name}') AS INT) - 1)"
