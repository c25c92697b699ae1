"""Readers for the latest snapshot of each answer and comment, the input to most reports."""

from pyspark.sql import DataFrame, SparkSession

from threadlake.operators.records import current
from threadlake.sources.tables import read_table

CURRENT_ANSWERS_SQL = """
    SELECT * FROM answer_records WHERE answer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY answer_id ORDER BY stored_at DESC, record_id DESC) = 1
"""
CURRENT_COMMENTS_SQL = """
    SELECT * FROM comment_records WHERE comment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY stored_at DESC, record_id DESC) = 1
"""


def read_current_answers(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Read ``answer_id`` and the given columns from each answer's latest snapshot."""
    return current(read_table(spark, folder, "answer_records"), "answer_id", *columns)


def read_current_comments(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Read ``comment_id`` and the given columns from each comment's latest snapshot."""
    return current(read_table(spark, folder, "comment_records"), "comment_id", *columns)
