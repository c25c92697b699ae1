"""Versioned tables with atomic commits.

A version is written to a hidden draft folder and then renamed to ``<table>/version=<n>``, so an
interrupted job leaves earlier versions intact. Like Spark's streaming checkpoints, this requires
a file system with atomic renames and a single writer per table at a time.

A version may contain a full snapshot (``read_latest``), appended rows (``read_all``) or changed
rows (see ``change_log``).
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threadlake.sources import files

VERSION_COLUMN = "version"


def version_path(table: str, number: int) -> str:
    """Return the path of a version."""
    return f"{table}/{VERSION_COLUMN}={number}"


def version_paths(table: str, version_numbers: Iterable[int] | None) -> list[str]:
    """Return the paths of the given versions, or the table root if ``version_numbers`` is None."""
    return (
        [table]
        if version_numbers is None
        else [version_path(table, number) for number in version_numbers]
    )


def list_published_versions(spark: SparkSession, table: str) -> list[int]:
    """List the published version numbers in ascending order."""
    name_parts = (name.partition("=") for name in files.children(spark, table))
    return sorted(
        int(number) for column, _, number in name_parts if column == VERSION_COLUMN
    )


@contextmanager
def draft(spark: SparkSession, table: str, number: int | None = None) -> Iterator[str]:
    """Yield a draft path and, on success, publish it as version ``number`` (default: the next)."""
    if number is None:
        number = max(list_published_versions(spark, table), default=-1) + 1
    draft_path = f"{table}/_drafts/{uuid.uuid4().hex}"
    yield draft_path
    files.move(spark, draft_path, version_path(table, number))


def publish(rows: DataFrame, table: str, number: int | None = None) -> None:
    """Write ``rows`` as a version of ``table``."""
    with draft(rows.sparkSession, table, number) as draft_path:
        rows.write.parquet(draft_path)


def publish_if_absent(rows: DataFrame, table: str, number: int) -> None:
    """Write ``rows`` as version ``number`` unless it already exists, making retries idempotent."""
    if not files.exists(rows.sparkSession, version_path(table, number)):
        publish(rows, table, number)


def latest_path(spark: SparkSession, table: str) -> str:
    """Return the path of the latest version."""
    version_numbers = list_published_versions(spark, table)
    if not version_numbers:
        raise FileNotFoundError(f"{table} has no published version")
    return version_path(table, version_numbers[-1])


def read_versions(
    spark: SparkSession,
    table: str,
    version_numbers: Iterable[int],
    schema: StructType | str,
) -> DataFrame:
    """Read zero or more versions with partition discovery disabled."""
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(*version_paths(table, version_numbers))


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """Read only the latest version."""
    return spark.read.parquet(latest_path(spark, table))


def publish_and_read(rows: DataFrame, table: str) -> DataFrame:
    """Write ``rows`` as the next version of ``table`` and read them back."""
    publish(rows, table)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        latest_path(rows.sparkSession, table)
    )


def read_all(
    spark: SparkSession, table: str, schema: StructType | None = None
) -> DataFrame:
    """Read all versions, including the ``version`` partition column."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(table)
