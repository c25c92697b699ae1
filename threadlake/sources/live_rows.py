"""Merge-on-read access to record tables, whose files are never modified or deleted.

Logical deletes are tracked by two kinds of markers in the table's hidden folders:

- ``_tombstones/version=<n>`` lists the ``record_id`` of each row superseded by version n of the
  table.
- ``_retired/version=<n>`` lists the files whose rows were rewritten to ``_revised/version=<n>``.

A marker is published first and takes effect only when its version is published, so readers see
either the old rows or the new ones, never both. All readers in this library use this module.

A revision that compacts away all superseded rows contains a ``_folded/<n>`` folder. Readers of
that revision can skip the tombstones up to version n.

Streams read only the originally appended files, to avoid receiving rewritten rows twice. To support
them, ``_expired/version=<n>`` lists the rows that revision n deleted without a replacement.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from threadlake.sources import files, versions

TOMBSTONES = "_tombstones"
RETIRED = "_retired"
REVISED = "_revised"
FOLDED = "_folded"
EXPIRED_DIR = "_expired"


def read_live(
    spark: SparkSession, table: str, schema: StructType, within: list[int] | None = None
) -> DataFrame:
    """Read the live rows of a Parquet table, selecting the columns in ``schema``.

    ``within`` limits the scan to the given versions, so the others are not listed or opened.
    Rewritten files contain rows from multiple versions and are always read.
    """
    key_fields = (
        [] if "record_id" in schema.names else [StructField("record_id", LongType())]
    )
    read_schema = StructType([*schema.fields, *key_fields])
    options = {} if within is None else {"basePath": table}
    rows = (
        spark.read.schema(read_schema)
        .options(**options)
        .parquet(*versions.version_paths(table, within))
    )
    if revisions := versions.list_published_versions(spark, f"{table}/{REVISED}"):
        revision_paths = versions.version_paths(f"{table}/{REVISED}", revisions)
        revised = spark.read.schema(read_schema).option(
            "basePath", f"{table}/{REVISED}"
        )
        # Spark applies this filter to the file listing, so retired files are never opened.
        is_live = ~relative_file_path(spark, table).isin(
            list_retired_files(spark, table)
        )
        rows, revised = (
            df.where(is_live).select(*read_schema.names)
            for df in (rows, revised.parquet(*revision_paths))
        )
        rows = rows.union(revised)
    return exclude_superseded(
        rows, table, get_last_compacted_version(spark, table)
    ).select(*schema.names)


def exclude_superseded(
    records: DataFrame, table: str, after_version: int = -1
) -> DataFrame:
    """Filter out ``records`` tombstoned after ``after_version``, for a table in any format."""
    spark = records.sparkSession
    if not (tombstone_versions := list_tombstone_versions(spark, table, after_version)):
        return records
    superseded_ids = read_superseded_ids(spark, table, tombstone_versions)
    return records.join(superseded_ids, "record_id", "anti").select(*records.columns)


def filter_live_rows(appended_rows: DataFrame, table: str) -> DataFrame:
    """Filter superseded and expired records out of the originally appended rows."""
    spark = appended_rows.sparkSession
    rows = exclude_superseded(appended_rows, table)
    marker_versions = set(
        versions.list_published_versions(spark, f"{table}/{EXPIRED_DIR}")
    )
    if not (
        committed_versions := marker_versions.intersection(
            versions.list_published_versions(spark, f"{table}/{REVISED}")
        )
    ):
        return rows
    expired_ids = versions.read_versions(
        spark, f"{table}/{EXPIRED_DIR}", committed_versions, "record_id BIGINT"
    )
    return rows.join(expired_ids, "record_id", "anti").select(*rows.columns)


def list_tombstone_versions(
    spark: SparkSession, table: str, after_version: int = -1
) -> list[int]:
    """List the table's published versions after ``after_version`` that have tombstones."""
    marker_versions = {
        n
        for n in versions.list_published_versions(spark, f"{table}/{TOMBSTONES}")
        if n > after_version
    }
    return (
        sorted(
            marker_versions.intersection(versions.list_published_versions(spark, table))
        )
        if marker_versions
        else []
    )


def read_superseded_ids(
    spark: SparkSession, table: str, version_numbers: list[int]
) -> DataFrame:
    """Read the ``record_id`` of each row superseded by the given versions."""
    return versions.read_versions(
        spark, f"{table}/{TOMBSTONES}", version_numbers, "record_id BIGINT"
    )


def get_last_compacted_version(spark: SparkSession, table: str) -> int:
    """Return the version up to which compaction has applied all tombstones, or -1 if none."""
    revised_path = f"{table}/{REVISED}"
    for revision in reversed(versions.list_published_versions(spark, revised_path)):
        if markers := files.children(
            spark, f"{versions.version_path(revised_path, revision)}/{FOLDED}"
        ):
            return int(markers[0])
    return -1


def supersede(records: DataFrame, table: str, version: int) -> None:
    """Write tombstones for ``records`` that take effect when the table publishes ``version``."""
    versions.publish_if_absent(
        records.select("record_id"), f"{table}/{TOMBSTONES}", version
    )


def list_retired_files(spark: SparkSession, table: str) -> list[str]:
    """List the files replaced by rewrites, in ``relative_file_path`` format."""
    revisions = versions.list_published_versions(spark, f"{table}/{REVISED}")
    retired = versions.read_versions(
        spark, f"{table}/{RETIRED}", revisions, "file STRING"
    )
    return [row.file for row in retired.collect()]


def relative_file_path(spark: SparkSession, table: str) -> Column:
    """Return a row's file path relative to the table root, so it stays valid if the table moves."""
    return F.regexp_replace(
        "_metadata.file_path", files.uri_prefix_pattern(spark, table), ""
    )
