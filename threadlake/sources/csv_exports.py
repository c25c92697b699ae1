"""Spreadsheet-compatible CSV exports: UTF-8 with a byte-order mark (BOM) and a header.

An export is a directory ``<name>.csv`` whose part files each start with the BOM and the header.
Quotes are escaped by doubling, backslashes are literal and whitespace is preserved. Null is written
as an empty field and the empty string as ``""``, so every value round-trips.
"""

import posixpath
import uuid
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadlake.settings import temporarily
from threadlake.sources import files, versions
from threadlake.sources.live_rows import exclude_superseded

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
EXPORT_COLUMN = "export"
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# File names are limited to 255 bytes, and a UTF-8 character takes up to four bytes.
_LONGEST_NAME, _LONGEST_STEM = 60, 52


def export_path(folder: str, name: str) -> str:
    """Return the path of export ``name`` in ``folder``, adding ``.csv`` if it is missing."""
    if "/" in name or "\\" in name:
        raise ValueError(f"an export name cannot contain a path separator: {name!r}")
    return f"{folder}/{name}" if name.endswith(".csv") else f"{folder}/{name}.csv"


def period_path(folder: str, period: str) -> str:
    """Return the directory containing all exports for a period."""
    return f"{folder}/period-{quote(period, safe='')}"


def overwrite_csv(df: DataFrame, folder: str, name: str) -> str:
    """Create or overwrite an export and return its path."""
    path = export_path(folder, name)
    _replace(df.sparkSession, _build_csv_writer(df), path)
    return path


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return an export's column names in stored order, or an empty list if it does not exist."""
    part_files = files.children(spark, path)
    return (
        spark.read.csv(f"{path}/{part_files[0]}", header=True, escape='"').columns
        if part_files
        else []
    )


def append_csv(df: DataFrame, folder: str, name: str) -> str:
    """Append rows to an export, creating it if needed, and return its path.

    Columns are matched to the existing header by name. Raises ``ValueError`` if the names differ.
    """
    spark = df.sparkSession
    path = export_path(folder, name)
    if header := read_header(spark, path):
        if sorted(header) != sorted(df.columns):
            raise ValueError(f"{path} has the columns {header}, not {df.columns}")
        df = df.select(*header)
    _build_csv_writer(df).mode("append").csv(path)
    return path


def append_csv_per_collection(records: DataFrame, path: str) -> None:
    """Append each record to ``<path>/export=<collection>.csv``."""
    append_exports(by_export(records), path)


def by_export(
    records: DataFrame, order: Sequence[str] = (), prefix: str = ""
) -> DataFrame:
    """Add the export partition column, then rebalance and sort the records for writing."""
    export_df = records.withColumn(
        EXPORT_COLUMN, _export_partition_value(F.concat(F.lit(prefix), "collection"))
    )
    return export_df.hint("rebalance", EXPORT_COLUMN).sortWithinPartitions(
        EXPORT_COLUMN, *order
    )


def append_exports(arranged: DataFrame, path: str) -> None:
    """Append the output of ``by_export`` as CSV, partitioned by export."""
    _build_csv_writer(arranged).partitionBy(EXPORT_COLUMN).mode("append").csv(path)


def overwrite_csv_per_collection(
    records: DataFrame, path: str, prefix: str = ""
) -> None:
    """Overwrite ``path`` with one ``export=<prefix><collection>.csv`` partition per collection."""
    writer = _build_csv_writer(by_export(records, prefix=prefix))
    _replace(records.sparkSession, writer.partitionBy(EXPORT_COLUMN), path)


def export_period(records: DataFrame, folder: str, period: str) -> DataFrame:
    """Overwrite a period's per-collection exports with deduplicated records and read them back."""
    path = period_path(folder, period)
    overwrite_csv_per_collection(blank_to_null(records).distinct(), path, prefix=period)
    return read_csv(records.sparkSession, path, records.schema)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, within: list[int] | None = None
) -> DataFrame:
    """Read an export or a directory of exports, failing if a header does not match the schema.

    Excludes records superseded by a later harvest into the same directory. For a versioned
    directory, ``within`` optionally restricts the read to the given versions.
    """
    # By default Spark runs one listing task per directory, which takes longer than the read itself.
    with temporarily(
        spark, {LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}
    ):
        df = spark.read.csv(
            versions.version_paths(path, within),
            schema,
            header=True,
            enforceSchema=False,
            multiLine=True,
            escape='"',
            lineSep="\n",
            recursiveFileLookup=True,
            # By default "" is also read as null. A unique null sentinel preserves empty strings.
            nullValue=uuid.uuid4().hex,
        )
    return exclude_superseded(df, path)


def blank_to_null(df: DataFrame) -> DataFrame:
    """Convert empty strings to null, since spreadsheets display both as a blank cell."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: F.expr(f"nullif(`{name}`, '')") for name in string_columns}
    )


def _build_csv_writer(df: DataFrame) -> DataFrameWriter:
    # Casting to string gives "2023-02-11 09:30:00", with fractional seconds only when nonzero.
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    first_column = df.columns[0]
    return (
        df.withColumns({name: F.col(name).cast("string") for name in timestamp_columns})
        # Spark has no BOM option, so prepend it to the header, which starts each file.
        .withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column).write.options(
            header=True,
            escape='"',
            lineSep="\n",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    )


def _export_partition_value(name: Column) -> Column:
    """Build an export's partition value. Spark escapes special characters such as ``/`` and ``%``.

    Names that are too long or contain NUL become a readable prefix plus a hash to avoid collisions.
    """
    is_invalid = (F.length(name) > _LONGEST_NAME) | name.contains("\0")
    stem = F.translate(F.left(name, F.lit(_LONGEST_STEM)), "\0", "_")
    hashed_name = F.concat(stem, F.lit("-"), F.left(F.sha2(name, 256), F.lit(32)))
    return F.concat(F.when(is_invalid, hashed_name).otherwise(name), F.lit(".csv"))


def _replace(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Write to a staging directory and swap it in, backing up the old export under ``_replaced``.

    Spark's overwrite mode deletes first, so a failed job or a mistyped path would lose data.
    """
    for name in files.children(spark, path):
        if not (
            name.startswith(("part-", f"{EXPORT_COLUMN}=")) and name.endswith(".csv")
        ):
            raise FileExistsError(
                f"{path} holds {name!r}, so it is not an export to replace"
            )
    folder, export_name = posixpath.split(path.rstrip("/"))
    staging_path, backup_path = (
        posixpath.join(folder, subdir, f"{uuid.uuid4().hex}-{export_name}")
        for subdir in ("_drafts", "_replaced")
    )
    writer.csv(staging_path)
    if files.exists(spark, path):
        files.move(spark, path, backup_path)
    files.move(spark, staging_path, path)
