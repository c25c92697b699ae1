"""Input table schemas and readers. Each table is stored at ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadlake.settings import configure_session
from threadlake.sources import run_ranges
from threadlake.sources.live_rows import read_live
from threadlake.sources.sizes import ensure_parallelism

_MIN_BYTES_PER_PARSING_TASK = 750_000

RECORD_TABLES = ("card_records", "answer_records", "comment_records")
SCHEMAS = {
    # One fetched page per row. Rows with the same capture_id are duplicates.
    "captures": """
        capture_id BIGINT, run_id BIGINT, kind STRING, subject_id STRING, url STRING,
        fetched_at TIMESTAMP_NTZ, payload STRING""",
    # One request to the fetcher per row.
    "crawl_runs": """
        run_id BIGINT, kind STRING, subject_id STRING, collection STRING,
        started_at TIMESTAMP_NTZ""",
    # Responses saved as bytes. Rows with the same response_id are duplicates.
    "raw_responses": """
        response_id BIGINT, kind STRING, subject_id STRING, url STRING,
        fetched_at TIMESTAMP_NTZ, body BINARY""",
    # Listing cards, feed answers and comments stored by earlier harvests.
    "card_records": """
        record_id BIGINT, stored_at TIMESTAMP_NTZ, collection STRING, kind STRING,
        subject_id STRING, is_article BOOLEAN, title STRING, answer_url STRING,
        question_id STRING, answer_id STRING, author_url STRING, author_name STRING,
        edited_text STRING, published_text STRING, action_text STRING, body STRING""",
    "answer_records": """
        record_id BIGINT, stored_at TIMESTAMP_NTZ, collection STRING, question_id STRING,
        answer_id STRING, title STRING, author_id STRING, author_name STRING, body STRING,
        published_at TIMESTAMP_NTZ, edited_at TIMESTAMP_NTZ, agree_count BIGINT,
        comment_count BIGINT, thanks_count BIGINT""",
    "comment_records": """
        record_id BIGINT, stored_at TIMESTAMP_NTZ, collection STRING, answer_id STRING,
        comment_id STRING, parent_id STRING, author_name STRING, published_at TIMESTAMP_NTZ,
        body_raw STRING, like_count BIGINT, dislike_count BIGINT, child_comment_count BIGINT""",
    # Requests to update one field of a stored card.
    "field_updates": """
        update_id BIGINT, record_id BIGINT, field_name STRING, new_value STRING,
        issued_at TIMESTAMP_NTZ""",
    # Whole CSV files written by earlier search and topic harvests.
    "export_files": """
        file_id BIGINT, file_name STRING, kind STRING, subject_id STRING,
        written_at TIMESTAMP_NTZ, content STRING""",
    # Listings with malformed markup, not associated with any run.
    "damaged_listings": """
        capture_id BIGINT, kind STRING, subject_id STRING, url STRING, fetched_at TIMESTAMP_NTZ,
        payload STRING""",
    # First-page URL templates, one row per capture kind.
    "url_templates": "kind STRING, url_template STRING",
    # Saved searches.
    "search_keywords": """
        search_id BIGINT, keyword STRING, time_interval STRING, answers_only BOOLEAN,
        as_of TIMESTAMP_NTZ""",
    # Web pages from other sites.
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def column_names(table_name: str) -> list[str]:
    """Return a table's declared columns."""
    return [column.split()[0] for column in SCHEMAS[table_name].split(",")]


def table_path(folder: str, table_name: str) -> str:
    """Return an input table's path, which may be a single file or a folder."""
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, regardless of its partition layout.

    Record tables are read with updates applied and superseded rows excluded.
    """
    if table_name in RECORD_TABLES:
        return read_live(
            spark,
            table_path(folder, table_name),
            StructType.fromDDL(SCHEMAS[table_name]),
        )
    table = spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(folder, table_name)
    )
    return table.selectExpr(*column_names(table_name))


def read_for_parsing(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table with enough partitions to spread expensive parsing across cores.

    Also configures the session so that rows are sent to Python workers in small batches.
    """
    configure_session(spark)
    partition_kwargs = {"by": "record_id"} if table_name in RECORD_TABLES else {}
    return ensure_parallelism(
        read_table(spark, folder, table_name),
        _MIN_BYTES_PER_PARSING_TASK,
        **partition_kwargs,
    )


def read_captures(
    spark: SparkSession, folder: str, *kinds: str, runs: DataFrame | None = None
) -> DataFrame:
    """Read the captured pages of the given kinds (all by default) for parsing.

    If the table is partitioned by kind and ``run_ranges``, only partitions that may contain a
    ``run_id`` from ``runs`` are listed and read. The result may still include other runs' captures.
    """
    path = table_path(folder, "captures")
    kind_paths = [] if runs is None else [f"{path}/kind={kind}" for kind in kinds]
    if range_folders := run_ranges.list_range_folders(spark, kind_paths):
        configure_session(spark)
        matched_folders, run_filter = run_ranges.prune_range_folders(
            range_folders, runs
        )
        pruned_captures = (
            spark.read.schema(SCHEMAS["captures"])
            .option("basePath", path)
            .parquet(*matched_folders)
        )
        captures = ensure_parallelism(
            pruned_captures, _MIN_BYTES_PER_PARSING_TASK
        ).where(run_filter)
        return captures.selectExpr(*column_names("captures"))
    captures = read_for_parsing(spark, folder, "captures")
    return captures.where(F.col("kind").isin(*kinds)) if kinds else captures


def check_schemas(spark: SparkSession, folder: str, *table_names: str) -> None:
    """Raise ``ValueError`` if a declared column is missing from a table or has the wrong type.

    Reading with a declared schema would silently fill a missing column with nulls.
    """
    errors = []
    for table_name in table_names:
        actual_types = dict(spark.read.parquet(table_path(folder, table_name)).dtypes)
        errors += [
            f"{table_name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in read_table(spark, folder, table_name).dtypes
            if actual_types.get(column) != expected_type
        ]
    if errors:
        raise ValueError("; ".join(errors))
