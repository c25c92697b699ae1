"""Storage for harvested records: schemas, record IDs and output format (table or CSV).

Stored records include every column of their record table. In table format they use the same path
as that input table, so a harvest's output directory is valid input for jobs on stored records.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadlake.sources import collections, csv_exports, files, row_ids, tables
from threadlake.sources.scratch import staging_scope

# Maps each output format to its (partitioning function, partition column, write function).
_LAYOUTS = {
    "table": (
        collections.by_shard,
        collections.SHARD_COLUMN,
        collections.append_shards,
    ),
    "csv": (
        csv_exports.by_export,
        csv_exports.EXPORT_COLUMN,
        csv_exports.append_exports,
    ),
}
FORMATS = tuple(_LAYOUTS)

# SQL types of all non-string record columns.
_COLUMN_TYPES = {
    "record_id": "BIGINT",
    "capture_id": "BIGINT",
    "source_capture_id": "BIGINT",
    "dropped_bytes": "BIGINT",
    "pos": "INT",
    "run_id": "BIGINT",
    "page_no": "INT",
    "is_article": "BOOLEAN",
    "is_cut": "BOOLEAN",
    "is_reply": "BOOLEAN",
    "published_at": "TIMESTAMP_NTZ",
    "edited_at": "TIMESTAMP_NTZ",
    "stored_at": "TIMESTAMP_NTZ",
    "agree_count": "BIGINT",
    "comment_count": "BIGINT",
    "thanks_count": "BIGINT",
    "like_count": "BIGINT",
    "dislike_count": "BIGINT",
    "child_comment_count": "BIGINT",
}


def get_column_type(name: str) -> str:
    """Return a column's SQL type, which is the same in every record table."""
    return _COLUMN_TYPES.get(name, "STRING")


@dataclass(frozen=True)
class RecordStore:
    """A harvest's target record table, result columns and storage format."""

    table: str
    columns: Sequence[str]
    output_format: str = "table"

    def __post_init__(self):
        if self.output_format not in FORMATS:
            raise ValueError(
                f"the output format must be one of {FORMATS}: {self.output_format!r}"
            )

    def in_format(self, output_format: str) -> "RecordStore":
        """Return a copy of this store with the given output format."""
        return replace(self, output_format=output_format)

    def path_in(self, output_dir: str) -> str:
        """Return the records' path in a job's output directory. Each format has a separate path."""
        is_csv = self.output_format == "csv"
        return (
            f"{output_dir}/exports"
            if is_csv
            else tables.table_path(output_dir, self.table)
        )

    def append(self, records: DataFrame, path: str, table: str | None = None) -> range:
        """Append records, assigning a ``record_id`` and setting ``stored_at`` to the fetch time.

        Returns the assigned IDs, which are greater than all previous IDs. If ``path`` is a draft
        version, ``table`` is the directory it will be published to.
        """
        spark, table = records.sparkSession, table or path

        def get_next_record_id() -> int:
            if not files.children(spark, table):
                return 0
            max_id = self.read(spark, table).agg(F.max("record_id")).first()[0]
            return 0 if max_id is None else max_id + 1

        partition_and_sort, partition_column, write = _LAYOUTS[self.output_format]
        df = records.withColumn("stored_at", F.col("fetched_at")).select(
            *self._names()[:-1]
        )
        sort_columns = [
            name for name in ("capture_id", "pos", "legacy_id") if name in self.columns
        ]
        reserve_ids = partial(
            row_ids.claim_ids, spark, table, first_free=get_next_record_id
        )
        with staging_scope(spark) as workspace:
            with_ids, id_range = row_ids.assign_record_ids(
                workspace.stage(partition_and_sort(df, sort_columns)), reserve_ids
            )
            write(with_ids.sortWithinPartitions(partition_column, "record_id"), path)
        return id_range

    def schema(self) -> StructType:
        """Return the schema of the stored records."""
        return StructType.fromDDL(
            ", ".join(f"{name} {get_column_type(name)}" for name in self._names())
        )

    def read(
        self,
        spark: SparkSession,
        path: str,
        names: Iterable[str] | None = None,
        within: list[int] | None = None,
    ) -> DataFrame:
        """Read the named collections (all by default) using the store's schema.

        If ``within`` is set, all records in those versions are returned; others may be omitted.
        """
        if self.output_format == "table":
            return collections.read_collections(
                spark, path, self.schema(), names, within
            )
        records = csv_exports.read_csv(spark, path, self.schema(), within)
        return (
            records
            if names is None
            else records.where(F.col("collection").isin(list(names)))
        )

    def result(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read all records in a job's output directory and select the result columns."""
        return self.read(spark, self.path_in(output_dir)).select(*self.columns)

    def _names(self) -> list[str]:
        id_column, *data_columns = tables.column_names(self.table)
        return list(dict.fromkeys([*self.columns, *data_columns, id_column]))


_POSITION_COLUMNS = ("capture_id", "pos", "collection")
_RUN_POSITION_COLUMNS = ("capture_id", "pos", "run_id", "collection")
_ANSWER_COLUMNS = (
    "question_id",
    "answer_id",
    "title",
    "author_id",
    "author_name",
    "body",
    "published_at",
    "edited_at",
    "agree_count",
    "comment_count",
    "thanks_count",
)
_CARD_COLUMNS = (
    "question_id",
    "answer_id",
    "author_url",
    "author_name",
    "published_text",
    "edited_text",
    "action_text",
    "body",
    "agree_count",
    "comment_count",
)
_TITLED_CARD_COLUMNS = ("is_article", "title", "answer_url", *_CARD_COLUMNS)
_COMMENT_COLUMNS = (
    "comment_id",
    "parent_id",
    "author_name",
    "published_at",
    "body_raw",
    "like_count",
    "dislike_count",
    "child_comment_count",
)
_THREAD_COLUMNS = ("root_id", "is_reply", *_COMMENT_COLUMNS)

_answer_store = partial(RecordStore, "answer_records")
FEED_ANSWERS = _answer_store((*_RUN_POSITION_COLUMNS, "page_no", *_ANSWER_COLUMNS))
SEARCHED_ANSWERS = _answer_store((*_POSITION_COLUMNS, "page_no", *_ANSWER_COLUMNS))
STREAMED_ANSWERS = _answer_store((*_POSITION_COLUMNS, *_ANSWER_COLUMNS))

_card_store = partial(RecordStore, "card_records")
QUESTION_CARDS = _card_store((*_RUN_POSITION_COLUMNS, *_CARD_COLUMNS))
SEARCH_CARDS = _card_store(
    (*_RUN_POSITION_COLUMNS, "keyword", "is_article", "answer_url", *_CARD_COLUMNS)
)
EXPANDED_CARDS = _card_store((*SEARCH_CARDS.columns, "source_capture_id", "is_cut"))
TOPIC_CARDS = _card_store((*_RUN_POSITION_COLUMNS, "topic_id", *_TITLED_CARD_COLUMNS))
STREAMED_CARDS = _card_store(
    (*_RUN_POSITION_COLUMNS, "kind", "subject_id", *_TITLED_CARD_COLUMNS)
)

_comment_store = partial(RecordStore, "comment_records")
ROOT_COMMENTS = _comment_store(
    (*_RUN_POSITION_COLUMNS, "page_no", "answer_id", *_COMMENT_COLUMNS)
)
THREADS = _comment_store(
    (*_RUN_POSITION_COLUMNS, "page_no", "answer_id", *_THREAD_COLUMNS)
)
TOPIC_COMMENTS = _comment_store(
    ("topic_id", *_POSITION_COLUMNS, "answer_id", *_COMMENT_COLUMNS)
)
TOPIC_THREADS = _comment_store(
    ("topic_id", "answer_id", *_POSITION_COLUMNS, *_THREAD_COLUMNS)
)
QUESTION_COMMENTS = _comment_store(
    ("question_id", *_POSITION_COLUMNS, "answer_id", *_COMMENT_COLUMNS)
)
QUESTION_THREADS = _comment_store(
    ("question_id", "answer_id", *_POSITION_COLUMNS, *_THREAD_COLUMNS)
)
RESPONSE_COMMENTS = _comment_store(
    (*_POSITION_COLUMNS, "kind", "subject_id", *_COMMENT_COLUMNS, "dropped_bytes")
)

IMPORT_STORES = {
    "card": _card_store(("legacy_id", "collection", *_TITLED_CARD_COLUMNS)),
    "feed": _answer_store(("legacy_id", "collection", *_ANSWER_COLUMNS)),
    "comment": _comment_store(
        ("legacy_id", "collection", "answer_id", *_COMMENT_COLUMNS)
    ),
}
