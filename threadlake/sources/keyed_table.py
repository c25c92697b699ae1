"""Copy-on-write updates for a large table that rewrite only the files with affected records.

``<table>/_key_index`` maps each ``record_id`` to its file, using one 64-bit bitmap word per file
and range of 64 ids. Files are immutable, so each is indexed once, when a revision first sees it.

Compaction is also a revision. It uses the same index to find files containing superseded rows.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadlake.concurrency import run_concurrently
from threadlake.sources import collections, files, live_rows, versions
from threadlake.sources.scratch import Workspace

_INDEX, _REQUESTS = "_key_index", "_requests"
_METADATA_DIRS = (live_rows.RETIRED, live_rows.EXPIRED_DIR, _REQUESTS)
_WORD = "shiftright(record_id, 6)"
_BIT = "shiftleft(1L, int(record_id & 63))"
# Any other folder would be read as a partition column, which a rewritten file would lose.
_COLLECTION_FILE_PATTERN = re.compile(
    rf"(?:{live_rows.REVISED}/)?(?:(?:version|shard)=[^/]*/)*[^/]+"
)
_SHARD_FOLDER_PATTERN = re.compile(rf"{collections.SHARD_COLUMN}=[^/]*/")


@dataclass(frozen=True)
class KeyedTable:
    """A ``collections`` table keyed by a unique ``record_id``. Supports one writer at a time."""

    spark: SparkSession
    path: str

    def revise(
        self, requests_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Rewrite files containing a requested ``record_id``, applying ``transform`` to their rows.

        ``transform`` must preserve the ids and may add columns. All files are replaced atomically.
        Returns the names of the replaced files. Requests for unknown records are ignored.
        """
        with Workspace(self.spark) as workspace:
            matched_df = workspace.stage(self._locate(requests_df, self._live_files()))
            if affected_files := _collect_file_names(matched_df):
                current_df = live_rows.exclude_superseded(
                    self._rows(affected_files), self.path
                )
                self._replace(
                    affected_files,
                    transform(current_df),
                    {_REQUESTS: matched_df.select(*requests_df.columns)},
                )
            return sorted(affected_files)

    def compact(
        self, expired: DataFrame | None = None, small_bytes: int = 2**23
    ) -> list[str]:
        """Rewrite files to remove superseded rows and rows whose ``record_id`` is in ``expired``.

        A file smaller than ``small_bytes`` is merged with any other files in its shard that are
        small or have rows to delete. After compaction, readers skip all existing tombstones.
        Remaining rows keep their ids and values. All files are replaced atomically.
        Returns the names of the replaced files.
        """
        spark, live_files = self.spark, self._live_files()
        tombstone_versions = live_rows.list_tombstone_versions(
            spark, self.path, live_rows.get_last_compacted_version(spark, self.path)
        )
        delete_ids_df = live_rows.read_superseded_ids(
            spark, self.path, tombstone_versions
        )
        delete_ids_df = (
            delete_ids_df
            if expired is None
            else delete_ids_df.union(expired.select("record_id"))
        )
        with Workspace(spark) as workspace:
            matched_df, small_files = run_concurrently(
                spark,
                lambda: workspace.stage(self._locate(delete_ids_df, live_files)),
                lambda: _collect_file_names(
                    self._ids(live_files).where(F.col("bytes") < small_bytes)
                ),
            )
            affected_files = _collect_file_names(matched_df)
            candidates_per_shard = Counter(
                map(_get_shard_prefix, affected_files | small_files)
            )
            affected_files |= {
                name
                for name in small_files
                if candidates_per_shard[_get_shard_prefix(name)] > 1
            }
            if affected_files:
                source_df = self._rows(affected_files)
                deleted_ids_df = matched_df.select("record_id")
                retained_df = source_df.join(deleted_ids_df, "record_id", "anti").to(
                    source_df.schema
                )
                metadata = (
                    {} if expired is None else {live_rows.EXPIRED_DIR: deleted_ids_df}
                )
                self._replace(
                    affected_files,
                    retained_df,
                    metadata,
                    folded=max(tombstone_versions, default=None),
                )
            return sorted(affected_files)

    def fulfilled(self, schema: StructType) -> DataFrame:
        """Read the requests that matched a record, across all committed revisions."""
        committed_versions = set(self._versions(live_rows.REVISED)).intersection(
            self._versions(_REQUESTS)
        )
        return versions.read_versions(
            self.spark, f"{self.path}/{_REQUESTS}", committed_versions, schema
        )

    def _replace(
        self,
        file_names: set[str],
        replacement_df: DataFrame,
        metadata: dict[str, DataFrame],
        folded: int | None = None,
    ) -> None:
        """Atomically replace the given files with ``replacement_df`` and publish ``metadata``.

        If set, ``folded`` is recorded as the last compacted tombstone version.
        """
        metadata = {live_rows.RETIRED: self._listed(file_names).coalesce(1), **metadata}
        # Skip version numbers used by a failed revision's metadata, so that it never takes effect.
        next_version = 1 + max(
            (
                version
                for metadata_dir in _METADATA_DIRS
                for version in self._versions(metadata_dir)
            ),
            default=-1,
        )
        with versions.draft(
            self.spark, f"{self.path}/{live_rows.REVISED}", next_version
        ) as draft_path:
            if folded is not None:
                files.ManagedFolder(
                    self.spark, f"{draft_path}/{live_rows.FOLDED}/{folded}"
                )
            run_concurrently(
                self.spark,
                partial(
                    collections.append_collections,
                    replacement_df,
                    draft_path,
                    ["record_id"],
                ),
                *(
                    partial(
                        versions.publish,
                        metadata_df,
                        f"{self.path}/{metadata_dir}",
                        next_version,
                    )
                    for metadata_dir, metadata_df in metadata.items()
                ),
            )

    def _live_files(self) -> set[str]:
        spark = self.spark
        prefix_pattern = files.uri_prefix_pattern(self.spark, self.path)
        file_uris = live_rows.read_live(spark, self.path, StructType()).inputFiles()
        file_names = {re.sub(prefix_pattern, "", uri) for uri in file_uris}
        file_names = {
            name for name in file_names if not name.startswith(live_rows.TOMBSTONES)
        }
        if unexpected_files := sorted(
            name for name in file_names if not _COLLECTION_FILE_PATTERN.fullmatch(name)
        ):
            raise ValueError(
                f"{self.path} is not a folder of collections: it holds {unexpected_files[0]}"
            )
        return file_names.difference(live_rows.list_retired_files(spark, self.path))

    def _locate(self, requests_df: DataFrame, live_files: set[str]) -> DataFrame:
        """Filter to requests whose record is in ``live_files`` and add the matching ``file``."""
        keyed_df = requests_df.selectExpr("*", f"{_WORD} AS word")
        return keyed_df.join(self._index(live_files), "word").where(
            f"bits & {_BIT} <> 0"
        )

    def _index(self, live_files: set[str]) -> DataFrame:
        """Index any new files and return the ``(file, word, bits)`` entries for ``live_files``."""
        spark = self.spark
        index_path = f"{self.path}/{_INDEX}"
        schema = "file STRING, word BIGINT, bits BIGINT"
        index_df = versions.read_versions(
            spark, index_path, self._versions(_INDEX), schema
        )
        if unindexed_files := live_files - _collect_file_names(index_df):
            grouped_ids = self._ids(unindexed_files).groupBy("file", F.expr(_WORD))
            versions.publish(
                grouped_ids.agg(F.bit_or(F.expr(_BIT))).toDF("file", "word", "bits"),
                index_path,
            )
        index_df = versions.read_versions(
            spark, index_path, self._versions(_INDEX), schema
        )
        return index_df.join(self._listed(live_files), "file", "semi")

    def _listed(self, file_names: set[str]) -> DataFrame:
        return self.spark.createDataFrame(
            pa.table({"file": pa.array(file_names, pa.string())})
        )

    def _ids(self, file_names: set[str]) -> DataFrame:
        """Read each ``record_id`` in the given files, with its ``file`` and file size in ``bytes``."""
        return self._read(
            self.spark.read.schema("record_id BIGINT"), file_names
        ).select(
            "record_id",
            live_rows.relative_file_path(self.spark, self.path).alias("file"),
            F.col("_metadata.file_size").alias("bytes"),
        )

    def _rows(self, file_names: set[str]) -> DataFrame:
        return self._read(
            self.spark.read.option("mergeSchema", True), sorted(file_names)
        )

    def _read(self, reader: DataFrameReader, file_names: Iterable[str]) -> DataFrame:
        return reader.parquet(*(f"{self.path}/{unquote(name)}" for name in file_names))

    def _versions(self, name: str) -> list[int]:
        return versions.list_published_versions(self.spark, f"{self.path}/{name}")


def _collect_file_names(df: DataFrame) -> set[str]:
    # Safe to collect: at most one row per file, and the driver already holds the file listing.
    return {row.file for row in df.select("file").distinct().collect()}


def _get_shard_prefix(name: str) -> str:
    return "".join(_SHARD_FOLDER_PATTERN.findall(name))
