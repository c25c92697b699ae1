"""A log-structured table whose write cost scales with batch size rather than table size.

Batch n is written as version n. Every four batches are compacted into one segment, every four such
segments into a larger one, and so on. Each row is rewritten O(log n) times, and a reader opens at
most three segments per level.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadlake.sources import files, versions

_COMPACTION_FAN_IN = 4
_PARTITION_COLUMN = "folder"


@dataclass(frozen=True)
class ChangeLog:
    """A change log at ``path``, with segments optionally partitioned by the ``folder_by`` column.

    ``merge`` reduces rows to those still needed. It must preserve the schema and be associative:
    merging subsets first must give the same result as merging all rows at once.
    """

    path: str
    merge: Callable[[DataFrame], DataFrame]
    folder_by: str | None = None

    def write(self, df: DataFrame, path: str) -> None:
        """Merge the rows of ``df`` and write them as one segment."""
        merged = self.merge(df)
        if self.folder_by is None:
            merged.write.parquet(path)
        else:
            partitioned = merged.withColumn(_PARTITION_COLUMN, F.col(self.folder_by))
            partitioned.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
                _PARTITION_COLUMN
            ).parquet(path)

    def compact(self, spark: SparkSession, schema: StructType, batches: int) -> None:
        """Run the compactions that are due once the log contains ``batches`` batches."""
        span = _COMPACTION_FAN_IN
        while batches % span == 0:
            segment_id = batches // span - 1
            if not files.exists(spark, self._segment(span, segment_id)):
                source_ids = range(
                    segment_id * _COMPACTION_FAN_IN,
                    (segment_id + 1) * _COMPACTION_FAN_IN,
                )
                source_paths = [
                    self._segment(span // _COMPACTION_FAN_IN, source_id)
                    for source_id in source_ids
                ]
                with versions.draft(spark, self._level(span), segment_id) as draft_path:
                    self.write(_read_parquet(spark, schema, source_paths), draft_path)
            span *= _COMPACTION_FAN_IN

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current state of the table, merged across all published batches."""
        batches = max(versions.list_published_versions(spark, self.path)) + 1
        return self.merge(_read_parquet(spark, None, self._cover(spark, batches)))

    def read_folders(
        self,
        spark: SparkSession,
        schema: StructType,
        batches: int,
        partition_values: Collection[object],
    ) -> DataFrame:
        """Read the given partitions from the first ``batches`` batches without merging rows."""
        partition_dirs = {f"{_PARTITION_COLUMN}={value}" for value in partition_values}
        paths = [
            f"{segment}/{name}"
            for segment in self._cover(spark, batches)
            for name in partition_dirs.intersection(files.children(spark, segment))
        ]
        return _read_parquet(spark, schema, paths)

    def _level(self, span: int) -> str:
        return self.path if span == 1 else f"{self.path}/_merged/{span}"

    def _segment(self, span: int, segment_id: int) -> str:
        return versions.version_path(self._level(span), segment_id)

    def _cover(self, spark: SparkSession, batches: int) -> list[str]:
        """List the fewest committed segments covering the first ``batches`` batches exactly once."""
        segments, start = [], 0
        while start < batches:
            span = 1
            while (
                next_span := span * _COMPACTION_FAN_IN
            ) + start <= batches and start % next_span == 0:
                if not files.exists(
                    spark, self._segment(next_span, start // next_span)
                ):
                    break
                span = next_span
            segments.append(self._segment(span, start // span))
            start += span
        return segments


def _read_parquet(
    spark: SparkSession, schema: StructType | None, paths: list[str]
) -> DataFrame:
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.option("recursiveFileLookup", True).parquet(*paths)
