"""Exactly-once sinks that use the batch ID as the table version and skip committed batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from threadlake.sources import files, versions
from threadlake.sources.change_log import ChangeLog
from threadlake.sources.scratch import Workspace


def _write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def publish_batch(
    rows: DataFrame,
    table: str,
    batch_id: int,
    write_fn: Callable[[DataFrame, str], None] = _write_parquet,
) -> None:
    """Publish a micro-batch idempotently, skipping the write if its table version already exists."""
    if files.exists(rows.sparkSession, versions.version_path(table, batch_id)):
        # Stateful operators commit their state only after their output is fully consumed.
        rows.write.format("noop").mode("append").save()
        return
    with versions.draft(rows.sparkSession, table, batch_id) as staging_path:
        write_fn(rows, staging_path)


def append_batch_to_log(log: ChangeLog, rows: DataFrame, batch_id: int) -> None:
    """Append a micro-batch to the change log and compact any segments it completes."""
    publish_batch(rows, log.path, batch_id, log.write)
    log.compact(rows.sparkSession, rows.schema, batch_id + 1)


def merge_into(changes: DataFrame, log: ChangeLog) -> DataStreamWriter:
    """Merge each micro-batch into a change log. Cost scales with batch size, not table size."""
    return changes.writeStream.foreachBatch(
        lambda rows, batch_id: append_batch_to_log(log, rows, batch_id)
    )


@contextmanager
def outside_stream(batch: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Stage a micro-batch temporarily and read it with ``spark`` instead of the streaming session.

    Stateful streaming queries run without adaptive query execution (AQE), which is needed to split
    a skewed collection across multiple write tasks.
    """
    with Workspace(spark) as workspace:
        path = workspace.new_path()
        batch.write.parquet(path)
        yield spark.read.schema(batch.schema).parquet(path)
