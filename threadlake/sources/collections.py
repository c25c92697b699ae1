"""Named collections of records, stored in a single Parquet table.

There is one collection per question, answer or keyword, so partitioning by collection would create
millions of small files. Instead, the table is partitioned by a hash prefix of the name, and each
file is sorted by name. Reading one collection prunes to its partition and skips the row groups of
other collections.
"""

import hashlib
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from threadlake.sources.live_rows import read_live

SHARD_COLUMN = "shard"
_MAX_SHARD_DIGITS = 3


def append_collections(
    records: DataFrame, path: str, order: Sequence[str] = ()
) -> None:
    """Append each record to the collection named in its ``collection`` column.

    Within each file, a collection's records are sorted by ``order``.
    """
    append_shards(by_shard(records, order), path)


def by_shard(records: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add the shard partition column, then rebalance and sort the records for writing."""
    # Larger clusters write more shards. Readers check every prefix length, so a table can mix them.
    cores = records.sparkSession.sparkContext.defaultParallelism
    digits = min(max(math.ceil(math.log(cores, 16)), 1), _MAX_SHARD_DIGITS)
    return (
        records.withColumn(
            SHARD_COLUMN, F.expr(f"left(sha2(collection, 256), {digits})")
        )
        # Unlike repartition, rebalance splits a skewed shard across multiple tasks.
        .hint("rebalance", SHARD_COLUMN).sortWithinPartitions(
            SHARD_COLUMN, "collection", *order
        )
    )


def append_shards(arranged: DataFrame, path: str) -> None:
    """Append the output of ``by_shard`` as Parquet, partitioned by shard."""
    arranged.write.mode("append").partitionBy(SHARD_COLUMN).parquet(path)


def read_collections(
    spark: SparkSession,
    path: str,
    schema: StructType,
    names: Iterable[str] | None = None,
    within: list[int] | None = None,
) -> DataFrame:
    """Read the named collections (all by default) via ``read_live``, with an explicit schema."""
    storage_schema = StructType(
        [*schema.fields, StructField(SHARD_COLUMN, StringType())]
    )
    records = read_live(spark, path, storage_schema, within)
    if names is not None:
        names = list(names)
        shards = [
            hashlib.sha256(name.encode()).hexdigest()[:digits]
            for name in names
            for digits in range(1, _MAX_SHARD_DIGITS + 1)
        ]
        records = records.where(
            F.col(SHARD_COLUMN).isin(shards) & F.col("collection").isin(names)
        )
    return records.select(*schema.names)
