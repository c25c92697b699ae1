"""Shared defaults and Spark session configuration."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SITE_TIME_ZONE = "Asia/Shanghai"

MAX_GROUP_ROWS_KEY = "spark.threadlake.groupRows"
_DEFAULT_MAX_GROUP_ROWS = 100_000
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_SETTINGS_LOCK = threading.Lock()


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task may process.

    Larger groups are split across tasks. The setting affects work distribution, never results.
    """
    limit = int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(_DEFAULT_MAX_GROUP_ROWS)))
    if limit < 1:
        raise ValueError(f"{MAX_GROUP_ROWS_KEY} must be at least 1, got {limit}")
    return limit


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def configure_session(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Several copies of each batch are held off-heap, so Spark's 64 MB default would cost hundreds of
    megabytes per task. The limit does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4 * 2**20)


@contextmanager
def temporarily(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override session settings for a short block, where Spark has no per-operation option."""
    with _SETTINGS_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
