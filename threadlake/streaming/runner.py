"""Runner for streaming jobs that read files from an input directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from threadlake.settings import (
    SHUFFLE_PARTITIONS_KEY,
    configure_session,
    get_shuffle_partitions,
    temporarily,
)

StreamJob = Callable[[DataFrame, str], DataStreamWriter]

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_BYTES_PER_CORE_AND_BATCH = 256 * 2**20


def run_available_now(
    spark: SparkSession,
    job: StreamJob,
    inbox: str,
    schema: StructType | str,
    output: str,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> None:
    """Process new Parquet files in ``inbox``, resuming from ``<output>/_checkpoint``, then stop.

    Micro-batches are limited to ``files_per_batch`` files if set, and are otherwise sized by the
    cluster's core count. ``state_partitions`` defaults to the session's shuffle partition count.
    It cannot be changed after the first run, so size it for future data volume.
    """
    configure_session(spark)
    # By default, Spark silently skips files more than a week older than the latest file it has seen.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option(
            "maxBytesPerTrigger", num_cores * _BYTES_PER_CORE_AND_BATCH
        )
    writer = job(reader.parquet(inbox), output).trigger(availableNow=True)
    defaults = {
        key: value
        for key, value in _STATE_STORE_DEFAULTS.items()
        if not spark.conf.get(key, None)
    }
    with temporarily(
        spark,
        defaults
        | {SHUFFLE_PARTITIONS_KEY: state_partitions or get_shuffle_partitions(spark)},
    ):
        query = writer.start(checkpointLocation=f"{output}/_checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()
