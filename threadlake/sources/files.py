"""Directory operations on any file system Spark supports (HDFS, object stores, local disk).

PySpark has no public file system API, so all Hadoop FileSystem calls are isolated in this module.
"""

from urllib.parse import unquote

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted, non-hidden entry names, or an empty list if it is missing."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths from the JVM as one string; a Py4J call per path would be much slower.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    names = (path.rpartition("/")[2] for path in joined_paths.split("\0"))
    return sorted(name for name in names if name and not name.startswith(("_", ".")))


def uri_prefix_pattern(spark: SparkSession, folder: str) -> str:
    """Return a regex matching the ``folder`` prefix in the URI of any file under it."""
    fs, hadoop_path = _locate(spark, folder)
    return (
        rf"\A[^/]*(?://[^/]*)?+(?:/[^/]+){{{fs.makeQualified(hadoop_path).depth()}}}/"
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising ``FileExistsError`` if the target exists."""
    fs, source_path = _locate(spark, source)
    _, target_path = _locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def row_groups(spark: SparkSession, uri: str) -> int:
    """Count the row groups in a Parquet file, given its URI from ``DataFrame.inputFiles``."""
    fs, hadoop_path = _locate(spark, unquote(uri))
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
    return reader.readFooter(fs.getConf(), hadoop_path).getBlocks().size()


class ManagedFolder:
    """A directory created by this process, which never deletes directories it did not create."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _locate(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the Spark application's JVM shuts down."""
        self._system.deleteOnExit(self._location)
