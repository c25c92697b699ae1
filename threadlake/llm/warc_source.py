"""The ``warc`` data source: web archives as a table with one row per record.

Read with ``read_warc``. To write, call ``register_warc(spark)`` and then
``df.write.format("warc").mode("append").save(path)``. Tasks open files through PyArrow, so the
path may be local, on HDFS or in an object store.

Read options: ``payloads`` (false skips all content blocks) and ``bytesPerPartition``.
Write options: ``compression`` (``gzip`` or ``none``) and ``bytesPerFile``.
"""

import gzip
import io
import operator
import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from threadlake.llm import warc_format

# Columns that map to one header field each. Filters on them are evaluated before a block is read.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
# ``headers`` contains all fields. The block of an HTTP record is split into ``http_headers`` and
# ``payload``, which keeps any transfer or content encoding; other blocks go entirely in ``payload``.
SCHEMA = pa.schema(
    {
        **dict.fromkeys(HEADER_COLUMNS, pa.string()),
        "content_length": pa.int64(),
        "file": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)
_FILTERABLE_COLUMNS = {(name,) for name in (*HEADER_COLUMNS, "content_length", "file")}
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}
_BATCH_ROWS, _BATCH_BYTES = 4096, 4 * 2**20
_TARGET_FILE_BYTES = 128 * 2**20


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` format and enable filter pushdown for Python data sources.

    Also sets the thread's active session, because Spark resolves Python data sources through it.
    """
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession, path: str, where: Column | str = "true", **options: object
) -> DataFrame:
    """Read WARC records from a file or directory, pushing the ``where`` filter down to the reader.

    A corrupt archive raises an error naming the file. An empty file or directory yields no records.
    """
    register_warc(spark)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    reader = (
        spark.read.format("warc")
        .option("bytesPerPartition", max_partition_bytes)
        .options(**options)
    )
    # Spark reuses one Python reader per load, so filters pushed down for one use of the DataFrame
    # would leak into its other uses. observe() acts as a barrier to further pushdown.
    return (
        reader.load(path).where(where).observe(f"warc-{uuid.uuid4().hex}", F.count("*"))
    )


class WarcDataSource(datasource.DataSource):
    """Reads a WARC file or a directory of them, and appends files to a directory."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(SCHEMA)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only ever appended to; write to a new folder instead"
            )
        return WarcWriter(self.options)


class WarcReader(datasource.DataSourceReader):
    """Bin-packs whole files into partitions and filters on record headers before reading blocks."""

    def __init__(self, options: dict[str, str], columns: list[str]):
        self.path = options["path"]
        self.columns = columns
        self.filters = []
        self.partition_bytes = int(options.get("bytesPerPartition", _TARGET_FILE_BYTES))
        self.with_blocks = options.get("payloads", "true").lower() == "true" and bool(
            {"http_headers", "payload"} & set(columns)
        )

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        for condition in filters:
            if _is_supported_filter(condition):
                self.filters.append(condition)
            else:
                yield condition

    def partitions(self) -> list[datasource.InputPartition]:
        fs, root = _locate(self.path)
        file_infos = [fs.get_file_info(root)]
        if not file_infos[0].is_file:
            file_infos = fs.get_file_info(FileSelector(root, recursive=True))
        file_groups, group_bytes = [[]], 0
        for file in sorted(file_infos, key=lambda file: (-(file.size or 0), file.path)):
            relative_path = file.path.removeprefix(root)
            if file.is_file and "/_" not in relative_path and "/." not in relative_path:
                if file_groups[-1] and group_bytes + file.size > self.partition_bytes:
                    file_groups, group_bytes = [*file_groups, []], 0
                file_groups[-1].append(file.path)
                group_bytes += file.size
        return [datasource.InputPartition(group) for group in file_groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(map(SCHEMA.field, self.columns))
        rows, batch_bytes = [], 0
        for path in partition.value:
            for row in self._rows(path):
                rows.append(row)
                batch_bytes += row["content_length"]
                if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, path: str) -> Iterator[dict]:
        def headers_to_row(headers: dict[str, str]) -> dict:
            fields = {
                column: headers.get(name.lower())
                for column, name in HEADER_COLUMNS.items()
            }
            return fields | {
                "content_length": int(headers["content-length"]),
                "file": path,
            }

        def matches_filters(headers: dict[str, str]) -> bool:
            row = headers_to_row(headers)
            return all(_evaluate_filter(condition, row) for condition in self.filters)

        with io.BufferedReader(
            _locate(self.path)[0].open_input_file(path), 2**20
        ) as file:
            try:
                for headers, block in warc_format.read_records(
                    file, matches_filters, self.with_blocks
                ):
                    row = headers_to_row(headers) | {
                        "headers": headers,
                        "payload": block,
                    }
                    if block and (row["content_type"] or "").lower().startswith(
                        "application/http"
                    ):
                        http_headers, _, row["payload"] = block.partition(b"\r\n\r\n")
                        row["http_headers"] = http_headers.decode("latin-1")
                    yield row
            except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
                raise ValueError(f"{path} is damaged: {error}") from error


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes rows with any subset of the ``SCHEMA`` columns; ``headers`` supplies extra fields.

    Missing payload digests are computed, and the payload of a ``revisit`` is hashed but not stored.
    Tasks write to a hidden staging directory, and only files from committed attempts are published.
    """

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.drafts = f"_drafts-{uuid.uuid4().hex}"
        self.file_bytes = int(options.get("bytesPerFile", _TARGET_FILE_BYTES))
        self.compressed = {"gzip": True, "none": False}[
            options.get("compression", "gzip")
        ]

    def write(self, batches: Iterable[pa.RecordBatch]) -> _WarcCommitMessage:
        fs, root = _locate(self.path)
        fs.create_dir(f"{root}/{self.drafts}")
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), 256)
            for row in batch[start : start + 256].to_pylist()
        )
        records = map(self._serialised, rows)
        file_names = []
        for first_record in records:
            file_names.append(f"part-{uuid.uuid4().hex}.warc" + ".gz" * self.compressed)
            staging_path = f"{root}/{self.drafts}/{file_names[-1]}"
            with fs.open_output_stream(
                staging_path, compression=None, buffer_size=2**20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        fs, root = _locate(self.path)
        for message in messages:
            for name in message.names:
                fs.move(f"{root}/{self.drafts}/{name}", f"{root}/{name}")
        self._remove_drafts()

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        self._remove_drafts()

    def _remove_drafts(self) -> None:
        fs, root = _locate(self.path)
        fs.create_dir(f"{root}/{self.drafts}")
        fs.delete_dir(f"{root}/{self.drafts}")

    def _serialised(self, row: dict) -> bytes:
        payload = row.get("payload") or b""
        row["payload_digest"] = row.get(
            "payload_digest"
        ) or warc_format.labelled_digest(payload)
        block = b"" if row.get("record_type") == "revisit" else payload
        if row.get("http_headers") is not None:
            block = (
                row["http_headers"].encode("latin-1", "replace") + b"\r\n\r\n" + block
            )
        fields = {name: row.get(column) for column, name in HEADER_COLUMNS.items()}
        reserved_names = {name.lower() for name in (*fields, "Content-Length")}
        fields.update(
            field
            for field in row.get("headers") or ()
            if field[0].lower() not in reserved_names
        )
        record = warc_format.serialise_record(fields, block)
        return warc_format.gzip_member(record) if self.compressed else record


def _locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow filesystem and a path within it."""
    stripped_path = re.sub(r"\Afile:(?://(?=/))?", "", path)
    scheme, is_remote, remainder = stripped_path.partition(":/")
    if not is_remote:
        return LocalFileSystem(), os.path.abspath(stripped_path)
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:/{quote(remainder, safe='/:@')}"
    fs, fs_path = FileSystem.from_uri(uri)
    return fs, fs_path.rstrip("/")


def _is_supported_filter(condition: datasource.Filter) -> bool:
    if isinstance(condition, datasource.Not):
        return _is_supported_filter(condition.child)
    supported_types = (*_COMPARISONS, datasource.IsNull, datasource.IsNotNull)
    return (
        isinstance(condition, supported_types)
        and condition.attribute in _FILTERABLE_COLUMNS
    )


def _evaluate_filter(condition: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a filter with SQL three-valued logic: a comparison with null returns None."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, datasource.IsNull | datasource.IsNotNull):
        return (value is None) == isinstance(condition, datasource.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
