"""Parse CSV files of any size into records, using multiple tasks per file.

Spark reads a multiline CSV file in a single task, because a task cannot tell whether its byte range
starts inside a quoted field. That depends only on the parity of the preceding quotes. This module
therefore reads byte ranges in parallel into chunks of whole lines, and computes each chunk's quote
parity and the number of records starting in it for both possible quote states. Running sums over
these statistics resolve each chunk's state, so only the few records that span chunk boundaries need
to be reassembled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.operators.sequences import with_window_measures, sum_before
from threadlake.operators.skew import skew_join
from threadlake.settings import temporarily
from threadlake.sources.csv_exports import LISTING_PARALLELISM_KEY
from threadlake.sources.scratch import stage

RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n)|")++'
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'
_CHUNK_ORDER = ["range_start", "chunk_no"]
_CHUNK_KEY = ["file_id", *_CHUNK_ORDER]


def read_lines(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """Recursively read files matching ``glob`` by byte range, with one ``value`` row per line."""
    reader = spark.read.options(
        pathGlobFilter=glob, recursiveFileLookup=True, lineSep="\n"
    )
    with temporarily(
        spark, {LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}
    ):
        return reader.text(folder)


def read_records(
    spark: SparkSession,
    folder: str,
    chunk_bytes: int = 2**16,
    max_record_bytes: int = 2**27,
) -> DataFrame:
    """Return one row per record in the CSV files under ``folder``.

    Each row has the file's ``file_id``, ``path``, ``modified`` and ``header``, plus ``record_no``,
    ``record`` and ``fields``. Chunks are materialized so the byte ranges are never replanned.
    The BOM and blank lines are skipped, and ``record_no`` starts at 1 after the header.
    An unclosed quote turns the rest of a file into one record, so records larger than
    ``max_record_bytes`` are returned as per-chunk fragments, each with empty ``fields``.
    """
    chunks = stage(_build_chunks(read_lines(spark, folder, "*.csv"), chunk_bytes))
    states, headers = _resolve_chunk_states(chunks.drop("text"))
    resolved_chunks = (
        skew_join(
            chunks,
            headers,
            ["file_id"],
            "left",
            salt_by=_CHUNK_ORDER,
            key_counts=headers,
        )
        .drop("count")
        .join(states, _CHUNK_KEY, "left")
        .fillna({"quoted": False, "records_before": 0})
        .withColumn("header", F.expr(split_fields_sql("coalesce(header, first)")))
    )

    segments = (
        resolved_chunks.withColumn(
            "pieces",
            F.regexp_extract_all(_balance_quotes("quoted"), F.lit(RECORD_PATTERN), 0),
        )
        .withColumn("count", F.size("pieces"))
        .selectExpr("* EXCEPT (text, pieces)", "posexplode_outer(pieces)")
        .withColumns(
            {
                "continues": F.expr("quoted AND pos = 0"),
                "goes_on": F.expr("quoted <> odd AND pos = count - 1"),
                "record_no": F.expr("records_before + pos - int(quoted)"),
            }
        )
        .where("record_no > 0")
    )
    metadata_columns = ["file_id", "path", "modified", "header", "record_no"]
    records = segments.where("NOT continues AND NOT goes_on").selectExpr(
        *metadata_columns, "col", "true"
    )
    if not chunks.where("odd").isEmpty():
        fragments = segments.where("(quoted OR odd) AND (continues OR goes_on)")
        records = records.union(
            _reassemble_records(stage(fragments), metadata_columns, max_record_bytes)
        )
    # Exploding a single-element array stops downstream filters from re-evaluating the split.
    fields_sql = (
        f"explode(array(IF(is_whole, {split_fields_sql('record')}, array()))) AS fields"
    )
    return records.toDF(*metadata_columns, "record", "is_whole").selectExpr(
        *metadata_columns, "record", fields_sql
    )


def split_fields_sql(record_sql: str) -> str:
    """Return SQL that splits a CSV record into fields and unquotes them."""
    return f"""
        transform(
            regexp_extract_all(',' || {record_sql}, r'{_FIELD_PATTERN}', 1),
            field -> IF(
                startswith(field, '"'),
                replace(substr(field, 2, length(field) - 2), '""', '"'),
                field))"""


def file_stem(path_column: str) -> Column:
    """Extract the decoded file name, without its extension, from a URI column."""
    name = F.expr(
        f"url_decode(replace(substring_index({path_column}, '/', -1), '+', '%2B'))"
    )
    return F.regexp_replace(name, r"\.[^.]*\z", "")


def _build_chunks(lines: DataFrame, chunk_bytes: int) -> DataFrame:
    """Group each byte range's lines into chunks and compute statistics for both quote states."""

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_offset = 0
        for batch in filter(len, batches):
            size_buckets = (
                np.cumsum(pc.binary_length(batch["line"]).to_numpy() + 1) // chunk_bytes
            )
            file_indices = batch["path"].dictionary_encode().indices.to_numpy()
            chunk_keys = np.stack(
                [size_buckets, file_indices, batch["range_start"].to_numpy()]
            )
            chunk_starts = np.flatnonzero(np.diff(chunk_keys, prepend=-1).any(axis=0))
            chunk_lines = pa.ListArray.from_arrays(
                [*chunk_starts, len(batch)], batch["line"]
            )
            chunks = batch.drop_columns("line").take(chunk_starts)
            chunks = chunks.append_column(
                "chunk_no", pa.array(chunk_offset + np.arange(len(chunk_starts)))
            )
            yield chunks.append_column("text", pc.binary_join(chunk_lines, b"\n"))
            chunk_offset += len(chunk_starts)

    metadata_exprs = "file_path AS path", "file_modification_time AS modified"
    lines_with_metadata = lines.selectExpr(
        *(
            f"_metadata.{expr}"
            for expr in (*metadata_exprs, "file_block_start AS range_start")
        ),
        "binary(value) AS line",
    )
    schema = "path STRING, modified TIMESTAMP, range_start BIGINT, chunk_no BIGINT, text BINARY"
    quote_count = F.octet_length("text") - F.octet_length(F.replace("text", F.lit('"')))
    return (
        lines_with_metadata.mapInArrow(concat_lines, schema)
        .withColumn("file_id", F.xxhash64("path"))
        .withColumn("text", F.expr("make_valid_utf8(string(text)) || '\n'"))
        .withColumn("odd", quote_count % 2 == 1)
        .withColumn("first", F.regexp_substr("text", F.lit(RECORD_PATTERN)))
        .withColumn(
            "starts_outside",
            F.regexp_count(_balance_quotes("false"), F.lit(RECORD_PATTERN)),
        )
        .withColumn(
            "starts_inside",
            F.regexp_count(_balance_quotes("true"), F.lit(RECORD_PATTERN)) - 1,
        )
    )


def _balance_quotes(quoted_sql: str) -> Column:
    """Return the chunk text with a quote added at each end that falls inside a quoted field."""
    return F.expr(
        f"""IF({quoted_sql}, '"', '') || text || IF({quoted_sql} <> odd, '"', '')"""
    )


def _resolve_chunk_states(chunk_stats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the initial parser state of each chunk after the header, and each file's header.

    The state is whether the chunk starts ``quoted`` and its ``records_before`` count.
    Single-chunk files are omitted from both DataFrames.
    """
    with_flips = with_window_measures(
        chunk_stats, ["file_id"], _CHUNK_ORDER, flips=sum_before("int(odd)")
    )
    with_quote_state = with_flips.withColumn("quoted", F.expr("flips % 2 = 1")).drop(
        "first"
    )
    record_starts_sql = "IF(quoted, starts_inside, starts_outside)"
    with_offsets = with_window_measures(
        with_quote_state,
        ["file_id"],
        _CHUNK_ORDER,
        records_before=sum_before(record_starts_sql),
    )
    states = with_offsets.where("records_before > 0").select(
        *_CHUNK_KEY, "quoted", "records_before"
    )
    first_record = F.min_by(
        "first", F.when(F.isnotnull("first"), F.struct(*_CHUNK_ORDER))
    )
    headers = chunk_stats.groupBy("file_id").agg(
        first_record.alias("header"), F.count("*").alias("count")
    )
    return stage(states), stage(headers.where("count > 1"))


def _reassemble_records(
    fragments: DataFrame, metadata_columns: list[str], max_bytes: int
) -> DataFrame:
    """Reassemble records that span chunks, leaving those over ``max_bytes`` as fragments."""
    record_key = ["file_id", "record_no"]
    unpadded_sql = (
        "substr(col, 1 + int(continues), length(col) - int(continues) - int(goes_on))"
    )
    within_limit = F.sum(F.octet_length("col")) <= max_bytes
    sizes = fragments.groupBy(*record_key).agg(
        F.count("*").alias("count"), within_limit.alias("fits")
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct(*_CHUNK_ORDER, F.expr(unpadded_sql).alias("text")))
    )
    return (
        skew_join(
            fragments.drop("count"),
            sizes,
            record_key,
            salt_by=_CHUNK_ORDER,
            key_counts=sizes,
        )
        .groupBy(
            *metadata_columns, "fits", F.when(~F.col("fits"), F.struct(*_CHUNK_ORDER))
        )
        .agg(F.array_join(sorted_fragments["text"], "").alias("record"))
        .select(*metadata_columns, "record", "fits")
    )
