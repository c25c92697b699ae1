"""Archive web pages as WARC records, deduplicating identical payloads."""

import uuid
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.llm.warc_format import labelled_digest
from threadlake.llm.warc_source import read_warc, register_warc
from threadlake.operators.skew import skew_join
from threadlake.sources.scratch import Workspace, stage

# Profile URI defined by the WARC standard for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def write_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Append one record per row of ``pages(page_id, url, html)`` to the archives in ``path``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    id is written as the ``response`` and the others as ``revisit`` records that refer to it. Rows
    tied for that id are all responses, and null ids sort lowest. Null html is written as an empty
    payload, a null URL as ``about:blank``, and pages are never truncated. Record ids are unique,
    even across duplicate rows and later appends. Other columns are ignored. Empty input creates
    the directory but no files.
    """
    register_warc(pages.sparkSession)
    batch_id = uuid.uuid4().hex
    rows = pages.selectExpr(
        "page_id",
        "coalesce(url, 'about:blank') AS url",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("content", F.sha2("payload", 256))
    with Workspace(pages.sparkSession) as workspace:
        duplicates, max_ties = workspace.stage_measured(
            rows.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("content", "page_id")
            .agg(F.count("*").alias("ties"))
            .groupBy("content")
            .agg(
                F.sum("ties").alias("count"),
                F.expr("max((page_id AS original, ties)) AS top"),
            )
            .where("count > 1")
            .select("content", "count", "top.*"),
            F.max("ties"),
        )
        rows = skew_join(
            rows,
            duplicates,
            ["content"],
            "left",
            salt_by=["page_id"],
            key_counts=duplicates,
        )
        rows = _add_serials(rows, has_ties=(max_ties or 0) > 1)
        is_revisit = F.expr("original IS NOT NULL AND NOT page_id <=> original")
        revisit_headers = F.create_map(F.lit("WARC-Profile"), F.lit(_REVISIT_PROFILE))
        records = rows.select(
            F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _format_record_id("page_id", batch_id, "serial").alias("record_id"),
            F.when(
                is_revisit, _format_record_id("original", batch_id, "content")
            ).alias("refers_to"),
            F.when(is_revisit, revisit_headers).alias("headers"),
            F.lit(f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
            F.col("url").alias("target_uri"),
            F.lit("application/http; msgtype=response").alias("content_type"),
            F.concat(F.lit(_HTTP_HEADERS), F.length("payload")).alias("http_headers"),
            "payload",
        )
        records.write.format("warc").mode("append").save(path)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read archives written by ``write_pages``, returning one row per record.

    Returns ``(page_id, url, record_type, refers_to, payload_bytes, payload_digest, html)``. For a
    response, the size and base32 SHA-1 digest are computed from the payload. For a revisit, they
    come from the headers, ``html`` is null, and ``refers_to`` is the page that stores the payload.
    """

    @F.arrow_udf("string")
    def compute_digest(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [labelled_digest(payload.as_buffer()) for payload in payloads], pa.string()
        )

    is_response = F.col("record_type") == "response"
    content_length = F.regexp_extract(
        "http_headers", r"(?im)^Content-Length: *(\d+)", 1
    ).try_cast("long")
    digest = F.when(is_response, compute_digest("payload")).otherwise(
        F.col("payload_digest")
    )
    return read_warc(spark, path, "record_type IN ('response', 'revisit')").select(
        _parse_page_id("record_id").alias("page_id"),
        F.col("target_uri").alias("url"),
        "record_type",
        _parse_page_id("refers_to").alias("refers_to"),
        F.when(is_response, F.length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        F.substring_index(digest, ":", -1).alias("payload_digest"),
        F.when(is_response, F.col("payload").cast("string")).alias("html"),
    )


def _add_serials(rows: DataFrame, has_ties: bool) -> DataFrame:
    """Add a unique ``serial`` to each row. Rows referenced by revisits use their content hash."""
    is_original = F.expr("count > 1 AND page_id <=> original")
    flagged_rows = rows.withColumn("is_named", is_original)
    if has_ties:
        is_tied = (is_original & (F.col("ties") > 1)).eqNullSafe(True)
        tied_rows = stage(
            rows.where(is_tied).withColumn("place", F.monotonically_increasing_id())
        )
        first_positions = tied_rows.groupBy("content").agg(
            F.min("place").alias("first")
        )
        tied_rows = skew_join(
            tied_rows, first_positions, ["content"], salt_by=["place"]
        )
        tied_rows = tied_rows.selectExpr(*rows.columns, "place = first AS is_named")
        flagged_rows = flagged_rows.where(~is_tied).union(tied_rows)
    serial_expr = "IF(is_named, content, string(monotonically_increasing_id()))"
    return flagged_rows.withColumn("serial", F.expr(serial_expr))


def _format_record_id(page_id_col: str, batch_id: str, serial_col: str) -> Column:
    return F.format_string(f"<urn:page:%s:{batch_id}:%s>", page_id_col, serial_col)


def _parse_page_id(record_id_col: str) -> Column:
    return F.regexp_extract(record_id_col, r"^<urn:page:(-?\d+):", 1).try_cast("long")
