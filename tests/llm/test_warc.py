import base64
import gzip
import hashlib
import io
import random
import zlib
from collections import Counter

import pytest

from tests.compare import get_query_plan, collect_rows, create_large_table_session
from tests.llm.helpers import EDGE_CASE_TEXTS, create_df, read_parquet_rows
from threadlake.llm import jobs
from threadlake.llm.page_archive import read_pages, write_pages
from threadlake.llm.warc_format import gzip_member, read_records, serialise_record
from threadlake.llm.warc_source import read_warc, register_warc

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
# Synthetic records that mimic the output of a third-party WARC writer.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a.test/1\r\n"
    b"Note: two\r\n lines\r\nContent-Type: application/http\r\nContent-Length: 27\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nWARC/1.0\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: request\r\nWARC-Target-URI: http://b.test/\r\n"
    b"Content-Length: 0\r\n\r\n\r\n\r\n",
]
COMPRESSION_VARIANTS = {
    "plain": b"".join(THIRD_PARTY_RECORDS),
    "one_stream": gzip.compress(b"".join(THIRD_PARTY_RECORDS)),
    "per_record": b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
    "sized": b"".join(map(gzip_member, THIRD_PARTY_RECORDS)),
}


def expected_records(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in payloads:
        matching_ids = [
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id is not None
        ]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None)
            if page_id == max(matching_ids, default=None)
            else ("revisit", max(matching_ids))
        )
        yield page_id, len(payload), digest, *type_and_ref


@pytest.mark.parametrize("packing", COMPRESSION_VARIANTS)
def test_reads_records_from_each_compression_variant(packing):
    def is_response(headers):
        return headers["warc-type"] == "response"

    (record,) = read_records(io.BytesIO(COMPRESSION_VARIANTS[packing]), is_response)
    assert record.headers["note"] == "two lines"
    assert record.block == b"HTTP/1.1 200 OK\r\n\r\nWARC/1.0"
    with pytest.raises((EOFError, ValueError)):
        list(read_records(io.BytesIO(COMPRESSION_VARIANTS[packing][:-12]), bool))


def test_skipped_payload_is_not_decompressed():
    random_payload = random.Random(0).randbytes(300_000).hex().encode()
    member = gzip_member(serialise_record({"WARC-Type": "resource"}, random_payload))
    # Deliberately corrupt the second half of the compressed payload.
    corrupted = member[: len(member) // 2].ljust(len(member), b"\xff") + gzip_member(
        THIRD_PARTY_RECORDS[0]
    )
    warcinfo_records = read_records(
        io.BytesIO(corrupted), lambda headers: headers["warc-type"] == "warcinfo"
    )
    assert [record.block for record in warcinfo_records] == [b"info"]
    assert len(list(read_records(io.BytesIO(corrupted), bool, with_blocks=False))) == 2
    with pytest.raises((zlib.error, EOFError, ValueError)):
        list(read_records(io.BytesIO(corrupted), bool))


def test_packs_files_into_partitions_and_pushes_down_filters(spark, tmp_path):
    for name, content in {
        **COMPRESSION_VARIANTS,
        "_SUCCESS": b"x",
        "empty": b"",
    }.items():
        (tmp_path / name).write_bytes(content)
    assert (
        read_warc(spark, str(tmp_path), bytesPerPartition=1).rdd.getNumPartitions() == 5
    )
    materialized_df = spark.createDataFrame(read_warc(spark, str(tmp_path)).toArrow())
    assert materialized_df.count() == 12
    for condition in [
        "record_type IN ('request', 'response') AND target_uri LIKE 'http://a%'",
        "NOT contains(target_uri, 'a.test') AND content_length < 5",
        "target_uri IS NULL",
    ]:
        pushdown_df = read_warc(spark, str(tmp_path), condition)
        assert ") Filter" not in get_query_plan(pushdown_df)
        assert (
            collect_rows(pushdown_df)
            == collect_rows(materialized_df.where(condition))
            != []
        )
    assert read_warc(spark, str(tmp_path), "payload = binary('WARC/1.0')").count() == 4


def test_filters_on_same_dataframe_are_independent(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(COMPRESSION_VARIANTS["plain"])
    records_df = read_warc(spark, str(tmp_path / "a.warc"), "record_type <> 'warcinfo'")
    filtered_dfs = [
        records_df.where(records_df["record_type"] == record_type)
        for record_type in ("request", "response")
    ]
    assert [
        row["record_type"]
        for row in collect_rows(filtered_dfs[0].union(filtered_dfs[1]))
    ] == [
        "request",
        "response",
    ]
    assert records_df.count() == 2


def test_writer_rolls_over_files_and_rejects_overwrite(spark, tmp_path):
    register_warc(spark)
    records_df = spark.range(0, 6, 1, 1).selectExpr(
        "'resource' AS record_type", "binary('x') payload"
    )
    writer = records_df.write.format("warc").options(
        compression="none", bytesPerFile=200
    )
    writer.mode("append").save(str(tmp_path))
    assert [file.read_bytes().count(b"WARC/1.1") for file in tmp_path.iterdir()] == [
        2,
        2,
        2,
    ]
    with pytest.raises(Exception, match="only ever appended"):
        writer.mode("overwrite").save(str(tmp_path))


def test_round_trips_edge_case_pages(spark, tmp_path):
    session = create_large_table_session(spark)
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n",
        "é" * 2_000_000,
        *["<p>hot</p>"] * 20,
    ]
    rows = [(n, f"http://a.test/{n}", html) for n, html in enumerate(htmls, -3)]
    rows += [rows[-1], (None, None, "<p>hot</p>"), (None, "x\r\nWARC-Type: y", "alone")]
    write_pages(
        create_df(session, rows, PAGES_SCHEMA, "payload", "content", "count"),
        str(tmp_path),
    )
    pages = collect_rows(read_pages(session, str(tmp_path)))
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    actual = Counter(tuple(map(page.get, columns)) for page in pages)
    assert actual == Counter(expected_records(rows))
    assert {page["html"] for page in pages} == {html for _, _, html in rows}
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert decompressed.count(b"<p>hot</p>") == 2


def test_handles_empty_input_and_skips_dedup_below_min_revisit_bytes(spark, tmp_path):
    write_pages(create_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert read_pages(spark, str(tmp_path)).collect() == []
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_pages(
        create_df(spark, rows, PAGES_SCHEMA), str(tmp_path), min_revisit_bytes=3
    )
    pages_df = read_pages(spark, str(tmp_path)).select("page_id", "refers_to")
    assert dict(pages_df.collect()) == {1: None, 2: None, 3: 4, 4: None}


def test_job_returns_record_metadata_for_every_page(spark, sample_tables):
    rows = [tuple(row.values()) for row in read_parquet_rows(sample_tables, "pages")]
    result_df = jobs.warc_round_trip(spark, sample_tables)
    assert Counter(map(tuple, result_df.collect())) == Counter(expected_records(rows))


def test_record_ids_are_unique_and_revisits_refer_to_responses(spark, tmp_path):
    rows = [
        (2, "u", "same"),
        (1, "u", "same"),
        (3, "u", "other"),
        (None, "u", "third"),
    ] * 2
    output_dir = f"file:{tmp_path}/with a space"
    for _ in range(2):
        write_pages(create_df(spark, rows, PAGES_SCHEMA), output_dir)
    records = collect_rows(read_warc(spark, output_dir))
    types_by_id = {row["record_id"]: row["record_type"] for row in records}
    assert len(types_by_id) == 16
    assert [types_by_id[row["refers_to"]] for row in records if row["refers_to"]] == [
        "response"
    ] * 4


def test_trailing_garbage_after_gzip_members_raises_with_file_name(spark, tmp_path):
    (tmp_path / "junk.warc.gz").write_bytes(
        COMPRESSION_VARIANTS["one_stream"] + b"deliberate junk"
    )
    with pytest.raises(Exception, match="junk.warc.gz is damaged"):
        read_warc(spark, str(tmp_path)).collect()
