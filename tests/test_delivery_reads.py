"""Test scan counts per delivery and isolation between crawl kinds that share a scan.

All pages and texts are synthetic.
"""

import re
import threading

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import answer, time_at, card, comment, build_listing_page
from tests.compare import assert_rows_equal, get_query_plan, collect_rows
from threadlake.operators.cards import LISTING_KINDS
from threadlake.plans import harvest
from threadlake.sources import files, versions


@pytest.fixture
def scans_of(monkeypatch):
    """Return a function listing the read schema of each scan of a table, across Parquet writes."""
    plans, plan_lock = [], threading.Lock()

    def capture_plan_and_write(writer, *args, original_write=DataFrameWriter.parquet):
        # Plans are captured from stdout, so a job's threads must print them one at a time.
        with plan_lock:
            plans.append(get_query_plan(writer._df))
        original_write(writer, *args)

    def get_read_schemas(table_name):
        pattern = rf"Location: .*/{table_name}\.parquet\]\n(?:.+\n)*?ReadSchema: (.*)"
        return re.findall(pattern, "\n".join(plans))

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return get_read_schemas


def add_listings(site):
    for kind in LISTING_KINDS:
        site.capture(site.run(kind, "1"), kind, "1", build_listing_page(card()))


def run_harvest_report(spark, input_dir, output_dir):
    rows = harvest.run_harvests(spark, input_dir, output_dir).collect()
    return {row.kind: (row.status, row.rows_written) for row in rows}


def test_scans_delivery_once_for_keys_and_once_per_parser(
    any_spark, site, tmp_path, scans_of
):
    add_listings(site)
    site.paged(site.run("feed", "1"), "feed", "1", [[answer(1)]])
    site.paged(site.run("root_comment", "1"), "root_comment", "1", [[comment(1)]])
    stored_df = harvest.resume_harvests_after_late_pages(
        any_spark, site.write(tmp_path)
    )
    assert sorted(row.kind for row in stored_df.collect()) == sorted(harvest.STORES)
    assert ["payload" in read_schema for read_schema in scans_of("captures")] == [
        False,
        True,
        True,
        True,
    ]
    assert len(scans_of("crawl_runs")) == 1


def test_parsers_do_not_rescan_payloads_of_other_kinds(spark, site, tmp_path, scans_of):
    add_listings(site)
    harvest.run_harvests(spark, site.write(tmp_path))
    assert sum("payload" in read_schema for read_schema in scans_of("captures")) == len(
        LISTING_KINDS
    )


def test_kinds_are_isolated_with_duplicate_ids_and_null_keys(any_spark, site, tmp_path):
    def add_capture(capture_id, run_id, kind, answer_id):
        payload = answer_id and build_listing_page(card(answer_id))
        site.capture(run_id, kind, "1", payload)["capture_id"] = capture_id

    search_run_id = site.run("search", "1", "found")
    topic_run_id = site.run("topic", "1")
    for run_id, kind, collection in [
        (search_run_id, "search", "found"),
        (search_run_id, "search", "also"),
        (search_run_id, "question", "asked"),
        (None, "topic", "no run"),
        (topic_run_id, None, "no kind"),
    ]:
        site.add("crawl_runs", run_id=run_id, kind=kind, collection=collection)
    for _ in range(2):
        add_capture(1, search_run_id, "search", "11")
    add_capture(1, topic_run_id, "topic", "12")
    add_capture(2, topic_run_id, "search", "13")
    add_capture(3, None, "topic", "14")
    add_capture(4, topic_run_id, None, "15")
    add_capture(None, topic_run_id, "topic", "16")
    add_capture(5, topic_run_id, "topic", None)
    add_capture(6, topic_run_id, "topic", "")
    first_delivery = site.write(tmp_path / "early")
    add_capture(1, search_run_id, "question", "17")
    deliveries = [first_delivery, site.write(tmp_path / "all")]

    stored_df = harvest.resume_harvests_after_late_pages(
        any_spark, first_delivery, deliveries=deliveries
    )
    common_rows = [
        ("search", "found", "11"),
        ("search", "also", "11"),
        ("topic", "1", "12"),
    ]
    expected = [
        *((n, *row) for n in (1, 2) for row in common_rows),
        (2, "question", "asked", "17"),
    ]
    columns = ["delivery", "kind", "collection", "answer_id"]
    assert_rows_equal(
        collect_rows(stored_df), [dict(zip(columns, row)) for row in expected], columns
    )


def test_failure_between_listing_ledger_commits_loses_no_data(
    spark, site, tmp_path, monkeypatch
):
    def failing_move(spark, source, target, original_move=files.move):
        if target.endswith("/search/pages/version=0"):
            raise InterruptedError
        original_move(spark, source, target)

    add_listings(site)
    input_dir = site.write(tmp_path)
    output_dir = f"{tmp_path}/out"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", failing_move)
        run_harvest_report(spark, input_dir, output_dir)
    assert run_harvest_report(spark, input_dir, output_dir) == dict.fromkeys(
        LISTING_KINDS, ("done", 1)
    )
    for kind in LISTING_KINDS:
        assert versions.list_published_versions(
            spark, f"{output_dir}/{kind}/pages"
        ) == [0]


def corrupt_payloads(path):
    """Deliberately corrupt a Parquet file's payload column, leaving other columns readable."""
    parquet_file = pq.ParquetFile(path)
    content = bytearray(path.read_bytes())
    column_chunk = parquet_file.metadata.row_group(0).column(
        parquet_file.schema.names.index("payload")
    )
    start = column_chunk.dictionary_page_offset
    size = column_chunk.total_compressed_size
    content[start : start + size] = bytes(size)
    path.write_bytes(content)


def test_skips_payloads_of_completed_runs_and_runs_past_cutoff(spark, site, tmp_path):
    def run_job(**options):
        rows = harvest.run_harvests(
            spark, str(tmp_path), f"{tmp_path}/out", **options
        ).collect()
        return [(row.status, row.rows_written) for row in rows]

    part_files = [tmp_path / f"captures.parquet/day-{day}.parquet" for day in range(2)]
    part_files[0].parent.mkdir()
    for day, part_file in enumerate(part_files):
        run_id = site.run("topic", "1", started_at=time_at(days=day))
        capture = site.capture(run_id, "topic", "1", build_listing_page(card()))
        pq.write_table(site.table("captures", [capture]), part_file)
    for table_name in ("crawl_runs", "url_templates"):
        pq.write_table(site.table(table_name), tmp_path / f"{table_name}.parquet")

    original_bytes = part_files[1].read_bytes()
    corrupt_payloads(part_files[1])
    assert run_job(started_before=str(time_at(days=1))) == [("done", 1)]
    part_files[1].write_bytes(original_bytes)
    corrupt_payloads(part_files[0])
    assert run_job() == [("done", 1)] * 2


def test_restart_handles_unordered_and_extreme_ids(spark, site, tmp_path):
    min_long, max_long = -(2**63), 2**63 - 1
    cases = [
        (max_long, min_long, 9),
        (0, 0, 0),
        (min_long, max_long, 9),
        (1, None, 0),
        (2, -1, 9),
    ]
    for run_id, capture_id, day in cases:
        site.add(
            "crawl_runs", run_id=run_id, kind="topic", started_at=time_at(days=day)
        )
        for _ in range(2):
            site.capture(run_id, "topic", "1", build_listing_page(card()))[
                "capture_id"
            ] = capture_id
    rows = harvest.run_harvests_with_restart(spark, site.write(tmp_path)).collect()
    expected = dict.fromkeys([min_long, 0, 2, max_long], ("done", 1)) | {
        1: ("no_captures", 0)
    }
    assert {row.run_id: (row.status, row.rows_written) for row in rows} == expected
