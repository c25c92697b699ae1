"""Loading captures incrementally must always give the same rows as a single pass over all of them."""

import random
from pathlib import Path

import pytest

from tests.awkward import build_edge_case_site
from tests.builders import (
    BLOCKED_PAYLOAD,
    answer,
    time_at,
    card,
    comment,
    build_listing_page,
    page,
    page_url,
)
from tests.compare import (
    assert_dataframes_equal,
    assert_rows_equal,
    collect_rows,
    create_large_table_session,
)
from tests.expected import compute_expected_rows
from tests.test_record_tables import corrupt_files
from threadlake.plans import (
    answer_reports,
    crawl,
    exchange,
    harvest,
    maintenance,
    streams,
)
from threadlake.sources import files, versions
from threadlake.sources.harvest_outputs import FEED_ANSWERS
from threadlake.sources.tables import read_table


@pytest.fixture
def only_feeds(monkeypatch):
    monkeypatch.setattr(harvest, "STORES", {"feed": FEED_ANSWERS})


def write_delivery(site, captures, delivery_dir):
    site.rows["captures"] = list(captures)
    return site.write(delivery_dir)


def add_feed_page(site, run_id, page_index, answer_ids, onward=None, **time_offset):
    next_url = page_url("feed", run_id, page_index + 1 if onward is None else onward)
    payload = page(list(map(answer, answer_ids)), next=next_url)
    url = page_url("feed", run_id, page_index)
    return site.capture(
        run_id, "feed", str(run_id), payload, url, time_at(**time_offset)
    )


def assert_matches_single_pass(
    spark, site, deliveries, tmp_path, output_format="table"
):
    """Compare each incremental load with a full recompute. Deliveries are isolated to prevent reparsing."""
    delivery_dirs = [
        write_delivery(site, rows, tmp_path / f"new{n}")
        for n, rows in enumerate(deliveries)
    ]
    result_df = harvest.resume_harvests_after_late_pages(
        spark, delivery_dirs[0], f"{tmp_path}/out", output_format, delivery_dirs
    )
    expected = []
    for count in range(1, len(deliveries) + 1):
        cumulative_dir = write_delivery(
            site, sum(deliveries[:count], []), tmp_path / f"all{count}"
        )
        rows = compute_expected_rows("resume_harvests_after_late_pages", cumulative_dir)
        expected += [row | {"delivery": count} for row in rows]
    assert_rows_equal(collect_rows(result_df), expected, result_df.columns)
    return expected


@pytest.mark.parametrize("output_format, is_huge", [("csv", False), ("table", True)])
def test_handles_out_of_order_edge_case_captures(
    spark, tmp_path, output_format, is_huge
):
    site = build_edge_case_site()
    random.Random(output_format).shuffle(captures := site.rows["captures"])
    session = create_large_table_session(spark) if is_huge else spark
    assert_matches_single_pass(
        session, site, [captures[::2], captures[1::2]], tmp_path, output_format
    )


def test_handles_added_renumbered_removed_and_restored_pages(spark, site, tmp_path):
    run_id = site.run("feed", "1")
    first, second, third = (
        add_feed_page(site, run_id, n, [n, 10 + n], seconds=5) for n in range(3)
    )
    stale = add_feed_page(site, run_id, 0, [99], seconds=1)
    blocked = site.capture(
        run_id, "feed", "1", BLOCKED_PAYLOAD, first["url"], time_at(seconds=9)
    )
    skips_second = add_feed_page(site, run_id, 0, [20], onward=2, seconds=6)
    restores_second = add_feed_page(site, run_id, 0, [], seconds=7)
    deliveries = [
        [first, third],
        [second, stale, blocked],
        [skips_second, first],
        [restores_second],
    ]
    rows = assert_matches_single_pass(spark, site, deliveries, tmp_path)
    page_positions = [
        (row["delivery"], row["page_no"]) for row in rows if row["answer_id"] == "2"
    ]
    assert page_positions == [(2, 3), (3, 2), (4, 3)]


def test_lower_total_removes_pages_beyond_page_limit(spark, site, tmp_path):
    run_id = site.run("root_comment", "1")
    site.paged(run_id, "root_comment", "1", [[comment(1)], [comment(2)]], totals=30)
    site.capture(site.run("topic", "5"), "topic", "5", build_listing_page(card("1")))
    site.paged(run_id, "root_comment", "1", [[comment(1)], None], totals=3)
    site.capture(run_id + 1, "topic", "5", build_listing_page(card("2")))
    captures = site.rows["captures"]
    rows = assert_matches_single_pass(
        spark, site, [captures[:3], captures[3:]], tmp_path
    )
    assert [row["kind"] for row in rows if row["delivery"] == 2] == ["topic"] * 2 + [
        "root_comment"
    ]


@pytest.fixture
def refetched(site, tmp_path):
    """Return two delivery paths. The second adds a refetched page and the final page of one run."""
    unchanged_run = site.run("feed", "1")
    updated_run = site.run("feed", "2")
    early = [
        add_feed_page(site, unchanged_run, 0, [1]),
        *(add_feed_page(site, updated_run, n, [2 + n]) for n in (0, 1)),
    ]
    late = [
        add_feed_page(site, updated_run, 1, [4], seconds=1),
        add_feed_page(site, updated_run, 2, [5]),
    ]
    return write_delivery(site, early, tmp_path / "early"), write_delivery(
        site, early + late, tmp_path / "all"
    )


def test_downstream_jobs_match_single_pass_after_resume(
    spark, refetched, tmp_path, only_feeds
):
    early_dir, full_dir = refetched
    harvest.run_harvests(spark, early_dir, f"{tmp_path}/out")
    resumed_dir = f"{tmp_path}/out/feed"
    fresh_dir = f"{tmp_path}/fresh"
    ids_before = dict(
        read_table(spark, resumed_dir, "answer_records")[
            "answer_id", "record_id"
        ].collect()
    )
    harvest.run_harvests(spark, full_dir, f"{tmp_path}/out")
    ids_after = dict(
        read_table(spark, resumed_dir, "answer_records")[
            "answer_id", "record_id"
        ].collect()
    )
    assert sorted(ids_after) == list("1245") and len(set(ids_after.values())) == 4
    assert [ids_after[answer_id] for answer_id in "12"] == [
        ids_before[answer_id] for answer_id in "12"
    ]

    harvest.harvest_feed_answers(spark, full_dir, fresh_dir)
    for job in (
        answer_reports.question_summary,
        exchange.overwrite_answers_csv,
        lambda *args: maintenance.read_collection_distinct(
            *args, ["2_API"], where=None, table="answer_records"
        ),
        lambda _, store_dir: FEED_ANSWERS.read(
            spark, FEED_ANSWERS.path_in(store_dir), ["2_API"]
        ).drop("record_id"),
    ):
        assert_dataframes_equal(job(spark, resumed_dir), job(spark, fresh_dir))
    frontier_df = crawl.refetch_worklist(spark, early_dir, store=resumed_dir)
    assert_dataframes_equal(frontier_df, crawl.refetch_worklist(spark, full_dir))
    keywords_df = spark.sql("SELECT 1L AS search_id, '正文' AS keyword")
    keywords_df.write.parquet(f"{resumed_dir}/search_keywords.parquet")
    alerts_df = streams.stream_keyword_alerts(spark, resumed_dir)
    assert sorted(row.answer_id for row in alerts_df.collect()) == list("1245")


def test_failure_before_any_commit_step_does_not_lose_or_duplicate_rows(
    spark, refetched, tmp_path, monkeypatch, only_feeds
):
    def read_answer_ids():
        rows = read_table(spark, f"{tmp_path}/out/feed", "answer_records").collect()
        return "".join(sorted(row.answer_id for row in rows))

    early_dir, full_dir = refetched
    harvest.run_harvests(spark, early_dir, f"{tmp_path}/out")
    for table in ("pages", "walks", "_tombstones", "answer_records.parquet"):

        def failing_move(spark, source, target, original_move=files.move, table=table):
            if target.endswith(f"/{table}/version=1"):
                raise InterruptedError
            original_move(spark, source, target)

        with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
            patcher.setattr(files, "move", failing_move)
            harvest.run_harvests(spark, full_dir, f"{tmp_path}/out")
        assert read_answer_ids() == "123"
    for _ in range(2):
        harvest.run_harvests(spark, full_dir, f"{tmp_path}/out")
        assert read_answer_ids() == "1245"
    assert versions.list_published_versions(spark, f"{tmp_path}/out/feed/pages") == [
        0,
        1,
    ]
    assert spark.read.parquet(f"{tmp_path}/out/feed/pages/version=1").count() == 2


@pytest.mark.parametrize("output_format", ["table", "csv"])
def test_refetch_reads_only_delivery_containing_superseded_page(
    spark, site, tmp_path, only_feeds, output_format
):
    def ingest_delivery(name, *captures):
        delivery_dir = write_delivery(site, captures, tmp_path / name)
        harvest.run_harvests(spark, delivery_dir, f"{tmp_path}/out", output_format)

    unchanged_run = site.run("feed", "1")
    updated_run = site.run("feed", "2")
    first, second, third = (
        add_feed_page(site, updated_run, 0, [2 + n], seconds=n) for n in range(3)
    )
    ingest_delivery("first", first, add_feed_page(site, unchanged_run, 0, [1]))
    ingest_delivery("second", second)
    store = FEED_ANSWERS.in_format(output_format)
    table_path = store.path_in(f"{tmp_path}/out/feed")
    original_contents = {
        path: path.read_bytes() for path in Path(table_path).glob("version=0/*/part-*")
    }
    corrupt_files(original_contents)
    ingest_delivery("third", third)
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert sorted(row.answer_id for row in store.read(spark, table_path).collect()) == [
        "1",
        "4",
    ]


def test_resume_rejects_records_missing_from_ledger(
    spark, refetched, tmp_path, only_feeds
):
    (tmp_path / "out/feed/answer_records.parquet/version=0").mkdir(parents=True)
    with pytest.raises(ValueError, match="not in its ledger"):
        harvest.run_harvests(spark, refetched[0], f"{tmp_path}/out")
