"""Test that compaction merges files and applies tombstones without changing live records."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import time_at
from tests.compare import assert_dataframes_equal
from tests.test_record_tables import corrupt_files
from tests.test_resuming import write_delivery, add_feed_page
from threadlake.plans import harvest, maintenance, streams
from threadlake.sources import collections, files, live_rows, versions
from threadlake.sources.harvest_outputs import FEED_ANSWERS
from threadlake.sources.keyed_table import KeyedTable
from threadlake.sources.tables import read_table, table_path


@pytest.fixture
def table(any_spark, tmp_path):
    """Return an empty answer table in a directory whose name needs escaping."""
    return KeyedTable(any_spark, table_path(f"{tmp_path}/a 50%", "answer_records"))


def add_version(table, collection, record_ids, supersedes=None):
    def build_records(id_range):
        range_df = table.spark.range(id_range.start, id_range.stop)
        keys_df = range_df.selectExpr("id AS record_id", "string(id) AS answer_id")
        return keys_df.selectExpr("*", f"'{collection}' AS collection", "'a' AS body")

    version = len(versions.list_published_versions(table.spark, table.path))
    if supersedes:
        live_rows.supersede(build_records(supersedes), table.path, version)
    with versions.draft(table.spark, table.path, version) as draft:
        collections.append_collections(build_records(record_ids), draft)


def read_stored_records(table):
    return read_table(table.spark, Path(table.path).parent, "answer_records")


def read_stored_ids(table):
    return sorted(row.record_id for row in read_stored_records(table).collect())


def test_reads_skip_replaced_files_and_tombstones_after_compaction(table):
    add_version(table, "a", range(100))
    add_version(table, "a", range(100, 110), supersedes=range(60, 70))
    replaced_files = table.compact()
    assert len(replaced_files) == 2 and table.compact() == []
    table_dir = Path(table.path)
    corrupt_files(
        [table_dir / name for name in replaced_files]
        + list(table_dir.glob("_tombstones/*/*.parquet"))
    )
    assert read_stored_ids(table) == [*range(60), *range(70, 110)]
    assert len(list(table_dir.glob("_revised/version=*/*/*.parquet"))) == 1

    add_version(table, "b", range(110, 111), supersedes=range(5))
    assert read_stored_ids(table) == [*range(5, 60), *range(70, 111)]
    assert (
        len(table.compact()) == 1
        and live_rows.get_last_compacted_version(table.spark, table.path) == 2
    )
    assert read_stored_ids(table) == [*range(5, 60), *range(70, 111)]


def test_rewrites_large_file_only_if_it_has_deleted_rows(table):
    add_version(table, "a", range(10))
    add_version(table, "a", range(10, 20))
    add_version(table, "a", range(20, 30), supersedes=range(10, 20))
    [replaced_file] = table.compact(small_bytes=0)
    assert replaced_file.startswith("version=1/")
    assert read_stored_ids(table) == [*range(10), *range(20, 30)]


def test_tombstones_apply_only_after_their_version_is_published(table):
    add_version(table, "a", range(3))
    add_version(table, "a", range(3, 5), supersedes=range(1))
    live_rows.supersede(
        read_stored_records(table).where("record_id = 1"), table.path, 2
    )
    table.compact()
    assert read_stored_ids(table) == [1, 2, 3, 4]
    add_version(table, "a", range(5, 6))
    assert read_stored_ids(table) == [2, 3, 4, 5]


def test_compaction_preserves_added_columns_and_fulfilled_requests(spark, tmp_path):
    table = KeyedTable(spark, table_path(str(tmp_path), "answer_records"))
    add_version(table, "a", range(2))
    request_df = spark.range(1).toDF("record_id")
    table.revise(request_df, lambda df: df.selectExpr("*", "'seen' AS review_tag"))
    add_version(table, "a", range(2, 3))
    assert len(table.compact()) == 2
    [compacted_file] = Path(table.path).glob("_revised/version=1/shard=*/*.parquet")
    assert pq.ParquetFile(compacted_file).read()["review_tag"].to_pylist() == [
        "seen",
        "seen",
        None,
    ]
    assert table.fulfilled(request_df.schema).collect() == [(0,)]


def test_failed_compaction_commit_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    def failing_move(spark, source, target, original_move=files.move):
        if "_revised/version" in target:
            raise InterruptedError
        original_move(spark, source, target)

    table = KeyedTable(spark, table_path(str(tmp_path), "answer_records"))
    add_version(table, "a", range(3))
    add_version(table, "a", range(3, 4), supersedes=range(1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", failing_move)
        table.compact()
    assert (
        read_stored_ids(table) == [1, 2, 3]
        and live_rows.get_last_compacted_version(spark, table.path) == -1
    )
    assert len(table.compact()) == 2 and read_stored_ids(table) == [1, 2, 3]


def test_stream_skips_expired_rows_only_after_compaction_commits(
    spark, tmp_path, monkeypatch
):
    def failing_move(spark, source, target, original_move=files.move):
        if "_retired/version" in target:
            raise InterruptedError
        original_move(spark, source, target)

    table = KeyedTable(spark, table_path(str(tmp_path), "answer_records"))
    add_version(table, "a", range(4))
    add_version(table, "a", range(4, 5), supersedes=range(1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", failing_move)
        table.compact(expired=read_stored_records(table).where("record_id = 1"))
    assert versions.list_published_versions(
        spark, f"{table.path}/{live_rows.EXPIRED_DIR}"
    ) == [0]
    table.compact(expired=read_stored_records(table).where("record_id = 2"))
    keywords_df = spark.sql("SELECT 1L AS search_id, 'a' AS keyword")
    keywords_df.write.parquet(table_path(str(tmp_path), "search_keywords"))
    alerts_df = streams.stream_keyword_alerts(spark, str(tmp_path))
    assert (
        sorted(row.record_id for row in alerts_df.collect())
        == read_stored_ids(table)
        == [1, 3, 4]
    )


def test_harvest_resumes_after_compaction(spark, site, tmp_path, monkeypatch):
    monkeypatch.setattr(harvest, "STORES", {"feed": FEED_ANSWERS})
    run_id = site.run("feed", "1")
    output_dir = f"{tmp_path}/out"
    pages = [
        add_feed_page(site, run_id, page_number, [n], seconds=n)
        for n, page_number in enumerate([0, 1, 0, 1])
    ]
    for batch_index, batch_pages in enumerate([pages[:2], pages[2:3], pages[3:]]):
        input_dir = write_delivery(site, batch_pages, tmp_path / f"new{batch_index}")
        harvest.run_harvests(spark, input_dir, output_dir, compact=batch_index == 1)
    assert (
        live_rows.get_last_compacted_version(
            spark, FEED_ANSWERS.path_in(f"{output_dir}/feed")
        )
        == 1
    )
    full_load_df = harvest.harvest_feed_answers(
        spark, write_delivery(site, pages, tmp_path / "all")
    )
    assert sorted(row.answer_id for row in full_load_df.collect()) == ["2", "3"]
    assert_dataframes_equal(
        FEED_ANSWERS.result(spark, f"{output_dir}/feed"), full_load_df
    )
    with pytest.raises(ValueError, match="stored as a table"):
        harvest.run_harvests(spark, input_dir, output_dir, "csv", compact=True)


def test_trim_retains_latest_snapshots_per_collection(spark, site, tmp_path):
    snapshots = [
        ("a", "1", 9),
        ("a", "1", 5),
        ("a", "1", 5),
        ("b", "1", 1),
        *[("a", None, 1)] * 3,
    ]
    for record_id, (collection, answer_id, seconds) in enumerate(snapshots):
        record_fields = dict(
            record_id=record_id,
            collection=collection,
            stored_at=time_at(seconds=seconds),
        )
        site.record("answer", answer_id=answer_id, **record_fields)
    input_dir = site.write(tmp_path / "in")
    output_dir = f"{tmp_path}/store"
    for max_snapshots, expected in ((2, [0, 2, 3, 4, 5, 6]), (1, [0, 3, 4, 5, 6])):
        retained_df = maintenance.trim_answer_store(
            spark, input_dir, output_dir, max_snapshots
        )
        assert sorted(row.record_id for row in retained_df.collect()) == expected
    with pytest.raises(ValueError, match="at least one"):
        maintenance.trim_answer_store(spark, input_dir, output_dir, 0)
