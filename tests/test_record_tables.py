"""Tests for row IDs, copy-on-write updates and the run-partitioned archive. All data is synthetic."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import answer, time_at, card, build_listing_page
from tests.compare import assert_dataframes_equal
from threadlake.plans import crawl, harvest, maintenance
from threadlake.sources import files, live_rows, row_ids, run_ranges, scratch
from threadlake.sources.harvest_outputs import IMPORT_STORES
from threadlake.sources.keyed_table import KeyedTable
from threadlake.sources.tables import read_table


def corrupt_files(paths):
    assert paths
    for path in paths:
        path.write_bytes(b"deliberately unreadable")


def test_id_ranges_are_contiguous_for_many_tasks():
    row_counts = [task % 3 * 2**25 + 1 for task in range(200_000)]
    counts_table = pa.table(
        {"_part": [f"part-{task:05d}" for task in range(200_000)], "count": row_counts}
    )
    ranges = row_ids.compute_id_offsets(counts_table, 7).sort_by("_first").to_pylist()
    ends = [part["_first"] + part["count"] for part in ranges]
    assert [part["_first"] for part in ranges] == [7, *ends[:-1]] and ends[
        -1
    ] == 7 + sum(row_counts)


def test_record_ids_are_stable_across_recomputation_and_partitioning(any_spark):
    session = any_spark.newSession()
    session.conf.set("parquet.block.size", 1000)
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    session.conf.set(threshold_key, any_spark.conf.get(threshold_key))
    staged_df = scratch.stage(session.range(5000).repartition(7))
    with_ids_df, id_range = row_ids.assign_record_ids(
        staged_df, lambda count: range(100, 100 + count)
    )
    initial_ids = dict(with_ids_df.collect())
    assert sorted(initial_ids.values()) == list(id_range) == list(range(100, 5100))
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    assert (
        dict(with_ids_df.where("id % 2 = 1").collect()).items() <= initial_ids.items()
    )


def test_id_sequence_continues_after_external_rows_and_failed_appends(
    spark, site, tmp_path
):
    site.record("comment", record_id=2**50)
    table_path = tmp_path / "comment_records.parquet"
    (table_path / "shard=0").mkdir(parents=True)
    pq.write_table(
        site.table("comment_records"), table_path / "shard=0/foreign.parquet"
    )
    df = read_table(spark, tmp_path, "comment_records")
    df = df.selectExpr(
        "*", "stored_at AS fetched_at", "explode(array('a', 'b')) AS legacy_id"
    )
    assert IMPORT_STORES["comment"].append(df, str(table_path)) == range(
        2**50 + 1, 2**50 + 3
    )
    unused_ids = row_ids.claim_ids(spark, str(table_path), 10, first_free=None)
    assert (
        IMPORT_STORES["comment"].append(df, str(table_path)).start
        == unused_ids.stop
        == 2**50 + 13
    )
    stored_df = read_table(spark, tmp_path, "comment_records")
    assert stored_df.select("record_id").distinct().count() == 5


@pytest.fixture
def store(spark, site, tmp_path):
    """Return a store of 40 cards spread over many files, at a path that needs escaping."""
    for number in range(40):
        run_id = site.run("topic", str(number))
        site.capture(
            run_id, "topic", str(number), build_listing_page(card(str(number)))
        )
    harvest.harvest_topic_items(
        spark, site.write(tmp_path / "in"), f"{tmp_path}/a 50%", "table"
    )
    return tmp_path / "a 50%"


def patch(spark, site, store_dir, *updates):
    for record_id, field_name, new_value, seconds in updates:
        values = dict(
            field_name=field_name,
            new_value=new_value,
            issued_at=time_at(seconds=seconds),
        )
        site.add("field_updates", record_id=record_id, **values)
    patched_df = maintenance.patch_card_store(
        spark, site.write(store_dir.parent / "in"), str(store_dir)
    )
    return patched_df.select("record_id", "title", "review_tag")


def test_update_reads_and_rewrites_only_file_containing_key(spark, site, store):
    table_path = store / "card_records.parquet"
    assert patch(spark, site, store, (404, "title", "unknown", 0)).isEmpty()
    ids_by_file = {
        path: pq.ParquetFile(path).read()["record_id"].to_pylist()
        for path in table_path.glob("shard=*/*.parquet")
    }
    [target_file] = [path for path, ids in ids_by_file.items() if 7 in ids]
    corrupt_files(ids_by_file.keys() - {target_file})
    patch(spark, site, store, (7, "title", "new", 0))
    assert live_rows.list_retired_files(spark, str(table_path)) == [
        str(target_file.relative_to(table_path))
    ]
    [rewritten_file] = table_path.glob("_revised/version=*/*/*.parquet")
    assert (
        pq.ParquetFile(rewritten_file).read()["record_id"].to_pylist()
        == ids_by_file[target_file]
    )


def test_incremental_updates_match_single_pass_and_are_visible_downstream(
    any_spark, site, store
):
    spark = any_spark
    original_dir = store.parent / "original"
    shutil.copytree(store, original_dir)
    patch(spark, site, store, (1, "title", "first", 5), (2, "review_tag", "", 5))
    moved_dir = store.rename(store.parent / "moved")
    later_updates = [
        (1, "title", "stale", 4),
        (1, "review_tag", "seen", 6),
        (3, "body", None, 9),
    ]
    patched_df = patch(
        spark, site, moved_dir, *later_updates, (2, "title", "second", 1)
    )
    assert sorted(patched_df.collect()) == [(1, "first", "seen"), (2, "second", "")]

    shutil.copy(store.parent / "in/field_updates.parquet", original_dir)
    single_pass_df = maintenance.apply_field_updates(spark, str(original_dir))
    table_path = moved_dir / "card_records.parquet"
    corrupt_files(
        [
            table_path / name
            for name in live_rows.list_retired_files(spark, str(table_path))
        ]
    )
    stored_df = read_table(spark, moved_dir, "card_records")
    assert_dataframes_equal(stored_df, single_pass_df.drop("review_tag", "fields_set"))
    revision_dirs = set(table_path.glob("_revised/*"))
    patch(spark, site, moved_dir)
    assert set(table_path.glob("_revised/*")) == revision_dirs


def test_failed_revision_commit_leaves_table_unchanged(spark, site, store, monkeypatch):
    def failing_move(spark, source, target, original_move=files.move):
        if "_revised/version" in target:
            raise InterruptedError
        original_move(spark, source, target)

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(files, "move", failing_move)
        patch(spark, site, store, (1, "title", "new", 0))
    assert read_table(spark, store, "card_records").where("title = '题'").count() == 40
    assert patch(spark, site, store).collect() == [(1, "new", None)]
    assert read_table(spark, store, "card_records").count() == 40


def test_revise_rejects_unexpected_partition_columns(spark, tmp_path):
    df = spark.range(2).selectExpr("id AS record_id", "id AS day")
    df.write.partitionBy("day").parquet(f"{tmp_path}/table")
    with pytest.raises(ValueError, match="not a folder of collections"):
        KeyedTable(spark, f"{tmp_path}/table").revise(df, lambda x: x)


def test_run_range_handles_int64_boundaries(spark):
    runs_df = spark.createDataFrame(
        [(n,) for n in (-(2**63), -1, 0, 4, 2**63 - 1)], "run_id LONG"
    )
    range_names = [row[0] for row in runs_df.select(run_ranges.run_range(4)).collect()]
    assert range_names[1:] == ["-4..-1", "0..3", "4..7", f"{2**63 - 4}..{2**63 - 1}"]
    with pytest.raises(ValueError, match="power of two"):
        run_ranges.run_range(1000)


def test_harvesting_single_run_prunes_other_partitions(spark, site, tmp_path):
    for subject_id in map(str, range(1, 13)):
        site.paged(
            site.run("feed", subject_id), "feed", subject_id, [[answer(1)], [answer(2)]]
        )
    site.capture(5, "question", "5", build_listing_page(card()))
    captures = site.rows["captures"]
    archive_dir = tmp_path / "archive"
    for range_width, batch in ((4, captures[::2]), (1, captures * 2)):
        site.rows["captures"] = batch
        report_df = crawl.archive_captures(
            spark, site.write(tmp_path / "in"), str(archive_dir), range_width
        )
    assert report_df.agg(F.sum("captures")).first()[0] == len(captures)
    for name in ("crawl_runs", "url_templates"):
        shutil.copy(tmp_path / f"in/{name}.parquet", archive_dir)
    expected_df = harvest.harvest_feed_answers(spark, f"{tmp_path}/in")
    assert_dataframes_equal(
        harvest.harvest_feed_answers(spark, str(archive_dir)), expected_df
    )

    run_partitions = {
        Path(archive_dir, f"captures.parquet/kind=feed/runs={name}")
        for name in ("4..7", "5..5")
    }
    corrupt_files(
        [
            path
            for path in archive_dir.glob("captures.parquet/*/*/part*")
            if path.parent not in run_partitions
        ]
    )
    single_run_df = harvest.harvest_feed_answers(spark, str(archive_dir), run_ids=[5])
    assert_dataframes_equal(single_run_df, expected_df.where("run_id = 5"))
    assert single_run_df.count() == 2
    assert harvest.harvest_feed_answers(
        spark, str(archive_dir), run_ids=[404]
    ).isEmpty()
    with pytest.raises(FileExistsError, match="not an archive"):
        crawl.archive_captures(spark, f"{tmp_path}/in", f"{tmp_path}/in")


@pytest.mark.parametrize("first, last, files_per_range", [(40, 103, 3), (0, 255, 1)])
def test_append_by_run_repartitions_only_when_spanning_many_ranges(
    spark, tmp_path, first, last, files_per_range
):
    df = spark.range(first, last + 1).toDF("run_id").repartition(3, "run_id")
    run_ranges.append_by_run(df, str(tmp_path), runs_per_folder=64, span=last - first)
    file_counts = {
        path.name: len(list(path.glob("*.parquet"))) for path in tmp_path.glob("runs=*")
    }
    range_starts = range(first // 64 * 64, last, 64)
    assert file_counts == {
        f"runs={start}..{start + 63}": files_per_range for start in range_starts
    }
    assert_dataframes_equal(spark.read.parquet(str(tmp_path)).select("run_id"), df)
