"""Streaming results must not depend on micro-batch boundaries or change when a batch is replayed."""

import os
import random

import pyarrow.parquet as pq
import pytest

from tests.awkward import build_edge_case_site
from tests.builders import answer, time_at, comment
from tests.compare import assert_rows_equal, collect_rows
from tests.expected import JOBS, compute_expected_rows
from threadlake.plans import streams
from threadlake.settings import get_shuffle_partitions
from threadlake.sources.change_log import ChangeLog
from threadlake.streaming.copies import drop_copies

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
SOURCE_TABLES = {
    "stream_keyword_alerts": "answer_records",
    "stream_comment_bursts": "comment_records",
}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_handles_cross_batch_duplicates_and_batch_replay(
    spark, awkward_tables, tmp_path, name
):
    site = build_edge_case_site()
    source_table = SOURCE_TABLES.get(name, "captures")
    rows = random.Random(1).sample(
        site.rows[source_table], len(site.rows[source_table])
    )
    source_dir = tmp_path / f"{source_table}.parquet"
    output_dir = tmp_path / "out"
    source_dir.mkdir()
    for static_table in ("crawl_runs", "search_keywords"):
        pq.write_table(site.table(static_table), tmp_path / f"{static_table}.parquet")

    def run_batch(batch_id, batch_rows):
        pq.write_table(
            site.table(source_table, batch_rows), source_dir / f"{batch_id}.parquet"
        )
        return JOBS[name](spark, str(tmp_path), str(output_dir))

    run_batch(0, rows[::2])
    # Simulate a crash after the first batch is written but before it is committed to the checkpoint.
    for commit_file in (output_dir / "_checkpoint/commits").iterdir():
        commit_file.unlink()
    result_df = run_batch(1, rows[1::2])
    assert_rows_equal(
        collect_rows(result_df),
        compute_expected_rows(name, awkward_tables),
        result_df.columns,
    )


def test_state_partitions_match_session_shuffle_partitions(
    spark, awkward_tables, tmp_path
):
    original_conf = spark.conf.getAll
    streams.stream_page_health(spark, awkward_tables, str(tmp_path))
    assert len(
        list(tmp_path.glob("_checkpoint/state/0/[0-9]*"))
    ) == get_shuffle_partitions(spark)
    assert spark.conf.getAll == original_conf and not spark.streams.active


def test_files_read_per_batch_stay_bounded(spark, site, tmp_path, monkeypatch):
    def spy_read_folders(change_log, *args, original_read=ChangeLog.read_folders):
        changes_df = original_read(change_log, *args)
        file_counts.append(len(changes_df.inputFiles()))
        return changes_df

    file_counts, source_dir = [], tmp_path / "inbox"
    source_dir.mkdir()
    for batch_id in range(30):
        run_id = batch_id // 2
        fetched_at = time_at(hours=6 * batch_id)
        site.paged(
            run_id,
            "root_comment",
            "1",
            [[comment(batch_id + 1, replies=1)]],
            fetched_at=fetched_at,
        )
        site.paged(
            run_id,
            "child_comment",
            str(batch_id),
            [[comment(100 + batch_id)]],
            fetched_at=fetched_at,
        )
        pq.write_table(
            site.table("captures", site.rows["captures"][-2:]),
            source_dir / f"{batch_id}",
        )
        os.utime(source_dir / f"{batch_id}", (batch_id, batch_id))
    monkeypatch.setattr(ChangeLog, "read_folders", spy_read_folders)
    input_dir = site.write(tmp_path)
    source_options = {"inbox": str(source_dir), "files_per_batch": 1}
    result_df = streams.stream_reply_join(spark, input_dir, intake=source_options)
    assert_rows_equal(
        collect_rows(result_df),
        compute_expected_rows("stream_reply_join", input_dir),
        result_df.columns,
    )
    assert result_df.count() == 15
    assert (
        len(file_counts) == 30 and max(file_counts[10:]) <= max(file_counts[:10]) <= 6
    )


def test_alerts_support_keyword_count_above_inline_limit(spark, site, tmp_path):
    for number in range(400):
        site.add("search_keywords", keyword=f"词{number}")
        site.record(
            "answer", answer_id=str(number % 7), title="词1", body=f"有词{number * 3}。"
        )
    input_dir = site.write(tmp_path)
    alerts_df = streams.stream_keyword_alerts(spark, input_dir)
    assert_rows_equal(
        collect_rows(alerts_df),
        compute_expected_rows("stream_keyword_alerts", input_dir),
        alerts_df.columns,
    )


def test_most_duplicates_are_dropped_before_reaching_state_store(spark, tmp_path):
    df = spark.range(30_000, numPartitions=1).selectExpr("nullif(id % 3, 0) AS key")
    df.write.parquet(f"{tmp_path}/in")
    deduplicated_df = drop_copies(
        spark.readStream.schema(df.schema).parquet(f"{tmp_path}/in"), ["key"]
    )
    writer = deduplicated_df.writeStream.trigger(availableNow=True)
    query = writer.start(f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/checkpoint")
    query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").orderBy("key").collect() == [
        (None,),
        (1,),
        (2,),
    ]
    [state_operator] = query.lastProgress["stateOperators"]
    assert state_operator["customMetrics"]["numDroppedDuplicateRows"] < 10


def test_resumed_stream_processes_files_with_old_modification_times(
    spark, site, tmp_path
):
    site.paged(1, "feed", "1", [[answer(number)] for number in range(10)])
    history_dir = site.write(tmp_path / "history")
    output_dir = f"{tmp_path}/out"
    assert streams.stream_answer_upsert(spark, history_dir, output_dir).count() == 10

    site.rows["captures"].clear()
    site.paged(2, "feed", "1", [[answer(9), answer(10)]])
    late_file = tmp_path / "live/captures.parquet/late.parquet"
    late_file.parent.mkdir(parents=True)
    pq.write_table(site.table("captures"), late_file)
    os.utime(late_file, (0, late_file.stat().st_mtime - 90 * 86_400))
    assert (
        streams.stream_answer_upsert(spark, f"{tmp_path}/live", output_dir).count()
        == 11
    )
