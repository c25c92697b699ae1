"""Tests for collections, CSV exports, versioned tables and scratch space. All data is synthetic."""

import csv
import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.awkward import COLLECTION_NAMES, EDGE_CASE_TEXTS
from tests.compare import assert_dataframes_equal, get_query_plan
from threadlake.concurrency import run_concurrently
from threadlake.sources import (
    collections,
    csv_exports,
    export_files,
    files,
    responses,
    scratch,
    tables,
    versions,
)
from threadlake.sources.change_log import ChangeLog

UTF8_BOM = b"\xef\xbb\xbf"


@pytest.fixture
def records(spark):
    timestamps = [
        None,
        datetime(2023, 3, 12, 2, 30),
        datetime(1999, 1, 1, 0, 0, 0, 1500),
    ]
    rows = [
        (text, name, 2**63 - 1 - index, timestamps[index % 3], index % 2 == 0)
        for name in COLLECTION_NAMES
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    schema = "body STRING, collection STRING, id LONG, seen TIMESTAMP_NTZ, flag BOOLEAN"
    return spark.createDataFrame(rows, schema)


def test_reading_collection_prunes_other_shards(spark, records, tmp_path):
    collections.append_collections(records, str(tmp_path))
    assert_dataframes_equal(
        collections.read_collections(spark, str(tmp_path), records.schema), records
    )

    collection_df = collections.read_collections(
        spark, str(tmp_path), records.schema, ["123"]
    )
    [(file_uri,)] = collection_df.select(F.input_file_name()).distinct().collect()
    other_files = set(tmp_path.rglob("*.parquet")) - {Path(urlsplit(file_uri).path)}
    assert other_files
    for path in other_files:
        path.write_bytes(b"deliberately unreadable")
    assert_dataframes_equal(collection_df, records.where("collection = '123'"))


def test_csv_export_separates_edge_case_collections_and_preserves_values(
    spark, records, tmp_path
):
    export_dir = tmp_path / "exports"
    csv_exports.append_csv_per_collection(records, str(export_dir))
    assert_dataframes_equal(
        csv_exports.read_csv(spark, str(export_dir), records.schema), records
    )

    rows_by_dir = {}
    for part_file in tmp_path.rglob("part-*.csv"):
        assert (
            part_file.parent.parent == export_dir
            and part_file.read_bytes().startswith(UTF8_BOM)
        )
        with part_file.open(encoding="utf-8-sig", newline="") as csv_file:
            rows_by_dir.setdefault(part_file.parent, []).extend(
                csv.DictReader(csv_file)
            )
    assert sorted(rows[0]["collection"] for rows in rows_by_dir.values()) == sorted(
        COLLECTION_NAMES
    )
    for rows in rows_by_dir.values():
        assert sorted(row["body"] for row in rows) == sorted(
            text or "" for text in EDGE_CASE_TEXTS
        )
        assert "2023-03-12 02:30:00" in {row["seen"] for row in rows}


def test_append_csv_aligns_columns_with_existing_header(spark, records, tmp_path):
    export_dir = str(tmp_path / "new")
    csv_exports.append_csv(records.limit(0), export_dir, "demo")
    csv_exports.append_csv(
        records.select(*reversed(records.columns)), export_dir, "demo.csv"
    )
    path = csv_exports.append_csv(records, export_dir, "demo")
    assert path == f"{export_dir}/demo.csv"
    assert_dataframes_equal(
        csv_exports.read_csv(spark, path, records.schema), records.union(records)
    )
    with pytest.raises(ValueError, match="has the columns"):
        csv_exports.append_csv(records.drop("flag"), export_dir, "demo")


def test_overwrite_csv_replaces_only_existing_exports(spark, records, tmp_path):
    person_df = spark.createDataFrame(
        [(123, "12", "student")], "id LONG, age STRING, job STRING"
    )
    csv_exports.overwrite_csv(records, str(tmp_path), "demo")
    path = csv_exports.overwrite_csv(person_df, str(tmp_path), "demo.csv")
    assert_dataframes_equal(
        csv_exports.read_csv(spark, path, person_df.schema), person_df
    )

    with pytest.raises(Exception, match="on purpose"):
        failing_df = person_df.withColumn(
            "job", F.raise_error("on purpose").cast("string")
        )
        csv_exports.overwrite_csv(failing_df, str(tmp_path), "demo")
    assert_dataframes_equal(
        csv_exports.read_csv(spark, path, person_df.schema), person_df
    )

    (tmp_path / "mine.csv").write_text("keep")
    with pytest.raises(FileExistsError):
        csv_exports.overwrite_csv(person_df, str(tmp_path), "mine")
    with pytest.raises(FileExistsError):
        csv_exports.overwrite_csv_per_collection(records, str(tmp_path))
    with pytest.raises(ValueError, match="separator"):
        csv_exports.overwrite_csv(person_df, str(tmp_path), "../outside")
    assert (tmp_path / "mine.csv").read_text() == "keep"


def test_uncommitted_version_is_not_visible_to_readers(spark, tmp_path):
    table_path = str(tmp_path)
    versions.publish(spark.range(3), table_path)
    with pytest.raises(InterruptedError), versions.draft(
        spark, table_path
    ) as draft_dir:
        spark.range(100).write.parquet(draft_dir)
        raise InterruptedError
    assert versions.read_latest(spark, table_path).count() == 3
    assert versions.read_all(spark, table_path).count() == 3
    assert versions.publish_and_read(spark.range(5), table_path).count() == 5
    assert versions.list_published_versions(spark, table_path) == [0, 1]
    with pytest.raises(FileExistsError):
        versions.publish(spark.range(1), table_path, 1)


def test_change_log_compaction_preserves_table_contents(spark, tmp_path):
    change_log = ChangeLog(
        str(tmp_path), lambda df: df.groupBy("key").sum("id").toDF("key", "id")
    )
    for batch_id in range(5):
        batch_df = spark.range(batch_id, batch_id + 1).selectExpr("id % 2 AS key", "id")
        with versions.draft(spark, change_log.path, batch_id) as draft_dir:
            change_log.write(batch_df, draft_dir)
    before_df = change_log.read(spark)
    change_log.compact(spark, batch_df.schema, batches=4)
    after_df = change_log.read(spark)
    assert dict(before_df.collect()) == dict(after_df.collect()) == {0: 6, 1: 4}
    assert len({path.rpartition("/")[0] for path in after_df.inputFiles()}) == 2


def test_staging_scope_cleans_up_data_staged_in_threads(spark):
    with scratch.staging_scope(spark):
        [staged_df] = run_concurrently(spark, lambda: scratch.stage(spark.range(2)))
        assert staged_df.count() == 2
    assert not files.exists(spark, staged_df.inputFiles()[0])


def test_workspace_deletes_only_its_own_files(spark, tmp_path):
    external_df = scratch.stage(spark.range(2))
    with scratch.Workspace(spark) as workspace:
        assert workspace.stage(spark.range(3)).count() == 3
        assert workspace.folder.path.startswith(scratch.get_shared_folder(spark))
    assert not files.exists(spark, workspace.folder.path)
    assert external_df.count() == 2
    with pytest.raises(FileExistsError):
        files.ManagedFolder(spark, str(tmp_path))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert scratch.get_shared_folder(configured_session) == "hdfs:///shared"


@pytest.mark.parametrize(
    ("count", "row_groups", "shuffled"),
    [(3000, 1, True), (3000, 10, False), (10, 1, False)],
)
def test_read_for_parsing_shuffles_only_large_tables_with_few_row_groups(
    spark, site, tmp_path, count, row_groups, shuffled
):
    for seed in range(count):
        site.add("pages", html=random.Random(seed).randbytes(500).hex())
    path = tables.table_path(tmp_path, "pages")
    pq.write_table(site.table("pages"), path, row_group_size=count // row_groups)
    pages_df = tables.read_for_parsing(spark, str(tmp_path), "pages")
    assert ("Exchange" in get_query_plan(pages_df), pages_df.count()) == (
        shuffled,
        count,
    )


def test_legacy_export_folder_is_parsed_like_export_table(spark, tmp_path):
    content = 'zhuanlna,answer_id,answerRaw\r\nFalse,12.0,"two\r\nlines"\r\n'
    (tmp_path / "K++ 50%.csv").write_bytes(UTF8_BOM + content.encode())
    (tmp_path / "notes.txt").write_text(content)
    loaded_df = export_files.read_export_folder(spark, str(tmp_path), "search")
    export_table_df = spark.createDataFrame([], tables.SCHEMAS["export_files"])
    assert loaded_df.columns == export_files.split_records(export_table_df).columns
    [record] = export_files.parse_typed_records(loaded_df).collect()
    assert (record.subject_id, record.is_article) == ("K++ 50%", False)
    assert (record.answer_id, record.body) == ("12", "two\r\nlines")


def test_loads_response_files_from_manifest(spark, tmp_path):
    (tmp_path / "page 1").write_bytes(b"a\xffb")
    manifest_df = spark.createDataFrame(
        [(1, "page 1"), (2, "lost")], "response_id LONG, file STRING"
    )
    loaded_df = responses.load_response_folder(manifest_df, str(tmp_path))
    assert sorted(responses.decode_responses(loaded_df).collect()) == [
        (1, "ab", 1),
        (2, None, None),
    ]
