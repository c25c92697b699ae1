"""Tests that maintenance jobs are idempotent and leave unrelated data unchanged."""

import pytest

from tests.builders import comment
from tests.compare import assert_dataframes_equal
from threadlake.operators import cards, merges, records
from threadlake.plans import crawl, maintenance
from threadlake.sources import versions
from threadlake.sources.tables import read_table, table_path


@pytest.mark.parametrize(
    ("job", "table", "changed"),
    [
        (maintenance.enrich_action_counts, "card_records", []),
        (maintenance.backfill_full_text, "card_records", ["body"]),
        (
            maintenance.apply_field_updates,
            "card_records",
            ["title", "author_name", "body"],
        ),
        (maintenance.reroute_answer_collections, "answer_records", ["collection"]),
    ],
)
def test_job_preserves_unrelated_columns(
    spark, awkward_tables, tmp_path, job, table, changed
):
    job(spark, awkward_tables, str(tmp_path))
    original_df = read_table(spark, awkward_tables, table).drop(*changed)
    assert_dataframes_equal(versions.read_latest(spark, str(tmp_path)), original_df)


def test_transforms_are_idempotent(spark, awkward_tables):
    def load_table(name):
        return read_table(spark, awkward_tables, name)

    transforms = [
        ("card_records", cards.with_action_counts),
        ("card_records", lambda df: cards.backfill_text(df, load_table("captures"))),
        (
            "card_records",
            lambda df: records.apply_updates(
                df, load_table("field_updates"), ["review_tag"]
            ),
        ),
        ("answer_records", records.collapse_copies),
    ]
    for table, transform in transforms:
        first_pass_df = transform(load_table(table))
        assert_dataframes_equal(transform(first_pass_df), first_pass_df)
    rerouted_df = merges.reroute_answers(load_table("answer_records"))
    assert merges.reroute_answers(rerouted_df).where("moved").isEmpty()


def test_upsert_answers_is_idempotent(spark, awkward_tables, tmp_path):
    first_df, second_df = (
        maintenance.upsert_answers(spark, awkward_tables, str(tmp_path)) for _ in "12"
    )
    assert versions.list_published_versions(spark, str(tmp_path)) == [0, 1, 2]
    assert_dataframes_equal(second_df, first_df)


def test_soft_delete_persists_until_comment_reappears(spark, site, tmp_path):
    def run_sync(name, *pages):
        site.rows["captures"].clear()
        site.paged(1, "root_comment", "1", pages)
        synced_df = maintenance.sync_root_comments(
            spark, site.write(tmp_path / name), f"{tmp_path}/out"
        )
        return [row.outcome for row in synced_df.collect()]

    site.record("comment", answer_id="1", comment_id="5", parent_id="0")
    assert run_sync("gone", []) == ["removed"]
    assert run_sync("not crawled") == ["removed"]
    assert run_sync("back", [comment("5")]) == ["updated"]


def test_compaction_preserves_cursor_pagination_results(
    spark, awkward_tables, tmp_path
):
    crawl.compact_captures(spark, awkward_tables, f"{tmp_path}/out")
    assert (tmp_path / "out/version=0/kind=feed/fetch_date=2023-03-12").is_dir()
    compacted_df = versions.read_latest(spark, f"{tmp_path}/out")
    original_df = read_table(spark, awkward_tables, "captures")
    assert compacted_df.select(*original_df.columns).exceptAll(original_df).isEmpty()

    compacted_df.write.parquet(table_path(tmp_path, "captures"))
    read_table(spark, awkward_tables, "url_templates").write.parquet(
        table_path(tmp_path, "url_templates")
    )
    assert_dataframes_equal(
        crawl.follow_cursor(spark, tmp_path), crawl.follow_cursor(spark, awkward_tables)
    )


@pytest.mark.parametrize(
    ("options", "count"),
    [
        ({"where": None}, 2),
        ({"where": None, "keep_id": True}, 3),
        ({"where": {"like_count": None}}, 1),
        ({"where": "like_count > 0", "keep_id": True}, 2),
    ],
)
def test_read_collection_distinct_filters_by_name_and_predicate(
    spark, site, tmp_path, options, count
):
    for name, likes in (("a", 1), ("a", 1), ("a", None), ("ab", 1)):
        site.record("comment", collection=name, like_count=likes)
    result_df = maintenance.read_collection_distinct(
        spark, site.write(tmp_path), ["a"], **options
    )
    assert result_df.count() == count
