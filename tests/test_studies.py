"""Integration tests that use the output of one harvest job as input to the next job."""

from datetime import datetime

import pytest

from tests.builders import answer, card, comment, build_listing_page
from tests.compare import assert_dataframes_equal
from threadlake.operators.cards import extract_question_seeds
from threadlake.plans import comment_reports, crawl, harvest, seeded, studies
from threadlake.sources import versions
from threadlake.sources.tables import check_schemas


@pytest.fixture
def folder(site, tmp_path):
    for kind, subject in (("search", "a/b"), ("search", "k"), ("topic", "5")):
        site.capture(
            site.run(kind, subject),
            kind,
            subject,
            build_listing_page(card("7"), card("7")),
        )
    site.paged(10, "feed", "1", [[answer(7, content="好😀"), answer(8)]])
    site.paged(11, "root_comment", "7", [[comment(70, replies=1)]])
    site.paged(11, "child_comment", "70", [[comment(71, parent="70")]])
    site.paged(12, "root_comment", "8", [[comment(80)]])
    return site.write(tmp_path / "input")


def test_monthly_export_filters_by_name_and_is_idempotent(spark, folder, tmp_path):
    initial_rows = studies.search_to_monthly_export(
        spark, folder, f"{tmp_path}/out"
    ).collect()
    rerun_df = studies.search_to_monthly_export(
        spark, folder, f"{tmp_path}/out", names=["a/b"]
    )
    assert sorted((row.collection, row.agree_count) for row in initial_rows) == [
        ("a/b", 5),
        ("k", 5),
    ]
    assert rerun_df.collect() == [
        row for row in initial_rows if row.collection == "a/b"
    ]


def test_keyword_study_tables_are_valid_report_inputs(spark, folder, tmp_path):
    output_dir = f"{tmp_path}/out"
    study_df = studies.harvest_keyword_study(
        spark, folder, output_dir, time_zone="UTC", gbk=True
    )
    [row] = study_df.where("in_search").collect()
    assert (row.keywords, row.root_comments, row.replies) == (["a/b", "k"], 1, 1)
    assert (row.body, row.published_at) == ("好", datetime(2023, 3, 11, 18, 30))
    check_schemas(spark, output_dir, "answer_records", "comment_records")
    assert crawl.comment_coverage(spark, output_dir).count() == 2
    assert (
        comment_reports.comment_threads(spark, output_dir)
        .where("role = 'reply'")
        .count()
        == 1
    )


def test_search_exports_round_trip_questions_and_keywords(
    spark, sample_tables, tmp_path
):
    results_df = harvest.harvest_search_results(spark, sample_tables, str(tmp_path))
    cards_df = seeded.read_exported_cards(
        spark, "", "search", f"{tmp_path}/exports", str(tmp_path)
    )
    questions_df = results_df.select("question_id").dropna().distinct()
    assert_dataframes_equal(extract_question_seeds(cards_df), questions_df)
    assert_dataframes_equal(
        cards_df,
        results_df.selectExpr("keyword subject_id", "is_article", "answer_url"),
    )
    assert not questions_df.isEmpty()


def test_comment_harvest_reads_current_and_legacy_topic_exports(
    spark, folder, tmp_path
):
    harvest.harvest_topic_items(spark, folder, f"{tmp_path}/lists")
    exports_dir = tmp_path / "lists/exports"
    output_dir = f"{tmp_path}/out"
    (exports_dir / "6.csv").write_text(
        "zhuanlna,question_id,answer_id\nFalse,1.0,8.0\n"
    )
    (exports_dir / "other.csv").write_text("answer,note\n8,x\n")
    comments_df = studies.harvest_topic_discussions(
        spark, folder, output_dir, "csv", exports=str(exports_dir)
    )
    expected = [("5", "70"), ("5", "71"), ("6", "80")]
    assert sorted(comments_df.select("topic_id", "comment_id").collect()) == expected
    [unread_export] = versions.read_latest(
        spark, f"{output_dir}/unread_exports"
    ).collect()
    assert (unread_export.subject_id, unread_export.reason) == (
        "other",
        "unknown_layout",
    )
    options = {"replies": True, "exports": str(exports_dir)}
    assert_dataframes_equal(
        harvest.harvest_comments_from_topic_exports(spark, folder, **options),
        comments_df,
    )


def test_harvests_comments_and_replies_for_answer_ids_into_one_collection(
    spark, folder
):
    comments_df = studies.harvest_topic_discussions(
        spark,
        folder,
        time_zone="UTC",
        answer_ids=[7, "8", "8", "404"],
        collection="mine",
    )
    rows = comments_df.select(
        "comment_id", "is_reply", "collection", "published_at"
    ).collect()
    common_values = "mine", datetime(2023, 3, 11, 18, 30)
    assert sorted(rows) == [
        ("70", False, *common_values),
        ("71", True, *common_values),
        ("80", False, *common_values),
    ]
