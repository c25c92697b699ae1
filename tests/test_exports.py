"""Tests for the output written by the export and quarantine jobs."""

import json

import pytest

from tests.builders import time_at, card, build_listing_page
from tests.compare import create_large_table_session
from threadlake.functions.layouts import Field, Layout
from threadlake.operators import threads
from threadlake.plans import exchange, extraction
from threadlake.sources import versions


def test_monthly_export_overwrites_only_requested_period(spark, site, tmp_path):
    def run_export(name, period):
        exchange.export_monthly_csv(
            spark, site.write(tmp_path / name), f"{tmp_path}/out", period
        )
        return sorted(
            path.name for path in (tmp_path / "out").glob("period-*/export=*")
        )

    site.record("card", collection="a", edited_text="2023-01-05")
    february_card = site.record("card", collection="b", edited_text="2023-02-05")
    run_export("first", "2023-01-")
    assert run_export("second", "2023-02-") == [
        "export=2023-01-a.csv",
        "export=2023-02-b.csv",
    ]
    february_card["collection"] = "c"
    assert run_export("third", "2023-02-") == [
        "export=2023-01-a.csv",
        "export=2023-02-c.csv",
    ]


def test_thread_exports_as_one_json_line_unless_replies_per_part_is_set(
    spark, site, tmp_path, monkeypatch
):
    def export_and_count_replies(session, output_dir, **options):
        input_dir = site.write(tmp_path / "input")
        exchange.nested_thread_export(session, input_dir, str(output_dir), **options)
        lines = [
            line
            for part in output_dir.rglob("*.json")
            for line in part.read_bytes().splitlines()
        ]
        return sorted(len(json.loads(line)["replies"]) for line in lines)

    site.record("comment", answer_id="1", comment_id="root", parent_id="0")
    for i in range(12):
        reply = dict(
            comment_id=f"r{i}", parent_id="root", published_at=time_at(hours=i)
        )
        site.record("comment", answer_id="1", **reply)
    assert export_and_count_replies(spark, tmp_path / "whole") == [12]
    assert export_and_count_replies(
        create_large_table_session(spark), tmp_path / "split"
    ) == [12]
    monkeypatch.setattr(threads, "MAX_THREAD_BYTES", 150)
    with pytest.raises(ValueError, match="thread root .* replies_per_part"):
        export_and_count_replies(spark, tmp_path / "too large")
    assert export_and_count_replies(spark, tmp_path / "parts", replies_per_part=5) == [
        2,
        5,
        5,
    ]


def test_long_export_names_keep_period_and_collection(spark, site, tmp_path):
    for suffix in "ab":
        site.record("card", collection="🙂" * 100 + suffix, edited_text="2023-02-05")
    assert (
        exchange.export_monthly_csv(
            spark, site.write(tmp_path), f"{tmp_path}/out"
        ).count()
        == 2
    )
    assert len(list(tmp_path.glob(f"out/period-*/export=2023-02-{'🙂' * 40}*"))) == 2


def test_records_with_wrong_field_count_are_quarantined(spark, site, tmp_path):
    site.add("export_files", kind="search", content='a,b\n1,2\n\n"x,\ny"\n1,2,3\n')
    assert (
        exchange.read_csv_exports(
            spark, site.write(tmp_path), f"{tmp_path}/out"
        ).count()
        == 1
    )
    quarantined_df = versions.read_latest(spark, f"{tmp_path}/out").orderBy("record_no")
    actual = quarantined_df.select("record_no", "found_fields", "record").collect()
    assert actual == [(2, 1, '"x,\ny"'), (3, 3, "1,2,3")]


def test_quarantine_tables_preserve_rejected_content(spark, site, tmp_path):
    site.paged(1, "feed", "1", [[{"advert": [1]}]])
    site.capture(1, "topic", "1", build_listing_page(card(without=["author"])))
    input_dir = site.write(tmp_path)
    extraction.quarantine_json_items(spark, input_dir, f"{tmp_path}/items")
    extraction.quarantine_cards(spark, input_dir, f"{tmp_path}/cards")
    items_df, cards_df = (
        versions.read_latest(spark, f"{tmp_path}/{name}") for name in ("items", "cards")
    )
    assert json.loads(items_df.first().item_json) == {"advert": [1]}
    assert cards_df.first().card_html == card(without=["author"])


def test_extracts_fields_with_custom_layout(spark, site, tmp_path):
    site.capture(
        1,
        "shop",
        "1",
        '<ul><li data-id=4><b class="price big">9</b></li><li></li></ul>',
    )
    layout = Layout("li", [Field("price", "b.price")])
    result_df = extraction.extract_custom_layout(
        spark, site.write(tmp_path), layout, "shop"
    )
    assert result_df.orderBy("pos").collect() == [(1, 0, "9"), (1, 1, None)]


def test_custom_field_can_share_name_with_capture_column(spark, site, tmp_path):
    site.capture(1, "shop", "1", '<li><a href="/item">buy</a></li>')
    layout = Layout("li", [Field("url", "a", "href")])
    result_df = extraction.extract_custom_layout(
        spark, site.write(tmp_path), layout, "shop"
    )
    assert result_df.collect() == [(1, 0, "/item")]
