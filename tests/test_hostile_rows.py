"""Tests that one bad row does not fail a job or invalidate a page, using synthetic adversarial input."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import answer, card, build_listing_page
from tests.compare import collect_rows
from threadlake.functions.json_slices import slice_page, stand_in
from threadlake.plans import crawl, extraction, harvest
from threadlake.sources import versions


def test_oversized_character_reference_decodes_to_one_character(spark, site, tmp_path):
    site.record(
        "comment",
        body_raw=f"a&#{'9' * 5000};b&#{'0' * 5000}65;<a href='&#{'1' * 5000}'>",
    )
    [row] = extraction.comment_plain_text(spark, site.write(tmp_path)).collect()
    assert row.body == "a\N{REPLACEMENT CHARACTER}bA"


def test_item_exceeding_parser_limits_does_not_invalidate_page(spark, site, tmp_path):
    valid_item = json.dumps(answer(1))
    huge_number_item = valid_item.replace(
        '"voteup_count": 3', f'"voteup_count": {"7" * 1200}'
    )
    nested_item = valid_item.replace(
        "{", '{"extra": ' + "[" * 1100 + "]" * 1100 + ",", 1
    )
    duplicate_key_item = valid_item.replace('"id": 1', '"id": null, "id": 1')
    for item in (huge_number_item, nested_item, duplicate_key_item):
        site.capture(1, "feed", "1", f'{{"data": [{item}, {valid_item}]}}')
    for malformed_suffix in (
        '}],"closed":true} junk',
        '}],"x":[{}',
        "},{}",
        ',"a":' + "[" * 1100 + "}",
    ):
        site.capture(1, "feed", "1", '{"data":[]' + malformed_suffix)
    input_dir = site.write(tmp_path)
    original_conf = spark.conf.getAll
    pages = collect_rows(
        extraction.triage_pages(spark, input_dir).orderBy("capture_id")
    )
    actual = [(page["status"], page["item_count"]) for page in pages]
    assert actual == [("ok", 2)] * 3 + [("malformed", None)] * 4
    quarantined_df = extraction.quarantine_json_items(spark, input_dir)
    assert quarantined_df.select("capture_id", "pos", "bad_fields").collect() == [
        (1, 0, ["agree_count"])
    ]
    assert spark.conf.getAll == original_conf


def test_adversarial_item_is_quarantined_verbatim_without_affecting_siblings(
    spark, site, tmp_path
):
    nested_item = '{"z": 1,  "a":' + '{"b":' * 300 + '"kept"' + "}" * 301
    sibling_items = [
        nested_item,
        '{"n": 1e999, "m": ' + "9" * 50 + ', "t": "\\u00e9\t]},"}',
        "[ ]",
    ]
    adversarial_items = [
        '{"n": ' + "7" * 1200 + "}",
        "[" * 5000 + "]" * 5000,
        '{"k": 1, "k": 2}',
        '{"' + "k" * 60_000 + '": NaN}',
    ]
    pages = [
        [*sibling_items, *extra]
        for extra in ([], *([item] for item in adversarial_items))
    ]
    for items in pages:
        data = " ,\n".join([*items, json.dumps(answer(1))])
        site.capture(
            1, "feed", "1", f'{{"paging": {{"next": "on"}}, "data": [ {data} ]}}'
        )
    input_dir = site.write(tmp_path)
    extraction.quarantine_json_items(spark, input_dir, f"{tmp_path}/out")
    quarantined_rows = (
        versions.read_latest(spark, f"{tmp_path}/out")
        .orderBy("capture_id", "pos")
        .collect()
    )
    assert [row.item_json for row in quarantined_rows] == sum(pages, [])
    assert {
        row.next_url for row in extraction.triage_pages(spark, input_dir).collect()
    } == {"on"}
    key_path_counts = dict(
        crawl.payload_schema_drift(spark, input_dir)["key_path", "item_count"].collect()
    )
    assert (
        key_path_counts["a" + ".b" * 300] == key_path_counts["target.id"] == len(pages)
    )


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('a"\\]},\n'),
    lambda children: st.lists(children) | st.dictionaries(st.text('a"}'), children),
    max_leaves=12,
)


@given(st.lists(JSON_VALUES), st.sampled_from([None, 1]))
@settings(max_examples=200, deadline=None)
def test_slice_page_and_stand_in_round_trip_items(items, indent):
    slices, paging = slice_page(
        json.dumps({"x": [1], "data": items, "paging": 2}, indent=indent)
    )
    assert (
        list(map(json.loads, slices))
        == [json.loads(stand_in(item)) for item in slices]
        == items
    )
    assert paging == "2"


@given(
    st.lists(
        st.sampled_from([*"[]{},: 0-", '"a"', '"', "1.", "null", "\\"]), max_size=8
    )
)
@settings(max_examples=2000, deadline=None)
def test_slice_page_accepts_valid_and_rejects_invalid_json(tokens):
    text = '{"data": [' + "".join(tokens) + "]}"
    try:
        items = json.loads(text)["data"]
    except ValueError:
        with pytest.raises(ValueError):
            slice_page(text)
    else:
        assert list(map(json.loads, slice_page(text)[0])) == items


def test_trailing_slash_in_unquoted_href_does_not_self_close_tag(spark, site, tmp_path):
    link = "//qa.test/question/1/answer/7/"
    page = build_listing_page(card(href=link).replace(f'"{link}"', link))
    site.capture(site.run("topic", "1"), "topic", "1", page)
    [item] = harvest.harvest_topic_items(spark, site.write(tmp_path)).collect()
    assert (item.title, item.answer_url) == ("题", link)


def test_schema_drift_reports_double_overflow_as_number(spark, site, tmp_path):
    item = '{"a": 1e999, "b`, C: <": {"": [{"x": 1}], "1": null}}'
    site.capture(1, "feed", "1", f'{{"data": [{item}]}}')
    drift_df = crawl.payload_schema_drift(spark, site.write(tmp_path))
    assert dict(drift_df.select("key_path", "json_type").collect()) == {
        "a": "number",
        "b`, C: <": "object",
        "b`, C: <.": "array",
        "b`, C: <.1": "null",
    }
