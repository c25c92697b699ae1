"""Fuzz tests that compare page parsing against a standard-library reference implementation.

All pages, including the corrupted ones, are synthetic.
"""

import json
import random

import pytest

from tests.builders import SiteBuilder, answer, wrap_in_browser_html, comment
from tests.compare import assert_rows_equal, collect_rows
from tests.expected import JOBS, compute_expected_rows

JSON_VALUES = [
    None,
    True,
    0,
    -1,
    7.0,
    1e30,
    2**32 + 1,
    2**63,
    "",
    "7",
    "<b>&",
    [],
    [{}],
    {},
    {"id": 1},
]
HTML_FRAGMENTS = [
    '<div class="List-item TopicFeedItem">',
    '<DIV CLASS="AnswerItem\nContentItem" NAME=1>',
    "<div class=AuthorInfo>",
    "<div class=AuthorInfo><meta content itemprop=url></div>",
    "<div class = 'RichContent-inner'>",
    '<div class="ContentItem-time" title="a > b">',
    '<div class="ContentItem-actions">',
    '<h4 class="List-headerText">',
    '<meta itemprop="url" content="&lt;u&gt;"/>',
    '<span data-tooltip="发布于 2023">',
    '<a target="_blank" href="/q/1/a/2" data-za-detail-view-element_name="Title">',
    "<script>'<div class=\"List-item\">'</script>",
    "<!-- </div> -->",
    *[
        "<meta>",
        "<p>",
        "<b>",
        "<br>",
        "<div/>",
        "</b>",
        "</span>",
        "</a>",
        "</h4>",
        "</DIV >",
    ],
    *["</div>"] * 3,
    *["1,2 ", "赞同 3", " < ", "&amp;", "&#8203;", "\n", "文"],
]


def mutate_json(value, rng):
    if rng.random() < 0.03:
        return rng.choice(JSON_VALUES)
    if isinstance(value, dict):
        return {
            key: mutate_json(child, rng)
            for key, child in value.items()
            if rng.random() > 0.02
        }
    return (
        [mutate_json(child, rng) for child in value]
        if isinstance(value, list)
        else value
    )


def make_json_page(build_item, rng):
    payload = {
        "data": [build_item(1), build_item("2")],
        "paging": {"next": "u", "is_end": True, "totals": 2},
    }
    text = json.dumps(mutate_json(payload, rng), ensure_ascii=rng.random() < 0.5)
    offset = rng.randrange(len(text))
    corrupted = [
        text[:offset],
        text[:offset] + text[offset + 1 :],
        text + rng.choice(']},"1'),
    ]
    text = rng.choice([text] * 4 + corrupted)
    return rng.choice([text, wrap_in_browser_html(text)])


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    site, rng = SiteBuilder(), random.Random(0)
    runs = {kind: site.run(kind, "1") for kind in ("question", "search", "topic")}
    for _ in range(1000):
        site.capture(1, "feed", "1", make_json_page(answer, rng))
        site.capture(1, "root_comment", "1", make_json_page(comment, rng))
        kind = rng.choice(list(runs))
        site.capture(runs[kind], kind, "1", "".join(rng.choices(HTML_FRAGMENTS, k=120)))
    return site.write(tmp_path_factory.mktemp("generated"))


@pytest.mark.parametrize(
    "name",
    [
        "triage_pages",
        "quarantine_json_items",
        "payload_schema_drift",
        "stream_feed_ingest",
        "quarantine_cards",
        "question_totals",
        "harvest_topic_items",
    ],
)
def test_job_matches_reference_on_generated_pages(spark, folder, name):
    result_df = JOBS[name](spark, folder)
    expected = compute_expected_rows(name, folder)
    assert len(expected) > 50
    assert_rows_equal(collect_rows(result_df), expected, result_df.columns)
