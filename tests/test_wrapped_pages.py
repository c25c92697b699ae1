"""Tests for JSON pages wrapped in HTML by a browser. All pages are synthetic, some malformed."""

import html
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.udf import UserDefinedFunction

from tests.builders import BLOCKED_PAYLOAD, comment, page, page_url
from tests.compare import collect_rows
from threadlake.functions import markup
from threadlake.operators import pages
from threadlake.plans import streams
from threadlake.sources.tables import read_captures


def shown(payload, head='<meta charset="utf-8">'):
    text = html.escape(payload, quote=False).replace("\xa0", "&nbsp;")
    return (
        f'<html><head>{head}</head><body><pre style="a: b;">{text}</pre></body></html>'
    )


def test_wrapped_replies_are_joined_without_python_udf_fallback(
    spark, site, tmp_path, monkeypatch
):
    def create_guarded_judf(udf):
        original_func = udf.func

        def guarded_func(*columns: pa.Array):
            assert all(column.null_count == len(column) for column in columns)
            return original_func(*columns)

        return udf._create_judf(guarded_func)

    body = "<p>a &amp;lt;\xa0b</p>"
    site.paged(1, "root_comment", "7", [[comment("8", replies=1)]])
    payload = shown(page([comment("9", "8", content=body)]))
    site.capture(1, "child_comment", "8", payload, page_url("child_comment", "8"))
    monkeypatch.setattr(UserDefinedFunction, "_judf", property(create_guarded_judf))
    (row,) = collect_rows(streams.stream_reply_join(spark, site.write(tmp_path)))
    assert (row["answer_id"], row["comment_id"], row["body_raw"]) == ("7", "9", body)


def test_native_body_extraction_matches_tokenizer_or_returns_null(spark):
    simple_tokens = [
        *'a字😀\n\r>"=;',
        "lt;",
        "&lt;",
        "&gt;",
        "&amp;",
        "&nbsp;",
        "<p>",
        "</p>",
        "<body>",
    ]
    simple_tokens += [
        "</body>",
        '<body id="x">',
        "<bodyx>",
        '<h1 a-b="&amp;\n=" c="">',
        "</script>",
    ]
    complex_tokens = [
        *"<& ",
        "&quot;",
        "&#60;",
        "&amp",
        "<BODY>",
        "<body/>",
        "<script>",
        "<style>",
        "<!--",
    ]
    complex_tokens += [
        "-->",
        '<a b=">">',
        "<a b='>'>",
        '<a b="<body>">',
        "<a b=",
        "<!doctype html>",
    ]
    sample = random.Random(1).choices
    simple_sources = [
        "<html>" + "".join(sample(simple_tokens, k=8)) for _ in range(2000)
    ]
    simple_sources += ["<a" + ' b=""' * 50_000 + ">" + "<p>&amp;" * 50_000]
    sources = [
        *simple_sources,
        *("".join(sample(simple_tokens + complex_tokens, k=4)) for _ in range(6000)),
        "",
    ]
    documents_df = spark.createDataFrame(
        [(source,) for source in sources], "source STRING"
    )
    text_by_source = dict(
        documents_df.select(
            "source", markup.extract_simple_body_text(F.col("source"))
        ).collect()
    )
    assert all(text_by_source[source] is not None for source in simple_sources)
    assert all(
        text in (None, markup.extract_body_text(source))
        for source, text in text_by_source.items()
    )


@pytest.mark.parametrize(
    "parse", [pages.parse_pages, pages.checked_pages, pages.comment_pages]
)
def test_parsed_page_is_independent_of_html_wrapper(spark, site, tmp_path, parse):
    items = [comment("1", content="<b>&lt;\xa0</b>"), None, {"id": 1.0}]
    valid_payload = page(items, next="?a&b", totals=3)
    expected_statuses = {
        valid_payload: "ok",
        f" {valid_payload}\n": "ok",
        valid_payload.replace('"id": "1"', '"id": "0", "id": "1"'): "ok",
        page([], is_end=True): "empty",
        BLOCKED_PAYLOAD: "blocked",
        '{"data": null}': "blocked",
        '{"data": {}}': "malformed",
        valid_payload[:-9]: "malformed",
        "": "malformed",
    }
    wrappers = [
        str,
        shown,
        lambda text: shown(text, "<script>'<body>'</script><!-- <body> -->"),
    ]
    wrappers += [
        lambda text: f"\u3000{shown(text)}",
        lambda text: f"<PRE>{html.escape(text)}",
    ]
    for run_id, payload in enumerate(expected_statuses):
        for wrap in wrappers:
            site.capture(run_id, "root_comment", "7", wrap(payload))
    # Only one layer of HTML is unwrapped, so a double-wrapped payload is malformed.
    for wrap in wrappers[1:]:
        site.capture(
            len(expected_statuses), "root_comment", "7", wrap(f"<pre>{page([])}")
        )
    parsed_df = parse(read_captures(spark, site.write(tmp_path))).drop(
        "capture_id", "fetched_at"
    )
    distinct_rows = (
        parsed_df.selectExpr("run_id", "status", "to_json(struct(*))")
        .distinct()
        .collect()
    )
    assert [row.status for row in sorted(distinct_rows)] == [
        *expected_statuses.values(),
        "malformed",
    ]
