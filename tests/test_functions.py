"""Example-based and property-based tests for column functions. All text is synthetic."""

import html
from datetime import datetime
from urllib.parse import quote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from threadlake.functions import counts, links, markup, text, times
from threadlake.functions.layouts import Field, Layout, page_cards

# Each Hypothesis example is a whole column, so a few examples cover many values.
batch_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def column_strategy(value_strategy):
    return st.lists(value_strategy, min_size=40, max_size=80)


def apply(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_function_results(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, column_fn, cases, data_type))) == cases


def test_parses_action_bar_counts(spark):
    cases = {
        "赞同 429 12 条评论": [429, 12],
        "赞同 1.7 万 1,024 条评论": [17_000, 1024],
        "已赞同 35 添加评论": [35, None],
        "赞同   5 条评论": [None, 5],
        "赞同429 分享": [None, None],
        "赞同 1.13 万 分享": [11_300, None],
        "赞同 1,234": [1234, None],
        "赞同 12 分享 1.2 万条评论": [12, 12_000],
        "429条评论": [None, 429],
        "赞同 922337203685477.58079 万": [2**63 - 1, None],
        "赞同 922337203685477.5808 万": [None, None],
        None: [None, None],
    }
    assert_function_results(
        spark,
        lambda col: F.array(counts.agree_count(col), counts.comment_count(col)),
        cases,
    )


def test_parses_leading_number(spark):
    cases = {
        "2,480 个回答": 2480,
        "7": 7,
        "12个回答": None,
        " 7": None,
        "7\n": None,
        "9" * 19: None,
    }
    assert_function_results(spark, counts.leading_number, cases)


def test_canonical_id_normalizes_without_precision_loss(spark):
    cases = {" 123.0 ": "123", "007.": "007", "9007199254740993": "9007199254740993"}
    assert_function_results(
        spark,
        links.canonical_id,
        cases | dict.fromkeys(["12.7", "nan", "1e+16", "", "1\n", None]),
    )


def test_local_time_ignores_session_time_zone(spark):
    assert_function_results(
        spark, times.local_time, {1673435651: datetime(2023, 1, 11, 19, 14, 11)}, "long"
    )
    utc_cases = {1678588200: datetime(2023, 3, 12, 2, 30)}
    assert_function_results(
        spark, lambda epoch: times.local_time(epoch, "UTC"), utc_cases, "long"
    )


def test_html_parsing_matches_browser_behavior(spark):
    cases = {
        "cut <a href='x>y": "cut ",
        "open <!-- comment": "open ",
        "a<script>never closed</p>": "a",
        "a<!-->b</>c</": "abc</",
        "&am<b>p; &amp;lt; &notit; &nosuch;": "&amp; &lt; ¬it; &nosuch;",
        "<a b=c'd>e</a>": "e",
    }
    assert_function_results(spark, markup.html_text, cases)
    anchors = "<a href='?a&copy=1&amp;b&#38;'><a name=x><A HREF=2 href=3><abbr href=4>"
    assert_function_results(
        spark, markup.html_links, {anchors: ["?a&copy=1&b&", "2"], None: []}
    )


def test_pathological_html_parses_in_linear_time(spark):
    pages = [
        fragment * 200_000
        for fragment in ("<a ", "<!--", "<script>", "<a b='", "<p></i>", "< ")
    ]
    assert apply(spark, lambda page: F.length(markup.html_text(page)), pages) == [
        0
    ] * 5 + [400_000]
    layouts = {"any": Layout("p", [Field("bold", "b", required=False)])}
    card_counts = apply(
        spark, lambda page: F.size(page_cards(page, F.lit("any"), layouts)), pages
    )
    assert card_counts == [0, 0, 0, 0, 200_000, 0]


def test_layout_rejects_unsupported_selectors():
    with pytest.raises(ValueError, match="tag.class"):
        Layout(".card", [Field("name", "div > span")])


def test_gbk_filter_matches_python_codec(spark):
    all_chars = "".join(
        chr(code) for code in range(0x10400) if not 0xD800 <= code < 0xE000
    )
    [filtered] = apply(spark, text.gbk_filter, [all_chars])
    assert filtered == str(bytes(all_chars, "gbk", "ignore"), "gbk")
    assert len(filtered) == 128 + 21_791


def test_tokenizes_into_character_bigrams_and_latin_words(spark):
    assert_function_results(
        spark,
        text.character_pairs,
        {"洗点内，深Qorv 2": ["洗点", "点内", "qorv", "2"], None: []},
    )


@batch_settings
@given(
    column_strategy(
        st.lists(
            st.binary(max_size=3) | st.text(max_size=3).map(str.encode), max_size=6
        )
    )
)
def test_decode_utf8_drops_only_invalid_bytes(spark, chunk_lists):
    bodies = [b"".join(chunks) for chunks in chunk_lists]
    decoded = apply(spark, text.decode_utf8, bodies, "binary")
    assert decoded == [body.decode("utf-8", "ignore") for body in bodies]


@batch_settings
@given(column_strategy(st.text() | st.text("<>&;#ampltg0'\"")))
def test_html_escaped_text_round_trips(spark, texts):
    assert (
        apply(
            spark, markup.html_text, [f"<p>{html.escape(value)}</p>" for value in texts]
        )
        == texts
    )


@batch_settings
@given(column_strategy(st.text() | st.text("+*~ %7E")))
def test_percent_encode_escapes_all_but_unreserved_characters(spark, keywords):
    assert apply(spark, links.percent_encode, keywords) == [
        quote(k, safe="") for k in keywords
    ]
