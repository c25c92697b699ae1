"""Test that malformed HTML is parsed as a browser would parse it. The markup is synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import reading
from tests.brute_force.tables import Tables
from tests.builders import card, build_listing_page
from tests.compare import assert_rows_equal, collect_rows
from threadlake.functions.browser_tree import normalize_html
from threadlake.plans.extraction import repair_broken_listings
from threadlake.sources import versions

# The first five cases are error-handling examples from the HTML standard.
EXPECTED_TREES = {
    "<p>1<b>2<i>3</b>4</i>5</p>": "<p>1<b>2<i>3</i></b><i>4</i>5</p>",
    "<b>1<p>2</b>3</p>": "<b>1</b><p><b>2</b>3</p>",
    "<table><b><tr><td>a</td></tr>b</table>c": (
        "<b></b><b>b</b><table><tbody><tr><td>a</td></tr></tbody></table><b>c</b>"
    ),
    "<p><b><b><b><b><p>x": "<p><b><b><b><b></b></b></b></b></p><p><b><b><b>x</b></b></b></p>",
    "<a href=a>a<table><a href=b>b</table>x": (
        '<a href="a">a<a href="b">b</a><table></table></a><a href="b">x</a>'
    ),
    "<a>1<b>2<div>3</a>4</div>5": "<a>1<b>2</b></a><b><div><a>3</a>4</div>5</b>",
    "<div><a>1</div><div>2<a>3": "<div><a>1</a></div><div><a>2</a><a>3</a></div>",
    "<span><div>1</span>2</div>3": "<span><div>12</div>3</span>",
    "<div/>1</body></html>2</div></div>3": "<div>12</div>3",
    "<p>1<div>2<h2>3</h3>4": "<p>1</p><div>2<h2>3</h2>4</div>",
    "<ul><li>1<div><li>2</ul>": "<ul><li>1<div></div></li><li>2</li></ul>",
    "<button>1<button>2": "<button>1</button><button>2</button>",
    "<div><table><td>1</div>2": "<div><table><tbody><tr><td>12</td></tr></tbody></table></div>",
    "<svg><path/><g>1<div>2": "<svg><path></path><g>1</g></svg><div>2</div>",
    '<I ID=x/ id=y ="z>1">2': '<i id="x/">1"&gt;2</i>',
    '<i class="a>1<b class="b">2': '<i class="a&gt;1&lt;b class=">2</i>',
    "<i class=a<b>1</i<b>2": '<i class="a&lt;b">12</i>',
    '1<i title="2>3': "1",
    "1 < 2 <3 &amp &x; &#1;</>4</ x>5<!-->6<!-- <i> --!>7</": (
        "1 &lt; 2 &lt;3 &amp; &amp;x; \x014567&lt;/"
    ),
    "<a href='?a&copy=1&lt'>": '<a href="?a&amp;copy=1&lt;"></a>',
    "1\r\n2\r3\0&#13;<pre>\n4": "1\n2\n3\r<pre>4</pre>",
    "<textarea>\n<b>&lt;</textarea>1<xmp>&lt;": (
        "<textarea>&lt;b&gt;&lt;</textarea>1<xmp>&amp;lt;</xmp>"
    ),
    "1<script><!--<script></script>2--></script>3<style>4": "13",
}
TAG_NAMES = "a b div p span table tr td li svg title form button nobr select caption h1 object".split()


@pytest.mark.parametrize("source", EXPECTED_TREES)
def test_tree_matches_html_standard(source):
    assert normalize_html(source) == EXPECTED_TREES[source]


@given(
    st.lists(
        st.sampled_from(
            ["字", *(f"<{slash}{tag}>" for tag in TAG_NAMES for slash in ("", "/"))]
        )
    )
)
@settings(max_examples=1500, deadline=None)
def test_preserves_text_in_arbitrary_tag_soup(tokens):
    assert normalize_html("".join(tokens)).count("字") == tokens.count("字")


def test_extracts_repaired_cards_and_quarantines_incomplete_cards(
    spark, site, tmp_path
):
    cards = [
        '<div class="List-item">an advert that is never closed',
        card("1", body="正</b></span></body>文"),
        card("2").replace('inner">', 'inner"/>'),
        card("3", body="正</div></div></div>文"),
        card("4").replace("题</a>", "题"),
    ]
    listing_fields = dict(kind="topic", subject_id="9", url="u")
    site.add(
        "damaged_listings",
        **listing_fields,
        payload=build_listing_page(*cards) + '<div class="List-item Topic',
    )
    site.add("damaged_listings", **listing_fields, payload=None)
    site.rows["damaged_listings"] *= 2
    site.capture(1, "question", "9", build_listing_page(*cards[:2]))
    cards_df = repair_broken_listings(
        spark, site.write(tmp_path), output=f"{tmp_path}/lost"
    )
    assert sorted(
        cards_df.select("source_table", "pos", "answer_id", "body").collect()
    ) == [
        ("captures", 1, "1", "正文"),
        *(("damaged_listings", pos, str(pos + 1), "正文") for pos in (0, 1, 3)),
    ]
    assert cards_df.where("answer_id = '4'").first().title.startswith("题正文编辑于")
    quarantined_rows = (
        versions.read_latest(spark, f"{tmp_path}/lost")
        .orderBy("source_table")
        .collect()
    )
    assert [(row.pos, len(row.missing_fields)) for row in quarantined_rows] == [
        (0, 7),
        (2, 1),
    ]


def test_well_formed_listings_match_reference_cards(spark, sample_tables):
    cards_df = repair_broken_listings(spark, sample_tables, ["captures"]).drop(
        "source_table"
    )
    pages = Tables(sample_tables).captures(*reading.LISTING_KINDS)
    for page in pages:
        page["payload"] = (
            (page["payload"] or "").replace("\r\n", "\n").replace("\r", "\n")
        )
    expected = [dict.fromkeys(cards_df.columns) | card for card in reading.cards(pages)]
    assert_rows_equal(collect_rows(cards_df), expected, cards_df.columns)
