"""A small test site covering edge cases and failure modes.

All data is synthetic, including the deliberately corrupted pages and bytes.
"""

import random
from datetime import datetime

from tests.builders import (
    BLOCKED_PAYLOAD,
    SiteBuilder,
    answer,
    wrap_in_browser_html,
    time_at,
    card,
    comment,
    build_listing_page,
    page,
    page_url,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " 两边 ",
    'a"b""c',
    "back\\slash\\",
    "a,b",
    "line\nbreak",
    "cr\r\nlf",
    "lone\rcr",
    "NULL",
    "#hash",
    "é中ñ😀€\N{ZWSP}",
    "K++ 50% x*y",
    "Qorv",
    "qorv 洗点内",
    "\N{BYTE ORDER MARK}x",
    "开头…阅读全文",
    "\N{LINE SEPARATOR}\t",
]
COLLECTION_NAMES = [
    "123",
    "a/b",
    "../up",
    "50%",
    "x*y",
    " 三月 ",
    "Name",
    "name",
    "name.csv",
    "",
    "长" * 200,
]
HTML_SAMPLES = [
    None,
    "",
    "<p></p>",
    "a &amp;lt; b &lt;i&gt;",
    "&amp &copy2 &nosuch; &#x1F331; &#128; &#0;",
    "&am<b>p;",
    "1 < 2 > 0 <3",
    '<div title="x > y">in</div>',
    "<P><B>open",
    "a<!-- <p>x</p> -->b",
    "<script>var a='</p>';</script>c<STYLE>p{}</STYLE>",
    "<!DOCTYPE html><?x y?>t",
    "cut <a href='",
    " \n<br>\N{ZWSP} ",
    "<scripture>kept</scripture>",
]
ACTION_TEXTS = [
    None,
    "",
    "赞同 429 12 条评论",
    "赞同 1.7 万 1,024 条评论",
    "已赞同 35 添加评论",
    "赞同   5 条评论",
    "赞同429 分享",
    "赞同 1.13 万",
    "赞同 12 分享 1.2万条评论",
    "429条评论",
    "赞同\n7.9 3  条评论",
    "赞同 99999999999999999999 0.00009 万 条评论",
    "赞同 9223372036854775807",
    "赞同😀5",
    "赞同 0",
]
DISPLAY_TIMES = [
    None,
    "",
    "2023-02-11 09:30",
    "编辑于 2023-02-11",
    "2023-02-30 10:00",
    "2023-02-11 24:00",
    "2023-03-12 02:30:59・IP 属地 北 ",
    "2023-02-04 09:30・IP 属地南",
    "昨天 02:30・IP 属地北",
    "23:59",
    "24:00",
    "5 分钟前",
    "999 分钟前・IP 属地",
    "1000 分钟前",
    "刚刚",
    "刚刚\n",
    " 刚刚",
]
LINKS = [
    "/question/1/answer/2/",
    "//qa.test/question/1/answer/2?from=a/b&amp;n=1#x/y",
    "abc",
    "",
    "//zhuanlan.test/p/9",
    "https://qa.test/answer/2",
    "/question/3//",
    "/Question/4",
    "/question/5/answer/x",
    "/x?next=/question/6&n=1",
    "/a//b/c d",
]
INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    '[{"data": []}]',
    '{"data": [{"id": ',
    '{"data": []} trailing',
    '{"data": []},{"data": []}',
    '{"data": []}]',
    '{"data": {}}',
    '{"data": ""}',
    '{"data": 5}',
    "{'data': []}",
    "{}",
    '{"data": null}',
    '{"Data": []}',
    BLOCKED_PAYLOAD,
    wrap_in_browser_html(BLOCKED_PAYLOAD),
    BLOCKED_PAYLOAD,
    "<html><body><h1>502</h1></body></html>",
    BLOCKED_PAYLOAD,
]


def build_edge_case_site() -> SiteBuilder:
    site, rng = SiteBuilder(), random.Random(7)
    for add_rows in (
        _add_feeds,
        _add_comment_lists,
        _add_listings,
        _add_crawl_runs,
        _add_export_files,
        _add_searches,
    ):
        add_rows(site)
    for add_rows in (_add_cards, _add_answers, _add_comments):
        add_rows(site, rng)
    for table in ("captures", "raw_responses", "field_updates"):
        site.rows[table] += site.rows[table][::4] + site.rows[table][:1] * 12
    for rows in site.rows.values():
        rng.shuffle(rows)
    return site


def _add_feeds(site):
    malformed_items = [
        None,
        5,
        "text",
        [answer(1)],
        {},
        {"target": "x"},
        answer(None),
        answer(1.5),
        answer(True),
        answer(20, author=None),
        answer(21, voteup_count="3"),
        answer(22, voteup_count=2**63),
        answer(23, created_time=-1),
        answer(24, updated_time=2**32 + 1),
        answer(25, content=7),
        answer(26, thanks_count=1.5),
        answer(27, question={"Title": "x"}),
        page([answer(28)]),
    ]
    edge_case_items = [
        answer(10**19 + 1, voteup_count=2**63 - 1, created_time=0, updated_time=2**32),
        answer("", content="", author={"id": 0, "name": ""}),
        answer(29, **{"a.b": 1, "a": {"b": 2, "": {"deep": [{"x": 1}]}}, "`": None}),
        *(answer(30, content=markup) for markup in HTML_SAMPLES),
        answer(
            31, content="".join(f'<A HREF="{link}">x</A><a>y</a>' for link in LINKS)
        ),
        answer(
            32,
            content="<!-- <a href='/question/8'> --><script><a href='/question/9'></script>",
        ),
    ]
    site.paged(
        site.run("feed", "1"),
        "feed",
        "1",
        [[answer(1), answer("2")], [], malformed_items, edge_case_items],
    )
    site.paged(
        site.run("feed", "1", "a/b"),
        "feed",
        "1",
        [[answer(2), answer(2)], None, [answer(3)]],
    )
    for day in range(8):
        run = site.run("feed", "1", started_at=time_at(days=day))
        answers = [
            answer(key, voteup_count=day % 5) for key in range(day % 3, 5, day % 2 + 1)
        ]
        site.paged(run, "feed", "1", [answers], fetched_at=time_at(days=(8 - day) // 2))
        site.capture(run, "question", "1", build_listing_page(heading=f"{day} 个回答"))
        site.capture(run, "question", "1", build_listing_page(heading="12个回答"))

    long_run = site.run("feed", "2")
    site.paged(
        long_run,
        "feed",
        "2",
        [[answer(n % 30), answer(0)] for n in range(37)],
        finished=False,
    )
    site.capture(
        long_run,
        "feed",
        "2",
        page([], next=page_url("feed", "2", 5)),
        page_url("feed", "2", 37),
    )
    site.capture(long_run, "feed", "2", BLOCKED_PAYLOAD, page_url("feed", "2", 3))
    refetched = page(
        [answer(99, content="a &amp; <b>b")], next=page_url("feed", "2", 2)
    )
    site.capture(
        long_run,
        "feed",
        "2",
        " " + wrap_in_browser_html(refetched),
        page_url("feed", "2", 1),
    )

    ended_run = site.run("feed", "3")
    site.paged(ended_run, "feed", "3", [[answer(n)] for n in range(9)], is_end=True)
    site.paged(
        ended_run, "feed", "4", [[answer(4)], [answer(5)]], is_end="true", next=5
    )
    raw_payload = (
        page([answer(6)], is_end=True)
        .replace("正文", "raw\n\ttext")
        .replace('"id"', '"id": {}, "id"')
    )
    site.capture(ended_run, "feed", "5", f"\n {raw_payload} \n", page_url("feed", "5"))
    for i, payload in enumerate(INVALID_PAYLOADS):
        subject = str(6 + i % 3)
        fetched_at = time_at(seconds=i // 2 * 1.6)
        site.capture(
            ended_run, "feed", subject, payload, page_url("feed", subject), fetched_at
        )
    site.paged(ended_run, "feed", "9", [None, [answer(7)]])
    for _ in range(9):
        site.capture(
            ended_run,
            "feed",
            "10",
            BLOCKED_PAYLOAD,
            page_url("feed", "10"),
            time_at(days=1),
        )

    question_chain = [str(100 + i * 7 % 23) for i in range(23)]
    for source, target in zip(
        ["3", *question_chain], [*question_chain, question_chain[4]]
    ):
        answer_with_link = answer(40, content=f'<a href="/question/{target}">x</a>')
        site.paged(9999, "feed", source, [[answer_with_link]])


def _add_comment_lists(site):
    for totals in (0, 19, 20, 45, -1, -21, "20", None, 2.5, 2**70):
        pages = [
            [comment(i, like_count=len(site.rows["captures"]))] for i in range(1, 8)
        ]
        site.paged(
            site.run("root_comment", "1"), "root_comment", "1", pages, totals=totals
        )
    run = site.run("root_comment", "2", "comments_of_topic_1", time_at(days=9))
    roots = [
        comment("11", replies=21),
        comment("12"),
        comment("13", replies=1),
        comment(14, 0, 2),
    ]
    second_page = [
        comment("12", replies=5),
        comment("11"),
        comment("15", like_count="1"),
        None,
    ]
    site.paged(
        run, "root_comment", "2", [roots, second_page], totals=40, fetched_at=time_at()
    )
    site.paged(run, "root_comment", "3", [roots[:1]], fetched_at=time_at(hours=30))
    delays = {
        "11": dict(hours=24),
        "12": {},
        "13": dict(seconds=-1),
        "14": dict(days=1, seconds=1),
    }
    for root_id, delay in delays.items():
        replies = [
            [comment(f"{root_id}{n}", root_id), comment("77", f"{root_id}{n}"), {}]
            for n in range(7)
        ]
        site.paged(run, "child_comment", root_id, replies, fetched_at=time_at(**delay))
    for hours in (25, 30, 47, 54, 55):
        site.capture(
            run,
            "child_comment",
            "11",
            page([comment(hours, "11")]),
            "u",
            time_at(hours=hours),
        )
    site.paged(9999, "child_comment", "11", [[comment("88", "11")]])
    site.paged(9999, "root_comment", "4", [[]])
    site.paged(9999, "root_comment", "1", [[comment("1")]], finished=False)
    site.paged(run, "child_comment", "1", [[]])
    site.capture(
        run, "child_comment", "2", BLOCKED_PAYLOAD, page_url("child_comment", "2")
    )


def _add_listings(site):
    cards = [
        *(card(href=link) for link in LINKS),
        *(
            card(str(n), body=markup)
            for n, markup in enumerate(HTML_SAMPLES)
            if "cut" not in str(markup)
        ),
        *(card(actions=text) for text in ACTION_TEXTS),
        *(card(body=text) for text in EDGE_CASE_TEXTS),
        *(
            card(without=[part])
            for part in ("link", "author", "body", "time", "actions")
        ),
        card().replace("data-tooltip", "title"),
        card().replace('name="7"', "name").replace("<meta content", "<META CONTENT"),
        card().replace(
            'itemprop="url" content="/u"', "content='a&amp;amp;b' itemprop=url /"
        ),
        card().replace("AuthorInfo", "AuthorInfo-wrap authorinfo"),
        card().replace(" TopicFeedItem", ""),
        card(body=card("8")),
        f"<!-- {card()} --><script>{card()}</script>",
        '<li class="List-item TopicFeedItem">advert</li><div class="List-items"></div>',
    ]
    header = (
        '<h1 class="QuestionHeader-title"> 题 &amp; 目</h1>'
        '<meta itemprop="followerCount" content="07">'
        '<meta itemprop="visitsCount" content="1234567890123456789">'
    )
    full_page = build_listing_page(header, *cards, heading="2,480<!-- --> 个回答")
    for kind in ("question", "search", "topic"):
        for payload in (
            full_page,
            None,
            "",
            "<p>请先登录",
            card() + card()[:-20],
            card()[:150],
        ):
            site.capture(site.run(kind, "1"), kind, "1", payload)
        for i, name in enumerate(COLLECTION_NAMES):
            shuffled_cards = (card(str(pos * i % 7)) for pos in range(4))
            run = site.run(kind, "2", name, time_at(days=i))
            site.capture(
                run,
                kind,
                "2",
                build_listing_page(*shuffled_cards),
                fetched_at=time_at(days=-(i // 2)),
            )
        site.capture(9999, kind, "3", build_listing_page(card()))
    figure_html = (
        '<figure><img src="a&amp;b"><figcaption> 图 </figcaption></figure>\N{ZWSP}\n'
    )
    bodies = ["old", figure_html, "<img src><img src=x>"]
    for payload in (
        *(build_listing_page(card(body=body), card()) for body in bodies),
        "<p>请先登录",
        None,
    ):
        site.capture(9999, "answer", "1/1", payload, fetched_at=time_at())
    site.capture(9999, "answer", "1/2", build_listing_page(card(body=figure_html)))
    site.capture(9999, "column", "1", "")


def _add_crawl_runs(site):
    subjects = [
        None,
        "",
        "123.0",
        " 007. ",
        "nan",
        "12.7",
        "1e+16",
        "１２",
        "12\n",
        "1.0/ 2",
        "1/2/3",
    ]
    for kind in ("feed", "answer", "search", "Feed", "column"):
        for subject in (*subjects, "K++ a/b*~%洗"):
            site.run(kind, subject)


def _add_export_files(site):
    bodies = [
        None,
        b"",
        b"a\xffb",
        "\N{REPLACEMENT CHARACTER}中".encode() + b"\xe4\xb8",
        b"\xc0\xaf\n",
    ]
    for body in (
        *bodies,
        b"\xed\xa0\x80x",
        b"\xef\xbb\xbf \xf4\x90\x80\x80",
        "中文$1".encode("gbk"),
    ):
        site.add(
            "raw_responses",
            kind="k",
            subject_id="1",
            url="u",
            fetched_at=time_at(),
            body=body,
        )
    comments = page([comment(1), {}, comment(2)]).encode()
    for kind in ("root_comment", "child_comment"):
        for body in (comments, comments.replace(b"<p>", b"<p>\xe4\xb8"), comments[:-9]):
            site.add(
                "raw_responses",
                kind=kind,
                subject_id="1",
                url="u",
                fetched_at=time_at(),
                body=body,
            )
    for markup in HTML_SAMPLES:
        site.add("pages", url=markup, html=markup)
    header = "zhuanlna,question_id,answer_id,user_name,answerRaw"
    records = [
        'False,1.0,1.00, a ,"two\r\nlines, ""quoted"" \\"',
        "",
        "FALSE, 2 ,2.,,",
        header,
        "too,few",
        "TRUE,3,nan,\\,x",
        'maybe,4,1e+16,"",""""',
        f"false,{'9' * 30},404,😀,",
        ",,,,",
        "a,b,c,d,e,f",
    ]
    lf_csv, crlf_csv = (newline.join([header, *records]) for newline in ("\n", "\r\n"))
    for i, content in enumerate(
        (None, "", header, lf_csv, f"\N{BYTE ORDER MARK}{crlf_csv}\r\n")
    ):
        for kind in ("search", "topic"):
            file_fields = dict(file_name="f.csv", written_at=time_at(), content=content)
            site.add("export_files", **file_fields, kind=kind, subject_id=str(i))


def _add_searches(site):
    search_filters = [
        ("a_week", True),
        ("a_month", None),
        ("a_year", False),
        (None, False),
    ]
    for keyword in (
        None,
        "",
        " ",
        "洗点",
        "洗点内",
        "Qorv",
        "qorv",
        "K++",
        "50%",
        "x*y",
        "😀",
        "\\",
        "无",
    ):
        for interval, answers_only in search_filters:
            search = dict(
                keyword=keyword, time_interval=interval, answers_only=answers_only
            )
            site.add("search_keywords", **search, as_of=datetime(2023, 2, 11, 9, 30))
    site.add("search_keywords", keyword="Qorv", time_interval="a_week")


def _random_id(dice, num_ids):
    """Return a random id, skewed to "1" about a third of the time and sometimes null or empty."""
    return dice.choice([None, "", *["1"] * (num_ids // 2), *map(str, range(num_ids))])


def _random_time(dice):
    return time_at(
        days=dice.choice([-40, -7, -1, 0, 0, 0, 1, 7]),
        minutes=dice.choice([0, 0, 30, 60.01]),
    )


def _add_cards(site, dice):
    for _ in range(250):
        record = site.record(
            "card",
            stored_at=_random_time(dice),
            collection=dice.choice(COLLECTION_NAMES),
            kind=dice.choice(["search", "search", "topic", "question"]),
            subject_id=dice.choice(["k", "k", "K", " k", "", "词", "😀", "～"]),
            is_article=dice.choice([None, True, False]),
            answer_url=_random_id(dice, 20),
            question_id=_random_id(dice, 4),
            answer_id=_random_id(dice, 30),
            author_url=dice.choice(
                [None, "/people/", *(f"/people/{n}" for n in range(9))]
            ),
            edited_text=dice.choice(DISPLAY_TIMES),
            published_text=dice.choice(DISPLAY_TIMES),
            action_text=dice.choice(ACTION_TEXTS),
            **{
                name: dice.choice(EDGE_CASE_TEXTS)
                for name in ("title", "author_name", "body")
            },
        )
        site.add(
            "field_updates",
            record_id=dice.choice([1, 2, record["record_id"], -1]),
            field_name=dice.choice(
                ["title", "author_name", "body", "review_tag", "Body", "kind"]
            ),
            new_value=dice.choice(EDGE_CASE_TEXTS),
            issued_at=_random_time(dice),
        )


def _add_answers(site, dice):
    counts = [None, -1, 0, 1, 2, 3, 5, 8, 12, 35, 429, 11_300, 17_190]
    for _ in range(200):
        values = dict(
            collection=dice.choice(
                ["1_API", "2_API", "2_api", "_API", *COLLECTION_NAMES]
            ),
            question_id=_random_id(dice, 4),
            answer_id=_random_id(dice, 120),
            author_id=_random_id(dice, 6),
            published_at=dice.choice([None, *(_random_time(dice) for _ in range(5))]),
            edited_at=dice.choice([None, _random_time(dice)]),
            author_name=dice.choice([None, "", "甲", "甲 ", "匿名用户"]),
            **{name: dice.choice(EDGE_CASE_TEXTS) for name in ("title", "body")},
            **{
                f"{name}_count": dice.choice(counts)
                for name in ("agree", "comment", "thanks")
            },
        )
        for _ in range(dice.choice([1, 1, 3])):
            site.record("answer", **values, stored_at=_random_time(dice))
    for answer_id, name in enumerate(["两边", "a,b", "line\nb", "never named"], 900):
        site.record(
            "answer", answer_id=str(answer_id), author_name=name, body=f"I am {name}"
        )


def _add_comments(site, dice):
    def add_comment(answer_id, comment_id, parent_id):
        values = dict(
            collection=dice.choice(
                ["Comments_1", *(f"comments_of_topic_{n}" for n in range(4))]
            ),
            answer_id=answer_id,
            comment_id=comment_id,
            parent_id=parent_id,
            author_name=dice.choice(
                [None, "", "甲", "甲", "甲", "甲 ", "匿名用户", *"abcdefgh"]
            ),
            published_at=dice.choice([None, *(_random_time(dice) for _ in range(5))]),
            body_raw=dice.choice(HTML_SAMPLES + EDGE_CASE_TEXTS),
            like_count=dice.choice([None, 0, 1, 9]),
            child_comment_count=dice.choice([None, 0, 1, 19, 20, 45]),
        )
        for _ in range(dice.choice([1, 1, 2])):
            site.record("comment", **values, stored_at=_random_time(dice))

    for _ in range(150):
        add_comment(
            _random_id(dice, 6),
            _random_id(dice, 80),
            dice.choice(["0", _random_id(dice, 80)]),
        )
    for depth in range(40):
        add_comment("1", f"deep{depth}", f"deep{depth - 1}" if depth else "0")
        add_comment("1", f"wide{depth}", "deep0")
    for answer_id, cycle_length in (("1", 8), ("1", 3), ("50", 2)):
        for i in range(cycle_length):
            add_comment(
                answer_id,
                f"loop{cycle_length}-{i}",
                f"loop{cycle_length}-{(i + 1) % cycle_length}",
            )
        add_comment(answer_id, f"below{cycle_length}", f"loop{cycle_length}-0")
    for answer_id in ("1", "51", None):
        add_comment(answer_id, f"self{answer_id}", f"self{answer_id}")
        add_comment(answer_id, f"under{answer_id}", f"self{answer_id}")
        add_comment(answer_id, f"root{answer_id}", "0")
        add_comment(answer_id, f"reply{answer_id}", f"root{answer_id}")
