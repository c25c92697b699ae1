"""Reference parsers for individual pages, cards, items and export files."""

import csv
import io
import json
import re
from datetime import datetime
from fractions import Fraction
from functools import cache
from html.parser import HTMLParser
from urllib.parse import urlsplit
from zoneinfo import ZoneInfo

JSON_KINDS = ("feed", "root_comment", "child_comment")
LISTING_KINDS = ("question", "search", "topic")


class Element:
    def __init__(self, tag="", attributes=()):
        self.tag = tag
        self.attributes = {name: value or "" for name, value in reversed(attributes)}
        self.children = []

    def descendants(self):
        for child in self.children:
            yield child
            if isinstance(child, Element):
                yield from child.descendants()

    def find_all(self, tag=None, classes="", **attributes):
        return [
            element
            for element in self.descendants()
            if isinstance(element, Element)
            and tag in (None, element.tag)
            and set(classes.split()) <= set((element.get("class") or "").split())
            and attributes.items() <= element.attributes.items()
        ]

    def find(self, *selector, **attributes):
        return next(iter(self.find_all(*selector, **attributes)), NULL_ELEMENT)

    def get(self, name):
        return self.attributes.get(name)

    @property
    def text(self):
        if self is NULL_ELEMENT:
            return None
        return "".join(node for node in self.descendants() if isinstance(node, str))


NULL_ELEMENT = Element()


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element()]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, attrs)
        self.open[-1].children.append(element)
        if tag not in ("meta", "img", "br", "hr", "link", "input"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].children.append(data)


@cache
def tree(source):
    builder = TreeBuilder()
    builder.feed(source or "")
    # Browsers drop a truncated tag at the end of the page; some Python versions keep it as text.
    if not re.match("</?[a-zA-Z]", builder.rawdata):
        builder.close()
    return builder.open[0]


def extract_text(source):
    return None if source is None else tree(source).text


@cache
def page(payload):
    source = payload or ""
    if source.lstrip().startswith("<"):
        source = tree(source).find("body").text or extract_text(source)
    try:
        parsed = json.loads(source, strict=False)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict) or not isinstance(parsed.get("data"), list):
        is_blocked = isinstance(parsed, dict) and parsed.get("data") is None
        nulls = dict.fromkeys(["item_count", "is_end", "next_url", "totals"])
        return dict(
            nulls,
            status="blocked" if is_blocked else "malformed",
            usable=False,
            data=[],
        )
    next_url = get_by_path(parsed, "paging.next")
    totals = get_by_path(parsed, "paging.totals")
    return dict(
        status="ok" if parsed["data"] else "empty",
        usable=True,
        data=parsed["data"],
        item_count=len(parsed["data"]),
        is_end=get_by_path(parsed, "paging.is_end") is True,
        next_url=as_text(next_url),
        totals=totals if type(totals) is int else None,
    )


def get_by_path(value, path):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def as_text(value):
    return value if type(value) is str else None


def as_id(value):
    return str(value) if type(value) in (str, int) else None


def as_count(value):
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def as_time(value):
    if type(value) is int and 0 <= value <= 2**32:
        return datetime.fromtimestamp(value, ZoneInfo("Asia/Shanghai")).replace(
            tzinfo=None
        )
    return None


def parse_item(kind, raw):
    if kind == "feed":
        target = get_by_path(raw, "target")
        return dict(
            answer_id=as_id(get_by_path(target, "id")),
            title=as_text(get_by_path(target, "question.title")),
            author_id=as_id(get_by_path(target, "author.id")),
            author_name=as_text(get_by_path(target, "author.name")),
            body=extract_text(as_text(get_by_path(target, "content"))),
            published_at=as_time(get_by_path(target, "created_time")),
            edited_at=as_time(get_by_path(target, "updated_time")),
            agree_count=as_count(get_by_path(target, "voteup_count")),
            comment_count=as_count(get_by_path(target, "comment_count")),
            thanks_count=as_count(get_by_path(target, "thanks_count")),
        )
    return dict(
        comment_id=as_id(get_by_path(raw, "id")),
        parent_id=as_id(get_by_path(raw, "reply_comment_id")),
        author_name=as_text(get_by_path(raw, "author.name")),
        published_at=as_time(get_by_path(raw, "created_time")),
        body_raw=as_text(get_by_path(raw, "content")),
        like_count=as_count(get_by_path(raw, "like_count")),
        dislike_count=as_count(get_by_path(raw, "dislike_count")),
        child_comment_count=as_count(get_by_path(raw, "child_comment_count")),
    )


def parse_items(captures):
    for capture in captures:
        for pos, raw in enumerate(page(capture["payload"])["data"]):
            fields = parse_item(capture["kind"], raw)
            parent_key = "question_id" if capture["kind"] == "feed" else "answer_id"
            yield {
                parent_key: capture["subject_id"],
                **capture,
                **fields,
                "pos": pos,
                "raw": raw,
                "item_id": next(iter(fields.values())),
                "bad_fields": sorted(
                    name for name, value in fields.items() if value is None
                ),
            }


def items(captures):
    return [item for item in parse_items(captures) if not item["bad_fields"]]


def parse_cards(captures):
    for capture in captures:
        kind = capture["kind"]
        classes = "List-item TopicFeedItem" if kind == "topic" else "List-item"
        for pos, card in enumerate(tree(capture["payload"]).find_all(None, classes)):
            author = card.find("div", "AuthorInfo")
            time = card.find("div", "ContentItem-time")
            fields = dict(
                author_name=author.find("meta").get("content"),
                author_url=author.find("meta", itemprop="url").get("content"),
                body=card.find("div", "RichContent-inner").text,
                action_text=card.find("div", "ContentItem-actions").text,
                edited_text=time.text,
                published_text=time.find("span").get("data-tooltip"),
            )
            if kind == "question":
                fields["answer_id"] = card.find("div", "ContentItem AnswerItem").get(
                    "name"
                )
            elif kind == "search":
                fields["answer_url"] = card.find("a", target="_blank").get("href")
            else:
                link = card.find("a", **{"data-za-detail-view-element_name": "Title"})
                fields.update(title=link.text, answer_url=link.get("href"))
            optional = {"edited_text", "published_text"} if kind == "topic" else set()
            missing = {
                name for name, value in fields.items() if value is None
            } - optional
            yield dict(capture, **fields, pos=pos, missing_fields=sorted(missing))


def cards(captures):
    for card in parse_cards(captures):
        if card["missing_fields"]:
            continue
        for name in ("body", "action_text"):
            card[name] = card[name].replace("\N{ZWSP}", " ")
        for name in ("edited_text", "published_text"):
            card[name] = card[name] and re.sub("发布于 |编辑于 ", "", card[name])
        if card["kind"] == "topic":
            card["body"] = card["body"].replace("\n", "")
        if card["kind"] == "question":
            card.update(is_article=None, question_id=card["subject_id"])
        else:
            card["is_article"] = "zhuanlan" in card["answer_url"]
            path = [
                segment
                for segment in urlsplit(card["answer_url"]).path.split("/")
                if segment
            ]
            has_ids = len(path) >= 3 and not card["is_article"]
            card["question_id"], _, card["answer_id"] = (
                path[-3:] if has_ids else [None] * 3
            )
        yield {"title": None, **card, **parse_action_counts(card["action_text"])}


def parse_action_counts(text):
    def extract_count(pattern):
        match = re.search(pattern, text or "", re.ASCII)
        return match and as_count(
            int(Fraction(match[1].replace(",", "")) * 10_000 ** len(match[2]))
        )

    number_pattern = r"(\d[\d,]*(?:\.\d+)?) ?(万?)"
    return dict(
        agree_count=extract_count(rf"赞同\D{number_pattern}"),
        comment_count=extract_count(f"{number_pattern} ?条评论"),
    )


def parse_question_header(payload):
    def parse_int(text):
        return int(text) if re.fullmatch("[0-9]{1,18}", text or "") else None

    root = tree(payload)
    heading = root.find(None, "List-headerText").text or ""
    return dict(
        declared=parse_int(heading.partition(" ")[0].replace(",", "")),
        title=root.find("h1", "QuestionHeader-title").text,
        followers=parse_int(root.find("meta", itemprop="followerCount").get("content")),
        views=parse_int(root.find("meta", itemprop="visitsCount").get("content")),
    )


def clean_id(text):
    match = re.fullmatch(r"([0-9]+)(\.0*)?", (text or "").strip(" "))
    return match and match[1]


def parse_export_records(export):
    content = (export["content"] or "").removeprefix("\N{BYTE ORDER MARK}")
    rows = [row for row in csv.reader(io.StringIO(content, newline="")) if row]
    for record_no, row in enumerate(rows):
        if len(row) == len(rows[0]) and row != rows[0]:
            get_field = {name: value for name, value in zip(rows[0], row) if value}.get
            yield dict(
                export,
                record_no=record_no,
                is_article={"true": True, "false": False}.get(
                    get_field("zhuanlna", "").lower()
                ),
                title=get_field("title"),
                answer_url=get_field("answer_url"),
                question_id=clean_id(get_field("question_id")),
                answer_id=clean_id(get_field("answer_id")),
                author_url=get_field("user_url"),
                author_name=get_field("user_name"),
                published_text=get_field("first_datetime"),
                edited_text=get_field("least_datetime"),
                action_text=get_field("action"),
                body=get_field("answerRaw"),
            )
