"""Builders for small input tables. All pages, people and texts are synthetic test data."""

import html
import json
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from threadlake.sources.tables import SCHEMAS

BASE_TIME = datetime(2023, 3, 12, 1, 50)
URL_TEMPLATES = {
    "question": "https://qa.test/question/{id}",
    "answer": "https://qa.test/question/{question_id}/answer/{answer_id}",
    "search": "https://qa.test/search?q={id}&type=a%2Cb",
    "topic": "https://qa.test/topic/{id}/hot",
    "feed": "https://qa.test/feeds/{id}?include=%5B%2A%5D&offset=",
    "root_comment": "https://qa.test/roots/{id}?limit=40&offset=",
    "child_comment": "https://qa.test/replies/{id}?limit=20&offset=",
}
BLOCKED_PAYLOAD = '{"error": {"code": 1}}'

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "BINARY": pa.binary(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def time_at(**offset):
    """Return an offset from BASE_TIME, which is near a DST gap in the test session's time zone."""
    return BASE_TIME + timedelta(**offset)


def answer(answer_id, **changes):
    target = {
        "id": answer_id,
        "question": {"title": "题目"},
        "author": {"id": "u1", "name": "甲"},
        "content": f"<p>正文 {answer_id}</p>",
        "created_time": 1678559400,
        "updated_time": 1678563000,
        "voteup_count": 3,
        "comment_count": 2,
        "thanks_count": 1,
    }
    return {"target": target | changes}


def comment(comment_id, parent="0", replies=0, **changes):
    return {
        "id": comment_id,
        "reply_comment_id": parent,
        "author": {"name": "乙"},
        "created_time": 1678559400,
        "content": f"<p>评论 &amp; {comment_id}</p>",
        "like_count": 1,
        "dislike_count": 0,
        "child_comment_count": replies,
    } | changes


def page(items, **paging):
    return json.dumps({"data": items, "paging": paging}, ensure_ascii=False)


def wrap_in_browser_html(payload):
    escaped = html.escape(payload)
    return (
        f"<html><head><title>t</title></head><body><pre>{escaped}</pre></body></html>"
    )


def card(answer_id="7", href=None, body="正文", actions="赞同 5 2 条评论", without=()):
    href = f"//qa.test/question/1/answer/{answer_id}" if href is None else href
    parts = {
        "link": f'<a target="_blank" data-za-detail-view-element_name="Title" href="{href}">题</a>',
        "author": '<div class="AuthorInfo"><meta content="甲">'
        '<meta itemprop="url" content="/u"></div>',
        "body": f'<div class="RichContent-inner">{body}</div>',
        "time": '<div class="ContentItem-time"><span data-tooltip="发布于 2023-01-11 10:48">'
        "编辑于 2023-02-01 08:00</span></div>",
        "actions": f'<div class="ContentItem-actions">{actions}</div>',
    }
    inner_html = "".join(
        markup for name, markup in parts.items() if name not in without
    )
    item = f'<div class="ContentItem AnswerItem" name="{answer_id}">{inner_html}</div>'
    return f'<div class="List-item TopicFeedItem">{item}</div>'


def build_listing_page(*cards, heading="3 个回答"):
    return f'<html><body><h4 class="List-headerText">{heading}</h4>{"".join(cards)}</body></html>'


def page_url(kind, subject_id, page_index=0):
    return URL_TEMPLATES[kind].format(id=subject_id) + (
        str(page_index) if page_index else ""
    )


class SiteBuilder:
    """Collects rows for all input tables and assigns auto-incrementing IDs."""

    def __init__(self):
        self.rows = {name: [] for name in SCHEMAS}
        self.rows["url_templates"] = [
            {"kind": k, "url_template": t} for k, t in URL_TEMPLATES.items()
        ]

    def add(self, table, **values):
        row = {SCHEMAS[table].split()[0]: len(self.rows[table]) + 1, **values}
        self.rows[table].append(row)
        return row

    def run(self, kind, subject_id, collection=None, started_at=BASE_TIME):
        values = dict(
            kind=kind,
            subject_id=subject_id,
            collection=collection,
            started_at=started_at,
        )
        return self.add("crawl_runs", **values)["run_id"]

    def capture(
        self, run_id, kind, subject_id, payload, url="https://qa.test/", fetched_at=None
    ):
        fetched_at = fetched_at or time_at(seconds=17 * len(self.rows["captures"]))
        metadata = dict(run_id=run_id, kind=kind, subject_id=subject_id, url=url)
        return self.add("captures", **metadata, fetched_at=fetched_at, payload=payload)

    def paged(
        self, run_id, kind, subject_id, pages, finished=True, fetched_at=None, **paging
    ):
        """Add a capture per item list, linked by next-page URLs. None simulates a missing page."""
        for page_index, items in enumerate(pages):
            if items is not None:
                next_url = page_url(kind, subject_id, page_index + 1)
                is_end = finished and page_index == len(pages) - 1
                payload = page(items, **{"next": next_url, "is_end": is_end, **paging})
                self.capture(
                    run_id,
                    kind,
                    subject_id,
                    payload,
                    page_url(kind, subject_id, page_index),
                    fetched_at,
                )

    def record(self, entity, **values):
        defaults = {
            "stored_at": BASE_TIME,
            "collection": "c",
            "kind": "search",
            "subject_id": "k",
        }
        return self.add(f"{entity}_records", **defaults | values)

    def table(self, name, rows=None):
        columns = (column.split() for column in SCHEMAS[name].split(","))
        schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in columns})
        return pa.Table.from_pylist(self.rows[name] if rows is None else rows, schema)

    def write(self, folder):
        folder.mkdir(exist_ok=True)
        for name in SCHEMAS:
            pq.write_table(self.table(name), folder / f"{name}.parquet")
        return str(folder)
