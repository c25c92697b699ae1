"""Reference implementations for jobs with an exact result and no SQL, each named after its job."""

import re
from collections import Counter
from datetime import datetime, timedelta
from functools import cache
from itertools import groupby, pairwise
from urllib.parse import quote, urlsplit

from tests.brute_force import reading
from tests.brute_force.reading import (
    JSON_KINDS,
    LISTING_KINDS,
    parse_items,
    items,
    page,
)
from tests.brute_force.tables import (
    FETCH_ORDER,
    STORE_ORDER,
    group_rows,
    get_latest_by_key,
    sort_rows,
)


def _assign_run_collections(t, kind, rows, default):
    runs = t.runs(kind)
    for row in rows:
        if row["run_id"] in runs:
            name = runs[row["run_id"]]["collection"]
            yield dict(
                row,
                collection=default.format(row["subject_id"]) if name is None else name,
            )


def _apply_page_budget(chain, total):
    return chain if total is None else chain[: max(total // 20 + 1, 0)]


def _get_root_comments(chain):
    return items(chain and _apply_page_budget(chain, chain[0]["totals"]))


def _get_latest_page_chains(chains):
    return {
        subject: chains[run_id, kind, subject]
        for run_id, kind, subject in sorted(chains)
    }


def _filter_complete_chains(chains):
    return {
        key: chain for key, chain in chains.items() if chain and chain[-1]["is_end"]
    }


def _get_declared_totals(t, by):
    return {
        row[by]: row["declared"]
        for row in question_totals(t)
        if row["declared"] is not None
    }


def _count_missing(declared, collected):
    return None if declared is None else max(declared - collected, 0)


@cache
def _index_answer_pages(t):
    texts = {}
    for capture in t.captures("answer"):
        body = reading.tree(capture["payload"]).find("div", "RichContent-inner").text
        if body is not None:
            texts[capture["subject_id"]] = dict(
                body=body, source_capture_id=capture["capture_id"]
            )
    return texts


def _lookup_full_text(t, card):
    ids = (card["question_id"], card["answer_id"])
    return _index_answer_pages(t).get(
        None if None in ids else "/".join(ids), {"source_capture_id": None}
    )


def harvest_feed_answers(t):
    answers = (item for chain in t.walks("feed").values() for item in items(chain))
    return _assign_run_collections(t, "feed", answers, "{}_API")


def harvest_question_listings(t):
    return _assign_run_collections(
        t, "question", reading.cards(t.captures("question")), "{}"
    )


def harvest_search_results(t):
    for card in _assign_run_collections(
        t, "search", reading.cards(t.captures("search")), "{}"
    ):
        yield dict(card, keyword=card["subject_id"])


def harvest_topic_items(t):
    for card in _assign_run_collections(
        t, "topic", reading.cards(t.captures("topic")), "{}"
    ):
        yield dict(card, topic_id=card["subject_id"])


def harvest_root_comments(t):
    roots = (
        item
        for chain in t.walks("root_comment").values()
        for item in _get_root_comments(chain)
    )
    return _assign_run_collections(t, "root_comment", roots, "Comments_{}")


def harvest_comments_with_replies(t):
    return _attach_replies(t, harvest_root_comments(t))


def _attach_replies(t, roots):
    roots = sort_rows(roots, "capture_id", "pos")
    chains = t.walks("child_comment")
    for (run_id, root_id), occurrences in group_rows(
        roots, "run_id", "comment_id"
    ).items():
        yield from (dict(root, root_id=root_id, is_reply=False) for root in occurrences)
        total = occurrences[0]["child_comment_count"]
        inherited = {
            name: occurrences[0].get(name) for name in ("answer_id", "collection")
        }
        if total > 0:
            for reply in items(
                _apply_page_budget(
                    chains.get((run_id, "child_comment", root_id), []), total
                )
            ):
                yield dict(reply, **inherited, root_id=root_id, is_reply=True)


def harvest_answers_from_search_exports(t):
    search_rows = [row for row in read_csv_exports(t) if row["kind"] == "search"]
    chains = _get_latest_page_chains(t.walks("feed"))
    for question_id in {
        row["question_id"] for row in search_rows if row["is_article"] is False
    }:
        for answer in items(chains.get(question_id, [])):
            yield dict(answer, collection=f"{question_id}_API")


def harvest_comments_from_topic_exports(t):
    topic_rows = [row for row in read_csv_exports(t) if row["kind"] == "topic"]
    chains = _get_latest_page_chains(t.walks("root_comment"))
    for topic_id, answer_id in group_rows(topic_rows, "subject_id", "answer_id"):
        for comment in _get_root_comments(chains.get(answer_id, [])):
            yield dict(
                comment, topic_id=topic_id, collection=f"comments_of_topic_{topic_id}"
            )


def _get_latest_threads(t, answers):
    chains = _get_latest_page_chains(t.walks("root_comment"))
    roots = (
        root
        for answer_id in set(answers)
        for root in _get_root_comments(chains.get(answer_id, []))
    )
    return group_rows(_attach_replies(t, roots), "answer_id")


def harvest_topic_discussions(t):
    topic_answers = group_rows(harvest_topic_items(t), "topic_id", "answer_id")
    threads = _get_latest_threads(t, (answer_id for _, answer_id in topic_answers))
    for topic_id, answer_id in topic_answers:
        topic_fields = dict(
            topic_id=topic_id, collection=f"comments_of_topic_{topic_id}"
        )
        yield from (comment | topic_fields for comment in threads[answer_id])


def harvest_keyword_study(t):
    results = group_rows(harvest_search_results(t), "question_id")
    chains = t.walks("feed")
    latest_chains = _get_latest_page_chains(chains)
    feed_answers = [
        answer
        for question_id in results
        for answer in items(latest_chains.get(question_id, []))
    ]
    threads = _get_latest_threads(t, (answer["answer_id"] for answer in feed_answers))
    for (question_id, answer_id), occurrences in group_rows(
        feed_answers, "question_id", "answer_id"
    ).items():
        reply_count = sum(comment["is_reply"] for comment in threads[answer_id])
        yield dict(
            occurrences[0],
            keywords=sorted({card["keyword"] for card in results[question_id]}),
            in_search=any(
                card["answer_id"] == answer_id for card in results[question_id]
            ),
            comment_collection=f"comments_of_question_{question_id}",
            root_comments=len(threads[answer_id]) - reply_count,
            replies=reply_count,
        )


def search_to_monthly_export(t):
    columns = (
        """collection is_article answer_url question_id answer_id author_url author_name
        published_text edited_text action_text body agree_count comment_count""".split()
    )
    month_cards = (
        card for card in harvest_search_results(t) if "2023-02-" in card["edited_text"]
    )
    distinct_rows = {
        tuple(None if card[name] == "" else card[name] for name in columns)
        for card in month_cards
    }
    return (dict(zip(columns, values)) for values in distinct_rows)


def harvest_comments_of_top_answers(t):
    def rank_key(answer):
        return (
            -answer["agree_count"],
            answer["published_at"] or datetime.max,
            answer["answer_id"],
        )

    answers_with_counts = (
        row for row in t.current("answer").values() if row["agree_count"] is not None
    )
    chains = _get_latest_page_chains(t.walks("root_comment"))
    for question_id, answers in group_rows(answers_with_counts, "question_id").items():
        question_fields = dict(
            question_id=question_id, collection=f"comments_of_question_{question_id}"
        )
        for answer in [] if question_id is None else sorted(answers, key=rank_key)[:10]:
            yield from (
                item | question_fields
                for item in _get_root_comments(chains.get(answer["answer_id"], []))
            )


def harvest_comments_from_raw_responses(t):
    prefixes = {"root_comment": "Comments_", "child_comment": "Replies_"}
    for item in items(
        row for row in decode_raw_responses(t) if row["kind"] in prefixes
    ):
        collection = prefixes[item["kind"]] + item["subject_id"]
        yield dict(item, capture_id=item["response_id"], collection=collection)


def harvest_expanded_search_results(t):
    for card in harvest_search_results(t):
        is_truncated = "阅读全文" in card["body"]
        if (
            is_truncated
            and (full_text := _lookup_full_text(t, card))["source_capture_id"]
        ):
            yield dict(
                card | full_text,
                body=full_text["body"].replace("\N{ZWSP}", " "),
                is_cut=False,
            )
        else:
            yield dict(card, source_capture_id=None, is_cut=is_truncated)


def run_harvests_with_restart(t):
    records = [
        *harvest_feed_answers(t),
        *harvest_root_comments(t),
        *stream_card_ingest(t),
    ]
    rows_written = Counter(record["run_id"] for record in records)
    captures_by_run = group_rows(t.captures(), "run_id", "kind")
    for run in t["crawl_runs"]:
        status = (
            "done" if (run["run_id"], run["kind"]) in captures_by_run else "no_captures"
        )
        is_supported = run["kind"] in ("feed", "root_comment", *LISTING_KINDS)
        yield dict(
            run,
            status=status if is_supported else "skipped",
            rows_written=rows_written[run["run_id"]],
        )


def resume_harvests_after_late_pages(t):
    card_columns = "question_id answer_id author_name body agree_count"
    for harvest, job_columns in (
        (harvest_feed_answers, f"page_no {card_columns}"),
        (harvest_question_listings, card_columns),
        (harvest_search_results, card_columns),
        (harvest_topic_items, card_columns),
        (
            harvest_root_comments,
            "page_no answer_id comment_id author_name body_raw like_count",
        ),
    ):
        null_defaults = dict.fromkeys(
            f"{card_columns} page_no comment_id body_raw like_count".split()
        )
        columns = f"capture_id pos run_id kind collection {job_columns}".split()
        yield from (
            null_defaults | {c: row[c] for c in columns} | {"delivery": 1}
            for row in harvest(t)
        )


def enrich_action_counts(t):
    return [
        card | reading.parse_action_counts(card["action_text"])
        for card in t["card_records"]
    ]


def backfill_full_text(t):
    return [card | _lookup_full_text(t, card) for card in t["card_records"]]


def upsert_answers(t):
    existing = t.current("answer")
    merged = {
        key: dict(row, seen_at=row["stored_at"], outcome="kept")
        for key, row in existing.items()
    }
    for item in items(t.captures("feed")):
        key = item["answer_id"]
        if key not in merged or item["fetched_at"] >= merged[key]["seen_at"]:
            outcome = "updated" if key in existing else "inserted"
            merged[key] = dict(item, seen_at=item["fetched_at"], outcome=outcome)
    return merged.values()


def sync_root_comments(t):
    latest = get_latest_by_key(
        t["comment_records"], ["answer_id", "comment_id"], STORE_ORDER
    )
    existing = {
        key: row
        for key, row in latest.items()
        if None not in key and row["parent_id"] == "0"
    }
    incoming, fully_parsed_answers = {}, set()
    for answer_id, chain in _get_latest_page_chains(
        _filter_complete_chains(t.walks("root_comment"))
    ).items():
        for item in items(chain):
            incoming.setdefault((answer_id, item["comment_id"]), item)
        if not any(item["bad_fields"] for item in parse_items(chain)):
            fully_parsed_answers.add(answer_id)
    for key, row in (existing | incoming).items():
        if key in incoming:
            yield dict(row, outcome="updated" if key in existing else "inserted")
        else:
            yield dict(
                row, outcome="removed" if key[0] in fully_parsed_answers else "kept"
            )


def decode_raw_responses(t):
    for response in {row["response_id"]: row for row in t["raw_responses"]}.values():
        if (body := response["body"]) is None:
            yield dict(response, payload=None, dropped_bytes=None)
        else:
            text = body.decode("utf-8", "ignore")
            yield dict(
                response, payload=text, dropped_bytes=len(body) - len(text.encode())
            )


def read_csv_exports(t):
    return [
        record
        for export in t["export_files"]
        for record in reading.parse_export_records(export)
    ]


def triage_pages(t):
    return [capture | page(capture["payload"]) for capture in t.captures(*JSON_KINDS)]


def quarantine_json_items(t):
    return [item for item in parse_items(t.captures(*JSON_KINDS)) if item["bad_fields"]]


def quarantine_cards(t):
    return [
        card
        for card in reading.parse_cards(t.captures(*LISTING_KINDS))
        if card["missing_fields"]
    ]


def question_totals(t):
    for capture in t.captures("question"):
        header = reading.parse_question_header(capture["payload"])
        yield dict(capture, **header, question_id=capture["subject_id"])


def extract_custom_layout(t):
    for capture in t.captures("answer"):
        for pos, card in enumerate(
            reading.tree(capture["payload"]).find_all(None, "List-item")
        ):
            author = card.find("div", "AuthorInfo")
            body = card.find("div", "RichContent-inner")
            yield dict(
                capture,
                pos=pos,
                answer_id=card.find("div", "ContentItem AnswerItem").get("name"),
                signature=card.find("div", "AuthorInfo-badgeText").text,
                avatar_url=author.find("meta", itemprop="image").get("content"),
                image_url=body.find("img").get("src"),
                caption=body.find("figcaption").text,
            )


def comment_plain_text(t):
    return [
        dict(row, body=reading.extract_text(row["body_raw"]))
        for row in t["comment_records"]
    ]


def page_plain_text(t):
    return [dict(row, body=reading.extract_text(row["html"])) for row in t["pages"]]


def gbk_filter_answers(t):
    for row in t["answer_records"]:
        text_columns = (
            name for name in ("title", "author_name", "body") if row[name] is not None
        )
        filtered = {
            name: str(bytes(row[name], "gbk", "ignore"), "gbk") for name in text_columns
        }
        yield dict(
            row | filtered,
            removed=sum(len(row[name]) - len(filtered[name]) for name in filtered),
        )


def classify_answer_links(t):
    links = {
        (item["question_id"], item["answer_id"], anchor.get("href"))
        for item in items(t.captures("feed"))
        for anchor in reading.tree(item["raw"]["target"]["content"]).find_all("a")
        if anchor.get("href") is not None
    }
    for question_id, answer_id, href in links:
        path = urlsplit(href).path.rstrip("/")
        match = re.search("/question/([0-9]+)(?:/answer/([0-9]+))?$", path)
        kind, ids = "other", (None, None)
        if "zhuanlan" in href:
            kind = "article"
        elif match:
            kind = "answer" if match[2] else "question"
            ids = match.groups()
        link = dict(
            question_id=question_id, answer_id=answer_id, href=href, link_kind=kind
        )
        yield dict(link, to_question_id=ids[0], to_answer_id=ids[1])


def request_urls(t):
    templates = t.templates()
    for run in t["crawl_runs"]:
        kind, raw_subject = run["kind"], run["subject_id"] or ""
        if kind == "search":
            subject = raw_subject or None
            url_params = {"id": quote(raw_subject, safe="")}
        elif kind == "answer":
            ids = [reading.clean_id(part) for part in raw_subject.split("/")]
            subject = "/".join(ids) if len(ids) == 2 and all(ids) else None
            url_params = dict(zip(["question_id", "answer_id"], ids))
        else:
            subject = reading.clean_id(raw_subject)
            url_params = {"id": subject}
        problem = (
            "no_template"
            if kind not in templates
            else None if subject else "bad_subject"
        )
        url = None if problem else templates[kind].format(**url_params)
        yield dict(run, subject=subject, url=url, problem=problem)


def refetch_worklist(t):
    attempts_by_request = group_rows(
        triage_pages(t), "run_id", "kind", "subject_id", "url"
    )
    templates = t.templates()
    for (run_id, kind, subject), chain in t.walks(*JSON_KINDS).items():
        if chain and chain[-1]["is_end"]:
            continue
        url = (
            chain[-1]["next_url"] if chain else templates[kind].replace("{id}", subject)
        )
        attempts = attempts_by_request[run_id, kind, subject, url]
        reason = attempts[-1]["status"] if attempts else "missing"
        if url is None:
            reason = "no_next"
        elif any(visited["url"] == url for visited in chain):
            reason = "loop"
        progress = dict(
            run_id=run_id, kind=kind, subject_id=subject, pages_done=len(chain)
        )
        yield dict(progress, resume_url=url, reason=reason, attempts=len(attempts))


def reply_fetch_worklist(t):
    usable_pages = group_rows(
        (row for row in triage_pages(t) if row["usable"]), "kind", "subject_id"
    )
    template = t.templates().get("child_comment")
    for comment_id, comment in t.current("comment").items():
        total = comment["child_comment_count"] or 0
        if (
            comment["parent_id"] == "0"
            and total > 0
            and ("child_comment", comment_id) not in usable_pages
        ):
            url = template and template.replace("{id}", comment_id)
            yield dict(comment, page_budget=total // 20 + 1, url=url)


def follow_cursor(t):
    return [visited for chain in t.walks(*JSON_KINDS).values() for visited in chain]


def page_budget_losses(t):
    for (run_id, _, answer_id), chain in t.walks("root_comment").items():
        declared = chain[0]["totals"] if chain else None
        if lost_pages := [
            row
            for row in chain[len(_apply_page_budget(chain, declared)) :]
            if row["data"]
        ]:
            yield dict(
                run_id=run_id,
                answer_id=answer_id,
                declared=declared,
                first_lost_page=lost_pages[0]["page_no"],
                lost_pages=len(lost_pages),
                lost_items=len(list(parse_items(lost_pages))),
            )


def feed_order(t):
    for chain in t.walks(*JSON_KINDS).values():
        seen_ids = set()
        for rank, item in enumerate(items(chain), 1):
            yield dict(item, site_rank=rank, is_repeat=item["item_id"] in seen_ids)
            seen_ids.add(item["item_id"])


def feed_coverage(t):
    answers = group_rows(harvest_feed_answers(t), "run_id")
    declared = _get_declared_totals(t, "run_id")
    for run_id in t.runs("feed"):
        distinct_count = len(group_rows(answers[run_id], "answer_id"))
        shortfall = _count_missing(declared.get(run_id), distinct_count)
        yield dict(
            run_id=run_id,
            declared=declared.get(run_id),
            collected=len(answers[run_id]),
            distinct_answers=distinct_count,
            shortfall=shortfall,
            is_complete=None if shortfall is None else shortfall == 0,
        )


def listing_coverage(t):
    declared = _get_declared_totals(t, "question_id")
    for question_id, captures in group_rows(
        t.captures("question"), "subject_id"
    ).items():
        answer_ids = [card["answer_id"] for card in reading.cards(captures)]
        yield dict(
            question_id=question_id,
            capture_count=len(captures),
            cards=len(list(reading.parse_cards(captures))),
            complete_cards=len(answer_ids),
            distinct_answers=len(set(answer_ids)),
            declared=declared.get(question_id),
            shortfall=_count_missing(declared.get(question_id), len(set(answer_ids))),
        )


def compact_captures(t):
    def is_usable(row):
        return (
            page(row["payload"])["usable"]
            if row["kind"] in JSON_KINDS
            else bool(row["payload"])
        )

    for attempts in group_rows(
        t.captures(), "run_id", "kind", "subject_id", "url"
    ).values():
        best_attempt = sorted(attempts, key=is_usable)[-1]
        yield dict(
            best_attempt,
            fetch_date=best_attempt["fetched_at"].date(),
            is_good=is_usable(best_attempt),
            payload_bytes=(
                None
                if best_attempt["payload"] is None
                else len(best_attempt["payload"].encode())
            ),
            attempts=len(attempts),
        )


def block_episodes(t):
    for run_id, fetches in group_rows(triage_pages(t), "run_id").items():
        for status, streak in groupby(
            enumerate(fetches), lambda entry: entry[1]["status"]
        ):
            (start, first), *rest = streak
            if status == "blocked":
                resumed_at = next(
                    (row["fetched_at"] for row in fetches[start:] if row["usable"]),
                    None,
                )
                yield dict(
                    first_capture_id=first["capture_id"],
                    run_id=run_id,
                    started_at=first["fetched_at"],
                    blocked_pages=len(rest) + 1,
                    resumed_at=resumed_at,
                    pause_seconds=resumed_at
                    and int((resumed_at - first["fetched_at"]).total_seconds()),
                )


def payload_schema_drift(t):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def iter_key_paths(value, prefix):
        for key, child in value.items() if isinstance(value, dict) else ():
            yield prefix + key, json_types.get(type(child), "number")
            yield from iter_key_paths(child, prefix + key + ".")

    observed_fields = [
        dict(
            kind=item["kind"],
            key_path=path,
            json_type=json_type,
            seen=item["fetched_at"],
        )
        for item in parse_items(t.captures(*JSON_KINDS))
        for path, json_type in set(iter_key_paths(item["raw"], ""))
    ]
    for occurrences in group_rows(
        observed_fields, "kind", "key_path", "json_type"
    ).values():
        time_range = dict(
            first_seen=occurrences[0]["seen"], last_seen=occurrences[-1]["seen"]
        )
        yield dict(occurrences[0], **time_range, item_count=len(occurrences))


def feed_changes_between_runs(t):
    crawls = [
        dict(
            chain[0],
            answers={item["answer_id"] for item in parse_items(chain)} - {None},
        )
        for chain in _filter_complete_chains(t.walks("feed")).values()
    ]
    for question_id, history in group_rows(
        sort_rows(crawls, "fetched_at", "run_id"), "subject_id"
    ).items():
        for old, new in pairwise(history):
            run_fields = dict(
                question_id=question_id,
                run_id=new["run_id"],
                previous_run_id=old["run_id"],
            )
            for answer_id in old["answers"] ^ new["answers"]:
                movement = "appeared" if answer_id in new["answers"] else "vanished"
                yield dict(run_fields, answer_id=answer_id, movement=movement)


def topic_rank_changes(t):
    snapshots = []
    for capture in t.captures("topic"):
        ranks = {}
        for card in reading.cards([capture]):
            ranks.setdefault(
                re.split("[?#]", card["answer_url"])[0].rstrip("/"), card["pos"] + 1
            )
        if ranks:
            snapshots.append(dict(capture, places=ranks))
    for topic_id, history in group_rows(snapshots, "subject_id").items():
        for old, new in pairwise(history):
            for url in old["places"] | new["places"]:
                old_rank = old["places"].get(url)
                new_rank = new["places"].get(url)
                if old_rank and new_rank:
                    movement = (
                        "up"
                        if new_rank < old_rank
                        else "down" if new_rank > old_rank else "same"
                    )
                else:
                    movement = "entered" if new_rank else "left"
                change = dict(
                    item_url=url,
                    place=new_rank,
                    previous_place=old_rank,
                    movement=movement,
                )
                yield dict(
                    new,
                    **change,
                    topic_id=topic_id,
                    previous_capture_id=old["capture_id"],
                )


def card_feed_reconciliation(t):
    answers_with_counts = (
        row for row in t["answer_records"] if row["agree_count"] is not None
    )
    feed_records = group_rows(answers_with_counts, "answer_id")
    for card in enrich_action_counts(t):
        card_count = card["agree_count"]
        if card_count is None or card["answer_id"] is None:
            continue
        candidates = [
            (
                abs(record["stored_at"] - card["stored_at"]),
                -record["record_id"],
                record["agree_count"],
            )
            for record in feed_records[card["answer_id"]]
        ]
        match = dict(feed_record_id=None, feed_count=None, verdict="unmatched")
        if candidates and min(candidates)[0] <= timedelta(days=7):
            _, negated_record_id, feed_count = min(candidates)
            is_rounded = (
                feed_count >= 10_000 and feed_count - feed_count % 1000 == card_count
            )
            verdict = (
                "equal"
                if feed_count == card_count
                else "rounded" if is_rounded else "differs"
            )
            match = dict(
                feed_record_id=-negated_record_id,
                feed_count=feed_count,
                verdict=verdict,
            )
        yield dict(card, **match, card_count=card_count)


def commenter_influence(t):
    comments, edges = t.current("comment"), []
    for comment in comments.values():
        parent = comment["parent_id"] != "0" and comments.get(comment["parent_id"])
        if parent and parent["answer_id"] in {comment["answer_id"]} - {None}:
            authors = (comment["author_name"], parent["author_name"])
            if len(set(authors) - {None, "匿名用户"}) == 2:
                edges.append(authors)
    out_degree, in_degree = (
        Counter(edge[endpoint] for edge in edges) for endpoint in (0, 1)
    )
    authors = out_degree | in_degree
    scores = {name: 1 / len(authors) for name in authors}
    for _ in range(20):
        dangling_mass = sum(
            score for name, score in scores.items() if not out_degree[name]
        )
        contributions = {name: dangling_mass / len(authors) for name in authors}
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            name: 0.15 / len(authors) + 0.85 * contributions[name] for name in authors
        }
    for name, score in scores.items():
        yield dict(author_name=name, score=score, replies_received=in_degree[name])


def _get_question_links(t):
    links = classify_answer_links(t)
    return {
        (row["question_id"], row["to_question_id"])
        for row in links
        if row["to_question_id"]
    }


def _compute_hop_distances(seeds, links):
    distances, frontier, depth = {}, set(seeds), 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier = {
            target for source, target in links if source in frontier
        } - distances.keys()
        depth += 1
    return distances


def snowball_questions(t):
    search_cards = [
        row
        for row in t["card_records"]
        if (row["kind"], row["is_article"]) == ("search", False)
    ]
    crawled = group_rows(t.captures("feed"), "subject_id")
    seeds = {row["question_id"] for row in search_cards} - {None}
    for question_id, hops in _compute_hop_distances(
        seeds, _get_question_links(t)
    ).items():
        yield dict(question_id=question_id, hops=hops, has_feed=question_id in crawled)


def linked_question_clusters(t):
    links = _get_question_links(t)
    links |= {(target, source) for source, target in links}
    unvisited = {source for source, _ in links} | group_rows(
        t.captures("feed"), "subject_id"
    ).keys()
    while unvisited:
        cluster = _compute_hop_distances([min(unvisited)], links)
        unvisited -= cluster.keys()
        for question_id in cluster:
            yield dict(
                question_id=question_id,
                cluster_id=min(cluster),
                cluster_size=len(cluster),
            )


def stream_feed_ingest(t):
    for answer in items(row for row in t["captures"] if row["kind"] == "feed"):
        yield dict(answer, collection=answer["question_id"] + "_API")


def stream_comment_ingest(t):
    dedup_keys = ["kind", "subject_id", *reading.parse_item("root_comment", None)]
    return get_latest_by_key(
        items(t.captures("root_comment", "child_comment")), dedup_keys, FETCH_ORDER
    ).values()


def stream_card_ingest(t):
    return [
        *harvest_question_listings(t),
        *harvest_search_results(t),
        *harvest_topic_items(t),
    ]


def stream_answer_upsert(t):
    for versions in group_rows(items(t.captures("feed")), "answer_id").values():
        time_range = dict(
            first_seen=versions[0]["fetched_at"], last_seen=versions[-1]["fetched_at"]
        )
        yield dict(
            versions[-1],
            **time_range,
            peak_agree=max(item["agree_count"] for item in versions),
        )


def stream_reply_join(t):
    roots = group_rows(items(t.captures("root_comment")), "run_id", "comment_id")
    for reply in items(t.captures("child_comment")):
        answer_ids = {
            root["answer_id"]
            for root in roots[reply["run_id"], reply["subject_id"]]
            if root["child_comment_count"] > 0
            and timedelta(0)
            <= reply["fetched_at"] - root["fetched_at"]
            <= timedelta(hours=24)
        }
        yield from (
            dict(reply, answer_id=answer_id, root_id=reply["subject_id"])
            for answer_id in answer_ids
        )


def stream_run_progress(t):
    declared = _get_declared_totals(t, "run_id")
    feed_pages = (row for row in triage_pages(t) if row["kind"] == "feed")
    for run_id, pages in group_rows(feed_pages, "run_id").items():
        answer_count = len(group_rows(items(pages), "answer_id"))
        yield dict(
            run_id=run_id,
            pages_fetched=len(pages),
            pages_usable=sum(row["usable"] for row in pages),
            answers=answer_count,
            end_seen=any(row["is_end"] for row in pages),
            last_fetched=pages[-1]["fetched_at"],
            declared=declared.get(run_id),
            progress=answer_count / declared[run_id] if declared.get(run_id) else None,
        )


def stream_page_health(t):
    slide_duration = timedelta(minutes=30)
    windowed = []
    for row in triage_pages(t):
        start = (
            row["fetched_at"]
            - (row["fetched_at"] - row["fetched_at"].min) % slide_duration
        )
        windowed += [
            dict(row, window_start=start),
            dict(row, window_start=start - slide_duration),
        ]
    for pages in group_rows(windowed, "kind", "window_start").values():
        status_counts = Counter(row["status"] for row in pages)
        yield dict(
            pages[0],
            pages_fetched=len(pages),
            blocked=status_counts["blocked"],
            malformed=status_counts["malformed"],
            failure_rate=(status_counts["blocked"] + status_counts["malformed"])
            / len(pages),
            alert=status_counts["blocked"] >= max(2, len(pages) / 5),
        )
