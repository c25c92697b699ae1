"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import get_query_plan, collect_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    read_parquet_rows,
)
from threadlake.llm import jobs
from threadlake.llm.disguises import PII_CANDIDATE_PATTERN
from threadlake.llm.pii import PII_KINDS, find_pii, redact_pii, find_spans

PLAIN_FRAGMENTS = [
    "a",
    "b.c",
    "_",
    "@",
    ".",
    "-",
    " ",
    "+1",
    "(",
    "25",
    "6",
    "0.1.",
    "4111 1111",
]
OBFUSCATED_FRAGMENTS = [
    " at ",
    " dot ",
    "[at]",
    "(dot)",
    "com",
    " one",
    " AT ",
    "о",
    "​",
    "１",
]
OBFUSCATED_FRAGMENTS += ["&commat;", "&period;", "%40", " oh"]


def reference_pii_spans(text):
    """Return the unobfuscated PII spans in the text using naive regex matching."""

    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(digits):
        doubled = (n * (1 + i % 2) for i, n in enumerate(reversed(digits)))
        return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0

    validators = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": bool,
        r"[0-9]+(\.[0-9]+){3}": lambda match: max(map(int, match.split("."))) <= 255,
        r"[0-9]([ -]?[0-9])+": lambda match: 14 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
        r"\+[0-9][ ().0-9-]+[0-9]": lambda match: 10
        <= len(extract_digits(match))
        <= 15,
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(PII_KINDS, validators.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@given(
    st.lists(
        st.sampled_from(PLAIN_FRAGMENTS * 2 + OBFUSCATED_FRAGMENTS), max_size=25
    ).map("".join)
)
@settings(max_examples=1500, deadline=None)
def test_plain_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == reference_pii_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert not spans or pc.match_substring_regex(text, PII_CANDIDATE_PATTERN).as_py()


@pytest.mark.parametrize(
    "kind, written",
    [
        ("email", "jane [at] example [dot] com"),
        ("email", "jane(AT)mail(DOT)example{dot}test"),
        ("email", "jane dot roe at example dot org"),
        ("email", "jane.roe at example.org"),
        ("email", "jane AT example.org"),
        ("email", "jane @ example . org"),
        ("email", "jаnе＠ехаmрlе．соm"),
        ("email", "ja​ne‍@exam­ple.com"),
        ("email", "jane  [at]  example  [ dot ]  com"),
        ("email", "jane  at  example  dot  com"),
        ("email", "jane84 at example.com"),
        ("email", "jane&#64;example.com"),
        ("email", "&#106;ane&commat;example&#x2E;com"),
        ("email", "jane%40example.com"),
        ("ip", "one oh dot oh dot two dot one"),
        ("phone", "plus one two oh two, five five five, oh one four two"),
        ("phone", "+1 202 555 oh oh 42"),
        ("ip", "192 dot 0 dot 2 dot 17"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot Seven"),
        ("ip", "١٩٢.٠.٢.١"),
        ("card", "four one one one 1111 1111 one one one one"),
        ("card", "４１１１ 𝟏𝟏𝟏𝟏‑1111–1111"),
        ("phone", "plus one two zero two, five five five, zero one four two"),
        ("phone", "+49 drei null fünf fünf fünf 0142"),
        ("phone", "＋1 (202) five-five-five 0142"),
    ],
)
def test_obfuscated_pii_maps_to_original_offsets(kind, written):
    text = f"🙂 So​me one wrote: {written}, and nine more."
    assert [(s.kind, text[s.start : s.end]) for s in find_spans(text)] == [
        (kind, written)
    ]
    assert pc.match_substring_regex(written, PII_CANDIDATE_PATTERN).as_py()


@pytest.mark.parametrize(
    "text",
    [
        "Look at the dot product, or at example.com.",
        "We met at home. Come at nine, one or two of you.",
        "Version 1.2.3, 300.1.1.1, 4111 1111 1111 1112 and +1 2345.",
        "Use version 2.0 at example.com today",
        "MEET US AT EXAMPLE.COM",
        "Get node.js at example.org, v2.1 at example.org or an mp3 at example.com.",
        "Oh, 100%40 of them said oh oh oh in 1999.",
        "Это обычный текст без адресов.",
        prose(1),
    ],
)
def test_no_false_positives_on_ordinary_text(text):
    assert find_spans(text) == []


@pytest.mark.parametrize("unit", "a|1|1.|+1 |a@|one |oh | at a|a . |[| ".split("|"))
def test_long_repetitive_text_takes_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 50_000 + " @")
    assert time.process_time() - start_time < 10


def test_find_and_redact_preserve_rows_and_schema(spark):
    pii_text = (
        prose(1, 2000) + " Mail jоe@example.com or 10.0.0.1, card 4111-1111-1111-1111."
    )
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, pii_text), (None, pii_text)]
    input_df = create_documents_df(spark, rows, "pii", "kind")
    assert [len(row["pii"]) for row in collect_rows(find_pii(input_df))] == [0] * len(
        EDGE_CASE_TEXTS
    ) + [4, 4]
    redacted_df = redact_pii(input_df)
    redacted_text = prose(1, 2000) + " Mail <EMAIL> or <IP>, card <CARD>."
    assert [row["text"] for row in collect_rows(redacted_df)] == [
        *EDGE_CASE_TEXTS,
        redacted_text,
        redacted_text,
    ]
    assert redacted_df.dtypes == input_df.dtypes and "Exchange" not in get_query_plan(
        redacted_df
    )
    assert find_pii(redact_pii(create_documents_df(spark, []))).collect() == []


def test_report_counts_and_hashes_plain_spans(spark, sample_tables):
    report = {
        row["doc_id"]: row
        for row in collect_rows(jobs.pii_report(spark, sample_tables))
    }
    for document in read_parquet_rows(sample_tables, "documents"):
        row, spans = report.pop(document["doc_id"]), reference_pii_spans(
            document["text"] or ""
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert row["spans"] == serialized_spans or row["n_disguised"]
        assert all(
            row[f"n_{kind}"] == serialized_spans.count(kind) for kind in PII_KINDS
        )
    assert not report
