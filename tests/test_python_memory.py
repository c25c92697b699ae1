"""Python worker memory must not grow with partition size. All test pages are synthetic."""

import gc
import re
import tracemalloc
import uuid

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.udf import UserDefinedFunction
from pyspark.util import PythonEvalType

from tests.builders import (
    answer,
    wrap_in_browser_html,
    card,
    comment,
    build_listing_page,
    page,
    page_url,
)
from tests.compare import get_query_plan, collect_rows
from tests.expected import JOBS
from threadlake.functions.batches import SLICE_BYTES, map_rows, map_slices
from threadlake.functions.browser_tree import normalize_html
from threadlake.sources.tables import SCHEMAS, read_captures
from threadlake.streaming.ingest import attach_replies

# The pages of each kind add up to about 12 MB, all in one partition.
PAGES, TEXT = 200, "word " * 12_000
ANSWER_IDS = [str(number) for number in range(1000, 1000 + PAGES)]
LONG_LISTING_CARDS = 2500


@pytest.fixture
def run_bounded(spark, site, tmp_path, monkeypatch):
    """Run a job, check each Arrow UDF call's input size and peak memory, and return the rows."""
    (log_dir := tmp_path / "calls").mkdir()

    def trace_memory(func):
        def wrapper(*columns):
            tracemalloc.start()
            result = func(*columns)
            peak_bytes = tracemalloc.get_traced_memory()[1]
            tracemalloc.stop()
            (log_dir / uuid.uuid4().hex).write_text(
                f"{sum(c.nbytes for c in columns)} {peak_bytes}"
            )
            return result

        return wrapper

    def run_job(job_name, build_options=lambda session, input_dir: {}):
        session = spark.newSession()
        input_dir = site.write(tmp_path / "in")
        rows = collect_rows(
            JOBS[job_name](session, input_dir, **build_options(session, input_dir))
        )
        input_bytes, peak_bytes = zip(
            *(map(int, path.read_text().split()) for path in log_dir.iterdir())
        )
        assert sum(input_bytes) > PAGES * len(TEXT)
        assert max(input_bytes) < 5 * 2**20
        assert max(peak_bytes) < 3 * 2**20
        return rows

    def create_traced_judf(udf):
        if udf.evalType != PythonEvalType.SQL_SCALAR_ARROW_UDF:
            return udf._create_judf(udf.func)
        traced_func = trace_memory(udf.func)
        # Warm up Arrow: its first conversion imports modules, which shouldn't count against the UDF.
        return udf._create_judf(
            lambda *columns: (pa.array([]), traced_func(*columns))[1]
        )

    monkeypatch.setattr(UserDefinedFunction, "_judf", property(create_traced_judf))
    return run_job


def count_python_operators(plan):
    """Count a plan's ArrowEvalPython nodes. Within a stage, each needs one worker process per task."""
    return len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.MULTILINE))


@pytest.fixture
def most_python_steps(spark, awkward_tables, monkeypatch):
    """Run a job and return the maximum number of Python operators across its Parquet writes."""
    operator_counts = []

    def spy_write(writer, *args, original_write=DataFrameWriter.parquet, **kwargs):
        operator_counts.append(count_python_operators(get_query_plan(writer._df)))
        original_write(writer, *args, **kwargs)

    def run_job(job_name):
        JOBS[job_name](spark, awkward_tables)
        return max(operator_counts)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return run_job


def add_listings(site, run_id=1, **overrides):
    for answer_id in ANSWER_IDS:
        site.capture(
            run_id,
            "question",
            "1",
            build_listing_page(card(answer_id, body=TEXT, **overrides)),
        )


def add_long_listing(site, *leading_cards):
    """Add a question listing with over 1 MB of small cards, followed by the standard listings."""
    cards = (card(str(number)) for number in range(LONG_LISTING_CARDS))
    site.capture(
        1,
        "question",
        "2",
        build_listing_page(
            *leading_cards, *cards, heading=f"{LONG_LISTING_CARDS} 个回答"
        ),
    )
    add_listings(site)


def add_feed(site, content=TEXT):
    run_id = site.run("feed", "1")
    # A malformed item forces the entire page to be parsed in Python.
    site.paged(
        run_id,
        "feed",
        "1",
        [[answer(answer_id, content=content), {}] for answer_id in ANSWER_IDS],
    )
    return run_id


def test_map_slices_preserves_row_order_and_oversized_rows():
    texts = [
        None,
        "",
        "字" * SLICE_BYTES,
        *(f"{number}{TEXT}" for number in range(20)),
        None,
    ]
    column, slices = pa.array(texts), []
    result = map_slices(
        lambda chunk: slices.append(chunk) or chunk, pa.string(), column
    )
    assert result.to_pylist() == texts
    assert all(
        len(chunk) == 1 or sum(map(len, filter(None, chunk))) <= SLICE_BYTES
        for chunk in slices
    )
    assert map_rows(len, pa.int64(), column[:0]) == pa.array([], pa.int64())


def test_map_rows_reads_binary_values_without_copying():
    values = [
        b"skipped",
        None,
        b"",
        b"a" * SLICE_BYTES,
        "字".encode(),
        None,
        b"b" * SLICE_BYTES,
    ]
    column = pa.array(values, pa.large_binary())[1:]
    received = []
    map_rows(received.append, pa.null(), column)
    assert received == values[1:]
    assert all(isinstance(value, memoryview) for value in received if value)


def test_read_captures_preserves_user_arrow_batch_limit(spark, empty_tables):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "1000")
    read_captures(session, empty_tables)
    assert session.conf.get(config_key) == "1000"


def test_listing_salvage_memory_is_bounded(site, run_bounded):
    add_listings(site)
    rows = run_bounded("salvage_broken_listings")
    assert sorted(row["answer_id"] for row in rows) == ANSWER_IDS
    assert {(row["body"], row["repaired"]) for row in rows} == {(TEXT, False)}


def test_resume_memory_is_bounded_for_caller_supplied_dataframe(site, run_bounded):
    add_listings(site, site.run("question", "1"))
    add_feed(site)
    rows = run_bounded(
        "resume_harvests_after_late_pages",
        lambda session, input_dir: {
            "deliveries": [session.read.load(f"{input_dir}/captures.parquet")]
        },
    )
    assert sorted(row["answer_id"] for row in rows) == sorted(ANSWER_IDS * 2)
    assert {row["body"] for row in rows} == {TEXT}


def test_listing_repair_memory_is_bounded(site, run_bounded):
    add_listings(site)
    rows = run_bounded("repair_broken_listings")
    assert sorted((row["answer_id"], row["body"]) for row in rows) == [
        (id_, TEXT) for id_ in ANSWER_IDS
    ]


def test_normalize_html_leaves_no_reference_cycles():
    html = build_listing_page(*map(card, ANSWER_IDS))
    normalize_html(html)
    gc.collect()
    gc.disable()
    try:
        normalize_html(html)
        assert gc.collect() == 0
    finally:
        gc.enable()


def test_question_totals_memory_is_bounded(site, run_bounded):
    add_listings(site)
    assert [row["declared"] for row in run_bounded("question_totals")] == [3] * PAGES


def test_run_progress_stream_memory_is_bounded(site, run_bounded):
    add_listings(site, add_feed(site))
    (row,) = run_bounded("stream_run_progress")
    assert (row["pages_usable"], row["answers"], row["declared"]) == (PAGES, PAGES, 3)


def test_keyword_study_memory_is_bounded(site, run_bounded):
    site.capture(site.run("search", "k"), "search", "k", build_listing_page(card()))
    add_feed(site)
    rows = run_bounded("harvest_keyword_study")
    assert sorted((row["answer_id"], row["body"]) for row in rows) == [
        (id_, TEXT) for id_ in ANSWER_IDS
    ]


def test_card_quarantine_memory_is_bounded(site, run_bounded):
    add_listings(site, without=["actions"])
    rows = run_bounded("quarantine_cards")
    assert [row["missing_fields"] for row in rows] == [["action_text"]] * PAGES


def test_linked_question_clusters_memory_is_bounded(site, run_bounded):
    add_feed(site, f'{TEXT}<a href="https://qa.test/question/2">more</a>')
    rows = run_bounded("linked_question_clusters")
    assert sorted(tuple(row.values()) for row in rows) == [("1", "1", 2), ("2", "1", 2)]


def test_reply_stream_memory_is_bounded(site, run_bounded):
    site.paged(1, "root_comment", "7", [[comment("8", replies=PAGES)]])
    for page_index, reply_id in enumerate(ANSWER_IDS):
        payload = wrap_in_browser_html(page([comment(reply_id, "8", content=TEXT)]))
        site.capture(
            1, "child_comment", "8", payload, page_url("child_comment", "8", page_index)
        )
    rows = run_bounded("stream_reply_join")
    assert sorted(row["comment_id"] for row in rows) == ANSWER_IDS
    assert {(row["answer_id"], row["body_raw"]) for row in rows} == {("7", TEXT)}


def test_feed_coverage_memory_is_bounded(site, run_bounded):
    add_listings(site, add_feed(site))
    (row,) = run_bounded("feed_coverage")
    assert (row["declared"], row["collected"], row["distinct_answers"]) == (
        3,
        PAGES,
        PAGES,
    )


def test_listing_coverage_memory_is_bounded(site, run_bounded):
    add_listings(site)
    (row,) = run_bounded("listing_coverage")
    assert (row["declared"], row["cards"], row["distinct_answers"]) == (3, PAGES, PAGES)


def test_question_totals_memory_is_bounded_for_long_listing(site, run_bounded):
    add_long_listing(site)
    declared_totals = sorted(row["declared"] for row in run_bounded("question_totals"))
    assert declared_totals == [3] * PAGES + [LONG_LISTING_CARDS]


def test_keyword_study_plans_have_at_most_two_python_operators(most_python_steps):
    assert most_python_steps("harvest_keyword_study") == 2


def test_card_quarantine_memory_is_bounded_for_long_listing(site, run_bounded):
    add_long_listing(site, card(without=["actions"]))
    rows = run_bounded("quarantine_cards")
    assert [(row["pos"], row["missing_fields"]) for row in rows] == [
        (0, ["action_text"])
    ]


def test_reply_stream_plan_has_one_python_operator(spark, tmp_path):
    captures_df = spark.readStream.schema(SCHEMAS["captures"]).parquet(str(tmp_path))
    assert (
        count_python_operators(
            get_query_plan(attach_replies(captures_df, str(tmp_path))._df)
        )
        == 1
    )


def test_feed_coverage_plans_have_at_most_one_python_operator(most_python_steps):
    assert most_python_steps("feed_coverage") == 1


def test_feed_coverage_memory_is_bounded_for_long_listing(site, run_bounded):
    add_long_listing(site)
    site.run("feed", "2")
    (row,) = run_bounded("feed_coverage")
    assert (row["declared"], row["collected"], row["shortfall"]) == (3, 0, 3)


def test_feed_coverage_parses_only_header_without_copying_listing(site, run_bounded):
    header = (
        '<h1 class="QuestionHeader-title">题</h1><meta itemprop="followerCount" content="1">'
        '<meta itemprop="visitsCount" content="2">'
    )
    # Each page fills a batch. Parsing past the second page's header would track every unclosed <p>.
    site.capture(
        site.run("feed", "1"),
        "question",
        "1",
        build_listing_page(card(body=TEXT * 75), heading="5"),
    )
    site.capture(
        site.run("feed", "2"),
        "question",
        "2",
        header + build_listing_page("<p>word " * 550_000),
    )
    add_listings(site, site.run("feed", "3"))
    rows = run_bounded("feed_coverage")
    assert sorted((row["run_id"], row["declared"]) for row in rows) == [
        (1, 5),
        (2, 3),
        (3, 3),
    ]


def test_listing_coverage_memory_is_bounded_for_unclosed_cards(site, run_bounded):
    unclosed_cards = [
        card(answer_id, without=["time"]).removesuffix("</div>")
        for answer_id in ANSWER_IDS
    ]
    site.capture(1, "question", "1", build_listing_page(card("7"), *unclosed_cards))
    add_listings(site)
    (row,) = run_bounded("listing_coverage")
    assert (row["cards"], row["complete_cards"]) == (2 * PAGES + 1, PAGES + 1)
