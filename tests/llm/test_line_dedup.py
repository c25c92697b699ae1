import random
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_rows_equal, get_query_plan, collect_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    run_corpus_sql,
    create_documents_df,
    generate_words,
)
from threadlake.llm import jobs, line_dedup
from threadlake.llm.line_dedup import drop_duplicate_lines, build_keep_bitmaps


def reference_line_dedup(rows, min_length=40, min_documents=5, keep="largest"):
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    select_id = max if keep == "largest" else min
    retained_id_by_line = {
        line: select_id(ids - {None}, default=None)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= min_length and len(ids) >= min_documents
    }
    result = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if retained_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        result[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return result


def run_line_dedup(df, **options):
    result = drop_duplicate_lines(df, **options)
    return Counter(
        map(tuple, result.select("doc_id", "text", "n_lines", "n_dropped").collect())
    )


def make_edge_case_rows():
    rng = random.Random(0)
    shared_lines = [" ".join(generate_words(seed, 9)) for seed in range(30)]
    shared_lines += [
        "x" * 39,
        "y" * 40,
        "é" * 39,
        "É" * 40,
        "é" * 40,
        "🙂" * 39,
        "",
        "K" * 40,
        "K" * 40,
    ]
    formatters = [
        str,
        str.upper,
        " \t{}\r".format,
        "\x0b{}\x0c".format,
        "\xa0{}".format,
    ]
    texts = [
        "\n".join(
            rng.choice(formatters)(
                rng.choice(shared_lines[: rng.randrange(1, len(shared_lines) + 1)])
            )
            for _ in range(rng.choice([1, 3, 8, 63, 64, 65]))
        )
        for _ in range(50)
    ]
    long_doc_lines = [
        f"line {n} of a very long text, which no other one holds" for n in range(20_000)
    ]
    for position in (0, 63, 64, 127, 5000, 19_999):
        long_doc_lines[position] = shared_lines[0]
    texts = [
        "\n".join(long_doc_lines),
        *texts,
        *EDGE_CASE_TEXTS,
        "\n",
        shared_lines[0] + "\n",
    ]
    return [
        *enumerate(texts),
        (3, texts[3]),
        (4, texts[9]),
        (None, texts[5]),
        (None, None),
    ]


@pytest.mark.parametrize(
    "options", [{}, {"min_length": 0, "min_documents": 2, "keep": "smallest"}], ids=str
)
def test_line_dedup_matches_reference(any_spark, options):
    rows = make_edge_case_rows()
    input_df = create_documents_df(
        any_spark, rows, "row", "keep", "lines", "text_hash", "pos", "n_lines"
    )
    assert run_line_dedup(input_df, **options) == reference_line_dedup(rows, **options)


def test_min_documents_counts_distinct_documents(spark):
    line = "a line that is long enough to be dropped as a repeat"
    rows = [(n, f"{line}\n{line}") for n in (1, 2, 3, 4, 4)]
    assert all(row[3] == 0 for row in run_line_dedup(create_documents_df(spark, rows)))
    result = run_line_dedup(create_documents_df(spark, [*rows, (0, line)]))
    assert result[4, f"{line}\n{line}", 2, 0] == 2 and result[3, "", 2, 2] == 1


def test_bitmaps_store_only_words_with_dropped_lines(spark):
    line = "z" * 40
    rows = [(1, "\n" * 1000 + line), (2, line), (3, "untouched")]
    (bitmap,) = collect_rows(
        build_keep_bitmaps(create_documents_df(spark, rows), min_documents=2)
    )
    assert (bitmap["doc_id"], bitmap["keep"]) == (1, [{"word": 15, "bits": ~(1 << 40)}])


def test_preserves_extra_columns_and_handles_empty_input(spark):
    input_df = create_documents_df(spark, [], "row", "keep")
    result = drop_duplicate_lines(input_df)
    assert result.dtypes == [
        *input_df.dtypes,
        ("n_lines", "bigint"),
        ("n_dropped", "bigint"),
    ]
    assert result.collect() == []


def test_duplicate_detection_uses_single_range_shuffle(spark, sample_tables):
    documents_df = spark.read.parquet(f"{sample_tables}/documents.parquet")
    occurrences_df = line_dedup._hash_lines(documents_df, 40)
    hot_keys_df = spark.sql(
        "SELECT 1L AS high, 1L AS low, 2L AS slices, 1L AS head, 9L AS documents"
    )
    plan = get_query_plan(
        line_dedup._find_duplicate_occurrences(
            occurrences_df, hot_keys_df, 5, "largest"
        )
    )
    assert plan.count("rangepartitioning") == 1 and "hashpartitioning" not in plan
    assert "Python" not in plan and "Arrow" not in plan


def test_job_matches_reference_sql(spark, sample_tables):
    result = jobs.line_dedup(spark, sample_tables)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    expected = run_corpus_sql(sample_tables, jobs.LINE_DEDUP_SQL)
    assert any(row["n_dropped"] for row in expected)
    assert_rows_equal(collect_rows(result), expected, result.columns)
