import random
import re
from collections import Counter

import pytest

from tests.compare import assert_rows_equal, get_query_plan, collect_rows
from tests.llm.helpers import EDGE_CASE_TEXTS, ascii_lower, run_corpus_sql, create_df
from threadlake.llm import collocations as streams
from threadlake.llm import jobs
from threadlake.llm.collocations import find_collocations
from threadlake.llm.phrase_counts import count_phrases


def reference_phrase_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split("[.,;:!?\n-\r]", ascii_lower(text)):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[lang, *words[start:end]] += 1
    return counts


def reference_collocations(rows, max_words, min_count, top):
    counts = reference_phrase_counts(rows, max_words)
    candidates = {
        key: a for key, a in counts.items() if len(key) > 2 and a >= min_count
    }
    subsumed = {
        (lang, *words[start:end])
        for (lang, *words), a in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 100 * a >= 50 * counts[lang, *words[start:end]]
    }
    scored = []
    for lang, *words in candidates.keys() - subsumed:
        a = counts[lang, *words]
        splits = [
            (counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        l, r = min(splits, key=lambda split: 10**6 * a * a // (split[0] * split[1]))
        row = {"lang": lang, "phrase": " ".join(words), "a": a, "l": l, "r": r}
        scored.append(row | {"n": counts[lang,], "score": 10**6 * a * a // (l * r)})
    rank_by_lang = Counter()
    for row in sorted(
        scored, key=lambda row: (-row["score"], -row["a"], row["phrase"].encode())
    ):
        rank_by_lang[row["lang"]] += 1
        row["rank"] = rank_by_lang[row["lang"]]
    return [row for row in scored if top is None or row["rank"] <= top]


def make_edge_case_rows():
    rng = random.Random(0)
    terms = [
        "the",
        "the",
        "The",
        "of the",
        "a",
        "a\x01",
        "a\x00b",
        "É",
        "é",
        "🙂",
        "￮",
        "b\xa0c",
    ]
    terms += ["new york", "new york city hall", "la la la la", "x" * 300 + " y"]
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ". ",
        ",",
        ";",
        ":",
        "!",
        "?",
        "\n",
        "\r",
        "\x0b",
        "\x0c",
    ]

    def generate_text(length):
        return (
            "".join(rng.choice(terms) + rng.choice(separators) for _ in range(length))
            + "end"
        )

    langs = ["en", "en", "und", None, "", "zh hant+%\n"]
    rows = [(rng.choice(langs), generate_text(rng.randrange(60))) for _ in range(150)]
    return [
        *rows,
        *rows[:5],
        ("en", generate_text(5000)),
        *(("en", text) for text in EDGE_CASE_TEXTS),
        ("no", None),
    ]


@pytest.mark.parametrize(
    "passes", [{}, {"shard_bytes": 20_000, "max_fan_out": 3}], ids=str
)
def test_phrase_counts_are_exact_for_any_number_of_passes(spark, passes):
    rows = [
        (f"g{n % 3}", text or "") for n, (_, text) in enumerate(make_edge_case_rows())
    ]
    counts_df = count_phrases(
        create_df(spark, rows, "group STRING, text STRING"), 3, 2, **passes
    )
    expected = {
        " ".join(key): n
        for key, n in reference_phrase_counts(rows, 3).items()
        if n >= 2
    }
    assert sorted(counts_df.collect()) == sorted(expected.items())


@pytest.mark.parametrize(
    "max_words, min_count, top", [(3, 10, 25), (2, 1, None), (4, 3, None)]
)
def test_scores_match_reference_implementation(any_spark, max_words, min_count, top):
    rows = make_edge_case_rows()
    input_df = create_df(
        any_spark, rows, "lang STRING, text STRING", "group", "key", "count", "rank"
    )
    result = find_collocations(input_df, max_words, min_count, top=top)
    assert_rows_equal(
        collect_rows(result),
        reference_collocations(rows, max_words, min_count, top),
        result.columns,
    )


def test_drops_subphrase_when_longer_phrase_has_at_least_half_its_count(spark):
    text = "a b c. " * 10 + "a b. " * 10 + "b c. " * 11 + "u v w. " * 9 + "u v. "
    result = find_collocations(
        create_df(spark, [("en", text)], "lang STRING, text STRING")
    )
    assert {row.phrase for row in result.collect()} == {"a b c", "b c", "u v"}


def test_scores_stay_exact_beyond_64_bits(spark):
    a, l, r = 10**15 + 7, 3 * 10**15 + 1, 10**15 + 9
    structs_sql = f"named_struct('a', {a}, 'parts', array({4 * l}, {l}, {a})) AS left"
    structs_sql += f", named_struct('parts', array({4 * l}, {r}, {a + 1})) AS right"
    (row,) = streams._score_phrases(
        spark.sql(f"SELECT 'en x y z' AS key, {structs_sql}")
    ).collect()
    assert (row.l, row.r, row.score) == (l, a + 1, 10**6 * a * a // (l * (a + 1)))


def test_stream_merge_avoids_hash_join_and_hash_aggregate(spark):
    counts_df = spark.range(9).selectExpr(
        "'en a ' || id AS key", "id AS count", "split(key, ' ') AS words"
    )
    plan = get_query_plan(streams._merge_sorted_streams(counts_df, 10**6, 3))
    assert not re.search("HashJoin|HashAggregate", plan)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 2


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("en", " . ")]], ids=["no rows", "no words"]
)
def test_input_without_words_returns_no_phrases(spark, rows):
    assert (
        find_collocations(
            create_df(spark, rows, "lang STRING, text STRING"), top=5
        ).collect()
        == []
    )


def test_job_matches_reference_sql(spark, sample_tables):
    result = jobs.phrase_collocations(spark, sample_tables)
    assert [dtype for _, dtype in result.dtypes] == [
        "string",
        "bigint",
        "string",
        *["bigint"] * 5,
    ]
    expected = run_corpus_sql(sample_tables, jobs.PHRASE_COLLOCATIONS_SQL)
    assert list(expected[0]) == result.columns
    assert_rows_equal(collect_rows(result), expected, result.columns)
