"""Skew-aware operators must match Spark's built-in equivalents and spread hot keys across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import (
    assert_dataframes_equal,
    get_query_plan,
    create_large_table_session,
)
from threadlake.operators import keywords, overlap, sequences
from threadlake.operators.skew import skew_join, split_oversized_groups
from threadlake.sources.sizes import fits_broadcast


def skewed_df(spark):
    """Build a DataFrame with key 0 in a third of the rows, null keys in another, and long null value runs."""
    return spark.range(600).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 101 END AS key",
        "IF(id BETWEEN 150 AND 400 OR id % 7 = 0, NULL, id * 31 % 17) AS value",
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_builtin_join(any_spark, how):
    df = skewed_df(any_spark)
    lookup_df = any_spark.range(60).selectExpr(
        "nullif(id % 50, 7) AS key", "id AS label"
    )
    assert_dataframes_equal(
        skew_join(df, lookup_df, ["key"], how, salt_by=["id"]),
        df.join(lookup_df, "key", how),
    )


def test_skew_join_distributes_hot_and_null_keys_across_partitions(spark):
    session = create_large_table_session(spark)
    session.conf.set("spark.sql.adaptive.enabled", False)
    lookup_df = session.range(50).toDF("key")
    assert not fits_broadcast(lookup_df)
    joined_df = skew_join(
        skewed_df(session), lookup_df, ["key"], "left", salt_by=["id"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 600 / 4


def test_skew_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(spark.range(1), spark.range(1), ["id"], "full", salt_by=["id"])


def test_splits_only_groups_over_size_limit(spark):
    df = create_large_table_session(spark).range(11).selectExpr("id < 5 AS key")
    regular_df, oversized_df = split_oversized_groups(df, ["key"])
    assert (regular_df.count(), oversized_df.count()) == (5, 6)
    assert split_oversized_groups(regular_df, ["key"])[1] is None


def test_window_measures_match_builtin_window_functions(any_spark):
    df = skewed_df(any_spark).dropna(subset=["key"])
    actual_df = sequences.with_window_measures(
        df,
        ["key"],
        ["id"],
        before=sequences.previous_non_null("value"),
        after=sequences.next_non_null("value"),
        earlier=sequences.sum_before("value"),
        later=sequences.sum_after("value"),
    )
    preceding_window = "OVER (PARTITION BY key ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    following_window = "OVER (PARTITION BY key ORDER BY id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
    expected_df = df.selectExpr(
        "*",
        f"last(value, true) {preceding_window} AS before",
        f"first(value, true) {following_window} AS after",
        f"coalesce(sum(value) {preceding_window}, 0) AS earlier",
        f"coalesce(sum(value) {following_window}, 0) AS later",
    )
    assert_dataframes_equal(actual_df, expected_df)


def test_exact_median_matches_builtin_median(any_spark):
    df = skewed_df(any_spark).dropna(subset=["key"])
    expected_df = df.dropna().groupBy("key").agg(F.median("value").alias("middle"))
    assert_dataframes_equal(
        sequences.exact_median(df, ["key"], "value", "middle"), expected_df
    )


@pytest.mark.parametrize("shortest", [1, 2])
def test_keyword_matching_above_inline_limit_equals_substring_search(spark, shortest):
    rng = random.Random(shortest)

    def random_text(min_length, max_length):
        return "".join(rng.choices("a?洗😀\n%", k=rng.randint(min_length, max_length)))

    words = {random_text(shortest, 5) for _ in range(900)}
    assert len(words) > keywords.MAX_INLINE_KEYWORDS
    rows = [
        (number, rng.choice([None, random_text(0, 4)]), random_text(0, 12))
        for number in range(60)
    ]
    matches_df = keywords.match_keywords(
        spark.createDataFrame(rows, "id INT, title STRING, body STRING"),
        spark.createDataFrame([(word,) for word in words], "keyword STRING"),
        ["title", "body"],
    )
    expected = [
        (n, w)
        for n, title, body in rows
        for w in words
        if w in (title or "") or w in body
    ]
    assert sorted(map(tuple, matches_df.collect())) == sorted(expected)


@pytest.mark.parametrize("shard_characters", [keywords.AUTOMATON_CHARACTERS, 20_000])
def test_large_keyword_set_uses_one_pass_per_automaton(
    spark, shard_characters, monkeypatch
):
    rng = random.Random(0)
    alphabet = "ab洗衣机😀 \n%\0"
    words = {"".join(rng.choices(alphabet, k=rng.randint(1, 8))) for _ in range(18_000)}
    texts = [
        "".join(rng.choices(alphabet, k=size)) for size in (0, 1, 30, 30, 300, 20_000)
    ]
    rows = [*enumerate(texts), (2, texts[2]), (None, texts[3]), (9, None)]
    shard_sizes = []

    def spy_automaton(shard, original_build=keywords._automaton):
        shard_sizes.append(sum(map(len, shard)))
        return original_build(shard)

    monkeypatch.setattr(keywords, "_automaton", spy_automaton)
    matches_df = keywords.match_keywords(
        spark.createDataFrame(rows, "id INT, body STRING"),
        spark.createDataFrame([(word,) for word in words], "keyword STRING"),
        ["body"],
        shard_characters,
    )
    assert len(words) > 10_000 and max(shard_sizes) < 1.1 * shard_characters
    assert get_query_plan(matches_df).count(
        "search_keywords("
    ) <= 1 and "Exchange" not in get_query_plan(matches_df)
    expected = Counter(
        (n, word) for n, body in rows for word in words if word in (body or "")
    )
    assert Counter(map(tuple, matches_df.collect())) == expected


def test_result_overlap_counts_hot_url_once_per_keyword_pair(spark):
    results_df = spark.range(300).selectExpr(
        "string(id) AS keyword",
        "explode(array('all', 'also all', 'own' || id)) AS answer_url",
    )
    grouped = overlap.compute_result_overlap(results_df).groupBy(
        "results_a", "results_b", "shared", "jaccard"
    )
    assert list(map(tuple, grouped.count().collect())) == [
        (3, 3, 2, 0.5, 300 * 299 // 2)
    ]


def test_audience_overlap_counts_hot_author_once_per_collection_pair(spark):
    comments_df = spark.range(200).selectExpr(
        "string(id) AS collection",
        "explode(array('all', '', 'own' || id)) AS author_name",
    )
    report_df = (
        overlap.estimate_audience_overlap(comments_df)
        .groupBy("in_either", "in_both")
        .count()
    )
    assert list(map(tuple, report_df.collect())) == [(4, 2, 200 * 199 // 2)]
