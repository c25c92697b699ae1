"""Literal keyword matching without a cross join between texts and keywords.

Small keyword sets are matched in the JVM. Larger sets use an Aho-Corasick automaton, which finds
all keywords in one pass over a text. Sets too large for one automaton are sharded and applied
sequentially, so each broadcast and task holds at most one shard. Text is never shuffled.
"""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from threadlake.operators.cards import with_card_times
from threadlake.operators.skew import skew_join
from threadlake.sources.scratch import stage
from threadlake.sources.sizes import is_simple_scan

# Up to this many keywords, one JVM substring search per keyword is faster than a Python UDF.
MAX_INLINE_KEYWORDS = 64
# An automaton uses about 50 bytes per keyword character.
AUTOMATON_CHARACTERS = 2**20


def get_watched_keywords(searches: DataFrame) -> DataFrame:
    """Return the distinct non-empty keywords of the saved searches."""
    return searches.where("keyword <> ''").select("keyword").distinct()


def match_keywords(
    df: DataFrame,
    keywords: DataFrame,
    text_cols: Sequence[str],
    chars_per_shard: int = AUTOMATON_CHARACTERS,
) -> DataFrame:
    """Return each row once per ``keyword`` found in any of ``text_cols``, dropping those columns.

    ``keywords`` must be distinct and non-empty, and may overlap in a text or contain one another.
    Null text never matches. Each automaton holds roughly ``chars_per_shard`` keyword characters.
    """
    passthrough_cols = [name for name in df.columns if name not in text_cols]
    inline_keywords = [row.keyword for row in keywords.take(MAX_INLINE_KEYWORDS + 1)]
    if len(inline_keywords) <= MAX_INLINE_KEYWORDS:
        predicate = " OR ".join(f"contains({text_col}, word)" for text_col in text_cols)
        return df.withColumn(
            "_words", F.lit(inline_keywords).cast("array<string>")
        ).selectExpr(
            *passthrough_cols,
            f"explode(filter(_words, word -> {predicate})) AS keyword",
        )

    num_shards = math.ceil(
        keywords.agg(F.sum(F.length("keyword"))).first()[0] / chars_per_shard
    )
    if num_shards > 1:
        df, keywords = (
            table if is_simple_scan(table) else stage(table) for table in (df, keywords)
        )
    match_dfs = []
    for shard in range(num_shards):
        shard_keywords = keywords.where(
            f"pmod(xxhash64(keyword), {num_shards}) = {shard}"
        ).toArrow()["keyword"]
        automaton_bc = df.sparkSession.sparkContext.broadcast(
            _automaton(shard_keywords.to_pylist())
        )
        # An inner explode would make Catalyst infer a filter that searches each text a second time.
        exploded = df.select(
            *passthrough_cols,
            F.explode_outer(_find_keywords(automaton_bc, text_cols)).alias("keyword"),
        )
        match_dfs.append(exploded.where("keyword IS NOT NULL"))
        if num_shards > 1:
            match_dfs[-1] = stage(match_dfs[-1])
            automaton_bc.destroy()
    return reduce(DataFrame.union, match_dfs)


def count_mentions(posts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Count the ``posts(source, author_name, text)`` that contain each keyword.

    Posts whose author name equals the keyword are excluded. Keywords with no mentions are omitted.
    """
    matches = match_keywords(posts, keywords, ["text"]).where(
        "NOT keyword <=> author_name"
    )
    return matches.groupBy("keyword").agg(
        F.expr("count_if(source = 'answer') AS in_answers"),
        F.expr("count_if(source = 'comment') AS in_comments"),
    )


def run_saved_searches(cards: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the cards matching each saved search within its lookback window (a week or month)."""
    days_expr = "CASE time_interval WHEN 'a_week' THEN 7 WHEN 'a_month' THEN 30 END"
    searches = searches.selectExpr(
        "*", f"as_of - make_dt_interval({days_expr}) AS since"
    )
    # Only search bodies within the searches' overall time range. Bounds are collected as strings.
    earliest, latest = searches.selectExpr(
        "string(min(since))", "string(max(as_of))"
    ).first()
    time_bounds = (F.lit(bound).cast("timestamp_ntz") for bound in (earliest, latest))
    cards_in_range = with_card_times(cards).where(
        F.col("edited_at").between(*time_bounds)
    )
    candidates = cards_in_range.select(
        "record_id", "is_article", "answer_id", "edited_at", "body"
    )
    matches = match_keywords(candidates, get_watched_keywords(searches), ["body"])
    return (
        skew_join(matches, searches, ["keyword"], salt_by=["record_id"])
        .where("edited_at <= as_of AND edited_at > since")
        .where("NOT (answers_only AND is_article) <=> true")
        .select("search_id", "record_id", "keyword", "answer_id", "edited_at")
    )


def count_monthly_mentions(answers: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return the mention count, upvotes and share of answers per keyword and ``month_start``."""
    monthly_totals = answers.groupBy("month_start").agg(F.count("*").alias("answers"))
    # The array stays small: one entry per calendar month, regardless of the number of answers.
    months = monthly_totals.agg(
        F.collect_list(F.struct("month_start", "answers"))
    ).scalar()
    monthly_mentions = (
        match_keywords(answers, keywords, ["body"])
        .groupBy("keyword", "month_start")
        .agg(F.count("*").alias("mentions"), F.sum("agree_count").alias("upvotes"))
    )
    return (
        keywords.select("keyword", F.inline(months))
        .join(monthly_mentions, ["keyword", "month_start"], "left")
        .fillna(0, ["mentions", "upvotes"])
        .selectExpr(
            "keyword",
            "month_start",
            "mentions",
            "upvotes",
            "mentions / answers AS share",
        )
    )


def _automaton(words: Iterable[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for word in words:
        automaton.add_word(word)
    automaton.make_automaton()
    return automaton


def _find_keywords(automaton_bc: Broadcast, text_cols: Sequence[str]) -> Column:
    """Return the distinct keywords that the broadcast automaton finds in any of ``text_cols``."""

    @F.arrow_udf(ArrayType(StringType()))
    def search_keywords(*columns: pa.Array) -> pa.Array:
        automaton = automaton_bc.value
        matches = [set() for _ in range(len(columns[0]))]
        for column in columns if len(automaton) else ():
            for row_matches, text in zip(matches, column.fill_null("").to_pylist()):
                row_matches.update(
                    text[end + 1 - length : end + 1]
                    for end, length in automaton.iter(text)
                )
        return pa.array(list(map(sorted, matches)), pa.list_(pa.string()))

    return search_keywords(*map(F.make_valid_utf8, text_cols))
