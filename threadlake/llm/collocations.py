"""Find collocations: phrases that occur far more often than the counts of their parts predict.

The counts are laid out as in streaming n-gram estimation (Heafield et al., 2013). There is a stream
of counts for each phrase length, and all streams are sorted in two orders. In *prefix order* a
phrase sorts after its prefixes and before its right extensions. *Suffix order* is the same on
reversed words. A single scan per order advances the streams in lockstep, merge-joining each phrase
with its subphrases and extensions on that side. No hash lookups of counts are needed.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from threadlake.llm.phrase_counts import count_phrases
from threadlake.llm.tables import bottom_k_sample, text_or_empty
from threadlake.operators.records import top_n_per_group
from threadlake.operators.skew import skew_join
from threadlake.settings import get_max_group_rows, get_shuffle_partitions
from threadlake.sources.scratch import Workspace, stage

# Cap the range boundaries sent to every task. With more phrases, partitions grow instead.
_MAX_FENCES, _FENCE_LENGTH = 2**16, 64
_BANDS_PER_DOUBLING = 16


def find_collocations(
    documents: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    absorb_percent: int = 50,
    top: int | None = None,
    **count_options,
) -> DataFrame:
    """Score the frequent phrases of ``documents(lang, text)`` per language.

    Text is tokenised by ``phrase_counts.count_phrases``, which receives ``count_options``. The
    result has ``lang``, ``phrase`` (2 to ``max_words`` words), its count ``a`` of at least
    ``min_count``, and the language's total word count ``n``. Splitting a phrase in two gives parts
    with counts ``l`` and ``r`` and the ``score`` floor(1,000,000 a² / (l r)), computed exactly.
    The lowest-scoring split is used, with ties going to the earliest.

    A phrase is dropped if a longer frequent phrase contains it and has at least ``absorb_percent``
    of its count. If ``top`` is set, only that many phrases are kept per language, with a 1-based
    ``rank`` ordered by score descending, count descending, and then the phrase's bytes.

    A null language is treated as ``und`` and a null text as empty. Texts are never truncated, and
    duplicate rows are counted each time. Other columns are ignored. Empty input returns no rows.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("phrases need two words or more, and a count of one or more")
    group = F.url_encode(F.make_valid_utf8(F.coalesce("lang", F.lit("und"))))
    texts = documents.select(group.alias("group"), text_or_empty())
    with Workspace(documents.sparkSession) as workspace:
        frequent_phrases = count_phrases(texts, max_words, min_count, **count_options)
        counts, total_rows = workspace.stage_measured(frequent_phrases, F.count("*"))
        counts = counts.withColumn("words", F.split("key", " "))
        reversed_words = F.expr(
            "array_prepend(reverse(slice(words, 2, size(words))), words[0])"
        )
        left = _merge_sorted_streams(counts, total_rows, max_words)
        right = _merge_sorted_streams(
            counts.withColumn("words", reversed_words), total_rows, max_words
        )
        joined = left.toDF("key", "left").join(
            right.toDF("key", "right").hint("merge"), "key"
        )
        is_absorbed = f"100 * greatest(left.extension, right.extension) >= {absorb_percent} * left.a"
        scored = _score_phrases(joined.where(f"({is_absorbed}) IS NOT TRUE"))
        return stage(
            scored if top is None else _rank_top_phrases(workspace.stage(scored), top)
        )


def _merge_sorted_streams(
    counts: DataFrame, total_rows: int, max_words: int
) -> DataFrame:
    """Scan the streams sorted by ``words``; return each phrase's ``key`` and a struct of counts.

    The struct holds the phrase's count ``a``, the count of its first k words as ``parts[k]``, and
    the highest count among its extensions as ``extension``. A phrase is never more frequent than
    its subphrases, so only single-word extensions need to be checked.
    """
    word_cols = [f"word_{index}" for index in range(max_words)]
    sorted_counts = (
        _partition_by_range(counts, total_rows)
        .selectExpr(
            *("slice", "key", "count", "size(words) - 1 AS length"),
            *(f"get(words, {index}) AS {name}" for index, name in enumerate(word_cols)),
        )
        .repartition("slice")
        .sortWithinPartitions("slice", *word_cols)
    )

    def max_ngram_count(length: int, prefix_length: int) -> Column:
        prefix_window = Window.partitionBy("slice", *word_cols[: prefix_length + 1])
        return F.max(F.when(F.col("length") == length, F.col("count"))).over(
            prefix_window
        )

    # Start with the longest prefix so that all the other windows reuse its sort order.
    merged = sorted_counts.withColumn("extension", F.lit(None).cast("long"))
    for length in reversed(range(max_words)):
        extension = F.when(
            F.col("length") == length, max_ngram_count(length + 1, length)
        )
        extension = F.coalesce(extension, "extension")
        merged = merged.withColumns(
            {f"part_{length}": max_ngram_count(length, length), "extension": extension}
        )
    parts = F.array(*(f"part_{length}" for length in range(max_words)))
    phrase_stats = F.struct(
        "extension", F.col("count").alias("a"), parts.alias("parts")
    )
    # A phrase replicated across range partitions sees only some of its extensions in each.
    return merged.where("length > 1").groupBy("key").agg(F.max(phrase_stats))


def _partition_by_range(counts: DataFrame, total_rows: int) -> DataFrame:
    """Assign phrases to range partitions (``slice``) that can be scanned independently.

    Boundaries are sampled from the phrases, so even those starting with a very common word are
    split up. A phrase is replicated to every partition that could contain its extensions, which
    adds a few rows to each.
    """
    sort_key = F.array_join("words", " ")
    num_boundaries = min(
        math.ceil(total_rows / get_max_group_rows(counts.sparkSession)) - 1, _MAX_FENCES
    )
    if num_boundaries < 1:
        return counts.withColumn("slice", F.lit(0))
    candidates = counts.select(
        F.xxhash64("key").alias("ticket"),
        F.left(sort_key, F.lit(_FENCE_LENGTH)).alias("fence"),
    )
    sampled_rows = bottom_k_sample(candidates, total_rows, num_boundaries).collect()
    boundaries = np.array(sorted({row.fence for row in sampled_rows}), object)

    @F.arrow_udf(LongType())
    def get_partition_id(phrases: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries, phrases.to_numpy(zero_copy_only=False))
        )

    # Every extension continues with a space, and "!" sorts right after it, giving an upper bound.
    partition_ids = F.sequence(
        get_partition_id(sort_key), get_partition_id(F.concat(sort_key, F.lit("!")))
    )
    return counts.withColumn("slice", F.explode_outer(partition_ids))


def _score_phrases(phrases: DataFrame) -> DataFrame:
    """Score each phrase by its lowest-scoring split, using decimals to avoid 64-bit overflow."""
    prefix_count = "left.parts[k]"
    suffix_count = "right.parts[size(split(key, ' ')) - 1 - k]"
    to_decimal = "CAST({} AS DECIMAL(19, 0))".format
    score = f"(1000000 * {to_decimal('left.a')} * left.a) DIV ({to_decimal(prefix_count)} * {suffix_count})"
    splits = f"""
        transform(sequence(1, size(split(key, ' ')) - 2),
                  k -> struct({score} AS score, k, {prefix_count} AS l, {suffix_count} AS r))"""
    return phrases.selectExpr("*", f"array_min({splits}) AS cut").selectExpr(
        "url_decode(split(key, ' ', 2)[0]) AS lang",
        "split(key, ' ', 2)[1] AS phrase",
        *("left.a", "cut.l", "cut.r", "left.parts[0] AS n", "cut.score"),
    )


def _rank_top_phrases(scored: DataFrame, top: int) -> DataFrame:
    """Rank each language's ``top`` phrases, pruning first to keep the final ranking task small.

    A histogram of scores shows which bands can contain a top phrase. Any number of phrases may
    tie, so the candidates are ranked in two stages: per hash bucket, then per language.
    """
    banded = scored.withColumn(
        "band", F.floor(_BANDS_PER_DOUBLING * F.log2(F.col("score") + 1))
    )
    cumulative_window = Window.partitionBy("lang").orderBy(F.desc("band"))
    bands = banded.groupBy("lang", "band").count()
    bands = bands.withColumn(
        "better", F.sum("count").over(cumulative_window) - F.col("count")
    )
    bands = stage(bands.where(F.col("better") < top))
    candidates = skew_join(
        banded, bands, ["lang", "band"], salt_by=["phrase"], key_counts=bands
    )

    order_by = [F.desc("score"), F.desc("a"), "phrase"]
    bucket = F.pmod(
        F.xxhash64("phrase"), F.lit(get_shuffle_partitions(scored.sparkSession))
    )
    top_per_bucket = top_n_per_group(
        candidates.withColumn("heat", bucket), ["lang", "heat"], order_by, top
    )
    ranked = top_n_per_group(top_per_bucket, ["lang"], order_by, top)
    return ranked.selectExpr("lang", "bigint(place) AS rank", *scored.columns[1:])
