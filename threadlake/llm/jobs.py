"""Batch jobs that run the operators on stored tables, given a session and the input folder."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlake.llm import (
    bpe,
    filter_audit,
    mixing,
    page_archive,
    pii,
    quality,
    token_counts,
)
from threadlake.llm.collocations import find_collocations
from threadlake.llm.embedding_dedup import find_near_duplicate_vectors
from threadlake.llm.line_dedup import drop_duplicate_lines
from threadlake.llm.minhash import find_near_duplicates
from threadlake.llm.neighbours import find_nearest_neighbours
from threadlake.llm.tables import read_corpus_table, text_or_empty
from threadlake.llm.tool_calls import format_chats, link_tool_calls
from threadlake.llm.vocabulary import Ranks, load_ranks
from threadlake.sources.scratch import new_app_temp_path


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words sampled per document in a 1.5-epoch mix using ``assign_cyclic_weights``."""
    documents = read_corpus_table(spark, folder, "documents")
    plan = mixing.plan_mix(
        documents, assign_cyclic_weights(documents), budget=1.5, max_copies=2
    )
    return mixing.expand_plan_to_rows(plan).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode every document; report its token count and digests of both results."""
    documents = read_corpus_table(spark, folder, "documents")
    ranks = load_ranks(rank_file)
    return decode_and_digest(bpe.encode_documents(documents, ranks), ranks).drop(
        "packed_ids"
    )


def embedding_neighbours(
    spark: SparkSession, folder: str, every: int = 50
) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of ``every``."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % every == 0), k=5
    )


def token_counts_after_edits(
    spark: SparkSession,
    folder: str,
    edits: DataFrame | None = None,
    rank_file: str | None = None,
) -> DataFrame:
    """Count each document's tokens, apply its edits, and update the count incrementally.

    ``edits`` defaults to the ``edits`` table in ``folder``.
    """
    edits = read_corpus_table(spark, folder, "edits") if edits is None else edits
    ranks = load_ranks(rank_file)
    index = token_counts.index_documents(
        read_corpus_table(spark, folder, "documents"), ranks
    )
    return token_counts.apply_edits(index, edits, ranks).selectExpr(
        "doc_id",
        "n_tokens_before AS n_tokens",
        "n_tokens AS n_tokens_edited",
        *("applied_edits", "skipped_edits", "reencoded_chars"),
        "sha2(text, 256) AS edited_sha256",
    )


def pii_report(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``; count and hash the unobfuscated ones."""

    def format_spans(spans_column: str) -> Column:
        entries = F.transform(
            spans_column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    detections = pii.find_pii(read_corpus_table(spark, folder, "documents"))
    return detections.selectExpr(
        "doc_id", "pii", "filter(pii, s -> NOT s.disguised) AS plain"
    ).select(
        "doc_id",
        *(
            F.expr(f"bigint(size(filter(plain, s -> s.kind = '{kind}'))) AS n_{kind}")
            for kind in pii.PII_KINDS
        ),
        F.sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("pii").alias("spans"),
        F.expr("bigint(size(pii) - size(plain)) AS n_disguised"),
    )


def warc_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back the record metadata."""
    archive_path = output or new_app_temp_path(spark)
    page_archive.write_pages(read_corpus_table(spark, folder, "pages"), archive_path)
    pages = page_archive.read_pages(spark, archive_path)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality classifier on the documents without external labels, then score them."""
    documents = read_corpus_table(spark, folder, "documents")
    scored = quality.score_quality(documents, quality.fit_quality_model(documents))
    return scored.selectExpr("doc_id", "quality AS score", "quality >= 0.5 AS kept")


def chats_with_tool_calls(
    spark: SparkSession,
    folder: str,
    schemas: Mapping[str, Mapping] | None = None,
    calls: DataFrame | None = None,
    results: DataFrame | None = None,
    part_bytes: int | None = None,
) -> DataFrame:
    """Link, order and validate tool calls, and serialize each conversation as canonical JSON.

    ``schemas`` maps each tool to its JSON Schema. ``calls`` and ``results`` default to the
    ``tool_calls`` and ``tool_results`` tables in ``folder``.
    """
    calls = read_corpus_table(spark, folder, "tool_calls") if calls is None else calls
    results = (
        read_corpus_table(spark, folder, "tool_results") if results is None else results
    )
    linked_calls = link_tool_calls(calls, results, schemas or {})
    return format_chats(
        read_corpus_table(spark, folder, "conversations"), linked_calls, part_bytes
    )


def near_duplicate_documents(
    spark: SparkSession, folder: str, percent: int = 85
) -> DataFrame:
    """Cluster documents whose five-word shingles have Jaccard similarity of at least ``percent``."""
    return find_near_duplicates(read_corpus_table(spark, folder, "documents"), percent)


def near_duplicate_embeddings(
    spark: SparkSession, folder: str, cosine: float = 0.98
) -> DataFrame:
    """Cluster embeddings within each label whose cosine similarity is at least ``cosine``."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, folder, "embeddings"), cosine
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop long lines shared by five or more documents from all but the one with the largest id.

    Reports each document's line count, dropped line count, and a digest of the remaining text.
    """
    documents = read_corpus_table(spark, folder, "documents")
    cleaned = drop_duplicate_lines(
        documents, min_length=40, min_documents=5, keep="largest"
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


LINE_DEDUP_SQL = r"""
WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS pos FROM texts),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped
    FROM keyed LEFT JOIN repeated USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Audit all 120 orders of five filters per language, including labelled documents removed.

    A document fails A if it has fewer than 100 words, B if fewer than 80% of its words are
    distinct, C if more than 10% of its characters are uppercase, D if it contains any of
    ``#$%&*|``, and E if a document with a smaller id has the same text.
    """
    documents = read_corpus_table(spark, folder, "documents")
    labels = read_corpus_table(spark, folder, "labels")
    tokenized = documents.select("doc_id", text_or_empty()).selectExpr(
        "*", r"regexp_extract_all(text, r'[^\x20\x09-\x0D]+', 0) AS words"
    )
    conditions = {
        "A": F.size("words") < 100,
        "B": F.expr("100L * size(array_distinct(words)) < 80L * size(words)"),
        "C": F.expr("100L * regexp_count(text, '[A-Z]') > 10L * length(text)"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }
    failing_ids = filter_audit.write_failing_ids(tokenized, conditions)
    audit = filter_audit.audit_filter_orders(
        documents.selectExpr("doc_id", "coalesce(lang, '') AS part"),
        {**failing_ids, "E": filter_audit.find_exact_duplicate_ids(documents)},
        {"good": labels.where("quality = 1"), "toxic": labels.where("toxic = 1")},
    )
    return audit.withColumn("filter_order", F.array_join("filter_order", "")).drop(
        "filter"
    )


FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS t(letter)
    WHERE NOT contains(filter_order, letter)),
steps AS (
    SELECT filter_order, step, filter_order[step] AS letter
    FROM orders, range(1, 6) AS t(step) WHERE length(filter_order) = 5),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^ \t-\r]+') AS words
    FROM documents),
judged AS (
    SELECT part,
           list_filter([
               IF(len(words) < 100, 'A', NULL),
               IF(100 * len(list_distinct(words)) < 80 * len(words), 'B', NULL),
               IF(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', NULL),
               IF(regexp_matches(body, '[#$%&*|]'), 'D', NULL),
               IF(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', NULL)],
               lambda letter: letter IS NOT NULL) AS fails,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts),
kinds AS (SELECT *, count(*) AS documents FROM judged GROUP BY ALL),
fates AS (
    SELECT *, coalesce(list_min([instr(filter_order, failed) FOR failed IN fails]), 6) AS leaves
    FROM kinds, steps),
counts AS (
    SELECT part, filter_order, step, letter,
           sum(IF(leaves > step, documents, 0)) AS kept,
           sum(IF(leaves = step, documents, 0)) AS removed,
           sum(IF(leaves < step AND letter IN fails, documents, 0)) AS redundant,
           sum(IF(fails = [letter], documents, 0)) AS unique_fails,
           sum(IF(leaves = step AND good, documents, 0)) AS good_lost,
           sum(IF(leaves = step AND toxic, documents, 0)) AS toxic_lost
    FROM fates GROUP BY ALL)
SELECT * EXCLUDE (letter), sum(removed) OVER (PARTITION BY part, letter) AS shapley FROM counts
"""


def phrase_collocations(spark: SparkSession, folder: str, top: int = 2000) -> DataFrame:
    """Rank each language's bigrams and trigrams by association score."""
    documents = read_corpus_table(spark, folder, "documents")
    return find_collocations(
        documents, max_words=3, min_count=10, absorb_percent=50, top=top
    )


PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(string_split_regex(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\n-\r]')) AS piece
    FROM documents),
split AS (SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS words FROM pieces),
starts AS (
    SELECT lang, unnest([words[k:k + 2] FOR k IN range(1, len(words) + 1)]) AS run FROM split),
totals AS (SELECT lang, count(*) AS n FROM starts GROUP BY lang),
counts AS (
    SELECT lang, run[:size] AS words, count(*) AS f FROM starts, range(1, 4) AS t(size)
    WHERE len(run) >= size GROUP BY ALL HAVING count(*) >= 10),
held AS (SELECT lang, unnest([words[:2], words[2:]]) AS words, f FROM counts WHERE len(words) = 3),
cuts AS (
    SELECT lang, words, f AS a, k, words[:k] AS head, words[k + 1:] AS rest
    FROM counts, range(1, 3) AS t(k)
    WHERE k < len(words) AND NOT EXISTS (
        FROM held WHERE held.lang = counts.lang AND held.words = counts.words
                    AND 100 * held.f >= 50 * counts.f)),
scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, one.f AS l, other.f AS r,
           1000000::HUGEINT * a * a // (one.f::HUGEINT * other.f) AS score
    FROM cuts
    JOIN counts one ON one.lang = cuts.lang AND one.words = head
    JOIN counts other ON other.lang = cuts.lang AND other.words = rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang) QUALIFY rank <= 2000
"""


def assign_cyclic_weights(
    documents: DataFrame, weights: Sequence[float] = (3, 1, 2)
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.lit(list(weights)), source_index % len(weights))
    return documents.select("source").distinct().withColumn("weight", weight)


def decode_and_digest(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Return each document's packed token ids, token count, and id and decoded-text digests."""
    return bpe.decode_documents(encoded, ranks).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "packed_ids",
    )
