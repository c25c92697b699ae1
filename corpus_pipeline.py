"""Convert raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
All stages except the last preserve their input columns, including any extra ones. Every stage
processes full texts, accepts nulls in any column and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.llm import bpe, jobs, minhash, mixing, pii, quality
from threadlake.llm.tables import configure_session, read_corpus_table
from threadlake.llm.vocabulary import load_ranks
from threadlake.sources.scratch import Workspace, stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on weak labels from ``docs`` and drop the documents it rejects.

    Texts that are null or have no words are rejected. Duplicate rows get the same prediction.
    """
    configure_session(spark)
    return quality.filter_by_quality(docs, quality.fit_quality_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles are at least 80% similar.

    Each cluster keeps a single row with its smallest id. Rows with no id or no words are not
    clustered.
    """
    configure_session(spark)
    return minhash.drop_near_duplicates(docs, percent=80, shingle_words=5)


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plain and obfuscated PII with placeholder tags.

    Keeps every row and recomputes ``n_chars``. Null and empty texts are unchanged.
    """
    configure_session(spark)
    return pii.redact_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice so each source gets its share of a 1.5-epoch budget.

    A document sampled twice yields two identical rows. A null source counts as its own source.
    Texts with no words are never sampled.
    """
    configure_session(spark)
    plan = mixing.plan_mix(
        docs, jobs.assign_cyclic_weights(docs), budget=1.5, max_copies=2
    )
    return mixing.apply_mix_plan(docs, plan)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode every row, then decode and hash it so the round trip can be verified.

    Returns ``(doc_id, n_tokens, ids_sha256, decoded_sha256, packed_ids)`` for each input row,
    including duplicates. A null text is treated as an empty string.
    """
    configure_session(spark)
    ranks = load_ranks()
    # Materialize between encoding and decoding: a single plan would need two Python workers per
    # core, and those workers outlive the stage.
    return jobs.decode_and_digest(stage(bpe.encode_documents(docs, ranks)), ranks)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_pii),
    ("mix", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    with Workspace(spark) as workspace:
        for stage_fn in upstream_stages:
            docs = workspace.stage(stage_fn(spark, docs, sf_dir))
        return stage(final_stage(spark, docs, sf_dir))
