"""Corpus tables. Each is stored at ``<folder>/<name>.parquet`` and may have additional columns.

- ``documents(doc_id, text, lang, source, n_chars)``
- ``embeddings(vec_id, embedding, label)``
- ``pages(page_id, url, html)``
- ``conversations(conv_id, turn, role, text)``
- ``labels(doc_id, quality, toxic)``
- ``edits(doc_id, start, end, replacement)``
- ``tool_calls(conv_id, turn, call_id, tool, arguments, depends_on)``
- ``tool_results(conv_id, call_id, content)``
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.settings import configure_session
from threadlake.sources.sizes import ensure_parallelism
from threadlake.sources.tables import table_path

# Once a step's result is materialised, its upstream shuffle files are no longer needed.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_MIN_BYTES_PER_TASK = 1_000_000


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Configure the session and read a full table, ensuring enough partitions for parallelism."""
    configure_session(spark)
    return ensure_parallelism(
        spark.read.parquet(table_path(folder, name)), _MIN_BYTES_PER_TASK
    )


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(col_name, F.lit(""))).alias(col_name)


def bottom_k_sample(df: DataFrame, total_rows: int, k: int) -> DataFrame:
    """Sample at most ``k`` of about ``total_rows`` rows by lowest ``ticket``, a uniform 64-bit hash.

    Hashes too high to plausibly be in the bottom k are filtered out first to keep the shuffle small.
    """
    max_hash = min(2**64 * (2 * k + 100) // max(total_rows, 1), 2**64 - 1) - 2**63
    candidates = df.where(F.col("ticket") <= max_hash).dropDuplicates(["ticket"])
    return candidates.orderBy("ticket").limit(k)
