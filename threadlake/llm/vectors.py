"""Shared helpers for the embedding operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark sorts NaN above infinity, so checking the maximum component catches both.
_IS_VALID_VECTOR_SQL = """
    size(array_compact(embedding)) = size(embedding)
    AND array_max(embedding) < double('inf') AND array_min(embedding) > double('-inf')
    AND (array_max(embedding) > 0 OR array_min(embedding) < 0)"""


def validate_vectors(embeddings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``(vec_id, embedding, *extra_cols, dims, fingerprint)``, one row per non-null id.

    Invalid vectors (empty, all zero, or with a null or non-finite component) are set to null.
    Duplicate ids are resolved by keeping the row with the greatest vector.
    ``fingerprint`` is a 128-bit hash of the vector and the ``extra_cols`` columns.
    """
    row = F.struct(
        F.expr(f"IF({_IS_VALID_VECTOR_SQL}, embedding, NULL) AS embedding"), *extra_cols
    )
    deduplicated = (
        embeddings.dropna(subset=["vec_id"])
        .groupBy("vec_id")
        .agg(F.max(row).alias("row"))
    )
    hash_cols = (F.xxhash64(F.lit(half), "row").alias(half) for half in ("high", "low"))
    return deduplicated.select(
        F.col("vec_id").cast("long"),
        "row.*",
        F.array_size("row.embedding").alias("dims"),
        F.struct(*hash_cols).alias("fingerprint"),
    )


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents overflow.
    """
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(abs(matrix).max(axis=1, keepdims=True))[1])


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt((matrix * matrix).sum(axis=1))


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / row_norms(matrix)[:, None]
